"""DuckDB statements of what the batch jobs return.

``gold_chain.sql`` derives silver, the dimensions and the fact from the raw
tables as a chain of common table expressions; each other file is the final
SELECT of one job over that chain. Tests run them with DuckDB over the same
Parquet files and compare with the Spark jobs. The pseudonym column is left
out, since its value is open.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def chain() -> str:
    return (_HERE / "gold_chain.sql").read_text()


def statement(name: str) -> str:
    """Full SQL of job ``name``: the shared chain followed by its final SELECT."""
    return chain() + "\n" + (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "gold_chain")
