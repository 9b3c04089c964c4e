"""Command line: run one job over a folder of raw sources and show or save the result.

    python -m ladenbuch marketing_attribution /data/raw
    python -m ladenbuch gold_refresh /data/raw --master local[8]
    python -m ladenbuch fact_sales /data/raw --output /data/out/fact --format parquet
    python -m ladenbuch --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def job_names() -> list[str]:
    from ladenbuch import jobs

    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ladenbuch", description="Run a retail analytics job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("raw_dir", nargs="?", help="folder of the raw sources")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--output", default=None, help="write the result to this new folder instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"], help="format of --output")
    parser.add_argument("--rows", type=int, default=50, help="rows to show")
    args = parser.parse_args(argv)

    if args.list:
        from ladenbuch import jobs

        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.raw_dir:
        parser.error("a job and a raw folder are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job}; see --list")

    existing = SparkSession.getActiveSession()
    builder = SparkSession.builder.appName(f"ladenbuch-{args.job}").config("spark.sql.session.timeZone", "UTC")
    if args.master:
        builder = builder.master(args.master)
    spark = builder.getOrCreate()
    from ladenbuch import jobs

    result = getattr(jobs, args.job)(spark, args.raw_dir)
    if args.output:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    if existing is None:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
