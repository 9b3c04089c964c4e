"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes are 64-bit polynomials (Rabin-Karp, modulo
2^64, over randomised symbols) passed through a bijective mixer, so any run of
words is hashed from two prefix sums, whatever its length.
"""

from __future__ import annotations

import ctypes
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEPARATORS = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SEPARATOR = np.zeros(256, bool)
_IS_SEPARATOR[list(SEPARATORS)] = True
_SYMBOLS = np.random.Generator(np.random.PCG64(20240301)).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _SYMBOLS.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _SYMBOLS[ord("a"):ord("z") + 1]
_BARE = _FOLDED.copy()
_BARE[list(string.punctuation.encode())] = 0
_powers: dict[int, np.ndarray] = {}


def release_memory() -> None:
    """Give memory that is free back to the system; Python workers wait for their next task with what they keep."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim is not None:
        trim(0)


def powers(base: int, count: int) -> np.ndarray:
    """``base ** 0 .. base ** (count - 1)`` modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        size = max(count, 1 << 16)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if size <= BLOCK_BYTES + 1:  # larger ones would stay in memory for a few long texts
            _powers[base] = known
    return known[:count]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of every run ``symbols[start:end]``; equal runs hash alike wherever they stand."""
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(_BASE, len(symbols)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * powers(_INVERSE, len(symbols) + 1)[starts])


def column_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and each row's offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """Words of a block of rows.

    ``data``/``offsets``: the rows' bytes; ``first``: index of each row's first
    word, with the total at the end; ``starts``/``ends``: byte range of each word.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False, bare: bool = False) -> np.ndarray:
        """One hash per word; ``fold_case`` lets A-Z equal a-z, ``bare`` also ignores ASCII punctuation after the word."""
        symbols = _BARE if bare else _FOLDED if fold_case else _SYMBOLS
        return run_hashes(symbols[self.data], self.starts, self.ends)

    def row(self) -> np.ndarray:
        """The row each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def run_starts(self, length: int) -> np.ndarray:
        """Indexes of words at which a run of ``length`` words of one row begins."""
        room = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.starts))
        return np.flatnonzero(room >= length)


def words_of(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split the rows of ``column_bytes`` into words."""
    separator = _IS_SEPARATOR[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, np.zeros(len(offsets), np.int64))
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= separator[:-1]
    after[:-1] |= separator[1:]
    starts = np.flatnonzero(~separator & before)
    ends = np.flatnonzero(~separator & after) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole rows, about ``limit`` bytes each.

    Yields the first row's index, the bytes and the offsets of each block. A longer
    text is a block of its own.
    """
    data, offsets = column_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        stop = min(stop, rows)
        yield row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop
    release_memory()


def joined(rows: list[np.ndarray], kind=np.uint64) -> np.ndarray:
    """The arrays one after another; empty if there are none."""
    return np.concatenate(rows) if rows else np.zeros(0, kind)
