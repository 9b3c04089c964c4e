"""Suffix order and common prefixes of a byte string that may be far larger than memory.

Suffixes that start a rise after a fall are sorted first. All others follow from them by
induction: read in order, every suffix hands the one that starts a byte earlier to a
priority queue, which gives its tuples back by first byte and, within one byte, in the
order in which they came. The tuples carry a suffix's position and the length of the
prefix that it shares with the tuple before it.

The first suffixes are put in order by the same kind of queue: dealt by their next byte,
each byte's share in turn by the byte after it, and so on until a share is small enough
to be sorted in memory.

The text is read in blocks or by position and can be a file mapped into memory; queues
keep their tuples on disk beyond their allowance. Order and common prefixes are exact up to
``depth`` bytes, which is all that matching strings of that length needs.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np

# Ends every string of a text; never part of UTF-8.
END = 0xFF
# Bytes that the queues of one text, and a share that is sorted at once, may take in memory.
ALLOWANCE = 32 << 20
_TUPLE_BYTES = 5


def on_disk(size: int, kind) -> np.ndarray:
    """An array of zeros in a temporary file, which goes with the array."""
    with tempfile.TemporaryFile() as file:
        file.truncate(max(1, size) * np.dtype(kind).itemsize)
        return np.memmap(file, kind, "r+", shape=(max(1, size),))[:size]


class Scratch:
    """A temporary file for the tuples of many queues."""

    def __init__(self, allowance: int) -> None:
        self.allowance = allowance
        self.most_held = max(64, allowance // 256 // _TUPLE_BYTES)  # tuples that one byte's share of a queue keeps in memory
        self.file = tempfile.TemporaryFile()
        self.end = 0

    def put(self, positions: np.ndarray, prefixes: np.ndarray) -> tuple[int, int]:
        self.file.seek(self.end)
        self.file.write(positions.tobytes() + prefixes.tobytes())
        place = self.end, len(positions)
        self.end += _TUPLE_BYTES * len(positions)
        return place

    def get(self, place: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        begin, size = place
        self.file.seek(begin)
        data = self.file.read(_TUPLE_BYTES * size)
        return np.frombuffer(data, np.int32, size), np.frombuffer(data, np.uint8, size, 4 * size)


class Share:
    """One byte's tuples of a queue, first in, first out."""

    def __init__(self, scratch: Scratch) -> None:
        self.scratch, self.places, self.blocks, self.held, self.size = scratch, [], [], 0, 0

    def append(self, positions: np.ndarray, prefixes: np.ndarray) -> None:
        self.blocks.append((positions, prefixes))
        self.held += len(positions)
        self.size += len(positions)
        if self.held > self.scratch.most_held:
            self.places.append(self.scratch.put(*self._memory()))

    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        blocks, self.blocks, self.held = self.blocks, [], 0
        return np.concatenate([b[0] for b in blocks]), np.concatenate([b[1] for b in blocks])

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Blocks in order; what is appended while reading comes last."""
        while self.places or self.blocks:
            yield self.scratch.get(self.places.pop(0)) if self.places else self._memory()

    def backwards(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Tuples from last to first; each block's first prefix is left for the caller to set."""
        while self.blocks or self.places:
            positions, prefixes = self._memory() if self.blocks else self.scratch.get(self.places.pop())
            yield positions[::-1], np.r_[np.uint8(0), prefixes[:0:-1]]


class PriorityQueue:
    """Suffix tuples by a byte of theirs, then by arrival."""

    def __init__(self, scratch: Scratch) -> None:
        self.shares = [Share(scratch) for _ in range(256)]

    def push(self, priorities: np.ndarray, positions: np.ndarray, prefixes: np.ndarray) -> None:
        order = np.argsort(priorities, kind="stable")
        priorities, positions, prefixes = priorities[order], positions[order], prefixes[order]
        cuts = np.flatnonzero(np.diff(priorities)) + 1
        for first, last in zip(np.r_[0, cuts], np.r_[cuts, len(priorities)]) if len(priorities) else ():
            self.shares[priorities[first]].append(positions[first:last], prefixes[first:last])


def _rises(text: np.ndarray, size: int, scratch: Scratch, block: int = 1 << 20) -> PriorityQueue:
    """Suffixes that start a rise after a fall, by first byte; the text is read once, from its end."""
    found = PriorityQueue(scratch)
    later = False  # whether the text rises from the position after the block
    for stop in range(size, 0, -block):
        start = max(0, stop - block)
        body = text[start:stop + 1].astype(np.int16)
        if stop == size:
            body[-1] = body[-2]  # nothing follows the last byte
        step = np.sign(np.diff(body))
        nearest = np.where(step != 0, np.arange(len(step)), len(step))
        nearest = np.minimum.accumulate(nearest[::-1])[::-1]
        rising = np.append(step > 0, later)[nearest]
        seeds = np.flatnonzero(np.append(rising, later)[1:] & ~rising) + start + 1
        seeds = seeds[seeds < size].astype(np.int32)
        found.push(text[seeds], seeds, np.zeros(len(seeds), np.uint8))
        later = bool(rising[0])
    return found


def _common(text: np.ndarray, a: int, b: int, depth: int) -> int:
    """Length of the common prefix of two suffixes, up to ``depth``."""
    differ = np.flatnonzero(text[a:a + depth] != text[b:b + depth])
    return int(differ[0]) if len(differ) else depth


def _sorted(text: np.ndarray, share: Share, at: int, depth: int, scratch: Scratch) -> Iterator[np.ndarray]:
    """Positions of suffixes that agree in their first ``at`` bytes, in order."""
    if at == depth:
        for positions, _ in share.drain():
            yield positions
    elif share.size * (depth - at + 16) <= scratch.allowance:
        positions = np.concatenate([np.zeros(0, np.int32), *[block[0] for block in share.drain()]])
        keys = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, depth - at)[positions + at])
        yield positions[np.argsort(keys.view(f"S{depth - at}").ravel(), kind="stable")]
    else:
        queue = PriorityQueue(scratch)
        for positions, prefixes in share.drain():
            queue.push(text[positions + at], positions, prefixes)
        for part in queue.shares:
            if part.size:
                yield from _sorted(text, part, at + 1, depth, scratch)


def _with_prefixes(text: np.ndarray, blocks: Iterator[np.ndarray], last: int | None, depth: int) -> Iterator[tuple]:
    """Sorted positions in small blocks, each with the prefix shared with the one before."""
    windows = np.lib.stride_tricks.sliding_window_view(text, depth)
    for block in blocks:
        for begin in range(0, len(block), 1 << 15):
            positions = block[begin:begin + (1 << 15)]
            own = windows[positions]
            differ = own[1:] != own[:-1]
            prefixes = np.where(differ.any(1), differ.argmax(1), depth)
            first = 0 if last is None else _common(text, last, int(positions[0]), depth)
            last = int(positions[-1])
            yield positions, np.r_[first, prefixes].astype(np.uint8)


class _Sweep:
    """Hands suffixes to the queue by the byte before them, with the prefix they share there."""

    def __init__(self, text: np.ndarray, depth: int, rising: bool, scratch: Scratch) -> None:
        self.text, self.depth, self.rising = text, depth, rising
        self.queue = PriorityQueue(scratch)
        self.since = np.zeros(256, np.uint8)

    def hand_on(self, positions: np.ndarray, prefixes: np.ndarray, byte: int, equal: bool) -> None:
        """Induce from sorted suffixes that start with ``byte``; ``equal``: a predecessor with the same byte is of their kind."""
        before = self.text[np.maximum(positions, 1) - 1]
        if self.rising:
            take = before < byte if not equal else before <= byte
        else:
            take = before > byte if not equal else before >= byte
        index = np.flatnonzero(take & (positions > 0))
        targets = before[index]
        order = np.argsort(targets, kind="stable")
        index, targets = index[order], targets[order]
        firsts = np.flatnonzero(np.r_[True, targets[1:] != targets[:-1]]) if len(targets) else np.zeros(0, np.int64)
        # least common prefix between this suffix and the one last handed to the same byte's share
        begin = np.r_[0, index[:-1] + 1] if len(index) else index
        begin[firsts] = 0
        least = _range_minimum(prefixes, begin, index)
        least[firsts] = np.minimum(least[firsts], self.since[targets[firsts]])
        self.since = np.minimum(self.since, prefixes.min())
        lasts = np.r_[firsts[1:], len(index)] - 1 if len(firsts) else firsts
        if len(lasts):
            tail = index[lasts] + 1
            inside = tail < len(prefixes)
            rest = np.full(len(lasts), self.depth, np.uint8)
            rest[inside] = _range_minimum(prefixes, tail[inside], np.full(inside.sum(), len(prefixes) - 1))
            self.since[targets[lasts]] = rest
        self.queue.push(targets, (positions[index] - 1).astype(np.int32), np.minimum(least, self.depth - 1) + np.uint8(1))


def _range_minimum(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Minimum of ``values[first:last + 1]`` for many ranges, from minima over powers of two."""
    result = np.zeros(len(first), values.dtype)
    if not len(first):
        return result
    level = np.frexp(last - first + 1)[1] - 1
    table = values
    for n in range(int(level.max()) + 1):
        own = level == n
        if own.any():
            result[own] = np.minimum(table[first[own]], table[last[own] - (1 << n) + 1])
        if len(table) > 1 << n:
            table = np.minimum(table[:-(1 << n)], table[1 << n:])
    return result


def suffix_order(text: np.ndarray, depth: int, allowance: int = ALLOWANCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes in descending order, in blocks: positions and common prefixes.

    ``text`` holds strings of bytes, every one closed by ``END``, and ``depth`` + 1 zeros
    after the last. A common prefix is that with the suffix yielded before, up to
    ``depth``. Suffixes that agree in ``depth`` bytes may come in any order.
    ``allowance`` is the memory for tuples; a text has less than 2^31 bytes.
    """
    size = len(text) - depth - 1
    if size <= 0:
        return
    scratch = Scratch(allowance)
    rises = _rises(text, size, scratch)
    falling = _Sweep(text, depth, False, scratch)
    falling.queue.shares[text[size - 1]].append(np.array([size - 1], np.int32), np.zeros(1, np.uint8))
    kept: list[Share] = []
    for byte in range(256):
        falling.since[:] = 0
        store, last = Share(scratch), None
        for positions, prefixes in falling.queue.shares[byte].drain():
            store.append(positions, prefixes)
            falling.hand_on(positions, prefixes, byte, equal=True)
            last = int(positions[-1])
        kept.append(store)
        firsts = _sorted(text, rises.shares[byte], 1, depth, scratch) if rises.shares[byte].size else iter(())
        for positions, prefixes in _with_prefixes(text, firsts, last, depth):
            falling.hand_on(positions, prefixes, byte, equal=False)
    sweep = _Sweep(text, depth, True, scratch)
    for byte in range(255, -1, -1):
        sweep.since[:] = 0
        last = None
        for positions, prefixes in sweep.queue.shares[byte].drain():
            if last is None:
                prefixes = np.r_[np.uint8(0), prefixes[1:]]
            yield positions, prefixes
            sweep.hand_on(positions, prefixes, byte, equal=True)
            last = int(positions[-1])
        for positions, prefixes in kept[byte].backwards():
            if last is not None:
                prefixes[0] = _common(text, last, int(positions[0]), depth)
            yield positions, prefixes
            sweep.hand_on(positions, prefixes, byte, equal=False)
            last = int(positions[-1])
