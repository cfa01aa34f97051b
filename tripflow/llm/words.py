"""Words, lines and their hashes for whole Arrow batches of text, in numpy.

A batch is cut into runs of texts of about a megabyte, so that the temporary
arrays stay small whatever the batch size; a single longer text is one run.
Hashes are 64-bit polynomial hashes of the UTF-8 bytes, so the hash of any
stretch of a run follows from one running sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 20

#: The white space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = b" \t\n\x0b\x0c\r"

_BLANK = np.zeros(256, bool)
_BLANK[list(BLANKS)] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20_11).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_table(kind: str, size: int) -> np.ndarray:
    """Powers of the hash base (or of its inverse modulo 2**64), at least ``size`` of them."""
    if len(_powers[kind]) < size:
        factor = _BASE if kind == "up" else pow(_BASE, -1, 1 << 64)
        steps = np.full(max(size, RUN_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Run(NamedTuple):
    """Consecutive texts of a batch: their bytes end to end, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and for each text the index of its first word (one more at the end)."""
        return self._stretches(~_BLANK[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for the non-empty stretches between line feeds."""
        return self._stretches(self.data != 10)

    def _stretches(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        edge = np.zeros(len(inside) + 1, bool)
        edge[self.offsets] = True
        joined = inside[1:] & inside[:-1] & ~edge[1:-1]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~joined
        ends[:-1] &= ~joined
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
        """64-bit hashes of byte stretches; ``fold`` takes A-Z as a-z."""
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((_FOLDED_CODES if fold else _BYTE_CODES)[self.data] * _power_table("up", n)[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * _power_table("down", n + 1)[starts])

    def code_points(self) -> np.ndarray:
        """Running count of characters before each byte, one more at the end."""
        count = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=count[1:])
        return count


def runs(texts: pa.Array, limit: int = RUN_BYTES) -> Iterator[Run]:
    """Cut a string array (null counts as empty) into runs of at most ``limit`` bytes or one text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Run(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` consecutive hashes, across text borders too."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for i in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[i : i + count]
    return mix(total)


def shingle_sets(run: Run, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its windows of ``size`` folded words.

    A text with fewer words has one window, the whole sequence; one without words has none.
    """
    starts, ends, bounds = run.words()
    hashes = run.hashes(starts, ends, fold=True)
    shingles = windows(hashes, size)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            found = np.sort(shingles[a : b - size + 1])
            repeated = found[1:] == found[:-1]
            yield np.delete(found, np.flatnonzero(repeated)) if repeated.any() else found
        else:
            yield windows(hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)
