"""Vectorised scans over the UTF-8 bytes of a text column.

Spark hands the tasks Arrow batches; the functions here look at the bytes of
many rows at once with numpy, in slices of bounded size. A row is never cut,
so a slice holds at least one whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
WORDS_PER_SHINGLE = 5

_U64 = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


@dataclass(frozen=True)
class TextSlice:
    """Rows ``first`` up to ``last`` of a batch: their bytes and where each row starts."""

    first: int
    last: int
    data: np.ndarray     # uint8
    offsets: np.ndarray  # int64, one more than rows


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``slice_bytes``; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextSlice(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


@lru_cache(maxsize=1)
def _powers_of_a_slice() -> tuple[np.ndarray, np.ndarray]:
    return _powers(SLICE_BYTES)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier modulo 2**64, and of its inverse."""
    def table(base: int) -> np.ndarray:
        out = np.ones(size, _U64)
        filled = 1
        while filled < size:
            n = min(filled, size - filled)
            out[filled:filled + n] = out[:n] * _U64(pow(base, filled, 1 << 64))
            filled += n
        return out
    return table(_MULTIPLIER), table(pow(_MULTIPLIER, -1, 1 << 64))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=_U64) * _U64(_MULTIPLIER))


class StringHasher:
    """Hashes of any substring of one buffer, from one pass over it.

    The hash of bytes s..e is a polynomial modulo 2**64 taken from prefix sums,
    so hashing all windows of a length costs a few array operations.
    """

    def __init__(self, data: np.ndarray):
        # Tables for a single very long text aren't kept.
        up, self._down = _powers_of_a_slice() if len(data) < SLICE_BYTES else _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, _U64)
        np.cumsum(_byte_codes()[data] * up[:len(data)], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] + (ends - starts).astype(_U64))

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` bytes, by where it starts."""
        n = len(self._sums) - length
        if n <= 0:
            return np.empty(0, _U64)
        return mix((self._sums[length:] - self._sums[:n]) * self._down[:n])


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: All bytes but ASCII digits and letters and those of characters beyond ASCII.
NOT_TERM = np.ones(256, bool)
NOT_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between ``gaps`` (ASCII white space), and per row the index of its first word.

    The last array has one more entry than there are rows. Words don't cross rows.
    """
    word = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.empty(len(data), bool)
    before[:1] = False
    before[1:] = word[:-1]
    starts = np.flatnonzero(word & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = word[1:]
    ends = np.flatnonzero(word & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, first_word: np.ndarray,
                   size: int = WORDS_PER_SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's distinct runs of ``size`` words, ascending, with row bounds.

    ``words`` holds the word hashes of all rows. A row with fewer words has its
    whole sequence as its one shingle, a row without words has none.
    """
    counts = np.diff(first_word)
    rows = np.repeat(np.arange(len(counts)), counts)
    n = len(words)
    rolled = np.zeros(n, _U64)
    for k in range(size):
        rolled[:n - k] = rolled[:n - k] * _U64(_MULTIPLIER) + words[k:] if k else words
    full = (np.arange(n) + size) <= first_word[1:][rows]
    hashes, owner = mix(rolled[full]), rows[full]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = []
        for row in short:
            h = 0
            for w in words[first_word[row]:first_word[row + 1]].tolist():
                h = (h * _MULTIPLIER + w + 1) & _MASK
            whole.append(h)
        hashes = np.concatenate([hashes, mix(np.array(whole, _U64) + counts[short].astype(_U64))])
        owner = np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    hashes, owner = hashes[keep], owner[keep]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


def text_shingles(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The distinct five-word shingles of each row of a slice, A-Z lower-cased."""
    data = lower_ascii(part.data)
    starts, ends, first_word = word_spans(data, part.offsets)
    return shingle_hashes(StringHasher(data).spans(starts, ends), first_word)
