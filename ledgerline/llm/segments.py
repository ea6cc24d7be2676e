"""Encode texts through their distinct segments.

Merges of a byte-pair tokenizer never cross certain spaces, so a text's tokens
are those of its segments, joined. Each distinct segment is encoded once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_SEGMENTS = 800_000
SLICE_BYTES = 4 << 20


class SegmentCache:
    """Token ids by segment, of a bounded number of segments.

    ``encode`` turns a list of distinct segments into a list of their ids as
    little-endian unsigned 32-bit integers.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int = CACHE_SEGMENTS):
        self._encode = encode
        self._most = most
        self._known: dict[str, bytes] = {}

    def __call__(self, segments: list[str]) -> list[bytes]:
        known = self._known
        new = [s for s in dict.fromkeys(segments) if s not in known]
        if len(known) + len(new) > self._most:
            known = self._known = {}
            new = list(dict.fromkeys(segments))
        known.update(zip(new, self._encode(new)))
        return [known[s] for s in segments]


def split_at_spaces(texts: pa.Array, unsafe: str, split: Callable[[str], list[str]]) -> tuple[pa.Array, np.ndarray]:
    """Cut texts at single spaces, and those that match ``unsafe`` by ``split``.

    Returns all segments and where each text's segments start. The space before
    a segment is not part of it.
    """
    pieces = pc.split_pattern(texts, " ")
    odd = pc.match_substring_regex(texts, unsafe)
    if pc.any(odd).as_py():
        at = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        own = pa.array([split(texts[int(i)].as_py()) for i in at], pieces.type)
        order = np.arange(len(texts))
        order[at] = len(texts) + np.arange(len(at))
        pieces = pa.concat_arrays([pieces, own]).take(pa.array(order))
    starts = pieces.offsets.to_numpy().astype(np.int64)
    return pieces.flatten(), starts - starts[0]


def spread(pool: list[bytes], codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each text, one after another, and where each text's ids start.

    ``codes`` gives each segment's place in ``pool``, ``starts`` each text's first segment.
    """
    ids = np.frombuffer(b"".join(pool), "<u4")
    sizes = np.fromiter(map(len, pool), np.int64, len(pool)) >> 2
    begins = np.cumsum(sizes) - sizes
    size = sizes[codes]
    ends = np.zeros(len(codes) + 1, np.int64)
    np.cumsum(size, out=ends[1:])
    at = np.repeat(begins[codes] - ends[:-1], size)
    at += np.arange(len(at))
    return ids[at], ends[starts]
