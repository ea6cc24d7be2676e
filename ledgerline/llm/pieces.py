"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

All new words of a slice are encoded together. Their characters lie in one flat
array. In each round every word finds the best rank among its pairs of
neighbouring symbols and merges them, leftmost first; merged symbols are closed
up, and words without a mergeable pair leave. The library only loads the model.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.batches import own_columns
from ledgerline.llm.segments import SegmentCache, split_at_spaces, spread
from ledgerline.llm.textscan import text_slices

SPACE = "▁"
SLICE_BYTES = 1 << 19  # of texts encoded at a time
_NONE = np.iinfo(np.int32).max
_SLOTS = 1 << 21
_RESULT = "doc_id long, n_tokens long, ids binary, decoded string"


class PieceModel:
    """A BPE model with byte fallback that leaves texts as they are but for spaces.

    Symbols are the model's pieces and, numbered after them, characters that
    occur in pieces without being one.
    """

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bos, self.eos = model.bos_id(), model.eos_id()
        usual = [i for i in range(size) if not (
            model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        symbols = {model.id_to_piece(i): i for i in usual}
        self._own = size
        scores = np.array([model.get_score(i) for i in usual])
        rank = np.full(size, _NONE, np.int64)
        rank[usual] = np.unique(-scores, return_inverse=True)[1]
        for char in sorted({c for piece in symbols for c in piece} - set(symbols)):
            symbols[char] = size
            size += 1
        # Every way to put a piece together from two symbols.
        pairs = {(symbols[p[:k]] << 32) + symbols[p[k:]]: i
                 for p, i in list(symbols.items()) for k in range(1, len(p))
                 if p[:k] in symbols and p[k:] in symbols}
        keys, merged = np.array(list(pairs)), np.array(list(pairs.values()))
        self._rank = np.append(rank, np.full(size - self._own, _NONE))
        # After some merges a better one becomes possible; those go one at a time.
        self._lone = np.zeros(size, bool)
        for part in (keys >> 32, keys & 0xFFFFFFFF):
            self._lone[part[(part < self._own) & (self._rank[merged] < self._rank[part])]] = True
        self._fill_slots(keys, merged)
        chars = {ord(s): i for s, i in symbols.items() if len(s) == 1}
        self._symbol = np.full(0x110000, -1, np.int64)
        self._symbol[list(chars)] = list(chars.values())
        self._byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "<u4")
        # What each id stands for in a decoded text.
        texts = [b""] * self._own
        for i in usual:
            texts[i] = model.id_to_piece(i).replace(SPACE, " ").encode()
        for b, i in enumerate(self._byte_ids.tolist()):
            texts[i] = bytes([b])
        self._sizes = np.array([len(t) for t in texts])
        self._begins = np.cumsum(self._sizes) - self._sizes
        self._texts = np.frombuffer(b"".join(texts), np.uint8)
        self.cached = SegmentCache(self.encode_words, most=200_000)

    def _fill_slots(self, keys: np.ndarray, merged: np.ndarray) -> None:
        """Put all pairs into a table with open slots, each as near to its own slot as it goes."""
        self._slot_keys = np.full(_SLOTS, -1, np.int64)
        self._slot_merged = np.full(_SLOTS, -1, np.int64)
        self._probes = 0
        slot = _slot(keys)
        while len(keys):
            self._probes += 1
            free = np.flatnonzero(self._slot_keys[slot] == -1)
            _, first = np.unique(slot[free], return_index=True)
            placed = free[first]
            self._slot_keys[slot[placed]] = keys[placed]
            self._slot_merged[slot[placed]] = merged[placed]
            rest = np.ones(len(keys), bool)
            rest[placed] = False
            keys, merged, slot = keys[rest], merged[rest], (slot[rest] + 1) % _SLOTS

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """What each pair of symbols merges to, or -1."""
        key = (left << 32) + right
        key[(left < 0) | (right < 0)] = -2
        slot = _slot(key)
        found = self._slot_keys[slot]
        out = np.where(found == key, self._slot_merged[slot], -1)
        open_ = np.flatnonzero((found != key) & (found != -1))
        slot = slot[open_]
        for _ in range(1, self._probes):
            if not len(open_):
                break
            slot = (slot + 1) % _SLOTS
            found = self._slot_keys[slot]
            hit = found == key[open_]
            out[open_[hit]] = self._slot_merged[slot[hit]]
            more = ~hit & (found != -1)
            open_, slot = open_[more], slot[more]
        return out

    def _merge_rounds(self, symbols: np.ndarray, chars: np.ndarray, word: np.ndarray):
        """Merge until no pair is left; yields finished words' symbols, first characters and words."""
        at = np.arange(len(symbols))
        merge = np.full(len(symbols), -1, np.int64)
        dirty = np.ones(len(symbols), bool)
        while len(symbols):
            # A pair stands at its left symbol; a word's last symbol has none.
            inner = np.zeros(len(symbols), bool)
            inner[:-1] = word[1:] == word[:-1]
            merge[~inner] = -1
            new = np.flatnonzero(dirty & inner)
            merge[new] = self._merge_of(symbols[new], symbols[new + 1])
            rank = np.where(merge >= 0, self._rank[merge], _NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(first, len(word)))
            best = np.minimum.reduceat(rank, first)
            going = np.repeat(best < _NONE, sizes)
            if not going.all():
                yield symbols[~going], at[~going], word[~going]
                symbols, at, word, merge, rank = (x[going] for x in (symbols, at, word, merge, rank))
                if not len(symbols):
                    return
                sizes, best = sizes[best < _NONE], best[best < _NONE]
                first = np.cumsum(sizes) - sizes
            hit = np.flatnonzero(rank == np.repeat(best, sizes))
            # Of overlapping pairs every other one merges, from the left.
            run = np.append(True, np.diff(hit) != 1)
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            leftmost = np.append(True, word[hit[1:]] != word[hit[:-1]])
            hit = hit[leftmost | ~self._lone[merge[hit]]]
            symbols[hit] = merge[hit]
            stay = np.ones(len(symbols), bool)
            stay[hit + 1] = False
            dirty = np.zeros(len(symbols), bool)
            dirty[hit] = True
            dirty[np.maximum(hit - 1, 0)] = True
            symbols, at, word, merge, dirty = (x[stay] for x in (symbols, at, word, merge, dirty))
            # The symbol before a merged one may have moved next to it.
            dirty[:-1] |= dirty[1:]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it, as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        chars = np.frombuffer("".join([SPACE + w for w in words]).replace(" ", SPACE).encode("utf-32-le"), "<u4")
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        done = list(self._merge_rounds(self._symbol[chars], chars, np.repeat(np.arange(len(words)), sizes)))
        ids, at, word = map(np.concatenate, zip(*done))
        order = np.argsort(at)
        ids, at, word = ids[order], at[order], word[order]
        unknown = np.flatnonzero((ids < 0) | (ids >= self._own))
        if len(unknown):
            spelt = [self._byte_ids[list(chr(c).encode())] for c in chars[at[unknown]]]
            count = np.ones(len(ids), np.int64)
            count[unknown] = [len(s) for s in spelt]
            ids, word = np.repeat(ids, count), np.repeat(word, count)
            begins = np.cumsum(count) - count
            for i, s in zip(begins[unknown].tolist(), spelt):
                ids[i:i + len(s)] = s
        ends = np.searchsorted(word, np.arange(len(words) + 1)) * 4
        data = ids.astype("<u4").tobytes()
        return [data[s:e] for s, e in zip(ends[:-1].tolist(), ends[1:].tolist())]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts with begin and end ids, and where each text's ids start."""
        segments, starts = split_at_spaces(texts, f"^$|^ |  |{SPACE}", _segments)
        segments = segments.dictionary_encode()
        pool = self.cached(segments.dictionary.to_numpy(zero_copy_only=False).tolist())
        pool += [np.array([self.bos], "<u4").tobytes(), np.array([self.eos], "<u4").tobytes()]
        codes = segments.indices.to_numpy()
        framed = np.full(len(codes) + 2 * len(texts), len(pool) - 1, np.int64)
        row = np.arange(len(texts))
        framed[starts[:-1] + 2 * row] = len(pool) - 2
        framed[np.arange(len(codes)) + 2 * np.repeat(row, np.diff(starts)) + 1] = codes
        return spread(pool, framed, starts + 2 * np.append(row, len(texts)))

    def decode(self, ids: np.ndarray, starts: np.ndarray) -> list[str]:
        """The text that each run of ids stands for; bytes that aren't UTF-8 become U+FFFD."""
        sizes = self._sizes[ids]
        ends = np.zeros(len(ids) + 1, np.int64)
        np.cumsum(sizes, out=ends[1:])
        at = np.repeat(self._begins[ids] - ends[:-1], sizes)
        at += np.arange(len(at))
        data = self._texts[at].tobytes()
        bounds = ends[starts].tolist()
        out = []
        for s, e in zip(bounds[:-1], bounds[1:]):
            # The first space is the one that encoding put before the text.
            s += data[s:s + 1] == b" " and s < e
            out.append(data[s:e].decode("utf-8", _REPLACE))
        return out


def _slot(key: np.ndarray) -> np.ndarray:
    return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(43)).astype(np.int64)


def _replaced(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


_REPLACE = "replace-each-byte"


def _segments(text: str) -> list[str]:
    """Cut before each run of spaces; each segment without its first space."""
    if not text:
        return []
    return [s[1:] for s in re.split(f"(?<=[^{SPACE}])(?={SPACE})", SPACE + text.replace(" ", SPACE))]


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    import codecs

    codecs.register_error(_REPLACE, _replaced)
    return PieceModel(path)


def _coded(path: str):
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(path)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            for part in text_slices(texts, SLICE_BYTES):
                ids, starts = model.encode(texts.slice(part.first, part.last - part.first))
                raw = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, [
                    None, pa.py_buffer(starts * 4), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([
                    batch.column("doc_id").slice(part.first, part.last - part.first),
                    pa.array(np.diff(starts)), raw.cast(pa.binary()),
                    pa.array(model.decode(ids, starts), pa.string()),
                ], names=["doc_id", "n_tokens", "ids", "decoded"])
    return coded


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every text with a SentencePiece BPE model, and decode it again.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.
    ``model_path`` must exist on every machine. Returns ``doc_id``,
    ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers, with begin and
    end ids) and the ``decoded`` text. A null or empty text has just the begin
    and end ids.
    """
    return own_columns(docs, "doc_id", "text").mapInArrow(_coded(model_path), _RESULT)
