"""Benchmark items that leaked into documents, found by edit distance on words.

1. An item is covered by segments of a fixed size: 8, 16, 32 or 64 words, the largest
   that fits. Every run of as many words in a document is a window. An item of fewer
   than 8 words is one segment, and only windows equal to it match.
2. The CGK embedding walks over a window with random steps of 0 or 1 word, which
   maps a small edit distance to a small Hamming distance.
3. Locality-sensitive hashing samples positions of the embedded strings, in
   enough tables to reach the target recall. Windows and segments with an equal
   sample are candidates.
4. For each candidate, the edit distance between the whole item and the best
   matching words around the window decides.

Three bitmaps of fixed size, over the items' words, runs of three words and samples,
let tasks leave out windows that can't match; equality is decided by a join.

In scripts that put no spaces between words, each character counts as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import own_columns
from ledgerline.llm.textscan import StringHasher, TextSlice, lower_ascii, mix, text_slices, word_spans
from ledgerline.session import work_root

SEGMENTS = (64, 32, 16, 8)
EDITS = 0.2       # of the words of an item that has 8 or more
EMBEDDINGS = 8    # random walks
SAMPLES = 3       # tables for each walk
POSITIONS = 4     # sampled for each table
BITS = 22         # of a bitmap's size
BATCH_BYTES = 1 << 24  # of words that a task hands on at a time

_WINDOWS = "doc_id long, first long, sample long, around binary"

_PLAIN = lower_ascii(np.arange(256, dtype=np.uint8))
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32

# Characters of three bytes, first and last: general, ideographic and full-width punctuation.
_PUNCTUATION = ((0x2000, 0x206F), (0x3000, 0x3004), (0x3008, 0x3020), (0xFF01, 0xFF0F), (0xFF1A, 0xFF20))
# Thai and Lao, Myanmar, Khmer, kana, Chinese characters.
_UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF))


def _within(codes: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    return np.any([(codes >= low) & (codes <= high) for low, high in ranges], axis=0)


def _word_hashes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words, whatever stands between them, and each row's first word."""
    data = _PLAIN[part.data]
    # Capital letters of Latin-1 take two bytes: C3 and 80 to 9E, 20 below the small ones.
    second = np.flatnonzero(data[:-1] == 0xC3) + 1
    data[second] += np.where((data[second] <= 0x9E) & (data[second] != 0x97), 0x20, 0).astype(np.uint8)
    at = np.flatnonzero((data & 0xF0) == 0xE0)  # where characters of three bytes start
    codes = ((data[at] & 0x0F).astype(np.int32) << 12) + ((data[at + 1] & 0x3F).astype(np.int32) << 6) + (data[at + 2] & 0x3F)
    data[(at[_within(codes, _PUNCTUATION), None] + np.arange(3)).ravel()] = 32
    alone = at[_within(codes, _UNSPACED)]
    starts, ends, _ = word_spans(data, np.unique(np.concatenate([part.offsets, alone, alone + 3])))
    return StringHasher(data).spans(starts, ends), np.searchsorted(starts, part.offsets)


def allowed_edits(words: int) -> int:
    """How many words of an item of so many may be edited in a copy."""
    return int(EDITS * words) if words >= SEGMENTS[-1] else 0


def samples(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The samples of the windows of ``size`` words at ``starts``: one column for each table.

    Short windows have one sample, of all their words.
    """
    if size < SEGMENTS[-1]:
        whole = np.full(len(starts), size, np.uint64)
        for k in range(size):
            whole = mix(whole * np.uint64(3) + words[starts + k])
        return whole[:, None]
    out = np.empty((len(starts), EMBEDDINGS * SAMPLES), np.uint64)
    for walk in range(EMBEDDINGS):
        rng = np.random.default_rng([size, walk])
        # The walk passes a window's last word after twice its size on average.
        taken = [np.sort(rng.choice(2 * size, POSITIONS, replace=False)) for _ in range(SAMPLES)]
        sums = np.full((SAMPLES, len(starts)), size * 64 + walk, np.uint64)
        at = np.zeros(len(starts), np.int64)
        for step in range(max(t[-1] for t in taken) + 1):
            word = np.where(at < size, words[np.minimum(starts + at, len(words) - 1)], np.uint64(0))
            for k in range(SAMPLES):
                if step in taken[k]:
                    sums[k] = mix(sums[k] * np.uint64(3) + word)
            at += (mix(word + np.uint64(rng.integers(1 << 62))) & np.uint64(1)).astype(np.int64)
        for k in range(SAMPLES):
            out[:, walk * SAMPLES + k] = mix(sums[k] + np.uint64(k))
    return out


def _bit(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - BITS)).astype(np.int64)


def _runs(words: np.ndarray) -> np.ndarray:
    """Hashes of every three successive words."""
    return mix(mix(words[:-2] * np.uint64(3) + words[1:-1]) * np.uint64(3) + words[2:])


def _least_runs(size: int) -> int:
    """How many of its runs of three words a copy keeps at least, as each edit breaks three at most."""
    return min(n - 2 - 3 * allowed_edits(n) for n in range(size, 2 * size))


def _segment_of(words: int) -> int:
    return next((s for s in SEGMENTS if s <= words), words)


def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each item's words as hashes of 8 bytes."""
    for batch in batches:
        for part in text_slices(batch.column("text")):
            words, first = _word_hashes(part)
            ids = batch.column("item_id").slice(part.first, part.last - part.first).cast(pa.int64())
            texts = [words[s:e].tobytes() for s, e in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.record_batch([ids, pa.array(texts, pa.binary())], names=["item_id", "words"])


def _item_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, own in enumerate(batch.column("words").to_pylist()):
            own = np.frombuffer(own, np.uint64)
            size = _segment_of(len(own))
            starts = np.append(np.arange(0, len(own) - size, size), len(own) - size)
            found = np.unique(samples(own, starts, size))
            same = pa.array(np.full(len(found), row))
            yield pa.record_batch([batch.column("item_id").take(same), batch.column("version").take(same),
                                   pa.array(found.view(np.int64))], names=["item_id", "version", "sample"])


def _bitmap(hashes: DataFrame, of=lambda values: values) -> np.ndarray:
    """The bitmap of the hashes in a table's only column: one in each row, or the bytes of many.

    Its size is the same however many there are.
    """
    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            values = (column.to_numpy().view(np.uint64) if pa.types.is_int64(column.type)
                      else np.frombuffer(b"".join(column.to_pylist()), np.uint64))
            at = np.unique(_bit(of(values)))
            place, first = np.unique(at >> 6, return_index=True)
            flags = np.uint64(1) << (at & 63).astype(np.uint64)
            flags = np.bitwise_or.reduceat(flags, first) if len(at) else flags
            yield pa.record_batch([pa.array(place), pa.array(flags.view(np.int64))], names=["place", "flags"])
    rows = (hashes.mapInArrow(bits, "place long, flags long")
            .groupBy("place").agg(F.bit_or("flags").alias("flags")).toPandas())
    words = np.zeros((1 << BITS) // 64, np.int64)
    words[rows["place"].to_numpy(np.int64)] = rows["flags"].to_numpy(np.int64)
    return words


def _matching_windows(bits: list[np.ndarray], longest: dict[int, int]):
    """Windows for each segment size, of which ``longest`` has the number of words of the longest item."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_in, samples_in, runs_in = (np.unpackbits(b.view(np.uint8), bitorder="little").view(bool) for b in bits)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in text_slices(batch.column("text")):
                words, first = _word_hashes(part)
                rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
                known = np.append(0, np.cumsum(words_in[_bit(words)]))
                runs = np.append(0, np.cumsum(runs_in[_bit(_runs(words))]))
                for size, most in longest.items():
                    starts = np.arange(max(0, len(words) - size + 1))
                    # Each edit of the item takes away one word at most, and all may fall into the segment.
                    # Of the segments of an item twice as long or longer, one has fewer edits than that.
                    unknown = allowed_edits(min(most, 2 * size - 1))
                    enough = known[size:][:len(starts)] - known[:len(starts)] >= size - unknown
                    starts = starts[enough & (starts + size <= first[rows[:len(starts)] + 1])]
                    # Any copy of the longest item that has the window as a segment lies between these.
                    edits = allowed_edits(most)
                    before, after = most - size + edits, most + edits
                    low = np.maximum(first[rows[starts]], starts - before)
                    high = np.minimum(first[rows[starts] + 1], starts + after)
                    if size >= SEGMENTS[-1]:
                        starts = starts[runs[high - 2] - runs[low] >= _least_runs(size)]
                    if not len(starts):
                        continue
                    found = samples(words, starts, size)
                    window, table = np.nonzero(samples_in[_bit(found)])
                    if size < SEGMENTS[-1]:  # a document's first copy is enough, as all are equal
                        own = np.stack([rows[starts[window]].astype(np.uint64), found[window, 0]])
                        once = np.unique(own, axis=1, return_index=True)[1]
                        window, table = window[once], table[once]
                    at = starts[window]
                    # Windows that start in one stretch of words share the text around that stretch.
                    stretch = at - (at - first[rows[at]]) % size
                    low = np.maximum(first[rows[at]], stretch - before)
                    high = np.minimum(first[rows[at] + 1], stretch + size + after)
                    step = max(1, BATCH_BYTES // (8 * (before + size + after)))
                    for k in range(0, len(at), step):
                        some = slice(k, k + step)
                        yield pa.record_batch([
                            pa.array(ids[part.first:part.last][rows[at[some]]]),
                            pa.array(low[some] - first[rows[at[some]]]),
                            pa.array(found[window[some], table[some]].view(np.int64)),
                            pa.array([words[s:e].tobytes() for s, e in zip(low[some].tolist(), high[some].tolist())],
                                     pa.binary()),
                        ], names=["doc_id", "first", "sample", "around"])
    return windows


def best_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """The least edit distance between ``item`` and any run of ``text``, and where the run ends.

    A distance beyond the allowed edits may come out too small, but never within them.
    """
    for at in np.flatnonzero(text[:max(0, len(text) - len(item) + 1)] == item[0]).tolist():
        if np.array_equal(text[at:at + len(item)], item):
            return 0, at + len(item)
    # Each word of the item that the text lacks takes an edit.
    lacking = int((~np.isin(item, text)).sum())
    if lacking > allowed_edits(len(item)):
        return lacking, len(text)
    reach = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)  # a match may start anywhere
    for k, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = k
        new[1:] = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(new - reach) + reach  # words of the text left over
    end = int(row.argmin())
    return int(row[end]), end


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends, edits, sizes = [], [], []
        for item, text, first in zip(*(batch.column(c).to_pylist() for c in ("words", "around", "first"))):
            item = np.frombuffer(item, np.uint64)
            distance, end = best_match(item, np.frombuffer(text, np.uint64))
            ends.append(first + end), edits.append(distance), sizes.append(len(item))
        yield pa.record_batch([batch.column("doc_id"), batch.column("item_id"), pa.array(edits, pa.int64()),
                               pa.array(ends, pa.int64()), pa.array(sizes, pa.int64())],
                              names=["doc_id", "item_id", "edits", "end_word", "item_words"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every document and benchmark item of which it holds a copy with at most a fifth of the words edited.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. Words are compared without punctuation and
    without the case of Latin-1 letters. Copies of items of fewer than 8 words must be
    exact. Returns ``doc_id``, ``item_id``, ``edits`` (words inserted, deleted
    or replaced), ``end_word`` (where in the document the copy ends) and
    ``item_words``. Texts without words, null texts and null ids take no part.
    """
    work_root(docs.sparkSession)
    items = (own_columns(benchmark, "item_id", "text").where("item_id is not null")
             .mapInArrow(_item_words, "item_id long, words binary").where("octet_length(words) > 0").distinct()
             .withColumn("version", F.xxhash64("words")).checkpoint())
    # Kept, or tasks would need a second Python worker to sample while they mark bits.
    sampled = items.mapInArrow(_item_samples, "item_id long, version long, sample long").checkpoint()
    bits = [_bitmap(items.select("words")), _bitmap(sampled.select("sample")), _bitmap(items.select("words"), _runs)]
    size = F.octet_length("words") / 8
    segment = F.coalesce(*(F.when(size >= s, s) for s in SEGMENTS), size).cast("int")
    longest = {r.segment: r.words for r in
               items.groupBy(segment.alias("segment")).agg(F.max(size).cast("int").alias("words")).collect()}
    windows = own_columns(docs, "doc_id", "text").mapInArrow(_matching_windows(bits, longest), _WINDOWS)
    candidates = (windows.join(sampled, "sample")
                  .groupBy("doc_id", "item_id", "version", "first", F.octet_length("around"))
                  .agg(F.max("around").alias("around"))
                  .join(items, ["item_id", "version"]))
    return (candidates.mapInArrow(_verified, "doc_id long, item_id long, edits long, end_word long, item_words long")
            .where(F.col("edits") <= F.when(F.col("item_words") >= SEGMENTS[-1], F.floor(F.col("item_words") * EDITS))
                   .otherwise(0))
            .groupBy("doc_id", "item_id").agg(F.min(F.struct("edits", "end_word", "item_words")).alias("best"))
            .select("doc_id", "item_id", "best.*"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item of at least ``least_words`` words.

    Shorter phrases also stand in texts that have nothing to do with the benchmark.
    """
    leaks = benchmark_leaks(docs, benchmark).where(F.col("item_words") >= least_words)
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")
