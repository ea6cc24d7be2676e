"""Passages that repeat across documents, found with suffix arrays.

A byte is removed if it lies in a string of ``length`` bytes that also starts in
a document with a smaller doc_id.

No single suffix array could hold a corpus, so it is cut by content. In every
window of ``length`` bytes the gram with the smallest hash is its anchor; equal
windows have equal anchors wherever they are. The bytes around an anchor that
such a window can reach are its context. Contexts are dealt out by their
anchor's gram, so that all occurrences of a repeated string meet in one part:

1. Contexts that are equal as a whole are settled by their hashes: all but those
   of the smallest document are repeats. What is the same within a batch is
   settled before it is shuffled.
2. A repeated string holds the whole half of its context to one side of the anchor
   or the other. So a context without a half that occurs in another document can't
   hold a repeat. For the rest, the texts are fetched and dealt out anew, by each
   such half: a frequent gram is spread over many parts.
3. Contexts of equal halves are compared, some halves at a time. An enhanced suffix
   array is built over them, of the suffixes that open a repeat. A stack scan of the common prefixes walks the tree of
   intervals; an interval whose occurrences differ in the byte before them is a
   maximal repeat.
4. The repeats' spans return to their documents, where they are united.

Between the steps, rows are arrays packed by destination, not single spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import group_bounds, own_columns, shuffle_parts, whole_groups
from ledgerline.llm.textscan import StringHasher, mix, text_slices

LENGTH = 50
GRAM = 12
COMPARED_BYTES = 1 << 19

# Packed rows: spans of documents as int64 ids, int32 starts and sizes, with what
# the next step needs. Rows with a negative part hold spans that are settled.
_CONTEXTS = "part int, docs binary, starts binary, sizes binary, keys binary"
_FINDINGS = "part int, docs binary, starts binary, sizes binary, owners binary"
_TEXTS = "part int, docs binary, starts binary, sizes binary, halves binary, text binary"
_RESULT = "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"

_KEYS = np.dtype([("whole", "u8"), ("left", "u4"), ("right", "u4")])


def _rows(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One packed row for each part, in each of which the entries keep their order."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    bounds = group_bounds(part)
    out = {"part": pa.array(part[bounds[:-1]].astype(np.int32))}
    for name, values in columns.items():
        data = np.ascontiguousarray(values[order])
        ends = (bounds * data.itemsize).astype(np.int64)
        out[name] = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)]).cast(pa.binary())
    return pa.record_batch(list(out.values()), names=list(out))


def _unpacked(table: pa.Table, name: str, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(table[name].to_pylist()), dtype)


def _united(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The spans with overlapping and touching ones of a document joined, in order."""
    if not len(docs):
        return docs, starts, sizes
    order = np.lexsort((starts, docs))
    docs, starts, ends = docs[order], starts[order].astype(np.int64), (starts.astype(np.int64) + sizes)[order]
    rank = np.cumsum(np.append(0, docs[1:] != docs[:-1])) << 40
    reach = np.maximum.accumulate(rank + ends)
    first = np.ones(len(docs), bool)
    first[1:] = (rank + starts)[1:] > reach[:-1]
    at = np.flatnonzero(first)
    last = np.append(at[1:], len(docs)) - 1
    return docs[at], starts[at].astype(np.int32), (reach[last] - rank[last] - starts[at]).astype(np.int32)


def _slide(values: np.ndarray, width: int, pick, fill: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over ``values[i:i + width]`` for every i."""
    out = values.copy()
    done = 1
    while done < width:
        step = min(done, width - done)
        shifted = np.full(len(out), fill, out.dtype)
        shifted[:len(out) - step] = out[step:]
        pick(out, shifted, out=out)
        done += step
    return out


def _anchors(hasher: StringHasher, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of anchors, the rows they are in and their grams' hashes."""
    size = int(offsets[-1])
    grams = np.full(size, np.iinfo(np.uint64).max)
    hashes = hasher.windows(GRAM)
    grams[:len(hashes)] = hashes
    width = length - GRAM + 1
    smallest = _slide(grams, width, np.minimum, np.iinfo(np.uint64).max)
    for end in offsets[1:]:
        smallest[max(0, end - length + 1):end] = 0  # no window starts here
    # A gram is an anchor if it is the smallest of some window that holds it.
    reversed_ = _slide(smallest[::-1], width, np.maximum, 0)[::-1]
    at = np.flatnonzero(reversed_ == grams)
    return at, np.searchsorted(offsets, at, "right") - 1, grams[at]


def _contexts(length: int, parts: int):
    reach, half = length - GRAM, (length - GRAM + 1) // 2

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            found = []
            for part in text_slices(batch.column("text")):
                if len(part.data) < length:
                    continue
                hasher = StringHasher(part.data)
                at, row, grams = _anchors(hasher, part.offsets, length)
                low, high = part.offsets[row], part.offsets[row + 1]
                start, end = np.maximum(low, at - reach), np.minimum(high, at + length)
                keys = np.empty(len(at), _KEYS)
                keys["whole"] = hasher.spans(start, end)
                doc = ids[part.first:part.last][row]
                # A half that the document's end cuts off matches nothing.
                alone = mix(doc.astype(np.uint64) * np.uint64(0x100000001) + at.astype(np.uint64))
                left, right = at - half, at + GRAM + half
                keys["left"] = np.where(left >= low, hasher.spans(np.maximum(left, low), at + GRAM), alone)
                keys["right"] = np.where(right <= high, hasher.spans(at, np.minimum(right, high)), ~alone)
                found.append((doc, (start - low).astype(np.int32), (end - start).astype(np.int32), keys,
                              (grams % np.uint64(parts)).astype(np.int32)))
            if not found:
                continue
            docs, starts, sizes, keys, part = map(np.concatenate, zip(*found))
            repeated = ~_firsts(docs, keys)
            some = _united(docs[repeated], starts[repeated], sizes[repeated])
            yield _rows((-1 - some[0] % parts).astype(np.int32),
                        dict(docs=some[0], starts=some[1], sizes=some[2], keys=np.zeros(len(some[0]), "u1")))
            new = ~repeated
            yield _rows(part[new], dict(docs=docs[new], starts=starts[new], sizes=sizes[new], keys=keys[new]))
    return contexts


def _firsts(docs: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which contexts are in the smallest document of all that have the same context."""
    halves = keys["left"].astype(np.uint64) << np.uint64(32) | keys["right"]
    order = np.lexsort((docs, halves, keys["whole"]))
    whole, halves, sorted_ = keys["whole"][order], halves[order], docs[order]
    new = np.ones(len(docs), bool)
    new[1:] = (whole[1:] != whole[:-1]) | (halves[1:] != halves[:-1])
    out = np.empty(len(docs), bool)
    out[order] = sorted_ == sorted_[np.flatnonzero(new)][np.cumsum(new) - 1]
    return out


def _shared(docs: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which entries have a key that occurs in several documents."""
    order = np.argsort(key, kind="stable")
    bounds = group_bounds(key[order])[:-1]
    several = np.minimum.reduceat(docs[order], bounds) < np.maximum.reduceat(docs[order], bounds)
    out = np.empty(len(docs), bool)
    out[order] = np.repeat(several, np.diff(np.append(bounds, len(docs))))
    return out


def _compared(parts: int):
    """Settle equal contexts; ask for the texts of those that may repeat in part."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for table in whole_groups(batches, "part"):
            number = table["part"].to_numpy()
            bounds = group_bounds(number)
            for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                rows = table.slice(s, e - s)
                docs = _unpacked(rows, "docs", np.int64)
                starts, sizes = _unpacked(rows, "starts", np.int32), _unpacked(rows, "sizes", np.int32)
                if not len(docs):
                    continue
                if number[s] < 0:
                    found.append((docs, starts, sizes, np.full(len(docs), -1)))
                    continue
                keys = _unpacked(rows, "keys", _KEYS)
                first = _firsts(docs, keys)
                rest = np.flatnonzero(first)
                found.append((docs[~first], starts[~first], sizes[~first], np.full(len(docs) - len(rest), -1)))
                for side in ("left", "right"):
                    some = rest[_shared(docs[rest], keys[side][rest])]
                    found.append((docs[some], starts[some], sizes[some], keys[side][some].astype(np.int64)))
        if found:
            docs, starts, sizes, owner = map(np.concatenate, zip(*found))
            yield _rows((docs % parts).astype(np.int32),
                        dict(docs=docs, starts=starts, sizes=sizes, owners=owner))
    return compared


def _bytes_of(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Doc ids in ascending order, the end offsets of their texts (from 0), and all bytes."""
    rows = rows.select(["doc_id", "text"]).combine_chunks()
    rows = rows.take(pa.array(np.argsort(rows["doc_id"].to_numpy(), kind="stable")))
    whole = list(text_slices(rows["text"], 1 << 62))
    if not whole:
        return np.empty(0, np.int64), np.zeros(1, np.int64), np.empty(0, np.uint8)
    return rows["doc_id"].to_numpy(), whole[0].offsets, whole[0].data


def _pieces(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of ``data``, one after another."""
    ends = np.cumsum(sizes, dtype=np.int64)
    out = np.empty(int(sizes.sum()), np.uint8)
    first = 0
    while first < len(sizes):
        done = int(ends[first] - sizes[first])
        last = max(first + 1, int(np.searchsorted(ends, done + COMPARED_BYTES, "right")))
        some = slice(first, last)
        at = np.repeat(begins[some] - (ends[some] - sizes[some]), sizes[some])
        out[done:ends[last - 1]] = data[at + np.arange(done, ends[last - 1])]
        first = last
    return out


def _fetched(parts: int):
    """Add the texts of contexts that were asked for, and send them to their part."""
    def fetched(key, found: pa.Table, texts: pa.Table) -> pa.Table:
        docs = _unpacked(found, "docs", np.int64)
        starts, sizes = _unpacked(found, "starts", np.int32), _unpacked(found, "sizes", np.int32)
        half = _unpacked(found, "owners", np.int64)
        done = half < 0
        some = _united(docs[done], starts[done], sizes[done])
        settled = _rows((-1 - some[0] % parts).astype(np.int32),
                        dict(docs=some[0], starts=some[1], sizes=some[2], halves=np.zeros(len(some[0]), "u1"),
                             text=np.zeros(len(some[0]), "u1")))
        owner = (half % parts).astype(np.int32)
        order = np.flatnonzero(~done)
        order = order[np.argsort(owner[order], kind="stable")]
        docs, starts, sizes, owner = docs[order], starts[order], sizes[order], owner[order]
        ids, offsets, data = _bytes_of(texts)
        begin = offsets[np.searchsorted(ids, docs)] + starts if len(docs) else np.empty(0, np.int64)
        text = _pieces(data, begin, sizes)
        asked = _rows(owner, dict(docs=docs, starts=starts, sizes=sizes, halves=half[order].astype(np.uint32)))
        bounds = np.append(0, np.cumsum(sizes, dtype=np.int64))[group_bounds(owner)]
        pieces = [text[s:e].tobytes() for s, e in zip(bounds[:-1], bounds[1:])]
        asked = asked.append_column("text", pa.array(pieces, pa.binary()))
        return pa.Table.from_batches([settled, asked])
    return fetched


def _openings(data: np.ndarray, wanted: np.ndarray, starts: np.ndarray, owners: np.ndarray,
              length: int) -> np.ndarray:
    """Of the suffixes ``wanted``, those at which a maximal repeat may start.

    Their first ``length`` bytes occur with several owners, and the bytes before
    those occurrences differ, or a text starts there.
    """
    hashes = StringHasher(data).windows(length)[wanted]
    order = np.argsort(hashes)
    bounds = group_bounds(hashes[order])
    sizes = np.diff(bounds)
    by_group = owners[order]
    several = np.minimum.reduceat(by_group, bounds[:-1]) < np.maximum.reduceat(by_group, bounds[:-1])
    group = np.full(len(data) + 1, -1, np.int64)
    group[wanted[order]] = np.repeat(np.where(several, np.arange(len(sizes)), -1), sizes)
    # If all occurrences have the same byte before them, they are one group one byte earlier.
    before = group[wanted[order] - 1]
    before[starts[wanted[order]]] = -1
    least, most = np.minimum.reduceat(before, bounds[:-1]), np.maximum.reduceat(before, bounds[:-1])
    return wanted[order[np.repeat(several & ((least < most) | (least < 0)), sizes)]]


def _suffix_order(data: np.ndarray, left: np.ndarray, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes; with each, the length of the common prefix with the one before it."""
    width = -(-int(left[suffixes].max()) // 8) * 8
    reach = np.arange(width)
    rows = np.append(data, np.zeros(width, np.uint8))[suffixes[:, None] + reach]
    rows[reach >= left[suffixes][:, None]] = 0
    order = np.lexsort(rows.view(">u8").astype(np.uint64).T[::-1])
    suffixes, rows = suffixes[order], rows[order]
    differ = np.ones((len(rows) - 1, width + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=differ[:, :-1])
    common = np.minimum(differ.argmax(axis=1), np.minimum(left[suffixes[1:]], left[suffixes[:-1]]))
    return suffixes, np.append(0, common)


def maximal_repeats(data: np.ndarray, sizes: np.ndarray, owners: np.ndarray,
                    length: int) -> Iterator[tuple[np.ndarray, int]]:
    """Every maximal repeat of at least ``length`` bytes in short texts of several owners.

    ``data`` has the texts one after another; each has a size and an owner.
    Yields the positions of all occurrences and the repeat's length. A repeat is
    maximal if its occurrences can't all be extended by the same byte to either side.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    left = np.repeat(ends, sizes) - np.arange(len(data))
    starts = np.zeros(len(data), bool)
    starts[ends - sizes] = True
    wanted = np.flatnonzero(left >= length)
    if len(wanted) < 2:
        return
    suffixes = _openings(data, wanted, starts, np.repeat(owners, sizes)[wanted], length)
    if len(suffixes) < 2:
        return
    order, common = _suffix_order(data, left, suffixes)
    # Counts the changes of the byte before the suffix; a text's start counts as one.
    before = data[order - 1]
    changes = np.zeros(len(order), np.int64)
    changes[1:] = (before[1:] != before[:-1]) | starts[order][1:] | starts[order][:-1]
    changes = np.cumsum(changes).tolist()
    stack: list[tuple[int, int]] = []  # common prefix and first suffix of open intervals
    for i, now in enumerate(np.append(common, 0).tolist()):
        first = i - 1
        while stack and stack[-1][0] > now:
            prefix, first = stack.pop()
            if changes[i - 1] > changes[first]:
                yield order[first:i], prefix
        if now >= length and (not stack or stack[-1][0] < now):
            stack.append((now, first))


def _compared_halves(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, halves: np.ndarray, data: np.ndarray,
                     length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Spans that repeat an earlier document, from contexts that share a half.

    Contexts are taken in groups of whole halves of ``COMPARED_BYTES`` together, so
    the memory needed depends on the largest half and not on the part.
    """
    begins = np.cumsum(sizes, dtype=np.int64) - sizes
    order = np.argsort(halves, kind="stable")
    bounds = group_bounds(halves[order])
    read = np.append(0, np.cumsum(sizes[order], dtype=np.int64))[bounds]
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(read, read[first] + COMPARED_BYTES, "right")) - 1)
        some = order[bounds[first]:bounds[last]]
        inner = np.cumsum(sizes[some], dtype=np.int64) - sizes[some]
        context = np.repeat(np.arange(len(some)), sizes[some])
        for at, size in maximal_repeats(_pieces(data, begins[some], sizes[some]), sizes[some], docs[some], length):
            owner = docs[some[context[at]]]
            at = at[owner > owner.min()]
            of = context[at]
            yield docs[some[of]], (starts[some[of]] + at - inner[of]).astype(np.int32), np.full(len(at), size, np.int32)
        first = last


def _repeated(length: int, parts: int):
    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "part"):
            number = table["part"].to_numpy()
            bounds = group_bounds(number)
            for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                rows = table.slice(s, e - s)
                docs = _unpacked(rows, "docs", np.int64)
                starts, sizes = _unpacked(rows, "starts", np.int32), _unpacked(rows, "sizes", np.int32)
                if number[s] >= 0:
                    found = _compared_halves(docs, starts, sizes, _unpacked(rows, "halves", np.uint32),
                                             _unpacked(rows, "text", np.uint8), length)
                    docs, starts, sizes = map(np.concatenate, zip((docs[:0], starts[:0], sizes[:0]), *found))
                docs, starts, sizes = _united(docs, starts, sizes)
                yield _rows((docs % parts).astype(np.int32),
                            dict(docs=docs, starts=starts, sizes=sizes, owners=np.zeros(len(docs), "u1")))
    return repeated


def _whole_characters(data: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Of the bytes that stay, those of characters that stay as a whole."""
    starts = np.flatnonzero((data & 0xC0) != 0x80)
    return np.repeat(np.logical_and.reduceat(stay, starts), np.diff(np.append(starts, len(data)))) if len(data) else stay


def _cut(key, found: pa.Table, texts: pa.Table, whole_characters: bool) -> pa.Table:
    """Take the united spans out of each text of a part."""
    ids, offsets, data = _bytes_of(texts)
    docs, starts, sizes = _united(_unpacked(found, "docs", np.int64), _unpacked(found, "starts", np.int32),
                                  _unpacked(found, "sizes", np.int32))
    begin = offsets[np.searchsorted(ids, docs)] + starts if len(docs) else np.empty(0, np.int64)
    change = np.zeros(len(data) + 1, np.int8)
    change[begin] += 1
    np.subtract.at(change, begin + sizes, 1)
    stay = np.cumsum(change[:-1], dtype=np.int8) == 0
    if whole_characters:
        stay = _whole_characters(data, stay)
    kept = data[stay]
    kept_ends = np.append(0, np.cumsum(stay))[offsets].astype(np.int64)
    per_doc = np.searchsorted(docs, np.append(ids, np.iinfo(np.int64).max)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(starts.astype(np.int64)),
                                        pa.array(starts.astype(np.int64) + sizes)], ["start", "end"])
    return pa.table({
        "doc_id": pa.array(ids), "n_bytes": pa.array(np.diff(offsets)),
        "spans": pa.ListArray.from_arrays(pa.array(per_doc), spans),
        "kept": pa.Array.from_buffers(pa.large_binary(), len(ids), [
            None, pa.py_buffer(kept_ends), pa.py_buffer(np.ascontiguousarray(kept))]).cast(pa.binary()),
    })


def remove_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """Take out of each text what repeats a document of a smaller doc_id.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_bytes`` of the text in UTF-8, the removed ``spans``
    (byte offsets in the input; apart from each other, ascending) and the bytes
    ``kept``, joined. Every string of ``length`` bytes counts that also starts in
    a document with a smaller doc_id, overlapping ones too. A null text counts
    as empty; a text shorter than ``length`` is never changed. With
    ``whole_characters``, what is left of a character cut in half goes as well, so
    ``kept`` is valid UTF-8; the spans stay the same.
    """
    if not GRAM < length <= 69:
        raise ValueError(f"length must be over {GRAM} and at most 69")
    # Two parts a task keep a part small; an odd number deals regular ids evenly.
    tasks = shuffle_parts(docs.sparkSession)
    parts = 2 * tasks + 1
    texts = own_columns(docs, "doc_id", "text")
    by_doc = texts.withColumn("part", F.pmod("doc_id", F.lit(parts)).cast("int"))

    def dealt(df: DataFrame) -> DataFrame:
        return df.repartition(tasks, "part").sortWithinPartitions("part")

    contexts = dealt(texts.mapInArrow(_contexts(length, parts), _CONTEXTS))
    compared = contexts.mapInArrow(_compared(parts), _FINDINGS)
    fetched = (compared.groupBy("part").cogroup(by_doc.groupBy("part"))
               .applyInArrow(_fetched(parts), _TEXTS))
    found = dealt(fetched).mapInArrow(_repeated(length, parts), _FINDINGS)
    return found.groupBy("part").cogroup(by_doc.groupBy("part")).applyInArrow(
        lambda key, spans, rows: _cut(key, spans, rows, whole_characters), _RESULT)
