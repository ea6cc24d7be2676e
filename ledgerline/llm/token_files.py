"""Token ids as flat binary files with document offsets.

A part consists of three files without headers, all little-endian:

* ``.ids``: the ids of its documents one after another, as unsigned integers of
  2 bytes if the vocabulary allows, else 4;
* ``.offsets``: where each document starts in the part, and the part's end, as
  unsigned 64-bit integers;
* ``.docs``: the doc_id of each document, as signed 64-bit integers.

Parts hold ascending ranges of doc_id. The table of parts tells where each part
starts among all ids, from a prefix sum over the parts' sizes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import own_columns, shuffle_parts
from ledgerline.llm.segments import SLICE_BYTES, SegmentCache, split_at_spaces, spread
from ledgerline.llm.shared_files import new_file, new_folder, open_store
from ledgerline.llm.textscan import text_slices
from ledgerline.session import work_root

END_ID = 2
# White space of Unicode, and what only some libraries take for it.
_WHITE = r"\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
READ_IDS = 1 << 22  # ids read at a time

_PART = "first_doc long, n_docs long, n_ids long, width int, file string"
_DOCS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class _Encoder:
    """A byte-level tokenizer that splits before a space and what isn't white space.

    That split never depends on what lies on its other side, so each distinct
    segment is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self._tokenizer.get_vocab_size() <= 1 << 16 else 4
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # Ids of tokens that begin with a space.
        self._opens = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._opens[[i for token, i in self._tokenizer.get_vocab().items() if token.startswith("Ġ")]] = True
        self._inner = SegmentCache(self._words)
        # Texts with other white space beside a space, or with added tokens, are cut with more care.
        self._unsafe = "|".join([f" [{_WHITE}]", " $", *map(re.escape, self._added)])

    def _words(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it."""
        plain = [w for w in words if w and " " not in w]
        joined = self._library([" " + " ".join(plain)])[0] if plain else b""
        ends = np.append(np.flatnonzero(self._opens[np.frombuffer(joined, "<u4")]) * 4, len(joined)).tolist()
        if len(ends) != len(plain) + 1:
            return self._library([" " + w for w in words])
        found = dict(zip(plain, (joined[s:e] for s, e in zip(ends[:-1], ends[1:]))))
        odd = [w for w in words if w not in found]
        found.update(zip(odd, self._library([" " + w for w in odd])))
        return [found[w] for w in words]

    def _library(self, texts: list[str]) -> list[bytes]:
        codes = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(c.ids, "<u4").tobytes() for c in codes]

    def _split(self, text: str) -> list[str]:
        if any(token in text for token in self._added):
            return [text]
        first, *rest = re.split(r"(?= \S)", text)
        return [first, *(s[1:] for s in rest)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each with the end id, and where each text's ids start."""
        segments, starts = split_at_spaces(texts, self._unsafe, self._split)
        # A text's first segment has no space before it.
        opening = segments.take(pa.array(starts[:-1])).to_pylist()
        segments = segments.dictionary_encode()
        pool = self._inner(segments.dictionary.to_numpy(zero_copy_only=False).tolist())
        row = np.arange(len(texts))
        codes = np.empty(len(segments) + len(texts), np.int64)
        codes[np.arange(len(segments)) + np.repeat(row, np.diff(starts))] = segments.indices.to_numpy()
        codes[starts[:-1] + row] = len(pool) + row
        codes[starts[1:] + row] = len(pool) + len(row)
        pool = pool + self._library(opening) + [np.array([END_ID], "<u4").tobytes()]
        return spread(pool, codes, starts + np.append(row, len(row)))


@lru_cache(maxsize=2)
def _encoder(path: str) -> _Encoder:
    return _Encoder(path)


def _written(folder: str, tokenizer_path: str):
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        store, path, uri = new_file(folder, "")
        docs, sizes = [], []
        with store.open_output_stream(path + ".ids") as out:
            for batch in batches:
                texts = batch.column("text").fill_null("")
                for part in text_slices(texts, SLICE_BYTES):
                    ids, starts = encoder.encode(texts.slice(part.first, part.last - part.first))
                    out.write(ids.astype(f"<u{encoder.width}"))
                    sizes.append(np.diff(starts))
                docs.append(batch.column("doc_id").to_numpy())
        if not sizes:
            return
        docs, sizes = np.concatenate(docs), np.concatenate(sizes)
        offsets = np.append(0, np.cumsum(sizes))
        for suffix, data in ((".offsets", offsets.astype("<u8")), (".docs", docs.astype("<i8"))):
            with store.open_output_stream(path + suffix) as out:
                out.write(data)
        yield pa.record_batch([pa.array([x]) for x in (int(docs[0]), len(docs), int(offsets[-1]))]
                              + [pa.array([encoder.width], pa.int32()), pa.array([uri])],
                              names=["first_doc", "n_docs", "n_ids", "width", "file"])
    return written


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str | None = None) -> DataFrame:
    """Tokenize every text into binary parts, in ascending order of doc_id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null or
    empty text has just the end id. ``tokenizer_path`` names a byte-level
    tokenizer file that exists on every machine; ``folder`` is a shared folder,
    by default a new one below ``spark.checkpoint.dir``. Returns the table of
    parts: ``first_doc``, ``n_docs``, ``n_ids``, ``width`` of an id in bytes,
    ``file`` (without suffix) and ``start``, the number of ids in all parts
    before. An empty table gives no parts.
    """
    spark = docs.sparkSession
    work_root(spark)
    folder = folder or new_folder(spark, "tokens")
    parts = (own_columns(docs, "doc_id", "text")
             .repartitionByRange(shuffle_parts(spark), "doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(_written(folder, tokenizer_path), _PART)
             .checkpoint())  # the files exist once, whatever is read later
    # One row per part, not per document.
    before = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _mapped(uri: str, dtype) -> np.ndarray:
    """A file's numbers: mapped into memory where the store is local, else read."""
    store, path = open_store(uri)
    if isinstance(store, pa.fs.LocalFileSystem):
        return np.memmap(path, dtype, "r") if store.get_file_info(path).size else np.empty(0, dtype)
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


def _documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            ids = _mapped(part["file"] + ".ids", f"<u{part['width']}")
            offsets = _mapped(part["file"] + ".offsets", "<u8").astype(np.int64)
            docs = _mapped(part["file"] + ".docs", "<i8")
            sums = np.empty(len(docs), np.int64)
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_IDS, "right")) - 1)
                some = memoryview(ids[offsets[first]:offsets[last]].astype("<u4")).cast("B")
                ends = ((offsets[first:last + 1] - offsets[first]) * 4).tolist()
                sums[first:last] = [crc32(some[s:e]) for s, e in zip(ends[:-1], ends[1:])]
                first = last
            yield pa.record_batch([
                pa.array(np.array(docs)), pa.array(offsets[:-1] + part["start"]), pa.array(np.diff(offsets)),
                pa.array(sums)], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(parts: DataFrame) -> DataFrame:
    """List the documents in the files of :func:`write_token_files`.

    Returns ``doc_id``, ``start`` (the number of ids in all documents before),
    ``n_tokens`` and ``ids_crc32`` of the ids as unsigned 32-bit integers.
    """
    return (parts.select("file", "width", "start").repartition(shuffle_parts(parts.sparkSession), "file")
            .mapInArrow(_documents_of, _DOCS))
