"""Web archives (WARC): a writer with revisit records and a splittable reader.

Each record is a gzip member of its own. A reading task gets a byte range of a
file. It looks for the magic bytes of a member, accepts a place if a WARC header
can be decoded there, and from there on reads the records that start in its
range, the last one to its end beyond it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import own_columns, shuffle_parts
from ledgerline.llm.shared_files import new_file, new_folder, open_store
from ledgerline.session import work_root

LEAST_REVISITED = 1_000   # bytes of payload
SPLIT = 16 << 20
_CHUNK = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary, intact boolean")


def _member(page: dict) -> bytes:
    """A page's record as a gzip member; a revisit has the headers of its payload only."""
    revisit = page["refers_to"] is not None
    body = _HTTP + (b"" if revisit else page["payload"])
    head = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{page['page_id']}>"),
            ("WARC-Date", "1970-01-01T00:00:00Z"), ("Content-Type", "application/http;msgtype=response"),
            ("WARC-Payload-Digest", f"sha1:{page['digest']}"), ("X-Payload-Length", str(page["size"]))]
    if page["url"] is not None:
        head.append(("WARC-Target-URI", re.sub(r"[\r\n]", "", page["url"])))
    if revisit:
        head += [("WARC-Refers-To", f"<urn:page:{page['refers_to']}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head.append(("Content-Length", str(len(body))))
    lines = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in head) + "\r\n"
    return gzip.compress(lines.encode() + body + b"\r\n\r\n", 5, mtime=0)


def _written(folder: str):
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path, uri = new_file(folder, ".warc.gz")
        size = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    member = _member(batch.slice(row, 1).to_pylist()[0])
                    out.write(member)
                    size += len(member)
        if size:
            yield pa.record_batch([pa.array([uri]), pa.array([size])], names=["file", "bytes"])
    return written


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write a record per page and return the archives: ``file`` and ``bytes``.

    ``pages`` has ``page_id`` (unique), ``url`` and ``html``; other columns are
    ignored. The payload is the html in UTF-8, empty if null. Of pages with equal
    payloads of at least 1000 bytes, that with the largest page_id is a response,
    the others revisit it. ``folder`` is a shared folder, by default a new one.
    """
    work_root(pages.sparkSession)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = (own_columns(pages, "page_id", "url", "html")
             .select("page_id", "url", payload.alias("payload"))
             .select("*", F.sha1("payload").alias("digest"), F.octet_length("payload").cast("long").alias("size")))
    repeated = (pages.where(F.col("size") >= LEAST_REVISITED).groupBy("digest")
                .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    refers_to = F.when(F.col("first") != F.col("page_id"), F.col("first"))
    return (pages.join(repeated, "digest", "left").withColumn("refers_to", refers_to).drop("first")
            .mapInArrow(_written(folder or new_folder(pages.sparkSession, "archives")), "file string, bytes long")
            .checkpoint())  # the files exist once, whatever is read later


def _record(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[:int(fields["Content-Length"])]
    revisit = fields["WARC-Type"] == "revisit"
    payload = None if revisit else body.partition(b"\r\n\r\n")[2]
    size, digest = int(fields["X-Payload-Length"]), fields["WARC-Payload-Digest"].partition(":")[2]
    stated = (size, digest)
    if not revisit:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    number = re.compile(r"<urn:page:(-?\d+)>")
    return {"page_id": int(number.match(fields["WARC-Record-ID"])[1]), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": int(number.match(fields["WARC-Refers-To"])[1]) if revisit else None,
            "payload_bytes": size, "payload_digest": digest, "payload": payload,
            "intact": None if revisit else stated == (size, digest)}


def _opens_record(data: bytes) -> bool:
    try:
        return zlib.decompressobj(31).decompress(data, 16).startswith(b"WARC/1.")
    except zlib.error:
        return False


def records_in_range(file, start: int, end: int) -> Iterator[bytes]:
    """The records of a seekable file whose gzip members start at ``start`` up to ``end``.

    A damaged member is passed over: the search goes on behind its first bytes.
    """
    file.seek(start)
    held, at = b"", start  # bytes from position ``at`` on
    while at < end:
        place = held.find(_MAGIC)
        if place < 0 or len(held) - place < 1024:
            more = file.read(_CHUNK)
            if not more and place < 0:
                return
            if more:
                cut = max(0, len(held) - 2) if place < 0 else place
                held, at = held[cut:] + more, at + cut
                continue
        held, at = held[place:], at + place
        if at >= end:
            return
        if not _opens_record(held[:4096]):
            held, at = held[1:], at + 1
            continue
        member, parts, fed, data = zlib.decompressobj(31), [], 0, held
        try:
            while True:
                parts.append(member.decompress(data))
                fed += len(data)
                if member.eof:
                    break
                data = file.read(_CHUNK)
                if not data:
                    raise zlib.error("the file ends within a record")
                held += data
        except zlib.error:
            held, at = held[1:], at + 1
            continue
        used = fed - len(member.unused_data)
        held, at = held[used:], at + used
        yield b"".join(parts)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       ("payload", pa.binary()), ("intact", pa.bool_())])
    for batch in batches:
        for part in batch.to_pylist():
            store, path = open_store(part["file"])
            rows, size = [], 0
            with store.open_input_file(path) as file:
                for data in records_in_range(file, part["start"], part["end"]):
                    rows.append(_record(data))
                    size += len(data)
                    if size > _CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)


def read_archives(archives: DataFrame, split_bytes: int = SPLIT) -> DataFrame:
    """Read archives (``file``, ``bytes``) in ranges of ``split_bytes``, one row per record.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``refers_to``, ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex) of the full
    payload, the ``payload`` and whether it is ``intact``: of the length and digest
    that its header states. Revisits have no payload, so the last two are null, and
    length and digest are those of the header.
    """
    step = F.lit(split_bytes).cast("long")
    ranges = (archives.select("file", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, step))
                              .alias("start"))
              .select("file", "start", F.least("bytes", F.col("start") + step).alias("end")))
    return ranges.repartition(shuffle_parts(archives.sparkSession), "file", "start").mapInArrow(_read, _RECORDS)
