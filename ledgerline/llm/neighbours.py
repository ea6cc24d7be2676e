"""Approximate nearest neighbours by multiprobe p-stable hashing.

A vector's bucket in a table comes from a few random projections, cut into
cells. A query also visits buckets next to its own, in the order of how likely
they hold near vectors: by the squared distances from the query to the cell
walls in between. Distances are computed where a bucket's vectors lie; only the
nearest few of each bucket are merged and ranked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import group_bounds, own_columns, shuffle_parts, whole_groups
from ledgerline.llm.textscan import mix
from ledgerline.session import work_root

TABLES = 6
PROBES = 48
BUCKET = 1_000      # vectors that a bucket should hold on average
BLOCK = 20_000      # vectors of one bucket that a task compares at a time
SAMPLE = 5_000      # vectors on which the cells' width is fitted

_BUCKETS = "bucket long, id long, query boolean, vector binary"
_FOUND = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Hashing:
    """Random projections of all tables, their offsets and the cells' width."""

    projections: np.ndarray  # tables x hashes x dimensions
    offsets: np.ndarray      # tables x hashes, in cells
    width: float

    def cells(self, x: np.ndarray, table: int) -> np.ndarray:
        return x @ self.projections[table].T / self.width + self.offsets[table]

    def bucket(self, cells: np.ndarray, table: int) -> np.ndarray:
        key = np.full(len(cells), table + 1, np.uint64)
        for column in cells.astype(np.int64).T:
            key = mix(key * np.uint64(31) + column.view(np.uint64) if column.flags.c_contiguous
                      else key * np.uint64(31) + column.copy().view(np.uint64))
        return key.view(np.int64)


def fit_hashing(sample: np.ndarray, vectors: int) -> Hashing:
    """Choose as many projections as keep buckets at :data:`BUCKET` vectors, each with two or three cells in use."""
    hashes = max(1, round(log2(max(2.0, vectors / BUCKET)) / 1.3))
    rng = np.random.default_rng(7)
    projections = rng.standard_normal((TABLES, hashes, sample.shape[1]))
    spread = float(np.std(sample @ projections.reshape(-1, sample.shape[1]).T, axis=0).mean())
    return Hashing(projections, rng.random((TABLES, hashes)), max(2.0 * spread, 1e-9))


def probes(cells: np.ndarray, most: int) -> list[np.ndarray]:
    """The cells of one query's buckets, its own first, then others by their walls' squared distances."""
    own = np.floor(cells)
    inside = cells - own
    walls = sorted([(d * d, k, step) for k, x in enumerate(inside) for d, step in ((x, -1), (1 - x, 1))])
    out, heap = [own], [(walls[0][0], (0,))]
    while heap and len(out) < most:
        cost, chosen = heappop(heap)
        last = chosen[-1]
        if len({walls[i][1] for i in chosen}) == len(chosen):
            moved = own.copy()
            for i in chosen:
                moved[walls[i][1]] += walls[i][2]
            out.append(moved)
        if last + 1 < len(walls):
            heappush(heap, (cost + walls[last + 1][0] - walls[last][0], (*chosen[:-1], last + 1)))
            heappush(heap, (cost + walls[last + 1][0], (*chosen, last + 1)))
    return out


def _usable(dimensions: int | None = None):
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Vectors as bytes, without those that are null, zero or hold null or non-finite parts."""
        for batch in batches:
            ids, vectors = [], []
            for i, values in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                if i is None or not values.is_valid or values.values.null_count or not len(values.values):
                    continue
                x = values.values.to_numpy().astype("<f8")
                if np.isfinite(x).all() and x.any():
                    ids.append(i), vectors.append(x.tobytes())
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(vectors, pa.binary())],
                                  names=["vec_id", "vector"])
    return usable


def _dealt(hashing: Hashing, query: bool):
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.frombuffer(b"".join(batch.column("vector").to_pylist())).reshape(batch.num_rows, -1)
            for table in range(TABLES):
                cells = hashing.cells(x, table)
                if query:
                    visited = [np.array(probes(c, PROBES)) for c in cells]
                    row = np.repeat(np.arange(len(x)), [len(v) for v in visited])
                    keys = hashing.bucket(np.concatenate(visited), table)
                else:
                    row, keys = np.arange(len(x)), hashing.bucket(np.floor(cells), table)
                yield pa.record_batch([
                    pa.array(keys), batch.column("vec_id").take(pa.array(row)),
                    pa.array(np.full(len(row), query)), batch.column("vector").take(pa.array(row)),
                ], names=["bucket", "id", "query", "vector"])
    return dealt


def _nearest(k: int):
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            bounds = group_bounds(table["block"].to_numpy())
            ids, query = table["id"].to_numpy(), table["query"].to_numpy()
            vectors = table["vector"].combine_chunks()
            for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                asks = query[s:e]
                if asks.all() or not asks.any():
                    continue
                x = np.frombuffer(b"".join(vectors.slice(s, e - s).to_pylist())).reshape(e - s, -1)
                held, of = x[~asks], ids[s:e][~asks]
                found = []
                for q, i in zip(x[asks], ids[s:e][asks].tolist()):
                    far = np.sqrt(((held - q) ** 2).sum(axis=1))
                    best = np.lexsort((of, far))[:k]
                    found.append((np.full(len(best), i), of[best], far[best]))
                columns = map(np.concatenate, zip(*found))
                yield pa.record_batch([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])
    return nearest


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors found for each vector that meets the condition ``queries``.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``, an array of one
    length; other columns are ignored. Nearness is the Euclidean distance in
    double precision, ties go to the smaller ``vec_id``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the distance. Vectors that are null,
    zero or hold null or non-finite numbers take no part.

    Equal vectors are searched once, and of a group of them only the ``k + 1``
    smallest ids can be among anyone's nearest.
    """
    spark = vectors.sparkSession
    work_root(spark)
    usable = own_columns(vectors, "vec_id", "embedding").mapInArrow(_usable(), "vec_id long, vector binary").checkpoint()
    n = usable.count()
    sample = [np.frombuffer(r.vector) for r in
              usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(1e6 * min(1.0, SAMPLE / max(n, 1))))
              .select("vector").limit(2 * SAMPLE).collect()]
    if not sample:
        sample = [np.frombuffer(r.vector) for r in usable.select("vector").limit(100).collect()] or [np.ones(1)]
    hashing = fit_hashing(np.array(sample), n)

    same = Window.partitionBy("vector").orderBy("vec_id")
    members = usable.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).drop("place")
    asked = usable.where(queries).groupBy("vector").agg(F.min("vec_id").alias("vec_id")).select("vec_id", "vector")
    dealt = (members.mapInArrow(_dealt(hashing, False), _BUCKETS)
             .withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(1 << 20))))
    # A bucket over the size of a block is compared in several blocks, to each of which its queries go.
    large = (dealt.groupBy("bucket").agg(F.ceil(F.count("*") / F.lit(BLOCK)).alias("blocks")).where("blocks > 1"))
    held = (dealt.join(large, "bucket", "left")
            .withColumn("part", F.col("salt") % F.coalesce("blocks", F.lit(1))).drop("salt", "blocks"))
    asking = (asked.mapInArrow(_dealt(hashing, True), _BUCKETS).join(large, "bucket", "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))).drop("blocks"))
    found = (held.unionByName(asking)
             .select(F.xxhash64("bucket", "part").alias("block"), "id", "query", "vector")
             .repartition(shuffle_parts(spark), "block").sortWithinPartitions("block")
             .mapInArrow(_nearest(k + 1), _FOUND).distinct())

    by_score = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k + 1).drop("rank")
    # Back to every query of a group of equal ones, each without itself.
    each = (usable.where(queries).select(F.col("vec_id").alias("own"), "vector")
            .join(asked.select(F.col("vec_id").alias("query_id"), "vector"), "vector").select("own", "query_id"))
    return (found.join(each, "query_id").where("own <> vec_id")
            .select(F.col("own").alias("query_id"), "vec_id", "score")
            .withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
