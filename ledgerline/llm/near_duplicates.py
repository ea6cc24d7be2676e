"""Near-duplicate documents: MinHash bands, Bayesian pruning, exact confirmation.

Two texts are linked if their sets of five-word shingles have a Jaccard
similarity of at least the threshold.

1. Every text is reduced to a fingerprint of its shingle set and one hash per
   signature band. Texts with equal sets are merged at once: one stands for all.
2. Texts that share a band are candidates. Chains of candidates make clusters;
   only clusters, never pairs, are shuffled, so a group of a million copies
   costs a million rows.
3. Within a cluster, signatures are compared batch by batch. A pair is dropped
   as soon as the posterior probability that it reaches the threshold falls
   below the miss probability; surviving pairs are confirmed on the full sets,
   unless their texts are linked already.
4. Components of the confirmed links give the groups.

A cluster heavier than a block is cut into blocks and all pairs of blocks are
compared, each as a task's work of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.batches import group_bounds, own_columns, shuffle_parts, whole_groups
from ledgerline.llm.components import connected_components
from ledgerline.llm.textscan import mix, text_shingles, text_slices
from ledgerline.session import work_root

# Bands and rows per band. At a similarity of 0.85 a pair shares no band with a
# probability of 2e-6, at 0.8 of 2e-4.
BANDS, ROWS = 28, 6
HASHES = BANDS * ROWS
BATCH = 28                # signature entries compared at a time
PAIRS = 200_000           # pairs of texts compared at a time, 50 MB of signature entries
MISS = 1e-6               # posterior probability below which a pair is dropped
BLOCK_SHINGLES = 2_000_000  # 16 MB of shingle hashes per block

_SKETCH = "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>"


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
    return seeds[:HASHES], seeds[HASHES:] | np.uint32(1)


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of minimum hashes per hash function, one column per (non-empty) shingle set."""
    flips, factors = _permutations()
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((HASHES, len(bounds) - 1), np.uint32)
    for k in range(HASHES):
        out[k] = np.minimum.reduceat((short ^ flips[k]) * factors[k], bounds[:-1])
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    weights = mix(np.arange(1, ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for part in text_slices(batch.column("text")):
            shingles, bounds = text_shingles(part)
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            ids = batch.column("doc_id").to_numpy()[part.first:part.last]
            high, low = np.zeros((2, len(sizes)), np.uint64)
            bands = np.empty((len(full), BANDS), np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                high[full] = np.add.reduceat(mix(shingles), starts)
                low[full] = np.add.reduceat(mix(~shingles), starts)
                minima = signatures(shingles, np.append(starts, len(shingles)))
                for band in range(BANDS):
                    rows = minima[band * ROWS:(band + 1) * ROWS].astype(np.uint64)
                    bands[:, band] = mix((rows * weights[:, None]).sum(axis=0, dtype=np.uint64) + np.uint64(band))
            ends = np.zeros(len(sizes) + 1, np.int32)
            np.cumsum((sizes > 0) * BANDS, out=ends[1:])
            yield pa.record_batch([
                pa.array(ids), pa.array(sizes.astype(np.int64)),
                pa.array(high.view(np.int64)), pa.array(low.view(np.int64)),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel().view(np.int64))),
            ], names=["doc_id", "n_shingles", "set_high", "set_low", "bands"])


@lru_cache(maxsize=8)
def least_matches(threshold: float, miss: float = MISS) -> np.ndarray:
    """For n compared signature entries, the fewest equal ones with which a pair stays.

    With a uniform prior, the similarity given m matches of n is distributed as
    Beta(m + 1, n - m + 1), whose tail is a binomial sum.
    """
    out = np.zeros(HASHES + 1, np.int64)
    for n in range(1, HASHES + 1):
        total = 0.0
        for m in range(n + 1):
            # P(similarity >= threshold) = P(Binomial(n + 1, threshold) <= m)
            total += comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if total >= miss:
                out[n] = m
                break
    return out


def confirmed_groups(sets: list[np.ndarray], minima: np.ndarray, percent: int,
                     side: np.ndarray | None = None) -> list[int]:
    """For each set the first one of its group, where sets of enough similarity are linked.

    ``minima`` has the signatures as columns. With ``side``, only sets of
    different sides are compared.
    """
    n = len(sets)
    group = np.arange(n)
    least = least_matches(percent / 100)
    sizes = np.array([len(s) for s in sets])
    step = max(1, PAIRS // max(n, 1))
    for first in range(0, n, step):
        rows = np.arange(first, min(first + step, n))
        later = np.arange(first + 1, n)
        if (group[rows] == group[first]).all():
            later = later[group[later] != group[first]]
        small, large = np.minimum.outer(sizes[rows], sizes[later]), np.maximum.outer(sizes[rows], sizes[later])
        open_ = ((later > rows[:, None]) & (100 * small >= percent * large)
                 & (group[later] != group[rows][:, None]))
        if side is not None:
            open_ &= side[rows][:, None] != side[later]
        i, j = np.nonzero(open_)
        i, j = rows[i], later[j]
        same = np.zeros(len(i), np.int64)
        for k in range(0, HASHES, BATCH):
            same += (minima[k:k + BATCH, i] == minima[k:k + BATCH, j]).sum(axis=0)
            stay = same >= least[min(k + BATCH, HASHES)]
            i, j, same = i[stay], j[stay], same[stay]
            if not len(i):
                break
        for at in np.argsort(-same, kind="stable"):
            old, new = group[i[at]], group[j[at]]
            if old != new:
                both = np.concatenate([sets[i[at]], sets[j[at]]])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    group[group == max(old, new)] = min(old, new)
    return group.tolist()


def _cluster_links(percent: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block_pair", 500):
            table = table.combine_chunks()
            ids, sides = table["doc_id"].to_numpy(), table["side"].to_numpy()
            sets, minima = [], []
            for part in text_slices(table["text"]):
                shingles, bounds = text_shingles(part)
                sets += np.split(shingles, bounds[1:-1])
                minima.append(signatures(shingles, bounds))
            minima = np.concatenate(minima, axis=1)
            a, b = [], []
            bounds = group_bounds(table["block_pair"].to_numpy())
            for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                # A block against itself has one side only.
                side = sides[s:e] if sides[s:e].any() else None
                roots = confirmed_groups(sets[s:e], minima[:, s:e], percent, side)
                for i, root in enumerate(roots):
                    if i != root:
                        a.append(ids[s + root]), b.append(ids[s + i])
            yield pa.record_batch([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
    return links


def near_duplicate_groups(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The near-duplicate group of every document.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``n_shingles`` (distinct five-word shingles; a shorter text is
    one shingle), ``component_id`` (the smallest doc_id reachable over links of
    at least ``percent`` per cent similarity) and ``kept`` (whether that is the
    document itself). A text that is null or has no words has no shingles and is
    linked with nothing. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = own_columns(docs, "doc_id", "text")
    work_root(spark)
    sketches = texts.mapInArrow(_sketches, _SKETCH).checkpoint()
    sets = ["n_shingles", "set_high", "set_low"]
    classes = (sketches.where("n_shingles > 0").groupBy(*sets)
               .agg(F.min(F.struct("doc_id", "bands")).alias("one"))
               .select("one.doc_id", "n_shingles", "one.bands", "set_high", "set_low"))
    banded = classes.select("doc_id", F.posexplode("bands").alias("band", "hash"))
    stars = (banded.groupBy("band", "hash").agg(F.min("doc_id").alias("a"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    clusters = connected_components(
        banded.join(stars, ["band", "hash"]).select("a", F.col("doc_id").alias("b")))

    # Clusters of more than one block are compared block by block.
    members = clusters.join(classes.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    weights = (members.groupBy("component")
               .agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = (members.join(weights, "component")
              .select("component", F.col("node").alias("doc_id"), block.alias("block"),
                      F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("doc_id", (F.col("block") > F.col("other")).cast("int").alias("side"),
                      F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
                      .alias("block_pair")))
    links = (texts.join(placed, "doc_id")
             .repartition(shuffle_parts(spark), "block_pair")
             .sortWithinPartitions("block_pair", "doc_id")
             .mapInArrow(_cluster_links(percent), "a long, b long"))
    groups = connected_components(links)

    merged = (classes.join(groups, classes.doc_id == groups.node, "left")
              .select(*sets, F.coalesce("component", "doc_id").alias("component_id")))
    return (sketches.join(merged, sets, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one document, the one of the smallest doc_id, of each near-duplicate group."""
    kept = near_duplicate_groups(docs, percent).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")
