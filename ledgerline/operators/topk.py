"""Exact top-k per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", buckets: int = 64,
                    spread: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (which must be a
    total order, e.g. ending in a unique key), ranked 1..k without gaps.

    Rows are first ranked inside (group, bucket) where the bucket is a hash of
    the ``spread`` columns, so a very large group is spread over ``buckets``
    tasks; each keeps at most k rows, and only those few candidates are ranked
    again per group. The answer is exact: a group's top k are among the top k
    of its buckets.
    """
    spread = spread or [c for c in df.columns if c not in group]
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets))
    local = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = (df.withColumn("_bucket", bucket)
                  .withColumn("_r", F.row_number().over(local))
                  .where(F.col("_r") <= k).drop("_r", "_bucket"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))
