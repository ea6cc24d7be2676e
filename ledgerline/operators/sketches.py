"""Approximate aggregates with stated error bounds.

All of them are Spark's mergeable partial aggregates: each task builds a
small sketch of its rows and only sketches are shuffled, so a hot key or a
large group costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation. Estimates then lie within about
# three standard deviations (3%) with overwhelming probability, inside a 5%
# bound.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: the rank error is at most 1/accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct(col: str | Column) -> Column:
    """Estimated number of distinct non-null values (HyperLogLog++)."""
    return F.approx_count_distinct(col, DISTINCT_RSD)


def approx_quantiles(col: str | Column, qs: list[float]) -> Column:
    """Values of the data whose ranks are within ``1/QUANTILE_ACCURACY`` of the
    requested quantiles (Greenwald-Khanna sketch)."""
    return F.percentile_approx(col, qs, QUANTILE_ACCURACY)


def heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows, with their counts and shares.

    The counts are combined map-side per task, so the shuffle carries at most
    one row per key and task, and the total is summed from those counts, so
    the data is read once.
    Counts are exact, which is within any error bound."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    return (counts.withColumn("n", total).where(F.col("rows") >= F.lit(min_share) * F.col("n"))
            .select(key, F.col("rows").cast("double").alias("rows_estimate"),
                    (F.col("rows") / F.col("n")).alias("share_estimate")))
