"""Gap-based sessions per key, spread over time buckets.

A session of a key ends when the next event of that key comes more than
``gap`` after the previous one. The usual window over the whole key would put
a very active key (one customer with a large share of all orders) in one
task. Here events are ordered only within (key, time bucket); the
per-bucket summaries (first and last time, last session start), one row per
active bucket, are ordered per key to carry an open session into the next
bucket. A session is identified by its start time, so sessions that cross
a bucket boundary come together again in the final grouping.

Range frames make events at the same instant always share their session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int,
               bucket_seconds: int = 3_600) -> DataFrame:
    """Add ``session_start`` (the timestamp of the session's first event) to
    events with a timestamp ``ts``; events without one are dropped. Events
    exactly ``gap_seconds`` apart stay together."""
    gap_us = gap_seconds * 1_000_000
    step_us = bucket_seconds * 1_000_000
    e = (events.withColumn("_us", F.unix_micros(F.col(ts))).where(F.col("_us").isNotNull())
         .withColumn("_b", F.floor(F.col("_us") / step_us)))
    in_bucket = Window.partitionBy(key, "_b").orderBy("_us")
    # The latest strictly earlier time in the bucket (equal times share it).
    e = e.withColumn("_prev", F.max("_us").over(in_bucket.rangeBetween(Window.unboundedPreceding, -1)))
    inner_start = F.col("_prev").isNotNull() & (F.col("_us") - F.col("_prev") > gap_us)
    summary = (e.groupBy(key, "_b")
               .agg(F.min("_us").alias("_first"), F.max("_us").alias("_last"),
                    F.max(F.when(inner_start, F.col("_us"))).alias("_last_inner_start")))
    across = Window.partitionBy(key).orderBy("_b")
    prev_last = F.lag("_last").over(across)
    summary = summary.withColumn(
        "_first_starts", prev_last.isNull() | (F.col("_first") - prev_last > gap_us))
    summary = summary.withColumn(
        "_bucket_last_start",
        F.coalesce(F.col("_last_inner_start"), F.when(F.col("_first_starts"), F.col("_first"))))
    summary = summary.withColumn(
        "_carried", F.last("_bucket_last_start", ignorenulls=True).over(
            across.rowsBetween(Window.unboundedPreceding, -1)))
    e = e.join(summary.select(key, "_b", "_first_starts", "_carried"), [key, "_b"], "inner")
    starts = F.when(F.col("_prev").isNull(), F.col("_first_starts")).otherwise(
        F.col("_us") - F.col("_prev") > gap_us)
    latest_start = F.max(F.when(starts, F.col("_us"))).over(
        in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    e = e.withColumn("session_start", F.timestamp_micros(F.coalesce(latest_start, F.col("_carried"))))
    return e.drop("_us", "_b", "_prev", "_first_starts", "_carried")
