"""As-of join: each row with the latest event of its key that isn't after it.

A window over a whole key would put a very frequent key in one task. Rows and
events are therefore ordered only within (key, time bucket); of the buckets
before, just the latest event is carried on, one row per active bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(rows: DataFrame, events: DataFrame, key: str, ts: str, ties: tuple[str, ...],
                values: tuple[str, ...], bucket_seconds: int = 3_600) -> DataFrame:
    """Add to ``rows`` the ``values`` of the latest event with the same ``key``.

    Both sides have ``key`` and the timestamp ``ts``; an event at the same instant
    counts. Of several events at one instant, the greatest by ``ties`` is the latest.
    Rows without an event get NULL; all rows are kept.
    """
    event = F.struct(ts, *ties, *values)
    bucket = F.floor(F.unix_micros(ts) / (bucket_seconds * 1_000_000)).alias("_bucket")
    both = (rows.select(key, ts, bucket, F.struct(*rows.columns).alias("_row"), F.lit(None).alias("_event"))
            .unionByName(events.select(key, ts, bucket, F.lit(None).alias("_row"), event.alias("_event"))))
    # Rows at one instant see all events of that instant.
    until_now = Window.partitionBy(key, "_bucket").orderBy(ts).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(key, "_bucket").agg(F.max("_event").alias("_event"))
               .select(key, "_bucket", F.max("_event").over(earlier).alias("_carried")))
    seen = both.withColumn("_seen", F.max("_event").over(until_now)).where(F.col("_row").isNotNull())
    latest = F.coalesce("_seen", "_carried")
    return seen.join(carried, [key, "_bucket"], "left").select(
        "_row.*", *[latest[v].alias(v) for v in values])
