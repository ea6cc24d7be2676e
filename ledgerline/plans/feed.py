"""Health of the topic feed: acceptance, rejects, volume and lateness.

All of these read the retained topic records and judge each one with the same
decoders the ingest uses, in a single scan and a single JSON parse per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.times import floor_time, parse_order_time, utc_day
from ledgerline.operators.decode import accepted, classify, rejected, rejects_of_all_topics
from ledgerline.schemas import ORDERS


def _flags(records: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    judged = classify(records, None, carry)
    return judged.select("topic", "kafka_ts", *carry,
                         F.col("reason").isNull().alias("ok"), "reason")


def message_acceptance_counts(records: DataFrame) -> DataFrame:
    """Per topic: records read, accepted by the topic's decoder and rejected.
    Topics that are not entities accept nothing."""
    f = _flags(records)
    return (f.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("ok")).alias("accepted"),
                 F.count_if(~F.col("ok")).alias("rejected")))


def quarantine_rejects(records: DataFrame) -> DataFrame:
    """Every undecodable record of the four entity topics with its reason."""
    return rejects_of_all_topics(records).select(
        "topic", "kafka_partition", "kafka_offset", "value", "reason")


def reject_reasons_summary(records: DataFrame) -> DataFrame:
    """Rejected records per topic and reason with the first and last broker time."""
    rej = rejects_of_all_topics(records)
    return (rej.groupBy("topic", "reason")
            .agg(F.count(F.lit(1)).alias("rejected"),
                 F.min("kafka_ts").alias("first_ts"), F.max("kafka_ts").alias("last_ts")))


def topic_throughput_per_minute(records: DataFrame) -> DataFrame:
    """Records per topic and broker-time minute, split into accepted and
    rejected, with the payload bytes."""
    sized = records.withColumn("payload_bytes",
                               F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint"))
    f = _flags(sized, ("payload_bytes",))
    return (f.groupBy("topic", floor_time("kafka_ts", "minute").alias("minute"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("ok")).alias("accepted"),
                 F.count_if(~F.col("ok")).alias("rejected"),
                 F.sum("payload_bytes").alias("payload_bytes")))


def _timed_orders(records: DataFrame) -> DataFrame:
    mine = records.where(F.col("topic") == ORDERS.topic)
    orders = accepted(classify(mine, ORDERS), ORDERS,
                      ("kafka_partition", "kafka_offset", "kafka_ts"))
    return (orders.withColumn("order_ts", parse_order_time("order_date"))
            .where(F.col("order_ts").isNotNull()))


def order_arrival_lag(records: DataFrame) -> DataFrame:
    """Per UTC order day: records, late (over 60 s) and early (negative lag)
    records and the largest lag in seconds, lag being broker time minus order
    time."""
    t = _timed_orders(records)
    lag = (F.unix_micros("kafka_ts") - F.unix_micros("order_ts")) / F.lit(1_000_000.0)
    t = t.select(utc_day("order_ts").alias("order_day"), lag.alias("lag"))
    return (t.groupBy("order_day")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("lag") > 60).alias("late_records"),
                 F.count_if(F.col("lag") < 0).alias("early_records"),
                 F.max("lag").alias("max_lag_seconds")))


def late_order_corrections(records: DataFrame) -> DataFrame:
    """Per order minute that received late records (broker time more than 60 s
    after the minute ended): on-time and late counts, the final count and the
    last late arrival."""
    t = _timed_orders(records)
    minute = floor_time("order_ts", "minute")
    late = F.unix_micros("kafka_ts") > F.unix_micros(minute) + F.lit(120_000_000)
    t = t.select(minute.alias("order_minute"), "kafka_ts", late.alias("late"))
    out = (t.groupBy("order_minute")
           .agg(F.count_if(~F.col("late")).alias("on_time"),
                F.count_if(F.col("late")).alias("late"),
                F.count(F.lit(1)).alias("final_count"),
                F.max(F.when(F.col("late"), F.col("kafka_ts"))).alias("last_arrival")))
    return out.where(F.col("late") > 0)


__all__ = ["message_acceptance_counts", "quarantine_rejects", "reject_reasons_summary",
           "topic_throughput_per_minute", "order_arrival_lag", "late_order_corrections",
           "rejected"]


def reject_rate_alerts(records: DataFrame, max_share: float = 0.05,
                       min_records: int = 20) -> DataFrame:
    """Topic minutes (broker time) whose share of rejected records exceeds
    ``max_share``, among minutes with at least ``min_records`` records, for
    feed monitoring: topic, minute, records, rejected, reject_share."""
    per_minute = topic_throughput_per_minute(records)
    share = F.col("rejected") / F.col("records")
    return (per_minute.where((F.col("records") >= min_records) & (share > max_share))
            .select("topic", "minute", "records", "rejected", share.alias("reject_share")))
