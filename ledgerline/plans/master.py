"""Master data from the customer and product streams: current rows and
price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.decode import accepted, classify
from ledgerline.schemas import CUSTOMERS, PRODUCTS, Entity

_POSITION = ("kafka_ts", "kafka_partition", "kafka_offset")


def decoded_with_position(records: DataFrame, entity: Entity) -> DataFrame:
    """Accepted rows of an entity's topic with broker time, partition and offset."""
    mine = records.where(F.col("topic") == entity.topic)
    return accepted(classify(mine, entity), entity, _POSITION)


def latest_by_key(rows: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per key with the values of its latest record: greatest
    kafka_ts, then kafka_partition, then kafka_offset. The record's kafka_ts
    becomes ``updated_ts``.

    ``max_by`` is a partial aggregate, so a key sent very often is reduced
    inside each map task before the shuffle."""
    order = F.struct(*[F.col(c) for c in _POSITION])
    payload = F.struct(*[F.col(c) for c in values], F.col("kafka_ts").alias("updated_ts"))
    return (rows.groupBy(key).agg(F.max_by(payload, order).alias("_r"))
            .select(key, *[F.col(f"_r.{c}").alias(c) for c in values + ["updated_ts"]]))


def latest_products(records: DataFrame) -> DataFrame:
    """Current catalogue: one row per product id with its latest values."""
    rows = decoded_with_position(records, PRODUCTS)
    return latest_by_key(rows, "product_id", ["product_name", "category", "price"])


def latest_customers(records: DataFrame) -> DataFrame:
    """Current customers: one row per customer id with its latest name and city."""
    rows = decoded_with_position(records, CUSTOMERS)
    return latest_by_key(rows, "customer_id", ["customer_name", "city"])


def price_periods(rows: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Periods of unchanged price per product from product records carrying
    kafka_ts, kafka_partition and kafka_offset.

    A period starts at a product's first record and wherever the price differs
    from the previous record's; re-sends at the same price extend it. Records
    are ordered only within (product, day of broker time); one summary row per
    active day carries the previous day's last price and the open period into
    the next day, so a product sent very often is spread over many tasks.
    """
    pos = F.struct(*[F.col(c) for c in _POSITION])
    step_us = bucket_seconds * 1_000_000
    r = rows.select("product_id", "price", *_POSITION,
                    F.floor(F.unix_micros("kafka_ts") / step_us).alias("_b"))
    in_bucket = Window.partitionBy("product_id", "_b").orderBy(*_POSITION)
    across = Window.partitionBy("product_id").orderBy("_b")
    r = r.withColumn("_prev", F.lag("price").over(in_bucket))
    days = (r.groupBy("product_id", "_b")
            .agg(F.max_by("price", pos).alias("_last_price"))
            .withColumn("_before", F.lag("_last_price").over(across)))
    r = r.join(days.select("product_id", "_b", "_before"), ["product_id", "_b"], "inner")
    earlier = F.when(F.col("_prev").isNotNull(), F.col("_prev")).otherwise(F.col("_before"))
    r = r.withColumn("_starts", earlier.isNull() | (earlier != F.col("price")))
    starts = r.where("_starts").select("product_id", "_b", "price", *_POSITION)
    # Per active day: its first and last period start (if any), the start
    # still open from earlier days and the first start of a later day.
    day_starts = starts.groupBy("product_id", "_b").agg(F.min(pos).alias("_first"),
                                                        F.max(pos).alias("_last_start"))
    carry = (days.select("product_id", "_b").join(day_starts, ["product_id", "_b"], "left")
             .withColumn("_carried", F.last("_last_start", ignorenulls=True).over(
                 across.rowsBetween(Window.unboundedPreceding, -1)))
             .withColumn("_later", F.first("_first", ignorenulls=True).over(
                 across.rowsBetween(1, Window.unboundedFollowing))))
    # Each start ends where the next start of its product begins: the next
    # start in the same day, else the first start of a later day.
    starts = (starts.withColumn("_next", F.lead(pos).over(in_bucket))
              .join(carry.select("product_id", "_b", "_later"), ["product_id", "_b"], "inner")
              .withColumn("_end", F.coalesce("_next", "_later")))
    # Every record belongs to the latest start at or before it.
    r = r.withColumn("_own", F.max(F.when(F.col("_starts"), pos)).over(
        in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    r = (r.join(carry.select("product_id", "_b", "_carried"), ["product_id", "_b"], "inner")
         .withColumn("_period", F.coalesce("_own", "_carried")))
    counts = r.groupBy("product_id", "_period").agg(F.count(F.lit(1)).alias("records"))
    periods = starts.select("product_id", "price", pos.alias("_period"),
                            F.col("_end.kafka_ts").alias("valid_to"))
    return (periods.join(counts, ["product_id", "_period"], "inner")
            .select("product_id", "price", F.col("_period.kafka_ts").alias("valid_from"),
                    "valid_to", "records", F.col("valid_to").isNull().alias("is_current")))


def product_price_history(records: DataFrame) -> DataFrame:
    """List-price history per product from the product stream."""
    return price_periods(decoded_with_position(records, PRODUCTS))
