"""Prices charged compared with the list prices of the moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.asof import join_latest
from ledgerline.plans.master import decoded_with_position
from ledgerline.schemas import ORDER_ITEMS, PRODUCTS


def price_at_sale_audit(records: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per product, how its streamed lines were charged against the list price valid
    when they were sent: ``lines``, ``lines_below``, ``lines_above`` and ``shortfall``,
    the money missing on the lines below.

    A resent line counts once, when it was first sent. A price holds from the product
    record that brings it until the next one; before a product's first record, its
    lowest price in the landed ``catalogue`` holds. Lines without a list price are
    left out.
    """
    lines = (decoded_with_position(records, ORDER_ITEMS).groupBy(ORDER_ITEMS.names)
             .agg(F.min("kafka_ts").alias("kafka_ts")))
    prices = decoded_with_position(records, PRODUCTS).withColumnRenamed("price", "list_price")
    priced = join_latest(lines.select("product_id", "quantity", "price", "kafka_ts"), prices, "product_id", "kafka_ts",
                         ("kafka_partition", "kafka_offset"), ("list_price",))
    # A product has few prices, so its lines shrink to a few rows before they meet the catalogue.
    summed = priced.groupBy("product_id", "price", "list_price").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("quantity").cast("bigint")).alias("units"))
    lowest = catalogue.groupBy("product_id").agg(F.min("price").alias("lowest"))
    listed = F.coalesce("list_price", "lowest").cast("bigint")
    known = (summed.join(lowest, "product_id", "left").withColumn("listed", listed).where("listed IS NOT NULL"))
    below = F.col("price") < F.col("listed")
    return known.groupBy("product_id").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(below, F.col("n")).otherwise(0)).alias("lines_below"),
        F.sum(F.when(F.col("price") > F.col("listed"), F.col("n")).otherwise(0)).alias("lines_above"),
        F.sum(F.when(below, F.col("units") * (F.col("listed") - F.col("price"))).otherwise(0)).alias("shortfall")
    ).withColumn("product_id", F.col("product_id").cast("int"))
