"""Approximate answers with stated error bounds (see
:mod:`ledgerline.operators.sketches`)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.times import parse_order_time, utc_day
from ledgerline.operators.joins import items_by
from ledgerline.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters


def approx_distinct_customers_per_day(orders: DataFrame) -> DataFrame:
    """Estimated distinct ordering customers per UTC order day (within 5%)."""
    t = orders.select("customer_id", utc_day(parse_order_time("order_date")).alias("order_day"))
    return (t.where(F.col("order_day").isNotNull()).groupBy("order_day")
            .agg(approx_distinct("customer_id").cast("double").alias("customers_estimate")))


def approx_order_amount_quantiles(items: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of the amount per order id."""
    amounts = items_by(items, "order_id")
    q = amounts.agg(F.count(F.lit(1)).alias("orders"),
                    approx_quantiles("amount", [0.5, 0.9, 0.99]).alias("q"))
    return q.select("orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"))


def approx_heavy_hitter_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of the order item rows."""
    return heavy_hitters(items.select("product_id"), "product_id", min_share)


def category_units_quantile_sketch(items: DataFrame, products: DataFrame) -> DataFrame:
    """Line count, median and 95th percentile of quantity per category, over every
    item-catalogue pair.

    Lines are counted per category and quantity. These counts are small, merge by
    addition and give the quantity of the rank nearest to each percentile, also in
    categories of a few lines, where a quantile sketch may miss it by a rank."""
    sold = items.groupBy("product_id", "quantity").agg(F.count(F.lit(1)).alias("n"))
    counts = (sold.join(products.select("product_id", "category"), "product_id", "inner")
              .groupBy("category", "quantity").agg(F.sum("n").alias("n")))
    whole = Window.partitionBy("category")
    ranked = counts.select("category", "quantity", F.sum("n").over(whole).alias("lines"), "n",
                           F.sum("n").over(whole.orderBy("quantity")).alias("last"))

    def nearest(q: float) -> Column:
        wanted = F.lit(q) * F.col("lines")
        away = F.greatest(F.col("last") - F.col("n") + 1 - wanted, wanted - F.col("last"), F.lit(0.0))
        return F.min_by("quantity", F.struct(away, "quantity")).cast("int")

    return ranked.groupBy("category").agg(F.max("lines").alias("lines"), nearest(0.5).alias("q50"), nearest(0.95).alias("q95"))
