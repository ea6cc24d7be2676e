"""One clean table of sales from what has landed and what the topics still hold.

The landed tables and the retained messages overlap, and both have copies. Each
sold line is kept once and gets its order's customer and day, the customer's city
and the product's category. Lines whose order is unknown or ambiguous are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.money import line_amount
from ledgerline.functions.times import parse_order_time, utc_day
from ledgerline.operators.decode import decode_topic
from ledgerline.plans.master import latest_customers, latest_products
from ledgerline.schemas import ORDER_ITEMS, ORDERS, Entity
from ledgerline.sources.tables import SalesTables


def _distinct_rows(landed: DataFrame, records: DataFrame, entity: Entity) -> DataFrame:
    """The rows of an entity that have landed or were sent, each once."""
    rows = landed.select(entity.names)
    sent = decode_topic(records, entity, ()).select(*[F.col(f.name).cast(f.dataType) for f in rows.schema.fields])
    return rows.union(sent).distinct()


def _current(latest: DataFrame, landed: DataFrame, key: str, value: str) -> DataFrame:
    """``value`` for each ``key``: that of its latest record, else the one that all landed rows share."""
    shared = (landed.groupBy(key).agg(F.min(value).alias(value), F.max(value).alias("_most"))
              .where(F.col(value) == F.col("_most")))
    both = latest.select(F.col(key).cast("long").alias(key), value, F.lit(0).alias("_order")).unionByName(
        shared.select(F.col(key).cast("long").alias(key), value, F.lit(1).alias("_order")))
    return both.groupBy(key).agg(F.min_by(value, "_order").alias(value))


def sales_lines(tables: SalesTables, records: DataFrame) -> DataFrame:
    """All distinct sold lines with their order, city and category. ``reason`` is NULL, or
    ``unknown_order`` or ``ambiguous_order`` where no or several orders have the line's id."""
    lines = _distinct_rows(tables.order_items, records, ORDER_ITEMS)
    cities = _current(latest_customers(records), tables.customers, "customer_id", "city")
    categories = _current(latest_products(records), tables.products, "product_id", "category")
    # One row for each order id, whatever shares it, so that no line is multiplied. Cities are joined
    # here: lines without a single order have no customer, and would all meet in one task.
    single = F.col("matches") == 1
    orders = (_distinct_rows(tables.orders, records, ORDERS).groupBy("order_id")
              .agg(F.count(F.lit(1)).alias("matches"), F.min("customer_id").alias("customer_id"),
                   F.min("order_date").alias("order_date"))
              .join(cities, "customer_id", "left")
              .select("order_id", "matches", F.when(single, F.col("customer_id")).alias("customer_id"),
                      F.when(single, utc_day(parse_order_time("order_date"))).alias("order_day"),
                      F.when(single, F.col("city")).alias("city")))
    reason = F.when(F.col("matches").isNull(), "unknown_order").when(F.col("matches") > 1, "ambiguous_order")
    return (lines.join(orders, "order_id", "left").join(categories, "product_id", "left")
            .select(*ORDER_ITEMS.names, "customer_id", "order_day", "city", "category", line_amount().alias("amount"),
                    reason.alias("reason")))


def build_sales_mart(spark: SparkSession, tables: SalesTables, records: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write :func:`sales_lines` below ``path``, in one pass, as two tables: ``part=sales``
    and ``part=set_aside``. Returns both as read from there; the second has the lines as they
    are and the ``reason``."""
    lines = sales_lines(tables, records)
    part = F.when(F.col("reason").isNull(), "sales").otherwise("set_aside")
    lines.withColumn("part", part).write.mode("overwrite").partitionBy("part").parquet(path)
    written = spark.read.schema(lines.schema).option("basePath", path).parquet(path)
    sales, aside = (written.where(F.col("part") == name) for name in ("sales", "set_aside"))
    return sales.drop("part", "reason"), aside.select(*ORDER_ITEMS.names, "reason")
