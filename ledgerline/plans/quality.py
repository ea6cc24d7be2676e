"""Data-quality checks on the landed tables.

The four tables are committed separately and fed at least once, so they hold
copies, reused ids and rows whose partner has not (or never) landed. These
jobs measure that; none of them changes what the reports count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def orphan_order_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Item rows, copies included, whose order_id matches no order row."""
    known = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return items.join(known, "order_id", "left_anti").select(
        "order_item_id", "order_id", "product_id", "quantity", "price")


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order rows, copies included, whose customer_id matches no customer row."""
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return orders.join(known, "customer_id", "left_anti").select(
        "order_id", "customer_id", "order_date")


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customer ids that never ordered, with how many customer rows carry each."""
    counts = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("customer_rows"))
    ordering = orders.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return counts.join(ordering, "customer_id", "left_anti")


def products_never_sold(products: DataFrame, items: DataFrame) -> DataFrame:
    """Catalogue product ids no item refers to, with their row count and price range."""
    listed = (products.groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("product_rows"),
                   F.min("price").alias("min_price"), F.max("price").alias("max_price")))
    sold = items.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return listed.join(sold, "product_id", "left_anti")


def duplicate_profile(table: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows, copies, distinct first-column ids and ids that
    occur in two or more distinct rows, for one table."""
    cols = table.columns
    id_col = cols[0]
    distinct_rows = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    per_id = distinct_rows.groupBy(id_col).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
    rows, versions = (F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "versions"))
    return per_id.agg(rows.alias("rows"), versions.alias("distinct_rows"), (rows - versions).alias("copy_rows"),
                      F.count(F.lit(1)).alias("distinct_ids"),
                      F.count_if(F.col("versions") >= 2).alias("conflicting_ids")).select(
        F.lit(name).alias("table_name"), "*")


def duplicate_rows_report(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`duplicate_profile` for each named table, one row per table."""
    parts = [duplicate_profile(df, name) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_order_items(items: DataFrame) -> DataFrame:
    """Order items without exact copies; lines that only share an id are kept."""
    return items.select("order_item_id", "order_id", "product_id", "quantity", "price").distinct()


def rewrite_without_copies(spark, table) -> int:
    """Replace the content of a versioned order-items table by its rows
    without exact copies, as a new version; returns the version written."""
    return table.replace(spark, dedup_order_items(table.read(spark)))


def namesake_customers(customers: DataFrame) -> DataFrame:
    """Customer names (with city) shared by two or more customer ids, with the
    ids in ascending order."""
    ids = customers.select("customer_name", "city", "customer_id").distinct()
    return (ids.groupBy("customer_name", "city")
            .agg(F.count("customer_id").alias("customer_count"),
                 F.array_sort(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("customer_count") >= 2))


def _conflicts(df: DataFrame, entity: str, id_col: str, attrs: list[str]) -> DataFrame:
    versions = df.groupBy(id_col, *attrs).agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(id_col)
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
            .where(F.col("versions") >= 2)
            .select(F.lit(entity).alias("entity"), F.col(id_col).cast("bigint").alias("id"),
                    "versions", "rows"))


def conflicting_master_data(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product ids landed with more than one distinct attribute set."""
    return _conflicts(customers, "customer", "customer_id", ["customer_name", "city"]).unionByName(
        _conflicts(products, "product", "product_id", ["product_name", "category", "price"]))


def price_deviation_by_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product in both tables: item price range, catalogue price range and
    the lines charged below the lowest catalogue price.

    Items are first counted per (product, price), so a hot product is a handful
    of rows by the time it meets the catalogue."""
    listed = (products.groupBy("product_id")
              .agg(F.min("price").alias("min_list_price"), F.max("price").alias("max_list_price")))
    charged = items.groupBy("product_id", "price").agg(F.count(F.lit(1)).alias("n"))
    joined = charged.join(listed, "product_id", "inner")
    return (joined.groupBy("product_id")
            .agg(F.sum("n").alias("lines"),
                 F.min("price").alias("min_item_price"), F.max("price").alias("max_item_price"),
                 F.min("min_list_price").alias("min_list_price"),
                 F.max("max_list_price").alias("max_list_price"),
                 F.sum(F.when(F.col("price") < F.col("min_list_price"), F.col("n"))
                       .otherwise(F.lit(0))).alias("lines_below_list"))
            .select("product_id", "lines", "min_item_price", "max_item_price",
                    "min_list_price", "max_list_price",
                    F.col("lines_below_list").cast("bigint")))
