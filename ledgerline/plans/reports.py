"""The six sales reports.

Each takes the landed tables as DataFrames and returns a DataFrame; none
touches storage. Reports group by names as stored, so namesakes merge, and
keep duplicate rows: copies in any table multiply through the joins exactly as
in SQL. Every measure is BIGINT; ties in the ordering are broken by the group
keys ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import line_amount
from ledgerline.functions.times import floor_time, parse_order_time
from ledgerline.operators.joins import (
    items_with_products, left_join_split, orders_with_items)


def total_revenue(items: DataFrame) -> DataFrame:
    """Sum of quantity times the line's own price over every item row.

    Items whose order or product is unknown count. One row; NULL when empty."""
    return items.agg(F.sum(line_amount()).alias("total_revenue"))


def customer_revenue_rows(orders: DataFrame, customers: DataFrame,
                          items: DataFrame) -> DataFrame:
    """Orders that have items, joined to every customer row with their id: one
    row per (order row, customer row) with the order's item sums."""
    with_items = orders_with_items(orders, items, "inner")
    return with_items.join(customers.select("customer_id", "customer_name", "city"),
                           "customer_id", "inner")


def revenue_by_customer(orders: DataFrame, customers: DataFrame,
                        items: DataFrame, sort: bool = True) -> DataFrame:
    """Distinct orders and revenue per customer name and city, over orders
    that have items and a known customer; highest revenue first.
    ``sort=False`` leaves the rows unordered for further processing."""
    rows = customer_revenue_rows(orders, customers, items)
    out = (rows.groupBy("customer_name", "city")
           .agg(F.count_distinct("order_id").alias("total_orders"),
                F.sum("amount").alias("total_revenue")))
    return out.orderBy(F.desc_nulls_last("total_revenue"), "customer_name", "city") if sort else out


def top_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold and revenue per product name and category over sold items of
    known products; most units first. Every group is returned."""
    sums = items_with_products(items, products, "product_name", "category")
    return (sums.select("product_name", "category",
                        F.col("units").alias("units_sold"), F.col("amount").alias("revenue"))
            .orderBy(F.desc_nulls_last("units_sold"), "product_name", "category"))


def orders_over_time(orders: DataFrame) -> DataFrame:
    """Order rows per minute of order time, earliest first; unreadable times
    form one group with a NULL minute, sorted last."""
    minute = floor_time(parse_order_time("order_date"), "minute")
    return (orders.groupBy(minute.alias("order_minute"))
            .agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.asc_nulls_last("order_minute")))


def revenue_by_category(items: DataFrame, products: DataFrame, sort: bool = True) -> DataFrame:
    """Revenue and units per category as stored, over sold items of known
    products; highest revenue first (unordered with ``sort=False``)."""
    sums = items_with_products(items, products, "category")
    out = sums.select("category", F.col("amount").alias("revenue"),
                      F.col("units").alias("units_sold"))
    return out.orderBy(F.desc_nulls_last("revenue"), "category") if sort else out


def customer_order_summary(customers: DataFrame, orders: DataFrame,
                           items: DataFrame) -> DataFrame:
    """Orders, units and spend for every customer name and city, customers
    without orders included (0 orders, NULL units and spend); highest spend
    first, NULLs last."""
    with_items = orders_with_items(orders, items, "left")
    rows = left_join_split(customers.select("customer_id", "customer_name", "city"),
                           with_items, "customer_id")
    return (rows.groupBy("customer_name", "city")
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.sum("units").alias("total_items"),
                 F.sum("amount").alias("total_spent"))
            .orderBy(F.desc_nulls_last("total_spent"), "customer_name", "city"))
