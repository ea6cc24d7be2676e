"""Joins of the sales tables, with the fact table summed before it is joined.

Every report multiplies rows the way plain SQL joins do: a product listed k
times counts each of its items k times, an order landed twice counts its items
twice. Sums distribute over those products, so the items can be summed per
join key *before* the join without changing any result. That turns the
largest table into one row per key before it is shuffled to the dimension,
and Spark's partial aggregation already collapses a hot key (one product may
hold a tenth of all lines) inside each map task.

Join strategy is left to the planner and adaptive execution: a side is
broadcast only when its measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``; otherwise it is a
sort-merge join whose skewed partitions AQE splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import line_amount


def items_by(items: DataFrame, *keys: str, lines: bool = False) -> DataFrame:
    """Sum the order items per key: ``units`` (quantity) and ``amount``
    (quantity times the line's price, 64-bit); ``lines`` counts rows."""
    aggs = [F.sum(F.col("quantity").cast("bigint")).alias("units"),
            F.sum(line_amount()).alias("amount")]
    if lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    return items.groupBy(*keys).agg(*aggs)


def items_with_products(items: DataFrame, products: DataFrame, *keys: str,
                        lines: bool = False) -> DataFrame:
    """Item sums per product attributes (``keys`` from the catalogue, e.g.
    ``category``), over every pair of an item and a catalogue row with its
    product_id. Items of unknown products drop out."""
    per_product = items_by(items, "product_id", lines=lines)
    catalogue = products.select("product_id", *keys)
    joined = per_product.join(catalogue, "product_id", "inner")
    aggs = [F.sum("units").alias("units"), F.sum("amount").alias("amount")]
    if lines:
        aggs.append(F.sum("lines").alias("lines"))
    return joined.groupBy(*keys).agg(*aggs)


def orders_with_items(orders: DataFrame, items: DataFrame, how: str = "inner",
                      order_cols: tuple[str, ...] = ("order_id", "customer_id"),
                      lines: bool = False) -> DataFrame:
    """One row per order row with the sums of its items (``units``,
    ``amount``). ``how='left'`` keeps orders without items, with NULL sums."""
    per_order = items_by(items, "order_id", lines=lines)
    return orders.select(*order_cols).join(per_order, "order_id", how)


def left_join_split(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left LEFT JOIN right USING (key)`` written as an inner join plus the
    left rows without a partner.

    A plain left outer join can only split skewed partitions of its left side;
    when the right side holds the hot key (one customer with a large share of
    the orders) that partition would be processed by one task. The inner join
    can be split on either side, and the unmatched rows are found with an anti
    join against the right side's distinct keys, which partial aggregation
    keeps small.
    """
    matched = left.join(right, key, "inner")
    right_keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    unmatched = left.join(right_keys, key, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)
