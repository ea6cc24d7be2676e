"""Sales analytics beyond the six reports: time series, cities, rankings,
shares, roll-ups and baskets.

Join rules are those of the reports: inner joins count every matching
combination, so copies multiply. Items are summed per join key before they
are joined (see :mod:`ledgerline.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.money import line_amount
from ledgerline.functions.times import floor_time, parse_order_time, utc_day
from ledgerline.operators.joins import items_by, orders_with_items
from ledgerline.operators.topk import top_k_per_group
from ledgerline.plans.reports import customer_revenue_rows, revenue_by_category, revenue_by_customer


def _timed(orders: DataFrame) -> DataFrame:
    return orders.withColumn("order_ts", parse_order_time("order_date"))


def product_daily_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, revenue and lines per product id and UTC order day (NULL when
    the order time is unreadable), over every item-order pair.

    Items meet the orders on order id in one shuffle of each side; the sums
    per (product, day) are then combined map-side, so the hot product is a
    few rows per task by the time it is shuffled again."""
    days = _timed(orders).select("order_id", utc_day("order_ts").alias("order_day"))
    pairs = items.select("order_id", "product_id", "quantity", "price").join(days, "order_id", "inner")
    return (pairs.groupBy("product_id", "order_day")
            .agg(F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
                 F.sum(line_amount()).alias("revenue"), F.count(F.lit(1)).alias("lines")))


def revenue_by_city(orders: DataFrame, customers: DataFrame, items: DataFrame,
                    sort: bool = True) -> DataFrame:
    """Distinct orders and revenue per customer city; highest revenue first."""
    rows = customer_revenue_rows(orders, customers, items)
    out = (rows.groupBy("city")
           .agg(F.count_distinct("order_id").alias("total_orders"),
                F.sum("amount").alias("total_revenue")))
    return out.orderBy(F.desc_nulls_last("total_revenue"), "city") if sort else out


def average_order_value_by_city(orders: DataFrame, customers: DataFrame,
                                items: DataFrame) -> DataFrame:
    """Revenue per distinct order for each city; highest average first."""
    by_city = revenue_by_city(orders, customers, items, sort=False)
    return (by_city.withColumn("avg_order_value",
                               F.col("total_revenue").cast("double") / F.col("total_orders"))
            .orderBy(F.desc_nulls_last("avg_order_value"), "city"))


def _per_order_time(orders: DataFrame, items: DataFrame, bucket) -> DataFrame:
    with_items = orders_with_items(_timed(orders), items, "inner",
                                   ("order_id", "order_ts"), lines=True)
    return with_items.withColumn("bucket", bucket(F.col("order_ts")))


def revenue_per_day(items: DataFrame, orders: DataFrame, sort: bool = True) -> DataFrame:
    """Distinct orders, lines, units and revenue per UTC order day; NULL day
    last."""
    rows = _per_order_time(orders, items, utc_day)
    out = (rows.groupBy(F.col("bucket").alias("order_day"))
           .agg(F.count_distinct("order_id").alias("orders"), F.sum("lines").alias("lines"),
                F.sum("units").alias("units_sold"), F.sum("amount").alias("revenue")))
    return out.orderBy(F.asc_nulls_last("order_day")) if sort else out


def revenue_per_minute(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue and units per minute of order time; NULL minute last."""
    rows = _per_order_time(orders, items, lambda c: floor_time(c, "minute"))
    return (rows.groupBy(F.col("bucket").alias("order_minute"))
            .agg(F.sum("amount").alias("revenue"), F.sum("units").alias("units_sold"))
            .orderBy(F.asc_nulls_last("order_minute")))


def cumulative_revenue_by_day(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Running total of revenue over order days (readable days only).

    The running sum is a window over the daily rows, one row per calendar day,
    so its single ordered partition stays as small as the calendar."""
    daily = revenue_per_day(items, orders, sort=False).where(F.col("order_day").isNotNull())
    w = Window.orderBy("order_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("order_day", "revenue",
                        F.sum("revenue").over(w).alias("cumulative_revenue"))


def order_totals(items: DataFrame) -> DataFrame:
    """Lines, distinct products, units and amount per order id of the items."""
    return (items.groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("product_id").alias("distinct_products"),
                 F.sum(F.col("quantity").cast("bigint")).alias("units"),
                 F.sum(line_amount()).alias("amount")))


def units_per_order_histogram(items: DataFrame) -> DataFrame:
    """Orders and their amount per total units per order."""
    totals = items_by(items, "order_id")
    return (totals.groupBy("units")
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount")))


def top_10_products_by_revenue(items: DataFrame) -> DataFrame:
    """The ten product ids with the highest item revenue, ranked 1..10.

    The limit after a sort is planned as a distributed top-k: each task keeps
    its best ten and only those are merged."""
    sums = items_by(items, "product_id")
    order = [F.desc_nulls_last("amount"), F.asc("product_id")]
    best = sums.orderBy(*order).limit(10)
    w = Window.orderBy(*order)
    return best.select(F.row_number().over(w).alias("rank"), "product_id",
                       F.col("amount").alias("revenue"), F.col("units").alias("units_sold"))


def top_customers_per_city(orders: DataFrame, customers: DataFrame,
                           items: DataFrame) -> DataFrame:
    """The three highest-revenue customer names in each city."""
    by_customer = revenue_by_customer(orders, customers, items, sort=False)
    top = top_k_per_group(by_customer, ["city"],
                          [F.desc_nulls_last("total_revenue"), F.asc("customer_name")], 3,
                          spread=["customer_name"])
    return top.select("city", F.col("rank").cast("int"), "customer_name",
                      "total_orders", "total_revenue")


def category_revenue_share(items: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's share of the revenue of all categories."""
    by_cat = revenue_by_category(items, products, sort=False)
    joined = by_cat.withColumn("_total", by_cat.agg(F.sum("revenue")).scalar())
    share = F.when(F.col("_total") == 0, F.lit(None).cast("double")).otherwise(
        F.col("revenue").cast("double") / F.col("_total"))
    return joined.select("category", "revenue", share.alias("share"))


def revenue_rollup_city_category(orders: DataFrame, customers: DataFrame, items: DataFrame,
                                 products: DataFrame) -> DataFrame:
    """Revenue and units by city and category (level 0), per city (level 1)
    and in total (level 2, always present).

    Items are joined to their orders first (one shuffle of the items, on
    order id) and summed per (customer, product) with map-side combining;
    only those sums meet the catalogue and the customers."""
    pairs = items.select("order_id", "product_id", "quantity", "price").join(
        orders.select("order_id", "customer_id"), "order_id", "inner")
    per = (pairs.groupBy("customer_id", "product_id")
           .agg(F.sum(F.col("quantity").cast("bigint")).alias("units"),
                F.sum(line_amount()).alias("amount")))
    with_cat = (per.join(products.select("product_id", "category"), "product_id", "inner")
                .groupBy("customer_id", "category")
                .agg(F.sum("units").alias("units"), F.sum("amount").alias("amount")))
    with_city = with_cat.join(customers.select("customer_id", "city"), "customer_id", "inner")
    level0 = (with_city.groupBy("city", "category")
              .agg(F.sum("amount").alias("revenue"), F.sum("units").alias("units_sold")))
    level1 = level0.groupBy("city").agg(F.sum("revenue").alias("revenue"),
                                        F.sum("units_sold").alias("units_sold"))
    level2 = level0.agg(F.sum("revenue").alias("revenue"), F.sum("units_sold").alias("units_sold"))
    return (level0.select("city", "category", F.lit(0).alias("level"), "revenue", "units_sold")
            .unionByName(level1.select("city", F.lit(None).cast("string").alias("category"),
                                       F.lit(1).alias("level"), "revenue", "units_sold"))
            .unionByName(level2.select(F.lit(None).cast("string").alias("city"),
                                       F.lit(None).cast("string").alias("category"),
                                       F.lit(2).alias("level"), "revenue", "units_sold")))


def hourly_revenue_by_category(items: DataFrame, orders: DataFrame,
                               products: DataFrame) -> DataFrame:
    """Revenue and units per UTC order hour and category.

    Items are joined to their orders (one shuffle on order id) and summed per
    (hour, product) with map-side combining; the hot product is then a few
    rows when it meets the catalogue."""
    hours = _timed(orders).select("order_id", floor_time("order_ts", "hour").alias("order_hour"))
    pairs = items.select("order_id", "product_id", "quantity", "price").join(hours, "order_id", "inner")
    per = (pairs.groupBy("order_hour", "product_id")
           .agg(F.sum(F.col("quantity").cast("bigint")).alias("units"),
                F.sum(line_amount()).alias("amount")))
    joined = per.join(products.select("product_id", "category"), "product_id", "inner")
    return (joined.groupBy("order_hour", "category")
            .agg(F.sum("amount").alias("revenue"), F.sum("units").alias("units_sold")))


def sliding_window_order_counts(orders: DataFrame) -> DataFrame:
    """Order rows in 10-minute windows sliding every 5 minutes."""
    t = _timed(orders).where(F.col("order_ts").isNotNull())
    w = F.window("order_ts", "10 minutes", "5 minutes")
    return (t.groupBy(w.alias("w")).agg(F.count(F.lit(1)).alias("order_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "order_count"))


def basket_product_pairs(items: DataFrame) -> DataFrame:
    """For each pair of different products, the number of orders holding both.

    A basket is the set of distinct products of one order id. The pairs of a
    basket are its output, so the work grows with the sum of squared basket
    sizes, which is what the answer itself needs."""
    basket = items.select("order_id", "product_id").where(
        F.col("order_id").isNotNull() & F.col("product_id").isNotNull()).distinct()
    a = basket.select("order_id", F.col("product_id").alias("product_a"))
    b = basket.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def normalize_order_dates(orders: DataFrame) -> DataFrame:
    """Each order row with its parsed order time, the time rewritten in the
    producer's ISO form (UTC, six-digit fraction, dropped when zero) and
    whether it was readable. Needs a UTC session for the formatting."""
    from ledgerline.functions.times import format_iso_timestamp
    t = _timed(orders)
    return t.select("order_id", "customer_id", "order_date", "order_ts",
                    F.when(F.col("order_ts").isNotNull(), format_iso_timestamp("order_ts"))
                    .alias("order_date_iso"),
                    F.col("order_ts").isNotNull().alias("readable"))


def category_revenue_share_by_day(items: DataFrame, orders: DataFrame,
                                  products: DataFrame) -> DataFrame:
    """Each category's share of the day's categorised revenue, per readable
    UTC order day, for trend charts: order_day, category, revenue, share
    (NULL when the day's revenue is 0).

    Items meet their orders on order id and are summed per (day, product)
    map-side before the catalogue join; the day totals come from the same
    per-category sums."""
    days = _timed(orders).select("order_id", utc_day("order_ts").alias("order_day"))
    pairs = items.select("order_id", "product_id", "quantity", "price").join(days, "order_id", "inner")
    per = (pairs.where(F.col("order_day").isNotNull()).groupBy("order_day", "product_id")
           .agg(F.sum(line_amount()).alias("amount")))
    by_cat = (per.join(products.select("product_id", "category"), "product_id", "inner")
              .groupBy("order_day", "category").agg(F.sum("amount").alias("revenue")))
    totals = by_cat.groupBy("order_day").agg(F.sum("revenue").alias("_total"))
    share = F.when(F.col("_total") == 0, F.lit(None).cast("double")).otherwise(
        F.col("revenue").cast("double") / F.col("_total"))
    return by_cat.join(totals, "order_day").select("order_day", "category", "revenue",
                                                   share.alias("share"))
