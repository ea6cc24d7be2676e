"""Batch jobs over a folder of landed tables.

Each job takes a session and the folder holding the landed Parquet tables
(``shop_orders``, ``shop_order_items``, ``shop_customers``, ``shop_products``,
``topic_messages``) and returns the result DataFrame, unevaluated. The SQL
files beside this module state the same results in portable SQL and are used
to test the jobs.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import decode
from ledgerline.operators.profile import json_field_profile as profile_fields
from ledgerline.plans import (
    approximate, customers, feed, forecast, mart, master, pricing, quality, recommend, reports, sales)
from ledgerline.plans.adhoc import EXAMPLE_SQL, run_sql
from ledgerline.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ledgerline.session import work_root
from ledgerline.sources.tables import read_sales_tables
from ledgerline.sources.tables import read_topic_records as read_records
from ledgerline.sources.topics import message_text as payload_texts
from ledgerline.sources.topics import spread
from ledgerline.streaming.sinks import VersionedTable

SQL_DIR = Path(__file__).parent


def statement_sql(name: str) -> str:
    """The portable SQL stating what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def read_topic_records(spark: SparkSession, folder: str, tasks: int | None = None) -> DataFrame:
    """The retained topic records, dealt out over ``tasks`` for decoding if given."""
    return spread(read_records(spark, folder), tasks)


def _utc(spark: SparkSession) -> None:
    # Order times without an offset are UTC and minutes, hours and days are
    # UTC; the session zone only matters for formatting, so pin it.
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def total_revenue(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return reports.total_revenue(read_sales_tables(spark, folder).order_items)


def revenue_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    t = read_sales_tables(spark, folder)
    return reports.revenue_by_customer(t.orders, t.customers, t.order_items)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    t = read_sales_tables(spark, folder)
    return reports.top_products(t.order_items, t.products)


def orders_over_time(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return reports.orders_over_time(read_sales_tables(spark, folder).orders)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    t = read_sales_tables(spark, folder)
    return reports.revenue_by_category(t.order_items, t.products)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    t = read_sales_tables(spark, folder)
    return reports.customer_order_summary(t.customers, t.orders, t.order_items)


# Decoding and feed health, over the retained topic records.

def message_text(spark: SparkSession, folder: str) -> DataFrame:
    return payload_texts(read_topic_records(spark, folder))


def decode_orders(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_topic(read_topic_records(spark, folder), ORDERS)


def decode_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_topic(read_topic_records(spark, folder), ORDER_ITEMS)


def decode_customers(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_topic(read_topic_records(spark, folder), CUSTOMERS)


def decode_products(spark: SparkSession, folder: str) -> DataFrame:
    return decode.decode_topic(read_topic_records(spark, folder), PRODUCTS)


def json_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile_fields(read_topic_records(spark, folder))


def message_acceptance_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feed.message_acceptance_counts(read_topic_records(spark, folder))


def reject_reasons_summary(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return feed.reject_reasons_summary(read_topic_records(spark, folder))


def topic_throughput_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return feed.topic_throughput_per_minute(read_topic_records(spark, folder))


def order_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return feed.order_arrival_lag(read_topic_records(spark, folder))


def late_order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return feed.late_order_corrections(read_topic_records(spark, folder))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return master.product_price_history(read_topic_records(spark, folder))


# Data quality of the landed tables.

def orphan_order_items(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return quality.orphan_order_items(t.order_items, t.orders)


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return quality.orphan_orders(t.orders, t.customers)


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return quality.customers_without_orders(t.customers, t.orders)


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return quality.products_never_sold(t.products, t.order_items)


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return quality.duplicate_rows_report({
        "shop_orders": t.orders, "shop_order_items": t.order_items,
        "shop_customers": t.customers, "shop_products": t.products})


def dedup_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Replace an order-items table by a new version without exact copies; returns that version."""
    items = read_sales_tables(spark, folder).order_items.select(ORDER_ITEMS.names)
    table = VersionedTable(f"{work_root(spark)}/order-items-{uuid.uuid4().hex}", items.schema)
    table.replace(spark, items)
    quality.rewrite_without_copies(spark, table)
    return table.read(spark)


def namesake_customers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.namesake_customers(read_sales_tables(spark, folder).customers)


def conflicting_master_data(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return quality.conflicting_master_data(t.customers, t.products)


def price_deviation_by_product(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return quality.price_deviation_by_product(t.order_items, t.products)


# Sales analytics.

def product_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    t = read_sales_tables(spark, folder)
    return sales.product_daily_sales(t.order_items, t.orders)


def revenue_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return sales.revenue_by_city(t.orders, t.customers, t.order_items)


def revenue_per_day(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    t = read_sales_tables(spark, folder)
    return sales.revenue_per_day(t.order_items, t.orders)


def revenue_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    t = read_sales_tables(spark, folder)
    return sales.revenue_per_minute(t.order_items, t.orders)


def order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sales.order_totals(read_sales_tables(spark, folder).order_items)


def average_order_value_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return sales.average_order_value_by_city(t.orders, t.customers, t.order_items)


def top_10_products_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_10_products_by_revenue(read_sales_tables(spark, folder).order_items)


def top_customers_per_city(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return sales.top_customers_per_city(t.orders, t.customers, t.order_items)


def category_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return sales.category_revenue_share(t.order_items, t.products)


def revenue_rollup_city_category(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return sales.revenue_rollup_city_category(t.orders, t.customers, t.order_items, t.products)


def cumulative_revenue_by_day(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    t = read_sales_tables(spark, folder)
    return sales.cumulative_revenue_by_day(t.order_items, t.orders)


def units_per_order_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return sales.units_per_order_histogram(read_sales_tables(spark, folder).order_items)


def basket_product_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return sales.basket_product_pairs(read_sales_tables(spark, folder).order_items)


def hourly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    t = read_sales_tables(spark, folder)
    return sales.hourly_revenue_by_category(t.order_items, t.orders, t.products)


def sliding_window_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return sales.sliding_window_order_counts(read_sales_tables(spark, folder).orders)


# Customer analytics.

def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    t = read_sales_tables(spark, folder)
    return customers.customer_lifetime_value(t.orders, t.order_items)


def repeat_customer_rate_by_city(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return customers.repeat_customer_rate_by_city(t.orders, t.customers)


def weekly_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return customers.weekly_cohort_retention(read_sales_tables(spark, folder).orders)


def new_vs_returning_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return customers.new_vs_returning_customers_daily(read_sales_tables(spark, folder).orders)


def sessionize_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return customers.sessionize_customer_orders(read_sales_tables(spark, folder).orders)


def customer_rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    t = read_sales_tables(spark, folder)
    return customers.customer_rfm_segments(t.orders, t.order_items)


def daily_order_forecast(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return forecast.daily_order_forecast(read_sales_tables(spark, folder).orders)


# Approximate answers.

def approx_distinct_customers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return approximate.approx_distinct_customers_per_day(read_sales_tables(spark, folder).orders)


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_order_amount_quantiles(read_sales_tables(spark, folder).order_items)


def approx_heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_heavy_hitter_products(read_sales_tables(spark, folder).order_items)


def category_units_quantile_sketch(spark: SparkSession, folder: str) -> DataFrame:
    t = read_sales_tables(spark, folder)
    return approximate.category_units_quantile_sketch(t.order_items, t.products)


# Ad-hoc SQL.

def adhoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The example analyst query, with its parameter bound by Spark."""
    return run_sql(spark, read_sales_tables(spark, folder), EXAMPLE_SQL, {"min_quantity": 2})


def normalize_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return sales.normalize_order_dates(read_sales_tables(spark, folder).orders)


def reject_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    return feed.reject_rate_alerts(read_topic_records(spark, folder))


def category_revenue_share_by_day(spark: SparkSession, folder: str) -> DataFrame:
    _utc(spark)
    t = read_sales_tables(spark, folder)
    return sales.category_revenue_share_by_day(t.order_items, t.orders, t.products)


def price_at_sale_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed lines against the list prices of the moment they were sold."""
    return pricing.price_at_sale_audit(read_topic_records(spark, folder), read_sales_tables(spark, folder).products)


def customer_churn_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Customers silent for over three times their usual gap between orders."""
    return customers.customer_churn_flags(read_sales_tables(spark, folder).orders)


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """Five products for each customer that it hasn't bought yet."""
    t = read_sales_tables(spark, folder)
    return recommend.recommend_products(t.orders, t.order_items, t.products)


def build_sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """The clean sales table; lines without a single order are written beside it."""
    sold, _ = mart.build_sales_mart(spark, read_sales_tables(spark, folder), read_topic_records(spark, folder),
                                    f"{work_root(spark)}/sales-mart-{uuid.uuid4().hex}")
    return sold
