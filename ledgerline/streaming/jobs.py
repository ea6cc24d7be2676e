"""Streaming jobs over a folder of landed tables.

Each job streams the retained topic records in ``folder/topic_messages``
(read as an archive of Kafka records) through its query until the input is
drained, then returns the resulting table as a DataFrame. Tables and
checkpoints go to a fresh folder under the session's shared work root (see
:func:`ledgerline.session.work_root`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans import reports
from ledgerline.schemas import CUSTOMERS, ENTITIES, ORDERS, PRODUCTS
from ledgerline.session import work_root
from ledgerline.sources.publish import publish_to_folder
from ledgerline.sources.tables import SalesTables, read_landed, read_sales_tables
from ledgerline.sources.topics import RecordArchive
from ledgerline.streaming import live
from ledgerline.streaming.bounded import BoundedMinuteCounts, MissingItemsAlerts
from ledgerline.streaming.ingest import Warehouse, describe_tables, ingest_all_topics, start_topic_ingest
from ledgerline.streaming.migrate import migrate_through_topics
from ledgerline.streaming.recovery import recover_rejects

REPORTS = ("total_revenue", "revenue_by_customer", "top_products", "orders_over_time",
           "revenue_by_category", "customer_order_summary")


def topic_archive(folder: str) -> RecordArchive:
    """The retained topic records stored with the landed tables, as a single
    Parquet file or a folder of them. The stream source reads a single file
    only through a glob, hence the trailing ``*``."""
    folder = folder.rstrip("/")
    return RecordArchive(path=f"{folder}/topic_messages.parquet*", base_path=folder)


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared work root."""
    return f"{work_root(spark)}/ledgerline/{name}-{uuid.uuid4().hex[:12]}"


def _ingest_one(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    wh = Warehouse(scratch(spark, f"ingest-{topic}"))
    wh.register_catalog(spark)
    q = start_topic_ingest(spark, topic_archive(folder), topic, wh, available_now=True)
    q.awaitTermination()
    return wh.read(spark, ENTITIES[topic].table)


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "orders")


def ingest_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "order_items")


def ingest_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "customers")


def ingest_products(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_one(spark, folder, "products")


def ingest_all(spark: SparkSession, folder: str) -> DataFrame:
    """The four topics ingested together; rows and rejects per table."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    wh = Warehouse(scratch(spark, "ingest-all"))
    return ingest_all_topics(spark, topic_archive(folder), wh)


def describe_landed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the four topics into a new warehouse, then list what can be queried by name."""
    ingest_all_topics(spark, topic_archive(folder), Warehouse(scratch(spark, "described")))
    return describe_tables(spark, [e.table for e in ENTITIES.values()])


def replay_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """A complete ingest, then a second run from the earliest offset with
    fresh checkpoints appending to the same tables."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    wh = Warehouse(scratch(spark, "replay"))
    src = topic_archive(folder)
    ingest_all_topics(spark, src, wh)
    fresh = {t: f"{wh.root}/checkpoints-replay/{t}" for t in ENTITIES}
    return ingest_all_topics(spark, src, wh, checkpoints=fresh)


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The rejects table after ingesting the four topics."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    wh = Warehouse(scratch(spark, "rejects"))
    ingest_all_topics(spark, topic_archive(folder), wh)
    return wh.rejects.read(spark).select("topic", "kafka_partition", "kafka_offset",
                                         "value", "reason")


def refresh_sales_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the four topics into the tables, compute the six reports and
    write each to its own folder; returns report name, rows and folder."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = scratch(spark, "refresh")
    wh = Warehouse(f"{root}/warehouse")
    ingest_all_topics(spark, topic_archive(folder), wh)
    t = SalesTables(orders=wh.read(spark, "orders"), order_items=wh.read(spark, "order_items"),
                    customers=wh.read(spark, "customers"), products=wh.read(spark, "products"))
    built = {
        "total_revenue": reports.total_revenue(t.order_items),
        "revenue_by_customer": reports.revenue_by_customer(t.orders, t.customers, t.order_items),
        "top_products": reports.top_products(t.order_items, t.products),
        "orders_over_time": reports.orders_over_time(t.orders),
        "revenue_by_category": reports.revenue_by_category(t.order_items, t.products),
        "customer_order_summary": reports.customer_order_summary(t.customers, t.orders,
                                                                 t.order_items),
    }
    parts = []
    for name, df in built.items():
        path = f"{root}/reports/{name}"
        df.write.mode("overwrite").parquet(path)
        parts.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("report"), "rows", F.lit(path).alias("path")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _drain(q) -> None:
    q.awaitTermination()


def orders_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = scratch(spark, "orders-per-minute")
    q, result = live.orders_per_minute_stream(spark, topic_archive(folder), f"{root}/result",
                                              f"{root}/checkpoint", available_now=True)
    _drain(q)
    return result.read(spark).orderBy(F.asc_nulls_last("order_minute"))


def running_total_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch(spark, "running-total")
    q, result = live.running_total_revenue_stream(spark, topic_archive(folder), f"{root}/result",
                                                  f"{root}/checkpoint", available_now=True)
    _drain(q)
    return live.read_running_total(spark, result)


def incremental_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch(spark, "category-revenue")
    products = read_landed(spark, folder, "shop_products")
    q, result = live.incremental_revenue_by_category(
        spark, topic_archive(folder), products, f"{root}/result", f"{root}/checkpoint",
        available_now=True)
    _drain(q)
    return result.read(spark)


def dedup_orders_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch(spark, "dedup-orders")
    _drain(live.dedup_orders_stream(spark, topic_archive(folder), f"{root}/table",
                                    f"{root}/checkpoint", available_now=True))
    return live.read_appended(spark, f"{root}/table", ORDERS.schema)


def enrich_items_stream(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch(spark, "enrich-items")
    products = read_landed(spark, folder, "shop_products")
    _drain(live.enrich_items_stream(spark, topic_archive(folder), products, f"{root}/table",
                                    f"{root}/checkpoint", available_now=True))
    return live.read_appended(spark, f"{root}/table", live.ENRICHED_ITEMS)


def join_orders_items_stream(spark: SparkSession, folder: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = scratch(spark, "join-orders-items")
    _drain(live.join_orders_items_stream(spark, topic_archive(folder), f"{root}/table",
                                         f"{root}/checkpoint", available_now=True))
    return live.read_appended(spark, f"{root}/table", live.ORDER_ITEM_PAIRS)


def watermarked_minute_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = scratch(spark, "watermarked-minutes")
    _drain(live.watermarked_minute_counts_stream(spark, topic_archive(folder), f"{root}/table",
                                                 f"{root}/checkpoint", available_now=True))
    return live.read_appended(spark, f"{root}/table", live.MINUTE_COUNTS)


def _latest(spark: SparkSession, folder: str, entity) -> DataFrame:
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    root = scratch(spark, f"current-{entity.topic}")
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS db LOCATION '{root}/db'")
    q, result = live.latest_master_stream(spark, topic_archive(folder), entity, f"{root}/result",
                                          f"{root}/checkpoint", available_now=True,
                                          table=f"db.{entity.table}_current")
    _drain(q)
    return live.read_current(spark, result, entity)


def latest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The latest record of each product, kept in the table db.products_current."""
    return _latest(spark, folder, PRODUCTS)


def latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The latest record of each customer, kept in the table db.customers_current."""
    return _latest(spark, folder, CUSTOMERS)


def publish_json_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the landed orders to a folder of JSON lines; returns the messages as written there."""
    path = publish_to_folder(read_landed(spark, folder, "shop_orders"), "orders", scratch(spark, "published"))
    return spark.read.text(path).select(F.lit("orders").alias("topic"), "value")


def bounded_orders_per_minute_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per minute, of orders that arrive at most ten minutes late."""
    root = scratch(spark, "bounded-minutes")
    counts = BoundedMinuteCounts(root)
    _drain(counts.start(spark, topic_archive(folder), f"{root}/checkpoint", available_now=True))
    return counts.read(spark)


def missing_items_alerts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Orders without items sent within ten minutes of them."""
    root = scratch(spark, "missing-items")
    alerts = MissingItemsAlerts(root)
    _drain(alerts.start(spark, topic_archive(folder), f"{root}/checkpoint", available_now=True))
    return alerts.read(spark)


def recover_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the four topics, then land those rejects that a forgiving reader can read."""
    wh = Warehouse(scratch(spark, "recovery"))
    ingest_all_topics(spark, topic_archive(folder), wh)
    return recover_rejects(spark, wh)


def migrate_shop(spark: SparkSession, folder: str) -> DataFrame:
    """Move the four landed tables to an empty warehouse through new topics; counts per table."""
    root = scratch(spark, "migration")
    return migrate_through_topics(spark, read_sales_tables(spark, folder), f"{root}/topics", Warehouse(f"{root}/warehouse"))
