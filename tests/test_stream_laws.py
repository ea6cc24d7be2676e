"""Each streaming job, drained over the retained records, equals its batch
counterpart computed over the decoded rows."""

from pyspark.sql import functions as F

from ledgerline.operators.decode import decode_topic
from ledgerline.plans import master, reports
from ledgerline.schemas import ORDER_ITEMS, ORDERS
from ledgerline.sources.tables import read_landed, read_topic_records
from ledgerline.streaming import jobs as streams
from tests.sqlcheck import rows


def _decoded(spark, folder, entity):
    return decode_topic(read_topic_records(spark, folder), entity, ())


def _same(a, b):
    return sorted(map(repr, rows(a.collect()))) == sorted(map(repr, rows(b.collect())))


def test_ingest_tables_hold_the_decoded_rows(spark, small):
    for entity, job in ((ORDERS, streams.ingest_orders), (ORDER_ITEMS, streams.ingest_order_items)):
        assert _same(job(spark, small), _decoded(spark, small, entity))


def test_live_minute_counts_equal_the_batch_report(spark, small):
    live = streams.orders_per_minute_stream(spark, small)
    batch = reports.orders_over_time(_decoded(spark, small, ORDERS))
    assert rows(live.collect()) == rows(batch.collect())


def test_running_total_and_category_revenue(spark, small):
    items = _decoded(spark, small, ORDER_ITEMS)
    assert rows(streams.running_total_revenue_stream(spark, small).collect()) == [
        (rows(reports.total_revenue(items).collect())[0][0], items.count())]
    products = read_landed(spark, small, "shop_products")
    assert _same(streams.incremental_revenue_by_category(spark, small),
                 reports.revenue_by_category(items, products, sort=False))


def test_dedup_enrich_and_join_streams(spark, small):
    orders = _decoded(spark, small, ORDERS)
    items = _decoded(spark, small, ORDER_ITEMS)
    firsts = streams.dedup_orders_stream(spark, small)
    assert firsts.count() == orders.select("order_id").distinct().count()
    assert firsts.join(orders, ["order_id", "customer_id", "order_date"], "left_anti").count() == 0
    products = read_landed(spark, small, "shop_products")
    enriched = items.join(products.select("product_id", "product_name", "category"), "product_id") \
        .select(*ORDER_ITEMS.names, "product_name", "category")
    assert _same(streams.enrich_items_stream(spark, small), enriched)
    pairs = orders.join(items.withColumnRenamed("order_id", "oid"), F.col("order_id") == F.col("oid")) \
        .select("order_id", "customer_id", "order_date", "order_item_id", "product_id", "quantity", "price")
    assert _same(streams.join_orders_items_stream(spark, small), pairs)


def test_current_master_data_equals_the_batch_latest(spark, small):
    records = read_topic_records(spark, small)
    assert _same(streams.latest_products(spark, small), master.latest_products(records))
    assert _same(streams.latest_customers(spark, small), master.latest_customers(records))
