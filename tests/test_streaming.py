import datetime

import pytest

from ledgerline.plans import reports
from ledgerline.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ledgerline.sources.tables import SalesTables
from ledgerline.sources.topics import RecordArchive
from ledgerline.streaming import live
from tests.streamkit import as_payloads, write_records
from tests.test_reports import CUSTOMERS as C_ROWS, ITEMS as I_ROWS, ORDERS as O_ROWS, PRODUCTS as P_ROWS
from tests.sqlcheck import rows


def publish_shop(spark, folder, orders=O_ROWS, items=I_ROWS, offset=0):
    write_records(spark, folder, "customers", as_payloads(C_ROWS, CUSTOMERS.names), offset)
    write_records(spark, folder, "products", as_payloads(P_ROWS, PRODUCTS.names), offset)
    write_records(spark, folder, "orders", as_payloads(orders, ORDERS.names), offset)
    write_records(spark, folder, "order_items", as_payloads(items, ORDER_ITEMS.names), offset)


def tables(spark, wh):
    return SalesTables(orders=wh.read(spark, "orders"), order_items=wh.read(spark, "order_items"),
                       customers=wh.read(spark, "customers"), products=wh.read(spark, "products"))


def counts(df):
    return {r.table_name: (r.rows, r.rejected) for r in df.collect()}


def test_late_order_raises_its_minute(spark, scratch_dir):
    archive = f"{scratch_dir}/topics"
    src = RecordArchive(archive, max_files_per_trigger=1)
    write_records(spark, archive, "orders", as_payloads(O_ROWS, ORDERS.names))
    result, ck = f"{scratch_dir}/result", f"{scratch_dir}/ck"
    q, table = live.orders_per_minute_stream(spark, src, result, ck, available_now=True)
    q.awaitTermination()
    first = dict(rows(table.read(spark).collect()))
    late = [(6, 1, "2026-03-18T10:00:30")]
    write_records(spark, archive, "orders", as_payloads(late, ORDERS.names), 5)
    q, table = live.orders_per_minute_stream(spark, src, result, ck, available_now=True)
    q.awaitTermination()
    second = dict(rows(table.read(spark).collect()))
    m0 = datetime.datetime(2026, 3, 18, 10, 0)
    assert first[m0] == 2 and second[m0] == 3
    assert {k: v for k, v in second.items() if k != m0} == {k: v for k, v in first.items() if k != m0}


def test_maintained_results_match_batch(spark, scratch_dir):
    archive = f"{scratch_dir}/topics"
    src = RecordArchive(archive, max_files_per_trigger=1)
    items = as_payloads(I_ROWS, ORDER_ITEMS.names)
    write_records(spark, archive, "order_items", items[:3])
    write_records(spark, archive, "order_items", items[3:] + items[:1], 3)
    products = spark.createDataFrame(P_ROWS, "product_id int, product_name string, category string, price int")
    q, res = live.incremental_revenue_by_category(spark, src, products, f"{scratch_dir}/cat",
                                                  f"{scratch_dir}/ck-cat", available_now=True)
    q.awaitTermination()
    all_items = spark.createDataFrame(I_ROWS + I_ROWS[:1], "order_item_id int, order_id int, "
                                      "product_id int, quantity int, price int")
    expected = rows(reports.revenue_by_category(all_items, products).collect())
    assert sorted(rows(res.read(spark).collect())) == sorted(expected)
    q, tot = live.running_total_revenue_stream(spark, src, f"{scratch_dir}/tot", f"{scratch_dir}/ck-tot",
                                               available_now=True)
    q.awaitTermination()
    assert rows(live.read_running_total(spark, tot).collect()) == [(569 + 176, 7)]


def test_join_and_dedup_streams(spark, scratch_dir):
    archive = f"{scratch_dir}/topics"
    src = RecordArchive(archive, max_files_per_trigger=1)
    write_records(spark, archive, "order_items", as_payloads(I_ROWS[:2], ORDER_ITEMS.names))
    write_records(spark, archive, "orders", as_payloads(O_ROWS[:1] * 2, ORDERS.names))
    write_records(spark, archive, "order_items", as_payloads(I_ROWS[2:3], ORDER_ITEMS.names), 2)
    write_records(spark, archive, "orders", as_payloads(O_ROWS[1:2], ORDERS.names), 2)
    live.join_orders_items_stream(spark, src, f"{scratch_dir}/j", f"{scratch_dir}/ck-j",
                                  available_now=True).awaitTermination()
    pairs = live.read_appended(spark, f"{scratch_dir}/j", live.ORDER_ITEM_PAIRS)
    assert pairs.count() == 2 * 2 + 1
    live.dedup_orders_stream(spark, src, f"{scratch_dir}/d", f"{scratch_dir}/ck-d",
                             available_now=True).awaitTermination()
    firsts = live.read_appended(spark, f"{scratch_dir}/d", ORDERS.schema)
    assert sorted(r.order_id for r in firsts.collect()) == [5001, 5002]


def test_current_products_keep_the_latest_record(spark, scratch_dir):
    archive = f"{scratch_dir}/topics"
    src = RecordArchive(archive, max_files_per_trigger=1)
    first = [{"product_id": 1, "product_name": "A", "category": "X", "price": 10},
             {"product_id": 2, "product_name": "B", "category": "Y", "price": 20}]
    later = [{"product_id": 1, "product_name": "A", "category": "X", "price": 12}]
    write_records(spark, archive, "products", first)
    write_records(spark, archive, "products", later, 2, ts=datetime.datetime(2026, 3, 19))
    write_records(spark, archive, "products", [first[0]], 3, ts=datetime.datetime(2026, 3, 17))
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS db LOCATION '{scratch_dir}/db'")
    q, res = live.latest_master_stream(spark, src, PRODUCTS, f"{scratch_dir}/cur", f"{scratch_dir}/ck",
                                       available_now=True, table="db.products_current")
    q.awaitTermination()
    got = {r.product_id: r.price for r in live.read_current(spark, res, PRODUCTS).collect()}
    assert got == {1: 12, 2: 20}
    assert {r.product_id: r.price for r in spark.table("db.products_current").collect()} == got


def test_rewrite_without_copies_replaces_a_version(spark, scratch_dir):
    from ledgerline.plans.quality import rewrite_without_copies
    from ledgerline.streaming.sinks import VersionedTable
    table = VersionedTable(f"{scratch_dir}/items", ORDER_ITEMS.schema)
    items = spark.createDataFrame(I_ROWS + I_ROWS[:2], ORDER_ITEMS.schema)
    table.replace(spark, items)
    assert rewrite_without_copies(spark, table) == 1
    assert sorted(rows(table.read(spark).collect())) == sorted(I_ROWS)
    rewrite_without_copies(spark, table)
    assert sorted(rows(table.read(spark).collect())) == sorted(I_ROWS)
