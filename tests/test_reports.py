import datetime
import os

import pytest

from ledgerline.plans import jobs, reports
from tests.salescheck import Shop, agrees
from tests.sqlcheck import rows

# A plant nursery made up for the test: two customers of one name in one town, one
# without orders, an order without lines, an order of an unknown customer, a line of
# an unknown order and product, and a line sold below list price.
CUSTOMERS = [(31, "Ilse Brandt", "Lübeck"), (32, "Tomás Vega", "Girona"), (35, "Noor Haddad", "Leiden"),
             (38, "Ilse Brandt", "Lübeck"), (40, "Petra Novak", "Brno")]
PRODUCTS = [(701, "Quince sapling", "Trees", 38), (702, "Medlar sapling", "Trees", 44),
            (711, "Willow basket", "Tools", 17), (712, "Hand rake", "Tools", 9)]
ORDERS = [(5001, 31, "2026-03-18T10:00:00"), (5002, 32, "2026-03-18T10:00:59.999999"),
          (5003, 38, "2026-03-18T10:01:00.000001"), (5004, 35, "2026-03-18T10:01:30.500000"),
          (5005, 77, "2026-03-18T10:03:00.250000")]
ITEMS = [(1, 5001, 702, 4, 44), (2, 5001, 712, 2, 9), (3, 5002, 701, 6, 35),
         (4, 5003, 711, 5, 17), (5, 5005, 702, 1, 44), (6, 5999, 790, 3, 12)]
NURSERY = Shop(CUSTOMERS, PRODUCTS, ORDERS, ITEMS)


@pytest.fixture()
def shop(spark):
    def make(times=1, customers=CUSTOMERS, products=PRODUCTS, orders=ORDERS, items=ITEMS):
        c = spark.createDataFrame(customers * times, "customer_id int, customer_name string, city string")
        p = spark.createDataFrame(products * times,
                                  "product_id int, product_name string, category string, price int")
        o = spark.createDataFrame(orders * times, "order_id int, customer_id int, order_date string")
        i = spark.createDataFrame(items * times, "order_item_id int, order_id int, product_id int, "
                                                 "quantity int, price int")
        return c, p, o, i
    return make


def minute(m):
    return datetime.datetime(2026, 3, 18, 10, m)


def made(c, p, o, i):
    return {"total_revenue": reports.total_revenue(i), "revenue_by_customer": reports.revenue_by_customer(o, c, i),
            "top_products": reports.top_products(i, p), "revenue_by_category": reports.revenue_by_category(i, p),
            "customer_order_summary": reports.customer_order_summary(c, o, i)}


@pytest.mark.parametrize("times", [1, 2])
def test_reports_of_a_small_shop(shop, times):
    c, p, o, i = shop(times=times)
    expected = Shop(CUSTOMERS * times, PRODUCTS * times, ORDERS * times, ITEMS * times)
    for name, df in made(c, p, o, i).items():
        assert agrees(name, rows(df.collect()), expected), name
    assert rows(reports.orders_over_time(o).collect()) == [
        (minute(0), 2 * times), (minute(1), 2 * times), (minute(3), times)]


def test_some_rows_by_hand(shop):
    c, p, o, i = shop()
    assert rows(reports.total_revenue(i).collect()) == [(176 + 18 + 210 + 85 + 44 + 36,)]
    assert rows(reports.revenue_by_customer(o, c, i).collect()) == [
        ("Ilse Brandt", "Lübeck", 2, 279), ("Tomás Vega", "Girona", 1, 210)]


def test_empty_tables(shop):
    c, p, o, i = shop(customers=[], products=[], orders=[], items=[])
    assert rows(reports.total_revenue(i).collect()) == [(None,)]
    for df in (reports.revenue_by_customer(o, c, i), reports.top_products(i, p),
               reports.orders_over_time(o), reports.revenue_by_category(i, p),
               reports.customer_order_summary(c, o, i)):
        assert df.collect() == []


def test_large_line_is_exact(shop):
    c, p, o, i = shop(items=[(1, 5001, 701, 50000, 50000)])
    assert rows(reports.total_revenue(i).collect()) == [(2500000000,)]


def test_unreadable_times_form_one_group_last(shop):
    odd = [(1, 1, "2026-03-18 10:00:00"), (2, 1, "10:00:00"), (3, 1, "1773829200000"),
           (4, 1, "null"), (5, 1, ""), (6, 1, "2026-02-30T10:00:00"), (10, 1, "2026-03-18T24:00:00"),
           (11, 1, "0000-01-01"), (12, 1, "2026-03-18T10:00:00Z\n"),
           (7, 1, "2026-03-18T10:00:00+05:30"), (8, 1, "2026-03-18T10:00:00Z"), (9, 1, "2026-03-18")]
    c, p, o, i = shop(orders=odd)
    got = rows(reports.orders_over_time(o).collect())
    assert got == [(datetime.datetime(2026, 3, 18, 0, 0), 1), (datetime.datetime(2026, 3, 18, 4, 30), 1),
                   (minute(0), 1), (None, 9)]


def test_category_and_product_revenue_agree(spark, small):
    t = jobs.top_products(spark, small).groupBy().sum("revenue").collect()[0][0]
    c = jobs.revenue_by_category(spark, small).groupBy().sum("revenue").collect()[0][0]
    assert t == c


@pytest.mark.parametrize("name", ["revenue_by_customer", "top_products", "revenue_by_category",
                                  "customer_order_summary", "top_customers_per_city"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_a_plain_calculation(spark, data_root, name, folder):
    path = f"{data_root}/{folder}"
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables in the test data")
    assert agrees(name, rows(getattr(jobs, name)(spark, path).collect()), Shop.read(path))


def test_bucketed_tables_give_the_same_reports_with_fewer_shuffles(spark, small, scratch_dir):
    import contextlib
    import io

    from ledgerline.sources.tables import read_bucketed, read_sales_tables, write_bucketed
    plain = read_sales_tables(spark, small)
    write_bucketed(spark, plain, namespace="bucket_test", buckets=4, location=f"{scratch_dir}/b")
    bucketed = read_bucketed(spark, "bucket_test")

    def exchanges(df):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        return sum("Exchange hashpartitioning(order_id" in line for line in buf.getvalue().splitlines())

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a = reports.revenue_by_customer(plain.orders, plain.customers, plain.order_items)
        b = reports.revenue_by_customer(bucketed.orders, bucketed.customers, bucketed.order_items)
        assert rows(a.collect()) == rows(b.collect())
        assert exchanges(a) >= 2 and exchanges(b) == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
