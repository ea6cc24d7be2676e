"""Jobs on made-up tables where one customer places a third of the orders and
one product has a third of the lines, compared with their SQL statements run
in DuckDB over the same rows, or with a plain calculation."""

import datetime
import random

import duckdb
import pandas as pd
import pytest

from ledgerline.plans import reports
from tests.salescheck import Shop
from tests.sqlcheck import rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(11)
    cust = [(i, f"name{i % 40}", f"city{i % 7}") for i in range(1, 201)] + [(5, "name5", "city5")]
    prod = [(p, f"prod{p % 30}", f"cat{p % 5}", 100 + p) for p in range(1, 61)] + [(1, "prod1", "cat1", 90)]
    base = datetime.datetime(2026, 3, 1)
    orders = []
    for oid in range(1, 3001):
        cid = 1 if rng.random() < 0.34 else rng.randint(1, 230)      # 201..230 are unknown
        t = base + datetime.timedelta(minutes=rng.randint(0, 20000), microseconds=rng.randint(0, 999999))
        text = t.strftime("%Y-%m-%dT%H:%M:%S.%f") if rng.random() > 0.05 else rng.choice(["null", "", "10:00:00"])
        orders.append((oid, cid, text))
    orders += orders[:60] + [(7, 3, "2026-03-02T08:00:00")]              # copies and a reused id
    items = []
    for n in range(9000):
        pid = 1 if rng.random() < 0.34 else rng.randint(1, 70)        # 61..70 are unknown
        qty = rng.choice([1, 1, 2, 3, 0, -1, 50000]) if rng.random() < 0.1 else rng.randint(1, 3)
        items.append((n, rng.randint(1, 3100), pid, qty, rng.choice([0, 100, 50000])))
    items += items[:90]
    frames = {
        "shop_customers": pd.DataFrame(cust, columns=["customer_id", "customer_name", "city"]),
        "shop_products": pd.DataFrame(prod, columns=["product_id", "product_name", "category", "price"]),
        "shop_orders": pd.DataFrame(orders, columns=["order_id", "customer_id", "order_date"]),
        "shop_order_items": pd.DataFrame(items, columns=["order_item_id", "order_id", "product_id",
                                                         "quantity", "price"]),
    }
    schemas = {
        "shop_customers": "customer_id bigint, customer_name string, city string",
        "shop_products": "product_id bigint, product_name string, category string, price int",
        "shop_orders": "order_id bigint, customer_id bigint, order_date string",
        "shop_order_items": "order_item_id bigint, order_id bigint, product_id bigint, quantity int, price int",
    }
    dfs = {k: spark.createDataFrame(list(v.itertuples(index=False, name=None)), schemas[k])
           for k, v in frames.items()}
    con = duckdb.connect()
    for k, v in frames.items():
        con.register(k, v)
    return dfs, con, Shop(cust, prod, orders, items)
ORDERED = {"orders_over_time"}


def test_hot_customer_join_is_split_by_adaptive_execution(spark, skewed):
    import contextlib
    import io
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        dfs, *_ = skewed
        df = reports.customer_order_summary(dfs["shop_customers"], dfs["shop_orders"],
                                            dfs["shop_order_items"])
        df.collect()
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            df.explain()
        assert "SortMergeJoin(skew=true)" in buf.getvalue()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
