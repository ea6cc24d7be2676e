import contextlib
import io
import json
import re
from collections import defaultdict

import duckdb

from ledgerline.plans import jobs
from ledgerline.plans.mart import build_sales_mart, sales_lines
from ledgerline.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ledgerline.sources.tables import read_sales_tables, read_topic_records
from tests.brute_decoder import as_int, as_text
from tests.sqlcheck import rows
from tests.test_feed import order_time
from tests.test_prices_and_customers import _decoded

QUOTED = re.compile(r'''"(?:\\.|[^"\\])*"|'((?:\\.|[^'\\])*)\'''', re.S)


def _double_quoted(m):
    return m[0] if m[1] is None else '"' + re.sub(r"\\'|(?<!\\)\"", lambda c: "'" if c[0] == "\\'" else '\\"', m[1]) + '"'


def forgiven(text, entity):
    """The row of a payload that strict decoding rejects, read by plain Python, or None."""
    def no_constant(name):
        raise ValueError(name)

    try:
        value, _ = json.JSONDecoder(parse_constant=no_constant, object_pairs_hook=lambda pairs: ("object", pairs)
                                    ).raw_decode(QUOTED.sub(_double_quoted, text or "").lstrip(" \t\n\r"))
    except ValueError:
        return None
    if isinstance(value, list) and len(value) == 1:
        value = value[0]
    if not (isinstance(value, tuple) and value[0] == "object"):
        return None
    out = []
    for name, kind in entity.fields:
        exact = [v for k, v in value[1] if k == name]
        found = exact or [v for k, v in value[1] if k.isascii() and k.lower() == name]
        if not found:
            return None
        out.append((as_int if kind == "int" else as_text)(found[-1]))
    return tuple(out)


def _latest(folder, entity):
    """The city or category of each id's latest record."""
    latest = {}
    for record in _decoded(folder, entity):
        latest[record[3]] = max(latest.get(record[3], ()), (*record[:3], record[5]))
    return {key: record[-1] for key, record in latest.items()}


def test_sales_mart_matches_plain_python(spark, small, scratch_dir):
    read = lambda table, columns: duckdb.sql(f"SELECT DISTINCT {columns} FROM '{small}/shop_{table}.parquet'").fetchall()
    lines = set(read("order_items", ", ".join(ORDER_ITEMS.names))) | {tuple(r[3:]) for r in _decoded(small, ORDER_ITEMS)}
    orders, cities, categories = defaultdict(set), defaultdict(set), defaultdict(set)
    for order, customer, text in set(read("orders", ", ".join(ORDERS.names))) | {tuple(r[3:]) for r in _decoded(small, ORDERS)}:
        orders[order].add((customer, text))
    for customer, city in read("customers", "customer_id, city"):
        cities[customer].add(city)
    for product, category in read("products", "product_id, category"):
        categories[product].add(category)
    cities = {k: min(v) for k, v in cities.items() if len(v) == 1} | _latest(small, CUSTOMERS)
    categories = {k: min(v) for k, v in categories.items() if len(v) == 1} | _latest(small, PRODUCTS)
    expected, aside = [], []
    for line in lines:
        _, order, product, quantity, price = line
        if len(orders[order]) != 1:
            aside.append((*line, "ambiguous_order" if orders[order] else "unknown_order"))
            continue
        (customer, text), = orders[order]
        day = order_time(text) and order_time(text).date()
        expected.append((*line, customer, day, cities.get(customer), categories.get(product), quantity * price))
    t, records = read_sales_tables(spark, small), read_topic_records(spark, small)
    sold, set_aside = build_sales_mart(spark, t, records, f"{scratch_dir}/mart")
    assert sorted(rows(sold.collect()), key=repr) == sorted(expected, key=repr)
    assert sorted(rows(set_aside.collect()), key=repr) == sorted(aside, key=repr)
    assert sold.schema["quantity"].dataType.simpleString() == "int" and sold.schema["order_id"].dataType.simpleString() == "bigint"
    assert jobs.build_sales_mart(spark, small).schema == sold.schema


def test_lines_without_an_order_do_not_meet_in_one_task(spark, small):
    """They have no customer, so lines are never dealt out by customer."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            sales_lines(read_sales_tables(spark, small), read_topic_records(spark, small)).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    dealt = [step for step in plan.getvalue().split("\n\n") if ") Exchange" in step and "order_item_id" in step and "Input" in step]
    assert dealt and not [step for step in dealt if "hashpartitioning(customer_id" in step]
