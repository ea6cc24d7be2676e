import contextlib
import datetime
import io
import random
from collections import defaultdict
from statistics import median

import duckdb
import pytest

from ledgerline.operators.asof import join_latest
from ledgerline.plans import jobs
from ledgerline.plans.pricing import price_at_sale_audit
from ledgerline.plans.recommend import recommend_products
from ledgerline.schemas import ORDER_ITEMS, PRODUCTS
from ledgerline.sources.tables import read_sales_tables, read_topic_records
from tests.brute_decoder import decode
from tests.sqlcheck import rows
from tests.test_feed import order_time


def _decoded(folder, entity):
    """Accepted records of a topic by the plain decoder: broker time, partition, offset and values."""
    found = duckdb.sql(f"SELECT epoch_us(kafka_ts), kafka_partition, kafka_offset, value FROM "
                       f"'{folder}/topic_messages.parquet' WHERE topic = '{entity.topic}'").fetchall()
    for *position, value in found:
        status, row = decode(None if value is None else value.decode("utf-8", "replace"), list(entity.fields))
        if status == "ok":
            yield (*position, *row)


def test_price_audit_matches_plain_python(spark, small):
    sent = {}
    for ts, _, _, *line in _decoded(small, ORDER_ITEMS):
        sent[tuple(line)] = min(ts, sent.get(tuple(line), ts))
    prices, lowest = defaultdict(list), {}
    for ts, part, offset, product, _, _, price in _decoded(small, PRODUCTS):
        prices[product].append((ts, part, offset, price))
    for product, price in duckdb.sql(f"SELECT product_id, min(price) FROM '{small}/shop_products.parquet' GROUP BY 1").fetchall():
        lowest[product] = price
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for (_, _, product, quantity, price), ts in sent.items():
        listed = max((p for p in prices[product] if p[0] <= ts), default=(lowest.get(product),))[-1]
        if listed is not None:
            e = expected[product]
            e[0] += 1
            e[1] += price < listed
            e[2] += price > listed
            e[3] += quantity * (listed - price) if price < listed else 0
    got = rows(jobs.price_at_sale_audit(spark, small).collect())
    assert sorted(got) == sorted((p, *e) for p, e in expected.items())


@pytest.mark.parametrize("bucket", [1, 7, 3600])
def test_latest_event_wins_across_buckets(spark, bucket):
    at = lambda s: datetime.datetime(2026, 3, 1) + datetime.timedelta(seconds=s)
    pick = random.Random(bucket)
    events = [(k, at(pick.randint(0, 60)), i, i * 10) for i, k in enumerate(pick.choices([1, 2, 3], k=25))]
    asked = [(k, at(s), f"{k}.{s}") for k in (1, 2, 4) for s in range(-2, 63)]
    got = join_latest(spark.createDataFrame(asked, "k int, ts timestamp, name string"),
                      spark.createDataFrame(events, "k int, ts timestamp, tie int, v int"), "k", "ts", ("tie",), ("v",), bucket)
    assert sorted(rows(got.collect()), key=repr) == sorted(
        ((k, ts, name, max(((t, i, v) for e, t, i, v in events if e == k and t <= ts), default=(None,))[-1])
         for k, ts, name in asked), key=repr)


def test_a_later_price_leaves_earlier_lines_alone(spark, small):
    """Lines sent before a price change are audited against the old price."""
    records = read_topic_records(spark, small)
    products = read_sales_tables(spark, small).products
    cut = duckdb.sql(f"SELECT quantile_disc(kafka_ts, 0.5) FROM '{small}/topic_messages.parquet'").fetchall()[0][0]
    early = records.where(f"kafka_ts <= timestamp '{cut.replace(tzinfo=None)}'")
    late_prices = records.where(f"topic = 'products' AND kafka_ts > timestamp '{cut.replace(tzinfo=None)}'")
    assert sorted(rows(price_at_sale_audit(early.unionByName(late_prices), products).collect())) == sorted(
        rows(price_at_sale_audit(early, products).collect()))


def _churned(orders, multiple=3, as_of=None):
    days = defaultdict(set)
    for _, customer, text in orders:
        if order_time(text):
            days[customer].add(order_time(text).date())
    as_of = as_of or max(d for found in days.values() for d in found)
    out = []
    for customer, found in days.items():
        found = sorted(d for d in found if d <= as_of)
        gaps = [(b - a).days for a, b in zip(found, found[1:])]
        if gaps and (as_of - found[-1]).days > multiple * median(gaps):
            out.append((customer, len(found), found[-1], float(median(gaps)), (as_of - found[-1]).days))
    return sorted(out)


def test_recommendations_foresee_the_last_day(spark, data_root):
    """Learned without each customer's last day, recommendations hold at least five times as many
    of that day's new products as random ones would."""
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    lines = con.execute(f"SELECT DISTINCT o.customer_id, o.order_id, o.order_date, i.product_id FROM '{folder}/shop_orders.parquet' o "
                        f"JOIN '{folder}/shop_order_items.parquet' i USING (order_id)").fetchall()
    days = defaultdict(set)
    for customer, _, text, _ in lines:
        if order_time(text):
            days[customer].add(order_time(text).date())
    last = {c: max(d) for c, d in days.items() if len(d) > 1}
    before, after, known = defaultdict(set), defaultdict(set), []
    for customer, order, text, product in lines:
        late = customer in last and order_time(text) and order_time(text).date() == last[customer]
        (after if late else before)[customer].add(product)
        if not late:
            known.append((customer, order, product))
    orders = spark.createDataFrame([k[:2] for k in known], "customer_id long, order_id long")
    items = spark.createDataFrame([k[1:] for k in known], "order_id long, product_id long")
    got = defaultdict(dict)
    for c, rank, product, score in recommend_products(orders, items, read_sales_tables(spark, folder).products).collect():
        got[c][rank] = (product, score)
    offered = {p for p, in con.execute(f"SELECT DISTINCT product_id FROM '{folder}/shop_products.parquet'").fetchall()}
    offered &= {p for _, _, p in known}
    assert set(got) == {c for c, _, _ in known}
    hits = random_hits = 0
    for customer, ranks in got.items():
        chosen = [ranks[r] for r in range(1, min(5, len(offered - before[customer])) + 1)]
        assert len(chosen) == len(ranks) == len({p for p, _ in chosen})
        assert not {p for p, _ in chosen} & before[customer] and {p for p, _ in chosen} <= offered
        assert [s for _, s in chosen] == sorted((s for _, s in chosen), reverse=True)
        if customer in last:
            new = after[customer] - before[customer]
            hits += len(new & {p for p, _ in chosen})
            random_hits += len(chosen) * len(new & offered) / max(1, len(offered - before[customer]))
    print("hits", hits, "by chance", random_hits)
    assert hits >= 5 * random_hits


def test_candidates_of_a_customer_are_cut_before_they_become_rows(spark, small):
    """Nothing sorts the candidates of all customers; each customer's best five are cut from its own list."""
    got = jobs.recommend_products(spark, small)
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        got.explain()
    assert "posexplode" in plan.getvalue() and "Window" not in plan.getvalue()


def test_category_quantiles_are_of_the_right_rank(spark, small):
    quantities = defaultdict(list)
    for category, quantity in duckdb.sql(f"SELECT category, quantity FROM '{small}/shop_order_items.parquet' "
                                         f"JOIN '{small}/shop_products.parquet' USING (product_id)").fetchall():
        quantities[category].append(quantity)
    got = {r.category: (r.lines, r.q50, r.q95) for r in jobs.category_units_quantile_sketch(spark, small).collect()}
    assert {c: n for c, (n, _, _) in got.items()} == {c: len(v) for c, v in quantities.items()}
    for category, found in quantities.items():
        found.sort()
        for q, value in zip((0.5, 0.95), got[category][1:]):
            off = [abs(rank - q * len(found)) for rank, v in enumerate(found, 1) if v == value]
            assert min(off) <= max(0.01 * len(found), min(abs(rank - q * len(found)) for rank in range(1, len(found) + 1)))
