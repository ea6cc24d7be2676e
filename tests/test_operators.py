import datetime
import random

from pyspark.sql import functions as F

from ledgerline.operators.sessions import sessionize
from ledgerline.operators.sketches import heavy_hitters
from ledgerline.operators.topk import top_k_per_group
from ledgerline.plans import approximate, feed, jobs, master
from ledgerline.operators.decode import decode_topic
from ledgerline.schemas import ORDERS
from ledgerline.sources.publish import json_messages
from ledgerline.sources.tables import read_sales_tables, read_topic_records
from tests.sqlcheck import rows


def brute_sessions(times, gap):
    out, current = [], []
    for t in sorted(times):
        if current and (t - current[-1]).total_seconds() > gap:
            out.append(current)
            current = []
        current.append(t)
    if current:
        out.append(current)
    return [(s[0], s[-1], len(s)) for s in out]


def test_sessions_cross_bucket_boundaries(spark):
    rng = random.Random(3)
    base = datetime.datetime(2026, 3, 1)
    events = []
    for key in (1, 2):
        t = base
        for _ in range(200):
            t += datetime.timedelta(minutes=rng.choice([1, 5, 29, 30, 31, 90, 0]))
            events.append((key, t))
    df = spark.createDataFrame(events, "k int, ts timestamp")
    # One-hour buckets, so many sessions span a bucket boundary.
    s = sessionize(df, "k", "ts", 30 * 60, bucket_seconds=3600)
    got = sorted(rows(s.groupBy("k", "session_start").agg(F.max("ts"), F.count(F.lit(1))).collect()))
    expected = sorted((k, a, b, n) for k in (1, 2)
                      for a, b, n in brute_sessions([t for kk, t in events if kk == k], 30 * 60))
    assert got == expected


def test_top_k_matches_a_full_sort(spark):
    rng = random.Random(5)
    data = [(rng.choice("abc"), f"n{i}", rng.randint(0, 50)) for i in range(500)]
    df = spark.createDataFrame(data, "g string, name string, v int")
    got = rows(top_k_per_group(df, ["g"], [F.desc("v"), F.asc("name")], 3, buckets=8)
               .select("g", "rank", "name").collect())
    expected = []
    for g in "abc":
        best = sorted([d for d in data if d[0] == g], key=lambda d: (-d[2], d[1]))[:3]
        expected += [(g, i + 1, d[1]) for i, d in enumerate(best)]
    assert sorted(got) == sorted(expected)


def test_heavy_hitters_are_exactly_the_frequent_keys(spark):
    data = [(1,)] * 50 + [(2,)] * 5 + [(i,) for i in range(3, 48)]
    df = spark.createDataFrame(data, "product_id int")
    got = {r.product_id: r.rows_estimate for r in heavy_hitters(df, "product_id", 0.04).collect()}
    assert got == {1: 50.0, 2: 5.0}


def test_approximate_answers_within_their_bounds(spark, small):
    t = read_sales_tables(spark, small)
    est = {r.order_day: r.customers_estimate
           for r in approximate.approx_distinct_customers_per_day(t.orders).collect()}
    exact = {r.order_day: r.n for r in jobs.normalize_order_dates(spark, small)
             .where("readable").groupBy(F.to_date("order_ts").alias("order_day"))
             .agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    amounts = sorted(r.amount for r in jobs.order_totals(spark, small).collect())
    q = approximate.approx_order_amount_quantiles(t.order_items).collect()[0]
    n = len(amounts)
    for quantile, value in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
        assert ranks and min(abs(r - quantile * n) for r in ranks) <= 0.01 * n + 1
    assert q.orders == n


def test_feed_counts_add_up(spark, small):
    records = read_topic_records(spark, small)
    by_topic = {r.topic: r for r in feed.message_acceptance_counts(records).collect()}
    total = records.groupBy("topic").count().collect()
    for r in total:
        assert by_topic[r.topic].records == r["count"]
        assert by_topic[r.topic].accepted + by_topic[r.topic].rejected == r["count"]
    rejects = sum(r.rejected for r in feed.reject_reasons_summary(records).collect())
    assert rejects == sum(r.rejected for r in by_topic.values())
    per_minute = feed.topic_throughput_per_minute(records).agg(F.sum("records")).collect()[0][0]
    assert per_minute == records.count()


def test_published_orders_decode_back(spark, small):
    orders = read_sales_tables(spark, small).orders.where(
        F.col("order_id").between(-2**31, 2**31 - 1) & F.col("customer_id").between(-2**31, 2**31 - 1))
    msgs = json_messages(orders, "orders").select(
        "topic", F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("kafka_ts"), F.col("value").cast("binary").alias("value"))
    back = decode_topic(msgs, ORDERS, ())
    assert back.count() == orders.count()
    assert back.exceptAll(orders.select(F.col("order_id").cast("int"), F.col("customer_id").cast("int"),
                                        "order_date")).count() == 0


def test_latest_and_price_history_agree(spark, small):
    records = read_topic_records(spark, small)
    history = master.product_price_history(records)
    current = {r.product_id: r.price for r in history.where("is_current").collect()}
    latest = {r.product_id: r.price for r in master.latest_products(records).collect()}
    assert current == latest
    per_product = history.groupBy("product_id").agg(F.sum("records").alias("n"))
    decoded = master.decoded_with_position(records, master.PRODUCTS).groupBy("product_id").count()
    assert per_product.join(decoded, "product_id").where("n != count").count() == 0


def test_adhoc_sql_binds_parameters(spark, small):
    from ledgerline.plans.adhoc import run_sql
    t = read_sales_tables(spark, small)
    out = run_sql(spark, t, "SELECT COUNT(*) AS n FROM shop_order_items WHERE quantity >= :q", {"q": 50000})
    expected = t.order_items.where("quantity >= 50000").count()
    assert out.collect()[0].n == expected


def test_price_periods_cross_day_buckets(spark):
    rng = random.Random(9)
    base = datetime.datetime(2026, 3, 1)
    recs, t = [], base
    for off in range(400):
        t += datetime.timedelta(minutes=rng.choice([1, 20, 59, 61, 180, 0]))
        pid = 7 if rng.random() < 0.6 else rng.randint(1, 4)
        recs.append((pid, rng.choice([100, 100, 120, 90]), t, 0, off))
    df = spark.createDataFrame(recs, "product_id int, price int, kafka_ts timestamp, "
                                     "kafka_partition int, kafka_offset bigint")
    got = {tuple(r) for r in master.price_periods(df, bucket_seconds=3600).collect()}
    expected = set()
    for pid in {r[0] for r in recs}:
        mine = sorted((r[2], r[3], r[4], r[1]) for r in recs if r[0] == pid)
        periods = []
        for ts, _, _, price in mine:
            if not periods or periods[-1][0] != price:
                periods.append([price, ts, 0])
            periods[-1][2] += 1
        for i, (price, start, n) in enumerate(periods):
            end = periods[i + 1][1] if i + 1 < len(periods) else None
            expected.add((pid, price, start, end, n, end is None))
    assert got == expected
