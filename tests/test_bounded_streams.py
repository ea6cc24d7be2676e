import datetime
from collections import Counter, defaultdict

import duckdb
import pytest

from ledgerline.schemas import ORDER_ITEMS, ORDERS
from ledgerline.sources.tables import read_topic_records
from ledgerline.sources.topics import RecordArchive
from ledgerline.streaming import live
from ledgerline.streaming.bounded import BoundedMinuteCounts, MissingItemsAlerts
from tests.sqlcheck import rows
from tests.streamkit import write_records
from tests.test_feed import order_time
from tests.test_prices_and_customers import _decoded

MINUTE = 60_000_000
EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.timezone.utc)


def micros(time):
    return (time - EPOCH) // datetime.timedelta(microseconds=1)


@pytest.fixture(scope="module", params=["one batch", "five batches and a restart"])
def archive(request, spark, small, tmp_path_factory):
    """The retained records as the ingest finds them: a list of steps that each add files."""
    folder = str(tmp_path_factory.mktemp("topics"))
    records = read_topic_records(spark, small)
    if request.param == "one batch":
        return folder, [lambda: records.write.mode("append").parquet(folder)]
    # Cut at other times in each topic, so that orders and their items come in different batches.
    share = "ntile(5) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)"
    cut = records.selectExpr("*", f"{share} AS step").persist()

    def add(*steps):
        for step in steps:
            cut.where(f"step = {step}").drop("step").coalesce(1).write.mode("append").parquet(folder)
    return folder, [lambda: add(1, 2, 3), lambda: add(4, 5)]


@pytest.fixture(scope="module")
def drained(archive, spark, tmp_path_factory):
    folder, steps = archive
    root = str(tmp_path_factory.mktemp("results"))
    source = RecordArchive(folder, max_files_per_trigger=1)
    results = BoundedMinuteCounts(f"{root}/counts"), MissingItemsAlerts(f"{root}/alerts")
    for add in steps:
        add()
        for i, result in enumerate(results):
            result.start(spark, source, f"{root}/checkpoint{i}", available_now=True).awaitTermination()
    return results


def test_minute_counts_match_plain_python(spark, small, drained):
    expected, aside = Counter(), set()
    for ts, part, offset, _, _, text in _decoded(small, ORDERS):
        at = order_time(text) and micros(order_time(text))
        if at is not None and ts <= at // MINUTE * MINUTE + 11 * MINUTE and at <= ts + 10 * MINUTE:
            expected[(EPOCH + datetime.timedelta(microseconds=at // MINUTE * MINUTE)).replace(tzinfo=None)] += 1
        else:
            aside.add((part, offset))
    counts = drained[0]
    assert dict(rows(counts.read(spark).collect())) == dict(expected)
    assert sorted(rows(counts.aside.read(spark).select("kafka_partition", "kafka_offset").collect())) == sorted(aside)
    assert counts.open.read(spark).count() < 40 < counts.closed.read(spark).count()


def test_alerts_match_plain_python(spark, small, drained):
    sent = defaultdict(list)
    for ts, _, _, _, order, *_ in _decoded(small, ORDER_ITEMS):
        sent[order].append(ts)
    newest = duckdb.sql(f"SELECT epoch_us(max(kafka_ts)) FROM '{small}/topic_messages.parquet' "
                        "WHERE topic IN ('orders', 'order_items')").fetchall()[0][0]
    expected = {(part, offset, order, customer, text, (EPOCH + datetime.timedelta(microseconds=ts)).replace(tzinfo=None))
                for ts, part, offset, order, customer, text in _decoded(small, ORDERS)
                if newest > ts + 10 * MINUTE and not any(abs(ts - i) <= 10 * MINUTE for i in sent[order])}
    alerts = drained[1]
    assert expected and sorted(rows(alerts.read(spark).collect()), key=repr) == sorted(expected, key=repr)
    assert alerts.alerts.read(spark).count() > 0.9 * len(expected)


def test_one_false_date_closes_no_minute(spark, scratch_dir):
    """Orders made up for the test, one of them dated months ahead of when it was sent."""
    sent = datetime.datetime(2026, 3, 18, 12)
    for i in range(40):
        at = sent + datetime.timedelta(minutes=i)
        date = "2026-09-01T00:00:00" if i == 5 else at.isoformat()
        write_records(spark, f"{scratch_dir}/topics", "orders",
                      [{"order_id": i, "customer_id": 1, "order_date": date}], i, ts=at)
    source = RecordArchive(f"{scratch_dir}/topics", max_files_per_trigger=1)
    live.watermarked_minute_counts_stream(spark, source, f"{scratch_dir}/t", f"{scratch_dir}/c",
                                          available_now=True).awaitTermination()
    minutes = {r.order_minute.minute for r in live.read_appended(spark, f"{scratch_dir}/t", live.MINUTE_COUNTS).collect()}
    assert minutes >= set(range(28)) - {5}
