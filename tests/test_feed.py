import datetime
import json
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerline.operators.profile import json_field_profile
from ledgerline.plans import feed, master
from ledgerline.schemas import ORDERS, PRODUCTS
from ledgerline.sources.tables import read_topic_records
from ledgerline.sources.topics import message_text
from tests.brute_decoder import decode

ORDER_TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2})(?:T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?"
                        r"(Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?)?")
UTC = datetime.timezone.utc


def order_time(text):
    """The order-time rule in plain Python: an aware UTC datetime or None."""
    m = ORDER_TIME.fullmatch(text or "")
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = datetime.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
                              int((frac or "0").ljust(6, "0")), tzinfo=UTC)
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        t -= sign * datetime.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return t


def json_type(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "array" if isinstance(v, list) else "object"


def _texts(spark, folder, topic=None):
    records = read_topic_records(spark, folder)
    if topic:
        records = records.where(F.col("topic") == topic)
    return records, message_text(records.select("topic", "kafka_partition", "kafka_offset",
                                                "kafka_ts", "value"))


def test_field_profile_matches_python(spark, small):
    records, texts = _texts(spark, small)
    expected = Counter()
    for r in texts.collect():
        if r.value is None or not r.value.strip(" \t\n\r"):
            continue
        start = len(r.value) - len(r.value.lstrip(" \t\n\r"))
        try:
            obj, _ = json.JSONDecoder(parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))
                                      ).raw_decode(r.value, start)
        except ValueError:
            continue
        if isinstance(obj, dict):
            for k, v in obj.items():
                expected[(r.topic, k, json_type(v))] += 1
    got = {(r.topic, r.field, r.json_type): r.records for r in json_field_profile(records).collect()}
    assert got == dict(expected)


def _decoded_orders(spark, small):
    records, texts = _texts(spark, small, "orders")
    ts = {(r.kafka_partition, r.kafka_offset): r.kafka_ts
          for r in records.select("kafka_partition", "kafka_offset", "kafka_ts").collect()}
    out = []
    for r in texts.collect():
        status, row = decode(r.value, list(ORDERS.fields))
        if status == "ok":
            out.append((row, ts[(r.kafka_partition, r.kafka_offset)].replace(tzinfo=UTC)))
    return records, out


def test_arrival_lag_and_late_minutes_match_python(spark, small):
    records, rows = _decoded_orders(spark, small)
    by_day = defaultdict(list)
    by_minute = defaultdict(lambda: [0, 0, None])
    for (order_id, customer_id, order_date), kts in rows:
        t = order_time(order_date)
        if t is None:
            continue
        lag = (kts - t).total_seconds()
        by_day[t.date()].append(lag)
        minute = t.replace(second=0, microsecond=0)
        late = kts > minute + datetime.timedelta(seconds=120)
        cell = by_minute[minute]
        cell[1 if late else 0] += 1
        if late and (cell[2] is None or kts > cell[2]):
            cell[2] = kts
    got = {r.order_day: (r.records, r.late_records, r.early_records, round(r.max_lag_seconds, 6))
           for r in feed.order_arrival_lag(records).collect()}
    expected = {d: (len(v), sum(x > 60 for x in v), sum(x < 0 for x in v), round(max(v), 6))
                for d, v in by_day.items()}
    assert got == expected
    got = {r.order_minute.replace(tzinfo=UTC) if r.order_minute.tzinfo is None else r.order_minute:
           (r.on_time, r.late, r.final_count) for r in feed.late_order_corrections(records).collect()}
    expected = {m.replace(tzinfo=UTC): (a, b, a + b) for m, (a, b, _) in by_minute.items() if b > 0}
    assert {k.replace(tzinfo=None): v for k, v in got.items()} == \
        {k.replace(tzinfo=None): v for k, v in expected.items()}


def test_price_history_matches_python(spark, small):
    records, texts = _texts(spark, small, "products")
    pos = {(r.kafka_partition, r.kafka_offset): r.kafka_ts
           for r in records.select("kafka_partition", "kafka_offset", "kafka_ts").collect()}
    per = defaultdict(list)
    for r in texts.collect():
        status, row = decode(r.value, list(PRODUCTS.fields))
        if status == "ok":
            per[row[0]].append((pos[(r.kafka_partition, r.kafka_offset)], r.kafka_partition,
                                r.kafka_offset, row[3]))
    expected = set()
    for pid, recs in per.items():
        recs.sort()
        periods = []
        for ts, _, _, price in recs:
            if not periods or periods[-1][0] != price:
                periods.append([price, ts, 0])
            periods[-1][2] += 1
        for i, (price, start, n) in enumerate(periods):
            end = periods[i + 1][1] if i + 1 < len(periods) else None
            expected.add((pid, price, start, end, n, end is None))
    got = {tuple(r) for r in master.product_price_history(records).collect()}
    assert got == expected


def test_reject_rate_alerts_are_the_noisy_minutes(spark, small):
    records = read_topic_records(spark, small)
    minutes = feed.topic_throughput_per_minute(records).collect()
    expected = {(r.topic, r.minute) for r in minutes
                if r.records >= 2 and r.rejected / r.records > 0.2}
    got = {(r.topic, r.minute) for r in feed.reject_rate_alerts(records, 0.2, 2).collect()}
    assert got == expected
