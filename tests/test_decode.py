import pytest
from pyspark.sql import functions as F

from ledgerline.operators.decode import accepted, classify, decode_topic, rejected
from ledgerline.schemas import ENTITIES, ORDERS
from ledgerline.sources.tables import read_topic_records
from ledgerline.sources.topics import message_text
from tests.brute_decoder import decode, java_double_text

# Orders-topic payloads made up for the test, many deliberately damaged, with the row or reject
# reason each must give.
CASES = [
    ('{"order_id":1,"customer_id":2,"order_date":"d"}', (1, 2, "d")),
    ('{"order_id":1,"customer_id":2,"order_date":"d","extra":[1]}', (1, 2, "d")),
    ('{"order_id":"12","customer_id":" 7 ","order_date":"d"}', (12, 7, "d")),
    ('{"order_id":2.9,"customer_id":-2.9,"order_date":"d"}', (2, -2, "d")),
    ('{"order_id":"2.9","customer_id":1e3,"order_date":"d"}', (2, 1000, "d")),
    ('{"order_id":true,"customer_id":false,"order_date":true}', (1, 0, "true")),
    ('{"order_id":"x","customer_id":"true","order_date":42}', (0, 0, "42")),
    ('{"order_id":null,"customer_id":2,"order_date":null}', (0, 2, "null")),
    ('{"order_id":[1],"customer_id":{"a":1},"order_date":{"a":1}}', (0, 0, "")),
    ('{"order_id":4294967297,"customer_id":1e12,"order_date":"d"}', (1, 2147483647, "d")),
    ('{"order_id":"4294967297","customer_id":2147483648,"order_date":"d"}', (0, -2147483648, "d")),
    ('{"order_id":1,"order_id":5,"customer_id":2,"order_date":"d"}', (5, 2, "d")),
    ('{"order_id":1,"customer_id":2,"order_date":"d"} junk', (1, 2, "d")),
    ('{"order_id":1,"order_date":"d"}', "missing_field"),
    ('{"ORDER_ID":1,"customer_id":2,"order_date":"d"}', "missing_field"),
    ("{'order_id':1,'customer_id':2,'order_date':'d'}", "invalid_json"),
    ('{"order_id":NaN,"customer_id":2,"order_date":"d"}', "invalid_json"),
    ('{"order_id":1,"customer_id":2,"order_date":"d"', "invalid_json"),
    ('{"order_id":1,"customer_id":2,"order_date":"d","z":}', "invalid_json"),
    ('[{"order_id":1,"customer_id":2,"order_date":"d"}]', "not_object"),
    ('[{"order_id":1,"order_id":2}] junk', "not_object"),
    ("[{'order_id':1}]", "invalid_json"),
    ("null", "not_object"),
    ("7", "not_object"),
    ('"text"', "not_object"),
    ("", "empty"),
    ("  \n", "empty"),
    (None, "empty"),
    ('{"order_id":5.0,"customer_id":"-3.7e1","order_date":1.0}', (5, -37, "1.0")),
    ('{"order_id":12345678901234567890123,"customer_id":"+5","order_date":1e7}',
     (1900168395, 5, "1.0E7")),
    ('{"order_id":1e400,"customer_id":"Infinity","order_date":123456789012345678901234567890}',
     (2147483647, 2147483647, "123456789012345678901234567890")),
    ('{"order_id":123456789012345678901234567890123456789012345,"customer_id":-99999999999999999999999,'
     '"order_date":123456789012345678901234567890123456789012345}',
     (-236789895, 159383553, "123456789012345678901234567890123456789012345")),
    ('{"order_id":12345678901234567890.0,"customer_id":-0.0,"order_date":-0.0}', (2147483647, 0, "-0.0")),
    ('{"order_id":3,"customer_id":{"a":1,"a":2},"order_date":[{"a":{"b":1,"b":2}}]}', (3, 0, "")),
]


def _records(spark, payloads, topic="orders"):
    rows = [(topic, 0, i, None if p is None else bytearray(p.encode())) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset bigint, value binary")
    return df.withColumn("kafka_ts", F.lit("2026-03-01 00:00:00").cast("timestamp"))


def test_decoder_cases(spark):
    judged = classify(_records(spark, [c for c, _ in CASES]), ORDERS)
    ok = {r.kafka_offset: (r.order_id, r.customer_id, r.order_date)
          for r in accepted(judged, ORDERS).collect()}
    bad = {r.kafka_offset: r.reason for r in rejected(judged).collect()}
    for i, (payload, expected) in enumerate(CASES):
        assert ok.get(i, bad.get(i)) == expected, payload
    assert len(ok) + len(bad) == len(CASES)


def test_brute_decoder_agrees_on_cases():
    for payload, expected in CASES:
        status, got = decode(payload, list(ORDERS.fields))
        assert got == expected, payload


def test_invalid_utf8_is_replaced(spark):
    # Payload bytes made up for the test: one stray byte inside a valid object.
    raw = b'{"order_id":1,"customer_id":2,"order_date":"a\xffb"}'
    df = spark.createDataFrame([("orders", 0, 0, bytearray(raw))],
                               "topic string, kafka_partition int, kafka_offset bigint, value binary")
    df = df.withColumn("kafka_ts", F.current_timestamp())
    row = decode_topic(df, ORDERS).collect()[0]
    assert row.order_date == "a�b"
    assert message_text(df).collect()[0].value.endswith('"a�b"}')


@pytest.mark.parametrize("topic", sorted(ENTITIES))
def test_matches_brute_force_on_every_record(spark, small, topic):
    entity = ENTITIES[topic]
    records = read_topic_records(spark, small).where(F.col("topic") == topic)
    texts = {(r.kafka_partition, r.kafka_offset): r.value for r in message_text(records).collect()}
    judged = classify(records, entity)
    got_ok = {(r[0], r[1]): tuple(r[2:]) for r in accepted(judged, entity).collect()}
    got_bad = {(r.kafka_partition, r.kafka_offset): r.reason for r in rejected(judged).collect()}
    assert len(got_ok) + len(got_bad) == len(texts)
    for key, text in texts.items():
        status, value = decode(text, list(entity.fields))
        if status == "ok":
            assert got_ok.get(key) == value, text
        else:
            assert got_bad.get(key) == value, text


def test_java_double_text():
    assert java_double_text(1000.0) == "1000.0"
    assert java_double_text(1e7) == "1.0E7"
    assert java_double_text(1e-5) == "1.0E-5"
    assert java_double_text(0.001) == "0.001"
    assert java_double_text(123456789.0) == "1.23456789E8"
