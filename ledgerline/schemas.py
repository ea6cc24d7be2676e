"""Entity definitions shared by decoding, table creation and publishing.

Each topic carries one entity. Every field is required in the message; the
kind says how a JSON value is coerced (``int`` to a 32-bit integer, ``text`` to
a string), which mirrors the typed rows the ingest has always produced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class Entity:
    topic: str
    table: str
    fields: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def schema(self) -> T.StructType:
        kinds = {"int": T.IntegerType(), "text": T.StringType()}
        return T.StructType([T.StructField(n, kinds[k], False) for n, k in self.fields])

    @property
    def ddl(self) -> str:
        kinds = {"int": "INT", "text": "STRING"}
        return ", ".join(f"{n} {kinds[k]} NOT NULL" for n, k in self.fields)


ORDERS = Entity("orders", "orders", (
    ("order_id", "int"), ("customer_id", "int"), ("order_date", "text")))
ORDER_ITEMS = Entity("order_items", "order_items", (
    ("order_item_id", "int"), ("order_id", "int"), ("product_id", "int"),
    ("quantity", "int"), ("price", "int")))
CUSTOMERS = Entity("customers", "customers", (
    ("customer_id", "int"), ("customer_name", "text"), ("city", "text")))
PRODUCTS = Entity("products", "products", (
    ("product_id", "int"), ("product_name", "text"), ("category", "text"),
    ("price", "int")))

ENTITIES: dict[str, Entity] = {e.topic: e for e in (ORDERS, ORDER_ITEMS, CUSTOMERS, PRODUCTS)}

# A topic record as a Kafka consumer sees it, with the source's column names
# prefixed so they do not clash with entity fields.
TOPIC_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("kafka_offset", T.LongType(), False),
    T.StructField("kafka_ts", T.TimestampType(), False),
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

# Rows set aside by the decoders, one per undecodable record.
REJECTS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("kafka_offset", T.LongType(), False),
    T.StructField("kafka_ts", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
    T.StructField("reason", T.StringType(), False),
])

# Reasons a record is rejected, in the order they are tested.
REJECT_REASONS = ("empty", "invalid_json", "not_object", "missing_field")
