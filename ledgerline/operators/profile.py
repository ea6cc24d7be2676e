"""Profiling the members of JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.jsonvalues import STRICT_JSON_OPTIONS, json_kind, payload_text


def json_members(records: DataFrame) -> DataFrame:
    """One row per top-level member of every payload that is a strict JSON
    object: topic, ``field`` (the member name as written) and ``json_type``.

    A name repeated within one object counts once, with its last value. The
    object is read as a map so that every member name is kept, and repeated
    names are dropped inside the row with array functions, without a shuffle.
    """
    # Objects inside a member's value may repeat a name as well; only a session setting allows it.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")

    def read(kind: str):
        return F.map_entries(F.from_json("text", f"map<string,{kind}>", STRICT_JSON_OPTIONS))

    # Explode runs each parser once; members of both readings stand in the same order.
    parsed = (records.select("topic", F.explode(F.array(payload_text("value"))).alias("text"))
              .select("topic", "text", F.explode(F.array(read("variant"))).alias("members"))
              .where(F.col("members").isNotNull()))
    odd_number = F.exists("members", lambda m: F.schema_of_variant(m["value"]).rlike("^(DECIMAL|DOUBLE|FLOAT)"))
    parsed = parsed.select("topic", "members",
                           F.explode(F.array(F.when(odd_number, read("string")))).alias("literals"))
    members = parsed.select("topic", F.posexplode("members").alias("place", "member"), "literals", F.col("members.key").alias("names"))
    last = ~F.array_contains(F.slice("names", F.col("place") + 2, F.size("names")), F.col("member.key"))
    return members.where(last).select(
        "topic", F.col("member.key").alias("field"),
        json_kind(F.col("member.value"), F.get("literals", F.col("place"))["value"]).alias("json_type"))


def json_field_profile(records: DataFrame) -> DataFrame:
    """Per topic, member name and JSON type, how many objects carry it."""
    return (json_members(records).groupBy("topic", "field", "json_type")
            .agg(F.count(F.lit(1)).alias("records")))
