"""Reading payloads that the decoder rejects for how they are written.

Producers sometimes send what a person can read but strict JSON forbids. Three
habits are forgiven, alone or together: single quotes around names and strings,
member names in another ASCII case, and an array around a single object. Such a
payload is written anew as strict JSON with the entity's fields, and the ordinary
decoder reads that, so recovered values follow the same rules as all others.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.jsonvalues import STRICT_JSON_OPTIONS
from ledgerline.operators.decode import classify, judged_rows
from ledgerline.schemas import Entity

FORGIVING_JSON_OPTIONS = dict(STRICT_JSON_OPTIONS, allowSingleQuotes="true")


def _members(kind: str) -> Column:
    """The members of the object in ``value``, or of the only one in an array there."""
    def read(schema: str) -> Column:
        return F.from_json("value", schema, FORGIVING_JSON_OPTIONS)

    listed = read(f"array<map<string,{kind}>>")
    return F.map_entries(F.when(F.col("value").rlike(r"^[ \t\n\r]*\["), F.when(F.size(listed) == 1, listed[0]))
                         .otherwise(read(f"map<string,{kind}>")))


def _last_place(names: str, name: str) -> Column:
    """The last place of ``name`` (from 0) in an array; NULL if it isn't there."""
    from_end = F.array_position(F.reverse(names), F.lit(name))
    return F.when(from_end > 0, (F.size(names) - from_end).cast("int"))


def _json_text(value: Column, literal: Column) -> Column:
    """A member's value as strict JSON. ``literal`` is needed for numbers that a variant rounds;
    those beyond the range of doubles are read as ``"Infinity"``, in quotes."""
    number = F.regexp_replace(F.translate(literal, '"', ""), "Infinity", "1e999")
    return F.when(F.schema_of_variant(value).rlike("^(DECIMAL|DOUBLE|FLOAT)"), number).otherwise(F.to_json(value))


def reread(rejects: DataFrame, entity: Entity) -> DataFrame:
    """Read the rejected records of one entity's topic again, forgivingly.

    ``rejects`` has the columns of the rejects table. Returns a row for each record with
    its position, the entity's typed fields and ``reason``, which is NULL if it was
    recovered; the fields only count then.
    """
    position = ["topic", "kafka_partition", "kafka_offset", "kafka_ts"]
    mine = rejects.where(F.col("topic") == entity.topic)
    # Explode runs each parser once per record.
    parsed = mine.select(*position, F.explode(F.array(F.struct(
        _members("variant").alias("members"), _members("string").alias("literals")))).alias("read")).select(
        *position, "read.*", F.col("read.members.key").alias("names"))
    parsed = parsed.withColumn("plain", F.transform("names", lambda name: F.translate(
        name, string.ascii_uppercase, string.ascii_lowercase)))
    fields = []
    for name in entity.names:
        place = F.coalesce(_last_place("names", name), _last_place("plain", name))
        text = _json_text(F.get("members", place)["value"], F.get("literals", place)["value"])
        fields += [F.lit("," if fields else "{"), F.lit(f'"{name}":'), text]
    payload = F.concat(*fields, F.lit("}"))  # NULL if a field is missing
    return judged_rows(classify(parsed.select(*position, payload.cast("binary").alias("value")), entity), entity)
