"""Decoding topic records into typed entity rows, and setting bad ones aside.

A record is accepted when its payload is strict JSON whose top level is an
object holding every field of the entity under its exact, case-sensitive name
(any JSON value will do). Text after the object is ignored, a repeated member
keeps its last value and extra members are ignored. Each field is then coerced
as described in :mod:`ledgerline.functions.jsonvalues`.

A rejected record gets the first reason that applies:

``empty``          the payload is null, empty or only white space
``invalid_json``   it is not strict JSON (single quotes, NaN, truncation, ...)
``not_object``     its top level is an array, string, number or null
``missing_field``  an object that lacks a required field

The payload is parsed once per record: the parse is produced by a one-row
generator, which keeps the optimiser from copying the parser into each filter
that reads a parsed field.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.jsonvalues import (
    STRICT_JSON_OPTIONS, drop_plus, int_from_parts, int_parts, json_kind, payload_text, text_from_parts)
from ledgerline.schemas import ENTITIES, Entity

_CORRUPT = "_corrupt_record"
_POSITION = ("topic", "kafka_partition", "kafka_offset", "kafka_ts")


def _entity(entity: Entity | str) -> Entity:
    return ENTITIES[entity] if isinstance(entity, str) else entity


def _entities(entities) -> list[Entity]:
    if entities is None:
        return list(ENTITIES.values())
    if isinstance(entities, (str, Entity)):
        return [_entity(entities)]
    return [_entity(e) for e in entities]


def classify(records: DataFrame, entities=None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Parse and judge every record of the given entities' topics in one pass.

    Keeps the record's position columns and adds ``value_text`` (the payload as
    UTF-8), ``reason`` (NULL when accepted) and ``_json``, the parsed members of
    all requested entities as variants. Records of other topics get the reason
    ``unknown_topic``. ``carry`` names further input columns to keep. Use
    :func:`accepted` for typed rows.
    """
    # Objects inside a member's value may repeat a name as well; only a session setting allows it.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ents = _entities(entities)
    names: list[str] = []
    for e in ents:
        names += [n for n in e.names if n not in names]
    keep = [c for c in _POSITION if c in records.columns] + list(carry)
    schema = ", ".join([f"`{n}` VARIANT" for n in names] + [f"{_CORRUPT} STRING"])
    options = dict(STRICT_JSON_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT)
    staged = records.select(*keep, F.explode(F.array(payload_text("value"))).alias("value_text"))
    parsed = staged.select(
        *keep, "value_text",
        F.explode(F.array(F.from_json("value_text", schema, options))).alias("_json"))
    text, j, topic = F.col("value_text"), F.col("_json"), F.col("topic")
    missing = None
    for e in ents:
        lacks = None
        for n in e.names:
            lacks = j[n].isNull() if lacks is None else (lacks | j[n].isNull())
        missing = (F.when(topic == e.topic, lacks) if missing is None
                   else missing.when(topic == e.topic, lacks))
    first_char = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    parses_as_any = F.from_json(text, "variant", STRICT_JSON_OPTIONS).isNotNull()
    reason = (F.when(~topic.isin(*[e.topic for e in ents]) | topic.isNull(), F.lit("unknown_topic"))
              .when(text.isNull() | text.rlike(r"^[ \t\n\r]*$"), F.lit("empty"))
              .when(j[_CORRUPT].isNotNull(),
                    F.when((first_char != "{") & parses_as_any, F.lit("not_object"))
                    .otherwise(F.lit("invalid_json")))
              .when(missing, F.lit("missing_field")))
    return parsed.select(*keep, "value_text", reason.alias("reason"), "_json")


def with_typed_fields(df: DataFrame, entity: Entity | str, keep: list[str],
                      parsed: str = "_json") -> DataFrame:
    """Project ``keep`` plus the entity's fields coerced from the parsed
    variants.

    The coercion is built up in small projections (variant type, literals, JSON
    kind, the member read as each SQL type, then the result), so that every
    generated method stays well under the JVM's size limit and each piece is
    computed once. The typed row leaves through a one-row generator: filters
    that later joins infer (``product_id IS NOT NULL``) then apply to the
    result instead of being pushed down and copying the whole coercion into
    the predicate."""
    entity = _entity(entity)
    j = F.col(parsed)
    names = entity.names
    ints = [n for n, k in entity.fields if k == "int"]
    texts = [n for n, k in entity.fields if k == "text"]

    def c(prefix, n):
        return F.col(f"_{prefix}_{n}")

    step = df.select(*keep, F.col("value_text").alias("_text"), *[j[n].alias(f"_v_{n}") for n in names])
    step = step.select(*keep, "_text", *[c("v", n) for n in names],
                       *[F.schema_of_variant(c("v", n)).alias(f"_t_{n}") for n in names])
    # Few records hold a number that is no 64-bit integer; only those are parsed again.
    other_number = reduce(or_, [c("t", n).rlike("^(DECIMAL|DOUBLE|FLOAT)") for n in names])
    literals = F.when(other_number, F.from_json(
        "_text", ", ".join(f"`{n}` STRING" for n in names), STRICT_JSON_OPTIONS))
    step = step.select(*keep, *[c(p, n) for p in "vt" for n in names], literals.alias("_literals"))
    # A number beyond the range of doubles is read as "Infinity", in quotes.
    step = step.select(*keep, *[c(p, n) for p in "vt" for n in names],
                       *[F.when(c("t", n).rlike("^(DECIMAL|DOUBLE|FLOAT)"),
                                F.translate(F.col("_literals")[n], '"', "")).alias(f"_l_{n}") for n in names])
    step = step.select(*keep, *[c(p, n) for p in "vtl" for n in names],
                       *[json_kind(c("v", n), c("l", n), c("t", n)).alias(f"_k_{n}") for n in names])
    pieces = [F.try_variant_get(c("v", n), "$", "string").alias(f"_str_{n}") for n in texts]
    for n in ints:
        for key, col in int_parts(c("v", n), c("k", n), c("t", n)).items():
            pieces.append(col.alias(f"_{key}_{n}"))
    step = step.select(*keep, *[c(p, n) for p in "kl" for n in names], *pieces)
    step = step.select(*keep, *[c(p, n) for p in "kl" for n in names],
                       *[c(p, n) for n in ints for p in ("as_bigint", "as_boolean")],
                       *[drop_plus(c("trimmed_text", n)).alias(f"_unsigned_{n}") for n in ints],
                       *[c("str", n) for n in texts])
    out = []
    for n, kind in entity.fields:
        value = (int_from_parts(c("k", n), c("as_bigint", n), c("l", n), c("as_boolean", n), c("unsigned", n))
                 if kind == "int" else text_from_parts(c("k", n), c("str", n), c("l", n)))
        out.append(value.alias(n))
    typed = step.select(*keep, F.explode(F.array(F.struct(*out))).alias("_row"))
    return typed.select(*keep, *[F.col(f"_row.{n}").alias(n) for n in names])


def accepted(classified: DataFrame, entity: Entity | str,
             keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """The typed rows of one entity's accepted records, with the requested
    position columns."""
    entity = _entity(entity)
    cols = [c for c in keep if c in classified.columns]
    mine = classified.where(F.col("reason").isNull() & (F.col("topic") == entity.topic))
    return with_typed_fields(mine, entity, cols)


def rejected(classified: DataFrame) -> DataFrame:
    """One row per rejected record of an entity topic: topic, position, broker
    time, payload text and reason."""
    return classified.where(F.col("reason").isNotNull() & (F.col("reason") != "unknown_topic")).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts",
        F.col("value_text").alias("value"), "reason")


def judged_rows(classified: DataFrame, entity: Entity | str) -> DataFrame:
    """One row per record of the entity's topic: its position, ``reason``, and the
    typed fields if accepted or the payload text as ``value`` if not."""
    mine = classified.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value_text")))
    return with_typed_fields(mine, entity, [*_POSITION, "value", "reason"])


def decode_topic(records: DataFrame, entity: Entity | str,
                 keep: tuple[str, ...] = ("kafka_partition", "kafka_offset")) -> DataFrame:
    """Accepted typed rows of one entity's topic; other topics are skipped."""
    entity = _entity(entity)
    mine = records.where(F.col("topic") == entity.topic)
    return accepted(classify(mine, entity), entity, keep)


def rejects_of_all_topics(records: DataFrame) -> DataFrame:
    """Rejected records of the four entity topics, each judged by its own
    decoder, in one scan."""
    entity_topics = list(ENTITIES.keys())
    return rejected(classify(records.where(F.col("topic").isin(*entity_topics))))
