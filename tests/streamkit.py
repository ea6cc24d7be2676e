"""Helpers that publish test rows as topic records in a record archive."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import SparkSession

from ledgerline.schemas import TOPIC_RECORD_SCHEMA

BASE_TS = datetime.datetime(2026, 3, 18, 12, 0, 0)


def write_records(spark: SparkSession, folder: str, topic: str, payloads: list, first_offset: int = 0,
                  partition: int = 0, ts: datetime.datetime = BASE_TS) -> None:
    """Append one Parquet file of records for ``topic`` to ``folder``.
    Payloads may be dicts (sent as JSON), strings or None."""
    rows = []
    for i, p in enumerate(payloads):
        text = json.dumps(p) if isinstance(p, dict) else p
        value = None if text is None else bytearray(text.encode("utf-8"))
        rows.append((topic, partition, first_offset + i, ts + datetime.timedelta(seconds=i), None, value))
    spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def as_payloads(rows: list[tuple], names: list[str]) -> list[dict]:
    return [dict(zip(names, r)) for r in rows]
