"""Run a job and the SQL statement of its result (in DuckDB, over the same Parquet files)
and compare the rows."""

from __future__ import annotations

import datetime

import duckdb

TABLES = ("shop_orders", "shop_order_items", "shop_customers", "shop_products", "topic_messages")


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def rows(result) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in result]


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return rows(con.execute(sql).fetchall())


def same_rows(got: list[tuple], expected: list[tuple], ordered: bool) -> bool:
    if ordered:
        return got == expected
    return sorted(map(repr, got)) == sorted(map(repr, expected))
