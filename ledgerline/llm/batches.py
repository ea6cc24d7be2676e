"""Helpers for functions that Spark runs over a partition's Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least_rows: int = 1) -> Iterator[pa.Table]:
    """Regroup a partition sorted by ``key`` so that no key is cut.

    Every table holds all rows of each of its keys and at least ``least_rows``
    rows, but for the last one.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and keys[0] != held[-1].column(key)[-1].as_py():
            changes = np.append(0, changes)
        if len(changes) and rows + changes[-1] >= least_rows:
            cut = int(changes[-1])
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, rows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and the number of keys at the end."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def shuffle_parts(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def own_columns(df: DataFrame, *names: str) -> DataFrame:
    """Just the named columns; whatever else the table carries can't clash with ours."""
    return df.select(*names)
