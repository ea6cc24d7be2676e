"""Landing rejected records that can be read after all.

Recovered records are first written to the log ``db/recovered``, one batch a run, and
then to their tables from there. A run that was interrupted between the two is
completed by the next, and a record in the log is never recovered again, so
repeating the job lands nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.recover import reread
from ledgerline.schemas import ENTITIES
from ledgerline.streaming.ingest import Warehouse
from ledgerline.streaming.sinks import LandedTable

RUN = "recovery"
POSITION = ["topic", "kafka_partition", "kafka_offset"]
RECOVERED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()), T.StructField("row_values", T.ArrayType(T.StringType()))])


def recovered_log(warehouse: Warehouse) -> LandedTable:
    return LandedTable(f"{warehouse.root}/db/recovered", RECOVERED_SCHEMA)


def open_rejects(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The rejected records that have not been recovered."""
    return warehouse.rejects.read(spark).join(recovered_log(warehouse).read(spark), POSITION, "left_anti")


def _land(spark: SparkSession, warehouse: Warehouse, batch: int) -> None:
    """Write a batch of the log to the tables that don't have it yet."""
    logged = recovered_log(warehouse).read_batch(spark, RUN, batch)
    for entity in ENTITIES.values():
        table = warehouse.table(entity.table)
        if not table.has_batch(spark, RUN, batch):
            rows = logged.where(F.col("topic") == entity.topic).select(*[
                F.get("row_values", F.lit(i)).cast(f.dataType).alias(f.name) for i, f in enumerate(entity.schema.fields)])
            table.write_batch(rows, RUN, batch)
            warehouse.refresh(spark, entity.table)


def recover_rejects(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Land the open rejects that a forgiving reader can read.

    Returns one row for each rejected record of all runs with ``recovered`` and
    ``row_values``, the landed row as text (null if not recovered).
    """
    log = recovered_log(warehouse)
    done = log.batches(spark, RUN)
    if done:
        _land(spark, warehouse, done[-1])
    waiting = open_rejects(spark, warehouse)
    found = [reread(waiting, e).where("reason IS NULL").select(
        *POSITION, F.array(*[F.col(n).cast("string") for n in e.names]).alias("row_values")) for e in ENTITIES.values()]
    batch = done[-1] + 1 if done else 0
    log.write_batch(reduce(DataFrame.unionByName, found).dropDuplicates(POSITION), RUN, batch)
    _land(spark, warehouse, batch)
    rejects = warehouse.rejects.read(spark).select(*POSITION)
    return rejects.join(log.read(spark), POSITION, "left").select(
        *POSITION, F.col("row_values").isNotNull().alias("recovered"), "row_values")
