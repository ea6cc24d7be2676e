"""Moving the shop to a new installation through topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.schemas import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from ledgerline.sources.publish import publish_to_archive
from ledgerline.sources.tables import SalesTables
from ledgerline.sources.topics import RecordArchive
from ledgerline.streaming.ingest import Warehouse, ingest_all_topics


def rows_left_over(rows: DataFrame, others: DataFrame) -> DataFrame:
    """How many of ``rows`` are left (``changed``) when each of ``others`` cancels one equal row.
    Copies count; both have the same columns, and numbers are compared by value."""
    sides = [df.select(*[F.col(c).cast(rows.schema[c].dataType) for c in rows.columns], F.lit(n).alias("_side"))
             for df, n in ((rows, 1), (others, -1))]
    left = sides[0].union(sides[1]).groupBy(rows.columns).agg(F.sum("_side").alias("_left"))
    return left.agg(F.coalesce(F.sum(F.greatest("_left", F.lit(0))), F.lit(0)).alias("changed"))


def migrate_through_topics(spark: SparkSession, tables: SalesTables, archive: str, warehouse: Warehouse) -> DataFrame:
    """Publish all rows of the four tables to new topics in ``archive`` and ingest those into
    an empty ``warehouse``. Master data is sent completely before orders and their items.

    Returns for each new table the messages ``published``, the rows ``landed``, the
    messages ``rejected`` and how many published rows ``changed`` on the way. Ids beyond
    32 bits do, as the ingest keeps their low 32 bits.
    """
    given = tables.as_dict()
    for entity in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS):
        publish_to_archive(given[entity.table].select(entity.names), entity.topic, archive)
    counts = ingest_all_topics(spark, RecordArchive(archive), warehouse)
    sent = spark.read.parquet(archive).groupBy(F.col("topic").alias("table_name")).agg(F.count(F.lit(1)).alias("published"))
    changed = reduce(DataFrame.unionByName, [
        rows_left_over(given[e.table].select(e.names), warehouse.read(spark, e.table))
        .select(F.lit(e.table).alias("table_name"), "changed") for e in ENTITIES.values()])
    return (counts.join(sent, "table_name", "left").join(changed, "table_name")
            .select("table_name", F.coalesce("published", F.lit(0)).alias("published"), F.col("rows").alias("landed"),
                    "rejected", "changed"))
