"""Results kept current while records stream in.

Every job decodes its topic exactly as the ingest does (rejects are left
out), keeps its running state in the checkpoint and writes through a sink
that a replayed micro-batch overwrites instead of adding to, so batch
boundaries and restarts do not change the final result.

State size: jobs without an event-time bound (per-minute counts with no
lateness limit, first-seen order ids, the order-item join that must not lose
late pairs) keep state that grows with the distinct keys they have seen. They
are configured for the RocksDB state store, which keeps that state on local
disk and in the checkpoint rather than in executor memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.money import line_amount
from ledgerline.functions.times import floor_time, parse_order_time
from ledgerline.operators.decode import accepted, classify
from ledgerline.plans.master import latest_by_key
from ledgerline.schemas import ORDER_ITEMS, ORDERS, Entity
from ledgerline.streaming.sinks import LandedTable, VersionedTable, bind_checkpoint

_POSITION = ("kafka_ts", "kafka_partition", "kafka_offset")


def decoded_stream(spark: SparkSession, source, entity: Entity,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """A topic as a stream of accepted, typed rows."""
    records = source.read_stream(spark, entity.topic)
    return accepted(classify(records, entity), entity, keep)


def _start(writer, available_now: bool, trigger_seconds: int) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def _null_safe_keys(left: DataFrame, right: DataFrame, keys: list[str]):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def upsert_updates(result: VersionedTable, keys: list[str]):
    """foreachBatch function replacing the rows of the updated keys (NULL
    keys included) by the batch's rows, which carry absolute values."""
    def merge(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        updates = updates.persist()  # read twice, but the state must be updated once
        try:
            current = result.read(spark, before=batch_id)
            kept = current.join(updates, _null_safe_keys(current, updates, keys), "left_anti")
            result.write(spark, kept.unionByName(updates.select(*current.columns)), batch_id)
        finally:
            updates.unpersist()
    return merge


def _run_aggregate(spark: SparkSession, stream: DataFrame, result: VersionedTable, keys: list[str],
                   checkpoint: str, mode: str, available_now: bool,
                   trigger_seconds: int) -> StreamingQuery:
    guard = LandedTable(result.root, result.schema)
    _, state = bind_checkpoint(spark, checkpoint, [guard])
    if mode == "complete":
        def sink(df: DataFrame, batch_id: int) -> None:
            result.write(df.sparkSession, df, batch_id)
    else:
        sink = upsert_updates(result, keys)
    writer = (stream.writeStream.outputMode(mode).option("checkpointLocation", state)
              .foreachBatch(sink))
    return _start(writer, available_now, trigger_seconds)


MINUTE_COUNTS = T.StructType([T.StructField("order_minute", T.TimestampType()),
                              T.StructField("order_count", T.LongType())])


def orders_per_minute_stream(spark: SparkSession, source, result_root: str, checkpoint: str,
                             available_now: bool = False, trigger_seconds: int = 10):
    """Order counts per minute of order time, updated by every micro-batch; a
    late order raises its minute's count whenever it arrives. Unreadable times
    count in the NULL minute."""
    orders = decoded_stream(spark, source, ORDERS)
    counts = (orders.groupBy(floor_time(parse_order_time("order_date"), "minute").alias("order_minute"))
              .agg(F.count(F.lit(1)).alias("order_count")))
    result = VersionedTable(result_root, MINUTE_COUNTS)
    q = _run_aggregate(spark, counts, result, ["order_minute"], checkpoint, "update",
                       available_now, trigger_seconds)
    return q, result


RUNNING_TOTAL = T.StructType([T.StructField("total_revenue", T.LongType()),
                              T.StructField("items", T.LongType())])


def running_total_revenue_stream(spark: SparkSession, source, result_root: str, checkpoint: str,
                                 available_now: bool = False, trigger_seconds: int = 10):
    """Total revenue and item count over all accepted item records so far."""
    items = decoded_stream(spark, source, ORDER_ITEMS)
    total = items.agg(F.sum(line_amount()).alias("total_revenue"),
                      F.count(F.lit(1)).alias("items"))
    result = VersionedTable(result_root, RUNNING_TOTAL)
    q = _run_aggregate(spark, total, result, [], checkpoint, "complete",
                       available_now, trigger_seconds)
    return q, result


def read_running_total(spark: SparkSession, result: VersionedTable) -> DataFrame:
    """The running total as one row, also before any item arrived."""
    return result.read(spark).agg(F.max("total_revenue").alias("total_revenue"),
                                  F.coalesce(F.max("items"), F.lit(0)).alias("items"))


CATEGORY_REVENUE = T.StructType([T.StructField("category", T.StringType()),
                                 T.StructField("revenue", T.LongType()),
                                 T.StructField("units_sold", T.LongType())])


def incremental_revenue_by_category(spark: SparkSession, source, products: DataFrame,
                                    result_root: str, checkpoint: str,
                                    available_now: bool = False, trigger_seconds: int = 10):
    """Revenue and units per catalogue category, merged into the result
    table each micro-batch. Each streamed item joins every catalogue row with
    its product id."""
    items = decoded_stream(spark, source, ORDER_ITEMS)
    pairs = items.join(products.select("product_id", "category"), "product_id", "inner")
    sums = (pairs.groupBy("category")
            .agg(F.sum(line_amount()).alias("revenue"),
                 F.sum(F.col("quantity").cast("bigint")).alias("units_sold")))
    result = VersionedTable(result_root, CATEGORY_REVENUE)
    q = _run_aggregate(spark, sums, result, ["category"], checkpoint, "update",
                       available_now, trigger_seconds)
    return q, result


ENRICHED_ITEMS = T.StructType(
    [T.StructField(n, T.IntegerType()) for n in ORDER_ITEMS.names]
    + [T.StructField("product_name", T.StringType()), T.StructField("category", T.StringType())])

ZERO_ID_PARTS = 32

ORDER_ITEM_PAIRS = T.StructType(
    [T.StructField("order_id", T.IntegerType()), T.StructField("customer_id", T.IntegerType()),
     T.StructField("order_date", T.StringType())]
    + [T.StructField(n, T.IntegerType()) for n in ("order_item_id", "product_id", "quantity", "price")])


def _append(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str,
            available_now: bool, trigger_seconds: int) -> StreamingQuery:
    guard = LandedTable(path, T.StructType([]))
    _, state = bind_checkpoint(spark, checkpoint, [guard])
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", f"{path}/data").option("checkpointLocation", state))
    return _start(writer, available_now, trigger_seconds)


def read_appended(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows committed by an appending stream (read through the sink's log)."""
    from ledgerline.sources import fs
    if not fs.exists(spark, f"{path}/data/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/data")


def dedup_orders_stream(spark: SparkSession, source, path: str, checkpoint: str,
                        available_now: bool = False, trigger_seconds: int = 10,
                        within: str | None = None) -> StreamingQuery:
    """Append each order id the first time it is seen.

    Seen ids are kept in the checkpointed state across restarts. With
    ``within`` (e.g. ``"3 hours"``) ids are only remembered that long after the
    order time, which bounds the state when retries are known to arrive within
    that delay."""
    orders = decoded_stream(spark, source, ORDERS)
    if within:
        orders = (orders.withColumn("_ts", parse_order_time("order_date"))
                  .withWatermark("_ts", within).dropDuplicatesWithinWatermark(["order_id"])
                  .drop("_ts"))
    else:
        orders = orders.dropDuplicates(["order_id"])
    return _append(spark, orders, path, checkpoint, available_now, trigger_seconds)


def enrich_items_stream(spark: SparkSession, source, products: DataFrame, path: str,
                        checkpoint: str, available_now: bool = False,
                        trigger_seconds: int = 10) -> StreamingQuery:
    """Append each streamed item joined to every catalogue row with its
    product id, with the product's name and category."""
    items = decoded_stream(spark, source, ORDER_ITEMS)
    enriched = items.join(products.select("product_id", "product_name", "category"),
                          "product_id", "inner").select(
        *ORDER_ITEMS.names, "product_name", "category")
    return _append(spark, enriched, path, checkpoint, available_now, trigger_seconds)


def join_orders_items_stream(spark: SparkSession, source, path: str, checkpoint: str,
                             available_now: bool = False,
                             trigger_seconds: int = 10) -> StreamingQuery:
    """Append every pair of a streamed order and a streamed item with the same
    order id, whichever arrives first; neither side is ever forgotten, so no
    pair is lost for arriving late.

    Unreadable ids all become 0. The items of that id are dealt out over
    ``ZERO_ID_PARTS`` parts, and its orders are copied to each of them."""
    orders = decoded_stream(spark, source, ORDERS).withColumn("part", F.explode(
        F.when(F.col("order_id") == 0, F.sequence(F.lit(0), F.lit(ZERO_ID_PARTS - 1))).otherwise(F.array(F.lit(0)))))
    items = (decoded_stream(spark, source, ORDER_ITEMS).withColumnRenamed("order_id", "item_order_id")
             .withColumn("item_part", F.when(F.col("item_order_id") == 0, F.pmod(
                 F.hash("order_item_id", "product_id", "quantity", "price"), F.lit(ZERO_ID_PARTS))).otherwise(0)))
    joined = orders.join(items, (orders["order_id"] == items["item_order_id"])
                         & (orders["part"] == items["item_part"]), "inner").select(
        "order_id", "customer_id", "order_date", "order_item_id", "product_id", "quantity", "price")
    return _append(spark, joined, path, checkpoint, available_now, trigger_seconds)


def watermarked_minute_counts_stream(spark: SparkSession, source, path: str, checkpoint: str,
                                     lateness: str = "10 minutes", available_now: bool = False,
                                     trigger_seconds: int = 10) -> StreamingQuery:
    """Final per-minute order counts, each emitted once the event-time
    watermark (the latest order time seen minus ``lateness``) has passed the
    minute. Records later than that are dropped; unreadable times are left out,
    and so are order times over ``lateness`` after the record was sent, which would
    close every minute before them. :class:`ledgerline.streaming.bounded.BoundedMinuteCounts`
    keeps such orders in a table."""
    orders = decoded_stream(spark, source, ORDERS, ("kafka_ts",))
    timed = (orders.withColumn("order_ts", parse_order_time("order_date"))
             .where(F.col("order_ts") <= F.col("kafka_ts") + F.expr(f"interval {lateness}"))
             .withWatermark("order_ts", lateness))
    counts = (timed.groupBy(F.window("order_ts", "1 minute").alias("w"))
              .agg(F.count(F.lit(1)).alias("order_count"))
              .select(F.col("w.start").alias("order_minute"), "order_count"))
    return _append(spark, counts, path, checkpoint, available_now, trigger_seconds)


def upsert_latest(result: VersionedTable, key: str, values: list[str], table: str | None = None):
    """foreachBatch function merging a batch of master-data records into the
    current table: per key the latest record wins (kafka_ts, then partition,
    then offset), so older and already-seen records change nothing. The catalog
    name ``table``, if given, then stands for the merged content."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        current = result.read(spark, before=batch_id).withColumnRenamed("updated_ts", "kafka_ts")
        fresh = latest_by_key(batch, key, values + ["kafka_partition", "kafka_offset"])
        fresh = fresh.withColumnRenamed("updated_ts", "kafka_ts")
        merged = latest_by_key(current.unionByName(fresh), key,
                               values + ["kafka_partition", "kafka_offset"])
        result.write(spark, merged.select(*result.schema.names), batch_id)
        if table:
            result.publish(spark, table, batch_id)
    return merge


def _current_schema(entity: Entity, key: str) -> T.StructType:
    fields = [f for f in entity.schema.fields]
    return T.StructType(
        [T.StructField(f.name, f.dataType) for f in fields]
        + [T.StructField("updated_ts", T.TimestampType()),
           T.StructField("kafka_partition", T.IntegerType()),
           T.StructField("kafka_offset", T.LongType())])


def latest_master_stream(spark: SparkSession, source, entity: Entity, result_root: str,
                         checkpoint: str, available_now: bool = False,
                         trigger_seconds: int = 10, table: str | None = None):
    """Keep one current row per id of a master-data topic (customers or
    products), merged from every micro-batch, also under the catalog name
    ``table`` if given."""
    key = entity.names[0]
    values = entity.names[1:]
    rows = decoded_stream(spark, source, entity, _POSITION)
    result = VersionedTable(result_root, _current_schema(entity, key))
    guard = LandedTable(result.root, result.schema)
    _, state = bind_checkpoint(spark, checkpoint, [guard])
    writer = (rows.writeStream.option("checkpointLocation", state)
              .foreachBatch(upsert_latest(result, key, values, table)))
    return _start(writer, available_now, trigger_seconds), result


def read_current(spark: SparkSession, result: VersionedTable, entity: Entity) -> DataFrame:
    """The current rows in the published columns."""
    return result.read(spark).select(*entity.names, "updated_ts")


