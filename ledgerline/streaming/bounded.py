"""Live results whose state stays small, judged by broker time.

Whether a record counts here depends on its own broker time alone, never on what
has been read before it, so micro-batches may cut the topics anywhere. Each result
keeps its open rows in a table that is replaced after every micro-batch, and moves
rows to an append-only table once nothing can change them any more: when all topic
partitions have been read past them. That needs the records of a partition in the
order of their offsets, and all partitions from the first micro-batch on, which is
how Kafka delivers them. A partition that falls silent holds this back, not the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.functions.times import floor_time, parse_order_time
from ledgerline.operators.decode import accepted, classify
from ledgerline.schemas import ORDER_ITEMS, ORDERS
from ledgerline.streaming.sinks import LandedTable, VersionedTable, bind_checkpoint

MINUTE_US = 60_000_000
_POSITION = ("kafka_partition", "kafka_offset", "kafka_ts")

_READ_UP_TO = T.StructType([T.StructField("topic", T.StringType()), T.StructField("kafka_partition", T.IntegerType()),
                            T.StructField("us", T.LongType())])


class Progress:
    """How far each topic partition has been read, as its latest broker time in microseconds."""

    def __init__(self, root: str, topics: int):
        self.table = VersionedTable(root, _READ_UP_TO)
        self.topics = topics

    def advance(self, spark: SparkSession, records: DataFrame, batch_id: int) -> int:
        """Take note of a micro-batch; returns the time up to which every partition has been read."""
        new = records.select("topic", "kafka_partition", F.unix_micros("kafka_ts").alias("us"))
        both = self.table.read(spark, before=batch_id).unionByName(new)
        self.table.write(spark, both.groupBy("topic", "kafka_partition").agg(F.max("us").alias("us")), batch_id)
        seen, least = self.table.read(spark, before=batch_id + 1).agg(F.count_distinct("topic"), F.min("us")).first()
        return least if seen == self.topics else -(1 << 62)

    def newest(self, spark: SparkSession) -> Column:
        """The latest broker time of all."""
        return self.table.read(spark).agg(F.max("us")).scalar()


def _start(spark: SparkSession, stream: DataFrame, checkpoint: str, tables: list[LandedTable], process,
           available_now: bool, trigger_seconds: int) -> StreamingQuery:
    run_id, state = bind_checkpoint(spark, checkpoint, tables)
    writer = stream.writeStream.option("checkpointLocation", state).foreachBatch(process(run_id))
    return (writer.trigger(availableNow=True) if available_now
            else writer.trigger(processingTime=f"{trigger_seconds} seconds")).start()


class BoundedMinuteCounts:
    """Orders per minute of order time, of orders that arrive in time.

    An order counts if its order time is readable, its broker time is at most
    ``bound_minutes`` after the end of its order minute, and its order time at most that
    much after its broker time. Other orders go to the table ``aside``. Counts of
    minutes past the bound leave the state for the table ``closed``.
    """

    COUNTS = T.StructType([T.StructField("order_minute", T.TimestampType()), T.StructField("order_count", T.LongType())])
    ASIDE = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
                          T.StructField("kafka_ts", T.TimestampType()), *ORDERS.schema.fields])

    def __init__(self, root: str, bound_minutes: int = 10):
        self.bound_us = bound_minutes * MINUTE_US
        self.closed, self.open = LandedTable(f"{root}/closed", self.COUNTS), VersionedTable(f"{root}/open", self.COUNTS)
        self.aside, self.progress = LandedTable(f"{root}/aside", self.ASIDE), Progress(f"{root}/progress", 1)

    def _process(self, run_id: str):
        def process(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            complete = self.progress.advance(spark, batch, batch_id)
            minute = floor_time("order_ts", "minute")
            ordered, sent = F.unix_micros("order_ts"), F.unix_micros("kafka_ts")
            in_time = ((sent <= F.unix_micros("order_minute") + MINUTE_US + self.bound_us)
                       & (ordered <= sent + self.bound_us))
            orders = (accepted(classify(batch, ORDERS), ORDERS, _POSITION)
                      .withColumn("order_ts", parse_order_time("order_date")).withColumn("order_minute", minute)
                      .withColumn("in_time", F.coalesce(in_time, F.lit(False)))).persist()
            try:
                self.aside.write_batch(orders.where("NOT in_time").select(*self.ASIDE.names), run_id, batch_id)
                new = orders.where("in_time").groupBy("order_minute").agg(F.count(F.lit(1)).alias("order_count"))
                counts = (self.open.read(spark, before=batch_id).unionByName(new).groupBy("order_minute")
                          .agg(F.sum("order_count").alias("order_count")))
                past = F.unix_micros("order_minute") + MINUTE_US + self.bound_us < complete
                self.closed.write_batch(counts.where(past), run_id, batch_id)
                self.open.write(spark, counts.where(~past), batch_id)
            finally:
                orders.unpersist()
        return process

    def start(self, spark: SparkSession, source, checkpoint: str, available_now: bool = False,
              trigger_seconds: int = 10) -> StreamingQuery:
        return _start(spark, source.read_stream(spark, ORDERS.topic), checkpoint, [self.closed, self.aside],
                      self._process, available_now, trigger_seconds)

    def read(self, spark: SparkSession) -> DataFrame:
        """The count of each minute so far, of closed and open ones."""
        return (self.closed.read(spark).unionByName(self.open.read(spark)).groupBy("order_minute")
                .agg(F.sum("order_count").alias("order_count")))


class MissingItemsAlerts:
    """Orders whose items have not been sent within ``within_minutes`` before or after them.

    Orders wait in the state until an item with their order id appears or the time is
    up; then they go to the table ``alerts``. Items are kept as the first and last
    broker time of each order id and stretch of time, which is all that later orders
    need. An item sent later doesn't withdraw an alert.
    """

    ALERTS = T.StructType([T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
                           *ORDERS.schema.fields, T.StructField("sent_ts", T.TimestampType())])
    ITEMS = T.StructType([T.StructField("order_id", T.IntegerType()), T.StructField("stretch", T.LongType()),
                          T.StructField("first_us", T.LongType()), T.StructField("last_us", T.LongType())])

    def __init__(self, root: str, within_minutes: int = 10):
        self.within_us = within_minutes * MINUTE_US
        self.alerts, self.waiting = LandedTable(f"{root}/alerts", self.ALERTS), VersionedTable(f"{root}/waiting", self.ALERTS)
        self.items, self.progress = VersionedTable(f"{root}/items", self.ITEMS), Progress(f"{root}/progress", 2)

    def _stretch(self, us: Column) -> Column:
        return F.floor(us / self.within_us)

    def _unserved(self, orders: DataFrame, items: DataFrame) -> DataFrame:
        """Orders without an item in time. A stretch is as long as the time allowed: any item of the
        order's own stretch will do, and of its neighbours the item closest to the order decides."""
        def seen_from(stretch: Column, **times: Column) -> Column:
            return F.struct(stretch.alias("stretch"), *[times.get(n, F.lit(None).cast("long")).alias(n)
                                                        for n in ("own", "before", "after")])

        stretch, first, last = F.col("stretch"), F.col("first_us"), F.col("last_us")
        near = items.select("order_id", F.inline(F.array(
            seen_from(stretch, own=first), seen_from(stretch + 1, before=last), seen_from(stretch - 1, after=first))))
        near = near.groupBy("order_id", "stretch").agg(F.max("own").alias("own"), F.max("before").alias("before"),
                                                       F.min("after").alias("after"))
        us = F.unix_micros("sent_ts")
        served = (F.col("own").isNotNull() | F.coalesce(us - F.col("before") <= self.within_us, F.lit(False))
                  | F.coalesce(F.col("after") - us <= self.within_us, F.lit(False)))
        return (orders.withColumn("stretch", self._stretch(us)).join(near, ["order_id", "stretch"], "left")
                .where(~served).select(*self.ALERTS.names))

    def _process(self, run_id: str):
        def process(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            complete = self.progress.advance(spark, batch, batch_id)
            sent = F.unix_micros("kafka_ts")
            orders = accepted(classify(batch.where(F.col("topic") == ORDERS.topic), ORDERS), ORDERS, _POSITION)
            items = accepted(classify(batch.where(F.col("topic") == ORDER_ITEMS.topic), ORDER_ITEMS), ORDER_ITEMS, _POSITION)
            items = items.select("order_id", self._stretch(sent).alias("stretch"), sent.alias("first_us"), sent.alias("last_us"))
            known = (self.items.read(spark, before=batch_id).unionByName(items).groupBy("order_id", "stretch")
                     .agg(F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"))).persist()
            waiting = self.waiting.read(spark, before=batch_id).unionByName(
                orders.withColumnRenamed("kafka_ts", "sent_ts").select(*self.ALERTS.names))
            unserved = self._unserved(waiting, known).persist()
            try:
                decided = F.unix_micros("sent_ts") + self.within_us < complete
                self.alerts.write_batch(unserved.where(decided), run_id, batch_id)
                self.waiting.write(spark, unserved.where(~decided), batch_id)
                self.items.write(spark, known.where(F.col("last_us") + self.within_us >= complete), batch_id)
            finally:
                unserved.unpersist()
                known.unpersist()
        return process

    def start(self, spark: SparkSession, source, checkpoint: str, available_now: bool = False,
              trigger_seconds: int = 10) -> StreamingQuery:
        both = source.read_stream(spark, ORDERS.topic).unionByName(source.read_stream(spark, ORDER_ITEMS.topic))
        return _start(spark, both, checkpoint, [self.alerts], self._process, available_now, trigger_seconds)

    def read(self, spark: SparkSession) -> DataFrame:
        """All alerts: those decided, and waiting orders whose time is up by the newest record read."""
        waiting = self.waiting.read(spark).withColumn("newest", self.progress.newest(spark))
        due = waiting.where(F.unix_micros("sent_ts") + self.within_us < F.col("newest")).drop("newest")
        return self.alerts.read(spark).unionByName(due)
