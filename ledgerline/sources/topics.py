"""Topic sources.

A topic is read as a stream (or a batch) of Kafka-style records with the
columns of :data:`ledgerline.schemas.TOPIC_RECORD_SCHEMA`: topic,
kafka_partition, kafka_offset, kafka_ts, key and value.

Two sources give that shape:

* :class:`KafkaTopics` reads a Kafka cluster with Spark's Kafka connector
  (``spark-sql-kafka`` must be on the classpath).
* :class:`RecordArchive` reads Parquet files of retained records, for
  instance a topic archive or a copy of the records made for a backfill. New
  files dropped into the folder are picked up by the stream.

Each ingest subscribes to one topic; the record position (partition, offset)
and broker time are kept so that rejects can be traced and later records can
be told from earlier ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.jsonvalues import payload_text
from ledgerline.schemas import TOPIC_RECORD_SCHEMA


@dataclass
class KafkaTopics:
    """A Kafka cluster. ``options`` are passed to the connector as they are
    (e.g. ``kafka.security.protocol``); ``max_offsets_per_trigger`` bounds a
    micro-batch and ``min_partitions`` splits large offset ranges into more
    tasks without a shuffle."""
    bootstrap_servers: str
    options: dict[str, str] = field(default_factory=dict)
    max_offsets_per_trigger: int | None = None
    min_partitions: int | None = None

    def read_stream(self, spark: SparkSession, topic: str,
                    starting_offsets: str = "earliest") -> DataFrame:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", self.bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", "true"))
        if self.max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(self.max_offsets_per_trigger))
        if self.min_partitions:
            reader = reader.option("minPartitions", str(self.min_partitions))
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return _kafka_columns(reader.load())

    def read_batch(self, spark: SparkSession, topic: str) -> DataFrame:
        reader = (spark.read.format("kafka")
                  .option("kafka.bootstrap.servers", self.bootstrap_servers)
                  .option("subscribe", topic)
                  .option("startingOffsets", "earliest")
                  .option("endingOffsets", "latest"))
        for k, v in self.options.items():
            reader = reader.option(k, v)
        return _kafka_columns(reader.load())


def _kafka_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        "key", "value")


@dataclass
class RecordArchive:
    """Parquet files of retained records under ``path``: a folder, or a glob
    (a stream reads a single file only through a glob) with ``base_path``
    naming the folder the glob is in. A micro-batch takes new files of up to
    ``max_bytes_per_trigger`` bytes together, or ``max_files_per_trigger`` files
    if that is given."""
    path: str
    base_path: str | None = None
    max_files_per_trigger: int | None = None
    max_bytes_per_trigger: int = 256 << 30

    def read_stream(self, spark: SparkSession, topic: str,
                    starting_offsets: str = "earliest") -> DataFrame:
        if starting_offsets != "earliest":
            raise ValueError("a record archive is always read from its first file")
        reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        if self.base_path:
            reader = reader.option("basePath", self.base_path)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        else:
            reader = reader.option("maxBytesPerTrigger", str(self.max_bytes_per_trigger))
        return reader.parquet(self.path).where(F.col("topic") == topic)

    def read_batch(self, spark: SparkSession, topic: str | None = None) -> DataFrame:
        reader = spark.read.schema(TOPIC_RECORD_SCHEMA)
        if self.base_path:
            reader = reader.option("basePath", self.base_path)
        df = reader.parquet(self.path)
        return df if topic is None else df.where(F.col("topic") == topic)


def message_text(records: DataFrame) -> DataFrame:
    """Each record's payload as UTF-8 text with its position; invalid bytes
    become U+FFFD, nothing is trimmed, a null payload stays null."""
    return records.select("topic", "kafka_partition", "kafka_offset",
                          payload_text("value").alias("value"))


def spread(records: DataFrame, tasks: int | None) -> DataFrame:
    """Deal records out over ``tasks`` before decoding, for an archive of a few
    large files that can't be split; with None they stay where they were read.
    Records are hashed by position, so a retried task sees the same rows."""
    return records.repartition(tasks, "topic", "kafka_partition", "kafka_offset") if tasks else records
