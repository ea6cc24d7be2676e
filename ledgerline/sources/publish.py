"""Publishing table rows as JSON messages on a topic.

Each row becomes one keyless message whose value is a JSON object with the
row's columns as members under their own names; null values are written as
``null`` rather than left out, so the entity decoder reads every row back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_messages(rows: DataFrame, topic: str) -> DataFrame:
    """One (topic, value) message per row, copies included."""
    value = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"})
    return rows.select(F.lit(topic).alias("topic"), value.alias("value"))


def publish_to_kafka(rows: DataFrame, topic: str, bootstrap_servers: str,
                     options: dict[str, str] | None = None) -> None:
    """Send the rows to a Kafka topic without a key, waiting for every
    in-sync replica to acknowledge (``acks=all``)."""
    msgs = json_messages(rows, topic).select("topic", "value")
    writer = (msgs.write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("kafka.acks", "all"))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_to_folder(rows: DataFrame, topic: str, folder: str) -> str:
    """Append the messages as JSON lines to ``folder/<topic>/``, the offline
    stand-in for a topic; returns the topic folder."""
    path = f"{folder.rstrip('/')}/{topic}"
    json_messages(rows, topic).select("value").write.mode("append").text(path)
    return path


def publish_to_archive(rows: DataFrame, topic: str, folder: str) -> None:
    """Append the messages to a record archive (see
    :class:`ledgerline.sources.topics.RecordArchive`) in the Kafka record
    layout, the offline stand-in for producing to a topic. The Spark
    partition that wrote a message is its topic partition; offsets increase
    within a partition and may have gaps, as Kafka's do; the key is null."""
    msgs = json_messages(rows, topic)
    records = msgs.select(
        F.col("topic"),
        F.spark_partition_id().alias("kafka_partition"),
        F.monotonically_increasing_id().alias("kafka_offset"),
        F.current_timestamp().alias("kafka_ts"),
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"))
    records.write.mode("append").parquet(folder)
