"""Spark session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every job in the package assumes. Times are read and written in UTC,
# ANSI arithmetic raises on overflow instead of wrapping, and adaptive execution
# is left on so that join strategy, skew splitting and partition counts are
# chosen from runtime statistics rather than from estimates.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of a shuffle partition after coalescing; large partitions
    # keep the task count manageable on very large inputs.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "ledgerline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied.

    ``shuffle_partitions`` should follow the data volume: about one partition
    per 128-256 MB of shuffled data on a cluster, the core count locally.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, landed tables and result tables.

    It is the session's checkpoint directory (``spark.checkpoint.dir`` or one
    set with ``SparkContext.setCheckpointDir``), which on a cluster must name
    storage every executor can reach. Only a local session without one gets a
    fresh temporary folder, so that tests and laptops work out of the box.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to shared storage before running ledgerline jobs")
    root = tempfile.mkdtemp(prefix="ledgerline-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")
