"""Tables written by streaming jobs, with exactly-once micro-batch writes.

Two Parquet layouts are used; both make a replayed micro-batch overwrite its
own output instead of adding it again, which together with Spark's checkpoint
(offsets are fixed before a batch runs and the batch is committed after)
gives each record exactly once in the table.

* :class:`LandedTable`, append-only: ``root/run=<run>/batch=<n>/`` holds the
  rows of micro-batch ``n`` of the ingest run ``run``. Every run that may write
  to the table is registered under ``root/_runs/``; a checkpoint whose run is
  not registered there is refused, since resuming it would skip the records it
  already committed elsewhere.
* :class:`VersionedTable`, replaced as a whole: ``root/v=<n>/`` is the complete
  content after micro-batch ``n``; readers take the newest committed version.

With a table format such as Delta Lake or Iceberg on the classpath the same
jobs would write through ``foreachBatch`` with that format's idempotent
writes or ``MERGE``; those formats are not bundled here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.sources import fs


class CheckpointMismatch(RuntimeError):
    """A checkpoint was offered to a table it never wrote to."""


class LandedTable:
    """An append-only Parquet table written one micro-batch folder at a time."""

    def __init__(self, root: str, schema: T.StructType):
        self.root = root.rstrip("/")
        self.schema = schema

    def read(self, spark: SparkSession) -> DataFrame:
        """All committed rows of all runs."""
        if not fs.exists(spark, self.root):
            return spark.createDataFrame([], self.schema)
        return (spark.read.schema(self.schema).option("recursiveFileLookup", "true")
                .parquet(self.root))

    def runs(self, spark: SparkSession) -> list[str]:
        return fs.list_names(spark, f"{self.root}/_runs")

    def register_run(self, spark: SparkSession, run_id: str) -> None:
        fs.write_text(spark, f"{self.root}/_runs/{run_id}", run_id)

    def write_batch(self, df: DataFrame, run_id: str, batch_id: int) -> None:
        """Write (or rewrite, when a batch is replayed) one micro-batch."""
        df.write.mode("overwrite").parquet(self._folder(run_id, batch_id))

    def _folder(self, run_id: str, batch_id: int) -> str:
        return f"{self.root}/run={run_id}/batch={batch_id:012d}"

    def has_batch(self, spark: SparkSession, run_id: str, batch_id: int) -> bool:
        """Whether a batch has been written completely."""
        return fs.exists(spark, f"{self._folder(run_id, batch_id)}/_SUCCESS")

    def batches(self, spark: SparkSession, run_id: str) -> list[int]:
        """The complete batches of a run, in order."""
        numbers = [int(n[6:]) for n in fs.list_names(spark, f"{self.root}/run={run_id}") if n.startswith("batch=")]
        return [n for n in sorted(numbers) if self.has_batch(spark, run_id, n)]

    def read_batch(self, spark: SparkSession, run_id: str, batch_id: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self._folder(run_id, batch_id))


def bind_checkpoint(spark: SparkSession, checkpoint: str, tables: list[LandedTable]) -> tuple[str, str]:
    """The run id of ``checkpoint`` and the folder for Spark's own checkpoint
    files, after making sure the checkpoint belongs to every table.

    A new checkpoint gets a new run id that is registered with the tables
    first; an existing one must already be registered with all of them."""
    checkpoint = checkpoint.rstrip("/")
    marker = f"{checkpoint}/run_id"
    state = f"{checkpoint}/state"
    run_id = fs.read_text(spark, marker)
    if run_id is None:
        if fs.exists(spark, state):
            raise CheckpointMismatch(f"{checkpoint} holds stream state but no run id")
        run_id = uuid.uuid4().hex
        for t in tables:
            t.register_run(spark, run_id)
        fs.write_text(spark, marker, run_id)
        return run_id, state
    run_id = run_id.strip()
    for t in tables:
        if run_id not in t.runs(spark):
            raise CheckpointMismatch(
                f"checkpoint {checkpoint} (run {run_id}) does not belong to table {t.root}")
    return run_id, state


class VersionedTable:
    """A result table replaced as a whole after each micro-batch."""

    def __init__(self, root: str, schema: T.StructType):
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[int] = []

    def versions(self, spark: SparkSession) -> list[int]:
        out = []
        for name in fs.list_names(spark, self.root):
            if name.startswith("v=") and fs.exists(spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest committed version (older than ``before`` if given)."""
        vs = [v for v in self.versions(spark) if before is None or v < before]
        if not vs:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.root}/v={vs[-1]:012d}")

    def replace(self, spark: SparkSession, df: DataFrame) -> int:
        """Write ``df`` as the next version; readers switch to it only once it
        is complete, so the old content is replaced atomically. ``df`` may read
        the current version."""
        vs = self.versions(spark)
        version = (vs[-1] + 1) if vs else 0
        self.write(spark, df, version)
        return version

    def publish(self, spark: SparkSession, name: str, version: int) -> None:
        """Let the catalog table ``name`` stand for ``version``, whatever it stood for before."""
        location = f"{self.root}/v={version:012d}"
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        else:
            ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")
        spark.catalog.refreshTable(name)

    def write(self, spark: SparkSession, df: DataFrame, version: int, keep: int = 2) -> None:
        """Write ``version``; versions this writer made earlier in the same
        process are removed beyond the newest ``keep``."""
        df.write.mode("overwrite").parquet(f"{self.root}/v={version:012d}")
        if version not in self._written:
            self._written.append(version)
        while len(self._written) > keep:
            old = self._written.pop(0)
            jvm = spark.sparkContext._jvm
            path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/v={old:012d}")
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


class IcebergTable:
    """An append-only Iceberg catalog table with the interface of
    :class:`LandedTable`, for clusters that have the Iceberg runtime and a
    catalog configured (``spark.sql.catalog.<name>``). Not exercised by the
    tests here, which have no Iceberg runtime.

    Each micro-batch is appended as one snapshot carrying the property
    ``ledgerline.batch = <run>/<batch>``; a replayed batch finds its snapshot
    and is skipped, which makes the append exactly once. Runs that may write
    are registered as table properties ``ledgerline.run.<id>``.
    """

    def __init__(self, name: str, schema: T.StructType):
        self.name = name
        self.schema = schema
        self.root = name

    def create(self, spark: SparkSession) -> None:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({ddl}) USING iceberg")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def runs(self, spark: SparkSession) -> list[str]:
        props = spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        return [r.key[len("ledgerline.run."):] for r in props if r.key.startswith("ledgerline.run.")]

    def register_run(self, spark: SparkSession, run_id: str) -> None:
        self.create(spark)
        spark.sql(f"ALTER TABLE {self.name} SET TBLPROPERTIES ('ledgerline.run.{run_id}' = 'true')")

    def has_batch(self, spark: SparkSession, run_id: str, batch_id: int) -> bool:
        """Always false: :meth:`write_batch` itself passes over what is there."""
        return False

    def write_batch(self, df: DataFrame, run_id: str, batch_id: int) -> None:
        spark = df.sparkSession
        tag = f"{run_id}/{batch_id}"
        done = spark.sql(f"SELECT 1 FROM {self.name}.snapshots "
                         f"WHERE summary['ledgerline.batch'] = '{tag}' LIMIT 1").count()
        if not done:
            df.writeTo(self.name).option("snapshot-property.ledgerline.batch", tag).append()
