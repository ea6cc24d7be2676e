"""The landed sales tables.

Two layouts are read:

* **Landed Parquet tables**, one folder or file per table named
  ``shop_orders``, ``shop_order_items``, ``shop_customers``, ``shop_products``
  and ``topic_messages``, e.g. an export of the lakehouse tables.
* **Ingest tables** written by :mod:`ledgerline.streaming.ingest`, see
  :class:`ledgerline.streaming.sinks.LandedTable`.

Reports take DataFrames, so either layout (or a catalog table read with
``spark.table``) feeds them the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LANDED_NAMES = {
    "orders": "shop_orders",
    "order_items": "shop_order_items",
    "customers": "shop_customers",
    "products": "shop_products",
}


@dataclass
class SalesTables:
    """The four sales tables as DataFrames."""
    orders: DataFrame
    order_items: DataFrame
    customers: DataFrame
    products: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"orders": self.orders, "order_items": self.order_items,
                "customers": self.customers, "products": self.products}

    def register_views(self, prefix: str = "") -> list[str]:
        """Register the tables as temporary views ``orders``, ``order_items``,
        ``customers`` and ``products`` (with an optional prefix)."""
        names = []
        for name, df in self.as_dict().items():
            df.createOrReplaceTempView(prefix + name)
            names.append(prefix + name)
        return names


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_sales_tables(spark: SparkSession, folder: str) -> SalesTables:
    """The four landed sales tables stored under ``folder``."""
    return SalesTables(**{k: read_landed(spark, folder, v) for k, v in LANDED_NAMES.items()})


def read_topic_records(spark: SparkSession, folder: str) -> DataFrame:
    """The retained topic records (Kafka record layout) stored under ``folder``."""
    return read_landed(spark, folder, "topic_messages")


# Join keys the sales tables are bucketed by: items and orders meet on the
# order id, orders and customers on the customer id, items and products on the
# product id.
BUCKET_KEYS = {"orders": "order_id", "order_items": "order_id",
               "customers": "customer_id", "products": "product_id"}


def write_bucketed(spark: SparkSession, tables: SalesTables, namespace: str = "sales",
                   buckets: int = 64, location: str | None = None) -> list[str]:
    """Write the sales tables as catalog tables bucketed and sorted by their
    join keys, so recurring reports join items to orders without shuffling
    either side.

    Rows are first hash-partitioned by the bucket key into ``buckets``
    partitions (the same hash the bucketing uses), so every task writes a
    single file per bucket. Choose ``buckets`` so that one bucket of the item
    table is a few hundred megabytes."""
    where = f" LOCATION '{location.rstrip('/')}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {namespace}{where}")
    names = []
    for name, df in tables.as_dict().items():
        key = BUCKET_KEYS[name]
        writer = (df.repartition(buckets, key).write.mode("overwrite").format("parquet")
                  .bucketBy(buckets, key).sortBy(key))
        if location:
            writer = writer.option("path", f"{location.rstrip('/')}/{name}")
        writer.saveAsTable(f"{namespace}.{name}")
        names.append(f"{namespace}.{name}")
    return names


def read_bucketed(spark: SparkSession, namespace: str = "sales") -> SalesTables:
    """The bucketed sales tables written by :func:`write_bucketed`."""
    return SalesTables(**{k: spark.table(f"{namespace}.{k}") for k in BUCKET_KEYS})
