"""Ad-hoc SQL over the sales tables.

The user's SQL text runs in Spark's dialect with named parameters
(``:name``), bound by Spark rather than pasted into the text, so a parameter
can never change the statement. The tables are visible under their landed
names, ``shop_orders``, ``shop_order_items``, ``shop_customers`` and
``shop_products``, which leaves any other ``orders`` view of the session alone.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.tables import SalesTables

# An example of the questions analysts ask: how prices spread over the sizes of lines.
EXAMPLE_SQL = """
SELECT quantity, COUNT(*) AS lines, COUNT(DISTINCT product_id) AS products,
       MIN(price) AS lowest_price, MAX(price) AS highest_price
FROM shop_order_items
WHERE quantity >= :min_quantity
GROUP BY quantity
ORDER BY quantity
"""


def run_sql(spark: SparkSession, tables: SalesTables, sql: str,
            params: dict[str, Any] | None = None) -> DataFrame:
    """Run ``sql`` with named ``params`` over ``tables``."""
    tables.register_views(prefix="shop_")
    return spark.sql(sql, args=params or {})
