"""Product recommendations learned from all purchases.

Customers and products get factors by matrix factorisation (alternating least
squares on implicit feedback): products that the same customers buy end up close.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_root

NUMBER_PARTS = 1024
BLOCK_PAIRS = 1_000_000  # purchases that one task of the factorisation holds


def numbered(ids: DataFrame, name: str, number: str) -> DataFrame:
    """Distinct values of ``name`` with numbers from 0 without gaps, dealt out in parts."""
    parts = ids.select(name).distinct().withColumn("_part", F.pmod(F.xxhash64(name), F.lit(NUMBER_PARTS)))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_part").orderBy(name))
    return (parts.withColumn("_inside", inside).join(before, "_part")
            .select(name, (F.col("_before") + F.col("_inside") - 1).cast("int").alias(number)))


def recommend_products(orders: DataFrame, items: DataFrame, products: DataFrame, k: int = 5,
                       rank: int = 12, seed: int = 7) -> DataFrame:
    """The ``k`` products that each customer is likeliest to buy next, best first:
    ``customer_id``, ``rank`` (from 1), ``product_id`` and ``score``.

    Every customer who bought anything gets recommendations, of the products in the
    catalogue that anybody bought and it has not; fewer than ``k`` only if no more are
    left. Quantities and repeated purchases play no part.
    """
    work_root(orders.sparkSession)
    lines = items.select("order_id", "product_id").distinct()
    all_bought = orders.select("order_id", "customer_id").distinct().join(lines, "order_id").select(
        "customer_id", "product_id").distinct()
    offered = products.select(F.col("product_id").cast("long").alias("product_id")).distinct()
    # Customers who only bought what the catalogue lacks have no row here, but are served below.
    bought = all_bought.join(offered, "product_id").checkpoint()
    customers, goods = numbered(all_bought, "customer_id", "user").checkpoint(), numbered(bought, "product_id", "item").checkpoint()
    pairs = bought.join(customers, "customer_id").join(goods, "product_id").select("user", "item").checkpoint()
    if pairs.isEmpty():
        return all_bought.limit(0).select("customer_id", F.lit(1).alias("rank"), "product_id", F.lit(0.0).alias("score"))
    blocks = max(10, pairs.count() // BLOCK_PAIRS)
    model = ALS(userCol="user", itemCol="item", ratingCol="bought", implicitPrefs=True, rank=rank, alpha=10.0,
                regParam=0.1, maxIter=8, seed=seed, numUserBlocks=blocks).fit(pairs.withColumn("bought", F.lit(1.0)))

    # The best k + n products of a customer with n purchases hold k new ones. Customers are asked
    # for in groups of up to 2, 4, 8 ... purchases, so that this stays in proportion to the purchases.
    counts = pairs.groupBy("user").agg(F.ceil(F.log2(F.count("item").cast("double"))).cast("int").alias("size")).checkpoint()
    sizes = sorted(r["size"] for r in counts.select("size").distinct().collect())
    best = reduce(DataFrame.unionByName, [
        model.recommendForUserSubset(counts.where(F.col("size") == size), k + 2 ** size) for size in sizes])
    # Each customer stays one row until only k products are left.
    by_score = F.sort_array(F.transform("recommendations", lambda r: F.struct(
        (-r["rating"].cast("double")).alias("loss"), r["item"].alias("item"))))
    chosen = F.slice(F.array_except("best.item", "owned"), 1, k)
    new = (best.join(pairs.groupBy("user").agg(F.collect_list("item").alias("owned")), "user")
           .select("user", "owned", by_score.alias("best"))
           # An array of one value: so it is computed once, not for each product.
           .select("user", F.transform(F.array(chosen), lambda items: F.filter(
               "best", lambda r: F.array_contains(items, r["item"])))[0].alias("best")))
    # Without a known purchase, the products most bought come first.
    strangers = customers.join(pairs, "user", "left_anti").select("user")
    popular = pairs.groupBy("item").count().orderBy(F.desc("count"), "item").limit(k)
    total = pairs.select("user").distinct().count()
    favourites = popular.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("count") / total).alias("loss"), "item"))).alias("best")).scalar()
    new = new.unionByName(strangers.withColumn("best", favourites))
    return (new.join(customers, "user").select("customer_id", F.posexplode("best").alias("place", "one"))
            .select("customer_id", (F.col("place") + 1).alias("rank"), "one.item", (-F.col("one.loss")).alias("score"))
            .join(goods, "item").select("customer_id", "rank", "product_id", "score"))
