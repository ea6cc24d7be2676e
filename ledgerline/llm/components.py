"""Connected components of a large graph, as rounds of DataFrame aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node reachable from each node of ``edges``: columns ``node`` and ``component``.

    Alternates two steps that hang a node's neighbours on the smallest of them,
    first the larger neighbours, then the smaller ones, until only stars are
    left; a few rounds do even for long chains. Each node's minimum is combined
    before the shuffle, and no neighbour list is gathered. Each round is
    checkpointed to the shared folder, so a lost executor costs no more than one round.
    Nodes without edges don't appear.
    """
    work_root(edges.sparkSession)
    links = (edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .where("u <> v").distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        links = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        joined = links.join(lowest, "u")
        links = (joined.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                                 F.struct("u", F.col("m").alias("v")))).alias("e"))
                 .select("e.*").where("u <> v").distinct().checkpoint())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
