"""The tree of shared conversation beginnings.

Conversations that begin with the same turns share a path from the root: a node is
a sequence of turns with which at least one conversation begins. Training on such a
tree computes each shared turn once; the tree tells how much that saves, and where.

A node is named by the smallest conversation that begins with it and by its depth.
Sequences are told apart by 128-bit fingerprints, which exclusive-or combines from
hashes of each turn and its place, so a very long conversation can be worked on in
blocks. Beginnings of a single conversation need no further work. For the others,
each node's totals over its subtree are found by centroid decomposition:

1. In every component, the deepest node that still has half of the component's
   weight below it is its centroid.
2. The component's total below the centroid is added to all nodes on the path from
   the centroid up to the component's top.
3. The centroid is taken out, and what falls apart are the next components.

Every round at least halves the weight of the components. So the number of rounds grows with
the logarithm of the number of turns and not with the length of conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import work_root

BLOCK_TURNS = 1024
IDS_TOGETHER_BITS = 16
_NODE = ["conv", "depth"]
_PART = ["top_conv", "top_depth"]


def number_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """Add ``place``, a turn's number in its conversation (from 1), and ``size``, the number of turns.

    Turns are ordered by ``turn``, null first, and equal ones by ``ties``. Blocks of
    turn numbers are ordered apart, so that one conversation may be very long.
    """
    block = F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-1 << 60)).alias("block")
    turns = turns.select("*", block)
    blocks = Window.partitionBy("conv_id")
    earlier = blocks.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    counts = turns.groupBy("conv_id", "block").count().select(
        "conv_id", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
        F.sum("count").over(blocks).alias("size"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("turn", *ties))
    return (turns.withColumn("inside", inside).join(counts, ["conv_id", "block"])
            .withColumn("place", F.col("before") + F.col("inside")).drop("before", "inside"))


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every beginning of every conversation: its fingerprint ``key``, that without the last turn, and the last text's bytes."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    coded = turns.select("conv_id", "turn", F.octet_length(text).cast("long").alias("bytes"),
                         F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"))
    placed = number_turns(coded, "a", "b")
    codes = [F.xxhash64("place", "a", "b"), F.xxhash64("b", "a", "place")]
    placed = placed.select("conv_id", "block", "place", "size", "bytes", *[c.alias(n) for c, n in zip(codes, "ab")])
    within = Window.partitionBy("conv_id", "block").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("conv_id", "block").agg(*[F.bit_xor(c).alias(c) for c in "ab"]).select(
        "conv_id", "block", *[F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"])
    running = placed.select("*", *[F.bit_xor(c).over(within).alias(f"{c}_run") for c in "ab"]).join(
        carried, ["conv_id", "block"])
    key = [F.col(f"{c}_run").bitwiseXOR(F.col(f"{c}_before")) for c in "ab"]
    return running.select(F.col("conv_id").alias("conv"), F.col("place").alias("depth"), "size", "bytes",
                          F.struct(*[k.alias(c) for k, c in zip(key, "ab")]).alias("key"),
                          F.struct(*[k.bitwiseXOR(F.col(c)).alias(c) for k, c in zip(key, "ab")]).alias("up_key"))


def _below(node: DataFrame, paths: DataFrame) -> DataFrame:
    """Sums of ``leaves`` and ``saved`` over the subtree of each node of a forest.

    ``node`` has the nodes with their ``weight`` over the subtree. ``paths`` has, for
    the conversation of each node, the ``conv`` of all nodes above and their parents'.
    """
    left = node.join(paths.where("depth = 1").select(F.col("path").alias("conv"), F.col("conv").alias("top_conv")), "conv") \
        .select(*_NODE, "weight", "leaves", "saved", "top_conv", F.lit(1).cast("long").alias("top_depth")).checkpoint()
    found = []
    while not left.isEmpty():
        total = left.groupBy(_PART).agg(F.max("weight").alias("total"))
        # The top has all the weight below it, so every component has a centroid.
        centre = (left.join(total, _PART).where("2 * weight >= total").groupBy(_PART)
                  .agg(F.max(F.struct("depth", "conv", "weight")).alias("centre")))
        child = paths.select(F.col("path").alias("conv"), (F.col("depth") - 1).alias("at"),
                             F.col("conv").alias("child"), "up")
        split = (left.join(centre, _PART).withColumn("at", F.col("centre.depth")).join(child, ["conv", "at"], "left")
                 .withColumn("inside", (F.col("depth") > F.col("at")) & F.coalesce(F.col("up") == F.col("centre.conv"), F.lit(False)))
                 .withColumn("is_centre", (F.col("depth") == F.col("at")) & (F.col("conv") == F.col("centre.conv")))
                 .drop("at", "up").checkpoint())
        sums = (split.where("inside OR is_centre").groupBy(*_PART, "centre")
                .agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")))
        upwards = (sums.withColumn("path", F.col("centre.conv")).join(paths, "path")
                   .where("depth BETWEEN top_depth AND centre.depth")
                   .select(*_NODE, "leaves", "saved", F.col("centre.weight").alias("gone")).checkpoint())
        found.append(upwards.drop("gone"))
        left = (split.where("NOT is_centre").join(upwards.select(*_NODE, "gone"), _NODE, "left").select(
            *_NODE, (F.col("weight") - F.coalesce("gone", F.lit(0))).alias("weight"), "leaves", "saved",
            F.when(F.col("inside"), F.col("child")).otherwise(F.col("top_conv")).alias("top_conv"),
            F.when(F.col("inside"), F.col("centre.depth") + 1).otherwise(F.col("top_depth")).alias("top_depth"))
            .checkpoint())
    if not found:
        return node.select(*_NODE, "leaves", "saved")
    return reduce(DataFrame.unionByName, found).groupBy(_NODE).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, which come in order and in pieces."""
    node, digest, out = None, None, []
    for batch in batches:
        for *at, ids in zip(*(batch.column(c).to_pylist() for c in ("conv", "depth", "ids"))):
            if at != node:
                if digest:
                    out.append((*node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if digest:
        out.append((*node, digest.hexdigest()))
    yield pa.RecordBatch.from_pylist([dict(zip(("conv", "depth", "ends"), row)) for row in out], pa.schema(
        [("conv", pa.int64()), ("depth", pa.int64()), ("ends", pa.string())]))


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ``ids`` at each node: decimal, ascending, joined by commas."""
    pieces = (ends.groupBy(*_NODE, F.shiftright("id", IDS_TOGETHER_BITS).alias("piece"))
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list("id")), lambda i: i.cast("string")), ",").alias("ids")))
    return (pieces.repartition(*_NODE).sortWithinPartitions(*_NODE, "piece").select(*_NODE, "ids")
            .mapInArrow(_hashed_lists, "conv long, depth long, ends string"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of all beginnings of conversations, one row for each node.

    ``turns`` has ``conv_id`` (long, never null), ``turn``, ``role`` and ``text``;
    other columns are ignored. A null role or text counts as empty. Turns are ordered
    by ``turn``, null first; equal turns of one conversation in a fixed order of no
    meaning. ``conversations`` may name further ``conv_id``\\s, which have no turns.

    Returns ``conv_id`` (the smallest conversation that begins so), ``depth`` (turns
    from the root, which has none), ``parent_conv_id`` (null for the root), ``n_convs``
    (conversations that begin so), ``n_children``, ``n_leaves`` (childless nodes in the
    subtree, which includes the node), ``saved_tokens`` (bytes of text that need no
    second pass, over the subtree) and ``ends_sha256`` (of the conversations that end
    here: decimal ids, ascending, joined by commas). No conversations give no rows.
    """
    work_root(turns.sparkSession)
    rows = _beginnings(turns).checkpoint()
    nodes = rows.groupBy("depth", "key").agg(
        F.min("conv").alias("conv"), F.count("conv").alias("n_convs"), F.min("bytes").alias("bytes"),
        F.min("up_key").alias("up_key"), F.sum(F.col("size") - F.col("depth") + 1).alias("weight"),
        F.count_if(F.col("size") == F.col("depth")).alias("n_ends")).checkpoint()
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("up_key"), F.col("conv").alias("up"))
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_key").alias("key")).agg(
        F.count("conv").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("own_leaves"))
    nodes = (nodes.join(parents, ["depth", "up_key"], "left").drop("up_key").join(children, ["depth", "key"], "left")
             .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
             # A child of one conversation stands for its whole subtree, which has one leaf.
             .withColumn("leaves", F.when(F.col("n_children") == 0, 1).otherwise(F.col("own_leaves")).cast("long"))
             .withColumn("saved", (F.col("n_convs") - 1) * F.col("bytes")).checkpoint())

    shared = nodes.where("n_convs > 1")
    paths = (rows.select(F.col("conv").alias("path"), "depth", "key")
             .join(shared.select(F.col("conv").alias("path")).distinct(), "path", "left_semi")
             .join(shared.select("depth", "key", "conv", "up"), ["depth", "key"])
             .select("path", "depth", "conv", "up").checkpoint())
    sums = _below(shared, paths).unionByName(
        nodes.where("n_convs = 1").select(*_NODE, F.lit(1).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved")))

    last = rows.where("size = depth").select(F.col("conv").alias("id"), "depth", "key")
    several = last.join(nodes.where("n_ends > 1").select("depth", "key", "conv"), ["depth", "key"]).select(*_NODE, "id")
    single = last.join(nodes.where("n_ends = 1").select("depth", "key", "conv"), ["depth", "key"]).select(
        *_NODE, F.sha2(F.col("id").cast("string"), 256).alias("ends"))
    below = nodes.select(*_NODE, "up", "n_convs", "n_children").join(sums, _NODE)

    everyone = rows.select(F.col("conv").alias("id")).distinct().withColumn("silent", F.lit(False))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").alias("id")).distinct().join(everyone, "id", "left_anti")
        everyone = everyone.unionByName(silent.withColumn("silent", F.lit(True)))
    root_conv, n_convs = everyone.agg(F.min("id"), F.count("id")).first()
    at_root = [F.lit(root_conv).cast("long").alias("conv"), F.lit(0).cast("long").alias("depth")]
    several = several.unionByName(everyone.where("silent").select(*at_root, "id"))
    root = below.where("depth = 1").agg(F.count("conv").alias("n_children"), F.sum("leaves").alias("leaves"),
                                        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved")).select(
        *at_root, F.lit(None).cast("long").alias("up"), F.lit(n_convs).cast("long").alias("n_convs"),
        "n_children", F.coalesce("leaves", F.lit(1)).alias("leaves"), "saved").where(F.lit(n_convs > 0))
    tree = below.withColumn("up", F.coalesce("up", F.lit(root_conv))).unionByName(root)
    return tree.join(single.unionByName(_hashed_ends(several)), _NODE, "left").select(
        F.col("conv").alias("conv_id"), "depth", F.col("up").alias("parent_conv_id"), "n_convs", "n_children",
        F.col("leaves").alias("n_leaves"), F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
