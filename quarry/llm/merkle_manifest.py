"""Merkle manifest of a data set: one digest for all rows, and a proof for each of them.

Rows are leaves, ordered within groups.  Every two consecutive nodes are hashed into their
parent until one node per group remains, its subroot; the subroots make one more tree, whose
top is the root.  Who knows the root can check any row with the siblings on its path alone.

Nodes never move.  A node of level l stands in the row of its first leaf, so its sibling is
2^l rows away: a lag or lead of fixed offset, masked by the node's slot and by whether the run
is complete, supplies it, and first-child rows hash the parent.  Windows hold subtrees of
:data:`LEVELS` levels, so a group of any size is spread over tasks; the tops of these subtrees
are the leaves of the next tier.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shared import saved
from quarry.sources.tables import read_table

#: Levels of a subtree that one window holds, so at most 1,024 rows.
LEVELS = 10


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each field as ``length:value`` in UTF-8 bytes, or ``-`` if it is null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``pos``, the place of each row within its ``key`` from 0, and ``size``, the rows of the key.

    Rows are range-partitioned and numbered in their partitions; only one count per key and
    partition is summed up, so no task sees a whole key.
    """
    ranged = saved(rows.repartitionByRange("key", *order).sortWithinPartitions("key", *order)
                   .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "ranged")
    by_key = Window.partitionBy("key")
    counts = ranged.groupBy("key", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    shifts = saved(counts.select("key", "part", F.sum("n").over(by_key).alias("size"), (
        F.sum("n").over(by_key.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")), "shifts")
    return ranged.join(shifts, ["key", "part"]).withColumn("pos", F.col("row") + F.col("shift")) \
        .drop("part", "row", "shift")


def _subtrees(nodes: DataFrame) -> DataFrame:
    """Adds ``path``, the siblings up to the top of the node's subtree, and ``top`` on its first row."""
    block = Window.partitionBy("key", "block").orderBy("pos")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at = F.col("pos").bitwiseAND((1 << LEVELS) - 1)
    rows = nodes.withColumns({"block": F.shiftright("pos", LEVELS), "top": F.col("digest")})
    for level in range(LEVELS):
        step = 1 << level
        first_child = at.bitwiseAND(2 * step - 1) == 0
        second_child = at.bitwiseAND(2 * step - 1) == step
        complete = F.col("pos") + step < F.col("size")
        sibling = F.when(second_child, F.lag("top", step).over(block)) \
            .when(first_child & complete, F.lead("top", step).over(block))
        rows = rows.withColumn(f"s{level}", F.when(first_child | second_child, F.struct(sibling.alias("s"))))
        parent = F.sha2(F.concat("top", F.coalesce(F.col(f"s{level}.s"), F.lit(""))), 256)
        rows = rows.withColumn("top", F.when(F.col("size") <= step, F.col("top")).when(first_child, parent))
    steps = []
    for level in range(LEVELS):  # every leaf takes the sibling of the ancestor that stands before it
        sibling = F.last(f"s{level}", ignorenulls=True).over(so_far)["s"]
        left = at.bitwiseAND(1 << level) != 0
        steps.append(F.struct(F.when(left, sibling).alias("left"), F.when(~left, sibling).alias("right")))
    height = reduce(lambda a, b: a + b, ((F.col("size") > (1 << level)).cast("int") for level in range(LEVELS)))
    return rows.withColumn("path", F.slice(F.array(*steps), F.lit(1), height)) \
        .drop(*(f"s{level}" for level in range(LEVELS)))


def _trees(nodes: DataFrame) -> DataFrame:
    """Each node with its whole ``path`` and the ``top`` of its key's tree."""
    blocks = saved(_subtrees(nodes), "subtrees")
    tops = blocks.where(F.col("pos") % (1 << LEVELS) == 0)
    largest = tops.agg(F.max("size")).first()[0] or 0
    above = tops.select("key", F.col("block").alias("pos"), F.col("top").alias("digest"),
                        F.ceil(F.col("size") / (1 << LEVELS)).alias("size"))
    if largest > 1 << LEVELS:
        above = _trees(above)
    else:
        above = above.select("key", "pos", F.lit(None).cast(blocks.schema["path"].dataType).alias("path"),
                             F.col("digest").alias("top"))
    above = above.select("key", F.col("pos").alias("block"), F.col("path").alias("upper"), "top")
    return blocks.drop("top").join(above, ["key", "block"]) \
        .withColumn("path", F.concat("path", F.coalesce("upper", F.array().cast(blocks.schema["path"].dataType)))) \
        .drop("block", "upper")


def manifest(leaves: DataFrame, group: str, order: Sequence[str], digest: str = "leaf") -> DataFrame:
    """``leaves`` with ``path``, ``subroot`` and ``root``.

    ``digest`` names the column with each row's hexadecimal digest, ``group`` that of its group and
    ``order`` those that order a group's rows; rows equal in ``order`` stand by their digest.  Nulls
    come first, and a null group is a group.  ``path`` lists, from the leaf to the root, the digest on
    the node's ``left`` or ``right``; both are null where a node was hashed alone.  Other columns stay,
    unless they are called like one of these.  An empty table has no rows and no root.
    """
    kept = [c for c in leaves.columns if c not in ("path", "subroot", "root")]
    rows = leaves.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("key"),
                         F.struct(*(F.col(f"`{c}`") for c in order)).alias("order"), F.col(digest).alias("digest"),
                         F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row_"))
    lower = _trees(_placed(rows, ["order", "digest"]))
    subroots = saved(lower.where("pos = 0").select(F.lit("").alias("key"), F.col("key").alias("group"),
                                                   F.col("top").alias("digest")), "subroots")
    upper = saved(_trees(_placed(subroots, ["group"])).select(
        F.col("group").alias("key"), F.col("path").alias("upper"), F.col("top").alias("root")), "root")
    return lower.join(upper, "key").select("row_.*", F.concat("path", "upper").alias("path"),
                                           F.col("top").alias("subroot"), "root")


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path; the leaf is genuine if it is the known one."""
    none = F.lit("")
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(
        F.coalesce(s["left"], none), node, F.coalesce(s["right"], none)), 256))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Proof of every document, and whether it notices that a seventh of them were changed.

    The change adds 1 to ``n_chars``; where that is null, nothing changes.
    """
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = read_table(spark, root, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    forged = row_digest([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields])
    leaves = docs.select("doc_id", "lang", row_digest([F.col(c) for c in fields]).alias("leaf"),
                         F.when(changed & F.col("n_chars").isNotNull(), forged).alias("forged"))
    siblings = F.transform("path", lambda s: F.coalesce(s["left"], s["right"], F.lit("")))
    return manifest(saved(leaves, "leaves"), "lang", ["doc_id"]).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        folded(F.coalesce("forged", "leaf"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
