"""Helpers the corpus operations share: intermediate tables, groups that span
Arrow batches, and connected components."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir

#: Rows of a group that one task compares at once; larger groups are cut into blocks.
BLOCK_ROWS = 2048
#: Rows whose texts a task holds as Python objects at once.
SLICE_ROWS = 500


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared checkpoint folder and read back.

    Cuts the lineage, so a lost executor costs a reread and not a recomputation.
    """
    path = fresh_dir(df.sparkSession, "llm", name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most :data:`SLICE_ROWS` at once, so that long texts take little memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)
        del batch
        pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no group of equal ``keys`` spans two tables.

    The input must be sorted by ``keys``.  What is held back is one group at most.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cut = batch.num_rows - 1
        last = [batch.column(k)[cut].as_py() for k in keys]
        changed = np.zeros(batch.num_rows, dtype=bool)
        for k, value in zip(keys, last):
            changed |= batch.column(k).to_numpy(zero_copy_only=False) != value
        before = np.flatnonzero(changed)
        if not before.size:
            if held and any(held[-1].column(k)[held[-1].num_rows - 1].as_py() != v
                            for k, v in zip(keys, last)):
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch)
            continue
        start = int(before[-1]) + 1
        yield pa.Table.from_batches([*held, batch.slice(0, start)])
        held = [batch.slice(start)]
    if held:
        yield pa.Table.from_batches(held)


def group_bounds(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Start of each run of equal keys, and the number of rows at the end."""
    new = np.zeros(table.num_rows, dtype=bool)
    new[:1] = True
    for k in keys:
        values = table.column(k).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of ``n`` nodes over links (a, b)."""
    root = np.arange(n)
    while a.size:
        ra, rb = root[a], root[b]
        open_ = ra != rb
        if not open_.any():
            break
        a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            jumped = root[root]
            if np.array_equal(jumped, root):
                break
            root = jumped
    return root


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has long columns ``a`` and ``b``.  Returns ``node`` and
    ``component`` (the smallest node reachable).  Alternates the large-star and
    small-star steps until the links no longer change; every step is a
    pre-aggregated minimum per node joined back to the links, so a node with very
    many links is neither collected nor held by one task.  Self-links are
    allowed; an empty table gives an empty result.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")) \
            .select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(large.where("a <> b").distinct(), "links")
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(small.unionAll(low.select("a", F.col("m").alias("b"))).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(now) == state:
            break
        state = tuple(now)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionAll(edges.select("b", F.col("b").alias("component")).distinct())


def in_blocks(rows: DataFrame, key: str, row_id: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Deal the rows of each ``key`` so that every two of them meet in one bounded group.

    Adds ``block``, ``left`` and ``right``: a group is one ``(key, left, right)``.  A key
    of up to ``block_rows`` rows is one group.  A larger one is cut into blocks by a hash
    of ``row_id``, and every two blocks form a group, as does each block by itself.  So no
    task receives a whole large key, and no pair is missed.
    """
    large = rows.groupBy(key).count().where(F.col("count") > block_rows) \
        .select(key, F.ceil(F.col("count") / block_rows).cast("int").alias("_blocks"))
    dealt = rows.join(large, key, "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1))) \
        .withColumn("block", F.pmod(F.xxhash64(row_id), F.col("_blocks")).cast("int"))
    return dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))) \
        .withColumns({"left": F.least("block", "_other"), "right": F.greatest("block", "_other")}) \
        .drop("_other", "_blocks")
