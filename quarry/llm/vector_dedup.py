"""Near copies among embeddings, exactly, without comparing all pairs.

Spherical k-means centres, fitted on a bounded sample, divide the vectors into cells.  A
vector belongs to the cell of its nearest centre and visits every other cell that may hold
a partner: if x belongs to centre c and lies within distance d of y, then for each centre b,
y.b - y.c <= d |b - c|.  So every pair above the threshold meets in the home cell of each
of its members, where blocks of vectors are multiplied.  Vectors without clear clusters visit
most cells; the result stays exact, at a cost that then grows faster than their number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shared import connected_components, group_bounds, local_roots, saved
from quarry.sources.tables import read_table

#: Most vectors used to fit the centres, and most centres; both are broadcast.
FIT_VECTORS, MAX_CELLS = 20_000, 1024
#: Vectors per cell aimed at, and most that a task holds at home at once.
CELL_VECTORS, HOME_VECTORS = 6000, 8192


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return values / np.sqrt((values * values).sum(axis=1, keepdims=True))


def fit_centres(sample: np.ndarray, cells: int, rounds: int = 12) -> np.ndarray:
    """Unit centres of spherical k-means over unit vectors; a fixed seed picks the start."""
    centres = sample[np.random.default_rng(0).choice(len(sample), min(cells, len(sample)), replace=False)]
    for _ in range(rounds):
        own = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, sample)
        size = np.sqrt((sums * sums).sum(axis=1, keepdims=True))
        centres = np.where(size > 1e-12, sums / np.maximum(size, 1e-12), centres)
    return np.unique(centres, axis=0)


def _cells(vectors: DataFrame, centres: np.ndarray, threshold: float) -> DataFrame:
    """One row per vector and cell it belongs to or visits."""
    shared = vectors.sparkSession.sparkContext.broadcast(centres)
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = shared.value
        apart = np.sqrt(np.maximum(0, 2 - 2 * c @ c.T))
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                near = _matrix(part.column(1)) @ c.T
                own = near.argmax(axis=1)
                rows, cells = np.nonzero(near.max(axis=1, keepdims=True) - near <= reach * apart[own] + 1e-9)
                taken = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cells), pa.array(cells == own[rows])],
                                                 names=[*taken.schema.names, "cell", "home"])

    return vectors.select("node", "embedding", "copies").mapInArrow(
        assign, "node long, embedding array<float>, copies long, cell long, home boolean")


class _HomeBlock:
    """Vectors at home in one block of a cell, compared with each other and with passing visitors."""

    def __init__(self, threshold: float):
        self.threshold, self.parts, self.vectors = threshold, [], None

    def seal(self) -> None:
        """All home vectors are here: compare them with each other."""
        if self.vectors is None:
            table = pa.Table.from_batches(self.parts)
            self.vectors = _matrix(table.column("embedding").combine_chunks())
            self.node, self.copies = (table.column(c).to_numpy() for c in ("node", "copies"))
            self.count, self.root = np.zeros(len(self.node), dtype=np.int64), np.arange(len(self.node))
            for at in range(0, len(self.node), 512):
                self._meet(self.vectors[at:at + 512], self.copies[at:at + 512], at)

    def visit(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Visitors with a partner, and one such partner of each."""
        self.seal()
        hit, first = self._meet(_matrix(batch.column("embedding")), batch.column("copies").to_numpy())
        return batch.column("node").to_numpy()[hit], self.node[first]

    def _meet(self, others: np.ndarray, copies: np.ndarray, at: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        near = others @ self.vectors.T >= self.threshold
        if at is not None:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = False
        self.count += copies @ near
        hit = np.flatnonzero(near.any(axis=1))
        first = near[hit].argmax(axis=1)
        other, home = np.nonzero(near[hit])
        old = np.flatnonzero(self.root != np.arange(len(self.root)))
        links = [(first[other], home), (old, self.root[old])] + ([(hit + at, first)] if at is not None else [])
        self.root = local_roots(len(self.root), *map(np.concatenate, zip(*links)))
        return hit, first


def _links(visits: DataFrame, threshold: float) -> DataFrame:
    """Per vector: linked vectors counted at home, and links that connect its component.

    A cell's home vectors are cut into blocks of bounded size; everything else in the cell
    streams past each block.  A pair is counted at both its homes, once for each member.
    """
    blocks = visits.where("home").groupBy("cell").agg(F.ceil(F.count("*") / HOME_VECTORS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = visits.join(F.broadcast(blocks), "cell") \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("cell", "block", (~(F.col("home") & (own == F.col("block")))).cast("int").alias("visitor"),
                "node", "embedding", "copies")
    order = ["cell", "block", "visitor"]

    def rows(node: np.ndarray, links: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (node, links, other)],
                                          names=["node", "links", "other"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, home = None, None
        for batch in batches:
            bounds = group_bounds(pa.Table.from_batches([batch]), order)
            for start, stop in zip(bounds, bounds[1:]):
                cell, block, visitor = (batch.column(c)[int(start)].as_py() for c in order)
                if (cell, block) != key:
                    if home and home.parts:
                        home.seal()
                        yield rows(home.node, home.count, home.node[home.root])
                    key, home = (cell, block), _HomeBlock(threshold)
                if not visitor:
                    home.parts.append(batch.slice(start, stop - start))
                elif home.parts:
                    for at in range(start, stop, 512):
                        node, other = home.visit(batch.slice(at, min(512, stop - at)))
                        yield rows(node, np.zeros(len(node)), other)
        if home and home.parts:
            home.seal()
            yield rows(home.node, home.count, home.node[home.root])

    return dealt.repartition("cell", "block").sortWithinPartitions(*order) \
        .mapInArrow(compare, "node long, links long, other long")


def _near_of_one_length(distinct: DataFrame, threshold: float) -> DataFrame:
    """``embedding``, ``n_links`` and ``component_id`` of different vectors that all have one length."""
    n = distinct.count()
    share = F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < int(1e6 * min(1, FIT_VECTORS / n)) + 1
    sample = distinct.where(share).select("embedding").limit(2 * FIT_VECTORS).toArrow().column(0).combine_chunks()
    centres = fit_centres(_matrix(sample), min(MAX_CELLS, 1 + n // CELL_VECTORS)) if len(sample) \
        else np.eye(1, len(distinct.first().embedding))
    found = saved(_links(_cells(distinct, centres, threshold), threshold), "vector_links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    return distinct.join(counts, "node", "left").join(components, "node", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links and components of vectors whose cosine is at least ``threshold``.

    ``vectors`` needs a unique ``vec_id`` and ``embedding``; other columns are ignored.
    Returns every ``vec_id`` with ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest ``vec_id`` reachable) and ``kept`` (one per component).
    Vectors that are null, empty, zero or hold null or non-finite components link with
    nothing.  Vectors link only with others of their length; each length is searched by
    itself.  Equal vectors are compared once.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.size("embedding") > 0).where(finite & F.exists("embedding", lambda x: x != 0))
    distinct = saved(usable.groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    lengths = [r[0] for r in distinct.select(F.size("embedding")).distinct().collect()]
    if not lengths:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    named = reduce(DataFrame.unionAll, (_near_of_one_length(distinct.where(F.size("embedding") == n), threshold)
                                        for n in sorted(lengths)))
    return rows.join(named, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Links, component and representative of every embedding at cosine 0.95."""
    return near_vectors(read_table(spark, root, "embeddings"))
