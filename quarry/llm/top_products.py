"""Exact search for the highest inner products, by aggregating sorted lists.

Vectors are dealt into slabs.  In a slab every component has a list of its entries, largest
magnitude first, and the lists are read in step, never at random.  What was read of a vector
gives part of its score; the entries not read yet are at most as large as the last one read of
their list, so they bound the rest from above and below.  Reading stops for a query once few
vectors can still reach the k best lower bounds; only these have their final scores worked out.

All queries go past every slab, in batches that share what was read.  A slab keeps k results a
query, and the best of all slabs are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shared import group_bounds, saved
from quarry.sources.tables import read_table

#: Vectors in a slab: at most, and at least while there are fewer slabs than shuffle partitions.
MOST_VECTORS, LEAST_VECTORS = 32_768, 1024
#: Queries that share one reading of the lists.
BATCH = 128
#: A query is resolved when at most this many times k vectors are left.
FEW = 8


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class SortedLists:
    """The lists of a slab, one per component, and the search in them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.lists = np.argsort(-np.abs(vectors), axis=0, kind="stable")
        self.readings: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def _read(self, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries read after ``step`` steps, which are open, and the size that bounds the open ones of each list.

        A step reads half of what was left of each list.
        """
        n, width = self.vectors.shape
        while len(self.readings) <= step:
            known, open_, _ = self.readings[-1] if self.readings else (
                np.zeros((n, width)), np.ones((n, width)), None)
            start, stop = (n - (n >> len(self.readings) + more) for more in (0, 1))
            rows, lists = self.lists[start:stop], np.arange(width)
            known, open_ = known.copy(), open_.copy()
            known[rows, lists] = self.vectors[rows, lists]
            open_[rows, lists] = 0
            last = np.abs(self.vectors[self.lists[max(0, stop - 1)], lists]).astype(float)
            self.readings.append((known, open_, last if stop else np.full(width, np.inf)))
        return self.readings[step]

    def search(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Number of the query, ids and scores of its ``k`` best vectors, without the one whose id is ``own``."""
        n, left = len(self.ids), np.arange(len(queries))
        place = max(0, n - k - 1)  # one more, as the query itself may be among them
        step = 0
        while left.size:
            enough = n >> step + 1 == 0 or n <= FEW * k  # nothing left to read, or little to gain
            if enough:
                possible = np.ones((len(left), n), dtype=bool)
            else:
                known, open_, last = self._read(step)
                q = queries[left].astype(float)
                score, rest = q @ known.T, (np.abs(q) * last) @ open_.T
                kth = np.partition(score - rest, place, axis=1)[:, place, None]
                possible = score + rest >= kth
            done = possible.sum(axis=1) <= FEW * k if not enough else np.ones(len(left), dtype=bool)
            for i in np.flatnonzero(done):
                number = left[i]
                rows = np.flatnonzero(possible[i] & (self.ids != own[number]))
                scores = self.vectors[rows] @ queries[number]
                best = np.lexsort((self.ids[rows], -scores))[:k]
                yield number, self.ids[rows[best]], scores[best]
            left, step = left[~done], step + 1


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` highest inner products of each query.

    Both tables need ``vec_id`` and ``vector``, an array of long integers; other columns are ignored.
    A vector is compared with all of the same length but those with its own ``vec_id``.  Equal scores
    go by the smaller ``vec_id``.  Null ids, and vectors that are null, empty or hold nulls, take no part;
    of rows that repeat a ``vec_id``, the one with the smallest vector counts.  Fewer vectors than ``k``
    give fewer rows.  Scores are exact up to 2^53.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")) \
            .where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull())) \
            .groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("width", F.size("vector"))

    spark = vectors.sparkSession
    stored = saved(usable(vectors), "searched")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = F.count("*")
    slabs = saved(stored.groupBy("width").agg(F.greatest(
        F.ceil(n / MOST_VECTORS), F.least(F.ceil(n / LEAST_VECTORS), F.lit(partitions))).cast("int").alias("slabs")), "slabs")
    dealt = stored.join(slabs, "width").select(
        "width", F.pmod(F.xxhash64("vec_id"), "slabs").cast("int").alias("slab"), F.lit(0).alias("asks"), "vec_id", "vector")
    asked = usable(queries).join(slabs, "width").select(
        "width", F.explode(F.sequence(F.lit(0), F.col("slabs") - 1)).alias("slab"), F.lit(1).alias("asks"), "vec_id", "vector")
    order = ["width", "slab", "asks"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, parts, lists = None, [], None
        for batch in batches:
            bounds = group_bounds(pa.Table.from_batches([batch]), order)
            for start, stop in zip(bounds, bounds[1:]):
                width, slab, asks = (batch.column(c)[int(start)].as_py() for c in order)
                if (width, slab) != key:
                    key, parts, lists = (width, slab), [], None
                if not asks:
                    parts.append(batch.slice(start, stop - start).select(["vec_id", "vector"]))
                    continue
                if lists is None and parts:  # the slab is complete
                    rows = pa.Table.from_batches(parts).combine_chunks()
                    lists, parts = SortedLists(rows.column(0).to_numpy(), _matrix(rows.column(1).chunk(0))), []
                for at in range(start, stop, BATCH) if lists else ():
                    part = batch.slice(at, min(BATCH, stop - at))
                    own = part.column("vec_id").to_numpy()
                    found = list(lists.search(_matrix(part.column("vector")), own, k))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat([own[i] for i, _, _ in found], [len(ids) for _, ids, _ in found])),
                         *(pa.array(np.concatenate(column)) for column in list(zip(*found))[1:])],
                        names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return dealt.unionAll(asked).repartition("width", "slab").sortWithinPartitions(*order) \
        .mapInArrow(search, "query_id long, vec_id long, score long") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding, in steps of 1/1024 per component."""
    rows = read_table(spark, root, "embeddings")
    finite = F.forall("embedding", lambda x: ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = rows.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
