"""Draws documents that resemble a target text collection, by importance resampling.

Every run of one or two words falls into one of :data:`BUCKETS` hashed buckets.  How much more
common a bucket is in the target than in the corpus is its gain; a document's weight is the
mean gain of its features.  Adding Gumbel noise to log-weights and taking the highest sums
draws without replacement, in proportion to the weights.

The highest are found by a radix sort, least significant digit first.  Each pass is a stable
counting sort: every part counts its digits, prefix sums over digits and parts give each
(digit, part) group its first place, and rows take places in the order they had.  So ranks are
exact, and no task sorts more than one part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.shared import saved
from quarry.sources.tables import read_table

#: Hashed feature buckets; weights and noise count in thousandths.
BUCKETS, UNIT = 10_000, 1000
#: Bits of a digit of the radix sort.
DIGIT_BITS = 11

#: Digits, lower-cased A-Z and all bytes of non-ASCII characters belong to words.
_WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))


def _features(text: str | None) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of each run of one or two words."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    single = list(map(crc32, words))
    pairs = map(crc32, words[1:], map(crc32, repeat(b" "), single))  # continues the checksum of the first word
    hashes = np.fromiter((*single, *pairs), dtype=np.int64, count=max(0, 2 * len(words) - 1))
    return len(words), hashes % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket; tasks count first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                found = [_features(text.as_py())[1] for text in batch.column(0).slice(at, 256)]
                total += np.bincount(np.concatenate(found), minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    rows = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in rows:
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Smoothed log-ratio of each bucket's share in the target to that in the corpus, rounded down."""
    in_corpus, in_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(UNIT * math.log((t + 1.0) * in_corpus / ((s + 1.0) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weighted(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of each document."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            rows = np.zeros((3, batch.num_rows), dtype=np.int64)
            for i, text in enumerate(batch.column(1)):
                n, buckets = _features(text.as_py())
                rows[:, i] = n, buckets.size, gain[buckets].sum() // max(1, buckets.size)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)],
                                             names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def _counting_pass(rows: DataFrame, digit: Column, part_rows: int) -> DataFrame:
    """``rows`` placed by ``digit``, in their former order where digits are equal."""
    keyed = rows.withColumn("digit", digit)
    group = Window.partitionBy("part", "digit").orderBy("place")
    counts = keyed.groupBy("part", "digit").agg(F.count("*").alias("n"))
    in_digit = Window.partitionBy("digit").orderBy("part")
    parts = counts.select("part", "digit", (F.sum("n").over(in_digit) - F.col("n")).alias("before"))
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n")).select(
        "digit", (F.sum("n").over(Window.orderBy("digit")) - F.col("n")).alias("base"))  # at most 2^DIGIT_BITS rows
    return keyed.withColumn("nth", F.row_number().over(group)) \
        .join(parts.join(F.broadcast(digits), "digit"), ["part", "digit"]) \
        .withColumn("place", F.col("base") + F.col("before") + F.col("nth") - 1) \
        .withColumn("part", F.floor(F.col("place") / part_rows)).select(*rows.columns)


def with_rank(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``, their rank from 0 by the long columns ``keys``, ascending.

    The last key is sorted first.  Digits that are equal in all rows need no pass.  Rows equal in
    all keys take neighbouring places in any order; keys must not be null.
    """
    rows = saved(rows.withColumns({"part": F.spark_partition_id().cast("long"),
                                   "place": F.monotonically_increasing_id()}), "unsorted")
    # with the sign bit flipped, signed numbers order like unsigned ones
    bits = {k: F.col(k).bitwiseXOR(F.lit(-1 << 63)) for k in keys}
    first = rows.select(*keys).first()
    if first is None:
        return rows.drop("part")
    n, *varying = rows.agg(F.count("*"), *(F.bit_or(F.col(k).bitwiseXOR(F.lit(first[k]))) for k in keys)).first()
    part_rows = math.ceil(n / int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    mask = (1 << DIGIT_BITS) - 1
    for key, varies in reversed(list(zip(keys, varying))):
        for shift in range(0, 64, DIGIT_BITS):
            if (varies & (1 << 64) - 1) >> shift & mask:
                digit = F.shiftrightunsigned(bits[key], shift).bitwiseAND(mask)
                rows = saved(_counting_pass(rows, digit, part_rows), "sorted")
    if not any(varying):  # all rows are equal: any order will do
        rows = _counting_pass(rows, F.lit(0), part_rows)
    return rows.drop("part")


def gumbel_score(doc_id: Column, weight: Column, seed: int) -> Column:
    """``weight`` plus Gumbel noise that depends on ``seed`` and ``doc_id`` alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return weight + F.floor(-UNIT * F.log(-F.log(uniform))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, likelier the more they resemble ``target``.

    Both tables need ``text``, ``docs`` also a unique ``doc_id``; other columns are ignored.  Returns
    every document with ``n_features``, ``weight``, ``score`` and ``rank`` (1, 2, 3... for drawn ones, by
    score and then ``doc_id``; else null).  A null text has no words and weight 0.  A null ``doc_id`` has
    no score and is never drawn; repeated rows count each.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = saved(weighted(docs, gains).withColumn("score", gumbel_score(F.col("doc_id"), F.col("weight"), seed)), "scored")
    fit = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    candidates = scored.where(fit)
    n, best = candidates.agg(F.count("*"), F.max("score")).first()
    ranked = with_rank(candidates.withColumn("below_best", F.lit(best) - F.col("score")), ["below_best", "doc_id"])
    drawn = n * percent // 100
    columns = [F.col(c) for c in ("doc_id", "n_features", "weight", "score")]
    return ranked.select(*columns, F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")) \
        .unionAll(scored.where(~fit).select(*columns, F.lit(None).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn towards the texts of ``benchmark``."""
    return resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
