"""Training sequences of fixed length: concatenate all documents, then cut.

Two passes.  The first encodes each partition's documents and writes them with
their offsets in the partition.  A prefix sum over the partitions' token totals then
gives every document its place in the whole corpus, and the second pass cuts at
multiples of the sequence length.  No document moves between tasks: a sequence that
two partitions share is described by the pieces that each of them returns.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shared import saved
from quarry.llm.word_tokens import read_definition, word_tokens
from quarry.sources.tables import read_table

#: Texts encoded together; bounds what a task holds beside the Arrow batch.
TEXTS_AT_ONCE = 1500


def encoded_documents(docs: DataFrame, definition: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids`` of each document, with its place in its partition.

    Adds ``partition`` and ``before`` (ids of the documents before it there).  A null
    or empty text has the end id alone.  ``ids`` holds unsigned 32-bit integers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(shared.value)
        partition, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                ids = [x + end for x in encoder.encode(part.column(1))]
                starts = [before, *accumulate((len(x) // 4 for x in ids), initial=before)][1:]
                before = starts.pop()
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([partition] * len(ids), pa.int32()),
                     pa.array(starts, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "partition", "before", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(encode, "doc_id long, partition int, before long, ids binary")


def with_global_start(encoded: DataFrame) -> DataFrame:
    """Replaces ``partition`` and ``before`` by ``place``, the ids of all documents before.

    Only one total per partition comes to the driver and back.
    """
    totals = encoded.groupBy("partition").agg(
        F.max(F.col("before") + F.octet_length("ids") / 4).cast("long").alias("n")).orderBy("partition").collect()
    starts = accumulate((r.n for r in totals), initial=0)
    bases = encoded.sparkSession.createDataFrame(
        [(r.partition, s) for r, s in zip(totals, starts)], "partition int, base long")
    return encoded.join(F.broadcast(bases), "partition") \
        .withColumn("place", F.col("base") + F.col("before")).drop("partition", "base", "before")


def pack_documents(docs: DataFrame, definition: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """Pieces of documents in training sequences of ``length`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Every document
    is encoded whole and followed by ``end_id``.  Per piece: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in
    the sequence and ``ids`` (little-endian unsigned 32-bit integers).  All sequences
    are full except the last.  Repeated rows are packed each; an empty table gives no
    rows.
    """
    placed = with_global_start(saved(encoded_documents(docs, definition, end_id), "encoded"))
    tokens = (F.octet_length("ids") / 4).cast("long")
    first = F.floor(F.col("place") / length)
    last = F.floor((F.col("place") + tokens - 1) / length)
    cut = placed.withColumn("doc_tokens", tokens).withColumn("sequence_id", F.explode(F.sequence(first, last)))
    start = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("place"))
    stop = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * length - F.col("place"))
    return cut.withColumns({"start": start, "stop": stop}).select(
        "doc_id", "start", (F.col("stop") - F.col("start")).alias("length"), "doc_tokens", "sequence_id",
        (F.col("place") + F.col("start") - F.col("sequence_id") * length).alias("offset"),
        F.substring("ids", (F.col("start") * 4 + 1).cast("int"), ((F.col("stop") - F.col("start")) * 4).cast("int"))
        .alias("ids"))


def padded_sequences(pieces: DataFrame, length: int = 2048, pad_id: int = 0) -> DataFrame:
    """``sequence_id``, ``doc_ids`` and ``ids`` of whole sequences, the last one padded.

    A group holds the pieces of one sequence, so at most ``length`` of them.
    """
    joined = F.aggregate("pieces", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"]))
    pad = np.full(length, pad_id, dtype="<u4").tobytes()
    return pieces.groupBy("sequence_id") \
        .agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("pieces")) \
        .select("sequence_id", F.col("pieces.doc_id").alias("doc_ids"),
                F.substring(F.concat(joined, F.lit(pad)), 1, 4 * length).alias("ids"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 ids, with a checksum of each piece's ids."""
    definition = read_definition(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return pack_documents(read_table(spark, root, "documents"), definition) \
        .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
