"""Near copies of texts by SimHash fingerprints.

A fingerprint is the bitwise majority over the hashes of a text's word shingles, so
texts that share most shingles differ in few bits.  To find all pairs within d bits, the
64 bits are cut into d + 2 blocks: d differing bits leave at least two blocks equal, so
every close pair meets under one of the keys made of two blocks.  Members of a key are
compared exactly, and the links found there leave the task as one tree per group, not as
all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shared import connected_components, group_bounds, in_blocks, local_roots, saved, whole_groups
from quarry.sources.tables import read_table

_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    Words are separated by ASCII white space, and A-Z count as a-z.  A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), _SEED)
    joined = b" ".join(words)
    stops = list(accumulate(map(len, words), lambda a, n: a + n + 1))
    starts = [0, *(s + 1 for s in stops)]
    hashed = np.array([xxhash.xxh64_intdigest(joined[a:b], _SEED)
                       for a, b in zip(starts, stops[shingle_words - 1:])], dtype=">u8")
    total = np.zeros(64, dtype=np.int64)
    for part in range(0, hashed.size, 250):  # sums of 250 bits fit a byte
        bits = np.unpackbits(hashed[part:part + 250].view(np.uint8).reshape(-1, 8), axis=1)
        total += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(2 * total > hashed.size).tobytes())


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (its 64 bits as a long) of every document."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(compute, "doc_id long, fingerprint long")


def _block_masks(blocks: int) -> list[int]:
    edges = [64 * i // blocks for i in range(blocks + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def close_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints within ``max_bits`` bits of each other.

    ``prints`` has one row per distinct ``fingerprint``, named by the long ``node``.  Close
    pairs are connected directly or through other links; every link joins nodes that close
    pairs connect.
    """
    pairs = [a | b for a, b in combinations(_block_masks(max_bits + 2), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in pairs]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    dealt = in_blocks(prints.select(F.explode(keys).alias("key"), "node", "fingerprint"), "key", "node")
    group = ["key", "left", "right"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, group):
            bounds = group_bounds(table, group)
            stop = np.repeat(bounds[1:], np.diff(bounds))
            bits, node = (table.column(c).to_numpy() for c in ("fingerprint", "node"))
            rows, shift = np.arange(table.num_rows), 1
            a = b = np.array([], dtype=np.int64)
            while (rows := rows[rows + shift < stop[rows]]).size:
                near = rows[np.bitwise_count((bits[rows] ^ bits[rows + shift]).view(np.uint64)) <= max_bits]
                a, b = np.append(a, near), np.append(b, near + shift)
                shift += 1
                if a.size > 4 * table.num_rows:
                    root = local_roots(table.num_rows, a, b)
                    a = np.flatnonzero(root != np.arange(root.size))
                    b = root[a]
            root = local_roots(table.num_rows, a, b)
            a = np.flatnonzero(root != np.arange(root.size))
            yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[root[a]])], names=["a", "b"])

    return dealt.select(*group, "node", "fingerprint").repartition(*group).sortWithinPartitions(*group) \
        .mapInArrow(verify, "a long, b long")


def near_copies(docs: DataFrame, max_bits: int = 3, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    ``docs`` needs a unique ``doc_id`` and ``text``; other columns are ignored.  Documents
    whose fingerprints differ in at most ``max_bits`` bits are linked, and a component is
    named after the smallest ``doc_id`` in it.  Null, empty and blank texts share
    fingerprint 0.  A row without ``doc_id`` links nothing; its component is that of documents with
    the same fingerprint, or null.  An empty table gives an empty result.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
                     "fingerprints")
    components = connected_components(close_fingerprints(distinct, max_bits))
    named = distinct.join(components, "node", "left") \
        .select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left") \
        .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy component of every document: 3-word shingles, 3 bits."""
    return near_copies(read_table(spark, root, "documents"))
