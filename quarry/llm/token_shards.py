"""Token ids of a corpus as wavelet matrices, one per shard.

A shard holds some millions of ids as bit-planes, most significant bit first.  Each
plane lists one bit of every id in the order left by stably moving the ids whose
previous bit is 1 behind those whose bit is 0.  With the stored counts of ones before
every 512 bits, one shard answers which id stands at a position, how often an id occurs
in a range and where its k-th occurrence is, without unpacking or counting the rest.

Shards are rows of a Parquet table, so Spark writes them atomically to any storage and
recovers lost tasks; :class:`WaveletMatrix` reads a shard on its own.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packing import TEXTS_AT_ONCE, tokenizer_file
from quarry.llm.word_tokens import read_definition, word_tokens
from quarry.session import fresh_dir
from quarry.sources.tables import read_table

_MAGIC = b"WVM2"
_BLOCK = 512  # bits between two stored counts


class WaveletMatrix:
    """Succinct sequence of unsigned integers: planes of bits with rank directories."""

    def __init__(self, n: int, planes: np.ndarray, before: np.ndarray):
        # A row a plane: packed bits, padded to whole blocks, and the ones before each block and in all.
        self.n, self.planes, self.before = n, planes, before
        self.zeros = [n - int(b[-1]) for b in before]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(values.max()).bit_length()) if values.size else 1
        values = values.astype(np.uint16 if bits <= 16 else np.uint32)
        size = -(-max(values.size, 1) // _BLOCK) * _BLOCK // 8
        planes = np.zeros((bits, size), dtype=np.uint8)
        for plane, level in zip(planes, reversed(range(bits))):
            ones = (values >> level & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            plane[:packed.size] = packed
            values = np.concatenate((values.compress(~ones), values.compress(ones)))
        ones = np.bitwise_count(planes.view("<u8")).reshape(bits, -1, _BLOCK // 64).sum(axis=2, dtype=np.uint64)
        return cls(values.size, planes, np.pad(np.cumsum(ones, axis=1), ((0, 0), (1, 0))).astype("<u4"))

    def to_bytes(self) -> bytes:
        return _MAGIC + struct.pack("<QI", self.n, len(self.planes)) + self.before.tobytes() + self.planes.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        if data[:4] != _MAGIC:
            raise ValueError("not a wavelet matrix")
        n, levels = struct.unpack_from("<QI", data, 4)
        blocks = -(-max(n, 1) // _BLOCK)
        before = np.frombuffer(data, dtype="<u4", count=levels * (blocks + 1), offset=16).reshape(levels, -1)
        planes = np.frombuffer(data, dtype=np.uint8, offset=16 + before.nbytes).reshape(levels, -1)
        return cls(n, planes, before)

    def _rank1(self, level: int, at: int) -> int:
        block, plane = at // _BLOCK, self.planes[level]
        part = plane[block * _BLOCK // 8:at // 8]
        ones = int(self.before[level][block]) + int(np.bitwise_count(part).sum())
        return ones + (int(plane[at // 8]) & ((1 << at % 8) - 1)).bit_count() if at % 8 else ones

    def __getitem__(self, at: int) -> int:
        """The value at position ``at``."""
        if not 0 <= at < self.n:
            raise IndexError(at)
        value = 0
        for level, plane in enumerate(self.planes):
            bit, ones = int(plane[at // 8]) >> at % 8 & 1, self._rank1(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = value << 1 | bit
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        if value >> len(self.planes):
            return 0, 0
        for level in range(len(self.planes)):
            a, b = self._rank1(level, start), self._rank1(level, stop)
            if value >> (len(self.planes) - 1 - level) & 1:
                start, stop = self.zeros[level] + a, self.zeros[level] + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """Occurrences of ``value`` in positions ``start`` to ``stop``, end exclusive."""
        a, b = self._range(value, start, self.n if stop is None else stop)
        return b - a

    def select(self, value: int, k: int) -> int:
        """Position of occurrence number ``k`` (from 0) of ``value``."""
        a, b = self._range(value, 0, self.n)
        if not 0 <= k < b - a:
            raise IndexError(k)
        at = a + k
        for level in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - level) & 1
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def _select(self, level: int, bit: int, k: int) -> int:
        ones = self.before[level].astype(np.int64)
        counts = ones if bit else np.arange(ones.size) * _BLOCK - ones
        block = int(np.searchsorted(counts, k, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * _BLOCK // 8:(block + 1) * _BLOCK // 8], bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[k - int(counts[block])])

    def values(self) -> np.ndarray:
        """All values in order, by undoing the planes from the last to the first."""
        out = np.zeros(self.n, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            back, zeros = np.empty_like(out), self.zeros[level]
            back[np.flatnonzero(~ones)] = out[:zeros]
            back[np.flatnonzero(ones)] = out[zeros:] | out.dtype.type(1 << (len(self.planes) - 1 - level))
            out = back
        return out


_SHARD = "partition int, before long, doc_ids array<long>, doc_tokens array<long>, n_tokens long, tokens binary"


def write_shards(docs: DataFrame, definition: str, end_id: int, path: str, shard_tokens: int = 1 << 20) -> None:
    """Encode whole texts in ascending ``doc_id`` order and write them as shards to ``path``.

    ``docs`` needs ``doc_id`` and ``text``; a null or empty text has the end id alone and
    other columns are ignored.  A shard closes with the document that brings it to
    ``shard_tokens`` ids.  An empty table writes no shard.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    end = np.array([end_id], dtype="<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(shared.value)
        partition, before = TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        ids: list[bytes] = []
        held = 0

        def close() -> pa.RecordBatch:
            values = np.frombuffer(b"".join(ids), dtype="<u4")
            return pa.RecordBatch.from_pydict(
                {"partition": [partition], "before": [before], "doc_ids": [doc_ids],
                 "doc_tokens": [[len(x) // 4 for x in ids]], "n_tokens": [values.size],
                 "tokens": [WaveletMatrix.build(values).to_bytes()]},
                schema=pa.schema([("partition", pa.int32()), ("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                                  ("doc_tokens", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
                                  ("tokens", pa.binary())]))

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                for doc_id, x in zip(part.column(0).to_pylist(), encoder.encode(part.column(1))):
                    doc_ids.append(doc_id)
                    ids.append(x + end)
                    held += len(x) // 4 + 1
                    if held >= shard_tokens:
                        yield close()
                        doc_ids, ids, held, before = [], [], 0, before + held
        if ids:
            yield close()

    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(shards, _SHARD) \
        .write.option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards at ``path`` with ``start``, the ids in all shards before.

    A shard holds the number of ids before it in its written partition.  Only the totals
    of these partitions, whose number the cluster bounds, pass through the driver, and the
    shards themselves are not shuffled.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    totals = shards.groupBy("partition").agg(F.sum("n_tokens").alias("n")).orderBy("partition").collect()
    bases, total = [], 0
    for row in totals:
        bases.append((row.partition, total))
        total += row.n
    base = spark.createDataFrame(bases, "partition int, base long")
    return shards.join(F.broadcast(base), "partition").withColumn("start", F.col("base") + F.col("before"))


def shard_documents(shards: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids`` of each document, unpacked from its shard."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                first, doc_ids, counts, data = (batch.column(c)[row] for c in range(4))
                counts = np.array(counts.as_py(), dtype=np.int64)
                ids = WaveletMatrix.from_bytes(data.as_py()).values().astype("<u4")
                stops = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(first.as_py() + stops - counts), pa.array(counts),
                     pa.array([ids[b - n:b].tobytes() for b, n in zip(stops, counts)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return shards.select("start", "doc_ids", "doc_tokens", "tokens") \
        .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def token_occurrences(shards: DataFrame, token: int) -> DataFrame:
    """Per shard: how often ``token`` occurs and its first position in the corpus, if any."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for start, data in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                matrix = WaveletMatrix.from_bytes(data)
                n = matrix.count(token)
                found.append((start, n, start + matrix.select(token, 0) if n else None))
            columns = list(zip(*found)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["start", "n", "first_position"])

    return shards.select("start", "tokens").mapInArrow(look, "start long, n long, first_position long")


def document_token_checksums(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token shards, read them back, and checksum each document's ids."""
    definition = read_definition(tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    path = fresh_dir(spark, "llm", "token_shards")
    write_shards(read_table(spark, root, "documents"), definition, 2, path)
    return shard_documents(read_shards(spark, path)) \
        .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
