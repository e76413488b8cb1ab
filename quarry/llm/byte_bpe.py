"""Byte-level BPE encoding and decoding of whole texts by joining encoded halves.

A text is encoded as a tree: halves are encoded on their own, then joined.  A join encodes
a window around the cut anew and grows it until both its edges are places where the text
splits whatever surrounds them, so the ids outside the window cannot change.  Such a place
is white space after anything else: no match of the split pattern spans it, and the
matches after it depend on nothing before it.  The window of a cut inside one very long
match is that match.

Decoding joins the bytes of halves.  The stretches between two such places recur, so a
bounded memo keeps their ids.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.packing import tokenizer_file
from quarry.sources.tables import read_table

#: How the published rank files split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters in a leaf of the tree, and stretches a worker remembers.
LEAF_CHARS, MEMO_STRETCHES = 2048, 500_000

#: White space as the split pattern counts it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_STRETCH = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_STABLE = re.compile(f"(?<=[^{_SPACE}])(?=[{_SPACE}])")


class ByteTokens:
    """Encoder and decoder for a file of byte sequences and their merge ranks."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        import tiktoken

        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.bytes_of = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.bytes_of[rank] = token
        self.library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.memo: dict[str, Sequence[int]] = {}

    def encode(self, text: str) -> list[int]:
        if len(text) <= LEAF_CHARS:
            return self._leaf(text)
        cut = len(text) // 2
        return self._join(text, cut, self.encode(text[:cut]), self.encode(text[cut:]))

    def _join(self, text: str, cut: int, left: list[int], right: list[int]) -> list[int]:
        width = 16
        while True:
            low, high = max(0, cut - width), min(len(text), cut + width)
            before = [m.start() for m in _STABLE.finditer(text, low, cut + 1)]
            after = _STABLE.search(text, cut, high)
            start = before[-1] if before else low
            stop = after.start() if after else high
            if (before or not low) and (after or high == len(text)):
                break
            width *= 2
        keep = len(left) - self._tokens_of(reversed(left), len(text[start:cut].encode()))
        skip = self._tokens_of(right, len(text[cut:stop].encode()))
        return left[:keep] + (self._leaf(text[start:stop]) if start < stop else []) + right[skip:]

    def _tokens_of(self, ids: Iterator[int] | Sequence[int], size: int) -> int:
        """How many of the first ids spell ``size`` bytes."""
        for n, i in enumerate(ids):
            if size <= 0:
                return n
            size -= len(self.bytes_of[i])
        return n + 1 if ids else 0

    def _leaf(self, text: str) -> list[int]:
        memo = self.memo
        stretches = _STRETCH.findall(text)
        for s in set(stretches).difference(memo):
            if len(memo) > MEMO_STRETCHES:
                memo.clear()
                return self._leaf(text)
            memo[s] = tuple(self.library.encode_ordinary(s))
        return list(chain.from_iterable(map(memo.__getitem__, stretches)))

    def decode(self, ids: Sequence[int]) -> bytes:
        if len(ids) <= LEAF_CHARS:
            return b"".join(map(self.bytes_of.__getitem__, ids))
        cut = len(ids) // 2
        return self.decode(ids[:cut]) + self.decode(ids[cut:])


_LOADED: dict[str, ByteTokens] = {}


def byte_tokens(rank_file: bytes) -> ByteTokens:
    """This worker's encoder for the content of a rank file."""
    key = hashlib.sha1(rank_file).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = ByteTokens(rank_file)
    return _LOADED[key]


def encode_documents(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text; a null or empty text has no ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, and repeated rows
    are encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.array(tokens.encode(t or ""), dtype=np.int32) for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(ids))], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that ``ids`` spell, to ``doc_id`` and ``ids``."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = byte_tokens(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                spelled = [tokens.decode(ids.values.to_numpy().tolist()) for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(spelled, pa.binary())],
                                                 names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, decoded binary")


def document_byte_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode all documents; digests of the ids and of the decoded bytes."""
    with open(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir), "rb") as f:
        rank_file = f.read()
    both = decode_documents(encode_documents(read_table(spark, root, "documents"), rank_file), rank_file)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
