"""Token ids against the tokenizer libraries, and exact round trips."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quarry.llm import byte_bpe, packing, token_shards
from quarry.llm.word_tokens import WordTokens, read_definition


def u4(data):
    return np.frombuffer(data, dtype="<u4").tolist()


@pytest.fixture(scope="module")
def definition():
    return read_definition(packing.tokenizer_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def ranks():
    with open(packing.tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def library_ids(definition, text):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids


def test_word_tokens_equal_the_library(definition):
    texts = ["", None, "Don't  STOP<|endoftext|>now İstanbul ΣΑΣ é x\u0085y ²½ 12ab I'LL x_y ´ ÷× ª µm \x1c a\x1fb",
             "ß ẞ ﬁ 日本語 😀👍🏽 'S'd", "'" * 50 + "s", "Straße, ÉCOLE! naïve?? A.B.C. 3.14 a@b.c #tag"]
    assert [u4(x) for x in WordTokens(definition).encode(texts)] == [library_ids(definition, t) for t in texts]


def test_word_tokens_of_an_arrow_column(definition):
    texts = ["cut off", " two\n\nwords  two ", None, "", "It's 12\u00a0Two, two", "\t", "ÉCOLE école"]
    tokens, column = WordTokens(definition), pa.array(texts).slice(1)
    for _ in range(2):  # new words, then remembered ones
        assert [u4(x) for x in tokens.encode(column)] == [library_ids(definition, t) for t in texts[1:]]
    assert tokens.encode(column.slice(0, 0)) == []


def test_byte_tokens_equal_the_library_at_any_leaf_size(ranks, monkeypatch):
    tokens, draw = byte_bpe.ByteTokens(ranks), random.Random(3)
    for leaf in (2, 7, 64):
        monkeypatch.setattr(byte_bpe, "LEAF_CHARS", leaf)
        for _ in range(300):
            letters = draw.choice(["a ", "a\n' srev", "é'll 12  ., \x1c", "日本 語x ", "in on 'd!?\t\n  ", "aaaa"])
            text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 200)))
            ids = tokens.encode(text)
            assert ids == tokens.library.encode_ordinary(text)
            assert tokens.decode(ids) == text.encode()


def test_encoded_documents_decode_to_their_texts(odd_docs, no_docs, ranks):
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(odd_docs, ranks), ranks).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in odd_docs.collect()}
    assert {r.doc_id: bytes(r.decoded) for r in rows} == texts
    assert byte_bpe.encode_documents(no_docs, ranks).count() == 0


@pytest.mark.parametrize("length", [8, 2048])
def test_packing_is_gapless_and_keeps_every_id(odd_docs, definition, length):
    pieces = packing.pack_documents(odd_docs.repartition(3), definition, 1, length).cache()
    rows = pieces.orderBy("sequence_id", "offset").collect()
    at = 0
    for r in rows:
        assert (r.sequence_id, r.offset) == divmod(at, length)
        assert r.length == len(r.ids) // 4 and r.offset + r.length <= length
        at += r.length
    for doc in odd_docs.collect():
        own = sorted((r.start, bytes(r.ids)) for r in rows if r.doc_id == doc.doc_id)
        assert u4(b"".join(ids for _, ids in own)) == [*library_ids(definition, doc.text), 1]
    whole = packing.padded_sequences(pieces, length).orderBy("sequence_id").collect()
    assert {len(r.ids) for r in whole} == {4 * length}
    assert b"".join(r.ids for r in whole)[:4 * at] == b"".join(r.ids for r in rows)


def test_packing_nothing(no_docs, definition):
    assert packing.pack_documents(no_docs, definition).count() == 0


@pytest.mark.parametrize("top", [0, 1, 7, 70_000])
def test_wavelet_matrix_against_plain_arrays(top):
    values = np.random.default_rng(top).integers(0, top + 1, 3000)
    matrix = token_shards.WaveletMatrix.from_bytes(token_shards.WaveletMatrix.build(values).to_bytes())
    assert np.array_equal(matrix.values(), values)
    for at in (0, 511, 512, 1777, 2999):
        assert matrix[at] == values[at]
        places = np.flatnonzero(values == values[at])
        assert matrix.count(int(values[at]), 100, 2000) == ((places >= 100) & (places < 2000)).sum()
        assert [matrix.select(int(values[at]), k) for k in range(min(5, len(places)))] == places[:5].tolist()
    assert matrix.count(top + 1) == 0 and matrix.count(1 << 20) == 0


def test_shards_hold_documents_in_order(spark, odd_docs, no_docs, definition, scratch):
    path = os.path.join(scratch, "shards")
    token_shards.write_shards(odd_docs.repartition(4), definition, 2, path, shard_tokens=50)
    shards = token_shards.read_shards(spark, path)
    rows = token_shards.shard_documents(shards).orderBy("doc_id").collect()
    at = 0
    for r, doc in zip(rows, odd_docs.orderBy("doc_id").collect(), strict=True):
        ids = [*library_ids(definition, doc.text), 2]
        assert (r.doc_id, r.start, r.n_tokens, u4(r.ids)) == (doc.doc_id, at, len(ids), ids)
        assert zlib.crc32(bytes(r.ids)) == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)
    assert sum(r.n for r in token_shards.token_occurrences(shards, 2).collect()) == len(rows)
    token_shards.write_shards(no_docs, definition, 2, path + "-none")
    assert token_shards.shard_documents(token_shards.read_shards(spark, path + "-none")).count() == 0
