"""Near copies against brute force over all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quarry.llm import shared, simhash, vector_dedup


def components(ids, linked):
    """Smallest id reachable from each id."""
    found = {i: i for i in ids}
    for _ in ids:
        new = {i: min([found[i], *(found[j] for j in ids if linked(i, j))]) for i in ids}
        if new == found:
            return found
        found = new
    return found


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_copies_of_texts(spark, odd_docs, no_docs):
    draw = random.Random(1)
    base = [" ".join(draw.choice("abcdefghij") * 3 for _ in range(120)) for _ in range(6)]
    texts = {100 + i: b if draw.random() < 0.5 else b + " " + draw.choice("xyz") for i, b in enumerate(base * 8)}
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    rows = {r.doc_id: r for r in simhash.near_copies(docs).collect()}
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == prints
    want = components(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r.component_id for i, r in rows.items()} == want
    assert len(set(want.values())) < len(want)
    assert simhash.near_copies(no_docs).count() == 0


def test_close_fingerprints_within_a_large_group(spark, monkeypatch):
    monkeypatch.setattr(shared.in_blocks, "__defaults__", (16,))
    draw = random.Random(2)
    bits = sorted({draw.choice([5, 1 << 40]) ^ sum(1 << draw.randrange(64) for _ in range(2)) for _ in range(150)})
    frame = spark.createDataFrame([(i, b - (1 << 64) if b >> 63 else b) for i, b in enumerate(bits)],
                                  "node long, fingerprint long")
    found = dict(shared.connected_components(simhash.close_fingerprints(frame)).collect())
    want = components(range(len(bits)), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    assert {i: found.get(i, i) for i in want} == want


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select((F.col("id") * 7 % 61).alias("a"), ((F.col("id") + 1) * 7 % 61).alias("b"))
    assert {r.component for r in shared.connected_components(links).collect()} == {0}


def test_near_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "CELL_VECTORS", 40)
    monkeypatch.setattr(vector_dedup, "HOME_VECTORS", 16)
    draw = np.random.default_rng(0)
    centres = draw.normal(size=(5, 8))
    data = (centres[draw.integers(0, 5, 300)] + 0.25 * draw.normal(size=(300, 8))).astype(np.float32)
    data[200:240] = data[0]
    rows = [(i, v.tolist(), "other") for i, v in enumerate(data)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    frame = spark.createDataFrame([*rows, *((1000 + i, v, None) for i, v in enumerate(odd))],
                                  "vec_id long, embedding array<float>, node string")
    unit = data.astype(float) / np.linalg.norm(data.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    want = components(range(300), lambda a, b: near[a, b])
    got = {r.vec_id: r for r in vector_dedup.near_vectors(frame).collect()}
    assert [got[i].n_links for i in range(300)] == near.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(300)] == [want[i] for i in range(300)]
    assert all((got[1000 + i].n_links, got[1000 + i].kept) == (0, True) for i in range(len(odd)))
    assert vector_dedup.near_vectors(frame.where("vec_id < 0")).count() == 0
    rarer = [(2000, [1.0, 2.0], None), (2001, [2.0, 4.1], None), (2002, [1.0, 2.0], None), (2003, [2.0, -1.0], None)]
    found = vector_dedup.near_vectors(frame.where("vec_id < 300").union(spark.createDataFrame(rarer, frame.schema)))
    assert {r.vec_id: (r.n_links, r.component_id) for r in found.where("vec_id >= 2000").collect()} == {
        2000: (2, 2000), 2001: (2, 2000), 2002: (2, 2000), 2003: (0, 2003)}
