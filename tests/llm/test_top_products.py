"""Highest inner products against brute force."""

import numpy as np
import pytest

from quarry.llm import top_products as tp


def plain_top(vectors, queries, k):
    out = {}
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items()
                  if i != q and len(v) == len(vectors[q])]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


@pytest.mark.parametrize("kind", ["spread", "skewed", "equal"])
def test_top_products_equal_brute_force(spark, monkeypatch, kind):
    monkeypatch.setattr(tp, "LEAST_VECTORS", 90)
    draw = np.random.default_rng(7)
    data = {"spread": draw.normal(size=(400, 12)) * 300, "skewed": draw.pareto(1.5, size=(400, 12)) * 50 - 60,
            "equal": draw.integers(0, 2, size=(400, 12))}[kind].astype(int).tolist()
    data[350:] = [v[:5] for v in data[350:]]
    vectors = {i * 3 - 200: v for i, v in enumerate(data)}
    odd = [(5000, None), (5001, []), (5002, [1] * 11 + [None]), (None, [9999] * 12), (5003, [7] * 3)]
    frame = spark.createDataFrame([(i, v, 1) for i, v in [*vectors.items(), *odd]], "vec_id long, vector array<long>, slab int")
    queries = frame.where("vec_id % 5 = 0 or vec_id is null or vec_id > 4000").repartition(3)
    want = plain_top(vectors, [i for i in vectors if i % 5 == 0], 4)
    got = {}
    for r in sorted(tp.top_products(frame.union(frame.where("vec_id < 0")), queries, 4).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == want
    assert tp.top_products(frame.where("vec_id > 9999"), queries).count() == 0
    assert tp.top_products(frame, queries.where("vec_id > 9999")).count() == 0


def test_lists_stop_early_on_clear_winners():
    draw = np.random.default_rng(1)
    vectors = draw.integers(-20, 20, size=(4000, 16))
    vectors[:30] += 400
    lists = tp.SortedLists(np.arange(4000), vectors)
    (_, ids, scores), = lists.search(np.full((1, 16), 5), np.array([-1]), 10)
    assert scores.tolist() == sorted((vectors @ np.full(16, 5)).tolist(), reverse=True)[:10]
    assert set(ids) < set(range(30)) and len(lists.readings) == 1


def test_embedding_neighbours(spark, sf001):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()}
    vectors = {i: np.floor(1024 * np.array(v, dtype=float)).astype(int).tolist() for i, v in rows.items()}
    want = plain_top(vectors, [i for i in vectors if i % 100 == 0], 10)
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in tp.embedding_neighbours(spark, sf001).collect()}
    assert got == {(q, n): found for q, best in want.items() for n, found in enumerate(best, 1)}
