"""Manifest digests and proofs against a plain loop."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import merkle_manifest as mm


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The top, and for each node its siblings from the bottom up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append(nodes[i ^ 1] if i ^ 1 < len(nodes) else "")
        nodes, at = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)], [i // 2 for i in at]
    return nodes[0], paths


def plain_manifest(docs):
    leaf = lambda r, more=0: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (
        r.doc_id, r.source, r.lang, r.n_chars if r.n_chars is None else r.n_chars + more, r.text)))
    groups = {}
    for r in sorted(docs, key=lambda r: r.doc_id):
        groups.setdefault("" if r.lang is None else "=" + r.lang, []).append(r)
    trees = {g: tree([leaf(r) for r in groups[g]]) for g in sorted(groups, key=str.encode)}
    root, above = tree([top for top, _ in trees.values()])
    out = {}
    for (g, (subroot, paths)), upper in zip(trees.items(), above):
        for r, path in zip(groups[g], paths):
            genuine = zlib.crc32(str(r.doc_id).encode()) % 7 or r.n_chars is None
            out[r.doc_id] = (leaf(r), subroot, root, sha("".join(path + upper)), bool(genuine))
    return out


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_a_plain_loop(spark, scratch, monkeypatch, levels):
    monkeypatch.setattr(mm, "LEVELS", levels)  # 2: several tiers of subtrees
    langs = ["en"] * 80 + [None] * 5 + ["é"] * 17 + ["de"] * 16 + ["x"] + ["", "zz"]
    rows = [(i * 37 % 1000, None if i % 9 == 0 else f"tëxt {i}" * (i % 4), lang, None if i % 5 == 0 else f"s{i % 3}",
             None if i % 11 == 0 else i, "clash") for i, lang in enumerate(langs)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, path string") \
        .repartition(5).write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    want = plain_manifest(docs.collect())
    got = {r.doc_id: r for r in mm.document_manifest(spark, scratch).collect()}
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for i, r in got.items()} == want
    assert all((r.folded_root == r.root) == r.verified for r in got.values())


def test_manifest_of_odd_tables(spark, odd_docs, no_docs):
    leaves = lambda docs: docs.select("doc_id", "fingerprint", mm.row_digest([F.col("text")]).alias("leaf"), F.lit(1).alias("root"))
    assert mm.manifest(leaves(no_docs), "fingerprint", ["doc_id"]).count() == 0
    lone = mm.manifest(leaves(odd_docs.where("doc_id = 0")), "fingerprint", ["doc_id"]).first()
    assert lone.root == lone.subroot == lone.leaf and lone.path == []
    twice = mm.manifest(leaves(odd_docs.union(odd_docs)), "fingerprint", ["doc_id"]).withColumn(
        "again", mm.folded(F.col("leaf"), F.col("path")))
    rows = twice.collect()
    assert len(rows) == 20 and {r.again for r in rows} == {rows[0].root}
