"""Importance resampling against plain Python."""

import hashlib
import math
import random
import re
import zlib

from pyspark.sql import functions as F

from quarry.llm import target_sampling as ts


def plain_features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [" ".join(p) for p in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_draw(docs, target):
    s, t = [0] * 10_000, [0] * 10_000
    for texts, counts in ((docs.values(), s), (target, t)):
        for text in texts:
            for b in plain_features(text)[1]:
                counts[b] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000)))) for a, b in zip(s, t)]
    rows, fit = {}, []
    for i, text in docs.items():
        n, buckets = plain_features(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[i] = [len(buckets), weight, score, None]
        fit += [(-score, i)] if n >= 20 else []
    for rank, (_, i) in enumerate(sorted(fit)[:25 * len(fit) // 100], 1):
        rows[i][3] = rank
    return rows


def test_draw_equals_plain_python(spark, odd_docs):
    draw = random.Random(3)
    words = ["Apple", "bean", "ÄÖ", "naïve", "x1", "42", "-", "a_b", "İ", "日本", "\x7f", "don't"]
    texts = {i * 1_000_003 - 90_000_000: " ".join(draw.choices(words[draw.randrange(9):], k=draw.randrange(60))) for i in range(200)}
    rows = [*odd_docs.select("doc_id", "text").collect(), *texts.items()]
    target = ["Apple bean apple", None, "naïve 42", ""]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("place", F.lit("clash")).repartition(7)
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]]
           for r in ts.resample(docs, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert got == plain_draw(dict(rows), target)


def test_draw_from_odd_tables(spark, odd_docs, no_docs):
    assert ts.resample(no_docs, no_docs).count() == 0
    long = odd_docs.where("doc_id = 8")
    repeated = long.union(long).union(long).union(long).union(long.withColumn("doc_id", F.lit(None).cast("long")))
    rows = ts.resample(repeated, no_docs).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in rows) == [(0, 0), (8, 0), (8, 0), (8, 0), (8, 1)]


def test_ranks_of_signed_and_repeated_keys(spark):
    draw = random.Random(5)
    rows = [(draw.choice([-5, 0, 3, 1 << 40]), draw.choice([-(1 << 63), -1, 0, 7, (1 << 63) - 1])) for _ in range(500)]
    got = ts.with_rank(spark.createDataFrame(rows, "a long, b long").repartition(6), ["a", "b"]).collect()
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.place)] == sorted(rows)
    assert sorted(r.place for r in got) == list(range(500))
