"""Quality classifier learned from heuristics instead of labels.

Several heuristic labellers each call a text good or bad, or abstain.  They overlap and err
at different rates, so expectation-maximisation estimates every labeller's rates and the share
of good texts from how the votes agree over the whole corpus.  The posterior labels then train
a linear scorer over hashed word shapes, which generalises the votes to all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.shared import saved, sliced
from quarry.sources.tables import read_table

#: About this many texts at most train the scorer.
FIT_DOCUMENTS = 10_000
#: Buckets of hashed features.
BUCKETS = 1 << 14

#: Each labeller compares one share with two limits: up to the first it votes good, beyond the
#: second bad, between them it abstains.
LABELLERS = {
    "symbols": (0.02, 0.08),      # characters of #*$%&|<>{}\^~ per character
    "capitals": (0.20, 0.50),     # upper-case letters per character
    "stutter": (0.05, 0.20),      # words equal to the word before
    "few words": (0.35, 0.45),    # words that occurred before, over what a text of that length repeats
    "odd endings": (0.05, 0.25),  # words ending in two or more marks
    "bare marks": (0.05, 0.15),   # words without a letter or digit
}
_SYMBOLS = re.compile(r"[#*$%&|<>{}\\^~]")
_RUN = re.compile(r"(.)\1+")
#: Letters to a or A and digits to 0, for the alphabets up to U+024F; other characters stay.
_KINDS = {i: "A" if chr(i).isupper() else "a" if chr(i).isalpha() else "0" if chr(i).isdigit() else chr(i)
          for i in range(0x250)}

#: Largest count of a word's capitals or symbols that fits beside the other; words of 8 million letters are whole.
_MOST = (1 << 23) - 1


class _Shapes(dict):
    """Maps a word to the bucket of its shape and, in the bits above, what the labellers count.

    A shape holds the case, digits and marks of a word with runs shortened: ``Aa,`` for ``Word,``.
    """

    def __missing__(self, word: str) -> int:
        kinds = word.translate(_KINDS)
        value = xxhash.xxh32_intdigest(_RUN.sub(r"\1\1", kinds)) % BUCKETS | min(_MOST, kinds.count("A")) << 39
        if not word.isalpha():
            marks = len(word) - len(word.rstrip("!?.,;:#*$%&|<>-_=+~^"))
            bare = not any(map(str.isalnum, word))
            value |= (marks >= 2) << 14 | bare << 15 | min(_MOST, len(_SYMBOLS.findall(word))) << 16
        self[word] = value
        return value


def _measure(text: str | None, shapes: _Shapes) -> tuple[list[float], np.ndarray] | None:
    """The labellers' shares and the feature bucket of each word; None for a text without words."""
    words = text.split() if text else []
    if not words:
        return None
    if len(shapes) > 400_000:
        shapes.clear()
    n = len(words)
    found = np.fromiter(map(shapes.__getitem__, words), dtype=np.int64, count=n)
    stutter = sum(map(str.__eq__, words, words[1:])) / n
    repeated = 1 - len(set(words)) / n
    expected = 0.25 + 0.1 * np.log10(max(1, n / 100))  # natural texts repeat more the longer they are
    return [(found >> 16 & _MOST).sum() / len(text), (found >> 39).sum() / len(text), stutter,
            max(0.0, repeated - expected), (found >> 14 & 1).mean(), (found >> 15 & 1).mean()], found & BUCKETS - 1


def _votes(shares: list[float]) -> list[int]:
    """1 good, 0 bad, -1 no vote, per labeller."""
    return [1 if s <= low else 0 if s > high else -1 for s, (low, high) in zip(shares, LABELLERS.values())]


def fit_labellers(votes: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that texts of each vote pattern are good, by expectation-maximisation.

    ``votes`` holds distinct patterns and ``n`` their number of texts.  Each labeller has its own
    chance of voting bad among good and among bad texts; abstentions say nothing.
    """
    bad, cast = votes == 0, votes >= 0
    good = np.where(bad.any(axis=1), 0.2, 0.95)
    for _ in range(rounds):
        share = np.clip((good * n).sum() / n.sum(), 1e-6, 1 - 1e-6)
        odds = np.full(len(n), np.log(share / (1 - share)))
        weights = good * n, (1 - good) * n
        rate_good, rate_bad = (((w @ bad) + 0.01) / ((w @ cast) + 1) for w in weights)
        odds += bad @ np.log(rate_good / rate_bad) + (cast & ~bad) @ np.log((1 - rate_good) / (1 - rate_bad))
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return good


@dataclass
class QualityModel:
    """Linear weights of hashed word shapes; scores texts."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS + 2))

    def column(self, text: str = "text") -> Column:
        """Probability that a text column is of good quality; 0 for a text without words."""
        weights = self.weights

        def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            shapes = _Shapes()
            for part in parts:
                yield pd.Series([_score(_measure(t, shapes), weights) for t in part], dtype="float64")

        return F.pandas_udf(score, "double")(F.col(text).cast("string"))


def _features(measured: tuple[list[float], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and values: shares of word shapes, how much the text stutters and repeats, and 1."""
    shares, buckets = measured
    index, count = np.unique(buckets, return_counts=True)
    return np.append(index, [BUCKETS, BUCKETS + 1]), np.append(count / len(buckets), [shares[2] + shares[3], 1.0])


def _score(measured: tuple[list[float], np.ndarray] | None, weights: np.ndarray) -> float:
    if measured is None:
        return 0.0
    index, value = _features(measured)
    return float(1 / (1 + np.exp(-np.clip(weights[index] @ value, -30, 30))))


def _train(rows: list[np.ndarray], values: list[np.ndarray], target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression on sparse rows by full-batch adaptive gradient steps."""
    index, value = np.concatenate(rows), np.concatenate(values)
    row = np.repeat(np.arange(len(rows)), list(map(len, rows)))
    w, seen = np.zeros(BUCKETS + 2), np.full(BUCKETS + 2, 1e-8)
    for _ in range(400):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, w[index] * value, len(rows)), -30, 30)))
        slope = np.bincount(index, ((p - target) * weight)[row] * value, len(w)) / weight.sum() + 1e-5 * w
        seen += slope ** 2
        w -= 0.5 * slope / np.sqrt(seen)
    return w


def fit(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> QualityModel:
    """Fit labellers on the votes over all texts, and the scorer on about ``fit_documents`` of them.

    ``docs`` needs ``text``; texts without words have no votes.  The driver receives one count per
    vote pattern (at most 3 to the power of the labellers) and the features of the drawn texts.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes()
        for batch in sliced(batches):
            rows = [(_votes(m[0]), xxhash.xxh64_intdigest(t) >> 2, *_features(m)) for t in batch.column(0).to_pylist()
                    if (m := _measure(t, shapes))]
            votes, draws, index, values = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(votes, pa.list_(pa.int32())), pa.array(draws, pa.int64()),
                 pa.array(index, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float64()))],
                names=["votes", "draw", "buckets", "shares"])

    voted = saved(docs.select(F.col("text").cast("string")).mapInArrow(
        vote, "votes array<int>, draw long, buckets array<int>, shares array<double>"), "votes")
    patterns = voted.groupBy("votes").count().collect()
    if not patterns:
        return QualityModel()
    n = np.array([r["count"] for r in patterns], dtype=float)
    good = fit_labellers(np.array([r.votes for r in patterns]), n)
    posterior = {tuple(r.votes): g for r, g in zip(patterns, good)}
    limit = int(min(1.0, fit_documents / n.sum()) * 2 ** 62)
    drawn = voted.where(F.col("draw") <= limit).dropDuplicates(["draw"]).orderBy("draw").collect()
    target = np.array([posterior[tuple(r.votes)] for r in drawn])
    weight = np.where(target < 0.5, 0.5 / max(1e-9, (target < 0.5).mean()), 1.0)  # few texts are bad
    return QualityModel(_train([np.array(r.buckets) for r in drawn], [np.array(r.shares) for r in drawn],
                               target, weight))


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """``doc_id``, ``score`` (probability of good quality) and ``kept`` (0.5 or more) of every document."""
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", fit(docs).column().alias("score")).withColumn("kept", F.col("score") >= 0.5)
