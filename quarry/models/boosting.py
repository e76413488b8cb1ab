"""Gradient-boosted regression trees, many fits of the same rows at once.

Boosting is sequential: every level of every tree needs sums over all rows.  So all fits that a search
compares grow side by side, and one pass over the rows serves the next level of each of them.  The rows
stay in their partitions as arrays of bin numbers, with each fit's predictions so far; only the sums per
bin reach the driver, and their size does not depend on the number of rows.

On partitions of few rows a pass costs more than its sums.  There the pass for a tree's root also brings sums
per pair of bins, which foretell the splits of the second level.  The next pass then serves two levels.  The
splits still come from each level's own sums; where they differ from the foretold ones, a further pass follows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.models import trees as tr

BINS = 32
#: Trees after which the predictions so far are saved, so that a lost executor costs few trees.
SAVE_EVERY = 50
#: Storing new predictions costs small partitions more time than adding the latest trees again in each pass.
#: So up to PENDING trees wait, fewer if that makes a pass add trees to over PENDING_ROWS rows of a partition.
PENDING = 8
PENDING_ROWS = 40_000
#: Rows of the largest partition up to which splits are foretold.
FORETELL_ROWS = 100_000


class Fit(NamedTuple):
    """One fit: its learning rate, and the fold that it does not learn from (-1: none)."""

    rate: float
    left_out: int = -1


class Block(NamedTuple):
    """The rows of one partition; ``predicted`` has a line per fit."""

    bins: np.ndarray
    y: np.ndarray
    fold: np.ndarray
    predicted: np.ndarray


class BoostedTreesModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction``, the weighted sum of the trees' values for the ``features`` vector."""

    ensemble = Param(Params._dummy(), "ensemble", "the trees and their weights as JSON", TypeConverters.toString)

    def trees(self) -> tuple[list[tr.Tree], np.ndarray]:
        return tr.loads(self.getOrDefault(self.ensemble))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = self.getOrDefault(self.ensemble)

        def predict(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            trees, weights = tr.loads(text)
            for part in parts:
                x = np.stack(part.to_numpy()) if len(part) else np.zeros((0, 1))
                yield pd.Series(tr.boosted_prefix_predictions(trees, weights, x, [len(trees)])[:, 0])

        return dataset.withColumn("prediction", F.pandas_udf(predict, "double")(vector_to_array("features")))


def bin_edges(x: DataFrame, size: int) -> list[np.ndarray]:
    """Per feature of the array column ``x``, up to 31 values that part it: all its values if few, else quantiles."""
    edges = []
    wanted = [i / BINS for i in range(1, BINS)]
    quantiles = x.agg(*[F.percentile_approx(F.col("x")[j], wanted, 10_000).alias(f"q{j}") for j in range(size)]).first()
    for j in range(size):
        values = [r[0] for r in x.select(F.col("x")[j]).distinct().limit(BINS + 1).collect()]
        edges.append(np.unique(values)[:-1] if len(values) <= BINS else np.unique(quantiles[j]))
    return edges


def _reached(bins: np.ndarray, tree: tr.Tree, steps: int) -> np.ndarray:
    """The node that each row reaches in so many steps; thresholds are bin numbers here."""
    node, rows = np.zeros(bins.shape[1], dtype=np.int64), np.arange(bins.shape[1])
    for _ in range(steps):
        feature = tree.feature[node]
        below = 2 * node + 1 + (bins[feature, rows] > tree.threshold[node])
        node = np.where(feature < 0, node, below)
    return node


def _add(block: Block, grown: list[tuple[list[tr.Tree], list[float]]], depth: int) -> Block:
    """The block with more trees in its predictions: for each step of the boosting, a tree and a weight per fit."""
    for trees, weights in grown:
        more = [w * t.value[_reached(block.bins, t, depth)] for t, w in zip(trees, weights)]
        block = block._replace(predicted=block.predicted + np.stack(more))
    return block


def _sums(block: Block, fits: list[Fit], trees: list[tr.Tree] | None, level: int) -> np.ndarray:
    """Rows and residuals per fit, node of the level, feature and bin."""
    nodes, features = 1 << level, len(block.bins)
    out = np.zeros((len(fits), nodes, features, BINS, 2))
    for k, fit in enumerate(fits):
        learns = block.fold != fit.left_out
        bins = block.bins[:, learns]
        rest = (block.y - block.predicted[k])[learns]
        node = _reached(bins, trees[k], level) - (nodes - 1) if level else np.zeros(len(rest), dtype=np.int64)
        if level and (node < 0).any():  # rows whose branch ended above this level
            bins, rest, node = bins[:, node >= 0], rest[node >= 0], node[node >= 0]
        for j in range(features):
            at = node * BINS + bins[j]
            out[k, :, j, :, 0] = np.bincount(at, minlength=nodes * BINS).reshape(nodes, BINS)
            out[k, :, j, :, 1] = np.bincount(at, rest, minlength=nodes * BINS).reshape(nodes, BINS)
    return out


def _pair_sums(block: Block, fits: list[Fit], widths: list[int], count: bool = False) -> np.ndarray:
    """Residuals, or rows, per fit and pair of bins of two features; one pair of features after the other."""
    of = [(block.fold != f.left_out) * (1.0 if count else block.y - p) for f, p in zip(fits, block.predicted)]
    out = []
    for i, j in combinations(range(len(widths)), 2):
        at = block.bins[i].astype(np.int64) * widths[j] + block.bins[j]
        out.append([np.bincount(at, x, minlength=widths[i] * widths[j]) for x in of])
    return np.concatenate(out, axis=1)


def _foretold(tree: tr.Tree, root: np.ndarray, rows: np.ndarray, rests: np.ndarray, widths: list[int]) -> tr.Tree:
    """The tree with its second level split by pair sums, which can differ from the level's own sums by rounding."""
    tree = tr.Tree(*(part.copy() for part in vars(tree).values()))
    split, bound = tree.feature[0], int(tree.threshold[0]) + 1
    if split < 0:
        return tree
    sums = np.zeros((2, *root.shape))
    sums[0, split, :bound], sums[1, split, bound:] = root[split, :bound], root[split, bound:]
    start = 0
    for i, j in combinations(range(len(widths)), 2):
        end = start + widths[i] * widths[j]
        if split in (i, j):
            other = i + j - split
            for k, cells in enumerate((rows, rests)):
                table = cells[start:end].reshape(widths[i], widths[j])
                table = table if split == i else table.T
                sums[0, other, :widths[other], k] = table[:bound].sum(axis=0)
                sums[1, other, :widths[other], k] = table[bound:].sum(axis=0)
        start = end
    _split(tree, sums, 1)
    return tree


def _same_splits(a: tr.Tree, b: tr.Tree) -> bool:
    return np.array_equal(a.feature, b.feature) and np.array_equal(a.threshold, b.threshold)


def _split(tree: tr.Tree, sums: np.ndarray, level: int) -> None:
    """Split each node of the level where that lowers the squared error most."""
    for i, cells in enumerate(sums, (1 << level) - 1):
        rows, total = cells[0].sum(axis=0)
        if not rows:
            continue
        if not level:
            tree.value[0], tree.cover[0] = total / rows, rows
        n, s = np.moveaxis(cells.cumsum(axis=1)[:, :-1], 2, 0)
        both = (n > 0) & (n < rows)
        gain = np.where(both, s ** 2 / np.maximum(n, 1) + (total - s) ** 2 / np.maximum(rows - n, 1), 0) - total ** 2 / rows
        j, b = np.unravel_index(gain.argmax(), gain.shape)
        if both[j, b] and gain[j, b] > 1e-12 * max(1.0, total ** 2 / rows):
            left, right = 2 * i + 1, 2 * i + 2
            tree.left[i], tree.right[i], tree.feature[i], tree.threshold[i] = left, right, j, b
            tree.cover[left], tree.cover[right] = n[j, b], rows - n[j, b]
            tree.value[left], tree.value[right] = s[j, b] / n[j, b], (total - s[j, b]) / (rows - n[j, b])


def fit_side_by_side(data: DataFrame, fits: list[Fit], n_trees: int, depth: int, prefixes: Collection[int]
                     ) -> tuple[list[list[tr.Tree]], list[np.ndarray], dict[int, np.ndarray]]:
    """Trees and weights of each fit, and per prefix each fit's mean percentage error on the fold it left out.

    ``data`` has ``x`` (array), ``y`` and ``fold``, in partitions that suit one task each.  The first tree
    counts fully; each later one fits twice the residual, the gradient of the squared error, and counts by
    the learning rate.
    """
    size = len(data.first()["x"])
    edges = bin_edges(data.select("x"), size)

    def block(rows: Iterator) -> Iterator[Block]:
        rows = list(rows)
        if rows:
            x = np.array([r["x"] for r in rows])
            bins = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)]).astype(np.uint8)
            yield Block(bins, np.array([r["y"] for r in rows]), np.array([r["fold"] for r in rows]),
                        np.zeros((len(fits), len(rows))))

    def errors(b: Block) -> np.ndarray:
        off = np.abs(b.y - b.predicted) / np.maximum(np.abs(b.y), 1e-9)
        out = [b.fold == f.left_out for f in fits]
        return np.array([[o[rows].sum(), rows.sum()] for o, rows in zip(off, out)])

    state = data.select("x", "y", "fold").rdd.mapPartitions(block).persist(StorageLevel.MEMORY_AND_DISK)
    most = state.map(lambda b: len(b.y)).max()
    wait = min(PENDING, max(1, PENDING_ROWS // most))
    widths = [len(e) + 1 for e in edges]
    foretell = depth > 2 and size > 1 and most <= FORETELL_ROWS
    if foretell:
        pair_rows = state.map(lambda b: _pair_sums(b, fits, widths, count=True)).reduce(np.add)
    grown: list[list[tr.Tree]] = [[] for _ in fits]
    found = {}
    older, pending = None, []
    for t in range(1, n_trees + 1):
        nodes = (2 << depth) - 1
        trees = [tr.Tree(*(np.full(nodes, -1) for _ in range(3)), *(np.zeros(nodes) for _ in range(3))) for _ in fits]
        scale = 1.0 if t == 1 else 2.0

        def totals(make: Callable[[Block], tuple[np.ndarray, ...]], pending: list = pending) -> list[np.ndarray]:
            return [reduce(np.add, parts) for parts in zip(*state.map(lambda b: make(_add(b, pending, depth))).collect())]

        ready: dict[int, np.ndarray] = {}
        for level in range(depth):
            if level in ready:
                sums = ready[level]
            elif foretell and level == 0:
                sums, pair_rests = totals(lambda b, trees=trees: (_sums(b, fits, trees, 0), _pair_sums(b, fits, widths)))
            elif foretell and level == 1:
                sums, ready[2] = totals(lambda b, guess=guess: (_sums(b, fits, guess, 1), _sums(b, fits, guess, 2)))
            else:
                sums, = totals(lambda b, level=level, trees=trees: (_sums(b, fits, trees, level),))
            sums[..., 1] *= scale
            for tree, cells in zip(trees, sums):
                _split(tree, cells, level)
            if foretell and level == 0:  # boosting's factor 2 holds for these residuals too
                guess = [_foretold(*x, widths) for x in zip(trees, sums[:, 0], pair_rows, pair_rests * scale)]
            if level == 1 and ready and not all(map(_same_splits, trees, guess)):
                ready = {}
        pending = [*pending, (trees, [1.0 if t == 1 else f.rate for f in fits])]
        if len(pending) >= wait or t % SAVE_EVERY == 0:
            if older:
                older.unpersist()
            older, state = state, state.map(lambda b, pending=pending: _add(b, pending, depth)).persist(
                StorageLevel.MEMORY_AND_DISK)
            pending = []
        if t % SAVE_EVERY == 0:
            state.checkpoint()
        if t in prefixes or t % SAVE_EVERY == 0:
            wrong, rows = reduce(np.add, state.map(lambda b, pending=pending: errors(_add(b, pending, depth))).collect()).T
            found[t] = np.divide(wrong, rows, out=np.full(len(fits), np.nan), where=rows > 0)
        for fit_trees, tree in zip(grown, trees):
            cut = [edges[f][int(b)] if f >= 0 else 0.0 for f, b in zip(tree.feature, tree.threshold)]
            fit_trees.append(tr.Tree(tree.left, tree.right, tree.feature, np.array(cut), tree.value, tree.cover))
    if older:
        older.unpersist()
    state.unpersist()
    return grown, [np.array([1.0] + [f.rate] * (n_trees - 1)) for f in fits], found
