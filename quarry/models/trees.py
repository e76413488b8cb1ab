"""Tree ensembles as arrays: read a fitted Spark tree model's nodes, evaluate
them with NumPy, and compute exact Shapley values (TreeSHAP).

PySpark does not expose tree nodes, but a saved tree model stores them as a
Parquet node table (split feature, threshold, children, prediction, class
counts and row counts per node).  The table is bounded by the model size,
not the data, so it is read once on the driver and shipped to tasks.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession


@dataclass
class Tree:
    left: np.ndarray       # child index, -1 at leaves
    right: np.ndarray
    feature: np.ndarray    # split feature, -1 at leaves
    threshold: np.ndarray  # go left when x <= threshold
    value: np.ndarray      # leaf prediction (regression) or class shares (classification)
    cover: np.ndarray      # training rows reaching the node

    def depth(self) -> int:
        def d(i):
            return 0 if self.left[i] < 0 else 1 + max(d(self.left[i]), d(self.right[i]))
        return d(0)

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Leaf index reached by each row of ``x``."""
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(self.depth()):
            inner = self.left[node] >= 0
            if not inner.any():
                break
            f = np.where(inner, self.feature[node], 0)
            go_left = x[np.arange(len(x)), f] <= self.threshold[node]
            nxt = np.where(go_left, self.left[node], self.right[node])
            node = np.where(inner, nxt, node)
        return node


def _tree_model_path(model_path: str) -> str:
    return model_path.rstrip("/")


def load_trees(spark: SparkSession, model_path: str, classification: bool = False
               ) -> tuple[list[Tree], np.ndarray]:
    """Trees and tree weights of a saved random forest or boosted trees model."""
    path = _tree_model_path(model_path)
    rows = spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
    meta = spark.read.parquet(f"{path}/treesMetadata").collect()
    weights = {int(r[0]): float(r[2]) for r in meta}
    by_tree: dict[int, list] = {}
    for r in rows:
        by_tree.setdefault(int(r["treeID"]), []).append(r["nodeData"])
    trees = []
    for tid in sorted(by_tree):
        nodes = sorted(by_tree[tid], key=lambda n: n["id"])
        n = len(nodes)
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        feature = np.full(n, -1, dtype=np.int64)
        threshold = np.zeros(n)
        cover = np.zeros(n)
        values = []
        for nd in nodes:
            i = nd["id"]
            stats = list(nd["impurityStats"] or [])
            cover[i] = float(nd["rawCount"]) if nd["rawCount"] is not None else stats[0]
            if classification:
                s = np.asarray(stats, dtype="float64")
                values.append(s / s.sum() if s.sum() else s)
            else:
                values.append(float(nd["prediction"]))
            if nd["leftChild"] is not None and nd["leftChild"] >= 0:
                split = nd["split"]
                if split["numCategories"] is not None and split["numCategories"] >= 0:
                    raise NotImplementedError("categorical splits are not supported")
                left[i], right[i] = nd["leftChild"], nd["rightChild"]
                feature[i] = split["featureIndex"]
                threshold[i] = split["leftCategoriesOrThreshold"][0]
        trees.append(Tree(left, right, feature, threshold, np.asarray(values, dtype="float64"),
                          cover))
    w = np.asarray([weights.get(t, 1.0) for t in sorted(by_tree)], dtype="float64")
    return trees, w


def forest_probabilities(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    """Class probabilities of a random forest: the mean of the trees' leaf class shares."""
    total = None
    for t in trees:
        v = t.value[t.apply(x)]
        total = v if total is None else total + v
    return total / total.sum(axis=1, keepdims=True)


def boosted_prefix_predictions(trees: list[Tree], weights: np.ndarray, x: np.ndarray,
                               prefixes: list[int]) -> np.ndarray:
    """Predictions of the first m trees for each m in ``prefixes`` (columns)."""
    out = np.zeros((len(x), len(prefixes)))
    acc = np.zeros(len(x))
    done = 0
    for j, m in enumerate(prefixes):
        for t in range(done, m):
            acc = acc + weights[t] * trees[t].value[trees[t].apply(x)]
        done = m
        out[:, j] = acc
    return out


def expected_value(tree: Tree) -> float:
    """Cover-weighted mean leaf value: the tree's prediction with no feature known."""
    leaves = tree.left < 0
    return float(np.sum(tree.value[leaves] * tree.cover[leaves]) / tree.cover[0])


# ------------------------------------------------------------------ TreeSHAP
# Algorithm 2 of Lundberg, Erion and Lee, "Consistent Individualized Feature
# Attribution for Tree Ensembles" (2018): exact Shapley values of a tree's
# prediction with path-dependent (cover-weighted) expectations, in
# O(leaves * depth^2) per row.


def _extend(path, zero, one, feature):
    d = len(path)
    path = [list(p) for p in path]
    path.append([feature, zero, one, 1.0 if d == 0 else 0.0])
    for i in range(d - 1, -1, -1):
        path[i + 1][3] += one * path[i][3] * (i + 1) / (d + 1)
        path[i][3] = zero * path[i][3] * (d - i) / (d + 1)
    return path


def _unwind(path, k):
    d = len(path) - 1
    one, zero = path[k][2], path[k][1]
    path = [list(p) for p in path]
    nxt = path[d][3]
    for i in range(d - 1, -1, -1):
        if one != 0:
            tmp = path[i][3]
            path[i][3] = nxt * (d + 1) / ((i + 1) * one)
            nxt = tmp - path[i][3] * zero * (d - i) / (d + 1)
        else:
            path[i][3] = path[i][3] * (d + 1) / (zero * (d - i))
    for i in range(k, d):
        path[i][0], path[i][1], path[i][2] = path[i + 1][0], path[i + 1][1], path[i + 1][2]
    return path[:d]


def _unwound_sum(path, k):
    d = len(path) - 1
    one, zero = path[k][2], path[k][1]
    nxt = path[d][3]
    total = 0.0
    for i in range(d - 1, -1, -1):
        if one != 0:
            tmp = nxt * (d + 1) / ((i + 1) * one)
            total += tmp
            nxt = path[i][3] - tmp * zero * (d - i) / (d + 1)
        elif zero != 0:
            total += (path[i][3] / zero) / ((d - i) / (d + 1))
    return total


def tree_shap(tree: Tree, x: np.ndarray, n_features: int) -> np.ndarray:
    """Shapley values of ``tree``'s prediction for one row ``x``."""
    phi = np.zeros(n_features)

    def recurse(node, path, zero, one, feature):
        path = _extend(path, zero, one, feature)
        if tree.left[node] < 0:
            for i in range(1, len(path)):
                w = _unwound_sum(path, i)
                phi[path[i][0]] += w * (path[i][2] - path[i][1]) * tree.value[node]
            return
        f = tree.feature[node]
        hot, cold = ((tree.left[node], tree.right[node]) if x[f] <= tree.threshold[node]
                     else (tree.right[node], tree.left[node]))
        iz = io = 1.0
        k = next((i for i in range(1, len(path)) if path[i][0] == f), None)
        if k is not None:
            iz, io = path[k][1], path[k][2]
            path = _unwind(path, k)
        c = tree.cover[node]
        recurse(hot, path, iz * tree.cover[hot] / c, io, f)
        recurse(cold, path, iz * tree.cover[cold] / c, 0.0, f)

    recurse(0, [], 1.0, 1.0, -1)
    return phi


def ensemble_shap(trees: list[Tree], weights: np.ndarray, x: np.ndarray, n_features: int) -> np.ndarray:
    """Shapley values of a weighted tree ensemble for each row of ``x``.

    A row's values for one tree depend only on the side it takes at each
    split, so rows are grouped by that pattern and the recursion runs once
    per distinct pattern (at most 2**splits, far fewer than rows).
    """
    out = np.zeros((len(x), n_features))
    for t, w in zip(trees, weights):
        inner = np.flatnonzero(t.left >= 0)
        if len(inner) == 0 or len(x) == 0:
            continue
        sides = x[:, t.feature[inner]] <= t.threshold[inner]
        patterns, inverse = np.unique(sides, axis=0, return_inverse=True)
        inverse = np.asarray(inverse).reshape(-1)
        for p in range(len(patterns)):
            rows = np.flatnonzero(inverse == p)
            out[rows] += w * tree_shap(t, x[rows[0]], n_features)
    return out


def dumps(trees: list[Tree], weights: np.ndarray) -> str:
    return json.dumps({"w": weights.tolist(), "t": [
        {k: getattr(t, k).tolist() for k in ("left", "right", "feature", "threshold", "value", "cover")}
        for t in trees]})


def loads(text: str) -> tuple[list[Tree], np.ndarray]:
    d = json.loads(text)
    trees = [Tree(*(np.asarray(t[k]) for k in ("left", "right", "feature", "threshold", "value",
                                              "cover"))) for t in d["t"]]
    return trees, np.asarray(d["w"], dtype="float64")
