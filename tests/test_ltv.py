import itertools
import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from quarry.models import trees as tr
from quarry.plans import ltv


def coordinate_descent(x, y, alpha, l1_ratio, iters=20000):
    """Coordinate-descent elastic net: (1/2n)|y - b0 - xb|^2 + a(l1|b|_1 + (1-l1)/2|b|^2)."""
    n, p = x.shape
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    b = np.zeros(p)
    lam1, lam2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    col = (xc ** 2).sum(0) / n
    for _ in range(iters):
        old = b.copy()
        for j in range(p):
            r = yc - xc @ b + xc[:, j] * b[j]
            z = xc[:, j] @ r / n
            b[j] = np.sign(z) * max(abs(z) - lam1, 0) / (col[j] + lam2)
        if np.max(np.abs(b - old)) < 1e-13:
            break
    return ym - xm @ b, b


def test_elastic_net_matches_coordinate_descent(spark, sf01):
    got = {r["term"]: r["coefficient"] for r in ltv.ltv_elastic_net(spark, sf01).collect()}
    rows = ltv.labelled_rows(spark, sf01).dropna(subset=ltv.NUMERIC).select(
        *ltv.NUMERIC, ltv.LABEL).collect()
    x = np.array([[float(r[c]) for c in ltv.NUMERIC] for r in rows])
    y = np.array([r[ltv.LABEL] for r in rows])
    b0, b = coordinate_descent(x, y, 0.5, 0.5)
    assert math.isclose(got["intercept"], b0, rel_tol=1e-4, abs_tol=1e-3)
    for c, v in zip(ltv.NUMERIC, b):
        assert math.isclose(got[c], v, rel_tol=1e-4, abs_tol=1e-3), (c, got[c], v)


def exact_shapley(tree, x, n):
    """Shapley values by enumerating every feature subset (path-dependent expectations)."""
    def cond(node, known):
        if tree.left[node] < 0:
            return tree.value[node]
        f = tree.feature[node]
        if f in known:
            nxt = tree.left[node] if x[f] <= tree.threshold[node] else tree.right[node]
            return cond(nxt, known)
        l, r = tree.left[node], tree.right[node]
        return (tree.cover[l] * cond(l, known) + tree.cover[r] * cond(r, known)) / tree.cover[node]

    phi = np.zeros(n)
    for i in range(n):
        others = [j for j in range(n) if j != i]
        for k in range(len(others) + 1):
            for s in itertools.combinations(others, k):
                w = math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n)
                phi[i] += w * (cond(0, set(s) | {i}) - cond(0, set(s)))
    return phi


def test_tree_shap_exact(spark, tmp_path):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 4))
    y = x[:, 0] * 2 + np.where(x[:, 1] > 0, x[:, 2], -x[:, 2]) + rng.normal(scale=0.1, size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)],
                               "a double, b double, c double, d double, y double")
    data = VectorAssembler(inputCols=["a", "b", "c", "d"], outputCol="features").transform(df)
    model = GBTRegressor(labelCol="y", maxIter=6, maxDepth=3, seed=1).fit(data)
    model.save(str(tmp_path / "gbt"))
    trees, weights = tr.load_trees(spark, str(tmp_path / "gbt"))
    preds = np.array([r[0] for r in model.transform(data).select("prediction").collect()])
    assert np.allclose(tr.boosted_prefix_predictions(trees, weights, x, [6])[:, 0], preds)
    base = sum(w * tr.expected_value(t) for t, w in zip(trees, weights))
    phi = tr.ensemble_shap(trees, weights, x[:20], 4)
    assert np.allclose(phi.sum(1), preds[:20] - base, rtol=1e-9, atol=1e-9)
    for r in range(5):
        brute = sum(w * exact_shapley(t, x[r], 4) for t, w in zip(trees, weights))
        assert np.allclose(phi[r], brute, atol=1e-9)


def test_monitor_daily(spark, sf01):
    rows = ltv.ltv_monitor_daily(spark, sf01).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["n"] > 0 and r["rmse"] >= r["mae"] >= 0 and r["baseline_mae"] >= 0


def test_history_and_lineage(spark, sf01):
    h = ltv.run_metrics_history(spark, sf01).collect()
    assert {"rmse", "mae", "r2"} <= {r["metric"] for r in h}
    ltv.ltv_training_dataset(spark, sf01)  # a later data set that no model has learned from
    up = {r["object"]: r["distance"] for r in ltv.lineage_upstream(spark, sf01).collect()}
    assert any(o.startswith("dataset:") and d == 1 for o, d in up.items())
    assert any(o.startswith("view:") and d == 2 for o, d in up.items())
    assert any(o.startswith("table:") and d == 3 for o, d in up.items())
    assert sum(o.startswith("dataset:") for o in up) == 1
