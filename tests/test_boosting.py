"""Side-by-side boosting against Spark's own boosted trees, fitted one by one."""

import random

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor

from quarry.models import boosting
from quarry.models.boosting import BoostedTreesModel, Fit, fit_side_by_side
from quarry.models.trees import Tree, dumps
from quarry.plans.ltv import _save_trees


def test_fits_equal_single_fits_in_shared_passes(spark, tmp_path):
    draw, rows = random.Random(5), []
    for i in range(600):
        x = [float(draw.randrange(20)), float(draw.randrange(9)), draw.choice([0.0, 1.0])]
        rows.append((x, 50 + 3 * x[0] + x[1] * x[2] + draw.random(), i % 2))
    data = spark.createDataFrame(rows, "x array<double>, y double, fold int").repartition(3).localCheckpoint()
    fits = [Fit(0.1, 0), Fit(0.3, 1), Fit(0.3)]
    spark.sparkContext.setJobGroup("boosting", "side by side")
    try:
        trees, weights, errors = fit_side_by_side(data, fits, 6, 3, [2, 6])
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")) < 40
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    vectors = data.withColumn("features", array_to_vector("x")).localCheckpoint()
    for k, fit in enumerate(fits):
        for m in (2, 6):
            learned = vectors.where(f"fold <> {fit.left_out}")
            one = GBTRegressor(labelCol="y", maxIter=m, stepSize=fit.rate, maxDepth=3).fit(learned)
            model = BoostedTreesModel()
            model.set(model.ensemble, dumps(trees[k][:m], weights[k][:m]))
            model.save(str(tmp_path / f"{k}_{m}"))
            model = BoostedTreesModel.load(str(tmp_path / f"{k}_{m}"))
            want, got = (df.select("x", "y", "fold", "prediction").orderBy("x", "y").collect()
                         for df in (one.transform(vectors), model.transform(vectors)))
            assert np.allclose([r.prediction for r in got], [r.prediction for r in want])
            if fit.left_out >= 0:
                off = [abs(r.y - r.prediction) / r.y for r in want if r.fold == fit.left_out]
                assert np.isclose(errors[m][k], np.mean(off))


def test_small_partitions_take_two_passes_a_tree_with_the_same_trees(spark, monkeypatch):
    draw, rows = random.Random(8), []
    for i in range(900):
        x = [draw.random(), draw.random(), float(draw.randrange(6)), draw.choice([0.0, 1.0])]
        rows.append((x, 20 + 9 * x[0] * x[1] + x[2] + 2 * x[3] * x[0] + draw.random(), i % 3))
    data = spark.createDataFrame(rows, "x array<double>, y double, fold int").repartition(3).localCheckpoint()
    fits = [Fit(0.1, 0), Fit(0.3, 2), Fit(0.2)]

    def fitted(n_trees):
        group = f"boosting {draw.random()}"
        spark.sparkContext.setJobGroup(group, "passes")
        try:
            trees, weights, errors = fit_side_by_side(data, fits, n_trees, 3, [n_trees])
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        return jobs, [dumps(*x) for x in zip(trees, weights)], errors[n_trees].tolist()[:2]

    few, many = fitted(4), fitted(16)
    assert many[0] - few[0] < 30
    monkeypatch.setattr(boosting, "_foretold", lambda tree, *_: tree_of_one_split(tree))
    assert fitted(16)[1:] == many[1:]
    monkeypatch.setattr(boosting, "FORETELL_ROWS", 0)
    monkeypatch.setattr(boosting, "PENDING", 1)
    assert fitted(16)[1:] == many[1:]


def tree_of_one_split(tree):
    return Tree(*(part.copy() for part in vars(tree).values()))


def test_explanations_take_the_trees_from_the_model_itself(spark):
    tree = Tree(np.array([1, -1, -1]), np.array([2, -1, -1]), np.array([0, -1, -1]), np.array([0.5, 0.0, 0.0]),
                np.array([3.0, 2.0, 4.0]), np.array([10.0, 5.0, 5.0]))
    model = BoostedTreesModel()
    model.set(model.ensemble, dumps([tree], np.array([1.0])))
    trees, weights = _save_trees(spark, model)
    assert list(weights) == [1.0]
    for part in ("left", "right", "feature", "threshold", "value", "cover"):
        assert np.array_equal(getattr(trees[0], part), getattr(tree, part))
