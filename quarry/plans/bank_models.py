"""Bank subscription models: train and evaluate a random forest, score it from
SQL by name, fit the logistic regression coefficient table, and compare
classifier families on shared folds."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.random import uniform
from quarry.functions.udfs import score_with_loader
from quarry.models.scoring import register_forest_function
from quarry.operators import features as fe
from quarry.operators.sampling import stratified_split
from quarry.plans.bank import CATEGORIES, MEASURES, SEED, distinct_calls, preprocessing_pipeline
from quarry.session import materialize, scoped_name, state_dir
from quarry.sources.tables import read_table
from quarry.store.models import ModelRegistry

MODEL_NAME = "bank_subscription"
FOREST = {"numTrees": 100, "maxDepth": 8}


def registry_for(spark: SparkSession, root: str) -> ModelRegistry:
    return ModelRegistry(spark, state_dir(spark, "registry", scoped_name("bank", root)))


def forest() -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol="features", labelCol="label", seed=SEED, **FOREST)


def signature(df: DataFrame) -> T.StructType:
    return T.StructType([df.schema[c] for c in MEASURES + CATEGORIES])


def confusion_counts(pred: DataFrame) -> DataFrame:
    """tn, fp, fn, tp of a 0/1 ``prediction`` against ``label``."""
    p, y = F.col("prediction"), F.col("label")
    return pred.agg(F.count_if((y == 0) & (p == 0)).alias("tn"),
                    F.count_if((y == 0) & (p == 1)).alias("fp"),
                    F.count_if((y == 1) & (p == 0)).alias("fn"),
                    F.count_if((y == 1) & (p == 1)).alias("tp"))


def binary_metrics(counts: DataFrame) -> DataFrame:
    """One (metric, value) row per holdout figure, from the confusion counts."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    prec, rec = ratio(tp, tp + fp), ratio(tp, tp + fn)
    f1 = ratio(2 * prec * rec, prec + rec)
    prec0, rec0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    f10 = ratio(2 * prec0 * rec0, prec0 + rec0)
    m = counts.select(ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"), prec.alias("precision"),
                      rec.alias("recall"), f1.alias("f1"), ((f1 + f10) / 2).alias("macro_f1"),
                      tn.alias("tn"), fp.alias("fp"), fn.alias("fn"), tp.alias("tp"))
    return m.unpivot([], m.columns, "metric", "value")


def bank_subscription_training(spark: SparkSession, root: str) -> DataFrame:
    """Fit preprocessing and a random forest on a stratified 75 percent, score the rest.

    The fitted pipeline is saved as a new model version with its signature,
    parameters and holdout metrics.  Returns one row per holdout metric.
    """
    d = distinct_calls(spark, root)
    split = stratified_split(d, "y", ["call_id"], 0.25, SEED)
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    model = Pipeline(stages=preprocessing_pipeline().getStages() + [forest()]).fit(train)
    metrics = materialize(binary_metrics(confusion_counts(model.transform(test))))
    reg = registry_for(spark, root)
    version = uuid.uuid4().hex[:8]
    reg.log_model(MODEL_NAME, version, model, signature(d), params=dict(FOREST, seed=SEED),
                  metrics={r["metric"]: r["value"] for r in metrics.collect()})
    return metrics


def ensure_subscription_model(spark: SparkSession, root: str):
    reg = registry_for(spark, root)
    if reg.find(MODEL_NAME) is None:
        bank_subscription_training(spark, root)
    return reg.load(MODEL_NAME)


def bank_model_scoring(spark: SparkSession, root: str, function_name: str = "bank_subscription_model"
                       ) -> DataFrame:
    """Score every delivered call from SQL with the default model version, by function name.

    The input is checked against the version's signature first.
    """
    model, sig = ensure_subscription_model(spark, root)
    calls = read_table(spark, root, "bank_calls")
    ModelRegistry.check_signature(calls, sig)
    args = register_forest_function(spark, function_name, model)
    view = scoped_name("bank_calls", root)
    calls.createOrReplaceTempView(view)
    cols = ", ".join(f"`{a}`" for a in args)
    scored = spark.sql(f"SELECT call_id, {function_name}({cols}) AS s FROM `{view}`")
    return scored.select("call_id", "s.prob_no", "s.prob_yes", "s.predicted_class")


def long_call_model(content: bytes) -> Callable[[pd.DataFrame], tuple[pd.Series, pd.Series]]:
    """Label and score from a call's length and housing loan, with the weights a file holds."""
    weights = json.loads(content)

    def predict(calls: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
        total = weights["a"] + weights["b"] * calls["duration"] / 300 + weights["c"] * (calls["housing"] == "yes")
        p = 1 / (1 + np.exp(-total))
        return pd.Series(np.where(p > 0.5, "yes", "no")), p.where(p > 0.5, 1 - p)

    return predict


def bank_caller_model_scoring(spark: SparkSession, root: str,
                              model_file: str = str(Path(__file__).parents[1] / "models" / "long_calls.json"),
                              load: Callable = long_call_model, columns: Sequence[str] = ("duration", "housing"),
                              ) -> DataFrame:
    """Label and score every delivered call with a model that the caller brings.

    ``load`` turns the content of ``model_file`` into a function from a frame of ``columns`` to
    labels and scores; it runs once per task.  A missing column fails before any row is scored.
    """
    calls = read_table(spark, root, "bank_calls")
    if missing := set(columns).difference(calls.columns):
        raise ValueError(f"bank_calls lacks the model's columns {sorted(missing)}")
    content = Path(model_file).read_bytes()

    def score(predict: Callable, batch: pd.DataFrame) -> pd.DataFrame:
        labels, scores = predict(batch[list(columns)])
        return pd.DataFrame({"call_id": batch["call_id"].to_numpy(), "prediction_label": np.asarray(labels),
                             "prediction_score": np.asarray(scores)})

    return score_with_loader(calls.select("call_id", *columns), lambda: load(content), score,
                             "call_id long, prediction_label string, prediction_score double")


LONG_CALL_SCORES_SQL = """
WITH p AS (SELECT call_id, 1 / (1 + exp(-(-3 + duration / 300 - 0.5 * (housing = 'yes')::INT))) AS p FROM bank_calls)
SELECT call_id, CASE WHEN p > 0.5 THEN 'yes' ELSE 'no' END AS prediction_label, greatest(p, 1 - p) AS prediction_score
FROM p
"""


def dummy_terms() -> tuple[Pipeline, list[str]]:
    return Pipeline(stages=[
        fe.VocabularyOneHotEncoder(inputCols=CATEGORIES, dropFirst=True, dropInput=False,
                                   vectorCol="category_vector"),
        fe.LabelEncoder(inputCols=["y"], outputCols=["label"], positive="yes"),
        VectorAssembler(inputCols=MEASURES + ["category_vector"], outputCol="features"),
    ]), MEASURES


def bank_logistic_regression(spark: SparkSession, root: str) -> DataFrame:
    """Unpenalized logistic regression of subscription on every call column.

    Categories are dummy-coded against their alphabetically first value.
    Fitted by iteratively reweighted least squares, whose normal equations
    are aggregated over the executors; standard errors come from the inverse
    observed information, and z is estimate over standard error.
    """
    from pyspark.ml.regression import GeneralizedLinearRegression

    d = distinct_calls(spark, root)
    prep, _ = dummy_terms()
    fitted = prep.fit(d)
    data = materialize(fitted.transform(d).select("features", F.col("label").cast("double")))
    glr = GeneralizedLinearRegression(family="binomial", link="logit", regParam=0.0, maxIter=100,
                                      fitIntercept=True, labelCol="label")
    m = glr.fit(data)
    s = m.summary
    onehot = fitted.stages[0]
    terms = list(MEASURES) + [f"{c}{v}" for c, vals in onehot.vocab().items() for v in vals]
    est = list(m.coefficients) + [m.intercept]
    se = list(s.coefficientStandardErrors)
    z = list(s.tValues)
    rows = [(t, float(e), float(x), float(zz)) for t, e, x, zz in
            zip(terms + ["(Intercept)"], est, se, z)]
    return spark.createDataFrame(rows, "term string, estimate double, std_error double, z double")


FAMILIES = {
    "logistic_regression": lambda: LogisticRegression(maxIter=100),
    "decision_tree": lambda: DecisionTreeClassifier(maxDepth=6, seed=SEED),
    "random_forest": lambda: RandomForestClassifier(numTrees=50, maxDepth=8, seed=SEED),
    "gradient_boosted_trees": lambda: GBTClassifier(maxIter=20, maxDepth=4, seed=SEED),
}


def bank_model_comparison(spark: SparkSession, root: str, n_folds: int = 5) -> DataFrame:
    """Cross-validated accuracy and F1 (class yes) of four classifier families.

    Every family sees the same folds (a seeded draw on call_id); the fits run
    concurrently, since each is a series of small Spark jobs.
    """
    d = distinct_calls(spark, root)
    prep = preprocessing_pipeline().fit(d)
    data = prep.transform(d).select(
        "features", F.col("label").cast("double"),
        F.floor(uniform(f"{SEED}:fold", "call_id") * n_folds).cast("int").alias("fold"))
    data = materialize(data)

    def run(family: str, fold: int):
        est = FAMILIES[family]().setFeaturesCol("features").setLabelCol("label")
        model = est.fit(data.filter(F.col("fold") != fold))
        pred = model.transform(data.filter(F.col("fold") == fold))
        c = confusion_counts(pred).first()
        n = c["tn"] + c["fp"] + c["fn"] + c["tp"]
        prec = c["tp"] / (c["tp"] + c["fp"]) if c["tp"] + c["fp"] else 0.0
        rec = c["tp"] / (c["tp"] + c["fn"]) if c["tp"] + c["fn"] else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        return family, fold, (c["tp"] + c["tn"]) / n if n else 0.0, f1

    jobs = [(f, k) for f in FAMILIES for k in range(n_folds)]
    with ThreadPoolExecutor(max_workers=8) as pool:
        results = list(pool.map(lambda fk: run(*fk), jobs))
    per_fold = spark.createDataFrame(results, "family string, fold int, accuracy double, f1 double")
    means = per_fold.groupBy("family").agg(F.avg("accuracy").alias("cv_accuracy"),
                                           F.avg("f1").alias("cv_f1"))
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("cv_accuracy"), "family")
    return means.select("family", "cv_accuracy", "cv_f1", F.row_number().over(w).cast("int").alias("rank"))
