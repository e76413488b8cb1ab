"""Scoring from SQL by model name.

A Spark ``PipelineModel`` cannot run inside a Python UDF, so a fitted
pipeline of (scaler, one-hot encoder, label encoder, assembler, random
forest) is turned into a portable scorer: the fitted statistics,
vocabularies and tree arrays, evaluated with NumPy.  It is registered as a
vectorized (Arrow batch) SQL function, so ``SELECT name(cols...)`` scores any
table; batches are independent rows, so results do not depend on batch size
or partitioning.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.models.trees import dumps, forest_probabilities, loads, load_trees
from quarry.operators import features as fe
from quarry.session import fresh_dir

SCORE_TYPE = T.StructType([T.StructField("prob_no", T.DoubleType()),
                           T.StructField("prob_yes", T.DoubleType()),
                           T.StructField("predicted_class", T.StringType())])


def portable_forest(spark: SparkSession, model: PipelineModel) -> dict:
    """Fitted statistics, vocabulary and trees of a scaler + one-hot + forest pipeline."""
    scaler = next(s for s in model.stages if isinstance(s, fe.PopulationStandardScalerModel))
    onehot = next(s for s in model.stages if isinstance(s, fe.VocabularyOneHotModel))
    forest = model.stages[-1]
    path = fresh_dir(spark, "models", "portable")
    forest.save(path)
    trees, weights = load_trees(spark, path, classification=True)
    return {"measures": scaler.getInputCols(), "means": scaler.getOrDefault("means"),
            "stds": scaler.getOrDefault("stds"), "vocab": onehot.vocab(),
            "trees": dumps(trees, weights)}


def features_matrix(spec: dict, frame: pd.DataFrame) -> np.ndarray:
    """The assembled feature matrix: scaled measures, then dummies in vocabulary order."""
    cols = []
    for c, m, s in zip(spec["measures"], spec["means"], spec["stds"]):
        x = pd.to_numeric(frame[c], errors="coerce").to_numpy(dtype="float64")
        cols.append((x - m) / s if s and not np.isnan(s) else np.full(len(x), np.nan))
    for c, values in spec["vocab"].items():
        v = frame[c].astype("object").to_numpy()
        for val in values:
            cols.append((v == val).astype("float64"))
    return np.column_stack(cols) if cols else np.zeros((len(frame), 0))


def register_forest_function(spark: SparkSession, function_name: str, model: PipelineModel) -> list[str]:
    """Register ``function_name(cols...)`` returning (prob_no, prob_yes, predicted_class).

    Returns the argument columns, in order.
    """
    spec = portable_forest(spark, model)
    args = list(spec["measures"]) + list(spec["vocab"].keys())
    payload = spark.sparkContext.broadcast(json.dumps(spec))
    cache: dict = {}

    @F.pandas_udf(SCORE_TYPE)
    def score(*columns: pd.Series) -> pd.DataFrame:
        if "spec" not in cache:
            s = json.loads(payload.value)
            cache["spec"] = s
            cache["trees"] = loads(s["trees"])[0]
        frame = pd.DataFrame({a: c for a, c in zip(args, columns)})
        p = forest_probabilities(cache["trees"], features_matrix(cache["spec"], frame))
        return pd.DataFrame({"prob_no": p[:, 0], "prob_yes": p[:, 1],
                             "predicted_class": np.where(p[:, 1] > p[:, 0], "yes", "no")})

    spark.udf.register(function_name, score)
    return args
