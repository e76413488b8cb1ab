"""Models of wine quality, diamond prices and passenger survival, kept as versions with the runs that led to them."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import features as fe
from quarry.operators.knn import NearestRowsImputer
from quarry.operators.metrics import classification_metrics, mape_term, regression_metrics
from quarry.operators.sampling import in_fixed_order, random_split
from quarry.plans.ltv import elastic_net_params
from quarry.session import materialize, scoped_name, state_dir
from quarry.sources.tables import collapse_repeats, read_table
from quarry.store.models import ModelRegistry

SEED = 42

WINE_MEASURES = ["fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar", "chlorides",
                 "free_sulfur_dioxide", "total_sulfur_dioxide", "density", "ph", "sulphates", "alcohol"]
WINE_SETTINGS = [(alpha, l1_ratio) for alpha in (0.01, 0.1, 0.5) for l1_ratio in (0.1, 0.5, 0.9)]

DIAMOND_MEASURES = ["carat", "depth", "table_pct", "x", "y", "z"]
DIAMOND_GRADES = {"cut": ["Ideal", "Premium", "Very Good", "Good", "Fair"],
                  "color": ["D", "E", "F", "G", "H", "I", "J"],
                  "clarity": ["IF", "VVS1", "VVS2", "VS1", "VS2", "SI1", "SI2", "I1", "I2", "I3"]}

PASSENGER_CATEGORIES, PASSENGER_MEASURES = ["sex", "embarked", "pclass"], ["age", "fare"]


def registry_for(spark: SparkSession, subject: str, root: str) -> ModelRegistry:
    return ModelRegistry(spark, state_dir(spark, "registry", scoped_name(subject, root)))


def wine_quality_runs(spark: SparkSession, root: str,
                      settings: Sequence[tuple[float, float]] = WINE_SETTINGS, seed: int = SEED) -> DataFrame:
    """Elastic nets of wine quality, one run per (alpha, l1_ratio), compared on one holdout.

    The fits are independent and run concurrently.  Every run's parameters, metrics and model
    are kept as a new version; the best run's version becomes the default.
    """
    wines = collapse_repeats(read_table(spark, root, "wines"), ["sample_id"])
    assembler = VectorAssembler(inputCols=WINE_MEASURES, outputCol="features")
    split = random_split(wines, ["sample_id"], [0.75, 0.25], seed, ["train", "test"])
    data = materialize(assembler.transform(split).select("split", "features", F.col("quality").cast("double")))
    train, test = (data.where(F.col("split") == part) for part in ("train", "test"))
    spread = train.agg(F.stddev_samp("quality")).first()[0] or 0.0

    def fit(setting: tuple[float, float]) -> tuple:
        strength, mix = elastic_net_params(*setting, spread)
        model = LinearRegression(labelCol="quality", regParam=strength, elasticNetParam=mix, standardization=False,
                                 solver="l-bfgs", maxIter=1000, tol=1e-12).fit(train)
        seen, unseen = (regression_metrics(model.transform(part), "quality", "prediction").first()
                        for part in (train, test))
        return model, {"n_used": int((model.coefficients.toArray() != 0).sum()), "train_rmse": seen.rmse,
                       "rmse": unseen.rmse, "mae": unseen.mae, "r2": unseen.r2}

    with ThreadPoolExecutor(max_workers=8) as pool:
        runs = dict(zip(settings, pool.map(fit, settings)))
    best = min(runs, key=lambda s: (runs[s][1]["rmse"] is None, runs[s][1]["rmse"], s))
    registry = registry_for(spark, "wines", root)
    inputs = T.StructType([wines.schema[c] for c in WINE_MEASURES])
    for (alpha, l1_ratio), (model, metrics) in runs.items():
        registry.log_model("wine_quality", f"net-{uuid.uuid4().hex[:8]}", PipelineModel(stages=[assembler, model]), inputs,
                           params={"alpha": alpha, "l1_ratio": l1_ratio, "seed": seed, "output": "prediction double"},
                           metrics=metrics, default=(alpha, l1_ratio) == best)
    rows = [(*map(float, s), *metrics.values(), s == best) for s, (_, metrics) in runs.items()]
    return spark.createDataFrame(rows, "alpha double, l1_ratio double, n_used int, train_rmse double, rmse double, "
                                       "mae double, r2 double, is_best boolean")


def diamond_price_training(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Price every diamond with a random forest that learned from nine tenths of them.

    Scaling, grade positions and forest are saved as one version together with its error on the
    other tenth; the prices returned come from that version, loaded again.
    """
    stones = collapse_repeats(read_table(spark, root, "diamonds"), ["stone_id"])
    split = materialize(random_split(stones, ["stone_id"], [0.9, 0.1], seed, ["train", "test"]))
    scaled, codes = [f"{c}_scaled" for c in DIAMOND_MEASURES], [f"{c}_code" for c in DIAMOND_GRADES]
    model = Pipeline(stages=[
        fe.ClippedMinMaxScaler(inputCols=DIAMOND_MEASURES, outputCols=scaled),
        fe.OrdinalEncoder(inputCols=list(DIAMOND_GRADES), outputCols=codes,
                          categories=json.dumps(list(DIAMOND_GRADES.values()))),
        VectorAssembler(inputCols=scaled + codes, outputCol="features", handleInvalid="keep"),
        RandomForestRegressor(labelCol="price", numTrees=60, maxDepth=10, seed=seed),
    ]).fit(split.where("split = 'train'"))
    error = model.transform(split.where("split = 'test'")).agg(F.avg(mape_term("price", "prediction"))).first()[0]
    registry, version = registry_for(spark, "diamonds", root), f"forest-{uuid.uuid4().hex[:8]}"
    inputs = T.StructType([stones.schema[c] for c in [*DIAMOND_MEASURES, *DIAMOND_GRADES]])
    registry.log_model("diamond_price", version, model, inputs, params={"seed": seed}, metrics={"test_mape": error})
    return registry.score(split, "diamond_price", version).select(
        "stone_id", "price", "split", F.col("prediction").alias("predicted_price"),
        F.lit(error).cast("double").alias("test_mape"))


def survival_preparation() -> Pipeline:
    """Fills the gaps of passenger rows and turns them into one vector of numbers.

    Categories take the most frequent value, measures the mean of the five nearest fitted passengers.
    """
    scaled = [f"{c}_scaled" for c in PASSENGER_MEASURES]
    return Pipeline(stages=[
        fe.ModeImputer(inputCols=PASSENGER_CATEGORIES),
        fe.VocabularyOneHotEncoder(inputCols=PASSENGER_CATEGORIES, dropInput=False, vectorCol="categories"),
        NearestRowsImputer(inputCols=PASSENGER_MEASURES, idCol="passenger_id", k=5),
        fe.ExactRobustScaler(inputCols=PASSENGER_MEASURES, outputCols=scaled),
        VectorAssembler(inputCols=["categories", *scaled], outputCol="features", handleInvalid="keep"),
    ])


def passenger_survival_training(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    """Probability that each passenger survived, from a random forest that learned from four fifths of them.

    Everything is learned from the training part alone.  Preparation and forest are saved as one version
    with accuracy and macro precision, recall and F1 on the other fifth, and the probabilities come from
    that version, loaded by name.
    """
    people = collapse_repeats(read_table(spark, root, "passengers"), ["passenger_id"])
    split = materialize(random_split(people, ["passenger_id"], [0.8, 0.2], seed, ["train", "test"]))
    label = (F.col("survived") == "1").cast("double")
    preparation = survival_preparation().fit(split.where("split = 'train'"))
    prepared = materialize(preparation.transform(split).select("passenger_id", "split", "survived", "features"))
    forest = RandomForestClassifier(numTrees=100, maxDepth=6, seed=seed).fit(in_fixed_order(
        prepared.where("split = 'train'").withColumn("label", label), "passenger_id"))
    model = PipelineModel(stages=[*preparation.stages, forest])

    def scored(rows: DataFrame) -> DataFrame:
        p = F.coalesce(F.try_element_at(vector_to_array("probability"), F.lit(2)), F.lit(0.0))
        return rows.withColumn("prob_survived", p).withColumn("predicted", F.when(p > 0.5, "1").otherwise("0"))

    tested = scored(forest.transform(prepared.where("split = 'test'")))
    report = classification_metrics(tested, "survived", "predicted", ["0", "1"]).where("class = 'macro'").first()
    registry, version = registry_for(spark, "passengers", root), f"forest-{uuid.uuid4().hex[:8]}"
    inputs = T.StructType([people.schema[c] for c in PASSENGER_CATEGORIES + PASSENGER_MEASURES])
    registry.log_model("passenger_survival", version, model, inputs, params={"seed": seed},
                       metrics={m: report[m] for m in ("accuracy", "precision", "recall", "f1")})
    return scored(registry.score(split, "passenger_survival", version)).select(
        "passenger_id", "survived", "split", "prob_survived", "predicted")
