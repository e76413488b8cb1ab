"""Customer value models: preprocessing, boosted-tree grid search, random
forest, elastic net, versioned batch scoring, Shapley explanations, daily
monitoring, run history and lineage."""

from __future__ import annotations

import json
import uuid

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.random import uniform
from quarry.models import trees as tr
from quarry.models.boosting import BoostedTreesModel, Fit, fit_side_by_side
from quarry.operators import features as fe
from quarry.operators.metrics import mape_term, regression_metrics
from quarry.operators.sampling import in_fixed_order, random_split
from quarry.plans.members import (
    FEATURES,
    STATUS_ORDER,
    ltv_training_dataset,
    member_feature_lookup,
    new_version,
    store_for,
)
from quarry.session import fresh_dir, materialize, scoped_name, state_dir
from quarry.sources.tables import read_table
from quarry.store.models import ModelRegistry

SEED = 42
LABEL = "life_time_value"
MODEL_NAME = "ltv_value"
NUMERIC = ["membership_length_days", "avg_session_length_min", "avg_time_on_app_min",
           "avg_time_on_website_min", "app_primary"]
# Grid of the boosted-tree search: number of trees by learning rate.
GRID_TREES = [100, 200, 300, 400]
GRID_RATES = [0.1, 0.2, 0.3]
CV_FOLDS = 3
TREE_DEPTH = 3


def registry_for(spark: SparkSession, root: str) -> ModelRegistry:
    return ModelRegistry(spark, state_dir(spark, "registry", scoped_name("ltv", root)))


def preprocessing_stages() -> list:
    """Status as its tier position, numbers mean-imputed and scaled, gender one-hot.

    The model sees eight inputs: the five numeric features, the status code
    and one 0/1 column per gender.
    """
    numeric = NUMERIC + ["status_code"]
    casts = ", ".join(f"CAST({c} AS DOUBLE) AS {c}_d" for c in numeric[:-1])
    return [
        fe.OrdinalEncoder(inputCols=["membership_status"], outputCols=["status_code"],
                          categories=json.dumps([STATUS_ORDER])),
        SQLTransformer(statement=f"SELECT *, {casts}, CAST(status_code AS DOUBLE) AS status_code_d "
                                 f"FROM __THIS__"),
        Imputer(strategy="mean", inputCols=[f"{c}_d" for c in numeric],
                outputCols=[f"{c}_i" for c in numeric]),
        fe.PopulationStandardScaler(inputCols=[f"{c}_i" for c in numeric],
                                    outputCols=[f"{c}_s" for c in numeric]),
        fe.VocabularyOneHotEncoder(inputCols=["gender"], dropInput=False, vectorCol="gender_vector"),
        VectorAssembler(inputCols=[f"{c}_s" for c in numeric] + ["gender_vector"],
                        outputCol="features", handleInvalid="keep"),
    ]


def feature_names(prep: PipelineModel) -> list[str]:
    onehot = next(s for s in prep.stages if isinstance(s, fe.VocabularyOneHotModel))
    return NUMERIC + ["membership_status"] + onehot.output_columns()


def labelled_rows(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Rows with a label of a new training snapshot, named ``version``."""
    return ltv_training_dataset(spark, root, version).filter(F.col(LABEL).isNotNull())


def signature(df: DataFrame) -> T.StructType:
    return T.StructType([df.schema[c] for c in FEATURES])


def _save_trees(spark: SparkSession, model) -> tuple[list, np.ndarray]:
    """Trees and weights of a fitted model; those of Spark's own models are read from a saved copy."""
    if isinstance(model, BoostedTreesModel):
        return model.trees()
    path = fresh_dir(spark, "models", "trees")
    model.save(path)
    return tr.load_trees(spark, path)


def ltv_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated MAPE of boosted trees over trees x learning rate; keeps the best.

    The rows with a label are split 90/10 by email.  Boosting is sequential,
    so the first m trees of a 400-tree model are exactly the m-tree model: one
    fit per (fold, learning rate) scores all four tree counts.  These fits, and
    one per learning rate on the whole 90 percent, grow side by side in the same
    passes over the rows.  The best candidate's trees are scored on the 10
    percent, and saved with their preprocessing as a model version.
    """
    dataset = new_version()
    rows = labelled_rows(spark, root, dataset)
    split = random_split(rows, ["email"], [0.9, 0.1], SEED, ["train", "holdout"])
    prep = Pipeline(stages=preprocessing_stages()).fit(split.filter(F.col("split") == "train"))
    data = materialize(prep.transform(split).select(
        "email", "split", "features", F.col(LABEL),
        F.floor(uniform(f"{SEED}:fold", "email") * CV_FOLDS).cast("int").alias("fold")))
    train = data.filter(F.col("split") == "train")
    holdout = data.filter(F.col("split") == "holdout")

    fits = [Fit(r, k) for r in GRID_RATES for k in range(CV_FOLDS)] + [Fit(r) for r in GRID_RATES]
    arrays = train.select("email", vector_to_array("features").alias("x"), F.col(LABEL).cast("double").alias("y"), "fold")
    a_core = train.count() // spark.sparkContext.defaultParallelism + 1
    ordered = in_fixed_order(arrays, "email", min(1_000_000, max(10_000, a_core)))
    trees, weights, errors = fit_side_by_side(ordered, fits, max(GRID_TREES), TREE_DEPTH, GRID_TREES)
    table = {(n, r): float(np.mean([e for f, e in zip(fits, errors[n]) if f.rate == r and f.left_out >= 0]))
             for n in GRID_TREES for r in GRID_RATES}
    best = min(table, key=lambda k: (table[k], k))
    chosen = fits.index(Fit(best[1]))
    final = BoostedTreesModel()
    final.set(final.ensemble, tr.dumps(trees[chosen][:best[0]], weights[chosen][:best[0]]))
    pred = final.transform(holdout)
    holdout_mape = pred.agg(F.avg(mape_term(LABEL, "prediction"))).first()[0]
    mean_y = train.agg(F.avg(LABEL)).first()[0]
    baseline_mape = holdout.agg(F.avg(F.abs(F.col(LABEL) - F.lit(mean_y))
                                      / F.greatest(F.abs(F.col(LABEL)), F.lit(1e-9)))).first()[0]
    pipeline = PipelineModel(stages=list(prep.stages) + [final])
    reg = registry_for(spark, root)
    reg.log_model(MODEL_NAME, f"gbt-{uuid.uuid4().hex[:8]}", pipeline, signature(rows),
                  params={"dataset": dataset, "n_trees": best[0], "learning_rate": best[1], "max_depth": TREE_DEPTH,
                          "cv_folds": CV_FOLDS},
                  metrics={"cv_mape": table[best], "holdout_mape": holdout_mape,
                           "holdout_mape_of_mean": baseline_mape})
    out = [(n, float(r), table[(n, r)], (n, r) == best, float(holdout_mape))
           for n in GRID_TREES for r in GRID_RATES]
    return spark.createDataFrame(out, "n_trees int, learning_rate double, cv_mape double, "
                                      "is_best boolean, holdout_mape double")


def ltv_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Random forest regressor on an 80/20 email split; holdout RMSE, MAE, R squared, MAPE.

    The fitted preprocessing and forest are saved as a model version.
    """
    dataset = new_version()
    rows = labelled_rows(spark, root, dataset)
    split = random_split(rows, ["email"], [0.8, 0.2], SEED, ["train", "test"])
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    rf = RandomForestRegressor(featuresCol="features", labelCol=LABEL, numTrees=100, maxDepth=6,
                               seed=SEED)
    model = Pipeline(stages=preprocessing_stages() + [rf]).fit(train)
    metrics = materialize(regression_metrics(model.transform(test), LABEL, "prediction"))
    m = metrics.first()
    registry_for(spark, root).log_model(
        MODEL_NAME, f"rf-{uuid.uuid4().hex[:8]}", model, signature(rows),
        params={"dataset": dataset, "model": "random_forest", "num_trees": 100, "max_depth": 6},
        metrics={k: m[k] for k in ("rmse", "mae", "r2", "mape")})
    return metrics.select(F.col("n").alias("n_test"), "rmse", "mae", "r2", "mape")


def elastic_net_params(alpha: float, l1_ratio: float, label_std: float) -> tuple[float, float]:
    """Spark ``regParam`` and ``elasticNetParam`` for the standard elastic-net objective.

    Spark solves on the label divided by its standard deviation s, which
    turns its penalty ``r * (a*|b|_1 + (1-a)/2*|b|^2)`` into
    ``r*a*|b|_1 + r*(1-a)/(2s)*|b|^2`` on the original scale.  Matching
    ``alpha * (l1*|b|_1 + (1-l1)/2*|b|^2)`` gives the values below.
    """
    l1 = alpha * l1_ratio
    l2 = alpha * (1 - l1_ratio) * label_std
    reg = l1 + l2
    return reg, (l1 / reg if reg else 0.0)


def ltv_elastic_net(spark: SparkSession, root: str, alpha: float = 0.5,
                    l1_ratio: float = 0.5) -> DataFrame:
    """Elastic-net linear model of customer value on the unscaled numeric features."""
    rows = labelled_rows(spark, root).dropna(subset=NUMERIC)
    data = VectorAssembler(inputCols=NUMERIC, outputCol="features").transform(
        rows.select(*[F.col(c).cast("double") for c in NUMERIC], F.col(LABEL)))
    data = materialize(data)
    std = data.agg(F.stddev_samp(LABEL)).first()[0] or 0.0
    reg, mix = elastic_net_params(alpha, l1_ratio, std)
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=reg,
                          elasticNetParam=mix, standardization=False, fitIntercept=True,
                          solver="l-bfgs", maxIter=1000, tol=1e-12)
    model = lr.fit(data)
    m = regression_metrics(model.transform(data), LABEL, "prediction").first()
    terms = [("intercept", float(model.intercept))] + [
        (c, float(v)) for c, v in zip(NUMERIC, model.coefficients)]
    registry_for(spark, root).log_run(uuid.uuid4().hex[:12], "ltv_elastic_net", "adhoc",
                                      {"alpha": alpha, "l1_ratio": l1_ratio},
                                      {"rmse": m["rmse"], "mae": m["mae"], "r2": m["r2"]})
    return spark.createDataFrame([(t, v, m["rmse"], m["mae"], m["r2"]) for t, v in terms],
                                 "term string, coefficient double, rmse double, mae double, r2 double")


def ensure_model(spark: SparkSession, root: str, kind: str = "rf") -> None:
    reg = registry_for(spark, root)
    versions = [r["version"] for r in reg.versions().filter(F.col("name") == MODEL_NAME).collect()]
    if not any(v.startswith(kind) for v in versions):
        (ltv_grid_search if kind == "gbt" else ltv_random_forest)(spark, root)


def score_members(spark: SparkSession, root: str, rows: DataFrame, version: str | None = None,
                  predictions_path: str | None = None) -> DataFrame:
    """Score ``rows`` with a model version (the default when None) after checking its signature.

    Appends (email, prediction_timestamp, life_time_value_prediction) to the
    predictions table and returns the scored rows.
    """
    reg = registry_for(spark, root)
    model, sig = reg.load(MODEL_NAME, version)
    reg.check_signature(rows, sig)
    scored = materialize(model.transform(rows).select(
        *rows.columns, F.col("prediction").alias("life_time_value_prediction"),
        F.current_timestamp().alias("prediction_timestamp")))
    path = predictions_path or state_dir(spark, "tables", scoped_name("ltv_predictions", root))
    scored.select("email", "prediction_timestamp", "life_time_value_prediction").write.mode(
        "append").parquet(path)
    return scored


def ltv_batch_scoring(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """Predict customer value for every member of the value spine, with a saved version.

    The input rows keep their columns; the prediction and its time are added.
    """
    ensure_model(spark, root, "rf")
    rows = member_feature_lookup(spark, root)
    return score_members(spark, root, rows, version)


def baseline_mae(baseline: DataFrame, actuals: DataFrame) -> float | None:
    """Mean absolute error of the baseline predictions (one number)."""
    return baseline.join(actuals, "email", "left").agg(
        F.avg(F.abs(F.col(LABEL) - F.col("life_time_value_prediction")))).first()[0]


def monitor_figures(predictions: DataFrame, actuals: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per UTC day of prediction: count, null predictions, RMSE, MAE and MAPE against
    actuals, and the baseline's MAE on every row."""
    from quarry.streaming.refresh import figures_from_sums, monitor_sums

    return figures_from_sums(monitor_sums(predictions, actuals, LABEL),
                             baseline_mae(baseline, actuals))


def ltv_monitor_daily(spark: SparkSession, root: str) -> DataFrame:
    """Score the members, then report the daily monitor figures.

    The baseline is the scoring of the 2024 spine rows, kept as its own table.
    """
    ensure_model(spark, root, "rf")
    path = fresh_dir(spark, "tables", "ltv_predictions")
    rows = member_feature_lookup(spark, root)
    score_members(spark, root, rows, predictions_path=path)
    spine = read_table(spark, root, "member_value")
    base_rows = rows.join(spine.filter(F.col("year_month").startswith("2024")).select("email"),
                          "email")
    base_path = fresh_dir(spark, "tables", "ltv_baseline")
    score_members(spark, root, base_rows, predictions_path=base_path)
    actuals = spine.select("email", LABEL)
    return monitor_figures(spark.read.parquet(path), actuals, spark.read.parquet(base_path))


def ltv_explanations(spark: SparkSession, root: str) -> DataFrame:
    """Exact Shapley value of each model input for each member, and mean |value| per input.

    Uses the latest boosted-tree version (running the grid search when none
    exists).  The trees are read from the saved model and shipped to tasks;
    each task explains its rows with TreeSHAP.
    """
    ensure_model(spark, root, "gbt")
    reg = registry_for(spark, root)
    latest = (reg.versions().filter((F.col("name") == MODEL_NAME) & F.col("version").startswith("gbt"))
              .orderBy(F.desc("created_at")).first())
    model, _ = reg.load(MODEL_NAME, latest["version"])
    prep = PipelineModel(stages=model.stages[:-1])
    names = feature_names(prep)
    trees, weights = _save_trees(spark, model.stages[-1])
    payload = spark.sparkContext.broadcast(tr.dumps(trees, weights))
    data = prep.transform(ltv_training_dataset(spark, root)).select(
        "email", vector_to_array("features").alias("x"))

    def run(batches):
        ts, ws = tr.loads(payload.value)
        for pdf in batches:
            if not len(pdf):
                continue
            x = np.stack(pdf["x"].to_numpy())
            phi = tr.ensemble_shap(ts, ws, x, len(names))
            yield pd.DataFrame({"email": np.repeat(pdf["email"].to_numpy(), len(names)),
                                "feature": np.tile(names, len(pdf)), "shap": phi.reshape(-1)})

    shap = materialize(data.mapInPandas(run, "email string, feature string, shap double"))
    importance = shap.groupBy("feature").agg(F.avg(F.abs("shap")).alias("importance"))
    return shap.join(F.broadcast(importance), "feature").select("email", "feature", "shap", "importance")


def run_metrics_history(spark: SparkSession, root: str) -> DataFrame:
    """Parameters and metrics of every training run and version, one row per metric.

    Runs the random forest and elastic net once when no run is recorded yet.
    """
    reg = registry_for(spark, root)
    if reg.history().limit(1).count() == 0:
        ltv_random_forest(spark, root)
        ltv_elastic_net(spark, root)
    h = reg.history()
    params = h.filter(F.col("kind") == "param").groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.struct("key", "text"))).alias("params"))
    metrics = h.filter(F.col("kind") == "metric").select("run_id", "name", "version",
                                                         F.col("key").alias("metric"), "value",
                                                         "logged_at")
    return metrics.join(params, "run_id", "left").select(
        "name", "version", "run_id", "metric", "value", F.to_json("params").alias("params"),
        "logged_at")


def lineage_edges(spark: SparkSession, root: str) -> DataFrame:
    """(source, target) edges: tables to feature views to data sets to model versions."""
    dataset = F.get_json_object("params", "$.dataset")
    models = registry_for(spark, root).versions().where(dataset.isNotNull()).select(
        F.concat(F.lit("dataset:ltv_training:"), dataset).alias("source"),
        F.concat_ws(":", F.lit("model"), "name", "version").alias("target"))
    return store_for(spark, root).lineage_edges().unionByName(models).distinct()


def upstream(edges: DataFrame, start: str, max_hops: int) -> DataFrame:
    """Objects upstream of ``start`` within ``max_hops`` edges, with their distance.

    One join per hop over the edge table; an object reached at several
    distances keeps the shortest.
    """
    frontier = edges.filter(F.col("target") == start).select(
        F.col("source").alias("object"), F.lit(1).alias("distance"))
    found = frontier
    for hop in range(2, max_hops + 1):
        frontier = frontier.join(edges, frontier["object"] == edges["target"]).select(
            F.col("source").alias("object"), F.lit(hop).alias("distance"))
        found = found.unionByName(frontier)
    return found.groupBy("object").agg(F.min("distance").alias("distance")).select(
        F.lit(start).alias("start"), "object", "distance")


def lineage_upstream(spark: SparkSession, root: str, max_hops: int = 3) -> DataFrame:
    """What the latest customer-value model version was built from, within ``max_hops``."""
    ensure_model(spark, root, "rf")
    reg = registry_for(spark, root)
    latest = reg.versions().orderBy(F.desc("created_at")).first()
    start = f"model:{latest['name']}:{latest['version']}"
    return upstream(lineage_edges(spark, root), start, max_hops)
