import math

import numpy as np
from pyspark.ml.functions import vector_to_array

from quarry.plans import bank as b
from quarry.plans import bank_models as bm


def test_training_metrics_consistent(spark, sf01):
    m = {r["metric"]: r["value"] for r in bm.bank_subscription_training(spark, sf01).collect()}
    tn, fp, fn, tp = m["tn"], m["fp"], m["fn"], m["tp"]
    counts = {r["split"]: r["count"] for r in b.bank_stratified_split(spark, sf01)
              .groupBy("split").count().collect()}
    assert tn + fp + fn + tp == counts["test"]
    assert math.isclose(m["accuracy"], (tp + tn) / (tn + fp + fn + tp))
    assert m["accuracy"] >= max(tn + fp, fn + tp) / (tn + fp + fn + tp) - 1e-12
    if tp + fp:
        assert math.isclose(m["precision"], tp / (tp + fp))
    reg = bm.registry_for(spark, sf01)
    assert reg.find(bm.MODEL_NAME) is not None


def test_sql_scoring_matches_pipeline(spark, sf01):
    scored = {r["call_id"]: r for r in bm.bank_model_scoring(spark, sf01).collect()}
    model, _ = bm.ensure_subscription_model(spark, sf01)
    calls = bm.distinct_calls(spark, sf01)
    ref = model.transform(calls).select("call_id", vector_to_array("probability").alias("p"))
    n = 0
    for r in ref.collect():
        s = scored[r["call_id"]]
        assert abs(s["prob_yes"] - r["p"][1]) < 1e-9 and abs(s["prob_no"] - r["p"][0]) < 1e-9
        assert abs(s["prob_no"] + s["prob_yes"] - 1) < 1e-9
        assert s["predicted_class"] == ("yes" if s["prob_yes"] > s["prob_no"] else "no")
        n += 1
    assert n == len({k for k in scored})
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        small = {r["call_id"]: r["prob_yes"] for r in bm.bank_model_scoring(spark, sf01).collect()}
        assert all(abs(small[k] - scored[k]["prob_yes"]) < 1e-12 for k in small)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_logistic_regression_matches_newton(spark, sf01):
    out = {r["term"]: r for r in bm.bank_logistic_regression(spark, sf01).collect()}
    d = bm.distinct_calls(spark, sf01)
    prep, _ = bm.dummy_terms()
    rows = prep.fit(d).transform(d).select(vector_to_array("features").alias("x"), "label").collect()
    x = np.array([[1.0] + list(r["x"]) for r in rows])
    y = np.array([r["label"] for r in rows], dtype=float)
    beta = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        h = x.T @ (x * w[:, None])
        step = np.linalg.lstsq(h, x.T @ (y - p), rcond=None)[0]
        beta += step
        if np.max(np.abs(step)) < 1e-12:
            break
    terms = ["(Intercept)"] + [t for t in out if t != "(Intercept)"]
    got = np.array([out[t]["estimate"] for t in terms])
    # compare only well-determined terms (separated dummies diverge in both)
    se = np.array([out[t]["std_error"] for t in terms])
    ok = se < 50
    assert np.allclose(got[ok], beta[ok], rtol=1e-4, atol=1e-4)
    for t in terms:
        r = out[t]
        assert math.isclose(r["z"], r["estimate"] / r["std_error"], rel_tol=1e-9)


def test_model_comparison(spark, sf01):
    rows = bm.bank_model_comparison(spark, sf01).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4]
    assert {r["family"] for r in rows} == set(bm.FAMILIES)
    best = min(rows, key=lambda r: r["rank"])
    assert best["cv_accuracy"] == max(r["cv_accuracy"] for r in rows)
    assert all(0 <= r["cv_accuracy"] <= 1 and 0 <= r["cv_f1"] <= 1 for r in rows)
