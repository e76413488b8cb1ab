import math

import numpy as np

from quarry.plans import ltv


def test_grid_search_and_explanations(spark, sf01):
    grid = ltv.ltv_grid_search(spark, sf01).collect()
    assert len(grid) == len(ltv.GRID_TREES) * len(ltv.GRID_RATES)
    best = [r for r in grid if r["is_best"]]
    assert len(best) == 1 and best[0]["cv_mape"] == min(r["cv_mape"] for r in grid)
    reg = ltv.registry_for(spark, sf01)
    runs = reg.history().filter("key = 'holdout_mape_of_mean'").collect()
    assert best[0]["holdout_mape"] < max(r["value"] for r in runs)
    ex = ltv.ltv_explanations(spark, sf01)
    rows = ex.collect()
    names = {r["feature"] for r in rows}
    assert len(names) == 8
    model, _ = reg.load(ltv.MODEL_NAME, reg.versions().filter("version like 'gbt%'")
                        .orderBy("created_at", ascending=False).first()["version"])
    from quarry.models import trees as tr

    trees, weights = ltv._save_trees(spark, model.stages[-1])
    base = sum(w * tr.expected_value(t) for t, w in zip(trees, weights))
    preds = {r["email"]: r["prediction"] for r in
             model.transform(ltv.ltv_training_dataset(spark, sf01)).select("email", "prediction").collect()}
    sums = {}
    for r in rows:
        sums[r["email"]] = sums.get(r["email"], 0.0) + r["shap"]
    for e, s in sums.items():
        assert math.isclose(s, preds[e] - base, rel_tol=1e-6, abs_tol=1e-6)
    imp = {r["feature"]: r["importance"] for r in rows}
    for f in names:
        vals = [abs(r["shap"]) for r in rows if r["feature"] == f]
        assert math.isclose(imp[f], float(np.mean(vals)), rel_tol=1e-9, abs_tol=1e-12)
