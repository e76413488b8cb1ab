"""Wine and diamond models, passenger files, and scoring with a model the caller brings."""

import gzip
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from helpers import check_against_sql

from quarry.plans import bank_models, passengers, posts, trained


def test_wine_runs_reach_the_optimum(spark, sf01):
    rows = trained.wine_quality_runs(spark, sf01).toPandas()
    assert len(rows) == 9 and rows.is_best.sum() == 1
    assert rows.rmse[rows.is_best].item() == rows.rmse.min()
    for _, same in rows.sort_values("alpha").groupby("l1_ratio"):
        assert same.train_rmse.is_monotonic_increasing
    registry = trained.registry_for(spark, "wines", sf01)
    model, inputs = registry.load("wine_quality")
    assert inputs.names == trained.WINE_MEASURES
    # at the optimum, no measure's slope exceeds the penalty on it
    best = rows[rows.is_best].iloc[0]
    wines = trained.collapse_repeats(trained.read_table(spark, sf01, "wines"), ["sample_id"])
    split = trained.random_split(wines, ["sample_id"], [0.75, 0.25], trained.SEED, ["train", "test"])
    train = model.transform(split.where("split = 'train'")).toPandas()
    b = model.stages[-1].coefficients.toArray()
    slope = (train[trained.WINE_MEASURES].T @ (train.quality - train.prediction)) / len(train)
    slope = slope.to_numpy() - best.alpha * (1 - best.l1_ratio) * b
    assert np.abs(slope - best.alpha * best.l1_ratio * np.sign(b))[b != 0].max(initial=0) < 1e-3
    assert np.abs(slope[b == 0]).max(initial=0) <= best.alpha * best.l1_ratio + 1e-3


def test_diamond_prices(spark, sf01):
    rows = trained.diamond_price_training(spark, sf01).toPandas()
    train, test = rows[rows.split == "train"], rows[rows.split == "test"]
    assert rows.stone_id.is_unique and len(train) > 5 * len(test) > 0
    assert rows.predicted_price.between(train.price.min(), train.price.max()).all()
    error = lambda guess: (np.abs(test.price - guess) / np.maximum(np.abs(test.price), 1e-9)).mean()
    assert np.allclose(rows.test_mape, error(test.predicted_price))
    assert error(test.predicted_price) < error(train.price.median()) / 2


def nearest_mean(row, donors, target, other, k=5):
    """Plain search: the mean of the k donors nearest to the row in the other measure."""
    known = [d for d in donors if d[target] is not None]
    near = [d for d in known if d[other] is not None]
    if row[other] is not None and near:
        known = sorted(near, key=lambda d: (abs(d[other] - row[other]), d.passenger_id))[:k]
    return sum(d[target] for d in known) / len(known)


def test_passenger_survival(spark, sf01):
    root = sf01.replace("sf0.01", "sf0.1")
    rows = trained.passenger_survival_training(spark, root).toPandas().set_index("passenger_id").sort_index()
    test = rows[rows.split == "test"]
    assert rows.index.is_unique and rows.prob_survived.between(0, 1).all() and 0.17 < len(test) / len(rows) < 0.23
    right = (test.predicted == test.survived).mean()
    assert right > test.survived.value_counts(normalize=True).max() + 0.02
    registry = trained.registry_for(spark, "passengers", root)
    logged = {r.key: r.value for r in registry.metrics_by_version(["passenger_survival"]).collect()}
    assert logged["accuracy"] == pytest.approx(right) and {"precision", "recall", "f1"} < set(logged)
    again = trained.passenger_survival_training(spark, root).toPandas().set_index("passenger_id").sort_index()
    pd.testing.assert_frame_equal(rows, again)

    # the saved model fills gaps of rows it never saw, from training rows only
    model, inputs = registry.load("passenger_survival")
    people = trained.collapse_repeats(trained.read_table(spark, root, "passengers"), ["passenger_id"]).collect()
    donors = [p for p in people if rows.split[p.passenger_id] == "train"]
    new = [(10**9, 3, None, None, 7.5, None), (10**9, None, "male", 30.25, None, "?"), (10**9, 1, "female", None, None, "S"),
           (10**9, 1, "female", None, 1e6, "S")]  # made-up passengers
    frame = spark.createDataFrame(new, "passenger_id long, pclass int, sex string, age double, fare double, embarked string")
    filled = model.transform(frame).toPandas()
    assert set(inputs.names) < set(frame.columns) and len(filled) == 4 and filled.prediction.isin([0, 1]).all()
    gaps = {(r.age, r.fare) for r in filled.itertuples()}
    want = set()
    for r in frame.collect():
        values = [r[t] if r[t] is not None else nearest_mean(r, donors, t, o) for t, o in (("age", "fare"), ("fare", "age"))]
        want.add(tuple(values))
    assert np.allclose(sorted(gaps), sorted(want))


def test_long_call_model(spark, sf01):
    check_against_sql(spark, sf01, bank_models.bank_caller_model_scoring, bank_models.LONG_CALL_SCORES_SQL)


def test_any_model_with_its_file(spark, sf01, scratch):
    Path(scratch, "limit.txt").write_text("1000")

    def load(content: bytes):
        return lambda calls: (pd.Series(np.where(calls["balance"] > int(content), "rich", "other")),
                              pd.Series(1.0, index=calls.index))

    rows = bank_models.bank_caller_model_scoring(spark, sf01, f"{scratch}/limit.txt", load, ["balance"])
    rich = bank_models.read_table(spark, sf01, "bank_calls").where("balance > 1000").count()
    assert rows.where("prediction_label = 'rich'").count() == rich > 0
    with pytest.raises(ValueError, match="income"):
        bank_models.bank_caller_model_scoring(spark, sf01, f"{scratch}/limit.txt", load, ["income"])


def test_passenger_files(spark, scratch):
    # made-up passengers
    lines = ('passenger_id,pclass,survived,name,sex,age,fare,embarked,home_dest\n'
             '1,3,0,"Doe, ""Jo""\r\nJr", f ,?,7.25,"",Malmö\n2,?,1,?,m,0.5,?,S,?\n')
    with gzip.open(f"{scratch}/part.csv.gz", "wt", newline="") as f:
        f.write(lines)
    for _ in range(2):  # a second load replaces the first
        got = [tuple(r) for r in passengers.load_passengers(spark, scratch, "passengers_made_up").orderBy("passenger_id").collect()]
        assert got == [(1, 3, "0", 'Doe, "Jo"\r\nJr', " f ", None, 7.25, "", "Malmö"),
                       (2, None, "1", None, "m", 0.5, None, "S", None)]


def test_post_arrays_load_once(spark, scratch):
    # made-up posts
    Path(scratch, "a.json").write_text('[{"id": 1, "user": {"id": 7}, "text": " \\u00e9\\n"},\n\n {"id": 1, "user": {"id": "7"}}]')
    Path(scratch, "b.json").write_text("[]")
    first = posts.load_post_arrays(spark, scratch, "posts_made_up").collect()
    assert sorted(tuple(r)[:3] for r in first if r.text) == [(1, "7", " é\n")] and len(first) == 2
    Path(scratch, "c.json").write_text('[{"id": 2}]')
    again = posts.load_post_arrays(spark, scratch, "posts_made_up").collect()
    assert sorted(r.post_id for r in again) == [1, 1, 2]
    damaged = '[{"id": 3}, {"id": 4, "text": "cut o'
    Path(scratch, "d.json").write_text(damaged)
    Path(scratch, "e.json").write_text(" \n")
    rest = [r for r in posts.load_post_arrays(spark, scratch, "posts_made_up").collect() if r.post_id not in (1, 2)]
    assert [tuple(r) for r in rest] == [(None, None, None, damaged)]
