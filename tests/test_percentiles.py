import random

import numpy as np
import pytest

from quarry.operators.percentiles import exact_percentiles

PROBS = [0.0, 0.05, 0.25, 0.5, 0.95, 1.0]


def values_of(kind: str, n: int) -> list[float]:
    draw = random.Random(n)
    if kind == "one frequent value":
        return [7.0 if draw.random() < 0.6 else draw.gauss(0, 50) for _ in range(n)]
    if kind == "equal":
        return [-0.5] * n
    return [draw.lognormvariate(0, 3) * draw.choice([-1, 1]) for _ in range(n)]


@pytest.mark.parametrize("kind", ["spread", "one frequent value", "equal"])
def test_equals_numpy(spark, kind):
    sizes = {None: 40_000, "a": 1, "b": 2, "c": 3, "d": 1001}
    groups = {g: values_of(kind, n) for g, n in sizes.items()}
    rows = [(g, x) for g, xs in groups.items() for x in xs] + [("a", None), ("only nulls", None)]
    df = spark.createDataFrame(rows, "key string, x double").repartition(5)
    found = {r["key"]: r[1:] for r in exact_percentiles(df, "x", PROBS, ["key"]).collect()}
    assert found.keys() == groups.keys()
    for g, xs in groups.items():
        assert found[g] == pytest.approx(np.quantile(xs, PROBS).tolist(), rel=1e-12)


def test_a_whole_column_and_an_empty_one(spark):
    df = spark.range(0, 100_001, 1, 7)
    assert exact_percentiles(df, "id", [0.25, 0.5]).first() == (25_000.0, 50_000.0)
    assert exact_percentiles(df.filter("id < 0"), "id", [0.5]).collect() == []


def test_bad_cuts_cost_time_but_not_the_result(spark, monkeypatch):
    monkeypatch.setattr("quarry.operators.percentiles.SKETCH_ACCURACY", 3)
    xs = values_of("spread", 5000)
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    assert exact_percentiles(df, "x", PROBS).first() == pytest.approx(np.quantile(xs, PROBS).tolist(), rel=1e-12)
