import math
from statistics import NormalDist

import numpy as np
import pytest
from helpers import check_against_sql, duck
from pyspark.sql import functions as F

from quarry.functions.normal import norm_ppf
from quarry.operators import timeseries as ts
from quarry.plans import markets as m


@pytest.mark.parametrize("query,sql,keys", [
    (m.daily_close_table, m.DAILY_CLOSE_SQL, 2),
    (m.close_log_returns, m.CLOSE_RETURNS_SQL, 2),
    (m.drift_volatility, m.TICKER_DRIFT_VOLATILITY_SQL, 1),
    (m.tick_time_parse, m.TICK_TIMESTAMP_SQL, None),
    (m.price_daily_returns, m.PRICE_RETURNS_SQL, 2),
    (m.price_rolling_means, m.PRICE_ROLLING_MEANS_SQL, 2),
    (m.price_rolling_stats, m.PRICE_ROLLING_STATS_SQL, 2),
    (m.market_return, m.MARKET_RETURN_SQL, 2),
    (m.rolling_beta, m.ROLLING_MARKET_LINE_SQL, 2),
    (m.pair_rolling_correlation, m.PAIR_ROLLING_CORRELATION_SQL, 3),
    (m.price_long_format, m.PRICE_LONG_SQL, 2),
    (m.price_wide_export, m.PRICE_WIDE_SQL, 1),
    (m.rolling_custom_function, m.ROLLING_MARKET_LINE_SQL, 2),
    (m.price_history_examples, m.PRICE_HISTORIES_SQL, 2),
])
def test_against_sql(spark, sf01, query, sql, keys):
    check_against_sql(spark, sf01, query, sql, keys, tol=1e-7)


def test_odd_tables_run(spark, odd):
    for q in (m.drift_volatility, m.price_rolling_stats, m.rolling_beta):
        q(spark, odd).collect()


def test_close_is_latest_trade_not_highest(spark):
    # made-up ticks: prices 1, 3, 2 in time order close at 2
    rows = [("AAAA", 20250102, 93000000 + i, p, 1, 0, 1) for i, p in enumerate([1.0, 3.0, 2.0])]
    rows.append(("AAAA", 20250102, 93000002, 1.5, 1, 0, 1))  # same time: larger price wins
    t = spark.createDataFrame(rows, "ticker string, last_date long, last_time long, "
                                    "last_price double, last_vol long, msg_type int, "
                                    "security_type int")
    assert ts.daily_close(t).first()["closing_price"] == 2.0


def test_norm_ppf_matches_python(spark):
    ps = [1e-12, 1e-6, 0.001, 0.02425, 0.1, 0.3, 0.5, 0.7, 0.975, 0.999999, 1 - 1e-12]
    df = spark.createDataFrame([(p,) for p in ps], "p double")
    got = [r[0] for r in df.select(norm_ppf("p")).collect()]
    for p, z in zip(ps, got):
        assert math.isclose(z, NormalDist().inv_cdf(p), rel_tol=1e-12, abs_tol=1e-12)
    assert spark.createDataFrame([(0.0,), (1.0,)], "p double").select(
        norm_ppf("p")).collect() == [(None,), (None,)]


def test_forecast_bands_properties(spark, sf01):
    dv = {r["ticker"]: r for r in m.drift_volatility(spark, sf01).collect()
          if r["volatility"] is not None}
    bands = m.forecast_bands(spark, sf01, n_days=10, n_runs=4000, seed=7).collect()
    assert len(bands) == 11 * len(dv)
    for b in bands:
        p = dv[b["ticker"]]
        assert b["min_price"] <= b["p05"] <= b["p95"] <= b["max_price"]
        assert b["min_price"] <= b["mean_price"] <= b["max_price"]
        t = b["day"]
        if t == 0:
            assert b["min_price"] == b["max_price"] == p["last_close"]
            continue
        mu, s, c = p["drift"], p["volatility"], p["last_close"]
        assert math.isclose(b["mean_price"], c * math.exp(t * (mu + s * s / 2)), rel_tol=0.03)
        assert math.isclose(b["p05"], c * math.exp(t * mu - 1.6449 * s * math.sqrt(t)), rel_tol=0.03)
        assert math.isclose(b["p95"], c * math.exp(t * mu + 1.6449 * s * math.sqrt(t)), rel_tol=0.03)
    again = m.forecast_bands(spark, sf01, n_days=10, n_runs=4000, seed=7).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, bands))


def test_custom_function_equals_rolling_beta(spark, sf01):
    a = {(r[0], r[1]): (r[2], r[3]) for r in m.rolling_beta(spark, sf01).collect()}
    b = {(r[0], r[1]): (r[2], r[3]) for r in m.rolling_custom_function(spark, sf01).collect()}
    assert a.keys() == b.keys()
    for k, (i1, s1) in a.items():
        i2, s2 = b[k]
        assert (i1 is None) == (i2 is None)
        if i1 is not None:
            assert math.isclose(i1, i2, rel_tol=1e-6, abs_tol=1e-9)
            assert math.isclose(s1, s2, rel_tol=1e-6, abs_tol=1e-9)


def test_wide_export_round_trip(spark, sf01):
    back = m.price_wide_export(spark, sf01)
    long = back.unpivot(["date"], [c for c in back.columns if c != "date"], "symbol", "v")
    got = sorted((r[0], r[1], r[2]) for r in long.filter("v is not null").collect())
    want = sorted(duck(sf01, "SELECT DISTINCT date, symbol, adjusted FROM daily_prices "
                             "WHERE adjusted IS NOT NULL"))
    assert got == want


def test_running_product(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 1.1), ("a", 3, 0.5)],
                               "k string, t int, f double")
    out = ts.running_product(df, "k", "t", "f", F.lit(100.0)).orderBy("t").collect()
    assert np.allclose([r["value"] for r in out], [100.0, 110.0, 55.0])


def test_running_list_keeps_nulls(spark):
    df = spark.createDataFrame([("a", 1, 1.0), ("a", 2, None), ("a", 3, 3.0), ("b", 1, 5.0)],
                               "k string, t int, v double")
    out = {(r["k"], r["t"]): r["values"] for r in ts.running_list(df, "k", "t", "v").collect()}
    assert out[("a", 3)] == [1.0, None, 3.0] and out[("b", 1)] == [5.0]


def test_growing_histories_in_small_blocks(spark):
    rows = [("a", i, None if i % 4 == 0 else float(i % 3)) for i in range(23)] + [("b", 1, 5.0), (None, 2, None)]
    frame = spark.createDataFrame(rows, "key string, day int, price double").repartition(4)
    got = {(r.key, r.day): (r.history, r.next_value) for r in ts.growing_histories(frame, "key", "day", "price", block=5).collect()}
    prices = [p for k, _, p in rows if k == "a"]
    want = {("a", i): (prices[:i + 1], prices[i + 1] if i < 22 else None) for i in range(23)}
    assert got == want | {("b", 1): ([5.0], None), (None, 2): ([None], None)}
    assert ts.growing_histories(frame.where("day < 0"), "key", "day", "price").count() == 0


def test_pairs_of_many_series_meet_once_without_a_row_per_pair_in_a_join(spark):
    draw, n = np.random.default_rng(3), 5
    rows = [(f"S{k:02d}", day, None if draw.random() < 0.1 else 0.3 if k == 7 else float(draw.normal(k)))
            for k in range(40) for day in range(12) if draw.random() < 0.9]
    days = spark.createDataFrame(rows, "symbol string, day int, ret double").selectExpr(
        "symbol", "date_add(date'2024-01-01', day) AS date", "ret")
    result = ts.pair_rolling_correlation(days, n=n)
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Window" not in plan
    series = {}
    for symbol, day, ret in rows:
        series.setdefault(symbol, {})[day] = ret
    want = {}
    for a, of_a in series.items():
        for b, of_b in series.items():
            common = sorted(of_a.keys() & of_b.keys()) if a != b else []
            for i, day in enumerate(common):
                frame = [(of_a[d], of_b[d]) for d in common[max(0, i - n + 1):i + 1]]
                both = [p for p in frame if None not in p]
                varied = len(frame) == n and all(len(set(v)) > 1 for v in zip(*both)) and len(both) > 1
                want[a, b, day] = float(np.corrcoef(np.array(both).T)[0, 1]) if varied else None
    got = result.selectExpr("symbol", "other_symbol", "datediff(date, date'2024-01-01')", "corr").collect()
    assert len(got) == len(want)
    for a, b, day, corr in got:
        assert (corr is None) == (want[a, b, day] is None)
        assert corr is None or math.isclose(corr, want[a, b, day], abs_tol=1e-9)
