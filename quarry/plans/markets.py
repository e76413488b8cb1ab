"""Market data jobs: ticks to daily closes, returns, drift and volatility,
forecast bands, and daily-price features (rolling statistics, market return,
rolling beta and pair correlation, wide and long layouts)."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import timestamp_from_codes
from quarry.operators import timeseries as ts
from quarry.operators.moves import significant_moves
from quarry.session import fresh_dir, work_dir
from quarry.sources.tables import collapse_repeats, read_table
from quarry.store.tables import save_table

# --------------------------------------------------------------------------- ticks


def tick_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every tick with ``tick_ts`` built from its date and time codes."""
    t = read_table(spark, root, "ticks")
    return t.select("ticker", "last_date", "last_time",
                    timestamp_from_codes("last_date", "last_time").alias("tick_ts"),
                    "last_price", "msg_type")


def tick_price_moves(spark: SparkSession, root: str, share: float = 0.02) -> DataFrame:
    """Each ticker's equity trades thinned to those that moved the price by more than ``share``.

    A short history for charts and alerts: first and last trade, and every trade whose price
    differs enough from the one reported before it.
    """
    trades = read_table(spark, root, "ticks").where("msg_type = 0 and security_type = 1").select(
        "ticker", timestamp_from_codes("last_date", "last_time").alias("tick_ts"), F.col("last_price").alias("price"))
    return significant_moves(trades, "ticker", "tick_ts", "price", share) \
        .withColumnRenamed("previous", "previous_price")


def daily_closes(spark: SparkSession, root: str) -> DataFrame:
    """Closing price per equity ticker and trading day (not saved)."""
    return ts.daily_close(read_table(spark, root, "ticks"))


def daily_close_table(spark: SparkSession, root: str) -> DataFrame:
    """Compute the daily closes and overwrite the ``daily_closes`` table."""
    closes = daily_closes(spark, root)
    saved = save_table(closes, "daily_closes", work_dir(spark, "tables", "daily_closes"))
    return saved.select("ticker", "trade_date", "closing_price")


def close_returns(spark: SparkSession, root: str) -> DataFrame:
    closes = daily_closes(spark, root).select("ticker", "trade_date", "closing_price")
    return ts.pct_change(closes, "ticker", "trade_date", "closing_price")


def close_log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Daily percentage change and log return of each ticker's close."""
    return close_returns(spark, root).select(
        "ticker", "trade_date", "closing_price", "pct_change", "log_return")


def drift_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker: number of returns, drift, volatility, last close and its date."""
    return ts.drift_volatility(close_returns(spark, root))


def forecast_bands(spark: SparkSession, root: str, n_days: int = 30, n_runs: int = 10_000,
                   seed: int = 42) -> DataFrame:
    """Simulated daily price bands per ticker for ``n_days`` over ``n_runs`` paths."""
    return ts.forecast_bands(drift_volatility(spark, root), n_days=n_days, n_runs=n_runs,
                             seed=seed)


# ---------------------------------------------------------------- daily prices


def daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """One row per (symbol, date): the delivered repeats collapsed."""
    return collapse_repeats(read_table(spark, root, "daily_prices"), ["symbol", "date"])


def price_daily_returns(spark: SparkSession, root: str) -> DataFrame:
    """Return of each symbol's adjusted price against its previous row."""
    p = daily_prices(spark, root)
    r = ts.pct_change(p, "symbol", "date", "adjusted")
    return r.select("symbol", "date", F.col("pct_change").alias("ret"))


def price_rolling_means(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 10, 50 and 200-row means of the adjusted price."""
    p = daily_prices(spark, root)
    return ts.rolling_means(p, "symbol", "date", "adjusted", (10, 50, 200)).select(
        "symbol", "date", "adjusted", "adjusted_rolling_mean_win_10",
        "adjusted_rolling_mean_win_50", "adjusted_rolling_mean_win_200")


def price_rolling_stats(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 90-row distribution figures of the adjusted price."""
    return ts.rolling_stats(daily_prices(spark, root), "symbol", "date", "adjusted", 90)


def market_return(spark: SparkSession, root: str) -> DataFrame:
    """Each symbol's return with the equal-weight market return of its date."""
    return ts.market_return(price_daily_returns(spark, root)).select(
        "symbol", "date", "ret", "market_ret")


def rolling_beta(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 90-row intercept and slope of return on market return."""
    m = market_return(spark, root)
    return ts.rolling_regression(m, "symbol", "date", "ret", "market_ret", 90).select(
        "symbol", "date", "intercept", "slope")


def least_squares_line(window: dict) -> tuple:
    """Intercept and slope of ``ret`` on ``market_ret`` over one window."""
    x, y = window["market_ret"], window["ret"]
    ok = ~(np.isnan(x) | np.isnan(y))
    x, y = x[ok], y[ok]
    if len(x) < 2:
        return (None, None)
    xc = x - x.mean()
    sxx = float(np.dot(xc, xc))
    if sxx == 0.0:
        return (None, None)
    slope = float(np.dot(xc, y - y.mean()) / sxx)
    return (float(y.mean() - slope * x.mean()), slope)


def rolling_custom_function(spark: SparkSession, root: str, func=least_squares_line,
                            n: int = 90,
                            output_schema: str = "intercept double, slope double") -> DataFrame:
    """Apply a caller's function to each symbol's trailing ``n`` rows.

    The default function fits the market line, which makes the result
    comparable with :func:`rolling_beta`.
    """
    m = market_return(spark, root)
    return ts.rolling_apply(m, "symbol", "date", ["ret", "market_ret"], n, func, output_schema)


def pair_rolling_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 90-pair-date return correlation for every ordered symbol pair."""
    return ts.pair_rolling_correlation(price_daily_returns(spark, root)).select(
        "symbol", "other_symbol", "date", "corr")


def wide_prices(prices: DataFrame, symbols: list[str] | None = None) -> DataFrame:
    """One row per date, one column per symbol holding its adjusted price.

    The list of symbols (the new column names) is collected first and handed
    to ``pivot``, which saves Spark a second pass to discover them.
    """
    if symbols is None:
        symbols = [r[0] for r in prices.select("symbol").distinct().orderBy("symbol").collect()]
    listed = prices.filter(F.col("symbol").isin(symbols))
    return listed.groupBy("date").pivot("symbol", symbols).agg(F.first("adjusted"))


def price_wide_export(spark: SparkSession, root: str, symbols: list[str] | None = None,
                      out: str | None = None) -> DataFrame:
    """Pivot adjusted prices to one column per symbol and write CSV with a header.

    Returns the CSV read back with its declared schema.
    """
    wide = wide_prices(daily_prices(spark, root), symbols)
    out = out or fresh_dir(spark, "exports", "prices_wide")
    wide.write.mode("errorifexists").option("header", True).csv(out)
    schema = T.StructType([T.StructField("date", T.DateType())] + [
        T.StructField(c, T.DoubleType()) for c in wide.columns if c != "date"])
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(out)


def price_long_format(spark: SparkSession, root: str) -> DataFrame:
    """Melt the wide price table back to (date, variable, value), nulls kept."""
    wide = wide_prices(daily_prices(spark, root))
    cols = [c for c in wide.columns if c != "date"]
    return wide.unpivot(["date"], cols, "variable", "value")


def price_history_examples(spark: SparkSession, root: str) -> DataFrame:
    """Examples for a price forecaster: all prices of a symbol known by a day, and the next one to predict."""
    return ts.growing_histories(daily_prices(spark, root).select("symbol", "date", "adjusted"),
                                "symbol", "date", "adjusted", following="next_price")


# ----------------------------------------------- the same results stated in SQL

DAILY_CLOSE_SQL = """
SELECT ticker, trade_date, last_price AS closing_price
FROM (SELECT ticker, CAST(try_strptime(CAST(last_date AS VARCHAR), '%Y%m%d') AS DATE) AS trade_date,
             last_time, last_price
      FROM ticks
      WHERE msg_type = 0 AND security_type = 1 AND last_price IS NOT NULL) t
WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date
                           ORDER BY last_time DESC, last_price DESC) = 1
"""

CLOSE_RETURNS_SQL = f"""
WITH c AS ({DAILY_CLOSE_SQL}),
r AS (SELECT *, lag(closing_price) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM c),
p AS (SELECT *, CASE WHEN prev <> 0 THEN (closing_price - prev) / prev END AS pct_change FROM r)
SELECT ticker, trade_date, closing_price, pct_change,
       CASE WHEN pct_change > -1 THEN ln(1 + pct_change) END AS log_return
FROM p
"""

TICKER_DRIFT_VOLATILITY_SQL = f"""
WITH r AS ({CLOSE_RETURNS_SQL}),
s AS (SELECT ticker, count(log_return) AS n, avg(log_return) AS m, var_samp(log_return) AS v
      FROM r WHERE log_return IS NOT NULL GROUP BY ticker),
l AS (SELECT ticker, arg_max(closing_price, trade_date) AS last_close, max(trade_date) AS last_date
      FROM r GROUP BY ticker)
SELECT l.ticker, coalesce(s.n, 0) AS n_returns,
       CASE WHEN s.n >= 2 THEN s.m - s.v / 2 END AS drift,
       CASE WHEN s.n >= 2 THEN sqrt(s.v) END AS volatility,
       l.last_close, l.last_date
FROM l LEFT JOIN s USING (ticker)
"""

TICK_TIMESTAMP_SQL = """
SELECT ticker, last_date, last_time,
       try_strptime(CAST(last_date AS VARCHAR) || lpad(CAST(last_time AS VARCHAR), 9, '0'),
                    '%Y%m%d%H%M%S%g') AS tick_ts,
       last_price, msg_type
FROM ticks
"""

_DISTINCT_PRICES = "SELECT DISTINCT symbol, date, adjusted FROM daily_prices"

PRICE_RETURNS_SQL = f"""
WITH p AS ({_DISTINCT_PRICES}),
r AS (SELECT *, lag(adjusted) OVER (PARTITION BY symbol ORDER BY date) AS prev FROM p)
SELECT symbol, date, CASE WHEN prev <> 0 THEN (adjusted - prev) / prev END AS ret FROM r
"""


def _rolling_mean_sql(n: int) -> str:
    w = f"(PARTITION BY symbol ORDER BY date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
    return (f"CASE WHEN count(*) OVER {w} = {n} AND count(adjusted) OVER {w} = {n} "
            f"THEN avg(adjusted) OVER {w} END AS adjusted_rolling_mean_win_{n}")


PRICE_ROLLING_MEANS_SQL = f"""
WITH p AS ({_DISTINCT_PRICES})
SELECT symbol, date, adjusted, {_rolling_mean_sql(10)}, {_rolling_mean_sql(50)},
       {_rolling_mean_sql(200)}
FROM p
"""

_W90 = "(PARTITION BY symbol ORDER BY date ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)"

PRICE_ROLLING_STATS_SQL = f"""
WITH p AS ({_DISTINCT_PRICES}),
s AS (SELECT symbol, date, count(adjusted) OVER {_W90} AS n,
             avg(adjusted) OVER {_W90} AS mean, stddev_samp(adjusted) OVER {_W90} AS std,
             min(adjusted) OVER {_W90} AS min, quantile_cont(adjusted, 0.25) OVER {_W90} AS q25,
             quantile_cont(adjusted, 0.5) OVER {_W90} AS median,
             quantile_cont(adjusted, 0.75) OVER {_W90} AS q75, max(adjusted) OVER {_W90} AS max
      FROM p)
SELECT symbol, date, mean, std, min, q25, median, q75, max FROM s WHERE n = 90
"""

MARKET_RETURN_SQL = f"""
WITH r AS ({PRICE_RETURNS_SQL})
SELECT symbol, date, ret,
       coalesce(sum(ret) OVER (PARTITION BY date), 0)
         / (SELECT count(DISTINCT symbol) FROM daily_prices) AS market_ret
FROM r
"""

ROLLING_MARKET_LINE_SQL = f"""
WITH m AS ({MARKET_RETURN_SQL}),
s AS (SELECT symbol, date, count(*) OVER {_W90} AS n,
             covar_samp(CASE WHEN ret IS NOT NULL THEN market_ret END,
                        CASE WHEN market_ret IS NOT NULL THEN ret END) OVER {_W90} AS cxy,
             var_samp(CASE WHEN ret IS NOT NULL THEN market_ret END) OVER {_W90} AS vx,
             avg(CASE WHEN market_ret IS NOT NULL THEN ret END) OVER {_W90} AS my,
             avg(CASE WHEN ret IS NOT NULL THEN market_ret END) OVER {_W90} AS mx
      FROM m)
SELECT symbol, date,
       CASE WHEN n = 90 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n = 90 AND vx > 0 THEN cxy / vx END AS slope
FROM s
"""

_WPAIR = "(PARTITION BY a, b ORDER BY d ROWS BETWEEN 89 PRECEDING AND CURRENT ROW)"

PAIR_ROLLING_CORRELATION_SQL = f"""
WITH r AS ({PRICE_RETURNS_SQL}),
p AS (SELECT x.symbol AS a, y.symbol AS b, x.date AS d,
             CASE WHEN x.ret IS NOT NULL AND y.ret IS NOT NULL THEN x.ret END AS ra,
             CASE WHEN x.ret IS NOT NULL AND y.ret IS NOT NULL THEN y.ret END AS rb
      FROM r x JOIN r y ON x.date = y.date AND x.symbol <> y.symbol),
s AS (SELECT a, b, d, count(*) OVER {_WPAIR} AS n, covar_samp(ra, rb) OVER {_WPAIR} AS c,
             stddev_samp(ra) OVER {_WPAIR} AS sa, stddev_samp(rb) OVER {_WPAIR} AS sb
      FROM p)
SELECT a AS symbol, b AS other_symbol, d AS date,
       CASE WHEN n = 90 AND sa > 0 AND sb > 0 THEN c / (sa * sb) END AS corr
FROM s
"""

PRICE_LONG_SQL = f"""
WITH p AS ({_DISTINCT_PRICES})
SELECT d.date, s.symbol AS variable, p.adjusted AS value
FROM (SELECT DISTINCT date FROM p) d
CROSS JOIN (SELECT DISTINCT symbol FROM p) s
LEFT JOIN p ON p.date = d.date AND p.symbol = s.symbol
"""

PRICE_HISTORIES_SQL = f"""
WITH p AS ({_DISTINCT_PRICES})
SELECT symbol, date, list(adjusted) OVER (PARTITION BY symbol ORDER BY date) AS history,
       lead(adjusted) OVER (PARTITION BY symbol ORDER BY date) AS next_price
FROM p
"""

PRICE_WIDE_SQL = f"""
PIVOT ({_DISTINCT_PRICES}) ON symbol USING first(adjusted) GROUP BY date
"""
