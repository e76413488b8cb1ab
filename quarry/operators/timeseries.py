"""Keyed time-series operators: daily closes, returns, drift and volatility,
simulated forecast bands and trailing-window statistics.

Every window is partitioned by the series key, so work spreads over series and
no window ever runs in a single task.  A series holds one row per trading or
business day, which bounds a window partition by the calendar, not by the size
of the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.dates import date_from_yyyymmdd
from quarry.functions.normal import norm_ppf
from quarry.functions.random import uniform
from quarry.session import materialize

#: Keys in a block of series that one task correlates with another block.
PAIR_BLOCK = 16


def daily_close(ticks: DataFrame, key: str = "ticker") -> DataFrame:
    """Closing price per key and trading day from raw market messages.

    Keeps equity trades with a price; the close is the price at the latest
    time of day, ties going to the larger price.  The time code is an integer
    HHMMSSmmm whose numeric order is the order in the day, so the maximum of
    ``struct(time, price)`` picks the close in one partial aggregation: a hot
    ticker is combined on the map side before the shuffle, and repeated or
    late messages change nothing.
    """
    trades = ticks.filter(
        (F.col("msg_type") == 0) & (F.col("security_type") == 1) & F.col("last_price").isNotNull())
    trades = trades.select(
        F.col(key), date_from_yyyymmdd("last_date").alias("trade_date"),
        F.struct(F.col("last_time").alias("t"), F.col("last_price").alias("p")).alias("tp"))
    closes = (trades.filter(F.col("trade_date").isNotNull())
              .groupBy(key, "trade_date").agg(F.max("tp").alias("tp")))
    return closes.select(key, "trade_date", F.col("tp.p").alias("closing_price"),
                         F.col("tp.t").alias("closing_time"))


def pct_change(df: DataFrame, key: str, order: str, value: str,
               prefix: str = "") -> DataFrame:
    """Adds ``prev_<value>``-based ``pct_change`` and ``log_return``.

    The previous value is the key's preceding row by ``order``; both outputs
    are null on the first row, when either value is null, or when the previous
    value is 0.
    """
    w = Window.partitionBy(key).orderBy(order)
    prev = F.lag(value, 1).over(w)
    change = F.try_divide(F.col(value) - prev, prev)
    out = df.withColumn(f"{prefix}prev", prev).withColumn(f"{prefix}pct_change", change)
    return out.withColumn(
        f"{prefix}log_return",
        F.when(F.col(f"{prefix}pct_change") > -1, F.log(F.lit(1.0) + F.col(f"{prefix}pct_change"))))


def drift_volatility(returns: DataFrame, key: str = "ticker", date: str = "trade_date",
                     ret: str = "log_return", close: str = "closing_price") -> DataFrame:
    """Drift ``mean - variance / 2`` and volatility ``sqrt(variance)`` per key.

    ``returns`` holds every close with its return (null on the first date).
    One grouped aggregation computes everything: aggregates skip the null
    returns, and the last close is the close of the latest date.  The
    variance is the sample variance; with fewer than two returns the
    variance, drift and volatility are null.
    """
    stats = returns.groupBy(key).agg(
        F.count(ret).alias("n_returns"), F.avg(ret).alias("mean_return"),
        F.var_samp(ret).alias("variance"), F.max_by(close, date).alias("last_close"),
        F.max(date).alias("last_date"))
    var = F.when(F.col("n_returns") >= 2, F.col("variance"))
    return stats.select(
        key, F.col("n_returns").cast("long").alias("n_returns"),
        (F.col("mean_return") - var / 2).alias("drift"), F.sqrt(var).alias("volatility"),
        "last_close", "last_date")


def forecast_bands(params: DataFrame, n_days: int = 30, n_runs: int = 10_000,
                   seed: int = 42, key: str = "ticker", accuracy: int = 20_000) -> DataFrame:
    """Monte Carlo price bands per key from drift and volatility.

    Each run starts at ``last_close`` on day 0 and multiplies by
    ``exp(drift + volatility * z)`` each later day, ``z`` a standard normal
    drawn from a keyed uniform through the inverse normal CDF, so a seed
    repeats every path exactly.  Runs are spread over partitions sized from
    the number of simulated prices; paths compound in log space with a
    running sum over the run's days.  Bands per (key, day) are the minimum,
    mean, maximum, and the 5th and 95th percentiles from a mergeable quantile
    sketch (rank error about 1 / ``accuracy``), combined on the map side.
    """
    base = materialize(params.filter(F.col("volatility").isNotNull()).select(
        key, "drift", "volatility", "last_close"))
    spark = params.sparkSession
    n_keys = base.count()
    parts = max(spark.sparkContext.defaultParallelism,
                math.ceil(n_keys * n_runs * n_days / 2_000_000))
    runs = base.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(n_runs - 1))))
    runs = runs.repartition(parts, key, "run")
    # Flat rows keep the inverse-normal expression inside generated code; the
    # running sum then only needs a sort within each partition, which is
    # already partitioned by (key, run).
    steps = runs.withColumn("day", F.explode(F.sequence(F.lit(1), F.lit(n_days))))
    steps = steps.withColumn(
        "step", F.col("drift") + F.col("volatility") * norm_ppf(uniform(seed, key, "run", "day")))
    w = Window.partitionBy(key, "run").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    paths = steps.select(key, "day", (F.col("last_close") * F.exp(F.sum("step").over(w))).alias("price"))
    bands = paths.groupBy(key, "day").agg(
        F.min("price").alias("min_price"),
        # summing rounds, which must not carry the mean past the extremes
        F.greatest(F.min("price"), F.least(F.max("price"), F.avg("price"))).alias("mean_price"),
        F.max("price").alias("max_price"),
        F.percentile_approx("price", [0.05, 0.95], accuracy).alias("pq"))
    bands = bands.select(key, F.col("day").cast("int").alias("day"), "min_price", "mean_price",
                         "max_price", F.col("pq")[0].alias("p05"), F.col("pq")[1].alias("p95"))
    day0 = base.select(key, F.lit(0).alias("day"), *[F.col("last_close").alias(c) for c in
                                                     ("min_price", "mean_price", "max_price",
                                                      "p05", "p95")])
    return day0.unionByName(bands)


def trailing(key: str, order: str, n: int):
    """Frame of the current row and the ``n - 1`` rows before it."""
    return Window.partitionBy(key).orderBy(order).rowsBetween(-(n - 1), 0)


def rolling_means(df: DataFrame, key: str, order: str, value: str,
                  windows: Sequence[int] = (10, 50, 200)) -> DataFrame:
    """Trailing n-row means named ``<value>_rolling_mean_win_<n>``.

    A mean is null unless the frame holds all n rows and none is null (a
    warm-up period is not filled in).
    """
    out = df
    for n in windows:
        w = trailing(key, order, n)
        full = (F.count(F.lit(1)).over(w) == n) & (F.count(value).over(w) == n)
        out = out.withColumn(f"{value}_rolling_mean_win_{n}", F.when(full, F.avg(value).over(w)))
    return out


def rolling_stats(df: DataFrame, key: str, order: str, value: str, n: int = 90) -> DataFrame:
    """Trailing n-row mean, sample std, min, quartiles, median and max.

    Rows whose frame lacks n non-null values are dropped.  Percentiles are
    exact and linearly interpolated.
    """
    w = trailing(key, order, n)
    q = F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(w)
    out = df.select(
        key, order, F.count(value).over(w).alias("_n"), F.avg(value).over(w).alias("mean"),
        F.stddev_samp(value).over(w).alias("std"), F.min(value).over(w).alias("min"),
        q.alias("_q"), F.max(value).over(w).alias("max"))
    out = out.filter(F.col("_n") == n)
    return out.select(key, order, "mean", "std", "min", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max")


def market_return(returns: DataFrame, key: str = "symbol", date: str = "date",
                  ret: str = "ret") -> DataFrame:
    """Equal-weight market return per date, attached to every row.

    The sum of the date's non-null returns is divided by the number of
    distinct keys in the whole table, so a key without a return counts as 0.
    The per-date sums are one row per calendar date; the join back is keyed
    on date and planned by Spark (broadcast when small).
    """
    n_keys = returns.agg(F.count_distinct(key).alias("n")).first()["n"]
    per_date = returns.groupBy(date).agg(
        (F.coalesce(F.sum(ret), F.lit(0.0)) / F.lit(float(n_keys))).alias("market_ret"))
    return returns.join(per_date, date, "left")


def rolling_regression(df: DataFrame, key: str, order: str, y: str, x: str,
                       n: int = 90) -> DataFrame:
    """Trailing n-row least-squares intercept and slope of ``y`` on ``x``.

    Uses the frame's rows where both are non-null.  Null when the frame has
    fewer than n rows or ``x`` is constant in it.
    """
    w = trailing(key, order, n)
    both = F.col(y).isNotNull() & F.col(x).isNotNull()
    xs = F.when(both, F.col(x))
    ys = F.when(both, F.col(y))
    slope = F.try_divide(F.covar_samp(ys, xs).over(w), F.var_samp(xs).over(w))
    full = F.count(F.lit(1)).over(w) == n
    out = df.withColumn("slope", F.when(full, slope))
    out = out.withColumn(
        "intercept", F.when(full & F.col("slope").isNotNull(),
                            F.avg(ys).over(w) - F.col("slope") * F.avg(xs).over(w)))
    return out


def _trailing_sums(x: np.ndarray, n: int) -> np.ndarray:
    """Per line of ``x``, the sums of all windows of ``n`` values, put together from windows of 1, 2, 4, ... values."""
    total, done, width, left = np.zeros_like(x), 0, 1, n
    while left:
        if left & 1:
            total[:, done:] += x[:, :x.shape[1] - done]
            done += width
        left >>= 1
        if left:
            x = np.concatenate([x[:, :width], x[:, width:] + x[:, :-width]], axis=1)
            width *= 2
    return total[:, n - 1:]


def _window_correlation(x: np.ma.MaskedArray, y: np.ma.MaskedArray, n: int) -> np.ma.MaskedArray:
    """Correlation of each row and the ``n - 1`` rows before it; null values are masked, as are undefined results."""
    known = ~(np.ma.getmaskarray(x) | np.ma.getmaskarray(y))
    out = np.ma.masked_all(len(known))
    if len(known) < n:
        return out
    x, y = (np.where(known, np.ma.getdata(v), 0.0) for v in (x, y))
    count, sx, sy, sxx, syy, sxy = _trailing_sums(np.stack([known, x, y, x * x, y * y, x * y]), n)
    size = np.maximum(count, 1)
    of_x, of_y, together = sxx - sx * sx / size, syy - sy * sy / size, sxy - sx * sy / size
    flat = np.flatnonzero(~((of_x > 1e-6 * sxx) & (of_y > 1e-6 * syy)))
    if len(flat):
        # Nearly constant windows, where the sums cancel out.  Differences to a value of the window itself are
        # exactly 0 where the series is constant.
        inside = sliding_window_view(known, n)[flat]
        following = np.minimum.accumulate(np.where(known, np.arange(len(known)), len(known) - 1)[::-1])[::-1][flat]
        off = []
        for v in (x, y):
            d = np.where(inside, sliding_window_view(v, n)[flat] - v[following, None], 0.0)
            off.append(np.where(inside, d - (d.sum(axis=1) / size[flat])[:, None], 0.0))
        of_x[flat], of_y[flat], together[flat] = ((p * q).sum(axis=1) for p, q in (off[:1] * 2, off[1:] * 2, off))
    scale = np.sqrt(of_x) * np.sqrt(of_y)
    defined = (count > 1) & (scale != 0)
    out[n - 1:] = np.ma.array(np.divide(together, scale, out=np.zeros(len(count)), where=defined), mask=~defined)
    return out


def pair_rolling_correlation(returns: DataFrame, key: str = "symbol", date: str = "date",
                             ret: str = "ret", n: int = 90) -> DataFrame:
    """Trailing n-pair-date correlation for every ordered pair of keys.

    Pairs meet on dates where both keys have a row.  The correlation uses the
    frame's dates where both returns are non-null and is null when the frame
    has fewer than n pair-dates or either series is constant in it.

    The result has a row per pair and date, so it grows with the square of the
    number of keys.  Only whole series are shuffled: the keys are spread over
    blocks of about :data:`PAIR_BLOCK`, and a task correlates the series of two
    blocks.  Each pair is computed once and emitted as (a, b) and (b, a).
    """
    series = materialize(returns.where(F.col(key).isNotNull() & F.col(date).isNotNull()).groupBy(F.col(key).alias("k")).agg(
        F.sort_array(F.collect_list(F.struct(F.col(date).alias("d"), F.col(ret).cast("double").alias("r")))).alias("s")))
    blocks = -(-series.count() // PAIR_BLOCK) or 1
    own = F.pmod(F.hash("k"), F.lit(blocks))
    met = series.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))) \
        .select("k", "s", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def correlate(block: pa.Table) -> pa.Table:
        keys, lists = block["k"].combine_chunks(), block["s"].combine_chunks()
        names, own, low, high = (block[c].to_pylist() for c in ("k", "own", "low", "high"))
        rows = lists.flatten()
        dates, values = rows.field("d"), rows.field("r")
        days = dates.cast("int32" if pa.types.is_date32(dates.type) else "int64").to_numpy()
        x = np.ma.array(values.fill_null(0.0).to_numpy(), mask=values.is_null().to_numpy(zero_copy_only=False))
        ends = np.cumsum([0, *lists.value_lengths().to_pylist()])
        first, second, at, corr = [], [], [], []
        for i, j in combinations(range(len(names)), 2):
            if low[i] != high[i] and own[i] == own[j]:
                continue  # two keys of one block meet where that block meets itself
            i, j = sorted((i, j), key=names.__getitem__)
            a, b = slice(ends[i], ends[i + 1]), slice(ends[j], ends[j + 1])
            start, stop = (np.searchsorted(days[b], days[a], side) for side in ("left", "right"))
            times = stop - start
            in_a = np.repeat(np.arange(len(times)), times)
            in_b = np.arange(len(in_a)) + np.repeat(start - np.cumsum(times) + times, times)
            first.append(np.full(len(in_a), i))
            second.append(np.full(len(in_a), j))
            at.append(in_a + ends[i])
            corr.append(_window_correlation(x[a][in_a], x[b][in_b], n))
        if not corr:
            return pa.table({"a": keys[:0], "b": keys[:0], "d": dates[:0], "corr": pa.array([], "double")})
        found = np.ma.concatenate(corr)
        return pa.table({"a": keys.take(pa.array(np.concatenate(first))), "b": keys.take(pa.array(np.concatenate(second))),
                         "d": dates.take(pa.array(np.concatenate(at))),
                         "corr": pa.array(found.data, "double", mask=np.ma.getmaskarray(found))})

    k, d = (returns.schema[c].dataType.simpleString() for c in (key, date))
    scored = met.groupBy("low", "high").applyInArrow(correlate, f"a {k}, b {k}, d {d}, corr double")
    both_ways = scored.select(F.explode(F.array(
        F.struct(F.col("a").alias(key), F.col("b").alias("other_" + key), F.col("d").alias(date),
                 F.col("corr")),
        F.struct(F.col("b").alias(key), F.col("a").alias("other_" + key), F.col("d").alias(date),
                 F.col("corr")))).alias("r"))
    return both_ways.select("r.*")


def rolling_apply(df: DataFrame, key: str, order: str, columns: Sequence[str], n: int,
                  func: Callable, output_schema: str, min_periods: int | None = None) -> DataFrame:
    """Apply ``func`` to each key's trailing ``n`` rows.

    ``func`` receives a dict of NumPy arrays (one per column, the current row
    last) and returns a tuple of output values.  Rows with fewer than
    ``min_periods`` rows in the frame (default ``n``) get nulls.  Runs as
    ``applyInPandas`` per key: a key's series is one row per day, bounded by
    the calendar.  ``output_schema`` lists the outputs' names and types;
    the key and order columns come first.
    """
    import numpy as np
    import pandas as pd

    need = n if min_periods is None else min_periods
    out_names = [f.strip().split()[0] for f in output_schema.split(",")]
    schema = f"{key} {df.schema[key].dataType.simpleString()}, " \
             f"{order} {df.schema[order].dataType.simpleString()}, {output_schema}"

    def per_key(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        arrays = {c: pdf[c].to_numpy(dtype="float64", na_value=np.nan) for c in columns}
        rows = []
        for i in range(len(pdf)):
            lo = max(0, i - n + 1)
            if i - lo + 1 < need:
                rows.append((None,) * len(out_names))
            else:
                rows.append(tuple(func({c: a[lo:i + 1] for c, a in arrays.items()})))
        res = pd.DataFrame(rows, columns=out_names)
        res.insert(0, order, pdf[order].values)
        res.insert(0, key, pdf[key].values)
        return res

    return df.select(key, order, *columns).groupBy(key).applyInPandas(per_key, schema)


def running_product(df: DataFrame, key: str, order: str, factor: str, start: Column | str,
                    name: str = "value") -> DataFrame:
    """``start`` times the product of ``factor`` from the first row to this one."""
    start = F.col(start) if isinstance(start, str) else start
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, start * F.product(factor).over(w))


def running_list(df: DataFrame, key: str, order: str, value: str, name: str = "values") -> DataFrame:
    """The key's values from its first row up to this one, in order, nulls kept.

    ``collect_list`` skips nulls, so each value is wrapped in a struct first
    and unwrapped afterwards.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    wrapped = F.collect_list(F.struct(F.col(value).alias("v"))).over(w)
    return df.withColumn(name, F.transform(wrapped, lambda s: s["v"]))


def growing_histories(df: DataFrame, key: str, order: str, value: str, history: str = "history",
                      following: str = "next_value", block: int = 256) -> DataFrame:
    """Each row's list of the key's values up to it, nulls kept, and the value that follows.

    The lists of a long series add up to the square of its length, far more than one task should write.
    So a key's series, which is no longer than its longest list, is dealt out in blocks of ``block``
    rows, and each task cuts the lists of its blocks.  ``order`` must be unique within a key.
    """
    series = df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(order, value))).alias("s"))
    rows = F.size("s")
    start = F.col("b") * block
    blocks = series.withColumn("b", F.explode(F.sequence(F.lit(0), F.floor((rows - 1) / block).cast("int")))) \
        .select(key, "b", F.least(rows, start + block).alias("stop"), F.slice("s", F.lit(1), start + block + 1).alias("s")) \
        .repartition(key, "b")
    return blocks.select(key, F.col(f"s.{order}").alias("o"), F.col(f"s.{value}").alias("v"),
                         F.explode(F.sequence(start + 1, "stop")).alias("n")) \
        .select(key, F.get("o", F.col("n") - 1).alias(order), F.slice("v", F.lit(1), F.col("n")).alias(history),
                F.get("v", F.col("n")).alias(following))
