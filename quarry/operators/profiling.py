"""Table profiling: summaries, missing values, frequencies, target shares,
contingency tables, correlations and binning.

Each profile is one scan: per-column figures are computed in a single
aggregation, and per-value figures come from one unpivot followed by one
grouped count, which Spark combines partially on the map side.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def column_role(dt: T.DataType) -> str:
    """``numeric`` for numbers, dates and timestamps, else ``categorical``."""
    if isinstance(dt, (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType)):
        return "numeric"
    return "categorical"


def describe(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: role, count of non-nulls, nulls, mean, sample std,
    min and max (as doubles for numbers, as text in binary order for strings).
    """
    cols = list(columns or df.columns)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        num = is_numeric(df.schema[c].dataType)
        aggs += [F.count(x).alias(f"c{i}"), F.count_if(x.isNull()).alias(f"z{i}")]
        if num:
            xd = x.cast("double")
            aggs += [F.avg(xd).alias(f"m{i}"), F.stddev_samp(xd).alias(f"s{i}"),
                     F.min(xd).alias(f"lo{i}"), F.max(xd).alias(f"hi{i}")]
        else:
            aggs += [F.min(x.cast("string")).alias(f"lo{i}"), F.max(x.cast("string")).alias(f"hi{i}")]
    summary = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        num = is_numeric(df.schema[c].dataType)
        dnull = F.lit(None).cast("double")
        snull = F.lit(None).cast("string")
        structs.append(F.struct(
            F.lit(c).alias("column"), F.lit("numeric" if num else "categorical").alias("role"),
            F.col(f"c{i}").alias("count"), F.col(f"z{i}").alias("n_null"),
            (F.col(f"m{i}") if num else dnull).alias("mean"),
            (F.col(f"s{i}") if num else dnull).alias("std"),
            (F.col(f"lo{i}") if num else dnull).alias("min"),
            (F.col(f"hi{i}") if num else dnull).alias("max"),
            (snull if num else F.col(f"lo{i}")).alias("min_text"),
            (snull if num else F.col(f"hi{i}")).alias("max_text")))
    return summary.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Missing values per column with the table's shape and each column's role."""
    cols = df.columns
    summary = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(f"z{i}") for i, c in enumerate(cols)])
    structs = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column"),
                        F.col(f"z{i}").alias("n_null"), F.col("_rows").alias("n_rows"),
                        F.lit(len(cols)).alias("n_cols"),
                        F.lit(column_role(df.schema[c].dataType)).alias("role"))
               for i, c in enumerate(cols)]
    return summary.select(F.inline(F.array(*structs)))


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def _long(df: DataFrame, columns: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(column, value) rows for the given columns, other columns kept."""
    vals = [F.col(c).cast("string").alias(c) for c in columns]
    return df.select(*extra, *vals).unpivot(list(extra), list(columns), "column", "value")


def frequency_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per (column, value): row count ``n``, ``pct`` of all rows and the column's
    number of distinct non-null values, largest first."""
    counts = _long(df, columns).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row per column: a grouped total, broadcast back, so no column's values
    # ever have to sit in a single task.
    totals = counts.groupBy("column").agg(F.sum("n").alias("_rows"),
                                          F.count("value").alias("n_distinct"))
    out = counts.join(F.broadcast(totals), "column").select(
        "column", "value", "n", (F.lit(100.0) * F.col("n") / F.col("_rows")).alias("pct"),
        "n_distinct")
    return out.orderBy("column", F.desc("n"), "value")


def target_breakdown(df: DataFrame, target: str, columns: Sequence[str],
                     classes: Sequence[str] = ("yes", "no")) -> DataFrame:
    """Per (column, value): percentage of the category's rows in each target class,
    named ``pct_<class>``."""
    long = _long(df, columns, [target])
    aggs = [F.count(F.lit(1)).alias("_n")] + [
        F.count_if(F.col(target) == F.lit(k)).alias(f"_n_{k}") for k in classes]
    g = long.groupBy("column", "value").agg(*aggs)
    return g.select("column", "value", *[
        (F.lit(100.0) * F.col(f"_n_{k}") / F.col("_n")).alias(f"pct_{k}") for k in classes])


def crosstab(df: DataFrame, row: str, col: str, values: Sequence[str]) -> DataFrame:
    """Counts by ``row`` value, one column ``n_<v>`` per value of ``col``.

    Conditional counts in one aggregation, instead of a pivot that would first
    scan the data for the column values.
    """
    return df.groupBy(row).agg(*[F.count_if(F.col(col) == F.lit(v)).alias(f"n_{v}")
                                 for v in values])


def correlation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, diagonal included.

    One aggregation computes all pairs.  Each pair uses the rows where both
    values are present; it is null when either column is constant there
    (ANSI mode makes a plain division fail, hence ``try_divide``), and 1 on
    the diagonal unless the column is constant.
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.stddev_samp(F.col(a).cast("double")).alias(f"s{i}"))
        for j in range(i + 1, len(cols)):
            b = cols[j]
            xa = F.when(F.col(b).isNotNull(), F.col(a).cast("double"))
            xb = F.when(F.col(a).isNotNull(), F.col(b).cast("double"))
            aggs.append(F.try_divide(F.covar_samp(xa, xb),
                                     F.stddev_samp(xa) * F.stddev_samp(xb)).alias(f"r{i}_{j}"))
    summary = df.agg(*aggs)
    structs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                v = F.when(F.col(f"s{i}") > 0, F.lit(1.0))
            else:
                v = F.col(f"r{min(i, j)}_{max(i, j)}")
            structs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                    v.cast("double").alias("corr")))
    return summary.select(F.inline(F.array(*structs)))


def bucket_label(value: Column, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first edge with ``value <= edge``; the last label catches the rest;
    null stays null."""
    if len(labels) != len(edges) + 1:
        raise ValueError("need one label per edge plus one for values above the last edge")
    expr = None
    for e, lab in zip(edges, labels):
        expr = (F.when(value <= F.lit(e), F.lit(lab)) if expr is None
                else expr.when(value <= F.lit(e), F.lit(lab)))
    return expr.when(value.isNotNull(), F.lit(labels[-1]))


def manual_bucketize(df: DataFrame, column: str, edges: Sequence[float],
                     labels: Sequence[str]) -> DataFrame:
    """Replace ``column`` with ``<column>_bucket`` holding its bucket label."""
    return df.withColumn(f"{column}_bucket", bucket_label(F.col(column), edges, labels)).drop(column)


def equal_width_bins(df: DataFrame, column: str, n_bins: int = 20,
                     never_label: str = "NEVER") -> DataFrame:
    """Counts per equal-width bin of the positive values, plus a bin for values <= 0.

    ``step = max(1, round((max - min) / n_bins))`` over the positive values;
    edges run 1, 1 + step, ... until one reaches the maximum; a value falls in
    ``lo < v <= hi`` (1 in the first bin), labelled ``lo-hi``.  Empty bins are
    listed with 0.  Only the minimum and maximum reach the driver.
    """
    x = F.col(column)
    st = df.filter(x > 0).agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = df.sparkSession
    if st["lo"] is None:
        labels = spark.createDataFrame([], "idx int, label string")
        step, n = 1, 0
    else:
        step = max(1, int(math.floor((st["hi"] - st["lo"]) / n_bins + 0.5)))
        n = max(1, -(-(int(st["hi"]) - 1) // step))
        labels = spark.range(n).select(
            F.col("id").cast("int").alias("idx"),
            F.concat((F.lit(1) + F.col("id") * step).cast("string"), F.lit("-"),
                     (F.lit(1) + (F.col("id") + 1) * step).cast("string")).alias("label"))
    idx = F.when(x <= 0, F.lit(-1)).when(
        x.isNotNull(), F.greatest(F.lit(0), F.ceil((x - F.lit(1)) / F.lit(step)) - 1)).cast("int")
    counts = df.select(idx.alias("idx")).filter(F.col("idx").isNotNull()).groupBy("idx").agg(
        F.count(F.lit(1)).alias("n"))
    all_bins = labels.unionByName(spark.createDataFrame([(-1, never_label)], "idx int, label string"))
    return (all_bins.join(counts, "idx", "left")
            .select("label", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "idx")
            .orderBy("idx").drop("idx"))


def histogram(df: DataFrame, column: str, n_bins: int = 20) -> DataFrame:
    """Counts per equal-width bin between the minimum and maximum of ``column``.

    Bin i holds ``lo + i*w <= v < lo + (i+1)*w``; the maximum goes to the last
    bin; with a single distinct value everything is in bin 0.  The computed
    index is corrected by one where floating point puts a value on the wrong
    side of an edge, so the bins follow their stated edges exactly.
    """
    x = F.col(column)
    st = df.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = df.sparkSession
    schema = "bin int, bin_low double, bin_high double, n_transactions long"
    if st["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(st["lo"]), float(st["hi"])
    w = (hi - lo) / n_bins
    if w == 0:
        raw = F.lit(0)
    else:
        guess = F.floor((x - F.lit(lo)) / F.lit(w)).cast("int")
        low_edge = F.lit(lo) + guess * F.lit(w)
        high_edge = F.lit(lo) + (guess + 1) * F.lit(w)
        raw = F.when(x < low_edge, guess - 1).when(x >= high_edge, guess + 1).otherwise(guess)
    b = F.least(F.greatest(raw, F.lit(0)), F.lit(n_bins - 1)).cast("int")
    counts = df.filter(x.isNotNull()).select(b.alias("bin")).groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"))
    bins = spark.range(n_bins).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(lo) + F.col("id") * F.lit(w)).alias("bin_low"),
        (F.lit(lo) + (F.col("id") + 1) * F.lit(w)).alias("bin_high"))
    return bins.join(counts, "bin", "left").select(
        "bin", "bin_low", "bin_high",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_transactions")).orderBy("bin")
