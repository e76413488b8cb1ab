"""Model quality measures as aggregations over (actual, predicted) rows.

Each measure is one grouped count or one aggregation, so evaluating billions
of predictions costs one scan; only the handful of resulting numbers reach
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion_matrix(df: DataFrame, actual: str, predicted: str,
                     classes: Sequence[str]) -> DataFrame:
    """Counts per (actual, predicted) pair, with 0 for pairs of ``classes`` that never occur."""
    spark = df.sparkSession
    counts = df.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes],
                                 "actual string, predicted string")
    full = grid.join(counts, ["actual", "predicted"], "full")
    return full.select("actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def classification_metrics(df: DataFrame, actual: str, predicted: str,
                           classes: Sequence[str]) -> DataFrame:
    """Precision, recall, F1 and support per class, plus a ``macro`` row.

    The macro row is the plain mean over classes with the total support;
    accuracy is repeated on every row.  A ratio with a zero denominator is 0,
    as in common practice.
    """
    a, p = F.col(actual), F.col(predicted)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(a == p).alias("hit")]
    for i, k in enumerate(classes):
        aggs += [F.count_if((a == k) & (p == k)).alias(f"tp{i}"),
                 F.count_if(p == k).alias(f"pp{i}"), F.count_if(a == k).alias(f"ap{i}")]
    s = df.agg(*aggs)

    def ratio(x, y):
        return F.coalesce(F.try_divide(x.cast("double"), y.cast("double")), F.lit(0.0))

    rows = []
    for i, k in enumerate(classes):
        prec = ratio(F.col(f"tp{i}"), F.col(f"pp{i}"))
        rec = ratio(F.col(f"tp{i}"), F.col(f"ap{i}"))
        f1 = ratio(F.lit(2.0) * prec * rec, prec + rec)
        rows.append((k, prec, rec, f1, F.col(f"ap{i}")))
    acc = ratio(F.col("hit"), F.col("n"))
    structs = [F.struct(F.lit(k).alias("class"), pr.alias("precision"), rc.alias("recall"),
                        f.alias("f1"), sp.cast("long").alias("support"), acc.alias("accuracy"))
               for k, pr, rc, f, sp in rows]
    m = len(classes)
    structs.append(F.struct(
        F.lit("macro").alias("class"), (sum(r[1] for r in rows) / m).alias("precision"),
        (sum(r[2] for r in rows) / m).alias("recall"), (sum(r[3] for r in rows) / m).alias("f1"),
        sum(r[4] for r in rows).cast("long").alias("support"), acc.alias("accuracy")))
    return s.select(F.inline(F.array(*structs)))


def mape_term(actual, predicted, eps: float = 1e-9):
    """``|y - pred| / max(|y|, eps)`` per row."""
    y, p = F.col(actual), F.col(predicted)
    return F.abs(y - p) / F.greatest(F.abs(y), F.lit(eps))


def regression_metrics(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """n, RMSE, MAE, R squared (1 - SSE/SST) and MAPE over rows with both values."""
    y, p = F.col(actual), F.col(predicted)
    d = df.filter(y.isNotNull() & p.isNotNull())
    s = d.agg(F.count(F.lit(1)).alias("n"), F.avg((y - p) * (y - p)).alias("mse"),
              F.avg(F.abs(y - p)).alias("mae"), F.sum((y - p) * (y - p)).alias("sse"),
              (F.var_pop(y) * F.count(F.lit(1))).alias("sst"),
              F.avg(mape_term(actual, predicted)).alias("mape"))
    return s.select("n", F.sqrt("mse").alias("rmse"), "mae",
                    (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"), "mape")
