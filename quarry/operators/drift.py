"""Distribution drift between a baseline and a current set of rows.

Numeric features use the two-sample Kolmogorov-Smirnov statistic, the
largest gap between the two empirical CDFs.  Categorical features use the
population stability index.  Both are computed from grouped counts; the
running totals that the CDFs need are taken within value ranges (cut at
approximate quantiles) and offset by the totals of the earlier ranges, so no
feature's values ever have to sit in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, group: str, order: str, sums: Sequence[str],
                   ranges: int = 64) -> DataFrame:
    """Cumulative sums of ``sums`` in ``order`` within each ``group``.

    ``df`` holds one row per (group, order value).  Each group's values are
    cut into ``ranges`` ranges at approximate quantiles; sums run within a
    range and are offset by the totals of the ranges before it.
    """
    probs = [i / ranges for i in range(1, ranges)]
    edges = df.groupBy(group).agg(F.percentile_approx(order, probs, 10_000).alias("_edges"))
    d = df.join(F.broadcast(edges), group)
    d = d.withColumn("_r", F.size(F.filter("_edges", lambda e: e < F.col(order)))).drop("_edges")
    local_w = Window.partitionBy(group, "_r").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = d.select(group, "_r", order, *sums,
                     *[F.sum(s).over(local_w).alias(f"_l_{s}") for s in sums])
    totals = d.groupBy(group, "_r").agg(*[F.sum(s).alias(f"_t_{s}") for s in sums])
    before = Window.partitionBy(group).orderBy("_r").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_r", *[F.coalesce(F.sum(f"_t_{s}").over(before), F.lit(0))
                                           .alias(f"_o_{s}") for s in sums])
    out = local.join(F.broadcast(offsets), [group, "_r"])
    return out.select(group, order, *sums,
                      *[(F.col(f"_l_{s}") + F.col(f"_o_{s}")).alias(f"cum_{s}") for s in sums])


def ks_statistics(df: DataFrame, is_current: str, features: Sequence[str]) -> DataFrame:
    """Two-sample KS statistic per numeric feature over non-null values."""
    long = df.select(F.col(is_current).cast("int").alias("_cur"),
                     *[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        ["_cur"], list(features), "feature", "value").filter(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(
        F.count_if(F.col("_cur") == 0).alias("nb"), F.count_if(F.col("_cur") == 1).alias("nc"))
    cum = running_totals(counts, "feature", "value", ["nb", "nc"])
    tot = counts.groupBy("feature").agg(F.sum("nb").alias("tb"), F.sum("nc").alias("tc"))
    gaps = cum.join(F.broadcast(tot), "feature").select(
        "feature", F.abs(F.try_divide(F.col("cum_nb"), F.col("tb"))
                         - F.try_divide(F.col("cum_nc"), F.col("tc"))).alias("gap"))
    return gaps.groupBy("feature").agg(F.max("gap").alias("score"))


def psi_statistics(df: DataFrame, is_current: str, features: Sequence[str],
                   floor: float = 1e-4) -> DataFrame:
    """Population stability index per categorical feature; null is its own category."""
    long = df.select(F.col(is_current).cast("int").alias("_cur"),
                     *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000null")).alias(c)
                       for c in features]).unpivot(["_cur"], list(features), "feature", "value")
    counts = long.groupBy("feature", "value").agg(
        F.count_if(F.col("_cur") == 0).alias("nb"), F.count_if(F.col("_cur") == 1).alias("nc"))
    # Totals per feature are one row each, broadcast back to the categories.
    totals = counts.groupBy("feature").agg(F.sum("nb").alias("tb"), F.sum("nc").alias("tc"))
    shares = counts.join(F.broadcast(totals), "feature")
    b = F.greatest(F.try_divide(F.col("nb"), F.col("tb")), F.lit(floor))
    c = F.greatest(F.try_divide(F.col("nc"), F.col("tc")), F.lit(floor))
    terms = shares.select("feature", ((c - b) * F.log(c / b)).alias("t"))
    return terms.groupBy("feature").agg(F.sum("t").alias("score"))


def feature_drift(df: DataFrame, is_current: str, numeric: Sequence[str],
                  categorical: Sequence[str], threshold: float = 0.1) -> DataFrame:
    """Per feature: score, test, threshold, detected, and the share of drifted features."""
    parts = []
    if numeric:
        parts.append(ks_statistics(df, is_current, numeric).withColumn("stattest", F.lit("ks")))
    if categorical:
        parts.append(psi_statistics(df, is_current, categorical).withColumn("stattest", F.lit("psi")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.select("feature", "score", "stattest", F.lit(threshold).alias("threshold"),
                     (F.col("score") > threshold).alias("detected"))
    out = out.checkpoint(eager=True)
    share = out.agg(F.avg(F.col("detected").cast("double"))).first()[0]
    return out.withColumn("drift_share", F.lit(share).cast("double"))
