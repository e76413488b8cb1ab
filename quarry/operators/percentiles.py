"""Exact percentiles by distributed selection.

No task holds a whole column.  A mergeable quantile sketch proposes two cuts
close around each wanted percentile, rows are counted between the cuts, and
only the few ranges that hold a wanted rank are sorted.  The counts are exact,
so the result is right however far the sketch is off; a bad cut only makes a
range larger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rank error of the sketch is one part in this many, so a sorted range holds about 4 of them.
SKETCH_ACCURACY = 10_000


def exact_percentiles(df: DataFrame, column: str, probs: Sequence[float],
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """Linearly interpolated percentiles (position p * (n - 1)) as ``p0``, ``p1``, ... per group.

    Nulls are left out, NaN counts as the largest value, and a null group key is
    a group like any other.  A group without values has no row.
    """
    # Equal structs join also where they hold nulls.
    key = F.struct(F.lit(0).alias("all"), *[F.col(c).alias(f"g{i}") for i, c in enumerate(group_cols)])
    values = df.select(key.alias("key"), F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    near = 2 / SKETCH_ACCURACY
    cuts = sorted({min(1.0, max(0.0, p + side)) for p in probs for side in (-near, near)})
    edges = values.groupBy("key").agg(F.percentile_approx("x", cuts, SKETCH_ACCURACY).alias("edges"))
    ranged = values.join(edges, "key").select(
        "key", "x", F.size(F.filter("edges", lambda e: e <= F.col("x"))).alias("range"))

    # Where each wanted rank lies: a group has at most two ranges more than it has cuts.
    n = F.sum("rows").over(Window.partitionBy("key"))
    upto = F.sum("rows").over(Window.partitionBy("key").orderBy("range"))
    positions = [F.lit(float(p)) * (F.col("n") - 1) for p in probs]
    ranks = F.array_distinct(F.array(*[side(at) for at in positions for side in (F.floor, F.ceil)]))
    holding = ranged.groupBy("key", "range").agg(F.count("*").alias("rows")) \
        .select("key", "range", n.alias("n"), (upto - F.col("rows")).alias("before"), upto.alias("upto")) \
        .withColumn("ranks", F.filter(ranks, lambda r: (r >= F.col("before")) & (r < F.col("upto")))) \
        .filter(F.size("ranks") > 0).drop("upto")

    # Equal values are counted before they are shuffled, so a very frequent one is one row.
    counted = ranged.join(holding, ["key", "range"]) \
        .groupBy("key", "range", "n", "before", "ranks", "x").agg(F.count("*").alias("rows"))
    reached = F.col("before") + F.sum("rows").over(Window.partitionBy("key", "range").orderBy("x"))
    found = counted.withColumn("upto", reached).select("key", "n", "x", F.explode(F.filter(
        "ranks", lambda r: (r >= F.col("upto") - F.col("rows")) & (r < F.col("upto")))).alias("rank"))
    by_rank = found.groupBy("key", "n").agg(
        F.map_from_entries(F.collect_list(F.struct("rank", "x"))).alias("at"))

    def interpolated(position):
        below, above = F.col("at")[F.floor(position)], F.col("at")[F.ceil(position)]
        return F.when(below == above, below).otherwise(
            (F.ceil(position) - position) * below + (position - F.floor(position)) * above)

    return by_rank.select(*[F.col("key")[f"g{i}"].alias(c) for i, c in enumerate(group_cols)],
                          *[interpolated(at).alias(f"p{i}") for i, at in enumerate(positions)])
