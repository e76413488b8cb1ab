"""Seeded sampling and splitting that does not depend on partitioning.

Every row gets a keyed uniform draw (see :mod:`quarry.functions.random`);
samples keep the rows with the smallest draws, so a seed fixes the result on
any cluster layout and in any row order.

Exact per-group sampling must rank rows inside each group.  A plain window
over the group would put a hot group -- one card holder paying a third of all
transactions -- into a single task.  :func:`mark_smallest_per_group` instead
cuts the draw range of a large group into buckets: the number of rows per
(group, bucket) is counted with a map-side combine, a running sum over the
buckets of a group finds the bucket holding the k-th draw, and rows are ranked
within their (group, bucket), which splits a large group into many tasks.  A
small group is one bucket, so the counts stay far smaller than the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Rows per draw bucket the sampler aims at; the ranking sort of a bucket runs in one task.
ROWS_PER_BUCKET = 100_000


def mark_smallest_per_group(df: DataFrame, group_cols: Sequence[str], draw: Column,
                            k_of_n, tie_cols: Sequence[str], flag: str = "_selected",
                            keep_unselected: bool = True) -> DataFrame:
    """Flag the ``k_of_n(n)`` rows with the smallest draws in each group.

    ``k_of_n`` maps the group size column to the number to keep (a Column
    expression).  Ties in the draw are broken by ``tie_cols``.  With
    ``keep_unselected=False`` only the selected rows are returned, and rows in
    buckets that contribute nothing are dropped before the ranking sort.
    A group gets as many draw buckets as it needs for about ``ROWS_PER_BUCKET``
    rows in each.
    """
    from quarry.session import materialize

    g = list(group_cols)
    # The draws feed three branches (size, bucket counts, ranking): computed once.
    d = materialize(df.withColumn("_u", draw))
    # Groups above one bucket: at most one for every ROWS_PER_BUCKET rows of the table.
    large = d.groupBy(*g).agg(F.ceil(F.count("*") / ROWS_PER_BUCKET).alias("_n")).filter("_n > 1")
    d = d.join(large, g, "left").withColumn("_b", F.floor(F.col("_u") * F.coalesce("_n", F.lit(1))).cast("int"))
    counts = d.groupBy(*g, "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_bucket = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*g)
    counts = (counts
              .withColumn("_before", F.coalesce(F.sum("_c").over(by_bucket), F.lit(0)))
              .withColumn("_k", k_of_n(F.sum("_c").over(whole)).cast("long"))
              .withColumn("_take", F.least(F.col("_c"),
                                           F.greatest(F.lit(0), F.col("_k") - F.col("_before"))))
              .select(*g, "_b", "_take"))
    if keep_unselected:
        joined = d.join(counts, [*g, "_b"], "left")
    else:
        joined = d.join(counts.filter(F.col("_take") > 0), [*g, "_b"], "inner")
    rank = F.row_number().over(Window.partitionBy(*g, "_b").orderBy("_u", *tie_cols))
    out = joined.withColumn(flag, F.coalesce(rank <= F.col("_take"), F.lit(False)))
    if not keep_unselected:
        out = out.filter(F.col(flag))
    return out.select(*df.columns, flag)


def round_half_up(x: Column) -> Column:
    """Round half away from zero (for the non-negative counts used here)."""
    return F.round(x, 0)


def sample_fraction_per_group(df: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str],
                              fraction: float, seed: int) -> DataFrame:
    """Exactly ``round(n * fraction)`` random rows of each group of n rows."""
    from quarry.functions.random import uniform

    draw = uniform(seed, *group_cols, *id_cols)
    return mark_smallest_per_group(
        df, group_cols, draw, lambda n: round_half_up(n * F.lit(fraction)), id_cols,
        keep_unselected=False).drop("_selected")


def sample_n_per_group(df: DataFrame, group_cols: Sequence[str], id_cols: Sequence[str],
                       n: int, seed: int) -> DataFrame:
    """``min(n, size)`` random rows of each group.

    Written as ``row_number() <= n`` so that Spark plans a partial per-group
    limit before the shuffle: each task forwards at most n rows per group,
    however large the group.
    """
    from quarry.functions.random import uniform

    w = Window.partitionBy(*group_cols).orderBy(uniform(seed, *group_cols, *id_cols), *id_cols)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def random_split(df: DataFrame, id_cols: Sequence[str], weights: Sequence[float], seed: int,
                 names: Sequence[str], column: str = "split") -> DataFrame:
    """Label each row with a split name; weights are normalized to sum to 1.

    Rows with equal ids always share a split; no shuffle is needed.
    """
    from quarry.functions.random import uniform

    total = float(sum(weights))
    u = uniform(seed, *id_cols)
    expr = None
    edge = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        expr = F.when(u < edge, F.lit(name)) if expr is None else expr.when(u < edge, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(column, expr)


def fraction_sample(df: DataFrame, id_cols: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Rows whose id is selected, each id independently with chance ``fraction``."""
    from quarry.functions.random import uniform

    return df.filter(uniform(seed, *id_cols) < F.lit(fraction))


def stratified_split(df: DataFrame, strata: str, id_cols: Sequence[str], test_share: float,
                     seed: int, column: str = "split") -> DataFrame:
    """Exactly ``round(test_share * n)`` rows of each stratum to ``test``, the rest
    to ``train``."""
    from quarry.functions.random import uniform

    marked = mark_smallest_per_group(
        df, [strata], uniform(seed, strata, *id_cols),
        lambda n: round_half_up(n * F.lit(test_share)), id_cols, flag="_test")
    return marked.withColumn(column, F.when(F.col("_test"), "test").otherwise("train")).drop("_test")


def sample_rows(df: DataFrame, id_cols: Sequence[str], n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` random rows: the n smallest keyed draws.

    ``orderBy`` then ``limit`` keeps a top-n per task before one final merge,
    so no task ever holds more than n rows per input partition.
    """
    from quarry.functions.random import uniform

    return df.withColumn("_u", uniform(seed, *id_cols)).orderBy("_u", *id_cols).limit(n).drop("_u")


def global_row_number(df: DataFrame, order_cols: Sequence[str], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """A 1-based sequence number in ``order_cols`` order over the whole table.

    A window without a partition would sort everything in one task.  Instead
    rows are range-partitioned and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    (partition index in the upper bits), and per-partition counts -- one small
    row per partition -- give the offsets.  Ties in ``order_cols`` are numbered
    in an arbitrary order.
    """
    parts = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
    ranged = ranged.withColumn("_p", F.spark_partition_id()).withColumn(
        "_m", F.monotonically_increasing_id())
    ranged = ranged.withColumn("_pos", F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33))
    counts = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_p", (F.coalesce(F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_off"))
    out = ranged.join(F.broadcast(offsets), "_p").withColumn(
        name, F.col("_off") + F.col("_pos") + 1)
    return out.drop("_p", "_m", "_pos", "_off")


def in_fixed_order(df: DataFrame, id_col: str, rows_per_partition: int = 200_000, stored: bool = False) -> DataFrame:
    """``df`` computed once, with the same rows in the same partitions and order on every run.

    Seeded fits that draw rows by their place, such as forests, repeat only on such an input.
    ``stored`` says that ``df`` only reads rows that are stored already, so that they need no further copy.
    """
    from quarry.session import materialize

    rows = df if stored else materialize(df)
    parts = max(1, -(-rows.count() // rows_per_partition))
    return materialize(rows.repartition(parts, id_col).sortWithinPartitions(id_col))
