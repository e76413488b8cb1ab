"""Exact k-nearest-neighbour imputation without an all-pairs join.

A missing value is filled with the mean of the k nearest donors (rows that
have the value), measuring distance on the coordinates both rows have, scaled
as ``sqrt(n_coords / n_shared * sum of squared differences)``.  Ties in
distance go to the smaller id.

A row may miss several coordinates.  Each is filled from what the row itself
has, never from filled values.  Recipients are grouped by the coordinates they
know, and their donors by which of those they share.  Each sharing pattern is a
plain Euclidean space (of 1 or more dimensions) with a fixed scale and its own
cell size, searched on a grid of levels:

* at level L the cells have side ``base * 2**L``; the recipient is copied to
  the 3 x 3 (x 3...) block of cells around its own and equi-joined with the
  donors of those cells;
* any donor outside that block is more than one cell side away, so once the
  k-th best candidate is strictly nearer than that bound the answer is exact;
* recipients not yet settled move one level up, until a cell spans the whole
  range and every donor is in the block.

The base side comes from the 1st-99th percentile range of each coordinate,
so a few far outliers add levels instead of coarsening the grid for all
rows.  Each level copies a recipient a constant number of times; work per
recipient grows with the local density of donors, never with the table size,
and no pair outside neighbouring cells is ever formed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize


def _candidates(recip: DataFrame, donors: DataFrame, shared: Sequence[str], n_coords: int,
                cell: float, id_col: str, target: str) -> DataFrame:
    """Candidate (recipient, donor, value, distance) rows from the block of cells around
    each recipient."""
    scale = math.sqrt(n_coords / len(shared))
    r = recip.select(F.col(id_col).alias("_rid"),
                     *[F.col(c).alias(f"_r_{c}") for c in shared])
    offsets = list(itertools.product((-1, 0, 1), repeat=len(shared)))
    r = r.withColumn("_o", F.explode(F.array(*[F.array(*[F.lit(x) for x in o]) for o in offsets])))
    for i, c in enumerate(shared):
        r = r.withColumn(f"_g_{c}", F.floor(F.col(f"_r_{c}") / cell).cast("long") + F.col("_o")[i])
    d = donors.select(F.col(id_col).alias("_did"), F.col(target).alias("_val"),
                      *[F.col(c).alias(f"_d_{c}") for c in shared])
    for c in shared:
        d = d.withColumn(f"_g_{c}", F.floor(F.col(f"_d_{c}") / cell).cast("long"))
    j = r.join(d, [f"_g_{c}" for c in shared])
    sq = sum((F.col(f"_r_{c}") - F.col(f"_d_{c}")) * (F.col(f"_r_{c}") - F.col(f"_d_{c}"))
             for c in shared)
    return j.select("_rid", "_did", "_val", (F.lit(scale) * F.sqrt(sq)).alias("_dist"))


def _knows(all_of: Sequence[str], known: Sequence[str]) -> Column:
    """Whether exactly the ``known`` ones among the columns ``all_of`` are not null."""
    return reduce(and_, (F.col(c).isNotNull() if c in known else F.col(c).isNull() for c in all_of))


def _subsets(columns: Sequence[str]) -> list[tuple[str, ...]]:
    return [s for size in range(len(columns), 0, -1) for s in itertools.combinations(columns, size)]


def knn_fill_values(df: DataFrame, id_col: str, coords: Sequence[str], k: int = 5,
                    per_cell: float = 32.0, donor_rows: DataFrame | None = None) -> DataFrame:
    """``(id_col, target, fill)`` for every null whose row shares a coordinate with a donor.

    Donors are the rows of ``df``, or those of ``donor_rows`` (with the same columns) if it is given.
    Each level searches the unsettled recipients of all targets at once, so the
    number of Spark jobs grows with the number of levels, not the number of
    coordinates: one checkpoint of the settled rows and one small count per
    level.
    """
    n = len(coords)
    groups = [(t, known) for t in coords for known in _subsets([c for c in coords if c != t])]
    donors = {(t, known, shared): F.col(t).isNotNull() & _knows(known, shared)
              for t, known in groups for shared in _subsets(known)}
    recipients = [F.count_if(_knows(coords, known)) for _, known in groups]
    fitting = [F.count_if(fits) for fits in donors.values()]
    if donor_rows is None:
        donor_rows = everything = df
        counts = df.agg(*recipients, *fitting).first()
    else:
        everything = df.select(*coords).unionAll(donor_rows.select(*coords))
        counts = (*df.agg(*recipients).first(), *donor_rows.agg(*fitting).first())
    left = {g: c for g, c in zip(groups, counts) if c}
    n_donors = dict(zip(donors, counts[len(groups):]))
    ranges = everything.agg(*[F.array(F.min(c), F.max(c)).alias(c) for c in coords],
                    *[F.percentile_approx(c, [0.01, 0.99], 10_000).alias(f"{c}_most") for c in coords]).first()

    def cells(shared: Sequence[str], donors_there: int) -> tuple[float, int]:
        """First cell side, and the level at which a cell spans everything."""
        full = max(ranges[c][1] - ranges[c][0] for c in shared)
        floor = max(full, 1.0) * 1e-9
        area = math.prod(max(ranges[f"{c}_most"][1] - ranges[f"{c}_most"][0], floor) for c in shared)
        base = max((area * per_cell / donors_there) ** (1.0 / len(shared)), floor)
        return base, 0 if full <= base else math.ceil(math.log2(full / base))

    classes = {g: [(shared, donor_rows.filter(donors[*g, shared]), *cells(shared, n_donors[*g, shared]))
                   for shared in _subsets(g[1]) if n_donors[*g, shared]] for g in left}
    pending = {g: df.filter(_knows(coords, g[1])).select(id_col, *g[1]) for g in left if classes[g]}

    done, level = [], 0
    while pending:
        found, bound, last = [], F.lit(None).cast("double"), []
        for g, rows in pending.items():
            number, open_ = groups.index(g), []
            for shared, there, base, top in classes[g]:
                cell = base * 2 ** min(level, top)
                found.append(_candidates(rows, there, shared, n, cell, id_col, g[0])
                             .withColumn("_group", F.lit(number)))
                if level < top:
                    open_.append(math.sqrt(n / len(shared)) * cell)
            if open_:
                bound = F.when(F.col("_group") == number, F.lit(min(open_))).otherwise(bound)
            else:
                last.append(number)
        w = Window.partitionBy("_group", "_rid").orderBy("_dist", "_did")
        nearest = reduce(DataFrame.unionByName, found).withColumn("_rn", F.row_number().over(w)) \
            .filter(F.col("_rn") <= k).groupBy("_group", "_rid") \
            .agg(F.avg("_val").alias("fill"), F.count("*").alias("_n"), F.max("_dist").alias("_kth"))
        settled = nearest.filter(((F.col("_n") >= k) & (F.col("_kth") < bound)) | F.col("_group").isin(last)) \
            .select(F.col("_rid").alias(id_col), "_group", "fill").checkpoint(eager=True)
        done.append(settled)
        got = {r["_group"]: r["count"] for r in settled.groupBy("_group").count().collect()}
        for g in list(pending):
            number = groups.index(g)
            left[g] -= got.get(number, 0)
            if number in last or left[g] <= 0:
                del pending[g]
            else:
                pending[g] = pending[g].join(settled.filter(F.col("_group") == number).select(id_col),
                                             id_col, "left_anti")
        level += 1

    if not done:
        return df.select(id_col, F.lit("").alias("target"), F.lit(0.0).alias("fill")).limit(0)
    target = F.array(*[F.lit(t) for t, _ in groups])[F.col("_group")]
    return reduce(DataFrame.unionByName, done).select(id_col, target.alias("target"), "fill")


def knn_impute(df: DataFrame, id_col: str, coords: Sequence[str], k: int = 5) -> DataFrame:
    """``df`` with every null of ``coords`` filled from its k nearest donors.

    A value whose row shares no coordinate with any donor gets the column mean.
    """
    means = df.agg(*[F.avg(c).alias(c) for c in coords]).first()
    fills = knn_fill_values(df, id_col, coords, k)
    wide = fills.groupBy(id_col).pivot("target", list(coords)).agg(F.first("fill"))
    wide = wide.select(id_col, *[F.col(c).alias(f"_fill_{c}") for c in coords])
    out = df.join(wide, id_col, "left")
    return out.select(*[F.coalesce(F.col(c), F.col(f"_fill_{c}"), F.lit(means[c])).alias(c) if c in coords
                        else F.col(c) for c in df.columns])


class NearestRowsImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls with the mean of the ``k`` nearest rows it was fitted on.

    The fitted rows stay with the model, so it fills rows it never saw, and only from those.  ``idCol``
    breaks ties in distance.
    """

    idCol = Param(Params._dummy(), "idCol", "unique id of the fitted rows", TypeConverters.toString)
    k = Param(Params._dummy(), "k", "rows that a fill is the mean of", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCols=None, idCol=None, k=5):
        super().__init__()
        self._setDefault(k=5)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame):
        columns = self.getInputCols()
        known = dataset.select(F.col(self.getOrDefault("idCol")).alias("id"), *[F.col(c).cast("double") for c in columns]) \
            .where(F.coalesce(*columns).isNotNull())
        model = NearestRowsModel(inputCols=columns, k=self.getOrDefault("k"))
        model.donors = materialize(known)
        return model


class _DonorWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.donors.write.parquet(f"{path}/donors")


class _DonorReader(DefaultParamsReader):
    def load(self, path: str):
        model = super().load(path)
        model.donors = self.sparkSession.read.parquet(f"{path}/donors")
        return model


class NearestRowsModel(Model, HasInputCols, MLWritable, MLReadable):
    """Fills the nulls of its columns from ``donors``; saved together with them.

    ``transform`` searches at once, in jobs of its own, and only for combinations of known values that
    differ.  A row that shares no value with any donor gets the donors' mean.
    """

    k = Param(Params._dummy(), "k", "rows that a fill is the mean of", TypeConverters.toInt)
    donors: DataFrame

    @keyword_only
    def __init__(self, *, inputCols=None, k=5):
        super().__init__()
        self._setDefault(k=5)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def write(self) -> DefaultParamsWriter:
        return _DonorWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _DonorReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        # the values as text name a combination exactly; rows without nulls have names that no fill has
        name = F.concat_ws("|", *[F.coalesce((F.col(c) + 0.0).cast("string"), F.lit("")) for c in columns])
        gaps = materialize(dataset.select(*[F.col(c).cast("double") for c in columns])
                           .where(reduce(or_, (F.col(c).isNull() for c in columns))).distinct().withColumn("id", name))
        fills = knn_fill_values(gaps, "id", columns, self.getOrDefault("k"), donor_rows=self.donors) \
            .groupBy("id").pivot("target", columns).agg(F.first("fill")) \
            .select(F.col("id").alias("_gap"), *[F.col(c).alias(f"_fill_{c}") for c in columns])
        means = self.donors.agg(*[F.avg(c).alias(c) for c in columns]).first()
        typed = dataset.withColumns({c: F.col(c).cast("double") for c in columns}).withColumn("_gap", name)
        return typed.join(fills, "_gap", "left") \
            .withColumns({c: F.coalesce(F.col(c), F.col(f"_fill_{c}"), F.lit(means[c])) for c in columns}) \
            .select(*dataset.columns)
