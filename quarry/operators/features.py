"""Feature preprocessing as ``pyspark.ml`` stages.

Each estimator's ``fit`` is one distributed aggregation that keeps small
statistics (means, deviations, percentiles, vocabularies); the fitted model's
``transform`` is plain column expressions, so scoring stays inside whole-stage
codegen.  Fitted values live in ``Params``, so ``DefaultParamsWritable`` saves
them and a saved ``Pipeline`` reloads with identical output.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.percentiles import exact_percentiles


def _nan_to_none(xs):
    return [None if (x is None or (isinstance(x, float) and math.isnan(x))) else x for x in xs]


def _none_to_nan(xs):
    return [float("nan") if x is None else float(x) for x in xs]


class _ColumnsStage(Params):
    @keyword_only
    def _init_cols(self, **kwargs):
        self._set(**{k: v for k, v in kwargs.items() if v is not None})

    def _pairs(self):
        ins = self.getInputCols()
        outs = self.getOrDefault("outputCols") if self.isDefined("outputCols") else ins
        return list(zip(ins, outs))


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    return df.withColumns(exprs)


# ----------------------------------------------------------- standard scaling


class PopulationStandardScaler(Estimator, HasInputCols, HasOutputCols, _ColumnsStage,
                               DefaultParamsReadable, DefaultParamsWritable):
    """``(x - mean) / population std``; null where the deviation is 0.

    Spark's own ``StandardScaler`` divides by the sample deviation and works
    on vectors; this one keeps the population form and plain columns.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame):
        pairs = self._pairs()
        row = dataset.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, (c, _) in enumerate(pairs)],
                          *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}")
                            for i, (c, _) in enumerate(pairs)]).first()
        model = PopulationStandardScalerModel(
            inputCols=[c for c, _ in pairs], outputCols=[o for _, o in pairs],
            means=_none_to_nan([row[f"m{i}"] for i in range(len(pairs))]),
            stds=_none_to_nan([row[f"s{i}"] for i in range(len(pairs))]))
        return model


class PopulationStandardScalerModel(Model, HasInputCols, HasOutputCols, _ColumnsStage,
                                    DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population deviations", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        means = _nan_to_none(self.getOrDefault("means"))
        stds = _nan_to_none(self.getOrDefault("stds"))
        exprs = {}
        for (c, o), m, s in zip(self._pairs(), means, stds):
            if m is None or not s:
                exprs[o] = F.lit(None).cast("double")
            else:
                exprs[o] = (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        return _replace(dataset, exprs)


# ------------------------------------------------------------- robust scaling


class ExactRobustScaler(Estimator, HasInputCols, HasOutputCols, _ColumnsStage,
                        DefaultParamsReadable, DefaultParamsWritable):
    """``(x - median) / (q75 - q25)`` with exact percentiles; null when the range is 0.

    Spark's ``RobustScaler`` uses approximate quantiles.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame):
        long = dataset.select(F.posexplode(F.array(*[F.col(c).cast("double") for c, _ in self._pairs()])))
        found = {r["pos"]: r for r in exact_percentiles(long, "col", [0.25, 0.5, 0.75], ["pos"]).collect()}
        lo, med, hi = ([found[i][p] if i in found else None for i in range(len(self._pairs()))]
                       for p in ("p0", "p1", "p2"))
        return ExactRobustScalerModel(inputCols=[c for c, _ in self._pairs()],
                                      outputCols=[o for _, o in self._pairs()],
                                      medians=_none_to_nan(med), q25=_none_to_nan(lo),
                                      q75=_none_to_nan(hi))


class ExactRobustScalerModel(Model, HasInputCols, HasOutputCols, _ColumnsStage,
                             DefaultParamsReadable, DefaultParamsWritable):
    medians = Param(Params._dummy(), "medians", "fitted medians", TypeConverters.toListFloat)
    q25 = Param(Params._dummy(), "q25", "fitted first quartiles", TypeConverters.toListFloat)
    q75 = Param(Params._dummy(), "q75", "fitted third quartiles", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, medians=None, q25=None, q75=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {}
        for (c, o), m, a, b in zip(self._pairs(), _nan_to_none(self.getOrDefault("medians")),
                                   _nan_to_none(self.getOrDefault("q25")),
                                   _nan_to_none(self.getOrDefault("q75"))):
            if m is None or b - a == 0:
                exprs[o] = F.lit(None).cast("double")
            else:
                exprs[o] = (F.col(c).cast("double") - F.lit(m)) / F.lit(b - a)
        return _replace(dataset, exprs)


# ------------------------------------------------------------ min-max scaling


class ClippedMinMaxScaler(Estimator, HasInputCols, HasOutputCols, _ColumnsStage,
                          DefaultParamsReadable, DefaultParamsWritable):
    """``(x - min) / (max - min)`` clipped to [0, 1]; 0 when max = min.

    Spark's ``MinMaxScaler`` does not clip values outside the fitted range.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame):
        pairs = self._pairs()
        row = dataset.agg(*[F.min(F.col(c).cast("double")).alias(f"a{i}") for i, (c, _) in enumerate(pairs)],
                          *[F.max(F.col(c).cast("double")).alias(f"b{i}")
                            for i, (c, _) in enumerate(pairs)]).first()
        return ClippedMinMaxScalerModel(
            inputCols=[c for c, _ in pairs], outputCols=[o for _, o in pairs],
            mins=_none_to_nan([row[f"a{i}"] for i in range(len(pairs))]),
            maxs=_none_to_nan([row[f"b{i}"] for i in range(len(pairs))]))


class ClippedMinMaxScalerModel(Model, HasInputCols, HasOutputCols, _ColumnsStage,
                               DefaultParamsReadable, DefaultParamsWritable):
    mins = Param(Params._dummy(), "mins", "fitted minima", TypeConverters.toListFloat)
    maxs = Param(Params._dummy(), "maxs", "fitted maxima", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, mins=None, maxs=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {}
        for (c, o), a, b in zip(self._pairs(), _nan_to_none(self.getOrDefault("mins")),
                                _nan_to_none(self.getOrDefault("maxs"))):
            x = F.col(c).cast("double")
            if a is None:
                exprs[o] = F.lit(None).cast("double")
            elif b == a:
                exprs[o] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                exprs[o] = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (x - F.lit(a)) / F.lit(b - a)))
        return _replace(dataset, exprs)


# ------------------------------------------------------------- one-hot coding


def dummy_name(column: str, value: str) -> str:
    """``<column>_<VALUE>``: the value upper-cased, non-alphanumerics as ``_``."""
    return f"{column}_{re.sub(r'[^0-9A-Za-z]', '_', value.upper())}"


class VocabularyOneHotEncoder(Estimator, HasInputCols, _ColumnsStage,
                              DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 int column per fitted category, none dropped.

    The vocabulary is every distinct non-null value of each column, in
    ascending order.  A value outside it (or null) gives zeros in every
    column of its group.  ``dropFirst`` drops each column's first value, for
    dummy coding against a reference level.
    """

    dropFirst = Param(Params._dummy(), "dropFirst", "drop the first value of each column",
                      TypeConverters.toBoolean)
    dropInput = Param(Params._dummy(), "dropInput", "drop the input columns",
                      TypeConverters.toBoolean)
    vectorCol = Param(Params._dummy(), "vectorCol", "also gather the dummies in this vector column",
                      TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, dropFirst=False, dropInput=True, vectorCol=None):
        super().__init__()
        self._setDefault(dropFirst=False, dropInput=True)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame):
        cols = self.getInputCols()
        long = dataset.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
            [], cols, "c", "v").filter(F.col("v").isNotNull()).distinct()
        vocab = {c: [] for c in cols}
        for r in long.orderBy("c", "v").collect():
            vocab[r["c"]].append(r["v"])
        if self.getOrDefault("dropFirst"):
            vocab = {c: v[1:] for c, v in vocab.items()}
        model = VocabularyOneHotModel(inputCols=cols, vocabulary=json.dumps(vocab),
                                      dropInput=self.getOrDefault("dropInput"))
        if self.isDefined("vectorCol"):
            model._set(vectorCol=self.getOrDefault("vectorCol"))
        return model


class VocabularyOneHotModel(Model, HasInputCols, _ColumnsStage,
                            DefaultParamsReadable, DefaultParamsWritable):
    vocabulary = Param(Params._dummy(), "vocabulary", "JSON map of column to values",
                       TypeConverters.toString)
    dropInput = Param(Params._dummy(), "dropInput", "drop the input columns",
                      TypeConverters.toBoolean)
    vectorCol = Param(Params._dummy(), "vectorCol", "also gather the dummies in this vector column",
                      TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, vocabulary=None, dropInput=True, vectorCol=None):
        super().__init__()
        self._setDefault(dropInput=True)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def vocab(self) -> dict[str, list[str]]:
        return json.loads(self.getOrDefault("vocabulary"))

    def output_columns(self) -> list[str]:
        names, seen = [], set()
        for c, values in self.vocab().items():
            for v in values:
                n = dummy_name(c, v)
                while n in seen:
                    n += "_"
                seen.add(n)
                names.append(n)
        return names

    def _transform(self, dataset: DataFrame) -> DataFrame:
        exprs = {}
        names = iter(self.output_columns())
        for c, values in self.vocab().items():
            for v in values:
                exprs[next(names)] = F.coalesce(
                    (F.col(c).cast("string") == F.lit(v)).cast("int"), F.lit(0))
        out = _replace(dataset, exprs)
        if self.isDefined("vectorCol"):
            from pyspark.ml.feature import VectorAssembler

            out = VectorAssembler(inputCols=self.output_columns(),
                                  outputCol=self.getOrDefault("vectorCol")).transform(out)
        if self.getOrDefault("dropInput"):
            out = out.drop(*self.vocab().keys())
        return out


# ------------------------------------------------------- ordinal and labels


class OrdinalEncoder(Transformer, HasInputCols, HasOutputCols, _ColumnsStage,
                     DefaultParamsReadable, DefaultParamsWritable):
    """Position of each value in a caller-given order, from 0; null otherwise."""

    categories = Param(Params._dummy(), "categories", "JSON list of value lists, one per column",
                       TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, categories=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cats = json.loads(self.getOrDefault("categories"))
        exprs = {}
        for (c, o), order in zip(self._pairs(), cats):
            pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(c))
            exprs[o] = F.when(pos > 0, pos - 1).cast("int")
        return _replace(dataset, exprs)


def ordinal_code(column: str, order: Sequence[str]) -> Column:
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(column))
    return F.when(pos > 0, pos - 1).cast("int")


class LabelEncoder(Transformer, HasInputCols, HasOutputCols, _ColumnsStage,
                   DefaultParamsReadable, DefaultParamsWritable):
    """1 where the value equals the positive class exactly, else 0."""

    positive = Param(Params._dummy(), "positive", "the positive class", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, positive="yes"):
        super().__init__()
        self._setDefault(positive="yes")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        pos = self.getOrDefault("positive")
        return _replace(dataset, {o: F.coalesce((F.col(c) == F.lit(pos)).cast("int"), F.lit(0))
                                  for c, o in self._pairs()})


# ----------------------------------------------------------------- imputers


class ModeImputer(Estimator, HasInputCols, HasOutputCols, _ColumnsStage,
                  DefaultParamsReadable, DefaultParamsWritable):
    """Fills nulls with the most frequent value; ties go to the smallest value.

    Spark's ``Imputer`` accepts numbers only.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _fit(self, dataset: DataFrame):
        modes = []
        for c, _ in self._pairs():
            top = (dataset.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.desc("n"), F.asc(c)).first())
            modes.append(None if top is None else top[0])
        return ModeImputerModel(inputCols=[c for c, _ in self._pairs()],
                                outputCols=[o for _, o in self._pairs()], modes=json.dumps(modes))


class ModeImputerModel(Model, HasInputCols, HasOutputCols, _ColumnsStage,
                       DefaultParamsReadable, DefaultParamsWritable):
    modes = Param(Params._dummy(), "modes", "JSON list of fitted modes", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, modes=None):
        super().__init__()
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        modes = json.loads(self.getOrDefault("modes"))
        return _replace(dataset, {o: F.coalesce(F.col(c), F.lit(m))
                                  for (c, o), m in zip(self._pairs(), modes)})
