"""Bank telemarketing jobs: profiling, binning, scaling, encoding and splitting
the call table (the label ``y`` says whether the client subscribed)."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.random import duckdb_uniform
from quarry.operators import features as fe
from quarry.operators import profiling as pf
from quarry.operators.sampling import stratified_split
from quarry.session import fresh_dir
from quarry.sources.tables import collapse_repeats, read_table

# Columns of the call table, as delivered.
NUMERIC = ["call_id", "age", "balance", "day", "duration", "campaign", "pdays", "previous"]
CATEGORICAL = ["job", "marital", "education", "default", "housing", "loan", "contact", "month",
               "poutcome", "y"]
# Numeric model inputs (everything numeric but the record id).
MEASURES = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
# Columns the standard scaler is fitted on.
SCALED = ["age", "balance", "duration", "campaign", "pdays", "previous"]
# Categorical model inputs: every string column but the label.
CATEGORIES = [c for c in CATEGORICAL if c != "y"]
# Default age bucket edges and labels.
AGE_EDGES = [30, 40, 50, 60]
AGE_LABELS = ["to_30", "to_40", "to_50", "to_60", "over_60"]
# Months of the first half-year, on which the min-max scaler is fitted.
FIRST_HALF = ["jan", "feb", "mar", "apr", "may", "jun"]
SEED = 42


def calls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bank_calls")


def distinct_calls(spark: SparkSession, root: str) -> DataFrame:
    """One row per call: rows with equal ``call_id`` are delivered copies."""
    return collapse_repeats(calls(spark, root), ["call_id"])


def bank_profile_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, nulls, mean, sample std, min and max of every column."""
    return pf.describe(calls(spark, root))


def bank_frequency_table(spark: SparkSession, root: str) -> DataFrame:
    """Per categorical column: each value's count and share, and the distinct count."""
    return pf.frequency_table(calls(spark, root), CATEGORIES)


def bank_target_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Share of subscribers and non-subscribers within each category."""
    return pf.target_breakdown(calls(spark, root), "y", CATEGORIES, ("yes", "no"))


def bank_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Calls by job and outcome."""
    return pf.crosstab(calls(spark, root), "job", "y", ["yes", "no"])


def bank_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric measures."""
    return pf.correlation(distinct_calls(spark, root), MEASURES)


def bank_age_buckets(spark: SparkSession, root: str, edges=AGE_EDGES,
                     labels=AGE_LABELS) -> DataFrame:
    """Calls with ``age`` replaced by its bucket label."""
    c = calls(spark, root)
    cols = [pf.bucket_label(F.col("age"), edges, labels).alias("age_bucket") if x == "age"
            else F.col(x) for x in c.columns]
    return c.select(*cols)


def bank_pdays_bins(spark: SparkSession, root: str) -> DataFrame:
    """Equal-width bins of days since the previous campaign, with a NEVER bin."""
    return pf.equal_width_bins(calls(spark, root), "pdays", 20, "NEVER")


def bank_standard_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Measures scaled to zero mean and unit population deviation."""
    d = distinct_calls(spark, root)
    model = fe.PopulationStandardScaler(inputCols=SCALED,
                                        outputCols=[f"{c}_scaled" for c in SCALED]).fit(d)
    return model.transform(d).select("call_id", *[f"{c}_scaled" for c in SCALED])


def bank_robust_scaler(spark: SparkSession, root: str) -> DataFrame:
    """Balance and duration scaled by median and interquartile range."""
    d = distinct_calls(spark, root)
    cols = ["balance", "duration"]
    model = fe.ExactRobustScaler(inputCols=cols, outputCols=[f"{c}_scaled" for c in cols]).fit(d)
    return model.transform(d).select("call_id", *[f"{c}_scaled" for c in cols])


def bank_minmax_clip(spark: SparkSession, root: str) -> DataFrame:
    """Duration and balance min-max scaled on first-half-year calls, clipped to [0, 1]."""
    d = distinct_calls(spark, root)
    cols = ["duration", "balance"]
    model = fe.ClippedMinMaxScaler(inputCols=cols, outputCols=[f"{c}_scaled" for c in cols]).fit(
        d.filter(F.col("month").isin(FIRST_HALF)))
    return model.transform(d).select("call_id", *[f"{c}_scaled" for c in cols])


def bank_one_hot(spark: SparkSession, root: str) -> DataFrame:
    """One 0/1 column per value of job, marital and education."""
    d = distinct_calls(spark, root)
    model = fe.VocabularyOneHotEncoder(inputCols=["job", "marital", "education"]).fit(d)
    return model.transform(d.select("call_id", "job", "marital", "education"))


def bank_label_encode(spark: SparkSession, root: str) -> DataFrame:
    """The subscription label as 1 (``yes``) or 0."""
    enc = fe.LabelEncoder(inputCols=["y"], outputCols=["label"], positive="yes")
    return enc.transform(calls(spark, root)).select("call_id", "label")


def bank_stratified_split(spark: SparkSession, root: str, test_share: float = 0.25,
                          seed: int = SEED) -> DataFrame:
    """Train and test sets with equal outcome shares, exactly round(share * n) per outcome."""
    d = distinct_calls(spark, root).select("call_id", "y")
    return stratified_split(d, "y", ["call_id"], test_share, seed)


def preprocessing_pipeline() -> Pipeline:
    """Scale the measures, one-hot the categories, encode the label, assemble ``features``.

    The feature order is the scaled measures, then every dummy column in
    vocabulary order; it is fixed when the pipeline is fitted.
    """
    from pyspark.ml.feature import VectorAssembler

    return Pipeline(stages=[
        fe.PopulationStandardScaler(inputCols=MEASURES, outputCols=[f"{c}_scaled" for c in MEASURES]),
        fe.VocabularyOneHotEncoder(inputCols=CATEGORIES, vectorCol="category_vector"),
        fe.LabelEncoder(inputCols=["y"], outputCols=["label"], positive="yes"),
        VectorAssembler(inputCols=[f"{c}_scaled" for c in MEASURES] + ["category_vector"],
                        outputCol="features", handleInvalid="keep"),
    ])


def bank_preprocess_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Fit the preprocessing pipeline, save and reload it, and check the reload agrees.

    Raises if any row's features differ between the fitted and the reloaded
    pipeline; returns the reloaded pipeline's features per call.
    """
    from pyspark.ml.functions import vector_to_array

    d = distinct_calls(spark, root)
    fitted = preprocessing_pipeline().fit(d)
    path = fresh_dir(spark, "models", "bank_preprocessing")
    fitted.save(path)
    loaded = PipelineModel.load(path)
    a = fitted.transform(d).select("call_id", vector_to_array("features").alias("fa"))
    b = loaded.transform(d).select("call_id", vector_to_array("features").alias("features"),
                                   F.col("label").cast("int").alias("label"))
    diff = a.join(b, "call_id", "full").filter(
        ~F.coalesce(F.col("fa") == F.col("features"), F.lit(False))).count()
    if diff:
        raise AssertionError(f"reloaded pipeline changed the features of {diff} calls")
    return b


# ----------------------------------------------- the same results stated in SQL


def _summary_sql() -> str:
    parts = []
    for c in NUMERIC:
        q = f'"{c}"'
        parts.append(
            f"SELECT '{c}' AS \"column\", 'numeric' AS role, count({q}) AS count, "
            f"count(*) - count({q}) AS n_null, avg({q}::DOUBLE) AS mean, "
            f"stddev_samp({q}::DOUBLE) AS std, min({q})::DOUBLE AS min, max({q})::DOUBLE AS max, "
            f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM bank_calls")
    for c in CATEGORICAL:
        q = f'"{c}"'
        parts.append(
            f"SELECT '{c}', 'categorical', count({q}), count(*) - count({q}), NULL::DOUBLE, "
            f"NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, min({q}), max({q}) FROM bank_calls")
    return "\nUNION ALL\n".join(parts)


BANK_COLUMN_SUMMARY_SQL = _summary_sql()

_LONG_CATEGORIES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", \"{c}\" AS value, y FROM bank_calls" for c in CATEGORIES)

CATEGORY_FREQUENCY_SQL = f"""
WITH l AS ({_LONG_CATEGORIES}),
c AS (SELECT "column", value, count(*) AS n FROM l GROUP BY "column", value)
SELECT "column", value, n, 100.0 * n / sum(n) OVER (PARTITION BY "column") AS pct,
       count(value) OVER (PARTITION BY "column") AS n_distinct
FROM c
"""

CATEGORY_OUTCOME_SHARES_SQL = f"""
WITH l AS ({_LONG_CATEGORIES})
SELECT "column", value, 100.0 * count(*) FILTER (WHERE y = 'yes') / count(*) AS pct_yes,
       100.0 * count(*) FILTER (WHERE y = 'no') / count(*) AS pct_no
FROM l GROUP BY "column", value
"""

JOB_OUTCOME_COUNTS_SQL = """
SELECT job, count(*) FILTER (WHERE y = 'yes') AS n_yes, count(*) FILTER (WHERE y = 'no') AS n_no
FROM bank_calls GROUP BY job
"""


def _correlation_sql() -> str:
    rows = []
    for a in MEASURES:
        for b in MEASURES:
            if a == b:
                v = f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END"
            else:
                v = (f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN "
                     f"covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END")
            rows.append(f"SELECT '{a}' AS column_a, '{b}' AS column_b, {v} AS corr FROM d")
    return "WITH d AS (SELECT DISTINCT * FROM bank_calls)\n" + "\nUNION ALL\n".join(rows)


MEASURE_CORRELATION_SQL = _correlation_sql()


def _age_bucket_sql() -> str:
    cases = " ".join(f"WHEN age <= {e} THEN '{lab}'" for e, lab in zip(AGE_EDGES, AGE_LABELS))
    cols = ", ".join(f'"{c}"' if c != "age" else
                     f"CASE {cases} WHEN age IS NOT NULL THEN '{AGE_LABELS[-1]}' END AS age_bucket"
                     for c in ["call_id", "age", "job", "marital", "education", "default",
                               "balance", "housing", "loan", "contact", "day", "month", "duration",
                               "campaign", "pdays", "previous", "poutcome", "y"])
    return f"SELECT {cols} FROM bank_calls"


AGE_BUCKET_SQL = _age_bucket_sql()

PDAYS_BIN_COUNTS_SQL = """
WITH s AS (SELECT min(pdays) AS lo, max(pdays) AS hi FROM bank_calls WHERE pdays > 0),
p AS (SELECT greatest(1, round((hi - lo) / 20.0))::BIGINT AS step, hi FROM s),
b AS (SELECT unnest(range(greatest(1, ceil((hi - 1) / step::DOUBLE))::BIGINT)) AS idx, step FROM p),
l AS (SELECT idx, CAST(1 + idx * step AS VARCHAR) || '-' || CAST(1 + (idx + 1) * step AS VARCHAR)
             AS label FROM b UNION ALL SELECT -1, 'NEVER'),
v AS (SELECT CASE WHEN pdays <= 0 THEN -1
                  ELSE greatest(0, ceil((pdays - 1) / step::DOUBLE) - 1) END AS idx
      FROM bank_calls, p)
SELECT label, coalesce(n, 0) AS n
FROM l LEFT JOIN (SELECT idx, count(*) AS n FROM v GROUP BY idx) c USING (idx)
"""

_DISTINCT_CALLS = "SELECT DISTINCT * FROM bank_calls"

STANDARD_SCORES_SQL = f"""
WITH d AS ({_DISTINCT_CALLS})
SELECT call_id, {", ".join(
    f"(({c} - avg({c}) OVER ()) / nullif(stddev_pop({c}) OVER (), 0)) AS {c}_scaled" for c in SCALED)}
FROM d
"""

ROBUST_SCORES_SQL = f"""
WITH d AS ({_DISTINCT_CALLS}),
q AS (SELECT {", ".join(
    f"quantile_cont({c}, 0.25) AS {c}_a, quantile_cont({c}, 0.5) AS {c}_m, "
    f"quantile_cont({c}, 0.75) AS {c}_b" for c in ["balance", "duration"])} FROM d)
SELECT call_id, {", ".join(
    f"({c} - {c}_m) / nullif({c}_b - {c}_a, 0) AS {c}_scaled" for c in ["balance", "duration"])}
FROM d, q
"""

CLIPPED_MINMAX_SQL = f"""
WITH d AS ({_DISTINCT_CALLS}),
f AS (SELECT min(duration) AS da, max(duration) AS db, min(balance) AS ba, max(balance) AS bb
      FROM d WHERE month IN ({", ".join(f"'{m}'" for m in FIRST_HALF)}))
SELECT call_id,
       CASE WHEN db = da THEN 0.0 ELSE least(1.0, greatest(0.0, (duration - da) / (db - da))) END
         AS duration_scaled,
       CASE WHEN bb = ba THEN 0.0 ELSE least(1.0, greatest(0.0, (balance - ba) / (bb - ba))) END
         AS balance_scaled
FROM d, f
"""

LABEL_CODES_SQL = """
SELECT call_id, CASE WHEN y = 'yes' THEN 1 ELSE 0 END AS label FROM bank_calls
"""

STRATIFIED_SPLIT_SQL = f"""
WITH d AS (SELECT DISTINCT call_id, y FROM bank_calls),
r AS (SELECT call_id, y,
             row_number() OVER (PARTITION BY y ORDER BY {duckdb_uniform(SEED, 'y', 'call_id')},
                                call_id) AS rn,
             count(*) OVER (PARTITION BY y) AS n
      FROM d)
SELECT call_id, y, CASE WHEN rn <= round(0.25 * n) THEN 'test' ELSE 'train' END AS split FROM r
"""
