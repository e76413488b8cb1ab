import pandas as pd
import pytest
from helpers import check_against_sql, duck
from pyspark.sql import functions as F

from quarry.operators import profiling as pf
from quarry.plans import bank as b


@pytest.mark.parametrize("query,sql,keys", [
    (b.bank_profile_describe, b.BANK_COLUMN_SUMMARY_SQL, 1),
    (b.bank_frequency_table, b.CATEGORY_FREQUENCY_SQL, 2),
    (b.bank_target_breakdown, b.CATEGORY_OUTCOME_SHARES_SQL, 2),
    (b.bank_crosstab, b.JOB_OUTCOME_COUNTS_SQL, 1),
    (b.bank_correlation, b.MEASURE_CORRELATION_SQL, 2),
    (b.bank_age_buckets, b.AGE_BUCKET_SQL, None),
    (b.bank_pdays_bins, b.PDAYS_BIN_COUNTS_SQL, 1),
    (b.bank_standard_scaler, b.STANDARD_SCORES_SQL, 1),
    (b.bank_robust_scaler, b.ROBUST_SCORES_SQL, 1),
    (b.bank_minmax_clip, b.CLIPPED_MINMAX_SQL, 1),
    (b.bank_label_encode, b.LABEL_CODES_SQL, None),
    (b.bank_stratified_split, b.STRATIFIED_SPLIT_SQL, 1),
])
def test_against_sql(spark, sf01, query, sql, keys):
    check_against_sql(spark, sf01, query, sql, keys, tol=1e-9)


def test_odd_tables(spark, odd):
    for q in (b.bank_profile_describe, b.bank_frequency_table, b.bank_correlation,
              b.bank_pdays_bins, b.bank_stratified_split):
        q(spark, odd).collect()


def test_one_hot_matches_pandas(spark, sf01):
    got = b.bank_one_hot(spark, sf01).toPandas().sort_values("call_id").reset_index(drop=True)
    d = pd.DataFrame(duck(sf01, "SELECT DISTINCT call_id, job, marital, education FROM bank_calls"),
                     columns=["call_id", "job", "marital", "education"])
    want = pd.get_dummies(d, columns=["job", "marital", "education"], dtype=int)
    want.columns = [c if c == "call_id" else
                    c.split("_", 1)[0] + "_" + "".join(ch if ch.isalnum() else "_"
                                                       for ch in c.split("_", 1)[1].upper())
                    for c in want.columns]
    want = want.sort_values("call_id").reset_index(drop=True)
    assert sorted(got.columns) == sorted(want.columns)
    pd.testing.assert_frame_equal(got[want.columns], want, check_dtype=False)
    for c in ("job", "marital", "education"):
        assert (got[[x for x in got.columns if x.startswith(c + "_")]].sum(axis=1) == 1).all()


def test_one_hot_unseen_value_gives_zeros(spark):
    from quarry.operators.features import VocabularyOneHotEncoder

    train = spark.createDataFrame([("a",), ("b",)], "c string")
    model = VocabularyOneHotEncoder(inputCols=["c"]).fit(train)
    out = model.transform(spark.createDataFrame([("z",), (None,), ("b",)], "c string")).collect()
    assert [tuple(r) for r in out] == [(0, 0), (0, 0), (0, 1)]


def test_bucket_edges(spark):
    df = spark.createDataFrame([(0,), (10,), (11,), (None,)], "v int")
    got = df.select(pf.bucket_label(F.col("v"), [0, 10], ["a", "b", "c"])).collect()
    assert [r[0] for r in got] == ["a", "b", "c", None]


def test_stratified_split_is_exact_and_layout_free(spark, sf01):
    s1 = b.bank_stratified_split(spark, sf01)
    counts = {(r["y"], r["split"]): r["count"] for r in s1.groupBy("y", "split").count().collect()}
    for y in {k[0] for k in counts}:
        n = counts.get((y, "test"), 0) + counts.get((y, "train"), 0)
        assert counts.get((y, "test"), 0) == int(0.25 * n + 0.5)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        s2 = b.bank_stratified_split(spark, sf01)
        assert sorted(s1.collect()) == sorted(s2.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_preprocess_roundtrip(spark, sf01):
    out = b.bank_preprocess_roundtrip(spark, sf01)
    rows = out.collect()
    n = duck(sf01, "SELECT count(DISTINCT call_id) FROM bank_calls")[0][0]
    assert len(rows) == n
    width = {len(r["features"]) for r in rows}
    assert len(width) == 1
