import math

import numpy as np
import pytest
from helpers import check_against_sql, duck

from quarry.operators.drift import feature_drift
from quarry.operators.knn import knn_impute
from quarry.plans import members as mb


@pytest.mark.parametrize("query,sql,keys", [
    (mb.member_null_counts, mb.MEMBER_NULL_COUNTS_SQL, 2),
    (mb.member_mean_imputer, mb.MEAN_IMPUTED_SQL, 1),
    (mb.member_mode_imputer, mb.MODE_IMPUTED_SQL, 1),
    (mb.member_status_ordinal, mb.STATUS_CODES_SQL, None),
    (mb.member_feature_table, mb.MEMBER_FEATURES_SQL, 1),
    (mb.member_feature_lookup, mb.MEMBER_LOOKUP_SQL, 1),
    (mb.ltv_training_dataset, mb.LTV_DATASET_SQL, 1),
    (mb.ltv_feature_drift, mb.FEATURE_DRIFT_SQL, 1),
])
def test_against_sql(spark, sf01, query, sql, keys):
    check_against_sql(spark, sf01, query, sql, keys, tol=1e-9)


def brute_force_knn(rows, k=5):
    """Brute-force nan-euclidean kNN imputation over all pairs (small input only)."""
    out = {}
    for e, *v in rows:
        filled = list(v)
        for m in range(3):
            if v[m] is not None:
                continue
            cands = []
            for e2, *w in rows:
                if e2 == e or w[m] is None:
                    continue
                shared = [i for i in range(3) if i != m and v[i] is not None and w[i] is not None]
                if not shared:
                    continue
                d = math.sqrt(3 / len(shared) * sum((v[i] - w[i]) ** 2 for i in shared))
                cands.append((d, e2, w[m]))
            cands.sort()
            near = [c[2] for c in cands[:k]] or [r[m + 1] for r in rows if r[m + 1] is not None]
            filled[m] = float(np.mean(near))
        out[e] = tuple(filled)
    return out


def test_knn_imputer_equals_brute_force(spark, sf01):
    got = {r[0]: tuple(r[1:]) for r in mb.member_knn_imputer(spark, sf01).collect()}
    rows = duck(sf01, "SELECT DISTINCT email, avg_session_length_min, avg_time_on_app_min, "
                      "avg_time_on_website_min FROM member_sessions")
    want = brute_force_knn(rows)
    assert got.keys() == want.keys()
    for e in want:
        assert np.allclose(got[e], want[e], rtol=1e-12, atol=1e-12), (e, got[e], want[e])


def test_knn_small_cells_still_exact(spark):
    import random

    rnd = random.Random(5)
    rows = []
    for i in range(120):
        v = [rnd.gauss(0, 1), rnd.gauss(5, 3), rnd.uniform(0, 50)]
        if i % 7 == 0:
            v[i % 3] = None
        rows.append((f"m{i:03d}", *v))
    rows.append(("far", 1000.0, None, 1000.0))  # an outlier far from every donor
    rows += [("huge1", 1e6, 3.0, None), ("huge2", -1e6, None, 2.0), ("huge3", 5e5, 1e6, 7.0)]
    rows += [("two1", None, None, 20.0), ("two2", None, 4.0, None), ("two3", 0.5, None, None), ("all", None, None, None)]
    df = spark.createDataFrame(rows, "email string, a double, b double, c double")
    got = {r[0]: tuple(r[1:]) for r in knn_impute(df, "email", ["a", "b", "c"]).collect()}
    want = brute_force_knn(rows)
    for e in want:
        assert np.allclose(got[e], want[e], rtol=1e-12), e


def test_feature_drift_matches_numpy(spark):
    rnd = np.random.default_rng(1)
    base = rnd.normal(0, 1, 400)
    cur = rnd.normal(0.3, 1, 300)
    rows = [(0, float(x), "a" if x > 0 else "b") for x in base] + \
           [(1, float(x), "a" if x > 0.5 else None) for x in cur]
    df = spark.createDataFrame(rows, "cur int, x double, g string")
    out = {r["feature"]: r for r in feature_drift(df, "cur", ["x"], ["g"]).collect()}
    grid = np.sort(np.concatenate([base, cur]))
    ks = max(abs(np.searchsorted(np.sort(base), v, "right") / len(base)
                 - np.searchsorted(np.sort(cur), v, "right") / len(cur)) for v in grid)
    assert math.isclose(out["x"]["score"], ks, rel_tol=1e-12)
    assert out["x"]["stattest"] == "ks" and out["g"]["stattest"] == "psi"
    assert out["x"]["drift_share"] == out["g"]["drift_share"]


def test_feature_drift_runs(spark, sf01):
    rows = mb.ltv_feature_drift(spark, sf01).collect()
    assert {r["feature"] for r in rows} == {
        "membership_length_days", "avg_session_length_min", "avg_time_on_app_min",
        "avg_time_on_website_min", "app_primary", "gender", "membership_status"}


def test_feature_view_versions(spark, sf01):
    from quarry.store.features import VersionExists

    store = mb.register_member_views(spark, sf01, "v7")
    with pytest.raises(VersionExists):
        store.register_view(mb.PROFILE_VIEW, "v7", mb.profile_features(mb.members(spark, sf01)),
                            ["email"])
    assert store.describe_view(mb.PROFILE_VIEW, "v7")["membership_length_days"]
    with pytest.raises(VersionExists):
        mb.member_feature_table(spark, sf01, "v7")
    year = mb.AS_OF.replace(year=mb.AS_OF.year + 1)
    days = [mb.member_feature_table(spark, sf01, as_of=d).agg({"membership_length_days": "max"}).first()[0]
            for d in (mb.AS_OF, year)]
    assert days[1] - days[0] == (year - mb.AS_OF).days
    mb.ltv_training_dataset(spark, sf01, "first", features="v7")
    with pytest.raises(VersionExists):
        mb.ltv_training_dataset(spark, sf01, "first")
    dupes = mb.read_table(spark, sf01, "members")
    with pytest.raises(ValueError):
        store.register_view("dupes", "v1", dupes, ["email"])


def test_features_are_written_once_until_a_source_file_changes(spark, sf001, tmp_path):
    for table in ("members", "member_sessions", "member_value"):
        mb.read_table(spark, sf001, table).write.parquet(f"{tmp_path}/{table}.parquet")
    root = str(tmp_path)
    first = mb.member_feature_lookup(spark, root).collect()
    versions = lambda: mb.store_for(spark, root).list().count()
    assert versions() == 2
    mb.ltv_training_dataset(spark, root)
    assert sorted(mb.member_feature_lookup(spark, root).collect()) == sorted(first) and versions() == 2
    joiner = spark.sql("SELECT 'new@example.org' AS email, 'F' AS gender, DATE'2024-01-01' AS member_join_date")
    members = mb.read_table(spark, root, "members")
    spark.createDataFrame([], members.schema).unionByName(joiner, allowMissingColumns=True) \
        .write.mode("append").parquet(f"{root}/members.parquet")
    found = mb.member_feature_lookup(spark, root, joiner.select("email")).first()
    assert found["gender"] is not None and versions() == 4


def test_odd_tables(spark, odd):
    for q in (mb.member_null_counts, mb.member_mode_imputer, mb.member_feature_table,
              mb.ltv_training_dataset):
        q(spark, odd).collect()
