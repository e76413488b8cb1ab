"""Member jobs: missing-value profiles, imputers, status codes, the member
feature views, feature lookup for scoring, the customer-value training data
set and its drift between periods."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml.feature import Imputer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import features as fe
from quarry.operators import profiling as pf
from quarry.operators.drift import feature_drift
from quarry.operators.knn import knn_impute
from quarry.session import scoped_name, state_dir
from quarry.sources.tables import collapse_repeats, read_table
from quarry.store.features import FeatureStore

# Membership tiers in ascending order.
STATUS_ORDER = ["BASIC", "BRONZE", "SILVER", "GOLD", "PLATIN", "DIAMOND"]
MEASURES = ["avg_session_length_min", "avg_time_on_app_min", "avg_time_on_website_min"]
AS_OF = dt.date(2025, 1, 1)
# Raise this when a feature is computed differently, so that stored features are not reused.
DEFINITIONS = 1
PROFILE_VIEW, SESSION_VIEW = "member_profile", "member_behaviour"
FEATURES = ["membership_length_days", "gender", "membership_status", "avg_session_length_min",
            "avg_time_on_app_min", "avg_time_on_website_min", "app_primary"]
DESCRIPTIONS = {
    "email": "member key (lower case)",
    "membership_length_days": "days from joining to the as-of date",
    "gender": "gender as given",
    "membership_status": "membership tier, BASIC to DIAMOND",
    "avg_session_length_min": "average session length in minutes",
    "avg_time_on_app_min": "average minutes on the app",
    "avg_time_on_website_min": "average minutes on the website",
    "app_primary": "1 when the app takes more time than the website (missing as 0)",
}


def members(spark: SparkSession, root: str) -> DataFrame:
    return collapse_repeats(read_table(spark, root, "members"), ["email"])


def sessions(spark: SparkSession, root: str) -> DataFrame:
    return collapse_repeats(read_table(spark, root, "member_sessions"), ["email"])


def member_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per column with each table's shape, for the member and session tables."""
    return pf.null_counts(read_table(spark, root, "members"), "members").unionByName(
        pf.null_counts(read_table(spark, root, "member_sessions"), "member_sessions"))


def member_mean_imputer(spark: SparkSession, root: str) -> DataFrame:
    """Session measures with nulls replaced by the column mean."""
    s = sessions(spark, root)
    model = Imputer(strategy="mean", inputCols=MEASURES, outputCols=MEASURES).fit(s)
    return model.transform(s).select("email", *MEASURES)


def member_mode_imputer(spark: SparkSession, root: str) -> DataFrame:
    """Gender and status with nulls replaced by the most frequent value."""
    m = members(spark, root)
    model = fe.ModeImputer(inputCols=["gender", "membership_status"]).fit(m)
    return model.transform(m).select("email", "gender", "membership_status", "member_join_date")


def member_knn_imputer(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Session measures with nulls replaced by the mean of the k nearest members."""
    return knn_impute(sessions(spark, root).select("email", *MEASURES), "email", MEASURES, k)


def member_status_ordinal(spark: SparkSession, root: str) -> DataFrame:
    """Membership status as its position in BASIC..DIAMOND."""
    m = read_table(spark, root, "members")
    return m.select("email", "membership_status",
                    fe.ordinal_code("membership_status", STATUS_ORDER).alias("status_code"))


# ------------------------------------------------------------ feature views


def profile_features(m: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    return m.select("email", F.datediff(F.lit(as_of), "member_join_date").alias(
        "membership_length_days"), "gender", "membership_status")


def behaviour_features(s: DataFrame) -> DataFrame:
    app = F.coalesce(F.col("avg_time_on_app_min"), F.lit(0.0))
    web = F.coalesce(F.col("avg_time_on_website_min"), F.lit(0.0))
    return s.select("email", *MEASURES, (app > web).cast("int").alias("app_primary"))


def store_for(spark: SparkSession, root: str) -> FeatureStore:
    return FeatureStore(spark, state_dir(spark, "store", scoped_name("members", root)))


def new_version() -> str:
    return f"v-{uuid.uuid4().hex[:12]}"


def version_of_sources(spark: SparkSession, root: str, as_of: dt.date) -> str:
    """A version name that stays the same until a member or session file is added, changed or removed."""
    files = [read_table(spark, root, table).select(F.struct(
        F.lit(table), "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").alias("file"))
        for table in ("members", "member_sessions")]
    state = files[0].union(files[1]).distinct().agg(F.hex(F.bit_xor(F.xxhash64("file")))).first()[0]
    return f"of-{as_of}-{DEFINITIONS}-{state}"


def register_member_views(spark: SparkSession, root: str, version: str,
                          as_of: dt.date = AS_OF, overwrite: bool = False, reuse: bool = False) -> FeatureStore:
    """Materialize the profile and behaviour views at ``version``.

    The version must be new unless ``overwrite`` writes it anew or ``reuse`` keeps what it has.
    """
    store = store_for(spark, root)
    for name, features, source in (
            (PROFILE_VIEW, profile_features(members(spark, root), as_of), "members"),
            (SESSION_VIEW, behaviour_features(sessions(spark, root)), "member_sessions")):
        if reuse and store.has_view(name, version):
            continue
        store.register_view(name, version, features, ["email"], DESCRIPTIONS,
                            sources=[f"table:{source}"], overwrite=overwrite)
    return store


def member_features(store: FeatureStore, version: str | None = None) -> DataFrame:
    """Both views joined on email: every email found in either."""
    p = store.read_view(PROFILE_VIEW, version)
    b = store.read_view(SESSION_VIEW, version)
    return p.join(b, "email", "full").select("email", *FEATURES)


def member_feature_table(spark: SparkSession, root: str, version: str | None = None,
                         as_of: dt.date = AS_OF, overwrite: bool = False) -> DataFrame:
    """Register the member feature views (versioned, described) and return them joined.

    Without a name the version is a new one; a name that exists fails unless ``overwrite``.
    """
    version = version or new_version()
    return member_features(register_member_views(spark, root, version, as_of, overwrite), version)


def _views(spark: SparkSession, root: str, version: str | None) -> tuple[FeatureStore, list[tuple[str, str]]]:
    """The views of a version; without one, those of the tables as they are now, written once per state."""
    if version:
        store = store_for(spark, root)
    else:
        version = version_of_sources(spark, root, AS_OF)
        store = register_member_views(spark, root, version, reuse=True)
    return store, [(PROFILE_VIEW, version), (SESSION_VIEW, version)]


def member_feature_lookup(spark: SparkSession, root: str, spine: DataFrame | None = None,
                          version: str | None = None) -> DataFrame:
    """Member features for a list of emails; emails without features are kept.

    The features are the current ones, or those of a named version.
    """
    store, views = _views(spark, root, version)
    if spine is None:
        spine = read_table(spark, root, "member_value").select("email").distinct()
    return store.retrieve(spine.select("email"), views).select("email", *FEATURES)


def ltv_training_dataset(spark: SparkSession, root: str, version: str | None = None,
                         features: str | None = None) -> DataFrame:
    """Immutable training snapshot: the value spine joined to the member features.

    Without a name the version is a new one; a name that exists fails.  The features are the
    current ones, or those of the version that ``features`` names.
    """
    store, views = _views(spark, root, features)
    spine = read_table(spark, root, "member_value").select("email", "life_time_value", "year_month")
    return store.generate_dataset("ltv_training", version or new_version(), spine, views, ["life_time_value"]) \
        .select("email", "life_time_value", "year_month", *FEATURES)


def member_value_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly report of customer value: members, those who joined that month, value and its change.

    ``year_month`` is a year and a month number with or without a leading zero; any other text
    counts under a null month.  ``change`` compares the mean with the calendar month before.
    """
    digits = F.when(F.col("year_month").rlike(r"^[0-9]{4}(0?[1-9]|1[0-2])\z"), F.col("year_month"))
    month = F.make_date(F.substring(digits, 1, 4).cast("int"), F.substring(digits, 5, 2).cast("int"), F.lit(1))
    joined = members(spark, root).select("email", F.trunc("member_join_date", "month").alias("joined"))
    months = read_table(spark, root, "member_value").withColumn("month", month).join(joined, "email", "left") \
        .groupBy("month").agg(
            F.count("*").alias("n_members"), F.count_if(F.col("joined") == F.col("month")).alias("n_new"),
            F.sum("life_time_value").alias("total_value"), F.avg("life_time_value").alias("mean_value"))
    before = months.select(F.add_months("month", 1).alias("month"), F.col("mean_value").alias("mean_before"))
    return months.join(before, "month", "left") \
        .withColumn("change", F.col("mean_value") - F.col("mean_before")).drop("mean_before")


VALUE_BY_MONTH_SQL = r"""
WITH v AS (SELECT email, life_time_value AS x, CASE WHEN regexp_full_match(year_month, '[0-9]{4}(0?[1-9]|1[0-2])')
             THEN make_date(year_month[1:4]::INT, year_month[5:]::INT, 1) END AS month FROM member_value),
m AS (SELECT email, any_value(date_trunc('month', member_join_date)) AS joined FROM members GROUP BY email),
g AS (SELECT month, count(*) AS n, count(*) FILTER (joined = month) AS new, sum(x) AS total, avg(x) AS mean
      FROM v LEFT JOIN m USING (email) GROUP BY month)
SELECT g.month, g.n, g.new, g.total, g.mean, g.mean - b.mean
FROM g LEFT JOIN g b ON b.month = g.month - INTERVAL 1 MONTH
"""


def ltv_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of each feature from the 2024 rows (baseline) to the other rows."""
    ds = ltv_training_dataset(spark, root).withColumn(
        "_current", ~F.col("year_month").startswith("2024"))
    numeric = ["membership_length_days", "avg_session_length_min", "avg_time_on_app_min",
               "avg_time_on_website_min", "app_primary"]
    return feature_drift(ds, "_current", numeric, ["gender", "membership_status"], 0.1)


# ----------------------------------------------- the same results stated in SQL

MEMBER_NULL_COUNTS_SQL = """
SELECT 'members' AS table_name, c.column_name AS "column",
       CASE c.column_name WHEN 'email' THEN count(*) - count(email)
                          WHEN 'gender' THEN count(*) - count(gender)
                          WHEN 'membership_status' THEN count(*) - count(membership_status)
                          ELSE count(*) - count(member_join_date) END AS n_null,
       count(*) AS n_rows, 4 AS n_cols,
       CASE WHEN c.column_name = 'member_join_date' THEN 'numeric' ELSE 'categorical' END AS role
FROM members, (SELECT unnest(['email', 'gender', 'membership_status', 'member_join_date'])
               AS column_name) c
GROUP BY c.column_name
UNION ALL
SELECT 'member_sessions', c.column_name,
       CASE c.column_name WHEN 'email' THEN count(*) - count(email)
                          WHEN 'avg_session_length_min' THEN count(*) - count(avg_session_length_min)
                          WHEN 'avg_time_on_app_min' THEN count(*) - count(avg_time_on_app_min)
                          ELSE count(*) - count(avg_time_on_website_min) END,
       count(*), 4, CASE WHEN c.column_name = 'email' THEN 'categorical' ELSE 'numeric' END
FROM member_sessions, (SELECT unnest(['email', 'avg_session_length_min', 'avg_time_on_app_min',
                                      'avg_time_on_website_min']) AS column_name) c
GROUP BY c.column_name
"""

MEAN_IMPUTED_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM member_sessions)
SELECT email, {", ".join(f"coalesce({c}, avg({c}) OVER ()) AS {c}" for c in MEASURES)} FROM s
"""

MODE_IMPUTED_SQL = """
WITH m AS (SELECT DISTINCT * FROM members),
g AS (SELECT gender AS v FROM m WHERE gender IS NOT NULL GROUP BY gender
      ORDER BY count(*) DESC, gender LIMIT 1),
s AS (SELECT membership_status AS v FROM m WHERE membership_status IS NOT NULL
      GROUP BY membership_status ORDER BY count(*) DESC, membership_status LIMIT 1)
SELECT email, coalesce(gender, (SELECT v FROM g)) AS gender,
       coalesce(membership_status, (SELECT v FROM s)) AS membership_status, member_join_date
FROM m
"""

STATUS_CODES_SQL = f"""
SELECT email, membership_status,
       CAST(list_position([{", ".join(f"'{s}'" for s in STATUS_ORDER)}], membership_status) - 1
            AS INTEGER) AS status_code
FROM members
"""

_FEATURES_SQL = f"""
WITH m AS (SELECT DISTINCT * FROM members), s AS (SELECT DISTINCT * FROM member_sessions),
p AS (SELECT email, CAST(DATE '{AS_OF}' - member_join_date AS INTEGER) AS membership_length_days,
             gender, membership_status FROM m),
b AS (SELECT email, avg_session_length_min, avg_time_on_app_min, avg_time_on_website_min,
             CAST(coalesce(avg_time_on_app_min, 0) > coalesce(avg_time_on_website_min, 0) AS INTEGER)
               AS app_primary FROM s)
"""

MEMBER_FEATURES_SQL = _FEATURES_SQL + """
SELECT coalesce(p.email, b.email) AS email, membership_length_days, gender, membership_status,
       avg_session_length_min, avg_time_on_app_min, avg_time_on_website_min, app_primary
FROM p FULL JOIN b ON p.email = b.email
"""

MEMBER_LOOKUP_SQL = _FEATURES_SQL + """
SELECT v.email, membership_length_days, gender, membership_status,
       avg_session_length_min, avg_time_on_app_min, avg_time_on_website_min, app_primary
FROM (SELECT DISTINCT email FROM member_value) v
LEFT JOIN p ON p.email = v.email LEFT JOIN b ON b.email = v.email
"""

LTV_DATASET_SQL = _FEATURES_SQL + """
SELECT v.email, v.life_time_value, v.year_month, membership_length_days, gender, membership_status,
       avg_session_length_min, avg_time_on_app_min, avg_time_on_website_min, app_primary
FROM member_value v LEFT JOIN p ON p.email = v.email LEFT JOIN b ON b.email = v.email
"""

_DRIFT_NUMERIC = ["membership_length_days", "avg_session_length_min", "avg_time_on_app_min",
                  "avg_time_on_website_min", "app_primary"]

FEATURE_DRIFT_SQL = f"""
WITH ds AS ({LTV_DATASET_SQL}),
t AS (SELECT *, NOT starts_with(year_month, '2024') AS cur FROM ds),
num AS ({" UNION ALL ".join(f"SELECT '{c}' AS feature, cur, CAST({c} AS DOUBLE) AS v FROM t"
                            for c in _DRIFT_NUMERIC)}),
cnt AS (SELECT feature, v, count(*) FILTER (WHERE NOT cur) AS nb, count(*) FILTER (WHERE cur) AS nc
        FROM num WHERE v IS NOT NULL GROUP BY feature, v),
tot AS (SELECT feature, sum(nb) AS tb, sum(nc) AS tc FROM cnt GROUP BY feature),
cum AS (SELECT feature, sum(nb) OVER (PARTITION BY feature ORDER BY v) AS cb,
               sum(nc) OVER (PARTITION BY feature ORDER BY v) AS cc FROM cnt),
ks AS (SELECT feature, max(abs(cb / tb - cc / tc)) AS score, 'ks' AS stattest
       FROM cum JOIN tot USING (feature) GROUP BY feature),
cat AS (SELECT 'gender' AS feature, cur, coalesce(gender, '<null>') AS v FROM t
        UNION ALL
        SELECT 'membership_status', cur, coalesce(membership_status, '<null>') FROM t),
ccnt AS (SELECT feature, v, count(*) FILTER (WHERE NOT cur) AS nb,
                count(*) FILTER (WHERE cur) AS nc FROM cat GROUP BY feature, v),
ctot AS (SELECT feature, sum(nb) AS tb, sum(nc) AS tc FROM ccnt GROUP BY feature),
sh AS (SELECT feature, greatest(nb / tb, 0.0001) AS b, greatest(nc / tc, 0.0001) AS c
       FROM ccnt JOIN ctot USING (feature)),
psi AS (SELECT feature, sum((c - b) * ln(c / b)) AS score, 'psi' AS stattest FROM sh GROUP BY feature),
f AS (SELECT * FROM ks UNION ALL SELECT * FROM psi)
SELECT feature, score, stattest, 0.1 AS threshold, score > 0.1 AS detected,
       avg(CASE WHEN score > 0.1 THEN 1.0 ELSE 0.0 END) OVER () AS drift_share
FROM f
"""
