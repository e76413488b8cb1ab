"""Rows at the edge of what the jobs accept, made up for these tests."""

import datetime as dt

import pytest
from helpers import check_against_sql
from pyspark.sql import functions as F
from quarry.operators.timeseries import forecast_bands
from quarry.plans import members, posts
from quarry.plans.posts import word_counts
from quarry.session import fresh_dir
from quarry.sources.load_once import load_files_once
from quarry.sources.tables import read_or_empty


def test_mean_price_stays_between_the_extremes(spark):
    params = spark.createDataFrame([("FLAT", 0.0, 0.0, 10.1)], "ticker string, drift double, volatility double, last_close double")
    for r in forecast_bands(params, n_days=5, n_runs=1000).collect():
        assert r.min_price <= r.mean_price <= r.max_price


def test_users_without_words_have_a_total(spark):
    texts = spark.createDataFrame([(1, "a b a"), (2, "  "), (3, None)], "user long, text string")
    totals = {r["user"]: r["count"] for r in word_counts(texts, "user", "text").where("word is null").collect()}
    assert totals == {1: 3, 2: 0, 3: 0}


def test_a_stopped_first_load_goes_on(spark, scratch):
    source, base = f"{scratch}/in", fresh_dir(spark, "loads")
    spark.range(10).repartition(5).write.parquet(source)
    schema = spark.range(0).schema
    # the first load ends before its table is named
    stream = spark.readStream.schema(schema).parquet(source)
    stream.writeStream.format("parquet").option("checkpointLocation", f"{base}/loaded/_checkpoint") \
        .trigger(availableNow=True).start(f"{base}/loaded/data").awaitTermination()
    spark.range(10, 12).write.mode("append").parquet(source)
    name = "stopped_load_" + base.rsplit("/", 1)[-1]
    rows = load_files_once(spark, source, "*.parquet", schema, name, base).collect()
    assert sorted(r.id for r in rows) == list(range(12))


def test_only_a_missing_registry_is_empty(spark, scratch):
    assert read_or_empty(spark, f"{scratch}/none", "id long").count() == 0
    with open(f"{scratch}/broken", "w") as f:
        f.write("no table")
    with pytest.raises(Exception, match="broken"):
        read_or_empty(spark, f"{scratch}/broken", "id long").count()


def test_posts_by_hashtag_and_value_by_month(spark, sf01):
    def posts_with_tag(spark, root):
        return posts.posts_by_hashtag(spark, root).select("post_id", "user_id", "hashtags")

    assert check_against_sql(spark, sf01, posts_with_tag, posts.NUTRITION_POSTS_SQL, 1).count() > 0
    check_against_sql(spark, sf01, members.member_value_by_month, members.VALUE_BY_MONTH_SQL, 1)
