import json

import pandas as pd
from pyspark.sql import functions as F

from quarry.functions import udfs
from quarry.functions.random import uniform, uniform_int
from quarry.plans.posts import word_counts


def test_function_from_file_and_side_file(spark, tmp_path):
    mod = tmp_path / "shout_mod.py"
    mod.write_text("def shout(s):\n    return None if s is None else s.upper()\n")
    udfs.register_from_file(spark, str(mod), "shout", "shout", "string")
    assert spark.sql("SELECT shout('abc') AS s").first()["s"] == "ABC"
    mod.write_text("MARK = '!'\n\ndef shout(s):\n    return s + MARK\n")
    udfs.register_from_file(spark, str(mod), "shout", "shout_more", "string")
    assert tuple(spark.sql("SELECT shout('abc'), shout_more('abc')").first()) == ("ABC", "abc!")
    side = tmp_path / "codes.json"
    side.write_text(json.dumps({"1": "one", "2": "two"}))
    f = udfs.lookup_function(spark, str(side), default="?")
    df = spark.createDataFrame([(1,), (2,), (3,)], "k int").select(f("k").alias("v"))
    assert [r["v"] for r in df.collect()] == ["one", "two", "?"]


def test_word_count_table_function(spark):
    spark.udtf.register("word_count", udfs.word_count_table_function())
    # made-up posts: two users, two partitions
    df = spark.createDataFrame([("w1 w2 w2 w3 w3 w3", 1), ("w4 w4 w4 w4 w1", 2)], "text string, u int")
    df.createOrReplaceTempView("made_up_posts")
    out = spark.sql("SELECT * FROM word_count(TABLE(SELECT text, u FROM made_up_posts) "
                    "PARTITION BY u)").collect()
    got = sorted((r["word"] or "", r["count"]) for r in out)
    assert got == sorted([("w1", 1), ("w2", 2), ("w3", 3), ("", 6), ("w4", 4), ("w1", 1), ("", 5)])
    jvm = word_counts(df.withColumnRenamed("u", "user_id"), "user_id", "text").collect()
    assert sorted((r["word"] or "", r["count"]) for r in jvm) == got


def test_json_documents_with_outer_array(spark, tmp_path):
    (tmp_path / "a.json").write_text('[{"k": 1}, {"k": 2}]')
    (tmp_path / "b.json").write_text('{"k": 3,\n "geo.place": {"name": "x"}}')
    (tmp_path / "c.json").write_text('{"k": ')
    v = udfs.read_json_documents(spark, str(tmp_path))
    ks = sorted(r[0] for r in v.select(F.try_variant_get("value", "$.k", "int")).collect())
    assert ks == [1, 2, 3]
    names = v.select(F.try_variant_get("value", "$['geo.place'].name", "string")).collect()
    assert "x" in [r[0] for r in names]


def test_score_with_loader(spark):
    df = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    out = udfs.score_with_loader(df, lambda: 3.0,
                                 lambda m, b: pd.DataFrame({"label": b["x"] * m,
                                                            "score": b["x"] / m}),
                                 "label double, score double")
    assert [tuple(r) for r in out.collect()] == [(3.0, 1 / 3), (6.0, 2 / 3)]


def test_keyed_draws_layout_free(spark):
    df = spark.range(2000).select(F.col("id"))
    a = df.select("id", uniform(7, "id").alias("u"), uniform_int(1, 12, 7, "id").alias("m"))
    b = df.repartition(13).select("id", uniform(7, "id").alias("u"), uniform_int(1, 12, 7, "id").alias("m"))
    assert sorted(a.collect()) == sorted(b.collect())
    months = {r["m"] for r in a.collect()}
    assert months == set(range(1, 13))
    assert all(0 < r["u"] < 1 for r in a.collect())
