import gzip

import pandas as pd
from pyspark.sql import functions as F

from quarry.functions.random import random_text
from quarry.operators.sampling import global_row_number, sample_rows
from quarry.plans.campaign import update_from


def test_update_from_other_table(spark):
    t = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id int, v string")
    src = spark.createDataFrame([(2, "B")], "id int, v string")
    out = update_from(t, src, ["id"], {"v": F.col("src_v")})
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "B"), (3, "c")]


def test_global_row_number_and_sample_rows(spark):
    df = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("x"))
    out = global_row_number(df, ["x"], partitions=7).collect()
    assert sorted((r["x"], r["row_number"]) for r in out) == [(i, i + 1) for i in range(5000)]
    s1 = sample_rows(df, ["x"], 25, 3).collect()
    s2 = sample_rows(df.repartition(11), ["x"], 25, 3).collect()
    assert len(s1) == 25 and sorted(s1) == sorted(s2)


def test_random_text(spark):
    rows = spark.range(50).select(random_text(8, 1, "id").alias("t")).collect()
    assert all(len(r["t"]) == 8 for r in rows) and len({r["t"] for r in rows}) == 50


def test_records_as_variant(spark, sf001):
    from quarry.sources.tables import read_table, records_as_variant

    v = records_as_variant(read_table(spark, sf001, "terminals"))
    got = v.select(F.try_variant_get("record", "$.terminal_id", "bigint").alias("t")).collect()
    assert len(got) == read_table(spark, sf001, "terminals").count() and got[0]["t"] is not None
