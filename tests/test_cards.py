import math
import shutil

import pytest

from quarry.operators.joins import radius_join


def test_radius_join_equals_brute_force(spark):
    import random

    rnd = random.Random(3)
    pts_a = [(i, rnd.uniform(-20, 20), rnd.uniform(-20, 20)) for i in range(150)]
    pts_b = [(j, rnd.uniform(-20, 20), rnd.uniform(-20, 20)) for j in range(200)]
    pts_a.append((999, 0.0, 0.0))
    pts_b += [(998, 3.0, 4.0), (997, 3.0, 3.0), (996, None, 1.0)]  # exactly r, inside, null
    a = spark.createDataFrame(pts_a, "a long, ax double, ay double")
    b = spark.createDataFrame(pts_b, "b long, bx double, by double")
    for r in (5.0, 2.5, 7.3):
        got = {(x["a"], x["b"]) for x in radius_join(a, b, ("ax", "ay"), ("bx", "by"), r).collect()}
        want = {(i, j) for i, x1, y1 in pts_a for j, x2, y2 in pts_b
                if x2 is not None and math.sqrt((x1 - x2) ** 2 + (y1 - y2) ** 2) < r}
        assert got == want
        swapped = radius_join(a, b, ("ax", "ay"), ("bx", "by"), r, replicate="right")
        assert {(x["a"], x["b"]) for x in swapped.collect()} == want
    five = {(x["a"], x["b"]) for x in radius_join(a, b, ("ax", "ay"), ("bx", "by"), 5.0).collect()}
    assert (999, 997) in five and (999, 998) not in five


def test_large_groups_are_ranked_in_buckets(spark, monkeypatch):
    from quarry.functions.random import uniform
    from quarry.operators import sampling

    monkeypatch.setattr(sampling, "ROWS_PER_BUCKET", 50)
    rows = spark.range(3000).selectExpr("id", "CASE WHEN id % 3 > 0 THEN 0 ELSE id % 500 END AS g")
    drawn = sampling.sample_fraction_per_group(rows, ["g"], ["id"], 0.33, 5).collect()
    groups = {}
    for r in rows.withColumn("u", uniform(5, "g", "id")).collect():
        groups.setdefault(r.g, []).append((r.u, r.id))
    want = {i for g in groups.values() for _, i in sorted(g)[:int(len(g) * 0.33 + 0.5)]}
    assert {r.id for r in drawn} == want and len(drawn) == len(want)
