import shutil
from pathlib import Path

import pytest
from helpers import check_against_sql

from quarry.plans import posts as ps


@pytest.mark.parametrize("query,sql,keys", [
    (ps.post_hashtags, ps.POST_HASHTAGS_SQL, 2),
    (ps.hashtag_counts, ps.HASHTAG_COUNTS_SQL, 1),
    (ps.post_word_counts, ps.WORD_COUNTS_SQL, 2),
    (ps.posts_json_load, ps.LOADED_POSTS_SQL, 1),
])
def test_against_sql(spark, sf01, query, sql, keys):
    check_against_sql(spark, sf01, query, sql, keys, tol=1e-9)


def test_odd_tables(spark, odd):
    for q in (ps.post_hashtags, ps.hashtag_counts, ps.post_word_counts):
        q(spark, odd).collect()


def test_word_counts_split_like_python(spark):
    # made-up text with tabs, no-break spaces and an information separator
    texts = [(1, "a b\tb c c c\x1ed"), (1, "  a  "), (2, "x")]
    df = spark.createDataFrame(texts, "user_id long, text string")
    got = {(r[0], r[1]): r[2] for r in ps.word_counts(df, "user_id", "text").collect()}
    want = {}
    for u, t in texts:
        for w in t.split():
            want[(u, w)] = want.get((u, w), 0) + 1
    for u in {1, 2}:
        want[(u, None)] = sum(v for (k, _), v in want.items() if k == u)
    assert got == want


def test_json_load_once_and_quarantine(spark, sf01, tmp_path):
    src = tmp_path / "landing"
    src.mkdir()
    shutil.copy(Path(sf01) / "posts.parquet", src / "posts_1.parquet")
    base = str(tmp_path / "store")
    first = ps.load_posts_once(spark, str(src), "posts*.parquet", base).count()
    again = ps.load_posts_once(spark, str(src), "posts*.parquet", base).count()
    assert first == again > 0
    shutil.copy(Path(sf01) / "posts.parquet", src / "posts_2.parquet")  # the same posts again
    assert ps.load_posts_once(spark, str(src), "posts*.parquet", base).count() == first
    bad = spark.read.parquet(base + "/quarantine").count()
    assert bad > 0
