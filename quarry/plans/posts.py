"""Social post jobs: load raw JSON posts once (quarantining invalid records),
hashtags per post, hashtag counts and word counts per user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.dates import parse_post_time
from quarry.session import scoped_name, state_dir
from quarry.sources import json_posts as jp
from quarry.sources.load_once import delivered, load_files_once
from quarry.sources.tables import read_table

# The characters Python's str.split() treats as whitespace, as a regex class
# understood by both Java and RE2: ASCII controls, the information separators
# 0x1C-0x1F, NEL, no-break space and the Unicode space separators.
WHITESPACE = (r"[\t\n\x{0B}\x{0C}\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
              r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")


def posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def post_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """One row per hashtag of each valid post, in order, with the user's id as text."""
    return jp.hashtags(jp.valid_posts(posts(spark, root)))


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Posts and users per hashtag, case-insensitive.

    The distinct counts first combine (hashtag, post) and (hashtag, user)
    pairs, so a very popular hashtag is spread over many tasks.
    """
    tags = post_hashtags(spark, root).withColumn("hashtag", F.lower("hashtag_text"))
    return tags.groupBy("hashtag").agg(F.count_distinct("post_id").alias("n_posts"),
                                       F.count_distinct("user_id").alias("n_users"))


def posts_by_hashtag(spark: SparkSession, root: str, hashtag: str = "nutrition") -> DataFrame:
    """Posts that carry a hashtag, whatever its case, to follow a topic.

    One row per distinct valid post, with author, time, text and all its hashtags in order.
    """
    tags = F.transform(jp.field("$.entities.hashtags", "array<variant>"),
                       lambda tag: F.try_variant_get(tag, "$.text", "string"))
    return jp.valid_posts(posts(spark, root)).select(
        jp.field("$.id", "bigint").alias("post_id"), jp.field("$.user.id", "string").alias("user_id"),
        parse_post_time(jp.field("$.created_at", "string")).alias("created_at"),
        jp.field("$.text", "string").alias("text"), tags.alias("hashtags")) \
        .where(F.exists("hashtags", lambda tag: F.lower(tag) == F.lower(F.lit(hashtag))))


def word_counts(texts: DataFrame, key: str, text: str) -> DataFrame:
    """Occurrences of each whitespace-separated word per key, plus a total row per key.

    The total row has a null word and the sum of the key's word rows, 0 without any.
    """
    words = texts.select(key, F.explode(F.split(F.col(text), WHITESPACE)).alias("word")).filter(
        F.col("word") != "")
    per_word = words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("count"))
    in_text = F.size(F.filter(F.split(F.col(text), WHITESPACE), lambda w: w != ""))
    totals = texts.groupBy(key).agg(
        F.sum(F.when(F.col(text).isNull(), 0).otherwise(in_text)).cast("long").alias("count")).select(
        key, F.lit(None).cast("string").alias("word"), "count")
    return per_word.unionByName(totals)


def post_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word counts per user over their valid posts, plus each user's total."""
    p = jp.valid_posts(posts(spark, root)).select(
        jp.field("$.user.id", "bigint").alias("user_id"), jp.field("$.text", "string").alias("text"))
    return word_counts(p, "user_id", "text")


LOADED_POST_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("lang", T.StringType()),
    T.StructField("n_hashtags", T.IntegerType()), T.StructField("place_name", T.StringType()),
    T.StructField("raw_hash", T.StringType())])


def load_posts_once(spark: SparkSession, source_dir: str, pattern: str, base: str) -> DataFrame:
    """Parse newly delivered post files into ``<base>/posts``; invalid records to
    ``<base>/quarantine``.

    A file stream with an ``availableNow`` trigger remembers which files were
    loaded.  Raw values are deduplicated by their hash in the stream's state
    store (a keyed lookup per record, kept with the checkpoint), so a value
    delivered again in a later file is not loaded twice and no batch has to
    scan the table.  Each micro-batch writes into folders named by its batch
    id, skips a batch id already written, and replaces one left unfinished by a
    stop, so a replayed batch adds nothing.
    """
    from pyspark.sql.utils import AnalysisException

    table_dir, quarantine_dir = f"{base}/posts", f"{base}/quarantine"
    schema = T.StructType([T.StructField("raw", T.StringType())])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sess = batch.sparkSession

        def written(path: str) -> bool:
            try:
                sess.read.parquet(path).limit(1).count()
                return True
            except AnalysisException:
                return False

        target = f"{table_dir}/batch={batch_id}"
        if written(target):
            return
        parsed = jp.parse_records(batch).checkpoint(eager=True)
        quarantine = f"{quarantine_dir}/batch={batch_id}"
        if not written(quarantine):
            parsed.filter(~F.col("is_object")).select("raw", "raw_hash").write.mode(
                "overwrite").parquet(quarantine)
        parsed.filter("is_object").select(*jp.post_columns(), "raw_hash").write.mode(
            "overwrite").parquet(target)

    stream = spark.readStream.schema(schema).parquet(delivered(source_dir, pattern))
    unique = (stream.withColumn("raw_hash", F.sha2(F.col("raw"), 256))
              .dropDuplicates(["raw_hash"]))
    q = (unique.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", f"{base}/_checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return spark.read.schema(LOADED_POST_SCHEMA).parquet(table_dir).drop("raw_hash")


def posts_json_load(spark: SparkSession, root: str, pattern: str = "posts*.parquet") -> DataFrame:
    """Load the delivered post files once into the parsed posts table."""
    base = state_dir(spark, "tables", scoped_name("posts_loaded", root))
    return load_posts_once(spark, root, pattern, base).select(
        "post_id", "user_id", "created_at", "lang", "n_hashtags", "place_name")


def load_post_arrays(spark: SparkSession, folder: str, table: str, pattern: str = "*") -> DataFrame:
    """Append the posts of new files to ``table``, where each file holds one JSON array of posts.

    Files loaded before are skipped.  One row per element, repeats kept; ``raw`` is the element's
    JSON text.  A file that is not a valid array gives one row with its whole text in ``raw`` and nulls
    beside it, so that nothing is lost unseen.  A file is read by one task, since an array may span lines.
    """
    def elements(files: DataFrame) -> DataFrame:
        posts = F.coalesce(F.from_json("value", "array<string>"), F.array("value"))
        raw = files.where(F.col("value").rlike(r"\S")).select(F.explode(posts).alias("raw"))
        return raw.withColumn("v", F.try_parse_json("raw")).select(
            jp.field("$.id", "bigint").alias("post_id"), jp.field("$.user.id", "string").alias("user_id"),
            jp.field("$.text", "string").alias("text"), "raw")

    return load_files_once(spark, folder, pattern, T.StructType([T.StructField("value", T.StringType())]), table,
                           state_dir(spark, "tables", table), fmt="text", options={"wholetext": True,
                                                                                "recursiveFileLookup": True},
                           transform=elements)


# ----------------------------------------------- the same results stated in SQL

_VALID = """SELECT DISTINCT raw FROM posts
            WHERE json_valid(raw) AND json_type(raw::JSON) = 'OBJECT'"""

LOADED_POSTS_SQL = f"""
SELECT CAST(json_extract(raw, '$.id') AS BIGINT) AS post_id,
       TRY_CAST(json_extract_string(raw, '$.user.id') AS BIGINT) AS user_id,
       CAST(try_strptime(json_extract_string(raw, '$.created_at'), '%a %b %d %H:%M:%S %z %Y')
            AS TIMESTAMP) AS created_at,
       json_extract_string(raw, '$.lang') AS lang,
       CAST(coalesce(json_array_length(raw, '$.entities.hashtags'), 0) AS INTEGER) AS n_hashtags,
       json_extract_string(raw, '$."geo.place".name') AS place_name
FROM ({_VALID}) p
"""

_HASHTAGS = f"""
SELECT CAST(json_extract(raw, '$.id') AS BIGINT) AS post_id,
       json_extract_string(raw, '$.user.id') AS user_id,
       CAST(i AS INTEGER) AS position,
       json_extract_string(raw, '$.entities.hashtags[' || i || '].text') AS hashtag_text
FROM ({_VALID}) p,
     (SELECT unnest(range(0, 100000)) AS i) r
WHERE i < coalesce(json_array_length(raw, '$.entities.hashtags'), 0)
"""

POST_HASHTAGS_SQL = _HASHTAGS

NUTRITION_POSTS_SQL = f"""
WITH t AS (SELECT post_id, user_id, list(hashtag_text ORDER BY position) AS hashtags
           FROM ({_HASHTAGS}) h GROUP BY post_id, user_id)
SELECT post_id, user_id, hashtags FROM t
WHERE list_contains(list_transform(hashtags, lambda x: lower(x)), 'nutrition')
"""

HASHTAG_COUNTS_SQL = f"""
SELECT lower(hashtag_text) AS hashtag, count(DISTINCT post_id) AS n_posts,
       count(DISTINCT user_id) AS n_users
FROM ({_HASHTAGS}) h GROUP BY lower(hashtag_text)
"""

WORD_COUNTS_SQL = f"""
WITH p AS (SELECT TRY_CAST(json_extract_string(raw, '$.user.id') AS BIGINT) AS user_id,
                  json_extract_string(raw, '$.text') AS text FROM ({_VALID}) v),
w AS (SELECT user_id, unnest(regexp_split_to_array(text, '{WHITESPACE}')) AS word
      FROM p WHERE text IS NOT NULL),
c AS (SELECT user_id, word, count(*) AS count FROM w WHERE word <> '' GROUP BY user_id, word)
SELECT user_id, word, count FROM c
UNION ALL
SELECT p.user_id, NULL, coalesce(any_value(t.total), 0)::BIGINT
FROM p LEFT JOIN (SELECT user_id, sum(count) AS total FROM c GROUP BY user_id) t
  ON p.user_id IS NOT DISTINCT FROM t.user_id GROUP BY p.user_id
"""
