"""Parsing raw JSON records with Spark's variant type.

``try_parse_json`` turns each raw string into a variant, or null when the text
is not valid JSON; fields are then read with ``try_variant_get`` paths, which
stay JVM-side.  A key that contains a dot is addressed as ``$['geo.place']``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import parse_post_time


def parse_records(raw: DataFrame, column: str = "raw") -> DataFrame:
    """Adds ``v`` (the parsed variant) and ``is_object`` (valid JSON object)."""
    v = F.try_parse_json(F.col(column))
    return raw.withColumn("v", v).withColumn(
        "is_object", F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)))


def field(path: str, type_: str) -> Column:
    return F.try_variant_get(F.col("v"), path, type_)


def post_columns() -> list[Column]:
    """The loaded post record: ids, time, language, hashtag count and place name."""
    return [
        field("$.id", "bigint").alias("post_id"),
        field("$.user.id", "bigint").alias("user_id"),
        parse_post_time(field("$.created_at", "string")).alias("created_at"),
        field("$.lang", "string").alias("lang"),
        F.coalesce(F.size(field("$.entities.hashtags", "array<variant>")), F.lit(0))
        .cast("int").alias("n_hashtags"),
        field("$['geo.place'].name", "string").alias("place_name"),
    ]


def valid_posts(raw: DataFrame) -> DataFrame:
    """Distinct raw values that parse to a JSON object, with the variant ``v``."""
    return parse_records(raw.select("raw").distinct()).filter(F.col("is_object"))


def hashtags(posts: DataFrame) -> DataFrame:
    """One row per element of ``entities.hashtags``: post, user (as text), position, text."""
    exploded = posts.select(
        field("$.id", "bigint").alias("post_id"),
        field("$.user.id", "string").alias("user_id"),
        F.posexplode(field("$.entities.hashtags", "array<variant>")).alias("position", "tag"))
    return exploded.select("post_id", "user_id", F.col("position").cast("int"),
                           F.try_variant_get("tag", "$.text", "string").alias("hashtag_text"))
