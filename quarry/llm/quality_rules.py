"""Quality rules as one threshold table, compiled into one Spark projection.

Every measure is built from Spark's own functions, so a text is judged where it is read,
without a shuffle and without Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Very common words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "was", "are", "on", "be", "at",
              "der", "die", "das", "und", "den", "von", "zu", "mit", "sich", "des", "für", "nicht", "ein", "als",
              "le", "la", "les", "de", "et", "des", "en", "un", "une", "que", "qui", "dans", "pour", "pas",
              "el", "los", "las", "y", "por", "con", "no", "una", "su", "para", "es", "se")

#: (name, measure as SQL over the counted columns, least, most); null is no bound.
THRESHOLDS = (
    ("word length", "word_chars / n_words", 1.5, 25.0),
    ("symbols to words", "n_symbols / n_words", None, 0.25),
    ("stop words", "n_stop_words / n_words", 0.01, None),
    ("repeated lines", "n_dup_lines / n_lines", None, 0.5),
)
WINDOW = 8


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the thresholds use, for every row of ``docs``.

    A null text counts as empty.  Words are separated by ASCII white space.  ``n_dup_lines``
    counts lines with a word that equal an earlier line; ``n_repeat_words`` words that lie in
    an eight-word window found twice or more in the text.
    """
    longs = lambda **columns: {k: c.cast("long") for k, c in columns.items()}
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    split = docs.select("doc_id", text.alias("text")).select(
        "doc_id", "text", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = split.select(
        "doc_id", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        *(c.alias(k) for k, c in longs(
            n_words=F.size("words"), word_chars=F.length(F.array_join("words", "")),
            n_symbols=F.regexp_count("text", F.lit("[#*$%&|<>]")),
            n_stop_words=F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))),
            n_lines=F.size("lines"), n_dup_lines=F.size("lines") - F.size(F.array_distinct("lines"))).items()))
    kept = [c for c in counted.columns if c != "hashes"]
    # a window's hash covers the hashes of its words
    windows = counted.select(*kept, F.when(F.col("n_words") > WINDOW, F.transform(
        F.sequence(F.lit(1), F.size("hashes") - WINDOW + 1),
        lambda i: F.xxhash64(*(F.element_at("hashes", i + k) for k in range(WINDOW))))).alias("windows"))
    ordered = windows.select(*kept, F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ordered"))
    places = ordered.select(*kept, F.sort_array(F.filter(F.transform("ordered", lambda x, k: F.when(
        (F.get("ordered", k - 1)["h"] == x["h"]) | (F.get("ordered", k + 1)["h"] == x["h"]), x["i"])),
        lambda i: i.isNotNull())).alias("places"))
    covered = F.aggregate(F.transform("places", lambda i, k: F.least(
        F.lit(WINDOW), F.coalesce(F.get("places", k + 1) - i, F.lit(WINDOW)))), F.lit(0), lambda n, m: n + m)
    return places.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def failed_rules(thresholds: Sequence[tuple[str, str, float | None, float | None]] = THRESHOLDS) -> Column:
    """Names of the rules a row of counts breaks, as one array expression."""
    broken = []
    for name, measure, least, most in thresholds:
        value = F.expr(f"try_divide({measure.replace(' / ', ', ')})") if " / " in measure else F.expr(measure)
        outside = F.lit(False)
        if least is not None:
            outside |= value < least
        if most is not None:
            outside |= value > most
        broken.append(F.when(outside, F.lit(name)))
    return F.array_compact(F.array(*broken))


def judge_texts(docs: DataFrame, thresholds: Sequence[tuple[str, str, float | None, float | None]] = THRESHOLDS,
                min_words: int = 20, max_repeated_percent: int = 30) -> DataFrame:
    """The counts of every text, ``base_failed``, ``failed_rules`` and ``kept``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows are
    judged each.  ``base_failed`` marks texts that are short or mostly repetition; a text
    without words is among them.
    """
    base = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    return text_counts(docs).withColumns({"base_failed": base, "failed_rules": failed_rules(thresholds)}) \
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by the threshold table."""
    return judge_texts(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")
