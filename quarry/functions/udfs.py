"""User-defined functions: functions from a code file, functions with a side file,
table functions, JSON documents with an outer array, and scoring with a caller's model.

Built-in column expressions are always preferred; these are for logic that
Spark cannot express.  Batch (Arrow) functions process column batches and
beat row-at-a-time functions by a wide margin.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from types import ModuleType

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def function_from_file(path: str, name: str) -> Callable:
    """The function ``name`` of the code file ``path``, as the file is now.

    The function travels to the executors with its code, not as an import.  So two versions of a file
    can be used side by side, and a changed file takes effect the next time this is called.  The file may
    import what is installed on the executors, but not its neighbours.
    """
    source = Path(path).read_bytes()
    # a module name that nobody can import makes Spark send the code itself
    module = ModuleType(f"{Path(path).stem}_{hashlib.sha256(source).hexdigest()[:16]}")
    exec(compile(source, path, "exec"), module.__dict__)
    return getattr(module, name)


def register_from_file(spark: SparkSession, path: str, func_name: str, name: str, return_type) -> Callable:
    """Register ``func_name`` from the code file ``path`` as SQL function ``name``."""
    return spark.udf.register(name, F.udf(function_from_file(path, func_name), return_type))


def lookup_function(spark: SparkSession, json_path: str, default=None) -> Callable:
    """A batch function mapping keys through a JSON side file, loaded once per worker.

    The file is distributed with ``addFile`` and read the first time a worker
    evaluates the function; later batches reuse it.
    """
    from pyspark import SparkFiles

    spark.sparkContext.addFile(json_path)
    fname = os.path.basename(json_path)
    cache: dict = {}

    @F.pandas_udf(T.StringType())
    def lookup(keys: pd.Series) -> pd.Series:
        if "table" not in cache:
            with open(SparkFiles.get(fname)) as fh:
                cache["table"] = json.load(fh)
        table = cache["table"]
        return keys.map(lambda k: table.get(str(k), default) if k is not None else default)

    return lookup


def word_count_table_function():
    """A table function: per input row, (word, count) rows; at the end of each
    partition, a (None, total) row.

    Use in SQL as ``word_count(TABLE(t) PARTITION BY key)`` after
    ``spark.udtf.register('word_count', word_count_table_function())``; the
    input table's first column must be the text.
    """
    from pyspark.sql.functions import udtf

    @udtf(returnType="word string, count long")
    class WordCount:
        def __init__(self):
            self.total = 0

        def eval(self, row):
            counts: dict[str, int] = {}
            text = row[0]
            for w in (text or "").split():
                counts[w] = counts.get(w, 0) + 1
            for w, c in counts.items():
                self.total += c
                yield w, c

        def terminate(self):
            yield None, self.total

    return WordCount


def read_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """One variant per JSON document; a document that is an array gives one row per element.

    Files are read whole (a document may span lines); invalid documents give
    no rows.
    """
    docs = spark.read.text(path, wholetext=True).select(F.try_parse_json("value").alias("v"))
    docs = docs.filter(F.col("v").isNotNull())
    arr = F.try_variant_get(F.col("v"), "$", "array<variant>")
    return docs.select(F.explode(F.when(arr.isNotNull(), arr).otherwise(F.array(F.col("v"))))
                       .alias("value"))


def score_with_loader(df: DataFrame, loader: Callable[[], object],
                      predict: Callable[[object, pd.DataFrame], pd.DataFrame],
                      schema: str) -> DataFrame:
    """Score ``df`` with a caller's model: ``loader()`` runs once per task, then
    ``predict(model, batch)`` returns the batch's output frame."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = loader()
        for pdf in batches:
            yield predict(model, pdf)

    return df.mapInPandas(run, schema)
