"""Reading the raw tables and collapsing delivered repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy Parquet scan of table ``name`` in folder ``root``.

    Column pruning and filter pushdown reach the scan because everything
    downstream is declared through the DataFrame API.
    """
    return spark.read.parquet(table_path(root, name))


def collapse_repeats(df: DataFrame, keys: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per key.

    The source systems re-deliver whole rows (a file loaded twice), so rows
    with equal keys are copies and any one of them can stand for the others.
    Deduplicating on the key alone hashes fewer bytes than on the whole row;
    the aggregation is partial on the map side, so a heavily repeated key does
    not pile up in one task.
    """
    if keys:
        return df.dropDuplicates(list(keys))
    return df.dropDuplicates()


def records_as_variant(df: DataFrame, name: str = "record") -> DataFrame:
    """Each row as one semi-structured value (column name to value), JVM-side."""
    from pyspark.sql import functions as F

    return df.select(F.to_variant_object(F.struct(*df.columns)).alias(name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or no rows where nothing was written yet.

    Any other failure is raised: a registry that cannot be read is not an empty one.
    """
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
