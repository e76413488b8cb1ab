"""Named tables over Parquet folders, with versions for tables that change.

Parquet tables cannot be updated in place, and a job may not overwrite the
folder it reads.  A change is therefore written as a new version folder, and
the table name is then pointed at it; readers of the old version are not
disturbed and the old files stay until someone removes them on purpose.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def save_table(df: DataFrame, name: str, location: str, mode: str = "overwrite",
               partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the named external table at ``location``.

    ``mode`` is ``overwrite`` (replace the rows), ``append``, or
    ``errorifexists``.  Returns a fresh scan of the table.
    """
    w = df.write.mode(mode).format("parquet").option("path", location)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def point_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Make ``name`` an external Parquet table over ``location``.

    Dropping an external table leaves its files alone, so re-pointing never
    deletes data.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} USING parquet LOCATION '{location}'")
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def write_new_version(df: DataFrame, name: str, base: str,
                      note: dict | None = None) -> tuple[DataFrame, str]:
    """Write ``df`` to a new version folder below ``base`` and point ``name`` at it.

    ``df`` may read the current version of the same table: the new rows go to a
    different folder, so nothing is overwritten while it is being read.  A
    small JSON note (row counts, the change applied) is kept beside the data.
    """
    spark = df.sparkSession
    version = uuid.uuid4().hex[:12]
    location = f"{base.rstrip('/')}/{version}"
    df.write.mode("errorifexists").parquet(location)
    if note is not None:
        payload = json.dumps({"table": name, "version": version, **note}, default=str)
        spark.createDataFrame([(payload,)], "note string").coalesce(1).write.mode(
            "errorifexists").text(f"{base.rstrip('/')}/_notes/{version}")
    return point_table(spark, name, location), location
