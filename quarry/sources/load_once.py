"""Load delivered files into a table exactly once.

A file-source stream with an ``availableNow`` trigger is a resumable batch
loader: the stream's checkpoint records which files were committed, so a
second run adds nothing, a run after new files arrive adds exactly their rows,
and a run that was stopped resumes after the last committed batch.  The file
sink's own log makes the table show only committed files, so a half-written
batch is never visible.

The checkpoint lives inside the table's folder.  A finished first load is noted
before the table gets its name.  So a table that is missing although its load was
finished has been dropped: all files are loaded again, into a new folder.  Without
the note, the first load was stopped and goes on where it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarry.sources.tables import read_or_empty
from quarry.store.tables import point_table, table_location


def delivered(source_dir: str, pattern: str) -> str:
    """Path for a file stream over what matches ``pattern`` in ``source_dir``.

    A matching file stands for itself, a matching folder for the part files in it.
    """
    return f"{source_dir.rstrip('/')}/{pattern}"


def load_files_once(spark: SparkSession, source_dir: str, pattern: str, schema: StructType,
                    table: str, base: str, fmt: str = "parquet",
                    max_files_per_trigger: int | None = None,
                    options: dict | None = None,
                    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Append not yet loaded files matching ``pattern`` in ``source_dir`` to ``table``.

    A folder that matches is a table in part files; each of them counts as a file.  With the
    option ``recursiveFileLookup``, ``pattern`` is for file names at any depth instead.
    Files are read with the declared ``schema``; ``transform`` turns their rows into the
    table's, without aggregating.  The table is created on the
    first run below ``base``.  Returns the table.
    """
    finished = f"{base.rstrip('/')}/finished"
    location = table_location(spark, table)
    if location is None:
        location = f"{base.rstrip('/')}/load_{read_or_empty(spark, finished, 'location string').distinct().count()}"
    else:
        # The table points at the data folder; its checkpoint sits beside it.
        location = location.removeprefix("file:").rstrip("/").removesuffix("/data")
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if (options or {}).get("recursiveFileLookup"):
        files = reader.option("pathGlobFilter", pattern).load(source_dir)
    else:
        files = reader.load(delivered(source_dir, pattern))
    stream = transform(files)
    query = (stream.writeStream.format("parquet")
             .option("checkpointLocation", f"{location}/_checkpoint")
             .trigger(availableNow=True)
             .start(f"{location}/data"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    if table_location(spark, table) is None:
        spark.createDataFrame([(location,)], "location string").coalesce(1).write.mode("append").parquet(finished)
        point_table(spark, table, f"{location}/data")
    else:
        spark.catalog.refreshTable(table)
    return spark.table(table)
