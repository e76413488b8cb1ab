"""A partitioned table whose partitions are replaced together, in one step.

New versions of partitions go to folders of their own, and one small file then lists them as the
current ones.  Readers see the table before or after that file, never in between; a job that stops
earlier leaves the table as it was.  Partitions that are not replaced keep their files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import read_or_empty

_COMMITS = "commit long, part string, version string, rows long"


class PartitionedTable:
    """Rows of ``schema`` below ``base``, partitioned by the integer or date column ``partition`` (never null)."""

    def __init__(self, spark: SparkSession, base: str, schema: T.StructType, partition: str):
        self.spark, self.base, self.schema, self.partition = spark, base.rstrip("/"), schema, partition

    def _commits(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.base}/commits", _COMMITS)

    def partitions(self) -> dict[str, T.Row]:
        """``version`` and ``rows`` of each current partition."""
        latest = self._commits().groupBy("part").agg(F.max_by(F.struct("version", "rows"), "commit").alias("now"))
        return {r.part: r.now for r in latest.where("now.rows > 0").collect()}

    def folder(self, part: str, version: str) -> str:
        return f"{self.base}/data/version={version}/{self.partition}={part}"

    def read(self, parts: Iterable | None = None) -> DataFrame:
        """The current rows, of all partitions or of those in ``parts``."""
        wanted = None if parts is None else set(map(str, parts))
        folders = [self.folder(p, now.version) for p, now in self.partitions().items() if wanted is None or p in wanted]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.base}/data").parquet(*folders) \
            .select(*self.schema.names)

    def replace(self, rows: DataFrame, parts: Iterable) -> None:
        """Make ``rows`` the content of the partitions ``parts``, which may come from this table.

        A partition without rows is removed.
        """
        parts = sorted(set(map(str, parts)))
        if not parts:
            return
        version = uuid.uuid4().hex[:12]
        target = f"{self.base}/data/version={version}"
        # few files a partition; the rows of a large one are spread over tasks
        rows.select(*self.schema.names).hint("rebalance", self.partition) \
            .write.partitionBy(self.partition).parquet(target)
        written = self.spark.read.schema(self.schema).parquet(target).groupBy(
            F.col(self.partition).cast("string").alias("part")).count()
        counts = {r.part: r["count"] for r in written.collect()}
        if unexpected := set(counts).difference(parts):
            raise ValueError(f"rows of partitions that are not to be replaced: {sorted(map(str, unexpected))}")
        commit = (self._commits().agg(F.max("commit")).first()[0] or 0) + 1
        self._switch([(commit, p, version, counts.get(p, 0)) for p in parts])

    def _switch(self, entries: list[tuple]) -> None:
        self.spark.createDataFrame(entries, _COMMITS).coalesce(1).write.mode("append").parquet(f"{self.base}/commits")

    def publish(self, name: str) -> DataFrame:
        """Name the current partitions as a table in the catalog, without moving or copying them."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema)
        self.spark.sql(f"DROP TABLE IF EXISTS `{name}`")  # an external table: its files stay
        self.spark.sql(f"CREATE TABLE `{name}` ({columns}) USING parquet PARTITIONED BY (`{self.partition}`) "
                       f"LOCATION '{self.base}/published'")
        current = [f"PARTITION (`{self.partition}` = '{p}') LOCATION '{self.folder(p, now.version)}'"
                   for p, now in self.partitions().items()]
        for at in range(0, len(current), 500):
            self.spark.sql(f"ALTER TABLE `{name}` ADD {' '.join(current[at:at + 500])}")
        return self.spark.table(name).select(*self.schema.names)
