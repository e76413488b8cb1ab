"""A feature store on Parquet: keyed, versioned, described feature views and
immutable training data sets.

Every view version and data set version is written once to its own folder.
A registry table (Parquet, append-only) records for each version its entity
keys, column descriptions, location and sources, so the store can list,
read, join and trace what it holds.  Nothing is ever overwritten or deleted:
replacing a view version writes a new folder and a newer registry row.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quarry.sources.tables import read_or_empty

REGISTRY_SCHEMA = ("kind string, name string, version string, entity_keys string, "
                   "columns string, location string, sources string, labels string, "
                   "created_at timestamp")


class VersionExists(RuntimeError):
    pass


class FeatureStore:
    """Feature views and data sets below ``root`` (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.registry_path = f"{self.root}/_registry"

    # ----------------------------------------------------------- registry
    def registry(self) -> DataFrame:
        return read_or_empty(self.spark, self.registry_path, REGISTRY_SCHEMA)

    def _record(self, **row) -> None:
        row.setdefault("created_at", dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        cols = [c.split()[0] for c in REGISTRY_SCHEMA.split(", ")]
        self.spark.createDataFrame([tuple(row.get(c) for c in cols)], REGISTRY_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(self.registry_path)

    def _latest(self, kind: str, name: str, version: str | None = None):
        r = self.registry().filter((F.col("kind") == kind) & (F.col("name") == name))
        if version is not None:
            r = r.filter(F.col("version") == version)
        return r.orderBy(F.desc("created_at")).first()

    def list(self, kind: str = "view") -> DataFrame:
        return self.registry().filter(F.col("kind") == kind).select(
            "name", "version", "entity_keys", "location", "created_at")

    # -------------------------------------------------------------- views
    def register_view(self, name: str, version: str, df: DataFrame, entity_keys: Sequence[str],
                      descriptions: dict[str, str] | None = None, sources: Sequence[str] = (),
                      overwrite: bool = False) -> DataFrame:
        """Materialize ``df`` as version ``version`` of view ``name``.

        The entity key must be unique; an existing version is refused unless
        ``overwrite`` is set, in which case a newer copy supersedes it.
        """
        if not overwrite and self._latest("view", name, version) is not None:
            raise VersionExists(f"feature view {name} version {version} exists")
        dupes = df.groupBy(*entity_keys).count().filter(F.col("count") > 1).limit(1).count()
        if dupes:
            raise ValueError(f"entity key {list(entity_keys)} of view {name} is not unique")
        location = f"{self.root}/views/{name}/{version}/{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(location)
        cols = {c: (descriptions or {}).get(c, "") for c in df.columns}
        self._record(kind="view", name=name, version=version, entity_keys=json.dumps(list(entity_keys)),
                     columns=json.dumps(cols), location=location, sources=json.dumps(list(sources)))
        return self.spark.read.parquet(location)

    def has_view(self, name: str, version: str) -> bool:
        return self._latest("view", name, version) is not None

    def read_view(self, name: str, version: str | None = None) -> DataFrame:
        row = self._latest("view", name, version)
        if row is None:
            raise KeyError(f"no feature view {name} {version or ''}")
        return self.spark.read.parquet(row["location"])

    def view_keys(self, name: str, version: str | None = None) -> list[str]:
        return json.loads(self._latest("view", name, version)["entity_keys"])

    def describe_view(self, name: str, version: str | None = None) -> dict[str, str]:
        return json.loads(self._latest("view", name, version)["columns"])

    def retrieve(self, spine: DataFrame, views: Sequence[tuple[str, str | None]]) -> DataFrame:
        """Add the features of each view to the spine by its entity keys.

        Spine rows without features are kept with nulls (left joins).
        """
        out = spine
        for name, version in views:
            keys = self.view_keys(name, version)
            v = self.read_view(name, version)
            feats = [c for c in v.columns if c not in keys and c not in out.columns]
            out = out.join(v.select(*keys, *feats), keys, "left")
        return out

    # ------------------------------------------------------------ data sets
    def generate_dataset(self, name: str, version: str, spine: DataFrame,
                         views: Sequence[tuple[str, str | None]],
                         label_cols: Sequence[str]) -> DataFrame:
        """Write an immutable snapshot of the spine joined to the views' features.

        Writing an existing version fails.  The labels and the exact view
        versions used are recorded in the registry.
        """
        if self._latest("dataset", name, version) is not None:
            raise VersionExists(f"data set {name} version {version} exists")
        resolved = []
        for vname, vversion in views:
            row = self._latest("view", vname, vversion)
            resolved.append(f"view:{vname}:{row['version']}")
        df = self.retrieve(spine, views)
        location = f"{self.root}/datasets/{name}/{version}/{uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(location)
        self._record(kind="dataset", name=name, version=version, entity_keys=json.dumps([]),
                     columns=json.dumps({c: "" for c in df.columns}), location=location,
                     sources=json.dumps(resolved), labels=json.dumps(list(label_cols)))
        return self.spark.read.parquet(location)

    def read_dataset(self, name: str, version: str | None = None) -> DataFrame:
        row = self._latest("dataset", name, version)
        if row is None:
            raise KeyError(f"no data set {name} {version or ''}")
        return self.spark.read.parquet(row["location"])

    def lineage_edges(self) -> DataFrame:
        """(source, target) edges from each recorded version to what it was built from."""
        reg = self.registry().select(
            F.concat_ws(":", "kind", "name", "version").alias("target"),
            F.from_json("sources", "array<string>").alias("src"))
        return reg.select(F.explode("src").alias("source"), "target")
