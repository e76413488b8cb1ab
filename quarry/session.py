"""Session helpers: a scratch area on shared storage and a local session builder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep state write below it, so it must be storage
    every executor can reach (HDFS, S3, a network mount).  The Spark context's
    checkpoint directory is set from it when that is still unset.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for this application's tables, models and stream checkpoints.

    The path is stable for the lifetime of the Spark application, so a second
    call of a load-once or refresh job in the same application sees the state
    the first call left.
    """
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_root(spark), "quarry", app, *parts])


def state_dir(spark: SparkSession, *parts: str) -> str:
    """A folder whose content outlives this application.

    For loaded tables, stream progress and model registries: a later application
    with the same checkpoint folder goes on from there.
    """
    return "/".join([checkpoint_root(spark), "quarry", "state", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder below :func:`work_dir`."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def scoped_name(name: str, source: str) -> str:
    """A table name unique to one source folder.

    Jobs that keep state between runs (load-once tables, refreshed tables)
    must not mix rows of different source folders under one name.
    """
    import hashlib

    return f"{name}_{hashlib.md5(source.encode()).hexdigest()[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint files live in the shared checkpoint folder, so they survive
    the loss of an executor (unlike a local checkpoint or a cache).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def local_session(cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the library is tuned for.

    On a cluster, build the session with the cluster's own settings instead;
    the library only needs ``spark.checkpoint.dir`` and a UTC session time zone.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("quarry")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
