"""Incremental refresh of the daily closes, the member features and the daily
model monitor.

Tables refreshed by ``foreachBatch`` hold their own state: each micro-batch
reads only the partitions its rows touch, merges, and writes new versions of
those partitions whose content changed, which take effect in one step
(:class:`~quarry.store.partitions.PartitionedTable`).  A stop at any point leaves
the last complete state.  The merge is idempotent -- a maximum, or a deduplication
of copies -- so a batch that is replayed afterwards ends in the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.timeseries import daily_close
from quarry.sources.load_once import delivered
from quarry.sources.tables import read_or_empty
from quarry.store.partitions import PartitionedTable

TICK_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("last_date", T.LongType()),
    T.StructField("last_time", T.LongType()), T.StructField("last_price", T.DoubleType()),
    T.StructField("last_vol", T.LongType()), T.StructField("msg_type", T.IntegerType()),
    T.StructField("security_type", T.IntegerType())])


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


# --------------------------------------------------------------- daily closes

CLOSE_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()), T.StructField("closing_price", T.DoubleType()),
    T.StructField("closing_time", T.LongType()), T.StructField("trade_date", T.DateType())])


def _limit(max_files: int | None) -> dict[str, int]:
    """Reader option for at most ``max_files`` files per batch; without it a batch takes all new files."""
    return {} if max_files is None else {"maxFilesPerTrigger": max_files}


def refresh_daily_closes(spark: SparkSession, source_dir: str, pattern: str, base: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the closes below ``base`` (partitioned by trade date) equal to those of all ticks read.

    A late tick for an earlier date replaces that date's close when it is
    later in the day; dates whose closes did not change are not rewritten.
    """
    keys = ["ticker", "trade_date"]

    def closes(session: SparkSession) -> PartitionedTable:
        return PartitionedTable(session, f"{base}/close_versions", CLOSE_SCHEMA, "trade_date")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table = closes(batch.sparkSession)
        new = daily_close(batch).checkpoint(eager=True)
        old = table.read([r[0] for r in new.select("trade_date").distinct().collect()])
        both = old.select("ticker", "trade_date", "closing_price", "closing_time").unionByName(
            new.select("ticker", "trade_date", "closing_price", "closing_time"))
        merged = both.groupBy(*keys).agg(
            F.max(F.struct("closing_time", "closing_price")).alias("tp")).select(
            *keys, F.col("tp.closing_price").alias("closing_price"),
            F.col("tp.closing_time").alias("closing_time"))
        merged = merged.checkpoint(eager=True)
        changed = merged.join(old, keys + ["closing_price", "closing_time"], "left_anti")
        changed_dates = [r[0] for r in changed.select("trade_date").distinct().collect()]
        table.replace(merged.filter(F.col("trade_date").isin(changed_dates)), changed_dates)

    stream = (spark.readStream.schema(TICK_SCHEMA).options(**_limit(max_files_per_trigger))
              .parquet(delivered(source_dir, pattern)))
    _run(stream, merge, f"{base}/close_progress")
    return closes(spark).read()


# ------------------------------------------------------------- member features

MEMBER_ROW = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("email", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("membership_status", T.StringType()),
    T.StructField("member_join_date", T.DateType()),
    T.StructField("avg_session_length_min", T.DoubleType()),
    T.StructField("avg_time_on_app_min", T.DoubleType()),
    T.StructField("avg_time_on_website_min", T.DoubleType())])
MEMBER_COLS = ["gender", "membership_status", "member_join_date"]
SESSION_COLS = ["avg_session_length_min", "avg_time_on_app_min", "avg_time_on_website_min"]


def refresh_member_features(spark: SparkSession, source_dir: str, members_pattern: str,
                            sessions_pattern: str, base: str, as_of: dt.date,
                            buckets: int = 16, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the features below ``base`` equal to the member features over all rows read.

    Member and session rows arrive as one stream.  Rows are placed in hash
    buckets of the email; a batch rewrites the member state, session state
    and features of the buckets its rows fall in, and nothing else.
    """
    from quarry.plans.members import behaviour_features, profile_features

    def src(pattern: str, kind: str, cols: list[str]) -> DataFrame:
        schema = T.StructType([f for f in MEMBER_ROW.fields if f.name in ["email"] + cols])
        s = (spark.readStream.schema(schema).options(**_limit(max_files_per_trigger))
             .parquet(delivered(source_dir, pattern)))
        return s.select(F.lit(kind).alias("source"), *[
            (F.col(f.name) if f.name in ["email"] + cols else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in MEMBER_ROW.fields if f.name != "source"])

    stream = src(members_pattern, "members", MEMBER_COLS).unionByName(
        src(sessions_pattern, "sessions", SESSION_COLS))
    bucket = F.pmod(F.xxhash64("email"), F.lit(buckets)).cast("int")

    nothing = spark.createDataFrame([], MEMBER_ROW)
    schemas = {kind: nothing.select("email", *cols).schema for kind, cols in (("members", MEMBER_COLS), ("sessions", SESSION_COLS))}
    schemas["features"] = profile_features(nothing, as_of).join(behaviour_features(nothing), "email", "full").schema

    def table(session: SparkSession, kind: str) -> PartitionedTable:
        fields = [*schemas[kind].fields, T.StructField("bucket", T.IntegerType())]
        return PartitionedTable(session, f"{base}/{kind}_versions", T.StructType(fields), "bucket")

    def merge(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("bucket", bucket).checkpoint(eager=True)
        hit = [r[0] for r in b.select("bucket").distinct().collect()]
        if not hit:
            return
        states = {}
        for kind, cols in (("members", MEMBER_COLS), ("sessions", SESSION_COLS)):
            new = b.filter(F.col("source") == kind).select("email", *cols, "bucket")
            stored = table(batch.sparkSession, kind)
            states[kind] = stored.read(hit).unionByName(new).dropDuplicates(["email"]).checkpoint(eager=True)
            stored.replace(states[kind], hit)
        feats = profile_features(states["members"], as_of).join(
            behaviour_features(states["sessions"]), "email", "full")
        table(batch.sparkSession, "features").replace(feats.withColumn("bucket", bucket), hit)

    _run(stream, merge, f"{base}/member_progress")
    return table(spark, "features").read().drop("bucket")


# --------------------------------------------------------------- model monitor

PREDICTION_SCHEMA = T.StructType([
    T.StructField("email", T.StringType()), T.StructField("prediction_timestamp", T.TimestampType()),
    T.StructField("life_time_value_prediction", T.DoubleType())])


def monitor_sums(predictions: DataFrame, actuals: DataFrame, label: str) -> DataFrame:
    """Mergeable per-day sums: counts, null predictions, squared, absolute and relative errors."""
    p = predictions.join(actuals, "email", "left")
    y, yhat = F.col(label), F.col("life_time_value_prediction")
    both = y.isNotNull() & yhat.isNotNull()
    err = F.when(both, y - yhat)
    # The UTC day from Unix seconds, whatever the session time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("prediction_timestamp") / 86400).cast("int"))
    return p.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(yhat.isNull()).alias("n_null_pred"),
        F.count_if(both).alias("n_both"), F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.sum(F.when(both, F.abs(err) / F.greatest(F.abs(y), F.lit(1e-9)))).alias("sape"))


def figures_from_sums(sums: DataFrame, baseline_mae: float | None) -> DataFrame:
    return sums.select(
        "day", "n", "n_null_pred", F.sqrt(F.try_divide("sse", "n_both")).alias("rmse"),
        F.try_divide("sae", "n_both").alias("mae"), F.try_divide("sape", "n_both").alias("mape"),
        F.lit(baseline_mae).cast("double").alias("baseline_mae"))


def refresh_monitor(spark: SparkSession, predictions_dir: str, actuals: DataFrame, label: str,
                    baseline_mae: float | None, base: str) -> DataFrame:
    """Daily monitor figures over a predictions folder read as a stream.

    The per-day sums are a streaming aggregation whose state lives in the
    checkpoint (one row per day); each batch appends the complete, small
    result as one file, and the last batch is the answer.  A late prediction
    updates its own day.
    """
    stream = spark.readStream.schema(PREDICTION_SCHEMA).parquet(
        predictions_dir)
    sums = monitor_sums(stream, actuals, label)
    out = f"{base}/sums_by_batch"

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id).cast("long")).coalesce(1).write.mode("append").parquet(out)

    q = (sums.writeStream.outputMode("complete").foreachBatch(emit)
         .option("checkpointLocation", f"{base}/monitor_progress").trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    columns = [f"{f.name} {f.dataType.simpleString()}" for f in sums.schema]
    all_sums = read_or_empty(spark, out, ", ".join([*columns, "batch long"]))
    last = all_sums.agg(F.max("batch")).first()[0]
    return figures_from_sums(all_sums.filter(F.col("batch") == last).drop("batch").dropDuplicates(["day"]), baseline_mae)
