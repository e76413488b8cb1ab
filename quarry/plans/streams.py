"""Refresh jobs over the raw table folders read as file streams: daily closes,
member features and the daily model monitor."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import ltv
from quarry.plans.members import AS_OF, FEATURES, member_feature_lookup
from quarry.session import scoped_name, state_dir
from quarry.sources.tables import read_or_empty, read_table
from quarry.streaming.refresh import refresh_daily_closes, refresh_member_features, refresh_monitor

PREDICTIONS = "email string, prediction_timestamp timestamp, life_time_value_prediction double"


def daily_close_stream(spark: SparkSession, root: str, pattern: str = "ticks*.parquet") -> DataFrame:
    """Keep the daily closing price table current as tick files arrive."""
    base = state_dir(spark, "streams", scoped_name("daily_closes", root))
    return refresh_daily_closes(spark, root, pattern, base).select(
        "ticker", "trade_date", "closing_price")


def member_feature_refresh_stream(spark: SparkSession, root: str, as_of: dt.date = AS_OF,
                                  members_pattern: str = "members*.parquet",
                                  sessions_pattern: str = "member_sessions*.parquet") -> DataFrame:
    """Keep the member feature table current as member and session files arrive."""
    base = state_dir(spark, "streams", scoped_name("member_features", root))
    return refresh_member_features(spark, root, members_pattern, sessions_pattern, base,
                                   as_of).select("email", *FEATURES)


def ltv_monitor_stream(spark: SparkSession, root: str) -> DataFrame:
    """Score the members who have no prediction yet, in two appends, and keep the daily monitor current.

    The predictions folder is read as a stream; the baseline is the first scoring of the 2024 spine
    rows.  Predictions, baseline and progress stay, so a later call goes on from there.
    """
    ltv.ensure_model(spark, root, "rf")
    predictions, baseline, monitor = (state_dir(spark, "streams", scoped_name(f"ltv_{name}", root))
                                      for name in ("monitored", "baseline", "monitor"))
    rows = member_feature_lookup(spark, root)
    half = ltv.uniform(1, "email") < 0.5
    scored = read_or_empty(spark, predictions, PREDICTIONS).select("email").distinct()
    for part in (half, ~half):
        waiting = rows.filter(part).join(scored, "email", "left_anti")
        if not waiting.isEmpty():
            ltv.score_members(spark, root, waiting, predictions_path=predictions)
    spine = read_table(spark, root, "member_value")
    if read_or_empty(spark, baseline, PREDICTIONS).isEmpty():
        earlier = spine.filter(F.col("year_month").startswith("2024")).select("email")
        ltv.score_members(spark, root, rows.join(earlier, "email"), predictions_path=baseline)
    actuals = spine.select("email", ltv.LABEL)
    mae = ltv.baseline_mae(read_or_empty(spark, baseline, PREDICTIONS), actuals)
    return refresh_monitor(spark, predictions, actuals, ltv.LABEL, mae, monitor)
