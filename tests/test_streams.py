import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, duck

from quarry.plans import ltv, members, streams
from quarry.plans.markets import DAILY_CLOSE_SQL
from quarry.store.partitions import PartitionedTable
from quarry.streaming.refresh import refresh_daily_closes, refresh_member_features, refresh_monitor


def split_file(src: Path, dst: Path, prefix: str, parts: int, start: int = 0) -> list[Path]:
    """Cut a table into ``parts`` files in arrival order, as deliveries would."""
    t = pq.read_table(src)
    n = t.num_rows
    out = []
    for i in range(parts):
        p = dst / f"{prefix}_{start + i:03d}.parquet"
        pq.write_table(t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), p)
        out.append(p)
    return out


def test_daily_close_stream_equals_batch(spark, sf01, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    files = split_file(Path(sf01) / "ticks.parquet", land, "ticks", 6)
    held = [f.rename(tmp_path / f.name) for f in files[4:]]
    base = str(tmp_path / "state")
    refresh_daily_closes(spark, str(land), "ticks*.parquet", base).count()
    for f in held:  # later deliveries, with late ticks among them
        f.rename(land / f.name)
    out = refresh_daily_closes(spark, str(land), "ticks*.parquet", base)
    want = duck(sf01, DAILY_CLOSE_SQL)
    got = out.select("ticker", "trade_date", "closing_price").collect()
    assert_same_rows(got, want, 2)
    # a replay of every batch from scratch changes nothing
    replay = refresh_daily_closes(spark, str(land), "ticks*.parquet", base + "_replay")
    assert_same_rows(replay.select("ticker", "trade_date", "closing_price").collect(), want, 2)
    again = refresh_daily_closes(spark, str(land), "ticks*.parquet", base)
    assert_same_rows(again.select("ticker", "trade_date", "closing_price").collect(), want, 2)


def test_streams_lose_nothing_when_stopped_within_a_write(spark, sf01, tmp_path, monkeypatch):
    land = tmp_path / "land"
    land.mkdir()
    for table in ("ticks", "members", "member_sessions"):
        split_file(Path(sf01) / f"{table}.parquet", land, table, 3)
    closes = lambda: refresh_daily_closes(spark, str(land), "ticks*.parquet", str(tmp_path / "c"), 1)
    features = lambda: refresh_member_features(spark, str(land), "members*.parquet", "member_sessions*.parquet",
                                               str(tmp_path / "m"), members.AS_OF, 4, 1)
    switch = PartitionedTable._switch
    for job, survives in ((closes, 1), (features, 4)):
        done = []

        def stop_later(table, entries):
            if len(done) == survives:  # new files are written, but not yet current
                raise RuntimeError("stopped")
            done.append(1)
            switch(table, entries)

        with monkeypatch.context() as stopped, pytest.raises(Exception, match="stopped"):
            stopped.setattr(PartitionedTable, "_switch", stop_later)
            job()
    assert_same_rows(closes().select("ticker", "trade_date", "closing_price").collect(), duck(sf01, DAILY_CLOSE_SQL), 2)
    assert_same_rows(features().select("email", *members.FEATURES).collect(), duck(sf01, members.MEMBER_FEATURES_SQL), 1)


def test_member_feature_stream_equals_batch(spark, sf01, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    m = split_file(Path(sf01) / "members.parquet", land, "members", 3)
    s = split_file(Path(sf01) / "member_sessions.parquet", land, "member_sessions", 3)
    later = [f.rename(tmp_path / f.name) for f in (m[2], s[1], s[2])]
    base = str(tmp_path / "state")
    refresh_member_features(spark, str(land), "members*.parquet", "member_sessions*.parquet", base,
                            members.AS_OF)
    for f in later:
        f.rename(land / f.name)
    out = refresh_member_features(spark, str(land), "members*.parquet", "member_sessions*.parquet",
                                  base, members.AS_OF)
    got = out.select("email", *members.FEATURES).collect()
    assert_same_rows(got, duck(sf01, members.MEMBER_FEATURES_SQL), 1)


def test_monitor_stream_equals_batch(spark, sf01, tmp_path):
    ltv.ensure_model(spark, sf01, "rf")
    rows = members.member_feature_lookup(spark, sf01)
    preds = str(tmp_path / "preds")
    half = ltv.uniform(3, "email") < 0.5
    ltv.score_members(spark, sf01, rows.filter(half), predictions_path=preds)
    actuals = ltv.read_table(spark, sf01, "member_value").select("email", ltv.LABEL)
    first = refresh_monitor(spark, preds, actuals, ltv.LABEL, 1.0, str(tmp_path / "m"))
    ltv.score_members(spark, sf01, rows.filter(~half), predictions_path=preds)
    out = refresh_monitor(spark, preds, actuals, ltv.LABEL, 1.0, str(tmp_path / "m")).collect()
    batch = ltv.monitor_figures(spark.read.parquet(preds), actuals,
                                spark.read.parquet(preds)).collect()
    assert first.count() >= 1
    assert len(out) == len(batch)
    a, b = sorted(out), sorted(batch)
    for x, y in zip(a, b):
        assert x["n"] == y["n"] and x["n_null_pred"] == y["n_null_pred"]
        assert math.isclose(x["rmse"], y["rmse"], rel_tol=1e-9)
        assert math.isclose(x["mape"], y["mape"], rel_tol=1e-9)


def test_stream_jobs_run(spark, sf01):
    assert streams.daily_close_stream(spark, sf01).count() > 0
    assert streams.member_feature_refresh_stream(spark, sf01).count() > 0
    monitor = streams.ltv_monitor_stream(spark, sf01).collect()
    assert len(monitor) == 1 and streams.ltv_monitor_stream(spark, sf01).collect() == monitor
