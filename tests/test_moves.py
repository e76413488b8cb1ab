"""Significant moves against a plain loop over each series."""

import datetime as dt
import random

import pytest

from quarry.operators import moves
from quarry.plans.markets import tick_price_moves


def plain_moves(rows, share):
    """``{key: [(order, value, previous, reason)]}`` of (key, order, value) rows."""
    series = {}
    for key, order, value in sorted({r for r in rows if None not in r}):
        series.setdefault(key, []).append((order, value))
    out = {}
    for key, points in series.items():
        found, last = [], None
        for i, (order, value) in enumerate(points):
            if last is None:
                found.append((order, value, None, "first"))
            elif abs(value - last) > share * abs(last):
                found.append((order, value, last, "move"))
            elif i == len(points) - 1:
                found.append((order, value, last, "last"))
                continue
            else:
                continue
            last = value
        out[key] = found
    return out


def series_of(result, key, order, value, previous):
    found = {}
    for r in sorted(result.collect(), key=lambda r: (r[key], r.move_no)):
        found.setdefault(r[key], []).append((r[order], r[value], r[previous], r.reason))
        assert r.move_no == len(found[r[key]])
    return found


@pytest.mark.parametrize("chunk", [3, 50, 16_384])
@pytest.mark.parametrize("share", [0.0, 0.02, 0.5])
def test_moves_equal_a_plain_loop(spark, monkeypatch, chunk, share):
    monkeypatch.setattr(moves, "CHUNK", chunk)
    draw, price, rows = random.Random(9), 100.0, []
    for i in range(3000):
        price += draw.choice([-1, 0, 0, 1, 0.3]) if i % 700 > 300 else 0.01  # calm, rising and restless stretches
        rows.append((draw.choice("AAAAAB"), i // 2, round(price, 2)))
    rows += [("C", i, float(i % 7 - 3)) for i in range(60)] + [("D", 1, 5.0), ("E", 1, 0.0), ("E", 2, 0.0), ("E", 3, 1.0)]
    rows += rows[:200] + [("A", None, 1.0), (None, 1, 1.0), ("A", 1, None), ("F", 1, None)]
    draw.shuffle(rows)
    frame = spark.createDataFrame(rows, "ticker string, at long, price double")
    got = series_of(moves.significant_moves(frame, "ticker", "at", "price", share), "ticker", "at", "price", "previous")
    assert got == plain_moves(rows, share)
    assert moves.significant_moves(frame.where("at < 0"), "ticker", "at", "price").count() == 0


def test_chains_pass_through_quiet_chunks():
    values = [100.0, 103.0, 103.0, 103.5, 99.0]
    starts, ends, counts = moves._summary(moves.np.array(values), 0.02)
    assert list(zip(starts, ends, counts)) == [(100.0, 99.0, 3), (103.0, 99.0, 2), (103.5, 99.0, 2), (99.0, 99.0, 1)]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_tick_price_moves(spark, request, folder, monkeypatch):
    monkeypatch.setattr(moves, "CHUNK", 100)
    root, rows = request.getfixturevalue(folder), []
    for t in spark.read.parquet(f"{root}/ticks.parquet").where("msg_type = 0 and security_type = 1").collect():
        try:
            when = dt.datetime.strptime(f"{t.last_date} {t.last_time:09d}000", "%Y%m%d %H%M%S%f")
        except ValueError:
            when = None
        rows.append((t.ticker, when, t.last_price))
    got = series_of(tick_price_moves(spark, root), "ticker", "tick_ts", "price", "previous_price")
    assert got == plain_moves(rows, 0.02)
