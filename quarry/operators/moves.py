"""Thins a series to its significant moves.

Whether a value is reported depends on the value reported before it, so a plain window cannot
tell, and one loop per series would put a busy series into one task.  Here a series is cut into
chunks, and two facts join them again:

* Reported values form a chain: from a reported value on, the rest is fixed, whatever came before.
* A chunk's first reported value is its first one far enough from the value it was entered with,
  so it is a new maximum or minimum of the chunk (or its first value).

So each chunk works out, for its new maxima and minima alone, how many values follow in the chain
and where it ends.  One short walk over these summaries gives every chunk the value it is entered
with, and then all chunks report their moves at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

#: Values in a chunk at most.
CHUNK = 16_384


def _next_move(values: np.ndarray, start: int, last: float, share: float) -> int:
    """Position of the first value from ``start`` on that is far enough from ``last``; else the length."""
    step = 32
    while start < len(values):
        far = np.abs(values[start:start + step] - last) > share * abs(last)
        if far.any():
            return start + int(far.argmax())
        start, step = start + step, 2 * step
    return len(values)


def _summary(values: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The values a chunk can start its chain with, the chain's last value and its length for each."""
    records = np.zeros(len(values), dtype=bool)
    records[0] = True
    for extreme in (np.maximum.accumulate(values), -np.maximum.accumulate(-values)):
        records[1:] |= extreme[1:] != extreme[:-1]
    starts = np.flatnonzero(records)
    end, count = values.copy(), np.zeros(len(values), dtype=np.int64)
    for start in starts[::-1]:
        chain, at = [], int(start)
        while at < len(values) and not count[at]:
            chain.append(at)
            at = _next_move(values, at + 1, values[at], share)
        last, n = (end[at], count[at]) if at < len(values) else (values[chain[-1]], 0) if chain else (0.0, 0)
        end[chain], count[chain] = last, n + np.arange(len(chain), 0, -1)
    return values[starts], end[starts], count[starts]


def _chunks(rows: DataFrame, share: float) -> DataFrame:
    """Sorted values of each key in chunks, with the summary of each."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(parts)
            key, order, value, row = table.columns
            found = _summary(value.to_numpy(), share)
            return pa.RecordBatch.from_arrays(
                [key[:1].combine_chunks(), row[:1].combine_chunks(),
                 *(pa.ListArray.from_arrays([0, len(x)], x) for x in (
                     order.combine_chunks(), value.combine_chunks(), *map(pa.array, found)))],
                names=["key", "chunk", "orders", "values", "starts", "ends", "counts"])

        parts: list[pa.RecordBatch] = []
        held = 0
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), batch.num_rows]
            for start, stop in zip(bounds, bounds[1:]):
                while start < stop:
                    if parts and (held == CHUNK or parts[0].column(0)[0].as_py() != keys[start]):
                        yield chunk(parts)
                        parts, held = [], 0
                    part = batch.slice(start, min(stop - start, CHUNK - held))
                    parts.append(part)
                    held, start = held + part.num_rows, start + part.num_rows
        if parts:
            yield chunk(parts)

    types = dict(rows.dtypes)
    return rows.mapInArrow(cut, f"key {types['key']}, chunk long, orders array<{types['order']}>, values array<double>, "
                                "starts array<double>, ends array<double>, counts array<long>")


def _entries(chunks: DataFrame, share: float) -> DataFrame:
    """Per chunk: the value it is ``entered`` with (null in a key's first), and the moves ``before`` it."""
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, last, before = None, None, 0
        for batch in batches:
            entered, earlier = [], []
            for row in range(batch.num_rows):
                if (now := batch.column("key")[row].as_py()) != key:
                    key, last, before = now, None, 0
                entered.append(last)
                earlier.append(before)
                starts, ends, counts = (batch.column(c)[row].values.to_numpy() for c in ("starts", "ends", "counts"))
                first = 0 if last is None else _next_move(starts, 0, last, share)
                if first < len(starts):
                    last, before = float(ends[first]), before + int(counts[first])
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("chunk"), pa.array(entered, pa.float64()),
                                              pa.array(earlier, pa.int64())], names=["key", "chunk", "entered", "before"])

    key = chunks.schema["key"].dataType.simpleString()
    return chunks.select("key", "chunk", "starts", "ends", "counts").repartition("key").sortWithinPartitions("key", "chunk") \
        .mapInArrow(walk, f"key {key}, chunk long, entered double, before long")


def significant_moves(rows: DataFrame, key: str, order: str, value: str, share: float = 0.02) -> DataFrame:
    """The values of each key that differ from the last reported one by more than ``share`` of it.

    Values are taken by ``order`` and then by size; rows equal in key, order and value count once.  A
    key's first and last values are always reported.  Returns ``key``, ``move_no`` (from 1), ``order``,
    ``value``, ``previous`` (null on the first row) and ``reason``: ``first``, ``move`` or ``last``.  Rows
    where one of the three is null, or the value is not a finite number, are left out.
    """
    if share < 0:
        raise ValueError("share must not be negative")
    value_ = F.col(value).cast("double")
    kept = rows.select(F.col(key).alias("key"), F.col(order).alias("order"), (value_ + 0.0).alias("value")) \
        .where(F.col("key").isNotNull() & F.col("order").isNotNull() & (F.abs("value") < float("inf"))).distinct()
    columns = ["key", "order", "value"]
    # a busy key spreads over neighbouring partitions; row numbers ascend with them
    chunks = materialize(_chunks(kept.repartitionByRange(*columns).sortWithinPartitions(*columns)
                                 .withColumn("row", F.monotonically_increasing_id()), share))
    entries = _entries(chunks, share).withColumn(
        "final", F.lead("chunk").over(Window.partitionBy("key").orderBy("chunk")).isNull())

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                values = batch.column("values")[row].values.to_numpy()
                last, before, final = (batch.column(c)[row].as_py() for c in ("entered", "before", "final"))
                at = 0 if last is None else _next_move(values, 0, last, share)
                places, previous, reasons = [], [], []
                while at < len(values):
                    places.append(at)
                    previous.append(last)
                    reasons.append("first" if last is None else "move")
                    last = float(values[at])
                    at = _next_move(values, at + 1, last, share)
                if final and (not places or places[-1] != len(values) - 1):
                    places.append(len(values) - 1)
                    previous.append(last)
                    reasons.append("last")
                n = len(places)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("key")[row].as_py()] * n, batch.schema.field("key").type),
                     pa.array(np.arange(before + 1, before + n + 1)),
                     batch.column("orders")[row].values.take(pa.array(places, pa.int64())),
                     pa.array(values[places]), pa.array(previous, pa.float64()), pa.array(reasons, pa.string())],
                    names=["key", "move_no", "order", "value", "previous", "reason"])

    types = dict(kept.dtypes)
    return chunks.select("key", "chunk", "orders", "values").join(entries, ["key", "chunk"]).mapInArrow(
        report, f"key {types['key']}, move_no long, order {types['order']}, value double, previous double, reason string") \
        .withColumnsRenamed({"key": key, "order": order, "value": value})
