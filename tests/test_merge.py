"""Partitioned tables and merges against a plain dictionary."""

import random

import pytest
from pyspark.sql import types as T

from quarry.operators.merge import merge_changes
from quarry.store.partitions import PartitionedTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.IntegerType()),
                       T.StructField("amount", T.DoubleType())])


def stored(table):
    return {r.id: (r.day, r.amount) for r in table.read().collect()}


def test_merge_equals_a_dictionary(spark, scratch):
    draw = random.Random(2)
    rows = {i: (i % 9, None if i % 7 == 0 else i / 4) for i in range(300)}
    table = PartitionedTable(spark, f"{scratch}/t", SCHEMA, "day")
    assert table.read().count() == 0
    table.replace(spark.createDataFrame([(i, *r) for i, r in rows.items()], SCHEMA), range(9))
    changes, want = [], dict(rows)
    for number in range(400):
        i, day = draw.randrange(350), draw.choice([3, 4, 12])
        i = i if i >= 300 or i % 9 in (3, 4) else 300
        change = ("put", day, draw.choice([None, 1.5])) if draw.random() < 0.6 else ("delete", None, None)
        changes.append((i, change[1], change[2], number, change[0]))
        if change[0] == "put":
            want[i] = change[1:]
        else:
            want.pop(i, None)
    draw.shuffle(changes)
    delivered = spark.createDataFrame(changes, "id long, day int, amount double, change_no int, action string")
    versions = {p: now.version for p, now in table.partitions().items()}
    report = merge_changes(table, delivered, "id")
    assert stored(table) == want
    assert (report.rows_before, report.rows_after) == (300, len(want)) and set(report.rewritten) == {"3", "4", "12"}
    assert all(table.partitions()[str(p)].version == versions[str(p)] for p in (0, 1, 2, 5, 6, 7, 8))
    assert merge_changes(table, delivered, "id").rewritten == [] and stored(table) == want
    published = table.publish("merged_for_test")
    assert {r.id: (r.day, r.amount) for r in published.collect()} == want
    with pytest.raises(ValueError, match="unknown action"):
        merge_changes(table, spark.createDataFrame([(1, 1, 1.0, 1, "drop")], delivered.schema), "id")


def test_a_stop_before_the_switch_changes_nothing(spark, scratch, monkeypatch):
    table = PartitionedTable(spark, f"{scratch}/t", SCHEMA, "day")
    table.replace(spark.createDataFrame([(1, 1, 1.0), (2, 2, 2.0)], SCHEMA), [1, 2])

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(PartitionedTable, "_switch", stop)
        table.replace(spark.createDataFrame([(3, 1, 3.0)], SCHEMA), [1, 2])
    assert stored(table) == {1: (1, 1.0), 2: (2, 2.0)}
    table.replace(table.read([2]).where("id < 0"), [2])
    assert stored(table) == {1: (1, 1.0)} and list(table.partitions()) == ["1"]
    with pytest.raises(ValueError, match="not to be replaced"):
        table.replace(spark.createDataFrame([(3, 5, 3.0)], SCHEMA), [1])
