"""Merge a list of changes into a stored table, rewriting only partitions that change."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize
from quarry.store.partitions import PartitionedTable


@dataclass
class MergeReport:
    rows_before: int
    rows_after: int
    rewritten: list[str]


def merge_changes(table: PartitionedTable, changes: DataFrame, key: str, number: str = "change_no",
                  action: str = "action") -> MergeReport:
    """Apply ``changes`` to ``table``, which has one row per ``key``.

    ``changes`` has the table's columns, a ``number`` that orders the changes of a key, and an ``action``:
    ``put`` replaces the whole row or adds it, ``delete`` removes it.  Only the last change of a key counts,
    in whatever order they arrive.  A put may move a row to another partition.  Changes that alter nothing
    rewrite nothing, so a list can be applied again.
    """
    names = table.schema.names
    unknown = changes.where(~F.coalesce(F.col(action).isin("put", "delete"), F.lit(False))).select(action).first()
    if unknown is not None:
        raise ValueError(f"unknown action {unknown[0]!r}")
    last = changes.groupBy(key).agg(F.max_by(F.struct(action, *names), number).alias("new"))
    # the stored rows that the list concerns: only the key is compared with the whole table
    stored = table.read().join(last.select(key), key, "left_semi").select(key, F.struct(*names).alias("old"))
    both = last.join(stored, key, "left")
    same = reduce(and_, (F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in names))
    put = F.col(f"new.{action}") == "put"
    effective = materialize(both.where(F.when(put, F.col("old").isNull() | ~same).otherwise(F.col("old").isNotNull())))
    part = table.partition
    touched = [r[0] for r in effective.select(F.explode(F.array(
        F.col(f"old.{part}"), F.when(put, F.col(f"new.{part}")))).alias("p")).where("p is not null").distinct().collect()]
    before = sum(p.rows for p in table.partitions().values())
    kept = table.read(touched).join(effective.select(key), key, "left_anti").select(*names)
    table.replace(kept.unionAll(effective.where(put).select(*(f"new.{c}" for c in names))), touched)
    after = sum(p.rows for p in table.partitions().values())
    return MergeReport(before, after, sorted(map(str, touched)))
