"""Keyed-table maintenance: each operator takes the current table and a table
of changes and returns the next table, which the caller writes to a new
location. Parquet files cannot be updated in place, so every change is a
join and a union.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple.

    A ``max_by`` aggregation instead of a window: partial aggregation keeps a
    key with very many changes from landing whole in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*rest), F.struct(*order)).alias("_latest")
    )
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])


def apply_changes(
    changes: DataFrame,
    key: str,
    order: Sequence[str],
    op_col: str = "op",
    upsert: str = "upsert",
    delete: str = "delete",
) -> DataFrame:
    """Current rows from a change feed of full-row upserts and deletes.

    Per key the last change under ``order`` wins, whatever the arrival order.
    A delete removes the key; a later upsert brings it back. Other operations
    are ignored.
    """
    known = changes.where(F.col(op_col).isin(upsert, delete))
    last = latest_per_key(known, [key], order)
    return last.where(F.col(op_col) == upsert).drop(op_col)


def upsert_rows(
    current: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """Insert or replace by key: changed keys take the change's row, others stay.

    ``changes`` must hold one row per key, unless ``order`` names columns of
    ``changes`` that rank repeated keys: then the greatest wins. Ranking
    columns that are not in ``current`` are dropped from the result.
    """
    keys = list(keys)
    if order:
        changes = latest_per_key(changes, keys, order)
    kept = current.join(changes.select(*keys), keys, "left_anti")
    return kept.unionByName(changes.select(*current.columns))


def delete_by_key(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose ``key`` is not listed; unknown or repeated keys change nothing."""
    return table.join(keys.select(key), key, "left_anti")


def update_column(
    table: DataFrame, changes: DataFrame, key: str, column: str, order: Sequence[str] | None = None
) -> DataFrame:
    """Set ``column`` by key from ``changes`` (key, column); unknown keys are inserted.

    Matched rows keep every other column; inserted rows have only the key and
    the new value. ``changes`` must hold one row per key, unless ``order``
    names columns of ``changes`` that rank repeated keys: then the greatest
    wins.
    """
    if order:
        changes = latest_per_key(changes.select(key, column, *order), [key], order)
    new = changes.select(F.col(key), F.col(column).alias("_new"), F.lit(True).alias("_changed"))
    joined = table.join(new, key, "full_outer")
    out = []
    for c in table.columns:
        if c == key:
            out.append(F.col(key))
        elif c == column:
            out.append(F.when(F.col("_changed"), F.col("_new")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def attach_child_list(
    parents: DataFrame,
    children: DataFrame,
    parent_key: str,
    child_id: str,
    list_name: str,
) -> DataFrame:
    """Add ``list_name``: the ascending ids of each parent's children, null when none.

    Children of unknown parents are dropped by the left join.
    """
    lists = children.where(F.col(parent_key).isNotNull()).groupBy(parent_key).agg(
        F.array_sort(F.collect_list(child_id)).alias(list_name)
    )
    return parents.join(lists, parent_key, "left")


def load_counters_replace(stored: DataFrame, load: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Loaded keys take the load's counters; other stored keys keep theirs."""
    return upsert_rows(stored, load, keys)


def load_counters_add(
    stored: DataFrame, load: DataFrame, keys: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Loaded counters are added to stored ones; a missing side counts as 0."""
    cols = [*keys, *values]
    both = stored.select(*cols).unionByName(load.select(*cols))
    return both.groupBy(*keys).agg(*[F.sum(F.coalesce(F.col(v), F.lit(0))).alias(v) for v in values])
