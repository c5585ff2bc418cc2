"""Ranking helpers that keep the work distributed.

``with_position`` numbers rows 1, 2, 3, ... in a total order. A plain
``row_number()`` over an unpartitioned window moves every row into one task;
here the rows are range-partitioned by the sort, each partition numbers its
own rows, and only one count per partition is combined into offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def with_position(
    df: DataFrame, order: Sequence[Column | str], name: str = "position", kind: str = "int"
) -> DataFrame:
    """Add ``name``: 1-based consecutive positions following ``order``, of type ``kind``.

    Positions are computed as bigint; more than 2^31 - 1 rows need that type.

    ``order`` must be a total order (end it with a key) for positions to be
    reproducible. The sorted rows, tagged with an id that encodes their
    partition and their place in it, are written once below the checkpoint
    folder and read back, so the two passes (counting and numbering) see the
    same ids and the sort is computed once. The offsets table holds one row
    per partition, so broadcasting it is safe.
    """
    ordered = materialize(
        df.orderBy(*order).withColumn("_pos_id", F.monotonically_increasing_id()), "positions"
    )
    part = F.shiftright(F.col("_pos_id"), _ROW_BITS)
    counts = ordered.groupBy(part.alias("_pos_part")).agg(F.count(F.lit(1)).alias("_pos_n"))
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pos_part", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_off")
    )
    row_in_part = F.col("_pos_id") - F.shiftleft(F.col("_pos_part"), _ROW_BITS)
    out = ordered.join(F.broadcast(offsets), part == F.col("_pos_part")).withColumn(
        name, (F.col("_pos_off") + row_in_part + 1).cast(kind)
    )
    return out.drop("_pos_id", "_pos_part", "_pos_off")


def with_row_index(df: DataFrame, order: Sequence[Column | str], name: str = "row_index") -> DataFrame:
    """Add ``name``: 0-based consecutive bigint index following ``order``."""
    positioned = with_position(df, order, "_row_pos", "bigint")
    return positioned.withColumn(name, F.col("_row_pos") - 1).drop("_row_pos")


def with_previous(
    df: DataFrame, order: Sequence[Column | str], columns: Sequence[str], name: str = "previous", block_bits: int = 17
) -> DataFrame:
    """Add ``name``: the ``columns`` of the row before each row in ``order``, null for the first row of all.

    The sorted rows are written once below the checkpoint folder and compared in
    blocks of at most 2^``block_bits`` rows, so a group of any size spreads over
    many tasks. Only the last row of each block travels to the next one.
    """
    rows = materialize(df.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()), "neighbours")
    rows = rows.withColumn("_block", F.shiftright("_at", block_bits))
    taken = F.struct(*columns)
    # One row per block, so one task can put them in order.
    lasts = rows.groupBy("_block").agg(F.max_by(taken, "_at").alias("_edge"))
    edges = lasts.select("_block", F.lag("_edge").over(Window.orderBy("_block")).alias("_edge"))
    inside = F.lag(taken).over(Window.partitionBy("_block").orderBy("_at"))
    return (
        rows.withColumn(name, inside)
        .join(edges, "_block")
        .withColumn(name, F.coalesce(name, "_edge"))
        .drop("_at", "_block", "_edge")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of every group under ``order``, numbered 1..k.

    A lone ``row_number`` filter lets Spark plan a ``WindowGroupLimit`` that
    trims each group before and after the shuffle.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def best_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    item: str,
    count_col: str,
    total_name: str | None = None,
) -> DataFrame:
    """For each group, the item with the highest count, ties to the smallest item.

    Written as one aggregation (``min_by`` over ``(-count, item)``) so partial
    aggregation runs before the shuffle and a hot group never sits whole in
    one task.
    """
    aggs = [
        F.min_by(F.col(item), F.struct(-F.col(count_col), F.col(item))).alias(item),
        F.max(count_col).alias(count_col),
    ]
    if total_name:
        aggs.append(F.sum(count_col).alias(total_name))
    return df.groupBy(*group_cols).agg(*aggs)
