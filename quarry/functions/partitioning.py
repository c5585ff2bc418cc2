"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, partitions: int | None) -> DataFrame:
    """Deal rows round-robin over ``partitions`` tasks; without a number, leave them as they are.

    A file that holds all its rows in one Parquet row group is read by one task,
    which then does all work up to the next shuffle.
    """
    return df.repartition(partitions) if partitions else df
