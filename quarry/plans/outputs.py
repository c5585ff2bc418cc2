"""Where jobs write their results, and how they read them back.

A job that must "write" its result writes it once to a fresh folder below
the session's checkpoint root (or to a path the caller names) and returns
the written data read back, so the returned DataFrame never recomputes the
job and always shows what is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.session import scratch_path


def output_path(spark: SparkSession, name: str, path: str | None = None) -> str:
    """``path`` if given, else a new unique folder for output ``name``."""
    return path or scratch_path(spark, name)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (or a fresh folder) and return it read back."""
    return write_parquet(df, output_path(spark, name, path))
