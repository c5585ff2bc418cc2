"""Writers: delimited text, month folders, sequence files and catalog tables.

Writers never delete folders themselves. Replacing earlier output is Spark's
``overwrite`` save mode on the path the caller names; tables that must not
be replaced are written in ``errorifexists`` mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import scratch_path

def write_delimited_text(
    df: DataFrame, path: str, key: str | Column, value: str | Column, sep: str, mode: str = "overwrite"
) -> None:
    """One text line per row: key, separator, value, nothing trimmed."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    df.select(F.concat(k.cast("string"), F.lit(sep), v.cast("string")).alias("value")).write.mode(
        mode
    ).option("lineSep", "\n").text(path)


def write_lines(df: DataFrame, path: str, line_col: str = "line", mode: str = "overwrite") -> None:
    """Write one string column as text lines."""
    df.select(F.col(line_col).alias("value")).write.mode(mode).option("lineSep", "\n").text(path)


def read_back_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines written by ``write_lines`` or ``write_delimited_text``, as column ``line``."""
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def write_partitioned(
    df: DataFrame, path: str, partition_col: str, mode: str = "overwrite"
) -> None:
    """Write Parquet with one folder per value of ``partition_col``.

    Rows are first rebalanced by that column, so each folder gets few files and
    adaptive execution splits a large value over several tasks.
    """
    df.hint("rebalance", F.col(partition_col)).write.mode(mode).partitionBy(partition_col).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet written by ``write_partitioned`` with its declared schema.

    Declaring the schema keeps the partition column's type instead of
    inferring it from folder names; a filter on it prunes folders.
    """
    return spark.read.schema(schema).parquet(path)


def write_sequence_file(df: DataFrame, path: str, key: str, value: str) -> None:
    """Write (key, value) pairs as an uncompressed Hadoop sequence file.

    Sequence files are only reachable through the RDD API, so this is the
    one writer that converts rows to Python pairs. Integer keys are written as
    ``Text`` (decimal digits), whatever their size, so that readers meet one
    key type; ``read_sequence_file`` restores them.
    """
    pairs = df.select(key, value)
    if isinstance(df.schema[key].dataType, T.IntegralType):
        pairs = pairs.select(F.col(key).cast("string"), value)
    pairs.rdd.map(tuple).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """(key, value) records of a sequence file as a DataFrame with ``schema``.

    Keys stored as text are converted back when the schema's key is an
    integer type.
    """
    rdd = spark.sparkContext.sequenceFile(path)
    if isinstance(schema[0].dataType, T.IntegralType):
        rdd = rdd.map(lambda kv: (int(kv[0]) if kv[0] is not None else None, kv[1]))
    return spark.createDataFrame(rdd, schema)


def read_catalog_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """Full scan of a catalog table, optionally pruned to ``columns``."""
    df = spark.table(table)
    return df.select(*columns) if columns else df


def create_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """``CREATE NAMESPACE IF NOT EXISTS``, optionally at an explicit location."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{loc}")


def save_new_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Create and fill ``table``; fail and leave it unchanged if it already exists."""
    writer = df.write.mode("errorifexists").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def replace_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Put ``df`` in place of ``table``, which need not exist yet.

    The new rows are written first, to ``path`` or a new folder, so a failure
    leaves the stored table as it was, and ``df`` may read that table. A table
    with the same columns is then pointed at the new folder in one step: readers
    find the old rows or the new ones, never none. Other columns make a new table.
    """
    spark = df.sparkSession
    location = path or scratch_path(spark, "table")
    df.write.parquet(location)
    if spark.catalog.tableExists(table) and _columns(spark.table(table)) == _columns(df):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
        return
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")


def _columns(df: DataFrame) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in df.schema]


def drop_table(spark: SparkSession, table: str, namespace: str | None = None) -> None:
    """Drop ``table`` if present, then its namespace when it holds no other table."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if namespace and spark.catalog.databaseExists(namespace):
        if not spark.catalog.listTables(namespace):
            spark.sql(f"DROP NAMESPACE IF EXISTS `{namespace}`")


def copy_table(spark: SparkSession, source: str, target: str, path: str | None = None) -> None:
    """Create ``target`` with the columns of ``source`` and every one of its rows."""
    loc = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE {target} USING parquet{loc} AS SELECT * FROM {source}")
