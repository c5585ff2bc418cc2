"""Generation jobs sized from the sales tables: synthetic logs and star schemas
with the row counts, key domains and time range of the tables they stand in for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import generate as N
from quarry.plans.outputs import output_path, store, write_parquet
from quarry.sources.tables import read_table

NO_SALES = dt.datetime(2025, 1, 1)  # when no sale has a time


def _sales_profile(spark: SparkSession, data_dir: str) -> dict:
    """Rows, distinct keys and first and last time of the stored sales."""
    profile = read_table(spark, data_dir, "receipts").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_distinct(f"{key}_id").alias(f"{key}s") for key in ("store", "client", "product")],
        F.min("sold_at").alias("first"),
        F.max("sold_at").alias("last"),
    ).first().asDict()
    return profile | {end: profile[end] or NO_SALES for end in ("first", "last")}


def generate_log_table(
    spark: SparkSession, data_dir: str, rows: int | None = None, seed: int = 5, out: str | None = None
) -> DataFrame:
    """Write a seeded sales log, by default as long as ``receipts``; return it as stored."""
    sales = _sales_profile(spark, data_dir)
    log = N.generate_log_table(
        spark, sales["rows"] if rows is None else rows, sales["first"], sales["last"], seed,
        n_stores=max(1, sales["stores"]), n_products=max(1, sales["products"]),
    )
    return store(spark, log, "generated_log", out)


def generate_star_schema(spark: SparkSession, data_dir: str, seed: int = 10, out: str | None = None) -> DataFrame:
    """Write five related sales tables sized like the stored ones; return every sale with all it refers to."""
    sales = _sales_profile(spark, data_dir)
    sizes = {"clients": sales["clients"], "stores": sales["stores"], "sales": sales["rows"]}
    sizes |= {name: read_table(spark, data_dir, name).count() for name in ("categories", "products")}
    tables = N.generate_star_schema(
        spark, {name: max(1, n) for name, n in sizes.items()}, sales["first"], sales["last"], seed
    )
    base = output_path(spark, "star_schema", out)
    return N.join_star_schema({name: write_parquet(table, f"{base}/{name}") for name, table in tables.items()})
