"""Seeded, distributed generation of log tables and star schemas.

Every value is a hash of (seed, row id, field name), so any row can be
produced by any task without coordination, a given seed always gives the
same table, and the size is only a row count. A field that depends on
another hashes its parent's value instead of the row id.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

N_LABELS = 30  # different texts in each label column of the star schema


def draw(seed: int, field: str, *parts: Column) -> Column:
    """Non-negative 64-bit hash of the seed, the field name and ``parts``."""
    return F.abs(F.xxhash64(F.lit(seed), F.lit(field), *parts) % F.lit(2**62))


def uniform_int(seed: int, field: str, lo: int, hi: int, *parts: Column) -> Column:
    """Integer in [lo, hi) drawn from ``parts``."""
    return (F.lit(lo) + draw(seed, field, *parts) % F.lit(hi - lo)).cast("bigint")


def label(prefix: str, n: int, seed: int, field: str, *parts: Column) -> Column:
    """``prefix`` followed by a number in [0, n)."""
    return F.concat(F.lit(prefix), uniform_int(seed, field, 0, n, *parts).cast("string"))


def minute_in(seed: int, field: str, first: dt.datetime, last: dt.datetime, *parts: Column) -> Column:
    """Whole minute from ``first`` to ``last``, both cut to the minute and included."""
    first, last = (moment.replace(second=0, microsecond=0) for moment in (first, last))
    n_minutes = int((last - first).total_seconds() // 60) + 1
    start = F.lit(first.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.timestamp_add("MINUTE", uniform_int(seed, field, 0, n_minutes, *parts), start)


def generate_log_table(
    spark: SparkSession,
    n_rows: int,
    first: dt.datetime,
    last: dt.datetime,
    seed: int = 5,
    n_stores: int = 50,
    n_products: int = 100,
    max_keywords: int = 9,
    n_keywords: int = 50,
    partitions: int | None = None,
) -> DataFrame:
    """A sales log with integers, labels, a time between ``first`` and ``last``, and a list.

    ``category`` hashes the product's label, so one product always has the same category.
    """
    ids = spark.range(0, n_rows, numPartitions=partitions)
    row = F.col("row_id")
    keywords = F.transform(
        F.sequence(F.lit(1).cast("bigint"), uniform_int(seed, "n_keywords", 1, max_keywords + 1, row)),
        lambda k: label("keyword", n_keywords, seed, "keyword", row, k),
    )
    return ids.select(F.col("id").alias("row_id")).select(
        "row_id",
        minute_in(seed, "sold_at", first, last, row).alias("sold_at"),
        label("store", n_stores, seed, "store", row).alias("store"),
        uniform_int(seed, "price", 1, 500, row).alias("price"),
        label("product", n_products, seed, "product", row).alias("product"),
        keywords.alias("keywords"),
    ).select(
        "row_id", "sold_at", "store", "price", "product",
        label("category", 8, seed, "category", F.col("product")).alias("category"), "keywords",
    )


def generate_star_schema(
    spark: SparkSession, sizes: dict[str, int], first: dt.datetime, last: dt.datetime, seed: int = 10
) -> dict[str, DataFrame]:
    """Clients, stores, categories, products and sales, with ids from 1 and foreign keys that resolve.

    ``sizes`` holds the rows of each table. Sales happen at whole minutes from ``first`` to ``last``.
    """

    def table(name: str, key: str, *columns: Column) -> DataFrame:
        return spark.range(1, sizes[name] + 1).select(F.col("id").alias(key), *columns)

    def text(name: str, table_name: str) -> Column:
        return label(name, N_LABELS, seed, f"{table_name}.{name}", F.col("id")).alias(name)

    def foreign_key(name: str, target: str, table_name: str) -> Column:
        return uniform_int(seed, f"{table_name}.{name}", 1, sizes[target] + 1, F.col("id")).alias(name)

    return {
        "clients": table("clients", "client_id", text("last_name", "clients"), text("first_name", "clients")),
        "stores": table("stores", "store_id", text("address", "stores")),
        "categories": table("categories", "category_id", text("category_label", "categories")),
        "products": table(
            "products", "product_id", text("product_label", "products"),
            uniform_int(seed, "products.price", 1, 31, F.col("id")).alias("price"),
            foreign_key("category_id", "categories", "products"),
        ),
        "sales": table(
            "sales", "sale_id", foreign_key("client_id", "clients", "sales"), foreign_key("store_id", "stores", "sales"),
            foreign_key("product_id", "products", "sales"),
            minute_in(seed, "sales.sold_at", first, last, F.col("id")).alias("sold_at"),
        ),
    }


def join_star_schema(tables: dict[str, DataFrame]) -> DataFrame:
    """Every sale with the columns of the client, store, product and category it refers to."""
    joined = (
        tables["sales"]
        .join(tables["clients"], "client_id")
        .join(tables["stores"], "store_id")
        .join(tables["products"].join(tables["categories"], "category_id"), "product_id")
    )
    return joined.select(
        "sale_id", "sold_at", "client_id", "last_name", "first_name", "store_id", "address",
        "product_id", "product_label", "price", "category_id", "category_label",
    )
