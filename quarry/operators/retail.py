"""Retail operators over the sales star schema.

Sales rows are ``receipts`` (sale_id, sold_at, store_id, client_id,
product_id, price); products refer to categories, which carry a ``label``.
Sales are first reduced per product (partial aggregation before the
shuffle), so joins to the catalogue move one row per product instead of one
per sale, and a best-selling product never skews a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ranking import best_per_group


def distinct_sales(receipts: DataFrame) -> DataFrame:
    """Rows equal in every column are one sale."""
    return receipts.dropDuplicates()


def product_labels(products: DataFrame, categories: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """(product_id, label) of products; inner join unless ``keep_unknown``.

    Labels are compared exactly; categories sharing a label pool together
    downstream because every aggregation groups on the label text.
    """
    how = "left" if keep_unknown else "inner"
    return products.select("product_id", "category_id").join(
        categories.select("category_id", "label"), "category_id", how
    ).select("product_id", "label")


def sales_per_product(sales: DataFrame) -> DataFrame:
    """Per product: number of sales and sum of non-null prices."""
    return sales.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("revenue")
    )


def revenue_by_category(sales: DataFrame, labels: DataFrame) -> DataFrame:
    """Revenue per label of sales whose product and category are known."""
    per_product = sales_per_product(sales).join(labels, "product_id")
    return per_product.groupBy("label").agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast("bigint")).alias("revenue")
    )


def sales_count_by_category(sales: DataFrame, labels: DataFrame) -> DataFrame:
    """Number of sales per label, joining sales to products and categories."""
    per_product = sales_per_product(sales).join(labels, "product_id")
    return per_product.groupBy("label").agg(F.sum("sales").alias("sales"))


def store_sales_report(sales: DataFrame, labels: DataFrame) -> DataFrame:
    """Revenue, sales and distinct clients per store, month and label, with all subtotals.

    Null in one of the three columns means that the row totals over it. Sales
    are first reduced to one row per client of each store, month and label, so
    the subtotals start from those.
    """
    month = F.trunc(F.col("sold_at").cast("date"), "month").alias("month")
    per_client = (
        sales.join(labels, "product_id")
        .groupBy("store_id", month, "label", "client_id")
        .agg(F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("sales"))
    )
    report = per_client.cube("store_id", "month", "label").agg(
        F.coalesce(F.sum("revenue"), F.lit(0).cast("bigint")).alias("revenue"),
        F.sum("sales").alias("sales"),
        F.count_distinct("client_id").alias("clients"),
    )
    return report.where(F.col("sales").isNotNull())


def best_seller_by_category(sales: DataFrame, labels: DataFrame) -> DataFrame:
    """Per label, the product with the most sale rows; ties to the smaller id."""
    per_product = sales_per_product(sales).join(labels, "product_id")
    return best_per_group(per_product, ["label"], "product_id", "sales").select(
        "label", "product_id", "sales"
    )


def revenue_for_year(sales: DataFrame, year: int) -> DataFrame:
    """Total revenue of one calendar year; 0 when the year has no sale.

    The filter is a timestamp range, which reaches the Parquet scan as a
    pushed predicate, unlike ``year(sold_at) = year``.
    """
    # From text, since a Python datetime would pass through the session's time zone.
    start, end = f"{year:04}-01-01 00:00:00", f"{year + 1:04}-01-01 00:00:00"
    in_year = sales.where(
        (F.col("sold_at") >= F.lit(start).cast("timestamp_ntz"))
        & (F.col("sold_at") < F.lit(end).cast("timestamp_ntz"))
    )
    return in_year.agg(F.coalesce(F.sum("price"), F.lit(0).cast("bigint")).alias("revenue")).select(
        F.lit(year).cast("int").alias("year"), "revenue"
    )


def denormalize_sales(sales: DataFrame, labels_or_null: DataFrame) -> DataFrame:
    """Every sale with its category label; null when product or category is unknown."""
    return sales.join(labels_or_null, "product_id", "left").select(*sales.columns, "label")


def label_counts(denormalized: DataFrame) -> DataFrame:
    """Sales per non-null label, read from the denormalised table without a join."""
    return denormalized.where(F.col("label").isNotNull()).groupBy("label").agg(
        F.count(F.lit(1)).alias("sales")
    )


def table_summary(receipts: DataFrame) -> DataFrame:
    """Row count, smallest sale_id and price total of a table, repeats included."""
    return receipts.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("sale_id").alias("first_sale_id"),
        F.coalesce(F.sum("price"), F.lit(0).cast("bigint")).alias("price_sum"),
    )


def price_quantiles_by_category(
    sales: DataFrame, labels: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate median and 90th percentile of prices per label.

    ``percentile_approx`` returns values that occur in the data, with rank
    error about 1/accuracy; it aggregates partially, so a hot label is
    summarised by fixed-size sketches before the shuffle.
    """
    kept = sales.where(F.col("price").isNotNull()).select("product_id", "price").join(
        labels, "product_id"
    )
    return kept.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("_q"),
    ).select("label", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def products_in_price_range(products: DataFrame, lo: float, hi: float) -> DataFrame:
    """Products whose list price lies in [lo, hi]; null prices are excluded."""
    return products.where(F.col("list_price").between(lo, hi)).select(
        "product_id", "name", "list_price"
    )


def discount_prices(products: DataFrame, percent: float) -> DataFrame:
    """Reprice every product to ``list_price * (100 - percent) / 100``, unrounded."""
    factor = F.lit(100).cast("double") - F.lit(percent).cast("double")
    return products.withColumn("list_price", F.col("list_price") * factor / F.lit(100.0))


def lookup_prices(keys: DataFrame, products: DataFrame, default: float = -1.0) -> DataFrame:
    """Price of every distinct product id in ``keys``; ``default`` when unknown.

    A known product with a null price keeps the null.
    """
    ids = keys.select("product_id").distinct()
    found = products.select("product_id", "list_price", F.lit(True).alias("_found"))
    return ids.join(found, "product_id", "left").select(
        "product_id",
        F.when(F.col("_found").isNull(), F.lit(default)).otherwise(F.col("list_price")).alias("list_price"),
    )
