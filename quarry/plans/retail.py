"""Retail jobs over ``receipts``, ``products`` and ``categories``.

A kept sale is a distinct receipts row whose product is in ``products`` and
whose product's category is in ``categories``. Labels are compared exactly
and categories sharing a label are pooled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import retail as R
from quarry.plans.outputs import output_path, write_parquet
from quarry.session import unique_name
from quarry.sources import sinks
from quarry.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        read_table(spark, data_dir, "receipts"),
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "categories"),
    )


def kept_sales_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(distinct sales, product labels of known products and categories)."""
    receipts, products, categories = _inputs(spark, data_dir)
    return R.distinct_sales(receipts), R.product_labels(products, categories)


KEPT_SALES_SQL = """
SELECT s.*, c.label FROM (SELECT DISTINCT * FROM receipts) s
JOIN products p USING (product_id) JOIN categories c ON c.category_id = p.category_id
"""


def revenue_for_year(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Total revenue of one calendar year (one row, 0 when no sale)."""
    return R.revenue_for_year(R.distinct_sales(read_table(spark, data_dir, "receipts")), year)


REVENUE_FOR_YEAR_SQL = """
SELECT CAST(2025 AS INTEGER) AS year, CAST(COALESCE(SUM(price), 0) AS BIGINT) AS revenue
FROM (SELECT DISTINCT * FROM receipts)
WHERE sold_at >= TIMESTAMP '2025-01-01 00:00:00' AND sold_at < TIMESTAMP '2026-01-01 00:00:00'
"""


def revenue_by_category_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category label, not yet written."""
    sales, labels = kept_sales_inputs(spark, data_dir)
    return R.revenue_by_category(sales, labels)


def revenue_by_category(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Revenue of every category label over all years, written as a table."""
    return write_parquet(revenue_by_category_result(spark, data_dir), output_path(spark, "revenue_by_category", out))


REVENUE_BY_CATEGORY_SQL = f"""
SELECT label, CAST(COALESCE(SUM(price), 0) AS BIGINT) AS revenue FROM ({KEPT_SALES_SQL}) GROUP BY label
"""


def store_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, sales and clients per store, month and category label, with every subtotal."""
    sales, labels = kept_sales_inputs(spark, data_dir)
    return R.store_sales_report(sales, labels)


STORE_SALES_REPORT_SQL = """
SELECT store_id, CAST(date_trunc('month', sold_at) AS DATE) AS month, c.label,
       CAST(COALESCE(SUM(price), 0) AS BIGINT) AS revenue, COUNT(*) AS sales, COUNT(DISTINCT client_id) AS clients
FROM (SELECT DISTINCT * FROM receipts) r JOIN products p USING (product_id) JOIN categories c USING (category_id)
GROUP BY CUBE (store_id, CAST(date_trunc('month', sold_at) AS DATE), c.label)
HAVING COUNT(*) > 0
"""


def best_seller_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each label, the product sold most often (rows, not revenue)."""
    sales, labels = kept_sales_inputs(spark, data_dir)
    return R.best_seller_by_category(sales, labels)


BEST_SELLER_BY_CATEGORY_SQL = f"""
WITH c AS (SELECT label, product_id, COUNT(*) AS sales FROM ({KEPT_SALES_SQL}) GROUP BY label, product_id)
SELECT label, product_id, sales FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY label ORDER BY sales DESC, product_id ASC) AS rn FROM c)
WHERE rn = 1
"""


def sales_count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of kept sales per label, joining sales to products and categories."""
    sales, labels = kept_sales_inputs(spark, data_dir)
    return R.sales_count_by_category(sales, labels)


SALES_COUNT_BY_CATEGORY_SQL = f"""
SELECT label, COUNT(*) AS sales FROM ({KEPT_SALES_SQL}) GROUP BY label
"""


def denormalized(spark: SparkSession, sales: DataFrame, data_dir: str) -> DataFrame:
    """``sales`` with the label of their product's category, null when unknown."""
    products = read_table(spark, data_dir, "products")
    categories = read_table(spark, data_dir, "categories")
    return R.denormalize_sales(sales, R.product_labels(products, categories, keep_unknown=True))


def denormalize_sales(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every distinct sale with its category label.

    Also writes ``report/``: the number of sales whose product or category
    is unknown (null label). Returns the stored sales table.
    """
    base = output_path(spark, "denormalize_sales", out)
    sales = R.distinct_sales(read_table(spark, data_dir, "receipts"))
    stored = write_parquet(denormalized(spark, sales, data_dir), f"{base}/sales")
    stored.agg(F.count_if(F.col("label").isNull()).alias("unknown_product_or_category")).write.mode(
        "overwrite"
    ).parquet(f"{base}/report")
    return stored


DENORMALIZE_SALES_SQL = """
SELECT s.*, c.label FROM (SELECT DISTINCT * FROM receipts) s
LEFT JOIN products p USING (product_id) LEFT JOIN categories c ON c.category_id = p.category_id
"""


def sales_count_denormalized(spark: SparkSession, stored: str) -> DataFrame:
    """Sales per label without a join, from what ``denormalize_sales`` wrote to the folder ``stored``."""
    return R.label_counts(spark.read.parquet(f"{stored}/sales"))


def append_enriched_sales(
    spark: SparkSession, table_path: str, new_sales: DataFrame, data_dir: str
) -> DataFrame:
    """Append ``new_sales`` with their labels to the stored table at ``table_path``.

    Existing files are not rewritten: the new rows land in new files of the
    same folder. Returns the whole table read back.
    """
    enriched = denormalized(spark, new_sales, data_dir)
    enriched.write.mode("append").parquet(table_path)
    return spark.read.schema(enriched.schema).parquet(table_path)


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, smallest sale id and price total of the stored sales table."""
    return R.table_summary(read_table(spark, data_dir, "receipts"))


TABLE_SUMMARY_SQL = """
SELECT COUNT(*) AS rows, MIN(sale_id) AS first_sale_id, CAST(COALESCE(SUM(price), 0) AS BIGINT) AS price_sum
FROM receipts
"""


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of prices per label."""
    sales, labels = kept_sales_inputs(spark, data_dir)
    return R.price_quantiles_by_category(sales, labels)


def products_in_price_range(spark: SparkSession, data_dir: str, lo: float = 5, hi: float = 100) -> DataFrame:
    """Products whose list price lies within [lo, hi]."""
    return R.products_in_price_range(read_table(spark, data_dir, "products"), lo, hi)


PRODUCTS_IN_PRICE_RANGE_SQL = """
SELECT product_id, name, list_price FROM products WHERE list_price BETWEEN 5 AND 100
"""


def discount_prices(spark: SparkSession, data_dir: str, percent: float = 50) -> DataFrame:
    """The catalogue repriced with a percentage discount."""
    return R.discount_prices(read_table(spark, data_dir, "products"), percent)


DISCOUNT_PRICES_SQL = """
SELECT product_id, name, list_price * (100.0 - 50.0) / 100.0 AS list_price, category_id FROM products
"""


def lookup_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue price of every product id appearing in sales; -1.0 when unknown."""
    return R.lookup_prices(read_table(spark, data_dir, "receipts"), read_table(spark, data_dir, "products"))


LOOKUP_PRICES_SQL = """
SELECT r.product_id, CASE WHEN p.product_id IS NULL THEN -1.0 ELSE p.list_price END AS list_price
FROM (SELECT DISTINCT product_id FROM receipts) r LEFT JOIN products p USING (product_id)
"""


def replace_table(
    spark: SparkSession, data_dir: str, table: str | None = None, namespace: str | None = None
) -> DataFrame:
    """Rebuild a stored revenue-by-category table; return it read back."""
    ns = namespace or unique_name("retail")
    name = f"`{ns}`.`{table or 'revenue_by_category'}`"
    base = output_path(spark, "replace_table", None)
    sinks.create_namespace(spark, ns, f"{base}/{ns}.db")
    sinks.replace_table(revenue_by_category_result(spark, data_dir), name, f"{base}/table")
    return spark.table(name)


def write_delimited_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export revenue by category as ``label:revenue`` text lines; return the lines read back."""
    path = output_path(spark, "revenue_lines", out)
    sinks.write_delimited_text(revenue_by_category_result(spark, data_dir), path, "label", "revenue", ":")
    return sinks.read_back_lines(spark, path)


WRITE_DELIMITED_TEXT_SQL = f"""
SELECT label || ':' || CAST(revenue AS VARCHAR) AS line FROM ({REVENUE_BY_CATEGORY_SQL})
"""


SEQUENCE_SCHEMA = T.StructType(
    [T.StructField("key", T.LongType(), True), T.StructField("value", T.StringType(), True)]
)


def export_sequence_file(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write (product_id, name) of every product as a sequence file; return it read back."""
    path = output_path(spark, "products_seq", out)
    sinks.write_sequence_file(read_table(spark, data_dir, "products"), path, "product_id", "name")
    return sinks.read_sequence_file(spark, path, SEQUENCE_SCHEMA)


EXPORT_SEQUENCE_FILE_SQL = "SELECT product_id AS key, name AS value FROM products"
