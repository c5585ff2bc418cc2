"""Retail operators on small hand-built star schemas."""

from __future__ import annotations

import datetime as dt

from quarry.operators import retail as R
from quarry.sources.tables import SCHEMAS

T0 = dt.datetime(2025, 6, 1, 10, 0)


def sales(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["receipts"])


def catalogue(spark):
    products = spark.createDataFrame(
        [(1, "p1", 10.5, 10), (2, "p2", 250.6, 10), (3, "p3", 90.0, 20), (4, "p4", 20.0, None),
         (5, "p5", 35.0, 999), (6, "p6", 2.0, 30)],
        SCHEMAS["products"],
    )
    categories = spark.createDataFrame([(10, "Audio"), (20, "audio"), (30, "Audio")], SCHEMAS["categories"])
    return products, categories


def test_labels_pool_and_compare_exactly(spark):
    products, categories = catalogue(spark)
    s = sales(spark, [
        (1, T0, "s1", None, 1, 100), (1, T0, "s1", None, 1, 100),  # exact repeat counts once
        (2, T0, "s1", None, 6, 5), (3, T0, "s1", None, 3, None), (4, T0, "s1", None, 4, 7),
        (5, T0, "s1", None, 5, 9), (6, T0, "s1", None, 77, 9),
    ])
    labels = R.product_labels(products, categories)
    d = R.distinct_sales(s)
    assert {r.label: r.revenue for r in R.revenue_by_category(d, labels).collect()} == {"Audio": 105, "audio": 0}
    assert {r.label: r.sales for r in R.sales_count_by_category(d, labels).collect()} == {"Audio": 2, "audio": 1}
    denorm = R.denormalize_sales(d, R.product_labels(products, categories, keep_unknown=True))
    assert denorm.count() == 6
    assert {r.label: r.sales for r in R.label_counts(denorm).collect()} == {"Audio": 2, "audio": 1}


def test_best_seller_ties_to_smaller_id(spark):
    products, categories = catalogue(spark)
    s = sales(spark, [(i, T0, "s", None, p, 1) for i, p in enumerate([2, 1, 2, 1, 6])])
    best = R.best_seller_by_category(s, R.product_labels(products, categories)).collect()
    assert [(r.label, r.product_id, r.sales) for r in best] == [("Audio", 1, 2)]


def test_revenue_for_year_bounds_and_empty_year(spark):
    s = sales(spark, [
        (1, dt.datetime(2024, 12, 31, 23, 59), "s", None, 1, 5), (2, dt.datetime(2025, 1, 1, 0, 0), "s", None, 1, 7),
        (3, dt.datetime(2026, 1, 1, 0, 0), "s", None, 1, 11), (4, dt.datetime(2025, 5, 1), "s", None, 1, -2),
    ])
    assert R.revenue_for_year(s, 2025).collect()[0].revenue == 5
    assert R.revenue_for_year(s, 2019).collect()[0].asDict() == {"year": 2019, "revenue": 0}


def test_catalogue_range_discount_and_lookup(spark):
    products, _ = catalogue(spark)
    in_range = {r.product_id for r in R.products_in_price_range(products, 5, 100).collect()}
    assert in_range == {1, 3, 4, 5}
    halved = {r.product_id: r.list_price for r in R.discount_prices(products, 50).collect()}
    assert halved[1] == 5.25 and halved[2] == 125.3
    same = {r.product_id: r.list_price for r in R.discount_prices(products, 0).collect()}
    assert same == {r.product_id: r.list_price for r in products.collect()}
    keys = spark.createDataFrame([(1,), (42,), (1,)], "product_id bigint")
    assert {r.product_id: r.list_price for r in R.lookup_prices(keys, products).collect()} == {1: 10.5, 42: -1.0}


def test_table_summary_of_empty_table(spark):
    row = R.table_summary(sales(spark, [])).collect()[0]
    assert (row.rows, row.first_sale_id, row.price_sum) == (0, None, 0)


def test_quantiles_are_observed_values_with_close_rank(spark):
    products, categories = catalogue(spark)
    prices = list(range(1, 101))
    s = sales(spark, [(i, T0, "s", None, 1, p) for i, p in enumerate(prices)])
    row = R.price_quantiles_by_category(s, R.product_labels(products, categories)).collect()[0]
    assert row.n == 100 and row.p50 in prices and abs(row.p50 - 50) <= 1 and abs(row.p90 - 90) <= 1
