"""Plans keep the properties that matter on large inputs: filters and column
pruning reach the Parquet scan, and results do not depend on how the input
is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_helpers import data_dir, plan_of
from quarry.operators import listening as L
from quarry.operators import retail as R
from quarry.plans import retail
from quarry.sources.tables import read_table


def test_year_filter_and_pruning_reach_the_scan(spark):
    plan = plan_of(retail.revenue_for_year(spark, data_dir("sf0.001"), 2025))
    assert "PushedFilters: [IsNotNull(sold_at), GreaterThanOrEqual(sold_at" in plan
    plan = plan_of(retail.products_in_price_range(spark, data_dir("sf0.001")))
    assert "GreaterThanOrEqual(list_price,5.0)" in plan
    assert "ReadSchema: struct<product_id:bigint,name:string,list_price:double>" in plan


def test_results_do_not_depend_on_input_partitioning(spark):
    d = data_dir("odd")
    listens = read_table(spark, d, "listens")
    receipts = read_table(spark, d, "receipts")
    labels = R.product_labels(read_table(spark, d, "products"), read_table(spark, d, "categories"))
    for parts in (1, 3, 17):
        lines = L.distinct_lines(listens.repartition(parts))
        chart = L.hit_parade(L.merge_listens(lines))
        base = L.hit_parade(L.merge_listens(L.distinct_lines(listens)))
        assert sorted(chart.collect()) == sorted(base.collect())
        sales = R.distinct_sales(receipts.repartition(parts, F.col("store_id")))
        got = R.best_seller_by_category(sales, labels)
        assert sorted(got.collect()) == sorted(R.best_seller_by_category(R.distinct_sales(receipts), labels).collect())


def test_counting_stored_sales_needs_no_join(spark, tmp_path):
    retail.denormalize_sales(spark, data_dir("sf0.001"), str(tmp_path))
    counts = retail.sales_count_denormalized(spark, str(tmp_path))
    plan = plan_of(counts)
    assert "Join" not in plan and "ReadSchema: struct<label:string>" in plan
    assert sorted(counts.collect()) == sorted(retail.sales_count_by_category(spark, data_dir("sf0.001")).collect())
