"""Distributed positions, per-group winners and seeded generators."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.functions.ranking import best_per_group, top_k_per_group, with_position, with_row_index
from quarry.operators import generate as N
from quarry.plans import generate
from table_helpers import data_dir


def test_positions_equal_row_number_whatever_the_partitioning(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("g"), F.col("id")).repartition(7)
    order = [F.col("g").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in with_position(df, order).collect()}
    want = {r.id: r.rn for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert got == want
    idx = with_row_index(df, ["id"]).collect()
    assert all(r.row_index == r.id for r in idx)
    assert with_position(df.limit(0), order).count() == 0


def test_group_winners(spark):
    df = spark.createDataFrame([("g", "b", 3), ("g", "a", 3), ("g", "c", 1), ("h", "z", 1)], "grp string, item string, n bigint")
    best = {r.grp: (r.item, r.n, r.total) for r in best_per_group(df, ["grp"], "item", "n", "total").collect()}
    assert best == {"g": ("a", 3, 7), "h": ("z", 1, 1)}
    top = top_k_per_group(df, ["grp"], [F.col("n").desc(), F.col("item")], 2).collect()
    assert sorted((r.grp, r.item, r.rank) for r in top) == [("g", "a", 1), ("g", "b", 2), ("h", "z", 1)]


FIRST, LAST = dt.datetime(2024, 1, 1, 10, 30, 59), dt.datetime(2024, 1, 1, 12, 0, 1)


def test_log_generator_is_seeded_and_in_domain(spark):
    a = N.generate_log_table(spark, 2000, FIRST, LAST, n_stores=5, n_products=20)
    b = N.generate_log_table(spark, 2000, FIRST, LAST, n_stores=5, n_products=20, partitions=3)
    rows = sorted(a.collect())
    assert rows == sorted(b.collect())
    assert rows != sorted(N.generate_log_table(spark, 2000, FIRST, LAST, seed=6, n_stores=5, n_products=20).collect())
    assert [r.row_id for r in rows] == list(range(2000))
    assert {r.store for r in rows} == {f"store{i}" for i in range(5)}
    assert {len(r.keywords) for r in rows} == set(range(1, 10))
    assert min(r.price for r in rows) >= 1 and max(r.price for r in rows) <= 499
    times = {r.sold_at for r in rows}
    assert min(times) == dt.datetime(2024, 1, 1, 10, 30) and max(times) == dt.datetime(2024, 1, 1, 12, 0)
    assert len({(r.product, r.category) for r in rows}) == 20


def test_star_schema_stores_five_tables_whose_keys_resolve(spark, tmp_path):
    out = str(tmp_path / "star")
    sales = generate.generate_star_schema(spark, data_dir("sf0.001"), out=out)
    receipts = spark.read.parquet(data_dir("sf0.001") + "/receipts.parquet")
    stored = {name: spark.read.parquet(f"{out}/{name}") for name in ("clients", "stores", "categories", "products", "sales")}
    assert sales.count() == stored["sales"].count() == receipts.count()
    assert stored["clients"].count() == receipts.where("client_id IS NOT NULL").select("client_id").distinct().count()
    assert stored["stores"].agg(F.min("store_id"), F.max("store_id")).first()[:] == (1, stored["stores"].count())
    assert sorted(sales.collect()) == sorted(generate.generate_star_schema(spark, data_dir("sf0.001")).collect())
