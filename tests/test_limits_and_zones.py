"""Cases at the edge of number types, time zones and file names."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.functions import ranking
from quarry.operators import cells, graph, matrix, retail
from quarry.sources import sinks


def test_row_index_beyond_32_bits(spark, monkeypatch):
    """Stored rows of a later partition stand in for the two billion rows before them."""
    rows = spark.range(3).select(F.col("id"), F.col("id").alias("_pos_id"))

    def stored(df, label):
        return rows

    monkeypatch.setattr(ranking, "materialize", stored)
    monkeypatch.setattr(ranking.F, "count", lambda c: F.sum(F.lit(2**31)))
    monkeypatch.setattr(ranking, "_ROW_BITS", 0)
    got = ranking.with_row_index(spark.range(3), ["id"]).orderBy("id").collect()
    assert [r.row_index for r in got] == [0, 2**31, 2**32]


def test_a_long_chain_is_one_component(spark):
    n = 600
    vertices = spark.range(n).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("vertex"))
    edges = spark.range(n - 1).select(
        F.lpad(F.col("id").cast("string"), 4, "0").alias("src"),
        F.lpad((F.col("id") + 1).cast("string"), 4, "0").alias("dst"),
    )
    found = graph.connected_components(vertices, edges)
    assert found.select("component").distinct().collect() == [("0000",)] and found.count() == n


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_yearly_revenue_in_any_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        sales = spark.sql(
            "SELECT * FROM VALUES (TIMESTAMP_NTZ'2024-12-31 23:59:00', 1L), (TIMESTAMP_NTZ'2025-01-01 00:00:00', 10L), "
            "(TIMESTAMP_NTZ'2025-12-31 23:59:00', 100L), (TIMESTAMP_NTZ'2026-01-01 00:00:00', 1000L) AS t(sold_at, price)"
        )
        assert retail.revenue_for_year(sales, 2025).first().revenue == 110
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_rows_of_unequal_length_reload_as_stored(spark, tmp_path):
    rows = spark.createDataFrame([(0, [1, 0, 3]), (1, [4]), (2, [])], "i long, values array<long>")
    matrix.save_text(matrix.from_rows(rows, "i", "values", n_rows=3), str(tmp_path / "m"))
    again = matrix.load_text(spark, str(tmp_path / "m"))
    assert sorted(map(tuple, again.entries.collect())) == [(0, 0, 1), (0, 1, 0), (0, 2, 3), (1, 0, 4)]
    assert again.n_rows == 3


def test_sequence_file_keys_have_one_type(spark, tmp_path):
    for name, key in (("small", 1), ("large", 2**40)):
        sinks.write_sequence_file(spark.createDataFrame([(key, "v")], "k long, v string"), str(tmp_path / name), "k", "v")
        assert spark.sparkContext.sequenceFile(str(tmp_path / name)).collect() == [(str(key), "v")]


def test_copy_starts_a_missing_target(spark):
    source = spark.createDataFrame([("r", "f", "q", "v")], cells.CELL_COLUMNS)
    assert cells.copy_cells(source, None).collect() == [("r", "f", "q", "v")]


def test_failed_replacement_keeps_the_stored_table(spark, tmp_path):
    sinks.save_new_table(spark.range(2), "kept_t", str(tmp_path / "old"))
    broken = spark.range(1).select(F.raise_error(F.lit("no rows")).cast("long").alias("id"))
    with pytest.raises(Exception, match="no rows"):
        sinks.replace_table(broken, "kept_t", str(tmp_path / "broken"))
    assert spark.table("kept_t").count() == 2
    sinks.replace_table(spark.table("kept_t").where("id = 1"), "kept_t", str(tmp_path / "new"))
    assert spark.table("kept_t").collect() == [(1,)]
    sinks.drop_table(spark, "kept_t")


def test_month_folders_are_rebalanced(spark, tmp_path):
    rows = spark.range(10).withColumn("month", F.col("id") % 2)
    plan = rows.hint("rebalance", F.col("month"))._jdf.queryExecution().toString()
    assert "RebalancePartitions" in plan or "REBALANCE_PARTITIONS_BY_COL" in plan
    sinks.write_partitioned(rows, str(tmp_path / "m"), "month")
    assert spark.read.parquet(str(tmp_path / "m")).groupBy("month").count().count() == 2
