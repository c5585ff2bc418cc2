"""Session and partitioning helpers."""

from __future__ import annotations

from quarry.functions.partitioning import spread
from quarry.session import materialize, scratch_path, shuffle_partitions
from quarry.sources import sinks


def test_spread_follows_the_number_given(spark):
    rows = spark.range(100).repartition(6)
    assert spread(rows, 4).rdd.getNumPartitions() == 4
    assert spread(rows, None).rdd.getNumPartitions() == 6


def test_scratch_paths_are_new_and_materialize_round_trips(spark):
    assert scratch_path(spark, "x") != scratch_path(spark, "x")
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    assert sorted(materialize(df, "t").collect()) == sorted(df.collect())


def test_shuffle_partitions_is_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_catalog_scan_prunes_columns(spark, tmp_path):
    sinks.save_new_table(spark.createDataFrame([(1, "a", 2.0)], "k int, v string, w double"),
                         "quarry_scan_t", str(tmp_path / "t"))
    got = sinks.read_catalog_table(spark, "quarry_scan_t", ["k", "w"])
    assert got.columns == ["k", "w"] and got.collect()[0].w == 2.0
    sinks.drop_table(spark, "quarry_scan_t")
