"""Approximate answers stay within their promised error of the exact ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_helpers import data_dir
from quarry.plans import listening, retail
from quarry.sources.tables import read_table


def test_distinct_listeners_within_five_percent(spark):
    d = data_dir("sf0.01")
    est = {r.track: r.listeners_est for r in listening.approx_listeners_per_track(spark, d).collect()}
    exact = read_table(spark, d, "listens").groupBy("track").agg(F.count_distinct("user").alias("n"))
    for r in exact.collect():
        assert abs(est[r.track] - r.n) <= 0.05 * r.n


def test_price_quantiles_have_close_ranks(spark):
    for tables in ("sf0.01", "odd"):
        d = data_dir(tables)
        got = {r.label: r for r in retail.approx_price_quantiles_by_category(spark, d).collect()}
        sales, labels = retail.kept_sales_inputs(spark, d)
        prices = {}
        for r in sales.join(labels, "product_id").where(F.col("price").isNotNull()).select("label", "price").collect():
            prices.setdefault(r.label, []).append(r.price)
        assert set(got) == set(prices)
        for label, ps in prices.items():
            row = got[label]
            assert row.n == len(ps)
            for q, v in ((0.5, row.p50), (0.9, row.p90)):
                assert v in ps
                at_or_below = sum(p <= v for p in ps) / len(ps)
                below = sum(p < v for p in ps) / len(ps)
                assert at_or_below >= q - 0.01 and below <= q + 0.01
