"""Source mixing and nearest vectors on small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import mixing, nearest


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 90), "abc"[i % 3] if i % 10 else None) for i in range(900)]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "", "d")], "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs)
    got = mixed.groupBy("source").agg(
        F.sum("size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken"), F.max("copies").alias("most")
    )
    by_source = {r.source: r for r in got.collect()}
    total = sum(r["size"] for r in by_source.values())
    assert sum(r.target for r in by_source.values()) == pytest.approx(1.5 * total)
    for r in by_source.values():
        assert r.target <= 2 * r["size"] + 1e-6 and r.most <= 2 and abs(r.taken - r.target) <= 90
    # Sources below their limit share by weight: a takes 5, b 2, c 1, d 5, none 2.
    free = [by_source[s].target / w for s, w in (("a", 5), ("b", 2), ("c", 1), (None, 2)) if by_source[s].target < 2 * by_source[s]["size"]]
    assert max(free) == pytest.approx(min(free))
    again = mixing.mix_sources(docs.repartition(7)).select("doc_id", "copies")
    assert sorted(again.collect()) == sorted(mixed.select("doc_id", "copies").collect())
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    named = docs.select(F.concat(F.lit("d"), "doc_id").alias("doc_id"), "text", "source", F.lit(1).alias("more"))
    assert mixing.mix_sources(named, keep=["more"]).agg(F.sum("more")).first()[0] == 902


def test_flight_keeps_both_sums():
    random = np.random.default_rng(5)
    chances, sizes = random.random(500), random.integers(1, 100, 500)
    moved = mixing._balance(chances, sizes, random.random(500))
    assert ((moved > 1e-9) & (moved < 1 - 1e-9)).sum() <= 2
    assert moved.sum() == pytest.approx(chances.sum()) and moved @ sizes == pytest.approx(chances @ sizes)


def test_nearest_vectors_equal_comparing_all(spark):
    random = np.random.default_rng(2)
    vectors = {i: random.normal(0, 0.3, 8).tolist() for i in range(150)} | {i: [0.5] * 8 for i in range(150, 190)}
    odd = [(500, None), (501, [None] * 8), (502, [math.nan] * 8), (503, [math.inf] * 8), (600, [])]
    rows = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = nearest.nearest_neighbours(rows, F.col("vec_id") % 50 == 0, k=10, block=64).collect()
    ids = np.array(sorted(vectors))
    whole = np.floor(1024 * np.array([vectors[i] for i in ids])).astype(np.int64)
    want = set()
    for query in (0, 50, 100, 150):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:10]
        want |= {(query, rank + 1, int(ids[i]), int(scores[i])) for rank, i in enumerate(order)}
    assert {tuple(r) for r in got} == want
    few = nearest.nearest_neighbours(rows.where("vec_id < 3"), F.col("vec_id") == 0).collect()
    assert len(few) == 2
    assert nearest.nearest_neighbours(rows.where("vec_id < 0"), F.lit(True)).count() == 0


def test_nearest_vectors_of_huge_components_and_unequal_lengths(spark):
    vectors = {0: [3e5, -2.5, 1.0], 1: [3e5, 7.25, 0.001], 2: [3e5, 7.25], 3: [1e300, 0.0, 0.0], 4: [-1e10, 1.0, 1.0], 5: [0.5], 6: [3e5, 7.25, 0.002]}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(rows, F.col("vec_id") < 3, k=4, block=4).collect()

    def whole(vector: list[float]) -> list[int]:
        limit = math.floor(math.sqrt(2.0**60 / len(vector)))
        return [math.floor(max(-limit, min(limit, 1024 * x))) for x in vector]

    want = set()
    for query in (0, 1, 2):
        scores = {i: sum(a * b for a, b in zip(whole(vectors[query]), whole(vectors[i]))) for i in vectors if i != query}
        best = sorted(scores, key=lambda i: (-scores[i], i))[:4]
        want |= {(query, rank + 1, i, scores[i]) for rank, i in enumerate(best)}
    assert {tuple(row) for row in got} == want
