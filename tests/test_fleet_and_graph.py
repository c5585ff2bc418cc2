"""Registry and graph operators on small hand-built tables, with the closure
checked against a plain-Python reachability search."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.operators import fleet as V
from quarry.operators import graph as G
from quarry.sources.tables import SCHEMAS

AT = dt.datetime(2024, 1, 1)


def test_top_makes_ties_and_unknown_models(spark):
    regs = spark.createDataFrame(
        [(f"P{i}", 2020, "circulation", m, {2020: "o"}) for i, m in enumerate(["m1", "m2", "m3", "m4", None, "m999", "m1"])],
        SCHEMAS["registrations"],
    )
    models = spark.createDataFrame(
        [("m1", "Zeta", "a", None), ("m2", "Alpha", "b", 2010), ("m3", "Beta", "c", 2011), ("m4", "Alpha", "d", 2012)],
        SCHEMAS["models"],
    )
    got = [(r.make, r.vehicles, r.rank) for r in V.top_makes_for_year(regs, models, 2020, 2).orderBy("rank").collect()]
    assert got == [("Alpha", 2, 1), ("Zeta", 2, 2)]
    assert V.top_makes_for_year(regs, models, 1999, 3).count() == 0


def test_trace_and_journeys(spark):
    regs = spark.createDataFrame(
        [("AB-1", 2020, "vole", "m", {2020: "o"}), ("AB-2", 2020, "circulation", "m", {2020: "o"})],
        SCHEMAS["registrations"],
    )
    s = spark.createDataFrame(
        [(30, "AB-1", 1, 1, AT), (10, "AB-1", 5, -2, AT), (10, "AB-1", 5, -2, AT), (10, "AB-1", 4, 0, AT),
         (20, "ab-1", 0, 0, AT), (5, "AB-2", 0, 0, AT), (7, "ZZ-9", 0, 0, AT)],
        SCHEMAS["sightings"],
    )
    trace = V.trace_stolen(s, regs)
    assert trace.count() == 3
    j = V.vehicle_journeys(trace).collect()[0]
    assert j.plate == "AB-1" and j.n_points == 3
    assert [tuple(p) for p in j.journey] == [(10, 4, 0), (10, 5, -2), (30, 1, 1)]


def test_arrival_order_audit(spark):
    rows = []
    for i, ts in enumerate([3, 4, 5, 6, 10]):
        rows.append((ts, "A", 0, 0, AT + dt.timedelta(minutes=i)))
    for i, ts in enumerate([13, 4, 6, 7, 49]):
        rows.append((ts, "B", 0, 0, AT + dt.timedelta(minutes=i)))
    for i, ts in enumerate([9, 5, 1]):
        rows.append((ts, "C", 0, 0, AT + dt.timedelta(minutes=i)))
    rows += [(1, "D", 0, 0, AT), (8, "E", 0, 0, AT), (8, "E", 0, 0, AT)]
    s = spark.createDataFrame(rows, SCHEMAS["sightings"]).repartition(3)
    got = {r.plate: (r.n, r.ascending, r.descending) for r in V.arrival_order_audit(s).collect()}
    assert got == {"A": (5, True, False), "B": (5, False, False), "C": (3, False, True),
                   "D": (1, True, True), "E": (2, False, False)}


def test_resale_edges(spark):
    regs = spark.createDataFrame(
        [("P1", 2015, None, None, {2020: "b", 2015: "a", 2023: "c"}), ("P2", 2015, None, None, {2016: "x"}),
         ("P3", 2015, None, None, {2016: "y", 2017: None, 2018: "y"})],
        SCHEMAS["registrations"],
    )
    assert sorted(tuple(r) for r in V.resale_edges(regs).collect()) == [("a", "b"), ("b", "c"), ("y", "y")]


def closure_by_search(edges):
    out = set()
    adj = {}
    for a, b in edges:
        adj.setdefault(a, set()).add(b)
    for start in adj:
        seen, todo = set(), list(adj[start])
        while todo:
            v = todo.pop()
            if v not in seen:
                seen.add(v)
                todo.extend(adj.get(v, ()))
        out |= {(start, v) for v in seen}
    return out


@pytest.mark.parametrize("seed", [7, 8])
def test_closure_matches_search_with_cycles_and_repeats(spark, seed):
    rnd = random.Random(seed)
    edges = [(f"v{rnd.randint(0, 14)}", f"v{rnd.randint(0, 14)}") for _ in range(30)]
    edges += edges[:5]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {tuple(r) for r in G.transitive_closure(df).collect()}
    assert got == closure_by_search(edges)
    again = {tuple(r) for r in G.transitive_closure(spark.createDataFrame(sorted(got), "src string, dst string")).collect()}
    assert again == got
    reach = {r.vertex: r.reachable for r in G.reach_counts(df).collect()}
    for v in {x for e in edges for x in e}:
        assert reach[v] == sum(1 for a, _ in got if a == v)


def test_closure_refuses_partial_answers(spark):
    chain = spark.createDataFrame([(f"v{i}", f"v{i + 1}") for i in range(6)], "src string, dst string")
    with pytest.raises(G.IterationLimitReached):
        G.transitive_closure(chain, max_iterations=2)


def test_vertices_reverse_neighbors_and_text(spark, tmp_path):
    edges = spark.createDataFrame([("a", "b"), ("a", "b"), ("c", "a")], "src string, dst string")
    assert sorted(r.vertex for r in G.graph_vertices(edges).collect()) == ["a", "b", "c"]
    twice = G.graph_reverse(G.graph_reverse(edges))
    assert sorted(twice.collect()) == sorted(edges.collect())
    assert {r.src: r.neighbors for r in G.graph_neighbors(edges).collect()} == {"a": ["b", "b"], "c": ["a"]}
    path = str(tmp_path / "edges")
    G.edge_lines(edges).select("line").write.text(path)
    loaded = G.parse_edge_lines(spark.read.text(path))
    assert sorted(loaded.collect()) == sorted(edges.collect())


def test_series_audit_on_any_table(spark):
    df = spark.createDataFrame([("s", 1, 3), ("s", 2, 4), ("s", 3, 5), ("t", 1, 13), ("t", 2, 4), ("t", 3, 6)],
                               "series string, pos int, v int")
    got = {r.series: (r.n, r.ascending, r.descending) for r in V.series_order_audit(df, "series", ["pos"], "v").collect()}
    assert got == {"s": (3, True, False), "t": (3, False, False)}


def test_one_long_series_is_compared_in_blocks(spark):
    values = [("s", i, i * 2) for i in range(200)] + [("t", i, -i) for i in range(50)] + [("u", i, i if i != 31 else 30) for i in range(60)]
    df = spark.createDataFrame(values, "series string, pos int, v int").repartition(5)
    for bits in (0, 3, 17):
        got = {r.series: tuple(r)[1:] for r in V.series_order_audit(df, "series", ["pos"], "v", bits).collect()}
        assert got == {"s": (200, True, False), "t": (50, False, True), "u": (60, False, False)}
    plan = V.series_order_audit(df, "series", ["pos"], "v")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # with one row per block, not with the series again


def test_trips_of_one_plate_are_found_in_blocks(spark):
    hour = 3_600_000
    points = [(i * hour, "ab" if i % 2 else "AB", i * (200 if i % 10 else 201), 0, AT) for i in range(1, 60)]
    sightings = spark.createDataFrame([*points, points[0], (0, "CD", 5, 5, AT)], SCHEMAS["sightings"])
    want = {"AB": (59, sum(abs(b[2] - a[2]) > 200 for a, b in zip(points, points[1:], strict=False))), "CD": (1, 0)}
    for bits in (2, 17):
        assert {r.plate: tuple(r)[1:] for r in V.cloned_plates(sightings, block_bits=bits).collect()} == want


def test_closure_of_a_large_cycle_takes_few_rounds(spark):
    n = 60
    cycle = spark.createDataFrame([(i, (i + 1) % n) for i in range(n)], "src int, dst int")
    pairs = G.transitive_closure(cycle, max_iterations=7)
    assert pairs.count() == pairs.distinct().count() == n * n


def test_connected_components_match_search(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "f")]
    vertices = spark.createDataFrame([(v,) for v in "abcdefg"], "vertex string")
    comp = {r.vertex: r.component for r in
            G.connected_components(vertices, spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d", "f": "f", "g": "g"}


def test_hotspots_join_touching_dense_cells(spark):
    regs = spark.createDataFrame([("S1", 2020, "vole", "m", {2020: "o"}), ("S2", 2020, "vole", "m", {2020: "o"})],
                                 SCHEMAS["registrations"])
    pts = []
    for i, (x, y) in enumerate([(1, 1), (2, 2), (3, 3), (11, 11), (12, 12), (13, 13), (-51, -51), (-52, -52), (-53, -53),
                                (95, 95)]):
        pts.append((1000 + i, "S1" if i % 2 else "S2", x, y, AT))
    trace = V.trace_stolen(spark.createDataFrame(pts, SCHEMAS["sightings"]), regs)
    spots = V.sighting_hotspots(trace, cell_km=10, min_sightings=3).orderBy("rank").collect()
    assert [(r.rank, r.cells, r.sightings, r.plates) for r in spots] == [(1, 2, 6, 2), (2, 1, 3, 2)]
    assert spots[0].center_x == 7.0 and spots[1].x_min == -53


def test_flat_journeys_number_steps_in_time_order(spark):
    trace = spark.createDataFrame(
        [("P", 30, 1, 1), ("P", 10, 5, 5), ("P", 10, 5, 5), ("Q", 7, 0, 0), ("P", 20, 0, 9)],
        "plate string, ts_ms bigint, x bigint, y bigint",
    ).repartition(3)
    got = sorted(tuple(r) for r in V.journey_points(trace).collect())
    assert got == [("P", 1, 10, 5, 5), ("P", 2, 20, 0, 9), ("P", 3, 30, 1, 1), ("Q", 1, 7, 0, 0)]
