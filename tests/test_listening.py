"""Listening operators on small hand-built logs, including the odd cases:
ties, ids compared as strings, users with no plays, nulls and repeats."""

from __future__ import annotations

import datetime as dt

from quarry.operators import listening as L
from quarry.sources.tables import SCHEMAS

DAY = dt.date(2024, 3, 1)
AT = dt.datetime(2024, 3, 1, 12, 0)


def lines(spark, rows):
    full = [(u, t, lo, ra, sk, DAY, AT, "f1") for (u, t, lo, ra, sk) in rows]
    return spark.createDataFrame(full, SCHEMAS["listens"])


def test_merge_counts_exact_repeats_once_and_nulls_as_zero(spark):
    df = lines(spark, [
        ("u1", "t1", 1, 2, 3), ("u1", "t1", 1, 2, 3),  # exact repeat
        ("u1", "t1", None, 5, None), ("u1", "T1", 1, 1, 1),
    ])
    merged = {(r.user, r.track): (r.local, r.radio, r.skip)
              for r in L.merge_listens(L.distinct_lines(df)).collect()}
    assert merged == {("u1", "t1"): (1, 7, 3), ("u1", "T1"): (1, 1, 1)}


def test_chart_orders_by_listeners_score_then_binary_track(spark):
    df = lines(spark, [
        ("a", "track2", 1, 0, 0), ("b", "track2", 1, 0, 0),
        ("a", "track10", 1, 0, 0), ("b", "track10", 1, 0, 0),
        ("a", "track3", 5, 0, 0),
        ("a", "track9", 0, 0, 4),  # played by nobody: stays in the chart
    ])
    chart = L.hit_parade(L.merge_listens(df)).orderBy("position").collect()
    assert [(r.track, r.listeners, r.score, r.position) for r in chart] == [
        ("track10", 2, 2, 1), ("track2", 2, 2, 2), ("track3", 1, 5, 3), ("track9", 0, -4, 4),
    ]


def test_listeners_threshold_and_large_sums(spark):
    big = 2**31 + 5
    df = lines(spark, [("a", "t", big, big, 0), ("b", "t", 0, 0, 0), ("c", "t", 1, 0, 0)])
    merged = L.merge_listens(df)
    assert {r.track: r.listeners for r in L.listeners_per_track(merged, 0).collect()} == {"t": 2}
    assert {r.track: r.listeners for r in L.listeners_per_track(merged, 1).collect()} == {"t": 1}
    totals = L.plays_and_skips_per_track(df).collect()[0]
    assert totals.plays == 2 * big + 1


def test_track_stats_keep_tracks_without_listeners(spark):
    df = lines(spark, [("a", "x", 0, 0, 2), ("a", "y", 1, 1, 0)])
    report = L.merge_track_stats(
        L.listeners_per_track(L.merge_listens(df)), L.plays_and_skips_per_track(df)
    )
    got = {r.track: (r.listeners, r.plays, r.skips) for r in report.collect()}
    assert got == {"x": (0, 0, 2), "y": (1, 2, 0)}


def test_trend_slope_is_least_squares_and_null_for_one_day(spark):
    rows = []
    for d, plays in [(0, 1), (1, 3), (2, 5)]:
        rows.append(("u", "t", plays, 0, 0, dt.date(2023, 1, 1) + dt.timedelta(days=d), AT, "f"))
    rows.append(("u", "solo", 4, 0, 0, DAY, AT, "f"))
    df = spark.createDataFrame(rows, SCHEMAS["listens"])
    got = {r.track: (r.n_days, r.slope, r.intercept) for r in L.track_trend(df).collect()}
    assert got["t"][0] == 3 and abs(got["t"][1] - 2.0) < 1e-9 and abs(got["t"][2] - 1.0) < 1e-9
    assert got["solo"] == (1, None, None)


def test_weighted_mean_matches_worked_example(spark):
    # Values 10, 10, 20, 0, 8, 12 with weights 1, 1, 2, 2, 3, 3 average to 10.0.
    tracks = spark.createDataFrame(
        [(f"t{i}", None, d, "a1", "A") for i, d in enumerate([10, 10, 20, 0, 8, 12])], SCHEMAS["tracks"]
    )
    plays = spark.createDataFrame([(f"t{i}", w) for i, w in enumerate([1, 1, 2, 2, 3, 3])], "track string, plays bigint")
    row = L.weighted_mean_duration(plays, tracks).collect()[0]
    assert row.mean_duration == 10.0 and row.weight_sum == 12


def test_weighted_mean_is_null_without_weight(spark):
    tracks = spark.createDataFrame([("t1", None, 100, "a1", "A"), ("t2", None, None, "a2", "B")], SCHEMAS["tracks"])
    plays = spark.createDataFrame([], "track string, plays bigint")
    got = {r.artist_id: (r.mean_duration, r.weight_sum) for r in L.weighted_mean_duration(plays, tracks).collect()}
    assert got == {"a1": (None, 0), "a2": (None, 0)}


def test_monthly_top_breaks_ties_by_track(spark):
    rows = [("u", f"t{i}", 1, 0, 0) for i in range(12)]
    top = L.monthly_top_tracks(lines(spark, rows), 10).orderBy("rank").collect()
    assert [r.track for r in top] == sorted(f"t{i}" for i in range(12))[:10]
    assert [r.rank for r in top] == list(range(1, 11))


def test_session_durations_ignore_invalid_and_repeats(spark):
    plays = spark.createDataFrame(
        [("u", "t", 0, 100, AT), ("u", "t", 0, 100, AT), ("u", "t", 200, None, AT), ("u", "t", 500, 400, AT)],
        SCHEMAS["plays"],
    )
    got = L.listening_time(L.session_durations(plays)).collect()
    assert [(r.track_id, r.user_id, r.listening_ms) for r in got] == [("t", "u", 100)]


def test_split_valid_lines_reasons(spark):
    df = lines(spark, [("a", "t", 1, 1, 1), ("a", "t", None, 1, 1), ("a", "t", 1, -1, 1)])
    clean, rejected = L.split_valid_lines(df)
    assert clean.count() == 1
    assert sorted(r.reason for r in rejected.collect()) == ["negative counter", "null counter"]
