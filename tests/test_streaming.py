"""Streaming jobs read arriving files, survive a stop and restart, ignore
replayed rows and end equal to the batch answer."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from quarry.operators import listening as L
from quarry.operators import retail as R
from quarry.session import session_setting
from quarry.sources.tables import SCHEMAS
from quarry.streaming import jobs

AT = dt.datetime(2024, 1, 1)


def arrive(spark, rows, schema, folder, stamp):
    """Write ``rows`` as one new file in ``folder`` with modification time ``stamp``."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)
    for name in os.listdir(folder):
        full = os.path.join(folder, name)
        if name.endswith(".parquet") and os.path.getmtime(full) > time.time() - 60:
            os.utime(full, (stamp, stamp))


def listen(u, t, lo, ra, sk, minute):
    return (u, t, lo, ra, sk, AT.date(), AT + dt.timedelta(minutes=minute), "f")


def test_counters_and_chart_across_restart_and_replay(spark, tmp_path):
    src, base = str(tmp_path / "in"), str(tmp_path / "job")
    schema = SCHEMAS["listens"]
    first = [listen("a", "t1", 1, 0, 0, 1), listen("b", "t1", 0, 0, 3, 2), listen("a", "t2", None, 2, 1, 3)]
    second = [listen("c", "t2", 4, 0, 0, 4), listen("a", "t1", 1, 0, 0, 5)]
    t0 = time.time() - 1000
    arrive(spark, first, schema, src, t0)

    def stream():
        return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)

    jobs.stream_load_counters(stream(), base)
    jobs.stream_hit_parade(stream(), base)
    arrive(spark, second, schema, src, t0 + 1)
    arrive(spark, first, schema, src, t0 + 2)  # the first file replayed
    counters = jobs.stream_load_counters(stream(), base)
    chart = jobs.stream_hit_parade(stream(), base)
    batch = spark.createDataFrame(first + second, schema)
    assert sorted(counters.collect()) == sorted(L.merge_listens(batch).collect())
    want = L.hit_parade(L.merge_listens(batch)).select("track", "listeners", "score", "position")
    assert sorted(chart.collect()) == sorted(want.collect())


def test_weekly_charts_forget_closed_weeks(spark, tmp_path):
    src, base = str(tmp_path / "in"), str(tmp_path / "job")
    schema, t0, day = SCHEMAS["listens"], time.time() - 1000, 24 * 60
    # 2024-01-01 is a Monday. The first line of a week and the last minute of the one before differ in week.
    first = [
        listen("a", "t1", 1, 0, 0, 0),
        listen("b", "t1", None, 2, 1, 7 * day - 1),
        listen("b", "t2", 0, 0, 4, 7 * day - 1),
        listen("a", "t2", 1, 0, 0, 7 * day),
    ]
    second = [listen("a", "t1", 0, 0, 2, 16 * day), listen("c", "t2", 5, 0, 0, 16 * day)]
    nowhen = [("a", "t1", 9, 0, 0, AT.date(), None, "f")]

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
        with session_setting(spark, "spark.sql.session.timeZone", "America/New_York"):
            return sorted(tuple(row) for row in jobs.stream_weekly_hit_parade(stream, base).collect())

    arrive(spark, first + first[:1] + nowhen, schema, src, t0)
    weeks = [AT.date() + dt.timedelta(days=7 * n) for n in range(3)]
    closed = [(weeks[0], "t1", 2, 2, 1), (weeks[0], "t2", 0, -4, 2), (weeks[1], "t2", 1, 1, 1)]
    assert run() == closed
    arrive(spark, second, schema, src, t0 + 1)
    arrive(spark, first, schema, src, t0 + 2)  # the first file replayed
    assert run() == [*closed, (weeks[2], "t1", 0, -2, 2), (weeks[2], "t2", 1, 5, 1)]
    # Of six lines and pairs only the last two are left, both among remembered lines and among counters.
    state = spark.read.format("statestore").option("path", f"{base}/checkpoints/weekly_counters")
    assert [state.option("operatorId", n).load().count() for n in range(2)] == [2, 2]


def test_revenue_trace_and_listening_time(spark, tmp_path):
    t0 = time.time() - 1000
    sales_src, base = str(tmp_path / "sales"), str(tmp_path / "job")
    rows = [(1, AT, "s", None, 1, 10), (2, AT, "s", None, 2, None), (3, AT, "s", None, 9, 5)]
    arrive(spark, rows[:2], SCHEMAS["receipts"], sales_src, t0)
    arrive(spark, rows, SCHEMAS["receipts"], sales_src, t0 + 1)
    products = spark.createDataFrame([(1, "p", 1.0, 10), (2, "q", 1.0, 10)], SCHEMAS["products"])
    cats = spark.createDataFrame([(10, "Audio")], SCHEMAS["categories"])
    stream = spark.readStream.schema(SCHEMAS["receipts"]).parquet(sales_src)
    out = jobs.stream_revenue_by_category(stream, R.product_labels(products, cats), base)
    assert [tuple(r) for r in out.collect()] == [("Audio", 10)]

    plays_src = str(tmp_path / "plays")
    plays = [("u", "t", 0, 50, AT), ("u", "t", 0, 50, AT), ("u", "t", 10, None, AT), ("v", "t", 9, 1, AT)]
    arrive(spark, plays, SCHEMAS["plays"], plays_src, t0)
    times = jobs.stream_listening_time(spark.readStream.schema(SCHEMAS["plays"]).parquet(plays_src), base)
    assert sorted(tuple(r) for r in times.collect()) == [("t", "u", 50), ("t", "v", 0)]


def test_point_batches_and_running_totals(spark, tmp_path):
    src, base = str(tmp_path / "points"), str(tmp_path / "job")
    schema = "x double, y double"
    t0 = time.time() - 1000
    batches = [[(0.1, 0.1), (0.9, 0.9)], [(1.0, 0.0), (0.5, 0.5), (0.2, 0.0)]]
    for i, b in enumerate(batches):
        arrive(spark, b, schema, src, t0 + i)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    per = {r.batch: (r.points, r.hits, r.ratio) for r in jobs.stream_batch_ratio(stream, base).collect()}
    assert per == {0: (2, 1, 2.0), 1: (3, 2, 4 * 2 / 3)}
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    run = {r.batch: (r.points_total, r.hits_total) for r in jobs.stream_running_ratio(stream, str(tmp_path / "j2")).collect()}
    assert run == {0: (2, 1), 1: (5, 3)}


def test_search_lines_stream_into_file_sink(spark, tmp_path):
    src, base = str(tmp_path / "lines"), str(tmp_path / "job")
    # Made-up log lines for the test.
    rows = [("f", 1, "05_01_2023_10_23 1.2.3.4 a+b "), ("f", 2, "bad line"), ("f", 3, "05_02_2023_10_40 1.2.3.5 b")]
    arrive(spark, rows, SCHEMAS["search_log"], src, time.time() - 1000)
    stream = spark.readStream.schema(SCHEMAS["search_log"]).parquet(src)
    parsed = jobs.stream_parse_search_log(stream, base)
    assert sorted(r.line_no for r in parsed.collect()) == [1, 3]
    assert spark.read.parquet(f"{base}/quarantine").count() == 1
    top = jobs.stream_keyword_slots(spark.readStream.schema(SCHEMAS["search_log"]).parquet(src), base)
    got = {(r.month, r.slot): (r.keyword, r.occurrences, r.total_keywords) for r in top.collect()}
    assert got == {(1, 20): ("a", 1, 2), (2, 21): ("b", 1, 1)}


def test_totals_come_from_a_snapshot_and_the_updates_since(spark, tmp_path):
    src, base = str(tmp_path / "numbers"), str(tmp_path / "job")
    t0 = time.time() - 1000
    for i in range(6):
        arrive(spark, [(f"k{i % 4}", i)], "k string, n long", src, t0 + i)
    stream = spark.readStream.schema("k string, n long").option("maxFilesPerTrigger", 1).parquet(src)
    totals = jobs.keyed_totals(stream, ["k"], [F.sum("n").alias("n")], base, "sums", snapshot_every=2)
    want = [("k0", 4), ("k1", 6), ("k2", 2), ("k3", 3)]
    assert sorted(tuple(r) for r in totals.collect()) == want
    # Updates older than the last snapshot are no longer read, so a row added to one has no effect.
    spark.createDataFrame([("late", 1)], "k string, n long").write.mode("append").parquet(f"{base}/sums/updates/batch=0")
    assert jobs.read_keyed_totals(spark, base, "sums", ["k"], 2).count() == 4
    assert spark.read.parquet(f"{base}/sums/snapshots/batch=4").count() == 4


def test_chart_follows_changed_pairs_without_python_per_pair(spark, tmp_path):
    src, base = str(tmp_path / "in"), str(tmp_path / "job")
    schema, t0 = SCHEMAS["listens"], time.time() - 1000
    # A pair that stops counting as a listener, one that starts to, and one without a user.
    files = [
        [listen("a", "t1", 2, 0, 0, 1), listen("b", "t1", 0, 0, 1, 1), listen(None, "t2", 1, 0, 0, 1)],
        [listen("a", "t1", -2, 0, 0, 2), listen("b", "t1", 0, 5, 0, 2), listen(None, "t2", 1, 0, 0, 2)],
        [listen("a", "t3", 0, 0, 1, 3)],
    ]
    for number, rows in enumerate(files):
        arrive(spark, rows, schema, src, t0 + number)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    chart = jobs.stream_hit_parade(stream, base)
    assert sorted(tuple(r) for r in chart.collect()) == [("t1", 1, 4, 1), ("t2", 1, 2, 2), ("t3", 0, -1, 3)]
    state = spark.read.format("state-metadata").load(f"{base}/checkpoints/hit_parade")
    assert {r.operatorName for r in state.collect()} == {"dedupe", "stateStoreSave"}


def test_state_lies_on_disk(spark, tmp_path):
    src, base = str(tmp_path / "in"), str(tmp_path / "job")
    arrive(spark, [listen("a", "t1", 1, 0, 0, 1)], SCHEMAS["listens"], src, time.time() - 1000)
    jobs.stream_load_counters(spark.readStream.schema(SCHEMAS["listens"]).parquet(src), base)
    with open(f"{base}/checkpoints/counters/offsets/0") as file:
        assert "RocksDBStateStoreProvider" in file.read()
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_one_trigger_reads_many_numbered_batches(spark, tmp_path):
    src, schema, t0 = str(tmp_path / "points"), "x double, y double, part long", time.time() - 1000
    # Batch 1 comes in two files, and batch 3 is empty.
    files = [[(0.1, 0.1, 0), (0.9, 0.9, 0), (0.5, 0.5, 1)], [(0.9, 0.9, 1), (0.2, 0.0, 2)], [(1.0, 0.0, 4)]]

    def run(job, base, taken):
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", taken).parquet(src)
        return sorted(tuple(row) for row in job(stream, str(tmp_path / base), number="part").collect())

    for number, rows in enumerate(files[:2]):
        arrive(spark, rows, schema, src, t0 + number)
    ratios = [(0, 2, 1, 2.0), (1, 2, 1, 2.0), (2, 1, 1, 4.0)]
    running = [(0, 2, 1, 2.0), (1, 4, 2, 2.0), (2, 5, 3, 2.4)]
    for taken in (1, 2):
        assert run(jobs.stream_batch_ratio, f"ratio{taken}", taken) == ratios
        assert run(jobs.stream_running_ratio, f"running{taken}", taken) == running
    arrive(spark, files[2], schema, src, t0 + 2)
    assert run(jobs.stream_batch_ratio, "ratio2", 2) == [*ratios, (4, 1, 0, 0.0)]
    assert run(jobs.stream_running_ratio, "running2", 2) == [*running, (4, 6, 3, 2.0)]


def test_tasks_put_together_few_rows_of_large_keyed_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "TASK_ROWS", 100, raising=False)
    path = f"{tmp_path}/job/totals"
    for batch in (0, 1):
        updates = spark.range(3000 * (1 + batch)).select("id", F.lit(batch).alias("n"))
        updates.write.parquet(f"{path}/updates/batch={batch}")
    totals = jobs.read_keyed_totals(spark, f"{tmp_path}/job", "totals", ["id"])
    tasks = totals.groupBy(F.spark_partition_id()).count().collect()
    assert sum(task["count"] for task in tasks) == 6000 and max(task["count"] for task in tasks) < 200
    assert totals.agg(F.sum("n")).first()[0] == 6000
