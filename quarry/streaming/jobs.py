"""Structured Streaming jobs that share the batch operators.

Every job takes a streaming DataFrame (any ``readStream`` source: files,
Kafka, sockets), a folder ``base`` below which it keeps its checkpoint and
outputs, and a trigger. Jobs run until the trigger is exhausted (with the
default ``availableNow``, until every available row is read) and return
their current result read back from storage. Running the same job again
with the same ``base`` resumes from the checkpoint: rows already counted are
not counted again.

Exactly-once results come from three mechanisms only: Spark's state store
for deduplication and aggregation, the file sink's commit log, and
``foreachBatch`` writers that overwrite one folder per batch id, so a batch
replayed after a failure replaces its own earlier output.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.ranking import best_per_group
from quarry.operators import keyed as K
from quarry.operators import listening as L
from quarry.operators import search as S
from quarry.operators.fleet import parse_sighting_lines, stolen_plates
from quarry.session import session_setting

Trigger = dict

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(spark: SparkSession, writer, base: str, name: str, trigger: Trigger | None) -> StreamingQuery:
    """Start a query whose state lies on disk, so that a task's memory doesn't grow with all that was ever read."""
    trig = trigger or {"availableNow": True}
    query = writer.option("checkpointLocation", f"{base}/checkpoints/{name}").queryName(name).trigger(**trig)
    with (
        session_setting(spark, f"{_STATE_STORE}.providerClass", _ROCKSDB),
        session_setting(spark, f"{_STATE_STORE}.rocksdb.boundedMemoryUsage", "true"),
        # Counting the stored rows would cost a lookup for each row written.
        session_setting(spark, f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows", "false"),
    ):
        return query.start()


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming job {query.name} failed: {query.exception()}")


def _run(spark: SparkSession, writer, base: str, name: str, trigger: Trigger | None) -> None:
    _finish(_start(spark, writer, base, name, trigger))


def _batch_folder(base: str, table: str, batch_id: int) -> str:
    return f"{base}/{table}/batch={batch_id}"


def _read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest version below ``path`` of a table that every batch writes whole."""
    versions = spark.read.parquet(path)
    newest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == F.lit(newest)).drop("batch")


#: Batches between two snapshots of a keyed table; must not change while a job's folder is in use.
SNAPSHOT_EVERY = 32

#: Rows of a keyed table that one task puts together, about; larger tables take more tasks.
TASK_ROWS = 250_000


def _totals_before(spark: SparkSession, path: str, keys: Sequence[str], end: int, every: int) -> DataFrame:
    """The keyed table at ``path`` before batch ``end``: its last snapshot, and the updates since."""
    start = (end - 1) // every * every
    updates = spark.read.parquet(f"{path}/updates").where(F.col("batch").between(start, end - 1))
    if start > 0:
        snapshot = spark.read.parquet(_batch_folder(path, "snapshots", start))
        updates = updates.unionByName(snapshot.withColumn("batch", F.lit(start - 1)))
    # A task sorts its rows in memory, so their number must not grow with the files it would read.
    tasks = max(spark.sparkContext.defaultParallelism, -(-updates.count() // TASK_ROWS))
    updates = updates.repartition(tasks, *keys)
    values = [c for c in updates.columns if c not in (*keys, "batch")]
    return K.latest_per_key(updates.select(*keys, *values, "batch"), keys, ["batch"]).select(*keys, *values)


def keyed_totals(
    stream: DataFrame,
    keys: Sequence[str],
    aggs: Sequence[Column],
    base: str,
    name: str,
    trigger: Trigger | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
    then: Callable[[DataFrame, DataFrame | None, int], None] | None = None,
) -> DataFrame:
    """Running aggregates per key, kept in Spark state and published after each batch.

    Each batch writes the keys it changed, with their new totals, to its own
    folder ``updates/batch=<id>`` (overwritten on replay). Every
    ``snapshot_every`` batches the whole table is stored first, as it stood
    before the batch, so a reader needs one snapshot and the updates since. An
    update beyond a multiple of that number thus proves its snapshot complete.

    ``then`` is called after each batch with the changed keys and their new totals, the
    whole table as it stood before the batch (None for the first), and the batch's id.
    """
    totals = stream.groupBy(*keys).agg(*aggs)

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = f"{base}/{name}"
        if batch_id > 0 and batch_id % snapshot_every == 0:
            before = _totals_before(batch.sparkSession, path, keys, batch_id, snapshot_every)
            before.write.mode("overwrite").parquet(_batch_folder(path, "snapshots", batch_id))
        updates = _batch_folder(path, "updates", batch_id)
        batch.write.mode("overwrite").parquet(updates)
        if then is not None:
            session = batch.sparkSession
            before = _totals_before(session, path, keys, batch_id, snapshot_every) if batch_id > 0 else None
            then(session.read.schema(batch.schema).parquet(updates), before, batch_id)

    _run(stream.sparkSession, totals.writeStream.outputMode("update").foreachBatch(publish), base, name, trigger)
    return read_keyed_totals(stream.sparkSession, base, name, keys, snapshot_every)


def read_keyed_totals(
    spark: SparkSession, base: str, name: str, keys: Sequence[str], snapshot_every: int = SNAPSHOT_EVERY
) -> DataFrame:
    """The current table written by ``keyed_totals``."""
    path = f"{base}/{name}"
    newest = spark.read.parquet(f"{path}/updates").agg(F.max("batch")).first()[0]
    return _totals_before(spark, path, keys, (newest or 0) + 1, snapshot_every)


def stream_load_counters(lines: DataFrame, base: str, trigger: Trigger | None = None) -> DataFrame:
    """Per-user, per-track counters of a streamed listening log.

    Exact repeated lines, including replays, count once (stateful
    deduplication on every column).
    """
    return keyed_totals(lines.dropDuplicates(), ["user", "track"], _counter_sums(), base, "counters", trigger)


def _counter_sums() -> list[Column]:
    return [F.sum(F.coalesce(F.col(c), F.lit(0).cast("bigint"))).alias(c) for c in L.COUNTERS]


CHART_SCORES = ("listeners", "score")


def stream_hit_parade(lines: DataFrame, base: str, trigger: Trigger | None = None) -> DataFrame:
    """Keep the listening chart current while log lines stream in.

    Exact repeated lines are dropped in state, where the merged counters of each
    (user, track) pair are kept too. A batch changes some pairs: their tracks lose
    what these pairs counted for before and gain what they count for now. Only the
    changed pairs are looked up among the stored counters, and only tracks are ranked.

    The chart is kept as one version per batch, ``chart/batch=<id>``, built from
    the previous version and the batch's changes (a replayed batch rebuilds its own
    version from the intact previous one), so readers never meet a half-written
    chart. Returns the chart as last published.
    """
    def publish(changed: DataFrame, before: DataFrame | None, batch_id: int) -> None:
        scores = L.chart_scores(changed)
        if before is not None:
            same = [F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in ("user", "track")]
            replaced = before.alias("old").join(changed.alias("new"), same, "left_semi")
            lost = L.chart_scores(replaced).select("track", *[(-F.col(c)).alias(c) for c in CHART_SCORES])
            previous = changed.sparkSession.read.parquet(_batch_folder(base, "chart", batch_id - 1))
            scores = scores.unionByName(lost).unionByName(previous.select("track", *CHART_SCORES))
        current = scores.groupBy("track").agg(*[F.sum(c).alias(c) for c in CHART_SCORES])
        chart = L.rank_scores(current)
        chart.sortWithinPartitions("position").write.mode("overwrite").parquet(_batch_folder(base, "chart", batch_id))

    keyed_totals(lines.dropDuplicates(), ["user", "track"], _counter_sums(), base, "hit_parade", trigger, then=publish)
    return _read_published(lines.sparkSession, f"{base}/chart")


def stream_weekly_hit_parade(
    lines: DataFrame, base: str, trigger: Trigger | None = None, lateness: str = "1 day"
) -> DataFrame:
    """Keep one listening chart per calendar week current while log lines stream in.

    A line belongs to the week, Monday to Sunday in the session's time zone, of its
    ``logged_at``. Lines may come up to ``lateness`` behind the newest one of earlier
    batches; older ones are ignored, replays among them. State is therefore bounded:
    lines are remembered for that long to drop exact repeats, and a week's counters
    until the week has closed. The stored totals of closed weeks stay readable.
    Lines without ``logged_at`` belong to no week.

    Returns ``week_start, track, listeners, score, position`` for every week,
    the one still open included.
    """
    # Windows start at fixed distances from 1970 in UTC, so they are laid over the local clock time.
    clock = lines.where(F.col("logged_at").isNotNull()).withColumn(
        "_clock", F.from_utc_timestamp("logged_at", F.current_timezone())
    )
    distinct = clock.withWatermark("_clock", lateness).dropDuplicates()
    # 1970 began on a Thursday: the first Monday came four days later.
    by_week = distinct.withColumn("_week", F.window("_clock", "7 days", startTime="4 days"))
    totals = keyed_totals(by_week, ["_week", "user", "track"], _counter_sums(), base, "weekly_counters", trigger)
    days = F.floor(F.unix_seconds("_week.start") / 86400).cast("int")
    merged = totals.withColumn("week_start", F.date_from_unix_date(days)).drop("_week")
    return L.hit_parade_by(merged, "week_start")


def stream_listening_time(plays: DataFrame, base: str, trigger: Trigger | None = None) -> DataFrame:
    """Listening milliseconds per (track_id, user_id) from a stream of play sessions.

    Plays equal in user, track, start and end count once whenever the copy
    arrives; sessions with no end or an end before the start add 0.
    """
    sessions = L.session_durations(plays)
    return keyed_totals(
        sessions, ["track_id", "user_id"], [F.sum("duration_ms").alias("listening_ms")], base, "listening_time", trigger
    )


def stream_revenue_by_category(
    sales: DataFrame, labels: DataFrame, base: str, trigger: Trigger | None = None
) -> DataFrame:
    """Running revenue per category label; ``labels`` is a static (product_id, label) table.

    Exact repeated sales count once; sales of unknown products drop out at
    the stream-static join.
    """
    kept = sales.dropDuplicates().join(labels, "product_id")
    out = keyed_totals(kept, ["label"], [F.sum("price").alias("revenue")], base, "revenue", trigger)
    return out.select("label", F.coalesce(F.col("revenue"), F.lit(0).cast("bigint")).alias("revenue"))


def stream_trace_stolen(
    sightings: DataFrame, registrations: DataFrame, base: str, trigger: Trigger | None = None
) -> DataFrame:
    """Append the distinct sightings of stolen vehicles to a trace table as they arrive.

    The trace is a Parquet file sink: its commit log makes every row appear
    once even across restarts. Returns the trace table read back.
    """
    kept = sightings.join(stolen_plates(registrations), "plate", "left_semi").select("plate", "ts_ms", "x", "y")
    trace = kept.dropDuplicates(["plate", "ts_ms", "x", "y"])
    path = f"{base}/trace"
    _run(sightings.sparkSession, trace.writeStream.format("parquet").option("path", path).outputMode("append"), base, "trace", trigger)
    return sightings.sparkSession.read.parquet(path)


def stream_last_positions(
    lines: DataFrame, registrations: DataFrame, base: str, trigger: Trigger | None = None
) -> DataFrame:
    """Keep each stolen vehicle's last known position current while plain camera lines arrive.

    The greatest (ts_ms, x, y) of a plate stays, so late or repeated lines never
    replace a newer position. Lines that don't parse go to ``rejected/``.
    """
    valid, rejected = parse_sighting_lines(lines)
    quarantine = _start(
        lines.sparkSession, rejected.writeStream.format("parquet").option("path", f"{base}/rejected"), base, "rejected",
        trigger,
    )
    seen = valid.join(stolen_plates(registrations), "plate", "left_semi")
    latest = [F.max(F.struct("ts_ms", "x", "y")).alias("last")]
    positions = keyed_totals(seen, ["plate"], latest, base, "positions", trigger)
    _finish(quarantine)
    return positions.select("plate", "last.*")


def stream_parse_search_log(lines: DataFrame, base: str, trigger: Trigger | None = None) -> DataFrame:
    """Parse streamed search-log lines into a file sink, quarantining invalid ones.

    Valid rows go to ``parsed/`` and rejected lines with their reason to
    ``quarantine/``, each a file sink with its own checkpoint. Both streams run
    side by side, also under a trigger that never ends.
    """
    valid, rejected = S.parse_search_log(lines)
    parsed_path, quarantine_path = f"{base}/parsed", f"{base}/quarantine"
    running = [
        _start(lines.sparkSession, rows.writeStream.format("parquet").option("path", path), base, name, trigger)
        for rows, path, name in ((rejected, quarantine_path, "quarantine"), (valid, parsed_path, "parsed"))
    ]
    for query in running:
        _finish(query)
    return lines.sparkSession.read.parquet(parsed_path)


def stream_keyword_slots(lines: DataFrame, base: str, trigger: Trigger | None = None) -> DataFrame:
    """Keep the top keyword per (month, half hour) current while search lines stream in.

    Keyword counts per (month, slot, keyword) live in Spark state, which
    survives restarts through the checkpoint. After each batch the complete
    count table (one row per keyword of each slot, bounded by the
    vocabulary, not by the log) is reduced to the top keywords and published
    as a version of its own, ``top/batch=<id>``. Returns the top keywords as last published.
    """
    valid, _ = S.parse_search_log(lines)
    counts = S.keyword_occurrences(valid).groupBy("month", "slot", "keyword").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    def publish(batch: DataFrame, batch_id: int) -> None:
        top = best_per_group(batch, ["month", "slot"], "keyword", "occurrences", "total_keywords")
        top.select("month", "slot", "keyword", "occurrences", "total_keywords").write.mode("overwrite").parquet(
            _batch_folder(base, "top", batch_id)
        )

    _run(lines.sparkSession, counts.writeStream.outputMode("complete").foreachBatch(publish), base, "keyword_slots", trigger)
    return _read_published(lines.sparkSession, f"{base}/top")


def unit_circle_hit(x: Column, y: Column) -> Column:
    """True when the point lies strictly inside the unit circle."""
    return x * x + y * y < F.lit(1.0)


def _batch_counts(points: DataFrame, hit: Callable[[Column, Column], Column], number: str | None, trigger_id: int) -> DataFrame:
    """``batch, points, hits`` of the points that one trigger delivers."""
    batch = F.lit(trigger_id) if number is None else F.col(number)
    return points.groupBy(batch.cast("bigint").alias("batch")).agg(
        F.count(F.lit(1)).alias("points"), F.count_if(hit(F.col("x"), F.col("y"))).alias("hits")
    )


def stream_batch_ratio(
    points: DataFrame,
    base: str,
    trigger: Trigger | None = None,
    hit: Callable[[Column, Column], Column] = unit_circle_hit,
    factor: float = 4.0,
    number: str | None = None,
) -> DataFrame:
    """For each non-empty batch of (x, y) points: points, hits and factor * hits / points.

    ``number`` names a column with the number of each point's batch. One trigger can then
    read many small batches, and a batch can come in parts. Without it, what a trigger
    reads is one batch.
    """
    path = f"{base}/batches"

    def publish(batch: DataFrame, batch_id: int) -> None:
        _batch_counts(batch, hit, number, batch_id).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    spark = points.sparkSession
    _run(spark, points.writeStream.foreachBatch(publish), base, "batch_ratio", trigger)
    counts = spark.read.parquet(path).groupBy("batch").agg(F.sum("points").alias("points"), F.sum("hits").alias("hits"))
    return counts.withColumn("ratio", F.lit(factor) * F.col("hits") / F.col("points"))


def stream_running_ratio(
    points: DataFrame,
    base: str,
    trigger: Trigger | None = None,
    hit: Callable[[Column, Column], Column] = unit_circle_hit,
    factor: float = 4.0,
    number: str | None = None,
) -> DataFrame:
    """Running totals of points and hits since the stream started, one row per batch.

    The totals after each trigger are one row in the checkpoint folder, which the next
    trigger goes on from, also after a restart; a replayed trigger starts from the same
    row again. ``number`` is as in ``stream_batch_ratio``; batches arrive in its order.
    """
    path, kept = f"{base}/running", f"{base}/checkpoints/running_totals"
    totals = ("points_total", "hits_total")

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        start = session.read.parquet(f"{kept}/after={batch_id - 1}").first() if batch_id > 0 else (0, 0)
        # One row per batch that the trigger read, so one task can add them up.
        so_far = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        rows = _batch_counts(batch, hit, number, batch_id).select(
            "batch",
            (F.sum("points").over(so_far) + F.lit(start[0])).alias("points_total"),
            (F.sum("hits").over(so_far) + F.lit(start[1])).alias("hits_total"),
        )
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        written = session.read.schema(rows.schema).parquet(f"{path}/batch_id={batch_id}")
        after = written.agg(*[F.coalesce(F.max(c), F.lit(n)).alias(c) for c, n in zip(totals, start, strict=True)])
        after.write.mode("overwrite").parquet(f"{kept}/after={batch_id}")

    spark = points.sparkSession
    _run(spark, points.writeStream.foreachBatch(publish), base, "running_ratio", trigger)
    running = spark.read.parquet(path).groupBy("batch").agg(*[F.max(c).alias(c) for c in totals])
    return running.withColumn("ratio", F.lit(factor) * F.col("hits_total") / F.col("points_total"))
