"""Listening-service jobs over ``listens``, ``tracks``, ``members``,
``favorites`` and ``plays``.

Each job takes the session and the folder holding the tables. SQL constants
beside the jobs state the same results in plain SQL over tables registered
under their own names; the test suite compares both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import keyed as K
from quarry.operators import listening as L
from quarry.plans.outputs import output_path, store, write_parquet
from quarry.sources.tables import read_table


def listen_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listening log read with its declared schema, exact repeats collapsed."""
    return L.distinct_lines(read_table(spark, data_dir, "listens"))


def current_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current member profiles: the last upsert or delete per user wins."""
    members = read_table(spark, data_dir, "members")
    return K.apply_changes(members, "user_id", ["changed_at", "change_id"]).select(
        "user_id", "mail", "birth_year", "genres", "changed_at"
    )


def merge_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One counter row per (user, track) of the listening log."""
    return L.merge_listens(listen_lines(spark, data_dir))


MERGE_LISTENS_SQL = """
SELECT "user", track,
       CAST(SUM(COALESCE("local", 0)) AS BIGINT) AS "local",
       CAST(SUM(COALESCE(radio, 0)) AS BIGINT) AS radio,
       CAST(SUM(COALESCE(skip, 0)) AS BIGINT) AS skip
FROM (SELECT DISTINCT * FROM listens) GROUP BY "user", track
"""


def hit_parade(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The listening chart, written in position order and returned as stored."""
    chart = L.hit_parade(L.merge_listens(listen_lines(spark, data_dir)))
    return write_parquet(chart.orderBy("position"), output_path(spark, "hit_parade", out))


HIT_PARADE_SQL = f"""
WITH merged AS ({MERGE_LISTENS_SQL}),
scores AS (
  SELECT track,
         COUNT(*) FILTER (WHERE "local" + radio > 0) AS listeners,
         CAST(SUM("local" + radio - skip) AS BIGINT) AS score
  FROM merged GROUP BY track)
SELECT track, listeners, score,
       CAST(ROW_NUMBER() OVER (ORDER BY listeners DESC, score DESC, track ASC) AS INTEGER) AS position
FROM scores
"""

#: The chart of every calendar week by itself, as ``stream_weekly_hit_parade`` keeps it.
WEEKLY_HIT_PARADE_SQL = """
WITH merged AS (
  SELECT CAST(date_trunc('week', logged_at) AS DATE) AS week_start, "user", track,
         SUM(COALESCE("local", 0) + COALESCE(radio, 0)) AS plays, SUM(COALESCE(skip, 0)) AS skips
  FROM (SELECT DISTINCT * FROM listens) WHERE logged_at IS NOT NULL GROUP BY ALL),
scores AS (
  SELECT week_start, track, COUNT(*) FILTER (WHERE plays > 0) AS listeners,
         CAST(SUM(plays - skips) AS BIGINT) AS score
  FROM merged GROUP BY ALL)
SELECT week_start, track, listeners, score,
       CAST(ROW_NUMBER() OVER (PARTITION BY week_start ORDER BY listeners DESC, score DESC, track ASC) AS INTEGER)
         AS position
FROM scores
"""


def listeners_per_track(spark: SparkSession, data_dir: str, min_plays: int = 0) -> DataFrame:
    """Exact number of distinct users whose merged plays of a track exceed ``min_plays``."""
    return L.listeners_per_track(merge_listens(spark, data_dir), min_plays)


LISTENERS_PER_TRACK_SQL = f"""
SELECT track, COUNT(*) AS listeners
FROM ({MERGE_LISTENS_SQL}) WHERE "local" + radio > 0 GROUP BY track
"""


def plays_and_skips_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays and skips of every track."""
    return L.plays_and_skips_per_track(listen_lines(spark, data_dir))


PLAYS_AND_SKIPS_PER_TRACK_SQL = """
SELECT track,
       CAST(SUM(COALESCE("local", 0) + COALESCE(radio, 0)) AS BIGINT) AS plays,
       CAST(SUM(COALESCE(skip, 0)) AS BIGINT) AS skips
FROM (SELECT DISTINCT * FROM listens) GROUP BY track
"""


def merge_track_stats(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-track report of listeners, plays and skips.

    The two partial results are written first, as separate jobs would, and
    the report joins what was written.
    """
    base = output_path(spark, "merge_track_stats", out)
    listeners = write_parquet(listeners_per_track(spark, data_dir, 0), f"{base}/listeners")
    totals = write_parquet(plays_and_skips_per_track(spark, data_dir), f"{base}/totals")
    return write_parquet(L.merge_track_stats(listeners, totals), f"{base}/report")


MERGE_TRACK_STATS_SQL = f"""
SELECT t.track, COALESCE(l.listeners, 0) AS listeners, t.plays, t.skips
FROM ({PLAYS_AND_SKIPS_PER_TRACK_SQL}) t LEFT JOIN ({LISTENERS_PER_TRACK_SQL}) l USING (track)
"""


def mean_listener_age_by_artist(spark: SparkSession, data_dir: str, as_of_year: int = 2026) -> DataFrame:
    """Mean age of the members who marked a track of each artist as favourite."""
    return L.mean_listener_age_by_artist(
        read_table(spark, data_dir, "favorites"),
        current_members(spark, data_dir),
        read_table(spark, data_dir, "tracks"),
        as_of_year,
    )


CURRENT_MEMBERS_SQL = """
SELECT user_id, mail, birth_year, genres, changed_at FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM members WHERE op IN ('upsert', 'delete'))
WHERE rn = 1 AND op = 'upsert'
"""

MEAN_LISTENER_AGE_BY_ARTIST_SQL = f"""
WITH fav AS (SELECT DISTINCT user_id, track_id FROM favorites),
prof AS ({CURRENT_MEMBERS_SQL})
SELECT t.artist_name, AVG(2026 - p.birth_year) AS mean_age, COUNT(*) AS favorites
FROM fav JOIN prof p USING (user_id) JOIN tracks t USING (track_id)
WHERE p.birth_year IS NOT NULL
GROUP BY t.artist_name
"""


def weighted_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, mean track duration weighted by how often each track was played."""
    plays = plays_and_skips_per_track(spark, data_dir).select("track", "plays")
    return L.weighted_mean_duration(plays, read_table(spark, data_dir, "tracks"))


WEIGHTED_MEAN_SQL = f"""
WITH w AS ({PLAYS_AND_SKIPS_PER_TRACK_SQL}),
j AS (SELECT t.artist_id, t.duration_s, COALESCE(w.plays, 0) AS weight
      FROM tracks t LEFT JOIN w ON w.track = t.track_id)
SELECT artist_id,
       CASE WHEN SUM(weight) FILTER (WHERE duration_s IS NOT NULL) <> 0
            THEN CAST(SUM(CAST(duration_s AS BIGINT) * weight) FILTER (WHERE duration_s IS NOT NULL) AS DOUBLE)
                 / CAST(SUM(weight) FILTER (WHERE duration_s IS NOT NULL) AS DOUBLE) END AS mean_duration,
       CAST(COALESCE(SUM(weight) FILTER (WHERE duration_s IS NOT NULL), 0) AS BIGINT) AS weight_sum
FROM j GROUP BY artist_id
"""


def monthly_top_tracks(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks of every calendar month."""
    return L.monthly_top_tracks(listen_lines(spark, data_dir), k)


MONTHLY_TOP_TRACKS_SQL = """
WITH m AS (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, track,
         CAST(SUM(COALESCE("local", 0) + COALESCE(radio, 0)) AS BIGINT) AS plays
  FROM (SELECT DISTINCT * FROM listens) GROUP BY ALL),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY year, month ORDER BY plays DESC, track ASC) AS INTEGER) AS rank FROM m)
SELECT year, month, rank, track, plays FROM r WHERE rank <= 10
"""


def validate_listens(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean lines of the log; rejected lines go to a quarantine with a reason.

    The log is deduplicated once and written once, split by folder:
    ``lines/status=clean`` and ``lines/status=quarantine`` (the latter with
    its ``reason``). ``report/`` holds the counts of clean, rejected and
    repeated lines. Returns the clean lines as stored.
    """
    base = output_path(spark, "validate_listens", out)
    raw = read_table(spark, data_dir, "listens")
    tagged = L.tag_invalid_lines(L.distinct_lines(raw)).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    tagged.write.mode("overwrite").partitionBy("status").parquet(f"{base}/lines")
    stored = spark.read.schema(tagged.schema).parquet(f"{base}/lines")
    clean = stored.where(F.col("status") == "clean").select(*raw.columns)
    quarantined = stored.where(F.col("status") == "quarantine").drop("status")
    n_clean, n_rejected = clean.count(), quarantined.count()
    counts = spark.createDataFrame(
        [("clean", n_clean), ("rejected", n_rejected),
         ("repeated", raw.count() - n_clean - n_rejected)],
        "kind string, lines bigint",
    )
    counts.write.mode("overwrite").parquet(f"{base}/report")
    return clean


VALIDATE_LISTENS_SQL = """
SELECT DISTINCT * FROM listens
WHERE "local" >= 0 AND radio >= 0 AND skip >= 0
"""


def approx_listeners_per_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per track (HyperLogLog++, about 1% error)."""
    return L.approx_listeners_per_track(read_table(spark, data_dir, "listens"))


def track_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of daily plays per track."""
    return L.track_trend(listen_lines(spark, data_dir))


TRACK_TREND_SLOPE_SQL = """
WITH d AS (
  SELECT track, CAST(day - DATE '2023-01-01' AS DOUBLE) AS x,
         CAST(SUM(COALESCE("local", 0) + COALESCE(radio, 0)) AS DOUBLE) AS y
  FROM (SELECT DISTINCT * FROM listens) GROUP BY track, day)
SELECT track, COUNT(*) AS n_days,
       CASE WHEN COUNT(*) > 1 THEN regr_slope(y, x) END AS slope,
       CASE WHEN COUNT(*) > 1 THEN regr_intercept(y, x) END AS intercept
FROM d GROUP BY track
"""


def listening_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listening milliseconds per (track_id, user_id) over all play sessions."""
    return L.listening_time(L.session_durations(read_table(spark, data_dir, "plays")))


LISTENING_TIME_SQL = """
SELECT track_id, user_id,
       CAST(SUM(CASE WHEN end_ms IS NOT NULL AND end_ms >= start_ms THEN end_ms - start_ms ELSE 0 END) AS BIGINT) AS listening_ms
FROM (SELECT DISTINCT user_id, track_id, start_ms, end_ms FROM plays)
GROUP BY track_id, user_id
"""


def rank_tracks_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue tracks ranked by total listening time, with titles."""
    return L.rank_tracks_by_time(listening_time(spark, data_dir), read_table(spark, data_dir, "tracks"))


RANK_TRACKS_BY_TIME_SQL = f"""
WITH p AS (SELECT track_id, CAST(SUM(listening_ms) AS BIGINT) AS total_ms FROM ({LISTENING_TIME_SQL}) GROUP BY track_id)
SELECT p.track_id, t.title, p.total_ms,
       CAST(ROW_NUMBER() OVER (ORDER BY p.total_ms DESC, p.track_id ASC) AS INTEGER) AS position
FROM p JOIN tracks t USING (track_id)
"""


def stored_and_loaded_counters(
    lines: DataFrame, split_day: str
) -> tuple[DataFrame, DataFrame]:
    """Counters merged from lines before ``split_day`` and the load from the rest."""
    before = F.col("day") < F.lit(split_day).cast("date")
    return L.merge_listens(lines.where(before)), L.merge_listens(lines.where(~before))


def load_counters(stored: DataFrame, load: DataFrame, how: str, out_path: str) -> DataFrame:
    """Write the next counter table: ``how`` is ``replace`` or ``add``."""
    keys = ["user", "track"]
    if how == "replace":
        nxt = K.load_counters_replace(stored, load, keys)
    elif how == "add":
        nxt = K.load_counters_add(stored, load, keys, list(L.COUNTERS))
    else:
        raise ValueError(f"unknown load mode {how!r}")
    return write_parquet(nxt, out_path)


def store_counters(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Persist a counter table to a fresh folder."""
    return store(spark, df, name)


def audience_by_birth_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and listeners per year and birth decade, by each line's profile at its time."""
    return L.audience_by_birth_decade(read_table(spark, data_dir, "listens"), read_table(spark, data_dir, "members"))


AUDIENCE_BY_BIRTH_DECADE_SQL = """
WITH l AS (SELECT row_number() OVER () AS line, * FROM (SELECT DISTINCT * FROM listens)),
p AS (SELECT l.line, l."user", year(l.logged_at) AS year, COALESCE(l.local, 0) + COALESCE(l.radio, 0) AS plays,
             CASE WHEN m.op = 'upsert' THEN CAST(floor(m.birth_year / 10.0) * 10 AS INTEGER) END AS birth_decade
      FROM l LEFT JOIN members m ON m.user_id = l."user" AND m.op IN ('upsert', 'delete') AND m.changed_at <= l.logged_at
      QUALIFY ROW_NUMBER() OVER (PARTITION BY l.line ORDER BY m.changed_at DESC, m.change_id DESC) = 1),
u AS (SELECT year, birth_decade, "user", SUM(plays) AS plays FROM p GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, birth_decade, CAST(SUM(plays) AS BIGINT) AS plays,
       COUNT(*) FILTER (WHERE plays > 0) AS listeners
FROM u GROUP BY year, birth_decade
"""
