"""Listening-log operators: merged counters, per-track statistics and charts.

Input lines have columns ``user, track, local, radio, skip`` (plus any
others). A line is one play report: ``local`` and ``radio`` count plays on
the device and on the radio, ``skip`` counts skips. Null counters count as 0.

Every aggregation here is a plain ``groupBy`` so Spark aggregates partially
before each shuffle: a hot track or a heavy user is reduced to one row per
map task before it moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.ranking import top_k_per_group, with_position

COUNTERS = ("local", "radio", "skip")


def _n(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0).cast("bigint"))


def plays_expr() -> Column:
    """Plays of one line or pair: device plus radio, nulls as 0."""
    return _n("local") + _n("radio")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Collapse lines equal in every column into one."""
    return lines.dropDuplicates()


def merge_listens(lines: DataFrame) -> DataFrame:
    """One counter row per (user, track): 64-bit sums of local, radio and skip."""
    return lines.groupBy("user", "track").agg(
        *[F.sum(_n(c)).alias(c) for c in COUNTERS]
    )


def listeners_per_track(merged: DataFrame, min_plays: int = 0) -> DataFrame:
    """Distinct users whose merged plays of the track exceed ``min_plays``.

    ``merged`` holds one row per (user, track), so a row count is a distinct
    user count and no second distinct aggregation is needed.
    """
    return (
        merged.where(plays_expr() > F.lit(min_plays))
        .groupBy("track")
        .agg(F.count(F.lit(1)).alias("listeners"))
    )


def plays_and_skips_per_track(lines: DataFrame) -> DataFrame:
    """Total plays (device plus radio) and total skips per track."""
    return lines.groupBy("track").agg(
        F.sum(plays_expr()).alias("plays"), F.sum(_n("skip")).alias("skips")
    )


def merge_track_stats(listeners: DataFrame, totals: DataFrame) -> DataFrame:
    """Join listener counts and play totals per track, a missing side counting as 0.

    Written as a union and one aggregation: the same result as a full outer
    join, with partial aggregation and no skew-sensitive join.
    """
    zero = F.lit(0).cast("bigint")
    left = listeners.select("track", F.col("listeners").cast("bigint"), zero.alias("plays"), zero.alias("skips"))
    right = totals.select("track", zero.alias("listeners"), "plays", "skips")
    return left.unionByName(right).groupBy("track").agg(
        F.sum("listeners").alias("listeners"),
        F.sum("plays").alias("plays"),
        F.sum("skips").alias("skips"),
    )


def chart_scores(merged: DataFrame, *periods: str) -> DataFrame:
    """Per track, and per value of ``periods``: listeners (users with plays above 0) and score (plays minus skips)."""
    return merged.groupBy(*periods, "track").agg(
        F.count_if(plays_expr() > 0).alias("listeners"),
        F.sum(plays_expr() - _n("skip")).alias("score"),
    )


def hit_parade(merged: DataFrame) -> DataFrame:
    """The chart: every track ranked by listeners, then score, then track id.

    Tracks with no listener keep their place at the bottom. Positions run
    from 1 without gaps and are assigned without a single-task window.
    """
    return rank_scores(chart_scores(merged))


def rank_scores(scores: DataFrame) -> DataFrame:
    """The chart of tracks whose ``listeners`` and ``score`` are known."""
    order = [F.col("listeners").desc(), F.col("score").desc(), F.col("track").asc()]
    return with_position(scores, order).select("track", "listeners", "score", "position")


def hit_parade_by(merged: DataFrame, period: str) -> DataFrame:
    """One chart per value of ``period``, each with positions from 1.

    ``merged`` holds one counter row per (period, user, track). All charts are
    numbered in one distributed sort, so a period with very many tracks isn't
    ranked in one task; each then starts from its own first number.
    """
    order = [F.col(period), F.col("listeners").desc(), F.col("score").desc(), F.col("track").asc()]
    ranked = with_position(chart_scores(merged, period), order, "_place", "bigint")
    # One row per period.
    firsts = ranked.groupBy(F.col(period).alias("_period")).agg(F.min("_place").alias("_first"))
    return ranked.join(firsts, F.col(period).eqNullSafe(F.col("_period"))).select(
        period, "track", "listeners", "score", (F.col("_place") - F.col("_first") + 1).cast("int").alias("position")
    )


def monthly_top_tracks(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most played tracks of every (year, month) of the ``day`` column."""
    monthly = lines.groupBy(
        F.year("day").alias("year"), F.month("day").alias("month"), "track"
    ).agg(F.sum(plays_expr()).alias("plays"))
    top = top_k_per_group(
        monthly, ["year", "month"], [F.col("plays").desc(), F.col("track").asc()], k
    )
    return top.select(
        F.col("year").cast("int"), F.col("month").cast("int"), F.col("rank").cast("int"),
        "track", "plays",
    )


def track_trend(lines: DataFrame, origin: str = "2023-01-01") -> DataFrame:
    """Least-squares line of daily plays per track against days since ``origin``.

    One point per (track, day) with a line; slope and intercept are null
    when a track has a single point.
    """
    daily = lines.groupBy("track", "day").agg(F.sum(plays_expr()).alias("y"))
    pts = daily.select(
        "track",
        F.datediff(F.col("day"), F.lit(origin).cast("date")).cast("double").alias("x"),
        F.col("y").cast("double").alias("y"),
    )
    return pts.groupBy("track").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    ).select(
        "track",
        "n_days",
        F.when(F.col("n_days") > 1, F.col("slope")).alias("slope"),
        F.when(F.col("n_days") > 1, F.col("intercept")).alias("intercept"),
    )


def approx_listeners_per_track(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per track, whatever the counters hold."""
    return lines.groupBy("track").agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("listeners_est")
    )


def tag_invalid_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason``: null for a clean line, else ``null counter`` or ``negative counter``.

    A line is clean when local, radio and skip are all non-null and at least 0.
    """
    null_any = F.lit(False)
    neg_any = F.lit(False)
    for c in COUNTERS:
        null_any = null_any | F.col(c).isNull()
        neg_any = neg_any | (F.col(c) < 0)
    return lines.withColumn(
        "reason", F.when(null_any, F.lit("null counter")).when(neg_any, F.lit("negative counter"))
    )


def split_valid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected): clean lines, and the others with their ``reason``."""
    tagged = tag_invalid_lines(lines)
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return clean, rejected


def weighted_mean_duration(track_plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per artist: mean track duration weighted by plays, over tracks with a duration.

    ``track_plays`` has (track, plays); a catalogue track without plays
    weighs 0. The mean is null when the weight sum is 0.
    """
    weights = track_plays.select(F.col("track").alias("track_id"), F.col("plays").alias("weight"))
    joined = tracks.select("track_id", "artist_id", "duration_s").join(weights, "track_id", "left")
    has_duration = F.col("duration_s").isNotNull()
    w = F.coalesce(F.col("weight"), F.lit(0).cast("bigint"))
    agg = joined.groupBy("artist_id").agg(
        F.sum(F.when(has_duration, F.col("duration_s").cast("bigint") * w)).alias("_num"),
        F.sum(F.when(has_duration, w)).alias("_den"),
    )
    return agg.select(
        "artist_id",
        F.when(F.col("_den") != 0, F.col("_num").cast("double") / F.col("_den")).alias("mean_duration"),
        F.coalesce(F.col("_den"), F.lit(0).cast("bigint")).alias("weight_sum"),
    )


def mean_listener_age_by_artist(
    favorites: DataFrame, profiles: DataFrame, tracks: DataFrame, as_of_year: int
) -> DataFrame:
    """Mean age of members who marked a track of each artist name as favourite.

    Each distinct (user, track) favourite counts once. Favourites are first
    reduced to one row per track (count and age sum) so the join to the
    catalogue moves one row per track instead of one per favourite.
    """
    fav = favorites.select("user_id", "track_id").distinct()
    ages = profiles.where(F.col("birth_year").isNotNull()).select(
        "user_id", (F.lit(as_of_year) - F.col("birth_year")).cast("bigint").alias("age")
    )
    per_track = fav.join(ages, "user_id").groupBy("track_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("age").alias("age_sum")
    )
    per_artist = per_track.join(tracks.select("track_id", "artist_name"), "track_id").groupBy(
        "artist_name"
    ).agg(F.sum("n").alias("favorites"), F.sum("age_sum").alias("age_sum"))
    return per_artist.select(
        "artist_name",
        (F.col("age_sum").cast("double") / F.col("favorites")).alias("mean_age"),
        "favorites",
    )


def session_durations(plays: DataFrame) -> DataFrame:
    """Distinct plays with their duration; invalid sessions last 0 ms.

    Rows equal in user_id, track_id, start_ms and end_ms are one play.
    """
    valid = F.col("end_ms").isNotNull() & (F.col("end_ms") >= F.col("start_ms"))
    return plays.select("user_id", "track_id", "start_ms", "end_ms").dropDuplicates().withColumn(
        "duration_ms", F.when(valid, F.col("end_ms") - F.col("start_ms")).otherwise(F.lit(0).cast("bigint"))
    )


def listening_time(sessions: DataFrame) -> DataFrame:
    """Total listening milliseconds per (track_id, user_id)."""
    return sessions.groupBy("track_id", "user_id").agg(F.sum("duration_ms").alias("listening_ms"))


def rank_tracks_by_time(times: DataFrame, tracks: DataFrame) -> DataFrame:
    """Catalogue tracks ranked by total listening time, with their titles.

    Time is summed per track before the catalogue join; plays of unknown
    tracks drop out at the inner join.
    """
    per_track = times.groupBy("track_id").agg(F.sum("listening_ms").alias("total_ms"))
    titled = per_track.join(tracks.select("track_id", "title"), "track_id")
    ranked = with_position(titled, [F.col("total_ms").desc(), F.col("track_id").asc()])
    return ranked.select("track_id", "title", "total_ms", "position")


def audience_by_birth_decade(lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Plays and listeners per year and birth decade, by the profile valid when a line was logged.

    A profile change holds from its time to the next change of the same user;
    of changes at one time the last by ``change_id`` holds. Lines are reduced to
    plays per user and moment before they meet the user's changes.
    """
    in_order = Window.partitionBy("user_id").orderBy("changed_at", "change_id")
    born = F.when(F.col("op") == "upsert", F.col("birth_year"))
    profiles = changes.where(F.col("op").isin("upsert", "delete") & F.col("changed_at").isNotNull()).select(
        F.col("user_id").alias("user"),
        (born - F.pmod(born, F.lit(10))).alias("birth_decade"),
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(in_order).alias("valid_to"),
    )
    plays = distinct_lines(lines).groupBy("user", "logged_at").agg(F.sum(plays_expr()).alias("plays"))
    valid = (F.col("logged_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("logged_at") < F.col("valid_to"))
    )
    at_the_time = plays.alias("p").join(profiles.alias("m"), (F.col("p.user") == F.col("m.user")) & valid, "left")
    per_user = at_the_time.groupBy(F.year("logged_at").alias("year"), "birth_decade", "p.user").agg(
        F.sum("plays").alias("plays")
    )
    return per_user.groupBy("year", "birth_decade").agg(
        F.sum("plays").alias("plays"), F.count_if(F.col("plays") > 0).alias("listeners")
    )
