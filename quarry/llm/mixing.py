"""Mix the sources of a corpus to target weights by balanced sampling.

Every document gets an expected number of copies: its source's target divided
by its source's size. Whole copies are certain; the fraction left is an
inclusion probability. The cube method turns those probabilities into zeros and
ones: it moves them along directions that change neither the expected number of
documents nor the expected number of words, until almost all have reached 0
or 1. Blocks of each source are balanced side by side, what they leave open is
balanced again, and only the last one or two documents of a source are rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

_NEAR = 1e-9


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """``source, source_size, target`` with one row per source.

    ``sizes`` holds ``source`` and ``size``. Sources in code point order, null
    last, take ``weights`` in turn and share ``total_share`` of all words. A
    target stops at ``most`` times its source; the rest is shared again by
    weight. The windows below run over one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = by_source.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
    ).withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    # Sources fill up in the order of full_at; the level is what a unit of weight gets in the end.
    filling = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = total_share * F.sum("source_size").over(everything) - F.coalesce(
        most * F.sum("source_size").over(before), F.lit(0.0)
    )
    levels = weighted.withColumn("level", left / F.sum("weight").over(after))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)
    return levels.withColumn(
        "target",
        F.least(most * F.col("source_size"), F.coalesce(level["level"], F.lit(np.inf)) * F.col("weight")),
    ).select("source", "source_size", "target")


def _small(sources: DataFrame, most: int = 100_000) -> DataFrame:
    """Send a table of one row per source to every task, if it has at most ``most`` rows.

    Dealing documents by source instead would put a large source into one task.
    """
    return F.broadcast(sources) if sources.limit(most + 1).count() <= most else sources


def _balance(chances: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move ``chances`` to 0 or 1, keeping their sum and their sum weighted by size.

    At most two stay in between. Three open documents always have a direction
    that keeps both sums; each step takes one of them to 0 or 1.
    """
    out = chances.tolist()
    size = sizes.tolist()
    open_rows: list[int] = []
    for row, draw in enumerate(draws.tolist()):
        if not _NEAR < out[row] < 1 - _NEAR:
            continue
        open_rows.append(row)
        if len(open_rows) < 3:
            continue
        a, b, c = open_rows
        way = (size[c] - size[b], size[a] - size[c], size[b] - size[a])
        if not any(way):
            way = (1, -1, 0)
        up = min((1 - out[r]) / w if w > 0 else out[r] / -w for r, w in zip(open_rows, way, strict=True) if w)
        down = min(out[r] / w if w > 0 else (1 - out[r]) / -w for r, w in zip(open_rows, way, strict=True) if w)
        step = up if draw * (up + down) < down else -down
        for r, w in zip(open_rows, way, strict=True):
            out[r] += step * w
        open_rows = [r for r in open_rows if _NEAR < out[r] < 1 - _NEAR]
    return np.array(out)


def _land(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the one or two open chances so that the words taken stay nearest to plan."""
    rows = np.flatnonzero((chances > _NEAR) & (chances < 1 - _NEAR))
    out = chances.copy()
    if len(rows):
        choices = np.array(np.meshgrid(*[(0, 1)] * len(rows))).reshape(len(rows), -1)
        missed = np.abs(sizes[rows] @ (choices - chances[rows][:, None]))
        out[rows] = choices[:, missed.argmin()]
    return np.round(out)


def sample_to_targets(sized: DataFrame, seed: int = 7, block: int = 4096) -> DataFrame:
    """Add ``copies`` (0, 1 or 2 for targets up to twice a source) to ``sized``.

    ``sized`` holds ``doc_id, source, size, source_size, target``. Sources of
    any size are cut into blocks of about ``block`` documents by a hash of
    ``doc_id``; rerunning gives the same copies.
    """
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = (
        sized.withColumn("wanted", wanted)
        .withColumn("copies", F.floor("wanted"))
        .withColumn("chance", F.col("wanted") - F.col("copies"))
        .withColumn("draw", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53))
        .drop("wanted")
    )
    schema = state.schema

    def flight(last: bool):
        def run(group: pd.DataFrame) -> pd.DataFrame:
            group = group[schema.names].sort_values(["size", "draw"], ascending=[False, True], kind="stable")
            draws = group["draw"].to_numpy()
            sizes = group["size"].to_numpy(dtype=float)
            chances = _balance(group["chance"].to_numpy(), sizes, draws)
            return group.assign(chance=_land(chances, sizes) if last else chances)

        return run

    done = None
    is_open = (F.col("chance") > _NEAR) & (F.col("chance") < 1 - _NEAR)
    while True:
        counts = state.groupBy("source").agg(F.ceil(F.count("*") / block).alias("_blocks"))
        last = (counts.agg(F.max("_blocks")).first()[0] or 1) == 1
        sources = counts.withColumnRenamed("source", "_source")
        blocked = state.join(_small(sources), F.col("source").eqNullSafe(F.col("_source"))).withColumn(
            "_block", F.pmod(F.xxhash64("doc_id"), "_blocks")
        )
        moved = materialize(
            blocked.groupBy("source", "_block").applyInPandas(flight(last), schema), "balanced"
        )
        settled = moved if last else moved.where(~is_open)
        done = settled if done is None else done.unionByName(settled)
        if last:
            return done.withColumn("copies", F.col("copies") + F.round("chance").cast("long")).drop("chance", "draw")
        state = moved.where(is_open)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep: Sequence[str] = (),
) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every row of ``docs``.

    ``size`` counts the words of a text (null or empty: 0) and ``taken`` the
    words the mix takes from it, repeats counted. Documents without a source
    form a source of their own. An empty table gives an empty mix. Columns named in
    ``keep`` are added as they are.
    """
    n_words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    sizes = materialize(
        docs.select(
            F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), n_words.cast("long").alias("size"), *keep
        ),
        "sizes",
    )
    targets = source_targets(sizes, weights, total_share).withColumnRenamed("source", "_source")
    sized = sizes.join(_small(targets), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    return sample_to_targets(sized).withColumn("taken", F.col("copies") * F.col("size"))
