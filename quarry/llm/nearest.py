"""Exact nearest neighbours by inner product, found by histogram selection.

All scores are computed in every pass, but none is kept: the passes count them
in histograms, narrower each time, until the exact value of each query's k-th
best score is known. A last pass returns the rows that reach it.

Vectors are packed into blocks and every block of candidates meets every block
of queries, so a task holds one pair of blocks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import materialize

_BINS = 1 << 10
_MOST = 2.0**60  # squared length of a vector, so that scores and their differences fit into 64 bits


def _pack(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """Blocks of about ``size`` vectors, dealt by a hash of the id: ``<name>, ids, values``; and how many.

    ``values`` holds the block's vectors one after another.
    """
    n_blocks = max(1, -(-vectors.count() // size))
    grouped = (
        vectors.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).alias(name))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select(name, F.col("rows.vec_id").alias("ids"), F.flatten("rows.vector").alias("values"))
    )
    return grouped, n_blocks


def _scores(pair: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and their scores; a query's own row scores lowest of all.

    Whole numbers below 2^53 stay exact in doubles, which multiply fastest; blocks
    that may exceed it are multiplied as whole numbers.
    """
    query_ids = np.asarray(pair["query_ids"][row].values)
    whole_queries = np.asarray(pair["query_values"][row].values).reshape(len(query_ids), -1)
    ids = np.asarray(pair["ids"][row].values)
    whole = np.asarray(pair["values"][row].values).reshape(len(ids), -1)
    queries, vectors = whole_queries.astype(np.float64), whole.astype(np.float64)
    longest = [np.einsum("ij,ij->i", x, x).max() ** 0.5 for x in (queries, vectors)]
    if longest[0] * longest[1] >= 2.0**52:
        return query_ids, ids, whole_queries @ whole.T
    return query_ids, ids, (queries @ vectors.T).astype(np.int64)


def nearest_neighbours(
    vectors: DataFrame,
    is_query,
    k: int = 10,
    scale: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block: int = 2048,
) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best other rows, ties to the smaller id.

    Components become ``floor(scale * x)`` and the score is their exact inner
    product. Rows whose vector is null, empty or holds a null or non-finite
    component take no part, nor does a query's own row. A query with fewer than
    ``k`` candidates gets them all. ``is_query`` is a condition on the input's
    columns. Ids are taken as unique. A shorter vector counts as filled up with
    zeros. Components of a vector of d beyond 2^30 / sqrt(d), once scaled, count as
    that limit, since scores have 64 bits.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    limit = F.floor(F.sqrt(F.lit(_MOST) / F.greatest(F.size(x), F.lit(1)))).cast("double")
    whole = F.transform(x, lambda v: F.floor(F.greatest(-limit, F.least(limit, v.cast("double") * scale))))
    rows = materialize(
        vectors.where(x.isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(x) > 0) & F.col(id_col).isNotNull())
        .select(
            F.col(id_col).cast("long").alias("vec_id"),
            whole.alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        ),
        "vectors",
    )
    squares = F.aggregate("vector", F.lit(0).cast("long"), lambda s, v: s + v * v)
    bound, longest = rows.agg(F.max(squares), F.max(F.size("vector"))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(longest or 0) - F.size("vector")))
    rows = rows.withColumn("vector", F.when(F.size("vector") < (longest or 0), filled).otherwise(F.col("vector")))
    queries, n_query_blocks = _pack(rows.where("asks"), block // 2, "query_block")
    queries = queries.withColumnsRenamed({"ids": "query_ids", "values": "query_values"})
    candidates, _ = _pack(rows, block, "block")
    # Every block of candidates goes to every block of the stated query set.
    sent = candidates.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_query_blocks - 1).cast("long"))))
    pairs = sent.repartition("query_block", "block").join(materialize(queries, "queries"), "query_block")

    # No score is above the largest squared length, or below its negative.
    width = 1
    while width * _BINS <= 2 * (bound or 0) + 1:
        width *= _BINS
    floor = -(bound or 0) - 1
    # Per query: the start of the bin that holds the k-th best score, and how many scores are above that bin.
    state = None
    while width:
        state = _refine(pairs, state, floor, width, k)
        width //= _BINS
    return _select(pairs, state, k)


def _with_state(pairs: DataFrame, state: DataFrame | None) -> DataFrame:
    """Attach, to each pair of blocks, the bins found so far for its queries."""
    if state is None:
        return pairs.withColumn("found", F.lit(None).cast("array<struct<query_id:long,low:long,above:long>>"))
    asked = pairs.select("query_block", F.explode("query_ids").alias("query_id")).distinct()
    found = (
        asked.join(state, "query_id")
        .groupBy("query_block")
        .agg(F.collect_list(F.struct("query_id", "low", "above")).alias("found"))
    )
    return pairs.join(found, "query_block", "left")


def _state_of(pair: pa.RecordBatch, row: int, query_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin start and count above for each query, and whether the query is known."""
    known = pair["found"][row].values
    low, above, has = (np.zeros(len(query_ids), dtype=np.int64) for _ in range(3))
    if known is not None and len(known):
        ids, lows, aboves = (np.asarray(known.field(i)) for i in range(3))
        order = np.argsort(ids)
        at = order[np.minimum(np.searchsorted(ids, query_ids, sorter=order), len(ids) - 1)]
        has = ids[at] == query_ids
        low, above = lows[at], aboves[at]
    return low, above, has.astype(bool)


def _refine(pairs: DataFrame, state: DataFrame | None, floor: int, width: int, k: int) -> DataFrame:
    """Find, among bins of ``width`` scores, the one that holds each query's k-th best."""
    first = state is None

    def histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                query_ids, ids, scores = _scores(batch, row)
                low, above, known = _state_of(batch, row, query_ids)
                low = np.full(len(query_ids), floor) if first else low
                bins = (scores - low[:, None]) // width
                inside = (bins >= 0) & (bins < _BINS) & (query_ids[:, None] != ids) & (known | first)[:, None]
                at = np.broadcast_to(np.arange(len(query_ids))[:, None], bins.shape)[inside] * _BINS + bins[inside]
                counts = np.bincount(at, minlength=len(query_ids) * _BINS).reshape(-1, _BINS)
                # With k scores in higher bins of this block alone, lower bins can't hold the k-th best.
                higher = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
                q, b = np.nonzero((counts > 0) & (higher + above[:, None] < k))
                yield pa.record_batch(
                    [pa.array(query_ids[q]), pa.array(low[q] + b * width), pa.array(counts[q, b]), pa.array(above[q])],
                    names=["query_id", "low", "n", "above"],
                )

    counted = (
        _with_state(pairs, state)
        .mapInArrow(histograms, "query_id long, low long, n long, above long")
        .groupBy("query_id", "low")
        .agg(F.sum("n").alias("n"), F.first("above").alias("above"))
    )
    down = Window.partitionBy("query_id").orderBy(F.desc("low"))
    before = F.coalesce(F.sum("n").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    passed = counted.select("query_id", "low", (F.col("above") + before).alias("above"), "n").where(F.col("above") < k)
    # The lowest bin that still begins before the k-th score; with fewer than k scores, the lowest of all.
    return materialize(
        passed.groupBy("query_id").agg(F.min_by(F.struct("low", "above"), "low").alias("bin")).select("query_id", "bin.*"),
        "bins",
    )


def _select(pairs: DataFrame, state: DataFrame, k: int) -> DataFrame:
    """The rows that reach each query's k-th best score, cut to ``k`` by score and id."""

    def reaching(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                query_ids, ids, scores = _scores(batch, row)
                low, _, known = _state_of(batch, row, query_ids)
                q, c = np.nonzero((scores >= low[:, None]) & known[:, None] & (query_ids[:, None] != ids))
                order = np.lexsort((ids[c], -scores[q, c], q))
                q, c = q[order], c[order]
                # A row with k better ones in its own block has k better ones among all.
                place = np.arange(len(q)) - np.searchsorted(q, q)
                q, c = q[place < k], c[place < k]
                yield pa.record_batch(
                    [pa.array(query_ids[q]), pa.array(ids[c]), pa.array(scores[q, c])],
                    names=["query_id", "vec_id", "score"],
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        _with_state(pairs, state)
        .mapInArrow(reaching, "query_id long, vec_id long, score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
