"""Join documents whose word shingles overlap, by chosen paths.

Two sets with similarity J share the token that a random order puts first with
probability J. Each run sorts all sets into buckets by such a sampled token and
splits a bucket again, by a further sampled token, while it holds too many sets;
sets in one small bucket are compared exactly. A run misses similar sets whose
paths part, so there are as many runs as the wanted recall takes. Buckets that no
token splits hold sets much alike; their sets are compared as well, cut into
cells that different tasks take.

Equal texts are joined first and compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sieve import sift
from quarry.llm.words import Words, mix, run_hashes, split_words, text_slices
from quarry.operators.graph import connected_components
from quarry.session import materialize

_DEPTH = 3
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``length`` consecutive words, in text order, and where each text's begin.

    A text with fewer words has one shingle, of all its words; one without words has none.
    """
    hashes, n_words = words.hashes(), np.diff(words.first)
    n = np.where(n_words >= length, n_words - length + 1, np.minimum(n_words, 1))
    first = np.concatenate(([0], np.cumsum(n)))
    out = np.empty(first[-1], dtype=np.uint64)
    for size in range(1, length + 1):
        rows = np.flatnonzero(n_words >= length) if size == length else np.flatnonzero(n_words == size)
        if len(rows):
            runs = run_hashes(hashes, size)
            place = np.arange(n[rows].sum()) - np.repeat(np.cumsum(n[rows]) - n[rows], n[rows])
            out[np.repeat(first[rows], n[rows]) + place] = runs[np.repeat(words.first[rows], n[rows]) + place]
    return out, first


def _paths(tokens: np.ndarray, starts: np.ndarray, run: int) -> np.ndarray:
    """The path of every set in one run: a key for each of ``_DEPTH`` splits, holding those before it."""
    keys = np.empty((len(starts), _DEPTH), dtype=np.uint64)
    key = np.full(len(starts), run + 1, dtype=np.uint64)
    for depth in range(_DEPTH):
        seed = (run * _DEPTH + depth + 1) * int(_GOLD) % 2**64
        order = mix(tokens + np.uint64(seed))
        key = mix(key * _GOLD + np.minimum.reduceat(order, starts))
        keys[:, depth] = key
    return keys


def _describe(rows: DataFrame, length: int, runs: int, id_type: str) -> DataFrame:
    """``doc_id, text_hash, paths``; both null for a text without words."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part["text"])
                tokens, first = shingles(words, length)
                full = np.flatnonzero(np.diff(first))
                text_hash, paths = [None] * len(part), [None] * len(part)
                if len(full):
                    place = np.arange(len(words.start)) - words.first[words.doc]
                    mixed = mix(words.hashes() + place.astype(np.uint64) * _GOLD)
                    halves = [np.add.reduceat(h, words.first[full]) for h in (mixed, mix(mixed))]
                    keys = np.hstack([_paths(tokens, first[full], run) for run in range(runs)]).view(np.int64)
                    for at, row in enumerate(full):
                        text_hash[row] = halves[0][at].tobytes() + halves[1][at].tobytes()
                        paths[row] = keys[at]
                yield pa.record_batch(
                    [part["doc_id"], pa.array(text_hash, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                    names=["doc_id", "text_hash", "paths"],
                )

    return rows.mapInArrow(describe, f"doc_id {id_type}, text_hash binary, paths array<long>")


def _buckets(sets: DataFrame, runs: int, small: int) -> DataFrame:
    """``set_id, run, bucket, n`` for every set that shares its bucket of a run with another one."""
    starts = F.sequence(F.lit(0), F.lit(runs - 1))
    split = sets.select("set_id", "paths", F.explode(starts).alias("run")).select(
        "set_id", "run", F.slice("paths", F.col("run") * _DEPTH + 1, F.lit(_DEPTH)).alias("path")
    )
    found = None
    for depth in range(_DEPTH):
        keyed = split.withColumn("bucket", F.col("path")[depth])
        sizes = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
        shared = materialize(keyed.join(sizes, "bucket"), "buckets")
        done = shared if depth == _DEPTH - 1 else shared.where(F.col("n") <= small)
        done = done.select("set_id", "run", "bucket", "n")
        found = done if found is None else found.unionByName(done)
        split = shared.where(F.col("n") > small).select("set_id", "run", "path")
    return found


def _shingle_sets(rows: DataFrame, length: int, id_type: str) -> DataFrame:
    """``set_id, shingles`` with the distinct shingles as 32-bit numbers in a row, which is enough
    to tell the shingles of two texts apart."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                tokens, first = shingles(split_words(part["text"]), length)
                tokens = (tokens >> np.uint64(32)).astype(np.uint32)
                sets = [np.unique(tokens[a:b]).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                yield pa.record_batch([part["doc_id"], pa.array(sets, pa.binary())], names=["set_id", "shingles"])

    return rows.mapInArrow(collect, f"set_id {id_type}, shingles binary")


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which of the sets have a Jaccard similarity of ``threshold`` or more, as a square of booleans."""
    sizes = np.array([len(s) for s in sets])
    tokens, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = n[column] > 1  # a token of one set is in no intersection
    place = np.cumsum(n > 1) - 1
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    row, column = row[shared], place[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, (start, start + 4096))
        held = np.zeros((len(sets), 4096), dtype=np.float32)
        held[row[low:high], column[low:high] - start] = 1
        common += held @ held.T
    either = sizes[:, None] + sizes - common
    alike = common >= threshold * either - 1e-3
    np.fill_diagonal(alike, False)
    return alike


def _compare(threshold: float):
    """Compare the sets of one cell: each set's new links, and the smallest set it hangs together with."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("set_id", kind="stable")
        sets = [np.frombuffer(s, dtype=np.uint32) for s in group["shingles"]]
        alike = similar_pairs(sets, threshold)
        part = group["part"].to_numpy()
        if group["left"].iloc[0] != group["right"].iloc[0]:
            alike &= part[:, None] != part  # pairs within a part have a cell of their own
        # A pair counts in the first run that brings it together.
        run, by_run = int(group["run"].iloc[0]), np.array(group["buckets"].tolist(), dtype=np.int64)
        new = alike.copy()
        for earlier in range(run):
            new &= (by_run[:, earlier][:, None] != by_run[:, earlier]) | (by_run[:, earlier] == 0)
        root = np.arange(len(group))
        while True:
            lower = np.minimum(root, np.where(alike, root, len(group)).min(axis=1))
            lower = lower[lower]
            if (lower == root).all():
                break
            root = lower
        ids = group["set_id"].to_numpy()
        return pd.DataFrame({"set_id": ids, "root": ids[root], "n_links": new.sum(axis=1)})

    return run


def similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    small: int = 100,
    cell: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, class_id, n_links, n_copies`` for every row of ``docs``.

    ``class_id`` is the smallest id among the documents linked to this one
    directly or through others; a document like no other has its own id.
    ``n_links`` counts the different texts with a similarity of ``threshold`` or
    more, ``n_copies`` the rows with the same words. Words are compared as they
    stand. A null text or one without words is like no other, not even another
    such text. ``recall`` is the chance that a pair right at the threshold is
    found even if its buckets are split to the end.
    """
    runs = max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**_DEPTH)))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    described = materialize(_describe(rows, shingle_words, runs, id_type), "described")
    texts = described.where(F.col("text_hash").isNotNull())
    sets = materialize(
        texts.groupBy("text_hash").agg(
            F.min("doc_id").alias("set_id"), F.count("*").alias("n_copies"), F.first("paths").alias("paths")
        ),
        "sets",
    )
    buckets = materialize(_buckets(sets, runs, small), "shared-buckets")

    # Several runs often bring together the same sets: the first such bucket is enough.
    same = buckets.groupBy("bucket").agg(
        F.min("run").alias("run"), F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("who"), F.count("*").alias("n")
    )
    kept = same.groupBy("who", "n").agg(F.min(F.struct("run", "bucket")).alias("one")).select("one.bucket")
    by_run = buckets.groupBy("set_id").agg(F.map_from_entries(F.collect_list(F.struct("run", "bucket"))).alias("at"))
    known = by_run.select(
        "set_id",
        F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.col("at")[r], F.lit(0))).alias("buckets"),
    )
    wanted = buckets.select(F.col("set_id").alias("doc_id")).distinct()
    partnered = sift(rows, wanted)[0].join(wanted, "doc_id", "left_semi")
    contents = _shingle_sets(partnered, shingle_words, id_type).dropDuplicates(["set_id"])
    members = materialize(contents.join(known, "set_id"), "members")

    parts = F.ceil(F.col("n") / cell).cast("int")
    placed = (
        buckets.join(kept, "bucket", "left_semi")
        .withColumn("part", F.when(F.col("n") > small, F.pmod(F.xxhash64("set_id"), parts)).otherwise(0).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(F.col("n") > small, parts - 1).otherwise(0))))
        .select(
            "set_id", "run", "bucket", "part", F.least("part", "other").alias("left"), F.greatest("part", "other").alias("right")
        )
    )
    compared = materialize(
        placed.join(members, "set_id")
        .groupBy("bucket", "left", "right")
        .applyInPandas(_compare(threshold), f"set_id {id_type}, root {id_type}, n_links long"),
        "compared",
    )
    n_links = compared.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    edges = compared.where("set_id != root").select(F.col("set_id").alias("src"), F.col("root").alias("dst")).distinct()
    linked = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    classes = connected_components(linked, edges).withColumnsRenamed({"vertex": "set_id", "component": "class_id"})
    result = (
        sets.select("text_hash", "set_id", "n_copies")
        .join(classes, "set_id", "left")
        .join(n_links, "set_id", "left")
        .select("text_hash", F.coalesce("class_id", "set_id").alias("class_id"), "n_links", "n_copies")
    )
    return described.select("doc_id", "text_hash").join(result, "text_hash", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
    )
