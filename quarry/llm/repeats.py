"""Remove passages that occur more than once in a corpus.

Every word starts a suffix of its text. Two places hold the same passage of 35
words where their suffixes share a path of that depth in the corpus's suffix
tree, so the tree's nodes at that depth with two or more suffixes below them give
all repeats. Only those nodes are computed, and never for all suffixes at once:

* Each suffix has a prefix that ends with a landmark, the four words of smallest
  hash within its first 35. Prefixes vary in length from 4 to 35 words, equal
  passages have equal ones, and those of neighbouring suffixes mostly end at the
  same landmark, so these suffixes travel together.
* Suffixes whose landmark occurs once in the corpus can't repeat and stay out.
* The others are dealt by landmark into groups that fit in memory. Each group
  numbers its nodes at doubling depths, up to the depth of a passage.
* A landmark with too many suffixes for a group is dealt over several. Each finds
  the repeats within it and passes one suffix of every node on; those meet by
  their whole passage.

Words are compared by 64-bit hashes. Those of a sample's most frequent words
travel as their 16-bit numbers, which stand for most words of any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sieve import sift
from quarry.llm.words import Words, run_hashes, split_words, text_slices
from quarry.session import materialize

_OTHER = 0xFFFF  # in place of a number: the word's hash stands among the others


def frequent_words(rows: DataFrame, n_texts: int = 3000, n_chars: int = 4000) -> np.ndarray:
    """Sorted hashes of a sample's most frequent words; which ones only decides how short texts travel."""
    sample = rows.select(F.substring("text", 1, n_chars).alias("text")).limit(n_texts).toArrow()["text"].combine_chunks()
    hashes, n = np.unique(split_words(sample).hashes(), return_counts=True)
    return np.sort(hashes[np.argsort(-n, kind="stable")[:_OTHER]])


def pack_words(hashes: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 16-bit number for each hash, and which hashes are not among the frequent ones."""
    if not len(frequent):
        return np.full(len(hashes), _OTHER, np.uint16), np.ones(len(hashes), dtype=bool)
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    other = frequent[at] != hashes
    return np.where(other, _OTHER, at).astype(np.uint16), other


def unpack_words(numbers: np.ndarray, others: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The hashes that ``pack_words`` packed, ``others`` being those not among the frequent ones."""
    hashes = np.append(frequent, np.zeros(_OTHER + 1 - len(frequent), np.uint64))[numbers]
    hashes[numbers == _OTHER] = others
    return hashes


def landmarks(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``length`` words: its landmark's hash, whether that stands in it more than
    once, and the number of its first word.

    The landmark is as long as it takes for a window to hold a power of two of candidates.
    """
    reach = 1 << ((length - 1).bit_length() - 1)
    hashes = run_hashes(words.hashes(), length - reach + 1)
    starts = np.arange(max(0, len(words.start) - length + 1))
    if not len(starts):
        return np.empty(0, np.uint64), np.empty(0, bool), starts
    again = np.zeros(len(hashes), dtype=bool)
    size = 1
    while size < reach:
        left, right = hashes[:-size], hashes[size:]
        again = np.where(left < right, again[:-size], again[size:] | (left == right))
        hashes = np.minimum(left, right)
        size *= 2
    inside = words.doc[starts] == words.doc[starts + length - 1]
    return hashes[inside], again[inside], starts[inside]


def _runs_of_windows(rows: DataFrame, length: int, id_type: str) -> DataFrame:
    """``landmark, again, doc_id, first, n``: runs of ``n`` windows with one landmark, from word ``first`` on.

    ``again`` tells that the landmark stands in the run more than once, without
    which no two of its windows are equal.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part["text"])
                marks, again, starts = landmarks(words, length)
                doc = words.doc[starts]
                new = np.ones(len(marks), dtype=bool)
                new[1:] = (marks[1:] != marks[:-1]) | (doc[1:] != doc[:-1])
                at = np.flatnonzero(new)
                n = np.diff(np.append(at, len(marks)))
                more = np.logical_or.reduceat(again, at) if len(at) else again
                yield pa.record_batch(
                    [
                        pa.array(marks[at].view(np.int64)),
                        pa.array(more | (n > length // 2)),
                        part["doc_id"].take(pa.array(doc[at])),
                        pa.array((starts[at] - words.first[doc[at]]).astype(np.int32)),
                        pa.array(n.astype(np.int32)),
                    ],
                    names=["landmark", "again", "doc_id", "first", "n"],
                )

    return rows.mapInArrow(find, f"landmark long, again boolean, doc_id {id_type}, first int, n int")


def _suffixes(texts: DataFrame, length: int, id_type: str, frequent: np.ndarray) -> DataFrame:
    """``part, split, doc_id, first, n, numbers, others``: each run of ``runs`` with its packed words."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part["text"])
                hashes = words.hashes()
                numbers, other = pack_words(hashes, frequent)
                before, others = np.append(0, np.cumsum(other)), hashes[other]
                runs = part["runs"]
                doc = np.repeat(np.arange(len(part)), pc.list_value_length(runs).to_numpy())
                run = runs.flatten()
                first, n = run.field("first").to_numpy(), run.field("n").to_numpy()
                begin = words.first[doc] + first
                end = np.minimum(begin + n + length - 1, words.first[doc + 1])
                yield pa.record_batch(
                    [
                        run.field("part"),
                        run.field("split"),
                        part["doc_id"].take(pa.array(doc)),
                        run.field("first"),
                        run.field("n"),
                        pa.array([numbers[a:b].tobytes() for a, b in zip(begin, end, strict=True)], pa.binary()),
                        pa.array([others[a:b].tobytes() for a, b in zip(before[begin], before[end], strict=True)], pa.binary()),
                    ],
                    names=["part", "split", "doc_id", "first", "n", "numbers", "others"],
                )

    return texts.mapInArrow(cut, f"part long, split boolean, doc_id {id_type}, first int, n int, numbers binary, others binary")


def tree_nodes(codes: np.ndarray, depth: int) -> np.ndarray:
    """For every suffix of ``codes``, its node at ``depth`` of their suffix tree.

    A node at twice the depth is a pair of nodes: the suffix's own and that of
    the suffix which starts where the first ends. Suffixes shorter than ``depth``
    get a node too, which means nothing.
    """
    nodes = np.unique(codes, return_inverse=True)[1].astype(np.int64)
    done = 1
    while done < depth:
        step = min(done, depth - done)
        after = np.append(nodes[step:], np.zeros(step, np.int64))
        nodes = np.unique(nodes * (len(nodes) + 1) + after, return_inverse=True)[1]
        done += step
    return nodes


def _repeats_in(length: int, frequent: np.ndarray):
    """Number one group's nodes: windows that repeat within it, and what split landmarks pass on."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        sizes = np.array([len(numbers) // 2 for numbers in group["numbers"]])
        n = np.minimum(group["n"].to_numpy(), np.maximum(sizes - length + 1, 0))
        numbers, others = np.frombuffer(b"".join(group["numbers"]), np.uint16), np.frombuffer(b"".join(group["others"]), np.uint64)
        joined = unpack_words(numbers, others, frequent)
        row = np.repeat(np.arange(len(group)), n)
        place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        suffix = (np.cumsum(sizes) - sizes)[row] + place
        nodes = tree_nodes(joined, length)[suffix]
        _, sample, number, below = np.unique(nodes, return_index=True, return_inverse=True, return_counts=True)
        repeated = below[number] > 1
        # Of each node one suffix goes on, if its landmark is dealt over several groups.
        passed = np.zeros(len(row), dtype=bool)
        passed[sample] = group["split"].to_numpy()[row[sample]]
        first = group["first"].to_numpy()[row] + place
        ids = group["doc_id"].to_numpy()
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | ~repeated[:-1]
        begins = np.flatnonzero(new & repeated)
        lengths = np.add.reduceat(repeated.astype(np.int64), begins) if len(begins) else np.empty(0, np.int64)
        whole = run_hashes(joined, length)
        return pd.DataFrame(
            {
                "doc_id": np.concatenate([ids[row[begins]], ids[row[passed]]]),
                "first": np.concatenate([first[begins], first[passed]]).astype(np.int32),
                "n": np.concatenate([lengths, np.ones(passed.sum())]).astype(np.int32),
                "passage": pd.array(
                    np.concatenate([np.zeros(len(begins), np.int64), whole[suffix[passed]].view(np.int64)]), "Int64"
                ),
            }
        )

    return run


def _remove(texts: DataFrame, length: int, id_type: str) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                words = split_words(part["text"])
                repeats = part["repeats"]
                doc = np.repeat(np.arange(len(part)), pc.fill_null(pc.list_value_length(repeats), 0).to_numpy())
                run = repeats.flatten()
                begin = words.first[doc] + run.field("first").to_numpy()
                end = np.minimum(begin + run.field("n").to_numpy() + length - 1, words.first[doc + 1])
                edges = np.zeros(len(words.start) + 1, dtype=np.int64)
                np.add.at(edges, np.minimum(begin, end), 1)
                np.add.at(edges, end, -1)
                kept = np.cumsum(edges[:-1]) == 0
                data = words.buffer.tobytes()
                texts_kept = []
                for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                    spans = zip(words.start[a:b][kept[a:b]].tolist(), words.end[a:b][kept[a:b]].tolist(), strict=True)
                    texts_kept.append(b" ".join([data[s:e] for s, e in spans]))
                n_kept = np.bincount(words.doc[kept], minlength=len(part))
                n_words = np.diff(words.first)
                yield pa.record_batch(
                    [part["doc_id"], pa.array(n_words), pa.array(n_words - n_kept), pa.array(texts_kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"],
                )

    return texts.mapInArrow(keep, f"doc_id {id_type}, n_words long, n_removed long, kept_text string")


def repeated_windows(rows: DataFrame, length: int, group_size: int = 16_000) -> DataFrame:
    """``doc_id, first, n``: runs of ``n`` windows of ``length`` words that also start elsewhere.

    ``rows`` holds ``doc_id, text``. Runs may overlap.
    """
    id_type = rows.schema["doc_id"].dataType.simpleString()
    runs = materialize(_runs_of_windows(rows, length, id_type), "window-runs")
    shared = runs.groupBy("landmark").agg(F.count("*").alias("runs"), F.max("again").alias("again"))
    shared = shared.where("runs > 1 or again").drop("again")
    found = runs.join(shared, "landmark")
    n_groups = max(1, -(-runs.count() // (2 * group_size)))
    pieces = F.ceil(F.col("runs") / group_size)
    group = F.pmod(F.xxhash64("landmark", F.pmod(F.xxhash64("doc_id", "first"), pieces)), F.lit(n_groups))
    by_text = materialize(
        found.groupBy("doc_id").agg(
            F.collect_list(F.struct("first", "n", group.alias("part"), (pieces > 1).alias("split"))).alias("runs")
        ),
        "runs-by-text",
    )
    by_text_renamed = by_text.withColumnRenamed("doc_id", "_doc_id")
    texts = sift(rows, by_text)[0].join(by_text_renamed, F.col("doc_id").eqNullSafe(F.col("_doc_id"))).drop("_doc_id")
    frequent = frequent_words(rows)
    grown = materialize(
        _suffixes(texts, length, id_type, frequent)
        .groupBy("part")
        .applyInPandas(_repeats_in(length, frequent), f"doc_id {id_type}, first int, n int, passage long"),
        "repeats",
    )
    open_ones = grown.where("passage != 0")
    met = open_ones.groupBy("passage").agg(F.count("*").alias("met")).where("met > 1")
    across = open_ones.join(met, "passage").select("doc_id", "first", "n")
    return grown.where("passage = 0").select("doc_id", "first", "n").unionByName(across)


def remove_repeats(
    docs: DataFrame, length: int = 35, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_text`` for every row of ``docs``.

    Words are maximal runs of characters other than space and ``\\t`` to ``\\r``.
    A word goes if ``length`` consecutive words around it also stand elsewhere in
    the corpus, in the same text or another; all such places lose it, the first
    one too. The words left are joined by single spaces. A null text, or one
    without words, keeps an empty text; one shorter than ``length`` keeps all its
    words. Rows that share an id must be equal.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    repeats = materialize(
        repeated_windows(rows, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "n")).alias("repeats")),
        "repeats-by-text",
    )
    touched, whole = sift(rows, repeats)
    repeats = repeats.withColumnRenamed("doc_id", "_doc_id")
    touched = touched.join(repeats, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").drop("_doc_id")
    nothing = F.array().cast(repeats.schema["repeats"].dataType)
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return _remove(touched, length, id_type).unionByName(_remove(whole.withColumn("repeats", nothing), length, id_type))
