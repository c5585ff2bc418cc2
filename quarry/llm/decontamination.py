"""Find test items that leaked into a training corpus.

The items form a BM25 inverted index. Every overlapping passage of every
document is a query against it, and every item scoring above a share of its own
best score comes back. Block-max WAND does the pruning: items stand in blocks,
each term knows the most it can add within a block, and only blocks whose terms
could reach the threshold are scored. A hit counts as a leak once enough of the
item's question and of its answer stand, word for word, around the passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.words import Words, run_hashes, split_words, text_slices

_K1, _B = 1.2, 0.75
_BLOCK = 8
_RUN = 4  # consecutive words that question and answer are compared by


@dataclass(frozen=True)
class ItemIndex:
    """Postings of the items, by term: items ``first[t]:first[t+1]`` of ``items`` with what the
    term adds to each, as a share of the item's own score. ``most[t, b]`` is the largest share in
    block ``b``. ``question`` and ``answer`` hold the run hashes of each item."""

    terms: np.ndarray
    first: np.ndarray
    items: np.ndarray
    shares: np.ndarray
    most: np.ndarray
    lengths: np.ndarray
    question: list[np.ndarray]
    answer: list[np.ndarray]


def build_index(questions: list[str], answers: list[str]) -> ItemIndex:
    """Index items given as question and answer; items of like length share blocks."""
    parts = [split_words(pa.array(texts, pa.large_string()), fold=True) for texts in (questions, answers)]
    hashes = [part.hashes() for part in parts]
    words = [
        [h[p.first[i] : p.first[i + 1]] for h, p in zip(hashes, parts, strict=True)] for i in range(len(questions))
    ]
    lengths = np.array([len(q) + len(a) for q, a in words])
    mean = max(lengths.mean(), 1)
    item_terms, counts = zip(*(np.unique(np.concatenate(pair), return_counts=True) for pair in words), strict=True)
    terms, in_items = np.unique(np.concatenate(item_terms), return_counts=True)
    rarity = np.log(1 + (len(words) - in_items + 0.5) / (in_items + 0.5))
    owner = np.repeat(np.arange(len(words)), [len(t) for t in item_terms])
    term = np.searchsorted(terms, np.concatenate(item_terms))
    n = np.concatenate(counts)
    adds = rarity[term] * n * (_K1 + 1) / (n + _K1 * (1 - _B + _B * lengths[owner] / mean))
    shares = adds / np.maximum(np.bincount(owner, weights=adds, minlength=len(words)), 1e-9)[owner]
    order = np.lexsort((owner, term))
    most = np.zeros((len(terms), -(-len(words) // _BLOCK)), dtype=np.float32)
    np.maximum.at(most, (term, owner // _BLOCK), shares)
    return ItemIndex(
        terms,
        np.searchsorted(term[order], np.arange(len(terms) + 1)),
        owner[order],
        shares[order],
        most,
        lengths,
        [_runs(q) for q, _ in words],
        [_runs(a) for _, a in words],
    )


def _runs(words: np.ndarray) -> np.ndarray:
    return np.unique(run_hashes(words, min(_RUN, len(words)))) if len(words) else np.empty(0, np.uint64)


def search_block(index: ItemIndex, terms: np.ndarray, block: int, threshold: float) -> list[tuple[int, float]]:
    """Items of one block that the passage's distinct terms score at ``threshold`` or more.

    WAND over the terms' postings: they stand in the order of their next item,
    and an item is scored only when the terms up to it could reach the threshold.
    """
    cursors = []
    for term in terms:
        postings = slice(index.first[term], index.first[term + 1])
        items = index.items[postings]
        low, high = np.searchsorted(items, (block * _BLOCK, (block + 1) * _BLOCK))
        if low < high:
            cursors.append([items[low:high].tolist(), index.shares[postings][low:high].tolist(), 0, float(index.most[term, block])])
    found = []
    while cursors:
        cursors.sort(key=lambda c: c[0][c[2]])
        reach, pivot = 0.0, None
        for cursor in cursors:
            reach += cursor[3]
            if reach >= threshold:
                pivot = cursor[0][cursor[2]]
                break
        if pivot is None:
            break
        score = 0.0
        for cursor in cursors:
            while cursor[2] < len(cursor[0]) and cursor[0][cursor[2]] <= pivot:
                score += cursor[1][cursor[2]] if cursor[0][cursor[2]] == pivot else 0.0
                cursor[2] += 1
        if score >= threshold:
            found.append((pivot, score))
        cursors = [cursor for cursor in cursors if cursor[2] < len(cursor[0])]
    return found


def _terms_of(index: ItemIndex, hashes: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Term number of every word, -1 for words that no item holds."""
    term = slots[(hashes >> np.uint64(44)).astype(np.int64)]
    rest = np.flatnonzero(term == -2)  # several terms share the slot
    term[rest] = np.minimum(np.searchsorted(index.terms, hashes[rest]), len(index.terms) - 1)
    return np.where((term >= 0) & (index.terms[term] == hashes), term, -1)


def _slots(terms: np.ndarray) -> np.ndarray:
    slots = np.full(1 << 20, -1, dtype=np.int32)
    at = (terms >> np.uint64(44)).astype(np.int64)
    slots[at] = np.arange(len(terms))
    taken, n = np.unique(at, return_counts=True)
    slots[taken[n > 1]] = -2
    return slots


def leaks_in(
    index: ItemIndex, slots: np.ndarray, words: Words, threshold: float, overlap: float
) -> list[tuple[int, int, float, float, float]]:
    """Leaks among a run of texts: text, item, best score, and the overlaps of question and answer."""
    hashes = words.hashes()
    if not len(hashes):
        return []
    term = _terms_of(index, hashes, slots)
    # Passages overlap by half, and a half is as long as the longest item: every item is whole in
    # some passage. Halves carry the bounds.
    half = max(8, int(index.lengths.max()))
    n_halves = -(-np.diff(words.first) // half)
    doc = np.repeat(np.arange(len(n_halves)), n_halves)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(n_halves) - n_halves, n_halves)
    start = words.first[doc] + number * half
    same = np.append(doc[1:] == doc[:-1], False)
    found: dict[tuple[int, int], tuple[float, float, float]] = {}
    # A term counts once for each half that holds it.
    half_of = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(term))))
    pairs = np.unique(half_of[term >= 0] * len(index.terms) + term[term >= 0])
    pair_half, pair_term = np.divmod(pairs, len(index.terms))
    for block in range(index.most.shape[1]):
        bound = np.bincount(pair_half, weights=index.most[:, block][pair_term], minlength=len(start))
        reach = bound + np.where(same, np.append(bound[1:], 0), 0)
        for passage in np.flatnonzero(reach >= threshold):
            text = doc[passage]
            begin, stop = start[passage], min(start[passage] + 2 * half, words.first[text + 1])
            here = np.unique(term[begin:stop])
            here = here[(here >= 0) & (index.most[here, block] > 0)]
            if index.most[here, block].sum() < threshold:
                continue
            for item, score in search_block(index, here, block, threshold):
                reach_out = int(index.lengths[item])
                around = hashes[max(words.first[text], begin - reach_out) : min(stop + reach_out, words.first[text + 1])]
                shares = [_share(runs, around) for runs in (index.question[item], index.answer[item])]
                if min(shares) >= overlap:
                    known = found.get((text, item), (0.0, 0.0, 0.0))
                    found[text, item] = tuple(map(max, known, (score, *shares)))
    return [(text, item, *values) for (text, item), values in sorted(found.items())]


def _share(runs: np.ndarray, around: np.ndarray) -> float:
    """Share of an item's word runs that stand in the words around a passage; 1 for an empty part."""
    if not len(runs):
        return 1.0
    length = _RUN
    while length > 1:
        if np.isin(run_hashes(around, length), runs).any():
            break
        length -= 1
    return float(np.isin(runs, run_hashes(around, length)).mean())


def split_items(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, question, answer`` of items stored as one text: the answer is the last third of its words."""
    words = F.filter(F.split(F.col(text_col), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    asked = F.ceil(F.size(words) * 2 / 3).cast("int")
    return items.select(
        F.col(id_col).alias("item_id"),
        F.array_join(F.slice(words, 1, asked), " ").alias("question"),
        F.array_join(F.slice(words, asked + 1, F.size(words)), " ").alias("answer"),
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    threshold: float = 0.6,
    overlap: float = 0.5,
    max_items: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` for every leak.

    ``items`` holds ``item_id, question, answer``. Items and documents without
    words never match; repeated documents each do. The index is sent to all
    tasks, ``max_items`` items at a time: a larger set of items is searched in
    several passes over the documents.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    schema = (
        f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
        f"item_id {items.schema['item_id'].dataType.simpleString()}, "
        "score double, question_overlap double, answer_overlap double"
    )
    usable = items.where(F.length(F.trim("question")) > 0).fillna({"answer": ""})
    n_passes = max(1, -(-usable.count() // max_items))
    passes = [
        _search_pass(rows, usable.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(n_passes)) == i), schema, threshold, overlap)
        for i in range(n_passes)
    ]
    found = passes[0]
    for other in passes[1:]:
        found = found.unionByName(other)
    return found


def _search_pass(rows: DataFrame, items: DataFrame, schema: str, threshold: float, overlap: float) -> DataFrame:
    held = sorted(items.collect(), key=lambda row: (len(row["question"]) + len(row["answer"]), str(row["item_id"])))
    if not held:
        return rows.sparkSession.createDataFrame([], schema)
    index = build_index([row["question"] for row in held], [row["answer"] for row in held])
    ids = pa.array([row["item_id"] for row in held], to_arrow_type(items.schema["item_id"].dataType))
    if not len(index.terms):
        return rows.sparkSession.createDataFrame([], schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _slots(index.terms)
        for batch in batches:
            for part in text_slices(batch, "text"):
                leaks = leaks_in(index, slots, split_words(part["text"], fold=True), threshold, overlap)
                if leaks:
                    text, item, *values = (np.array(column) for column in zip(*leaks, strict=True))
                    yield pa.record_batch(
                        [part["doc_id"].take(pa.array(text)), ids.take(pa.array(item)), *map(pa.array, values)],
                        names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                    )

    return rows.mapInArrow(search, schema)
