"""How likely texts are under a language model learned from the corpus itself.

Words are counted over the whole corpus. Their subwords become the symbols of a
small causal self-attention model (``quarry.llm.attention``), which learns in
rounds: every task trains the current weights on its own share of the texts, and
the weights of all tasks are averaged. The number of texts, and so of tasks,
grows with the corpus.

A word count decides how a word's count reaches the texts. Those with more than
one in 2^20 of all tokens, 2^20 words at most, are sent to every task; the others
are joined, where none can have many rows.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm import attention
from quarry.llm.words import Words, split_words, text_slices
from quarry.session import materialize

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)
_FREQUENT = 1 << 20
_SLICE = 1 << 22
_ROW_WINDOWS = 256
_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_OTHER_SPACE = re.compile(r"[^\S \t-\r]")


class Subwords:
    """Subword ids of single words, each encoded with a space before it."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.size = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding("words", pat_str=_PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self._starts = np.zeros(self.size, dtype=bool)
        self._starts[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after another, and where each word starts, with the end of the last."""
        if not words:
            return np.empty(0, np.int64), np.zeros(1, np.int64)
        text = " " + b" ".join(words).decode("utf-8", "replace")
        if not _OTHER_SPACE.search(text):
            # No token crosses a space, so all words can be encoded in one call.
            ids = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
            return ids, np.append(np.flatnonzero(self._starts[ids]), len(ids))
        each = [self._encoding.encode_ordinary(" " + word.decode("utf-8", "replace")) for word in words]
        return np.concatenate(each).astype(np.int64), np.cumsum([0, *map(len, each)])


@dataclass
class Symbols:
    """The model's symbol of every subword, and the log chance of a rare subword among the rare ones."""

    of: np.ndarray
    share: np.ndarray


@dataclass
class Texts:
    """Words of a run of texts in lower case, with their distinct words."""

    words: Words
    hashes: np.ndarray
    example: np.ndarray
    number: np.ndarray

    def distinct(self, chosen: np.ndarray | None = None) -> list[bytes]:
        """The distinct words, or those of the chosen numbers."""
        at = self.example if chosen is None else self.example[chosen]
        data = self.words.buffer.tobytes()
        return [data[start:end] for start, end in zip(self.words.start[at].tolist(), self.words.end[at].tolist(), strict=True)]


def _read(texts: pa.Array) -> Texts:
    words = split_words(texts)
    words = replace(words, buffer=_LOWER[words.buffer])
    return Texts(words, *np.unique(words.hashes(), return_index=True, return_inverse=True))


def _symbols_of(texts: Texts, subwords: Subwords, symbols: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all texts, an end after each; where each text starts; and its rare subwords' log chances."""
    ids, first = subwords.encode(texts.distinct())
    n_distinct, share = len(texts.example), np.append(0, np.cumsum(symbols.share[ids]))
    pieces = np.append(symbols.of[ids], np.int16(attention.END))
    starts, lengths = np.append(first[:-1], len(ids)), np.append(np.diff(first), 1)
    order = np.insert(texts.number, texts.words.first[1:], n_distinct)
    count = lengths[order]
    ends = np.cumsum(count)
    flat = pieces[np.repeat(starts[order] - (ends - count), count) + np.arange(ends[-1] if len(ends) else 0)]
    stops = ends[texts.words.first[1:] + np.arange(len(texts.words.first) - 1)]
    rare = np.bincount(texts.words.doc, (share[first[1:]] - share[first[:-1]])[texts.number], minlength=len(stops))
    return flat, np.append(0, stops), rare


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` of the lower-case words in column ``text``; counted per slice of texts before any shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                found = _read(part["text"])
                n = np.bincount(found.number, minlength=len(found.example))
                yield pa.record_batch([pa.array(found.distinct(), pa.binary()), pa.array(n)], names=["word", "n"])

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def choose_symbols(counts: DataFrame, vocabulary: bytes) -> Symbols:
    """Give the most frequent subwords of the counted words a symbol each; all others share one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(vocabulary)
        totals = np.zeros(subwords.size, np.int64)
        for batch in batches:
            ids, first = subwords.encode(batch["word"].to_pylist())
            np.add.at(totals, ids, np.repeat(batch["n"].to_numpy(), np.diff(first)))
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], names=["subword", "n"])

    found = counts.mapInArrow(count, "subword long, n long").groupBy("subword").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(Subwords(vocabulary).size)
    totals[found["subword"].to_numpy()] = found["n"].to_numpy()
    top = np.argsort(-totals, kind="stable")[: attention.SYMBOLS - 2]
    of = np.full(len(totals), attention.OTHER, np.int16)
    of[top] = np.arange(2, len(top) + 2)
    rare = of == attention.OTHER
    share = np.where(rare, np.log((totals + 1) / max(1, (totals[rare] + 1).sum())), 0)
    return Symbols(of, share)


def _training_windows(texts: DataFrame, vocabulary: bytes, symbols: Symbols) -> DataFrame:
    """``windows``: the texts' windows as bytes, at most ``_ROW_WINDOWS`` a row."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(vocabulary)
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                flat, first, _ = _symbols_of(_read(part["text"]), subwords, symbols)
                windows = attention.windows_of(flat, first)[0]
                rows = [windows[at : at + _ROW_WINDOWS] for at in range(0, len(windows), _ROW_WINDOWS)]
                yield pa.record_batch(
                    [pa.array([row.tobytes() for row in rows], pa.binary()), pa.array(map(len, rows), pa.int64())],
                    names=["windows", "n"],
                )

    return texts.select("text").mapInArrow(cut, "windows binary, n long")


def train_model(
    texts: DataFrame, vocabulary: bytes, symbols: Symbols, rounds: int = 3, steps: int = 400, batch: int = 64,
    most_steps: int = 1600,
) -> attention.Params:
    """Weights learned from all ``texts``; ``steps`` to ``most_steps`` batches per task and round, more tasks for more texts.

    Few texts are read repeatedly; beyond that, each window is read once.
    """
    params = attention.new_params()
    windows = materialize(_training_windows(texts, vocabulary, symbols), "windows")
    total = windows.agg(F.sum("n")).first()[0] or 0
    if not total:
        return params
    turns = rounds if total > rounds * steps * batch else 1
    tasks = -(-total // (rounds * most_steps * batch))
    steps = max(steps, -(-total // (rounds * tasks * batch)))
    dealt = F.pmod(F.xxhash64("windows"), F.lit(tasks * turns))
    windows = windows.select("windows", (dealt % turns).alias("turn"), F.floor(dealt / turns).cast("int").alias("part"))
    shapes = {name: value.shape for name, value in params.items()}

    def learner(start: attention.Params, number: int) -> Callable[[pa.Table], pa.Table]:
        def learn(group: pa.Table) -> pa.Table:
            mine = np.frombuffer(b"".join(group["windows"].to_pylist()), np.int16).reshape(-1, attention.WINDOW + 1)
            learned = attention.train(start, mine, steps, rate=0.006 / (1 + number) ** 0.5, batch=batch, seed=number)
            flat = np.concatenate([learned[name].reshape(-1) for name in shapes])
            return pa.table({"place": np.arange(len(flat)), "value": flat.astype(np.float64)})

        return learn

    for number in range(rounds):
        turn = windows.where(F.col("turn") == number % turns).repartitionById(tasks, "part")  # a part for each task
        learned = turn.groupBy("part").applyInArrow(learner(params, number), "place long, value double")
        mean = learned.groupBy("place").agg(F.avg("value").alias("value")).toArrow().sort_by("place")["value"].to_numpy()
        if len(mean):
            cuts = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])[:-1]
            parts = np.split(mean.astype(np.float32), cuts)
            params = {name: part.reshape(shape) for (name, shape), part in zip(shapes.items(), parts, strict=True)}
    return params


def score_texts(
    docs: DataFrame,
    learn_from: Column,
    vocabulary: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Tokens are the words of the lower-case text and one end. Scores are log10
    probabilities of the whole text: ``base_score`` by the counts of single
    words, ``score`` by the attention model. ``learn_from`` is a condition on the
    input's columns; the words of all rows it holds for are counted, and the
    model trains on all of them. A null or empty text is an end alone. Repeated rows count, and are scored, each.
    ``vocabulary`` holds the bytes of a file of subwords and ranks.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learn")
    )
    taught = rows.where("learn")
    counts = materialize(count_words(taught), "word-counts")
    n_texts = taught.count()
    total, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, n_distinct = total + n_texts, n_distinct + (n_texts > 0)
    symbols = choose_symbols(counts, vocabulary)
    params = train_model(taught, vocabulary, symbols)

    frequent = counts.where(F.col("n") > total / _FREQUENT).toArrow()
    hashes = split_words(frequent["word"].combine_chunks()).hashes()
    order = np.argsort(hashes)
    known, known_n = np.append(hashes[order], np.uint64(2**64 - 1)), np.append(frequent["n"].to_numpy()[order], 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(vocabulary)
        for batch in batches:
            for part in text_slices(batch, "text", _SLICE):
                texts = _read(part["text"])
                flat, first, rare = _symbols_of(texts, subwords, symbols)
                windows, text = attention.windows_of(flat, first)
                logs = attention.log_chances(params, windows).sum(axis=1, dtype=np.float64)
                scores = (np.bincount(text, logs, minlength=len(part)) + rare) / np.log(10)
                at = np.searchsorted(known[:-1], texts.hashes)
                n = np.where(known[at] == texts.hashes, known_n[at], 0)
                doc, per_word = texts.words.doc, np.where(n > 0, np.log10(n + 0.1), 0)
                base = np.bincount(doc, per_word[texts.number], minlength=len(part))
                found = np.bincount(doc, (n > 0)[texts.number], minlength=len(part))
                # What the frequent words leave: each text's other words with how often it holds them.
                left = np.flatnonzero(n[texts.number] == 0)
                pairs, times = np.unique(doc[left] * (len(n) + 1) + texts.number[left], return_counts=True)
                owner, word = pairs // (len(n) + 1), pairs % (len(n) + 1)
                used, place = np.unique(word, return_inverse=True)
                others = pa.StructArray.from_arrays(
                    [pa.array(texts.distinct(used), pa.binary()).take(pa.array(place)), pa.array(times)], names=["word", "times"]
                )
                offsets = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                yield pa.record_batch(
                    [
                        part["row"], part["doc_id"], pa.array(np.diff(texts.words.first) + 1), pa.array(found.astype(np.int64)),
                        pa.array(base), pa.array(scores), pa.ListArray.from_arrays(pa.array(offsets), others),
                    ],
                    names=["row", "doc_id", "n_tokens", "n_known", "base", "score", "others"],
                )

    scored = materialize(
        rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
            score,
            f"row long, doc_id {id_type}, n_tokens long, n_known long, base double, score double, "
            "others array<struct<word: binary, times: long>>",
        ),
        "likelihoods",
    )
    others = scored.select("row", F.inline("others")).join(counts.where(F.col("n") <= total / _FREQUENT), "word", "left")
    by_row = others.groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("more_base"),
    )
    end_known = int(n_texts > 0)
    per_token = float(np.log10(total + 0.1 * (n_distinct + 1)))
    return scored.drop("others").join(by_row, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0)) + end_known).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (
            F.col("base") + F.coalesce("more_base", F.lit(0.0)) + float(np.log10(n_texts + 0.1)) - F.col("n_tokens") * per_token
        ).alias("base_score"),
        "score",
    )
