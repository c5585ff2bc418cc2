"""Score the toxicity of texts with a small recurrent network.

A text is read in overlapping windows of words. Each word enters as a learned
vector of its own (if training met it often enough) and one made of its
character trigrams. Two gated recurrent units read a window in both directions,
attention pools their states, and the pooled state gives the window's score. A
text scores as its most toxic window.

The network is trained here with numpy, on a bounded sample. As labels belong
to whole texts, a toxic text teaches through the window that scores highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, split_words, text_slices

WINDOW = 48
STEP = WINDOW // 2  # so any passage of up to 25 words is whole in one window
_HIDDEN = 8
_WORD = 12
_TRIGRAM = 8
_TRIGRAMS = 1 << 12

Params = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def windows_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of every window as (windows, WINDOW), -1 after a text's end; and each window's text."""
    n_words = np.diff(words.first)
    n_windows = np.where(n_words > 0, 1 + np.maximum(0, -(-(n_words - WINDOW) // STEP)), 0)
    doc = np.repeat(np.arange(len(n_words)), n_windows)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(n_windows) - n_windows, n_windows)
    at = words.first[doc][:, None] + number[:, None] * STEP + np.arange(WINDOW)
    return np.where(at < words.first[doc + 1][:, None], at, -1), doc


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes, each word's number among them, and the trigram codes of the distinct
    words one after another with the number of the word they belong to."""
    hashes, example, number = np.unique(words.hashes(), return_index=True, return_inverse=True)
    start, length = words.start[example], words.end[example] - words.start[example]
    owner = np.repeat(np.arange(len(hashes)), length)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(length) - length, length)
    at = np.repeat(start, length) + place
    text = words.buffer.astype(np.uint32)
    before = np.where(place > 0, text[at - 1], 0)
    after = np.where(place + 1 < length[owner], text[np.minimum(at + 1, len(text) - 1)], 0)
    codes = (before * 961 + text[at] * 31 + after * 7919) % _TRIGRAMS
    return hashes, number, codes, owner


def _inputs(params: Params, hashes: np.ndarray, codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Input vector of every distinct word and its row among the word vectors (0: unknown)."""
    known = params["vocabulary"]
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    row = np.where(known[at] == hashes, at + 1, 0)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    lengths = np.diff(np.append(starts, len(owner)))
    trigrams = np.add.reduceat(params["trigrams"][codes], starts, axis=0) / lengths[:, None]
    return np.concatenate([params["words"][row], trigrams], axis=1).astype(np.float32), row


def _read(gates: np.ndarray, rows: np.ndarray, recurrent: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States of one gated recurrent unit as (steps, windows, hidden); ``rows`` are (steps, windows)."""
    h = _HIDDEN
    state = np.zeros((rows.shape[1], h), dtype=np.float32)
    states = np.empty((len(rows), rows.shape[1], h), dtype=np.float32)
    for step, at in enumerate(rows):
        given, past = gates[at], state @ recurrent
        both = _sigmoid(given[:, : 2 * h] + past[:, : 2 * h])
        update, reset = both[:, :h], both[:, h:]
        new = np.tanh(given[:, 2 * h :] + reset * past[:, 2 * h :])
        if keep is not None:
            keep.append((state, update, reset, new, past[:, 2 * h :]))
        state = new + update * (state - new)
        states[step] = state
    return states


def _pool(params: Params, states: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over the steps: its weights, the pooled state and the score before the sigmoid."""
    looks = np.where(inside, states @ params["attention"], -1e9)
    weights = np.exp(looks - looks.max(axis=0))
    weights /= weights.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", weights, states)
    return weights, pooled, pooled @ params["out"] + params["bias"][0]


def _forward(params: Params, inputs: np.ndarray, rows: np.ndarray, keep: tuple[list, list] | None = None):
    """States of both directions for windows given as (steps, windows) of input rows, -1 for none."""
    h = 3 * _HIDDEN
    gates = np.vstack([inputs, np.zeros((1, inputs.shape[1]), np.float32)]) @ params["in"] + params["shift"]
    ahead = _read(np.ascontiguousarray(gates[:, :h]), rows, params["ahead"], keep and keep[0])
    back = _read(np.ascontiguousarray(gates[:, h:]), rows[::-1], params["back"], keep and keep[1])[::-1]
    return np.concatenate([ahead, back], axis=2)


def score_windows(params: Params, words: Words, most: int = 4096) -> tuple[np.ndarray, np.ndarray]:
    """Score of every overlapping window, and the text it belongs to."""
    windows, doc = windows_of(words)
    if not len(windows):
        return np.empty(0), doc
    hashes, number, codes, owner = _distinct(words)
    inputs, _ = _inputs(params, hashes, codes, owner)
    scores = np.empty(len(windows))
    for start in range(0, len(windows), most):
        part = windows[start : start + most].T
        rows = np.where(part >= 0, number[part], -1)
        scores[start : start + most] = _pool(params, _forward(params, inputs, rows), part >= 0)[2]
    return _sigmoid(scores), doc


def _unit_gradient(kept: list, d_states: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one unit's gate inputs, as (steps, windows, 3 * hidden), and of its recurrent weights."""
    d_recurrent = np.zeros_like(recurrent)
    d_gates = np.empty((*d_states.shape[:2], recurrent.shape[1]), dtype=np.float32)
    d_next = np.zeros_like(d_states[0])
    for step in range(len(kept) - 1, -1, -1):
        state, update, reset, new, past = kept[step]
        d_state = d_states[step] + d_next
        d_new = d_state * (1 - update) * (1 - new * new)
        d_update = d_state * (state - new) * update * (1 - update)
        d_reset = d_new * past * reset * (1 - reset)
        d_gates[step] = np.concatenate([d_update, d_reset, d_new], axis=1)
        d_past = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
        d_recurrent += state.T @ d_past
        d_next = d_state * update + d_past @ recurrent.T
    return d_gates, d_recurrent


def gradients(params: Params, distinct: tuple, rows: np.ndarray, labels: np.ndarray) -> tuple[Params, float]:
    """Gradients of the mean log loss over windows given as (steps, windows) of distinct words, and that loss."""
    hashes, codes, owner = distinct
    inputs, word_rows = _inputs(params, hashes, codes, owner)
    kept: tuple[list, list] = ([], [])
    states = _forward(params, inputs, rows, kept)
    weights, pooled, logits = _pool(params, states, rows >= 0)
    chance = _sigmoid(logits)
    d_logit = ((chance - labels) / len(labels)).astype(np.float32)
    d_pooled = d_logit[:, None] * params["out"]
    d_weights = np.einsum("bh,tbh->tb", d_pooled, states)
    d_looks = weights * (d_weights - (weights * d_weights).sum(axis=0))
    d_states = weights[:, :, None] * d_pooled + d_looks[:, :, None] * params["attention"]
    d_ahead, ahead = _unit_gradient(kept[0], d_states[:, :, :_HIDDEN], params["ahead"])
    d_back, back = _unit_gradient(kept[1], d_states[::-1, :, _HIDDEN:], params["back"])
    d_gates = np.concatenate([d_ahead, d_back[::-1]], axis=2).reshape(-1, 6 * _HIDDEN)
    # One row more for the steps after a text's end.
    by_word = np.zeros((len(inputs) + 1, 6 * _HIDDEN), dtype=np.float32)
    np.add.at(by_word, rows.reshape(-1), d_gates)
    d_inputs = by_word[:-1] @ params["in"].T
    d_words, d_trigrams = np.zeros_like(params["words"]), np.zeros_like(params["trigrams"])
    np.add.at(d_words, word_rows, d_inputs[:, :_WORD])
    np.add.at(d_trigrams, codes, (d_inputs[:, _WORD:] / np.bincount(owner)[:, None])[owner])
    loss = -np.mean(np.log(np.where(labels > 0, chance, 1 - chance) + 1e-9))
    return {
        "in": inputs.T @ by_word[:-1],
        "shift": by_word.sum(axis=0),
        "ahead": ahead,
        "back": back,
        "attention": np.einsum("tb,tbh->h", d_looks, states),
        "out": pooled.T @ d_logit,
        "bias": d_logit.sum(keepdims=True),
        "words": d_words,
        "trigrams": d_trigrams,
    }, float(loss)


def _start(vocabulary: np.ndarray, rate: float, random: np.random.Generator) -> Params:
    def small(*shape: int) -> np.ndarray:
        return random.normal(0, 0.3, shape).astype(np.float32)

    words = small(len(vocabulary) + 1, _WORD)
    words[0] = 0
    return {
        "vocabulary": vocabulary,
        "words": words,
        "trigrams": small(_TRIGRAMS, _TRIGRAM),
        "in": small(_WORD + _TRIGRAM, 6 * _HIDDEN),
        "shift": np.zeros(6 * _HIDDEN, np.float32),
        "ahead": small(_HIDDEN, 3 * _HIDDEN),
        "back": small(_HIDDEN, 3 * _HIDDEN),
        "attention": small(2 * _HIDDEN),
        "out": small(2 * _HIDDEN),
        "bias": np.array([np.log(rate / (1 - rate))], np.float32),
    }


def train(texts: list[str], labels: list[int], epochs: int = 8, min_docs: int = 5, seed: int = 3) -> Params:
    """Train the network on whole texts and their labels (1: toxic)."""
    words = split_words(pa.array(texts, pa.large_string()), fold=True)
    toxic = np.array(labels, dtype=np.float32)
    random = np.random.default_rng(seed)
    windows, doc = windows_of(words)
    if not len(windows):
        return _start(np.zeros(1, np.uint64), 0.01, random)
    hashes, number, codes, owner = _distinct(words)
    in_docs = np.bincount(np.unique(number * len(texts) + words.doc) // len(texts), minlength=len(hashes))
    rate = float(np.clip(toxic.mean(), 0.01, 0.99))
    params = _start(np.append(hashes[in_docs >= min_docs], np.uint64(2**64 - 1)), rate, random)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    ends = np.append(starts[1:], len(owner))
    moments = {name: [np.zeros_like(value), np.zeros_like(value)] for name, value in params.items() if name != "vocabulary"}
    step = 0
    for epoch in range(epochs):
        # From each text, the window that looks most toxic so far; at first, any.
        looks = score_windows(params, words)[0] if epoch else random.random(len(windows))
        order = np.lexsort((-looks, doc))
        chosen = order[np.flatnonzero(np.diff(doc[order], prepend=-1))]
        # Early scores say little, so more windows of each text take part. Later more of clean texts do: all theirs are clean.
        early = epoch < 3
        others = np.arange(len(windows)) if early else np.flatnonzero(toxic[doc] == 0)
        n_others = min(len(others), (4 if early else 1) * len(texts))
        chosen = np.concatenate([chosen, random.choice(others, n_others, replace=False)])
        random.shuffle(chosen)
        for batch in np.array_split(chosen, max(1, len(chosen) // 96)):
            part = windows[batch].T
            used, local = np.unique(number[part[part >= 0]], return_inverse=True)
            rows = np.full(part.shape, -1)
            rows[part >= 0] = local
            lengths = ends[used] - starts[used]
            at = np.repeat(starts[used] - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())
            distinct = (hashes[used], codes[at], np.repeat(np.arange(len(used)), lengths))
            found, _ = gradients(params, distinct, rows, toxic[doc[batch]])
            step += 1
            for name, gradient in found.items():
                first, second = moments[name]
                first += 0.1 * (gradient - first)
                second += 0.001 * (gradient * gradient - second)
                scale = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                params[name] -= (scale * first / (np.sqrt(second) + 1e-8)).astype(np.float32)
    return params


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    n_docs: int = 3000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> tuple[list[str], list[int]]:
    """``n_docs`` labelled texts, whole and chosen by a hash, and their labels."""
    marked = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("toxic"))
    chosen = marked.where(learn_from).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(n_docs)
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")
    )
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text", "toxic").collect()
    return [row["text"] for row in rows], [int(row["toxic"]) for row in rows]


def score_toxicity(docs: DataFrame, params: Params, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the score of its most toxic window, from 0 to 1.

    Every window of the whole text is scored. A null text or one without words
    scores 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                scores, doc = score_windows(params, split_words(part["text"], fold=True))
                best = np.zeros(len(part))
                np.maximum.at(best, doc, scores)
                yield pa.record_batch([part["doc_id"], pa.array(best)], names=["doc_id", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(score, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
