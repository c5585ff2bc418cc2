"""The language model: its gradients, its chances, its counts and what it learns."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm import attention, jobs, likelihood


def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


def some_windows(n_texts=5, seed=1):
    random = np.random.default_rng(seed)
    lengths = random.integers(1, 90, n_texts)
    symbols = random.integers(2, attention.SYMBOLS, lengths.sum()).astype(np.int16)
    ends = np.cumsum(lengths)
    symbols[ends - 1] = attention.END
    return symbols, np.append(0, ends)


def test_windows_predict_every_symbol_once():
    symbols, first = some_windows(40)
    windows, text = attention.windows_of(symbols, first)
    for number in range(40):
        mine = windows[text == number]
        predicted = mine[:, attention.CONTEXT + 1 :].reshape(-1)
        assert predicted[predicted >= 0].tolist() == symbols[first[number] : first[number + 1]].tolist()
        assert mine[0, attention.CONTEXT] == attention.BEGIN and (mine[0, : attention.CONTEXT] == -1).all()
        for before, after in zip(mine, mine[1:], strict=False):
            assert before[attention.STEP :].tolist() == after[: attention.CONTEXT + 1].tolist()


def test_chances_add_up_to_one_and_ignore_what_follows():
    params = attention.new_params()
    windows, _ = attention.windows_of(*some_windows(1))
    every = np.repeat(windows[:1], attention.SYMBOLS, axis=0)
    every[:, attention.CONTEXT + 3] = np.arange(attention.SYMBOLS)
    logs = attention.log_chances(params, every)
    assert np.exp(logs[:, 2].astype(float)).sum() == pytest.approx(1, abs=1e-4)
    assert np.allclose(logs[:, :2], logs[:1, :2], atol=1e-5)


def test_gradients_equal_differences():
    params = {name: value * np.float32(3 if name in ("class", "member") else 1) for name, value in attention.new_params().items()}
    windows, _ = attention.windows_of(*some_windows())
    found, loss = attention.gradients(params, windows)
    assert loss == pytest.approx(-attention.log_chances(params, windows).sum() / (windows[:, attention.CONTEXT + 1 :] >= 0).sum(), rel=1e-4)
    random = np.random.default_rng(0)
    for name, gradient in found.items():
        way = random.normal(0, 1, gradient.shape) * (gradient != 0)
        way *= 0.01 / max(1e-9, np.abs(way).max())
        ahead, back = ({**params, name: (params[name] + sign * way).astype(np.float32)} for sign in (1, -1))
        change = attention.gradients(ahead, windows)[1] - attention.gradients(back, windows)[1]
        assert change == pytest.approx(2 * float((gradient * way).sum()), rel=0.05, abs=3e-5), name


def test_rows_add_up_by_symbol():
    random = np.random.default_rng(2)
    symbols = random.integers(-1, 9, (7, 30)).astype(np.int16)
    rows = random.normal(0, 1, (7, 30, 6)).astype(np.float32)
    sums = attention._by_symbol(rows, symbols)
    assert sums.shape == (attention.SYMBOLS + 1, 6)
    for symbol in range(-1, 10):  # places outside a text, -1, count for the last row
        assert np.allclose(sums[symbol], rows[symbols == symbol].sum(axis=0), atol=1e-5)


def test_words_encode_alike_alone_and_together():
    subwords = likelihood.Subwords(vocabulary())
    words = ["the", "don't", "...", "12ab", "é", "a ", " b", "　", "日本語", "x" * 3000, "<|endoftext|>"]
    ids, first = subwords.encode([word.encode() for word in words])
    for number, word in enumerate(words):
        alone, _ = subwords.encode([word.encode()])
        assert ids[first[number] : first[number + 1]].tolist() == alone.tolist(), word
    assert len(subwords.encode([b"one", b"two"])[1]) == 3


def test_scores_of_a_small_corpus(spark, tmp_path, monkeypatch):
    random = np.random.default_rng(3)
    common = [f"w{i}" for i in range(60)]
    texts = [None, "", " ", "THE the\tThe\nend", "never seen 日本語", "x" * 20000]
    for i in range(300):
        start = int(random.integers(60))
        texts.append(" ".join(common[(start + j) % 60] for j in range(int(random.integers(1, 90)))) + f" only{i}")
    rows = [*enumerate(texts), (7, texts[7]), (None, "the end")]
    table = spark.createDataFrame([(*row, "x", 5) for row in rows], "doc_id long, text string, word string, n int")
    table.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(likelihood, "_FREQUENT", 100)  # so that some words travel each way
    got = jobs.text_likelihood(spark, str(tmp_path)).collect()

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    unseen = {i: zlib.crc32(str(i).encode()) % 10 == 0 for i, _ in rows if i is not None}
    counts = Counter(token for i, text in rows if i is not None and not unseen[i] for token in tokens(text))
    total, n_distinct = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    gain = 0
    for row in got:
        mine = tokens("the end" if row.doc_id is None else texts[row.doc_id])
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (n_distinct + 1))) for t in mine)
        assert row.held_out == unseen.get(row.doc_id)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(mine), sum(counts[t] > 0 for t in mine), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
        gain += (row.score - row.base_score) * bool(row.held_out)
    assert gain > 0  # the order of words, which the base ignores, is what the model learned
    assert likelihood.score_texts(table.limit(0), table.doc_id > 0, vocabulary()).count() == 0


def test_the_model_trains_on_every_text(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(likelihood, "train_model", lambda texts, *_: seen.append(texts.count()) or attention.new_params())
    table = spark.range(4000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    likelihood.score_texts(table, table.doc_id % 4 > 0, vocabulary())
    assert seen == [3000]
