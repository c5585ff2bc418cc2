"""Identify the language of texts by cross-parsing.

A suffix automaton of labelled text knows every substring of that text. Reading
a new text with it, as long as the text goes on like a substring, gives the
longest phrases the two share. The language whose automaton needs the fewest
phrases, normalised by the length of its labelled text, explains the text best.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.words import text_slices

UNKNOWN = "und"
_STEPS = 256  # symbols that one lane of the parser reads
_DIGITS = 4  # of 4 bits each, which spell a rarer letter


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` maps code points to symbols: 0 for a gap between words, ``n_letters`` frequent letters,
    and above those the letters that are spelled.

    ``tables[i]`` is the automaton of ``languages[i]``: for every state and column,
    twice the next state, plus 1 where a new phrase begins. ``columns[i]`` finds a
    symbol's column, as a language uses few of all symbols.
    """

    languages: list[str]
    codes: np.ndarray
    n_letters: int
    columns: list[np.ndarray]
    tables: list[np.ndarray]
    bits: np.ndarray


def _letters(text: str, codes: np.ndarray, n_letters: int) -> np.ndarray:
    """Symbols of a text, with one gap for each run of other characters.

    A letter that isn't frequent is spelled with the digits of its code point, so
    that alphabets of thousands of letters keep them apart.
    """
    out = codes[np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)]
    out = out[(out != 0) | np.concatenate(([True], out[:-1] != 0))] if len(out) else out
    spelled = out > n_letters
    if not spelled.any():
        return out
    length = np.where(spelled, _DIGITS, 1)
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    out = np.repeat(out, length)
    return np.where(out > n_letters, n_letters + 1 + ((out - n_letters - 1 >> 4 * place) & 15), out)


def _code_table(texts: list[str], most: int) -> np.ndarray:
    """Codes 1.. for the most frequent letters, ``most`` + 1 + code point for all others; case is dropped."""
    counts = Counter(c for text in texts for c in text.lower() if c.isalpha())
    codes = {letter: i + 1 for i, (letter, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:most])}
    table = np.zeros(0x110000, dtype=np.int32)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            lower = letter.lower()
            table[point] = codes.get(lower) or most + 1 + ord(lower[0])
    return table


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """Transitions of the suffix automaton of ``symbols`` as (states, width), -1 where there is none."""
    follow, link, longest = [{}], [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(follow)
        follow.append({})
        link.append(0)
        longest.append(longest[last] + 1)
        at, last = last, new
        while at != -1 and symbol not in follow[at]:
            follow[at][symbol] = new
            at = link[at]
        if at == -1:
            continue
        target = follow[at][symbol]
        if longest[target] == longest[at] + 1:
            link[new] = target
            continue
        copy = len(follow)
        follow.append(dict(follow[target]))
        link.append(link[target])
        longest.append(longest[at] + 1)
        link[target] = link[new] = copy
        while at != -1 and follow[at].get(symbol) == target:
            follow[at][symbol] = copy
            at = link[at]
    table = np.full((len(follow), width), -1, dtype=np.int32)
    for state, edges in enumerate(follow):
        for symbol, target in edges.items():
            table[state, symbol] = target
    return table


def _parser_table(automaton: np.ndarray) -> np.ndarray:
    """Restart phrases within the table, so that parsing needs no branch.

    Two columns are added: one for symbols that the language lacks, which are
    phrases of their own, and one that pads lanes and changes nothing.
    """
    restart = np.where(automaton[0] >= 0, automaton[0] * 2 + 1, 1)
    known = np.where(automaton >= 0, automaton * 2, restart)
    table = np.empty((len(known), known.shape[1] + 2), dtype=np.int32)
    table[:, :-2], table[:, -2], table[:, -1] = known, 1, 0
    return table


def train_languages(texts: dict[str, list[str]], most_letters: int = 60) -> LanguageModel:
    """Build the automata from labelled texts; languages are kept in order of their names."""
    languages = sorted(texts)
    codes = _code_table([text for language in languages for text in texts[language]], most_letters)
    columns, tables, bits = [], [], []
    for language in languages:
        symbols = np.concatenate([_letters(text + " ", codes, most_letters) for text in texts[language]])
        used, symbols = np.unique(symbols, return_inverse=True)
        tables.append(_parser_table(suffix_automaton(symbols.tolist(), len(used))))
        column = np.full(most_letters + 18, len(used), dtype=np.int32)
        column[used], column[-1] = np.arange(len(used)), len(used) + 1
        columns.append(column)
        bits.append(np.log2(len(symbols) + 1))
    return LanguageModel(languages, codes, most_letters, columns, tables, np.array(bits))


def phrase_counts(texts: list[str | None], model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of each text but gaps, and the phrases each language needs for it, as (texts, languages).

    Texts are read in lanes of 256 symbols side by side; a lane's end ends its
    phrase for all languages alike.
    """
    letters = [_letters(text or "", model.codes, model.n_letters) for text in texts]
    n_lanes = np.array([-(-len(x) // _STEPS) for x in letters])
    pad = len(model.columns[0]) - 1
    lanes = np.full((n_lanes.sum(), _STEPS), pad, dtype=np.int32)
    row = 0
    for codes, n in zip(letters, n_lanes, strict=True):
        lanes[row : row + n].reshape(-1)[: len(codes)] = codes
        row += n
    steps = np.ascontiguousarray(lanes.T)
    owner = np.repeat(np.arange(len(texts)), n_lanes)
    phrases = np.zeros((len(texts), len(model.tables)))
    for i, table in enumerate(model.tables):
        flat, width = table.reshape(-1), np.int32(table.shape[1])
        state = np.zeros(len(lanes), dtype=np.int32)
        count = np.ones(len(lanes), dtype=np.int32)
        for step in model.columns[i][steps]:
            moved = flat.take(state * width + step)
            count += moved & 1
            state = moved >> 1
        phrases[:, i] = np.bincount(owner, weights=count, minlength=len(texts))
    return np.array([np.count_nonzero(x) for x in letters]), phrases


def labelled_sample(
    docs: DataFrame,
    learn_from: Column,
    n_docs: int = 150,
    n_chars: int = 60_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, list[str]]:
    """For each language, up to ``n_docs`` of its texts, chosen by a hash, whole and ``n_chars`` long together.

    A text that would exceed the total is passed over, unless it would be the only one.
    """
    rows = docs.where(learn_from & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc_id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.length(text_col).alias("length")
    )
    first = Window.partitionBy("lang").orderBy(F.col("length") > n_chars, F.xxhash64("doc_id"), "doc_id", "length")
    drawn = rows.select("doc_id", "lang", "length").withColumn("place", F.row_number().over(first)).where(F.col("place") <= n_docs)
    chosen, total = [], Counter()
    for row in drawn.orderBy("lang", "place").collect():
        if not total[row["lang"]] or total[row["lang"]] + row["length"] <= n_chars:
            total[row["lang"]] += row["length"]
            chosen.append(row["doc_id"])
    if not chosen:
        return {}
    wanted = docs.sparkSession.createDataFrame([(i,) for i in set(chosen)], T.StructType([T.StructField("doc_id", rows.schema["doc_id"].dataType)]))
    texts: dict[str, list[str]] = {}
    for row in rows.join(F.broadcast(wanted), "doc_id", "left_semi").orderBy("lang", "doc_id", "text").collect():
        texts.setdefault(row["lang"], []).append(row["text"])
    return texts


def identify_languages(
    docs: DataFrame,
    texts: dict[str, list[str]],
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_row: bool = False,
) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    ``texts`` holds labelled text per language, a bounded sample. ``score`` is how
    many fewer phrases the best language needs than the next one, from 0 to 1
    (1 with a single language). Equal languages: the first by name. A null text
    or one without letters is ``und`` with score 0, as is every text if nothing
    was learned. ``keep_row`` adds ``text`` and the other columns of ``docs`` as
    the struct ``row``.
    """
    others = F.struct(*[F.col(c) for c in docs.columns if c != text_col]).alias("row")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *[others] * keep_row)
    kept = ["text", "row"] * keep_row
    if not texts:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), *kept)
    learned = train_languages(texts)
    # A few MB for each language, whatever the number of documents.
    shared = docs.sparkSession.sparkContext.broadcast(
        (learned.languages, learned.codes, learned.n_letters, learned.columns, learned.tables, learned.bits)
    )

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            for part in text_slices(batch, "text"):
                n_letters, phrases = phrase_counts(part["text"].to_pylist(), model)
                cost = phrases * model.bits
                best = cost.argmin(axis=1)
                ranked = np.sort(cost, axis=1)
                ahead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if len(names) > 2 else np.ones(len(cost))
                known = n_letters > 0
                yield pa.record_batch(
                    [
                        part["doc_id"],
                        pa.array(names[np.where(known, best, -1)], pa.string()),
                        pa.array(np.where(known, ahead, 0.0)),
                        *[part[column] for column in kept],
                    ],
                    names=["doc_id", "lang_pred", "score", *kept],
                )

    found = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType([rows.schema["doc_id"], *found, *[rows.schema[column] for column in kept]])
    return rows.mapInArrow(identify, schema)
