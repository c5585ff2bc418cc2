"""Corpus operators: word counts, letters, per-folder counts and an inverted index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.partitioning import spread
from quarry.functions.text import letters, split_words


def word_count(texts: DataFrame, text_col: str = "text", partitions: int | None = None) -> DataFrame:
    """Occurrences of every whitespace-separated token; null texts are skipped.

    ``partitions`` spreads the texts over so many tasks first, for inputs whose
    files give too few.
    """
    return keyed_word_count(texts, [], text_col, partitions)


def keyed_word_count(
    texts: DataFrame, keys: Sequence[str], text_col: str = "text", partitions: int | None = None
) -> DataFrame:
    """Token counts kept apart per ``keys`` (for example a folder of a text tree)."""
    words = spread(texts.select(*keys, text_col), partitions).select(
        *keys, F.explode(split_words(F.col(text_col))).alias("word")
    ).where(F.col("word") != "")
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("count"))


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], emit: Column, reduce: Column
) -> DataFrame:
    """Generic keyed map-reduce over rows.

    ``emit`` is an array expression: each element becomes one row as column
    ``item``. ``reduce`` is an aggregate Column over those rows, computed per
    ``keys`` plus ``item``. Word counting is ``emit=tokens(line)`` with
    ``reduce=count``.
    """
    items = rows.select(*keys, F.explode(emit).alias("item"))
    return items.groupBy(*keys, "item").agg(reduce.alias("value"))


def letter_count(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Code points other than the space over all texts; 0 for an empty corpus."""
    return texts.agg(
        F.coalesce(F.sum(letters(F.col(text_col))), F.lit(0).cast("bigint")).alias("letters")
    )


def word_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", partitions: int | None = None
) -> DataFrame:
    """Flat (word, id) rows: each document once per distinct word it contains.

    The flat form of the inverted index, for consumers that should not build
    one array per word (a word found in most documents makes one huge row).
    """
    return spread(docs.select(id_col, text_col), partitions).select(
        id_col, F.explode(F.array_distinct(split_words(F.col(text_col)))).alias("word")
    ).where(F.col("word") != "")


def inverted_index(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", partitions: int | None = None, id_range: int = 1 << 17
) -> DataFrame:
    """For every token, the ascending distinct ids of the documents containing it.

    Tokens are made distinct inside each document before the shuffle, so a
    document contributes one row per word however often it repeats. Whole-number
    ids are gathered per range of ``id_range`` ids and the ranges then joined, so
    a word found everywhere is sorted by many tasks.
    """
    pairs = word_documents(docs, id_col, text_col, partitions)
    whole = isinstance(pairs.schema[id_col].dataType, T.IntegralType)
    part = F.floor(F.col(id_col) / id_range) if whole else F.lit(0)
    lists = pairs.groupBy("word", part.alias("_part")).agg(F.array_sort(F.collect_list(id_col)).alias("_ids"))
    in_order = F.array_sort(F.collect_list(F.struct("_part", "_ids")))
    ids = F.flatten(F.transform(in_order, lambda one: one["_ids"]))
    return lists.groupBy("word").agg(ids.alias(f"{id_col}s"), F.sum(F.size("_ids")).alias("n_docs"))
