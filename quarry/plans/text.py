"""Corpus jobs over ``documents``: word counts, letters, per-folder counts,
an inverted index and text-tree reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as X
from quarry.plans.outputs import output_path
from quarry.sources import sinks
from quarry.sources.tables import read_table
from quarry.functions.text import tokens
from quarry.sources.text import read_text_tree


def word_count(
    spark: SparkSession, data_dir: str, out: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Occurrences of every word of the corpus, written as ``word<TAB>count`` lines.

    Earlier output at the path is replaced. Returns the lines read back and
    split again into (word, count); a word never holds a tab, so the split is
    exact. ``partitions`` spreads the texts over so many tasks first.
    """
    path = output_path(spark, "word_count", out)
    counts = X.word_count(read_table(spark, data_dir, "documents"), partitions=partitions)
    sinks.write_delimited_text(counts, path, "word", "count", "\t")
    lines = sinks.read_back_lines(spark, path)
    parts = F.split(F.col("line"), "\t", -1)
    return lines.select(F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("count"))


# Tokens: maximal runs of characters other than space, tab, LF, CR and FF.
TOKENS_SQL = r"""
SELECT doc_id, lang, source, unnest(list_filter(regexp_split_to_array(text, '[ \t\n\r\f]+'), lambda t: t <> '')) AS word
FROM documents WHERE text IS NOT NULL
"""

WORD_COUNT_SQL = f"SELECT word, COUNT(*) AS count FROM ({TOKENS_SQL}) GROUP BY word"


def letter_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code points other than the space over the whole corpus."""
    return X.letter_count(read_table(spark, data_dir, "documents"))


LETTER_COUNT_SQL = """
SELECT CAST(COALESCE(SUM(length(replace(text, ' ', ''))), 0) AS BIGINT) AS letters FROM documents
"""


def aggregate_text_tree(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Word counts kept apart per (lang, source) folder of the corpus."""
    docs = read_table(spark, data_dir, "documents").where(
        F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("source").isNotNull()
    )
    return X.keyed_word_count(docs, ["lang", "source"], partitions=partitions)


AGGREGATE_TEXT_TREE_SQL = f"""
SELECT lang, source, word, COUNT(*) AS count FROM ({TOKENS_SQL})
WHERE lang IS NOT NULL AND source IS NOT NULL GROUP BY ALL
"""


def inverted_index(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """For every word, the ascending ids of the documents containing it."""
    return X.inverted_index(read_table(spark, data_dir, "documents"), partitions=partitions)


INVERTED_INDEX_SQL = f"""
SELECT word, list_sort(list(DISTINCT doc_id)) AS doc_ids, COUNT(DISTINCT doc_id) AS n_docs
FROM ({TOKENS_SQL}) GROUP BY word
"""


def aggregate_text_files(
    spark: SparkSession, root: str, emit: Column | None = None, reduce: Column | None = None
) -> DataFrame:
    """Keyed reduction over every line of every file below ``root``, kept apart per folder.

    ``emit`` turns a line (column ``line``) into an array of items and
    ``reduce`` aggregates the rows of one (dir, item); the default counts
    words. Returns (dir, item, value).
    """
    lines = read_text_tree(spark, root)
    emit = emit if emit is not None else tokens(F.col("line"))
    reduce = reduce if reduce is not None else F.count(F.lit(1))
    return X.aggregate_by_key(lines, ["dir"], emit, reduce)
