"""The package's operators applied to a folder of tables.

Each job reads its table whole and returns one row per document or vector,
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    credentials, decontamination, infill, languages, licenses, likelihood, mixing, nearest, repeats, similarity, tokens,
    toxicity, whitening,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(id_col: str = "doc_id") -> Column:
    """A fixed quarter of the documents, never learned from, to measure classifiers on."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def token_counts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        return tokens.count_tokens(_table(spark, data_dir, "documents"), file.read())


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 35 words that occur more than once."""
    cleaned = repeats.remove_repeats(_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.scan_licences(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    sample = toxicity.labelled_sample(docs, _table(spark, data_dir, "labels"), ~held_out())
    scored = toxicity.score_toxicity(docs, toxicity.train(*sample))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector, by id."""
    return nearest.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold an item of the benchmark, one row for each item they hold."""
    items = decontamination.split_items(_table(spark, data_dir, "benchmark"))
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), items)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = _table(spark, data_dir, "documents")
    found = languages.identify_languages(docs, languages.labelled_sample(docs, ~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates of every document and how many other texts it resembles."""
    return similarity.similar_documents(_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base rules' spans, and all spans."""
    found = credentials.find_secrets(_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda span: span["rank"] < len(credentials.BASE_RULES))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        *[count(rule.kind).alias(f"n_{rule.kind}") for rule in credentials.BASE_RULES],
        F.sha2(credentials.span_list(base), 256).alias("base_sha256"),
        credentials.span_list(F.col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four main components of every vector, scaled to unit variance."""
    return whitening.whiten(_table(spark, data_dir, "embeddings"))


def text_likelihood(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """The log10 probability of every document, learned from nine tenths of them."""
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        vocabulary = file.read()
    unseen = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = likelihood.score_texts(_table(spark, data_dir, "documents"), ~unseen, vocabulary)
    return scored.select("doc_id", unseen.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: its parts' lengths, its digest and that of the text restored."""
    made = infill.fill_in_middle(_table(spark, data_dir, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infill.restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
