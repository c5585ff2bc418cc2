"""Prepare a corpus for training: one pass of filters over a table of documents.

Every stage takes the documents the stage before it kept and returns documents
with the same columns; the last one adds how often the mix takes each of them.
Rows are told apart by their place in the stored table, so null and repeated ids
are safe everywhere, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import credentials, decontamination, languages, mixing, similarity
from quarry.llm.jobs import held_out
from quarry.llm.rows import ROW, drop_rows, number_rows
from quarry.session import materialize


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Label every document with the language found; null texts and those without a letter go.

    Repeated rows are labelled alike and stay.
    """
    found = languages.identify_languages(docs, languages.labelled_sample(docs, ~held_out()), keep_row=True)
    known = found.where(F.col("lang_pred") != languages.UNKNOWN)
    return known.select("row.*", "text", "lang_pred").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates, the one with the smallest id.

    Of equal rows one stays. Null texts and those without words resemble none and stay.
    """
    rows = number_rows(docs)
    classes = similarity.similar_documents(rows, id_col=ROW).where("n_links > 0 OR n_copies > 1")
    members = materialize(classes.select(F.col("doc_id").alias(ROW), "class_id"), "duplicates")
    named = members.join(rows.select(ROW, "doc_id"), ROW)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    kept = named.groupBy("class_id").agg(F.min(order)[ROW].alias(ROW)).select(ROW)
    return drop_rows(rows, members.join(kept, ROW, "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark; null and empty texts hold none."""
    rows = number_rows(docs)
    items = decontamination.split_items(spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return drop_rows(rows, decontamination.find_leaks(rows, items, id_col=ROW).select(F.col("doc_id").alias(ROW)))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret by a placeholder; the documents stay, a null text as an empty one."""
    found = credentials.find_secrets(docs, keep_row=True)
    masked = found.select("row.*", credentials.mask_spans(F.col("text"), F.col("spans")).alias("text"))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Balance the sources: the documents taken, with ``copies`` and the words ``taken``.

    Columns of those names in ``docs`` are replaced. Each of several equal rows is
    taken or left on its own; texts without words count no words.
    """
    rows = number_rows(docs.drop("copies", "taken"))
    mixed = mixing.mix_sources(rows, keep=[ROW]).where("copies > 0").select(ROW, "copies", "taken")
    return rows.join(mixed, ROW).drop(ROW)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("mix", mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``data_dir``; each stage's result is stored before the next one."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
