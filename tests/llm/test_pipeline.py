"""The corpus pipeline on rows with null and repeated ids and clashing columns."""

from __future__ import annotations

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string"


def documents(spark, path, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_empty_table(spark, tmp_path):
    documents(spark, tmp_path / "documents.parquet", [])
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
