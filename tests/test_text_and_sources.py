"""Corpus operators, text sources and sinks."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import text as X
from quarry.session import unique_name
from quarry.sources import sinks

# Made-up sentences for the test.
SENTENCES = ["Hello world", "Spark counts\tletters\nfine", "a b  c", "\U0001F600 x"]


def test_word_and_letter_counts(spark):
    docs = spark.createDataFrame([(i, s) for i, s in enumerate(SENTENCES)] + [(9, None)], "doc_id bigint, text string")
    counts = {r.word: r["count"] for r in X.word_count(docs).collect()}
    assert counts == {"Hello": 1, "world": 1, "Spark": 1, "counts": 1, "letters": 1, "fine": 1,
                      "a b": 1, "c": 1, "\U0001F600": 1, "x": 1}
    expected = sum(len(s) - s.count(" ") for s in SENTENCES)
    assert X.letter_count(docs).collect()[0].letters == expected
    assert X.letter_count(docs.limit(0)).collect()[0].letters == 0


def test_inverted_index_and_keyed_counts(spark):
    docs = spark.createDataFrame([(2, "b a a", "en", "s1"), (1, "a", "fr", "s1"), (3, None, "en", "s1")],
                                 "doc_id bigint, text string, lang string, source string")
    idx = {r.word: (r.doc_ids, r.n_docs) for r in X.inverted_index(docs).collect()}
    assert idx == {"a": ([1, 2], 2), "b": ([2], 1)}
    per = {(r.lang, r.word): r["count"] for r in X.keyed_word_count(docs, ["lang"]).collect()}
    assert per == {("en", "b"): 1, ("en", "a"): 2, ("fr", "a"): 1}
    generic = X.aggregate_by_key(docs, ["lang"], F.split("text", " "), F.count(F.lit(1)))
    assert {(r.lang, r.item): r.value for r in generic.collect()}[("en", "a")] == 2


def test_sinks_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("lab ", -5), ("x", 7)], "label string, revenue bigint")
    out = str(tmp_path / "lines")
    sinks.write_delimited_text(df, out, "label", "revenue", ":")
    sinks.write_delimited_text(df.limit(1), out, "label", "revenue", ":")
    assert [r.line for r in sinks.read_back_lines(spark, out).collect()] in (["lab :-5"], ["x:7"])
    seq = str(tmp_path / "seq")
    pairs = spark.createDataFrame([(1, "a"), (2**40, "b")], "key bigint, value string")
    sinks.write_sequence_file(pairs, seq, "key", "value")
    schema = T.StructType([T.StructField("key", T.LongType()), T.StructField("value", T.StringType())])
    assert sorted(sinks.read_sequence_file(spark, seq, schema).collect()) == sorted(pairs.collect())
    months = spark.createDataFrame([(1, 3), (2, 12)], "v int, month int")
    part = str(tmp_path / "months")
    sinks.write_partitioned(months, part, "month")
    assert sorted(os.listdir(part))[:2] == ["_SUCCESS", "month=12"] or "month=3" in os.listdir(part)
    one = sinks.read_partitioned(spark, part, months.schema).where("month = 3")
    assert [tuple(r) for r in one.collect()] == [(1, 3)]


def test_catalog_tables(spark, tmp_path):
    ns = "quarry_test_ns"
    sinks.create_namespace(spark, ns, str(tmp_path / "ns.db"))
    df = spark.createDataFrame([("a", {1: "x"})], "k string, m map<int,string>")
    sinks.save_new_table(df, f"{ns}.t1", str(tmp_path / "t1"))
    with pytest.raises(Exception):
        sinks.save_new_table(df, f"{ns}.t1", str(tmp_path / "t1b"))
    assert spark.table(f"{ns}.t1").collect()[0].m == {1: "x"}
    sinks.copy_table(spark, f"{ns}.t1", f"{ns}.t2", str(tmp_path / "t2"))
    assert spark.table(f"{ns}.t2").count() == 1
    sinks.replace_table(spark.createDataFrame([("b", None)], df.schema), f"{ns}.t1", str(tmp_path / "t1c"))
    assert [r.k for r in spark.table(f"{ns}.t1").collect()] == ["b"]
    sinks.drop_table(spark, f"{ns}.t1", ns)
    assert spark.catalog.databaseExists(ns)
    sinks.drop_table(spark, f"{ns}.t2", ns)
    assert not spark.catalog.databaseExists(ns)


def test_tree_aggregation_per_folder(spark, tmp_path):
    from quarry.plans.text import aggregate_text_files

    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    (tmp_path / "a" / "f.txt").write_text("x y x\n")
    (tmp_path / "b" / "g.txt").write_text("x\n")
    got = {(r.dir, r.item): r.value for r in aggregate_text_files(spark, str(tmp_path)).collect()}
    assert got == {("a", "x"): 2, ("a", "y"): 1, ("b", "x"): 1}


def test_flat_word_documents(spark):
    docs = spark.createDataFrame([(1, " a a b\t"), (2, "b"), (3, None)], "doc_id bigint, text string")
    got = sorted(tuple(r) for r in X.word_documents(docs).select("word", "doc_id").collect())
    assert got == [("a", 1), ("b", 1), ("b", 2)]


def test_a_word_of_every_document_is_gathered_by_id_range(spark):
    docs = spark.range(100).selectExpr("id * 3 - 90 AS doc_id", "'all of' || id AS text").repartition(7)
    for id_range in (10, 1 << 17):
        index = {r.word: (r.doc_ids, r.n_docs) for r in X.inverted_index(docs, partitions=3, id_range=id_range).collect()}
        assert index["all"] == ([i * 3 - 90 for i in range(100)], 100) and index["of7"] == ([-69], 1)
    named = docs.selectExpr("'d' || doc_id AS doc_id", "text").limit(2)
    assert len(X.inverted_index(named).where("word = 'all'").first().doc_ids) == 2


def test_replaced_table_is_there_at_every_moment(spark, tmp_path):
    old, new = (spark.createDataFrame([(v,)], "v int") for v in (1, 2))
    name = unique_name("kept")
    sinks.replace_table(old, name, str(tmp_path / "old"))
    reader, statements, run = spark.table(name), [], type(spark).sql

    def watched(session, statement, *args, **kwargs):
        statements.append(statement.split()[0])
        return run(session, statement, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(spark), "sql", watched)
        sinks.replace_table(new, name, str(tmp_path / "new"))
    assert statements == ["ALTER"] and spark.table(name).first().v == 2
    assert reader.first().v == 1  # a query planned before still finds the rows it was planned for
    sinks.replace_table(spark.table(name).selectExpr("v", "v + 1 AS w"), name, str(tmp_path / "wider"))
    assert tuple(spark.table(name).first()) == (2, 3)
