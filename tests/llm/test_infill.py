"""Fill-in-the-middle examples against a plain version that cuts texts with a pattern."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from quarry.llm import infill, jobs

TEXTS = [
    None, "", "a", "é", "Zz", "one two  three", "[`{@ aZ09 ]", "日本語 text 😀x", "x" * 9001, "a<P>b", "end<", ">S<S", "\x00 nul\n",
    *[f"word{'é' * (i % 9)} {'ab' * i} 😀{i}." for i in range(80)],
]


def plain_version(doc_id, text):
    """What an id's example must be, one character at a time."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    low, high = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_the_plain_version_and_restore(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, output string")
    made = infill.fill_in_middle(docs)
    rows = made.withColumn("restored", infill.restore_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == len(TEXTS) and {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        assert tuple(row)[1:6] == plain_version(row.doc_id, TEXTS[row.doc_id]), TEXTS[row.doc_id]
        assert row.restored == (TEXTS[row.doc_id] or "")
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_job_returns_digests(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for row in jobs.infill_examples(spark, str(tmp_path)).collect():
        *shape, output = plain_version(row.doc_id, TEXTS[row.doc_id])
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (output, TEXTS[row.doc_id] or "")]
        assert tuple(row) == (row.doc_id, *shape, *digests)
