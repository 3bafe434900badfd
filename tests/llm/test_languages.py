"""Language of held-out documents, and of odd texts."""

from __future__ import annotations

from pyspark.sql import functions as F

from paxcast.llm import languages
from tests.llm.texts import COLUMNS, documents


def test_held_out_documents(spark, sf_small):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in languages.document_languages(spark, sf_small).collect() if r.held_out]
    right = [r.lang_pred == known[r.doc_id] for r in rows]
    assert sum(right) / len(right) > 0.95
    certain = [r.lang_pred == known[r.doc_id] for r in rows if r.certain]
    assert len(certain) > 0.9 * len(rows) and sum(certain) / len(certain) >= sum(right) / len(right)


def test_odd_texts(spark):
    # Sentences made up for the test.
    samples = [("en", "the cat and the dog sat on the mat with their friends"), ("en", "where is the book that you have read"),
               ("de", "der Hund und die Katze sitzen auf der Matte"), ("de", "wo ist das Buch das du gelesen hast"), (None, "abc"), ("xx", "123")]
    texts = documents(spark, list(enumerate(t for _, t in samples))).drop("lang")
    langs = spark.createDataFrame([(i, g) for i, (g, _) in enumerate(samples)], "doc_id long, lang string")
    learned = languages.learn_languages(texts.join(langs, "doc_id"))
    assert learned.names == ["de", "en"]
    odd = [None, "", "12 - ?", "die Katze und der Hund", "the dog and the cat", "the dog " * 100_000, "ж"]
    rows = {r.doc_id: r for r in languages.with_language(documents(spark, list(enumerate(odd))).withColumn("score", F.lit("x")), learned).collect()}
    assert [rows[i].lang_pred for i in range(6)] == ["und", "und", "und", "de", "en", "en"]
    assert [rows[i].score for i in range(3)] == [0, 0, 0] and all(0.5 <= rows[i].score <= 1 for i in range(3, 7))
    assert (rows[6].lang_pred, rows[6].certain) == ("de", False)
    nothing = languages.learn_languages(spark.createDataFrame([], COLUMNS))
    assert {r.lang_pred for r in languages.with_language(documents(spark, {1: "text"}), nothing).collect()} == {"und"}
    assert languages.with_language(spark.createDataFrame([], COLUMNS), learned).count() == 0
