"""Languages: held-out accuracy, odd texts, and n-gram counts in pieces."""

from __future__ import annotations

import os

from enrichkit.llm import language
from enrichkit.llm.queries import document_languages


def test_held_out_accuracy(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, base).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.97 * len(rows) > 100


def test_odd_texts(spark):
    known = [("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "de"), ("x", None)]
    profiles = language.learn_profiles(spark.createDataFrame(known, "text string, lang string"))
    assert set(profiles) == {"en", "de"}
    texts = [None, "", "12 !?", "THE DOG", "und der", "the cat " * 200_000, "the cat", "the cat"]
    df = spark.createDataFrame([(n, text, "clash") for n, text in enumerate(texts)], "id int, text string, Score string")
    found = {row.id: row for row in language.identify_language(df, profiles).collect()}
    assert [found[n].lang_pred for n in range(8)] == ["und", "und", "und", "en", "de", "en", "en", "en"]
    assert all(0 <= row.score <= 1 for row in found.values()) and found[0].score == 0
    assert [row.lang_pred for row in language.identify_language(df, {}).collect()] == ["und"] * 8
    assert language.learn_profiles(df.limit(0).withColumnRenamed("Score", "lang")) == {}


def test_counts_do_not_depend_on_pieces(monkeypatch):
    text = "Über den Wolken, 3x under the bridge. " * 7
    whole = [part.tolist() for part in language.count_ngrams(text)]
    monkeypatch.setattr(language, "PIECE_CHARS", 10)
    assert [part.tolist() for part in language.count_ngrams(text)] == whole
