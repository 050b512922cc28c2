"""Stages of the corpus preparation on tables that lack something."""

from __future__ import annotations

import corpus_pipeline


def test_documents_stay_when_no_language_is_labelled(spark):
    rows = [(1, "Plain words.", None, "a", 12), (2, "12 + 3", None, "a", 6), (3, None, None, "a", 0), (4, "Ещё слова", None, "b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert sorted(row.doc_id for row in kept.collect()) == [1, 4]


def test_whole_run_on_odd_and_empty_documents(spark, scratch_dir):
    # Made-up documents: five plain ones, an edited copy, a benchmark item, and rows that lack something.
    plain = [" ".join(f"w{k}x{n}" for n in range(60)) for k in range(5)]
    item = " ".join(f"item{n}" for n in range(20))
    texts = [*plain, plain[0].upper(), item, None, "", "12 + 3"]
    rows = [(k, text, "en" if k % 2 else None, "a" if k % 3 else None, len(text or "")) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, table in (("odd", docs), ("empty", docs.limit(0))):
        table.write.parquet(f"{scratch_dir}/{name}/documents.parquet")
        spark.createDataFrame([("i", item)], "item_id string, text string").write.parquet(
            f"{scratch_dir}/{name}/benchmark.parquet")
    found = corpus_pipeline.run(spark, f"{scratch_dir}/odd").collect()
    assert found and {row.doc_id for row in found} <= set(range(5))
    assert len({(row.shard, row.slot) for row in found}) == len(found)
    assert corpus_pipeline.run(spark, f"{scratch_dir}/empty").count() == 0
