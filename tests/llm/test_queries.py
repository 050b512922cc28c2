"""Queries over the documents table move the texts themselves, not only their sizes."""

from __future__ import annotations

from enrichkit.llm import mixture, queries, size_shards


def test_texts_are_mixed_and_sharded(spark, scratch_dir, monkeypatch):
    docs = spark.range(20).selectExpr("id AS doc_id", "repeat('some words ', int(id)) AS text", "'a' AS source")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    returned = []

    def watched(function):
        def run(*args, **options):
            returned.append(function(*args, **options))
            return returned[-1]
        return run

    monkeypatch.setattr(mixture, "mix_sources", watched(mixture.mix_sources))
    monkeypatch.setattr(size_shards, "shard_by_size", watched(size_shards.shard_by_size))
    assert {row.doc_id: row.taken for row in queries.document_mixture(spark, scratch_dir).collect()}[19] == 38
    assert queries.document_shards(spark, scratch_dir).count() == 20
    mixed, sharded = returned
    assert mixed.where("part IS NOT NULL").count() > 0
    assert "text" in sharded.columns
