"""Mixture: targets, whole blocks, text kept in order, and repeatable draws."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pytest

from enrichkit.llm import mixture


def test_targets():
    assert mixture.targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert mixture.targets([10, 1000, 1000], [3, 1, 1]) == [30, 990, 990]
    assert mixture.targets([0, 0], [1, 2]) == [0, 0] and mixture.targets([], []) == []


def test_every_number_comes_once():
    rng = np.random.default_rng(0)
    for count in (1, 2, 12, 97):
        a, b = mixture.permutation(count, rng)
        assert sorted((a * i + b) % count for i in range(count)) == list(range(count))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, " ".join(f"{n}.{k}" for k in range(n * 37 % 900)) + "\n", "ab"[n % 3 == 0]) for n in range(400)]
    rows += [(400, None, "a"), (401, " \t ", None), (402, " two\vwords ", None), (402, " two\vwords ", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_mix(docs):
    rows = mixture.mix_sources(docs).collect()
    texts = {row.doc_id: row.text or "" for row in docs.collect()}
    taken, target = defaultdict(int), {}
    slots = defaultdict(int)
    for row in rows:
        doc = row["row"]
        assert row.size == len(re.findall(mixture.WORD, texts[doc.doc_id]))
        target[doc.source] = row.target
        if row.shard is not None:
            assert row.part in texts[doc.doc_id] and row.words == len(re.findall(mixture.WORD, row.part))
            taken[doc.source] += row.words
            slots[row.shard, row.slot] += row.words
    assert {row["row"].doc_id for row in rows} == set(texts)
    assert max(slots.values()) == mixture.BLOCK_WORDS
    for source in "ab":
        assert abs(taken[source] - target[source]) <= 2 * mixture.BLOCK_WORDS
    assert taken[None] == 12 == target[None]  # three times its four words, its cap


def test_a_source_smaller_than_a_block_comes_near_its_target(spark):
    rows = [(n, f"{n}a b c d e", "small") for n in range(20)] + [(100 + n, "w " * 50, "large") for n in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # By weight, the small source should give a fifth of 250 words.
    found = mixture.mix_sources(df, weights=(4, 1)).where("shard IS NOT NULL").collect()
    taken = sum(row.words for row in found if row["row"].source == "small")
    assert {row.target for row in found if row["row"].source == "small"} == {50} and abs(taken - 50) <= 1


def test_a_very_long_text(spark):
    df = spark.createDataFrame([(1, "word " * 300_000, "a"), (2, "few words", "b")], "doc_id long, text string, source string")
    found = mixture.mix_sources(df, weights=(1,)).where("shard IS NOT NULL").collect()
    assert sum(row.words for row in found) == pytest.approx(300_002, abs=512)
    assert all(row.words == len(row.part.split()) for row in found)


def test_same_draws_on_any_partitioning(docs):
    def drawn(df):
        return sorted((str(r["row"].doc_id), r.shard or -1, r.slot or -1, r.words) for r in mixture.mix_sources(df, parts=False).collect())
    assert drawn(docs) == drawn(docs.repartition(7))
    assert drawn(docs.limit(0)) == []
