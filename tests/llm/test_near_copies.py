"""Near-copies against a comparison of all pairs, with a hot group and odd rows."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from enrichkit.llm import near_copies as nc


def make_texts() -> list[str]:
    """Originals, edited copies of each, and unrelated texts that share a long passage."""
    rng = random.Random(3)

    def words(n: int) -> list[str]:
        return [f"w{rng.randrange(5000)}" for _ in range(n)]

    common, texts = words(60), []
    for copies in (40, 5, 2, 1, 1):
        original = words(200)
        texts.append(" ".join(original))
        for _ in range(copies):
            edited = list(original)
            for at in rng.sample(range(190), 3):
                edited[at:at + 1] = rng.choice([[], ["new"], [edited[at], "more"]])
            texts.append(" ".join(edited).upper())
    return texts + [" ".join(words(50) + common + words(50)) for _ in range(60)]


def test_classes_match_all_pairs(spark):
    texts = make_texts()
    found = [set(nc.shingles(nc.word_hashes(text)).tolist()) for text in texts]
    parent = list(range(len(texts)))

    def top(k: int) -> int:
        return k if parent[k] == k else top(parent[k])

    for a, b in combinations(range(len(texts)), 2):
        if len(found[a] & found[b]) >= nc.SIMILARITY * len(found[a] | found[b]):
            parent[max(top(a), top(b))] = min(top(a), top(b))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in nc.near_copy_classes(df).collect()} == {k: top(k) for k in range(len(texts))}


def test_pairs_among_thousands_with_one_notice(spark):
    # Made-up texts, nearly all of each one common notice: only their own words tell near-copies.
    rng = random.Random(5)
    notice = [f"n{k}" for k in range(174)]

    def own(n: int) -> list[str]:
        return [f"w{rng.randrange(10**9)}" for _ in range(n)]

    texts = []
    for _ in range(100):
        shared = own(14)
        texts += [" ".join(notice + shared + own(16)) for _ in range(2)]
    texts += [" ".join(notice + own(30)) for _ in range(2800)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in nc.near_copy_classes(df).collect()}
    assert found == {k: k - k % 2 if k < 200 else k for k in range(3000)}


def test_alignment_is_about_order():
    a = np.arange(100, dtype=np.uint64)
    assert nc.aligned_similarity(a, a) == 1
    assert nc.aligned_similarity(a, np.roll(a, 50)) < 0.5
    assert nc.aligned_similarity(a, a[:80]) == 0.8


def test_one_row_of_each_class_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(4, text, "x"), (2, text + "!", "y"), (2, text + "!", "y"), (7, "other", None), (None, None, None), (9, "", "z"),
            (8, "?", None), (None, "lone", None), (5, "a b", "s"), (6, "a c", "s"), (3, "very long " * 50_000, "l")]
    df = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    kept = nc.keep_one_each(df)
    assert kept.columns == df.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "5", "6", "7", "8", "9", "None"]
    assert nc.keep_one_each(df.limit(0)).count() == 0
