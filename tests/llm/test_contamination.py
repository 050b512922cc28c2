"""Benchmark passages against a search at every position."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import given
from hypothesis import strategies as st

from enrichkit.llm import contamination as ct

WORDS = st.lists(st.sampled_from("abc"), max_size=30).map(" ".join)


@given(st.lists(WORDS, max_size=4), WORDS)
def test_matches_search_at_every_position(items, text):
    benchmark = ct.Benchmark(list(enumerate(items)), window=5)
    words, hit, found = text.split(), set(), set()
    for item, content in enumerate(map(str.split, items)):
        length = min(5, len(content))
        for at in range(len(content) - length + 1 if content else 0):
            for k in range(len(words) - length + 1):
                if words[k:k + length] == content[at:at + length]:
                    hit.update(range(k, k + length))
                    found.add(item)
    stretches, items_found = benchmark.occurrences(ct.words_of(text))
    assert {k for start, end in stretches for k in range(start, end)} == hit
    assert items_found == found


def test_rows(spark):
    passage = " ".join(f"p{k}" for k in range(20))
    benchmark = spark.createDataFrame([("b", passage), ("a", "Short one!"), ("n", None), ("e", "?")], "item_id string, text string")
    texts = [f"x {passage.upper()} y", "one short; SHORT, one", passage.replace("p9", "q9"), None, "", "w " * 400 + passage,
             "w " * 100_000 + passage]
    df = spark.createDataFrame([(n, text, "clash") for n, text in enumerate(texts)], "id int, text string, items string")
    found = {row.id: row for row in ct.find_contamination(df, benchmark).collect()}
    assert [found[n].n_hit for n in range(7)] == [20, 2, 0, 0, 0, 20, 20]
    assert [found[n].contaminated for n in range(7)] == [True, True, False, False, False, False, False]
    assert found[0]["items"] == ["b"] and found[1]["items"] == ["a"] and found[3].n_words == 0
    assert ct.find_contamination(df, benchmark.limit(0)).where("n_hit > 0").count() == 0
    assert ct.find_contamination(df.limit(0), benchmark).count() == 0
