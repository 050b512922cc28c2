"""Token counts equal those of texts encoded whole."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from enrichkit.llm import token_counts

TOKENIZERS = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")]
# Made-up texts of characters at which tokenizers split, and a special token spelled out.
PARTS = st.lists(st.sampled_from(["a", "word", "'s", "'", "7", "12", " ", "  ", "\n", "\t", "\r\n", "\x1c", "\x85", "\xa0", " ",
                                  "é", "日本", "ы", "́", "🙂", ".", "--", "<|endoftext|>", "<|endoftext|", "\x00"]), max_size=60)


@pytest.mark.parametrize("path", TOKENIZERS)
def test_parts_add_up(path):
    tokenizer = token_counts.tokenizer(path)

    @settings(max_examples=500, deadline=None)
    @given(PARTS, st.integers(1, 9))
    def check(parts, size):
        text = "".join(parts)
        found = [part for piece in token_counts.pieces(text, size) for part in token_counts._SAFE.split(piece)]
        assert "".join(found) == text
        whole = tokenizer.encode(text, add_special_tokens=False)
        assert sum(len(tokenizer.encode(part, add_special_tokens=False)) for part in found) == len(whole.ids)
    check()


@given(st.lists(st.integers(0, 50), max_size=60), st.integers(1, 200))
def test_batches_are_balanced(sizes, most):
    batches = [sizes[batch] for batch in token_counts.balanced(sizes, most)]
    assert sum(batches, []) == sizes
    assert all(sum(batch) < most + 2 * max(sizes) for batch in batches)


def test_parts_are_forgotten_when_too_many(monkeypatch):
    monkeypatch.setattr(token_counts, "KNOWN_CHARS", 20)
    counts, tokenizer = token_counts.PartCounts(), token_counts.tokenizer(TOKENIZERS[0])
    for words in (["several", " words"], [" more", " words", " still"], ["several", " others"]):
        counts.learn(words, tokenizer)
        assert all(word in counts for word in words) and len(counts) < 5


def test_counts_of_odd_texts(spark):
    # A very long text, one without white space, null, empty, repeated rows, and a column named as a result.
    texts = ["some words and 12 numbers\n" * 40_000, "x" * 300_000, None, "", "<|endoftext|>", "twice", "twice"]
    docs = spark.createDataFrame(list(enumerate(texts)), "N_TOKENS long, text string")
    tokenizer = token_counts.tokenizer(TOKENIZERS[0])
    found = token_counts.count_tokens(docs, TOKENIZERS[0]).collect()
    wanted = sorted((len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False))) for text in texts)
    assert sorted((row.n_bytes, row.n_tokens) for row in found) == wanted
    assert token_counts.count_tokens(docs.limit(0), TOKENIZERS[0]).count() == 0
