"""Token files: boundaries, and ids equal to those of whole texts encoded directly."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from enrichkit.llm import token_files as tf
from enrichkit.session import checkpoint_dir

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@given(st.lists(st.integers(0, 5000), max_size=700))
def test_elias_fano_reads_back(steps):
    values = np.cumsum(np.array(steps, np.int64))
    encoded = tf.EliasFano.encode(values)
    assert encoded.decode().tolist() == values.tolist()
    assert [encoded.select(k) for k in range(0, len(values), 97)] == values[::97].tolist()


def test_boundaries_take_little_space():
    values = np.cumsum(np.full(10_000, 600))
    encoded = tf.EliasFano.encode(values)
    assert 8 * (len(encoded.low) + len(encoded.high) + 4 * len(encoded.samples)) < 12.5 * len(values)


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
@given(st.lists(st.text("aBzZ'sé.,!<|>7 \u0130\u030c\n") | st.sampled_from(["<|endoftext|>", "We'LL", "Stop", "J\u030c"])))
@settings(deadline=None)
def test_ids_equal_those_of_the_whole_text(pieces):
    text = "".join(pieces)
    ids = np.frombuffer(tf.word_encoder(TOKENIZER).encode([text])[0], "u2").tolist()
    assert ids == tf.word_encoder(TOKENIZER).known.tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_words_with_punctuation_are_not_encoded_anew():
    words = tf.word_encoder(TOKENIZER).known
    words.clear()
    assert words.separable and words[b"Harbour,"] == words[b"harbour"] + words[b","]
    assert len(words) == 3


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_round_trip(spark, tmp_path):
    texts = [None, "", "  ", "Don't stop, it's 2024!", "naïve café x\x1cy <|endoftext|> a", "wörd " * 3000, "Don't stop"]
    rows = [(n * 7 % 5, text) for n, text in enumerate(texts)]  # repeated keys
    path = f"{checkpoint_dir(spark)}/{tmp_path.name}"
    tf.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), path, TOKENIZER, end_id=2)
    found = tf.read_documents(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    wanted = sorted((key, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]) for key, text in rows)
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in found]
    assert sorted((row.doc_id, i) for row, i in zip(found, ids)) == wanted
    assert [row.doc_id for row in found] == sorted(key for key, _ in rows)
    assert [row.start for row in found] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    segment = spark.read.parquet(path).orderBy("part").first()
    assert tf.read_document(segment.data, 0).tolist() == ids[0]


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_empty_table(spark, tmp_path):
    path = f"{checkpoint_dir(spark)}/{tmp_path.name}"
    tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, TOKENIZER, end_id=2)
    assert tf.read_documents(spark, path).count() == 0
