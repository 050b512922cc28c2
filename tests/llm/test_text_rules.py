"""Counts against plain counting, and the bands on prose, repeats and noise."""

from __future__ import annotations

import base64
import random
import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from enrichkit.llm.queries import document_text_rules
from enrichkit.llm.text_rules import apply_text_rules, measure_strictness, repeated_lines, repeated_words


@given(st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12))
def test_repeated_words(words):
    runs = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    counts = Counter(runs)
    assert repeated_words(words) == len({k + j for k, run in enumerate(runs) if counts[run] > 1 for j in range(3)})


def test_repeated_lines():
    assert repeated_lines("a\n \na\n\nb\na \na") == 2


def test_tables_are_no_prose(spark):
    # Made-up rows of a table: few runs of words repeat, but the form does.
    rng = random.Random(2)
    table = "\n".join(f"| item{rng.randrange(10**4)} | {rng.randrange(10**4)}% | ${rng.randrange(10**4)} |" for _ in range(60))
    row = apply_text_rules(spark.createDataFrame([(table,)], "text string")).first()
    assert not row.base_failed and not row.kept


def test_verdicts(spark):
    rng = random.Random(1)
    vocabulary = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(600)]
    prose = " ".join(rng.choices(vocabulary, k=2000))
    noise = " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(400))
    numbered = " ".join(f"{word} row of the same old table of rows" for word in vocabulary)
    texts = [prose, noise, prose + " " + noise, numbered, "few words", None, "", "same words again " * 60]
    df = spark.createDataFrame([(n, text, 1) for n, text in enumerate(texts)], "id int, text string, Kept int")
    found = {row.id: row for row in apply_text_rules(df).collect()}
    assert [found[n].kept for n in range(8)] == [True] + [False] * 7
    assert [found[n].base_failed for n in range(3)] == [False] * 3
    assert found[4].base_failed and found[5].n_words == found[6].word_chars == 0
    assert found[0].word_chars == len(re.sub(r"\s", "", prose))
    assert apply_text_rules(df.limit(0)).count() == 0


def test_limits_fitted_to_good_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labelled = docs.join(spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id")
    strictness = measure_strictness(labelled.where("quality = 1 AND doc_id % 2 = 0"))
    held_out = apply_text_rules(labelled.where("doc_id % 2 = 1"), keep=["quality"], strictness=strictness)
    passed = {row.quality: row.kept for row in held_out.where("NOT base_failed").groupBy("quality").agg(
        F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert passed[1] > 0.98 and passed[0] < 0.2
    assert measure_strictness(docs.limit(0)) == 1
    assert measure_strictness(spark.createDataFrame([(None,), ("",)], "text string")) == 1


def test_every_good_document_counts(spark, tmp_path):
    # Made-up texts: prose, and tables that only limits fitted to tables let through.
    rng = random.Random(3)
    prose = " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(60))
    table = "\n".join(f"| item{rng.randrange(10**4)} | {rng.randrange(10**4)}% | ${rng.randrange(10**4)} |" for _ in range(60))
    # 2% of the good documents are tables; they come last when the ids are ordered by their hashes.
    ids = spark.range(20_400).orderBy(F.xxhash64("id")).toPandas()["id"].tolist()
    docs = [(doc_id, table if at >= 20_000 else prose) for at, doc_id in enumerate(ids)] + [(-1, table), (-2, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, 1) for doc_id in ids] + [(-1, 0), (-2, 1), (None, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert document_text_rules(spark, str(tmp_path)).where("kept").count() == 20_401


def test_technical_writing_stays(spark):
    # A made-up note on commands: many symbols, but whole sentences.
    text = """Start the job with $JOB_HOME/bin/start & wait until its log says *ready*. Paths may hold blanks, so quote
    them. To keep only failed lines, run grep ERROR app.log | sort | uniq -c > errors.txt and open the file afterwards.
    Sizes above 80% of $MAX_HEAP slow everything down; lower the batch size first, then look at *spill* in the report.
    Never write a > b in a template without escaping: use &lt; and &gt; there. Headings begin with # and a blank."""
    row = apply_text_rules(spark.createDataFrame([(text,)], "text string")).first()
    assert row.n_symbols > 0.1 * row.n_words and row.kept
