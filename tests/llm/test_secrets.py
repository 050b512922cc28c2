"""Credentials by form, and weak parts only beside what complements them."""

from __future__ import annotations

from enrichkit.llm.secrets import find_secrets

# Made-up credentials for the tests; none of them is or was in use.
ACCESS = "AKIA" + "MADEUPFORTEST0000"
KEY = "aB3" + "xY7zQ9" * 6 + "k"


def kinds(spark, texts):
    df = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "id int, text string")
    return {row.id: [(s.kind, texts[row.id][s.start:s.end]) for s in row.secrets] for row in find_secrets(df).collect()}


def test_plain_secrets(spark):
    found = kinds(spark, ['é PassWord = "hunter22" token:abc', f"id {ACCESS}", "x" + "0f" * 12, "0f" * 11, "", None])
    assert found[0] == [("assign", 'PassWord = "hunter22')]
    assert found[1] == [("access", ACCESS)]
    assert found[2] == [("hex", "0f" * 12)]
    assert found[3] == found[4] == found[5] == []


def test_weak_parts_need_a_complement(spark):
    far = "word " * 100
    found = kinds(spark, [f"{KEY}", f"{ACCESS}\n{KEY}", f"{ACCESS} {far} {KEY}", f"user=maria\nkey {KEY}\nhttps://db.test:99",
                          "user=maria https://db.test", f"{ACCESS}" + "\n" * 6 + KEY])
    assert found[0] == [] and found[4] == []
    assert found[1] == [("access", ACCESS), ("key", KEY)]
    assert found[2] == [("access", ACCESS)] == found[5]
    assert found[3] == [("identity", "user=maria"), ("key", KEY), ("endpoint", "https://db.test:99")]


def test_a_partner_that_overlaps_others(spark):
    # The made-up token holds a hex run that ends far from the user's name; the token itself ends beside it.
    found = kinds(spark, [f"token={'f' * 30}{'z' * 400} user=maria", f"user=maria {'w ' * 80}token={'z' * 200}{'f' * 30}"])
    assert [("identity", "user=maria") in parts for parts in found.values()] == [True, True]


def test_long_keys_but_no_encoded_files(spark):
    long = KEY * 5  # made up, like the others
    found = kinds(spark, [f"user=maria\nkey {long}", f"user=maria\n" + f"{long}\n" * 6, f"user=maria data:image/png;base64,{long}"])
    assert found[0] == [("identity", "user=maria"), ("key", long)]
    assert found[1] == found[2] == []


def test_long_text_and_no_rows(spark):
    assert len(kinds(spark, [f"password=abcdefgh {'filler ' * 9} " * 20_000])[0]) == 20_000
    assert find_secrets(spark.createDataFrame([], "text string, secrets int")).columns == ["text", "secrets"]
