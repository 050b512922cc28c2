"""Column expressions on hand-written rows, including odd ones.

Every input line here is made up for the tests; none comes from a real feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from enrichkit.functions import text, time as tfn


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


def test_split_keeps_empty_fields(spark):
    assert one(spark, text.split_fields, "a,,b,") == ["a", "", "b", ""]
    assert one(spark, text.split_fields, "") == [""]


def test_csv_fields_honour_quotes(spark):
    assert one(spark, text.split_fields, '1,"x, y"') == ["1", '"x', ' y"']
    assert one(spark, text.csv_fields, '1,"x, y"') == ["1", "x, y"]
    assert one(spark, text.csv_fields, 'a,,"q""r",') == ["a", "", 'q"r', ""]
    assert one(spark, text.csv_fields, "") == [""]


def test_csv_fields_long_field_is_linear(spark):
    long_value = "k=v;" * 20000
    assert one(spark, text.csv_fields, f'a,"{long_value}",b') == ["a", long_value, "b"]


def test_run_extraction(spark):
    runs = one(spark, lambda c: text.extract_runs(c, text.FIELD_RUN_PATTERN), "7,NZ,New Zealand,en_nz,NZD")
    assert runs == ["7", "NZ", "New", "Zealand", "en_nz", "NZD"]
    def spaced(c):
        return text.extract_runs(c, text.FIELD_RUN_SPACED_PATTERN)

    assert one(spark, spaced, "5,Acme #2,Ad network,FR") == ["5", "Acme #2", "Ad network", "FR"]
    assert one(spark, spaced, "5,,Agency,FR") == ["5", "Agency", "FR"]
    assert one(spark, spaced, "") == []


def test_words(spark):
    assert one(spark, text.words, "It's it's café 4x") == ["It's", "it's", "caf", "x"]
    assert one(spark, text.words, "\t  ") == []


def test_strip_non_ascii_and_join(spark):
    assert one(spark, text.strip_non_ascii, "Côte d'Ivoire") == "Cte d'Ivoire"
    assert one(spark, text.join_items, [], "v array<string>") == ""
    assert one(spark, text.join_items, ["", "eng"], "v array<string>") == ",eng"
    assert one(spark, text.join_items, None, "v array<string>") is None


def test_pad_id_never_cuts(spark):
    assert one(spark, text.pad_id, 7, "v bigint") == "007"
    assert one(spark, text.pad_id, 1234, "v bigint") == "1234"


def test_decimal_long(spark):
    assert one(spark, text.to_decimal_long, "007") == 7
    assert one(spark, text.to_decimal_long, "ID") is None
    assert one(spark, text.to_decimal_long, "12.0") is None
    assert one(spark, text.to_decimal_long, "99999999999999999999") is None
    assert one(spark, lambda c: text.to_decimal_long(c, allow_sign=True), "-5") == -5
    assert one(spark, lambda c: text.to_decimal_long(c, trim=True), " 42") == 42
    assert one(spark, text.to_decimal_long, " 42") is None


def test_glob():
    rx = text.glob_to_regex("/a/dt=1/*/x-*.csv")
    import re
    assert re.match(rx, "/a/dt=1/collector-00/x-7.csv")
    assert not re.match(rx, "/a/dt=1/c/d/x-7.csv")
    assert text.glob_prefix("/a/dt=1/*/x-*.csv") == "/a/dt=1/"


def test_event_time_is_strict(spark):
    good = one(spark, tfn.parse_event_time, "2026-12-01T06:13:45.566324")
    assert good == dt.datetime(2026, 12, 1, 6, 13, 45, 566324)
    for bad in ["2026-12-01 06:13:45.566324", "2026-02-30T06:13:45.000000", "", "Time",
                "2026-12-01T06:13:45.5"]:
        assert one(spark, tfn.parse_event_time, bad) is None


def test_window_edges(spark):
    rows = [("1970-01-01T00:00:14.999999",), ("1970-01-01T00:00:15.000000",), ("",)]
    df = spark.createDataFrame(rows, "v string").select(tfn.parse_event_time("v").alias("t"))
    out = df.select(tfn.window_start("t").alias("s"), tfn.window_end("t").alias("e")).collect()
    assert out[0]["s"] == dt.datetime(1970, 1, 1, 0, 0, 0)
    assert out[1]["s"] == dt.datetime(1970, 1, 1, 0, 0, 15)
    assert out[1]["e"] == dt.datetime(1970, 1, 1, 0, 0, 30)
    assert out[2]["s"] is None and out[2]["e"] is None


def test_quote_aware_split_loses_no_text(spark):
    # Expected fields are written by hand.
    cases = {'a,"b,c",d': ["a", '"b,c"', "d"], 'a,"cut off, he': ["a", '"cut off, he'], 'x,a"b,c': ["x", 'a"b,c'],
             ",,": ["", "", ""], "": [""], 'a"b"c,d': ['a"b"c', "d"]}
    df = spark.createDataFrame([(line,) for line in cases], "line string")
    found = {r["line"]: r["raw"] for r in df.select("line", text.csv_raw_fields("line").alias("raw")).collect()}
    assert found == cases
    assert all(",".join(fields) == line for line, fields in found.items())
