"""Property tests: the column expressions agree with plain Python on generated
inputs (made up by hypothesis), each sample evaluated in one Spark job."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from enrichkit.functions import text, time as tfn

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

# Lines mixing the characters that matter to the parsers, plus arbitrary Unicode.
alphabet = st.sampled_from(list("ab Z9_'#,;|\"-&\t") + ["é", "ü", "中", " "]) | st.characters(
    blacklist_categories=("Cs",), blacklist_characters="\n\r")
lines = st.lists(st.text(alphabet, max_size=40), min_size=1, max_size=60)


def evaluate(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, {schema}")
    return [r["r"] for r in df.select("i", expr(F.col("v")).alias("r")).orderBy("i").collect()]


@SETTINGS
@given(values=lines)
def test_split_words_runs_ascii(spark, values):
    assert evaluate(spark, values, text.split_fields) == [v.split(",") for v in values]
    assert evaluate(spark, values, text.words) == [re.findall(r"[A-Za-z']+", v) for v in values]
    spaced = re.compile(r"[0-9A-Za-z #_']+")
    assert evaluate(spark, values, lambda c: text.extract_runs(c, text.FIELD_RUN_SPACED_PATTERN)) == [
        spaced.findall(v) for v in values]
    assert evaluate(spark, values, text.strip_non_ascii) == [
        "".join(ch for ch in v if ord(ch) < 128) for v in values]
    assert evaluate(spark, values, text.first_field) == [v.split(",", 1)[0] for v in values]


@SETTINGS
@given(records=st.lists(st.lists(st.text(alphabet, max_size=15), min_size=1, max_size=8), min_size=1, max_size=40))
def test_csv_fields_invert_a_csv_writer(spark, records):
    rendered = []
    for fields in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        rendered.append(buf.getvalue())
    got = evaluate(spark, rendered, text.csv_fields)
    expected = [next(csv.reader([line])) if line else [""] for line in rendered]
    assert got == expected


@SETTINGS
@given(numbers=st.lists(st.integers(min_value=0, max_value=10**7), min_size=1, max_size=40))
def test_pad_id(spark, numbers):
    assert evaluate(spark, numbers, text.pad_id, "v bigint") == ["%03d" % n for n in numbers]


@SETTINGS
@given(stamps=st.lists(st.datetimes(min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2100, 1, 1)),
                       min_size=1, max_size=40))
def test_event_time_and_windows(spark, stamps):
    texts = [s.strftime("%Y-%m-%dT%H:%M:%S.%f") for s in stamps]
    parsed = evaluate(spark, texts, tfn.parse_event_time)
    assert parsed == stamps
    starts = evaluate(spark, texts, lambda c: tfn.window_start(tfn.parse_event_time(c)))
    epoch = dt.datetime(1970, 1, 1)
    for s, w in zip(stamps, starts):
        micros = (s - epoch) // dt.timedelta(microseconds=1)
        assert w == epoch + dt.timedelta(microseconds=micros - micros % 15_000_000)


@SETTINGS
@given(values=st.lists(st.one_of(st.integers(min_value=-10**20, max_value=10**20).map(str),
                                 st.text(st.sampled_from(list("0123456789 +-.e")), max_size=22)),
                       min_size=1, max_size=40))
def test_decimal_long(spark, values):
    def expected(v):
        if re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63:
            return int(v)
        return None
    assert evaluate(spark, values, lambda c: text.to_decimal_long(c, allow_sign=True)) == [expected(v) for v in values]


@SETTINGS
@given(files=st.dictionaries(st.text(st.sampled_from(list("ab/-_.0Z")), min_size=1, max_size=8),
                             st.sets(st.integers(min_value=1, max_value=5000), min_size=1, max_size=60),
                             min_size=1, max_size=6),
       block=st.integers(min_value=1, max_value=50))
def test_row_ordinal_matches_a_sort(spark, files, block):
    from enrichkit.operators.ordinals import row_ordinal
    rows = [(f, n) for f, lines in files.items() for n in lines]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint").repartition(3)
    got = sorted((r["ordinal"], r["file_path"], r["line_no"])
                 for r in row_ordinal(df, block_lines=block).collect())
    ordered = sorted(rows, key=lambda r: (r[0].encode("utf-8"), r[1]))
    assert got == [(i, f, n) for i, (f, n) in enumerate(ordered)]


@SETTINGS
@given(fact_keys=st.lists(st.one_of(st.none(), st.sampled_from(["hot", "a", "b", "007", "7", ""])),
                          min_size=1, max_size=80),
       dim=st.dictionaries(st.sampled_from(["hot", "a", "7", "", "x"]), st.one_of(st.none(), st.text(max_size=4)),
                           max_size=5))
def test_lookup_matches_a_dictionary(spark, fact_keys, dim):
    from enrichkit.operators.lookups import lookup
    facts = spark.createDataFrame([(i, k) for i, k in enumerate(fact_keys)], "i int, k string")
    dims = spark.createDataFrame(list(dim.items()), "dk string, name string")
    expected = sorted((i, k, (k if k in dim else ""), (dim[k] if k in dim else ""))
                      for i, k in enumerate(fact_keys))
    for kwargs in ({"broadcast": True}, {"max_broadcast_rows": -1, "hot_rows": 2}):
        out = lookup(facts, dims, "k", "dk", on_miss="default", **kwargs)
        got = sorted(tuple(r) for r in out.collect())
        assert got == expected
