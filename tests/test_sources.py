"""Sources over real files: raw text with its file path, globs, CSV with quotes,
JSON documents with a quarantine, and the quote-aware enrichment option."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichkit.plans import enrichment
from enrichkit.sources import csv as csv_source
from enrichkit.sources.documents import invalid_documents, parse_json_lines
from enrichkit.sources.landing import filter_glob, read_table, scan_lines
from tests.conftest import spark_rows


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_scan_lines_and_glob(spark, scratch_dir):
    write(f"{scratch_dir}/dt=1/c-0/a.csv", "x,1\n\ny,2\n")
    write(f"{scratch_dir}/dt=1/c-1/b.csv", "z,3\n")
    write(f"{scratch_dir}/dt=2/c-0/a.csv", "w,4\n")
    lines = scan_lines(spark, f"{scratch_dir}/dt=1/*/*.csv")
    assert sorted(r["line"] for r in lines.collect()) == ["", "x,1", "y,2", "z,3"]
    everything = scan_lines(spark, f"{scratch_dir}/*/*/*.csv")
    paths = everything.select(F.regexp_replace("file_path", "^file:", "").alias("file_path"), "line")
    picked = filter_glob(paths, f"{scratch_dir}/dt=1/c-0/*.csv")
    assert sorted(r["line"] for r in picked.collect()) == ["", "x,1", "y,2"]


def test_text_files_are_numbered_across_blocks(spark, scratch_dir):
    lines = [f"line {n}" if n % 5 else "" for n in range(3000)]
    write(f"{scratch_dir}/in/name=x%2Fy/a.txt", "\n".join(lines) + "\n")
    write(f"{scratch_dir}/in/name=z/b.txt", "carriage\rreturn, é\nno end")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = scan_lines(spark, f"{scratch_dir}/in", path_column="name").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {(r["file_path"], r["line_no"]): r["line"] for r in rows}
    assert len(rows) == len(found) == 3002
    assert [found["x/y", n + 1] for n in range(3000)] == lines
    assert (found["z", 1], found["z", 2]) == ("carriage\rreturn, é", "no end")


def test_jobs_read_text_files(spark, data_root, scratch_dir):
    """The enrichment gives the same rows from text files as from the line tables."""
    tables = {name: read_table(spark, os.path.join(data_root, "sf0.001"), name)
              for name in ("impression_lines", "country_lines", "advertiser_lines")}
    # One arrival for all files, so that both listings order them alike.
    tables = {name: df.withColumn("arrived_at", F.lit(0).cast("timestamp")) for name, df in tables.items()}
    scanned = {}
    for name, df in tables.items():
        (df.repartition("file_path").sortWithinPartitions("file_path", "line_no")
         .select("file_path", "line").write.partitionBy("file_path").text(f"{scratch_dir}/{name}"))
        scanned[name] = scan_lines(spark, f"{scratch_dir}/{name}", "file_path").withColumn(
            "arrived_at", F.lit(0).cast("timestamp"))
    assert spark_rows(enrichment.enrich_impressions(*scanned.values())) == \
        spark_rows(enrichment.enrich_impressions(*tables.values()))


def test_json_object_check(spark):
    cases = {'{"alpha2":"A"}': True, ' \t{"alpha2":"A"} ': True, '{"alpha2":"A"} x': False,
             '{"alpha2":"A"} {"alpha2":"B"}': False, '{"alpha2":"A"}, {"alpha2":"B"}': False,
             '{"alpha2":"A","currencies":"EUR"}': True, '["a"]': False, '"a"': False, "5": False, "": False, "{": False}
    df = spark.createDataFrame([(line,) for line in cases], "line string")
    found = {r["line"]: r for r in parse_json_lines(df, keep=["line"]).collect()}
    assert {line: r["json_valid"] for line, r in found.items()} == cases
    assert found['{"alpha2":"A","currencies":"EUR"}']["alpha2"] == "A"


def test_scan_csv_keeps_quotes_and_codes(spark, scratch_dir):
    # Made-up rows: a quoted name with a comma and a country code that reads like a null.
    write(f"{scratch_dir}/c/country.csv", 'alpha2,name\r\nNA,"Land, The"\r\nZZ,\r\n')
    schema = T.StructType([T.StructField("alpha2", T.StringType()), T.StructField("name", T.StringType())])
    rows = sorted(tuple(r) for r in csv_source.scan_csv(spark, f"{scratch_dir}/c", schema).collect())
    assert rows == [("NA", "Land, The"), ("ZZ", "")]


def test_parse_csv_lines_width(spark):
    df = spark.createDataFrame([('1,"x, y"',), ("1,2,3",), ("",)], "line string")
    out = csv_source.parse_csv_lines(df, ["a", "b"]).collect()
    by_line = {(r["a"], r["b"]): r["reason"] for r in out}
    assert by_line[("1", "x, y")] is None
    assert by_line[("1", "2")] == "field_count"
    assert by_line[("", None)] == "field_count"


def test_json_documents_quarantine(spark):
    lines = spark.createDataFrame(
        [(1, '{"alpha2":"AA","currencies":["","X"],"emoji":""}'), (2, '{"alpha2":"BB", "curr'), (3, "[1,2]")],
        "line_no int, line string")
    parsed = {r["line_no"]: r for r in parse_json_lines(lines).collect()}
    assert parsed[1]["json_valid"] and parsed[1]["emoji"] == "" and parsed[1]["currencies"] == ["", "X"]
    assert parsed[1]["alpha3"] is None
    assert not parsed[2]["json_valid"] and not parsed[3]["json_valid"]
    assert invalid_documents(lines).count() == 2


def test_enrichment_csv_parser_keeps_fields_after_browser(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    imp = read_table(spark, base, "impression_lines")
    split = enrichment.named_impressions(imp)
    quoted = enrichment.named_impressions(imp, parser="csv")
    assert quoted.where(F.col("impression_browser").contains(",")).count() > 0
    assert split.where(F.col("impression_browser").startswith('"')).count() > 0
    with pytest.raises(ValueError):
        enrichment.named_impressions(imp, parser="regex")


def test_scan_json_lines_matches_python_json(spark, data_root):
    import json
    from enrichkit import queries as q
    base = os.path.join(data_root, "odd")
    got = {(r["file_path"], r["line_no"]): r for r in q.scan_json_lines(spark, base).collect()}
    raw = read_table(spark, base, "country_docs").collect()
    assert len(got) == len(raw)
    for row in raw:
        try:
            doc = json.loads(row["line"])
            valid = isinstance(doc, dict)
        except ValueError:
            valid = False
        out = got[(row["file_path"], row["line_no"])]
        assert out["json_valid"] == valid, row["line"]
        if valid:
            assert out["alpha2"] == doc.get("alpha2")
            assert out["emoji"] == doc.get("emoji")
            assert out["currencies"] == doc.get("currencies")
