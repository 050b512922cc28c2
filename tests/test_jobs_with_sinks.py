"""Jobs with their sinks: written outputs read back, appends add up, routing
rejects unknown destinations, strict joins fail.

Hand-built rows here are made up for the tests; the rest come from the sf0.001 tables."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests.conftest import spark_rows
from enrichkit import loads
from enrichkit.plans import compact, country_docs, dimensions, employees, enrichment, ingest, wordcount
from enrichkit.sinks import writers
from enrichkit.sources.landing import read_table


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def _table(stem: str) -> str:
    return f"{stem}_{uuid.uuid4().hex[:8]}"


def test_json_lines_omit_nulls_keep_empty(spark, scratch_dir):
    df = spark.createDataFrame([("a", None), ("", "x")], "p string, q string")
    writers.sink_json_lines(df, f"{scratch_dir}/j")
    docs = sorted((json.loads(r["value"]) for r in spark.read.text(f"{scratch_dir}/j").collect()), key=str)
    assert docs == sorted([{"p": "a"}, {"p": "", "q": "x"}], key=str)


def test_csv_quotes_commas(spark, scratch_dir):
    df = spark.createDataFrame([("a,b", 'say "hi"', "")], "x string, y string, z string")
    writers.sink_csv(df, f"{scratch_dir}/c")
    back = spark.read.csv(f"{scratch_dir}/c", quote='"', escape='"').collect()
    assert len(back[0]) == 3 and back[0][0] == "a,b" and back[0][1] == 'say "hi"'


def test_route_rejects_unknown_destination(spark):
    df = spark.createDataFrame([(1,)], "x int")
    with pytest.raises(ValueError):
        writers.sink_route(df, "bq")
    with pytest.raises(ValueError):
        writers.sink_route(df, "file")


def test_word_count_table_appends(spark, small):
    lines = read_table(spark, small, "text_lines")
    table = _table("word_counts")
    first = wordcount.word_count_table(lines, table=table)
    wordcount.word_count_table(lines, table=table)
    stored = spark.table(table)
    assert [f.dataType.simpleString() for f in stored.schema] == ["string", "bigint"]
    assert stored.count() == 2 * first.count()


def test_word_count_text_written(spark, small, scratch_dir):
    lines = read_table(spark, small, "text_lines")
    out = wordcount.word_count_text(lines, path=f"{scratch_dir}/wc")
    back = spark.read.text(f"{scratch_dir}/wc")
    assert back.count() == out.count()
    assert back.where(~F.col("value").rlike(r"^[A-Za-z']+: [0-9]+$")).count() == 0


def test_counts_sum_to_word_total(spark, small):
    lines = read_table(spark, small, "text_lines")
    total = wordcount.explode_words(lines).count()
    assert wordcount.word_counts(lines).agg(F.sum("count")).first()[0] == total


def test_country_load_routes_and_quarantines(spark, small, scratch_dir):
    lines = read_table(spark, small, "country_lines")
    dimensions.run_load_countries(lines, "file", path=f"{scratch_dir}/countries",
                                  quarantine_path=f"{scratch_dir}/bad")
    rows, bad = dimensions.load_countries(lines)
    assert spark.read.json(f"{scratch_dir}/countries").count() == rows.count()
    assert spark.read.json(f"{scratch_dir}/bad").count() == bad.count() > 0
    table = _table("countries")
    dimensions.run_load_countries(lines, "table", table=table)
    dimensions.run_load_countries(lines, "table", table=table)
    assert spark.table(table).count() == 2 * rows.count()
    assert spark.table(table).schema["CountryId"].dataType.simpleString() == "bigint"
    with pytest.raises(ValueError):
        dimensions.run_load_countries(lines, "warehouse")


def test_advertiser_load_typed_at_sink(spark, small):
    lines = read_table(spark, small, "advertiser_lines")
    table = _table("advertisers")
    dimensions.run_load_advertisers(lines, "table", table=table)
    assert spark.table(table).columns == ["AdvertiserId", "AdvertiserName", "AdvertiserType", "AdvertiserRegion"]


def test_windowed_ingest_sinks(spark, small, scratch_dir):
    lines = read_table(spark, small, "impression_lines")
    table = _table("windowed")
    out = ingest.run_ingest_impressions_windowed(lines, text_path=f"{scratch_dir}/t", table=table,
                                                 quarantine_path=f"{scratch_dir}/q")
    n = out.count()
    assert spark.read.json(f"{scratch_dir}/t").count() == n
    assert spark.table(table).count() == n
    q = spark.read.json(f"{scratch_dir}/q")
    assert q.count() == ingest.windowed_quarantine(lines).count()
    ingest.run_ingest_impressions_windowed(lines, table=table)
    assert spark.table(table).count() == 2 * n


def test_enrichment_taps_and_table(spark, small, scratch_dir):
    imp, ctry, adv = (read_table(spark, small, t) for t in ("impression_lines", "country_lines", "advertiser_lines"))
    table, taps = _table("enriched"), f"{scratch_dir}/taps"
    enrichment.run_enrich_impressions(imp, ctry, adv, output_dest="table", table=table, taps_path=taps)
    enriched = enrichment.enrich_impressions(imp, ctry, adv)
    assert spark_rows(spark.table(table)) == spark_rows(enriched)
    with_country = enrichment.attach_country(enrichment.named_impressions(imp), ctry)
    stages = {"impressions": enrichment.named_impressions(imp), "with_country": with_country, "enriched": enriched,
              "countries": enrichment.country_dimension(ctry), "advertisers": enrichment.advertiser_dimension(adv),
              "rejects": enrichment.impression_rejects(imp)}
    for name, rows in stages.items():
        written = spark.read.schema(rows.schema).json(f"{taps}/{name}")
        assert spark_rows(written) == spark_rows(rows), name
    counts = dict(map(tuple, enrichment.stage_row_counts(spark, taps).collect()))
    assert counts == {name: rows.count() for name, rows in stages.items()}


def test_stage_taps_take_little_space(spark, small, scratch_dir):
    rows = enrichment.named_impressions(read_table(spark, small, "impression_lines"))
    writers.sink_stage_tap(rows, scratch_dir, "impressions")
    lines = spark.read.text(f"{scratch_dir}/impressions")
    files = spark.read.format("binaryFile").load(f"{scratch_dir}/impressions").select("length")
    assert lines.count() == rows.count()
    assert files.agg(F.sum("length")).first()[0] < 0.2 * lines.agg(F.sum(F.octet_length("value"))).first()[0]


def test_outputs_are_never_overwritten(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1)], "x string, y int")
    for sink in (writers.sink_text, writers.sink_json_lines, writers.sink_records, writers.sink_csv):
        path = f"{scratch_dir}/{sink.__name__}"
        sink(df, path)
        with pytest.raises(Exception, match="(?i)already exists"):
            sink(df, path)
        assert spark.read.text(path).count() == 1


def test_loads_from_a_folder(spark, small, scratch_dir):
    loads.load_countries(spark, small, path=f"{scratch_dir}/c", quarantine=f"{scratch_dir}/bad")
    lines = spark.read.json(f"{scratch_dir}/c").count() + spark.read.json(f"{scratch_dir}/bad").count()
    assert lines == read_table(spark, small, "country_lines").count()
    with pytest.raises(ValueError):
        loads.load_countries(spark, small, path=f"{scratch_dir}/d", table="countries")


def test_enrichment_keeps_every_kept_line(spark, small):
    imp, ctry, adv = (read_table(spark, small, t) for t in ("impression_lines", "country_lines", "advertiser_lines"))
    kept = enrichment.named_impressions(imp).count()
    assert enrichment.enrich_impressions(imp, ctry, adv).count() == kept
    assert kept + enrichment.impression_rejects(imp).count() == imp.count()


def test_country_docs_exports(spark, small, scratch_dir):
    docs = read_table(spark, small, "country_docs")
    out = country_docs.run_country_docs_to_csv(docs, f"{scratch_dir}/csv", quarantine_path=f"{scratch_dir}/q")
    back = spark.read.csv(f"{scratch_dir}/csv", quote='"', escape='"')
    assert back.count() == out.count() and len(back.columns) == 9
    flat = country_docs.run_flatten_country_docs(docs, f"{scratch_dir}/flat")
    assert spark.read.text(f"{scratch_dir}/flat").count() == flat.count() <= 22


def test_join_employees_strict(spark, small, scratch_dir):
    emp, dept = read_table(spark, small, "employee_lines"), read_table(spark, small, "department_lines")
    employees.run_join_employees(emp, dept, f"{scratch_dir}/e")
    assert spark.read.json(f"{scratch_dir}/e").count() == emp.count()
    # A made-up employee whose department does not exist must fail the whole job.
    stray = spark.createDataFrame([("x", 1, emp.first()["arrived_at"], "9,Nobody Here,999,ZZ,X,1990,1")],
                                  "file_path string, line_no bigint, arrived_at timestamp, line string")
    rows, _ = employees.join_employees(emp.unionByName(stray), dept)
    with pytest.raises(Exception, match="lookup miss"):
        rows.count()
    with pytest.raises(Exception, match="lookup miss"):
        employees.join_employees_positional(emp.unionByName(stray), dept).count()


def test_compact_load_table_schema(spark, small, scratch_dir):
    lines, files = read_table(spark, small, "compact_lines"), read_table(spark, small, "schema_files")
    table = _table("compact")
    out = compact.run_load_compact_impressions(lines, files, table, quarantine_path=f"{scratch_dir}/q")
    stored = spark.table(table)
    assert stored.count() == out.count()
    assert stored.schema["Time"].dataType.simpleString() == "timestamp"
    assert stored.schema["AdvertiserId"].dataType.simpleString() == "bigint"
    bad = spark.read.json(f"{scratch_dir}/q")
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= set(compact.REASONS)
    headers = bad.where(F.col("line").startswith("Time,UserId,"))
    assert headers.count() > 0 and {r["reason"] for r in headers.collect()} == {"bad_timestamp"}


def test_schema_file_shapes(spark):
    body_wrapped = json.dumps({"schema": {"fields": [{"mode": "REQUIRED", "name": "a", "type": "INTEGER"},
                                                     {"name": "b", "type": "string"}]}})
    body_bare = json.dumps([{"mode": "NULLABLE", "name": "t", "type": "TIMESTAMP"}])
    files = spark.createDataFrame([("/s/w.json", body_wrapped), ("/s/b.schema", body_bare)], "path string, body string")
    rows = sorted(tuple(r) for r in compact.schema_fields(files).collect())
    assert rows == [("/s/b.schema", 1, "t", "TIMESTAMP", "NULLABLE", "timestamp"),
                    ("/s/w.json", 1, "a", "INTEGER", "REQUIRED", "bigint"),
                    ("/s/w.json", 2, "b", "string", "NULLABLE", "string")]


def test_any_table_loads_through_its_schema_file(spark, small, scratch_dir):
    lines, files = read_table(spark, small, "advertiser_lines"), read_table(spark, small, "schema_files")
    good, bad = compact.load_with_schema_file(lines, files, "advertiser.json")
    assert good.columns == ["AdvertiserId", "AdvertiserName", "AdvertiserType", "AdvertiserRegion"]
    assert good.schema["AdvertiserId"].dataType.simpleString() == "bigint"
    assert good.count() + bad.count() == lines.count()
    # Lines whose id has a leading space are not decimal integers and are rejected.
    spaced = lines.where(F.col("line").startswith(" ")).count()
    assert bad.where(F.col("reason") == "bad_integer").count() >= spaced


def test_schema_file_read_from_disk(spark, scratch_dir):
    from enrichkit.sources.schema_files import load_schema
    path = f"{scratch_dir}/word_count.json"
    with open(path, "w") as fh:
        fh.write('[{"mode": "NULLABLE", "name": "word", "type": "STRING"},'
                 ' {"mode": "NULLABLE", "name": "count", "type": "INTEGER"}]')
    assert load_schema(spark, path) == [("word", "STRING", "NULLABLE"), ("count", "INTEGER", "NULLABLE")]


def test_loaders_fail_mode(spark, small):
    lines = read_table(spark, small, "country_lines")
    rows, bad = dimensions.load_countries(lines, on_error="fail")
    assert bad is None
    with pytest.raises(Exception, match="rejected country line"):
        rows.count()
    clean = lines.where(F.col("line").rlike("^[0-9]"))
    rows, _ = dimensions.load_countries(clean, on_error="fail")
    assert rows.count() == dimensions.load_countries(clean)[0].count()
