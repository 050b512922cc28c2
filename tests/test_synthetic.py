"""Generator laws: reproducible across partitionings, sensitive to the seed, values
inside their declared domains, volume following the calendar weights."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from enrichkit.plans import compact, synthetic
from enrichkit.schemas import ADVERTISER_TYPES
from enrichkit.sources.documents import valid_documents
from enrichkit.sources.landing import read_table
from enrichkit.sources.schema_files import read_declared_fields
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def test_advertisers_reproducible_and_in_domain(spark, base):
    adv, docs = read_table(spark, base, "advertiser_lines"), read_table(spark, base, "country_docs")
    one = synthetic.generate_advertisers(spark, adv.repartition(1), docs, n=400, seed=7, num_partitions=1)
    four = synthetic.generate_advertisers(spark, adv.repartition(4), docs.repartition(3), n=400, seed=7,
                                          num_partitions=4)
    other = synthetic.generate_advertisers(spark, adv, docs, n=400, seed=8)
    rows = spark_rows(one)
    assert len(rows) == 400 and rows == spark_rows(four)
    assert rows != spark_rows(other)
    assert one.where((F.col("ID") < 1) | (F.col("ID") > 10_000)).count() == 0
    assert {r["TYPE"] for r in one.select("TYPE").distinct().collect()} <= set(ADVERTISER_TYPES)
    names = {r[0] for r in adv.select(F.get(F.split("line", ",", -1), 1)).collect()}
    assert {r["NAME"] for r in one.select("NAME").distinct().collect()} <= names
    alpha3 = {r["alpha3"] for r in valid_documents(docs.select("file_path", "line_no", "line")).collect()}
    assert {r["COUNTRY"] for r in one.select("COUNTRY").distinct().collect()} <= alpha3


def test_countries_follow_the_calendar(spark, base):
    imp = read_table(spark, base, "impression_lines")
    start = dt.datetime(2026, 12, 4, 22, 0, 0, tzinfo=dt.timezone.utc)   # a Friday, 22:00 UTC
    end = start + dt.timedelta(minutes=5)
    a = synthetic.generate_countries(spark, imp, seed=3, start=start, end=end, num_partitions=1)
    b = synthetic.generate_countries(spark, imp, seed=3, start=start, end=end, num_partitions=4)
    assert spark_rows(a) == spark_rows(b)
    per = a.groupBy(F.floor(F.unix_micros("ts") / 15_000_000).alias("k")).count().collect()
    assert len(per) == 20
    expected = 200 * 0.5 * 1.0   # hour 22 rate 0.5, Friday rate 1.0
    assert all(round(expected * 0.8) <= r["count"] <= round(expected * 1.2) for r in per)
    assert a.where(~F.col("CD").rlike("^[A-Za-z0-9]{2}$") | ~F.col("NAME").rlike("^[A-Za-z0-9]{20}$")).count() == 0
    assert a.where((F.col("ts") < F.lit(start)) | (F.col("ts") >= F.lit(end))).count() == 0


def test_countries_default_span(spark, base):
    imp = read_table(spark, base, "impression_lines")
    lo, hi = synthetic.arrival_span(imp)
    bounds = imp.agg(F.min("arrived_at"), F.max("arrived_at")).first()
    first, last = (synthetic.epoch_micros(at) for at in bounds)
    assert lo % 15_000_000 == 0 and lo <= first < lo + 15_000_000
    assert hi - 15_000_000 <= last < hi
    assert synthetic.arrival_span(imp.limit(0)) == (0, 0)


def test_impressions_typed_by_schema(spark, base):
    imp, files = read_table(spark, base, "impression_lines"), read_table(spark, base, "schema_files")
    fields = read_declared_fields(files, compact.COMPACT_SCHEMA_SUFFIX)
    start = dt.datetime(2026, 12, 2, 3, 0, 0, tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(minutes=10)
    a = synthetic.generate_impressions(spark, imp, fields, seed=1, start=start, end=end, num_partitions=1)
    b = synthetic.generate_impressions(spark, imp, fields, seed=1, start=start, end=end, num_partitions=3)
    assert a.columns == [f[0] for f in fields]
    assert a.schema["Time"].dataType.simpleString() == "timestamp"
    assert a.schema["AdvertiserId"].dataType.simpleString() == "bigint"
    assert a.count() > 0 and spark_rows(a) == spark_rows(b)
    # OS and version come from one landed line, so each pair exists in the feed.
    from enrichkit.plans.feed_reports import quoted_records
    pairs = {(r["OS"], r["OSVersion"]) for r in quoted_records(imp, ["OS", "OSVersion"]).collect()}
    assert {(r["OS"], r["OSVersion"]) for r in a.select("OS", "OSVersion").distinct().collect()} <= pairs
    drawn = ["Region", "City", "Browser", "OS", "OSVersion", "Domain", "CustomTargeting"]
    assert all(a.where(F.col(name) == name).count() == 0 for name in drawn)  # no column name as a value
    lines = synthetic.as_csv_lines(a)
    assert lines.count() == a.count()


def test_generated_impressions_round_trip_through_the_compact_load(spark, base, scratch_dir):
    imp, files = read_table(spark, base, "impression_lines"), read_table(spark, base, "schema_files")
    fields = read_declared_fields(files, compact.COMPACT_SCHEMA_SUFFIX)
    start = dt.datetime(2026, 12, 3, 12, 0, 0, tzinfo=dt.timezone.utc)
    out = synthetic.run_generate_impressions(spark, imp, fields, f"{scratch_dir}/gen", seed=5,
                                             start=start, end=start + dt.timedelta(minutes=5))
    text = spark.read.text(f"{scratch_dir}/gen")
    landed = text.select(F.lit("gen").alias("file_path"), F.lit(1).cast("bigint").alias("line_no"),
                         F.col("value").alias("line"))
    good, bad = compact.load_compact_impressions(landed, files, fields)
    assert bad.count() == 0
    assert spark_rows(good) == spark_rows(out)


def test_generated_tables_written_as_csv(spark, base, scratch_dir):
    adv, docs = read_table(spark, base, "advertiser_lines"), read_table(spark, base, "country_docs")
    out = synthetic.run_generate_advertisers(spark, adv, docs, f"{scratch_dir}/adv", n=50, seed=2)
    assert spark.read.csv(f"{scratch_dir}/adv").count() == out.count() == 50
    imp = read_table(spark, base, "impression_lines")
    start = dt.datetime(2026, 12, 3, 12, 0, 0, tzinfo=dt.timezone.utc)
    c = synthetic.run_generate_countries(spark, imp, f"{scratch_dir}/ctry", seed=2, start=start,
                                         end=start + dt.timedelta(seconds=30))
    back = spark.read.text(f"{scratch_dir}/ctry")
    assert back.count() == c.count()
    assert back.where(~F.col("value").rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{6},\d+,[A-Za-z0-9]{2},[A-Za-z0-9]{20}$")).count() == 0


def test_timeline_volume_follows_weights(spark, base):
    start = dt.datetime(2026, 12, 6, 3, 0, 0, tzinfo=dt.timezone.utc)   # a Sunday, 03:00 UTC
    events = synthetic.timeline(spark, start, start + dt.timedelta(minutes=2), seed=9)
    per = {r["k"]: r["n"] for r in events.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}
    expected = 200 * 0.7 * 0.7   # hour 3 rate 0.7, Sunday rate 0.7
    assert sorted(per) == list(range(8))
    assert all(round(expected * 0.8) <= n <= round(expected * 1.2) for n in per.values())
    dense = events.groupBy("k").agg(F.min("j").alias("lo"), F.max("j").alias("hi"), F.count(F.lit(1)).alias("n"))
    assert dense.where((F.col("lo") != 1) | (F.col("hi") != F.col("n"))).count() == 0
