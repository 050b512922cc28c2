"""Streaming jobs over a landing folder: files land in two waves, the query is
restarted from its checkpoint after each, and a third run with nothing new must
change nothing.  Final tables equal the batch jobs over all files."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from enrichkit.plans import compact, feed_reports, ingest, wordcount
from enrichkit.schemas import LINE_SCHEMA
from enrichkit.sources.landing import read_table
from enrichkit.sources.schema_files import read_declared_fields
from enrichkit.streaming import batch_sinks, jobs
from enrichkit.streaming.sources import landing_stream, text_landing_stream
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


def land(df, landing: str) -> None:
    df.select(*[F.col(f.name).cast(f.dataType) for f in LINE_SCHEMA.fields]).write.mode("append").parquet(landing)


def waves(lines):
    """(first half of the files by arrival, second half)."""
    files = lines.groupBy("file_path").agg(F.min("arrived_at").alias("a"))
    ranked = files.select("file_path", F.ntile(2).over(Window.orderBy("a", "file_path")).alias("w"))
    tagged = lines.join(F.broadcast(ranked), "file_path")
    return tagged.where("w = 1").drop("w"), tagged.where("w = 2").drop("w")


def run_waves(spark, lines, start, extra=None):
    """Land two waves (plus ``extra`` rows in the second), running ``start`` after
    each and once more with nothing new."""
    run = f"/tmp/stream-{uuid.uuid4().hex[:10]}"
    first, second = waves(lines)
    if extra is not None:
        second = second.unionByName(extra)
    for wave in (first, second, None):
        if wave is not None:
            land(wave, f"{run}/landing")
        query = start(run)
        query.awaitTermination()
        assert query.exception() is None
    return run, (lines if extra is None else lines.unionByName(extra))


def test_ingest_stream_equals_batch(spark, base):
    lines = read_table(spark, base, "impression_lines")
    table = f"ingest_{uuid.uuid4().hex[:8]}"
    run, all_lines = run_waves(spark, lines, lambda r: jobs.start_ingest_stream(
        landing_stream(spark, f"{r}/landing"), table, f"{r}/text", f"{r}/quarantine", f"{r}/chk"))
    expected = ingest.ingest_impressions_windowed(all_lines)
    assert spark_rows(batch_sinks.read_batches(spark, table)) == spark_rows(expected)
    assert spark.read.json(f"{run}/text").count() == expected.count()
    assert spark.read.json(f"{run}/quarantine").count() == ingest.windowed_quarantine(all_lines).count()


def test_window_counts_take_late_lines(spark, base):
    lines = read_table(spark, base, "impression_lines")
    # A made-up line landing two days after its event time, in the second wave.
    late = spark.createDataFrame(
        [("/late/x.csv", 1, "2026-12-09 00:00:00", "2026-12-01T00:00:01.000000,u,42")],
        "file_path string, line_no bigint, arrived_at string, line string").withColumn(
        "arrived_at", F.to_timestamp("arrived_at"))
    table = f"windows_{uuid.uuid4().hex[:8]}"
    _, all_lines = run_waves(spark, lines, lambda r: jobs.start_window_count_stream(
        landing_stream(spark, f"{r}/landing"), table, f"{r}/chk"), extra=late)
    got = spark.table(table)
    assert spark_rows(got) == spark_rows(ingest.impressions_per_window(all_lines))


def test_word_count_stream(spark, base):
    lines = read_table(spark, base, "text_lines")
    table = f"words_{uuid.uuid4().hex[:8]}"
    run_waves(spark, lines, lambda r: jobs.start_word_count_stream(
        landing_stream(spark, f"{r}/landing"), table, f"{r}/chk"))
    got = spark.table(table)
    assert spark_rows(got) == spark_rows(wordcount.word_counts(lines))


def test_compact_stream(spark, base):
    lines, files = read_table(spark, base, "compact_lines"), read_table(spark, base, "schema_files")
    fields = read_declared_fields(files, compact.COMPACT_SCHEMA_SUFFIX)
    table = f"compact_{uuid.uuid4().hex[:8]}"
    run, _ = run_waves(spark, lines, lambda r: jobs.start_compact_stream(
        landing_stream(spark, f"{r}/landing"), fields, table, f"{r}/quarantine", f"{r}/chk"))
    good, bad = compact.load_compact_impressions(lines, files)
    assert spark_rows(batch_sinks.read_batches(spark, table)) == spark_rows(good)
    assert spark.read.json(f"{run}/quarantine").count() == bad.count()


def test_dedupe_stream_first_copy_once(spark, base):
    lines = read_table(spark, base, "impression_lines")
    # Made up: a copy of an early line re-delivered in the second wave.
    early = feed_reports.quoted_records(lines, ["ImpressionId"], keep=["file_path", "line_no", "arrived_at"])
    first = early.where(F.col("ImpressionId") != "").orderBy("arrived_at", "file_path", "line_no").first()
    original = lines.where((F.col("file_path") == first["file_path"]) & (F.col("line_no") == first["line_no"]))
    copy = original.select(F.lit("/redelivered/y.csv").alias("file_path"), F.lit(1).cast("bigint").alias("line_no"),
                           (F.col("arrived_at") + F.expr("INTERVAL 7 DAYS")).alias("arrived_at"), "line")
    table = f"dedupe_{uuid.uuid4().hex[:8]}"
    _, all_lines = run_waves(spark, lines, lambda r: jobs.start_dedupe_stream(
        landing_stream(spark, f"{r}/landing"), table, f"{r}/chk"), extra=copy)
    got = batch_sinks.read_batches(spark, table).select("impression_id", "file_path", "line_no", "time_text")
    expected = feed_reports.dedupe_impressions(all_lines).drop("redeliveries")
    assert spark_rows(got) == spark_rows(expected)


def test_ingest_stream_survives_a_failed_batch(spark, base, monkeypatch):
    """A batch that fails after writing the table but before the text output is
    replayed on restart; its partition is replaced, so nothing is doubled."""
    lines = read_table(spark, base, "impression_lines")
    run = f"/tmp/stream-{uuid.uuid4().hex[:10]}"
    table = f"ingest_fail_{uuid.uuid4().hex[:8]}"
    land(lines, f"{run}/landing")

    real_json = jobs.overwrite_batch_json
    calls = {"n": 0}

    def failing_json(df, path, batch_id):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up failure for the test: the text write dies")
        real_json(df, path, batch_id)

    def start():
        return jobs.start_ingest_stream(landing_stream(spark, f"{run}/landing"), table, f"{run}/text",
                                        f"{run}/quarantine", f"{run}/chk")

    monkeypatch.setattr(jobs, "overwrite_batch_json", failing_json)
    query = start()
    with pytest.raises(Exception):
        query.awaitTermination()
    # The table already holds the failed batch's rows once.
    assert batch_sinks.read_batches(spark, table).count() > 0
    monkeypatch.setattr(jobs, "overwrite_batch_json", real_json)
    query = start()
    query.awaitTermination()
    assert query.exception() is None
    expected = ingest.ingest_impressions_windowed(lines)
    assert spark_rows(batch_sinks.read_batches(spark, table)) == spark_rows(expected)
    assert spark.read.json(f"{run}/text").count() == expected.count()


@pytest.mark.parametrize("kind", ["dedupe", "window_counts"])
def test_stateful_streams_survive_a_failed_batch(spark, base, monkeypatch, kind):
    """The first batch's write fails; the restarted query replays it from the same
    state version, so the final table is as if nothing had failed."""
    lines = read_table(spark, base, "impression_lines")
    run = f"/tmp/stream-{uuid.uuid4().hex[:10]}"
    table = f"{kind}_{uuid.uuid4().hex[:8]}"
    first, second = waves(lines)
    land(first, f"{run}/landing")

    place, writer = (jobs, "overwrite_batch") if kind == "dedupe" else (batch_sinks.TableVersions, "replace")
    real_write = getattr(place, writer)
    calls = {"n": 0}

    def failing_write(*args):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("made-up failure for the test: the table write dies")
        real_write(*args)

    def start():
        stream = landing_stream(spark, f"{run}/landing")
        if kind == "dedupe":
            return jobs.start_dedupe_stream(stream, table, f"{run}/chk")
        return jobs.start_window_count_stream(stream, table, f"{run}/chk")

    monkeypatch.setattr(place, writer, failing_write)
    query = start()
    with pytest.raises(Exception):
        query.awaitTermination()
    for wave in (None, second):
        if wave is not None:
            land(wave, f"{run}/landing")
        query = start()
        query.awaitTermination()
        assert query.exception() is None
    if kind == "dedupe":
        got = batch_sinks.read_batches(spark, table).select("impression_id", "file_path", "line_no", "time_text")
        expected = feed_reports.dedupe_impressions(lines).drop("redeliveries")
    else:
        got = spark.table(table)
        expected = ingest.impressions_per_window(lines)
    assert spark_rows(got) == spark_rows(expected)


def test_readers_keep_the_old_table_when_a_write_fails(spark, scratch_dir):
    table = f"versions_{uuid.uuid4().hex[:8]}"
    versions = batch_sinks.TableVersions(spark, table, f"{scratch_dir}/versions")
    versions.replace(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):  # made up for the test: the last row cannot be computed
        versions.replace(spark.range(100, 200).select(F.when(F.col("id") == 199, F.raise_error(F.lit("made-up failure")))
                                                      .otherwise(F.col("id")).cast("long").alias("id")))
    assert sorted(row.id for row in spark.table(table).collect()) == [0, 1, 2]
    for start in (10, 20, 30):
        versions.replace(spark.range(start, start + 2))
        assert sorted(row.id for row in spark.table(table).collect()) == [start, start + 1]
    assert len([name for name in os.listdir(f"{scratch_dir}/versions") if not name.startswith(".")]) == 2


def test_text_files_are_numbered_and_followed(spark, scratch_dir, monkeypatch):
    """Files land in two waves; one is read in many blocks, and the second batch is repeated after a failure."""
    texts = {"a.txt": ["first", "", "tab\tand \u2028 é", "first"], "b/c.txt": [f"word{n} " * (n % 9) for n in range(5000)],
             "d.txt": ["carriage\rreturn", "last"]}

    def land_text(name):
        os.makedirs(os.path.dirname(f"{scratch_dir}/in/{name}"), exist_ok=True)
        with open(f"{scratch_dir}/in/{name}", "w", newline="") as file:
            file.writelines(f"{line}\n" for line in texts[name])

    def follow():
        query = jobs.start_line_stream(text_landing_stream(spark, f"{scratch_dir}/in/*"), f"{scratch_dir}/listing", f"{scratch_dir}/lines")
        query.awaitTermination()

    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        land_text("a.txt")
        follow()
        land_text("b/c.txt")
        land_text("d.txt")
        real_write = jobs.write_batch_once

        def write_and_fail(*args):
            real_write(*args)
            raise RuntimeError("made-up failure for the test: the batch is written but not recorded")
        monkeypatch.setattr(jobs, "write_batch_once", write_and_fail)
        with pytest.raises(Exception):
            follow()
        monkeypatch.setattr(jobs, "write_batch_once", real_write)
        follow()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    listing = spark.read.schema(LINE_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{scratch_dir}/listing").collect()
    found = {(os.path.basename(row.file_path), row.line_no): row.line for row in listing}
    assert found == {(os.path.basename(name), n + 1): line for name, lines in texts.items() for n, line in enumerate(lines)}
    assert len(listing) == len(found)

    table = f"words_{uuid.uuid4().hex[:8]}"
    query = jobs.start_word_count_stream(landing_stream(spark, f"{scratch_dir}/listing"), table, f"{scratch_dir}/words")
    query.awaitTermination()
    lines = spark.createDataFrame([(line,) for lines in texts.values() for line in lines], "line string")
    assert spark_rows(spark.table(table)) == spark_rows(wordcount.word_count_table(lines))
