"""Streaming jobs.  Each starts a checkpointed query and returns it.

* Stateless loads (windowed impressions, compact impressions) reuse the batch
  parsers; no watermark is set, so no line is ever dropped for lateness.
* Counts (per window, per word) keep their state in the checkpoint, and the table is
  replaced by the complete counts after each batch.  Windows have no watermark: a line
  landing days late still updates its window.
* Deduplication keeps each id's first copy as state and writes it once.
* Every ``foreachBatch`` write replaces that batch's own partition or folder, so a
  batch replayed after a failure does not duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from enrichkit.functions.text import first_field, split_fields
from enrichkit.functions.time import parse_event_time, window_end, window_start
from enrichkit.plans.compact import parse_compact
from enrichkit.plans.feed_reports import quoted_records
from enrichkit.plans.ingest import MAX_FIELDS, WINDOWED_COLUMNS, parse_windowed
from enrichkit.plans.wordcount import explode_words
from enrichkit.schemas import struct_from_fields
from enrichkit.sources.landing import number_lines
from enrichkit.streaming.batch_sinks import TableVersions, overwrite_batch, overwrite_batch_json, write_batch_once


def _start(stream: DataFrame, fn, checkpoint: str, available_now: bool, output_mode: str = "append",
           name: str | None = None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(fn).outputMode(output_mode).option(
        "checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_ingest_stream(lines: DataFrame, table: str, text_path: str, quarantine_path: str,
                        checkpoint: str, table_path: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Windowed impression load over a landing stream: rows appended to ``table``
    and written as JSON lines to ``text_path`` from the same batch; lines with more
    than 53 fields go to ``quarantine_path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_windowed(batch).persist()
        try:
            kept = parsed.where(F.col("reason").isNull()).select(*WINDOWED_COLUMNS)
            overwrite_batch(kept, table, batch_id, table_path)
            overwrite_batch_json(kept, text_path, batch_id)
            overwrite_batch_json(parsed.where(F.col("reason").isNotNull())
                                 .select("file_path", "line_no", "line", "reason"), quarantine_path, batch_id)
        finally:
            parsed.unpersist()
    return _start(lines, write, checkpoint, available_now)


def start_compact_stream(lines: DataFrame, fields: list[tuple[str, str, str]], table: str,
                         quarantine_path: str, checkpoint: str, table_path: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Schema-driven compact load over a landing stream (schema read once, up front)."""
    names = [f[0] for f in fields]
    schema = struct_from_fields(fields)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_compact(batch, fields).persist()
        try:
            good = parsed.where(F.col("reason").isNull()).select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
            overwrite_batch(good.select(*names), table, batch_id, table_path)
            overwrite_batch_json(parsed.where(F.col("reason").isNotNull())
                                 .select("file_path", "line_no", "line", "reason"), quarantine_path, batch_id)
        finally:
            parsed.unpersist()
    return _start(lines, write, checkpoint, available_now)


def start_line_stream(text: DataFrame, listing: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Number the lines of text files as they land (``text_landing_stream``) and list them below ``listing``.

    A file belongs to one batch, whatever blocks it is read in, so its lines are numbered
    there.  ``landing_stream`` follows the listing, and with it every other job here."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(number_lines(batch), listing, batch_id)
    return _start(text, write, checkpoint, available_now)


def _table_writer(spark: SparkSession, table: str, table_path: str | None):
    versions = TableVersions(spark, table, table_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        versions.replace(batch)
    return write


def start_window_count_stream(lines: DataFrame, table: str, checkpoint: str,
                              table_path: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Impressions per 15-second window (rows with at most 53 comma-split fields;
    a NULL window for rows without a valid time); the table is replaced after each batch."""
    kept = lines.where(F.size(split_fields("line")) <= MAX_FIELDS)
    event_time = parse_event_time(first_field("line"))
    counts = (kept.groupBy(window_start(event_time).alias("window_start"),
                           window_end(event_time).alias("window_end"))
              .agg(F.count(F.lit(1)).alias("impressions")))
    return _start(counts, _table_writer(lines.sparkSession, table, table_path), checkpoint, available_now, "complete")


def start_word_count_stream(lines: DataFrame, table: str, checkpoint: str,
                            table_path: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Word counts over landing text; after each batch the table holds one row per word
    with its full count."""
    counts = explode_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start(counts, _table_writer(lines.sparkSession, table, table_path), checkpoint, available_now, "complete")


DEDUPE_COLUMNS = ["impression_id", "file_path", "line_no", "time_text", "arrived_at"]


def start_dedupe_stream(lines: DataFrame, table: str, checkpoint: str, table_path: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Each ImpressionId once, at its first landed copy.

    The state holds, for each id, its first copy and the time of the batch that brought
    it.  Only ids whose batch is the current one are written, so an id that recurs at any
    distance is not written again.  A hot id is one row per task before the shuffle.  The
    state grows with the number of ids; a RocksDB state store keeps it on disk."""
    recs = quoted_records(lines, ["ImpressionId", "Time"], keep=["arrived_at", "file_path", "line_no"])
    copy = F.struct("arrived_at", "file_path", "line_no", F.col("Time").alias("time_text"))
    firsts = (recs.where(F.col("ImpressionId") != "")
              .select(F.col("ImpressionId").alias("impression_id"), copy.alias("copy"),
                      F.current_timestamp().alias("batch_time"))
              .groupBy("impression_id").agg(F.min("copy").alias("copy"), F.min("batch_time").alias("batch_time"))
              .where(F.col("batch_time") == F.current_timestamp())
              .select("impression_id", "copy.*").select(*DEDUPE_COLUMNS))

    def write(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(batch, table, batch_id, table_path)
    return _start(firsts, write, checkpoint, available_now, "update")
