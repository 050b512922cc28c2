"""Windowed impression ingest and landing-zone shape reports.

The windowed load names every impression line's comma-split fields (case kept,
NULL for missing trailing fields), rejects lines with more than 53 fields, and tags
each row with its 15-second event-time window.  Header and empty lines are data.
A line whose Time does not parse keeps NULL window bounds instead of being dropped,
which ``F.window`` would do.  The transforms are stateless, so the same functions
serve the streaming load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.text import csv_raw_fields, first_field, split_fields
from enrichkit.functions.time import parse_event_time, window_end, window_start
from enrichkit.operators.records import named_fields, token_count_reason, with_tokens
from enrichkit.schemas import WIDE_IMPRESSION_FIELDS
from enrichkit.session import saved
from enrichkit.sinks.writers import sink_json_lines, sink_table_append
from enrichkit.sources.landing import filter_glob
from enrichkit.plans import duckdb_sql as _dsql

MAX_FIELDS = len(WIDE_IMPRESSION_FIELDS)
WINDOWED_COLUMNS = WIDE_IMPRESSION_FIELDS + ["window_start", "window_end"]

# The day folder the ingest scans by default: all collectors of one day.
DEFAULT_DAY_GLOB = "/landing/impressions/dt=2026-12-03/*/impressions_data-*.csv"

HEADER_PREFIX = "Time,UserId,"


def parse_windowed(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Named fields, window bounds and a reason ('too_many_fields' or NULL)."""
    keep = keep or []
    tokens = with_tokens(lines.select(*keep, "file_path", "line_no", "line"), split_fields("line"))
    event_time = parse_event_time(F.get(F.col("tokens"), 0))
    return tokens.select(
        *keep, "file_path", "line_no", "line",
        *named_fields("tokens", WIDE_IMPRESSION_FIELDS),
        window_start(event_time).alias("window_start"),
        window_end(event_time).alias("window_end"),
        token_count_reason("tokens", max_tokens=MAX_FIELDS).alias("reason"))


def ingest_impressions_windowed(lines: DataFrame) -> DataFrame:
    """Kept lines (at most 53 fields) as 53 named strings plus window_start/end."""
    parsed = parse_windowed(lines)
    return parsed.where(F.col("reason").isNull()).select(*WINDOWED_COLUMNS)


def windowed_quarantine(lines: DataFrame) -> DataFrame:
    """Lines the windowed load rejects, with where they came from and why."""
    parsed = parse_windowed(lines)
    return parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")


def run_ingest_impressions_windowed(lines: DataFrame, text_path: str | None = None,
                                    table: str | None = None,
                                    quarantine_path: str | None = None) -> DataFrame:
    """The windowed load with its sinks: JSON-lines text, an appended catalog table
    (created on first use; a rerun appends again) and the quarantine.  The lines are parsed
    once, and every output is written from the stored rows."""
    parsed = parse_windowed(lines)
    if text_path or table or quarantine_path:
        parsed = saved(parsed, "windowed-lines")
    kept = parsed.where(F.col("reason").isNull()).select(*WINDOWED_COLUMNS)
    if text_path:
        sink_json_lines(kept, text_path)
    if table:
        sink_table_append(kept, table)
    if quarantine_path:
        rejected = parsed.where(F.col("reason").isNotNull())
        sink_json_lines(rejected.select("file_path", "line_no", "line", "reason"), quarantine_path)
    return kept


def tumbling_window_impressions(lines: DataFrame) -> DataFrame:
    """Every line tagged with the 15-second window of its first field; rows whose
    time is missing or unparsable stay, with NULL bounds."""
    event_time = parse_event_time(first_field("line"))
    tagged = lines.select("file_path", "line_no", event_time.alias("event_time"))
    return tagged.select("file_path", "line_no", "event_time",
                         window_start("event_time").alias("window_start"),
                         window_end("event_time").alias("window_end"))


def impressions_per_window(lines: DataFrame) -> DataFrame:
    """Rows of the windowed load counted per window, plus one NULL-window row for
    rows without a valid time.  Only the line text is read; partial aggregation
    leaves one row per window and task before the shuffle."""
    kept = lines.where(F.size(split_fields("line")) <= MAX_FIELDS)
    event_time = parse_event_time(first_field("line"))
    return (kept.groupBy(window_start(event_time).alias("window_start"),
                         window_end(event_time).alias("window_end"))
            .agg(F.count(F.lit(1)).alias("impressions")))


def window_counts_per_advertiser(lines: DataFrame) -> DataFrame:
    """Impressions per (15-second window, advertiser id text) for lines with 3 to 53
    comma-split fields.  The hot advertiser is pre-aggregated in every task, so the
    shuffle carries one row per (window, advertiser) and task."""
    tokens = with_tokens(lines.select("line"), split_fields("line"))
    n = F.size("tokens")
    kept = tokens.where((n >= 3) & (n <= MAX_FIELDS))
    event_time = parse_event_time(F.get(F.col("tokens"), 0))
    return (kept.groupBy(window_start(event_time).alias("window_start"),
                         F.get(F.col("tokens"), 2).alias("advertiser_id"))
            .agg(F.count(F.lit(1)).alias("impressions")))


def scan_impression_day(lines: DataFrame, glob: str = DEFAULT_DAY_GLOB) -> DataFrame:
    """All lines of the files matching ``glob`` ('*' stays inside one folder level),
    unchanged, header lines included."""
    return filter_glob(lines.select("file_path", "line_no", "line"), glob)


def malformed_line_report(lines: DataFrame) -> DataFrame:
    """Per landed file, lines counted by shape: empty, header, exactly / more than /
    fewer than 53 comma-split fields, and exactly 53 quote-aware fields."""
    line = F.col("line")
    is_empty = line == ""
    is_header = line.startswith(HEADER_PREFIX)
    other = ~is_empty & ~is_header
    n = F.size(split_fields("line"))
    quoted_n = F.size(csv_raw_fields("line"))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return lines.groupBy("file_path").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        count_if(is_empty).alias("empty_lines"),
        count_if(is_header & ~is_empty).alias("header_lines"),
        count_if(other & (n == MAX_FIELDS)).alias("exact_53"),
        count_if(other & (n > MAX_FIELDS)).alias("over_53"),
        count_if(other & (n < MAX_FIELDS)).alias("under_53"),
        count_if(other & (quoted_n == MAX_FIELDS)).alias("quoted_53"),
    )


def late_impressions(lines: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Lines that landed more than ``threshold_seconds`` after their event time,
    with the delay in whole seconds (rounded toward zero)."""
    event_time = parse_event_time(first_field("line"))
    timed = lines.select("file_path", "line_no", event_time.alias("event_time"), "arrived_at")
    delay_us = F.unix_micros("arrived_at") - F.unix_micros("event_time")
    late = timed.where(F.col("event_time").isNotNull() & (delay_us > threshold_seconds * 1_000_000))
    seconds = F.when(delay_us >= 0, F.floor(delay_us / 1_000_000)).otherwise(F.ceil(delay_us / 1_000_000))
    return late.select("file_path", "line_no", "event_time", "arrived_at",
                       seconds.cast("bigint").alias("delay_seconds"))


# --- the same results as DuckDB SQL over the tables as views (used by the tests) ----


_TIME = _dsql.event_time("split_part(line, ',', 1)")
_FIELD_SELECT = ", ".join(f't[{i + 1}] AS "{n}"' for i, n in enumerate(WIDE_IMPRESSION_FIELDS))

WINDOWED_IMPRESSIONS_SQL = f"""
WITH p AS (SELECT string_split(line, ',') AS t, {_TIME} AS ts FROM impression_lines
           WHERE len(string_split(line, ',')) <= 53)
SELECT {_FIELD_SELECT}, {_dsql.window_start('ts')} AS window_start, {_dsql.window_end('ts')} AS window_end
FROM p
"""

TUMBLING_WINDOWS_SQL = f"""
WITH p AS (SELECT file_path, line_no, {_TIME} AS event_time FROM impression_lines)
SELECT file_path, line_no, event_time, {_dsql.window_start('event_time')} AS window_start,
  {_dsql.window_end('event_time')} AS window_end FROM p
"""

IMPRESSIONS_PER_WINDOW_SQL = f"""
WITH p AS (SELECT {_TIME} AS ts FROM impression_lines WHERE len(string_split(line, ',')) <= 53)
SELECT {_dsql.window_start('ts')} AS window_start, {_dsql.window_end('ts')} AS window_end,
  count(*) AS impressions FROM p GROUP BY 1, 2
"""

WINDOW_COUNTS_PER_ADVERTISER_SQL = f"""
WITH s AS (SELECT string_split(line, ',') AS t FROM impression_lines
           WHERE len(string_split(line, ',')) BETWEEN 3 AND 53)
SELECT {_dsql.window_start(_dsql.event_time('t[1]'))} AS window_start, t[3] AS advertiser_id,
  count(*) AS impressions FROM s GROUP BY 1, 2
"""

SCAN_IMPRESSION_DAY_SQL = r"""
SELECT file_path, line_no, line FROM impression_lines
WHERE regexp_full_match(file_path, '/landing/impressions/dt=2026-12-03/[^/]*/impressions_data-[^/]*\.csv')
"""

MALFORMED_LINE_REPORT_SQL = f"""
WITH s AS (SELECT file_path, arrived_at, line = '' AS e, starts_with(line, 'Time,UserId,') AS h,
                  len(string_split(line, ',')) AS n, len({_dsql.csv_fields('line')}) AS qn
           FROM impression_lines)
SELECT file_path, max(arrived_at) AS arrived_at, count(*) AS lines,
  count(*) FILTER (WHERE e) AS empty_lines, count(*) FILTER (WHERE h AND NOT e) AS header_lines,
  count(*) FILTER (WHERE NOT e AND NOT h AND n = 53) AS exact_53,
  count(*) FILTER (WHERE NOT e AND NOT h AND n > 53) AS over_53,
  count(*) FILTER (WHERE NOT e AND NOT h AND n < 53) AS under_53,
  count(*) FILTER (WHERE NOT e AND NOT h AND qn = 53) AS quoted_53
FROM s GROUP BY file_path
"""

def _late_sql(table: str) -> str:
    return f"""
WITH p AS (SELECT file_path, line_no, arrived_at, {_TIME} AS event_time FROM {table})
SELECT file_path, line_no, event_time, arrived_at,
  CAST(trunc((epoch_us(arrived_at) - epoch_us(event_time)) / 1000000) AS BIGINT) AS delay_seconds
FROM p WHERE event_time IS NOT NULL AND epoch_us(arrived_at) - epoch_us(event_time) > 3600000000
"""


LATE_IMPRESSIONS_SQL = _late_sql("impression_lines")
LATE_COMPACT_IMPRESSIONS_SQL = _late_sql("compact_lines")

NAMED_IMPRESSION_FIELDS_SQL = f"""
SELECT {_FIELD_SELECT} FROM (SELECT string_split(line, ',') AS t FROM impression_lines
                             WHERE len(string_split(line, ',')) <= 53)
"""
