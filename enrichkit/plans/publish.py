"""Publish the enriched feed: one pass over the lines fills every output and the load report.

Each line is named, looked up and routed once.  Enriched rows lie in a folder per event day,
rejected lines in a folder per reason.  The folders appear together when all are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from enrichkit.operators.lookups import lookup
from enrichkit.operators.records import named_fields
from enrichkit.plans import duckdb_sql as _dsql
from enrichkit.plans.enrichment import (ADVERTISER_COLUMNS, COUNTRY_COLUMNS, IMPRESSION_COLUMNS, advertiser_dimension,
                                        country_dimension, dimension_broadcasts, event_day, split_impressions)
from enrichkit.sinks.folders import complete_folder

ENRICHED_COLUMNS = IMPRESSION_COLUMNS + COUNTRY_COLUMNS + ADVERTISER_COLUMNS
REJECT_COLUMNS = ["file_path", "line_no", "line"]
OUTPUTS = ["reason", "day"]  # what divides the outputs: reason is null for enriched rows, day for rejected lines
MISSES = ["country_missed", "advertiser_missed"]


def routed_impressions(impression_lines: DataFrame, country_lines: DataFrame, advertiser_lines: DataFrame) -> DataFrame:
    """Every line with the output it belongs to: enriched columns or the rejected line, the others null."""
    parsed = split_impressions(impression_lines)
    kept = F.col("reason").isNull()
    parsed = parsed.select(*[F.when(~kept, F.col(name)).alias(name) for name in REJECT_COLUMNS], "reason",
                           F.when(kept, F.col("tokens")).alias("tokens"))
    facts = parsed.select(*REJECT_COLUMNS, "reason", *named_fields("tokens", IMPRESSION_COLUMNS))
    country_bc, advertiser_bc = dimension_broadcasts(country_lines, advertiser_lines)
    rows = lookup(facts, country_dimension(country_lines), "impression_countryid", COUNTRY_COLUMNS[0],
                  broadcast=country_bc, miss_as=MISSES[0])
    rows = lookup(rows, advertiser_dimension(advertiser_lines), "impression_advertiserid", ADVERTISER_COLUMNS[0],
                  on_miss="default", broadcast=advertiser_bc, miss_as=MISSES[1])
    only_kept = [F.when(kept, F.col(name)).alias(name) for name in ADVERTISER_COLUMNS + MISSES]
    return rows.select(*IMPRESSION_COLUMNS, *COUNTRY_COLUMNS, *only_kept, *REJECT_COLUMNS, "reason",
                       event_day(F.col("impression_time")).alias("day"))


def publish_impressions(impression_lines: DataFrame, country_lines: DataFrame, advertiser_lines: DataFrame,
                        path: str) -> dict[str, int]:
    """Write all outputs to the new folder ``path``.

    Returns the totals that Spark counted while writing: ``lines``, ``rejected``,
    ``country_missed`` and ``advertiser_missed``."""
    counted = Observation("published")
    rows = routed_impressions(impression_lines, country_lines, advertiser_lines).observe(
        counted, F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected"),
        *[F.count_if(name).alias(name) for name in MISSES])
    with complete_folder(impression_lines.sparkSession, path) as draft:
        rows.write.partitionBy(*OUTPUTS).parquet(draft)
    return counted.get


def _read(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    kinds = {"line_no": "long", "day": "date"} | dict.fromkeys(MISSES, "boolean")
    return spark.read.schema(", ".join(f"{name} {kinds.get(name, 'string')}" for name in columns + OUTPUTS)).parquet(path)


def published_impressions(spark: SparkSession, path: str) -> DataFrame:
    """The enriched rows with their ``day``; a filter on it reads only that day's folder."""
    return _read(spark, path, ENRICHED_COLUMNS).where("reason IS NULL").select(*ENRICHED_COLUMNS, "day")


def rejected_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines that could not be enriched, with where they stood and why."""
    return _read(spark, path, REJECT_COLUMNS).where("reason IS NOT NULL").select(*REJECT_COLUMNS, "reason")


def load_report(spark: SparkSession, path: str) -> DataFrame:
    """Lines and lookup misses of every output, counted in the outputs themselves."""
    enriched = F.col("reason").isNull()
    return _read(spark, path, MISSES).groupBy("day", "reason").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.when(enriched, F.count_if(name)).alias(name.replace("missed", "misses")) for name in MISSES])


# --- the same report as DuckDB SQL over the tables as views (used by the tests) ---------

LOAD_REPORT_SQL = f"""
WITH l AS (SELECT string_split(line, ',') AS t FROM impression_lines),
r AS (SELECT t, CASE WHEN len(t) > 53 THEN 'too_many_fields' WHEN len(t) < 12 THEN 'missing_key' END AS reason FROM l),
c AS (SELECT DISTINCT string_split(line, ',')[1] AS k FROM country_lines WHERE len(string_split(line, ',')) <= 5),
a AS (SELECT DISTINCT string_split(line, ',')[1] AS k FROM advertiser_lines WHERE len(string_split(line, ',')) <= 4)
SELECT CASE WHEN reason IS NULL THEN CAST({_dsql.event_time('t[1]')} AS DATE) END AS day, reason, count(*) AS lines,
  CASE WHEN reason IS NULL THEN count(*) FILTER (WHERE c.k IS NULL) END AS country_misses,
  CASE WHEN reason IS NULL THEN count(*) FILTER (WHERE a.k IS NULL) END AS advertiser_misses
FROM r LEFT JOIN c ON t[12] = c.k LEFT JOIN a ON t[3] = a.k GROUP BY 1, 2
"""
