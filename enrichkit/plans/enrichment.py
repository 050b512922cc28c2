"""Impression enrichment: every impression line with its country and advertiser.

Impression, country and advertiser lines are split on every comma (empty fields
kept, no trimming, quotes not honoured) and named by position.  An impression line
with more than 53 fields, or too few to hold its CountryId (12), is rejected.  Each
dimension keeps, per key text, its latest landed line (greatest arrived_at,
file_path, line_no); dimension lines longer than the field list are dropped.  Keys
match as exact text, so '007' does not find '7'.

A country miss leaves the five ``country_*`` columns NULL; an advertiser miss fills
the four ``advertiser_*`` columns with ''.  The result has one row per kept line,
repeats included: 53 ``impression_*``, 5 ``country_*`` and 4 ``advertiser_*``
string columns.

Reports over the enriched rows aggregate the facts by their keys first and join the
much smaller aggregate, which gives the same counts as joining every row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichkit.functions.text import csv_fields, split_fields
from enrichkit.functions.time import parse_event_time
from enrichkit.operators.lookups import broadcast_decisions, latest_per_key, lookup, prepare_dimension
from enrichkit.operators.records import named_fields, token_count_reason, with_tokens
from enrichkit.schemas import (ADVERTISER_FIELDS, COUNTRY_FIELDS, WIDE_IMPRESSION_FIELDS,
                               prefixed)
from enrichkit.sinks.writers import sink_route, sink_stage_tap
from enrichkit.plans import duckdb_sql as _dsql

IMPRESSION_COLUMNS = prefixed(WIDE_IMPRESSION_FIELDS, "impression")
COUNTRY_COLUMNS = prefixed(COUNTRY_FIELDS, "country")
ADVERTISER_COLUMNS = prefixed(ADVERTISER_FIELDS, "advertiser")

# Fewest fields an impression line needs to carry its CountryId (the 12th field).
MIN_IMPRESSION_FIELDS = WIDE_IMPRESSION_FIELDS.index("CountryId") + 1
ORDER = ["arrived_at", "file_path", "line_no"]

# What the enrichment job writes beside its result when asked for its stages.
STAGES = ["impressions", "with_country", "enriched", "countries", "advertisers", "rejects"]


def split_impressions(lines: DataFrame, parser: str = "split") -> DataFrame:
    """Impression lines with their tokens and a reject reason.

    ``parser="split"`` (the default) splits on every comma; ``parser="csv"``
    honours double quotes, so a quoted Browser holding commas stays one field and
    the fields after it keep their names."""
    if parser not in ("split", "csv"):
        raise ValueError(f"parser must be 'split' or 'csv', not {parser!r}")
    splitter = split_fields("line") if parser == "split" else csv_fields("line")
    tokens = with_tokens(lines.select("file_path", "line_no", "line"), splitter)
    return tokens.withColumn("reason", token_count_reason(
        "tokens", max_tokens=len(WIDE_IMPRESSION_FIELDS), min_tokens=MIN_IMPRESSION_FIELDS,
        too_many="too_many_fields", too_few="missing_key"))


def impression_rejects(lines: DataFrame) -> DataFrame:
    """Every impression line the plain split cannot name, with its field count and
    why: 'too_many_fields' (over 53) or 'missing_key' (under 12)."""
    parsed = split_impressions(lines)
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", F.size("tokens").cast("int").alias("n_fields"), "reason")


def named_impressions(lines: DataFrame, parser: str = "split") -> DataFrame:
    """Kept impression lines as 53 ``impression_*`` string columns."""
    parsed = split_impressions(lines, parser)
    return parsed.where(F.col("reason").isNull()).select(*named_fields("tokens", IMPRESSION_COLUMNS))


def dimension_lines(lines: DataFrame, fields: list[str], prefix: str) -> DataFrame:
    """Dimension lines split on commas and named ``prefix_field``; lines with more
    fields than names are dropped.  Landing order columns are kept."""
    tokens = with_tokens(lines.select(*ORDER, "line"), split_fields("line"))
    return (tokens.where(F.size("tokens") <= len(fields))
            .select(*ORDER, *named_fields("tokens", prefixed(fields, prefix))))


def latest_dimension(lines: DataFrame, fields: list[str], prefix: str,
                     with_lineage: bool = False, count_as: str | None = None) -> DataFrame:
    """One row per key text: the latest landed line's fields."""
    named = dimension_lines(lines, fields, prefix)
    cols = prefixed(fields, prefix)
    values = cols[1:] + (["file_path", "line_no"] if with_lineage else [])
    dim = latest_per_key(named, cols[0], values, ORDER, count_as=count_as)
    return dim.select(cols[0], *values, *([count_as] if count_as else []))


def country_dimension(country_lines: DataFrame) -> DataFrame:
    """The five ``country_*`` columns, unique on ``country_countryid``."""
    return latest_dimension(country_lines, COUNTRY_FIELDS, "country")


def advertiser_dimension(advertiser_lines: DataFrame) -> DataFrame:
    """The four ``advertiser_*`` columns, unique on ``advertiser_advertiserid``."""
    return latest_dimension(advertiser_lines, ADVERTISER_FIELDS, "advertiser")


def dimension_broadcasts(country_lines: DataFrame, advertiser_lines: DataFrame,
                         broadcast: str | bool = "auto") -> tuple[bool, bool]:
    """Whether to broadcast the country and the advertiser dimension; with
    ``"auto"`` both are measured in one job."""
    if broadcast != "auto":
        return bool(broadcast), bool(broadcast)
    country, advertiser = broadcast_decisions(country_dimension(country_lines),
                                              advertiser_dimension(advertiser_lines))
    return country, advertiser


def attach_country(facts: DataFrame, country_lines: DataFrame, key: str = "impression_countryid",
                   broadcast: str | bool = "auto") -> DataFrame:
    """Country lookup: a miss leaves the country columns NULL."""
    return lookup(facts, country_dimension(country_lines), key, "country_countryid",
                  on_miss="null", broadcast=broadcast)


def attach_advertiser(facts: DataFrame, advertiser_lines: DataFrame,
                      key: str = "impression_advertiserid", broadcast: str | bool = "auto") -> DataFrame:
    """Advertiser lookup: a miss fills the four advertiser columns with ''."""
    return lookup(facts, advertiser_dimension(advertiser_lines), key, "advertiser_advertiserid",
                  on_miss="default", default="", broadcast=broadcast)


def enrich_impressions(impression_lines: DataFrame, country_lines: DataFrame,
                       advertiser_lines: DataFrame, broadcast: str | bool = "auto",
                       parser: str = "split", taps_path: str | None = None) -> DataFrame:
    """The 62-column enriched impression rows (see the module docstring).

    With ``taps_path``, the parsed impressions, the rows with their country and the
    enriched rows are each written there as gzipped JSON lines, and each builds on the one before."""
    def stage(name: str, rows: DataFrame) -> DataFrame:
        return sink_stage_tap(rows, taps_path, name) if taps_path else rows

    facts = stage("impressions", named_impressions(impression_lines, parser))
    country_bc, advertiser_bc = dimension_broadcasts(country_lines, advertiser_lines, broadcast)
    with_country = stage("with_country", attach_country(facts, country_lines, broadcast=country_bc))
    enriched = attach_advertiser(with_country, advertiser_lines, broadcast=advertiser_bc)
    return stage("enriched", enriched.select(*IMPRESSION_COLUMNS, *COUNTRY_COLUMNS, *ADVERTISER_COLUMNS))


def run_enrich_impressions(impression_lines: DataFrame, country_lines: DataFrame,
                           advertiser_lines: DataFrame, output_dest: str | None = None,
                           path: str | None = None, table: str | None = None,
                           taps_path: str | None = None) -> DataFrame:
    """The enrichment job with its sinks: optional gzipped JSON-lines taps of each stage, of both
    dimensions and of the rejected lines, then the enriched rows to files or an appended
    all-string table."""
    enriched = enrich_impressions(impression_lines, country_lines, advertiser_lines, taps_path=taps_path)
    if taps_path:
        sink_stage_tap(country_dimension(country_lines), taps_path, "countries")
        sink_stage_tap(advertiser_dimension(advertiser_lines), taps_path, "advertisers")
        sink_stage_tap(impression_rejects(impression_lines), taps_path, "rejects")
    if output_dest:
        schema = T.StructType([T.StructField(c, T.StringType()) for c in enriched.columns])
        sink_route(enriched, output_dest, path=path, table=table, schema=schema)
    return enriched


def stage_row_counts(spark: SparkSession, taps_path: str) -> DataFrame:
    """(stage, rows) of every tap that the enrichment job wrote below ``taps_path``.

    Kept impressions, rows with their country and enriched rows must be equally many:
    a lookup neither drops nor repeats a row."""
    counts = [spark.read.text(f"{taps_path.rstrip('/')}/{stage}").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(stage).alias("stage"), "rows") for stage in STAGES]
    return reduce(DataFrame.unionByName, counts)


def _kept_keys(impression_lines: DataFrame, keys: dict[str, int], extra=None) -> DataFrame:
    """Only the fields a report needs from kept impression lines (no 53-column row)."""
    parsed = split_impressions(impression_lines).where(F.col("reason").isNull())
    cols = [F.get(F.col("tokens"), i).alias(name) for name, i in keys.items()]
    return parsed.select(*cols, *(extra or []))


def event_day(time_text: Column) -> Column:
    """The UTC date of an event time; NULL for any other text."""
    ts = parse_event_time(time_text)
    return F.when(ts.isNotNull(), F.to_date(F.substring(time_text, 1, 10), "yyyy-MM-dd"))


def country_lookup_misses(impression_lines: DataFrame, country_lines: DataFrame) -> DataFrame:
    """Impression CountryId texts with no country row, and how many kept lines carry each."""
    ci = WIDE_IMPRESSION_FIELDS.index("CountryId")
    counts = (_kept_keys(impression_lines, {"impression_countryid": ci})
              .groupBy("impression_countryid").agg(F.count(F.lit(1)).alias("impressions")))
    keys = prepare_dimension(country_dimension(country_lines).select("country_countryid"))
    return counts.join(keys, counts["impression_countryid"] == keys["country_countryid"], "left_anti")


def advertiser_lookup_misses(impression_lines: DataFrame, advertiser_lines: DataFrame) -> DataFrame:
    """Impression AdvertiserId texts with no advertiser row, with their line counts."""
    ai = WIDE_IMPRESSION_FIELDS.index("AdvertiserId")
    counts = (_kept_keys(impression_lines, {"impression_advertiserid": ai})
              .groupBy("impression_advertiserid").agg(F.count(F.lit(1)).alias("impressions")))
    keys = prepare_dimension(advertiser_dimension(advertiser_lines).select("advertiser_advertiserid"))
    return counts.join(keys, counts["impression_advertiserid"] == keys["advertiser_advertiserid"],
                       "left_anti")


def impressions_per_advertiser_day(impression_lines: DataFrame, advertiser_lines: DataFrame) -> DataFrame:
    """Daily impressions per advertiser id text, with the looked-up name and type
    ('' on a miss).  Days come from strictly parsed event times (NULL otherwise)."""
    ai = WIDE_IMPRESSION_FIELDS.index("AdvertiserId")
    facts = _kept_keys(impression_lines, {"time": 0, "impression_advertiserid": ai})
    daily = (facts.groupBy(event_day(F.col("time")).alias("day"), "impression_advertiserid")
             .agg(F.count(F.lit(1)).alias("impressions")))
    joined = attach_advertiser(daily, advertiser_lines)
    return joined.select("day", F.col("impression_advertiserid").alias("advertiser_id"),
                         F.col("advertiser_advertisername").alias("advertiser_name"),
                         F.col("advertiser_advertisertype").alias("advertiser_type"), "impressions")


def impressions_per_country_day(impression_lines: DataFrame, country_lines: DataFrame) -> DataFrame:
    """Daily impressions per matched country; misses are grouped under NULL."""
    ci = WIDE_IMPRESSION_FIELDS.index("CountryId")
    facts = _kept_keys(impression_lines, {"time": 0, "impression_countryid": ci})
    daily = (facts.groupBy(event_day(F.col("time")).alias("day"), "impression_countryid")
             .agg(F.count(F.lit(1)).alias("impressions")))
    joined = attach_country(daily, country_lines)
    return (joined.groupBy("day", F.col("country_countryid").alias("country_id"),
                           F.col("country_countryname").alias("country_name"))
            .agg(F.sum("impressions").cast("bigint").alias("impressions")))


def advertiser_type_share_by_country(impression_lines: DataFrame, country_lines: DataFrame,
                                     advertiser_lines: DataFrame) -> DataFrame:
    """Each country's impressions split by advertiser type, with shares summing to 1
    per country name (NULL for country misses, '' type for advertiser misses)."""
    ci = WIDE_IMPRESSION_FIELDS.index("CountryId")
    ai = WIDE_IMPRESSION_FIELDS.index("AdvertiserId")
    facts = _kept_keys(impression_lines, {"impression_countryid": ci, "impression_advertiserid": ai})
    pairs = (facts.groupBy("impression_countryid", "impression_advertiserid")
             .agg(F.count(F.lit(1)).alias("n")))
    country_bc, advertiser_bc = dimension_broadcasts(country_lines, advertiser_lines)
    joined = attach_advertiser(attach_country(pairs, country_lines, broadcast=country_bc),
                               advertiser_lines, broadcast=advertiser_bc)
    groups = (joined.groupBy("country_countryname", "advertiser_advertisertype")
              .agg(F.sum("n").cast("bigint").alias("impressions")))
    per_country = Window.partitionBy("country_countryname")
    return groups.select("country_countryname", "advertiser_advertisertype", "impressions",
                         (F.col("impressions") / F.sum("impressions").over(per_country))
                         .cast("double").alias("share"))


# --- the same results as DuckDB SQL over the tables as views (used by the tests) ----


_KEPT_IMPRESSIONS = ("SELECT string_split(line, ',') AS t FROM impression_lines "
                     "WHERE len(string_split(line, ',')) BETWEEN 12 AND 53")
_COUNTRY_DIM = _dsql.latest_dimension("country_lines", 5, ["k", "abbrev", "name", "locale", "currency"])
_ADVERTISER_DIM = _dsql.latest_dimension("advertiser_lines", 4, ["k", "name", "type", "region"])
_IMPRESSION_SELECT = ", ".join(f"kept.t[{i + 1}] AS {c}" for i, c in enumerate(IMPRESSION_COLUMNS))

_ENRICH_SELECT = f"""
SELECT {_IMPRESSION_SELECT},
  c.k AS country_countryid, c.abbrev AS country_countryabbrev, c.name AS country_countryname,
  c.locale AS country_countrylocale, c.currency AS country_countrycurrency,
  CASE WHEN a.k IS NULL THEN '' ELSE a.k END AS advertiser_advertiserid,
  CASE WHEN a.k IS NULL THEN '' ELSE a.name END AS advertiser_advertisername,
  CASE WHEN a.k IS NULL THEN '' ELSE a.type END AS advertiser_advertisertype,
  CASE WHEN a.k IS NULL THEN '' ELSE a.region END AS advertiser_advertiserregion
FROM kept LEFT JOIN cdim c ON kept.t[12] = c.k LEFT JOIN adim a ON kept.t[3] = a.k
"""

ENRICHED_QUOTED_IMPRESSIONS_SQL = f"""
WITH kept AS (SELECT t FROM (SELECT {_dsql.csv_fields('line')} AS t FROM impression_lines)
              WHERE len(t) BETWEEN 12 AND 53),
cdim AS ({_COUNTRY_DIM}), adim AS ({_ADVERTISER_DIM})
{_ENRICH_SELECT}"""

ENRICHED_IMPRESSIONS_SQL = f"""
WITH kept AS ({_KEPT_IMPRESSIONS}), cdim AS ({_COUNTRY_DIM}), adim AS ({_ADVERTISER_DIM})
{_ENRICH_SELECT}"""

IMPRESSION_REJECTS_SQL = """
SELECT file_path, line_no, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields,
  CASE WHEN len(string_split(line, ',')) > 53 THEN 'too_many_fields' ELSE 'missing_key' END AS reason
FROM impression_lines
WHERE len(string_split(line, ',')) > 53 OR len(string_split(line, ',')) < 12
"""

COUNTRY_LOOKUP_MISSES_SQL = f"""
WITH kept AS ({_KEPT_IMPRESSIONS}), cdim AS ({_COUNTRY_DIM})
SELECT kept.t[12] AS impression_countryid, count(*) AS impressions
FROM kept LEFT JOIN cdim c ON kept.t[12] = c.k WHERE c.k IS NULL GROUP BY 1
"""

ADVERTISER_LOOKUP_MISSES_SQL = f"""
WITH kept AS ({_KEPT_IMPRESSIONS}), adim AS ({_ADVERTISER_DIM})
SELECT kept.t[3] AS impression_advertiserid, count(*) AS impressions
FROM kept LEFT JOIN adim a ON kept.t[3] = a.k WHERE a.k IS NULL GROUP BY 1
"""

IMPRESSIONS_PER_ADVERTISER_DAY_SQL = f"""
WITH e AS ({ENRICHED_IMPRESSIONS_SQL})
SELECT CAST({_dsql.event_time('impression_time')} AS DATE) AS day,
  impression_advertiserid AS advertiser_id, advertiser_advertisername AS advertiser_name,
  advertiser_advertisertype AS advertiser_type, count(*) AS impressions
FROM e GROUP BY 1, 2, 3, 4
"""

IMPRESSIONS_PER_COUNTRY_DAY_SQL = f"""
WITH e AS ({ENRICHED_IMPRESSIONS_SQL})
SELECT CAST({_dsql.event_time('impression_time')} AS DATE) AS day,
  country_countryid AS country_id, country_countryname AS country_name, count(*) AS impressions
FROM e GROUP BY 1, 2, 3
"""

ADVERTISER_TYPE_SHARE_SQL = f"""
WITH e AS ({ENRICHED_IMPRESSIONS_SQL})
SELECT country_countryname, advertiser_advertisertype, count(*) AS impressions,
  CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY country_countryname) AS share
FROM e GROUP BY 1, 2
"""

SPLIT_IMPRESSION_LINES_SQL = """
SELECT file_path, line_no, string_split(line, ',') AS tokens FROM impression_lines
"""

PREFIXED_IMPRESSIONS_SQL = f"WITH kept AS ({_KEPT_IMPRESSIONS}) SELECT {_IMPRESSION_SELECT} FROM kept"

COUNTRY_LOOKUP_SQL = f"""
WITH kept AS ({_KEPT_IMPRESSIONS}), cdim AS ({_COUNTRY_DIM})
SELECT {_IMPRESSION_SELECT},
  c.k AS country_countryid, c.abbrev AS country_countryabbrev, c.name AS country_countryname,
  c.locale AS country_countrylocale, c.currency AS country_countrycurrency
FROM kept LEFT JOIN cdim c ON kept.t[12] = c.k
"""

ADVERTISER_LOOKUP_SQL = f"""
WITH kept AS ({_KEPT_IMPRESSIONS}), adim AS ({_ADVERTISER_DIM})
SELECT {_IMPRESSION_SELECT},
  CASE WHEN a.k IS NULL THEN '' ELSE a.k END AS advertiser_advertiserid,
  CASE WHEN a.k IS NULL THEN '' ELSE a.name END AS advertiser_advertisername,
  CASE WHEN a.k IS NULL THEN '' ELSE a.type END AS advertiser_advertisertype,
  CASE WHEN a.k IS NULL THEN '' ELSE a.region END AS advertiser_advertiserregion
FROM kept LEFT JOIN adim a ON kept.t[3] = a.k
"""

ADVERTISER_DIMENSION_SQL = _dsql.latest_dimension(
    "advertiser_lines", 4, ["advertiser_advertiserid", "advertiser_advertisername",
                            "advertiser_advertisertype", "advertiser_advertiserregion"])
