"""Dimension loads and dimension-quality reports over country and advertiser lines.

Two tokenisers exist and both are kept on purpose:

* run extraction (the default loaders): a field is a maximal run of allowed
  characters, any other character separates and empty fields vanish, so later
  fields shift left; 'United States' loads as name 'United' in the country loader;
* plain comma splitting, which keeps multi-word names and piped locales whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.text import (FIELD_RUN_PATTERN, FIELD_RUN_SPACED_PATTERN, extract_runs,
                                      first_field, redelimit, split_fields, to_decimal_long)
from enrichkit.operators.lookups import latest_per_key
from enrichkit.operators.records import named_fields, route_rejects, with_tokens
from enrichkit.schemas import (ADVERTISER_FIELDS, ADVERTISER_TABLE_SCHEMA, COUNTRY_FIELDS,
                               COUNTRY_TABLE_SCHEMA)
from enrichkit.plans import duckdb_sql as _dsql

ORDER = ["arrived_at", "file_path", "line_no"]


def _reason(*checks) -> F.Column:
    reason = F.lit(None).cast("string")
    for cond, text in reversed(checks):
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return reason


def parse_countries(lines: DataFrame) -> DataFrame:
    """Country lines by run extraction: id (decimal, leading zeros allowed) and the
    next four runs; extra runs are ignored.  Fewer than 5 runs or a non-integer id
    gives a reason."""
    tokens = with_tokens(lines.select("file_path", "line_no", "line"),
                         extract_runs("line", FIELD_RUN_PATTERN))
    cid = to_decimal_long(F.get(F.col("tokens"), 0))
    reason = _reason((F.size("tokens") < 5, "too_few_fields"), (cid.isNull(), "bad_id"))
    return tokens.select("file_path", "line_no", "line",
                         cid.alias("CountryId"),
                         *named_fields(F.slice("tokens", 2, 4), COUNTRY_FIELDS[1:]),
                         reason.alias("reason"))


def parse_countries_split(lines: DataFrame) -> DataFrame:
    """Country lines by plain comma split: exactly 5 fields, the first a decimal id."""
    tokens = with_tokens(lines.select("file_path", "line_no", "line"), split_fields("line"))
    cid = to_decimal_long(F.get(F.col("tokens"), 0))
    reason = _reason((F.size("tokens") != 5, "field_count"), (cid.isNull(), "bad_id"))
    return tokens.select("file_path", "line_no", "line", cid.alias("CountryId"),
                         *named_fields(F.slice("tokens", 2, 4), COUNTRY_FIELDS[1:]),
                         reason.alias("reason"))


def parse_advertisers(lines: DataFrame) -> DataFrame:
    """Advertiser lines by spaced run extraction ('Acme #2' stays whole): at most 4
    runs; the id is the first run, spaces around it ignored, a decimal integer."""
    tokens = with_tokens(lines.select("file_path", "line_no", "line"),
                         extract_runs("line", FIELD_RUN_SPACED_PATTERN))
    aid = to_decimal_long(F.get(F.col("tokens"), 0), trim=True)
    reason = _reason((F.size("tokens") > 4, "too_many_fields"), (aid.isNull(), "bad_id"))
    return tokens.select("file_path", "line_no", "line", aid.alias("AdvertiserId"),
                         *named_fields(F.slice("tokens", 2, 3), ADVERTISER_FIELDS[1:]),
                         reason.alias("reason"))


def _load(parsed: DataFrame, columns: list[str], on_error: str, what: str):
    good, bad = route_rejects(parsed, on_error, what=what)
    quarantine = bad.select("file_path", "line_no", "line", "reason") if bad is not None else None
    return good.select(*columns), quarantine


def load_countries(lines: DataFrame, on_error: str = "reject") -> tuple[DataFrame, DataFrame | None]:
    """(typed country rows, quarantine).  No deduplication: repeated lines repeat."""
    return _load(parse_countries(lines), COUNTRY_FIELDS, on_error, "country line")


def load_countries_split(lines: DataFrame, on_error: str = "reject") -> tuple[DataFrame, DataFrame | None]:
    """(typed country rows by plain split, quarantine)."""
    return _load(parse_countries_split(lines), COUNTRY_FIELDS, on_error, "country line")


def load_advertisers(lines: DataFrame, on_error: str = "reject") -> tuple[DataFrame, DataFrame | None]:
    """(typed advertiser rows, quarantine).  Repeated ids and lines are kept."""
    return _load(parse_advertisers(lines), ADVERTISER_FIELDS, on_error, "advertiser line")


def run_dimension_load(rows: DataFrame, quarantine: DataFrame | None, schema, dest: str,
                       path: str | None = None, table: str | None = None,
                       quarantine_path: str | None = None) -> None:
    """Write a loaded dimension: conform to the table schema, route to JSON-lines
    files or an appended table, and keep the rejects beside it."""
    from enrichkit.sinks.writers import sink_json_lines, sink_route
    sink_route(rows, dest, path=path, table=table, schema=schema)
    if quarantine is not None and quarantine_path:
        sink_json_lines(quarantine, quarantine_path)


def run_load_countries(lines: DataFrame, dest: str, path: str | None = None, table: str | None = None,
                       quarantine_path: str | None = None) -> None:
    """Load country lines and write them to JSON-lines files or an appended table."""
    rows, bad = load_countries(lines)
    run_dimension_load(rows, bad, COUNTRY_TABLE_SCHEMA, dest, path, table, quarantine_path)


def run_load_advertisers(lines: DataFrame, dest: str, path: str | None = None, table: str | None = None,
                         quarantine_path: str | None = None) -> None:
    """Load advertiser lines and write them to JSON-lines files or an appended table."""
    rows, bad = load_advertisers(lines)
    run_dimension_load(rows, bad, ADVERTISER_TABLE_SCHEMA, dest, path, table, quarantine_path)


def dedupe_advertiser_dimension(lines: DataFrame) -> DataFrame:
    """One row per advertiser id text from comma-split lines of at most 4 fields: the
    latest landed line's fields, where it came from, and how many lines had the id."""
    tokens = with_tokens(lines.select(*ORDER, "line"), split_fields("line"))
    named = tokens.where(F.size("tokens") <= 4).select(
        *ORDER, *named_fields("tokens", ["advertiser_id", "name", "type", "region"]))
    return latest_per_key(named, "advertiser_id", ["name", "type", "region", "file_path", "line_no"],
                          ORDER, count_as="versions")


def dedupe_country_dimension(lines: DataFrame) -> DataFrame:
    """One row per country id text from comma-split lines of at most 5 fields; the
    header's 'ID' and an empty line's '' are keys like any other."""
    tokens = with_tokens(lines.select(*ORDER, "line"), split_fields("line"))
    named = tokens.where(F.size("tokens") <= 5).select(
        *ORDER, *named_fields("tokens", ["country_id", "abbrev", "name", "locale", "currency"]))
    return latest_per_key(named, "country_id",
                          ["abbrev", "name", "locale", "currency", "file_path", "line_no"], ORDER)


def advertiser_conflicts(lines: DataFrame) -> DataFrame:
    """Advertiser ids (text before the first comma) issued on at least two distinct
    lines.  Lines are first reduced to distinct (id, line) pairs, so the count of
    versions needs no second distinct aggregation."""
    keyed = lines.select(first_field("line").alias("advertiser_id"), "line", "arrived_at")
    versions = keyed.groupBy("advertiser_id", "line").agg(
        F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("lo"), F.max("arrived_at").alias("hi"))
    per_id = versions.groupBy("advertiser_id").agg(
        F.count(F.lit(1)).alias("distinct_lines"), F.sum("n").cast("bigint").alias("lines"),
        F.min("lo").alias("first_arrived"), F.max("hi").alias("last_arrived"))
    return per_id.where(F.col("distinct_lines") >= 2)


def group_advertiser_lines(lines: DataFrame) -> DataFrame:
    """Per advertiser id text, every line carrying it, sorted by code point.

    Repeated lines are counted before grouping, so the shuffle carries each distinct
    line once with its multiplicity; the array is expanded only in the final row."""
    keyed = lines.select(first_field("line").alias("advertiser_id"), "line")
    distinct = keyed.groupBy("advertiser_id", "line").agg(F.count(F.lit(1)).alias("n"))
    grouped = distinct.groupBy("advertiser_id").agg(
        F.sort_array(F.collect_list(F.struct("line", "n"))).alias("_lines"))
    expanded = F.flatten(F.transform("_lines", lambda x: F.array_repeat(x["line"], x["n"].cast("int"))))
    return grouped.select("advertiser_id", expanded.alias("lines"), F.size(expanded).cast("bigint").alias("n_lines"))


def redelimit_country_lines(lines: DataFrame) -> DataFrame:
    """Every country line with each comma turned into a pipe."""
    return lines.select("file_path", "line_no", redelimit("line").alias("line"))


# --- the same results as DuckDB SQL over the tables as views (used by the tests) ----

_RUNS = "regexp_extract_all(line, '[0-9A-Za-z_'']+')"
_SPACED_RUNS = "regexp_extract_all(line, '[0-9A-Za-z #_'']+')"

LOAD_COUNTRIES_SQL = f"""
WITH s AS (SELECT {_RUNS} AS t FROM country_lines)
SELECT {_dsql.decimal_long('t[1]')} AS CountryId, t[2] AS CountryAbbrev, t[3] AS CountryName,
  t[4] AS CountryLocale, t[5] AS CountryCurrency
FROM s WHERE len(t) >= 5 AND {_dsql.decimal_long('t[1]')} IS NOT NULL
"""

LOAD_COUNTRIES_SPLIT_SQL = f"""
WITH s AS (SELECT string_split(line, ',') AS t FROM country_lines)
SELECT {_dsql.decimal_long('t[1]')} AS CountryId, t[2] AS CountryAbbrev, t[3] AS CountryName,
  t[4] AS CountryLocale, t[5] AS CountryCurrency
FROM s WHERE len(t) = 5 AND {_dsql.decimal_long('t[1]')} IS NOT NULL
"""

LOAD_ADVERTISERS_SQL = f"""
WITH s AS (SELECT {_SPACED_RUNS} AS t FROM advertiser_lines)
SELECT {_dsql.decimal_long('trim(t[1])')} AS AdvertiserId, t[2] AS AdvertiserName,
  t[3] AS AdvertiserType, t[4] AS AdvertiserRegion
FROM s WHERE len(t) <= 4 AND {_dsql.decimal_long('trim(t[1])')} IS NOT NULL
"""

DEDUPED_ADVERTISERS_SQL = """
SELECT t[1] AS advertiser_id, t[2] AS name, t[3] AS type, t[4] AS region, file_path, line_no, versions
FROM (SELECT string_split(line, ',') AS t, file_path, line_no,
             row_number() OVER (PARTITION BY string_split(line, ',')[1]
                                ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn,
             count(*) OVER (PARTITION BY string_split(line, ',')[1]) AS versions
      FROM advertiser_lines WHERE len(string_split(line, ',')) <= 4)
WHERE rn = 1
"""

DEDUPED_COUNTRIES_SQL = """
SELECT t[1] AS country_id, t[2] AS abbrev, t[3] AS name, t[4] AS locale, t[5] AS currency,
  file_path, line_no
FROM (SELECT string_split(line, ',') AS t, file_path, line_no,
             row_number() OVER (PARTITION BY string_split(line, ',')[1]
                                ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn
      FROM country_lines WHERE len(string_split(line, ',')) <= 5)
WHERE rn = 1
"""

ADVERTISER_CONFLICTS_SQL = """
SELECT split_part(line, ',', 1) AS advertiser_id, count(DISTINCT line) AS distinct_lines,
  count(*) AS lines, min(arrived_at) AS first_arrived, max(arrived_at) AS last_arrived
FROM advertiser_lines GROUP BY 1 HAVING count(DISTINCT line) >= 2
"""

GROUPED_ADVERTISER_LINES_SQL = """
SELECT split_part(line, ',', 1) AS advertiser_id, list_sort(list(line)) AS lines, count(*) AS n_lines
FROM advertiser_lines GROUP BY 1
"""

REDELIMITED_COUNTRY_LINES_SQL = """
SELECT file_path, line_no, replace(line, ',', '|') AS line FROM country_lines
"""

COUNTRY_RUNS_SQL = f"SELECT file_path, line_no, {_RUNS} AS tokens FROM country_lines"

ADVERTISER_SPACED_RUNS_SQL = f"SELECT file_path, line_no, {_SPACED_RUNS} AS tokens FROM advertiser_lines"
