"""Schema-driven load of compact (simulator) impression lines.

Field names, types and REQUIRED modes come from a schema file (either accepted
shape).  Lines are split as CSV (commas inside double quotes do not separate;
enclosing quotes are removed).  Field i takes declared field i: STRING as is,
INTEGER as a decimal 64-bit integer with optional sign, TIMESTAMP as
yyyy-MM-ddTHH:mm:ss.ffffff UTC.  An empty INTEGER or TIMESTAMP field is NULL.
A rejected line gets the first failing reason, in this order:

    field_count, required_null, bad_timestamp, bad_integer
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.text import csv_fields, to_decimal_long
from enrichkit.functions.time import parse_event_time
from enrichkit.operators.records import with_tokens
from enrichkit.plans.enrichment import (ADVERTISER_COLUMNS, COUNTRY_COLUMNS, attach_advertiser,
                                        attach_country, dimension_broadcasts)
from enrichkit.sinks.writers import sink_json_lines, sink_table_append
from enrichkit.sources.schema_files import declared_struct, read_declared_fields, schema_field_rows
from enrichkit.plans import duckdb_sql as _dsql

# The schema file that declares the compact impression layout.
COMPACT_SCHEMA_SUFFIX = "impression_small.schema"

REASONS = ["field_count", "required_null", "bad_timestamp", "bad_integer"]


def schema_fields(schema_files: DataFrame) -> DataFrame:
    """Every declared field of every schema file as a typed row."""
    return schema_field_rows(schema_files)


def parse_compact(lines: DataFrame, fields: list[tuple[str, str, str]], keep: list[str] | None = None,
                  positions: list[int] | None = None, width: int | None = None) -> DataFrame:
    """Typed columns named by ``fields`` plus ``reason`` (NULL for an accepted line).

    Works for any declared layout, not only the compact impressions.  Lines of another
    layout have ``width`` fields, of which those at ``positions`` (from 0) are taken."""
    keep = keep if keep is not None else ["file_path", "line_no", "line"]
    t = with_tokens(lines.select(*keep, *([] if "line" in keep else ["line"])), csv_fields("line"))
    typed, bad_ts, bad_int, req_null = [], [], [], []
    for i, (name, wtype, mode) in zip(positions or range(len(fields)), fields, strict=True):
        raw = F.get(F.col("tokens"), i)
        kind = (wtype or "").upper()
        if kind == "INTEGER":
            value = to_decimal_long(raw, allow_sign=True)
            bad_int.append((raw != "") & value.isNull())
        elif kind == "TIMESTAMP":
            value = parse_event_time(raw)
            bad_ts.append((raw != "") & value.isNull())
        elif kind == "STRING":
            value = raw
        else:
            raise ValueError(f"unsupported field type {wtype!r} for {name!r}")
        if kind != "STRING":
            value = F.when(raw != "", value)
        if (mode or "NULLABLE").upper() == "REQUIRED":
            # NULL means an empty INTEGER or TIMESTAMP field; an empty STRING is ''.
            req_null.append(raw.isNull() | (F.lit(kind != "STRING") & (raw == "")))
        typed.append(value.alias(name))

    def any_of(conds):
        out = F.lit(False)
        for c in conds:
            out = out | F.coalesce(c, F.lit(False))
        return out

    reason = (F.when(F.size("tokens") != (width or len(fields)), F.lit("field_count"))
              .when(any_of(req_null), F.lit("required_null"))
              .when(any_of(bad_ts), F.lit("bad_timestamp"))
              .when(any_of(bad_int), F.lit("bad_integer")))
    return t.select(*keep, *typed, reason.alias("reason"))


def load_with_schema_file(lines: DataFrame, schema_files: DataFrame, path_suffix: str
                          ) -> tuple[DataFrame, DataFrame]:
    """Load any comma-separated line table through the schema file whose path ends
    with ``path_suffix``: (accepted typed rows, quarantine with a reason)."""
    fields = read_declared_fields(schema_files, path_suffix)
    parsed = parse_compact(lines, fields)
    good = parsed.where(F.col("reason").isNull()).select(*[f[0] for f in fields])
    bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    return good, bad


def load_compact_impressions(lines: DataFrame, schema_files: DataFrame,
                             fields: list[tuple[str, str, str]] | None = None
                             ) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, quarantine with file_path, line_no, line, reason)."""
    fields = fields or read_declared_fields(schema_files, COMPACT_SCHEMA_SUFFIX)
    parsed = parse_compact(lines, fields)
    names = [f[0] for f in fields]
    good = parsed.where(F.col("reason").isNull()).select(*names)
    bad = parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "line", "reason")
    return good, bad


def run_load_compact_impressions(lines: DataFrame, schema_files: DataFrame, table: str,
                                 quarantine_path: str | None = None) -> DataFrame:
    """Append accepted rows to ``table`` (created with the declared schema) and
    write the quarantine."""
    fields = read_declared_fields(schema_files, COMPACT_SCHEMA_SUFFIX)
    good, bad = load_compact_impressions(lines, schema_files, fields)
    sink_table_append(good, table, declared_struct(fields))
    if quarantine_path:
        sink_json_lines(bad, quarantine_path)
    return good


def compact_reject_summary(lines: DataFrame, schema_files: DataFrame) -> DataFrame:
    """Rejected compact lines per reason: how many lines and distinct files."""
    _, bad = load_compact_impressions(lines, schema_files)
    per_file = bad.groupBy("reason", "file_path").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("reason").agg(F.sum("n").cast("bigint").alias("lines"),
                                          F.count(F.lit(1)).alias("files"))


def enrich_compact_impressions(lines: DataFrame, schema_files: DataFrame, country_lines: DataFrame,
                               advertiser_lines: DataFrame, table: str | None = None) -> DataFrame:
    """Accepted compact rows with five country_* (NULL on a miss) and four
    advertiser_* ('' on a miss) columns.  CountryId matches as text; AdvertiserId
    matches as its decimal text.  Appended to ``table`` when given."""
    rows, _ = load_compact_impressions(lines, schema_files)
    names = rows.columns
    keyed = rows.withColumn("_adv_key", F.col("AdvertiserId").cast("string"))
    country_bc, advertiser_bc = dimension_broadcasts(country_lines, advertiser_lines)
    joined = attach_country(keyed, country_lines, key="CountryId", broadcast=country_bc)
    joined = attach_advertiser(joined, advertiser_lines, key="_adv_key", broadcast=advertiser_bc)
    out = joined.select(*names, *COUNTRY_COLUMNS, *ADVERTISER_COLUMNS)
    if table:
        sink_table_append(out, table)
    return out


# --- the same results as DuckDB SQL over the tables as views (used by the tests) ----

# The compact impression layout as its schema file declares it: (name, type, mode).
COMPACT_LAYOUT = [
    ("Time", "TIMESTAMP", "REQUIRED"), ("UserId", "STRING", "NULLABLE"),
    ("AdvertiserId", "INTEGER", "NULLABLE"), ("OrderId", "INTEGER", "NULLABLE"),
    ("LineItemId", "INTEGER", "NULLABLE"), ("CreativeId", "INTEGER", "NULLABLE"),
    ("CreativeVersion", "INTEGER", "NULLABLE"), ("CreativeSize", "STRING", "NULLABLE"),
    ("AdUnitId", "INTEGER", "NULLABLE"), ("CustomTargeting", "STRING", "NULLABLE"),
    ("Domain", "STRING", "NULLABLE"), ("CountryId", "STRING", "NULLABLE"),
    ("Country", "STRING", "NULLABLE"), ("RGNID", "INTEGER", "NULLABLE"),
    ("Region", "STRING", "NULLABLE"), ("MetroId", "INTEGER", "NULLABLE"),
    ("Metro", "STRING", "NULLABLE"), ("CityId", "INTEGER", "NULLABLE"),
    ("City", "STRING", "NULLABLE"), ("PostalCodeId", "INTEGER", "NULLABLE"),
    ("PostalCode", "STRING", "NULLABLE"), ("BrowserId", "INTEGER", "NULLABLE"),
    ("Browser", "STRING", "NULLABLE"), ("OSId", "INTEGER", "NULLABLE"),
    ("OS", "STRING", "NULLABLE"), ("OSVersion", "STRING", "NULLABLE"),
    ("BandwidthId", "INTEGER", "NULLABLE"), ("Bandwidth", "STRING", "NULLABLE"),
    ("ImpressionId", "STRING", "NULLABLE"),
]


_COMPACT_TOKENS = f"SELECT arrived_at, file_path, line_no, line, {_dsql.csv_fields('line')} AS t FROM compact_lines"


def typed_sql(layout: list[tuple[str, str, str]], tokens: str = _COMPACT_TOKENS) -> tuple[str, str]:
    """(parsed lines with a reason, typed select list) for a declared layout."""
    typed, req, bad_ts, bad_int = [], [], [], []
    for i, (name, wtype, mode) in enumerate(layout):
        f = f"t[{i + 1}]"
        if wtype == "INTEGER":
            value = f"CASE WHEN {f} <> '' THEN {_dsql.decimal_long(f, allow_sign=True)} END"
            bad_int.append(f"({f} <> '' AND {_dsql.decimal_long(f, allow_sign=True)} IS NULL)")
        elif wtype == "TIMESTAMP":
            value = f"CASE WHEN {f} <> '' THEN {_dsql.event_time(f)} END"
            bad_ts.append(f"({f} <> '' AND {_dsql.event_time(f)} IS NULL)")
        else:
            value = f
        if mode == "REQUIRED":
            req.append(f"({f} IS NULL)" if wtype == "STRING" else f"({f} IS NULL OR {f} = '')")
        typed.append(f'{value} AS "{name}"')
    parsed = f"""SELECT *, CASE
      WHEN len(t) <> {len(layout)} THEN 'field_count'
      WHEN {' OR '.join(req) or 'false'} THEN 'required_null'
      WHEN {' OR '.join(bad_ts) or 'false'} THEN 'bad_timestamp'
      WHEN {' OR '.join(bad_int) or 'false'} THEN 'bad_integer' END AS reason
    FROM ({tokens})"""
    return parsed, ", ".join(typed)


_COMPACT_PARSED, _COMPACT_TYPED = typed_sql(COMPACT_LAYOUT)

COMPACT_IMPRESSIONS_SQL = f"SELECT {_COMPACT_TYPED} FROM ({_COMPACT_PARSED}) WHERE reason IS NULL"

COMPACT_REJECT_SUMMARY_SQL = f"""
SELECT reason, count(*) AS lines, count(DISTINCT file_path) AS files
FROM ({_COMPACT_PARSED}) WHERE reason IS NOT NULL GROUP BY reason
"""

_COUNTRY_DIM = _dsql.latest_dimension("country_lines", 5, ["k", "abbrev", "name", "locale", "currency"])
_ADVERTISER_DIM = _dsql.latest_dimension("advertiser_lines", 4, ["k", "name", "type", "region"])

ENRICHED_COMPACT_SQL = f"""
WITH i AS ({COMPACT_IMPRESSIONS_SQL}), cdim AS ({_COUNTRY_DIM}), adim AS ({_ADVERTISER_DIM})
SELECT i.*, c.k AS country_countryid, c.abbrev AS country_countryabbrev, c.name AS country_countryname,
  c.locale AS country_countrylocale, c.currency AS country_countrycurrency,
  CASE WHEN a.k IS NULL THEN '' ELSE a.k END AS advertiser_advertiserid,
  CASE WHEN a.k IS NULL THEN '' ELSE a.name END AS advertiser_advertisername,
  CASE WHEN a.k IS NULL THEN '' ELSE a.type END AS advertiser_advertisertype,
  CASE WHEN a.k IS NULL THEN '' ELSE a.region END AS advertiser_advertiserregion
FROM i LEFT JOIN cdim c ON i."CountryId" = c.k
       LEFT JOIN adim a ON CAST(i."AdvertiserId" AS VARCHAR) = a.k
"""

SCHEMA_FIELDS_SQL = """
WITH f AS (SELECT path, json_transform(
             CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$') ELSE json_extract(body, '$.schema.fields') END,
             '[{"mode":"VARCHAR","name":"VARCHAR","type":"VARCHAR"}]') AS fields FROM schema_files),
e AS (SELECT path, unnest(range(1, len(fields) + 1)) AS position, unnest(fields) AS f FROM f)
SELECT path, CAST(position AS INTEGER) AS position, f.name AS name, f.type AS type,
  coalesce(f.mode, 'NULLABLE') AS mode,
  CASE upper(f.type) WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'STRING' THEN 'string'
       WHEN 'INTEGER' THEN 'bigint' END AS spark_type
FROM e
"""
