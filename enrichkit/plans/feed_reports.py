"""Reports over the impression feed parsed as quoted CSV, plus landing monitoring.

For these reports a line counts only when it splits, quote-aware, into exactly the
53 wide fields; the quoted Browser may hold commas, and fields after it (Product,
DeviceCategory, ImpressionId) are only reliable this way.  Every aggregation is
partial before its shuffle; distinct counts are computed as a grouping on
(key, value) first, so one hot advertiser never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.text import csv_field, csv_raw_fields, to_decimal_long, unquote
from enrichkit.functions.time import floor_to
from enrichkit.operators.lookups import first_per_key
from enrichkit.operators.ordinals import row_ordinal
from enrichkit.operators.records import with_tokens
from enrichkit.schemas import WIDE_IMPRESSION_FIELDS
from enrichkit.plans import duckdb_sql as _dsql

N_FIELDS = len(WIDE_IMPRESSION_FIELDS)
_IDX = {name: i for i, name in enumerate(WIDE_IMPRESSION_FIELDS)}


def quoted_records(lines: DataFrame, fields: list[str], keep: list[str] | None = None) -> DataFrame:
    """Lines with exactly 53 quote-aware fields; only ``fields`` are kept, by name."""
    keep = keep or []
    t = with_tokens(lines.select(*keep, "line"), csv_raw_fields("line"))
    return (t.where(F.size("tokens") == N_FIELDS)
            .select(*keep, *[csv_field("tokens", _IDX[f]).alias(f) for f in fields]))


def dedupe_impressions(lines: DataFrame) -> DataFrame:
    """One row per non-empty ImpressionId: the first landed copy (least arrived_at,
    file_path, line_no) with its Time text, and how many other copies arrived."""
    recs = quoted_records(lines, ["ImpressionId", "Time"], keep=["arrived_at", "file_path", "line_no"])
    recs = recs.where(F.col("ImpressionId") != "")
    first = first_per_key(recs, "ImpressionId", ["file_path", "line_no", "Time"],
                          ["arrived_at", "file_path", "line_no"], count_as="copies")
    return first.select(F.col("ImpressionId").alias("impression_id"), "file_path", "line_no",
                        F.col("Time").alias("time_text"),
                        (F.col("copies") - 1).cast("bigint").alias("redeliveries"))


def redelivery_spans(lines: DataFrame) -> DataFrame:
    """Per ImpressionId delivered more than once: how many copies landed, the first
    and last arrival, and the whole seconds between them.  The span shows whether
    re-deliveries stay inside the horizon a deduplicating consumer assumes."""
    recs = quoted_records(lines, ["ImpressionId"], keep=["arrived_at"]).where(F.col("ImpressionId") != "")
    per_id = recs.groupBy(F.col("ImpressionId").alias("impression_id")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("arrived_at").alias("first_arrived"),
        F.max("arrived_at").alias("last_arrived"))
    span = F.floor((F.unix_micros("last_arrived") - F.unix_micros("first_arrived")) / 1_000_000)
    return per_id.where(F.col("copies") >= 2).select(
        "impression_id", "copies", "first_arrived", "last_arrived", span.cast("bigint").alias("span_seconds"))


def impression_field_profile(lines: DataFrame) -> DataFrame:
    """Per wide field: lines where it is empty, filled, and distinct non-empty texts.

    Fields are unpivoted to (position, value) and reduced to distinct pairs with
    their counts before the per-field totals."""
    t = with_tokens(lines.select("line"), csv_raw_fields("line")).where(F.size("tokens") == N_FIELDS)
    cells = t.select(F.posexplode("tokens").alias("pos", "raw")).select("pos", unquote(F.col("raw")).alias("value"))
    pairs = cells.groupBy("pos", "value").agg(F.count(F.lit(1)).alias("n"))
    per_field = pairs.groupBy("pos").agg(
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).cast("bigint").alias("empty"),
        F.sum(F.when(F.col("value") != "", F.col("n")).otherwise(0)).cast("bigint").alias("filled"),
        F.count(F.when(F.col("value") != "", 1)).alias("distinct_values"))
    names = F.array(*[F.lit(n) for n in WIDE_IMPRESSION_FIELDS])
    return per_field.select(F.get(names, F.col("pos")).alias("field"),
                            (F.col("pos") + 1).cast("int").alias("position"),
                            "empty", "filled", "distinct_values")


def _advertiser_users(lines: DataFrame) -> DataFrame:
    recs = quoted_records(lines, ["AdvertiserId", "UserId"])
    return recs.select(to_decimal_long("AdvertiserId", trim=True).alias("advertiser_id"), "UserId")


def unique_users_per_advertiser(lines: DataFrame) -> DataFrame:
    """Exact distinct non-empty users and line counts per advertiser id (decimal;
    NULL when empty or not an integer)."""
    per_user = (_advertiser_users(lines)
                .groupBy("advertiser_id", "UserId").agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("advertiser_id").agg(
        F.count(F.when(F.col("UserId") != "", 1)).alias("users"),
        F.sum("n").cast("bigint").alias("impressions"))


def approx_unique_users_per_advertiser(lines: DataFrame) -> DataFrame:
    """Approximate distinct users per advertiser id (HyperLogLog, about 1% relative
    error) with exact line counts.  A sketch of few users takes a few bytes, and the hot
    advertiser costs one sketch per task."""
    user = F.when(F.col("UserId") != "", F.col("UserId"))
    return _advertiser_users(lines).groupBy("advertiser_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(user, 14)), F.lit(0)).cast("double").alias("users_estimate"),
        F.count(F.lit(1)).alias("impressions"))


def user_frequency_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of impressions per non-empty user (rank
    error about 1/accuracy), and the exact number of users."""
    recs = quoted_records(lines, ["UserId"]).where(F.col("UserId") != "")
    per_user = recs.groupBy("UserId").agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    out = per_user.agg(q.alias("q"), F.count(F.lit(1)).alias("users"))
    return out.select(F.get("q", 0).cast("bigint").alias("p50"), F.get("q", 1).cast("bigint").alias("p90"),
                      F.get("q", 2).cast("bigint").alias("p99"), "users")


def impressions_by_device_and_product(lines: DataFrame) -> DataFrame:
    """Lines and distinct non-empty users per (DeviceCategory, Product) text."""
    recs = quoted_records(lines, ["DeviceCategory", "Product", "UserId"])
    per_user = recs.groupBy("DeviceCategory", "Product", "UserId").agg(F.count(F.lit(1)).alias("n"))
    out = per_user.groupBy("DeviceCategory", "Product").agg(
        F.sum("n").cast("bigint").alias("impressions"),
        F.count(F.when(F.col("UserId") != "", 1)).alias("users"))
    return out.select(F.col("DeviceCategory").alias("device_category"), F.col("Product").alias("product"),
                      "impressions", "users")


def landing_volume_by_collector_hour(feeds: dict[str, DataFrame]) -> DataFrame:
    """Files, lines and empty lines landed per (feed, collector folder, arrival hour).

    ``feeds`` maps a feed name to its line table.  Lines are reduced per file first,
    so the distinct file count needs no separate distinct aggregation."""
    parts = []
    for name, df in feeds.items():
        parts.append(df.select(F.lit(name).alias("feed"), "file_path", "arrived_at", "line"))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    segment = F.regexp_extract("file_path", r"(?:^|/)(collector-[^/]*)", 1)
    per_file = union.groupBy(
        "feed", F.when(segment != "", segment).alias("collector"),
        floor_to(F.col("arrived_at"), 3600).alias("hour"), "file_path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col("line") == "", 1).otherwise(0)).alias("e"))
    return per_file.groupBy("feed", "collector", "hour").agg(
        F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("lines"),
        F.sum("e").cast("bigint").alias("empty_lines"))


def number_text_lines(lines: DataFrame) -> DataFrame:
    """Every line's dense 0-based ordinal in (file_path, line_no) order."""
    return row_ordinal(lines.select("file_path", "line_no")).select("ordinal", "file_path", "line_no")


# --- the same results as DuckDB SQL over the tables as views (used by the tests) ----

_RECORDS = (f"SELECT arrived_at, file_path, line_no, t FROM (SELECT arrived_at, file_path, line_no, "
            f"{_dsql.csv_fields('line')} AS t FROM impression_lines) WHERE len(t) = 53")


def _f(name: str) -> str:
    return f"t[{_IDX[name] + 1}]"


DEDUPED_IMPRESSIONS_SQL = f"""
WITH r AS ({_RECORDS}),
k AS (SELECT {_f('ImpressionId')} AS impression_id, file_path, line_no, {_f('Time')} AS time_text,
             row_number() OVER (PARTITION BY {_f('ImpressionId')} ORDER BY arrived_at, file_path, line_no) AS rn,
             count(*) OVER (PARTITION BY {_f('ImpressionId')}) AS c
      FROM r WHERE {_f('ImpressionId')} <> '')
SELECT impression_id, file_path, line_no, time_text, c - 1 AS redeliveries FROM k WHERE rn = 1
"""

DEDUPED_FIRST_COPIES_SQL = f"""
SELECT impression_id, file_path, line_no, time_text FROM ({DEDUPED_IMPRESSIONS_SQL})
"""

REDELIVERY_SPANS_SQL = f"""
WITH r AS ({_RECORDS})
SELECT {_f('ImpressionId')} AS impression_id, count(*) AS copies, min(arrived_at) AS first_arrived,
  max(arrived_at) AS last_arrived,
  CAST(floor((epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) / 1000000) AS BIGINT) AS span_seconds
FROM r WHERE {_f('ImpressionId')} <> '' GROUP BY 1 HAVING count(*) >= 2
"""

FIELD_PROFILE_SQL = f"""
WITH r AS ({_RECORDS}), c AS (SELECT unnest(range(1, 54)) AS pos, unnest(t) AS v FROM r)
SELECT {list(WIDE_IMPRESSION_FIELDS)}[pos] AS field, CAST(pos AS INTEGER) AS position,
  count(*) FILTER (WHERE v = '') AS empty, count(*) FILTER (WHERE v <> '') AS filled,
  count(DISTINCT v) FILTER (WHERE v <> '') AS distinct_values
FROM c GROUP BY pos
"""

UNIQUE_USERS_PER_ADVERTISER_SQL = f"""
WITH r AS ({_RECORDS})
SELECT {_dsql.decimal_long(f"trim({_f('AdvertiserId')})")} AS advertiser_id,
  count(DISTINCT {_f('UserId')}) FILTER (WHERE {_f('UserId')} <> '') AS users, count(*) AS impressions
FROM r GROUP BY 1
"""

DEVICE_AND_PRODUCT_SQL = f"""
WITH r AS ({_RECORDS})
SELECT {_f('DeviceCategory')} AS device_category, {_f('Product')} AS product, count(*) AS impressions,
  count(DISTINCT {_f('UserId')}) FILTER (WHERE {_f('UserId')} <> '') AS users
FROM r GROUP BY 1, 2
"""


def _feed(name: str) -> str:
    return f"SELECT '{name}' AS feed, file_path, arrived_at, line FROM {name}"


LANDING_VOLUME_SQL = f"""
WITH u AS ({' UNION ALL '.join(_feed(n) for n in ['impression_lines', 'compact_lines', 'advertiser_lines',
                                                  'employee_lines', 'country_docs', 'text_lines'])})
SELECT feed, nullif(regexp_extract(file_path, '(?:^|/)(collector-[^/]*)', 1), '') AS collector,
  make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 3600000000) AS hour,
  count(DISTINCT file_path) AS files, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines
FROM u GROUP BY 1, 2, 3
"""

NUMBERED_TEXT_LINES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY file_path, line_no) - 1 AS BIGINT) AS ordinal, file_path, line_no
FROM text_lines
"""
