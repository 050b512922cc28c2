"""Reproducible synthetic tables drawn from what has landed.

Rows are generated with ``spark.range`` and every value is a hash draw of (seed,
column, row key), so the same seed gives the same rows on any number of partitions
or executors, and a different seed gives different rows.  Values drawn "from a
table" pick a uniformly random row of that table: the table is numbered densely in
file order and joined on the drawn number (broadcast only when its measured size
allows).

Calendar-weighted volume: an interval's row count is its base count scaled by the
rate of its UTC hour and weekday and by a jitter factor in [1 - j, 1 + j].
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.synthetic import choice, draw, guid, random_text, row_key, uniform_int, uniform_unit
from enrichkit.functions.text import csv_field, csv_raw_fields, split_fields
from enrichkit.functions.time import floor_to
from enrichkit.operators.lookups import broadcast_decisions, lookup, prepare_dimension
from enrichkit.operators.records import with_tokens
from enrichkit.operators.ordinals import dense_index, row_ordinal_with_total
from enrichkit.plans.ingest import HEADER_PREFIX
from enrichkit.schemas import ADVERTISER_TYPES, WIDE_IMPRESSION_FIELDS
from enrichkit.session import saved
from enrichkit.sources.documents import valid_documents

# Traffic rate per UTC hour 0..23: 0.8, 1.0, 0.9, 0.7, 0.5, then 0.4 for hours 5-21,
# then 0.5, 0.6.
HOUR_RATES = [0.8, 1.0, 0.9, 0.7, 0.5] + [0.4] * 17 + [0.5, 0.6]

# Traffic rate per weekday, Sunday first.
WEEKDAY_RATES = [0.7, 0.7, 0.7, 0.5, 0.5, 1.0, 1.0]

# Creative sizes, targeting strings and connection types of generated impressions.
CREATIVE_SIZES = ["300x250", "728x90", "160x600", "320x50", "970x250", "336x280"]
BANDWIDTHS = ["cable", "dsl", "mobile-4g", "wifi"]


def _numbered(lookup_rows: DataFrame, value_cols: list[str], name: str) -> tuple[DataFrame, int]:
    """Lookup rows numbered 0..m-1 in file order, and m."""
    numbered, size = row_ordinal_with_total(lookup_rows)
    if size == 0:
        raise ValueError(f"the {name} lookup is empty; nothing to draw from")
    return numbered.select(F.col("ordinal").alias(f"{name}_idx"), *value_cols), size


def _draw_from(rows: DataFrame, name: str, numbered: DataFrame, size: int) -> DataFrame:
    """Join each row to a uniformly drawn row of ``numbered`` (keyed by
    ``<name>_idx``), drawn from the row's ``_key``.  The lookup's measured size
    decides between a broadcast and a shuffled join."""
    pick, idx = f"_{name}_pick", f"{name}_idx"
    rows = rows.withColumn(pick, F.pmod(draw(F.col("_key"), name), F.lit(size)))
    out = lookup(rows, numbered, pick, idx, on_miss="error")
    return out.drop(pick, idx)


def generate_advertisers(spark: SparkSession, advertiser_lines: DataFrame, country_docs: DataFrame,
                         n: int = 10_000, seed: int = 0, num_partitions: int | None = None) -> DataFrame:
    """``n`` advertisers: ID uniform in 1..10,000 (ids may repeat), TYPE uniform over
    the five types, NAME the second comma field of a random advertiser line (NULL if
    it has none), COUNTRY the alpha3 of a random valid country document."""
    names, n_names = _numbered(
        advertiser_lines.select("file_path", "line_no", F.get(split_fields("line"), 1).alias("name")),
        ["name"], "name")
    docs = valid_documents(country_docs.select("file_path", "line_no", "line"))
    countries, n_countries = _numbered(docs.select("file_path", "line_no", "alpha3"), ["alpha3"], "country")
    base = spark.range(0, n, 1, num_partitions).select(row_key(seed, F.col("id")).alias("_key"))
    base = base.select("_key", uniform_int(F.col("_key"), "ID", 1, 10_000).alias("ID"),
                       choice(F.col("_key"), "TYPE", ADVERTISER_TYPES).alias("TYPE"))
    out = _draw_from(base, "name", names, n_names)
    out = _draw_from(out, "country", countries, n_countries)
    return out.select("ID", F.col("name").alias("NAME"), "TYPE", F.col("alpha3").alias("COUNTRY"))


def arrival_span(lines: DataFrame, seconds: int = 15) -> tuple[int, int]:
    """(start, end) of a feed's arrivals in UTC epoch microseconds, rounded to
    ``seconds``: the least arrival rounded down, and the greatest rounded down plus one
    interval.  (0, 0) for a feed without lines."""
    row = lines.agg(F.unix_micros(floor_to(F.min("arrived_at"), seconds)).alias("lo"),
                    F.unix_micros(floor_to(F.max("arrived_at"), seconds)).alias("hi")).first()
    return (0, 0) if row["lo"] is None else (row["lo"], row["hi"] + seconds * 1_000_000)


def epoch_micros(at: datetime | int) -> int:
    """UTC epoch microseconds of a time; one without a zone is UTC."""
    if isinstance(at, int):
        return at
    at = at if at.tzinfo else at.replace(tzinfo=timezone.utc)
    return (at - datetime(1970, 1, 1, tzinfo=timezone.utc)) // timedelta(microseconds=1)


def timeline(spark: SparkSession, start, end, seed: int, count: int = 200, seconds: int = 15,
             jitter: float = 0.2, num_partitions: int | None = None) -> DataFrame:
    """One row per generated event: (k, j, _key, ts) where k is the interval number,
    j the event's number inside it, ``_key`` the row's draw key, and ``ts`` lies
    inside the interval."""
    start_us, end_us = epoch_micros(start), epoch_micros(end)
    size_us = seconds * 1_000_000
    n_intervals = max(0, -(-(end_us - start_us) // size_us))
    k = F.col("id")
    # UTC hour and weekday by arithmetic, independent of the session time zone;
    # 1970-01-01 was a Thursday (weekday 4 counting from Sunday).
    us = F.lit(start_us) + k * F.lit(size_us)
    hour = F.pmod(F.floor(us / F.lit(3_600_000_000)), F.lit(24)).cast("int")
    weekday = F.pmod(F.floor(us / F.lit(86_400_000_000)) + 4, F.lit(7)).cast("int")
    hour_rate = F.get(F.array(*[F.lit(r) for r in HOUR_RATES]), hour)
    day_rate = F.get(F.array(*[F.lit(r) for r in WEEKDAY_RATES]), weekday)
    u = (uniform_unit(row_key(seed, k), "jitter") * 2 - 1) * jitter
    rows = F.round(F.lit(float(count)) * hour_rate * day_rate * (F.lit(1.0) + u)).cast("int")
    intervals = spark.range(0, n_intervals, 1, num_partitions).select(F.col("id").alias("k"), rows.alias("n"))
    events = intervals.select("k", F.explode(F.when(F.col("n") > 0, F.sequence(F.lit(1), F.col("n")))
                                             .otherwise(F.array().cast("array<int>"))).alias("j"))
    keyed = events.select("k", "j", row_key(seed, F.col("k"), F.col("j")).alias("_key"))
    offset = F.pmod(draw(F.col("_key"), "ts"), F.lit(size_us))
    return keyed.select("k", "j", "_key", F.timestamp_micros(
        F.lit(start_us) + F.col("k") * F.lit(size_us) + offset).alias("ts"))


def generate_countries(spark: SparkSession, impression_lines: DataFrame, seed: int = 0,
                       start=None, end=None, count: int = 200,
                       num_partitions: int | None = None) -> DataFrame:
    """Calendar-weighted country events over the impression feed's arrival span
    (or [start, end)): ``count`` rows per 15-second interval scaled by hour and
    weekday rates with +-20% jitter; ID in 1..10,000, CD 2 and NAME 20 random
    alphanumeric characters."""
    if start is None or end is None:
        lo, hi = arrival_span(impression_lines)
        start = start if start is not None else lo
        end = end if end is not None else hi
    events = timeline(spark, start, end, seed, count=count, num_partitions=num_partitions)
    key = F.col("_key")
    return events.select(
        "ts", uniform_int(key, "ID", 1, 10_000).alias("ID"),
        random_text(key, "CD", 2).alias("CD"),
        random_text(key, "NAME", 20).alias("NAME"))


# Columns drawn together from one landed record, so that a place's region, metro,
# city and postal code agree, as do an operating system and its version.
DRAW_GROUPS = {
    "place": ["Region", "Metro", "City", "PostalCode"],
    "browser": ["Browser"],
    "system": ["OS", "OSVersion"],
    "domain": ["Domain"],
    "targeting": ["CustomTargeting"],
}


def landed_value_sets(impression_lines: DataFrame, groups: dict[str, list[str]]) -> tuple[DataFrame, dict]:
    """The distinct value combinations of each draw group among impression lines with
    53 quote-aware fields, numbered 0..m-1 per group, and each group's m.

    Header lines hold column names and are left out.  The feed is parsed once: the
    distinct values, as few as its vocabulary of places, browsers, systems and domains,
    are written below the checkpoint folder and numbered from there."""
    width = max(len(cols) for cols in groups.values())
    idx = {n: i for i, n in enumerate(WIDE_IMPRESSION_FIELDS)}
    data = impression_lines.select("line").where(~F.col("line").startswith(HEADER_PREFIX))
    recs = with_tokens(data, csv_raw_fields("line"))
    recs = recs.where(F.size("tokens") == len(WIDE_IMPRESSION_FIELDS))
    per_group = [F.struct(F.lit(g).alias("grp"),
                          *[(csv_field("tokens", idx[cols[i]]) if i < len(cols) else F.lit(None).cast("string"))
                            .alias(f"v{i}") for i in range(width)])
                 for g, cols in groups.items()]
    values = saved(recs.select(F.explode(F.array(*per_group)).alias("e")).select("e.*").distinct(), "landed-values")
    sizes = {r["grp"]: r["m"] for r in values.groupBy("grp").agg(F.count(F.lit(1)).alias("m")).collect()}
    missing = [g for g in groups if not sizes.get(g)]
    if missing:
        raise ValueError(f"no landed values to draw {missing} from")
    numbered = dense_index(values, "grp", [f"v{i}" for i in range(width)], "idx", max_groups=len(groups))
    return saved(numbered, "numbered-values"), sizes


def generate_impressions(spark: SparkSession, impression_lines: DataFrame,
                         fields: list[tuple[str, str, str]], seed: int = 0, count: int = 10,
                         seconds: int = 15, start=None, end=None,
                         num_partitions: int | None = None) -> DataFrame:
    """Compact impressions typed by ``fields`` (the compact schema file), with
    calendar-weighted volume over the feed's arrival span: ``count`` rows per
    ``seconds`` interval before weights.

    Places (region, metro, city, postal code), browsers, operating systems with
    their versions, domains and targeting strings are drawn uniformly from the
    distinct values found in landed impression lines (``landed_value_sets``);
    columns of one group come from one landed record, so an OS and its version
    agree."""
    lookups, sizes = landed_value_sets(impression_lines, DRAW_GROUPS)

    if start is None or end is None:
        lo, hi = arrival_span(impression_lines, seconds)
        start = start if start is not None else lo
        end = end if end is not None else hi
    events = timeline(spark, start, end, seed, count=count, seconds=seconds, num_partitions=num_partitions)
    key = F.col("_key")
    base = events.select(
        "_key", "ts",
        guid(key, "UserId").alias("UserId"),
        uniform_int(key, "AdvertiserId", 1, 10_000).alias("AdvertiserId"),
        uniform_int(key, "OrderId", 1, 1_000_000).alias("OrderId"),
        uniform_int(key, "LineItemId", 1, 100).alias("LineItemId"),
        uniform_int(key, "CreativeId", 1, 1_000_000).alias("CreativeId"),
        uniform_int(key, "CreativeVersion", 1, 10).alias("CreativeVersion"),
        choice(key, "CreativeSize", CREATIVE_SIZES).alias("CreativeSize"),
        uniform_int(key, "AdUnitId", 1, 1_000_000).alias("AdUnitId"),
        uniform_int(key, "CountryId", 1, 283).cast("string").alias("CountryId"),
        F.lit("United States").alias("Country"),
        *[uniform_int(key, c, 1, 100).alias(c) for c in
          ["RGNID", "MetroId", "CityId", "PostalCodeId", "BrowserId", "OSId", "BandwidthId"]],
        choice(key, "Bandwidth", BANDWIDTHS).alias("Bandwidth"),
        guid(key, "ImpressionId").alias("ImpressionId"))
    out = base
    tables = {group: lookups.where(F.col("grp") == group).select(
        "idx", *[F.col(f"v{i}").alias(c) for i, c in enumerate(cols)]) for group, cols in DRAW_GROUPS.items()}
    for (group, cols), small in zip(DRAW_GROUPS.items(), broadcast_decisions(*(
            table.select(F.to_json(F.struct("*")).alias("row")) for table in tables.values()))):
        table = prepare_dimension(tables[group], broadcast=small)
        left = out.withColumn("_pick", F.pmod(draw(key, group), F.lit(sizes[group]))).alias("o")
        joined = left.join(table.alias("t"), F.col("o._pick") == F.col("t.idx"), "left")
        out = joined.select(*[F.col(f"o.{c}") for c in out.columns],
                            *[F.col(f"t.{c}").alias(c) for c in cols])
    by_position = {
        0: F.col("ts"), 1: F.col("UserId"), 2: F.col("AdvertiserId"), 3: F.col("OrderId"),
        4: F.col("LineItemId"), 5: F.col("CreativeId"), 6: F.col("CreativeVersion"),
        7: F.col("CreativeSize"), 8: F.col("AdUnitId"), 9: F.col("CustomTargeting"),
        10: F.col("Domain"), 11: F.col("CountryId"), 12: F.col("Country"), 13: F.col("RGNID"),
        14: F.col("Region"), 15: F.col("MetroId"), 16: F.col("Metro"), 17: F.col("CityId"),
        18: F.col("City"), 19: F.col("PostalCodeId"), 20: F.col("PostalCode"),
        21: F.col("BrowserId"), 22: F.col("Browser"), 23: F.col("OSId"), 24: F.col("OS"),
        25: F.col("OSVersion"), 26: F.col("BandwidthId"), 27: F.col("Bandwidth"),
        28: F.col("ImpressionId"),
    }
    from enrichkit.schemas import WAREHOUSE_TYPE_NAMES
    cols = [by_position[i].cast(WAREHOUSE_TYPE_NAMES[t.upper()]).alias(name)
            for i, (name, t, _) in enumerate(fields)]
    return out.select(*cols)


def run_generate_advertisers(spark: SparkSession, advertiser_lines: DataFrame, country_docs: DataFrame,
                             path: str, n: int = 10_000, seed: int = 0) -> DataFrame:
    """Generate advertisers and write them as headerless CSV lines."""
    from enrichkit.sinks.writers import sink_csv
    out = generate_advertisers(spark, advertiser_lines, country_docs, n=n, seed=seed)
    sink_csv(out, path, header=False)
    return out


def run_generate_countries(spark: SparkSession, impression_lines: DataFrame, path: str,
                           seed: int = 0, start=None, end=None) -> DataFrame:
    """Generate country events and write them as headerless CSV lines."""
    from enrichkit.sinks.writers import sink_csv
    out = generate_countries(spark, impression_lines, seed=seed, start=start, end=end)
    sink_csv(out, path, header=False)
    return out


def run_generate_impressions(spark: SparkSession, impression_lines: DataFrame,
                             fields: list[tuple[str, str, str]], path: str, seed: int = 0,
                             start=None, end=None) -> DataFrame:
    """Generate compact impressions and write them as headerless CSV lines, the
    layout the compact load reads back."""
    from enrichkit.sinks.writers import sink_csv
    out = generate_impressions(spark, impression_lines, fields, seed=seed, start=start, end=end)
    sink_csv(out, path, header=False)
    return out


def as_csv_lines(df: DataFrame) -> DataFrame:
    """Rows rendered as headerless CSV text (values with commas or quotes quoted)."""
    return df.select(F.to_csv(F.struct(*[F.col(c) for c in df.columns]),
                              {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}).alias("value"))
