"""Ready-to-run jobs over a folder of landed tables.

Each function takes a session and the folder holding the Parquet line tables
(``impression_lines.parquet``, ``country_lines.parquet``, ...) and returns the
job's result as a DataFrame.  Jobs that write to given places are in
``enrichkit.loads`` and ``enrichkit.streaming``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.text import (FIELD_RUN_PATTERN, FIELD_RUN_SPACED_PATTERN, extract_runs,
                                      join_items, words)
from enrichkit.functions.text import split_fields as split_fields_expr
from enrichkit.plans import (compact, country_docs, daily_totals, dimensions, employees, enrichment,
                             feed_reports, ingest, merged_feed, publish, simulation, synthetic, wordcount)
from enrichkit.operators.records import conform, key_by, row_to_array
from enrichkit.schemas import COUNTRY_TABLE_SCHEMA, WIDE_IMPRESSION_FIELDS, struct_from_fields
from enrichkit.session import checkpoint_dir
from enrichkit.sinks.writers import sink_records
from enrichkit.sources.csv import scan_csv
from enrichkit.sources.documents import parse_json_lines, valid_documents
from enrichkit.sources.landing import read_table
from enrichkit.sources.schema_files import read_declared_fields


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


# --- enrichment -------------------------------------------------------------------

def enrich_impressions(spark, base_dir):
    """Impressions with country (NULL on a miss) and advertiser ('' on a miss)."""
    return enrichment.enrich_impressions(_t(spark, base_dir, "impression_lines"),
                                         _t(spark, base_dir, "country_lines"),
                                         _t(spark, base_dir, "advertiser_lines"))


def enrich_impressions_quoted(spark, base_dir):
    """The enrichment with quote-aware parsing: a quoted Browser holding commas
    stays one field, so the fields after it keep their names."""
    return enrichment.enrich_impressions(_t(spark, base_dir, "impression_lines"),
                                         _t(spark, base_dir, "country_lines"),
                                         _t(spark, base_dir, "advertiser_lines"), parser="csv")


def enrich_impressions_taps(spark, base_dir):
    """Rows at each stage of the enrichment, counted in the JSON lines it writes of them."""
    path = f"{checkpoint_dir(spark)}/enrichment-{uuid.uuid4().hex}"
    enrichment.run_enrich_impressions(_t(spark, base_dir, "impression_lines"), _t(spark, base_dir, "country_lines"),
                                      _t(spark, base_dir, "advertiser_lines"), taps_path=path)
    return enrichment.stage_row_counts(spark, path)


def publish_impressions(spark, base_dir):
    """The load report of the enriched feed, published by event day with rejected lines apart."""
    path = f"{checkpoint_dir(spark)}/published-{uuid.uuid4().hex}"
    publish.publish_impressions(_t(spark, base_dir, "impression_lines"), _t(spark, base_dir, "country_lines"),
                                _t(spark, base_dir, "advertiser_lines"), path)
    return publish.load_report(spark, path)


def impression_rejects(spark, base_dir):
    """Impression lines the plain split cannot name (over 53 or under 12 fields), with the reason."""
    return enrichment.impression_rejects(_t(spark, base_dir, "impression_lines"))


def country_lookup_misses(spark, base_dir):
    """Impression CountryId texts with no country row, and how many kept lines carry each."""
    return enrichment.country_lookup_misses(_t(spark, base_dir, "impression_lines"),
                                            _t(spark, base_dir, "country_lines"))


def advertiser_lookup_misses(spark, base_dir):
    """Impression AdvertiserId texts with no advertiser row, and how many kept lines carry each."""
    return enrichment.advertiser_lookup_misses(_t(spark, base_dir, "impression_lines"),
                                               _t(spark, base_dir, "advertiser_lines"))


def impressions_per_advertiser_day(spark, base_dir):
    """Daily impressions per advertiser id with the looked-up name and type."""
    return enrichment.impressions_per_advertiser_day(_t(spark, base_dir, "impression_lines"),
                                                     _t(spark, base_dir, "advertiser_lines"))


def impressions_per_country_day(spark, base_dir):
    """Daily impressions per matched country; misses grouped under NULL."""
    return enrichment.impressions_per_country_day(_t(spark, base_dir, "impression_lines"),
                                                  _t(spark, base_dir, "country_lines"))


def advertiser_type_share_by_country(spark, base_dir):
    """Each country's impressions split by advertiser type, with shares."""
    return enrichment.advertiser_type_share_by_country(_t(spark, base_dir, "impression_lines"),
                                                       _t(spark, base_dir, "country_lines"),
                                                       _t(spark, base_dir, "advertiser_lines"))


# --- windowed ingest and landing reports -----------------------------------------------

def ingest_impressions_windowed(spark, base_dir):
    """Impression lines of at most 53 fields, named, with 15-second window bounds."""
    return ingest.ingest_impressions_windowed(_t(spark, base_dir, "impression_lines"))


def refresh_daily_totals(spark, base_dir):
    """Daily impression totals, refreshed once per landing date from that date's files."""
    path = f"{checkpoint_dir(spark)}/daily-totals-{uuid.uuid4().hex}"
    return daily_totals.refresh_by_landing_date(_t(spark, base_dir, "impression_lines"), path)


def tumbling_window_impressions(spark, base_dir):
    """Every impression line's event time and 15-second window (NULL kept)."""
    return ingest.tumbling_window_impressions(_t(spark, base_dir, "impression_lines"))


def impressions_per_window(spark, base_dir):
    """Impressions per 15-second window, plus a NULL-window row."""
    return ingest.impressions_per_window(_t(spark, base_dir, "impression_lines"))


def window_counts_per_advertiser(spark, base_dir):
    """Impressions per 15-second window and advertiser id text."""
    return ingest.window_counts_per_advertiser(_t(spark, base_dir, "impression_lines"))


def scan_impression_day(spark, base_dir):
    """Lines of the impression files matching one day's path glob."""
    return ingest.scan_impression_day(_t(spark, base_dir, "impression_lines"))


def malformed_line_report(spark, base_dir):
    """Per landed impression file, lines counted by shape."""
    return ingest.malformed_line_report(_t(spark, base_dir, "impression_lines"))


def late_impressions(spark, base_dir):
    """Impression lines that landed more than an hour after their event time."""
    return ingest.late_impressions(_t(spark, base_dir, "impression_lines"))


def compact_late_impressions(spark, base_dir):
    """Simulator lines that landed more than an hour after their event time."""
    return ingest.late_impressions(_t(spark, base_dir, "compact_lines"))


# --- word counts ------------------------------------------------------------------

def word_count_text(spark, base_dir):
    """Word counts as 'word: count' lines."""
    return wordcount.word_count_text(_t(spark, base_dir, "text_lines"))


def word_count_table(spark, base_dir):
    """(word, count) for every distinct word."""
    return wordcount.word_count_table(_t(spark, base_dir, "text_lines"))


def top_words(spark, base_dir):
    """The 100 most frequent words, ranked."""
    return wordcount.top_words(_t(spark, base_dir, "text_lines"))


def approx_frequent_words(spark, base_dir):
    """Words with at least 0.1% of all word occurrences, with counts."""
    return wordcount.frequent_words(_t(spark, base_dir, "text_lines"))


def number_text_lines(spark, base_dir):
    """Dense 0-based ordinals of text lines in file order."""
    return feed_reports.number_text_lines(_t(spark, base_dir, "text_lines"))


# --- dimensions -------------------------------------------------------------------

def load_countries(spark, base_dir):
    """Typed country rows by run extraction (rejects quarantined)."""
    return dimensions.load_countries(_t(spark, base_dir, "country_lines"))[0]


def load_countries_split(spark, base_dir):
    """Typed country rows by plain comma split (rejects quarantined)."""
    return dimensions.load_countries_split(_t(spark, base_dir, "country_lines"))[0]


def load_advertisers(spark, base_dir):
    """Typed advertiser rows by spaced run extraction (rejects quarantined)."""
    return dimensions.load_advertisers(_t(spark, base_dir, "advertiser_lines"))[0]


def dedupe_advertiser_dimension(spark, base_dir):
    """One advertiser row per id text: the latest landed line, with versions."""
    return dimensions.dedupe_advertiser_dimension(_t(spark, base_dir, "advertiser_lines"))


def dedupe_country_dimension(spark, base_dir):
    """One country row per id text: the latest landed line."""
    return dimensions.dedupe_country_dimension(_t(spark, base_dir, "country_lines"))


def advertiser_conflicts(spark, base_dir):
    """Advertiser ids issued on at least two distinct lines."""
    return dimensions.advertiser_conflicts(_t(spark, base_dir, "advertiser_lines"))


def group_advertiser_lines(spark, base_dir):
    """Per advertiser id text, every line carrying it, sorted."""
    return dimensions.group_advertiser_lines(_t(spark, base_dir, "advertiser_lines"))


def redelimit_country_lines(spark, base_dir):
    """Country lines with every comma turned into a pipe."""
    return dimensions.redelimit_country_lines(_t(spark, base_dir, "country_lines"))


# --- employees --------------------------------------------------------------------

def join_employees(spark, base_dir):
    """Employees with their department; an unknown department fails the job."""
    return employees.join_employees(_t(spark, base_dir, "employee_lines"),
                                    _t(spark, base_dir, "department_lines"))[0]


def join_employees_positional(spark, base_dir):
    """Employee and department token lists joined on positions 3 and 1."""
    return employees.join_employees_positional(_t(spark, base_dir, "employee_lines"),
                                               _t(spark, base_dir, "department_lines"))


def employees_per_department(spark, base_dir):
    """Head count per department after the strict join."""
    return employees.employees_per_department(_t(spark, base_dir, "employee_lines"),
                                              _t(spark, base_dir, "department_lines"))


def distinct_employee_lines(spark, base_dir):
    """Each distinct employee line with its number of copies."""
    return employees.distinct_employee_lines(_t(spark, base_dir, "employee_lines"))


def unpivot_employee_fields(spark, base_dir):
    """One (name, value) row per present employee field."""
    return employees.unpivot_employee_fields(_t(spark, base_dir, "employee_lines"))


def department_rows_with_header(spark, base_dir):
    """The department header row plus every department line's tokens."""
    return employees.department_rows_with_header(_t(spark, base_dir, "department_lines"))


# --- country documents ------------------------------------------------------------

def flatten_country_docs(spark, base_dir):
    """The first 22 country documents, numbered, arrays comma-joined."""
    return country_docs.flatten_country_docs(_t(spark, base_dir, "country_docs"))


def country_docs_to_csv(spark, base_dir):
    """Country documents as ASCII CSV rows, numbered, first one skipped."""
    return country_docs.country_docs_to_csv(_t(spark, base_dir, "country_docs"))


def country_docs_unquoted_lines(spark, base_dir):
    """Country documents as unquoted comma-joined lines."""
    return country_docs.country_docs_unquoted_lines(_t(spark, base_dir, "country_docs"))


def explode_calling_codes(spark, base_dir):
    """One row per country document and calling code."""
    return country_docs.explode_calling_codes(_t(spark, base_dir, "country_docs"))


def currency_doc_counts(spark, base_dir):
    """Documents and distinct alpha2 codes per currency code."""
    return country_docs.currency_doc_counts(_t(spark, base_dir, "country_docs"))


def latest_country_doc_per_alpha2(spark, base_dir):
    """The most recently landed document per alpha2 code."""
    return country_docs.latest_country_doc_per_alpha2(_t(spark, base_dir, "country_docs"))


# --- compact impressions ----------------------------------------------------------

def schema_fields(spark, base_dir):
    """Every field declared by every schema file, typed."""
    return compact.schema_fields(_t(spark, base_dir, "schema_files"))


def load_compact_impressions(spark, base_dir):
    """Compact simulator lines typed by the schema file (rejects quarantined)."""
    return compact.load_compact_impressions(_t(spark, base_dir, "compact_lines"),
                                            _t(spark, base_dir, "schema_files"))[0]


def compact_reject_summary(spark, base_dir):
    """Rejected compact lines per reason, with line and file counts."""
    return compact.compact_reject_summary(_t(spark, base_dir, "compact_lines"),
                                          _t(spark, base_dir, "schema_files"))


def enrich_compact_impressions(spark, base_dir):
    """Typed compact impressions with country and advertiser columns."""
    return compact.enrich_compact_impressions(_t(spark, base_dir, "compact_lines"),
                                              _t(spark, base_dir, "schema_files"),
                                              _t(spark, base_dir, "country_lines"),
                                              _t(spark, base_dir, "advertiser_lines"))


def merge_impression_feeds(spark, base_dir):
    """The impressions of both feeds in one typed table, each once; rejected lines are quarantined."""
    fields = read_declared_fields(_t(spark, base_dir, "schema_files"), compact.COMPACT_SCHEMA_SUFFIX)
    return merged_feed.merge_impression_feeds(_t(spark, base_dir, "impression_lines"), _t(spark, base_dir, "compact_lines"),
                                              fields, f"{checkpoint_dir(spark)}/merged-feed-{uuid.uuid4().hex}")


# --- quote-aware feed reports -----------------------------------------------------

def dedupe_impressions(spark, base_dir):
    """One row per ImpressionId: the first landed copy and the re-delivery count."""
    return feed_reports.dedupe_impressions(_t(spark, base_dir, "impression_lines"))


def redelivery_spans(spark, base_dir):
    """Per re-delivered ImpressionId, copies and seconds between first and last arrival."""
    return feed_reports.redelivery_spans(_t(spark, base_dir, "impression_lines"))


def impression_field_profile(spark, base_dir):
    """Per wide field: empty, filled and distinct non-empty counts."""
    return feed_reports.impression_field_profile(_t(spark, base_dir, "impression_lines"))


def unique_users_per_advertiser(spark, base_dir):
    """Exact distinct users and lines per advertiser id."""
    return feed_reports.unique_users_per_advertiser(_t(spark, base_dir, "impression_lines"))


def approx_unique_users_per_advertiser(spark, base_dir):
    """Approximate distinct users (HyperLogLog++) and exact lines per advertiser id."""
    return feed_reports.approx_unique_users_per_advertiser(_t(spark, base_dir, "impression_lines"))


def user_frequency_quantiles(spark, base_dir):
    """Median, 90th and 99th percentile of impressions per user."""
    return feed_reports.user_frequency_quantiles(_t(spark, base_dir, "impression_lines"))


def impressions_by_device_and_product(spark, base_dir):
    """Lines and distinct users per device category and product."""
    return feed_reports.impressions_by_device_and_product(_t(spark, base_dir, "impression_lines"))


LANDING_FEEDS = ["impression_lines", "compact_lines", "advertiser_lines", "employee_lines",
                 "country_docs", "text_lines"]


def landing_volume_by_collector_hour(spark, base_dir):
    """Files, lines and empty lines landed per feed, collector and hour."""
    return feed_reports.landing_volume_by_collector_hour(
        {name: _t(spark, base_dir, name) for name in LANDING_FEEDS})


# --- synthetic data ---------------------------------------------------------------

def generate_advertisers(spark, base_dir, n: int = 10_000, seed: int = 0):
    """A reproducible synthetic advertiser table drawn from landed lines."""
    return synthetic.generate_advertisers(spark, _t(spark, base_dir, "advertiser_lines"),
                                          _t(spark, base_dir, "country_docs"), n=n, seed=seed)


def generate_countries(spark, base_dir, seed: int = 0):
    """Reproducible calendar-weighted country events over the feed's arrival span."""
    return synthetic.generate_countries(spark, _t(spark, base_dir, "impression_lines"), seed=seed)


def generate_impressions(spark, base_dir, seed: int = 0):
    """Reproducible compact impressions drawn from landed values, typed by the schema file."""
    fields = read_declared_fields(_t(spark, base_dir, "schema_files"), compact.COMPACT_SCHEMA_SUFFIX)
    return synthetic.generate_impressions(spark, _t(spark, base_dir, "impression_lines"), fields, seed=seed)


def simulate_impression_feed(spark, base_dir, n: int = 200_000, seed: int = 0):
    """A load-test impression table in which values come as often as in the landed feed."""
    return simulation.simulate_impressions(spark, _t(spark, base_dir, "impression_lines"), n=n, seed=seed)


# --- jobs that write files or tables and return what a reader finds there -------------

def _new_path(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def exported_country_docs(spark, base_dir):
    """The CSV export of the country documents, read back with its quotes and empty fields."""
    path = _new_path(spark, "country-docs")
    written = country_docs.run_country_docs_to_csv(_t(spark, base_dir, "country_docs"), path)
    return scan_csv(spark, path, written.schema, header=False)


def written_word_counts(spark, base_dir):
    """The lines of the text files that the word count writes."""
    path = _new_path(spark, "word-counts")
    wordcount.word_count_text(_t(spark, base_dir, "text_lines"), path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def appended_advertisers(spark, base_dir):
    """The advertiser table after a load has appended to it."""
    table = f"advertisers_{uuid.uuid4().hex}"
    dimensions.run_load_advertisers(_t(spark, base_dir, "advertiser_lines"), "table", table=table)
    return spark.table(table)


def routed_countries(spark, base_dir):
    """The country dimension as its JSON-lines files hold it."""
    path = _new_path(spark, "countries")
    dimensions.run_load_countries(_t(spark, base_dir, "country_lines"), "file", path=path)
    return spark.read.schema(COUNTRY_TABLE_SCHEMA).json(path)


def keyed_department_records(spark, base_dir):
    """Departments by id, each with its fields as one array, as the records file holds them."""
    path = _new_path(spark, "departments")
    fields = row_to_array(employees.department_dimension(_t(spark, base_dir, "department_lines")))
    sink_records(key_by(fields.withColumn("id", F.get("tokens", F.lit(0))), "id"), path)
    return spark.read.schema("key string, row struct<tokens: array<string>>").json(path).select("key", "row.tokens")


# --- single operators over the landed tables ---------------------------------------

def split_fields(spark, base_dir):
    """Impression lines split on every comma (empty fields kept, quotes ignored)."""
    lines = _t(spark, base_dir, "impression_lines")
    return lines.select("file_path", "line_no", split_fields_expr("line").alias("tokens"))


def extract_fields(spark, base_dir):
    """Country lines as runs of letters, digits, underscore and apostrophe."""
    lines = _t(spark, base_dir, "country_lines")
    return lines.select("file_path", "line_no", extract_runs("line", FIELD_RUN_PATTERN).alias("tokens"))


def extract_fields_spaced(spark, base_dir):
    """Advertiser lines as runs that may hold spaces and '#', so 'Acme #2' stays whole."""
    lines = _t(spark, base_dir, "advertiser_lines")
    return lines.select("file_path", "line_no", extract_runs("line", FIELD_RUN_SPACED_PATTERN).alias("tokens"))


def name_fields(spark, base_dir):
    """Impression lines of at most 53 fields as the 53 wide field names (NULL for
    missing trailing fields), without windows."""
    return ingest.ingest_impressions_windowed(_t(spark, base_dir, "impression_lines")).select(
        *WIDE_IMPRESSION_FIELDS)


def prefix_columns(spark, base_dir):
    """Kept impression lines as ``impression_<field>`` columns."""
    return enrichment.named_impressions(_t(spark, base_dir, "impression_lines"))


def lookup_left(spark, base_dir):
    """Impressions with the country lookup only: a miss leaves the country columns NULL."""
    facts = enrichment.named_impressions(_t(spark, base_dir, "impression_lines"))
    return enrichment.attach_country(facts, _t(spark, base_dir, "country_lines"))


def lookup_default(spark, base_dir):
    """Impressions with the advertiser lookup only: a miss fills the advertiser columns with ''."""
    facts = enrichment.named_impressions(_t(spark, base_dir, "impression_lines"))
    return enrichment.attach_advertiser(facts, _t(spark, base_dir, "advertiser_lines"))


def unique_dimension(spark, base_dir):
    """The advertiser lookup as the enrichment uses it: one row per id text."""
    return enrichment.advertiser_dimension(_t(spark, base_dir, "advertiser_lines"))


def explode_words(spark, base_dir):
    """One row per word occurrence, with the line it came from."""
    lines = _t(spark, base_dir, "text_lines")
    return lines.select("file_path", "line_no", F.explode(words("line")).alias("word"))


def join_arrays(spark, base_dir):
    """Each valid country document's array fields as comma-joined text ([] gives '')."""
    docs = valid_documents(_t(spark, base_dir, "country_docs").select("file_path", "line_no", "line"))
    return docs.select("file_path", "line_no", *[join_items(c).alias(c) for c in country_docs.ARRAY_FIELDS])


def scan_json_lines(spark, base_dir):
    """Every country document line parsed with the document schema, flagged valid or not."""
    return parse_json_lines(_t(spark, base_dir, "country_docs").select("file_path", "line_no", "line"))


def generate_timeline(spark, base_dir, seed: int = 0):
    """The calendar-weighted event timeline over the impression feed's arrival span:
    200 events per 15-second interval before hour, weekday and jitter weights."""
    imp = _t(spark, base_dir, "impression_lines")
    start, end = synthetic.arrival_span(imp)
    return synthetic.timeline(spark, start, end, seed).select("k", "j", "ts")


# --- audience ---------------------------------------------------------------------


def employees_by_country_gender(spark, base_dir):
    """Head count per employee country and gender after the strict department join."""
    return employees.employees_by_country_gender(_t(spark, base_dir, "employee_lines"),
                                                 _t(spark, base_dir, "department_lines"))


def conform_schema(spark, base_dir):
    """Loaded advertiser rows fitted to the declared advertiser table schema."""
    fields = read_declared_fields(_t(spark, base_dir, "schema_files"), "/advertiser.json")
    return conform(dimensions.load_advertisers(_t(spark, base_dir, "advertiser_lines"))[0], struct_from_fields(fields))
