"""Every job with a stated result equals its DuckDB SQL, on the small
tables, the odd tables (nulls, repeated rows and keys) and the 0.01 scale."""

from __future__ import annotations

import os

import pytest

from enrichkit import queries as q
from enrichkit.plans import (compact, country_docs, dimensions, employees, enrichment,
                             feed_reports, ingest, wordcount)
from tests.conftest import assert_same, duck

CASES = {
    "enrich_impressions": (q.enrich_impressions, enrichment.ENRICHED_IMPRESSIONS_SQL),
    "impression_rejects": (q.impression_rejects, enrichment.IMPRESSION_REJECTS_SQL),
    "country_lookup_misses": (q.country_lookup_misses, enrichment.COUNTRY_LOOKUP_MISSES_SQL),
    "advertiser_lookup_misses": (q.advertiser_lookup_misses, enrichment.ADVERTISER_LOOKUP_MISSES_SQL),
    "impressions_per_advertiser_day": (q.impressions_per_advertiser_day,
                                       enrichment.IMPRESSIONS_PER_ADVERTISER_DAY_SQL),
    "impressions_per_country_day": (q.impressions_per_country_day, enrichment.IMPRESSIONS_PER_COUNTRY_DAY_SQL),
    "advertiser_type_share_by_country": (q.advertiser_type_share_by_country,
                                         enrichment.ADVERTISER_TYPE_SHARE_SQL),
    "ingest_impressions_windowed": (q.ingest_impressions_windowed, ingest.WINDOWED_IMPRESSIONS_SQL),
    "tumbling_window_impressions": (q.tumbling_window_impressions, ingest.TUMBLING_WINDOWS_SQL),
    "impressions_per_window": (q.impressions_per_window, ingest.IMPRESSIONS_PER_WINDOW_SQL),
    "window_counts_per_advertiser": (q.window_counts_per_advertiser, ingest.WINDOW_COUNTS_PER_ADVERTISER_SQL),
    "scan_impression_day": (q.scan_impression_day, ingest.SCAN_IMPRESSION_DAY_SQL),
    "malformed_line_report": (q.malformed_line_report, ingest.MALFORMED_LINE_REPORT_SQL),
    "late_impressions": (q.late_impressions, ingest.LATE_IMPRESSIONS_SQL),
    "word_count_table": (q.word_count_table, wordcount.WORD_COUNTS_SQL),
    "word_count_text": (q.word_count_text, wordcount.WORD_COUNT_LINES_SQL),
    "top_words": (q.top_words, wordcount.TOP_WORDS_SQL),
    "approx_frequent_words": (q.approx_frequent_words, wordcount.FREQUENT_WORDS_SQL),
    "number_text_lines": (q.number_text_lines, feed_reports.NUMBERED_TEXT_LINES_SQL),
    "load_countries": (q.load_countries, dimensions.LOAD_COUNTRIES_SQL),
    "load_countries_split": (q.load_countries_split, dimensions.LOAD_COUNTRIES_SPLIT_SQL),
    "load_advertisers": (q.load_advertisers, dimensions.LOAD_ADVERTISERS_SQL),
    "dedupe_advertiser_dimension": (q.dedupe_advertiser_dimension, dimensions.DEDUPED_ADVERTISERS_SQL),
    "dedupe_country_dimension": (q.dedupe_country_dimension, dimensions.DEDUPED_COUNTRIES_SQL),
    "advertiser_conflicts": (q.advertiser_conflicts, dimensions.ADVERTISER_CONFLICTS_SQL),
    "group_advertiser_lines": (q.group_advertiser_lines, dimensions.GROUPED_ADVERTISER_LINES_SQL),
    "redelimit_country_lines": (q.redelimit_country_lines, dimensions.REDELIMITED_COUNTRY_LINES_SQL),
    "join_employees": (q.join_employees, employees.JOINED_EMPLOYEES_SQL),
    "employees_per_department": (q.employees_per_department, employees.EMPLOYEES_PER_DEPARTMENT_SQL),
    "join_employees_positional": (q.join_employees_positional, employees.POSITIONAL_EMPLOYEES_SQL),
    "distinct_employee_lines": (q.distinct_employee_lines, employees.DISTINCT_EMPLOYEE_LINES_SQL),
    "unpivot_employee_fields": (q.unpivot_employee_fields, employees.UNPIVOTED_EMPLOYEE_FIELDS_SQL),
    "department_rows_with_header": (q.department_rows_with_header, employees.DEPARTMENT_ROWS_WITH_HEADER_SQL),
    "flatten_country_docs": (q.flatten_country_docs, country_docs.FLATTENED_DOCS_SQL),
    "country_docs_to_csv": (q.country_docs_to_csv, country_docs.COUNTRY_DOCS_CSV_SQL),
    "country_docs_unquoted_lines": (q.country_docs_unquoted_lines, country_docs.UNQUOTED_DOC_LINES_SQL),
    "explode_calling_codes": (q.explode_calling_codes, country_docs.CALLING_CODES_SQL),
    "currency_doc_counts": (q.currency_doc_counts, country_docs.CURRENCY_DOC_COUNTS_SQL),
    "latest_country_doc_per_alpha2": (q.latest_country_doc_per_alpha2, country_docs.LATEST_DOC_PER_ALPHA2_SQL),
    "schema_fields": (q.schema_fields, compact.SCHEMA_FIELDS_SQL),
    "load_compact_impressions": (q.load_compact_impressions, compact.COMPACT_IMPRESSIONS_SQL),
    "compact_reject_summary": (q.compact_reject_summary, compact.COMPACT_REJECT_SUMMARY_SQL),
    "enrich_compact_impressions": (q.enrich_compact_impressions, compact.ENRICHED_COMPACT_SQL),
    "dedupe_impressions": (q.dedupe_impressions, feed_reports.DEDUPED_IMPRESSIONS_SQL),
    "impression_field_profile": (q.impression_field_profile, feed_reports.FIELD_PROFILE_SQL),
    "unique_users_per_advertiser": (q.unique_users_per_advertiser, feed_reports.UNIQUE_USERS_PER_ADVERTISER_SQL),
    "impressions_by_device_and_product": (q.impressions_by_device_and_product,
                                          feed_reports.DEVICE_AND_PRODUCT_SQL),
    "landing_volume_by_collector_hour": (q.landing_volume_by_collector_hour, feed_reports.LANDING_VOLUME_SQL),
    "split_fields": (q.split_fields, enrichment.SPLIT_IMPRESSION_LINES_SQL),
    "extract_fields": (q.extract_fields, dimensions.COUNTRY_RUNS_SQL),
    "extract_fields_spaced": (q.extract_fields_spaced, dimensions.ADVERTISER_SPACED_RUNS_SQL),
    "name_fields": (q.name_fields, ingest.NAMED_IMPRESSION_FIELDS_SQL),
    "prefix_columns": (q.prefix_columns, enrichment.PREFIXED_IMPRESSIONS_SQL),
    "lookup_left": (q.lookup_left, enrichment.COUNTRY_LOOKUP_SQL),
    "lookup_default": (q.lookup_default, enrichment.ADVERTISER_LOOKUP_SQL),
    "unique_dimension": (q.unique_dimension, enrichment.ADVERTISER_DIMENSION_SQL),
    "explode_words": (q.explode_words, wordcount.WORD_OCCURRENCES_SQL),
    "join_arrays": (q.join_arrays, country_docs.JOINED_DOC_ARRAYS_SQL),
    "enrich_impressions_quoted": (q.enrich_impressions_quoted, enrichment.ENRICHED_QUOTED_IMPRESSIONS_SQL),
    "exported_country_docs": (q.exported_country_docs, country_docs.COUNTRY_DOCS_CSV_SQL),
    "written_word_counts": (q.written_word_counts, wordcount.WORD_COUNT_LINES_SQL),
    "appended_advertisers": (q.appended_advertisers, dimensions.LOAD_ADVERTISERS_SQL),
    "routed_countries": (q.routed_countries, dimensions.LOAD_COUNTRIES_SQL),
    "keyed_department_records": (q.keyed_department_records, employees.KEYED_DEPARTMENTS_SQL),
    "redelivery_spans": (q.redelivery_spans, feed_reports.REDELIVERY_SPANS_SQL),
    "compact_late_impressions": (q.compact_late_impressions, ingest.LATE_COMPACT_IMPRESSIONS_SQL),
}

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    job, sql = CASES[name]
    assert_same(job(spark, base), duck(base), sql)
