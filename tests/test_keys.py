"""Jobs that promise one row per key return exactly that, on tables with nulls,
repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from enrichkit import queries as q

KEYS = {
    "advertiser_conflicts": ["advertiser_id"],
    "advertiser_lookup_misses": ["impression_advertiserid"],
    "advertiser_type_share_by_country": ["country_countryname", "advertiser_advertisertype"],
    "approx_frequent_words": ["word"],
    "approx_unique_users_per_advertiser": ["advertiser_id"],
    "compact_reject_summary": ["reason"],
    "country_docs_to_csv": ["id"],
    "country_docs_unquoted_lines": ["file_path", "line_no"],
    "country_lookup_misses": ["impression_countryid"],
    "currency_doc_counts": ["currency"],
    "dedupe_advertiser_dimension": ["advertiser_id"],
    "dedupe_country_dimension": ["country_id"],
    "dedupe_impressions": ["impression_id"],
    "distinct_employee_lines": ["line"],
    "employees_per_department": ["dept_dept_id"],
    "explode_calling_codes": ["file_path", "line_no", "position"],
    "flatten_country_docs": ["id"],
    "group_advertiser_lines": ["advertiser_id"],
    "impression_field_profile": ["field"],
    "impression_rejects": ["file_path", "line_no"],
    "impressions_by_device_and_product": ["device_category", "product"],
    "impressions_per_advertiser_day": ["day", "advertiser_id"],
    "impressions_per_country_day": ["day", "country_id"],
    "impressions_per_window": ["window_start"],
    "landing_volume_by_collector_hour": ["feed", "collector", "hour"],
    "late_impressions": ["file_path", "line_no"],
    "latest_country_doc_per_alpha2": ["alpha2"],
    "malformed_line_report": ["file_path"],
    "number_text_lines": ["ordinal"],
    "redelimit_country_lines": ["file_path", "line_no"],
    "redelivery_spans": ["impression_id"],
    "scan_impression_day": ["file_path", "line_no"],
    "schema_fields": ["path", "position"],
    "top_words": ["rank"],
    "tumbling_window_impressions": ["file_path", "line_no"],
    "unique_users_per_advertiser": ["advertiser_id"],
    "unpivot_employee_fields": ["file_path", "line_no", "name"],
    "window_counts_per_advertiser": ["window_start", "advertiser_id"],
    "word_count_table": ["word"],
    "word_count_text": ["line"],
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(KEYS))
def test_one_row_per_key(spark, data_root, name, scale):
    df = getattr(q, name)(spark, os.path.join(data_root, scale))
    keys = KEYS[name]
    # NULL is a key value of its own, so keys are compared null-safely.
    dupes = df.groupBy(*[F.col(k) for k in keys]).count().where("count > 1")
    assert dupes.count() == 0, dupes.limit(5).collect()
