"""The published feed: every output equals what the single jobs return, from one scan."""

from __future__ import annotations

import os

import pytest

from enrichkit import queries as q
from enrichkit.plans import publish
from enrichkit.sources.landing import read_table
from tests.conftest import assert_same, duck, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_report(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    assert_same(q.publish_impressions(spark, base), duck(base), publish.LOAD_REPORT_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_outputs(spark, data_root, scratch_dir, scale):
    base = os.path.join(data_root, scale)
    tables = [read_table(spark, base, name) for name in ("impression_lines", "country_lines", "advertiser_lines")]
    totals = publish.publish_impressions(*tables, f"{scratch_dir}/out")
    enriched = publish.published_impressions(spark, f"{scratch_dir}/out")
    assert spark_rows(enriched.drop("day")) == spark_rows(q.enrich_impressions(spark, base))
    rejected = publish.rejected_lines(spark, f"{scratch_dir}/out")
    assert spark_rows(rejected.select("file_path", "line_no", "reason")) == spark_rows(
        q.impression_rejects(spark, base).select("file_path", "line_no", "reason"))
    assert totals["lines"] == tables[0].count() and totals["rejected"] == rejected.count()
    report = publish.load_report(spark, f"{scratch_dir}/out").collect()
    for name in ("country", "advertiser"):
        assert totals[f"{name}_missed"] == sum(row[f"{name}_misses"] or 0 for row in report)
    with pytest.raises(FileExistsError):
        publish.publish_impressions(*tables, f"{scratch_dir}/out")


def test_the_feed_is_scanned_once(spark, data_root):
    tables = [read_table(spark, os.path.join(data_root, "sf0.001"), name)
              for name in ("impression_lines", "country_lines", "advertiser_lines")]
    plan = publish.routed_impressions(*tables)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("impression_lines.parquet") == 1
