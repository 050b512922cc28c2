"""Jobs give the same rows whatever the partitioning of their inputs, which is what
a recomputation after a lost executor may see."""

from __future__ import annotations

import os

import pytest

from enrichkit.plans import country_docs, dimensions, enrichment, feed_reports, wordcount
from enrichkit.sources.landing import read_table
from tests.conftest import spark_rows


@pytest.fixture(scope="module")
def tables(spark, data_root):
    base = os.path.join(data_root, "odd")
    names = ["impression_lines", "country_lines", "advertiser_lines", "country_docs", "text_lines"]
    return {n: read_table(spark, base, n) for n in names}


def shaped(tables, parts):
    return {n: df.repartition(parts) for n, df in tables.items()}


JOBS = {
    "enrich": lambda t: enrichment.enrich_impressions(t["impression_lines"], t["country_lines"],
                                                      t["advertiser_lines"]),
    "enrich_shuffled": lambda t: enrichment.enrich_impressions(t["impression_lines"], t["country_lines"],
                                                             t["advertiser_lines"], broadcast=False),
    "dedupe": lambda t: feed_reports.dedupe_impressions(t["impression_lines"]),
    "csv_export": lambda t: country_docs.country_docs_to_csv(t["country_docs"]),
    "grouped_lines": lambda t: dimensions.group_advertiser_lines(t["advertiser_lines"]),
    "top_words": lambda t: wordcount.top_words(t["text_lines"]),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_on_any_partitioning(tables, name):
    one = spark_rows(JOBS[name](shaped(tables, 1)))
    seven = spark_rows(JOBS[name](shaped(tables, 7)))
    assert one == seven and len(one) > 0
