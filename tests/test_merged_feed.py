"""Both impression feeds in one table, and what is left out of it."""

from __future__ import annotations

import os

import pytest

from enrichkit import queries as q
from enrichkit.plans import compact, merged_feed
from enrichkit.sources.landing import read_table
from tests.conftest import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_matches_duckdb_sql(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    assert_same(q.merge_impression_feeds(spark, base), duck(base), merged_feed.MERGED_FEED_SQL)


def test_every_line_is_accepted_or_quarantined(spark, data_root, scratch_dir):
    base = os.path.join(data_root, "sf0.001")
    feeds = [read_table(spark, base, name) for name in ("impression_lines", "compact_lines")]
    merged_feed.merge_impression_feeds(*feeds, compact.COMPACT_LAYOUT, f"{scratch_dir}/out")
    rejected = merged_feed.quarantined_lines(spark, f"{scratch_dir}/out")
    typed = merged_feed.typed_feeds(*feeds, compact.COMPACT_LAYOUT)
    assert typed.count() == sum(feed.count() for feed in feeds)
    assert rejected.count() == typed.where("reason IS NOT NULL").count() > 0
    of_compact = q.load_compact_impressions(spark, base).where("ImpressionId <> ''").count()
    assert typed.where("reason IS NULL AND feed = 'compact'").count() == of_compact
