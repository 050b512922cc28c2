"""Approximate reports stay within their stated error bounds of exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from enrichkit.plans import feed_reports, wordcount
from enrichkit.sources.landing import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_unique_users_estimate_within_five_percent(spark, base):
    lines = read_table(spark, base, "impression_lines")
    exact = {r["advertiser_id"]: r for r in feed_reports.unique_users_per_advertiser(lines).collect()}
    approx = {r["advertiser_id"]: r for r in feed_reports.approx_unique_users_per_advertiser(lines).collect()}
    assert set(exact) == set(approx)
    for key, row in exact.items():
        est, users = approx[key]["users_estimate"], row["users"]
        assert approx[key]["impressions"] == row["impressions"]
        assert abs(est - users) <= (5 if users < 100 else 0.05 * users), (key, est, users)


def test_quantiles_rank_error(spark, base):
    lines = read_table(spark, base, "impression_lines")
    out = feed_reports.user_frequency_quantiles(lines).first()
    recs = feed_reports.quoted_records(lines, ["UserId"]).where(F.col("UserId") != "")
    counts = sorted(r["n"] for r in recs.groupBy("UserId").agg(F.count(F.lit(1)).alias("n")).collect())
    assert out["users"] == len(counts)
    for q, v in ((0.5, out["p50"]), (0.9, out["p90"]), (0.99, out["p99"])):
        frac = sum(1 for c in counts if c <= v) / len(counts)
        below = sum(1 for c in counts if c < v) / len(counts)
        # v is a valid answer if the rank interval of v comes within 0.01 of q.
        assert below - 0.01 <= q <= frac + 0.01, (q, v, below, frac)


def test_frequent_words_bounds(spark, base):
    lines = read_table(spark, base, "text_lines")
    exact = {r["word"]: r["count"] for r in wordcount.word_counts(lines).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["count_estimate"] for r in wordcount.frequent_words(lines).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0005 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.0001 * total for w in got)
