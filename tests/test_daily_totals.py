"""Totals refreshed run by run equal those counted at once, and a failed run leaves no trace."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from enrichkit import queries as q
from enrichkit.plans import daily_totals
from enrichkit.sources.landing import read_table
from tests.conftest import assert_same, duck, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_matches_duckdb_sql(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    assert_same(q.refresh_daily_totals(spark, base), duck(base), daily_totals.DAILY_TOTALS_SQL)


def test_failed_and_repeated_runs(spark, data_root, scratch_dir):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "impression_lines")
    early = lines.where(F.col("arrived_at") < "2026-12-04")
    path, days = f"{scratch_dir}/totals", [dt.date(2026, 12, day) for day in (4, 5, 6)]
    # Made up for the test: a line that cannot be read stops the run.
    broken = lines.withColumn("line", F.when(F.col("arrived_at") >= "2026-12-05", F.raise_error(F.lit("unreadable")))
                              .otherwise(F.col("line")).cast("string"))
    with pytest.raises(Exception, match="unreadable"):
        daily_totals.refresh_daily_totals(broken, path, days[0])
    assert daily_totals.daily_totals(spark, path).count() == 0
    assert daily_totals.refresh_daily_totals(early, path, days[0])
    totals = spark_rows(daily_totals.daily_totals(spark, path))
    with pytest.raises(Exception, match="unreadable"):
        daily_totals.refresh_daily_totals(broken, path, days[1])
    assert not daily_totals.refresh_daily_totals(early, path, days[1])
    assert spark_rows(daily_totals.daily_totals(spark, path)) == totals
    assert daily_totals.refresh_daily_totals(lines, path, days[2])  # old files are listed again, and not counted
    last = daily_totals.daily_totals(spark, path).groupBy("day").agg(F.max("total"))
    daily_totals.refresh_daily_totals(lines, f"{scratch_dir}/at-once", days[2])
    assert spark_rows(last) == spark_rows(daily_totals.daily_totals(spark, f"{scratch_dir}/at-once").select("day", "total"))
