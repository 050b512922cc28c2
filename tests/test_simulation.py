"""Simulated impressions: shares as in the feed, combinations that occur there, the same rows every time."""

from __future__ import annotations

import math
import os
from collections import Counter

from pyspark.sql import functions as F

from enrichkit import queries as q
from enrichkit.functions.text import to_decimal_long
from enrichkit.functions.time import parse_event_time
from enrichkit.plans import simulation
from enrichkit.plans.feed_reports import quoted_records
from enrichkit.sources.landing import read_table


def test_shares_and_combinations(spark, data_root):
    n, base = 20_000, os.path.join(data_root, "sf0.001")
    source = quoted_records(read_table(spark, base, "impression_lines"), list(simulation.SOURCE_FIELDS.values()))
    source = source.withColumn("at", parse_event_time("Time")).where("at IS NOT NULL")
    rows = q.simulate_impression_feed(spark, base, n=n, seed=3).collect()
    assert len(rows) == n == len({row.ImpressionId for row in rows})
    first, last = source.agg(F.min("at"), F.max("at")).first()
    assert all(first <= row.Time <= last for row in rows)
    for names in simulation.DRAWN:
        columns = [to_decimal_long(field, allow_sign=True, trim=True) if name in simulation.INTEGERS else F.col(field)
                   for name, field in ((name, simulation.SOURCE_FIELDS[name]) for name in names)]
        landed = Counter(tuple(row) for row in source.select(*columns).collect())
        drawn = Counter(tuple(row[name] for name in names) for row in rows)
        assert set(drawn) <= set(landed)
        assert all(abs(drawn[value] / n - count / landed.total()) <= 3 / math.sqrt(n) for value, count in landed.items())


def test_same_rows_on_any_partitions(spark, data_root, monkeypatch):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "impression_lines")
    whole = simulation.simulate_impressions(spark, lines, n=500, seed=1, num_partitions=1)
    monkeypatch.setattr(simulation, "_CELLS_AT_ONCE", 3)
    parts = simulation.simulate_impressions(spark, lines.repartition(7), n=500, seed=1, num_partitions=5)
    other = simulation.simulate_impressions(spark, lines, n=500, seed=2)
    assert whole.exceptAll(parts).count() == 0 == parts.exceptAll(whole).count()
    assert whole.exceptAll(other).count() > 490
