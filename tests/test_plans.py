"""Physical plans: no Python in the data path, scans read only the columns used,
filters reach the scan, dimensions are broadcast, ordinals avoid a global sort."""

from __future__ import annotations

import inspect
import os

import pytest

from enrichkit import queries as q


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH = [name for name, fn in inspect.getmembers(q, inspect.isfunction)
         if fn.__module__ == q.__name__ and not name.startswith("_")
         and not name.startswith("generate_")]


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_plan(spark, base, name):
    text = plan_text(getattr(q, name)(spark, base))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas"):
        assert marker not in text


def test_enrichment_broadcasts_both_dimensions(spark, base):
    text = plan_text(q.enrich_impressions(spark, base))
    assert text.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text


def test_window_count_reads_one_column(spark, base):
    text = plan_text(q.impressions_per_window(spark, base))
    assert "struct<line:string>" in text


def test_day_scan_pushes_prefix(spark, base):
    text = plan_text(q.scan_impression_day(spark, base))
    assert "StringStartsWith(file_path,/landing/impressions/dt=2026-12-03/)" in text


def test_ordinal_window_is_partitioned(spark, base):
    text = plan_text(q.number_text_lines(spark, base))
    # The only single-partition exchange feeds the block table's running sum.
    assert "hashpartitioning(file_path" in text


def test_large_dimension_is_not_broadcast(spark, base):
    from enrichkit.operators.lookups import lookup
    facts = spark.createDataFrame([("a",), ("b",)], "k string")
    dim = spark.createDataFrame([("a", 1)], "dk string, v int")
    text = plan_text(lookup(facts, dim, "k", "dk", max_broadcast_rows=0))
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text
