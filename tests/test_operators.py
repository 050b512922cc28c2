"""Operators: lookups and their miss modes, latest-row dimensions, ordinals,
reject routing and schema conforming.

All rows here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichkit.operators import lookups, ordinals, records


@pytest.fixture()
def facts(spark):
    # Made-up fact keys: a match, a zero-padded miss, a blank, a repeat.
    return spark.createDataFrame([("f1", "7"), ("f2", "007"), ("f3", ""), ("f4", "7")], "fid string, k string")


@pytest.fixture()
def dim(spark):
    return spark.createDataFrame([("7", "seven", None), ("", "blank", "b")], "dk string, name string, extra string")


@pytest.mark.parametrize("broadcast", ["auto", True, False])
def test_lookup_null_on_miss(spark, facts, dim, broadcast):
    out = {r["fid"]: r for r in lookups.lookup(facts, dim, "k", "dk", broadcast=broadcast).collect()}
    assert out["f1"]["name"] == "seven" and out["f1"]["extra"] is None
    assert out["f2"]["dk"] is None and out["f2"]["name"] is None
    assert out["f3"]["name"] == "blank"
    assert out["f4"]["name"] == "seven"
    assert len(out) == 4


@pytest.mark.parametrize("on_miss", ["null", "default"])
def test_shuffled_lookup_equals_broadcast(spark, on_miss):
    # Made-up facts: hot keys with and without a dimension row, exact copies included, misses and nulls.
    rows = [("hot", "x")] * 300 + [("hot", f"y{i}") for i in range(50)] + [("lost", f"w{i}") for i in range(80)]
    rows += [("cold", "z"), ("none", "w")] + [(None, "n")] * 60
    facts = spark.createDataFrame(rows, "k string, v string").repartition(3)
    dim = spark.createDataFrame([("hot", "H", None), ("cold", "C", "c"), (None, "N", "n")],
                                "dk string, name string, extra string")
    broadcast = lookups.lookup(facts, dim, "k", "dk", on_miss=on_miss, broadcast=True)
    for hot_rows in (50, lookups.HOT_ROWS):
        shuffled = lookups.lookup(facts, dim, "k", "dk", on_miss=on_miss, max_broadcast_rows=0, hot_rows=hot_rows)
        assert sorted(map(tuple, shuffled.collect()), key=repr) == sorted(map(tuple, broadcast.collect()), key=repr)


def test_hot_keys_are_spread_and_cold_ones_not_copied(spark):
    # Made-up facts of which one key holds 30%, and null another 30%.
    facts = spark.range(20_000).select(
        F.when(F.col("id") % 10 < 3, "hot").when(F.col("id") % 10 > 3, F.col("id").cast("string")).alias("k"), "id")
    dim = spark.range(20_000).select(F.when(F.col("id") == 0, "hot").otherwise(F.col("id").cast("string")).alias("dk"))
    assert lookups.hot_keys(facts, "k", hot_rows=1000) == ["hot"]
    found = lookups.lookup(facts, dim, "k", "dk", max_broadcast_rows=0, hot_rows=1000)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and "__lookup_spread" in plan and "Generate" not in plan
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = [row["count"] for row in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(per_task) == 20_000 and max(per_task) < 1.3 * min(per_task)


def test_lookup_default_keeps_matched_nulls(spark, facts, dim):
    out = {r["fid"]: r for r in lookups.lookup(facts, dim, "k", "dk", on_miss="default").collect()}
    assert (out["f2"]["dk"], out["f2"]["name"], out["f2"]["extra"]) == ("", "", "")
    assert out["f1"]["extra"] is None


def test_lookup_error_fails_even_on_count(spark, facts, dim):
    joined = lookups.lookup(facts, dim, "k", "dk", on_miss="error")
    with pytest.raises(Exception, match="lookup miss"):
        joined.count()
    ok = lookups.lookup(facts.where("k = '7'"), dim, "k", "dk", on_miss="error")
    assert ok.count() == 2


def test_latest_per_key_is_stable(spark):
    rows = [("a", 1, "x"), ("a", 3, "y"), ("a", 2, "z"), ("b", 1, "w")]
    df = spark.createDataFrame(rows, "k string, o int, v string")
    for parts in (1, 3):
        out = {r["k"]: r for r in lookups.latest_per_key(df.repartition(parts), "k", ["v"], ["o"],
                                                          count_as="n").collect()}
        assert out["a"]["v"] == "y" and out["a"]["n"] == 3 and out["b"]["v"] == "w"
    first = {r["k"]: r["v"] for r in lookups.first_per_key(df, "k", ["v"], ["o"]).collect()}
    assert first == {"a": "x", "b": "w"}


def test_row_ordinal_matches_brute_force(spark):
    # One hot file and several small ones, numbered in small blocks.
    rows = [("f/b", i) for i in range(1, 200)] + [("f/a", i) for i in (5, 1, 9)] + [("f/c", 2)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint").repartition(4)
    got = sorted((r["ordinal"], r["file_path"], r["line_no"])
                 for r in ordinals.row_ordinal(df, block_lines=7).collect())
    expected = [(i, fp, ln) for i, (fp, ln) in enumerate(sorted(rows))]
    assert got == expected
    head = ordinals.first_rows(df, 3).orderBy("ordinal").collect()
    assert [(r["file_path"], r["line_no"], r["ordinal"]) for r in head] == [("f/a", 1, 0), ("f/a", 5, 1), ("f/a", 9, 2)]


def test_reject_routing(spark):
    df = spark.createDataFrame([("ok", None), ("bad", "too_many_fields")], "v string, reason string")
    good, bad = records.route_rejects(df, "reject")
    assert [r["v"] for r in good.collect()] == ["ok"] and bad.count() == 1
    failing, _ = records.route_rejects(df, "fail")
    with pytest.raises(Exception, match="too_many_fields"):
        failing.count()
    with pytest.raises(ValueError):
        records.route_rejects(df, "ignore")


def test_named_fields_and_conform(spark):
    df = spark.createDataFrame([(["1", "x"],), (["2", "y", "z"],)], "t array<string>")
    with pytest.raises(ValueError):
        records.named_fields("t", [])
    named = df.select(*records.named_fields("t", ["a", "b", "c"], cast={"a": "bigint"}))
    rows = sorted(named.collect())
    assert rows[0]["c"] is None and rows[0]["a"] == 1
    schema = T.StructType([T.StructField("c", T.StringType()), T.StructField("a", T.LongType()),
                           T.StructField("missing", T.StringType())])
    conformed = records.conform(named, schema)
    assert conformed.columns == ["c", "a", "missing"]
    assert conformed.schema["a"].dataType == T.LongType()


def test_unpivot_tokens(spark):
    df = spark.createDataFrame([("p", 1, ["a", "b"]), ("p", 2, ["a", "b", "c", "d"])], "f string, n int, t array<string>")
    out = records.unpivot_tokens(df, "t", ["x", "y", "z"], ["f", "n"])
    assert sorted((r["n"], r["name"], r["value"]) for r in out.collect()) == [
        (1, "x", "a"), (1, "y", "b"), (2, "x", "a"), (2, "y", "b"), (2, "z", "c")]


def test_key_by_and_row_to_array(spark):
    df = spark.createDataFrame([("k1", 5)], "k string, v int")
    assert records.key_by(df, "k").first()["row"]["v"] == 5
    assert records.row_to_array(df).first()["tokens"] == ["k1", "5"]


def test_dense_index_per_group(spark):
    rows = [("a", f"v{i}") for i in range(50)] + [("b", "x"), ("b", "y"), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v string").repartition(3)
    for blocks in (1, 7):
        out = ordinals.dense_index(df, "g", ["v"], blocks=blocks).collect()
        per = {}
        for r in out:
            per.setdefault(r["g"], []).append(r["idx"])
        assert {g: sorted(v) for g, v in per.items()} == {"a": list(range(50)), "b": [0, 1], "c": [0]}
    again = {(r["g"], r["v"]): r["idx"] for r in ordinals.dense_index(df.repartition(5), "g", ["v"], blocks=7).collect()}
    first = {(r["g"], r["v"]): r["idx"] for r in ordinals.dense_index(df, "g", ["v"], blocks=7).collect()}
    assert again == first


def test_measure_rows_in_one_job(spark):
    a = spark.createDataFrame([(1,), (2,)], "x int")
    b = spark.createDataFrame([], "y string")
    c = spark.createDataFrame([("p",)] * 5, "z string")
    assert [rows for rows, _ in lookups.measure(a, b, c)] == [2, 0, 5]
    assert lookups.broadcast_decisions(a, c, max_rows=3) == [True, False]
    wide = spark.range(20).select(F.repeat(F.lit("x"), 10_000_000).alias("text"))  # few rows, many bytes
    assert lookups.broadcast_decisions(wide) == [False]


def test_prefixed_names_with_dots(spark):
    from enrichkit.schemas import prefixed
    names = prefixed(["dept_id", "Dept_Name"], "dept", sep=".")
    assert names == ["dept.dept_id", "dept.dept_name"]
    df = spark.createDataFrame([(["1", "Sales"],)], "t array<string>").select(*records.named_fields("t", names))
    assert df.select("`dept.dept_name`").first()[0] == "Sales"
    with pytest.raises(ValueError):
        prefixed([], "dept")


def test_running_total_and_positions(spark):
    rows = [(k * 37 % 101, k % 7, f"r{k}") for k in range(101)] + [(None, 5, "first")]
    df = spark.createDataFrame(rows, "k int, n int, name string").repartition(6)
    ordered = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0))
    totals = {row.name: row.total for row in ordinals.running_total(df, "n", ["k"], "total").collect()}
    places = {row.name: row.place for row in ordinals.in_order(df, ["k"], "place").collect()}
    for place, (_, _, name) in enumerate(ordered):
        assert places[name] == place and totals[name] == sum(row[1] for row in ordered[:place])
    assert ordinals.running_total(df.limit(0), "n", ["k"], "total").count() == 0


def test_a_folder_appears_complete_or_not_at_all(spark, scratch_dir):
    from enrichkit.sinks.folders import complete_folder, folder_exists
    with pytest.raises(RuntimeError), complete_folder(spark, f"{scratch_dir}/out") as draft:
        spark.range(3).write.parquet(f"{draft}/rows")
        raise RuntimeError("stopped midway")
    assert not folder_exists(spark, f"{scratch_dir}/out") and not folder_exists(spark, draft)
    with complete_folder(spark, f"{scratch_dir}/out") as draft:
        spark.range(3).write.parquet(f"{draft}/rows")
    assert spark.read.parquet(f"{scratch_dir}/out/rows").count() == 3
    with pytest.raises(FileExistsError), complete_folder(spark, f"{scratch_dir}/out"):
        pass
    assert spark.read.parquet(f"{scratch_dir}/out/rows").count() == 3
