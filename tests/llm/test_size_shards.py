"""Shards: near equal sizes, gapless slots, groups kept together or split when too large."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from enrichkit.llm.size_shards import shard_by_size


def shards_of(df, shards=8):
    found = defaultdict(list)
    for row in shard_by_size(df, shards, "size", group=["word"], spread=["id"]).collect():
        found[row.shard].append(row)
    return found


def check(found, total_rows):
    assert sum(map(len, found.values())) == total_rows
    for rows in found.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))


def test_hot_group_and_odd_sizes(spark):
    # A third of all rows share one word; sizes include null, 0 and a few large ones.
    df = spark.range(3000).select("id", F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string")).alias("word"),
                                  F.when(F.col("id") % 50 == 0, None).otherwise(F.col("id") % 97 * 10).alias("size"),
                                  F.lit("x").alias("Slot"), F.lit(1).alias("key"))
    found = shards_of(df)
    check(found, 3000)
    sizes = [sum(row.size or 0 for row in rows) for rows in found.values()]
    assert len(sizes) == 8 and max(sizes) < 1.03 * min(sizes)
    again = shards_of(df.repartition(5))
    assert {(r.id, r.shard, r.slot) for rows in found.values() for r in rows} == \
        {(r.id, r.shard, r.slot) for rows in again.values() for r in rows}


def test_small_groups_stay_together(spark):
    df = spark.range(2000).select("id", (F.col("id") % 400).alias("word"), F.lit(10).alias("size"))
    shard_of = defaultdict(set)
    for shard, rows in shards_of(df).items():
        for row in rows:
            shard_of[row.word].add(shard)
    assert all(len(shards) == 1 for shards in shard_of.values())


def test_repeated_rows_zero_sizes_and_no_rows(spark):
    same = spark.range(40).select(F.lit(1).alias("id"), F.lit(None).cast("string").alias("word"), F.lit(0).alias("size"))
    check(shards_of(same), 40)
    assert not shards_of(same.limit(0))
