"""Dimension lookups: one row per key, then a many-to-one join with explicit miss
handling.

* ``latest_per_key`` makes a lookup unique, so a join never fans out.  The winner
  is the greatest ordering struct, the same on every run.  ``max_by`` aggregates
  partially before the shuffle, so a hot key costs one row per task.
* ``lookup`` joins a fact table to that dimension.  The dimension is broadcast only
  after its size has been measured under a bound.  Above it the join shuffles, and
  only the dimension rows of hot keys are broadcast, so that no key fills a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension that is broadcast to every executor.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 128 << 20  # of its values as text

_HIT = "__lookup_hit"


def latest_per_key(df: DataFrame, key: str, values: list[str], order: list[str],
                   count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the ``values`` of the row with the greatest ``order``.

    ``count_as`` adds the number of rows per key."""
    aggs = [F.max_by(F.struct(*[F.col(v) for v in values]),
                     F.struct(*[F.col(o) for o in order])).alias("_winner")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_winner.{v}").alias(v) for v in values],
                      *([count_as] if count_as else []))


def first_per_key(df: DataFrame, key: str, values: list[str], order: list[str],
                  count_as: str | None = None) -> DataFrame:
    """As ``latest_per_key`` with the least ordering struct."""
    aggs = [F.min_by(F.struct(*[F.col(v) for v in values]),
                     F.struct(*[F.col(o) for o in order])).alias("_winner")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_winner.{v}").alias(v) for v in values],
                      *([count_as] if count_as else []))


def measure(*frames: DataFrame) -> list[tuple[int, int]]:
    """(rows, bytes of their values as text) of several frames in one Spark job."""
    union = None
    for i, df in enumerate(frames):
        size = F.octet_length(F.to_json(F.struct(*df.columns))) if df.columns else F.lit(0)
        part = df.select(F.lit(i).alias("_part"), size.alias("_size"))
        union = part if union is None else union.unionByName(part)
    found = {r["_part"]: (r["n"], r["size"]) for r in union.groupBy("_part").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_size").alias("size")).collect()}
    return [found.get(i, (0, 0)) for i in range(len(frames))]


def broadcast_decisions(*dims: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> list[bool]:
    """For several dimensions, measured together: may each be broadcast?"""
    return [n <= max_rows and size <= MAX_BROADCAST_BYTES for n, size in measure(*dims)]


def sized_for_broadcast(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Measure the dimension and say whether it is small enough to broadcast."""
    return broadcast_decisions(dim, max_rows=max_rows)[0]


def prepare_dimension(dim: DataFrame, broadcast: str | bool = "auto",
                      max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint the dimension for a broadcast or a shuffle join.

    ``broadcast="auto"`` counts the rows first; True forces a broadcast (the caller
    vouches for the size); False forces a shuffled sort-merge join."""
    if broadcast == "auto":
        broadcast = sized_for_broadcast(dim, max_rows)
    return F.broadcast(dim) if broadcast else dim.hint("merge")


# A key with this many facts is joined apart from the others, in the tasks that hold them.
HOT_ROWS = 1_000_000
HOT_KEYS = 1000  # the most frequent ones; the next one holds a thousandth of the facts at most
_SEEN = 100  # how often a key with HOT_ROWS facts comes in the sample

_SPREAD = "__lookup_spread"


def hot_keys(fact: DataFrame, key: str, hot_rows: int = HOT_ROWS) -> list:
    """The keys with about ``hot_rows`` facts or more, counted in a sample of the facts."""
    share = min(1.0, _SEEN / hot_rows)
    keys = fact.select(F.col(key).alias("key")).where("key IS NOT NULL")
    counts = (keys.sample(share, seed=0) if share < 1 else keys).groupBy("key").count()
    often = counts.where(F.col("count") >= share * hot_rows).orderBy(F.desc("count"), "key").limit(HOT_KEYS)
    return [row.key for row in often.collect()]


def _shuffled_lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, hot_rows: int) -> DataFrame:
    """``dim`` left-joined by a shuffle.  Hot keys find their rows in a small broadcast instead."""
    hot = hot_keys(fact, fact_key, hot_rows)
    hot_dim = dim.where(F.col(dim_key).isin(hot))
    if not hot or not sized_for_broadcast(hot_dim):
        return fact.join(dim.hint("merge"), fact[fact_key] == dim[dim_key], "left")
    # Facts that need no partner from the shuffle go anywhere: the dimension has spread 0 only.
    settled = F.col(fact_key).isNull() | F.col(fact_key).isin(hot)
    anywhere = F.pmod(F.xxhash64(*_quoted(fact)), F.lit(1 << 30)) + 1
    row = F.struct(*_quoted(dim))
    joined = (fact.withColumn(_SPREAD, F.when(settled, anywhere).otherwise(0))
              .join(F.broadcast(hot_dim.select(F.col(dim_key).alias("__hot_key"), row.alias("__hot"))),
                    F.col(fact_key) == F.col("__hot_key"), "left")
              .join(dim.select(F.col(dim_key).alias("__key"), F.pmod(F.xxhash64(dim_key), F.lit(1)).alias("__spread"),
                               row.alias("__row")).hint("merge"),
                    (F.col(fact_key) == F.col("__key")) & (F.col(_SPREAD) == F.col("__spread")), "left"))
    found = F.coalesce("__row", "__hot")
    return joined.select(*_quoted(fact), *[found[name].alias(name) for name in dim.columns])


def _quoted(df: DataFrame) -> list[str]:
    return [f"`{name}`" for name in df.columns]


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           on_miss: str = "null", default: str = "", broadcast: str | bool = "auto",
           max_broadcast_rows: int = MAX_BROADCAST_ROWS, hot_rows: int = HOT_ROWS,
           miss_as: str | None = None) -> DataFrame:
    """Left-join a key-unique dimension onto every fact row, keys compared exactly.

    on_miss:
      * ``"null"``    - a miss leaves the dimension columns NULL;
      * ``"default"`` - a miss fills every dimension column (key too) with ``default``;
      * ``"error"``   - any miss fails the job, whatever the action.

    A miss is detected with a marker column, so a matched row's own NULLs survive.
    ``miss_as`` names a boolean column that tells misses.

    A dimension under ``max_broadcast_rows`` (measured) is broadcast and the facts
    are never shuffled.  A larger one is joined with a shuffle.  Keys with about
    ``hot_rows`` facts or more would fill a task each: only their few dimension rows
    are broadcast, and their facts are spread over all tasks."""
    if on_miss not in ("null", "default", "error"):
        raise ValueError(f"on_miss must be 'null', 'default' or 'error', not {on_miss!r}")
    dim_cols = dim.columns
    marked = dim.withColumn(_HIT, F.lit(True))
    if broadcast == "auto":
        broadcast = sized_for_broadcast(dim, max_broadcast_rows)
    if broadcast:
        marked = prepare_dimension(marked, True)
        joined = fact.join(marked, fact[fact_key] == marked[dim_key], "left")
    else:
        joined = _shuffled_lookup(fact, marked, fact_key, dim_key, hot_rows)
    hit = F.col(_HIT)
    missed = [hit.isNull().alias(miss_as)] if miss_as else []
    if on_miss == "default":
        filled = [F.when(hit.isNull(), F.lit(default)).otherwise(F.col(c)).alias(c) for c in dim_cols]
        return joined.select(*[F.col(c) for c in fact.columns], *filled, *missed)
    if on_miss == "error":
        check = F.when(hit.isNull(), F.raise_error(F.concat(
            F.lit(f"lookup miss: no {dim_key} for {fact_key}="),
            F.coalesce(F.col(fact_key).cast("string"), F.lit("NULL"))))).otherwise(F.lit(True))
        joined = joined.where(check)
    return joined.select("*", *missed).drop(_HIT)
