"""Put records into shards of near equal size by sampled splitters.

Records are ordered by a key.  A sample of the keys, drawn in proportion to record
size, gives boundaries that cut the key space into many ranges of about the same
size; one aggregation then measures every range exactly, and ranges that hold too much
are cut again.  Whole ranges go to shards, the largest first to the emptiest shard.
Only built-in column functions run.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from enrichkit.llm.texts import column, without

RANGES_PER_SHARD = 32
SAMPLES_PER_RANGE = 16
ROWS_PER_CELL = 100_000
SPREAD_BITS = 24  # low bits of a key that tell apart the members of one group


def range_index(key: Column, bounds: Sequence[int], first: int = 0) -> Column:
    """How many of the sorted bounds are at most the key, found by halving."""
    if not bounds:
        return F.lit(first)
    half = len(bounds) // 2
    return F.when(key < F.lit(bounds[half]), range_index(key, bounds[:half], first)).otherwise(
        range_index(key, bounds[half + 1:], first + half + 1))


def choose_bounds(samples: Sequence[int], ranges: int) -> list[int]:
    """Quantile boundaries of the sampled keys."""
    ordered = sorted(samples)
    return sorted({ordered[k * len(ordered) // ranges] for k in range(1, ranges)} - {ordered[0]}) if ordered else []


def shard_by_size(rows: DataFrame, shards: int, size: str, group: Sequence[str],
                  spread: Sequence[str]) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (from 0 without gaps in each shard).

    ``size`` names a column of whole numbers; null or negative counts as 0.  Rows with
    equal ``group`` columns share a shard unless together they are larger than a shard
    should be; then ``spread`` columns deal them out.  Rows equal in all of these
    columns stay together.  The result depends on the rows alone, not on their
    partitions.
    """
    kept = without(rows.columns, ["shard", "slot"])
    low = (1 << SPREAD_BITS) - 1
    group_key = F.xxhash64(*map(column, group)).bitwiseAND(F.lit(~low))
    key = group_key.bitwiseOR(F.xxhash64(*map(column, spread)).bitwiseAND(F.lit(low)))
    weight = F.greatest(F.coalesce(column(size).cast("long"), F.lit(0)), F.lit(0))
    keyed = rows.select(F.struct(*map(column, kept)).alias("row"), key.alias("key"), weight.alias("weight"))

    total, count = keyed.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count("*")).first()
    if total == 0:  # nothing to weigh by: spread the rows themselves
        keyed, total = keyed.withColumn("weight", F.lit(1).cast("long")), max(1, count)
    ranges = shards * RANGES_PER_SHARD
    # A hash of the key decides on each draw, so a repeated task draws the same records.
    chance = F.col("weight") * F.lit(ranges * SAMPLES_PER_RANGE / total)
    drawn = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1 << 30)) < chance * F.lit(float(1 << 30))
    samples = [row.key for row in keyed.where(drawn).select("key").collect()]

    # First boundaries between whole groups, then inside ranges that hold too much.
    bounds = choose_bounds([key & ~low for key in samples], ranges)
    cells = 1 + count // (ranges * ROWS_PER_CELL)
    counted = count_cells(keyed, bounds, cells)
    held = range_weights(counted)
    crowded = [k for k, weight in held.items() if weight > total / shards]
    if crowded:
        cuts, edges = set(bounds), [-(1 << 63), *bounds, 1 << 63]
        for k in crowded:
            inside = [key for key in samples if edges[k] <= key < edges[k + 1]]
            cuts.update(choose_bounds(inside, round(held[k] / total * ranges) + 1))
        bounds = sorted(cuts)
        counted = count_cells(keyed, bounds, cells)

    # A few numbers per range and cell, whatever the records hold.
    places = keyed.sparkSession.createDataFrame(deal(counted, shards),
                                                "range int, cell int, shard int, first_slot long")
    order = Window.partitionBy("range", "cell").orderBy("key", F.xxhash64("row"))
    numbered = in_cells(keyed, bounds, cells).withColumn("place", F.row_number().over(order))
    return numbered.join(F.broadcast(places), ["range", "cell"]).select(
        "row.*", "shard", (F.col("first_slot") + F.col("place") - 1).alias("slot"))


def in_cells(keyed: DataFrame, bounds: Sequence[int], cells: int) -> DataFrame:
    """Each row with its range and one of the range's cells, which bound what a task numbers."""
    return keyed.withColumns({"range": range_index(F.col("key"), bounds),
                              "cell": F.pmod(F.xxhash64("key", F.lit(2)), F.lit(cells)).cast("int")})


def count_cells(keyed: DataFrame, bounds: Sequence[int], cells: int) -> list[Row]:
    """(range, cell, weight, n) for every cell that has rows."""
    return (in_cells(keyed, bounds, cells).groupBy("range", "cell")
            .agg(F.sum("weight").alias("weight"), F.count("*").alias("n")).collect())


def range_weights(counted: Sequence[Row]) -> dict[int, int]:
    held: dict[int, int] = {}
    for row in counted:
        held[row.range] = held.get(row.range, 0) + row.weight
    return held


def deal(counted: Sequence[Row], shards: int) -> list[tuple[int, int, int, int]]:
    """(range, cell, shard, slot of the cell's first row); a range's cells share a shard."""
    emptiest = [(0, shard) for shard in range(shards)]  # weight, shard
    shard_of = {}
    for k, weight in sorted(range_weights(counted).items(), key=lambda item: (-item[1], item[0])):
        held, shard_of[k] = heapq.heappop(emptiest)
        heapq.heappush(emptiest, (held + weight, shard_of[k]))
    slots, places = [0] * shards, []
    for row in sorted(counted):
        shard = shard_of[row.range]
        places.append((row.range, row.cell, shard, slots[shard]))
        slots[shard] += row.n
    return places
