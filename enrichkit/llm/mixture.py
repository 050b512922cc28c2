"""Mix sources to target weights by drawing fixed-length blocks.

Each source's documents, end to end, are cut into blocks of a fixed number of words, which
is smaller for sources that would have few blocks.
Targets say how many blocks of each source the mix takes.  Output shards draw their
source counts from a multinomial distribution over what is left, so every shard is
mixed alike and the totals are met exactly.  A slot of a shard finds its block through
a pseudorandom permutation of the source's block numbers: no block comes again before
all others have come, and nothing has to be shuffled to pick at random.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.llm.texts import column
from enrichkit.session import saved

BLOCK_WORDS = 256
SOURCE_BLOCKS = 64  # at least, so that a small source comes near its target too
SHARDS = 1024  # output shards at most; a shard has LEAST_BLOCKS blocks at least
LEAST_BLOCKS = 64
MOST_REPEATS = 3
RUN_STEP = 10_000
CELLS = 512  # parts in which the words of one source are summed
SPACE = r"\x20\x09-\x0D"
WORD = f"[^{SPACE}]+"


def targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: int = MOST_REPEATS) -> list[float]:
    """Share the sum of sizes by weight; no target is above ``most_repeats`` times its size.

    What a full source cannot take is shared again among the others by weight.
    """
    found, left = [0.0] * len(sizes), float(sum(sizes))
    free = {k for k, size in enumerate(sizes) if size > 0 and weights[k] > 0}
    while free:
        share = left / sum(weights[k] for k in free)
        full = {k for k in free if weights[k] * share > most_repeats * sizes[k]}
        for k in full or free:
            found[k] = float(most_repeats * sizes[k]) if full else weights[k] * share
            left -= found[k]
        free = free - full if full else set()
    return found


def permutation(count: int, rng: np.random.Generator) -> tuple[int, int]:
    """(a, b) for which i -> (a * i + b) mod count takes every value below count once."""
    while True:
        a = int(rng.integers(1, min(max(count, 2), 1 << 31)))  # so that a * i fits 64 bits
        if math.gcd(a, count) == 1:
            return a, int(rng.integers(0, count))


def draw_shards(draws: Sequence[int], blocks: Sequence[int], seed: int) -> list[tuple]:
    """Runs of slots: which draws of a source a shard takes, and the permutations to use.

    ``draws`` says how many blocks of each source the mix takes, ``blocks`` how many the
    source has.  A run lies within one pass over the source's blocks.
    """
    rng = np.random.default_rng(seed)
    left, taken, runs, shard = np.array(draws, np.int64), [0] * len(draws), [], 0
    shard_blocks = max(LEAST_BLOCKS, -(-int(left.sum()) // SHARDS))
    passes: dict[tuple[int, int], tuple[int, int]] = {}
    while left.sum():
        counts = np.minimum(rng.multinomial(min(shard_blocks, left.sum()), left / left.sum()), left)
        slots, slot = int(counts.sum()), 0
        spread = permutation(slots, rng) if slots else (1, 0)
        for k, wanted in enumerate(counts.tolist()):
            while wanted:
                turn, first = divmod(taken[k], blocks[k])
                now = min(wanted, blocks[k] - first)
                if (k, turn) not in passes:
                    passes[k, turn] = permutation(blocks[k], rng)
                runs.append((shard, k, first, now, blocks[k], *passes[k, turn], slot, slots, *spread))
                taken[k], wanted, slot = taken[k] + now, wanted - now, slot + now
        left, shard = left - counts, shard + bool(slots)
    return runs


RUN = ("shard int, n int, first long, count long, blocks long, a long, b long, "
       "slot long, slots long, spread_a long, spread_b long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), text: str = "text", source: str = "source",
                parts: bool = True, seed: int = 0) -> DataFrame:
    """One row per document and taken block: the part of the document that lies in it.

    Columns: ``row`` (the document's other columns), ``place`` (tells equal documents
    apart), ``size`` (its words), ``source_size``, ``target``, ``shard`` and ``slot``
    (where the block goes), ``words`` (how many the part has) and ``part`` (its text,
    null unless ``parts``).  A document of which nothing is taken has one or more rows
    with a null shard.

    Sources in the order of their names, null last, get the weights in turn.  A null text
    has no words.  Equal input gives equal output, however it is partitioned.
    """
    spark = docs.sparkSession
    others = [name for name in docs.columns if name != text]
    sized = docs.select(
        F.struct(*map(column, others)).alias("row"), column(text).alias("text"),
        # A name for every source, null included, that joins can compare.
        F.coalesce(F.concat(F.lit("="), column(source)), F.lit("")).alias("source"),
        F.coalesce(F.regexp_count(column(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(*map(column, docs.columns)).alias("order"))
    sized = sized.withColumn("cell", F.pmod("order", F.lit(CELLS)))

    cells = saved(sized.groupBy("source", "cell").agg(F.sum("size").alias("held")), "source-cells")
    # One row per source, whatever each holds.
    totals = sorted(cells.groupBy("source").agg(F.sum("held")).collect(), key=lambda row: (row[0] == "", row[0]))
    sizes = [row[1] for row in totals]
    wanted = targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))])
    lengths = [min(BLOCK_WORDS, max(1, size // SOURCE_BLOCKS)) for size in sizes]
    blocks = [-(-size // length) for size, length in zip(sizes, lengths)]
    draws = [round(target / size * n) if size else 0 for target, size, n in zip(wanted, sizes, blocks)]
    sources = spark.createDataFrame([(row[0], k, size, target, length) for k, (row, size, target, length)
                                     in enumerate(zip(totals, sizes, wanted, lengths))],
                                    "source string, n int, source_size long, target double, length long")

    # A document starts after all earlier cells of its source and all before it in its cell.
    before = F.sum("held").over(Window.partitionBy("source").orderBy("cell").rowsBetween(
        Window.unboundedPreceding, -1))
    cells = cells.select("source", "cell", F.coalesce(before, F.lit(0)).alias("before")).join(sources, "source")
    inside = Window.partitionBy("source", "cell").orderBy("order")
    start = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = (sized.withColumns({"start": start, "place": F.row_number().over(inside)})
              .join(cells, ["source", "cell"])
              .withColumn("start", F.col("start") + F.col("before")))

    # Cut documents where blocks end.
    first, last = F.expr("start div length"), F.expr("(start + size - 1) div length")
    if parts:
        words = f"(?:{WORD}+[{SPACE}]*+)"
        head, length = F.expr("length - start % length").cast("string"), F.col("length").cast("string")
        cut = F.regexp_extract_all("text", F.concat(
            F.lit(rf"\A[{SPACE}]*+{words}{{1,"), head, F.lit(f"}}+|{words}{{1,"), length, F.lit("}+")), F.lit(0))
    else:
        cut = F.transform(F.sequence(first, last), lambda _: F.lit(None).cast("string"))
    pieces = placed.select("row", "cell", "place", "size", "source_size", "target", "n", "length", "start", first.alias("first"),
                           F.posexplode_outer(F.when(F.col("size") > 0, cut)).alias("at", "part"))
    pieces = pieces.withColumn("block", F.col("first") + F.col("at"))
    begins = F.greatest("start", F.col("block") * F.col("length"))
    ends = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("length"))

    runs = spark.createDataFrame(draw_shards(draws, blocks, seed), RUN)
    # A run may be long, so it is listed in steps.
    steps = runs.withColumn("step", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(RUN_STEP).cast("long"))))
    slots = steps.withColumn("k", F.explode(F.sequence("step", F.least(F.col("step") + RUN_STEP, F.col("count")) - 1))).select(
        "n", "shard", ((F.col("a") * (F.col("first") + F.col("k")) + F.col("b")) % F.col("blocks")).alias("block"),
        ((F.col("spread_a") * (F.col("slot") + F.col("k")) + F.col("spread_b")) % F.col("slots")).alias("slot"))
    return (pieces.join(slots, ["n", "block"], "left")
            .select("row", F.struct("n", "cell", "place").alias("place"), "size", "source_size", "target", "shard",
                    "slot", F.when(F.col("block").isNull(), 0).otherwise(ends - begins).alias("words"), "part"))
