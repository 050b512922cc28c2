"""Dense 0-based ordinals in file order, computed without a global sort or a
single-partition window over the data.

Rows are grouped into blocks of (file, line-number range).  Block sizes are counted
(a partial aggregation), a running sum over the small block table gives each block's
offset, and a row's ordinal is its block offset plus its rank inside the block.  A
block holds at most ``block_lines`` rows however large a file is, so one huge file
is still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.operators.lookups import MAX_BROADCAST_ROWS, prepare_dimension
from enrichkit.session import saved

BLOCK_LINES = 1_000_000


def row_ordinal_with_total(df: DataFrame, file_col: str = "file_path", line_col: str = "line_no",
                           name: str = "ordinal", block_lines: int = BLOCK_LINES) -> tuple[DataFrame, int]:
    """``row_ordinal`` and the number of rows numbered.

    One small action measures the block table (its row count bounds the offsets
    broadcast) and the total, which callers drawing uniform positions need."""
    block = F.floor(F.col(line_col) / F.lit(block_lines)).cast("bigint")
    tagged = df.withColumn("_block", block)
    sizes = tagged.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    stats = sizes.agg(F.count(F.lit(1)).alias("blocks"), F.sum("_n").alias("rows")).first()
    offsets = running_total(sizes, "_n", [file_col, "_block"], "_offset").drop("_n")
    offsets = prepare_dimension(offsets, broadcast=stats["blocks"] <= MAX_BROADCAST_ROWS)
    within = Window.partitionBy(file_col, "_block").orderBy(line_col)
    numbered = tagged.join(offsets, [file_col, "_block"], "inner")
    out = numbered.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint").alias(name))
    return out, int(stats["rows"] or 0)


def row_ordinal(df: DataFrame, file_col: str = "file_path", line_col: str = "line_no",
                name: str = "ordinal", block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``name``: the row's 0-based position in (file_col, line_col) order.

    Dense, no gaps, no ties, provided (file_col, line_col) identifies a row."""
    return row_ordinal_with_total(df, file_col, line_col, name, block_lines)[0]


def running_total(df: DataFrame, amount: str, order: list[str], name: str) -> DataFrame:
    """Add the sum of ``amount`` over all rows that come earlier in ``order`` (nulls first).

    Each range of the order adds up its own rows, and then the sums of the ranges before it,
    so no task sees all rows.  ``order`` identifies a row."""
    by = [F.col(c).asc_nulls_first() for c in order]
    rows = saved(df.repartitionByRange(*by).withColumn("_part", F.spark_partition_id()), "running-total")
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(F.sum(amount).alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_part").orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range, whatever each holds.
    return rows.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(
        F.broadcast(parts), "_part").select(*[f"`{c}`" for c in df.columns], (F.col("_before") + F.col("_inside")).alias(name))


def in_order(df: DataFrame, order: list[str], name: str = "ordinal") -> DataFrame:
    """Sort by ``order`` (nulls first) and add each row's dense 0-based position.

    The rows are sorted by ranges and stored, so that a position cannot change when a
    task is repeated; each range then adds up the sizes of those before it.  Rows equal
    in ``order`` lie in one range."""
    by = [F.col(c).asc_nulls_first() for c in order]
    rows = saved(df.repartitionByRange(*by).sortWithinPartitions(*by)
                 .withColumn("_row", F.monotonically_increasing_id()), "in-order")
    part = F.shiftright("_row", 33)  # Spark puts the partition's number there
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    # One row per partition, whatever each holds.
    return rows.join(F.broadcast(offsets), part == F.col("_part")).select(
        *[f"`{c}`" for c in df.columns], (F.col("_row") + F.col("_shift")).alias(name))


def first_rows(df: DataFrame, n: int, file_col: str = "file_path", line_col: str = "line_no",
               name: str = "ordinal") -> DataFrame:
    """The first ``n`` rows in file order with their ordinals.

    A top-n: each task keeps its own first n rows and only those are merged, so no
    full sort or numbering of the table is needed."""
    head = df.orderBy(file_col, line_col).limit(n)
    return head.select("*", (F.row_number().over(Window.orderBy(file_col, line_col)) - 1)
                       .cast("bigint").alias(name))


def dense_index(df: DataFrame, group_col: str, order_cols: list[str], name: str = "idx",
                blocks: int = 1024, max_groups: int | None = None) -> DataFrame:
    """Number the rows of each group 0..m-1 in a deterministic order, without
    putting a whole group in one task.

    Rows are spread over ``blocks`` hash blocks per group (a hash of the order
    columns); block sizes are counted, a running sum over the small (group, block)
    table gives each block's offset, and rows are numbered inside their block by
    the order columns.  Distinct rows get distinct numbers.

    When the caller knows the number of groups (``max_groups``), the offsets table
    has at most ``max_groups * blocks`` rows and is broadcast without measuring."""
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    block = F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(blocks))
    tagged = df.withColumn("_block", block)
    sizes = tagged.groupBy(group_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    running = (Window.partitionBy(group_col).orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offsets = sizes.select(group_col, "_block", (F.sum("_n").over(running) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy(group_col, "_block").orderBy(*order)
    proven = max_groups is not None and max_groups * blocks <= MAX_BROADCAST_ROWS
    numbered = tagged.join(prepare_dimension(offsets, True if proven else "auto"), [group_col, "_block"])
    return numbered.select(*[F.col(c) for c in df.columns],
                           (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint").alias(name))
