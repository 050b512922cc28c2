"""Landed line listings and raw text files.

A landing table holds one row per line of a landed text file: ``file_path``,
``line_no`` (1-based), ``arrived_at`` (UTC, equal for all lines of a file) and
``line``.  Jobs select only the columns they use, so Parquet scans read no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from enrichkit.functions.text import glob_prefix, glob_to_regex
from enrichkit.operators.lookups import prepare_dimension
from enrichkit.schemas import LANDED_TABLE_SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored under ``base_dir``.

    Landed tables have a fixed layout, which is given to the reader so planning
    does not depend on reading file footers (many thousands of files at scale)."""
    reader = spark.read
    if name in LANDED_TABLE_SCHEMAS:
        reader = reader.schema(LANDED_TABLE_SCHEMAS[name])
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def scan_lines(spark: SparkSession, path: str, path_column: str | None = None) -> DataFrame:
    """The lines of the text files at ``path`` (a file, folder or glob) as a line listing.

    Returns file_path, line_no (from 1), arrived_at (the file's modification time) and
    line, as landed tables have them.  No header is skipped.  ``path_column`` names a
    partition column (``column=value`` in the folders) that holds the path which the
    file is known under, in place of its path on disk.

    Large files are read in blocks.  A first pass counts each block's lines, which gives
    the number of its first line; the lines themselves are not shuffled."""
    return number_lines(raw_lines(spark.read.option("lineSep", "\n").text(path), path_column))


def raw_lines(text: DataFrame, path_column: str | None = None) -> DataFrame:
    """Rows of a text reader with the file and the block that each one was read from."""
    name = F.col(path_column) if path_column else F.col("_metadata.file_path")
    return text.select(
        name.cast("string").alias("file_path"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").alias("arrived_at"), F.col("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """The line listing of ``raw_lines`` that hold all lines of their files."""
    lines = lines.withColumn("_row", F.monotonically_increasing_id())
    blocks = lines.groupBy("_file", "_block").agg(F.count("*").alias("n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_file", "_block", "_first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    return lines.join(prepare_dimension(blocks), ["_file", "_block"]).select(
        "file_path", (F.col("_before") + F.col("_row") - F.col("_first") + 1).alias("line_no"), "arrived_at", "line")


def filter_glob(lines: DataFrame, glob: str, path_col: str = "file_path") -> DataFrame:
    """Keep rows whose path matches ``glob`` ('*' does not cross '/').

    The literal prefix is added as a ``startswith`` filter, which Parquet scans push
    down; the anchored regex then decides exactly."""
    prefix = glob_prefix(glob)
    cond = F.col(path_col).rlike(glob_to_regex(glob))
    if prefix:
        cond = F.col(path_col).startswith(prefix) & cond
    return lines.where(cond)
