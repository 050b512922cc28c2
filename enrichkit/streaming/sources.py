"""Streaming sources over a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from enrichkit.schemas import LINE_SCHEMA
from enrichkit.sources.landing import raw_lines


def landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """Stream of landed line listings (file_path, line_no, arrived_at, line).

    The file source takes new files oldest first (by modification time), so files
    are processed in landing order; each file is read exactly once per checkpoint.
    Folders below ``path`` are followed too, such as those of ``start_line_stream``."""
    reader = spark.readStream.schema(LINE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.format(fmt).load(path)


def text_landing_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                        path_column: str | None = None) -> DataFrame:
    """Stream of raw text lines for ``start_line_stream``, which numbers them.

    ``path_column`` names a partition column (``column=value`` in the folders) that holds
    the path which a file is known under, in place of its path on disk."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    columns = ["value", path_column] if path_column else ["value"]
    return raw_lines(reader.schema(", ".join(f"`{name}` string" for name in columns)).text(path), path_column)
