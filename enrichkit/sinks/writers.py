"""Writers.  Each takes a DataFrame and a destination and performs one action.

Text outputs are unordered, sharded files in a new folder: a folder that exists is an
error, so no run deletes what another one wrote.  Tables are appended to and created on
first use; a rerun appends again, as a warehouse load does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.operators.records import conform
from enrichkit.session import saved


def sink_text(df: DataFrame, path: str, column: str | None = None) -> None:
    """Write one string column as text lines."""
    col = column or df.columns[0]
    df.select(F.col(col).cast("string").alias("value")).write.text(path)


def sink_json_lines(df: DataFrame, path: str, compression: str | None = None) -> None:
    """One UTF-8 JSON object per line.  NULL fields are omitted, '' is kept."""
    df.write.option("ignoreNullFields", "true").json(path, compression=compression)


def sink_records(df: DataFrame, path: str) -> None:
    """Dump any rows (keyed rows, arrays, structs) one JSON document per line."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.text(path)


def sink_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Standard CSV: values holding commas or quotes are quoted, quotes doubled,
    empty strings written empty, no whitespace trimmed, timestamps as
    yyyy-MM-ddTHH:mm:ss.ffffff in UTC."""
    (df.write
     .option("header", str(header).lower())
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .option("quote", '"').option("escape", '"')
     .option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def sink_table_append(df: DataFrame, table: str, schema=None, partition_by: list[str] | None = None,
                      fmt: str = "parquet") -> None:
    """Append to a catalog table, creating it (with ``schema`` if given) when absent.

    Columns bind by name; rows are conformed to ``schema`` first when one is given."""
    if schema is not None:
        df = conform(df, schema)
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)


def sink_route(df: DataFrame, dest: str, path: str | None = None, table: str | None = None,
               schema=None) -> None:
    """Send rows to JSON-lines files (``dest="file"``) or an appended catalog table
    (``dest="table"``).  Any other destination is an error."""
    if dest == "file":
        if not path:
            raise ValueError("dest='file' needs a path")
        sink_json_lines(conform(df, schema) if schema is not None else df, path)
    elif dest == "table":
        if not table:
            raise ValueError("dest='table' needs a table name")
        sink_table_append(df, table, schema)
    else:
        raise ValueError(f"unknown destination {dest!r}; use 'file' or 'table'")


def sink_stage_tap(stage: DataFrame, base_path: str, name: str) -> DataFrame:
    """Write a stage as gzipped JSON lines below ``base_path`` and return its stored rows.

    Field names repeated on every line make most of the text, so it shrinks to a fraction.
    Later stages build on the same rows, so no stage is computed twice, and none is parsed
    from its JSON text."""
    stage = saved(stage, f"stage-{name}")
    sink_json_lines(stage, f"{base_path.rstrip('/')}/{name}", compression="gzip")
    return stage
