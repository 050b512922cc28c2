"""Quoted CSV: whole files through Spark's CSV reader, or a line column parsed in
place with a width check.

Spark's reader turns an empty field into NULL and flags short rows as corrupt;
``parse_csv_lines`` instead keeps '' for empty fields and reports rows whose field
count differs from the schema, so a caller can reject or fail them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichkit.functions.text import csv_fields
from enrichkit.operators.records import with_tokens


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read CSV files with a declared schema: double quotes, doubled-quote escapes,
    CRLF line ends, no whitespace trimming.  CSV text has no NULL, so an empty
    string field reads as '' (Spark's reader would give NULL)."""
    df = (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("quote", '"').option("escape", '"')
            .option("multiLine", "false")
            .option("emptyValue", "").option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
    return df.select(*[F.coalesce(F.col(f.name), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema.fields])


def parse_csv_lines(lines: DataFrame, names: list[str], line_col: str = "line",
                    keep: list[str] | None = None) -> DataFrame:
    """Parse a column of CSV lines into string columns ``names``; ``reason`` is
    'field_count' when a line's field count differs, else NULL."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    t = with_tokens(lines.select(*keep, F.col(line_col).alias("_line")), csv_fields("_line"))
    reason = F.when(F.size("tokens") != len(names), F.lit("field_count"))
    return t.select(*keep, *[F.get(F.col("tokens"), i).alias(n) for i, n in enumerate(names)],
                    reason.alias("reason"))
