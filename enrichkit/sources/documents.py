"""JSON-lines documents: parse with a declared schema and quarantine bad lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The country document: five strings, an optional emoji and three string arrays.
COUNTRY_DOC_SCHEMA = T.StructType([
    T.StructField("alpha2", T.StringType()),
    T.StructField("alpha3", T.StringType()),
    T.StructField("countryCallingCodes", T.ArrayType(T.StringType())),
    T.StructField("currencies", T.ArrayType(T.StringType())),
    T.StructField("emoji", T.StringType()),
    T.StructField("ioc", T.StringType()),
    T.StructField("languages", T.ArrayType(T.StringType())),
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
])


def is_json_object(text: Column | str) -> Column:
    """Whether a text is exactly one JSON object, with nothing but white space around it."""
    col = F.col(text) if isinstance(text, str) else text
    # As the items of an array, one value gives one item; two values or trailing text do not.
    items = F.from_json(F.concat(F.lit("["), col, F.lit("]")), "array<string>")
    return F.coalesce(col.rlike(r"\A[ \t\r\n]*\{") & (F.size(items) == 1), F.lit(False))


def parse_json_lines(lines: DataFrame, schema: T.StructType = COUNTRY_DOC_SCHEMA,
                     line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Parse each line as one JSON object.

    Returns the kept columns, every schema field, and ``json_valid``: false for a
    line that is not a JSON object (cut off, an array, a bare value, text after the
    object).  Absent keys and values of another type than declared are NULL; ``""``
    stays ``""``."""
    keep = keep if keep is not None else [c for c in lines.columns if c != line_col]
    parsed = lines.select(*keep, F.from_json(line_col, schema).alias("_doc"),
                          is_json_object(line_col).alias("json_valid"))
    return parsed.select(*keep, *[F.col(f"_doc.{f.name}").alias(f.name) for f in schema.fields], "json_valid")


def valid_documents(lines: DataFrame, schema: T.StructType = COUNTRY_DOC_SCHEMA,
                    keep: list[str] | None = None) -> DataFrame:
    """Only the lines that are JSON objects, parsed."""
    return parse_json_lines(lines, schema, keep=keep).where("json_valid").drop("json_valid")


def invalid_documents(lines: DataFrame, schema: T.StructType = COUNTRY_DOC_SCHEMA) -> DataFrame:
    """The quarantine: lines that are not JSON objects, with a reason."""
    cols = [c for c in lines.columns]
    parsed = parse_json_lines(lines, schema, keep=cols)
    return parsed.where(~F.col("json_valid")).select(*cols, F.lit("not_json_object").alias("reason"))
