"""Table schemas declared in JSON files, in both accepted shapes:

* a bare array of ``{mode, name, type}`` objects, or
* ``{"schema": {"fields": [...]}}``.

Parsing is a Spark job over the file bodies, so schema files may live on any
filesystem Spark reads and any number of them can be listed at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from enrichkit.schemas import WAREHOUSE_TYPE_NAMES, struct_from_fields

_FIELD = "struct<mode:string,name:string,type:string>"
_BARE = f"array<{_FIELD}>"
_WRAPPED = f"struct<schema:struct<fields:array<{_FIELD}>>>"


def schema_field_rows(files: DataFrame, path_col: str = "path", body_col: str = "body") -> DataFrame:
    """One row per declared field: path, position (1-based), name, type, mode, spark_type.

    ``mode`` defaults to NULLABLE; ``spark_type`` maps TIMESTAMP, STRING and INTEGER
    (64-bit) case-insensitively."""
    body = F.col(body_col)
    starts_array = body.rlike(r"\A[ \t\r\n]*\[")
    fields = F.when(starts_array, F.from_json(body, _BARE)).otherwise(
        F.from_json(body, _WRAPPED).getField("schema").getField("fields"))
    exploded = files.select(F.col(path_col).alias("path"),
                            F.posexplode(fields).alias("pos", "f"))
    upper = F.upper(F.col("f.type"))
    spark_type = F.lit(None).cast("string")
    for wtype, name in WAREHOUSE_TYPE_NAMES.items():
        spark_type = F.when(upper == wtype, F.lit(name)).otherwise(spark_type)
    return exploded.select(
        "path",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("f.name").alias("name"),
        F.col("f.type").alias("type"),
        F.coalesce(F.col("f.mode"), F.lit("NULLABLE")).alias("mode"),
        spark_type.alias("spark_type"),
    )


def read_declared_fields(files: DataFrame, path_suffix: str) -> list[tuple[str, str, str]]:
    """The (name, type, mode) list of the one schema file whose path ends with
    ``path_suffix``.  A schema is metadata (tens of fields), so it is collected to
    name and type columns when the plan is built."""
    rows = (schema_field_rows(files.where(F.col("path").endswith(path_suffix)))
            .orderBy("path", "position").collect())
    paths = {r["path"] for r in rows}
    if len(paths) != 1:
        raise ValueError(f"expected one schema file ending in {path_suffix!r}, found {sorted(paths)}")
    return [(r["name"], r["type"], r["mode"]) for r in rows]


def load_schema(spark: SparkSession, path: str) -> list[tuple[str, str, str]]:
    """Read one schema file from any filesystem and return its declared fields."""
    body = spark.read.text(path, wholetext=True).select(
        F.lit(path).alias("path"), F.col("value").alias("body"))
    return read_declared_fields(body, path)


def declared_struct(fields: list[tuple[str, str, str]]) -> T.StructType:
    """StructType of declared fields; REQUIRED fields are not nullable."""
    return struct_from_fields(fields)
