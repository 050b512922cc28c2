"""Bring the wide and the compact impression feed together in one typed table.

Both are typed by the compact schema file.  Each line is parsed once: accepted and rejected
ones go to folders of their own, and the accepted ones are then reduced to one per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from enrichkit.operators.lookups import first_per_key
from enrichkit.plans import duckdb_sql as _dsql
from enrichkit.plans.compact import COMPACT_LAYOUT, parse_compact, typed_sql
from enrichkit.plans.enrichment import ORDER
from enrichkit.schemas import WIDE_IMPRESSION_FIELDS
from enrichkit.sinks.folders import complete_folder

# Where a wide line has the compact fields: the first 28 in the same order, and the id at the end.
WIDE_POSITIONS = [*range(28), len(WIDE_IMPRESSION_FIELDS) - 1]


def typed_feeds(impression_lines: DataFrame, compact_lines: DataFrame, fields: list[tuple[str, str, str]]) -> DataFrame:
    """Every line of both feeds with its ``feed``, its typed columns and why it is rejected, if it is."""
    wide = parse_compact(impression_lines, fields, keep=ORDER, positions=WIDE_POSITIONS, width=len(WIDE_IMPRESSION_FIELDS))
    rows = wide.withColumn("feed", F.lit("wide")).unionByName(
        parse_compact(compact_lines, fields, keep=ORDER).withColumn("feed", F.lit("compact")))
    unnamed = F.when(F.coalesce("ImpressionId", F.lit("")) == "", F.lit("missing_id"))
    return rows.withColumn("reason", F.coalesce("reason", unnamed))


def merge_impression_feeds(impression_lines: DataFrame, compact_lines: DataFrame, fields: list[tuple[str, str, str]],
                           path: str) -> DataFrame:
    """One row per ImpressionId: its accepted line that landed first, whichever its feed.

    The typed lines are kept in the new folder ``path``, where ``quarantined_lines`` finds the
    rejected ones."""
    spark, rows = impression_lines.sparkSession, typed_feeds(impression_lines, compact_lines, fields)
    with complete_folder(spark, path) as draft:
        rows.write.partitionBy("reason").parquet(draft)
    schema = StructType([*(field for field in rows.schema if field.name != "reason"), StructField("reason", StringType())])
    accepted = spark.read.schema(schema).parquet(path).where("reason IS NULL")
    names = [name for name, _, _ in fields]
    values = ["feed", *(name for name in names if name != "ImpressionId")]
    return first_per_key(accepted, "ImpressionId", values, ORDER).select("feed", *names)


def quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of a merge: feed, file_path, line_no and reason."""
    return (spark.read.schema("feed string, file_path string, line_no long, reason string").parquet(path)
            .where("reason IS NOT NULL"))


# --- the same result as DuckDB SQL over the tables as views (used by the tests) ----------

_COMPACT, _TYPED = typed_sql(COMPACT_LAYOUT)
# A wide line's compact fields; a line of another width keeps too few to be accepted.
_WIDE, _ = typed_sql(COMPACT_LAYOUT, f"""
SELECT arrived_at, file_path, line_no, line, CASE WHEN len(w) = 53 THEN list_concat(w[1:28], w[53:53]) ELSE [''] END AS t
FROM (SELECT *, {_dsql.csv_fields('line')} AS w FROM impression_lines)""")

MERGED_FEED_SQL = f"""
WITH r AS (SELECT 'wide' AS feed, * FROM ({_WIDE}) UNION ALL BY NAME SELECT 'compact' AS feed, * FROM ({_COMPACT}))
SELECT feed, {_TYPED} FROM r WHERE reason IS NULL AND t[29] <> ''
QUALIFY row_number() OVER (PARTITION BY t[29] ORDER BY arrived_at, file_path, line_no) = 1
"""
