"""Daily impression totals, kept current from newly landed files only.

Each run reads the files that no earlier run has recorded, counts the impressions that are
new, and adds a folder with those files, the ids it counted and the totals of the days it
changed.  The folder appears once it is complete: a failed run records nothing, and readers
see the totals before a run or after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.time import utc_date
from enrichkit.operators.lookups import first_per_key
from enrichkit.plans import duckdb_sql as _dsql
from enrichkit.plans.enrichment import ORDER, event_day
from enrichkit.plans.feed_reports import quoted_records
from enrichkit.schemas import WIDE_IMPRESSION_FIELDS
from enrichkit.sinks.folders import complete_folder, matching_folders

FILES = "file_path string"
IDS = "ImpressionId string, day date"
TOTALS = "run_date date, day date, added long, total long"


def recorded(spark: SparkSession, path: str, name: str, schema: str) -> DataFrame:
    """What all complete runs below ``path`` have recorded under ``name``."""
    runs = matching_folders(spark, f"{path}/run-*/{name}")
    return spark.read.schema(schema).parquet(*runs) if runs else spark.createDataFrame([], schema)


def daily_totals(spark: SparkSession, path: str) -> DataFrame:
    """(run_date, day, added, total): what every run added to a day, and the day's total since."""
    return recorded(spark, path, "totals", TOTALS)


def refresh_daily_totals(lines: DataFrame, path: str, run_date: dt.date) -> bool:
    """Count the impressions in files that no run has recorded yet; False if there are none.

    ``lines`` may list old files too.  An id counts in the first run that finds it, at its
    first line with a valid time.  One run at a time may write below ``path``."""
    spark = lines.sparkSession
    new = lines.join(recorded(spark, path, "files", FILES), "file_path", "left_anti")
    if new.isEmpty():
        return False
    with complete_folder(spark, f"{path}/run-{run_date}") as draft:
        new.select("file_path").distinct().write.parquet(f"{draft}/files")
        impressions = quoted_records(new, ["ImpressionId", "Time"], keep=ORDER).withColumn("day", event_day(F.col("Time")))
        firsts = first_per_key(impressions.where((F.col("ImpressionId") != "") & F.col("day").isNotNull()),
                               "ImpressionId", ["day"], ORDER)
        firsts.join(recorded(spark, path, "ids", IDS), "ImpressionId", "left_anti").write.parquet(f"{draft}/ids")

        added = spark.read.schema(IDS).parquet(f"{draft}/ids").groupBy("day").agg(F.count("*").alias("added"))
        before = daily_totals(spark, path).groupBy("day").agg(F.max("total").alias("before"))
        added.join(before, "day", "left").select(
            F.lit(run_date).alias("run_date"), "day", "added",
            (F.col("added") + F.coalesce("before", F.lit(0))).alias("total")).write.parquet(f"{draft}/totals")
    return True


def refresh_by_landing_date(lines: DataFrame, path: str) -> DataFrame:
    """Run once for each date on which files landed, in order, and return the daily totals."""
    dated = lines.withColumn("_landed", utc_date("arrived_at"))
    for row in dated.select("_landed").distinct().orderBy("_landed").collect():
        refresh_daily_totals(dated.where(F.col("_landed") == row._landed).drop("_landed"), path, row._landed)
    return daily_totals(lines.sparkSession, path)


# --- the same result as DuckDB SQL over the tables as views (used by the tests) ----------

_ID, _TIME = (f"t[{WIDE_IMPRESSION_FIELDS.index(name) + 1}]" for name in ("ImpressionId", "Time"))

DAILY_TOTALS_SQL = f"""
WITH r AS (SELECT arrived_at, file_path, line_no, {_dsql.csv_fields('line')} AS t FROM impression_lines),
i AS (SELECT {_ID} AS id, CAST({_dsql.event_time(_TIME)} AS DATE) AS day, * FROM r WHERE len(t) = 53),
f AS (SELECT CAST(arrived_at AS DATE) AS run_date, day FROM i WHERE id <> '' AND day IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_at, file_path, line_no) = 1),
a AS (SELECT run_date, day, count(*) AS added FROM f GROUP BY 1, 2)
SELECT run_date, day, added, CAST(sum(added) OVER (PARTITION BY day ORDER BY run_date) AS BIGINT) AS total FROM a
"""
