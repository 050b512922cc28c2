"""Generate impressions in which values come as often as in the landed feed.

Every value of a column holds a stretch of whole numbers as long as the number of lines that
have it.  A generated row draws a number below the number of lines and takes the value whose
stretch holds it, so hot keys come out hot.  To find the stretch by an equality join, the
numbers are divided into about as many cells as there are values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.functions.synthetic import draw, guid, row_key
from enrichkit.functions.text import to_decimal_long
from enrichkit.functions.time import parse_event_time
from enrichkit.operators.lookups import broadcast_decisions, prepare_dimension
from enrichkit.operators.ordinals import running_total
from enrichkit.plans.compact import COMPACT_LAYOUT
from enrichkit.plans.feed_reports import quoted_records
from enrichkit.schemas import WIDE_IMPRESSION_FIELDS
from enrichkit.session import saved

# The generated columns and the wide fields that they take their values from.
SOURCE_FIELDS = dict(zip([name for name, _, _ in COMPACT_LAYOUT], WIDE_IMPRESSION_FIELDS[:28] + ["ImpressionId"]))
INTEGERS = {name for name, kind, _ in COMPACT_LAYOUT if kind == "INTEGER"}

# Columns drawn together from one line; every other one is drawn by itself.
TOGETHER = [["CountryId", "Country"], ["Region", "Metro", "City", "PostalCode"], ["OS", "OSVersion"]]
DRAWN = TOGETHER + [[name] for name in SOURCE_FIELDS
                    if name not in ("Time", "ImpressionId", *(name for group in TOGETHER for name in group))]
_VALUES = [f"v{i}" for i in range(max(map(len, DRAWN)))]
_CELLS_AT_ONCE = 4096  # a hot value covers many cells; they are listed in steps


def value_stretches(records: DataFrame) -> DataFrame:
    """(grp, v0, v1..., n, start): how many records have the values of each group, and where their stretch starts."""
    groups = [F.struct(F.lit(g).alias("grp"), *[
        (F.col(names[i]) if i < len(names) else F.lit(None)).cast("string").alias(value) for i, value in enumerate(_VALUES)])
        for g, names in enumerate(DRAWN)]
    counts = records.select(F.explode(F.array(*groups)).alias("e")).select("e.*").groupBy("grp", *_VALUES).agg(
        F.count("*").alias("n"))
    return saved(running_total(counts, "n", ["grp", *_VALUES], "start"), "value-stretches")


def simulate_impressions(spark: SparkSession, impression_lines: DataFrame, n: int = 200_000, seed: int = 0,
                         num_partitions: int | None = None) -> DataFrame:
    """``n`` impressions drawn from the lines with 53 quote-aware fields and a valid time.

    Times are uniform over the lines' span and ids are new.  The rows depend on the lines,
    ``n`` and ``seed`` alone."""
    typed = {name: to_decimal_long(field, allow_sign=True, trim=True) if name in INTEGERS else F.col(field)
             for name, field in SOURCE_FIELDS.items()}
    records = quoted_records(impression_lines, list(SOURCE_FIELDS.values())).withColumn("_at", parse_event_time("Time"))
    records = saved(records.where("_at IS NOT NULL").select("_at", *[typed[name].alias(name) for group in DRAWN for name in group]),
                    "records")
    first, last, lines = records.agg(F.min(F.unix_micros("_at")), F.max(F.unix_micros("_at")), F.count("*")).first()
    if not lines:
        raise ValueError("no impression line to draw from")

    stretches = value_stretches(records)
    groups = {row.grp: row for row in stretches.groupBy("grp").agg(
        F.min("start").alias("begin"), F.count("*").alias("values")).collect()}
    tables = []
    for g, names in enumerate(DRAWN):
        width = -(-lines // groups[g]["values"])
        start = F.col("start") - groups[g].begin
        cells = stretches.where(F.col("grp") == g).select(
            start.alias("_from"), (start + F.col("n")).alias("_to"), *[F.col(v).alias(c) for v, c in zip(_VALUES, names)])
        cells = cells.withColumn("_last", F.expr(f"(_to - 1) div {width}")).withColumn(
            "_at", F.explode(F.sequence(F.expr(f"_from div {width}"), "_last", F.lit(_CELLS_AT_ONCE).cast("long"))))
        cells = cells.withColumn("_cell", F.explode(F.sequence("_at", F.least(F.col("_at") + _CELLS_AT_ONCE - 1, "_last"))))
        tables.append((names, width, cells.drop("_last", "_at")))

    key = F.col("_key")
    out = spark.range(0, n, 1, num_partitions).select(row_key(seed, F.col("id")).alias("_key"))
    small = broadcast_decisions(*(cells.select(F.to_json(F.struct("*")).alias("row")) for _, _, cells in tables))
    for (names, width, cells), is_small in zip(tables, small):
        out = out.withColumn("_pick", F.pmod(draw(key, names[0]), F.lit(lines)))
        out = out.join(prepare_dimension(cells, is_small), (F.expr(f"_pick div {width}") == F.col("_cell"))
                       & (F.col("_pick") >= F.col("_from")) & (F.col("_pick") < F.col("_to"))).drop("_pick", "_from", "_to", "_cell")
    made = {"Time": F.timestamp_micros(F.lit(first) + F.pmod(draw(key, "Time"), F.lit(last - first + 1))),
            "ImpressionId": guid(key, "ImpressionId")}
    return out.select(*[made.get(name, F.col(name).cast("long") if name in INTEGERS else F.col(name)).alias(name)
                        for name in SOURCE_FIELDS])
