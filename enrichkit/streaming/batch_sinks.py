"""Exactly-once effects from ``foreachBatch``.

``foreachBatch`` may run a micro-batch again after a failure.  Every write here is
keyed by the batch id: a table partition ``ingest_batch=<id>`` replaced with a
static ``INSERT OVERWRITE``, or a folder ``.../ingest_batch=<id>`` written in
overwrite mode.  A replayed batch therefore replaces its own output instead of
adding to it, and a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrichkit.sinks.folders import complete_folder, folder_exists, remove_folder

BATCH_COL = "ingest_batch"


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether the catalog knows ``table``."""
    return spark.catalog.tableExists(table)


def ensure_batch_table(spark: SparkSession, table: str, template: DataFrame,
                       path: str | None = None) -> None:
    """Create ``table`` (Parquet, partitioned by batch id) with the template's
    columns when it does not exist."""
    if table_exists(spark, table):
        return
    empty = template.limit(0).withColumn(BATCH_COL, F.lit(0).cast("bigint"))
    writer = empty.write.format("parquet").partitionBy(BATCH_COL).mode("ignore")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def overwrite_batch(df: DataFrame, table: str, batch_id: int, path: str | None = None) -> None:
    """Replace partition ``ingest_batch=batch_id`` of ``table`` with ``df``."""
    spark = df.sparkSession
    ensure_batch_table(spark, table, df, path)
    columns = [c for c in spark.table(table).columns if c != BATCH_COL]
    view = f"batch_rows_{uuid.uuid4().hex}"
    df.select(*columns).createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({BATCH_COL} = {int(batch_id)}) "
                  f"SELECT {', '.join('`' + c + '`' for c in columns)} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


class TableVersions:
    """A table that a job replaces as a whole, while readers always find a complete version.

    Each version is a folder of its own below ``path`` (by default beside the catalog's other
    tables); the table is pointed to it once it is written.  The version before stays for
    those who still read it, and older ones of the same job are removed."""

    def __init__(self, spark: SparkSession, table: str, path: str | None = None) -> None:
        self.spark, self.table = spark, table
        self.path = (path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{table}-versions").rstrip("/")
        self.made: list[str] = []

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` and make it the table's content."""
        folder = f"{self.path}/{uuid.uuid4().hex}"
        with complete_folder(self.spark, folder) as draft:
            df.write.parquet(draft)
        place = folder.replace("\\", "\\\\").replace("'", "\\'")
        if table_exists(self.spark, self.table):
            self.spark.sql(f"ALTER TABLE {self.table} SET LOCATION '{place}'")
        else:
            self.spark.sql(f"CREATE TABLE {self.table} USING parquet LOCATION '{place}'")
        self.spark.catalog.refreshTable(self.table)
        self.made.append(folder)
        while len(self.made) > 2:
            remove_folder(self.spark, self.made.pop(0))


def write_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` to ``path/batch-<id>``, unless an earlier attempt has completed that.

    For results that other streams follow: a file that they have seen never changes."""
    folder = f"{path.rstrip('/')}/batch-{int(batch_id)}"
    if not folder_exists(df.sparkSession, folder):
        with complete_folder(df.sparkSession, folder) as draft:
            df.write.parquet(draft)


def overwrite_batch_json(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as JSON lines into ``path/ingest_batch=<id>``, replacing it."""
    df.write.mode("overwrite").option("ignoreNullFields", "true").json(
        f"{path.rstrip('/')}/{BATCH_COL}={int(batch_id)}")


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a batch-partitioned table, without the batch column.

    The table is refreshed first: a replayed batch replaces its partition's files,
    and a file listing cached by an earlier read would point at removed files."""
    spark.catalog.refreshTable(table)
    return spark.table(table).drop(BATCH_COL)
