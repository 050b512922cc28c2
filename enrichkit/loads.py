"""Jobs that write more than one output, over a folder of landed tables.

Rows go to JSON-lines files below ``path`` or are appended to the catalog table
``table``; rejected lines go to ``quarantine`` with their reason.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from enrichkit.plans import compact, country_docs, dimensions, employees, enrichment, ingest
from enrichkit.sources.landing import read_table


def destination(path: str | None, table: str | None) -> str:
    """'table' or 'file', whichever is named; naming both or none is an error."""
    if bool(path) == bool(table):
        raise ValueError("name either a path or a table")
    return "table" if table else "file"


def enrich_impressions(spark: SparkSession, base_dir: str, *, path: str | None = None,
                       table: str | None = None, taps: str | None = None) -> None:
    """Enriched impressions; ``taps`` is a folder for the rows of every stage."""
    lines = (read_table(spark, base_dir, name) for name in ("impression_lines", "country_lines", "advertiser_lines"))
    enrichment.run_enrich_impressions(*lines, destination(path, table), path, table, taps)


def ingest_impressions_windowed(spark: SparkSession, base_dir: str, *, path: str | None = None,
                                table: str | None = None, quarantine: str | None = None) -> None:
    """Impressions with their 15-second window, to files, a table or both."""
    ingest.run_ingest_impressions_windowed(read_table(spark, base_dir, "impression_lines"), path, table, quarantine)


def load_countries(spark: SparkSession, base_dir: str, *, path: str | None = None,
                   table: str | None = None, quarantine: str | None = None) -> None:
    """The typed country table."""
    dimensions.run_load_countries(read_table(spark, base_dir, "country_lines"),
                                  destination(path, table), path, table, quarantine)


def load_advertisers(spark: SparkSession, base_dir: str, *, path: str | None = None,
                     table: str | None = None, quarantine: str | None = None) -> None:
    """The typed advertiser table."""
    dimensions.run_load_advertisers(read_table(spark, base_dir, "advertiser_lines"),
                                    destination(path, table), path, table, quarantine)


def load_compact_impressions(spark: SparkSession, base_dir: str, *, table: str,
                             quarantine: str | None = None) -> None:
    """Simulator output typed by its schema file."""
    compact.run_load_compact_impressions(read_table(spark, base_dir, "compact_lines"),
                                         read_table(spark, base_dir, "schema_files"), table, quarantine)


def join_employees(spark: SparkSession, base_dir: str, *, path: str, quarantine: str | None = None) -> None:
    """Employees with their department; an unknown department fails the job."""
    employees.run_join_employees(read_table(spark, base_dir, "employee_lines"),
                                 read_table(spark, base_dir, "department_lines"), path, quarantine)


def flatten_country_docs(spark: SparkSession, base_dir: str, *, path: str, quarantine: str | None = None) -> None:
    """The first country documents with their array fields as text."""
    country_docs.run_flatten_country_docs(read_table(spark, base_dir, "country_docs"), path, quarantine)


def country_docs_to_csv(spark: SparkSession, base_dir: str, *, path: str, quarantine: str | None = None) -> None:
    """Country documents as headerless CSV."""
    country_docs.run_country_docs_to_csv(read_table(spark, base_dir, "country_docs"), path, quarantine)
