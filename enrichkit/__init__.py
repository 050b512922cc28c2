"""enrichkit: ingest, enrich and report on an ad-impression landing zone with PySpark.

The library is a set of ``DataFrame -> DataFrame`` functions built from Spark's own
expressions.  Sources read landed line listings, JSON documents and schema files;
operators parse, name, type, deduplicate and look up rows; plans compose them into
jobs (enrichment, dimension loads, word counts, reports, synthetic data); sinks write
text, JSON lines, CSV or catalog tables; streaming runs the same transforms over
files as they land.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
