"""Country documents: one JSON object per landed line, with array fields.

Lines that are not JSON objects (cut off, arrays, bare values) are quarantined.
Numbering follows (file_path, line_no) over every line, valid or not, and is computed
by the block-offset ordinal, never by a single-partition sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enrichkit.functions.text import join_items, pad_id, strip_non_ascii
from enrichkit.operators.lookups import latest_per_key
from enrichkit.operators.ordinals import first_rows, row_ordinal
from enrichkit.sources.documents import invalid_documents, parse_json_lines, valid_documents

ARRAY_FIELDS = ["countryCallingCodes", "currencies", "languages"]
ORDER = ["arrived_at", "file_path", "line_no"]

# Column order of the CSV export that downstream consumers read (id last).
CSV_COLUMNS = ["alpha2", "alpha3", "currencies", "name", "languages", "status",
               "countryCallingCodes", "ioc"]

# Column order of the flattened JSON documents.
FLAT_COLUMNS = ["id", "alpha2", "alpha3", "countryCallingCodes", "currencies", "emoji", "ioc",
                "languages", "name", "status"]


def flatten_country_docs(doc_lines: DataFrame, n: int = 22) -> DataFrame:
    """The first ``n`` lines in file order that are JSON objects, numbered with a
    zero-padded ``id``, arrays joined by ',' (empty items kept, [] gives '', absent
    gives NULL), emoji NULL when absent."""
    head = first_rows(doc_lines.select("file_path", "line_no", "line"), n)
    parsed = parse_json_lines(head, keep=["ordinal"]).where("json_valid")
    return parsed.select(
        pad_id("ordinal").alias("id"), "alpha2", "alpha3",
        *[join_items(c).alias(c) if c in ARRAY_FIELDS else F.col(c) for c in FLAT_COLUMNS[3:]])


def run_flatten_country_docs(doc_lines: DataFrame, path: str, quarantine_path: str | None = None,
                             n: int = 22) -> DataFrame:
    """Write the flattened documents as JSON lines (NULL fields omitted, '' kept)."""
    from enrichkit.sinks.writers import sink_json_lines
    out = flatten_country_docs(doc_lines, n)
    sink_json_lines(out, path)
    if quarantine_path:
        sink_json_lines(invalid_documents(doc_lines.select("file_path", "line_no", "line")), quarantine_path)
    return out


def country_docs_to_csv(doc_lines: DataFrame, skip: int = 1) -> DataFrame:
    """Documents numbered over all lines, the first ``skip`` numbers dropped, emoji
    dropped, arrays joined, absent values '', non-ASCII characters deleted."""
    numbered = row_ordinal(doc_lines.select("file_path", "line_no", "line"))
    docs = valid_documents(numbered.where(F.col("ordinal") >= skip), keep=["ordinal"])

    def text(c):
        value = join_items(c) if c in ARRAY_FIELDS else F.col(c)
        return strip_non_ascii(F.coalesce(value, F.lit(""))).alias(c)

    return docs.select(*[text(c) for c in CSV_COLUMNS], pad_id("ordinal").alias("id"))


def run_country_docs_to_csv(doc_lines: DataFrame, path: str, quarantine_path: str | None = None) -> DataFrame:
    """Write the export as headerless CSV, quoting values with commas or quotes so
    each record reads back as 9 fields."""
    from enrichkit.sinks.writers import sink_csv, sink_json_lines
    out = country_docs_to_csv(doc_lines)
    sink_csv(out, path, header=False)
    if quarantine_path:
        sink_json_lines(invalid_documents(doc_lines.select("file_path", "line_no", "line")), quarantine_path)
    return out


def country_docs_unquoted_lines(doc_lines: DataFrame) -> DataFrame:
    """Each valid document as one unquoted comma-joined line, the legacy export
    format some consumers still read (so a line may read back as more than 8
    fields)."""
    docs = valid_documents(doc_lines.select("file_path", "line_no", "line"))
    values = [F.coalesce(join_items(c) if c in ARRAY_FIELDS else F.col(c), F.lit("")) for c in CSV_COLUMNS]
    return docs.select("file_path", "line_no", strip_non_ascii(F.concat_ws(",", *values)).alias("line"))


def explode_calling_codes(doc_lines: DataFrame) -> DataFrame:
    """One row per valid document and calling code, 1-based position, '' kept."""
    docs = valid_documents(doc_lines.select("file_path", "line_no", "line"))
    out = docs.select("file_path", "line_no", "alpha2",
                      F.posexplode("countryCallingCodes").alias("pos", "code"))
    return out.select("file_path", "line_no", (F.col("pos") + 1).cast("int").alias("position"),
                      "alpha2", "code")


def currency_doc_counts(doc_lines: DataFrame) -> DataFrame:
    """Per currency code: documents listing it (once each) and distinct alpha2 codes
    among them."""
    docs = valid_documents(doc_lines.select("file_path", "line_no", "line"))
    codes = F.array_distinct(F.filter("currencies", lambda x: x != F.lit("")))
    exploded = docs.select("alpha2", F.explode(codes).alias("currency"))
    return exploded.groupBy("currency").agg(F.count(F.lit(1)).alias("docs"),
                                            F.countDistinct("alpha2").alias("alpha2s"))


def latest_country_doc_per_alpha2(doc_lines: DataFrame) -> DataFrame:
    """One document per alpha2 text, the most recently landed, with arrays as
    written and the number of valid documents sharing the code."""
    docs = valid_documents(doc_lines.select(*ORDER, "line"), keep=ORDER)
    values = ["alpha3", "name", "status", "emoji", "currencies", "languages"]
    return latest_per_key(docs, "alpha2", values, ORDER, count_as="docs")


# --- the same results as DuckDB SQL over the tables as views (used by the tests) ----

_DOC_TYPE = ('{"alpha2":"VARCHAR","alpha3":"VARCHAR","countryCallingCodes":["VARCHAR"],'
             '"currencies":["VARCHAR"],"emoji":"VARCHAR","ioc":"VARCHAR","languages":["VARCHAR"],'
             '"name":"VARCHAR","status":"VARCHAR"}')
_IS_DOC = "(json_valid(line) AND json_type(line) = 'OBJECT')"
_DOCS = (f"SELECT arrived_at, file_path, line_no, json_transform(line, '{_DOC_TYPE}') AS d "
         f"FROM country_docs WHERE {_IS_DOC}")
_NUMBERED = ("SELECT file_path, line_no, line, row_number() OVER (ORDER BY file_path, line_no) - 1 AS o "
             "FROM country_docs")
_NON_ASCII = "'[^\\x00-\\x7F]'"

FLATTENED_DOCS_SQL = f"""
WITH n AS ({_NUMBERED}),
k AS (SELECT o, json_transform(line, '{_DOC_TYPE}') AS d FROM n WHERE o < 22 AND {_IS_DOC})
SELECT printf('%03d', o) AS id, d.alpha2 AS alpha2, d.alpha3 AS alpha3,
  array_to_string(d.countryCallingCodes, ',') AS countryCallingCodes,
  array_to_string(d.currencies, ',') AS currencies, d.emoji AS emoji, d.ioc AS ioc,
  array_to_string(d.languages, ',') AS languages, d.name AS name, d.status AS status
FROM k
"""


def _ascii(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), {_NON_ASCII}, '', 'g')"


COUNTRY_DOCS_CSV_SQL = f"""
WITH n AS ({_NUMBERED}),
k AS (SELECT o, json_transform(line, '{_DOC_TYPE}') AS d FROM n WHERE o >= 1 AND {_IS_DOC})
SELECT {_ascii('d.alpha2')} AS alpha2, {_ascii('d.alpha3')} AS alpha3,
  {_ascii("array_to_string(d.currencies, ',')")} AS currencies, {_ascii('d.name')} AS name,
  {_ascii("array_to_string(d.languages, ',')")} AS languages, {_ascii('d.status')} AS status,
  {_ascii("array_to_string(d.countryCallingCodes, ',')")} AS countryCallingCodes,
  {_ascii('d.ioc')} AS ioc, printf('%03d', o) AS id
FROM k
"""

UNQUOTED_DOC_LINES_SQL = f"""
WITH k AS ({_DOCS})
SELECT file_path, line_no, regexp_replace(concat_ws(',', coalesce(d.alpha2, ''), coalesce(d.alpha3, ''),
  coalesce(array_to_string(d.currencies, ','), ''), coalesce(d.name, ''),
  coalesce(array_to_string(d.languages, ','), ''), coalesce(d.status, ''),
  coalesce(array_to_string(d.countryCallingCodes, ','), ''), coalesce(d.ioc, '')), {_NON_ASCII}, '', 'g') AS line
FROM k
"""

CALLING_CODES_SQL = f"""
WITH k AS ({_DOCS})
SELECT file_path, line_no, CAST(unnest(range(1, len(d.countryCallingCodes) + 1)) AS INTEGER) AS position,
  d.alpha2 AS alpha2, unnest(d.countryCallingCodes) AS code
FROM k WHERE len(d.countryCallingCodes) > 0
"""

CURRENCY_DOC_COUNTS_SQL = f"""
WITH k AS ({_DOCS}),
c AS (SELECT d.alpha2 AS alpha2, unnest(list_distinct(list_filter(d.currencies, lambda x: x <> ''))) AS currency FROM k)
SELECT currency, count(*) AS docs, count(DISTINCT alpha2) AS alpha2s FROM c GROUP BY currency
"""

LATEST_DOC_PER_ALPHA2_SQL = f"""
WITH k AS ({_DOCS}),
r AS (SELECT d, row_number() OVER (PARTITION BY d.alpha2 ORDER BY arrived_at DESC, file_path DESC, line_no DESC) AS rn,
             count(*) OVER (PARTITION BY d.alpha2) AS docs FROM k)
SELECT d.alpha2 AS alpha2, d.alpha3 AS alpha3, d.name AS name, d.status AS status, d.emoji AS emoji,
  d.currencies AS currencies, d.languages AS languages, docs
FROM r WHERE rn = 1
"""

JOINED_DOC_ARRAYS_SQL = f"""
WITH k AS ({_DOCS})
SELECT file_path, line_no, array_to_string(d.countryCallingCodes, ',') AS countryCallingCodes,
  array_to_string(d.currencies, ',') AS currencies, array_to_string(d.languages, ',') AS languages
FROM k
"""
