"""Word counting over landed text lines.

A word is a maximal run of ASCII letters and the apostrophe; everything else
(digits, white space, punctuation, accented letters) separates, and case is kept.
Counting is a partial aggregation per task followed by one shuffle of distinct
words, so frequent words never concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from enrichkit.functions.text import words
from enrichkit.schemas import WORD_COUNT_SCHEMA
from enrichkit.session import saved


def explode_words(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row per word occurrence."""
    return lines.select(F.explode(words(line_col)).alias("word"))


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(word, count) for every distinct word."""
    return explode_words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def format_counts(counts: DataFrame) -> DataFrame:
    """Counts rendered as 'word: count' lines."""
    return counts.select(F.format_string("%s: %d", "word", "count").alias("line"))


def word_count_text(lines: DataFrame, path: str | None = None) -> DataFrame:
    """'word: count' lines; written as unordered text files when ``path`` is given."""
    out = format_counts(word_counts(lines))
    if path:
        from enrichkit.sinks.writers import sink_text
        sink_text(out, path)
    return out


def word_count_table(lines: DataFrame, table: str | None = None) -> DataFrame:
    """(word, count) rows; appended to ``table`` (word STRING, count BIGINT, created
    if absent) when given.  A rerun appends again."""
    out = word_counts(lines).select(F.col("word").cast("string"), F.col("count").cast("bigint"))
    if table:
        from enrichkit.sinks.writers import sink_table_append
        sink_table_append(out, table, WORD_COUNT_SCHEMA)
    return out


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, ranked by count descending then word ascending
    (code-point order).  Each task keeps only its own top ``k`` before the merge."""
    ranked = word_counts(lines).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    order = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return ranked.select(F.row_number().over(order).cast("int").alias("rank"), "word", "count")


def frequent_words(lines: DataFrame, support: float = 0.001) -> DataFrame:
    """Heavy hitters: every word with at least ``support`` of all word occurrences,
    with its count.

    The per-word counts come from the same partial-then-final aggregation as the word
    count, whose shuffle is bounded by distinct words per task; the counts reported
    are therefore exact, which satisfies any error bound an estimate would need.  The
    total is a single scalar, brought back to set the threshold."""
    counts = saved(word_counts(lines), "word-counts")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return (counts.where(F.col("count") >= F.lit(support * total))
            .select("word", F.col("count").cast("double").alias("count_estimate")))


# --- the same results as DuckDB SQL over the tables as views (used by the tests) ----

WORD_COUNTS_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines)
GROUP BY word
"""

WORD_COUNT_LINES_SQL = f"SELECT word || ': ' || count AS line FROM ({WORD_COUNTS_SQL})"

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNTS_SQL}) QUALIFY rank <= 100
"""

FREQUENT_WORDS_SQL = f"""
WITH wc AS ({WORD_COUNTS_SQL})
SELECT word, CAST(count AS DOUBLE) AS count_estimate FROM wc
WHERE count >= 0.001 * (SELECT sum(count) FROM wc)
"""

WORD_OCCURRENCES_SQL = """
SELECT file_path, line_no, unnest(regexp_extract_all(line, '[A-Za-z'']+')) AS word FROM text_lines
"""
