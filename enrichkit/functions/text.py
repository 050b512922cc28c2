"""Text expressions.  All are built-in Spark functions, so they stay in codegen."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word: a maximal run of ASCII letters and the apostrophe.  Digits, accented
# letters and everything else separate words; case is kept.
WORD_PATTERN = "[A-Za-z']+"

# Fields of the country loader: runs of ASCII letters, digits, underscore, apostrophe.
FIELD_RUN_PATTERN = "[0-9A-Za-z_']+"

# Fields of the advertiser and HR loaders: as above plus space and '#', so that
# 'Acme #2' stays whole.
FIELD_RUN_SPACED_PATTERN = "[0-9A-Za-z #_']+"

# One CSV field after a separating comma: quoted segments and runs of other
# characters.  A quote that is never closed runs to the end of the line, so no text is
# lost.  Possessive quantifiers keep the match linear and stack-safe on long fields.
# A leading comma is prepended to the line so every field follows one.
_CSV_FIELD = r',((?:"[^"]*+(?:"|\z)|[^,"]++)*+)'


def split_fields(line: Column | str) -> Column:
    """Split on every comma: empty fields kept, no trimming, quotes ignored."""
    return F.split(F.col(line) if isinstance(line, str) else line, ",", -1)


def extract_runs(line: Column | str, pattern: str = FIELD_RUN_PATTERN) -> Column:
    """Maximal runs matching ``pattern``; other characters separate, empty fields vanish."""
    return F.regexp_extract_all(F.col(line) if isinstance(line, str) else line,
                                F.lit(pattern), 0)


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes from a raw CSV field and unescape doubled
    quotes inside them; other fields are returned as they are."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def csv_raw_fields(line: Column | str) -> Column:
    """Quote-aware split that keeps each field as written (quotes included).

    Its size is the CSV field count; ``csv_field`` unquotes single fields, so jobs
    that read a few fields of a wide record unquote only those."""
    col = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), col), F.lit(_CSV_FIELD), 1)


def csv_field(raw: Column | str, i: int) -> Column:
    """Field ``i`` (0-based) of a raw quote-aware split, unquoted."""
    return unquote(F.get(F.col(raw) if isinstance(raw, str) else raw, i))


def csv_fields(line: Column | str) -> Column:
    """Quote-aware split: commas inside double quotes do not separate; enclosing
    quotes are removed and doubled quotes inside them unescaped."""
    return F.transform(csv_raw_fields(line), unquote)


def first_field(line: Column | str) -> Column:
    """Text before the first comma, or the whole line when it has none."""
    return F.substring_index(F.col(line) if isinstance(line, str) else line, ",", 1)


def words(line: Column | str) -> Column:
    """Array of the words of a line (see ``WORD_PATTERN``)."""
    return extract_runs(line, WORD_PATTERN)


def strip_non_ascii(value: Column | str) -> Column:
    """Delete every character outside 7-bit ASCII: 'Åland' becomes 'land'."""
    return F.regexp_replace(F.col(value) if isinstance(value, str) else value,
                            r"[^\x00-\x7F]", "")


def join_items(arr: Column | str, sep: str = ",") -> Column:
    """Array to delimited text; empty items kept, ``[]`` gives '' and NULL stays NULL."""
    return F.array_join(F.col(arr) if isinstance(arr, str) else arr, sep)


def pad_id(n: Column | str, width: int = 3) -> Column:
    """Zero-pad to at least ``width`` digits without cutting longer numbers."""
    return F.format_string(f"%0{width}d", F.col(n) if isinstance(n, str) else n)


def redelimit(line: Column | str, old: str = ",", new: str = "|") -> Column:
    """Replace every ``old`` delimiter by ``new``; nothing else changes."""
    return F.replace(F.col(line) if isinstance(line, str) else line, F.lit(old), F.lit(new))


def to_decimal_long(text: Column | str, allow_sign: bool = False, trim: bool = False) -> Column:
    """Read a decimal 64-bit integer (leading zeros allowed), else NULL.

    Only ASCII digits are accepted (optionally one leading sign); no spaces inside,
    no decimals or exponents.  Values beyond 64 bits give NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    if trim:
        col = F.trim(col)
    pattern = r"^[+-]?[0-9]+$" if allow_sign else r"^[0-9]+$"
    return F.when(col.rlike(pattern), col.try_cast("bigint"))


def glob_to_regex(glob: str) -> str:
    """Path glob to an anchored regex: '*' matches a run without '/', '?' one such char."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def glob_prefix(glob: str) -> str:
    """Literal text before the first wildcard, usable as a pushed-down prefix filter."""
    cut = [i for i in (glob.find("*"), glob.find("?")) if i >= 0]
    return glob[: min(cut)] if cut else glob
