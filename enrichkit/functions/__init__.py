"""Column expressions: field splitting, tokenising, time parsing, windows and draws."""

from enrichkit.functions.text import (
    csv_field, csv_fields, csv_raw_fields, extract_runs, first_field, glob_to_regex, join_items,
    pad_id, redelimit, split_fields, strip_non_ascii, to_decimal_long, unquote, words,
)
from enrichkit.functions.time import parse_event_time, window_end, window_start

__all__ = [
    "csv_field", "csv_fields", "csv_raw_fields", "extract_runs", "first_field", "glob_to_regex",
    "join_items", "pad_id", "redelimit", "split_fields", "strip_non_ascii", "to_decimal_long",
    "unquote", "words", "parse_event_time", "window_end", "window_start",
]
