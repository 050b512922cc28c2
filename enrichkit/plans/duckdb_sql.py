"""Building blocks for the DuckDB SQL kept beside each job.

That SQL restates a job's result over the same tables, registered as views under
their table names; tests compare the Spark job with it.  These helpers
spell the shared parsing rules once: strict event-time parsing, 15-second window
starts, quote-aware CSV fields, and the latest-line dimension.
"""

from __future__ import annotations


def event_time(x: str) -> str:
    """Strict yyyy-MM-ddTHH:mm:ss.ffffff parse, else NULL (naive UTC timestamp)."""
    return (f"CASE WHEN regexp_full_match({x}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{6}}') "
            f"THEN try_strptime({x}, '%Y-%m-%dT%H:%M:%S.%f') END")


def window_start(ts: str, seconds: int = 15) -> str:
    """Start of the 15-second (or ``seconds``) window holding ``ts``."""
    us = seconds * 1_000_000
    return f"make_timestamp(epoch_us({ts}) - (epoch_us({ts}) % {us}))"


def window_end(ts: str, seconds: int = 15) -> str:
    """End (exclusive) of the window holding ``ts``."""
    us = seconds * 1_000_000
    return f"make_timestamp(epoch_us({ts}) - (epoch_us({ts}) % {us}) + {us})"


def csv_fields(x: str) -> str:
    """Quote-aware fields: commas inside double quotes do not separate; enclosing
    quotes removed, doubled quotes unescaped."""
    raw = f"""regexp_extract_all(',' || {x}, ',((?:"[^"]*(?:"|\\z)|[^,"])*)', 1)"""
    return (f"""list_transform({raw}, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') """
            f"""AND ends_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END)""")


def latest_dimension(table: str, n_fields: int, names: list[str]) -> str:
    """Comma-split lines of at most ``n_fields`` fields, the latest landed line per
    first field, columns named ``names``."""
    cols = ", ".join(f"t[{i + 1}] AS {name}" for i, name in enumerate(names))
    return (f"SELECT {cols} FROM (SELECT string_split(line, ',') AS t, row_number() OVER ("
            f"PARTITION BY string_split(line, ',')[1] ORDER BY arrived_at DESC, file_path DESC, "
            f"line_no DESC) AS rn FROM {table} WHERE len(string_split(line, ',')) <= {n_fields}) "
            f"WHERE rn = 1")


def decimal_long(x: str, allow_sign: bool = False) -> str:
    """A decimal 64-bit integer (optionally signed), else NULL."""
    pattern = "[+-]?[0-9]+" if allow_sign else "[0-9]+"
    return f"CASE WHEN regexp_full_match({x}, '{pattern}') THEN TRY_CAST({x} AS BIGINT) END"
