"""Event-time parsing and tumbling-window arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are written yyyy-MM-ddTHH:mm:ss.ffffff (exactly six fraction digits), UTC.
EVENT_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$"
_EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSX"

# The tumbling window length of the impression feed.
WINDOW_SECONDS = 15


def parse_event_time(text: Column | str) -> Column:
    """Strictly parse an event time as UTC; any other text (or an impossible date)
    gives NULL.  The zone is appended to the text, so the session zone is irrelevant."""
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(EVENT_TIME_REGEX),
                  F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit(_EVENT_TIME_FORMAT)))


def window_start(ts: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """Start of the fixed window (offset 0 since the epoch) holding ``ts``.

    Unlike ``F.window`` this keeps rows whose time is NULL (the window is NULL)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def window_end(ts: Column | str, seconds: int = WINDOW_SECONDS) -> Column:
    """End (exclusive) of the fixed window holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(micros - F.pmod(micros, size) + size)


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    return window_start(ts, seconds)


def utc_date(ts: Column | str) -> Column:
    """The date of a timestamp in UTC, whatever the session's zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86_400).cast("int"))
