"""Record operators: tokens to named, typed columns, with explicit reject routing.

A malformed row never fails a job silently.  Each parser returns the input columns
plus a ``reason`` (NULL for a good row), and callers split good rows from rejects
(``on_error="reject"``) or fail on the first bad row (``on_error="fail"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKENS = "tokens"
REASON = "reason"


def with_tokens(df: DataFrame, tokens: Column, name: str = TOKENS) -> DataFrame:
    """Add a token array computed exactly once.

    Wrapping the array in ``explode(array(...))`` makes it a generator output, so a
    later filter on its size is not pushed below it and the split is not repeated."""
    return df.select("*", F.explode(F.array(tokens)).alias(name))


def token_count_reason(tokens: str | Column, max_tokens: int | None = None,
                       min_tokens: int | None = None, too_many: str = "too_many_fields",
                       too_few: str = "too_few_fields") -> Column:
    """Reason text when the token count is outside [min_tokens, max_tokens], else NULL."""
    n = F.size(F.col(tokens) if isinstance(tokens, str) else tokens)
    reason = F.lit(None).cast("string")
    if min_tokens is not None:
        reason = F.when(n < min_tokens, F.lit(too_few)).otherwise(reason)
    if max_tokens is not None:
        reason = F.when(n > max_tokens, F.lit(too_many)).otherwise(reason)
    return reason


def named_fields(tokens: str | Column, names: list[str], cast: dict[str, str] | None = None) -> list[Column]:
    """Token i as column ``names[i]``; missing trailing tokens are NULL."""
    if not names:
        raise ValueError("an empty name list would name nothing")
    arr = F.col(tokens) if isinstance(tokens, str) else tokens
    cast = cast or {}
    out = []
    for i, name in enumerate(names):
        value = F.get(arr, i)
        if name in cast:
            value = value.try_cast(cast[name])
        out.append(value.alias(name))
    return out


def split_rejects(df: DataFrame, reason: str = REASON) -> tuple[DataFrame, DataFrame]:
    """(good rows without the reason column, rejected rows with it)."""
    good = df.where(F.col(reason).isNull()).drop(reason)
    bad = df.where(F.col(reason).isNotNull())
    return good, bad


def fail_on_reject(df: DataFrame, reason: str = REASON, what: str = "row") -> DataFrame:
    """Fail the job on the first rejected row; otherwise drop the reason column.

    The check sits in a filter, so it fires whatever the action (even ``count()``)."""
    check = F.when(F.col(reason).isNotNull(),
                   F.raise_error(F.concat(F.lit(f"rejected {what}: "), F.col(reason)))
                   ).otherwise(F.lit(True))
    return df.where(check).drop(reason)


def route_rejects(df: DataFrame, on_error: str, reason: str = REASON,
                  what: str = "row") -> tuple[DataFrame, DataFrame | None]:
    """Apply ``on_error`` ("reject" or "fail") to a parsed frame with a reason column."""
    if on_error == "reject":
        return split_rejects(df, reason)
    if on_error == "fail":
        return fail_on_reject(df, reason, what), None
    raise ValueError(f"on_error must be 'reject' or 'fail', not {on_error!r}")


def conform(df: DataFrame, schema) -> DataFrame:
    """Fit rows to a declared table schema: schema order, casts, typed NULL for
    columns the rows lack.  Extra columns are dropped."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def key_by(df: DataFrame, key: str, key_name: str = "key", row_name: str = "row") -> DataFrame:
    """(key, row) pairs: the key column beside the whole row as a struct."""
    return df.select(F.col(key).alias(key_name), F.struct(*df.columns).alias(row_name))


def row_to_array(df: DataFrame, cols: list[str] | None = None, name: str = TOKENS) -> DataFrame:
    """The named columns as one array column."""
    cols = cols or df.columns
    return df.select(F.array(*[F.col(c).cast("string") for c in cols]).alias(name))


def unpivot_tokens(df: DataFrame, tokens: str, names: list[str], keep: list[str]) -> DataFrame:
    """One row per present token: (keep..., name, value).  Tokens beyond the name
    list give no row; missing trailing tokens give no row."""
    name_arr = F.array(*[F.lit(n) for n in names])
    exploded = df.select(*keep, F.posexplode(F.slice(F.col(tokens), 1, len(names))).alias("pos", "value"))
    return exploded.select(*keep, F.get(name_arr, F.col("pos")).alias("name"), "value")
