"""Whiten embeddings by the covariance of their distinct vectors.

Vectors are first put on a grid of whole numbers, so that equal ones can be told exactly.
Each distinct vector is fitted and whitened once, weighted by one or by its number of
copies, and the result is joined back to all rows.  A common vector costs one row per task.

The mean comes from exact sums; vectors are centred before they are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichkit.llm.texts import column, without
from enrichkit.operators.lookups import lookup
from enrichkit.session import saved

COMPONENTS = 16
STEPS = 64  # grid steps per unit
SHIFT = 1_000_000
LARGEST = 1 << 40  # entries beyond it have no place on the grid
CELLS = 1 << 20  # numbers turned into a matrix at a time


def on_grid(vector: Column) -> Column:
    """The vector in whole grid steps; null if it is null or has a null, non-finite or huge entry."""
    entries = F.transform(vector, lambda entry: entry.cast("double"))
    placed = F.transform(entries, lambda entry: F.when(F.abs(entry) <= LARGEST, F.floor(entry * STEPS) + SHIFT))
    return F.when(~F.exists(placed, lambda entry: entry.isNull()), placed)


def matrices(batches: Iterator[pa.RecordBatch], vector: int, size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches, each with its vectors as a matrix."""
    step = max(1, CELLS // size)
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            yield part, part.column(vector).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def covariance(vectors: DataFrame, size: int, total: int, base: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Covariance of (vector, weight) rows around ``base + rest``, with divisor ``total``."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((size, size))
        for part, values in matrices(batches, 0, size):
            centred = (values - base) - rest
            found += centred.T @ (centred * part.column(1).to_numpy()[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(found))], ["line", "products"])

    def added(table: pa.Table) -> pa.Table:
        lines = table["products"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        return pa.table({"line": table["line"][:1], "products": pa.array([lines.sum(axis=0)])})

    kind = "line int, products array<double>"
    # One matrix in all, whatever the number of vectors.
    lines = (vectors.select("vector", "weight").mapInArrow(products, kind)
             .groupBy("line").applyInArrow(added, kind).orderBy("line").collect())
    return np.array([row.products for row in lines]).reshape(-1, size) / total


def exact_sums(vectors: DataFrame, size: int) -> list[int]:
    """The weighted sum of every dimension."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [0] * size
        for part, values in matrices(batches, 0, size):
            weights = part.column(1).to_numpy().astype(object if part.column(1).to_numpy().max() > 1 else np.int64)
            found = [a + int(b) for a, b in zip(found, weights @ values)]
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(map(Decimal, found), pa.decimal128(38))],
                                         ["dimension", "total"])

    found = (vectors.select("vector", "weight").mapInArrow(sums, "dimension int, total decimal(38,0)")
             .groupBy("dimension").agg(F.sum("total").alias("total")).orderBy("dimension").collect())
    return [int(row.total) for row in found]


def squared_distances(values: np.ndarray, total: int, sums: Sequence[int]) -> list[Decimal | None]:
    """Sum over dimensions of (total * value - sum) squared, exact; null beyond 38 digits."""
    farthest = np.abs(values - np.array([s // total for s in sums])).max(initial=0) + 1
    fits = int(farthest) * total < 1 << 27 and values.shape[1] <= 512 and total * (int(np.abs(values).max(initial=0)) + 1) < 1 << 62
    scaled = values.astype(np.int64 if fits else object) * total - np.array(sums, np.int64 if fits else object)
    return [Decimal(int(square)) if square < 10 ** 38 else None for square in (scaled * scaled).sum(axis=1)]


def whiten(rows: DataFrame, vector: str, components: int = COMPONENTS, by_copies: bool = False) -> DataFrame:
    """Add the row's ``whitened`` coordinates, one per component, to every row with a usable vector.

    Rows whose vector is null, empty, or holds a null, non-finite or huge entry are left out,
    and so are vectors of another length than most have.  Further columns: ``total`` (the fit
    weights' sum, which is the number of distinct vectors unless they count ``by_copies``),
    ``deviation`` (sum over dimensions of (total * x - S) squared, where x is the vector on
    the grid and S the fit list's sum), ``explained`` (each component's share of the
    variance) and ``identity_error`` (how far the whitened covariance is from the identity).

    Components come by falling variance.  There are fewer than asked for if the vectors do not
    vary in so many directions.  A column of ``rows`` that shares a new one's name gives way.
    """
    names = ["whitened", "total", "deviation", "explained", "identity_error"]
    kept = F.struct(*map(column, without(rows.columns, names))).alias("_kept")
    placed = rows.select(kept, on_grid(column(vector)).alias("vector")).where(F.size("vector") > 0)
    # 128 bits name a vector.
    key = F.concat_ws("-", F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector")).alias("key")
    distinct = saved(placed.groupBy("vector").agg(F.count("*").alias("copies")).select(
        key, "vector", "copies", (F.col("copies") if by_copies else F.lit(1).cast("long")).alias("weight")), "vectors")
    common = distinct.groupBy(F.size("vector").alias("size")).agg(
        F.sum("copies").alias("copies"), F.sum("weight").alias("total")).orderBy(F.desc("copies"), "size").first()
    result = "key string, deviation decimal(38,0), whitened array<double>"
    if common is None:
        size, total, explained, error = 0, 0, [], None
        fitted = rows.sparkSession.createDataFrame([], result)
    else:
        size, total = common.size, common.total
        distinct = distinct.where(F.size("vector") == size)
        sums = exact_sums(distinct, size)
        base = np.array([s // total for s in sums])
        rest = np.array([s % total / total for s in sums])
        variances, directions = np.linalg.eigh(covariance(distinct, size, total, base, rest))
        variances, directions = variances[::-1], directions[:, ::-1]
        used = min(components, int((variances > variances[0] * size * 1e-14).sum()))
        explained = (variances[:used] / variances.sum()).tolist() if used else []
        scaled = directions[:, :used] / np.sqrt(variances[:used])

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, values in matrices(batches, 1, size):
                found = ((values - base) - rest) @ scaled
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(squared_distances(values, total, sums), pa.decimal128(38)),
                     pa.array(list(found), pa.list_(pa.float64())), part.column(2)],
                    ["key", "deviation", "whitened", "weight"])

        fitted = saved(distinct.select("key", "vector", "weight").mapInArrow(project, result + ", weight long"), "whitened")
        error = identity_error(fitted, used, total) if used else None
    found = lookup(placed.where(F.size("vector") == size).select("_kept", key.alias("row_key")), fitted.drop("weight"),
                   "row_key", "key", on_miss="error", hot_rows=1 + (common.copies if common else 0) // 1000)
    return found.select("_kept.*", "whitened", F.lit(total).cast("long").alias("total"), "deviation",
                        F.lit(explained).cast("array<double>").alias("explained"),
                        F.lit(error).cast("double").alias("identity_error"))


def identity_error(fitted: DataFrame, size: int, total: int) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity."""
    means = fitted.agg(*(F.sum(F.col("whitened")[k] * F.col("weight")) / total for k in range(size))).first()
    found = covariance(fitted.withColumnRenamed("whitened", "vector"), size, total, np.array(means), np.zeros(size))
    return float(np.abs(found - np.eye(size)).max())
