"""Whitened embeddings against numpy over the whole list of vectors."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from enrichkit.llm import queries, whitening


def check(rows: list[tuple], found: list, by_copies: bool = False) -> None:
    """``rows`` are (vec_id, embedding); ``found`` has a row per usable vector with its list of coordinates."""
    usable = {k: [math.floor(64 * float(entry)) + 1_000_000 for entry in vector] for k, vector in rows
              if vector and all(entry is not None and math.isfinite(entry) for entry in vector)}
    fit = list(usable.values()) if by_copies else [list(v) for v in {tuple(v) for v in usable.values()}]
    n, sums = len(fit), [sum(entries) for entries in zip(*fit)]
    centred = np.array([[float(n * x - s) / n for x, s in zip(vector, sums)] for vector in fit])
    variance = centred.T @ centred / n
    values, directions = np.linalg.eigh(variance)
    assert len(found) == len(usable)
    for row in found:
        x = usable[row.vec_id]
        assert row.total == n and int(row.deviation) == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert row.identity_error < 1e-9
        for k, coordinate in enumerate(row.whitened):
            value, direction = values[-1 - k], directions[:, -1 - k]
            wanted = np.array([float(n * a - s) / n for a, s in zip(x, sums)]) @ direction / math.sqrt(value)
            assert abs(abs(wanted) - abs(coordinate)) < 1e-6 and abs(row.explained[k] - value / values.sum()) < 1e-9


@pytest.mark.parametrize("by_copies", [False, True])
def test_a_common_vector_and_odd_entries(spark, by_copies):
    rng = np.random.default_rng(5)
    rows = [(k, [float(np.float32(x)) for x in rng.normal(size=6) * [1, 2, 3, 4, 5, 6]]) for k in range(200)]
    rows += [(1000 + k, rows[7][1]) for k in range(100)]  # one vector holds a third of all rows
    rows += [(2000, None), (2001, []), (2002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2003, [math.nan] + [1.0] * 5),
             (2004, [math.inf] + [1.0] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    check(rows, whitening.whiten(df, "embedding", components=4, by_copies=by_copies).collect(), by_copies)


def test_few_directions_other_lengths_and_clashing_names(spark):
    rows = [(k, [float(k), 2.0 * k, 5.0], "x") for k in range(10)] + [(10, [1.0], "x"), (11, [1e300, 0.0, 0.0], "x")]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>, Total string")
    found = whitening.whiten(df, "v").collect()
    assert {row.vec_id for row in found} == set(range(10)) and {len(row.whitened) for row in found} == {1}
    assert found[0].total == 10
    assert whitening.whiten(df.limit(0), "v").count() == 0
    assert [row.whitened for row in whitening.whiten(df.where("vec_id = 3"), "v").collect()] == [[]]


def test_distances_beyond_64_bits():
    values, total = np.array([[1 << 20, 5], [1 << 40, 5]]), 1 << 40
    assert whitening.squared_distances(values, total, [3, 7]) == [((1 << 60) - 3) ** 2 + (5 * total - 7) ** 2, None]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    found = queries.whitened_embeddings(spark, base).collect()
    usable = [r for r in rows if r[1] and all(e is not None and math.isfinite(e) for e in r[1])]
    assert len(found) == 16 * len(usable) and max(row.identity_error for row in found) < 1e-4
