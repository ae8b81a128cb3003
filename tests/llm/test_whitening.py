"""Whitened vectors against numpy over the whole matrix."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from fleetlake.llm import storage
from fleetlake.llm.whitening import whiten, whitened_embeddings


def _vectors():
    """Vectors made up for the test, many of them equal."""
    r = random.Random(3)
    rows = [[r.gauss(0, 3), r.gauss(1, 1), r.gauss(0, 0.2), r.random(), 2.0] for _ in range(60)]
    return rows + [rows[0]] * 90


@pytest.mark.parametrize(("by_copies", "large"), [(False, 10_000), (True, 20)])
def test_components_equal_numpy(spark, monkeypatch, by_copies, large):
    monkeypatch.setattr(storage, "LARGE_GROUP", large)
    vectors = _vectors()
    df = spark.createDataFrame([(i, v, "clash") for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, x string")
    rows, model, error = whiten(df, 3, by_copies)
    whole = np.floor(256 * np.array(vectors, np.float32).astype(float))
    fitted = whole if by_copies else np.unique(whole, axis=0)
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    assert model.total == len(fitted) and model.variances == pytest.approx(values[::-1][:3])
    expected = (whole - fitted.mean(axis=0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    found = {r.vec_id: np.array(r.whitened) for r in rows.collect()}
    assert len(found) == len(vectors) and error < 1e-9
    signs = np.sign(found[1] * expected[1])
    for i, row in enumerate(expected):
        assert found[i] * signs == pytest.approx(row, abs=1e-9)


def test_unusable_rows_are_left_out(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [math.nan, 1.0]), (5, [math.inf, 1.0]), (6, [1.0, 2.0]), (None, [3.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found, model, _ = whiten(df)
    assert sorted(r.vec_id or 0 for r in found.collect()) == [0, 1, 6] and model.total == 2
    single, model, error = whiten(df.where("vec_id IN (1, 6)"))
    assert [r.whitened for r in single.collect()] == [[0.0, 0.0]] * 2 and error == 0
    assert whiten(df.where("false"))[0].isEmpty()


def test_rows_of_stored_embeddings(spark, small_tables):
    rows = whitened_embeddings(spark, small_tables).collect()
    table = spark.read.parquet(f"{small_tables}/embeddings.parquet").collect()
    x = np.floor(256 * np.array([r.embedding for r in table], float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    deviation = {r.vec_id: int(((n * v - sums) ** 2).sum()) for r, v in zip(table, x, strict=True)}
    assert len(rows) == 4 * len(table) and {r.component for r in rows} == {1, 2, 3, 4}
    assert all((r.n, r.deviation) == (n, deviation[r.vec_id]) for r in rows)
    values = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    assert {r.component: r.explained for r in rows} == {i + 1: pytest.approx(values[i] / values.sum()) for i in range(4)}
    assert max(r.identity_error for r in rows) < 1e-9
