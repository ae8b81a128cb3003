"""Inversions of arrival against all pairs in plain Python."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetlake.operators.disorder import batch_disorder, greater_before, inversions


def _inversions(times):
    return [sum(t > times[i] for t in times[:i]) for i in range(len(times))]


@pytest.mark.parametrize("n", [0, 1, 2, 7, 64, 65, 300])
def test_greater_values_before_each(n):
    times = random.Random(n).choices(range(40), k=n)
    assert greater_before(np.array(times, np.int64)).tolist() == _inversions(times)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_inversions_over_many_blocks(spark, parts):
    r = random.Random(parts)
    times = [5 if r.random() < 0.3 else r.randrange(-50, 50) for _ in range(240)]
    rows = [(i // 50, i, t) for i, t in enumerate(times)]
    r.shuffle(rows)
    expected = dict.fromkeys(range(5), 0)
    for i, n in enumerate(_inversions(times)):
        expected[i // 50] += n
    found = inversions(spark.createDataFrame(rows, "batch_id long, ingest_seq long, timestamp long"), parts)
    assert dict(found.collect()) == expected


def test_delay_counts_from_earlier_batches(spark):
    rows = [(1, 1, 900), (1, 2, 100), (2, 3, 950), (2, 4, 700), (3, 5, 960)]
    found = batch_disorder(spark.createDataFrame(rows, "batch_id long, ingest_seq long, timestamp long"))
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, 0), (2, 2, 2, 200), (3, 1, 0, 0)]
    assert batch_disorder(spark.createDataFrame([], "batch_id long, ingest_seq long, timestamp long")).count() == 0
