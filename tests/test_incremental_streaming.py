"""Incremental refreshes and streaming jobs agree with the full batch jobs."""

import datetime as dt
import os

import pytest
from fleetlake.operators.cleaning import build_silver
from fleetlake.operators.running import running_before
from tests.rows import message, messages

T0 = 1740787200000
HOUR = 3_600_000


def _feed(spark):
    """Three batches with late rows, repeated keys and superseding copies (made up for the test)."""
    rows = []
    for b in range(3):
        for i in range(20):
            ts = T0 + (i % 6) * HOUR + (b * 7 % 3) * 1000
            gear = "PARK" if (i + b) % 9 == 0 else str(i % 5)
            door = None if (i + b) % 4 == 0 else ("LOCKED" if i % 2 else "UNLOCKED")
            rows.append(message(i, vin=f"V{i % 7}", ts=str(ts), gear=gear, door=door,
                                velocity=float((i * 13 + b) % 40), batch=b + 1))
    rows.append(message(99, vin="V1", ts=str(T0 - 50 * HOUR), velocity=5.0, batch=3))
    return messages(spark, rows)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_running_max_crosses_blocks(spark):
    df = spark.createDataFrame([(i, float((i * 7919) % 101)) for i in range(50)], "k bigint, v double")
    got = {r.k: r.m for r in running_before(df, "k", "v", "m", block_size=8).collect()}
    values = [float((i * 7919) % 101) for i in range(50)]
    assert got == {i: (max(values[:i]) if i else None) for i in range(50)}
