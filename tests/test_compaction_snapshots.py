"""Merged Bronze files and versioned tables, also after writes that stopped midway."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fleetlake.operators.bronze import land_bronze
from fleetlake.sinks.lake import write_landing
from fleetlake.sinks.snapshots import current_version, publish_snapshot, read_snapshot
from tests.rows import message, messages

T0 = 1740787200000
HOUR = 3_600_000


def _land(spark, path, batches):
    """Landings of made-up messages over four hours, the first hour being the busiest."""
    for b in batches:
        rows = [message(i, ts=str(T0 + max(0, i % 7 - 3) * HOUR), batch=b) for i in range(20)]
        write_landing(land_bronze(messages(spark, rows)), path, b)


def test_readers_see_the_last_complete_version(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    assert current_version(spark, path) is None and read_snapshot(spark, path, "id long").isEmpty()
    assert publish_snapshot(spark.range(3), path) == 1
    broken = spark.range(5, numPartitions=5).withColumn("id", F.when(F.col("id") == 4, F.raise_error(F.lit("made up"))).otherwise(F.col("id")).cast("long"))
    with pytest.raises(PySparkException):
        publish_snapshot(broken, path)
    assert read_snapshot(spark, path, "id long").count() == 3
    assert publish_snapshot(spark.range(7), path) == 2
    assert read_snapshot(spark, path, "id long").count() == 7
    assert read_snapshot(spark, path, "id long", version=1).count() == 3
