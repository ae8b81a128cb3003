"""Erasing a vehicle gives the lake that its messages never reached."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from fleetlake.operators.audits import quarantine
from fleetlake.plans import erasure
from fleetlake.plans.erasure import busiest_vehicle, erase_vehicle_rows
from fleetlake.plans.layers import LakePaths, refresh
from fleetlake.sinks.lake import write_snapshot
from fleetlake.sources.lake import read_bronze, read_gold, read_silver
from fleetlake.sources.reports import read_speeds
from tests.rows import message, messages

HOUR = 3_600_000
T0 = 1740787200000


def _tables(spark, lake):
    tables = {
        "bronze": read_bronze(spark, lake.bronze), "silver": read_silver(spark, lake.silver),
        "gold": read_gold(spark, lake.gold), "report": read_speeds(spark, lake.report),
    }
    return {name: sorted(map(str, table.collect())) for name, table in tables.items()}


def test_the_lake_equals_one_without_the_vehicle(spark, scratch_dir):
    r = random.Random(2)
    others = [None, "", "　", "V1", "V2", "V3"]
    rows = [
        message(i, vin=r.choice(["ab1", "AB1 ", "ＡB1", *others]), ts=str(T0 + r.randrange(3) * HOUR + r.randrange(HOUR)),
                gear=r.choice(["3", "3", "junk"]), velocity=float(r.randrange(90)))
        for i in range(80)
    ]
    rows.append(message(90, vin="ab1", ts=str(T0 + 50 * HOUR)))  # on its own in its hour
    feed = messages(spark, rows).cache()
    lake, expected = LakePaths(f"{scratch_dir}/lake"), LakePaths(f"{scratch_dir}/expected")
    for paths, taken in ((lake, feed), (expected, feed.where(F.col("vin").isNull() | F.col("vin").isin(*others[1:])))):
        refresh(spark, taken, paths, k=2)
        write_snapshot(quarantine(taken), paths.quarantine)
    assert busiest_vehicle(read_bronze(spark, lake.bronze)) == "AB1"
    assert all(row.erased_rows == 0 for row in erase_vehicle_rows(spark, lake, " ", k=2).collect())
    before = {name: len(table) for name, table in _tables(spark, lake).items()}
    wanted = _tables(spark, expected)
    for again in (False, True):
        counts = {row.dataset: row for row in erase_vehicle_rows(spark, lake, "Ab1", k=2).collect()}
        assert _tables(spark, lake) == wanted
        assert {name: row.rows_left for name, row in counts.items()} == {name: len(table) for name, table in wanted.items()}
        for name, row in counts.items():
            assert row.erased_rows == 0 if again else row.erased_rows + row.rows_left >= before[name]
    files = spark.read.option("recursiveFileLookup", "true").schema("vin string").parquet(lake.bronze, lake.silver, f"{lake.gold}/versions", lake.quarantine)
    assert {row.vin for row in files.distinct().collect()} == set(others)


def test_rows_that_stay_are_written_once(spark, scratch_dir, monkeypatch):
    path, store, stored = f"{scratch_dir}/table", erasure.stored, []
    rows = [(vin, i, f"2025-03-0{day}", hour) for i, (vin, day, hour) in enumerate([("A", 1, 5), ("B", 1, 5), ("A", 2, 6), ("B", 3, 7), (None, 1, 5)])]
    spark.createDataFrame(rows, "vin string, n int, date string, hour int").write.partitionBy("date", "hour").parquet(path)
    monkeypatch.setattr(erasure, "stored", lambda df, name: stored.append(df.columns) or store(df, name))
    erasure.erase_from_partitions(spark, path, ("date", "hour"), F.coalesce(F.col("vin") == "A", F.lit(False)))
    assert {row.n for row in spark.read.parquet(path).collect()} == {1, 3, 4}
    assert stored and all("n" not in columns for columns in stored)
