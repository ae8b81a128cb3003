"""Bronze landing and the Silver cleaning steps on hand-made rows."""

import re

import pytest
from pyspark.sql import functions as F

from fleetlake.operators.bronze import land_bronze
from fleetlake.operators.cleaning import (
    build_silver,
    dedupe_keep_last,
    drop_missing_vin,
    filter_velocity_range,
    normalize_gear,
    trim_manufacturer,
)
from fleetlake.sinks.lake import PART, PARTITION_COLUMNS, gather_by_hour, write_silver
from tests.rows import message, messages, seq


def test_bronze_drops_unusable_times_and_nan_speed(spark):
    rows = [
        message(0, ts="1740787200000", velocity=float("nan")),
        message(1, ts="n/a"),
        message(2, ts=None),
        message(3, ts=" 1740787200000.9 "),
        message(4, ts="99999999999999999"),
        message(5, ts="1740787200000"),
    ]
    out = land_bronze(messages(spark, rows)).orderBy("ingest_seq").collect()
    assert [r.ingest_seq for r in out] == [seq(0), seq(3), seq(5)]
    assert out[0].velocity is None
    assert out[1].timestamp == 1740787200000
    assert (out[0].date, out[0].hour) == ("2025-03-01", 0)


def test_steps_in_order(spark):
    rows = [
        message(0, manufacturer="　Norvik\t", gear="NEUTRAL"),
        message(1, vin="", gear="REVERSE"),
        message(2, vin=None),
        message(3, vin="  ", gear="neutral"),
        message(4, vin="V2", gear="2.7"),
        message(5, vin="V3", gear="-1"),
        message(6, vin="V4", gear="40000"),
        message(7, vin="V5", gear=None),
        message(8, vin="V6", gear="PARK"),
    ]
    df = land_bronze(messages(spark, rows))
    trimmed = trim_manufacturer(df)
    assert trimmed.count() == 9
    assert trimmed.where(F.col("ingest_seq") == seq(0)).first().manufacturer == "Norvik"
    with_vin = drop_missing_vin(trimmed)
    assert sorted(r.ingest_seq for r in with_vin.collect()) == [seq(i) for i in (0, 3, 4, 5, 6, 7, 8)]
    geared = normalize_gear(with_vin)
    got = {r.ingest_seq: r.gearPosition for r in geared.collect()}
    assert got == {seq(0): 0, seq(4): 2, seq(5): -1}
    assert dict(geared.dtypes)["gearPosition"] == "smallint"


def test_dedupe_keeps_last_whole_row(spark):
    rows = [
        message(0, door="LOCKED", velocity=10.0),
        message(1, door=None, velocity=None),
        message(2, vin="VIN00000000000001 ", door="UNLOCKED"),
    ]
    out = dedupe_keep_last(land_bronze(messages(spark, rows))).orderBy("ingest_seq").collect()
    assert [r.ingest_seq for r in out] == [seq(1), seq(2)]
    assert out[0].frontLeftDoorState is None and out[0].velocity is None


def test_speed_filter_runs_before_dedupe(spark):
    rows = [message(0, velocity=120.9), message(1, velocity=450.0), message(2, vin="V2", velocity=float("nan"))]
    df = land_bronze(messages(spark, rows))
    filtered = build_silver(df, speed_filter=True).collect()
    assert [(r.ingest_seq, r.velocity) for r in filtered] == [(seq(0), 120)]
    unfiltered = build_silver(df).orderBy("ingest_seq").collect()
    assert [r.ingest_seq for r in unfiltered] == [seq(1), seq(2)]
    assert filter_velocity_range(df, 500).count() == 2


def test_steps_skip_absent_columns(spark):
    df = land_bronze(messages(spark, [message(0)])).drop("manufacturer", "gearPosition", "velocity")
    assert build_silver(df, speed_filter=True).count() == 1


def test_write_silver_requires_partitions(spark, scratch_dir):
    df = land_bronze(messages(spark, [message(0)])).drop("hour")
    with pytest.raises(ValueError):
        write_silver(df, f"{scratch_dir}/silver")


def test_result_ignores_input_partitioning(spark):
    rows = [message(i % 7, vin=f"V{i % 3}", ts=str(1740787200000 + (i % 5)), velocity=float(i)) for i in range(60)]
    rows = [r[:0] + ((7 << 32) + i,) + r[1:] for i, r in enumerate(rows)]
    df = messages(spark, rows)
    one = sorted(tuple(r) for r in build_silver(land_bronze(df.coalesce(1))).collect())
    many = sorted(tuple(r) for r in build_silver(land_bronze(df.repartition(7))).collect())
    assert one == many
    again = sorted(tuple(r) for r in build_silver(build_silver(land_bronze(df))).collect())
    assert again == one


def test_rows_gathered_by_hour_are_not_moved_again(spark):
    rows = [message(i, vin=f"V{i % 20}", ts=str(1740787200000 + i // 30)) for i in range(60)]
    rows += [message(100 + i, vin=f"V{i}", ts="1740794400000") for i in range(5)]
    bronze = land_bronze(messages(spark, rows))
    gathered = gather_by_hour(bronze, bronze, rows_per_part=20)
    parts = {hour: {r[PART] for r in gathered.where(f"hour = {hour}").collect()} for hour in (0, 2)}
    assert len(parts[0]) > 1 and parts[2] == {0}
    kept = dedupe_keep_last(gathered, gathered_by=(*PARTITION_COLUMNS, PART))
    assert not re.search(r"hashpartitioning\([^)]*vin#", kept._jdf.queryExecution().executedPlan().toString())
    assert sorted(kept.drop(PART).collect()) == sorted(dedupe_keep_last(bronze).collect())
