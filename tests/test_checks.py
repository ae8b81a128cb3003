"""Checks find planted damage and pass clean outputs."""

import glob

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import checks
from fleetlake.operators.bronze import land_bronze
from fleetlake.operators.cleaning import build_silver
from fleetlake.operators.ranking import top_speeds_per_hour
from fleetlake.operators.state import vehicle_last_state
from fleetlake.sinks.lake import write_bronze, write_silver
from fleetlake.sinks.reports import write_speed_report
from fleetlake.sources.lake import read_bronze, read_silver
from fleetlake.sources.reports import read_speed_report
from tests.rows import message, messages

T0 = 1740787200000


def _silver(spark):
    rows = [message(i, vin=f"V{i % 13:02d}", ts=str(T0 + i * 600_000), velocity=float(i % 17)) for i in range(60)]
    return build_silver(land_bronze(messages(spark, rows)))


def test_unique_key_check(spark):
    df = land_bronze(messages(spark, [message(0), message(1), message(2, vin=None), message(3, vin=None)]))
    got = sorted(((r.vin or ""), r.copies) for r in checks.repeated_keys(df).collect())
    assert got == [("", 2), ("VIN00000000000001", 2)]
    checks.require_unique_key(build_silver(df.where(F.col("vin").isNotNull())))
    with pytest.raises(checks.CheckFailed):
        checks.require_unique_key(df)


def test_state_disagreements(spark):
    silver = _silver(spark)
    expected = vehicle_last_state(silver)
    assert checks.state_disagreements(expected, expected).count() == 0
    damaged = expected.where(F.col("vin") != "V00").withColumn(
        "front_left_door_state", F.when(F.col("vin") == "V01", F.lit(None)).otherwise(F.col("front_left_door_state"))
    ).unionByName(
        expected.limit(1).withColumn("vin", F.lit("RETIRED"))
    )
    got = sorted((r.vin, r.issue) for r in checks.state_disagreements(expected, damaged).collect())
    assert got == [("RETIRED", "absent_from_messages"), ("V00", "missing_in_snapshot"), ("V01", "door_mismatch")]


def test_report_check_finds_damage(spark, scratch_dir):
    silver = _silver(spark)
    report = top_speeds_per_hour(silver, 3)
    write_speed_report(report, f"{scratch_dir}/good")
    lines = read_speed_report(spark, f"{scratch_dir}/good")
    assert checks.speed_report_violations(lines, silver, 3).count() == 0
    assert [r.line for r in lines.orderBy("line").collect()] == list(range(1, report.count() + 1))
    wrong = lines.withColumn(
        "top_velocity", F.when(F.col("line") == 2, F.col("top_velocity") + 100).otherwise(F.col("top_velocity"))
    ).where(F.col("line") != 5)
    issues = {r.issue for r in checks.speed_report_violations(wrong, silver, 3).collect()}
    assert {"wrong_value", "not_descending", "missed_vehicle"} <= issues
    too_many = checks.speed_report_violations(lines, silver, 1).collect()
    assert any(r.issue == "too_many_rows" and r.vin is None for r in too_many)


def test_bronze_write_refuses_existing_data(spark, scratch_dir):
    df = land_bronze(messages(spark, [message(0)]))
    write_bronze(df, f"{scratch_dir}/bronze")
    with pytest.raises(Exception):
        write_bronze(df, f"{scratch_dir}/bronze")
    back = read_bronze(spark, f"{scratch_dir}/bronze")
    assert dict(back.dtypes)["date"] == "string" and dict(back.dtypes)["hour"] == "smallint"


def test_silver_overwrite_keeps_untouched_partitions(spark, scratch_dir):
    first = build_silver(land_bronze(messages(spark, [message(0, ts=str(T0)), message(1, ts=str(T0 + 3_600_000))])))
    write_silver(first, f"{scratch_dir}/silver")
    second = build_silver(land_bronze(messages(spark, [message(2, ts=str(T0), velocity=99.0)])))
    write_silver(second, f"{scratch_dir}/silver")
    back = read_silver(spark, f"{scratch_dir}/silver").orderBy("hour").collect()
    assert [(r.hour, r.velocity) for r in back] == [(0, 99.0), (1, 50.0)]
    assert len(glob.glob(f"{scratch_dir}/silver/date=2025-03-01/hour=*")) == 2
