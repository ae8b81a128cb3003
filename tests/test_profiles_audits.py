"""Profiles and audits of hand-made messages, with the results stated row by row."""

import pytest

from fleetlake.operators import audits, order, profiling
from fleetlake.operators.bronze import land_bronze
from fleetlake.operators.cleaning import build_silver
from tests.rows import message, messages, seq

T0 = 1740787200000  # 2025-03-01 00:00 UTC
HOUR = 3_600_000
LATER = str(T0 + HOUR)


@pytest.fixture(scope="module")
def feed(spark):
    rows = [
        message(0, vin="A", manufacturer="Norvik ", velocity=10.0),
        message(1, vin="A", gear="NEUTRAL", velocity=20.0),
        message(2, vin=""),
        message(3, vin="B", ts="soon"),
        message(4, vin="B", ts=LATER, gear="PARK"),
        message(5, vin="B", ts=LATER, gear="REVERSE", velocity=110.0),
        message(6, vin="C", ts=LATER, velocity=None),
        message(7, vin="C", ts=LATER, velocity=None),
    ]
    return messages(spark, rows)


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_cleaning_audit_counts_each_step_on_its_own_input(feed):
    assert {r.rule: (r.rows_in, r.rows_affected) for r in audits.cleaning_audit(feed).collect()} == {
        "invalid_timestamp": (8, 1),
        "manufacturer_trimmed": (7, 1),
        "missing_vin": (7, 1),
        "neutral_replaced": (6, 1),
        "reverse_replaced": (6, 1),
        "invalid_gear": (6, 1),
        "duplicate_key": (5, 2),
    }


def test_quarantine_names_the_first_rule_a_message_fails(feed):
    reasons = {r.ingest_seq: r.reason for r in audits.quarantine(feed).collect()}
    assert reasons == {
        seq(0): "superseded_duplicate",
        seq(2): "missing_vin",
        seq(3): "invalid_timestamp",
        seq(4): "invalid_gear",
        seq(6): "superseded_duplicate",
    }


def test_only_copies_that_differ_are_conflicts(feed):
    assert found(audits.duplicate_key_conflicts(land_bronze(feed))) == [
        ("A", T0, 2, 2, seq(1)),
        ("B", T0 + HOUR, 2, 2, seq(5)),
    ]


def test_rejected_gears_and_changed_names(feed):
    bronze = land_bronze(feed)
    assert found(audits.rejected_gear_values(bronze)) == [("PARK", 1)]
    assert found(audits.changed_manufacturer_names(bronze)) == [("Norvik ", "Norvik", 1)]


def test_failed_requests(spark):
    batches = spark.createDataFrame(
        [(1, None, None, 2), (2, None, 500, 2), (3, None, 200, 2), (4, None, 200, 2), (5, None, 200, 0)],
        "batch_id bigint, requested_at timestamp, http_status int, requested_amount int",
    )
    landed = messages(spark, [message(0, batch=3), message(0, batch=4), message(1, batch=4)])
    issues = audits.failed_ingest_batches(batches, landed).select("batch_id", "received_count", "issue")
    assert found(issues) == [(1, 0, "timeout"), (2, 0, "http_error"), (3, 1, "short_response")]


def test_order_of_batches(spark):
    times = {
        1: ["5", "5", "x", "7.9"],
        2: ["9", None, "7", "7"],
        3: ["1", "3", "2"],
        4: ["x", None],
        5: ["4.2", "4.9"],
        6: ["1.7408322542169e12", "1740832254216"],
    }
    rows = [message(i, ts=ts, batch=b) for b, values in times.items() for i, ts in enumerate(values)]
    assert found(order.batch_order(messages(spark, rows))) == [
        (1, 3, "sorted_asc"),
        (2, 3, "sorted_desc"),
        (3, 3, "UNSORTED"),
        (4, 0, "UNSORTED"),
        (5, 2, "sorted_asc"),
        (6, 2, "sorted_asc"),
    ]


def test_histogram_edges_and_empty_bins(spark):
    speeds = spark.createDataFrame([(v,) for v in (0.0, 2.0, 10.0, 100.0, 100.0, None, float("nan"))], "velocity double")
    bins = {r.bin: r for r in profiling.histogram(spark, speeds, "velocity", "bronze").collect()}
    assert sorted(bins) == list(range(1, 51))
    assert {b: r.rows for b, r in bins.items() if r.rows} == {1: 1, 2: 1, 6: 1, 50: 2}
    assert (bins[1].lower, bins[1].upper, bins[50].lower, bins[50].upper) == (0.0, 2.0, 98.0, 100.0)


def test_histogram_of_one_value_and_of_none(spark):
    one = spark.createDataFrame([(5.0,), (5.0,)], "velocity double")
    bins = profiling.histogram(spark, one, "velocity", "silver").orderBy("bin").collect()
    assert (bins[0].lower, bins[-1].upper) == (4.5, 5.5)
    assert [(r.bin, r.rows) for r in bins if r.rows] == [(26, 2)]
    assert profiling.histogram(spark, one.where("velocity > 9"), "velocity", "silver").count() == 0


def test_counts_of_bronze(feed):
    bronze = land_bronze(feed)
    nulls = {r.column_name: r.nulls for r in profiling.null_counts(bronze).collect()}
    assert {name: n for name, n in nulls.items() if n} == {"velocity": 2}
    assert found(profiling.duplicate_count(bronze)) == [(3,)]
    assert found(profiling.distinct_count(bronze, "vin", "bronze")) == [("bronze", 4)]
    assert found(profiling.partition_counts(bronze)) == [("2025-03-01", 0, 3), ("2025-03-01", 1, 4)]
    assert found(profiling.partition_counts(bronze, 1)) == [("2025-03-01", 1, 4)]
    assert found(profiling.value_counts(bronze, ["gearPosition"], k=2)) == [
        ("gearPosition", 1, "3", 4),
        ("gearPosition", 2, "NEUTRAL", 1),
    ]
    assert [r.rows for r in profiling.hourly_volume(bronze, 1).collect()] == [4]
    assert [r.ingest_seq for r in profiling.first_above(bronze, threshold=15.0, n=2).collect()] == [seq(1), seq(2)]


def test_speeds_of_one_vehicle(feed):
    bronze = land_bronze(feed)
    assert found(profiling.key_values(bronze, "velocity", key_value="B")) == [(110.0, 1), (50.0, 1)]
    assert found(profiling.key_values(bronze, "velocity")) == [(10.0, 1), (20.0, 1)]


def test_profiles_of_silver(spark, feed):
    silver = build_silver(land_bronze(feed))
    assert [(r.messages, r.vehicles) for r in profiling.hourly_activity(silver).orderBy("date_hour").collect()] == [
        (1, 1),
        (2, 2),
    ]
    assert found(profiling.rule_violations(silver)) == [(0, 0, 0)]
    dirty = [("Norvik ", 1.5, 301.0), ("Norvik", 2.0, -1.0), (None, None, None)]
    uncleaned = spark.createDataFrame(dirty, "manufacturer string, gearPosition double, velocity double")
    assert found(profiling.rule_violations(uncleaned)) == [(1, 1, 2)]


def test_position_cells_constant_speeds_and_summary(spark):
    rows = [message(i, vin="A", lat=lat, lon=12.0, velocity=7.0) for i, lat in enumerate((-0.5, 0.5, 9.9))]
    rows += [message(9, vin="B", lat=None, velocity=v) for v in (7.0, 8.0, None)]
    bronze = messages(spark, rows)
    assert found(profiling.position_density(bronze)) == [(1, -1, 1), (1, 0, 2)]
    assert found(profiling.constant_value_keys(bronze, min_rows=2)) == [("A", 3, 7.0)]
    speeds = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (60.0,)], "top double")
    summary = profiling.describe(speeds, "top").first()
    assert tuple(summary) == pytest.approx((4, 30.0, (1400 / 3) ** 0.5, 10.0, 17.5, 25.0, 37.5, 60.0))
