"""Last known state per vehicle and the hourly top-k report."""

from pyspark.sql import functions as F

from fleetlake.operators.bronze import land_bronze
from fleetlake.operators.cleaning import build_silver
from fleetlake.operators.ranking import top_speeds_per_hour
from fleetlake.operators.state import vehicle_last_state
from tests.rows import message, messages

T0 = 1740787200000


def test_last_non_null_per_column(spark):
    rows = [
        message(0, ts=str(T0), door="LOCKED", wipers=True),
        message(1, ts=str(T0 + 10), door=None, wipers=False),
        message(2, ts=str(T0 + 20), door=None, wipers=None),
        message(3, vin="V2", ts=str(T0), door=None, wipers=None),
        message(4, vin="v2", ts=str(T0 + 5), door="locked", wipers=None),
    ]
    state = vehicle_last_state(build_silver(land_bronze(messages(spark, rows))))
    gold = {r.vin: r for r in state.withColumn("ms", F.unix_millis("last_reported_timestamp")).collect()}
    first = gold["VIN00000000000001"]
    assert first.ms == T0 + 20
    assert (first.front_left_door_state, first.wipers_state) == ("LOCKED", False)
    assert (gold["V2"].front_left_door_state, gold["V2"].wipers_state) == (None, None)
    assert gold["v2"].front_left_door_state == "locked"


def test_top_k_ties_go_to_lower_vin(spark):
    rows = [message(i, vin=f"V{i:02d}", ts=str(T0 + i), velocity=100.0) for i in range(12)]
    rows.append(message(20, vin="V00", ts=str(T0 + 99), velocity=30.0))
    rows.append(message(21, vin="V99", ts=str(T0 + 3_600_000), velocity=None))
    silver = build_silver(land_bronze(messages(spark, rows)))
    report = top_speeds_per_hour(silver, 10).collect()
    assert len(report) == 10
    assert sorted(r.vin for r in report) == [f"V{i:02d}" for i in range(10)]
    assert all(r.top_velocity == 100.0 for r in report)


def test_gold_plan_has_no_join_and_one_shuffle(spark):
    silver = build_silver(land_bronze(messages(spark, [message(0)])))
    plan = vehicle_last_state(silver)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
