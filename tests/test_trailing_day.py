"""The trailing-day dashboard against exact figures of each window."""

from __future__ import annotations

import math
import random

from fleetlake.operators.bronze import land_bronze
from fleetlake.plans.layers import LakePaths
from fleetlake.plans.trailing_day import trailing_days, update_summaries
from tests.rows import message, messages

HOUR = 3_600_000
T0 = 1740787200000


def test_windows_hold_the_last_day(spark, scratch_dir):
    r = random.Random(3)
    rows = [
        message(i, batch=i // 500, vin=r.choice([None, *(f"V{v}" for v in range(90))]), ts=str(T0 + r.choice([0, 5, 23, 24, 60, 61]) * HOUR + r.randrange(HOUR)),
                velocity=r.choice([None, float("nan"), *(r.random() * 90 for _ in range(8))]))
        for i in range(3000)
    ]
    rows.append(message(1, batch=9, vin=None, ts=str(T0 + 500 * HOUR), velocity=None))
    bronze = land_bronze(messages(spark, rows)).cache()
    once, often = LakePaths(f"{scratch_dir}/once"), LakePaths(f"{scratch_dir}/often")
    update_summaries(spark, bronze, once)
    for last in (0, 2, 2, 9, 9):  # repeated runs find nothing new
        update_summaries(spark, bronze.where(f"batch_id <= {last}"), often)
    landed = bronze.collect()
    for lake in (once, often):
        found = {int(x.date_hour.timestamp() * 1000): x for x in trailing_days(spark, lake).collect()}
        assert set(found) == {x.timestamp // HOUR * HOUR for x in landed}
        for hour, row in found.items():
            window = [x for x in landed if hour - 23 * HOUR <= x.timestamp < hour + HOUR]
            vins = len({x.vin for x in window} - {None})
            speeds = sorted(x.velocity for x in window if x.velocity is not None)
            assert row.messages == len(window)
            assert abs(row.approx_vins - vins) <= 0.05 * vins
            for value, share in ((row.p50, 0.5), (row.p95, 0.95)):
                if speeds:
                    assert abs(speeds.index(value) + 1 - math.ceil(share * len(speeds))) <= math.ceil(0.02 * len(speeds))
                else:
                    assert value is None
