"""Sessions, state periods and spellings against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

from fleetlake.operators.bronze import land_bronze
from fleetlake.operators.cleaning import build_silver
from fleetlake.operators.state import vehicle_last_state
from fleetlake.operators.trips import activity_sessions, known_states, position_jumps, spelling_variants, state_history
from tests.rows import message, messages

MINUTE = 60_000
T0 = 1740787200000


def _silver(spark):
    r = random.Random(5)
    times = r.sample(range(0, 6000, 7), 160)
    rows = [
        message(i, vin=f"V{i % 3}", ts=str(T0 + t * MINUTE), velocity=r.choice([None, 5.0, 70.0]),
                door=r.choice([None, None, "LOCKED", "UNLOCKED"]), wipers=r.choice([None, None, True, False]))
        for i, t in enumerate(times)
    ]
    return build_silver(land_bronze(messages(spark, rows))).cache()


def _by_vin(silver):
    rows = defaultdict(list)
    for row in sorted(silver.collect(), key=lambda x: x.ts_utc):
        rows[row.vin].append(row)
    return rows


def test_sessions_end_at_silences(spark):
    silver = _silver(spark)
    for gap in (30, 49, 200):
        expected = set()
        for vin, rows in _by_vin(silver).items():
            sessions = [[rows[0]]]
            for row in rows[1:]:
                if row.timestamp - sessions[-1][-1].timestamp < gap * MINUTE:
                    sessions[-1].append(row)
                else:
                    sessions.append([row])
            for s in sessions:
                speeds = [x.velocity for x in s if x.velocity is not None]
                expected.add((vin, s[0].ts_utc, s[-1].ts_utc, len(s), max(speeds, default=None)))
        assert {tuple(x) for x in activity_sessions(silver, gap * 60).collect()} == expected


def test_periods_follow_the_known_states(spark):
    silver = _silver(spark)
    expected = set()
    for vin, rows in _by_vin(silver).items():
        periods, door, wipers = [], None, None
        for row in rows:
            door = door if row.frontLeftDoorState is None else row.frontLeftDoorState
            wipers = wipers if row.wipersState is None else row.wipersState
            if not periods or periods[-1][1:] != (door, wipers):
                periods.append((row.ts_utc, door, wipers))
        ends = [p[0] for p in periods[1:]] + [None]
        expected |= {(vin, p[0], end, *p[1:]) for p, end in zip(periods, ends, strict=True)}
    history = state_history(silver)
    assert {tuple(x) for x in history.collect()} == expected
    current = {(x.vin, x.front_left_door_state, x.wipers_state) for x in history.where("valid_to IS NULL").collect()}
    assert current == {(x.vin, x.front_left_door_state, x.wipers_state) for x in vehicle_last_state(silver).collect()}


def test_messages_get_the_states_known_at_their_time(spark):
    periods = state_history(_silver(spark)).cache()
    r = random.Random(6)
    # One vehicle has no telemetry, one message no vin, and some are sent in the moment a period starts.
    starts = [int(p.valid_from.timestamp() * 1000) for p in periods.collect()[:20]]
    times = starts + [T0 + r.randrange(-100, 7000) * MINUTE for _ in range(80)]
    rows = [message(i, vin=[None, "V0", "V1", "V2", "other"][i % 5], ts=str(t)) for i, t in enumerate(times * 2)]
    polled = land_bronze(messages(spark, rows))
    known = {x.ingest_seq: x[3:] for x in known_states(polled, periods).collect()}
    assert len(known) == len(rows)
    for row in polled.collect():
        held = [p for p in periods.collect() if p.vin == row.vin and p.valid_from <= row.ts_utc and (p.valid_to is None or row.ts_utc < p.valid_to)]
        expected = [(p.front_left_door_state, p.wipers_state, p.valid_from) for p in held] or [(None, None, None)]
        assert [known[row.ingest_seq]] == expected


def test_jumps_between_positions(spark):
    # One degree of latitude is 111.19 km.
    places = [(0, 0.0, 0.0), (60, 1.0, 0.0), (90, 1.0, 0.0), (100, 2.0, 0.0), (110, None, 0.0), (120, 95.0, 0.0), (130, float("nan"), 1.0), (160, 2.0, 180.0)]
    rows = [message(i, ts=str(T0 + t * MINUTE), lat=lat, lon=lon) for i, (t, lat, lon) in enumerate(places)]
    rows.append(message(50, vin="single"))
    (found,) = position_jumps(build_silver(land_bronze(messages(spark, rows)))).collect()
    assert (found.vin, found.moves, found.impossible_moves) == ("VIN00000000000001", 4, 2)
    assert abs(found.max_kmh - 176 * 111.1949) < 1


def test_spellings_of_one_vin(spark):
    vins = ["AB1", "ab1", " AB1　", "ＡB1", "A B1", "ab2", "　"]
    rows = [message(i, vin=v, ts=str(T0 + i)) for i, v in enumerate([*vins, "AB1"])]
    found = spelling_variants(build_silver(land_bronze(messages(spark, rows)))).collect()
    assert {tuple(x) for x in found} == {("AB1", "AB1", 2), ("AB1", "ab1", 1), ("AB1", " AB1　", 1), ("AB1", "ＡB1", 1)}
