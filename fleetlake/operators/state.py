"""Each vehicle's last known state (Gold).

One grouped aggregation over Silver gives, per VIN, the newest event time and,
for every state column independently, the value of the newest row where that
column is not null.  ``max_by`` with an ordering key that is null on rows
without a value does this in one pass; the aggregation is combined partially in
each map task, so a vehicle that sends a third of all messages still shuffles
only one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gold column for each Silver state column.
STATE_COLUMNS = {"frontLeftDoorState": "front_left_door_state", "wipersState": "wipers_state"}


def newest_order(df: DataFrame) -> Column:
    """Ordering of a vehicle's rows: event time, then arrival order."""
    parts = [F.col("ts_utc")]
    if "ingest_seq" in df.columns:
        parts.append(F.col("ingest_seq"))
    return F.struct(*parts)


def last_non_null(value: Column, order: Column) -> Column:
    """The value of the newest row whose value is not null; null when there is none."""
    return F.max_by(value, F.when(value.isNotNull(), order))


def last_state(
    df: DataFrame,
    states: dict[str, str],
    key: str = "vin",
    time_name: str = "last_reported_timestamp",
    extra: tuple[Column, ...] = (),
) -> DataFrame:
    """Per key: greatest ``ts_utc``, the last non-null value of each state column, ``extra`` aggregates."""
    order = newest_order(df)
    aggs = [F.max("ts_utc").alias(time_name)]
    aggs += [last_non_null(F.col(src), order).alias(dst) for src, dst in states.items()]
    return df.groupBy(key).agg(*aggs, *extra)


def vehicle_last_state(silver: DataFrame) -> DataFrame:
    """Gold: ``vin, last_reported_timestamp, front_left_door_state, wipers_state``."""
    return last_state(silver, STATE_COLUMNS)


def hourly_states(silver: DataFrame) -> DataFrame:
    """What each hour's rows alone say about each vehicle: its newest event time and,
    per state column, the last known value with the time and number of its row."""
    known = [
        F.max(F.when(F.col(src).isNotNull(), F.struct("ts_utc", "ingest_seq", F.col(src).alias("value")))).alias(dst)
        for src, dst in STATE_COLUMNS.items()
    ]
    return silver.groupBy("date", "hour", "vin").agg(F.max("ts_utc").alias("last_reported_timestamp"), *known)


def rolled_up_states(states: DataFrame, *period: str) -> DataFrame:
    """The states of hours, or of other parts of a period, combined for the whole period."""
    newest = [F.max(c).alias(c) for c in ("last_reported_timestamp", *STATE_COLUMNS.values())]
    return states.groupBy(*period, "vin").agg(*newest)


def combined_states(states: DataFrame) -> DataFrame:
    """Gold from the states of periods, equal to ``vehicle_last_state`` over all their rows."""
    known = [F.col(dst)["value"].alias(dst) for dst in STATE_COLUMNS.values()]
    return rolled_up_states(states).select("vin", "last_reported_timestamp", *known)


def changed_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """``vin, change, before, after``: the rows of ``after`` that are new or differ from those ``before``."""
    columns = F.struct(*(c for c in before.columns if c != "vin"))
    both = after.select("vin", columns.alias("after")).join(before.select("vin", columns.alias("before")), "vin", "left")
    change = F.when(F.col("before").isNull(), "new").otherwise("changed").alias("change")
    return both.where(~F.col("after").eqNullSafe(F.col("before"))).select("vin", change, "before", "after")


def last_seatbelt_state(silver: DataFrame) -> DataFrame:
    """Per VIN: newest event time and last known driver seat-belt state."""
    return last_state(
        silver, {"driverSeatbeltState": "driver_seatbelt_state"}, time_name="last_seen"
    )
