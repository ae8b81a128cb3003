"""Each vehicle's messages over time: activity sessions, state periods, moves, spellings.

One vehicle may send a tenth of all messages, so no task takes all rows of a
vehicle.  Rows are first reduced inside each vehicle's hours; only what is left of
an hour, a few rows, meets the vehicle's other hours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.text import plain_vin
from fleetlake.operators.state import STATE_COLUMNS
from fleetlake.operators.timeline import with_latest_fact, with_neighbour

HOURS = ("vin", "date", "hour")
DEFAULT_GAP_SECONDS = 30 * 60
EARTH_RADIUS_KM = 6371.0
DEFAULT_MAX_KMH = 300.0


def _sessions(rows: DataFrame, keys: tuple[str, ...], gap_seconds: float) -> DataFrame:
    """Join stretches ``session_start`` to ``session_end`` of the same keys that lie less than the gap apart."""
    in_time = Window.partitionBy(*keys).orderBy("session_start")
    silent = F.unix_micros("session_start") - F.unix_micros(F.lag("session_end").over(in_time))
    begins = F.coalesce(silent >= int(gap_seconds * 1_000_000), F.lit(True)).cast("int")
    numbered = rows.withColumn("_begins", begins).withColumn("_session", F.sum("_begins").over(in_time))
    return numbered.groupBy(*keys, "_session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("messages").alias("messages"),
        F.max("top_velocity").alias("top_velocity"),
    )


def activity_sessions(silver: DataFrame, gap_seconds: float = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per vehicle, stretches of messages without a silence of ``gap_seconds`` or more."""
    single = silver.select(
        *HOURS,
        F.col("ts_utc").alias("session_start"),
        F.col("ts_utc").alias("session_end"),
        F.lit(1).cast("bigint").alias("messages"),
        F.col("velocity").alias("top_velocity"),
    )
    whole = _sessions(_sessions(single, HOURS, gap_seconds).drop("_session"), ("vin",), gap_seconds)
    return whole.select("vin", "session_start", "session_end", "messages", "top_velocity")


def state_history(silver: DataFrame) -> DataFrame:
    """Per vehicle, the periods in which its known door and wiper states held."""
    in_hour = Window.partitionBy(*HOURS).orderBy("ts_utc", "ingest_seq")
    so_far = in_hour.rowsBetween(Window.unboundedPreceding, 0)
    hours = Window.partitionBy("vin").orderBy("date", "hour")
    earlier = hours.rowsBetween(Window.unboundedPreceding, -1)
    carried = silver.groupBy(*HOURS).agg(
        *(F.max_by(src, F.when(F.col(src).isNotNull(), F.struct("ts_utc", "ingest_seq"))).alias(dst) for src, dst in STATE_COLUMNS.items())
    )
    carried = carried.select(
        *HOURS,
        *(F.last(dst, ignorenulls=True).over(earlier).alias(f"_{dst}") for dst in STATE_COLUMNS.values()),
        (F.row_number().over(hours) == 1).alias("_first_hour"),
    )
    known = silver.join(carried, list(HOURS)).select(
        *HOURS, "ts_utc", "ingest_seq", "_first_hour",
        F.struct(*(F.coalesce(F.last(src, ignorenulls=True).over(so_far), f"_{dst}").alias(dst) for src, dst in STATE_COLUMNS.items())).alias("state"),
        F.struct(*(F.col(f"_{dst}").alias(dst) for dst in STATE_COLUMNS.values())).alias("_carried"),
    )
    first_row = F.row_number().over(in_hour) == 1
    before = F.when(first_row, F.col("_carried")).otherwise(F.lag("state").over(in_hour))
    changes = known.withColumn("_changed", (first_row & F.col("_first_hour")) | ~F.col("state").eqNullSafe(before))
    begun = changes.where("_changed").select("vin", F.col("ts_utc").alias("valid_from"), "state")
    periods = with_neighbour(begun, "vin", "valid_from", F.col("valid_from"), "valid_to", later=True)
    return periods.select("vin", "valid_from", "valid_to", "state.*")


def known_states(messages: DataFrame, periods: DataFrame) -> DataFrame:
    """Every message with the states that its vehicle was known to have at that moment.

    ``periods`` are those of ``state_history``; all three columns are null before the first one.
    """
    found = with_latest_fact(messages.select("ingest_seq", "vin", "ts_utc"), periods, "vin", "ts_utc", "valid_from", "period")
    ended = F.coalesce(F.col("period.valid_to") <= F.col("ts_utc"), F.lit(False))
    columns = {"known_door_state": "front_left_door_state", "known_wipers_state": "wipers_state", "state_since": "valid_from"}
    return found.select("ingest_seq", "vin", "ts_utc", *(F.when(~ended, F.col(f"period.{c}")).alias(name) for name, c in columns.items()))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The distance of two positions in degrees, over the surface of a sphere."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    chord = F.sin(half_lat) ** 2 + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.sin(half_lon) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def position_jumps(silver: DataFrame, max_kmh: float = DEFAULT_MAX_KMH) -> DataFrame:
    """Per vehicle: its moves from message to message, those faster than ``max_kmh`` and the fastest.

    Messages without a usable position are left out, and so are vehicles with a single one.
    """
    placed = silver.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    place = F.struct("ts_utc", "latitude", "longitude")
    moves = with_neighbour(placed.select("vin", place.alias("here"), "ts_utc"), "vin", "ts_utc", F.col("here"), "there").dropna(subset=["there"])
    km = great_circle_km(*(F.col(f"{end}.{c}") for end in ("there", "here") for c in ("latitude", "longitude")))
    hours = (F.unix_micros("here.ts_utc") - F.unix_micros("there.ts_utc")) / 3.6e9
    return moves.select("vin", (km / hours).alias("kmh")).groupBy("vin").agg(
        F.count(F.lit(1)).alias("moves"), F.count_if(F.col("kmh") > max_kmh).alias("impossible_moves"), F.max("kmh").alias("max_kmh")
    )


def spelling_variants(silver: DataFrame) -> DataFrame:
    """Vehicles that occur under several spellings of one VIN, with the messages of each."""
    spellings = silver.groupBy("vin").agg(F.count(F.lit(1)).alias("messages")).withColumn("plain_vin", plain_vin("vin"))
    spellings = spellings.where("plain_vin != ''")
    shared = spellings.groupBy("plain_vin").agg(F.count(F.lit(1)).alias("_spellings")).where("_spellings > 1")
    return spellings.join(shared, "plain_vin").select("plain_vin", "vin", "messages")
