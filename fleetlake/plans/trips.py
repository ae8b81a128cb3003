"""Jobs on how vehicles behave over time, from Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import trips
from fleetlake.plans.feed import land_feed_polls
from fleetlake.plans.layers import silver_frame
from fleetlake.sinks.lake import stored


def vin_activity_sessions(
    spark: SparkSession, tables_dir: str, gap_seconds: float = trips.DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Activity sessions of every vehicle, by default parted by half an hour of silence."""
    return trips.activity_sessions(silver_frame(spark, tables_dir), gap_seconds)


def vehicle_state_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods of every vehicle's known door and wiper states."""
    columns = [*trips.HOURS, "ts_utc", "ingest_seq", *trips.STATE_COLUMNS]
    return trips.state_history(stored(silver_frame(spark, tables_dir).select(*columns), "states"))


def polled_messages_known_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every polled message with the door and wiper states its vehicle was known to have then."""
    periods = stored(vehicle_state_history(spark, tables_dir), "periods")
    return trips.known_states(land_feed_polls(spark, tables_dir), periods)


def implausible_position_jumps(spark: SparkSession, tables_dir: str, max_kmh: float = trips.DEFAULT_MAX_KMH) -> DataFrame:
    """Per vehicle, how many moves between messages are faster than any vehicle."""
    placed = silver_frame(spark, tables_dir).select("vin", "ts_utc", "latitude", "longitude")
    return trips.position_jumps(stored(placed, "positions"), max_kmh)


def vin_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles that Silver holds under several spellings of their VIN."""
    return trips.spelling_variants(silver_frame(spark, tables_dir))
