"""Profiling jobs over the lake layers derived from the feed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import profiling, sampling, sketches
from fleetlake.operators.ranking import top_speeds_per_hour
from fleetlake.operators.state import vehicle_last_state
from fleetlake.plans.layers import bronze_frame, silver_frame

VALUE_COUNT_COLUMNS = [
    "gearPosition", "driverSeatbeltState", "frontLeftDoorState", "wipersState", "manufacturer", "model",
]
# Column counts of the published layers.
LAYER_COLUMNS = {"bronze": 16, "silver": 16, "gold": 4, "report": 3}


def profile_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and partition columns of Bronze, Silver, Gold and the report."""
    silver = silver_frame(spark, tables_dir)
    layers = {
        "bronze": bronze_frame(spark, tables_dir),
        "silver": silver,
        "gold": vehicle_last_state(silver),
        "report": top_speeds_per_hour(silver),
    }
    parts = [profiling.shape(df, name, LAYER_COLUMNS[name]) for name, df in layers.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def profile_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per Bronze column, NaN included."""
    return profiling.null_counts(bronze_frame(spark, tables_dir))


def profile_distinct_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct VINs in Bronze, Silver and Gold."""
    silver = silver_frame(spark, tables_dir)
    return (
        profiling.distinct_count(bronze_frame(spark, tables_dir), "vin", "bronze")
        .unionByName(profiling.distinct_count(silver, "vin", "silver"))
        .unionByName(profiling.distinct_count(vehicle_last_state(silver), "vin", "gold"))
    )


def profile_time_gear_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest Bronze event time, lowest and highest Silver gear, in one row."""
    times = bronze_frame(spark, tables_dir).select(
        F.col("ts_utc"), F.lit(None).cast("smallint").alias("gear")
    )
    gears = silver_frame(spark, tables_dir).select(
        F.lit(None).cast("timestamp").alias("ts_utc"), F.col("gearPosition").alias("gear")
    )
    return times.unionByName(gears).agg(
        F.min("ts_utc").alias("min_ts_utc"),
        F.max("ts_utc").alias("max_ts_utc"),
        F.min("gear").alias("min_gear"),
        F.max("gear").alias("max_gear"),
    )


def profile_partition_counts(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """Rows per Bronze date/hour partition, of all or only the ``n`` latest."""
    return profiling.partition_counts(bronze_frame(spark, tables_dir), n)


def profile_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most frequent values of six categorical Bronze columns."""
    return profiling.value_counts(bronze_frame(spark, tables_dir), VALUE_COUNT_COLUMNS, k=10)


def profile_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surplus Bronze rows repeating a ``(vin, timestamp)``."""
    return profiling.duplicate_count(bronze_frame(spark, tables_dir))


def profile_velocity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fifty-bin speed histograms of Bronze and Silver."""
    bronze = profiling.histogram(spark, bronze_frame(spark, tables_dir), "velocity", "bronze")
    silver = profiling.histogram(spark, silver_frame(spark, tables_dir), "velocity", "silver")
    return bronze.unionByName(silver)


def profile_hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per hour for the 24 latest hours with messages."""
    return profiling.hourly_volume(bronze_frame(spark, tables_dir), 24)


def profile_position_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per 10-degree grid cell."""
    return profiling.position_density(bronze_frame(spark, tables_dir), 10.0)


def profile_vin_speed_values(spark: SparkSession, tables_dir: str, vin: str | None = None) -> DataFrame:
    """Distinct speeds of one vehicle, by default the busiest."""
    return profiling.key_values(bronze_frame(spark, tables_dir), "velocity", key_value=vin)


def profile_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaning leftovers in Silver; all counts should be zero."""
    return profiling.rule_violations(silver_frame(spark, tables_dir))


def profile_describe_top_speeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary statistics of the report's top speeds."""
    return profiling.describe(top_speeds_per_hour(silver_frame(spark, tables_dir)), "top_velocity")


def profile_gold_state_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of last known door and wiper states across vehicles."""
    gold = vehicle_last_state(silver_frame(spark, tables_dir))
    return profiling.state_counts(gold, ["front_left_door_state", "wipers_state"])


def velocity_outlier_rows(spark: SparkSession, tables_dir: str, threshold: float = 300.0, n: int = 3) -> DataFrame:
    """The first ``n`` Bronze messages faster than the threshold."""
    return profiling.first_above(bronze_frame(spark, tables_dir), "velocity", threshold, n)


def sample_seeded(spark: SparkSession, tables_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """A repeatable sample of ``n`` Bronze messages."""
    return sampling.sample_exact(bronze_frame(spark, tables_dir), n, seed)


def drop_null_rows(
    spark: SparkSession, tables_dir: str, how: str = "any", subset: Sequence[str] = ("vin", "velocity")
) -> DataFrame:
    """Silver rows left after dropping those with any, or only with all, of some columns missing."""
    return silver_frame(spark, tables_dir).dropna(how=how, subset=list(subset))


def constant_speed_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles reporting one speed across at least 100 messages."""
    return profiling.constant_value_keys(silver_frame(spark, tables_dir), "velocity", "vin", 100)


def hourly_active_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct vehicles per UTC hour of Silver."""
    return profiling.hourly_activity(silver_frame(spark, tables_dir))


def approx_distinct_vins_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct vehicles per UTC day of Bronze."""
    return sketches.approx_distinct_per(bronze_frame(spark, tables_dir), "date", "vin")


def approx_velocity_quantiles_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th-percentile speed per UTC hour of Silver."""
    return sketches.hourly_quantiles(silver_frame(spark, tables_dir), "velocity")


def approx_heavy_hitter_vins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles sending at least one per cent of Bronze messages."""
    return sketches.heavy_hitters(bronze_frame(spark, tables_dir), "vin", 0.01)
