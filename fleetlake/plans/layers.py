"""Jobs for the four lake layers and the full refresh.

Each publishing job writes one dataset and returns the row counts it observed
while writing (``DataFrame.observe`` collects them in the same pass as the
write, so no extra scan is needed).  The full refresh reads every layer back
from storage before deriving the next one: the written files, not a long
lineage, are what later stages depend on, which keeps recomputation after a
lost executor short.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.bronze import land_bronze, land_parsed, with_event_time
from fleetlake.operators.cleaning import (
    DEFAULT_MAX_VELOCITY,
    dedupe_keep_last,
    drop_missing_vin,
    filter_velocity_range,
    normalize_gear,
    trim_manufacturer,
)
from fleetlake.operators.ranking import DEFAULT_TOP_K, top_speeds_per_hour
from fleetlake.operators.state import vehicle_last_state
from fleetlake.session import new_run_dir
from fleetlake.sinks.lake import PART, PARTITION_COLUMNS, gather_by_hour, write_bronze, write_silver
from fleetlake.sinks.reports import write_speed_report
from fleetlake.sinks.snapshots import publish_snapshot
from fleetlake.sources.lake import read_bronze, read_gold, read_silver
from fleetlake.sources.reports import read_speed_report, read_speeds
from fleetlake.sources.tables import read_messages


@dataclass
class StepCounts:
    """Row counts observed while a dataset was written."""

    dataset: str
    path: str
    counts: dict[str, int] = field(default_factory=dict)


def metrics(observation: Observation) -> dict:
    """The observed counts; none where no row came by.

    Adaptive execution drops the steps above an empty stage, and an observation
    among them ends without any metric, which Spark reports as a failed assertion.
    """
    try:
        return observation.get
    except Py4JJavaError as error:
        if "AssertionError" not in str(error.java_exception):
            raise
        return {}


def _observed(df: DataFrame, name: str, **metrics) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, *[expr.alias(key) for key, expr in metrics.items()]), obs


def land_messages(messages: DataFrame, bronze_path: str, mode: str = "errorifexists") -> StepCounts:
    """Land raw messages as Bronze at ``bronze_path``; counts rows dropped for unusable time."""
    parsed = with_event_time(messages)
    parsed, obs = _observed(
        parsed,
        "bronze_input",
        rows_in=F.count(F.lit(1)),
        invalid_timestamp=F.count_if(F.col("timestamp").isNull()),
    )
    bronze = land_parsed(parsed)
    write_bronze(bronze, bronze_path, mode=mode)
    got = metrics(obs)
    counts = {k: int(got.get(k) or 0) for k in ("rows_in", "invalid_timestamp")}
    counts["rows_out"] = counts["rows_in"] - counts["invalid_timestamp"]
    return StepCounts("bronze", bronze_path, counts)


def silver_with_counts(
    bronze: DataFrame, speed_filter: bool = False, max_velocity: float = DEFAULT_MAX_VELOCITY
) -> tuple[DataFrame, list[Observation]]:
    """Silver rows, gathered by hour, plus observations of the rows entering and leaving each step."""
    observations = []

    def count_here(df: DataFrame, name: str) -> DataFrame:
        df, obs = _observed(df, name, rows=F.count(F.lit(1)))
        observations.append(obs)
        return df

    df = count_here(bronze, "bronze_rows")
    df = count_here(drop_missing_vin(trim_manufacturer(df)), "with_vin")
    df = count_here(normalize_gear(df), "valid_gear")
    if speed_filter:
        df = count_here(filter_velocity_range(df, max_velocity), "speed_in_range")
    gathered = gather_by_hour(df, bronze)
    df = count_here(dedupe_keep_last(gathered, gathered_by=(*PARTITION_COLUMNS, PART)).drop(PART), "silver_rows")
    return df, observations


def publish_silver(
    bronze: DataFrame,
    silver_path: str,
    speed_filter: bool = False,
    max_velocity: float = DEFAULT_MAX_VELOCITY,
) -> StepCounts:
    """Write Silver partitioned by date and hour, replacing only the partitions it holds."""
    silver, observations = silver_with_counts(bronze, speed_filter, max_velocity)
    write_silver(silver, silver_path, gathered=True)
    counts = {obs._name: int(metrics(obs).get("rows") or 0) for obs in observations}
    return StepCounts("silver", silver_path, counts)


def publish_gold(silver: DataFrame, gold_path: str) -> StepCounts:
    """Publish the next version of the last-state table."""
    gold, obs = _observed(vehicle_last_state(silver), "gold_rows", rows=F.count(F.lit(1)))
    publish_snapshot(gold, gold_path)
    return StepCounts("gold", gold_path, {"rows": int(metrics(obs).get("rows") or 0)})


def publish_report(silver: DataFrame, report_path: str, k: int = DEFAULT_TOP_K) -> StepCounts:
    """Write the sorted hourly top-speed CSV report."""
    obs = Observation("report_rows")
    write_speed_report(top_speeds_per_hour(silver, k), report_path, observation=obs)
    return StepCounts("report", report_path, {"rows": int(metrics(obs).get("rows") or 0)})


@dataclass
class LakePaths:
    """Locations of one lake's datasets."""

    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/messages_bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/messages_silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/messages_gold"

    @property
    def report(self) -> str:
        return f"{self.root}/reports/top_fastest_per_hour"

    @property
    def hourly_report(self) -> str:
        return f"{self.root}/reports/top_speeds_by_hour"

    @property
    def violations(self) -> str:
        return f"{self.root}/reports/sql_injection"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/messages_quarantine"

    @property
    def undeclared(self) -> str:
        return f"{self.root}/messages_undeclared_fields"

    @property
    def state(self) -> str:
        return f"{self.root}/_state"


def refresh(
    spark: SparkSession,
    messages: DataFrame,
    lake: LakePaths,
    speed_filter: bool = False,
    max_velocity: float = DEFAULT_MAX_VELOCITY,
    k: int = DEFAULT_TOP_K,
) -> list[StepCounts]:
    """Full refresh from raw messages: Bronze, Silver, Gold and report, stage by stage.

    A failing stage raises, so later stages never run on a partial lake.
    """
    steps = [land_messages(messages, lake.bronze)]
    steps.append(publish_silver(read_bronze(spark, lake.bronze), lake.silver, speed_filter, max_velocity))
    silver = read_silver(spark, lake.silver, speed_filter)
    steps.append(publish_gold(silver, lake.gold))
    steps.append(publish_report(silver, lake.report, k))
    return steps


# ---------------------------------------------------------------- queries


def land_messages_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze landed from the polled feed table, read back from its partitioned files."""
    lake = LakePaths(new_run_dir(spark, "bronze"))
    land_messages(read_messages(spark, tables_dir), lake.bronze)
    return read_bronze(spark, lake.bronze)


def bronze_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze written by date and hour and read back whole with its partition values."""
    return land_messages_bronze(spark, tables_dir)


def _silver_query(spark: SparkSession, tables_dir: str, speed_filter: bool) -> DataFrame:
    lake = LakePaths(new_run_dir(spark, "silver"))
    bronze = land_bronze(read_messages(spark, tables_dir))
    publish_silver(bronze, lake.silver, speed_filter=speed_filter)
    return read_silver(spark, lake.silver, speed_filter)


def build_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver written by date and hour from the feed table, speed filter off."""
    return _silver_query(spark, tables_dir, speed_filter=False)


def build_silver_speed_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver with the speed-outlier filter (0 to 300) applied before deduplication."""
    return _silver_query(spark, tables_dir, speed_filter=True)


def silver_frame(spark: SparkSession, tables_dir: str, speed_filter: bool = False) -> DataFrame:
    """Lazy Silver rows derived from the feed table, without writing anything."""
    from fleetlake.operators.cleaning import build_silver as clean

    return clean(land_bronze(read_messages(spark, tables_dir)), speed_filter=speed_filter)


def bronze_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lazy Bronze rows derived from the feed table, without writing anything."""
    return land_bronze(read_messages(spark, tables_dir))


def build_vehicle_last_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold written as an unpartitioned table and read back."""
    lake = LakePaths(new_run_dir(spark, "gold"))
    publish_gold(silver_frame(spark, tables_dir), lake.gold)
    return read_gold(spark, lake.gold)


def report_top_speeds_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten fastest vehicles of each UTC hour, written as CSV and read back."""
    lake = LakePaths(new_run_dir(spark, "report"))
    publish_report(silver_frame(spark, tables_dir), lake.report)
    return read_speeds(spark, lake.report)


def report_top_speeds_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly top-ten report built from Silver with the speed filter on."""
    lake = LakePaths(new_run_dir(spark, "report_filtered"))
    publish_report(silver_frame(spark, tables_dir, speed_filter=True), lake.report)
    return read_speeds(spark, lake.report).select(
        "date_hour", "vin", F.col("top_velocity").cast("smallint").alias("top_velocity")
    )


def speed_report_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written speed report read back with each row's 1-based line number."""
    lake = LakePaths(new_run_dir(spark, "report_csv"))
    publish_report(silver_frame(spark, tables_dir), lake.report)
    return read_speed_report(spark, lake.report)


def hourly_max_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest speed and message count of every vehicle in every UTC hour of Silver."""
    from fleetlake.operators.ranking import hourly_max_velocity as hourly

    return hourly(silver_frame(spark, tables_dir), with_messages=True)


def last_seatbelt_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vehicle's last known driver seat-belt state."""
    from fleetlake.operators.state import last_seatbelt_state as seatbelt

    return seatbelt(silver_frame(spark, tables_dir))


def refresh_lake(spark: SparkSession, tables_dir: str, speed_filter: bool = False,
                 max_velocity: float = DEFAULT_MAX_VELOCITY) -> DataFrame:
    """Full refresh into a new lake; one row per written dataset with its row count."""
    lake = LakePaths(new_run_dir(spark, "lake"))
    steps = refresh(spark, read_messages(spark, tables_dir), lake, speed_filter, max_velocity)
    rows = []
    for step in steps:
        if step.dataset == "bronze":
            n = step.counts["rows_out"]
        elif step.dataset == "silver":
            n = step.counts["silver_rows"]
        else:
            n = step.counts["rows"]
        rows.append((step.dataset, n))
    return spark.createDataFrame(rows, "dataset string, row_count bigint")
