"""Jobs that scan, audit and check the lake.

Reports and audit tables are written under a fresh run folder in the shared
checkpoint location and read back, so what a caller sees is what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import audits, checks, disorder, order, patterns
from fleetlake.operators.cleaning import build_silver
from fleetlake.plans.layers import (
    LakePaths,
    bronze_frame,
    publish_report,
    publish_silver,
    silver_frame,
)
from fleetlake.session import new_run_dir
from fleetlake.sinks.lake import write_snapshot
from fleetlake.sinks.reports import write_violation_report
from fleetlake.sources.lake import read_silver
from fleetlake.sources.reports import read_speed_report, read_violation_report
from fleetlake.sources.tables import read_batches, read_messages, read_scan_rules, read_state_snapshot
from fleetlake.operators.state import changed_states, vehicle_last_state


def scan_injection_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze VINs matching the built-in injection rule, also written as a CSV report."""
    lake = LakePaths(new_run_dir(spark, "scan"))
    hits = patterns.detect_sql_injection(bronze_frame(spark, tables_dir), ["vin"])
    write_violation_report(hits, lake.violations)
    return hits


def violation_report_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default injection report written as CSV and read back verbatim."""
    lake = LakePaths(new_run_dir(spark, "violations"))
    hits = patterns.detect_sql_injection(bronze_frame(spark, tables_dir), ["vin"])
    write_violation_report(hits, lake.violations)
    return read_violation_report(spark, lake.violations)


def scan_injection_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every enabled rule of the rule table applied to the columns it lists, one row per hit."""
    lake = LakePaths(new_run_dir(spark, "scan_rules"))
    rules = patterns.rules_from_table(read_scan_rules(spark, tables_dir))
    hits = patterns.scan(bronze_frame(spark, tables_dir), rules, extra=("ingest_seq",))
    write_violation_report(hits, lake.violations)
    return hits


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows entering and affected by each cleaning rule, stored with the run."""
    path = f"{new_run_dir(spark, 'audit')}/cleaning_audit"
    write_snapshot(audits.cleaning_audit(read_messages(spark, tables_dir)), path)
    return spark.read.parquet(path)


def quarantine_rejected_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages that do not reach Silver, with the first rule each fails.

    The quarantine table is written next to the Silver it complements.
    """
    lake = LakePaths(new_run_dir(spark, "quarantine"))
    raw = read_messages(spark, tables_dir)
    publish_silver(bronze_frame(spark, tables_dir), lake.silver)
    write_snapshot(audits.quarantine(raw), lake.quarantine)
    return spark.read.parquet(lake.quarantine)


def audit_batch_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingested batch, whether its messages arrived sorted by event time."""
    return order.batch_order(read_messages(spark, tables_dir))


def check_bronze_unique_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated ``(vin, timestamp)`` keys of Bronze; fails if Silver repeats any key."""
    checks.require_unique_key(silver_frame(spark, tables_dir))
    return checks.repeated_keys(bronze_frame(spark, tables_dir))


def check_vin_state_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every disagreement between the published last-state table and a recomputation."""
    expected = vehicle_last_state(silver_frame(spark, tables_dir))
    return checks.state_disagreements(expected, read_state_snapshot(spark, tables_dir))


def check_top_speeds_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Faults of the written top-speed report, stored with it; fails the run when there are any."""
    lake = LakePaths(new_run_dir(spark, "report_check"))
    publish_silver(bronze_frame(spark, tables_dir), lake.silver)
    silver = read_silver(spark, lake.silver)
    publish_report(silver, lake.report)
    path = f"{lake.root}/reports/violations"
    write_snapshot(checks.speed_report_violations(read_speed_report(spark, lake.report), silver), path)
    violations = spark.read.parquet(path)
    checks.require_empty(violations, "top-speed report")
    return violations


def failed_ingest_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that timed out, failed or came back short."""
    return audits.failed_ingest_batches(read_batches(spark, tables_dir), read_messages(spark, tables_dir))


def duplicate_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated Bronze keys whose copies disagree, with the copy Silver keeps."""
    return audits.duplicate_key_conflicts(bronze_frame(spark, tables_dir))


def rejected_gear_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw gears that Silver rejects, with row counts."""
    return audits.rejected_gear_values(bronze_frame(spark, tables_dir))


def changed_manufacturer_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct maker names that white-space stripping changes."""
    return audits.changed_manufacturer_names(bronze_frame(spark, tables_dir))


def measure_feed_disorder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, how far its messages are from arriving in time order."""
    return disorder.batch_disorder(bronze_frame(spark, tables_dir))


def preview_null_gear_as_neutral(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles whose last state would change if messages without a gear counted as in neutral."""
    bronze = bronze_frame(spark, tables_dir)
    neutral = bronze.fillna("NEUTRAL", ["gearPosition"])
    before, after = (vehicle_last_state(build_silver(rows)) for rows in (bronze, neutral))
    names = {"reported": "last_reported_timestamp", "door": "front_left_door_state", "wipers": "wipers_state"}
    ends = [F.col(f"{end}.{column}").alias(f"{name}_{end}") for name, column in names.items() for end in ("before", "after")]
    return changed_states(before, after).select("vin", "change", *ends)
