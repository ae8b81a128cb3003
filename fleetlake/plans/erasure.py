"""Erasing one vehicle from the lake, as an owner may demand.

Spellings of one VIN in other case, width or spacing are the same vehicle.  Partitions
that hold it are written anew without it, and so is every published version of the
last-state table, until no file has the vehicle any more.  Report hours it leaves are filled up from
Silver.  A run that stopped can be repeated.  No other job may write, or read, in the meantime.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.text import plain_vin
from fleetlake.functions.time import millis_to_date_text, millis_to_hour
from fleetlake.operators.audits import quarantine
from fleetlake.operators.ranking import DEFAULT_TOP_K, top_speeds_per_hour
from fleetlake.plans.incremental import in_hours
from fleetlake.plans.layers import LakePaths, refresh
from fleetlake.session import new_run_dir, path_exists
from fleetlake.sinks.lake import LANDING, PARTITION_COLUMNS, replace_partitions, stored, write_snapshot
from fleetlake.sinks.reports import write_speed_report
from fleetlake.sinks.snapshots import current_version
from fleetlake.sources.lake import read_bronze, read_gold, read_silver
from fleetlake.sources.reports import read_speeds
from fleetlake.sources.tables import read_messages

COUNTS = "dataset string, erased_rows bigint, rows_left bigint"


def busiest_vehicle(bronze: DataFrame) -> str | None:
    """The plain VIN with the most messages, the lower one among equals."""
    counts = bronze.groupBy(plain_vin("vin").alias("plain")).agg(F.count(F.lit(1)).alias("n")).where("plain != ''")
    row = counts.orderBy(F.desc("n"), "plain").first()
    return row.plain if row else None


def read_whole(spark: SparkSession, path: str, partitions: tuple[str, ...]) -> DataFrame | None:
    """All rows on storage with partition values as text; ``None`` if there is no such table."""
    if not path_exists(spark, path):
        return None
    found = spark.read.parquet(path).schema
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in partitions else f for f in found])
    return spark.read.schema(schema).parquet(path)


def erase_from_partitions(spark: SparkSession, path: str, partitions: tuple[str, ...], erased: Column) -> None:
    """Write the partitions that hold erased rows anew without them.

    No file has rows of several partitions, so the rows kept are written by the tasks that read
    them, without being moved.  They replace the old files only once all of them are written.
    """
    rows = read_whole(spark, path, partitions)
    if rows is None:
        return
    held = rows.groupBy(*partitions).agg(F.bool_or(erased).alias("_touched"), F.bool_and(erased).alias("_emptied"))
    touched = stored(held.where("_touched"), "touched")
    # Partition filters on a joined table prune the scan to the touched folders.
    kept = rows.join(touched.where(f"{partitions[0]} > ''"), list(partitions), "left_semi").where(~erased)
    replace_partitions(kept.select(*rows.columns), path, *partitions, gathered=True)
    # Partitions left without any row: at most the hours in which the vehicle was on its own.
    nothing = spark.createDataFrame([], T.StructType([f for f in rows.schema if f.name not in partitions]))
    for row in touched.where("_emptied").collect():
        folder = "/".join(f"{name}={row[name]}" for name in partitions)
        write_snapshot(nothing, f"{path}/{folder}")


def erase_from_table(spark: SparkSession, path: str, erased: Column) -> None:
    """Write an unpartitioned table anew without the erased rows."""
    rows = read_whole(spark, path, ())
    if rows is not None:
        write_snapshot(stored(rows.where(~erased), "kept"), path)


def erase_from_report(spark: SparkSession, lake: LakePaths, erased: Column, k: int) -> None:
    """Rank the report hours that list the vehicle again, from a Silver without it."""
    report = stored(read_speeds(spark, lake.report), "report")
    ms = F.unix_millis("date_hour")
    hours = stored(report.where(erased).select("date_hour", millis_to_date_text(ms).alias("date"), millis_to_hour(ms).alias("hour")).distinct(), "hours")
    again = top_speeds_per_hour(in_hours(read_silver(spark, lake.silver), hours), k)
    others = report.join(hours, "date_hour", "left_anti").select(*again.columns)
    write_speed_report(stored(others.unionByName(again), "report"), lake.report)


def erase_vehicle_rows(spark: SparkSession, lake: LakePaths, vin: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Erase the vehicle with this VIN, in any spelling, from all tables of the lake.

    Returns ``dataset, erased_rows, rows_left`` for Bronze, Silver, Gold and the report.  An
    empty or blank VIN names no vehicle.
    """
    same = plain_vin("vin") == plain_vin(F.lit(vin))
    erased = F.coalesce(same & (plain_vin("vin") != ""), F.lit(False))
    readers = {
        "bronze": lambda: read_bronze(spark, lake.bronze),
        "silver": lambda: read_silver(spark, lake.silver),
        "gold": lambda: read_gold(spark, lake.gold),
        "report": lambda: read_speeds(spark, lake.report),
    }
    before = {name: read().where(erased).count() for name, read in readers.items()}
    landed = any(f"/{LANDING}=" in file for file in spark.read.parquet(lake.bronze).inputFiles()[:1])
    erase_from_partitions(spark, lake.bronze, (*PARTITION_COLUMNS, LANDING) if landed else PARTITION_COLUMNS, erased)
    for path in (lake.silver, lake.hourly_report, f"{lake.state}/hourly_states"):
        erase_from_partitions(spark, path, PARTITION_COLUMNS, erased)
    erase_from_partitions(spark, f"{lake.state}/daily_states", ("month", "date"), erased)
    erase_from_partitions(spark, f"{lake.state}/monthly_states", ("month",), erased)
    # The folder after the last version may hold what a failed run left.
    for version in range(1, (current_version(spark, lake.gold) or 0) + 2):
        erase_from_table(spark, f"{lake.gold}/versions/{version}", erased)
    erase_from_table(spark, lake.quarantine, erased)
    erase_from_report(spark, lake, erased, k)
    return spark.createDataFrame([(name, before[name], read().count()) for name, read in readers.items()], COUNTS)


def erase_vehicle(spark: SparkSession, tables_dir: str, vin: str | None = None) -> DataFrame:
    """A refreshed lake with its quarantine, less one vehicle: by default the one that sent most."""
    lake = LakePaths(new_run_dir(spark, "erasure"))
    messages = read_messages(spark, tables_dir)
    refresh(spark, messages, lake)
    write_snapshot(quarantine(messages), lake.quarantine)
    return erase_vehicle_rows(spark, lake, vin or busiest_vehicle(read_bronze(spark, lake.bronze)) or "")
