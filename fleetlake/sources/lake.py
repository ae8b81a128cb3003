"""Readers for the lake's own Parquet datasets.

Reading with the declared schema keeps ``date`` as text and ``hour`` as
smallint; left to inference, Spark would turn the folder names into a date and
an int.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.schema import BRONZE_SCHEMA, GOLD_SCHEMA, SILVER_FILTERED_SCHEMA, SILVER_SCHEMA
from fleetlake.sinks.lake import LANDING
from fleetlake.sinks.snapshots import read_snapshot

LANDED_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField(LANDING, T.LongType())])
MERGES_SCHEMA = "date string, hour smallint, folder bigint, last_landing bigint"


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Hive-style dataset with partition values recovered from its folder names."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_merges(spark: SparkSession, path: str) -> DataFrame:
    """Per merged hour of Bronze, the folder that holds the merged files and the last landing in it."""
    return read_snapshot(spark, f"{path}/_merges", MERGES_SCHEMA)


def shown_folders(spark: SparkSession, path: str) -> list[str] | None:
    """The folders that hold each row of Bronze once; ``None`` if nothing was ever merged.

    Only names are compared: those of the table's folders, which Spark lists anyway,
    and one row for every merged hour.
    """
    merges = {(r.date, r.hour): r for r in read_merges(spark, path).collect()}
    if not merges:
        return None
    shown = set()
    for file in spark.read.schema(LANDED_SCHEMA).parquet(path).inputFiles():
        date, hour, landing = re.search(rf"/date=([^/]+)/hour=(\d+)/{LANDING}=(-?\d+)/", file).groups()
        merge = merges.get((date, int(hour)))
        number = int(landing)
        if (merge is None and number >= 0) or (merge and (number == merge.folder or number > merge.last_landing)):
            shown.add(f"{path}/date={date}/hour={hour}/{LANDING}={landing}")
    return sorted(shown)


def _shown(spark: SparkSession, path: str, columns: T.StructType) -> DataFrame:
    folders = shown_folders(spark, path)
    if folders is None:
        # A first merge that isn't complete has a negative number; tables without landings have none.
        rows = read_partitioned(spark, path, LANDED_SCHEMA).where(F.coalesce(F.col(LANDING), F.lit(0)) >= 0)
        return rows.select(*columns.fieldNames())
    rows = spark.read.schema(LANDED_SCHEMA).option("basePath", path).parquet(*folders)
    return rows.select(*columns.fieldNames())


def read_landings(spark: SparkSession, path: str) -> DataFrame:
    """Bronze with the ``landing`` of each row; merged rows have a negative one."""
    return _shown(spark, path, LANDED_SCHEMA)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Bronze, each row once, also while its files are being merged."""
    return _shown(spark, path, BRONZE_SCHEMA)


def read_landing(spark: SparkSession, path: str, landing: int) -> DataFrame:
    """The Bronze rows of one landing."""
    return read_partitioned(spark, path, LANDED_SCHEMA).where(F.col(LANDING) == landing).drop(LANDING)


def read_silver(spark: SparkSession, path: str, speed_filter: bool = False) -> DataFrame:
    return read_partitioned(spark, path, SILVER_FILTERED_SCHEMA if speed_filter else SILVER_SCHEMA)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    """The last complete version of the last-state table."""
    return read_snapshot(spark, path, GOLD_SCHEMA)
