"""Writers for the lake's Parquet datasets.

Partitioned layers are written with a ``rebalance`` by ``date`` and ``hour``:
adaptive execution groups each partition's rows into few files and splits an
hour that holds far more rows than the others into several, so neither tiny
files nor one giant task result.  Silver is gathered by hour once, before its copies
are removed, and written from there, as moving whole rows is what a refresh costs most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import new_run_dir

PARTITION_COLUMNS = ("date", "hour")
LANDING = "landing"
MAX_RECORDS_PER_FILE = 5_000_000
PART = "_part"
ROWS_PER_PART = 1_000_000


def _require_partitions(df: DataFrame) -> None:
    missing = [c for c in PARTITION_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"missing partition columns: {missing}")


def _partitioned_writer(df: DataFrame):
    _require_partitions(df)
    return (
        df.hint("rebalance", *PARTITION_COLUMNS)
        .write.partitionBy(*PARTITION_COLUMNS)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    )


def write_bronze(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Bronze partitioned by date and hour; by default fail if the target holds data."""
    _partitioned_writer(df).mode(mode).parquet(path)


def append_bronze(df: DataFrame, path: str) -> None:
    """Append rows to Bronze, creating partitions as needed."""
    _partitioned_writer(df).mode("append").parquet(path)


def write_landing(df: DataFrame, path: str, landing: int | Column) -> None:
    """Write one landing of Bronze into sub-partitions of its own.

    Writing the same landing again replaces it, so a job repeated after a stop
    neither loses nor repeats rows.  All writes to such a table must be landings, with
    numbers that start at 0 and grow.  A column as number writes several at once.
    """
    _require_partitions(df)
    number = landing if isinstance(landing, Column) else F.lit(landing)
    numbered = df.withColumn(LANDING, number.cast("bigint")).hint("rebalance", *PARTITION_COLUMNS, LANDING)
    writer = numbered.write.partitionBy(*PARTITION_COLUMNS, LANDING).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)


def gather_by_hour(rows: DataFrame, counted: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Bring the rows of each hour together, with the number of their part of it in ``PART``.

    Hours that have more than ``rows_per_part`` rows in ``counted`` are dealt over several parts by
    vehicle.  Only these hours are broadcast: one for every ``rows_per_part`` rows at most.
    """
    sizes = counted.groupBy(*PARTITION_COLUMNS).agg(F.ceil(F.count(F.lit(1)) / rows_per_part).alias("_parts"))
    sized = rows.join(F.broadcast(sizes.where("_parts > 1")), list(PARTITION_COLUMNS), "left")
    part = F.pmod(F.xxhash64("vin"), F.coalesce("_parts", F.lit(1)))
    return sized.select(*rows.columns, part.alias(PART)).repartition(*PARTITION_COLUMNS, PART)


def replace_partitions(df: DataFrame, path: str, *partitions: str, gathered: bool = False) -> None:
    """Write a partitioned table, replacing only the partitions present in ``df``.

    Rows already ``gathered`` by partition are written where they are.
    """
    placed = df if gathered else df.hint("rebalance", *partitions)
    writer = placed.write.partitionBy(*partitions).mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def write_silver(df: DataFrame, path: str, gathered: bool = False) -> None:
    """Write Silver partitioned by date and hour, replacing only partitions present in ``df``.

    Partitions the new data does not touch are left as they are.
    """
    _require_partitions(df)
    replace_partitions(df, path, *PARTITION_COLUMNS, gathered=gathered)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned table that only its own job reads; see ``snapshots`` for others."""
    df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to shared storage and read back, for results that later steps read several times."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
