"""CSV report readers that keep line order.

A Spark read does not return rows in file order, so each row carries its place:
the part file name, the split's start offset and its position inside the split
(``monotonically_increasing_id`` counts up in read order within a task).  The
1-based ``line`` is then the running count of rows before the split, taken from
a small per-split summary, plus the position inside the split.  No step needs
the whole report in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.schema import REPORT_CSV_SCHEMA, VIOLATION_SCHEMA

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ssXXX"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A CSV report read with a declared schema and the verbatim options."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line``: each row's 1-based position in file order across the part files."""
    placed = df.select(
        "*",
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    splits = placed.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file split: a small summary, ordered in a single window.
    running = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_file", "_block").orderBy("_pos")
    numbered = placed.join(offsets, ["_file", "_block"]).withColumn(
        "line", (F.col("_offset") + F.row_number().over(within)).cast("bigint")
    )
    return numbered.drop("_file", "_block", "_pos", "_offset")


def read_speeds(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the written top-speed report: ``date_hour, vin, top_velocity``."""
    return with_times(read_csv(spark, path, REPORT_CSV_SCHEMA))


def read_speed_report(spark: SparkSession, path: str) -> DataFrame:
    """The written top-speed report: ``line, date_hour, vin, top_velocity`` in file order."""
    rows = with_times(with_line_numbers(read_csv(spark, path, REPORT_CSV_SCHEMA)))
    return rows.select("line", "date_hour", "vin", "top_velocity")


def with_times(report: DataFrame) -> DataFrame:
    """The report with ``date_hour`` as a timestamp."""
    return report.withColumn("date_hour", F.to_timestamp(F.col("date_hour"), REPORT_TIME_FORMAT))


def read_violation_report(spark: SparkSession, path: str) -> DataFrame:
    """The written injection violation report."""
    return read_csv(spark, path, VIOLATION_SCHEMA)
