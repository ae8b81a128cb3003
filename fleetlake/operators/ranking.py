"""Hourly speed ranking.

The hourly maximum per vehicle is a hash aggregation with map-side combining.
The top ``k`` per hour is a ``row_number`` ranking; Spark plans it as a
``WindowGroupLimit`` on both sides of the shuffle, so each map task forwards at
most ``k`` rows per hour and a busy hour never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import hour_start

DEFAULT_TOP_K = 10


def hourly_max_velocity(silver: DataFrame, with_messages: bool = False) -> DataFrame:
    """Highest speed of every vehicle in every UTC hour; rows with null speed are ignored."""
    rows = silver.where(F.col("vin").isNotNull() & F.col("velocity").isNotNull())
    aggs = [F.max("velocity").alias("top_velocity")]
    if with_messages:
        aggs.append(F.count(F.lit(1)).alias("messages"))
    return rows.groupBy(hour_start(F.col("ts_utc")).alias("date_hour"), "vin").agg(*aggs)


def top_per_hour(hourly: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` fastest vehicles of each hour; ties go to the lower VIN."""
    rank = Window.partitionBy("date_hour").orderBy(F.col("top_velocity").desc(), F.col("vin").asc())
    return (
        hourly.withColumn("_rank", F.row_number().over(rank))
        .where(F.col("_rank") <= k)
        .drop("_rank")
    )


def top_speeds_per_hour(silver: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Report rows ``date_hour, vin, top_velocity``: each hour's ``k`` fastest vehicles."""
    return top_per_hour(hourly_max_velocity(silver), k).select("date_hour", "vin", "top_velocity")


def report_order(report: DataFrame) -> DataFrame:
    """The report's presentation order: hour, then speed descending, then VIN."""
    return report.orderBy(F.col("date_hour").asc(), F.col("top_velocity").desc(), F.col("vin").asc())
