"""Approximate aggregates with stated error bounds.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles use
Spark's Greenwald-Khanna summaries (``percentile_approx``); both merge partial
sketches from every task, so no group is ever held whole.  Heavy hitters are
counted exactly per key with map-side combining, which bounds the shuffle by
the number of distinct keys per task and meets any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.time import hour_start

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per(df: DataFrame, group: str, column: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null values of ``column`` per ``group``."""
    return df.groupBy(group).agg(
        F.approx_count_distinct(column, rsd).cast("double").alias("approx_vins")
    )


def hourly_quantiles(df: DataFrame, column: str = "velocity", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per UTC hour: exact row count and approximate median and 95th percentile."""
    rows = df.where(F.col(column).isNotNull() & ~F.isnan(F.col(column).cast("double")))
    q = F.percentile_approx(F.col(column).cast("double"), [0.5, 0.95], accuracy)
    return (
        rows.groupBy(hour_start(F.col("ts_utc")).alias("date_hour"))
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
        .select("date_hour", "rows", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )


def heavy_hitters(df: DataFrame, key: str = "vin", share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all non-null-key rows, with their row counts.

    The total is one scalar aggregate; the per-key counts combine map-side.
    """
    rows = df.where(F.col(key).isNotNull())
    total = rows.count()
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    return counts.where(F.col("approx_rows") >= F.lit(share * total))
