"""A dashboard of the last 24 hours at every hour, kept up without reading old messages again.

Each hour has a summary: its number of messages, a sketch of its vehicles and one of its
speeds.  Summaries of several runs, or of several hours, merge into one.  All summaries are
published as one version together with the last batch they hold, so a run that stopped
left the version before it, and the next run takes the same batches again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.time import MICROS_PER_HOUR, hour_start
from fleetlake.plans.layers import LakePaths, bronze_frame
from fleetlake.session import new_run_dir
from fleetlake.sinks.snapshots import publish_snapshot, read_snapshot

WINDOW_HOURS = 24
# Sketch sizes: distinct counts are off by about 0.7 %, ranks by about 0.4 % of the rows.
DISTINCT_BITS = 14
RANK_SIZE = 800

SUMMARY_SCHEMA = "date_hour timestamp, messages bigint, vins binary, speeds binary, last_batch bigint"


def summaries_of(bronze: DataFrame) -> DataFrame:
    """One summary for each hour of some messages."""
    return bronze.groupBy(hour_start(F.col("ts_utc")).alias("date_hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.hll_sketch_agg("vin", DISTINCT_BITS).alias("vins"),
        F.kll_sketch_agg_double("velocity", RANK_SIZE).alias("speeds"),
        F.max("batch_id").alias("last_batch"),
    )


def merged(summaries: DataFrame) -> DataFrame:
    """The summaries of each ``date_hour`` as one."""
    return summaries.groupBy("date_hour").agg(
        F.sum("messages").alias("messages"),
        F.hll_union_agg("vins").alias("vins"),
        F.kll_merge_agg_double("speeds", RANK_SIZE).alias("speeds"),
        F.max("last_batch").alias("last_batch"),
    )


def update_summaries(spark: SparkSession, bronze: DataFrame, lake: LakePaths) -> None:
    """Add the batches that came after the last run to the stored summaries."""
    path = f"{lake.state}/hour_summaries"
    known = read_snapshot(spark, path, SUMMARY_SCHEMA)
    last = known.agg(F.max("last_batch")).first()[0]
    new = bronze if last is None else bronze.where(F.col("batch_id") > last)
    publish_snapshot(merged(known.unionByName(summaries_of(new))), path)


def trailing_days(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """For every hour with messages, the profile of it and the hours before it, from summaries alone."""
    hours = read_snapshot(spark, f"{lake.state}/hour_summaries", SUMMARY_SCHEMA)
    later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(WINDOW_HOURS - 1)), lambda h: F.timestamp_micros(F.unix_micros("date_hour") + h * MICROS_PER_HOUR)))
    counted = hours.withColumn("date_hour", later).join(hours.select("date_hour"), "date_hour", "left_semi")
    days = merged(counted)
    some = F.kll_sketch_get_n_double("speeds") > 0
    p50, p95 = (F.when(some, F.kll_sketch_get_quantile_double("speeds", F.lit(rank))).alias(name) for name, rank in (("p50", 0.5), ("p95", 0.95)))
    return days.select("date_hour", "messages", F.hll_sketch_estimate("vins").cast("double").alias("approx_vins"), p50, p95)


def trailing_day_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dashboard after two runs: one over the first half of all batches, one over the rest."""
    lake = LakePaths(new_run_dir(spark, "trailing_day"))
    bronze = bronze_frame(spark, tables_dir)
    half = bronze.select("batch_id").distinct().agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    for batches in (bronze.where(F.col("batch_id") <= half), bronze):
        update_summaries(spark, batches, lake)
    return trailing_days(spark, lake)
