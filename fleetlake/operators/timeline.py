"""Neighbours in time, found hour by hour.

A window over all rows of a key would put a vehicle that sends much of all messages
into one task.  Here every hour of a key has a window of its own, and a window over one
row for each hour tells what lies in the hours around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.time import hour_start


def with_neighbour(rows: DataFrame, key: str, time: str, value: Column, name: str, later: bool = False) -> DataFrame:
    """Add ``name``: ``value`` at the key's row before in time, or at the one after it if ``later``.

    It is null for the first row, or the last.  Values must not be null, and times of a key
    must differ.  ``rows`` is read twice.
    """
    step, nearest = (F.lead, F.min_by) if later else (F.lag, F.max_by)
    cut = rows.withColumn("_hour", hour_start(F.col(time)))
    in_hour = Window.partitionBy(key, "_hour").orderBy(time)
    hours = Window.partitionBy(key).orderBy("_hour")
    edges = cut.groupBy(key, "_hour").agg(nearest(value, time).alias("_edge"))
    around = edges.select(key, "_hour", step("_edge").over(hours).alias("_around"))
    found = cut.join(around, [key, "_hour"]).withColumn(name, F.coalesce(step(value).over(in_hour), "_around"))
    return found.drop("_hour", "_around")


def with_latest_fact(rows: DataFrame, facts: DataFrame, key: str, time: str, since: str, name: str) -> DataFrame:
    """Add ``name``: the newest of the key's ``facts`` whose ``since`` is at or before the row's ``time``.

    It is a struct of the columns of ``facts``, or null if there is none yet.  A null key matches
    nothing.  Rows and facts are put in one order instead of being paired, so a key with many
    of both costs no more than their number.
    """
    keyed = rows.where(F.col(key).isNotNull())
    none = facts.select(F.struct(*facts.columns).alias("_fact")).schema["_fact"].dataType
    events = keyed.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"), F.lit(None).cast(none).alias("_fact"))
    known = facts.select(F.col(key).alias("_key"), F.col(since).alias("_time"), F.struct(*facts.columns).alias("_fact"))
    both = events.unionByName(known, allowMissingColumns=True).withColumn("_hour", hour_start(F.col("_time")))
    so_far = Window.partitionBy("_key", "_hour").orderBy("_time", F.col("_fact").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    last = both.groupBy("_key", "_hour").agg(F.max_by("_fact", F.when(F.col("_fact").isNotNull(), F.col("_time"))).alias("_last"))
    carried = last.select("_key", "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = both.withColumn("_found", F.last("_fact", ignorenulls=True).over(so_far)).where("_row IS NOT NULL")
    matched = found.join(carried, ["_key", "_hour"]).select("_row.*", F.coalesce("_found", "_carried").alias(name))
    return matched.unionByName(rows.where(F.col(key).isNull()).withColumn(name, F.lit(None).cast(none)))
