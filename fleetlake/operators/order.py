"""Whether messages arrive sorted by event time.

A batch is cut into chunks of consecutive arrival positions.  Inside a chunk a
``lag`` over the chunk's own rows finds rises and falls; each chunk then
reduces to its first and last time and two flags, and a second ``lag`` over the
small per-chunk summary compares neighbouring chunks.  No task ever holds more
than one chunk, however large a batch grows.

Labels: ``sorted_asc`` when no time is smaller than the one before it,
``sorted_desc`` when none is larger, else ``UNSORTED``.  Equal neighbours break
neither order; one value or all equal values give ``sorted_asc``; no values
give ``UNSORTED``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.numbers import order_key

CHUNK_BITS = 16


def order_label(rises: Column, falls: Column, n: Column) -> Column:
    """The order label from "some value rose", "some value fell" and the value count."""
    return (
        F.when(n == 0, F.lit("UNSORTED"))
        .when(~falls, F.lit("sorted_asc"))
        .when(~rises, F.lit("sorted_desc"))
        .otherwise(F.lit("UNSORTED"))
    )


def sequence_order(rows: DataFrame, group: str, position: str, value: Column) -> DataFrame:
    """Per group: ``n_times`` (non-null values) and ``order_label`` along ``position``.

    Groups without any value still get a row (``0``, ``UNSORTED``).
    """
    chunked = rows.select(
        F.col(group).alias("_g"),
        F.shiftright(F.col(position), CHUNK_BITS).alias("_chunk"),
        F.col(position).alias("_pos"),
        value.alias("_v"),
    )
    valued = chunked.where(F.col("_v").isNotNull())
    prev = F.lag("_v").over(Window.partitionBy("_g", "_chunk").orderBy("_pos"))
    steps = valued.withColumn("_prev", prev)
    chunks = steps.groupBy("_g", "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("_v", "_pos").alias("_first"),
        F.max_by("_v", "_pos").alias("_last"),
        F.coalesce(F.bool_or(F.col("_v") < F.col("_prev")), F.lit(False)).alias("_fell"),
        F.coalesce(F.bool_or(F.col("_v") > F.col("_prev")), F.lit(False)).alias("_rose"),
    )
    before = F.lag("_last").over(Window.partitionBy("_g").orderBy("_chunk"))
    joined = chunks.withColumn("_before", before).withColumns(
        {
            "_fell": F.col("_fell") | F.coalesce(F.col("_first") < F.col("_before"), F.lit(False)),
            "_rose": F.col("_rose") | F.coalesce(F.col("_first") > F.col("_before"), F.lit(False)),
        }
    )
    summary = joined.groupBy("_g").agg(
        F.sum("_n").cast("bigint").alias("n_times"),
        F.bool_or("_rose").alias("_rose"),
        F.bool_or("_fell").alias("_fell"),
    )
    groups = rows.select(F.col(group).alias("_g")).distinct()
    out = groups.join(summary, "_g", "left").select(
        F.col("_g").alias(group),
        F.coalesce(F.col("n_times"), F.lit(0)).cast("bigint").alias("n_times"),
        order_label(
            F.coalesce(F.col("_rose"), F.lit(False)),
            F.coalesce(F.col("_fell"), F.lit(False)),
            F.coalesce(F.col("n_times"), F.lit(0)),
        ).alias("order_label"),
    )
    return out


def batch_order(messages: DataFrame) -> DataFrame:
    """Per ``batch_id``: ``n_times`` and ``order_label`` of its event times in ``ingest_seq`` order.

    Times follow the lenient number rule, truncated to whole milliseconds, with
    no range limit.
    """
    value = order_key(F.col("timestamp").cast("string"))
    return sequence_order(messages, "batch_id", "ingest_seq", value)
