"""Running aggregates over an ordered key without a single-task window.

Keys are grouped into blocks of consecutive values.  A window inside each block
gives the running value within the block; a window over the small per-block
summary gives what all earlier blocks contribute.  Each window holds at most
one block, so the work spreads over many tasks however many keys there are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 4096


def running_before(
    df: DataFrame, order: str, value: str, out: str, fold: Callable = F.max, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add ``out``: the greatest ``value`` (or with ``F.sum`` the total) over rows with a
    smaller ``order``; null for the first."""
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    earlier_in_block = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = blocked.withColumn("_within", fold(value).over(earlier_in_block))
    blocks = blocked.groupBy("_block").agg(fold(value).alias("_total"))
    earlier_blocks = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select("_block", fold("_total").over(earlier_blocks).alias("_before"))
    both = [F.col("_within"), F.col("_before")]
    total = F.greatest(*both) if fold is F.max else F.coalesce(both[0] + both[1], *both)
    return within.join(prefix, "_block").withColumn(out, total).drop("_block", "_within", "_before")
