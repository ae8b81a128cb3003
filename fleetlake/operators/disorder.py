"""How far the feed is from sorted by event time.

An inversion is a pair of messages of which the earlier to arrive has the later event
time.  Counting them needs no pairs: messages are cut into blocks of arrival and into bands
of event time.  Pairs inside a band, and pairs inside a block that lie in different bands,
are counted by one task each.  For all others it is enough to know how many messages each
block has in each band.

With n messages there are about ``sqrt(n) / 10`` blocks and as many bands, so a task holds
``10 * sqrt(n)`` messages and the table of blocks and bands has a hundredth of the messages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.running import running_before
from fleetlake.sinks.lake import stored


def greater_before(values: np.ndarray) -> np.ndarray:
    """For each value, how many of those before it are greater.

    The values are taken in rising order and dealt out by their places, one bit after the
    other: at each bit, a value in the later half of a stretch meets those of the earlier half.
    """
    n = len(values)
    counts = np.zeros(n, np.int64)
    places = np.argsort(values, kind="stable")
    at = np.arange(n)
    for bit in reversed(range(max(n - 1, 0).bit_length())):
        later = (places >> bit) & 1 == 1
        start = places >> (bit + 1) << (bit + 1)
        earlier = np.concatenate([[0], np.cumsum(~later)])
        passed = earlier[:-1] - earlier[start]
        counts[places[later]] += (1 << bit) - passed[later]
        dealt = np.empty_like(places)
        dealt[start + np.where(later, (1 << bit) + at - start - passed, passed)] = places
        places = dealt
    return counts


def _whole_part(batches: Iterator[pa.RecordBatch], order: list[str]) -> pa.Table | None:
    part = [b for b in batches if b.num_rows]
    return pa.Table.from_batches(part).sort_by([(c, "ascending") for c in order]) if part else None


def _in_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Messages of one band, each with its inversions inside the band."""
    band = _whole_part(batches, ["ingest_seq"])
    if band is not None:
        counts = greater_before(band["timestamp"].to_numpy())
        yield from band.drop_columns("timestamp").append_column("inversions", pa.array(counts)).to_batches()


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch and band of one block, its messages and their inversions inside block or band."""
    block = _whole_part(batches, ["ingest_seq"])
    if block is not None:
        counts = pa.array(greater_before(block["band"].to_numpy()))
        both = block.append_column("more", counts).group_by(["block", "band", "batch_id"])
        sums = both.aggregate([("inversions", "sum"), ("more", "sum"), ("more", "count")])
        yield from sums.rename_columns(["block", "band", "batch_id", "inversions", "more", "n"]).to_batches()


def inversions(messages: DataFrame, parts: int | None = None) -> DataFrame:
    """``batch_id, inversions``: how often a message of the batch arrived after one with a greater ``timestamp``.

    Messages arrive in ``ingest_seq`` order; equal times are no inversion.
    """
    parts = parts or max(1, math.isqrt(messages.count()) // 10)
    # Equal times are told apart by arrival, so that no time fills a band of its own.
    banded = messages.select("batch_id", "ingest_seq", "timestamp").repartitionByRange(parts, "timestamp", "ingest_seq")
    banded = banded.withColumn("band", F.spark_partition_id().cast("long"))
    banded = stored(banded.mapInArrow(_in_bands, "batch_id long, ingest_seq long, band long, inversions long"), "bands")
    blocked = banded.repartitionByRange(parts, "ingest_seq").withColumn("block", F.spark_partition_id().cast("long"))
    cells = stored(blocked.mapInArrow(_in_blocks, "block long, band long, batch_id long, inversions long, more long, n long"), "blocks")

    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("block")
    sizes = cells.groupBy("band", "block").agg(F.sum("n").alias("n"))
    grid = cells.select("band").distinct().select("band", every_block).join(sizes, ["band", "block"], "left").fillna(0, ["n"])
    blocks_before = Window.partitionBy("band").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bands_above = Window.partitionBy("block").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    arrived = grid.withColumn("arrived", F.sum("n").over(blocks_before))
    ahead = arrived.select("band", "block", F.coalesce(F.sum("arrived").over(bands_above), F.lit(0)).alias("ahead"))
    total = F.sum(F.col("inversions") + F.col("more") + F.col("n") * F.col("ahead"))
    return cells.join(ahead, ["band", "block"]).groupBy("batch_id").agg(total.alias("inversions"))


def batch_disorder(bronze: DataFrame) -> DataFrame:
    """Per batch: ``messages``, ``inversions`` and ``max_delay_ms``.

    The delay is the most milliseconds by which a message lies below the greatest event time
    of earlier batches: a lookback longer than it misses no message.
    """
    rows = stored(bronze.select("batch_id", "ingest_seq", "timestamp"), "arrivals")
    batches = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("_least"), F.max("timestamp").alias("_greatest")
    )
    marked = running_before(batches, "batch_id", "_greatest", "_mark")
    delay = F.greatest(F.coalesce(F.col("_mark") - F.col("_least"), F.lit(0)), F.lit(0)).alias("max_delay_ms")
    return marked.join(inversions(rows), "batch_id").select("batch_id", "messages", "inversions", delay)
