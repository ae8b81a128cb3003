"""Distribute rows over shards with a consistent-hash ring of bounded loads.

Every shard owns many points (virtual nodes) of a ring of ``CELLS`` cells.  A row
belongs to the next point clockwise from its key's cell.  A shard takes rows up to
its capacity; what exceeds it continues clockwise to the next shard with room.
Only row counts per cell reach the driver, which decides how many rows of each
cell go where; the rows themselves are numbered and labelled by Spark.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import number_rows, read_table, stored

CELLS = 1 << 16
VIRTUAL_NODES = 128
SHARDS = 40


def ring_points(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(cell, shard) of every point, in ring order.

    A shard's points do not depend on the number of shards, and where two fall
    in one cell the lower shard keeps it, so a new shard displaces no point.
    """
    owners: dict[int, int] = {}
    for shard in range(shards):
        for replica in range(virtual_nodes):
            owners.setdefault(zlib.crc32(f"{shard}/{replica}".encode()) % CELLS, shard)
    return sorted(owners.items())


def place(counts: dict[int, int], shards: int, slack: float, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple]:
    """Segments (cell, first rank, end rank, shard, first slot) that cover every row once.

    With no slack, capacities add up to the number of rows and differ by one at
    most, and so do the shards; otherwise each shard may exceed the mean by the slack.
    """
    total = sum(counts.values())
    if slack:
        room = [int(total * (1 + slack) / shards) + 1] * shards
    else:
        room = [total // shards + (shard < total % shards) for shard in range(shards)]
    points = ring_points(shards, virtual_nodes)
    cells = [cell for cell, _ in points]
    filled = [0] * shards
    waiting = [(cell, 0, n, bisect_left(cells, cell)) for cell, n in sorted(counts.items())]
    segments = []
    while waiting:
        overflow = []
        for cell, done, n, point in waiting:
            shard = points[point % len(points)][1]
            taken = min(n - done, room[shard] - filled[shard])
            if taken:
                segments.append((cell, done, done + taken, shard, filled[shard]))
                filled[shard] += taken
            if done + taken < n:
                overflow.append((cell, done + taken, n, point + 1))
        waiting = overflow
    return segments


def shard_rows(df: DataFrame, key: str, shards: int = SHARDS, slack: float = 0.0) -> DataFrame:
    """The rows with their ``shard`` and their ``slot``, gapless from 0 in each shard.

    ``key`` should identify rows; a null key has a place on the ring like any
    other.  Columns named ``shard`` or ``slot`` are replaced.  Pass only the columns
    needed downstream: all of them are shuffled.  An empty table stays empty.
    """
    keyed = stored(
        df.drop("shard", "slot").withColumn("_cell", F.pmod(F.xxhash64(key), F.lit(CELLS)).cast("int")), "ring"
    )
    counts = {r._cell: r.n for r in keyed.groupBy("_cell").agg(F.count("*").alias("n")).collect()}
    segments = df.sparkSession.createDataFrame(
        place(counts, shards, slack), "_cell int, _from long, _to long, shard int, _slot long"
    )
    by_cell = segments.groupBy("_cell").agg(F.collect_list(F.struct("_from", "_to", "shard", "_slot")).alias("_parts"))
    own = F.filter("_parts", lambda s: (s["_from"] <= F.col("_rank")) & (F.col("_rank") < s["_to"]))[0]
    return (
        number_rows(keyed, "_cell", key, max(counts.values(), default=0))
        .join(F.broadcast(by_cell), "_cell")  # at most one row per ring cell
        .withColumn("_part", own)
        .withColumn("shard", F.col("_part.shard"))
        .withColumn("slot", F.col("_part._slot") + F.col("_rank") - F.col("_part._from"))
        .drop("_cell", "_parts", "_part", "_rank")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return shard_rows(sizes, "doc_id").select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
