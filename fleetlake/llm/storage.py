"""Reading the text tables and storing intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.session import new_run_dir

ROWS_PER_BIN = 10_000
LARGE_GROUP = 10_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to shared storage and read back.

    Later steps then read files that survive a lost executor instead of
    computing the rows again.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """Add ``_rank``: 0, 1, 2, ... within each ``group``, in hashed order of ``key``.

    Each group is cut into bins by the hash, so that even a group holding most
    of the ``rows`` is numbered by many tasks; bin sizes then give each bin its
    first number.  ``df`` is read twice and should be stored.
    """
    bins = rows // ROWS_PER_BIN + 1
    binned = df.withColumn("_bin", F.pmod(F.xxhash64(key), F.lit(bins)))
    before = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        binned.groupBy(group, "_bin")
        .agg(F.count("*").alias("_rows"))
        .select(group, "_bin", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"))
    )
    within = Window.partitionBy(group, "_bin").orderBy(F.xxhash64(key), key)
    return (
        binned.join(firsts, [group, "_bin"])
        .withColumn("_rank", F.col("_first") + F.row_number().over(within) - 1)
        .drop("_bin", "_first")
    )


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Join each row with its group; ``size`` names the column of ``groups`` that counts its rows.

    Large groups are joined by broadcast, so their rows stay where they are: no more than
    ``LARGE_GROUP`` groups can hold over a ``LARGE_GROUP``th of all rows each.  Rows without
    a group, and those with a null key, go.  ``groups`` is read several times and should be stored.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > max(LARGE_GROUP, total // LARGE_GROUP)
    hot = F.broadcast(groups.where(large))
    others = rows.join(F.broadcast(groups.where(large).select(*keys)), keys, "left_anti").join(groups.where(~large), keys)
    return rows.join(hot, keys).unionByName(others)
