"""Tables published whole, one version after another.

Every version is written to a folder of its own.  A mark with the version's number,
written last and in one step, makes it the current one, so readers see the version
before it while a write goes on and after one that failed.  The next write uses the
number of a failed one again and replaces what it left.  Earlier versions stay for
readers that still use them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.session import path_exists

MAX_RECORDS_PER_FILE = 5_000_000


def current_version(spark: SparkSession, path: str) -> int | None:
    """The number of the last complete version; ``None`` before the first.

    The numbers stand in the names of the marks, so no file is opened.
    """
    if not path_exists(spark, f"{path}/published"):
        return None
    marks = spark.read.schema("published_at timestamp").parquet(f"{path}/published").inputFiles()
    return max((int(found[1]) for found in (re.search(r"/version=(\d+)/", mark) for mark in marks) if found), default=None)


def publish_snapshot(df: DataFrame, path: str) -> int:
    """Write the next version of the table at ``path`` and make it the current one."""
    spark = df.sparkSession
    version = (current_version(spark, path) or 0) + 1
    df.write.mode("overwrite").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE).parquet(f"{path}/versions/{version}")
    mark = spark.range(1, numPartitions=1).select(F.current_timestamp().alias("published_at"), F.lit(version).alias("version"))
    mark.write.mode("append").partitionBy("version").parquet(f"{path}/published")
    return version


def read_snapshot(spark: SparkSession, path: str, schema: T.StructType | str, version: int | None = None) -> DataFrame:
    """The current version, or an earlier one; an empty table before the first."""
    version = current_version(spark, path) if version is None else version
    if not version:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/versions/{version}")
