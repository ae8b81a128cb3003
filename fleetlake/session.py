"""Session settings and shared-storage locations used by the jobs.

Jobs never choose a machine-local folder for their outputs: scratch datasets and
checkpoints go under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions and rebalances file writes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.filterPushdown": "true",
    # Checkpoints that no DataFrame uses any more are removed by Spark.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", app_name: str = "fleetlake", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(RECOMMENDED_CONF)
    settings.setdefault("spark.ui.enabled", "false")
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    The folder is also made the context's checkpoint folder, so ``checkpoint()``
    writes there.  Only a ``local`` session, whose one machine is the whole
    cluster, gets a fresh folder of its own when the setting is missing; any
    other session without the setting is an error.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="fleetlake-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def _hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system, as Spark itself reaches it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at, at.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on whatever storage Spark reaches it."""
    at, files = _hadoop_path(spark, path)
    return files.exists(at)


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run.

    What the job leaves there can be read until the application ends, which removes it.
    """
    run = f"{shared_dir(spark)}/fleetlake/{name}-{uuid.uuid4().hex[:12]}"
    at, files = _hadoop_path(spark, run)
    files.mkdirs(at)
    files.deleteOnExit(at)
    return f"{run}/data"


@contextmanager
def scratch_dir(spark: SparkSession, name: str) -> Iterator[str]:
    """A folder for the time of a ``with`` block, for steps that long-running jobs repeat."""
    path = new_run_dir(spark, name)
    try:
        yield path
    finally:
        at, files = _hadoop_path(spark, path.removesuffix("/data"))
        files.delete(at, True)
        files.cancelDeleteOnExit(at)
