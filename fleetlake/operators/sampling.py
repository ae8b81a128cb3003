"""Repeatable sampling without replacement.

Each row gets a uniform pseudo-random score from a hash of the seed and its
``ingest_seq``, so the score does not depend on partitioning.  The sample is the
``n`` rows with the lowest scores.  To keep the final ordering small, rows are
first cut at a score threshold chosen from the row count so that slightly more
than ``n`` rows pass; only those candidates are ordered.  When the cut passes
too few rows (very unlikely), the threshold is raised and the cut repeated.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_BITS = 53


def sample_score(seed: int, key: Column) -> Column:
    """A uniform score in ``[0, 1)`` from the seed and the row key."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), key)
    mask = F.lit((1 << SCORE_BITS) - 1).cast("bigint")
    return (h.bitwiseAND(mask)).cast("double") / F.lit(float(1 << SCORE_BITS))


def sample_exact(df: DataFrame, n: int = 50_000, seed: int = 42, key: str = "ingest_seq") -> DataFrame:
    """Exactly ``min(rows, n)`` distinct rows, the same for the same input, ``n`` and seed."""
    scored = df.withColumn("_score", sample_score(seed, F.col(key)))
    total = df.count()
    if total <= n:
        return df
    # Expected candidates n * (1 + slack); slack covers several standard deviations.
    slack = 6.0 / math.sqrt(n) + 0.01
    fraction = min(1.0, n * (1.0 + slack) / total)
    while True:
        candidates = scored.where(F.col("_score") < F.lit(fraction))
        if fraction >= 1.0 or candidates.count() >= n:
            break
        fraction = min(1.0, fraction * 1.5)
    chosen = candidates.orderBy("_score", key).limit(n)
    return chosen.drop("_score")
