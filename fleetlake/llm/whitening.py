"""Whiten embeddings: turn them to their main directions, each with variance 1.

Equal vectors are grouped first.  Means and covariance are fitted on the distinct vectors,
each weighted once or by its number of rows; every distinct vector is whitened once, and the
result is joined back to the rows.  Tasks add up weighted products of centred blocks, so only
sums as large as one vector, or one covariance matrix, leave them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import join_groups, read_table, stored
from fleetlake.llm.topk import whole_numbers

COMPONENTS = 4
ROWS_AT_ONCE = 4_096


@dataclass(frozen=True)
class Whitening:
    """``total`` weight and weighted ``sums`` of the fitted vectors, and their main ``directions``
    (one column each) with the variance along them, by falling ``variances``."""

    total: int
    sums: tuple[int, ...]
    directions: np.ndarray
    variances: np.ndarray
    whole_variance: float


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """``x, copies``: every distinct vector of ``rows(x)`` and its number of rows."""
    return rows.groupBy("x").agg(F.count("*").alias("copies"))


def blocks(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a batch as matrices of ``width`` columns, missing last components as 0, and their weights."""
    for start in range(0, batch.num_rows, ROWS_AT_ONCE):
        x = batch["x"].slice(start, ROWS_AT_ONCE)
        sizes = pc.list_value_length(x).to_numpy()
        matrix = np.zeros((len(sizes), width), np.int64)
        matrix[np.arange(width) < sizes[:, None]] = x.flatten().to_numpy()
        yield matrix, batch["weight"].slice(start, ROWS_AT_ONCE).to_numpy()


def added_up(weighted: DataFrame, width: int, part: str, of_block) -> list:
    """Sum of ``of_block(matrix, weights)``, an array, over all rows; one array leaves each task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for matrix, weights in blocks(batch, width):
                found = of_block(matrix, weights)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total.reshape(-1)])], ["sums"])

    parts = weighted.mapInArrow(add, f"sums array<{part}>").select(F.posexplode("sums").alias("i", "v"))
    return [r.v for r in parts.groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()]


def fit(distinct: DataFrame, weight: Column, components: int = COMPONENTS) -> Whitening:
    """Main directions of the distinct vectors; ``weight`` counts each, ``F.lit(1)`` for once."""
    weighted = distinct.select("x", weight.cast("long").alias("weight"))
    total, width = weighted.agg(F.sum("weight"), F.max(F.size("x"))).first()
    if not width:
        return Whitening(total or 0, (), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums = added_up(weighted, width, "long", lambda matrix, weights: weights @ matrix)
    mean = np.array(sums) / total

    def products(matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        centred = matrix - mean
        return (centred * weights[:, None]).T @ centred

    covariance = np.array(added_up(weighted, width, "double", products)).reshape(width, width) / total
    variances, directions = np.linalg.eigh((covariance + covariance.T) / 2)
    falling = np.argsort(-variances, kind="stable")[:components]
    return Whitening(total, tuple(sums), directions[:, falling], variances[falling], float(np.trace(covariance)))


def whitened(x: Column, model: Whitening) -> Column:
    """The components of a vector of the fitted space, or zeros along directions without variance."""
    mean = np.array(model.sums) / max(model.total, 1)
    varied = model.variances > 1e-12 * model.whole_variance
    scaled = model.directions * np.where(varied, 1 / np.sqrt(np.where(varied, model.variances, 1)), 0)

    @F.arrow_udf("array<double>")
    def turn(vectors: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([vectors, pa.array(np.ones(len(vectors)))], ["x", "weight"])
        found = [(matrix - mean) @ scaled for matrix, _ in blocks(batch, len(mean))]
        return pa.array([row for part in found for row in part], pa.list_(pa.float64()))

    return turn(x)


def identity_error(distinct: DataFrame, weight: Column, components: int) -> float:
    """The largest difference between the covariance of ``whitened`` and the identity, over directions with variance."""
    if not components:
        return 0.0
    part = [F.col("whitened")[i] for i in range(components)]
    w = weight.cast("double")
    mean = [F.sum(w * x) / F.sum(w) for x in part]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = distinct.agg(*(F.sum(w * part[i] * part[j]) / F.sum(w) - mean[i] * mean[j] for i, j in pairs)).first()
    flat = {i for (i, j), v in zip(pairs, found, strict=True) if i == j and not v}
    return max((abs(v - (i == j)) for (i, j), v in zip(pairs, found, strict=True) if v is not None and not {i, j} & flat), default=0.0)


def whiten(
    vectors: DataFrame, components: int = COMPONENTS, by_copies: bool = False, vec_id: str = "vec_id", vector: str = "embedding"
) -> tuple[DataFrame, Whitening, float]:
    """``vec_id, x, whitened`` for every usable row, with the model and its ``identity_error``.

    ``x`` is the vector in whole numbers, see ``whole_numbers``.  Rows whose vector is null or
    holds a null or non-finite component are left out.  Of vectors of several lengths, the
    missing last components count as 0.  ``by_copies`` weights each distinct vector by its
    number of rows.  Rows that repeat an id are whitened each.  Directions without any variance,
    as with a single distinct vector, give zeros.
    """
    usable = vectors.select(F.col(vec_id).alias("vec_id"), whole_numbers(F.col(vector)).alias("x"))
    rows = stored(usable.where("x IS NOT NULL"), "whole-vectors")
    distinct = stored(distinct_vectors(rows), "distinct-vectors")
    weight = F.col("copies") if by_copies else F.lit(1)
    model = fit(distinct, weight, components)
    once = stored(distinct.withColumn("whitened", whitened(F.col("x"), model)), "whitened-vectors")
    error = identity_error(once, weight, len(model.variances))
    return join_groups(rows, once, ["x"], "copies").select("vec_id", "x", "whitened"), model, error


def squared_deviation(x: Column, model: Whitening) -> Column:
    """The exact sum over dimensions of ``(total * x - sum) ** 2``; null where a bigint can't hold it."""
    total, exact = F.lit(model.total), "decimal(38,0)"
    padded = F.concat(x, F.array_repeat(F.lit(0).cast("long"), F.lit(len(model.sums)) - F.size(x)))
    away = F.zip_with(padded, F.array(*map(F.lit, model.sums)), lambda v, s: (total * v - s).cast("decimal(19,0)"))
    added = F.aggregate(away, F.lit(0).cast(exact), lambda a, d: (a + d * d).cast(exact))
    return added.try_cast("long")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four main components of every embedding, one row each."""
    rows, model, error = whiten(read_table(spark, tables_dir, "embeddings"))
    shares = (model.variances / model.whole_variance if model.whole_variance else model.variances).tolist()
    parts = F.explode(F.arrays_zip(F.sequence(F.lit(1), F.lit(max(len(shares), 1))).alias("component"), "whitened", F.array(*map(F.lit, shares)).alias("explained")))
    return rows.select("vec_id", squared_deviation(F.col("x"), model).alias("deviation"), parts.alias("p")).select(
        "vec_id",
        "p.component",
        F.lit(model.total).cast("long").alias("n"),
        "deviation",
        "p.whitened",
        "p.explained",
        F.lit(error).alias("identity_error"),
    )
