"""Exact top-k search by inner product with a three-phase uniform threshold.

The components of the vectors are cut into slices; each slice gives a list of
partial scores.  Phase 1 takes the best entries of every list and adds up their
full scores: the k-th best of these is a safe cutoff, as at least k rows reach it.
Phase 2 sends each query its cutoff and collects the rows that reach an equal
share of it in some slice; a row below its share in all slices can't reach the
cutoff.  Phase 3 adds up the scores of what remains and ranks them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.storage import read_table, stored

SLICES = 2
QUERIES_AT_ONCE = 128
NO_CUTOFF = -(1 << 63)


def whole_numbers(vector: Column) -> Column:
    """``floor(256 * x)`` of every component; null if the vector or a component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(256) * x.cast("double"))))


def packed(rows: DataFrame) -> DataFrame:
    """Rows ``id, vector, cutoff`` packed into blocks, one per Arrow batch."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = batch["vector"]
                sizes = pa.compute.list_value_length(vectors).to_numpy()
                matrix = np.zeros((len(sizes), max(1, sizes.max())), np.int64)
                matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
                cells = [batch["id"].to_numpy(), batch["cutoff"].to_numpy(), matrix]
                yield pa.RecordBatch.from_pydict(
                    {name: [x.tobytes()] for name, x in zip(("ids", "cutoffs", "matrix"), cells, strict=True)}
                )

    return rows.mapInArrow(pack, "ids binary, cutoffs binary, matrix binary")


def exact_kind(queries: np.ndarray, rows: np.ndarray) -> type:
    """The fastest number type that holds every sum of products exactly."""
    largest = [max(int(x.max()), -int(x.min())) for x in (queries, rows)]
    limit = largest[0] * largest[1] * min(queries.shape[1], rows.shape[1])
    return np.float32 if limit < 1 << 24 else np.float64 if limit < 1 << 53 else np.int64


def partial_scores(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """A table of queries x rows with the scores of each slice."""
    cuts = np.linspace(0, min(queries.shape[1], rows.shape[1]), SLICES + 1).astype(int)
    return [queries[:, a:b] @ rows[:, a:b].T for a, b in zip(cuts, cuts[1:], strict=False)]


def best_of_lists(parts: list[np.ndarray], cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Phase 1: at least the k best entries of every slice's list.

    Each list is cut into stretches; k entries or more reach the k-th highest of their maxima.
    """
    size = parts[0].shape[1]
    stretches = np.arange(0, size, max(1, size // (8 * k)))
    place = max(0, len(stretches) - k)
    chosen = np.zeros(parts[0].shape, bool)
    for part in parts:
        maxima = np.maximum.reduceat(part, stretches, axis=1)
        chosen |= part >= np.partition(maxima, place, axis=1)[:, place, None]
    return chosen


def reaching_a_share(parts: list[np.ndarray], cutoffs: np.ndarray, k: int) -> np.ndarray:
    """Phase 2: entries that reach an equal share of the cutoff in some slice's list."""
    shares = (cutoffs // len(parts)).astype(parts[0].dtype)[:, None]
    return np.logical_or.reduce([part >= shares for part in parts])


def best_entries(queries: DataFrame, rows: DataFrame, k: int, choose: Callable) -> DataFrame:
    """``query_id, vec_id, score``: the k best ids among each block's chosen rows per query, smaller ids first among equals.

    Full scores are added up for chosen rows alone.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                q_ids, q_cutoffs, q_matrix, ids, matrix = (
                    np.frombuffer(batch[c][pair].as_buffer(), np.int64) for c in ("q_ids", "q_cutoffs", "q_matrix", "ids", "matrix")
                )
                order = np.argsort(ids, kind="stable")
                ids, matrix, q_matrix = ids[order], matrix.reshape(len(ids), -1)[order], q_matrix.reshape(len(q_ids), -1)
                kind = exact_kind(q_matrix, matrix)
                matrix, q_matrix = matrix.astype(kind), q_matrix.astype(kind)
                item = np.searchsorted(ids, ids)  # the same for rows that share an id
                for start in range(0, len(q_ids), QUERIES_AT_ONCE):
                    asked, cutoffs = (x[start : start + QUERIES_AT_ONCE] for x in (q_ids, q_cutoffs))
                    parts = partial_scores(q_matrix[start : start + QUERIES_AT_ONCE], matrix)
                    own = np.searchsorted(ids, asked), np.searchsorted(ids, asked, "right")
                    for i in np.flatnonzero(own[0] < own[1]):
                        for part in parts:
                            part[i, own[0][i] : own[1][i]] = NO_CUTOFF // (2 * SLICES)
                    at, row = np.divmod(np.flatnonzero(choose(parts, cutoffs, k)), len(ids))
                    score = sum(part[at, row].astype(np.int64) for part in parts)
                    kept = (score >= cutoffs[at]) & (ids[row] != asked[at])
                    at, row, score = at[kept], row[kept], score[kept]
                    ranked = np.lexsort((row, -score, at))
                    at, row, score = at[ranked], row[ranked], score[ranked]
                    firsts = np.sort(np.unique(at * len(ids) + item[row], return_index=True)[1])
                    at, row, score = at[firsts], row[firsts], score[firsts]
                    place = np.arange(len(at)) - np.searchsorted(at, at)
                    kept = place < k
                    columns = [asked[at[kept]], ids[row[kept]], score[kept]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    named = packed(queries).select(*(F.col(c).alias(f"q_{c}") for c in ("ids", "cutoffs", "matrix")))
    # Blocks of the query set meet blocks of all rows; no pair of single rows is made.
    found = packed(rows).crossJoin(named).mapInArrow(search, "query_id long, vec_id long, score long")
    return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))


def search(vectors: DataFrame, queries: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the k highest inner products of each query with all other rows.

    ``queries`` tells which rows are queries.  Vectors are compared in whole numbers,
    see ``whole_numbers``; those that are null or hold a null or non-finite component
    and rows without an id take no part.  Missing last components count as 0.  Ties
    go to the smaller id.  A query with fewer than k others gets them all.  Rows that share
    an id are one item, whether as query or as match: it is listed once, with the highest
    product of any of its vectors.
    """
    usable = vectors.withColumn("_query", queries).select(
        F.col(vec_id).cast("long").alias("id"),
        whole_numbers(F.col(vector)).alias("vector"),
        F.lit(NO_CUTOFF).alias("cutoff"),
        "_query",
    )
    usable = stored(usable.dropna(subset=["id", "vector"]), "vectors")
    rows, asked = usable.drop("_query"), usable.where("_query").drop("_query")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    first = best_entries(asked, rows, k, best_of_lists).withColumn("rank", F.row_number().over(ranked))
    cutoffs = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("found"))
    informed = asked.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce("found", "cutoff")).drop("found")
    found = best_entries(stored(informed, "queries"), rows, k, reaching_a_share)
    return (
        found.withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return search(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
