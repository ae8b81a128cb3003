"""Find near copies by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits.  Each bit position gets a non-zero label of
``radius + 1`` bits; table ``v`` keeps the positions whose label has an odd number of
bits in common with ``v``.  Any ``radius`` labels leave some ``v`` with which none of
them has, so two fingerprints that differ in no more than ``radius`` bits agree on
all kept bits of at least one table: no such pair is ever missed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.components import connected_components
from fleetlake.llm.exact_dedup import one_row_each, text_digest
from fleetlake.llm.storage import read_table, stored

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
PIECE_BYTES = 1 << 20
COMPARED_AT_ONCE = 20_000


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a piece of about a megabyte at a time."""
    start = 0
    while start < len(text):
        space = re.compile(rb"[\x20\x09-\x0D]").search(text, start + PIECE_BYTES)
        stop = space.start() if space else len(text)
        yield text[start:stop].split()
        start = stop


def fingerprint(text: str | None, size: int) -> int:
    """Bits set in over half of the hashes of the text's word shingles, repeats included."""
    ones, total, carried = np.zeros(BITS, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for piece in word_lists((text or "").encode("utf-8", "replace").lower()):
        words = carried + piece
        shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
        hashes = np.array([digest(s, HASH_SEED) for s in shingles], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
        carried = words[max(0, len(words) - size + 1) :]
    if not total and carried:
        return digest(b" ".join(carried), HASH_SEED)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of each text as a signed 64-bit integer; 0 for null or no words."""

    @F.arrow_udf("long")
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), size) for t in batch), np.uint64, len(batch))
            yield pa.array(found.view(np.int64))

    return compute(text)


def covering_masks(radius: int) -> list[int]:
    """One signed 64-bit mask per table, 2 ** (radius + 1) - 1 in all."""
    tables = range(1, 2 ** (radius + 1))
    labels = [1 + position % len(tables) for position in range(BITS)]
    masks = [sum(1 << p for p in range(BITS) if (labels[p] & v).bit_count() % 2) for v in tables]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def linked_within(members: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a bucket, one it hangs together with through links of the bucket."""
    root = np.arange(len(members))
    open_ = np.arange(len(members))
    while len(open_):
        frontier, open_ = [open_[0]], open_[1:]
        first = frontier[0]
        while frontier and len(open_):
            differing = (members[open_] ^ members[frontier.pop()]).view(np.uint64)
            near = np.bitwise_count(differing) <= radius
            frontier += open_[near].tolist()
            root[open_[near]] = first
            open_ = open_[~near]
    return members[root]


def links_in_buckets(buckets: DataFrame, radius: int) -> DataFrame:
    """Edges ``a, b`` that connect what is linked inside each bucket's list ``members``."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch["members"]:
                members = row.values.to_numpy()
                root = linked_within(members, radius)
                linked = root != members
                yield pa.RecordBatch.from_arrays([pa.array(members[linked]), pa.array(root[linked])], ["a", "b"])

    return buckets.select("members").mapInArrow(link, "a long, b long")


def links_by_centre(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Edges among fingerprints of crowded buckets, without comparing pairs.

    Two fingerprints within the radius have a point between them that is at most
    ``radius // 2`` bits from one and ``radius - radius // 2`` bits from the other.
    Each fingerprint names all such points; a point named by a near fingerprint
    links everything that names it.  A point is named by a bounded number.
    """
    near, far = radius // 2, radius - radius // 2
    flips = [
        (sum(1 << b for b in bits), n <= near) for n in range(far + 1) for bits in combinations(range(BITS), n)
    ]
    points = fingerprints.sparkSession.createDataFrame(
        [(f - (1 << BITS) if f >> (BITS - 1) else f, close) for f, close in flips], "flip long, close boolean"
    )
    listed = F.broadcast(points.agg(F.collect_list(F.struct("flip", "close")).alias("flips")).withColumn("one", F.lit(1)))
    named = (
        fingerprints.withColumn("one", F.lit(1))
        .join(listed, "one")
        .select("fp", F.explode("flips").alias("p"))
        .select("fp", F.col("fp").bitwiseXOR(F.col("p.flip")).alias("point"), "p.close")
    )
    centres = named.groupBy("point").agg(
        F.min(F.when(F.col("close"), F.col("fp"))).alias("b"), F.collect_list("fp").alias("members")
    )
    return centres.where("b IS NOT NULL AND size(members) > 1").select(F.explode("members").alias("a"), "b").where("a != b")


def with_roots(distinct: DataFrame, radius: int, at_once: int) -> DataFrame:
    """Distinct fingerprints ``fp`` with ``root``, one value for all that hang together over links."""
    masks = F.array(*(F.lit(m) for m in covering_masks(radius)))
    keyed = distinct.select("fp", F.posexplode(masks).alias("table", "mask")).select(
        "fp", "table", F.col("fp").bitwiseAND(F.col("mask")).alias("key")
    )
    sizes = stored(keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1"), "bucket-sizes")
    buckets = (
        keyed.join(sizes.where(F.col("n") <= at_once), ["table", "key"])
        .groupBy("table", "key")
        .agg(F.collect_list("fp").alias("members"))
    )
    edges = links_in_buckets(buckets, radius)
    if not sizes.where(F.col("n") > at_once).isEmpty():
        crowded = keyed.join(sizes.where(F.col("n") > at_once), ["table", "key"], "left_semi").select("fp").distinct()
        edges = edges.unionByName(links_by_centre(crowded, radius))
    roots = connected_components(edges).withColumnRenamed("node", "fp")
    return distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_copies(docs: DataFrame, radius: int = RADIUS, size: int = SHINGLE_WORDS, at_once: int = COMPARED_AT_ONCE) -> DataFrame:
    """``doc_id, fp, component_id`` for each row of ``docs``.

    Fingerprints that differ in ``radius`` bits or fewer are linked, and
    ``component_id`` is the smallest id reachable over links.  Texts without words,
    null ones included, have fingerprint 0 and are linked like any other.  Equal
    fingerprints are compared once.  Buckets of up to ``at_once`` fingerprints are
    compared inside a task; larger ones go through ``links_by_centre``.  Only
    ``doc_id`` and ``text`` are read.
    """
    prints = stored(docs.select("doc_id", fingerprints(F.col("text"), size).alias("fp")), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    grouped = with_roots(distinct, radius, at_once)
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = stored(grouped.join(smallest, "root").select("fp", "component_id"), "components")
    return prints.join(components, "fp").select("doc_id", "fp", "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each component, one with the smallest id, with all its columns; null ids come last."""
    named = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", text_digest(F.col("text")).alias("digest"))
    prints = docs.select(fingerprints(F.col("text")).alias("fp"), named.alias("first"))
    distinct = stored(prints.groupBy("fp").agg(F.min("first").alias("first")), "distinct-fingerprints")
    chosen = with_roots(distinct, RADIUS, COMPARED_AT_ONCE).groupBy("root").agg(F.min("first").alias("first"))
    return one_row_each(docs, chosen.select("first.*"))


def near_copy_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint and component of every document."""
    found = near_copies(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
