"""The trie of all conversation prefixes: which beginnings are shared, and how much they hold.

Each distinct sequence of first turns is a node.  Conversations are cut into segments of
bounded length, and segments that start alike are brought together in sorted shards.  Every
shard is packed into a double-array trie over dense turn ids: ``BASE`` plus a turn's id is
the slot of the next node, and ``CHECK`` tells that it belongs to the node before.  Walking
the segments through the arrays counts what each node holds in its shard.  Upper nodes occur
in many shards, so a last aggregation adds up equal nodes.

A node is known across shards by its depth and the sum of the hashes of its turns, each
hashed with its place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.pieces import groups_of
from fleetlake.llm.storage import join_groups, stored

SEGMENT = 256
SHARD_TURNS = 50_000
CHUNK_BITS = 10
NODE = ["depth", "a", "b"]
NODE_SCHEMA = (
    "depth long, a long, b long, parent_a long, parent_b long, size long, "
    "n_convs long, conv_id long, longest struct<turns: long, other: long>, ends array<long>"
)
TRIES = 64


def totals_before(rows: DataFrame, group: str, chunk: Column, order: list, **values: Column) -> DataFrame:
    """Add, for each name, the total of its value over the rows of the group that come before.

    ``chunk`` must not fall along the order.  Each chunk is added up on its own, and chunk totals
    tell where it starts, so a group with most of all rows is spread over many tasks.
    """
    cut = rows.withColumns({"_chunk": chunk, **{f"_{name}": value for name, value in values.items()}})
    inside = Window.partitionBy(group, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    sums = cut.groupBy(group, "_chunk").agg(*(F.sum(f"_{name}").alias(f"_{name}") for name in values))
    starts = sums.select(group, "_chunk", *(F.coalesce(F.sum(f"_{name}").over(earlier), zero).alias(f"_before_{name}") for name in values))
    within = cut.withColumns({name: F.coalesce(F.sum(f"_{name}").over(inside), zero) for name in values})
    return within.join(starts, [group, "_chunk"]).select(
        *rows.columns, *((F.col(name) + F.col(f"_before_{name}")).alias(name) for name in values)
    )


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: every turn with its place in its conversation, from 0.

    Turns come in order of ``turn``, null first; equal ones by role and text.  Null roles and
    texts become empty.  Rows without a ``conv_id`` are left out.
    """
    empty = F.lit("")
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
    )
    chunk = F.coalesce(F.shiftright("turn", CHUNK_BITS), F.lit(-(1 << 62)))
    order = [F.asc_nulls_first("turn"), "role", "text"]
    return totals_before(rows, "conv_id", chunk, order, place=F.lit(1)).select("conv_id", "place", "role", "text")


def wrapped(total: Column) -> Column:
    """A decimal sum of longs as the long that 64-bit addition gives."""
    half, whole = (F.lit(str(1 << n)).cast("decimal(38,0)") for n in (63, 64))
    return (F.pmod(total + half, whole) - half).cast("long")


def segments(numbered: DataFrame, conversations: DataFrame) -> DataFrame:
    """Conversations cut into up to ``SEGMENT`` turns: where each segment starts and its turns.

    Every id of ``conversations`` has a first segment, which may be empty.
    """
    turns = numbered.select(
        "conv_id",
        F.col("place").alias("place"),
        F.xxhash64("place", "role", "text").alias("a"),
        F.xxhash64("text", "role", "place").alias("b"),
        F.octet_length("text").cast("long").alias("size"),
    )
    cut = turns.groupBy("conv_id", F.floor(F.col("place") / SEGMENT).alias("segment")).agg(
        F.sort_array(F.collect_list(F.struct("place", "a", "b", "size"))).alias("turns"),
        *(F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in "ab"),
    )
    first = conversations.select(F.col("conv_id").cast("long"), F.lit(0).cast("long").alias("segment")).dropna().distinct()
    cut = cut.join(first, ["conv_id", "segment"], "full_outer")
    conversation = Window.partitionBy("conv_id")
    before = conversation.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("decimal(38,0)")
    return cut.select(
        "conv_id",
        (F.col("segment") * SEGMENT).alias("depth"),
        *(wrapped(F.coalesce(F.sum(c).over(before), none)).alias(c) for c in "ab"),
        F.coalesce("turns", F.array().cast("array<struct<place: long, a: long, b: long, size: long>>")).alias("turns"),
        F.sum(F.coalesce(F.size("turns"), F.lit(0))).over(conversation).cast("long").alias("length"),
    )


class DoubleArray:
    """A trie over sequences of dense ids, packed into the arrays ``base`` and ``check``."""

    def __init__(self, sequences: list[list[int]]):
        self.base, self.check = [0], [0]
        self.free = 1
        waiting = [(0, sequences, 0)]
        while waiting:
            node, inside, depth = waiting.pop()
            following: dict[int, list[list[int]]] = {}
            for sequence in inside:
                if len(sequence) > depth:
                    following.setdefault(sequence[depth], []).append(sequence)
            if following:
                self.base[node] = self.room(sorted(following))
                for symbol in following:
                    self.check[self.base[node] + symbol] = node
                waiting += [(self.base[node] + symbol, rest, depth + 1) for symbol, rest in following.items()]

    def room(self, symbols: list[int]) -> int:
        """A base from which all symbols lead to free slots."""
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1
        slot = self.free
        for _ in range(TRIES):
            if all(slot - symbols[0] + s >= len(self.check) or self.check[slot - symbols[0] + s] < 0 for s in symbols):
                break
            slot += 1
        else:
            slot = len(self.check)
        more = slot - symbols[0] + symbols[-1] + 1 - len(self.check)
        self.base += [0] * more
        self.check += [-1] * more
        return slot - symbols[0]

    def walk(self, sequence: list[int]) -> Iterator[int]:
        """The slots of the nodes along a sequence."""
        node = 0
        for symbol in sequence:
            following = self.base[node] + symbol
            if self.check[following] != node:
                raise KeyError(symbol)
            node = following
            yield node


def add_longs(x: int, y: int) -> int:
    return (x + y + (1 << 63)) % (1 << 64) - (1 << 63)


def shard_nodes(rows: list[dict]) -> list[dict]:
    """The nodes that the segments of a shard reach, from a double-array trie of them."""
    ids: dict[tuple, int] = {}
    paths = []
    for row in rows:
        start = ("start", row["depth"], row["a"], row["b"])
        steps = [start, *((t["a"], t["b"]) for t in row["turns"])]
        paths.append([ids.setdefault(step, len(ids)) for step in steps])
    trie = DoubleArray(paths)
    nodes: dict[int, dict] = {}
    for row, path in zip(rows, paths, strict=True):
        member = {"turns": row["length"], "other": -row["conv_id"]}
        depth, a, b = row["depth"], row["a"], row["b"]
        above, size = (None, None), 0
        for place, slot in enumerate(trie.walk(path)):
            if place:
                turn = row["turns"][place - 1]
                above, size, depth = (a, b), turn["size"], depth + 1
                a, b = add_longs(a, turn["a"]), add_longs(b, turn["b"])
            elif depth:
                continue  # this node ends the segment before and is counted there
            node = nodes.get(slot)
            if node is None:
                node = nodes[slot] = {
                    "depth": depth, "a": a, "b": b, "parent_a": above[0], "parent_b": above[1], "size": size,
                    "n_convs": 0, "conv_id": row["conv_id"], "longest": member, "ends": [],
                }
            node["n_convs"] += 1
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            node["longest"] = max(node["longest"], member, key=lambda m: (m["turns"], m["other"]))
            if depth == row["length"]:
                node["ends"].append(row["conv_id"])
    return list(nodes.values())


def found_nodes(cut: DataFrame) -> DataFrame:
    """Nodes of all shards, so upper ones several times.

    Sorted order brings segments with the same beginning together, and the conversation as
    last key lets a shard end amid equal ones.
    """
    order = ["depth", "a", "b", "turns", "conv_id"]
    sharded = cut.repartitionByRange(*order).sortWithinPartitions(*order)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch["turns"]).to_numpy() + 1
            for start, stop in groups_of(sizes, SHARD_TURNS):
                yield pa.RecordBatch.from_pylist(shard_nodes(batch.slice(start, stop - start).to_pylist()), SHARD_TYPE)

    return sharded.mapInArrow(pack, NODE_SCHEMA)


SHARD_TYPE = pa.schema(
    [(name, pa.int64()) for name in ("depth", "a", "b", "parent_a", "parent_b", "size", "n_convs", "conv_id")]
    + [("longest", pa.struct([("turns", pa.int64()), ("other", pa.int64())])), ("ends", pa.list_(pa.int64()))]
)


def ends_digests(found: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined in ranges first; a task then reads a node's ranges one after the other.
    """
    each = found.select(*NODE, F.explode("ends").alias("id"))
    ranges = each.groupBy(*NODE, F.shiftright("id", CHUNK_BITS).alias("range")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("id")), lambda i: i.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                at = tuple(row[c] for c in NODE)
                if at == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = at, hashlib.sha256()
                state.update(row["ids"].encode())
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], d, strict=True)) for d in done], DIGEST_TYPE)
        if node is not None:
            yield pa.RecordBatch.from_pylist([dict(zip([*NODE, "ends_sha256"], (*node, state.hexdigest()), strict=True))], DIGEST_TYPE)

    together = ranges.repartition(*NODE).sortWithinPartitions(*NODE, "range")
    return together.mapInArrow(digest, "depth long, a long, b long, ends_sha256 string")


DIGEST_TYPE = pa.schema([(name, pa.int64()) for name in NODE] + [("ends_sha256", pa.string())])


def subtree_totals(nodes: DataFrame) -> DataFrame:
    """Add ``n_leaves`` and ``saved_tokens``: totals of ``leaf`` and ``saved`` over each node's subtree.

    Nodes with the same longest conversation form a chain down to its end.  A chain's totals are
    handed to the node it hangs from, and on from chain to chain up to the root, and are
    then added up along each chain from below.
    """
    amounts = ("leaf", "saved")
    own = nodes.select(F.col("longest").alias("chain"), "depth", *amounts)
    chains = stored(
        nodes.groupBy(F.col("longest").alias("chain")).agg(
            F.min_by("above", "depth").alias("above"), (F.min("depth") - 1).alias("depth"), *(F.sum(c).alias(c) for c in amounts)
        ).where("above IS NOT NULL"),
        "chains",
    )
    handed = stored(chains.groupBy(F.col("above").alias("chain"), "depth").agg(*(F.sum(c).alias(c) for c in amounts)), "handed-up")
    while not handed.isEmpty():
        own = own.unionByName(handed)
        upwards = handed.groupBy("chain").agg(*(F.sum(c).alias(c) for c in amounts)).join(chains.drop(*amounts), "chain")
        handed = stored(upwards.groupBy(F.col("above").alias("chain"), "depth").agg(*(F.sum(c).alias(c) for c in amounts)), "handed-up")
    at = own.groupBy("chain", "depth").agg(*(F.sum(c).alias(c) for c in amounts))
    below = totals_before(at, "chain", -F.shiftright("depth", CHUNK_BITS), [F.desc("depth")], leaves=F.col("leaf"), tokens=F.col("saved"))
    totals = below.select(
        F.col("chain").alias("longest"), "depth", (F.col("leaf") + F.col("leaves")).alias("n_leaves"), (F.col("saved") + F.col("tokens")).alias("saved_tokens")
    )
    return nodes.join(totals, ["longest", "depth"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that starts with the node's turns, ``depth`` their
    number, ``parent_conv_id`` the parent's ``conv_id`` (null for the root), ``n_convs`` the number
    of conversations, ``n_children`` that of child nodes, ``n_leaves`` the childless nodes in its
    subtree, itself included, and ``saved_tokens`` how many bytes of text the subtree holds once
    instead of once for each conversation.  ``ends_sha256`` is a digest of the conversations that
    end at the node, see ``ends_digests``.

    ``conversations(conv_id)`` may name conversations without any turn; they end at the root.  Null
    roles and texts count as empty, turns without a conversation are left out, and repeated turns
    stay.  Without any conversation there is no node.
    """
    numbered = numbered_turns(turns)
    known = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    found = stored(found_nodes(stored(segments(numbered, known), "segments")), "shard-nodes")
    merged = found.groupBy(*NODE).agg(
        *(F.first(c).alias(c) for c in ("parent_a", "parent_b", "size")),
        F.sum("n_convs").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.max("longest").alias("longest"),
    )
    merged = stored(merged, "nodes")
    parent = [(F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")]
    children = merged.where("depth > 0").groupBy(*parent).agg(F.count("*").alias("n_children"))
    nodes = stored(merged.join(children, NODE, "left").fillna(0, ["n_children"]), "counted-nodes")
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"), F.col("longest").alias("above"), F.col("n_children").alias("siblings"),
    )
    below = join_groups(nodes.where("depth > 0"), stored(parents, "parents"), ["depth", "parent_a", "parent_b"], "siblings")
    linked = below.drop("siblings").unionByName(nodes.where("depth = 0"), allowMissingColumns=True).withColumns(
        {"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("size")}
    )
    whole = subtree_totals(stored(linked, "linked-nodes")).join(ends_digests(found), NODE, "left")
    return whole.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
