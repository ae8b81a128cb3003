"""The prefix trie against plain dictionaries."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from fleetlake.llm import prefix_trie as trie
from fleetlake.llm import storage
from fleetlake.llm.prefix_trie import DoubleArray, prefix_trie


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """The rows of ``prefix_trie`` from each conversation's ordered turns."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (
            ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(",".join(str(i) for i in ids if len(conversations[i]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    }


def test_a_double_array_holds_exactly_its_sequences():
    r = random.Random(1)
    sequences = [[r.randrange(40) for _ in range(r.randrange(6))] for _ in range(500)]
    packed = DoubleArray(sequences)
    slots = {}
    for sequence in sequences:
        for depth, slot in enumerate(packed.walk(sequence), 1):
            assert slots.setdefault(slot, sequence[:depth]) == sequence[:depth]
    assert len(slots) == len({tuple(s[:d]) for s in sequences for d in range(1, len(s) + 1)})
    with pytest.raises((KeyError, IndexError)):
        list(DoubleArray([[1, 2]]).walk([1, 3]))


@pytest.mark.parametrize("small", [False, True])
def test_nodes_equal_plain_dictionaries(spark, monkeypatch, small):
    """With small limits, the long conversations span many segments, chunks and shards."""
    if small:
        for module, name, value in ((trie, "SEGMENT", 3), (trie, "CHUNK_BITS", 1), (trie, "SHARD_TURNS", 5), (storage, "LARGE_GROUP", 2)):
            monkeypatch.setattr(module, name, value)
    # Chat turns made up for the test.
    r = random.Random(2)
    said = [("user", "hé"), ("user", "yes"), ("assistant", "yes"), ("", ""), ("user", "ok")]
    conversations = {i: [r.choice(said[: 2 + d % 3]) for d in range(r.randrange(7))] for i in range(60)}
    conversations |= {100 + i: said * 5 + [("user", str(i // 2))] * i for i in range(4)}
    conversations |= {200 + i: [said[0]] * i for i in range(12)}  # each goes on where the last one ended
    rows = [(i, 3 * t - 4, role or None, text or None, "clash") for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    r.shuffle(rows)
    rows += [(None, 0, "user", "lost", "clash")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id long")
    assert {tuple(row) for row in prefix_trie(turns, ids).collect()} == plain_trie(conversations)


def test_empty_and_odd_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert prefix_trie(spark.createDataFrame([], schema)).isEmpty()
    # Turns made up for the test: a null turn comes first, repeated rows stay.
    odd = spark.createDataFrame([(1, 0, "user", "b"), (1, None, "user", "a"), (1, 0, "user", "b"), (2, None, "user", "a")], schema)
    expected = plain_trie({1: [("user", "a"), ("user", "b"), ("user", "b")], 2: [("user", "a")]})
    assert {tuple(row) for row in prefix_trie(odd).collect()} == expected
