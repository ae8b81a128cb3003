"""Exact and near copies against brute force."""

from __future__ import annotations

import itertools
import re

import xxhash

from fleetlake.llm.components import connected_components
from fleetlake.llm.exact_dedup import DigestIndex, deduplicate, mark_copies, new_index
from fleetlake.llm.simhash import covering_masks, drop_near_copies, fingerprint, near_copies


def test_largest_id_of_equal_texts_stays(spark):
    rows = [(1, "A b"), (7, "a B"), (3, None), (4, ""), (5, "É"), (6, "é"), (8, "x" * 100_000)]
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, digest string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_copies(docs, new_index(spark)).collect()}
    assert found == {
        1: (7, 2, False), 7: (7, 2, True), 3: (4, 2, False), 4: (4, 2, True),
        5: (5, 1, True), 6: (6, 1, True), 8: (8, 1, True),
    }


def test_a_reopened_index_rejects_earlier_texts(spark, scratch_dir):
    first = spark.createDataFrame([(5, "old"), (6, "other")], "doc_id long, text string")
    later = spark.createDataFrame([(9, "OLD"), (10, "new"), (11, "new")], "doc_id long, text string")
    path = f"{scratch_dir}/index"
    assert deduplicate(first, DigestIndex(spark, path, 4)).count() == 2
    marked = {r.doc_id: (r.keep_id, r.kept) for r in mark_copies(later, DigestIndex(spark, path, 4)).collect()}
    assert marked == {9: (5, False), 10: (11, False), 11: (11, True)}
    assert DigestIndex(spark, path, 4).rows().count() == 3


def test_a_repeated_batch_gets_the_same_answer(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "one"), (2, "two"), (3, "TWO")], "doc_id long, text string")
    index = DigestIndex(spark, f"{scratch_dir}/index", 4)
    first = {r.doc_id for r in deduplicate(docs.where("doc_id = 1"), index, "monday").collect()}
    for _ in range(2):  # the first try stopped before its result was stored
        assert first == {1} and {r.doc_id for r in deduplicate(docs, index, "tuesday").collect()} == {3}
    assert index.rows().count() == 2
    assert deduplicate(docs, index, "wednesday").isEmpty()


def test_new_digests_join_the_index_without_shuffling_it(spark):
    index = new_index(spark)
    groups = spark.createDataFrame([(bytearray(b"a"), 1)], "digest binary, keep_id long")
    plan = groups.hint("merge").join(index.rows(), "digest", "left_anti")._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan") :]
    assert "SortMergeJoin" in physical and physical.count("Exchange") == 1


def test_empty_tables_have_no_copies(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert mark_copies(empty, new_index(spark)).isEmpty()
    assert near_copies(empty).isEmpty()


def test_masks_cover_every_pair_within_the_radius():
    masks = [m & (1 << 64) - 1 for m in covering_masks(3)]
    for bits in itertools.chain(*(itertools.combinations(range(64), n) for n in (1, 2, 3))):
        differing = sum(1 << b for b in bits)
        assert any(not mask & differing for mask in masks)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_of_odd_and_long_texts():
    long = " ".join(f"Word{i % 70_001}" for i in range(300_000))
    for text in (None, "", " \n", "One", "two WORDS", "a b c d\x0be f É", long):
        assert fingerprint(text, 3) == plain_fingerprint(text)


def test_components_equal_brute_force(spark):
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(base[:i] + ["changed"] + base[i:]) for i in range(0, 120, 3)] + [None, "", "alone", "a b", "a b"]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    prints = {100 + i: plain_fingerprint(t) for i, t in enumerate(texts)}
    expected = {}
    for doc in sorted(prints):
        if doc not in expected:
            reached = [doc]
            for at in reached:
                reached += [d for d in prints if d not in reached and (prints[d] ^ prints[at]).bit_count() <= 3]
            expected |= dict.fromkeys(reached, doc)
    for at_once in (1, 20_000):
        found = {r.doc_id: r.component_id for r in near_copies(docs, at_once=at_once).collect()}
        assert found == expected


def test_components_of_paths_stars_and_rings(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(9, i) for i in range(10, 40)] + [(1, 2), (2, 3), (3, 1), (5, 5)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == 61 + 31 + 3
    assert all(r.root == (100 if r.node >= 100 else 9 if r.node >= 9 else 1) for r in found)


def test_one_row_of_each_text_stays_whatever_the_ids(spark, scratch_dir):
    rows = [(1, "twice"), (1, "twice"), (2, "copied"), (2, "own text"), (3, "copied"), (None, "copied"), (None, "lost id"), (None, "lost id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = f"{scratch_dir}/index"
    expected = [(1, "twice"), (2, "own text"), (3, "copied"), (None, "lost id")]
    assert sorted(map(tuple, deduplicate(docs, DigestIndex(spark, path, 4)).collect()), key=str) == sorted(expected, key=str)
    assert deduplicate(docs, DigestIndex(spark, path, 4)).isEmpty()
    assert mark_copies(docs, new_index(spark)).where("kept").count() == 4
    expected[2] = (2, "copied")
    assert sorted(map(tuple, drop_near_copies(docs).collect()), key=str) == sorted(expected, key=str)
