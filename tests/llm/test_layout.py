"""Shards, packed batches and exact search."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from fleetlake.llm.packing import bucket_limits, count_tokens, encoding, pack, ranks_bytes
from fleetlake.llm.sharding import place, shard_rows
from fleetlake.llm.topk import best_of_lists, exact_kind, partial_scores, reaching_a_share, search


def test_shards_are_level_and_slots_gapless(spark):
    rows = spark.range(1003).select("id", F.lit("x").alias("shard"), F.lit("own").alias("rank"))
    found = shard_rows(rows, "id", 7).collect()
    assert {row["rank"] for row in found} == {"own"}
    slots: dict[int, list[int]] = {}
    for row in found:
        slots.setdefault(row.shard, []).append(row.slot)
    assert sorted(map(len, slots.values())) == [143] * 5 + [144] * 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shard_rows(rows.where("id < 0"), "id", 7).isEmpty()


def test_nulls_and_a_key_of_a_third_of_the_rows(spark):
    rows = spark.range(300).select(F.when(F.col("id") > 100, F.col("id")).alias("key"), "id")
    assert sorted(r["count"] for r in shard_rows(rows, "key", 4).groupBy("shard").count().collect()) == [75] * 4


def test_a_new_shard_moves_few_rows():
    counts = {cell: random.Random(cell).randint(1, 5) for cell in range(0, 65536, 7)}

    def owners(shards: int, slack: float) -> dict:
        return {(cell, i): s for cell, a, b, s, _ in place(counts, shards, slack) for i in range(a, b)}

    for slack, most in ((0.0, 0.12), (0.25, 0.06)):
        before, after = owners(40, slack), owners(41, slack)
        assert len(before) == sum(counts.values())
        assert sum(before[k] != after[k] for k in before) < most * len(before)


def test_bucket_limits_pad_least():
    r = random.Random(3)
    for _ in range(20):
        histogram = {n: r.randint(1, 9) for n in r.sample(range(1, 60), 9)}

        def padded(limits, histogram=histogram):
            return sum(min(x for x in limits if x >= n) * k for n, k in histogram.items())

        best = min(padded([*c, max(histogram)]) for c in itertools.combinations(histogram, 2))
        limits = bucket_limits(histogram, 3)
        assert len(limits) == 3 and padded(limits) == best


def test_batches_hold_every_token_once_within_budget(spark):
    lengths = [0, 1, 5, 5, 5, 9, 10, 11, 25, None, *range(1, 40)]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(lengths)], "doc_id long, n_tokens int")
    found = pack(rows, buckets=3, max_tokens=10, batch_tokens=30).collect()
    covered = {i: sorted((r.first_token, r.n_tokens) for r in found if r.doc_id == i) for i in range(len(lengths))}
    for i, n in enumerate(lengths):
        assert covered[i] == [(a, min(10, (n or 0) - a)) for a in range(0, n or 1, 10)]
    batches = {}
    for r in found:
        assert r.n_tokens <= r.padded_to
        batches.setdefault((r.padded_to, r.batch), []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) and len(s) * limit <= 30 for (limit, _), s in batches.items())
    assert pack(rows.where("false")).isEmpty()


def test_tokens_around_very_long_white_space():
    ranks = ranks_bytes()
    for space in (" ", "\n", " \t\u3000", "\x1c"):
        for text in ("a{}b", "{}7", "a{}", "{}", "x{}'s{}!"):
            short = text.replace("{}", space * 12_000)
            assert count_tokens(short, ranks) == len(encoding(ranks).encode_ordinary(short))
    assert count_tokens("a" + " " * 5_000_000 + "b", ranks) == 5_000_001


def test_search_equals_brute_force_with_ties_and_odd_vectors(spark):
    r = np.random.default_rng(1)
    vectors = [(i, r.normal(size=6).round(1).tolist()) for i in range(120)]
    vectors += [(i, vectors[7][1]) for i in range(120, 160)]
    odd = [(500, None), (550, [1.0, None]), (600, [float("nan")] * 6), (650, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors, *odd], "vec_id long, embedding array<float>").repartition(3)
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(ranked, 1)}
    assert {tuple(x) for x in search(table, F.col("vec_id") % 50 == 0, 5).collect()} == expected
    few = search(table.where("vec_id < 3"), F.col("vec_id") == 0, 5)
    assert sorted(x.vec_id for x in few.collect()) == [1, 2]


def test_repeated_rows_take_one_place_in_the_answer(spark):
    rows = [(0, [1.0]), (0, [1.0]), *((i, [float(10 - i)]) for i in range(1, 8)), (2, [8.0]), (3, [9.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for parts in (1, 4):
        found = search(vectors.repartition(parts), F.col("vec_id") == 0, 5).orderBy("rank").collect()
        assert [(r.rank, r.vec_id) for r in found] == [(1, 3), (2, 1), (3, 2), (4, 4), (5, 5)]


def test_search_adds_up_few_full_scores_and_misses_no_match():
    rng = np.random.default_rng(5)
    queries, rows = (rng.integers(-90, 90, (n, 64)) for n in (40, 5_000))
    kind = exact_kind(queries, rows)
    parts = partial_scores(queries.astype(kind), rows.astype(kind))
    scores = queries @ rows.T
    assert (sum(part.astype(np.int64) for part in parts) == scores).all()
    listed = best_of_lists(parts, np.empty(0), 5)
    for part in parts:
        assert np.take_along_axis(listed, np.argsort(-part, axis=1)[:, :5], axis=1).all()
    cutoffs = np.sort(np.where(listed, scores, scores.min()), axis=1)[:, -5]
    chosen = reaching_a_share(parts, cutoffs, 5)
    assert chosen[scores >= cutoffs[:, None]].all() and chosen.mean() < 0.1


def test_large_components_are_multiplied_exactly():
    for size, kind in ((100, np.float32), (1 << 20, np.float64), (1 << 28, np.int64)):
        rows = np.array([[size, -size, 1], [size - 1, 1, size]])
        assert exact_kind(rows, rows) is kind
        found = sum(part.astype(np.int64) for part in partial_scores(rows.astype(kind), rows.astype(kind)))
        assert (found == rows @ rows.T).all()
