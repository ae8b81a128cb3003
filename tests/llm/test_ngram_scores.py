"""Language-model scores against plain counts."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import ngram_scores
from fleetlake.llm.ngram_scores import build_block, document_scores, learn_ngrams, least_level, level_counts, read_levels, score_texts


def plain_tokens(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "\n"]


def test_a_filter_gives_back_the_levels_it_holds():
    grams = ngram_scores.mixed(np.arange(1, 200_000, dtype=np.uint64))
    block = grams[ngram_scores.block_of(grams) == 3]
    levels = np.arange(len(block)) % 9
    bits = np.zeros((ngram_scores.BLOCKS, ngram_scores.BLOCK_BITS // 8), np.uint8)
    bits[3] = np.frombuffer(build_block(block, levels), np.uint8)
    assert (read_levels(bits.reshape(-1), block) == levels).mean() > 0.99
    assert list(level_counts()[:5]) == [0, 1, 2, 3, 4.5]
    assert least_level({1: 10, 2: 5, 3: 1}, 13) == 2 and least_level({1: 10}, 10) == 1


@pytest.mark.parametrize("common_words", [2, 1 << 20])
def test_base_scores_equal_plain_counts(spark, monkeypatch, common_words):
    monkeypatch.setattr(ngram_scores, "COMMON_WORDS", common_words)
    texts = ["The cat  sat", "the CAT ran\x0boff", None, "", " \n", "É é a", "x " * 50_000, "the cat sat", "unseen words the"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, row string")
    seen = Counter(token for t in texts[:-1] for token in plain_tokens(t))
    total, distinct = sum(seen.values()), len(seen)
    model = learn_ngrams(docs.where(F.col("doc_id") < len(texts) - 1))
    for r in score_texts(docs, model, "doc_id", "row").collect():
        tokens = plain_tokens(texts[r.doc_id])
        base = sum(math.log10((seen[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(seen[t] > 0 for t in tokens), total)
        assert r.base_score == pytest.approx(base) and r.score <= 0 and r.row == "clash"


@pytest.mark.parametrize("room", [1, 30, 1 << 20])
def test_grams_without_room_in_the_filter_keep_their_counts(spark, monkeypatch, room):
    monkeypatch.setattr(ngram_scores, "BITS_PER_ENTRY", ngram_scores.BLOCKS * ngram_scores.BLOCK_BITS // room)
    texts = ["a b c", "a b d", "b c e f", "e f g", "g a c", "a b q c e f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    learned = [plain_tokens(t) for t in texts[:3]]
    words = Counter(token for tokens in learned for token in tokens)
    pairs = Counter(pair for tokens in learned for pair in zip(["\n", *tokens], tokens))
    model = learn_ngrams(docs.where("doc_id < 3"))
    for r in score_texts(docs, model, "doc_id").collect():
        score = 0.0
        tokens = plain_tokens(texts[r.doc_id])
        for before, word in zip(["\n", *tokens], tokens):
            chance = (words[word] + 0.5) / (sum(words.values()) + 0.5 * (len(words) + 1))
            seen = pairs[before, word] if pairs[before, word] >= ngram_scores.LEAST_PAIR else 0
            score += math.log10((seen + ngram_scores.CONTEXT_WEIGHT * chance) / (words[before] + ngram_scores.CONTEXT_WEIGHT))
        assert r.score == pytest.approx(score)


def test_pairs_take_room_for_their_own_levels_only(spark, monkeypatch):
    monkeypatch.setattr(ngram_scores, "BITS_PER_ENTRY", ngram_scores.BLOCKS * ngram_scores.BLOCK_BITS // 62)
    # Five words ten times each and the end take 31 of 62 entries; 24 pairs occur twice.
    text = " ".join("aabacadaebbcbdbeccdceddee" * 2)
    model = learn_ngrams(spark.createDataFrame([(text,)], "text string"))
    assert model.looked_up == () and model.rest.isEmpty()


def test_unknown_grams_taken_for_ones_of_the_table_count_as_unseen(spark):
    docs = spark.createDataFrame([(1, "a b a b"), (2, "a x y b")], "doc_id long, text string")
    model = learn_ngrams(docs.where("doc_id = 1"))
    asking = replace(model, rest_bits=spark.sparkContext.broadcast(np.full_like(model.rest_bits.value, 255)))
    plain, asked = (dict(score_texts(docs, m, "doc_id").select("doc_id", "score").collect()) for m in (model, asking))
    assert asked == pytest.approx(plain)


def test_seen_pairs_raise_the_score_of_unseen_texts(spark, data_dir):
    scores = document_scores(spark, f"{data_dir}/sf0.01").where("held_out")
    row = scores.agg(F.sum("score").alias("model"), F.sum("base_score").alias("words")).first()
    assert row.model > row.words


def test_without_texts_nothing_is_known(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    model = learn_ngrams(empty)
    assert score_texts(empty, model, "doc_id").isEmpty()
    one = score_texts(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), model, "doc_id").first()
    assert (one.n_tokens, one.n_known, one.train_tokens) == (3, 0, 0)
