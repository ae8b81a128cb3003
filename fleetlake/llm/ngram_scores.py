"""Score texts with a word-pair language model held in a log-frequency Bloom filter.

Counts are stored on a logarithmic scale: a word or pair of words at level 5 is entered
five times, as its levels 1 to 5.  A count is read back by asking for level 1, 2, 3, ...
until the filter says no.  Pairs leave out the levels that none of them has.

The filter has a fixed size, so it can be sent to every worker however large the corpus is.
Where not all words and pairs fit, it holds the most frequent ones and the others stay in a table with their exact counts, which is joined with the tokens
that need it.  A second filter tells most of these from tokens that no table knows.
A pair counts if it occurs twice; any other one counts through its second word alone.

Texts are cut into groups of bounded size, and Arrow's spare memory is given back after each
batch, so that a worker needs little memory besides the filters.

Words are runs of characters other than ASCII white space, with A to Z in lower case.
Each text ends with one more token.  Words and pairs are known by 63-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.language import held_out
from fleetlake.llm.pieces import groups_of
from fleetlake.llm.storage import read_table, stored

BLOCKS = 256
BLOCK_BITS = 1 << 20
IN_BLOCK = np.uint64(BLOCK_BITS - 1)
BITS = np.uint8(1) << np.arange(8, dtype=np.uint8)
BITS_PER_ENTRY = 10
PROBES = 6
LEVEL_BASE = 1.5
COMMON_WORDS = 1 << 20
CONTEXT_WEIGHT = 200.0
COUNTED_AT_ONCE = 4_000_000
SCORED_AT_ONCE = 2_000_000
LEAST_PAIR = 2
# Levels that no pair has, as it would have to occur less often; pairs are entered without them.
NO_PAIR_LEVELS = int(np.log(LEAST_PAIR) / np.log(LEVEL_BASE) + 1e-9)
END = np.uint64(0x9E3779B97F4A7C14)
UNSETTLED = ["pair", "word", "before", "n_pair", "n_word"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens, text after text, and the place after each text's end token."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(words).to_numpy())
    coded = words.flatten().dictionary_encode()
    spelled = coded.dictionary.cast(pa.binary()).to_pylist()
    # Hashes of words are even and those of pairs odd.
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in spelled], np.uint64) & ~np.uint64(1)
    index = coded.indices.to_numpy(zero_copy_only=False)
    there = np.array([bool(w) for w in spelled], bool)[index] if len(index) else np.zeros(0, bool)
    last = np.cumsum(np.bincount(text[there], minlength=len(texts)))
    return np.insert(hashes[index[there]], last, END), last + np.arange(1, len(texts) + 1)


def word_pairs(tokens: np.ndarray) -> np.ndarray:
    """The hash of each token with the one before it; the first follows an end."""
    before = np.concatenate([[END], tokens[:-1]]).astype(np.uint64)
    return mixed(before * np.uint64(0x9E3779B97F4A7C15) + tokens) | np.uint64(1)


def signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.astype(np.uint64).view(np.int64)


def level_of(count: Column) -> Column:
    """The level of a count: 1 for 1, and one more for every further factor of ``LEVEL_BASE``."""
    return (F.floor(F.log(count.cast("double")) / float(np.log(LEVEL_BASE)) + 1e-9) + 1).cast("int")


def level_counts() -> np.ndarray:
    """For every level the middle of the counts it stands for; 0 for level 0."""
    edges = np.ceil(LEVEL_BASE ** np.arange(100) - 1e-9)
    return np.concatenate([[0.0], np.maximum((edges[:-1] + edges[1:] - 1) / 2, edges[:-1])])


def bit_places(grams: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """The first bit of a gram's entry for a level and the step to the next ones, inside its block."""
    entry = mixed(grams + np.uint64(level * 0xD1B54A32D192ED03 % (1 << 64)))
    return entry & IN_BLOCK, (entry >> np.uint64(32)) & IN_BLOCK | np.uint64(1)


def block_of(grams: np.ndarray) -> np.ndarray:
    """The block of each gram; sorted grams ask for one block after the other, which is much faster."""
    return (grams >> np.uint64(56)).astype(np.int64) % BLOCKS


def build_block(grams: np.ndarray, levels: np.ndarray) -> bytes:
    """The bits of one block of the filter."""
    bits = np.zeros(BLOCK_BITS, bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        at, step = bit_places(grams[levels >= level], level)
        for i in range(PROBES):
            bits[(at + np.uint64(i) * step) & IN_BLOCK] = True
    return np.packbits(bits, bitorder="little").tobytes()


def found_at(bits: np.ndarray, grams: np.ndarray, asked: np.ndarray, level: int) -> np.ndarray:
    """Those of the places ``asked`` whose gram the filter holds at a level."""
    asked_grams = grams[asked]
    at, step = bit_places(asked_grams, level)
    start = block_of(asked_grams) * (BLOCK_BITS // 8)
    for _ in range(PROBES):
        place = at.view(np.int64)
        # Most grams are gone after the first bits, and places are quicker to take than a mask.
        found = np.flatnonzero(bits[start + (place >> 3)] & BITS[place & 7])
        asked, start, step = asked[found], start[found], step[found]
        at = (at[found] + step) & IN_BLOCK
    return asked


def read_levels(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """The level of every gram, by asking for one level after the other."""
    levels = np.zeros(len(grams), np.int64)
    asked = np.arange(len(grams))
    level = 0
    while len(asked):
        level += 1
        asked = found_at(bits, grams, asked, level)
        levels[asked] = level
    return levels


@dataclass(frozen=True)
class NgramModel:
    """What is sent to workers: the filter, the one that tells which grams ``rest`` may hold, and
    the exact counts of common words.  As tables: exact counts of the other words, and of the words
    and pairs that the filter has no room for; ``looked_up`` names the grams of a token that can be
    among these.  And the number of all training tokens and of distinct ones."""

    bits: Broadcast
    rest_bits: Broadcast
    common: Broadcast
    rare: DataFrame
    rest: DataFrame
    looked_up: tuple[str, ...]
    tokens: int
    distinct: int


def gram_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``gram, n`` for every word and every pair of words that occurs ``LEAST_PAIR`` times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            sizes = pc.binary_length(texts).fill_null(0).to_numpy()
            for start, stop in groups_of(sizes, COUNTED_AT_ONCE):
                tokens, _ = text_tokens(texts[start:stop])
                for grams in (tokens, word_pairs(tokens)):
                    found, n = np.unique(grams, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(signed(found)), pa.array(n)], ["gram", "n"])
            pa.default_memory_pool().release_unused()

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "gram long, n long")
    return counts.groupBy("gram").agg(F.sum("n").alias("n")).where((F.col("gram") % 2 == 0) | (F.col("n") >= LEAST_PAIR))


def least_level(histogram: dict[int, int], entries: int) -> int:
    """The lowest level from which on all grams fit into the given number of entries."""
    used = 0
    for level in sorted(histogram, reverse=True):
        used += level * histogram[level]
        if used > entries:
            return level + 1
    return 1


def filter_bits(grams: DataFrame) -> np.ndarray:
    """The filter that holds every ``gram`` at its ``level``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        grams = block["gram"].to_numpy().view(np.uint64)
        made = build_block(grams, block["level"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(block_of(grams[:1])), pa.array([made])], ["block", "bits"])

    @F.arrow_udf("int")
    def blocks(grams: pa.Array) -> pa.Array:
        return pa.array(block_of(grams.to_numpy().view(np.uint64)), pa.int32())

    # Hashes spread evenly over the blocks, and no block gets more than its share of entries.
    made = grams.select("gram", "level").groupBy(blocks("gram").alias("at")).applyInArrow(build, "block long, bits binary")
    bits = np.zeros((BLOCKS, BLOCK_BITS // 8), np.uint8)
    for row in made.collect():
        bits[row.block] = np.frombuffer(row.bits, np.uint8)
    return bits.reshape(-1)


def learn_ngrams(docs: DataFrame, text: str = "text") -> NgramModel:
    """The model of all texts of ``docs``; null texts count as empty."""
    spark = docs.sparkSession
    is_word = F.col("gram") % 2 == 0
    level = level_of(F.col("n")) - F.when(is_word, 0).otherwise(NO_PAIR_LEVELS)
    counts = stored(gram_counts(docs, text).withColumn("level", level), "ngrams")
    rows = counts.groupBy(is_word.alias("word"), "level").agg(F.count("*").alias("grams"), F.sum("n").alias("n")).collect()
    words, pairs = ({r.level: r.grams for r in rows if r.word == kind} for kind in (True, False))
    entries = BLOCKS * BLOCK_BITS // BITS_PER_ENTRY
    from_word = least_level(words, entries // 2)
    from_pair = least_level(pairs, entries - sum(level * n for level, n in words.items() if level >= from_word))
    in_filter = F.col("level") >= F.when(is_word, from_word).otherwise(from_pair)
    bits = filter_bits(counts.where(in_filter))

    left_words, left_pairs = (sum(n for level, n in grams.items() if level < least) for grams, least in ((words, from_word), (pairs, from_pair)))
    rest = counts.where(~in_filter).select("gram", "n")
    if left_words + left_pairs <= entries:
        rest_bits = filter_bits(rest.withColumn("level", F.lit(1)))
    else:  # too many to tell apart: every gram that isn't found is looked up
        rest_bits = np.full_like(bits, 255)

    from_common = least_level({level: n / level for level, n in words.items()}, COMMON_WORDS)
    known = counts.where(is_word & (F.col("level") >= from_common)).select("gram", "n").toArrow().sort_by("gram")
    common = (known["gram"].to_numpy(), known["n"].to_numpy())
    return NgramModel(
        spark.sparkContext.broadcast(bits),
        spark.sparkContext.broadcast(rest_bits),
        spark.sparkContext.broadcast(common),
        counts.where(is_word & (F.col("level") < from_common)).select("gram", "n"),
        rest,
        ("pair",) * (left_pairs > 0) + ("word", "before") * (left_words > 0),
        sum(r.n for r in rows if r.word),
        sum(words.values()),
    )


def pair_scores(
    tokens: np.ndarray, bits: np.ndarray, rest_bits: np.ndarray, total: int, distinct: int
) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
    """log10 probability of each token after the one before it.

    A pair's count is smoothed with ``CONTEXT_WEIGHT`` times the probability of the word alone.
    Tokens with a count that only the table of the rest may hold get the part that is known without
    it.  Their places follow, and for each its pair, the words to look up and the counts known.
    """
    counts = level_counts()
    words, word = np.unique(tokens, return_inverse=True)
    pairs, first, pair = np.unique(word_pairs(tokens), return_index=True, return_inverse=True)
    second = word[first]
    before = np.where(first > 0, word[first - 1], np.searchsorted(words, END))
    levels = [read_levels(bits, grams) for grams in (words, pairs)]
    in_rest = [np.zeros(len(grams), bool) for grams in (words, pairs)]
    for grams, level, there in zip((words, pairs), levels, in_rest):
        there[found_at(rest_bits, grams, np.flatnonzero(level == 0), 1)] = True
    alone, together = counts[levels[0]], counts[np.where(levels[1] > 0, levels[1] + NO_PAIR_LEVELS, 0)]

    chance = (alone[second] + 0.5) / (total + 0.5 * (distinct + 1))
    seen = np.minimum(together, np.minimum(alone[before], alone[second]))
    smoothed = seen + CONTEXT_WEIGHT * np.minimum(chance, 1.0)
    pair_open, word_open, before_open = in_rest[1], in_rest[0][second], in_rest[0][before]
    unsettled = pair_open | word_open | before_open
    score = np.where(unsettled, 0.0, np.log10(smoothed)) - np.where(before_open, 0.0, np.log10(alone[before] + CONTEXT_WEIGHT))

    at = np.flatnonzero(unsettled[pair])
    of = pair[at]
    known = [
        pa.array(signed(pairs[of])),
        pa.array(signed(words[second[of]]), mask=~word_open[of]),
        pa.array(signed(words[before[of]]), mask=~before_open[of]),
        pa.array(together[of].astype(np.float32), mask=pair_open[of]),
        pa.array(alone[second[of]].astype(np.float32), mask=word_open[of]),
    ]
    return score[pair], at, pa.StructArray.from_arrays(known, UNSETTLED)


def unsettled_scores(unsettled: DataFrame, model: NgramModel) -> DataFrame:
    """``row, unsettled_score``: what the tokens add whose counts may stand in the table of the rest.

    Where ``n_before`` is null, the scores have the part of the word before already.
    """
    rows = unsettled.withColumn("n_before", F.lit(None).cast("long"))
    found = model.rest.select(F.col("gram").alias("_key"), F.col("n").alias("_n"))
    for gram in ("word", "before", "pair"):
        asked = F.col(gram).isNotNull() & F.col(f"n_{gram}").isNull()
        if gram in model.looked_up:
            # A word that needs no look-up goes with its pair, so that no key gathers many rows.
            rows = rows.withColumns({"_key": F.coalesce(gram, "pair"), "_asked": asked}).drop(gram).join(found, "_key", "left")
            count = F.when(F.col("_asked"), F.coalesce("_n", F.lit(0))).otherwise(F.col(f"n_{gram}"))
            rows = rows.withColumn(f"n_{gram}", count).drop("_key", "_asked", "_n")
        else:
            rows = rows.withColumn(f"n_{gram}", F.when(asked, 0).otherwise(F.col(f"n_{gram}"))).drop(gram)
    chance = (F.col("n_word") + 0.5) / (model.tokens + 0.5 * (model.distinct + 1))
    seen = F.least("n_pair", "n_word", "n_before") + CONTEXT_WEIGHT * F.least(chance, F.lit(1.0))
    context = F.coalesce(F.log10(F.col("n_before") + CONTEXT_WEIGHT), F.lit(0.0))
    return rows.groupBy("row").agg(F.sum(F.log10(seen) - context).alias("unsettled_score"))


def score_texts(docs: DataFrame, model: NgramModel, *keep: str, text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row with the scores of its whole text.

    ``score`` is the model's log10 probability, ``base_score`` that of the words alone by their exact
    counts; ``n_tokens`` counts the tokens and ``n_known`` those that training texts hold.  A null
    text counts as empty and has an end token only.  Repeated rows are scored each.
    """
    bits, rest_bits, common, total, distinct = model.bits, model.rest_bits, model.common, model.tokens, model.distinct
    rows = docs.select(F.struct(*keep).alias("kept"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    looked_up = "array<struct<pair: long, word: long, before: long, n_pair: float, n_word: float>>"

    @F.arrow_udf(f"struct<n_tokens: long, n_known: long, known: double, score: double, others: array<long>, unsettled: {looked_up}>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ["n_tokens", "n_known", "known", "score", "others", "unsettled"]
        grams, times = common.value
        for texts in batches:
            parts = []
            sizes = pc.binary_length(texts).fill_null(0).to_numpy()
            for start, stop in groups_of(sizes, SCORED_AT_ONCE):
                tokens, ends = text_tokens(texts[start:stop])
                edges = np.concatenate([[0], ends])
                n = np.zeros(len(tokens))
                if len(grams):
                    at = np.minimum(np.searchsorted(grams, signed(tokens)), len(grams) - 1)
                    n = np.where(grams[at] == signed(tokens), times[at], 0)
                scores, places, unsettled = pair_scores(tokens, bits.value, rest_bits.value, total, distinct)
                sums = [np.add.reduceat(x, edges[:-1]) for x in (n > 0, np.where(n > 0, np.log10(n + 0.5), 0.0), scores)]
                others = pa.ListArray.from_arrays(pa.array(np.searchsorted(np.flatnonzero(n == 0), edges), pa.int32()), pa.array(signed(tokens)[n == 0]))
                unsettled = pa.ListArray.from_arrays(pa.array(np.searchsorted(places, edges), pa.int32()), unsettled)
                columns = [pa.array(np.diff(edges)), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), others, unsettled]
                parts.append(pa.StructArray.from_arrays(columns, names))
            yield pa.concat_arrays(parts) if parts else pa.array([], measured)
            pa.default_memory_pool().release_unused()

    sums = [("n_tokens", pa.int64()), ("n_known", pa.int64()), ("known", pa.float64()), ("score", pa.float64())]
    counts = pa.struct([(name, pa.float32() if name.startswith("n_") else pa.int64()) for name in UNSETTLED])
    measured = pa.struct([*sums, ("others", pa.list_(pa.int64())), ("unsettled", pa.list_(counts))])

    scored = stored(rows.select("row", "kept", measure("text").alias("m")).select("row", "kept", "m.*"), "scored-texts")
    # Words outside the common ones are few in number and joined with their exact counts.
    others = scored.select("row", F.explode("others").alias("gram")).join(model.rare, "gram", "left")
    counted = others.groupBy("row").agg(F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"))
    settled = unsettled_scores(scored.select("row", F.inline("unsettled")), model)
    size = float(np.log10(total + 0.5 * (distinct + 1)))
    base = F.col("known") + F.coalesce("rest", F.lit(0.0)) - F.col("n_tokens") * size
    return scored.join(counted, "row", "left").join(settled, "row", "left").select(
        "kept.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("score") + F.coalesce("unsettled_score", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under a model that has not seen the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", held_out(5, 1).alias("held_out"))
    return score_texts(docs, learn_ngrams(docs.where("NOT held_out")), "doc_id", "held_out")
