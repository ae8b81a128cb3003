"""Pack token sequences into padded batches with as little padding as possible.

Sequences are grouped by length into buckets, and every sequence of a bucket is
padded to its longest.  Dynamic programming over the histogram of all lengths
chooses the bucket limits with the least padding.  Inside a bucket, sequences form
batches that stay within a token budget.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.storage import number_rows, read_table, stored

BUCKETS = 12
MAX_TOKENS = 4_096
BATCH_TOKENS = 32_768
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(ranks: bytes, pattern: str = WORD_PATTERN) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def ranks_bytes(path: str | None = None) -> bytes:
    """A byte-level BPE rank file, by default the one in the folder ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return f.read()


def count_tokens(text: str, ranks: bytes) -> int:
    """The number of tokens of a whole text.

    The word pattern looks ahead for every character of white space, which no stack holds
    for very long runs of it.  These are encoded as what the pattern makes of them: one
    piece without the last character, which goes with the word that follows.
    """
    total = start = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        total += len(encoding(ranks).encode_ordinary(text[start : run.start()]))
        total += len(encoding(ranks, r"\s+").encode_ordinary(text[run.start() : end]))
        start = end
    return total + len(encoding(ranks).encode_ordinary(text[start:]))


def token_count(text: Column, ranks: bytes) -> Column:
    """How many tokens each whole text has; 0 for null."""

    @F.arrow_udf("int")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([count_tokens(t.as_py() or "", ranks) for t in batch], pa.int32())

    return count(text)


def bucket_limits(histogram: dict[int, int], buckets: int) -> list[int]:
    """The limits, each a length that occurs, that pad the sequences of a histogram least."""
    lengths = np.array(sorted(histogram), np.int64)
    if len(lengths) <= buckets:
        return lengths.tolist()
    rows = np.concatenate([[0], np.cumsum([histogram[n] for n in lengths.tolist()])])
    # Padded size of the first j lengths in the buckets so far; the last one covers lengths i to j.
    size = np.concatenate([[0], lengths * rows[1:]]).astype(float)
    cuts = []
    for _ in range(buckets - 1):
        best, cut = size.copy(), np.zeros(len(size), int)
        for j in range(1, len(size)):
            options = size[:j] + lengths[j - 1] * (rows[j] - rows[:j])
            cut[j] = options.argmin()
            best[j] = options[cut[j]]
        cuts.append(cut)
        size = best
    end, limits = len(lengths), []
    for cut in [*reversed(cuts), np.zeros(len(size), int)]:
        if end:
            limits.append(int(lengths[end - 1]))
            end = cut[end]
    return limits[::-1]


def pack(
    sequences: DataFrame, buckets: int = BUCKETS, max_tokens: int = MAX_TOKENS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """Batches for ``sequences(doc_id, n_tokens)``, one row per sequence or piece of one.

    A sequence over ``max_tokens`` is cut into pieces of that length and a last
    shorter one; ``first_token`` says where each starts.  ``padded_to`` is the limit of
    its bucket, ``batch`` its batch in that bucket and ``slot`` its row there.  A batch has
    ``batch_tokens`` tokens at most with padding.  Sequences without tokens, or whose
    count is null, take a row of length 0.
    """
    tokens = F.coalesce(F.col("n_tokens"), F.lit(0)).cast("long")
    firsts = F.sequence(F.lit(0).cast("long"), F.greatest(tokens - 1, F.lit(0)), F.lit(max_tokens).cast("long"))
    pieces = stored(
        sequences.select("doc_id", tokens.alias("total"), F.explode(firsts).alias("first_token")).select(
            "doc_id", "first_token", F.least(F.col("total") - F.col("first_token"), F.lit(max_tokens)).cast("int").alias("n_tokens")
        ),
        "pieces",
    )
    histogram = {r.n_tokens: r.n for r in pieces.groupBy("n_tokens").agg(F.count("*").alias("n")).collect()}
    limits = F.array(*map(F.lit, bucket_limits(histogram, buckets))) if histogram else F.array(F.lit(0))
    padded = pieces.withColumn("padded_to", F.filter(limits, lambda limit: limit >= F.col("n_tokens"))[0])
    numbered = number_rows(
        padded.withColumn("_piece", F.struct("doc_id", "first_token")), "padded_to", "_piece", sum(histogram.values())
    )
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.greatest("padded_to", F.lit(1))), F.lit(1))
    return numbered.select(
        "doc_id",
        "first_token",
        "n_tokens",
        "padded_to",
        F.floor(F.col("_rank") / per_batch).alias("batch"),
        (F.col("_rank") % per_batch).cast("int").alias("slot"),
    )


def pack_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Batches for the whole texts of ``docs``."""
    return pack(docs.select("doc_id", token_count(F.col("text"), ranks).alias("n_tokens")))


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches for all documents."""
    return pack_texts(read_table(spark, tables_dir, "documents"), ranks_bytes())
