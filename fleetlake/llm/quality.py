"""Score text quality by how well it compresses with what good and bad text has in common.

Two zstandard dictionaries are trained, one from good documents and one from bad ones.  A text close to the good ones compresses better with the first.
The difference of the two sizes over their sum becomes a probability by logistic
regression on documents that neither dictionary has seen.  On its own it ranks most pairs of
a good and a bad text rightly; the regression also reads how far a text compresses at all,
which tells repeated junk, and how short it is, which makes the difference less certain.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.language import held_out
from fleetlake.llm.storage import read_table, stored

PASSAGE = 4_096
DICTIONARY_BYTES = 110_000
TRAINING_ROWS = 4_000
LEVEL = 3
THRESHOLD = 0.3
SOFTENING = 20


@dataclass(frozen=True)
class QualityModel:
    """Both dictionaries, and an intercept and weights for ``size_features``."""

    bad: bytes
    good: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0)


def dictionary(texts: list[bytes]) -> bytes:
    """A dictionary trained on all passages of the texts, or the texts themselves where they are too few to train one."""
    try:
        passages = [text[i : i + PASSAGE] for text in texts for i in range(0, len(text), PASSAGE)]
        return zstandard.train_dictionary(DICTIONARY_BYTES, passages).as_bytes()
    except zstandard.ZstdError:
        return b"".join(texts)


@lru_cache(maxsize=4)
def compressor(known: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(known) if known else None
    return zstandard.ZstdCompressor(LEVEL, dict_data=shared, write_checksum=False, write_content_size=False, write_dict_id=False)


def size_features(text: str, model: QualityModel) -> tuple[float, float, float]:
    """Normalised size difference, compressed share of the size, and shortness of a whole text."""
    data = text.encode("utf-8", "replace")
    sizes = []
    for known in (model.bad, model.good):
        pack = compressor(known)
        empty = len(pack.compress(b""))
        sizes.append(sum(len(pack.compress(data[i : i + PASSAGE])) - empty for i in range(0, len(data), PASSAGE)))
    bad, good = sizes
    whole = len(data) + SOFTENING
    return (bad - good) / (bad + good + SOFTENING), (bad + good) / 2 / whole, SOFTENING / whole


def features_of(text: Column, model: QualityModel) -> Column:
    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([size_features(t.as_py() or "", model) for t in batch], pa.list_(pa.float64()))

    return measure(text)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability from 0 to 1 that a text is good; null counts as empty and gets a score too."""
    sizes = features_of(text, model)
    terms = F.zip_with(sizes, F.array(*map(F.lit, model.weights[1:])), lambda x, w: x * w)
    total = F.aggregate(terms, F.lit(float(model.weights[0])), lambda a, b: a + b)
    return 1 / (1 + F.exp(-total))


def fitted(features: np.ndarray, good: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, slightly regularised."""
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-9
    rows = np.column_stack([np.ones(len(features)), (features - mean) / spread])
    found, ridge = np.zeros(rows.shape[1]), 1e-4 * weight.sum() * np.eye(rows.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-rows @ found))
        curve = (rows * (weight * chance * (1 - chance))[:, None]).T @ rows + ridge
        found -= np.linalg.solve(curve, rows.T @ (weight * (chance - good)) + ridge @ found)
    scaled = found[1:] / spread
    return (float(found[0] - scaled @ mean), *map(float, scaled))


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Dictionaries and calibration from ``docs(doc_id, text)`` and ``labels(doc_id, quality)``.

    About ``TRAINING_ROWS`` rows of each label are used, chosen by a hash of the id;
    half of them train the dictionaries, the others calibrate, both with whole texts.  Labels other than 0 and 1 are left out.  Unless both labels occur,
    every text scores 0.5.
    """
    known = labels.where("quality IN (0, 1)").select("doc_id", "quality")
    totals = {r.quality: r.n for r in known.groupBy("quality").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return QualityModel(b"", b"")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("quality") == 1, TRAINING_ROWS / totals[1]).otherwise(TRAINING_ROWS / totals[0])
    chosen = known.where(draw < share)  # about TRAINING_ROWS of each label, small enough to broadcast
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropna()
    sample = stored(sample.withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))), "labelled")
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for row in sorted(sample.where("half = 0").select("quality", "text").collect()):
        texts[row.quality].append(row.text.encode("utf-8", "replace"))
    model = QualityModel(dictionary(texts[0]), dictionary(texts[1]))
    measured = sample.where("half = 1").select("quality", features_of(F.col("text"), model).alias("x")).collect()
    good = np.array([r.quality for r in measured], float)
    if len(set(good)) < 2:
        return model
    weight = np.where(good == 1, totals[1] / good.sum(), totals[0] / (1 - good).sum())
    weight *= len(good) / weight.sum()
    return QualityModel(model.bad, model.good, fitted(np.array([r.x for r in measured]), good, weight))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, from a model that has not seen the held-out fifth."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = learn_quality(docs, labels.where(~held_out(5, 0)))
    scored = docs.select("doc_id", held_out(5, 0).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
