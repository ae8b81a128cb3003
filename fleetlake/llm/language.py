"""Identify the languages of a text, also where it switches between them.

Each word gets a score per language from its character trigrams.  The scripts a
language is written in rule it out for words of other scripts.  Viterbi decoding
then labels the words so that a switch of language must outweigh a penalty, which
gives spans of one language each.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.pieces import groups_of
from fleetlake.llm.storage import read_table

# First code points of the Unicode blocks of each script, in order.
SCRIPT_STARTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0780, "thaana"), (0x0900, "devanagari"),
    (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "oriya"),
    (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"),
    (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"),
    (0x1780, "khmer"), (0x1800, "mongolian"), (0x1D00, "latin"), (0x1F00, "greek"),
    (0x2000, "latin"), (0x2E80, "han"), (0x3040, "kana"), (0x3100, "han"), (0x3130, "hangul"), (0x31A0, "han"),
    (0xAC00, "hangul"), (0xD7B0, "latin"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"),
    (0xFB50, "arabic"), (0xFF00, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, "latin"), (0x20000, "han"),
]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})
STARTS = np.array([first for first, _ in SCRIPT_STARTS])
SCRIPT_IDS = np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS])

TABLE_SIZE = 1 << 16
SWITCH_PENALTY = 8.0
WORD_LIMIT = 6.0
TRAINING_ROWS = 1_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Trigram scores (TABLE_SIZE x languages) and the scripts each language uses."""

    languages: tuple[str, ...]
    scores: bytes
    scripts: bytes


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a mark on one, else 0."""
    kinds = {"L": 2, "M": 1}
    return np.array([kinds.get(unicodedata.category(chr(p))[0], 0) for p in range(0x110000)], np.int8)


def trigram_slots(before: np.ndarray, at: np.ndarray, after: np.ndarray) -> np.ndarray:
    mixed = before * np.uint32(0x9E3779B1) + at * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)
    return (mixed ^ (mixed >> np.uint32(15))) % np.uint32(TABLE_SIZE)


class Words:
    """The words of a text: where they start and end, their trigrams and scripts.

    A word ends where the script changes.  Marks belong to the letter before them.
    """

    def __init__(self, text: str):
        lowered = text.lower()
        if len(lowered) != len(text):  # a few capitals have lower-case forms of two characters
            lowered = "".join(c.lower()[0] for c in text)
        points = np.frombuffer((" " + lowered + " ").encode("utf-32-le", "replace"), np.uint32)
        kinds = letters()[points]
        if (kinds == 1).any():
            inside = kinds[np.maximum.accumulate(np.where(kinds != 1, np.arange(len(kinds)), 0))] == 2
        else:
            inside = kinds == 2
        points = np.where(inside, points, np.uint32(32))
        edges = np.diff(inside.astype(np.int8))
        self.starts, self.ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
        if points.max() >= STARTS[1]:
            found = np.flatnonzero(inside & (kinds == 2))
            scripts = SCRIPT_IDS[np.searchsorted(STARTS, points[found], "right") - 1]
            turns = found[1:][scripts[1:] != scripts[:-1]]
            turns = turns[inside[turns - 1]]
            self.starts, self.ends = (np.sort(np.concatenate([x, turns])) for x in (self.starts, self.ends))
        at = np.flatnonzero(inside)
        self.slots = trigram_slots(points[at - 1], points[at], points[at + 1])
        self.first = np.concatenate([[0], np.cumsum(self.ends - self.starts)])[:-1]
        self.scripts = SCRIPT_IDS[np.searchsorted(STARTS, points[self.starts], "right") - 1]


def word_scores(words: Words, scores: np.ndarray, scripts: np.ndarray) -> np.ndarray:
    """A score per word and language, relative to the word's best language.

    Languages not written in the word's script are ruled out, unless all would be.
    """
    found = np.add.reduceat(scores[words.slots], words.first, axis=0)
    allowed = scripts[words.scripts]
    allowed = allowed | ~allowed.any(axis=1, keepdims=True)
    best = np.where(allowed, found, -np.inf).max(axis=1, keepdims=True)
    return np.where(allowed, np.maximum(found - best, -WORD_LIMIT), -np.inf)


def best_labels(texts: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """Viterbi labels of several texts' word scores, decoded side by side."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    steps, width = len(texts[order[0]]), texts[0].shape[1]
    lengths = np.array([len(texts[i]) for i in order])
    padded = np.zeros((steps, len(texts), width), np.float32)
    for column, i in enumerate(order):
        padded[: len(texts[i]), column] = texts[i]
    alive = np.searchsorted(-lengths, -np.arange(steps), "left")
    total = padded[0].copy()
    came = np.zeros(padded.shape, np.int16)
    own = np.arange(width, dtype=np.int16)
    for step in range(1, steps):
        n = alive[step]
        now = total[:n]
        best = now.argmax(axis=1)[:, None]
        switched = np.take_along_axis(now, best, 1) - penalty
        stays = now >= switched
        came[step, :n] = np.where(stays, own, best)
        total[:n] = np.where(stays, now, switched) + padded[step, :n]
    label = total.argmax(axis=1)
    path = np.zeros((steps, len(texts)), np.int16)
    columns = np.arange(len(texts))
    for step in range(steps - 1, -1, -1):
        n = alive[step]
        path[step, :n] = label[:n]
        label[:n] = came[step, columns[:n], label[:n]]
    result: list[np.ndarray] = [path[:0, 0]] * len(texts)
    for column, i in enumerate(order):
        result[i] = path[: len(texts[i]), column]
    return result


def similar_lengths(texts: list[np.ndarray], cells: int = 400_000) -> Iterator[list[int]]:
    """Groups of texts of similar word counts whose padded table stays small."""
    group: list[int] = []
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        if group and len(texts[group[0]]) * (len(group) + 1) > cells:
            yield group
            group = []
        group.append(i)
    if group:
        yield group


def languages_of(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """A struct per text: ``lang``, ``score`` and ``spans``.

    ``spans`` lists stretches of one language with their first character and the
    one after their last.  ``lang`` holds the most letters, ``score`` is its share
    of all letters.  A text that is null or has no letter gets ``und``, 0 and no
    span; among languages with equally many letters the first in the alphabet wins.
    """
    languages = np.array(model.languages, dtype=object)
    span = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", span)])

    @F.arrow_udf(
        "struct<lang: string, score: double, spans: array<struct<lang: string, start: int, end: int>>>"
    )
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scores = np.frombuffer(model.scores, np.float32).reshape(TABLE_SIZE, -1)
        scripts = np.frombuffer(model.scripts, bool).reshape(len(SCRIPTS), -1)
        for batch in batches:
            rows: list[dict] = [{"lang": UNDETERMINED, "score": 0.0, "spans": []} for _ in range(len(batch))]
            lengths = pa.compute.binary_length(batch).fill_null(0).to_numpy()
            for start, stop in groups_of(lengths, 2_000_000):
                found = [(i, Words(t)) for i, t in enumerate(batch[start:stop].to_pylist(), start) if t]
                found = [(i, w) for i, w in found if len(w.starts)]
                if not found or not len(languages):
                    continue
                tables = [word_scores(w, scores, scripts) for _, w in found]
                for group in similar_lengths(tables):
                    for g, labels in zip(group, best_labels([tables[g] for g in group], penalty), strict=True):
                        i, words = found[g]
                        size = np.bincount(labels, words.ends - words.starts, len(languages))
                        turns = np.concatenate([[0], np.flatnonzero(np.diff(labels)) + 1, [len(labels)]])
                        rows[i] = {
                            "lang": languages[size.argmax()],
                            "score": size.max() / size.sum(),
                            "spans": [
                                {"lang": languages[labels[a]], "start": words.starts[a] - 1, "end": words.ends[b - 1] - 1}
                                for a, b in zip(turns[:-1], turns[1:], strict=True)
                            ],
                        }
            yield pa.array(rows, kind)

    return identify(text)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Trigram scores from labelled texts; rows without text or label are left out.

    Per language about ``TRAINING_ROWS`` different texts are used, chosen by a hash of
    the text, so the model does not grow with the corpus.  Without any labelled row it
    knows no language.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    totals = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not totals:
        return LanguageModel((), b"", b"")
    draw = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    shares = F.create_map(*(F.lit(x) for name, n in totals.items() for x in (name, TRAINING_ROWS / n)))
    chosen = labelled.where(draw < shares[F.col("lang")]).select("lang", F.lower("text").alias("text")).distinct()
    words = chosen.select("lang", F.explode(F.expr(r"regexp_extract_all(text, '[\\p{L}\\p{M}]+', 0)")).alias("w"))
    grams = words.select(
        "lang",
        F.explode(
            F.transform(F.sequence(F.lit(1), F.length("w")), lambda i: F.substring(F.concat(F.lit(" "), "w", F.lit(" ")), i, F.lit(3)))
        ).alias("gram"),
    )
    return model_from_counts(
        [(r.lang, r.gram, r.n) for r in grams.groupBy("lang", "gram").agg(F.count("*").alias("n")).collect()],
        sorted(totals),
    )


def model_from_counts(counts: list[tuple[str, str, int]], languages: list[str]) -> LanguageModel:
    """Smoothed log shares of each trigram slot, and the scripts that hold a hundredth of a language."""
    place = {name: i for i, name in enumerate(languages)}
    table = np.zeros((TABLE_SIZE, len(languages)))
    scripts = np.zeros((len(SCRIPTS), len(languages)))
    column = np.array([place[name] for name, _, _ in counts], int)
    points = np.array([[ord(c) for c in gram] for _, gram, _ in counts], np.uint32).reshape(-1, 3)
    amounts = np.array([n for _, _, n in counts], float)
    np.add.at(table, (trigram_slots(points[:, 0], points[:, 1], points[:, 2]), column), amounts)
    np.add.at(scripts, (SCRIPT_IDS[np.searchsorted(STARTS, points[:, 1], "right") - 1], column), amounts)
    shares = (table + 0.1) / (table.sum(axis=0) + 0.1 * TABLE_SIZE)
    allowed = scripts > 0.01 * scripts.sum(axis=0)
    return LanguageModel(tuple(languages), np.log(shares).astype(np.float32).tobytes(), allowed.tobytes())


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training, by the checksum of its id; true without an id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(True))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's main language, its share and the spans of each language."""
    docs = read_table(spark, tables_dir, "documents")
    model = learn_languages(docs.where(~held_out(4, 2)))
    found = docs.select("doc_id", held_out(4, 2).alias("held_out"), languages_of(F.col("text"), model).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.spans")
