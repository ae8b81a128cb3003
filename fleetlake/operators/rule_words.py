"""Finding the few rules of a long list that a text can match, by the words they need.

Most patterns match only texts that hold a certain word, or one of a few.  An index of
these words by their first three letters leads from the letters of a text to the rules
worth matching, so that the work per text hardly grows with the number of rules.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAM = 3
# Letters outside ASCII that match one of its letters when case is ignored.
SAME_LETTERS = ("ſ\u212aıİ", "skii")
OPTIONAL = r"(?:[?*]|\{[\d,]*\})"
BREAK = "~"  # stands for anything but a known letter

# An index up to this size is sent to every executor, a larger one is joined by shuffle.
BROADCAST_BYTES = 32 << 20
INDEX_SCHEMA = "rule_id bigint, column string, pattern string, gram string, word string, words array<string>"


def needed_words(pattern: str) -> tuple[str, ...]:
    """Lower-case words, one of which is in every text that the pattern matches when case is ignored.

    Empty where the pattern doesn't tell any of three or more ASCII letters or digits, and for
    patterns with look-around, flags, quoting, back references or nested character classes.
    """
    groups: dict[str, set[str]] = {}

    def escaped(found: re.Match) -> str:
        return BREAK if found[1] in "bBsSdDwW" or not found[1].isalnum() else "\\"

    def best(text: str) -> set[str]:
        words: set[str] = set()
        for branch in text.split("|"):
            runs = [{run} for run in re.findall(rf"[a-z0-9_]{{{GRAM},}}", branch)]
            runs += [groups[mark] for mark in branch if mark in groups]
            if not runs:
                return set()
            words |= max(runs, key=lambda some: min(map(len, some)))
        return words

    def group(found: re.Match) -> str:
        words = set() if found[2] else best(found[1])
        if not words:
            return BREAK
        mark = chr(0xE000 + len(groups))
        groups[mark] = words
        return mark

    text = re.sub(r"\\(.)", escaped, pattern, flags=re.DOTALL)
    text = re.sub(r"[^\x00-\x7f]", BREAK, text).lower()
    text = re.sub(r"\[[^\[\]]+\]", BREAK, text).replace("(?:", "(")
    if re.search(r"\\|\[|\]|\(\?", text):
        return ()
    text = re.sub(rf"[^()|?*+}}]{OPTIONAL}[?+]?", BREAK, text)
    text = re.sub(r"([^()|])\+", rf"\1{BREAK}", text)
    while (shorter := re.sub(rf"\(([^()]*)\)({OPTIONAL})?", group, text)) != text:
        text = shorter
    return tuple(sorted(best(text)))


def word_index(spark: SparkSession, rules: Sequence[tuple[int | None, str, str, tuple[str, ...]]]) -> DataFrame:
    """One row for each word of each ``(rule_id, column, pattern, words)``, found by its first letters."""
    rows = [(rule_id, column, pattern, word[:GRAM], word, list(words)) for rule_id, column, pattern, words in rules for word in words]
    index = spark.createDataFrame(rows, INDEX_SCHEMA)
    size = sum(len(pattern) + len(column) + sum(map(len, words)) + 100 for _, column, pattern, _, _, words in rows)
    return F.broadcast(index) if size <= BROADCAST_BYTES else index


def likely_rules(values: DataFrame, index: DataFrame) -> DataFrame:
    """``values`` (``column``, ``value`` and others) with each rule that has one of its words in the value, once."""
    folded = F.lower(F.translate("value", *SAME_LETTERS))
    grams = F.array_distinct(F.regexp_extract_all(folded, F.lit(f"(?=([a-z0-9_]{{{GRAM}}}))"), F.lit(1)))
    probes = values.select("*", folded.alias("_folded"), F.explode(grams).alias("gram"))

    def present(word: Column) -> Column:
        return F.contains(F.col("_folded"), word)

    # A value may hold several words of a rule; the first in the rule's list stands for all.
    first = F.get(F.filter("words", present), F.lit(0))
    return probes.join(index, ["column", "gram"]).where(first == F.col("word")).drop("_folded", "gram", "word", "words")
