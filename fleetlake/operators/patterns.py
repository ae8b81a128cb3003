"""Scanning text columns for SQL-injection strings.

A scan is one narrow pass over the table: every (rule, column) pair becomes a
guarded struct in an array, the array keeps only the pairs whose pattern
matches, and ``explode`` emits one row per hit.  Patterns stay literals, so the
JVM compiles each once per task, and nothing shuffles.  Of a long list of rules, a
value meets only those with a word that it holds, see ``fleetlake.operators.rule_words``.

Matching is case-insensitive with Unicode character classes and unanchored
(Java's ``find``).  Null values never match.  The reported ``pattern`` is the
rule text as the caller gave it, without the flags added for matching.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.rule_words import likely_rules, needed_words, word_index

# The built-in rule: two single quotes with only non-quote characters between
# them, a semicolon, or one of eleven SQL keywords as a whole word.
DEFAULT_PATTERN = (
    r"'[^']*'|;|\b(?:ALTER|CREATE|DELETE|DROP|EXEC|EXECUTE|INSERT|MERGE|SELECT|UPDATE|UNION)\b"
)
MATCH_FLAGS = "(?iU)"

# Rules matched one by one in a pass over the table, so that the generated expressions
# stay small.  Longer lists are matched by the words they need; rules that tell none take
# a further pass for each such number.
RULES_PER_PASS = 200


@dataclass(frozen=True)
class ScanRule:
    """One pattern applied to some columns."""

    rule_id: int | None
    pattern: str
    columns: tuple[str, ...]


def matches(value: Column, pattern: str) -> Column:
    """True when the pattern occurs anywhere in the text, ignoring case."""
    return value.rlike(MATCH_FLAGS + pattern)


def _require_columns(df: DataFrame, rules: list[ScanRule]) -> None:
    present = set(df.columns)
    unknown = sorted({c for rule in rules for c in rule.columns if c not in present})
    if unknown:
        raise ValueError(f"scan columns not in the table: {unknown}")


def _scan_by_words(df: DataFrame, rules: list[tuple[ScanRule, tuple[str, ...]]], extra: tuple[str, ...]) -> DataFrame:
    """The hits of rules that each need one of some words, in one pass."""
    index = word_index(df.sparkSession, [(r.rule_id, name, r.pattern, words) for r, words in rules for name in r.columns])
    names = sorted({name for rule, _ in rules for name in rule.columns})
    texts = F.array(*[F.struct(F.lit(name).alias("column"), F.col(name).cast("string").alias("value")) for name in names])
    kept = F.struct(*extra) if extra else F.lit(None)
    values = df.select(F.explode(texts).alias("_text"), kept.alias("_kept")).select("_text.*", "_kept")
    hits = likely_rules(values, index).where(F.rlike("value", F.concat(F.lit(MATCH_FLAGS), "pattern")))
    return hits.select("rule_id", "column", "value", "pattern", *(F.col("_kept")[name].alias(name) for name in extra))


def scan(df: DataFrame, rules: list[ScanRule], extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (rule, column, matching row): ``rule_id, column, value, pattern`` plus ``extra``.

    Raises ``ValueError`` when a rule names a column the table lacks.
    """
    _require_columns(df, rules)
    if len(rules) > RULES_PER_PASS:
        words = {rule: needed_words(rule.pattern) for rule in rules}
        others = [rule for rule in rules if not words[rule]]
        passes = [scan(df, others[i : i + RULES_PER_PASS], extra) for i in range(0, len(others), RULES_PER_PASS)]
        if len(others) < len(rules):
            passes.append(_scan_by_words(df, [(rule, words[rule]) for rule in rules if words[rule]], extra))
        return reduce(DataFrame.unionAll, passes)
    hits = []
    for rule in rules:
        for name in rule.columns:
            value = F.col(name).cast("string")
            hit = F.struct(
                F.lit(rule.rule_id).cast("bigint").alias("rule_id"),
                F.lit(name).alias("column"),
                value.alias("value"),
                F.lit(rule.pattern).alias("pattern"),
            )
            hits.append(F.when(matches(value, rule.pattern), hit))
    if not hits:
        return df.select(
            F.lit(None).cast("bigint").alias("rule_id"),
            F.lit(None).cast("string").alias("column"),
            F.lit(None).cast("string").alias("value"),
            F.lit(None).cast("string").alias("pattern"),
            *extra,
        ).where(F.lit(False))
    found = F.filter(F.array(*hits), lambda h: h.isNotNull())
    return (
        df.select(F.explode(found).alias("_hit"), *extra)
        .select("_hit.rule_id", "_hit.column", "_hit.value", "_hit.pattern", *extra)
    )


def detect_sql_injection(
    df: DataFrame, columns: list[str], patterns: list[str] | None = None
) -> DataFrame:
    """``column, value, pattern`` for every value matching any of the patterns."""
    rules = [ScanRule(None, p, tuple(columns)) for p in (patterns or [DEFAULT_PATTERN])]
    return scan(df, rules).select("column", "value", "pattern")


def rules_from_table(rule_rows: DataFrame) -> list[ScanRule]:
    """The enabled rules of a rule table (``rule_id, pattern, columns, enabled``)."""
    enabled = rule_rows.where(F.col("enabled")).select("rule_id", "pattern", "columns")
    return [ScanRule(int(r.rule_id), r.pattern, tuple(r.columns or ())) for r in enabled.orderBy("rule_id").collect()]
