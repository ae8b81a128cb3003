"""SQL-injection scans: the built-in rule, rule tables and verbatim CSV reports."""

import pytest

from fleetlake.operators.patterns import DEFAULT_PATTERN, ScanRule, detect_sql_injection, rules_from_table, scan
from fleetlake.operators.rule_words import needed_words
from fleetlake.sinks.reports import write_violation_report
from fleetlake.sources.reports import read_violation_report

# Hostile-looking VINs, made up for the tests.
HITS = ["a;b", "'x'", "''", "x union all select 1", "Execute", "; DROP TABLE t --"]
MISSES = ["SELECTED", "O'Hallor", "drop_zone", "UPDATEABLE", "VIN00000000000001"]


def test_default_rule_matches_and_misses(spark):
    df = spark.createDataFrame([(v,) for v in HITS + MISSES + [None]], "vin string")
    got = detect_sql_injection(df, ["vin"]).collect()
    assert sorted(r.value for r in got) == sorted(HITS)
    assert {r.column for r in got} == {"vin"} and {r.pattern for r in got} == {DEFAULT_PATTERN}


def test_long_value_does_not_overflow(spark):
    long_value = "'" + "a" * 60_000 + "'"
    df = spark.createDataFrame([(long_value,), ("b" * 60_000,)], "vin string")
    assert [r.value for r in detect_sql_injection(df, ["vin"]).collect()] == [long_value]


def test_unknown_column_is_an_error(spark):
    df = spark.createDataFrame([("x",)], "vin string")
    with pytest.raises(ValueError):
        scan(df, [ScanRule(1, ";", ("vin", "nope"))])


def test_rule_table_enabled_only(spark):
    rules = spark.createDataFrame(
        [(1, "semi", ";", ["vin", "model"], True), (2, "off", "x", ["vin"], False)],
        "rule_id bigint, rule_name string, pattern string, columns array<string>, enabled boolean",
    )
    parsed = rules_from_table(rules)
    assert parsed == [ScanRule(1, ";", ("vin", "model"))]
    df = spark.createDataFrame([(1, "a;", "b;"), (2, "x", None), (3, "a;", "c")], "ingest_seq bigint, vin string, model string")
    got = sorted((r.column, r.ingest_seq) for r in scan(df, parsed, extra=("ingest_seq",)).collect())
    assert got == [("model", 1), ("vin", 1), ("vin", 3)]


def test_violation_csv_round_trip_is_verbatim(spark, scratch_dir):
    values = ['  lead "quoted" ;', "tab\tsemi;", "ＦＵＬＬ;ｗｉｄｔｈ", "line\nbreak;", "x" * 60_000 + ";", "trail; "]
    df = spark.createDataFrame([(v,) for v in values], "vin string")
    hits = detect_sql_injection(df, ["vin"])
    write_violation_report(hits, f"{scratch_dir}/violations")
    back = read_violation_report(spark, f"{scratch_dir}/violations").collect()
    assert sorted(r.value for r in back) == sorted(values)


def test_empty_report_has_header(spark, scratch_dir):
    import glob

    hits = detect_sql_injection(spark.createDataFrame([("clean",)], "vin string"), ["vin"])
    write_violation_report(hits, f"{scratch_dir}/empty")
    text = "".join(open(p).read() for p in glob.glob(f"{scratch_dir}/empty/*.csv"))
    assert text.strip() == "column,value,pattern"
    assert read_violation_report(spark, f"{scratch_dir}/empty").count() == 0


@pytest.mark.parametrize(
    ("pattern", "words"),
    [
        (DEFAULT_PATTERN, ()),  # a semicolon alone matches
        (r"\b(?:SLEEP|WAITFOR|PG_SLEEP)\b", ("pg_sleep", "sleep", "waitfor")),
        (r"(drop|alter)\s+tables?", ("table",)),
        (r"load_files?\s*\(", ("load_file",)),
        (r"(?:select)?from+x", ("from",)),
        (r"(?:select)*?from", ("from",)),
        (r"(?:(?:union|join)\s)+?a", ("join", "union")),
        (r"((insert|x) into)?\(values\)", ("values",)),
        (r"abc{0,1}defg{2}", ("def",)),
        (r"[abc]def[^\]xyz]", ("def",)),
        (r"select|fr", ()),
        (r"\x41bcd", ()), (r"\p{Alpha}", ()), (r"\Qa?\Ebcd", ()), (r"(?x)a #comment", ()), (r"(?!union)x", ()),
        (r"[]abc]def", ()), (r"[a[xyz]]def", ()), (r"(abc)\12def", ()), (r"\\table", ("table",)), ("", ()),
    ],
)
def test_words_that_a_pattern_needs(pattern, words):
    assert needed_words(pattern) == words


def test_long_rule_lists_give_the_hits_of_single_rules(spark):
    """Made-up rules of many forms: the index must find what matching each rule alone finds."""
    forms = [r"\b(?:word{0}|term{0})\b", r"call{0}\s*\(", r"(?:a|b)?key{0}s?", r"sık{0}", r"x{0};|;{0}x", r"mask{0}"]
    rules = [ScanRule(i, forms[i % len(forms)].format(i % 50), ("vin", "model") if i % 2 else ("vin",)) for i in range(600)]
    texts = [
        "word6 term6 WORD12", "Call1 (", "call7(x)", "KEY2", "bkey8s key14", "SIK3 s\u0131k9", "x4;", ";10x", "ma\u017f\u212a5 MASK11",
        "", None, "clean", "wor", "word600", "a" * 60_000 + " term18",
    ]
    df = spark.createDataFrame([(i, t, texts[-1 - i]) for i, t in enumerate(texts)] * 2, "ingest_seq int, vin string, model string")
    got = sorted(map(tuple, scan(df, rules, ("ingest_seq",)).collect()))
    alone = [row for i in range(0, len(rules), 200) for row in scan(df, rules[i : i + 200], ("ingest_seq",)).collect()]
    assert got == sorted(map(tuple, alone)) and len({row[0] for row in got}) > 50


def test_thousands_of_rules_take_one_scan(spark, scratch_dir):
    spark.createDataFrame([("drop1999 x",), ("clean",)], "vin string").write.parquet(f"{scratch_dir}/rows")
    hits = scan(spark.read.parquet(f"{scratch_dir}/rows"), [ScanRule(i, rf"\bdrop{i}\b", ("vin",)) for i in range(2000)])
    assert [r.rule_id for r in hits.collect()] == [1999]
    assert hits._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
