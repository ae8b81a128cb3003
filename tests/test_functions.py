"""Column helpers: lenient numbers, Unicode white space and UTC time buckets."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlake.functions.numbers import order_key, parse_decimal_double, parse_truncated_long
from fleetlake.functions.text import strip_unicode_space
from fleetlake.functions.time import hour_label, hour_start, millis_to_date_text, millis_to_hour
from fleetlake.operators.bronze import usable_event_millis


def _one(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_truncated_numbers(spark):
    values = ["12", " -3.9 ", ".5", "-.5", "1.74e3", "1740832454216.999", "NaN", "inf", "0x10", "1D",
              "", None, "+7", "5.", "1e30", "9223372036854775808"]
    got = _one(spark, values, parse_truncated_long)
    assert got == [12, -3, 0, 0, 1740, 1740832454216, None, None, None, None, None, None, 7, 5, None, None]


def test_each_number_is_matched_once(spark):
    """The pattern is the costly step of every scan of the feed, so its result is bound, not repeated."""
    df = spark.createDataFrame([(" 7.5 ",)], "v string").select(parse_truncated_long(F.col("v")).alias("n"))
    assert df._jdf.queryExecution().analyzed().toString().count("regexp_extract(v") == 1


def test_decimal_double_rejects_nan_and_suffixes(spark):
    got = _one(spark, ["12.5", "NaN", "2f", " 3 ", "-1e2", None], parse_decimal_double)
    assert got == [12.5, None, None, 3.0, -100.0, None]


def test_strip_unicode_space_all_29(spark):
    spaces = "".join(chr(c) for c in [9, 10, 11, 12, 13, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
                     + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
    assert len(spaces) == 29
    got = _one(spark, [spaces + "Tenzai  Motors" + spaces, None, spaces, "​X"], strip_unicode_space)
    # U+200B (zero-width space) is not white space and stays.
    assert got == ["Tenzai  Motors", None, "", "​X"]


def test_event_time_range_and_buckets(spark):
    values = ["1740787200000", "-9214560000000", "9214646400000", "1.74e12", "n/a", " 1740790799999 "]
    got = _one(spark, values, usable_event_millis)
    assert got == [1740787200000, -9214560000000, None, 1740000000000, None, 1740790799999]
    df = spark.createDataFrame([(1740790799999,), (-1,)], "ms bigint")
    rows = df.select(millis_to_date_text(F.col("ms")), millis_to_hour(F.col("ms"))).collect()
    assert [tuple(r) for r in rows] == [("2025-03-01", 0), ("1969-12-31", 23)]


def test_hour_start_and_label_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(1740790799999,)], "ms bigint").select(F.timestamp_millis("ms").alias("ts"))
        row = df.select(hour_label(hour_start(F.col("ts"))).alias("l"),
                        F.unix_millis(hour_start(F.col("ts"))).alias("m")).collect()[0]
        assert row.l == "2025-03-01 00:00:00+00:00"
        assert row.m == 1740787200000
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000 == 1740787200000


def test_exponents_are_truncated_exactly(spark):
    values = {
        "1.7408322542169e12": 1740832254216, "1.9999999e0": 1, "-1.9e0": -1, "1e40": None, "0.00012e4": 1, "5e-1": 0,
        "000012e1": 120, "9223372036854775807": 2**63 - 1, "9223372036854775808e0": None, "-.5": 0, "+7.": 7, "0e999": 0,
        "1e": None, "": None,
    }
    assert _one(spark, list(values), parse_truncated_long) == list(values.values())


def test_order_of_numbers_of_any_size(spark):
    texts = ["-1e40", "-3", "0.9", "1.7408322542168e12", "1740832254217", "9007199254740992", "9007199254740993", "1" * 45, "1e50"]
    keys = _one(spark, texts, order_key)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(reversed(texts))], "i int, t string")
    assert [r.t for r in df.orderBy(order_key(df.t)).collect()] == texts
    assert all(k is not None for k in keys)
    assert _one(spark, ["1e999", "x", None], order_key) == [None] * 3
