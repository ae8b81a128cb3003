"""Checks of published lake outputs against a recomputation.

Each check returns the offending rows, so an empty result means the output is
right and a non-empty one says exactly what is wrong.  ``require_empty`` turns a
check into a failing step of a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.operators.ranking import DEFAULT_TOP_K, hourly_max_velocity, top_speeds_per_hour


class CheckFailed(RuntimeError):
    """A lake output failed one of its checks."""


def require_empty(violations: DataFrame, what: str) -> None:
    """Raise ``CheckFailed`` when the check found anything."""
    if not violations.isEmpty():
        sample = [r.asDict() for r in violations.limit(5).collect()]
        raise CheckFailed(f"{what}: violations found, for example {sample}")


def repeated_keys(df: DataFrame, keys: tuple[str, ...] = ("vin", "timestamp")) -> DataFrame:
    """Keys occurring in two or more rows, with ``copies``; null keys are one value."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def require_unique_key(df: DataFrame, keys: tuple[str, ...] = ("vin", "timestamp")) -> None:
    """Fail when a key repeats, as it must never do in Silver."""
    require_empty(repeated_keys(df, keys), f"repeated key {keys}")


def state_disagreements(expected: DataFrame, published: DataFrame) -> DataFrame:
    """``vin, issue`` for each way the published last state differs from the expected one.

    Issues: ``missing_in_snapshot``, ``absent_from_messages``,
    ``timestamp_mismatch``, ``door_mismatch`` and ``wipers_mismatch``; two nulls
    are equal and text compares exactly.
    """
    e = expected.select(
        "vin",
        F.col("last_reported_timestamp").alias("e_ts"),
        F.col("front_left_door_state").alias("e_door"),
        F.col("wipers_state").alias("e_wipers"),
        F.lit(True).alias("e_present"),
    )
    p = published.select(
        "vin",
        F.col("last_reported_timestamp").alias("p_ts"),
        F.col("front_left_door_state").alias("p_door"),
        F.col("wipers_state").alias("p_wipers"),
        F.lit(True).alias("p_present"),
    )
    both = e.join(p, "vin", "full_outer")
    in_e, in_p = F.col("e_present").isNotNull(), F.col("p_present").isNotNull()
    in_both = in_e & in_p
    issues = F.array(
        F.when(in_e & ~in_p, F.lit("missing_in_snapshot")),
        F.when(in_p & ~in_e, F.lit("absent_from_messages")),
        F.when(in_both & ~F.col("e_ts").eqNullSafe(F.col("p_ts")), F.lit("timestamp_mismatch")),
        F.when(in_both & ~F.col("e_door").eqNullSafe(F.col("p_door")), F.lit("door_mismatch")),
        F.when(in_both & ~F.col("e_wipers").eqNullSafe(F.col("p_wipers")), F.lit("wipers_mismatch")),
    )
    found = F.filter(issues, lambda i: i.isNotNull())
    return both.select("vin", F.explode(found).alias("issue"))


def speed_report_violations(
    report_lines: DataFrame, silver: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """``date_hour, vin, issue`` for every fault of a written speed report.

    ``report_lines`` holds ``line, date_hour, vin, top_velocity`` in file order.
    Issues: ``too_many_rows`` (vin null), ``not_descending``, ``wrong_value``
    and ``missed_vehicle``.
    """
    per_hour = report_lines.groupBy("date_hour").agg(F.count(F.lit(1)).alias("_n"))
    too_many = per_hour.where(F.col("_n") > k).select(
        "date_hour", F.lit(None).cast("string").alias("vin"), F.lit("too_many_rows").alias("issue")
    )
    previous = F.lag("top_velocity").over(Window.partitionBy("date_hour").orderBy("line"))
    not_desc = (
        report_lines.withColumn("_prev", previous)
        .where(F.col("top_velocity") > F.col("_prev"))
        .select("date_hour", "vin", F.lit("not_descending").alias("issue"))
    )
    maxima = hourly_max_velocity(silver).withColumnRenamed("top_velocity", "_max")
    wrong = (
        report_lines.join(maxima, ["date_hour", "vin"], "left")
        .where(F.col("_max").isNull() | ~F.col("top_velocity").eqNullSafe(F.col("_max")))
        .select("date_hour", "vin", F.lit("wrong_value").alias("issue"))
    )
    expected = top_speeds_per_hour(silver, k).select("date_hour", "vin")
    missed = expected.join(report_lines, ["date_hour", "vin"], "left_anti").select(
        "date_hour", "vin", F.lit("missed_vehicle").alias("issue")
    )
    return too_many.unionByName(not_desc).unionByName(wrong).unionByName(missed)
