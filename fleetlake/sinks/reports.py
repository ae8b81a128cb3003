"""CSV report writers.

Reports are evidence, so values are written verbatim: no trimming, quotes
doubled inside quoted fields, header always present (also for an empty
report).  The speed report is globally sorted before it is written; Spark's
range-partitioned sort writes part files whose names follow the order, so the
file set reads back in report order (see ``fleetlake.sources.reports``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from fleetlake.functions.time import hour_label
from fleetlake.operators.ranking import report_order

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

MAX_RECORDS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write any table as CSV with the verbatim options, replacing an older report."""
    (
        df.write.mode(mode)
        .options(**CSV_WRITE_OPTIONS)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .csv(path)
    )


def speed_report_rows(report: DataFrame) -> DataFrame:
    """Report rows in file order with ``date_hour`` as ``yyyy-MM-dd HH:mm:ss+00:00`` text."""
    ordered = report_order(report)
    return ordered.select(
        hour_label(F.col("date_hour")).alias("date_hour"), "vin", "top_velocity"
    )


def write_speed_report(report: DataFrame, path: str, observation: Observation | None = None) -> None:
    """Write the hourly top-speed report, ordered by hour, speed descending, VIN.

    An ``observation`` counts the written rows.  It is attached after the sort,
    because the sort first samples its input in a separate pass.
    """
    rows = speed_report_rows(report)
    if observation is not None:
        rows = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
    write_csv(rows, path)


def write_violation_report(violations: DataFrame, path: str) -> None:
    """Write the injection violation report; an empty report is a header-only file."""
    write_csv(violations, path)
