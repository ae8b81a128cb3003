"""Landing raw messages as Bronze.

Bronze keeps one row per received message that carries a usable event time,
repeated rows and repeated ``(vin, timestamp)`` keys included.  The event time is
parsed leniently (see ``fleetlake.functions.numbers``), must fall in the years
1678 to 2261, and gives the UTC instant ``ts_utc`` plus the ``date`` and ``hour``
partition values.  Everything is a narrow projection and filter, so landing
never shuffles rows except to group output files by partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numbers import parse_truncated_long
from fleetlake.functions.time import (
    epoch_millis_in_range,
    millis_to_date_text,
    millis_to_hour,
    millis_to_instant,
)


def usable_event_millis(timestamp: Column) -> Column:
    """Epoch milliseconds of a raw event time, or null when it is unusable."""
    ms = parse_truncated_long(timestamp.cast("string"))
    return F.when(epoch_millis_in_range(ms), ms)


def with_event_time(df: DataFrame) -> DataFrame:
    """Parse ``timestamp`` to epoch milliseconds; unusable values become null.

    The text is parsed in one projection and range-checked in the next, so the
    parse runs once per row instead of once per reference in the check.
    """
    if "timestamp" not in df.columns:
        raise ValueError("messages have no 'timestamp' column to partition by")
    ms = F.col("timestamp")
    parsed = df.withColumn("timestamp", parse_truncated_long(ms.cast("string")))
    return parsed.withColumn("timestamp", F.when(epoch_millis_in_range(ms), ms))


def drop_invalid_timestamp(df: DataFrame) -> DataFrame:
    """Keep rows whose event time is usable, as bigint epoch milliseconds."""
    return with_event_time(df).where(F.col("timestamp").isNotNull())


def derive_time_partitions(df: DataFrame) -> DataFrame:
    """Add ``ts_utc``, ``date`` (``yyyy-MM-dd``) and ``hour`` (0 to 23), all in UTC."""
    ms = F.col("timestamp")
    return df.withColumns(
        {"ts_utc": millis_to_instant(ms), "date": millis_to_date_text(ms), "hour": millis_to_hour(ms)}
    )


def null_nan_velocity(df: DataFrame) -> DataFrame:
    """Turn a NaN speed into null so that it never wins a maximum."""
    if "velocity" not in df.columns:
        return df
    v = F.col("velocity")
    return df.withColumn("velocity", F.when(~F.isnan(v), v))


def land_parsed(parsed: DataFrame) -> DataFrame:
    """Bronze rows from messages whose ``timestamp`` is already parsed (null when unusable)."""
    kept = parsed.where(F.col("timestamp").isNotNull())
    return derive_time_partitions(null_nan_velocity(kept))


def land_bronze(messages: DataFrame) -> DataFrame:
    """Raw messages to Bronze rows: usable time only, with UTC time partitions."""
    return land_parsed(with_event_time(messages))
