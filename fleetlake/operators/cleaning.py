"""Cleaning Bronze into Silver.

The steps run in a fixed order, because a later step must only see rows the
earlier steps accepted:

1. strip white space around maker names;
2. drop rows whose VIN is null or empty;
3. standardise gears (``NEUTRAL`` is 0, ``REVERSE`` is -1, numerals are
   truncated to smallint) and drop every row whose gear is not a gear;
4. optionally keep only speeds within ``0..max_velocity``;
5. keep the last-read row of each ``(vin, timestamp)``.

A step whose column is absent is skipped.  Deduplication is an aggregation that
keeps the whole row with the largest ``ingest_seq``; Spark combines rows of each
key inside every map task before the shuffle, so a key repeated millions of
times still reaches the reducer as one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numbers import parse_truncated_long
from fleetlake.functions.text import strip_unicode_space

# Gear words recognised exactly (case matters) and the gear number each stands for.
GEAR_WORDS = {"NEUTRAL": 0, "REVERSE": -1}

DEFAULT_MAX_VELOCITY = 300

DEDUP_KEYS = ("vin", "timestamp")
ARRIVAL_ORDER = "ingest_seq"


def trim_manufacturer(df: DataFrame) -> DataFrame:
    """Strip leading and trailing white space from ``manufacturer``; drops no rows."""
    if "manufacturer" not in df.columns:
        return df
    return df.withColumn("manufacturer", strip_unicode_space(F.col("manufacturer").cast("string")))


def has_vin(vin: Column) -> Column:
    """True for a VIN that is neither null nor empty; blank VINs count as present."""
    return F.coalesce(F.length(vin.cast("string")) > 0, F.lit(False))


def drop_missing_vin(df: DataFrame) -> DataFrame:
    """Drop rows whose ``vin`` is null or the empty string."""
    if "vin" not in df.columns:
        return df
    return df.where(has_vin(F.col("vin")))


def gear_number(gear: Column) -> Column:
    """Standardised gear as smallint, or null when the value is not a usable gear."""
    text = gear.cast("string")
    number = parse_truncated_long(text)
    expr = F.when(F.lit(False), F.lit(None).cast("smallint"))
    for word, value in GEAR_WORDS.items():
        expr = expr.when(text == F.lit(word), F.lit(value).cast("smallint"))
    return expr.otherwise(number.try_cast("smallint"))


def normalize_gear(df: DataFrame) -> DataFrame:
    """Replace gear words and numerals by smallint gears; drop rows with any other gear."""
    if "gearPosition" not in df.columns:
        return df
    return df.withColumn("gearPosition", gear_number(F.col("gearPosition"))).where(
        F.col("gearPosition").isNotNull()
    )


def velocity_in_range(velocity: Column, max_velocity: float = DEFAULT_MAX_VELOCITY) -> Column:
    """True when the speed lies within ``0..max_velocity``; null and NaN never do."""
    v = velocity.cast("double")
    return F.coalesce(~F.isnan(v) & v.between(F.lit(0.0), F.lit(float(max_velocity))), F.lit(False))


def filter_velocity_range(df: DataFrame, max_velocity: float = DEFAULT_MAX_VELOCITY) -> DataFrame:
    """Keep speeds within ``0..max_velocity`` (inclusive), then truncate them to smallint."""
    if "velocity" not in df.columns:
        return df
    return df.where(velocity_in_range(F.col("velocity"), max_velocity)).withColumn(
        "velocity", F.col("velocity").cast("double").cast("smallint")
    )


def dedupe_keep_last(
    df: DataFrame, keys: tuple[str, ...] = DEDUP_KEYS, order: str = ARRIVAL_ORDER, gathered_by: tuple[str, ...] = ()
) -> DataFrame:
    """Keep, for every key, the whole row with the greatest arrival order.

    Implemented as a grouped ``max_by`` so the map side already collapses repeated
    keys; fields are never merged across copies.  Columns that follow from the keys, and
    by which the rows were gathered before, go into ``gathered_by``: rows then stay where they are.
    """
    if not set(keys).issubset(df.columns):
        return df
    groups = [*gathered_by, *keys]
    others = [c for c in df.columns if c not in groups]
    row = F.struct(*[F.col(c) for c in others])
    kept = df.groupBy(*groups).agg(F.max_by(row, F.col(order)).alias("_row"))
    return kept.select(*[F.col(k) for k in groups], "_row.*").select(*df.columns)


def clean_steps(
    bronze: DataFrame, speed_filter: bool = False, max_velocity: float = DEFAULT_MAX_VELOCITY
) -> DataFrame:
    """Steps 1 to 3 (and the optional speed filter): every row that may reach Silver."""
    df = normalize_gear(drop_missing_vin(trim_manufacturer(bronze)))
    if speed_filter:
        df = filter_velocity_range(df, max_velocity)
    return df


def build_silver(
    bronze: DataFrame, speed_filter: bool = False, max_velocity: float = DEFAULT_MAX_VELOCITY
) -> DataFrame:
    """Bronze rows to Silver rows: one row per ``(vin, timestamp)``."""
    return dedupe_keep_last(clean_steps(bronze, speed_filter, max_velocity))
