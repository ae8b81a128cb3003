"""Profiles of lake layers.

Each profile is a small aggregate of a whole layer.  Scalar profiles of one
layer share a single ``agg``; value counts unpivot the columns inside the scan
and combine map-side, so only per-value counts are shuffled.  Results are small
tables, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.text import ends_with_space
from fleetlake.functions.time import hour_start

FLOAT_TYPES = (T.DoubleType, T.FloatType)


def _is_missing(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, FLOAT_TYPES):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def shape(df: DataFrame, layer: str, column_count: int | None = None) -> DataFrame:
    """``layer, row_count, column_count, has_date, has_hour`` of one layer."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"),
        "row_count",
        F.lit(column_count if column_count is not None else len(df.columns)).cast("int").alias("column_count"),
        F.lit("date" in df.columns).alias("has_date"),
        F.lit("hour" in df.columns).alias("has_hour"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """``column_name, nulls`` for every column; NaN counts as missing in float columns."""
    counts = df.agg(*[F.count_if(_is_missing(df, c)).alias(c) for c in df.columns])
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("bigint").alias("nulls")) for c in df.columns]
    )
    return counts.select(F.inline(pairs))


def distinct_count(df: DataFrame, column: str, label: str, label_name: str = "layer") -> DataFrame:
    """Exact number of distinct non-null values of one column."""
    return df.agg(F.count_distinct(F.col(column)).alias("distinct_vins")).select(
        F.lit(label).alias(label_name), F.col("distinct_vins").cast("bigint")
    )


def partition_counts(df: DataFrame, n: int | None = None) -> DataFrame:
    """Rows per ``(date, hour)``; with ``n``, only the ``n`` greatest partitions."""
    counts = df.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("rows"))
    if n is not None:
        counts = counts.orderBy(F.col("date").desc(), F.col("hour").desc()).limit(n)
    return counts


def value_counts(df: DataFrame, columns: list[str], k: int | None = 10) -> DataFrame:
    """Most frequent values per column, null included: ``column_name, rank, value, rows``.

    Ties rank by value in code-point order, null last.  ``k=None`` keeps every value.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    long = df.select(F.inline(pairs))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    order = Window.partitionBy("column_name").orderBy(
        F.col("rows").desc(), F.col("value").asc_nulls_last()
    )
    ranked = counts.withColumn("rank", F.row_number().over(order).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("column_name", "rank", "value", "rows")


def state_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, rows`` for every distinct value of each column, null included."""
    return value_counts(df, columns, k=None).select("column_name", "value", "rows")


def duplicate_count(df: DataFrame, keys: tuple[str, ...] = ("vin", "timestamp")) -> DataFrame:
    """Rows beyond the first of each key; null keys are equal to each other."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"))


def finite_values(df: DataFrame, column: str) -> DataFrame:
    v = F.col(column).cast("double")
    return df.select(v.alias("_v")).where(v.isNotNull() & ~F.isnan(v))


def histogram(spark: SparkSession, df: DataFrame, column: str, layer: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram: ``layer, bin, lower, upper, rows``, empty bins included.

    Bin ``b`` covers ``[lo + (b-1)w, lo + bw)``; the last bin also holds the
    maximum.  Equal bounds are widened by 0.5 on each side.  The two bounds are
    one small aggregate read on the driver; binning and counting stay on the
    executors.
    """
    values = finite_values(df, column)
    bounds = values.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi")).collect()[0]
    if bounds.lo is None:
        return spark.createDataFrame([], "layer string, bin int, lower double, upper double, rows bigint")
    lo, hi = float(bounds.lo), float(bounds.hi)
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    v = F.col("_v")
    guess = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int") + 1, F.lit(1)), F.lit(bins))

    def lower_of(b: Column) -> Column:
        return F.lit(lo) + (b - 1).cast("double") * F.lit(width)

    fixed = (
        F.when(v < lower_of(guess), guess - 1)
        .when((guess < bins) & (v >= lower_of(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    counts = values.groupBy(fixed.alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    b = F.col("bin")
    return all_bins.join(counts, "bin", "left").select(
        F.lit(layer).alias("layer"),
        b,
        lower_of(b).alias("lower"),
        F.when(b == bins, F.lit(hi)).otherwise(lower_of(b + 1)).alias("upper"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def hourly_volume(df: DataFrame, n: int = 24) -> DataFrame:
    """Messages per UTC hour for the ``n`` latest hours that have any."""
    counts = df.groupBy(hour_start(F.col("ts_utc")).alias("date_hour")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counts.orderBy(F.col("date_hour").desc()).limit(n)


def position_density(df: DataFrame, cell: float = 10.0) -> DataFrame:
    """Messages per grid cell of ``cell`` degrees: ``lon_cell, lat_cell, rows``."""
    lat, lon = F.col("latitude").cast("double"), F.col("longitude").cast("double")
    placed = df.where(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))
    return placed.groupBy(
        F.floor(lon / F.lit(cell)).cast("int").alias("lon_cell"),
        F.floor(lat / F.lit(cell)).cast("int").alias("lat_cell"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def busiest_key(df: DataFrame, key: str = "vin") -> DataFrame:
    """The single non-null key value with the most rows; ties go to the lower value."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col(key).asc()).limit(1).select(key)


def key_values(df: DataFrame, column: str, key: str = "vin", key_value: str | None = None) -> DataFrame:
    """Distinct values of ``column`` for one key value, null included, with row counts.

    Without ``key_value`` the busiest key is used; it is a one-row table, so the
    join broadcasts it.
    """
    if key_value is None:
        chosen = F.broadcast(busiest_key(df, key))
        rows = df.join(chosen, key, "left_semi")
    else:
        rows = df.where(F.col(key) == F.lit(key_value))
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("rows"))


def rule_violations(silver: DataFrame, max_velocity: float = 300.0) -> DataFrame:
    """Leftovers the cleaning should have removed, counted in one pass of Silver."""
    gear = F.col("gearPosition").cast("double")
    v = F.col("velocity").cast("double")
    return silver.agg(
        F.count_if(ends_with_space(F.col("manufacturer"))).cast("bigint").alias("trailing_space_names"),
        F.count_if(gear != F.floor(gear)).cast("bigint").alias("fractional_gears"),
        F.count_if((v < 0) | (v > F.lit(max_velocity))).cast("bigint").alias("speed_outliers"),
    )


def describe(df: DataFrame, column: str) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max of one column."""
    v = F.col(column).cast("double")
    q = F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    stats = df.agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        q.alias("_q"),
        F.max(v).alias("max"),
    )
    return stats.select(
        F.col("count").cast("bigint"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def first_above(df: DataFrame, column: str = "velocity", threshold: float = 300.0, n: int = 3) -> DataFrame:
    """The ``n`` earliest-arrived rows whose value exceeds the threshold."""
    v = F.col(column).cast("double")
    return df.where((v > F.lit(threshold)) & ~F.isnan(v)).orderBy("ingest_seq").limit(n)


def constant_value_keys(df: DataFrame, column: str = "velocity", key: str = "vin", min_rows: int = 100) -> DataFrame:
    """Keys with at least ``min_rows`` non-null values that are all equal."""
    rows = df.where(F.col(column).isNotNull())
    per_key = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"), F.min(column).alias("_lo"), F.max(column).alias("_hi")
    )
    return per_key.where((F.col("rows") >= min_rows) & (F.col("_lo") == F.col("_hi"))).select(
        key, "rows", F.col("_lo").alias(column)
    )


def hourly_activity(df: DataFrame) -> DataFrame:
    """Messages and distinct vehicles per UTC hour."""
    return df.groupBy(hour_start(F.col("ts_utc")).alias("date_hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("vin").alias("vehicles")
    )
