"""Repeatable sampling and approximate aggregates within their bounds."""

import math

from pyspark.sql import functions as F

from fleetlake.operators.sampling import sample_exact
from fleetlake.operators.sketches import approx_distinct_per, heavy_hitters, hourly_quantiles
from fleetlake.plans.layers import bronze_frame, silver_frame


def test_sample_exact_size_and_repeatable(spark):
    df = spark.range(0, 20_000).select(F.col("id").alias("ingest_seq"), (F.col("id") % 13).alias("g"))
    a = sample_exact(df, 1_000, 42)
    b = sample_exact(df.repartition(7), 1_000, 42)
    got_a = sorted(r.ingest_seq for r in a.collect())
    assert len(got_a) == 1_000 == len(set(got_a))
    assert got_a == sorted(r.ingest_seq for r in b.collect())
    assert got_a != sorted(r.ingest_seq for r in sample_exact(df, 1_000, 7).collect())
    assert sample_exact(df, 50_000, 42).count() == 20_000


def test_sample_is_spread_evenly(spark):
    df = spark.range(0, 40_000).select(F.col("id").alias("ingest_seq"))
    low = sample_exact(df, 4_000, 42).where(F.col("ingest_seq") < 20_000).count()
    assert abs(low - 2_000) < 5 * math.sqrt(1_000)


def test_sketches_within_bounds(spark, small_tables):
    bronze = bronze_frame(spark, small_tables)
    exact = {r.date: r.n for r in bronze.groupBy("date").agg(F.count_distinct("vin").alias("n")).collect()}
    for r in approx_distinct_per(bronze, "date", "vin").collect():
        assert abs(r.approx_vins - exact[r.date]) <= 0.05 * exact[r.date]
    rows = bronze.where(F.col("vin").isNotNull())
    n = rows.count()
    counts = {r.vin: r.c for r in rows.groupBy("vin").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.vin: r.approx_rows for r in heavy_hitters(bronze).collect()}
    assert {v for v, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[v] >= 0.009 * n and abs(got[v] - counts[v]) <= 0.001 * n for v in got)
    silver = silver_frame(spark, small_tables)
    from fleetlake.functions.time import hour_start

    speeds = {}
    for r in silver.where(F.col("velocity").isNotNull()).select(hour_start(F.col("ts_utc")).alias("h"), "velocity").collect():
        speeds.setdefault(r.h, []).append(r.velocity)
    for r in hourly_quantiles(silver).collect():
        values = sorted(speeds[r.date_hour])
        n_h = len(values)
        assert r.rows == n_h
        for q, got_q in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n_h)
            ranks = [i + 1 for i, v in enumerate(values) if v == got_q]
            assert any(abs(k - target) <= math.ceil(0.01 * n_h) for k in ranks)
