"""Small hand-made message rows for unit tests (made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.schema import RAW_MESSAGE_SCHEMA

BATCH = 7


def seq(pos: int, batch: int = BATCH) -> int:
    return (batch << 32) + pos


def message(pos, vin="VIN00000000000001", ts="1740787200000", manufacturer="Norvik", model="Arvo",
            gear="3", velocity=50.0, door="LOCKED", wipers=False, belt="LATCHED", lat=1.0, lon=2.0,
            batch=BATCH):
    return (seq(pos, batch), batch, vin, ts, manufacturer, model, gear, velocity, door, wipers, belt, lat, lon)


def messages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RAW_MESSAGE_SCHEMA)
