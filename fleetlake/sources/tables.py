"""Readers for the input tables of the lake.

Each reader selects the declared columns and casts them to their declared types,
so jobs see one stable schema and Parquet column pruning still applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.schema import RAW_MESSAGE_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types.

    Declared columns that the input lacks stay absent, so cleaning steps can
    detect and skip them; columns the schema does not declare are dropped.
    """
    present = set(df.columns)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in present]
    )


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The polled feed: one row per message received, as sent."""
    return conform(spark.read.parquet(table_path(tables_dir, "telemetry_messages")), RAW_MESSAGE_SCHEMA)


def read_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log: one row per request made to the feed."""
    df = spark.read.parquet(table_path(tables_dir, "ingest_batches"))
    return df.select(
        F.col("batch_id").cast("bigint"),
        F.col("requested_amount").cast("int"),
        F.col("requested_at").cast("timestamp"),
        F.col("received_at").cast("timestamp"),
        F.col("http_status").cast("int"),
    )


def read_feed_responses(spark: SparkSession, tables_dir: str, name: str = "feed_responses") -> DataFrame:
    """Raw response bodies of feed requests, from the table ``name``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(
        F.col("response_id").cast("bigint"),
        F.col("requested_amount").cast("int"),
        F.col("requested_at").cast("timestamp"),
        F.col("http_status").cast("int"),
        F.col("content_type").cast("string"),
        F.col("body").cast("string"),
    )


def read_state_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A last-state table published by an earlier run."""
    df = spark.read.parquet(table_path(tables_dir, "vin_state_snapshot"))
    return df.select(
        F.col("vin").cast("string"),
        F.col("last_reported_timestamp").cast("timestamp"),
        F.col("front_left_door_state").cast("string"),
        F.col("wipers_state").cast("boolean"),
    )


def read_scan_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text-scan rules: pattern, target columns and whether each is in force."""
    df = spark.read.parquet(table_path(tables_dir, "scan_rules"))
    return df.select(
        F.col("rule_id").cast("bigint"),
        F.col("rule_name").cast("string"),
        F.col("pattern").cast("string"),
        F.col("columns").cast("array<string>"),
        F.col("enabled").cast("boolean"),
    )
