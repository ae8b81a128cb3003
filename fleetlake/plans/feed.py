"""Jobs over raw feed responses: landing their messages, auditing their order and fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.bronze import land_bronze, usable_event_millis
from fleetlake.operators.running import running_before
from fleetlake.plans.layers import LakePaths, land_messages
from fleetlake.session import new_run_dir, scratch_dir
from fleetlake.sinks.lake import write_landing, write_snapshot
from fleetlake.sources import feed
from fleetlake.sources.lake import read_bronze
from fleetlake.sources.tables import read_feed_responses

POLL_LOG_SCHEMA = "response_id bigint, received bigint, first_seq bigint"


def parsed_once(responses: DataFrame, path: str) -> DataFrame:
    """The rows of ``parse_responses``, stored at ``path`` so that no body is parsed twice."""
    feed.parse_responses(responses).write.parquet(path)
    return responses.sparkSession.read.schema(feed.PARSED_SCHEMA).parquet(path)


def land_feed_responses(responses: DataFrame, lake: LakePaths, mode: str = "errorifexists") -> DataFrame:
    """Parse responses, land their messages as Bronze, then set rejected ones aside.

    Rejections of earlier runs stay.  Fields that messages have no column for land in a
    table beside Bronze.  Returns the rejected responses.
    """
    parsed = parsed_once(responses, new_run_dir(responses.sparkSession, "parsed-responses"))
    land_messages(feed.messages_from_responses(parsed), lake.bronze, mode=mode)
    undeclared_values(parsed).write.mode("append").parquet(lake.undeclared)
    rejected = feed.rejections(parsed)
    rejected.write.mode("append").parquet(f"{lake.root}/rejected_responses")
    return rejected


def undeclared_values(parsed: DataFrame) -> DataFrame:
    """``ingest_seq, field, value``: the undeclared fields of every message with a usable event time."""
    with_time = feed.elements(parsed).where(usable_event_millis(F.col("timestamp")).isNotNull())
    return with_time.select(feed.arrival_number().alias("ingest_seq"), F.explode("undeclared").alias("field", "value"))


def land_polls(spark: SparkSession, polls: DataFrame, lake: LakePaths) -> None:
    """Append the messages of polls not yet seen to Bronze, numbered on from the last run.

    Polls are taken in ``response_id`` order; each element of an accepted one takes
    the next ``ingest_seq``.  The poll log is written last, and a run that stopped
    before that replaces what it had written.
    """
    log_path = f"{lake.state}/polls"
    last = read_poll_log(spark, lake).agg(F.max("response_id").alias("id"), F.max(F.col("first_seq") + F.col("received")).alias("seq")).first()
    landing = 0 if last.id is None else last.id + 1
    new = polls if last.id is None else polls.where(F.col("response_id") > last.id)
    with scratch_dir(spark, "polls") as scratch:
        parsed = parsed_once(new, f"{scratch}/parsed")
        received = parsed.where("position < 0").select("response_id", "received")
        log = running_before(received, "response_id", "received", "before", F.sum).select(
            "response_id", "received", (F.coalesce("before", F.lit(0)) + F.lit(last.seq or 0)).alias("first_seq")
        )
        log.write.parquet(f"{scratch}/log")
        log = spark.read.schema(POLL_LOG_SCHEMA).parquet(f"{scratch}/log")
        numbered = feed.elements(parsed).drop("received").join(log, "response_id")
        messages = feed.messages_from_elements(numbered, F.col("first_seq") + F.col("position"))
        write_landing(land_bronze(messages), lake.bronze, landing)
        write_snapshot(feed.rejections(parsed), f"{lake.root}/rejected_polls/landing={landing}")
        if not log.isEmpty():
            write_snapshot(log, f"{log_path}/landing={landing}")


def read_poll_log(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """The polls landed so far, with the first arrival number of each."""
    try:
        return spark.read.schema(POLL_LOG_SCHEMA).parquet(f"{lake.state}/polls").select("response_id", "received", "first_seq")
    except AnalysisException:
        return spark.createDataFrame([], POLL_LOG_SCHEMA)


def read_rejected_polls(spark: SparkSession, lake: LakePaths) -> DataFrame:
    """The polls set aside so far, with their reason."""
    return spark.read.parquet(f"{lake.root}/rejected_polls")


def poll_outcomes(polls: DataFrame, rejected: DataFrame, log: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per poll: its outcome and how many messages it brought, dropped, repeated and added."""
    faults = rejected.select("response_id", F.when(F.col("reason").isin("timeout", "http_error"), F.col("reason")).otherwise("invalid_body").alias("outcome"))
    # The first arrival of each message is the one that was new.
    firsts = bronze.groupBy("vin", "timestamp").agg(F.min(F.struct("ingest_seq", "batch_id")).alias("first"))
    fresh = firsts.groupBy(F.col("first.batch_id").alias("response_id")).agg(F.count(F.lit(1)).alias("fresh"))
    landed = bronze.groupBy(F.col("batch_id").alias("response_id")).agg(F.count(F.lit(1)).alias("landed"))
    rows = polls.select("response_id").join(faults, "response_id", "left").join(log, "response_id", "left")
    rows = rows.join(landed, "response_id", "left").join(fresh, "response_id", "left")
    rows = rows.fillna(0, ["received", "landed", "fresh"]).fillna("ok", ["outcome"])
    return rows.select(
        "response_id",
        "outcome",
        "received",
        (F.col("received") - F.col("landed")).alias("dropped"),
        (F.col("landed") - F.col("fresh")).alias("known"),
        "fresh",
    )


def land_feed_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after landing every poll of the feed."""
    lake = LakePaths(new_run_dir(spark, "polls"))
    land_polls(spark, read_feed_responses(spark, tables_dir, "feed_polls"), lake)
    return read_bronze(spark, lake.bronze)


def feed_poll_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every poll brought, stored next to the Bronze it landed in."""
    lake = LakePaths(new_run_dir(spark, "poll_log"))
    polls = read_feed_responses(spark, tables_dir, "feed_polls")
    land_polls(spark, polls, lake)
    path = f"{lake.root}/reports/feed_polls"
    outcomes = poll_outcomes(polls, read_rejected_polls(spark, lake), read_poll_log(spark, lake), read_bronze(spark, lake.bronze))
    write_snapshot(outcomes, path)
    return spark.read.parquet(path)


def ingest_feed_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze landed from the raw response bodies, read back from its partitioned files."""
    lake = LakePaths(new_run_dir(spark, "feed_bronze"))
    land_feed_responses(read_feed_responses(spark, tables_dir), lake)
    return read_bronze(spark, lake.bronze)


def audit_feed_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per readable response, whether its messages arrive sorted by event time."""
    return feed.response_order(feed.parse_responses(read_feed_responses(spark, tables_dir)))


def feed_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields found in feed messages and the JSON types each carries."""
    return feed.field_census(read_feed_responses(spark, tables_dir))


def land_undeclared_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fields of landed feed messages that Bronze has no column for, from the table beside it."""
    lake = LakePaths(new_run_dir(spark, "undeclared"))
    land_feed_responses(read_feed_responses(spark, tables_dir), lake)
    return spark.read.parquet(lake.undeclared)


def ingest_http_feed(
    spark: SparkSession, url: str | Sequence[str], bronze_path: str, amount: int = 10_000, requests: int = 1
) -> dict[str, int]:
    """Poll the live feed ``requests`` times for ``amount`` messages and append them to Bronze.

    Requests are numbered on from the greatest ``batch_id`` in Bronze, so later polls
    have greater arrival numbers.  Any failed request fails the job before anything is
    written.  Returns the row counts observed while landing.
    """
    from fleetlake.sources.http_feed import http_feed_messages

    try:
        last = read_bronze(spark, bronze_path).agg(F.max("batch_id")).first()[0]
    except AnalysisException:  # the first poll finds no Bronze yet
        last = None
    first_id = 0 if last is None else last + 1
    messages = http_feed_messages(spark, url, amount=amount, requests=requests, first_response_id=first_id)
    return land_messages(messages, bronze_path, mode="append").counts
