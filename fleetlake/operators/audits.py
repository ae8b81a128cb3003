"""Audits of the cleaning: what each rule drops or changes, and why.

Every audit starts from the raw feed rows and tags each with the first cleaning
step it fails, so counts and quarantined rows always agree with what Silver
keeps.  Counting is one aggregation with map-side combining; the only join is
between rows that pass every filter and the per-key maximum of ``ingest_seq``,
which tells the surviving copy of each ``(vin, timestamp)`` from the superseded
ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.text import strip_unicode_space
from fleetlake.operators.bronze import usable_event_millis
from fleetlake.operators.cleaning import GEAR_WORDS, gear_number, has_vin

REASONS = ("invalid_timestamp", "missing_vin", "invalid_gear", "superseded_duplicate")


def _first_failure(ts_ms: Column, vin: Column, gear: Column) -> Column:
    return (
        F.when(ts_ms.isNull(), F.lit("invalid_timestamp"))
        .when(~has_vin(vin), F.lit("missing_vin"))
        .when(gear_number(gear).isNull(), F.lit("invalid_gear"))
    )


def tag_failures(raw: DataFrame) -> DataFrame:
    """Raw rows with ``_ts`` (usable event millis) and ``_reason`` (first failed filter or null)."""
    ts_ms = usable_event_millis(F.col("timestamp"))
    tagged = raw.withColumn("_ts", ts_ms)
    return tagged.withColumn(
        "_reason", _first_failure(F.col("_ts"), F.col("vin"), F.col("gearPosition"))
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Every raw row that does not reach Silver, with the first rule it fails.

    Columns: ``ingest_seq, batch_id, vin, timestamp, gearPosition, reason`` with
    raw values unchanged.
    """
    tagged = tag_failures(raw)
    passing = tagged.where(F.col("_reason").isNull())
    newest = passing.groupBy("vin", "_ts").agg(F.max("ingest_seq").alias("_kept_seq"), F.count(F.lit(1)).alias("_copies"))
    superseded = (
        passing.join(newest.where("_copies > 1"), ["vin", "_ts"])
        .where(F.col("ingest_seq") < F.col("_kept_seq"))
        .withColumn("_reason", F.lit("superseded_duplicate"))
    )
    failed = tagged.where(F.col("_reason").isNotNull())
    cols = [
        "ingest_seq",
        "batch_id",
        "vin",
        F.col("timestamp").cast("string").alias("timestamp"),
        F.col("gearPosition").cast("string").alias("gearPosition"),
        F.col("_reason").alias("reason"),
    ]
    return failed.select(*cols).unionByName(superseded.select(*cols))


def _total(name: str) -> Column:
    return F.sum(name).cast("bigint")


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Per cleaning rule: rows entering that step and rows it drops or changes.

    Rows: ``invalid_timestamp``, ``manufacturer_trimmed``, ``missing_vin``,
    ``neutral_replaced``, ``reverse_replaced``, ``invalid_gear`` and
    ``duplicate_key``.  The first aggregation groups passing rows by their key
    (all failing rows share one group, combined map-side), the second adds the
    groups up; ``duplicate_key`` is passing rows minus distinct keys.
    """
    tagged = tag_failures(raw)
    reason = F.col("_reason")
    ts_ok = F.col("_ts").isNotNull()
    manufacturer = F.col("manufacturer").cast("string")
    changed = ts_ok & manufacturer.isNotNull() & (strip_unicode_space(manufacturer) != manufacturer)
    enters_gear = ts_ok & has_vin(F.col("vin"))
    gear_text = F.col("gearPosition").cast("string")
    passes = reason.isNull()
    per_key = tagged.groupBy(
        passes.alias("_pass"),
        F.when(passes, F.col("vin")).alias("_vin"),
        F.when(passes, F.col("_ts")).alias("_k"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~ts_ok).alias("invalid_timestamp"),
        F.count_if(changed).alias("manufacturer_trimmed"),
        F.count_if(ts_ok & ~has_vin(F.col("vin"))).alias("missing_vin"),
        F.count_if(enters_gear).alias("gear_in"),
        *[
            F.count_if(enters_gear & (gear_text == F.lit(word))).alias(f"{word.lower()}_replaced")
            for word in GEAR_WORDS
        ],
        F.count_if(reason == F.lit("invalid_gear")).alias("invalid_gear"),
        F.count_if(passes).alias("dedup_in"),
    )
    sums = per_key.agg(
        _total("rows").alias("rows"),
        _total("invalid_timestamp").alias("invalid_timestamp"),
        _total("manufacturer_trimmed").alias("manufacturer_trimmed"),
        _total("missing_vin").alias("missing_vin"),
        _total("gear_in").alias("gear_in"),
        _total("neutral_replaced").alias("neutral_replaced"),
        _total("reverse_replaced").alias("reverse_replaced"),
        _total("invalid_gear").alias("invalid_gear"),
        _total("dedup_in").alias("dedup_in"),
        F.count_if(F.col("_pass")).cast("bigint").alias("keys"),
    )
    bronze_rows = F.col("rows") - F.col("invalid_timestamp")
    entries = [
        ("invalid_timestamp", F.col("rows"), F.col("invalid_timestamp")),
        ("manufacturer_trimmed", bronze_rows, F.col("manufacturer_trimmed")),
        ("missing_vin", bronze_rows, F.col("missing_vin")),
        ("neutral_replaced", F.col("gear_in"), F.col("neutral_replaced")),
        ("reverse_replaced", F.col("gear_in"), F.col("reverse_replaced")),
        ("invalid_gear", F.col("gear_in"), F.col("invalid_gear")),
        ("duplicate_key", F.col("dedup_in"), F.col("dedup_in") - F.col("keys")),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("rule"),
                F.coalesce(n_in, F.lit(0)).cast("bigint").alias("rows_in"),
                F.coalesce(n_hit, F.lit(0)).cast("bigint").alias("rows_affected"),
            )
            for name, n_in, n_hit in entries
        ]
    )
    return sums.select(F.inline(rows))


def rejected_gear_values(bronze: DataFrame) -> DataFrame:
    """Distinct raw gears that gear standardisation drops, with their row counts.

    Input is Bronze; only rows with a non-empty VIN reach that step.
    """
    entering = bronze.where(has_vin(F.col("vin")))
    per_value = entering.groupBy(F.col("gearPosition").cast("string").alias("gear_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_value.where(gear_number(F.col("gear_value")).isNull())


def changed_manufacturer_names(bronze: DataFrame) -> DataFrame:
    """Distinct maker names that white-space stripping changes: ``original, stripped, rows``."""
    per_name = (
        bronze.where(F.col("manufacturer").isNotNull())
        .groupBy(F.col("manufacturer").alias("original"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    stripped = strip_unicode_space(F.col("original"))
    return per_name.where(stripped != F.col("original")).select(
        "original", stripped.alias("stripped"), "rows"
    )


def duplicate_key_conflicts(bronze: DataFrame) -> DataFrame:
    """Repeated ``(vin, timestamp)`` keys whose copies differ in some message column.

    ``versions`` counts distinct combinations of every column but ``ingest_seq``
    and ``batch_id``; both aggregation levels combine map-side, so a key
    repeated millions of times costs one row per task before the shuffle.
    """
    rows = bronze.where(has_vin(F.col("vin")))
    content = [c for c in rows.columns if c not in ("ingest_seq", "batch_id")]
    versions = rows.groupBy(*content).agg(
        F.count(F.lit(1)).alias("_copies"), F.max("ingest_seq").alias("_seq")
    )
    per_key = versions.groupBy("vin", "timestamp").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
        F.max("_seq").alias("kept_seq"),
    )
    return per_key.where(F.col("versions") >= 2)


def failed_ingest_batches(batches: DataFrame, messages: DataFrame) -> DataFrame:
    """Requests that timed out, failed or returned fewer messages than asked."""
    received = messages.groupBy("batch_id").agg(F.count(F.lit(1)).alias("received_count"))
    joined = batches.join(received, "batch_id", "left").withColumn(
        "received_count", F.coalesce(F.col("received_count"), F.lit(0)).cast("bigint")
    )
    status = F.col("http_status")
    issue = (
        F.when(status.isNull(), F.lit("timeout"))
        .when(status != 200, F.lit("http_error"))
        .when(F.col("received_count") < F.col("requested_amount"), F.lit("short_response"))
    )
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "batch_id", "requested_at", "http_status", "requested_amount", "received_count", "issue"
    )
