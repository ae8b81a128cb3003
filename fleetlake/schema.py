"""Declared schemas of the lake's tables.

Sources read with these schemas instead of inferring types, so a null-heavy batch
or a partition folder name can never change a column's type.
"""

from pyspark.sql import types as T

# Message fields as the feed sends them, in feed order.  Event time and gear are
# kept as text on the way in so that bad values can be recognised and counted.
FEED_FIELDS = [
    ("vin", T.StringType()),
    ("timestamp", T.StringType()),
    ("manufacturer", T.StringType()),
    ("model", T.StringType()),
    ("gearPosition", T.StringType()),
    ("velocity", T.DoubleType()),
    ("frontLeftDoorState", T.StringType()),
    ("wipersState", T.BooleanType()),
    ("driverSeatbeltState", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
]

RAW_MESSAGE_SCHEMA = T.StructType(
    [T.StructField("ingest_seq", T.LongType()), T.StructField("batch_id", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in FEED_FIELDS]
)

PARTITION_FIELDS = [T.StructField("date", T.StringType()), T.StructField("hour", T.ShortType())]


def _replace(schema: T.StructType, **types: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(f.name, types.get(f.name, f.dataType)) for f in schema.fields])


BRONZE_SCHEMA = T.StructType(
    _replace(RAW_MESSAGE_SCHEMA, timestamp=T.LongType()).fields
    + [T.StructField("ts_utc", T.TimestampType())]
    + PARTITION_FIELDS
)

SILVER_SCHEMA = _replace(BRONZE_SCHEMA, gearPosition=T.ShortType())

SILVER_FILTERED_SCHEMA = _replace(SILVER_SCHEMA, velocity=T.ShortType())

GOLD_SCHEMA = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("last_reported_timestamp", T.TimestampType()),
        T.StructField("front_left_door_state", T.StringType()),
        T.StructField("wipers_state", T.BooleanType()),
    ]
)

REPORT_CSV_SCHEMA = T.StructType(
    [
        T.StructField("date_hour", T.StringType()),
        T.StructField("vin", T.StringType()),
        T.StructField("top_velocity", T.DoubleType()),
    ]
)

VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("pattern", T.StringType()),
    ]
)

BRONZE_COLUMNS = [f.name for f in BRONZE_SCHEMA.fields]
MESSAGE_COLUMNS = [name for name, _ in FEED_FIELDS]
