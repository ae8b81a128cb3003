"""Raw feed responses to message rows.

Only bodies of responses with status 200 that are one complete JSON array, with
nothing but white space around it, are read; every other response is set aside with
its reason.  Bodies are parsed by Python's strict JSON reader, a response at a time,
since Spark's own functions accept text after the array and refuse repeated keys
and very long bodies.  One pass over the bodies gives both the messages and the
rejections; jobs that need both store its rows.  Each array element becomes one
candidate message, numbered ``response_id * 2^32 + position`` in arrival order.

Field rules: text fields keep their text (a bare number gives its digits as sent),
``timestamp`` keeps the number or text as sent, ``velocity`` is a number or
numeric text (anything else is null), ``wipersState`` is true or false, positions
are numbers and absent keys are null.  Of repeated keys the last counts.  Fields that
the message schema doesn't declare are kept beside it as text.  JSON may escape half
of a surrogate pair, which no text column can hold; it becomes a question mark.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from math import isfinite

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlake.functions.numbers import order_key, parse_decimal_double
from fleetlake.operators.order import sequence_order
from fleetlake.schema import FEED_FIELDS, MESSAGE_COLUMNS

POSITION_BITS = 32
ROWS_PER_BATCH = 10_000
KINDS = ("null", "number", "string", "boolean")


class NumberText(str):
    """A JSON number by its text as sent."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def load_json(body: str):
    """The value of a complete JSON text; raises ``ValueError`` for anything else."""
    try:
        return json.loads(body, parse_int=NumberText, parse_float=NumberText, parse_constant=_no_constant)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error


def read_array(status: int | None, body: str | None) -> tuple[list, str | None]:
    """The elements of a response, and why it has none where its body is not read."""
    if status != 200:
        return [], "timeout" if status is None else "http_error"
    if body is None:
        return [], "empty_body"
    try:
        found = load_json(body)
    except ValueError:
        return [], "invalid_json"
    return (found, None) if isinstance(found, list) else ([], "not_an_array")


def whole_text(text: str) -> str:
    """The text with a question mark for each half of a surrogate pair."""
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def json_text(value) -> str:
    """A value read by ``load_json`` as JSON text, with its numbers as sent."""
    parts, todo = [], [value]
    while todo:  # a stack of its own, as values may be nested deeper than calls can be
        item = todo.pop()
        if isinstance(item, tuple):
            parts.append(item[0])
        elif isinstance(item, dict | list):
            pairs = item.items() if isinstance(item, dict) else ((None, x) for x in item)
            inside = [("{" if isinstance(item, dict) else "[",)]
            for i, (name, x) in enumerate(pairs):
                inside += [(", " if i else "",), ("" if name is None else json.dumps(name) + ": ",), x]
            todo += reversed([*inside, ("}" if isinstance(item, dict) else "]",)])
        else:
            parts.append(item if isinstance(item, NumberText) else json.dumps(item))
    return "".join(parts)


def field_value(value, dtype: T.DataType):
    """A JSON value as a field of the given type, or null where it is of another kind."""
    if isinstance(dtype, T.BooleanType):
        return value if isinstance(value, bool) else None
    if isinstance(dtype, T.DoubleType):
        number = float(value) if isinstance(value, NumberText) else None
        return number if number is not None and isfinite(number) else None
    return whole_text(value) if isinstance(value, str) else json.dumps(value) if isinstance(value, bool) else None


def undeclared_fields(element: dict) -> list[tuple[str, str | None]]:
    """The fields of an element that messages have no column for, as text; null stays null."""
    found = {
        whole_text(name): None if value is None else whole_text(value) if isinstance(value, str) else json_text(value)
        for name, value in element.items()
        if name not in MESSAGE_COLUMNS
    }
    return list(found.items())


ARROW_TYPES = {T.StringType: pa.string(), T.DoubleType: pa.float64(), T.BooleanType: pa.bool_()}
# A speed may be quoted, so it stays text until Spark parses it.
ELEMENT_FIELDS = [(name, T.StringType() if name == "velocity" else dtype) for name, dtype in FEED_FIELDS]
RESPONSE_FIELDS = [("requested_at", T.TimestampType()), ("http_status", T.IntegerType()), ("content_type", T.StringType())]
PARSED_SCHEMA = T.StructType(
    [T.StructField("response_id", T.LongType()), T.StructField("position", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in RESPONSE_FIELDS]
    + [T.StructField("reason", T.StringType()), T.StructField("received", T.LongType())]
    + [T.StructField(name, dtype) for name, dtype in ELEMENT_FIELDS]
    + [T.StructField("undeclared", T.MapType(T.StringType(), T.StringType()))]
)
UNDECLARED_TYPE = pa.map_(pa.string(), pa.string())


def parse_responses(responses: DataFrame) -> DataFrame:
    """One pass over all bodies: a row for every response and one for each element of its array.

    A response's own row has ``position`` -1, what is known of the response, the number of
    elements ``received`` and, if its body is not read, the ``reason``.  Elements have their
    ``position`` and fields as sent.
    """
    names = PARSED_SCHEMA.fieldNames()
    of_response = [name for name, _ in RESPONSE_FIELDS]

    def response_row(batch: pa.RecordBatch, i: int, received: int, reason: str | None) -> pa.RecordBatch:
        known = [batch["response_id"].slice(i, 1), pa.array([-1], pa.int64()), *(batch[c].slice(i, 1) for c in of_response)]
        known += [pa.array([reason], pa.string()), pa.array([received], pa.int64())]
        fields = [pa.nulls(1, ARROW_TYPES[type(dtype)]) for _, dtype in ELEMENT_FIELDS]
        return pa.RecordBatch.from_arrays([*known, *fields, pa.nulls(1, UNDECLARED_TYPE)], names)

    def element_rows(batch: pa.RecordBatch, i: int, start: int, some: list) -> pa.RecordBatch:
        n = len(some)
        some = [e if isinstance(e, dict) else {} for e in some]
        known = [pa.repeat(batch["response_id"][i], n), pa.array(range(start, start + n), pa.int64())]
        known += [pa.nulls(n, batch[c].type) for c in of_response] + [pa.nulls(n, pa.string()), pa.nulls(n, pa.int64())]
        fields = [pa.array([field_value(e.get(name), dtype) for e in some], ARROW_TYPES[type(dtype)]) for name, dtype in ELEMENT_FIELDS]
        return pa.RecordBatch.from_arrays([*known, *fields, pa.array(map(undeclared_fields, some), UNDECLARED_TYPE)], names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, status in enumerate(batch["http_status"].to_pylist()):
                found, reason = read_array(status, batch["body"][i].as_py())
                yield response_row(batch, i, len(found), reason)
                for start in range(0, len(found), ROWS_PER_BATCH):
                    yield element_rows(batch, i, start, found[start : start + ROWS_PER_BATCH])

    return responses.select("response_id", *of_response, "body").mapInArrow(parse, PARSED_SCHEMA)


def elements(parsed: DataFrame) -> DataFrame:
    """The rows of array elements."""
    return parsed.where("position >= 0")


def rejections(parsed: DataFrame) -> DataFrame:
    """The responses whose body is not read, with the ``reason``."""
    return parsed.where("position < 0 AND reason IS NOT NULL").select(
        "response_id", *(name for name, _ in RESPONSE_FIELDS), "reason"
    )


def arrival_number() -> Column:
    """``response_id * 2^32 + position``."""
    return F.shiftleft(F.col("response_id"), POSITION_BITS) + F.col("position")


def messages_from_elements(found: DataFrame, ingest_seq: Column) -> DataFrame:
    """Raw message rows, in the column layout of the polled feed, with the given arrival numbers."""
    return found.withColumn("velocity", parse_decimal_double(F.col("velocity"))).select(
        ingest_seq.cast("bigint").alias("ingest_seq"), F.col("response_id").alias("batch_id"), *MESSAGE_COLUMNS
    )


def messages_from_responses(parsed: DataFrame) -> DataFrame:
    """One raw message row per array element."""
    return messages_from_elements(elements(parsed), arrival_number())


def response_order(parsed: DataFrame) -> DataFrame:
    """Per readable response: ``n_times`` and ``order_label`` of its event times in array order."""
    # The row of the response itself has no time, so that one with an empty array is reported too.
    times = parsed.where("reason IS NULL").select("response_id", "position", order_key(F.col("timestamp")).alias("time"))
    return sequence_order(times, "response_id", "position", F.col("time"))


def _kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, NumberText):
        return "number"
    return "string" if isinstance(value, str) else "other"


def field_census(responses: DataFrame) -> DataFrame:
    """Per key found in any element object: how many elements carry it and as which JSON type."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(
                (whole_text(name), _kind(value))
                for status, body in zip(batch["http_status"].to_pylist(), batch["body"], strict=True)
                for element in read_array(status, body.as_py())[0]
                if isinstance(element, dict)
                for name, value in element.items()
            )
            fields, kinds = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(fields, pa.string()), pa.array(kinds, pa.string()), pa.array(found.values(), pa.int64())],
                ["field", "kind", "n"],
            )

    counts = responses.select("http_status", "body").mapInArrow(count, "field string, kind string, n bigint")
    of_kind = [F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("n"))), F.lit(0)).alias(f"as_{k}") for k in KINDS]
    return counts.groupBy("field").agg(F.sum("n").alias("objects"), *of_kind)
