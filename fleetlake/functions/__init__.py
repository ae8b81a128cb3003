"""Column-level helpers: lenient number parsing, white-space stripping, UTC time math."""

from fleetlake.functions.numbers import (
    parse_decimal_double,
    parse_truncated_long,
)
from fleetlake.functions.text import strip_unicode_space, WHITESPACE_CLASS
from fleetlake.functions.time import (
    epoch_millis_in_range,
    hour_start,
    millis_to_date_text,
    millis_to_hour,
    millis_to_instant,
)

__all__ = [
    "parse_decimal_double",
    "parse_truncated_long",
    "strip_unicode_space",
    "WHITESPACE_CLASS",
    "epoch_millis_in_range",
    "hour_start",
    "millis_to_date_text",
    "millis_to_hour",
    "millis_to_instant",
]
