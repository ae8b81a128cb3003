"""UTC time arithmetic on epoch milliseconds.

Every bucket is computed from the epoch value itself, never through the session
time zone, so a job gives the same dates and hours wherever it runs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event times: the years 1678 to 2261, as epoch milliseconds
# [1678-01-01T00:00:00Z, 2262-01-01T00:00:00Z).
MIN_EPOCH_MILLIS = -9214560000000
END_EPOCH_MILLIS = 9214646400000

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000
MICROS_PER_HOUR = 3_600_000_000


def epoch_millis_in_range(ms: Column) -> Column:
    """True when the milliseconds give an instant in the accepted year range."""
    return (ms >= F.lit(MIN_EPOCH_MILLIS)) & (ms < F.lit(END_EPOCH_MILLIS))


def millis_to_instant(ms: Column) -> Column:
    """Epoch milliseconds to a ``timestamp`` instant."""
    return F.timestamp_millis(ms)


def millis_to_date_text(ms: Column) -> Column:
    """UTC calendar day of the instant as ``yyyy-MM-dd`` text."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MILLIS_PER_DAY)).cast("int")).cast("string")


def millis_to_hour(ms: Column) -> Column:
    """UTC hour of day, 0 to 23, as smallint."""
    return F.pmod(F.floor(ms / F.lit(MILLIS_PER_HOUR)), F.lit(24)).cast("smallint")


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour that holds the instant."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def hour_label(ts: Column) -> Column:
    """An hour start as ``yyyy-MM-dd HH:mm:ss+00:00`` text, independent of the session zone."""
    micros = F.unix_micros(ts)
    days = F.floor(micros / F.lit(MICROS_PER_HOUR * 24)).cast("int")
    hour = F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")
    minute = F.pmod(F.floor(micros / F.lit(60_000_000)), F.lit(60)).cast("int")
    second = F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(60)).cast("int")
    return F.format_string(
        "%s %02d:%02d:%02d+00:00", F.date_from_unix_date(days).cast("string"), hour, minute, second
    )
