"""Lenient number parsing for text fields of the feed.

A value is numeric when, without surrounding white space, it is a finite decimal
number: optional sign, digits, optional fraction, optional exponent (``12``,
``-3.5``, ``.5``, ``1.74e12``).  Anything else, including ``NaN``, ``inf``,
``0x10`` or ``1D``, is not a number.

Integral results are truncated toward zero.  They are taken from the digits of
the text, also in exponent form, so ``1740832454216.999`` and
``1.740832454216999e12`` both give exactly ``1740832454216``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions.text import WHITESPACE_CLASS

NUMBER_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"

# The whole text: white space, one number (captured), white space.  One match
# both checks the form and strips the padding, so each value is scanned once.
_PADDED_NUMBER = (
    rf"^{WHITESPACE_CLASS}*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
    rf"{WHITESPACE_CLASS}*\z"
)


def number_text(text: Column) -> Column:
    """The stripped text when it is a finite decimal number, else the empty string; null stays null."""
    return F.regexp_extract(text, _PADDED_NUMBER, 1)


def is_number_text(text: Column) -> Column:
    """True when the stripped text is a finite decimal number."""
    return number_text(text) != F.lit("")


# More digits than any finite double has before its decimal point.
MOST_DIGITS = 310


def _shifted_digits(number: Column) -> Column:
    """The digits before the decimal point of a number in exponent form, with its sign."""
    mantissa = F.substring_index(number, "e", 1)
    power = F.substring_index(number, "e", -1).try_cast("int")
    digits = F.regexp_replace(mantissa, "[^0-9]", "")
    significant = F.ltrim(digits, F.lit("0"))
    before_point = F.length(F.regexp_replace(F.substring_index(mantissa, ".", 1), "[^0-9]", ""))
    size = F.least(before_point + power - F.length(digits) + F.length(significant), F.lit(MOST_DIGITS))
    whole = F.when((size > 0) & (significant != ""), F.rpad(significant, size, "0")).otherwise(F.lit("0"))
    return F.concat(F.when(mantissa.startswith("-"), F.lit("-")).otherwise(F.lit("")), whole)


def _whole_part(number: Column, integral_type: str) -> Column:
    """A number as matched by the pattern, truncated toward zero; null for the empty text."""
    integer_part = F.substring_index(number, ".", 1)
    return (
        F.when(number == F.lit(""), F.lit(None).cast(integral_type))
        .when(F.lower(number).contains("e"), _shifted_digits(F.lower(number)).try_cast(integral_type))
        .when(integer_part.isin("", "+", "-"), F.lit(0).cast(integral_type))
        .otherwise(integer_part.try_cast(integral_type))
    )


def _truncated(text: Column, integral_type: str) -> Column:
    """Numeric text truncated toward zero, by the full pattern.

    An array of one element binds the matched number, so the pattern runs once.  It also keeps
    the many steps after it out of the code that Spark generates for every row, which is then
    small enough for the JVM to compile soon instead of running it interpreted.
    """
    return F.transform(F.array(number_text(text)), lambda number: _whole_part(number, integral_type))[0]


def _edges_are_digits(text: Column) -> Column:
    """The text starts with a digit or sign and ends with a digit."""
    first, last = F.substring(text, 1, 1), F.substring(text, -1, 1)
    return last.between("0", "9") & (first.between("0", "9") | first.isin("+", "-"))


def parse_truncated_long(text: Column) -> Column:
    """Numeric text truncated toward zero as bigint; null for non-numbers and overflow.

    Plain integers, the usual case, take a regex-free path: with a digit or sign
    at the start and a digit at the end, Spark's cast accepts exactly the
    ``[+-]digits`` texts, with the same value.  Everything else goes through the
    full pattern.  This keeps the parse cheap where the optimizer repeats it,
    such as in a null filter pushed below the projection that parses.
    """
    plain = text.try_cast("bigint")
    return F.when(_edges_are_digits(text) & plain.isNotNull(), plain).otherwise(_truncated(text, "bigint"))


def order_key(text: Column) -> Column:
    """A value that orders numeric texts by size, truncated toward zero; null for non-numbers.

    The double orders numbers of any finite size, and the decimal tells apart
    those of up to 38 digits that round to the same double.
    """
    exact = _truncated(text, "decimal(38,0)")
    size = F.coalesce(exact.cast("double"), parse_decimal_double(text))
    return F.when(size.isNotNull(), F.struct(size.alias("size"), exact.alias("exact")))


def finite_or_null(value: Column) -> Column:
    """A floating-point column with NaN and infinities turned into null."""
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_decimal_double(text: Column) -> Column:
    """Numeric text as a finite double; null for non-numbers and values too large for a double.

    The number form admits no NaN, so only overflow to infinity needs a check.
    """
    value = F.when(number_text(text) != F.lit(""), number_text(text).try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)
