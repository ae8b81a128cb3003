"""White-space handling that matches Python's notion of white space.

Spark's ``trim`` removes only the ASCII space.  Maker names arrive with tabs,
newlines, no-break and ideographic spaces, so stripping uses an explicit class of
every character that ``str.isspace`` accepts.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space code points: U+0009-U+000D, U+001C-U+001F, U+0020, U+0085,
# U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{001F}\x{0020}\x{0085}\x{00A0}\x{1680}"
    r"\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The printable ASCII characters and their full-width forms.
ASCII = "".join(map(chr, range(0x21, 0x7F)))
FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))

_EDGES = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"


def strip_unicode_space(col: Column) -> Column:
    """Remove leading and trailing white space; null stays null, inner text is untouched."""
    return F.regexp_replace(col, _EDGES, "")


def ends_with_space(col: Column) -> Column:
    """True when the text ends in one of the white-space characters above."""
    return col.rlike(rf"{WHITESPACE_CLASS}\z")


def plain_vin(vin: Column | str) -> Column:
    """A VIN without outer white space, with full-width letters as ASCII and a to z in upper case."""
    narrow = strip_unicode_space(F.translate(vin, FULL_WIDTH, ASCII))
    return F.translate(narrow, string.ascii_lowercase, string.ascii_uppercase)
