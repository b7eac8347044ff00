"""Cleaning and strict parsing of string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's White_Space characters and the four information separators, in code point order.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
STRICT_INT_PATTERN = r"\A-?[0-9]+\z"


def strip_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def parse_strict_int(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer; null if invalid. A plain cast allows padding."""
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("int"))


def parse_strict_decimal(text: Column) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double; null if invalid."""
    return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
