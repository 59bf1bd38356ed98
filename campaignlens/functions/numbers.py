"""Strict number parsing for text fields.

A number is a decimal with optional sign, point and exponent, or ``nan``,
``inf`` or ``infinity`` in any case, with white space (spaces, tabs, carriage
returns) allowed around it.  Anything else, an empty field included, is not a
number and parses to null, so callers can quarantine the line instead of
silently turning bad text into zero.

Each field costs one trim, one pattern test and one cast: the pattern decides
validity (Spark's cast alone would also accept forms such as ``12.5d``) and the
cast produces the value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignlens.functions.text import ColumnOrName, _col

NUMBER_PATTERN = r"^(?:[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|(?i:[+-]?(?:nan|inf|infinity)))\z"
INTEGER_PATTERN = r"^[+-]?\d+\z"
# White space allowed around a number: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def trim_space(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space, tabs and carriage returns included."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def to_double(c: ColumnOrName) -> Column:
    """Parse a number to a double; null when the text is not a number."""
    t = trim_space(c)
    # Spark's cast reads nan/inf/infinity in any case but not a signed nan.
    value = F.when(F.lower(t).isin("+nan", "-nan"), F.lit(float("nan"))).otherwise(t.try_cast("double"))
    return F.when(t.rlike(NUMBER_PATTERN), value)


def is_number(c: ColumnOrName) -> Column:
    """True when the text is a number by the rule above; false for null."""
    return to_double(c).isNotNull()


def to_float32(c: ColumnOrName) -> Column:
    """Parse a number, hold it as a 32-bit float and widen it back to double."""
    return to_double(c).cast("float").cast("double")


def to_int(c: ColumnOrName) -> Column:
    """Parse an integer with white space allowed around it; null otherwise (or when it overflows)."""
    t = trim_space(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_integer(c: ColumnOrName) -> Column:
    """True for optional sign and digits (leading zeros allowed) that fit an int."""
    return to_int(c).isNotNull()


_PARSERS = {
    "double": to_double,
    "float": lambda c: to_double(c).cast("float"),
    "int": to_int,
}


def strict_cast(c: ColumnOrName, to: str) -> Column:
    """Convert text to ``double``, ``float``, ``int`` or ``string``, failing on text that is not valid.

    A null stays null; any other text that the number rules reject stops the
    job with an error that names the text, so bad input is never turned into a
    null or a zero silently (whatever the session's ANSI setting).
    """
    col = _col(c)
    if to == "string":
        return col.cast("string")
    if to not in _PARSERS:
        raise ValueError(f"cannot convert text to {to!r}")
    value = _PARSERS[to](col)
    bad = F.raise_error(F.concat(F.lit(f"not a valid {to}: "), col))
    return F.when(col.isNull(), F.lit(None).cast(to)).when(value.isNull(), bad.cast(to)).otherwise(value)
