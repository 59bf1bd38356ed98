"""Column expressions that cut raw report lines into fields."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(line: ColumnOrName) -> Column:
    """Delete every double quote wherever it stands; nothing else changes."""
    return F.translate(_col(line), '"', "")


def split_fields(line: ColumnOrName, sep: str = ",") -> Column:
    """Split at every ``sep``: empty fields are kept, an empty line is one empty field."""
    return F.split(_col(line), re.escape(sep), -1)


def plain_fields(line: ColumnOrName, sep: str = ",") -> Column:
    """The plain rule of the report jobs: delete quotes, then split at every comma.

    Quotes do not protect separators, so a quoted field holding a comma is cut.
    """
    return split_fields(strip_quotes(line), sep)


def field(fields: ColumnOrName, position: int) -> Column:
    """Field ``position`` (0-based) of an array of fields, null when the line is short."""
    return F.try_element_at(_col(fields), F.lit(position + 1))


def first_token(line: ColumnOrName) -> Column:
    """Text before the first space (U+0020); the whole line when it holds none."""
    return F.substring_index(_col(line), " ", 1)
