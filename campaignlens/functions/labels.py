"""Segment flags and slab labels for KPI ranges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignlens.functions.text import ColumnOrName, _col


def format_bound(value: float) -> str:
    """The shortest decimal that reads back as the same double, with ``.0`` when whole.

    ``10.0``, ``2.5`` and ``10000000.0``; never exponent notation.
    """
    text = repr(float(value))
    if "e" in text or "E" in text:
        text = format(Decimal(text), "f")
    if "." not in text and text.lstrip("+-").isdigit():
        text += ".0"
    return text


def slab_text(lo: float, hi: float) -> str:
    """Label of the inclusive range ``[lo, hi]``, such as ``10.0 - 50.0``."""
    return f"{format_bound(lo)} - {format_bound(hi)}"


def in_range(c: ColumnOrName, lo: float, hi: float) -> Column:
    """``lo <= c <= hi`` on doubles; null values are never in range."""
    col = _col(c)
    return (col >= F.lit(float(lo))) & (col <= F.lit(float(hi)))


def segment_flag(c: ColumnOrName, lo: float, hi: float) -> Column:
    """1 inside the inclusive range, otherwise 0 (null values included)."""
    return F.when(in_range(c, lo, hi), F.lit(1)).otherwise(F.lit(0))


def slab_label(c: ColumnOrName, lo: float, hi: float) -> Column:
    """The range's label inside the range, otherwise null."""
    return F.when(in_range(c, lo, hi), F.lit(slab_text(lo, hi)))
