"""Wall-clock timestamp parsing and conversions that never depend on the session zone.

Event times carry no zone.  They are held as ``TIMESTAMP_NTZ`` and every
conversion here works on calendar fields, so a session or machine time zone,
daylight-saving gaps included, never shifts a value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignlens.functions.text import ColumnOrName, _col

# Zero-padded ``yyyy-MM-dd HH:mm:ss`` with hours 00-23, minutes and seconds 00-59.
STRICT_TS_PATTERN = r"^\d{4}-\d{2}-\d{2} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"

_DAY_MS = 86_400_000


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse strict ``yyyy-MM-dd HH:mm:ss`` text to a wall-clock timestamp.

    Null for anything else: unpadded fields, a ``T`` separator, bare dates and
    impossible dates such as 2014-02-30.
    """
    t = _col(text)
    # The pattern fixes the layout; the cast checks the calendar (no 2014-02-30) with no zone applied.
    return F.when(t.rlike(STRICT_TS_PATTERN), t.try_cast("timestamp_ntz"))


def parse_event_date(text: ColumnOrName) -> Column:
    """Parse strict timestamp text and keep only its calendar date."""
    return parse_timestamp(text).cast("date")


def epoch_millis(ts: ColumnOrName, zone: str = "UTC") -> Column:
    """Milliseconds since 1970-01-01 00:00:00 UTC of a wall-clock time read in ``zone``."""
    c = _col(ts)
    if zone.upper() not in ("UTC", "Z", "GMT"):
        c = F.convert_timezone(F.lit(zone), F.lit("UTC"), c)
    day_ms = F.unix_date(c.cast("date")).cast("long") * _DAY_MS
    second_ms = F.floor(F.extract(F.lit("SECOND"), c) * 1000).cast("long")
    return day_ms + (F.hour(c) * 3_600_000 + F.minute(c) * 60_000).cast("long") + second_ms


def epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a wall-clock time, without a zone."""
    c = _col(ts)
    return epoch_millis(c) * 1000 + F.floor(F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long") % 1000


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """The wall-clock time of microseconds since 1970-01-01 00:00:00."""
    seconds = (_col(micros).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def parse_epoch_millis(text: ColumnOrName, zone: str = "UTC") -> Column:
    """Parse strict timestamp text to epoch milliseconds, reading the wall clock in ``zone``."""
    return epoch_millis(parse_timestamp(text), zone)


def to_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Read a bound given as ``yyyy-MM-dd[ HH:mm:ss]`` text, a datetime or a date."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d"):
        try:
            return dt.datetime.strptime(text, fmt)
        except ValueError:
            continue
    raise ValueError(f"not a timestamp: {value!r}")


def ntz_literal(value: str | dt.datetime | dt.date) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, built from text so no zone is applied."""
    return F.lit(to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def millis_of(value: str | dt.datetime | dt.date, zone: str = "UTC") -> int:
    """Epoch milliseconds of a wall-clock bound read in ``zone``, computed on the driver."""
    from zoneinfo import ZoneInfo

    d = to_datetime(value).replace(tzinfo=ZoneInfo(zone))
    return int(round(d.timestamp() * 1000))


def _written_with_time(value: str | dt.datetime | dt.date) -> bool:
    if isinstance(value, str):
        return len(value.strip()) > len("yyyy-MM-dd")
    if isinstance(value, dt.datetime):
        return value != dt.datetime(value.year, value.month, value.day)
    return False


def day_window(
    start: str | dt.datetime | dt.date,
    end: str | dt.datetime | dt.date,
    include_start_day: bool = True,
) -> tuple[dt.datetime, dt.datetime]:
    """Half-open ``[lower, upper)`` instants covering the calendar days of ``start`` to ``end``.

    With ``include_start_day=False`` the start day is left out when ``start`` is
    written with a time of day, as older engines did when they compared a date
    with timestamp text (the date sorts before any text that extends it, even
    ``00:00:00``); a start written as a bare date keeps its day.
    """
    s, e = to_datetime(start), to_datetime(end)
    lower = dt.datetime(s.year, s.month, s.day)
    if not include_start_day and _written_with_time(start):
        lower += dt.timedelta(days=1)
    upper = dt.datetime(e.year, e.month, e.day) + dt.timedelta(days=1)
    return lower, upper
