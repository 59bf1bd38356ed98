"""The CSV dialect against Python's csv module, line by line, on the raw-line tables."""

import csv
import datetime as dt
import os
import re

from campaignlens.sources import read_events_csv
from campaignlens.tables import Tables

NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$|^\s*[+-]?(nan|inf|infinity)\s*$", re.I)
TIMESTAMP = re.compile(r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d$")


def fields(line):
    rows = list(csv.reader([line], quotechar='"', doublequote=True))
    return rows[0] if rows else [""]


def kpi_by_python(line):
    f = fields(line)
    if len(f) != 3 or any(x != "" and not NUMBER.match(x) for x in f[1:]):
        return None
    return (f[0] or None, float(f[1]) if f[1] else None, float(f[2]) if f[2] else None)


def event_by_python(line):
    f = fields(line)
    if len(f) != 4:
        return None
    if line.endswith("\r") and not line.endswith('"\r'):
        f[3] += "\r"  # Python's reader drops a final carriage return; in an unquoted field it is text.
    ts = None
    if f[2]:
        if not TIMESTAMP.match(f[2]):
            return None
        try:
            ts = dt.datetime.strptime(f[2], "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    code = None
    if f[3]:
        if not re.fullmatch(r"[+-]?\d+", f[3]) or not -(2**31) <= int(f[3]) < 2**31:
            return None
        code = int(f[3])
    return (f[0] or None, f[1] or None, ts, code)


def test_event_csv_matches_python_csv(spark, sf001):
    lines = Tables(spark, sf001).event_lines
    want = {}
    for r in lines.collect():
        v = event_by_python(r.line)
        if v is not None:
            want[(r.file_name, r.line_no)] = v
    got = {
        (r.file_name, r.line_no): (r.consumer_id, r.campaign_name, r.event_ts, r.event_type_id)
        for r in read_events_csv(lines).collect()
    }
    assert got == want
