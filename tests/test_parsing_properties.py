"""The number and timestamp rules on thousands of generated strings, against plain Python."""

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from campaignlens.functions import parse_timestamp, to_double, to_int

WHITE = " \t\n\x0b\f\r"
DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
SPECIAL = re.compile(r"[+-]?(nan|inf|infinity)", re.IGNORECASE)


def python_double(text):
    t = text.strip(WHITE)
    if DECIMAL.fullmatch(t) or SPECIAL.fullmatch(t):
        return float(t)
    return None


def python_int(text):
    t = text.strip(WHITE)
    if re.fullmatch(r"[+-]?\d+", t) and -(2**31) <= int(t) < 2**31:
        return int(t)
    return None


def python_timestamp(text):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def number_like(rng):
    parts = ["", "+", "-", " ", "\t", "\r"]
    body = rng.choice([
        lambda: str(rng.randint(0, 10**rng.randint(0, 12))),
        lambda: f"{rng.uniform(-1e6, 1e6):.{rng.randint(0, 6)}f}",
        lambda: f"{rng.uniform(-1, 1):e}",
        lambda: rng.choice(["nan", "NaN", "inf", "-Infinity", "INF", "infinity", "in", "na", "e5", ".", "1.2.3",
                            "12.5d", "0x1A", "1_000", "1e", "1e+", "--1", ".e1", "5.", ".5", "00012", "1,5"]),
        lambda: "".join(rng.choice("0123456789.+-eE xn") for _ in range(rng.randint(0, 8))),
    ])()
    return rng.choice(parts) + body + rng.choice(parts)


def timestamp_like(rng):
    y, mo, d = rng.randint(1, 9999), rng.randint(0, 13), rng.randint(0, 32)
    h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
    text = f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}"
    return rng.choice([text, text.replace(" ", "T"), text[:10], text + " ", f"{y}-{mo}-{d} {h}:{mi}:{s}"])


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


def test_number_and_integer_rules(spark):
    rng = random.Random(20141201)
    texts = list({number_like(rng) for _ in range(4000)})
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", to_double("t").alias("d"), to_int("t").alias("i")).collect()
    bad = [(r.t, r.d, python_double(r.t)) for r in got if not same(r.d, python_double(r.t))]
    bad += [(r.t, r.i, python_int(r.t)) for r in got if not same(r.i, python_int(r.t))]
    assert bad == []


def test_timestamp_rule(spark):
    rng = random.Random(20141215)
    texts = list({timestamp_like(rng) for _ in range(4000)})
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", parse_timestamp(F.col("t")).alias("ts")).collect()
    bad = [(r.t, r.ts, python_timestamp(r.t)) for r in got if not same(r.ts, python_timestamp(r.t))]
    assert bad == []
