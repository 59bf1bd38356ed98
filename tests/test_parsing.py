"""Line cutting and strict parsing of numbers, codes and timestamps."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campaignlens.functions import (
    epoch_millis,
    first_token,
    format_bound,
    is_number,
    parse_timestamp,
    slab_text,
    to_double,
    to_int,
)
from campaignlens.sources import (
    classify_event_lines,
    read_events_csv,
)


def lines_df(spark, texts):
    return spark.createDataFrame(
        [("f.csv", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string"
    )


def one(spark, expr, value, typ="string"):
    return spark.createDataFrame([(value,)], f"v {typ}").select(expr(F.col("v")).alias("r")).collect()[0].r


@pytest.mark.parametrize("text", [" 12.5 ", "1.250e+01", "+12.5", "12.5\r", "\t3\t", "nan", "INF", "-Infinity", ".5", "5."])
def test_numbers_accepted(spark, text):
    assert one(spark, is_number, text) is True
    assert one(spark, to_double, text) is not None


@pytest.mark.parametrize("text", ["12.5d", "0x10", "", "n/a", "-", "NULL", "x", "1_000", "1.2.3", "e5"])
def test_numbers_rejected(spark, text):
    assert one(spark, is_number, text) is False
    assert one(spark, to_double, text) is None


@pytest.mark.parametrize("text,value", [("05", 5), (" 5", 5), ("+5", 5), ("5\r", 5), ("-7", -7)])
def test_codes_accepted(spark, text, value):
    assert one(spark, to_int, text) == value


@pytest.mark.parametrize("text", ["5.0", "five", "", "99999999999"])
def test_codes_rejected(spark, text):
    assert one(spark, to_int, text) is None


@pytest.mark.parametrize(
    "text", ["2014-12-3 9:05:07", "2014-12-03T09:05:07", "2014-12-03", "2014-02-30 00:00:00",
             "2014-12-03 24:00:00", "2014-12-03 23:59:60", " 2014-12-03 09:05:07"]
)
def test_timestamps_rejected(spark, text):
    assert one(spark, parse_timestamp, text) is None


def test_timestamp_accepted(spark):
    assert one(spark, parse_timestamp, "2014-12-01 05:36:55") == dt.datetime(2014, 12, 1, 5, 36, 55)


def test_epoch_millis_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.sql("SELECT TIMESTAMP_NTZ'2014-03-09 02:30:00' AS t").select(epoch_millis("t")).collect()[0][0]
        got2 = spark.sql("SELECT TIMESTAMP_NTZ'2014-12-01 05:36:55' AS t").select(epoch_millis("t")).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == 1394332200000
    assert got2 == 1417412215000


def test_epoch_millis_in_a_zone(spark):
    got = spark.sql("SELECT TIMESTAMP_NTZ'2014-12-01 05:36:55' AS t").select(epoch_millis("t", "Asia/Kolkata")).collect()
    assert got[0][0] == 1417412215000 - 19800000


def test_first_token(spark):
    assert one(spark, first_token, "CU1 ,2,3") == "CU1"
    assert one(spark, first_token, " x") == ""
    assert one(spark, first_token, "a\tb") == "a\tb"


def test_bound_labels():
    assert format_bound(10) == "10.0"
    assert format_bound(2.5) == "2.5"
    assert format_bound(1e7) == "10000000.0"
    assert format_bound(1e16) == "10000000000000000.0"
    assert slab_text(10.0, 50.0) == "10.0 - 50.0"


# Malformed KPI lines, made up for the test, and what each dialect makes of them.
MALFORMED = ['"c1","10.0","1"', "c1,10,1,9", "c1,10", "c1,,1", "c1,x,1", "ID,K1,K2", '"c,1",10,1', 'c"1,10,1', ""]


def test_event_rules(spark):
    texts = [
        "c1,A,2014-12-01 05:36:55,05",
        "c1,A,2014-12-1 05:36:55,5",
        "c1,A,2014-12-01 05:36:55,5.0",
        "c1,A",
        '"c1","A,x",2014-12-01 05:36:55,5',
        "c1,A,2014-12-01 05:36:55,5,sms",
    ]
    got = {r.line_no: (r.reason, r.event_type_id) for r in classify_event_lines(lines_df(spark, texts)).collect()}
    assert got == {
        1: (None, 5),
        2: ("bad_timestamp", 5),
        3: ("bad_code", None),
        4: ("too_few_fields", None),
        5: ("bad_timestamp", None),
        6: (None, 5),
    }


def test_event_csv_rule(spark):
    texts = ['c1,"A,x",2014-12-01 05:36:55,05', "c1,A,2014-12-01 05:36:55, 5", "c1,A,,", "c1,A,x,5,sms"]
    got = {r.line_no: (r.campaign_name, r.event_ts, r.event_type_id) for r in read_events_csv(lines_df(spark, texts)).collect()}
    assert got == {1: ("A,x", dt.datetime(2014, 12, 1, 5, 36, 55), 5), 3: ("A", None, None)}


def test_cast_fields_converts_valid_text(spark):
    from campaignlens.operators import cast_fields

    df = spark.createDataFrame([(" 10.1 ", "05", "x", None)], "a string, b string, c string, d string")
    r = cast_fields(df, {"a": "float", "b": "int", "c": "string", "d": "double"}).collect()[0]
    assert (round(r.a, 5), r.b, r.c, r.d) == (10.1, 5, "x", None)


def test_cast_fields_fails_on_bad_text(spark):
    from campaignlens.operators import cast_fields

    df = spark.createDataFrame([("1.5",), ("n/a",)], "a string")
    with pytest.raises(Exception, match="not a valid double: n/a"):
        cast_fields(df, {"a": "double"}).collect()


@pytest.mark.parametrize(
    "start,include,lower",
    [
        ("2014-12-01 05:36:55", True, dt.datetime(2014, 12, 1)),
        ("2014-12-01 05:36:55", False, dt.datetime(2014, 12, 2)),
        ("2014-12-01 00:00:00", False, dt.datetime(2014, 12, 2)),
        ("2014-12-01", False, dt.datetime(2014, 12, 1)),
        (dt.date(2014, 12, 1), False, dt.datetime(2014, 12, 1)),
    ],
)
def test_day_window_bounds(start, include, lower):
    from campaignlens.functions import day_window

    assert day_window(start, "2014-12-15 05:36:55", include) == (lower, dt.datetime(2014, 12, 16))
