"""Text files as numbered lines, and report round trips."""

import os

from campaignlens.plans.jobs import events_round_trip, funnel_round_trip
from campaignlens.sources import read_lines, read_numbered_lines, write_lines


def write_file(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_numbering_keeps_bom_carriage_returns_and_blank_lines(spark, tmp_out):
    # Made-up report files with a byte-order mark, a carriage return and a blank line.
    write_file(tmp_out, "a.csv", "\ufefffirst,1\r\nsecond\n\nfourth".encode())
    write_file(tmp_out, "b.csv", b"x\ny\n")
    got = sorted(tuple(r) for r in read_numbered_lines(spark, tmp_out).collect())
    assert got == [
        ("a.csv", 1, "\ufefffirst,1\r"),
        ("a.csv", 2, "second"),
        ("a.csv", 3, ""),
        ("a.csv", 4, "fourth"),
        ("b.csv", 1, "x"),
        ("b.csv", 2, "y"),
    ]


def test_numbering_across_many_splits(spark, tmp_out):
    lines = [f"line {i:05d}" + "x" * (i % 37) for i in range(20000)]
    write_file(tmp_out, "big.txt", ("\ufeff" + "\n".join(lines) + "\n").encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
        df = read_numbered_lines(spark, tmp_out)
        assert df.rdd.getNumPartitions() > 4
        got = {r.line_no: r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(got) == len(lines)
    assert got[1] == "\ufeff" + lines[0]
    assert all(got[i + 1] == lines[i] for i in range(1, len(lines)))


def test_write_lines_round_trip(spark, tmp_out):
    # Made-up report lines.
    rows = [("k1.csv", 1, "\ufeffa,1"), ("k1.csv", 2, "b,2\r"), ("k1.csv", 3, ""), ("k2.csv", 1, "c,3")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    path = os.path.join(tmp_out, "text")
    write_lines(df, path)
    assert sorted(tuple(r) for r in read_numbered_lines(spark, path).collect()) == sorted(rows)
    capped = read_lines(spark, path, max_partitions=1)
    assert capped.rdd.getNumPartitions() == 1
    assert sorted(r.value for r in capped.collect()) == sorted(r[2] for r in rows)


def test_funnel_report_round_trip(spark, tmp_out):
    # Made-up campaign names that need quoting: commas, quotes, edge spaces, empty and null.
    rows = [("a,b", 1, 2, 3, 4), ('say "hi"', 0, 0, 0, 0), ("trail ", 5, 6, 7, 8), (None, 1, 1, 1, 1), ("", 2, 2, 2, 2)]
    df = spark.createDataFrame(rows, "campaign_name string, targeted long, converted long, cg long, cg_converted long")
    path = os.path.join(tmp_out, "report")
    back = funnel_round_trip(spark, df, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 1


def test_existing_output_is_an_error(spark, tmp_out):
    df = spark.createDataFrame([("a", 1, 1, 1, 1)], "campaign_name string, targeted long, converted long, cg long, cg_converted long")
    import pytest

    with pytest.raises(Exception):
        funnel_round_trip(spark, df, tmp_out)


def test_event_parts_round_trip(spark, tmp_out):
    import datetime as dt

    # Made-up parsed events with edge spaces, commas and accents.
    rows = [("f", i, f"CU{i} ", "Fête,x" if i % 2 else "b", dt.datetime(2014, 12, 1, 5, 36, i % 60), i % 40) for i in range(50)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, consumer_id string, campaign_name string, "
                                     "event_ts timestamp_ntz, event_type_id int").repartition(3)
    back = events_round_trip(spark, df, os.path.join(tmp_out, "events"))
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_numeric_file_names_are_kept(spark, tmp_out):
    names = ["007", "1.10", "2014-12-01"]
    rows = [(name, 1, f"line of {name}") for name in names]
    write_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"), f"{tmp_out}/text")
    found = read_numbered_lines(spark, f"{tmp_out}/text").select("file_name", "line_no", "line").collect()
    assert sorted(map(tuple, found)) == rows
