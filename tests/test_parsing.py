"""Field-level parsing: GPS times, strict numbers and raw line splitting."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.numbers import decimal_number, strict_double, strict_int
from fleetlens.functions.timeparse import epoch_seconds, parse_gps_time, pin_to_date
from fleetlens.operators import cleaning
from fleetlens.sources import lines as L

TIMES = [
    ("2018-4-1 8:5:3", dt.datetime(2018, 4, 1, 8, 5, 3)),
    ("2018-04-01 08:00:00", dt.datetime(2018, 4, 1, 8)),
    ("2018-03-31 23:59:58", dt.datetime(2018, 3, 31, 23, 59, 58)),
    ("2018-04-01 008:05:03", dt.datetime(2018, 4, 1, 8, 5, 3)),
    ("2016-02-29 00:00:00", dt.datetime(2016, 2, 29)),
    ("2018-02-30 10:00:00", None),
    ("2017-02-29 00:00:00", None),
    ("2018-04-01 24:00:00", None),
    ("2018-04-01 23:59:60", None),
    ("2018-04-01 23:60:00", None),
    ("2018-04-01 08:00:00.500", None),
    ("2018-04-01T08:00:00", None),
    (" 2018-04-01 08:00:00", None),
    ("2018-04-01 08:00:00 ", None),
    ("2018-04-01 1:2:3\n", None),
    ("25:61", None),
    ("ERR", None),
    ("", None),
    (None, None),
]


@pytest.mark.parametrize("tz", ["UTC", "America/New_York"])
def test_gps_time(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = spark.createDataFrame([(t,) for t, _ in TIMES] + [("2018-03-11 02:30:00",)], "time string")
        got = [r[0] for r in rows.select(parse_gps_time(F.col("time"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == [want for _, want in TIMES] + [dt.datetime(2018, 3, 11, 2, 30)]


def test_pin_and_epoch(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 3, 31, 23, 59, 58),)], "ts timestamp_ntz")
    row = df.select(pin_to_date(F.col("ts"), "2018-04-01").alias("p"), epoch_seconds(F.col("ts")).alias("e")).first()
    assert row.p == dt.datetime(2018, 4, 1, 23, 59, 58)
    assert row.e == int((dt.datetime(2018, 3, 31, 23, 59, 58) - dt.datetime(1970, 1, 1)).total_seconds())


def test_strict_numbers(spark):
    texts = ["12", " -3 ", "+7", "1.5", "121.47O2", "NaN", "-Infinity", "1,214.7", "-", "", None, "1e3",
             "1.5d", "0x1p3", ".5", "5."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(strict_int(F.col("t")).alias("i"), strict_double(F.col("t")).alias("d")).collect()
    ints = [r.i for r in rows]
    doubles = [r.d for r in rows]
    assert ints == [12, -3, 7, None, None, None, None, None, None, None, None, None, None, None, None, None]
    assert doubles[:4] == [12.0, -3.0, 7.0, 1.5]
    assert doubles[4] is None and doubles[5] != doubles[5] and doubles[6] == float("-inf")
    assert doubles[7:11] == [None, None, None, None]
    assert doubles[11:] == [1000.0, None, None, 0.5, 5.0]


def test_vehicle_number(spark):
    df = spark.createDataFrame([("00010007",), (" 12 ",), ("00000",), ("",), ("A1",)], "car string")
    assert [r[0] for r in df.select(decimal_number(F.col("car"))).collect()] == [10007.0, 12.0, 0.0, None, None]


def test_line_splitting(spark):
    # Made-up damaged feed lines: a byte-order mark, a carriage return, a short
    # line, an extra field, an empty line and a line with no separator.
    full = "1|A|0|0|1|0|0|0|2018-04-01 00:00:11|2018-04-01 00:00:11|121.5|31.2|29|228|0"
    lines = [
        (1, "f", "\ufeff" + full),
        (2, "f", full + "\r"),
        (3, "f", full.rsplit("|", 1)[0]),
        (4, "f", full + "|extra"),
        (5, "f", ""),
        (6, "f", "#garbage"),
        (7, "f", "2|A|0|0|1|0|0|0|2018-04-01 00:00:11|2018-04-01 00:00:11|121.47O2|31.2|29|228|0"),
    ]
    df = spark.createDataFrame(lines, "line_id long, src_file string, line string")
    split = {r.line_id: r for r in L.split_lines(df).collect()}
    assert sorted(split) == [1, 2, 3, 4, 6, 7]
    assert split[1].f0 == "1" and split[2].f14 == "0" and split[3].f14 is None
    assert split[4].f14 == "0" and split[6].f0 == "#garbage" and split[6].f1 is None
    kept = {r.line_id for r in cleaning.kept_lines(cleaning.classify_lines(df)).collect()}
    assert kept == {1, 2, 3, 4}
    rejected = {r.line_id: r.reason for r in cleaning.rejected_lines(df).collect()}
    assert rejected == {6: "cast", 7: "cast"}
