"""Boundary rules of the filters and aggregates on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geo import BBox
from fleetlens.operators import cleaning, profiles, tracks, waiting

T0 = dt.datetime(2018, 4, 1, 7, 0, 0)
GAPS = "car string, dropoff_ts timestamp_ntz, dropoff_lon double, dropoff_lat double, wait_s bigint"
PINGS = ("car string, ts timestamp_ntz, status int, lon double, lat double, speed double, direction double, "
         "date string, src_file string")


def test_dropoff_period_is_start_exclusive_end_inclusive(spark):
    gaps = spark.createDataFrame([
        ("a", T0, 121.5, 31.2, 10),
        ("b", T0 + dt.timedelta(hours=3), 121.5, 31.2, 20),
        ("c", T0 + dt.timedelta(hours=1), 121.43, 31.26, 30),   # on a box corner
        ("d", T0 + dt.timedelta(hours=1), 121.53, 31.2, 40),    # just outside
    ], GAPS)
    box = BBox((121.43, 31.20), (121.52, 31.26))
    got = waiting.filter_dropoffs(gaps, "2018-04-01 07:00:00", "2018-04-01 10:00:00", box)
    assert sorted(r.car for r in got.collect()) == ["b", "c"]
    open_box = waiting.filter_dropoffs(gaps, "2018-04-01 07:00:00", "2018-04-01 10:00:00", BBox(None, (1.0, 1.0)))
    assert sorted(r.car for r in open_box.collect()) == ["b", "c", "d"]


def test_no_gap_gives_null_mean(spark):
    empty = spark.createDataFrame([], GAPS)
    row = waiting.avg_wait(empty).first()
    assert (row.n_gaps, row.avg_wait_s) == (0, None)
    assert waiting.wait_by_minute(empty).count() == 0


def _pings(spark, rows):
    return spark.createDataFrame(
        [(car, ts, s, 121.5, 31.2, 10.0, 0.0, "d", "f") for car, ts, s in rows], PINGS)


def test_track_ends_are_inclusive_and_ids_are_text(spark):
    pings = _pings(spark, [("00123", T0, 1), ("00123", T0 + dt.timedelta(hours=1), 0),
                           ("123", T0, 1), ("00123", T0 + dt.timedelta(hours=2), 1)])
    got = tracks.vehicle_track(pings, "00123", "2018-04-01 07:00:00", "2018-04-01 08:00:00").collect()
    assert [(r.rn, r.ts) for r in got] == [(1, T0), (2, T0 + dt.timedelta(hours=1))]
    assert tracks.vehicle_track(pings, "123", "2018-04-01 00:00:00", "2018-04-01 23:59:59").count() == 1


def test_fleet_positions_span_and_hour_check(spark):
    pings = _pings(spark, [("a", dt.datetime(2018, 4, 1, 17, 59, 59), 1), ("a", dt.datetime(2018, 4, 1, 18), 1),
                           ("a", dt.datetime(2018, 4, 1, 19, 30), 1), ("a", dt.datetime(2018, 4, 1, 23, 59, 59), 1)])
    assert tracks.fleet_positions(pings, 18).count() == 3
    assert tracks.fleet_positions(pings, 18, span="hour").count() == 1
    for bad in (-1, 24, "18"):
        with pytest.raises(ValueError):
            tracks.fleet_positions(pings, bad)


def test_empty_hours_absent_in_profile_and_null_on_axis(spark):
    pings = _pings(spark, [("a", dt.datetime(2018, 4, 1, 3, 0), 1), ("a", dt.datetime(2018, 4, 1, 5, 0), 0)])
    assert sorted(r.hour for r in profiles.speed_by_hour(pings).collect()) == [3, 5]
    series = {(r.series, r.bucket): r.value for r in profiles.profile_series(spark, pings).collect()}
    assert len(series) == 2928
    assert series[("speed_by_hour", 4)] is None and series[("speed_by_hour", 3)] == 10.0
    assert series[("status_by_minute", 300)] == 0.0 and series[("status_by_minute", 301)] is None


def test_box_edges_and_open_corner(spark):
    rows = [("e", T0, 1)]
    pings = _pings(spark, rows).withColumn("lon", F.lit(121.52)).withColumn("lat", F.lit(31.20))
    assert cleaning.filter_bbox(pings, BBox((121.43, 31.20), (121.52, 31.26))).count() == 1
    assert cleaning.filter_bbox(pings, BBox((121.53, 31.20), None)).count() == 1
