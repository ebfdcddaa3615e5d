"""Segmentation against a plain sequential model written from the rules.

Random fleets (made up for the test) with ties, repeated rows and odd status
codes are cut by Spark, with and without splitting busy vehicles into time
chunks, and compared with a per-vehicle loop over the sorted pings.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest

from fleetlens.operators import segments

DAY = dt.datetime(2018, 4, 1)
def ORDER(r):
    return (r[1], r[2], r[3], r[4], r[5], r[6], r[7])


def make_fleet(seed: int, n_cars: int = 30, max_pings: int = 60):
    rnd = random.Random(seed)
    rows = []
    for c in range(n_cars):
        car = rnd.choice(["", " 7", "00000"]) if c == 0 else f"{10000 + c}"
        n = rnd.randint(1, max_pings)
        times = sorted(rnd.sample(range(0, 86400, 7), n))
        for t in times:
            status = rnd.choices([0, 1, 2, 3, 9], weights=[45, 45, 4, 3, 3])[0]
            row = (car, DAY + dt.timedelta(seconds=t), f"2018-04-01 00:00:{t % 60:02d}",
                   121.0 + rnd.randint(0, 9) / 100, 31.0 + rnd.randint(0, 9) / 100, status,
                   float(rnd.randint(0, 3)), float(rnd.randint(0, 1)))
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row[:5] + (rnd.choice([0, 1]),) + row[6:])
    return rows


def model_runs(rows):
    """Trips and gaps by a direct reading of the rules."""
    by_car = {}
    for r in rows:
        by_car.setdefault(r[0], []).append(r)
    trips, gaps = [], []
    for car, pings in by_car.items():
        pings.sort(key=ORDER)
        statuses = [p[5] for p in pings]
        for i, p in enumerate(pings):
            s = p[5]
            if s not in (0, 1) or (i > 0 and statuses[i - 1] == s):
                continue
            earlier = [x for x in statuses[:i] if x in (0, 1)]
            if not earlier or earlier[-1] != 1 - s:
                continue
            close = next((q for q in pings[i + 1:] if q[5] != s), None)
            if close is None:
                continue
            seconds = int((close[1] - p[1]).total_seconds())
            if s == 0:
                trips.append((car, p[1], p[3], p[4], seconds, close[3], close[4]))
            else:
                gaps.append((car, p[1], p[3], p[4], seconds))
    return sorted(trips), sorted(gaps)


SCHEMA = ("car string, ts timestamp_ntz, date string, lon double, lat double, status int, "
          "speed double, direction double")


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("split_rows", [None, 4, 25])
def test_matches_sequential_model(spark, seed, split_rows):
    rows = make_fleet(seed)
    pings = spark.createDataFrame(rows, SCHEMA)
    changes = segments.status_changes(pings, split_rows=split_rows)
    want_trips, want_gaps = model_runs(rows)
    assert sorted(tuple(r) for r in segments.trips(changes).collect()) == want_trips
    assert sorted(tuple(r) for r in segments.idle_gaps(changes).collect()) == want_gaps


@pytest.mark.parametrize("statuses,n_trips,n_gaps", [
    ([1], 0, 0),
    ([0, 0, 0], 0, 0),
    ([0, 1], 0, 0),
    ([1, 0, 1], 1, 0),
    ([0, 2, 1, 0], 0, 1),
    ([0, 1, 2, 1, 0], 0, 1),
    ([1, 0, 2, 0, 1], 1, 0),
])
def test_edge_sequences(spark, statuses, n_trips, n_gaps):
    rows = [("9", DAY + dt.timedelta(seconds=10 * i), "d", 121.0, 31.0, s, 0.0, 0.0)
            for i, s in enumerate(statuses)]
    changes = segments.status_changes(spark.createDataFrame(rows, SCHEMA), split_rows=None)
    assert segments.trips(changes).count() == n_trips
    assert segments.idle_gaps(changes).count() == n_gaps


def test_gap_closed_by_other_code_ends_there(spark):
    rows = [("9", DAY + dt.timedelta(seconds=10 * i), "d", 121.0, 31.0, s, 0.0, 0.0)
            for i, s in enumerate([0, 1, 2, 1, 0])]
    gap = segments.idle_gaps(segments.status_changes(spark.createDataFrame(rows, SCHEMA))).first()
    assert gap.wait_s == 10


def test_split_equals_whole_on_feed(spark, sf001):
    """The busy unconfigured-device id forced into time chunks gives the same runs."""
    from compare import normalise
    from fleetlens.plans import common

    pings = common.clean_pings(spark, sf001)
    hot = segments.hot_keys(pings.select("car"), ["car"], 1000)
    assert not hot.isEmpty(), "expected at least one id above the split threshold"
    split = segments.segments(segments.status_changes(pings, split_rows=1000, hot=hot))
    whole = segments.segments(segments.status_changes(pings, split_rows=None))
    assert normalise(tuple(r) for r in split.collect()) == normalise(tuple(r) for r in whole.collect())


def test_every_busy_vehicle_is_split(spark):
    """1,200 busy vehicles, each with one ping dated a year early, fall into small chunks."""
    from pyspark.sql import functions as F

    n, split_rows = 60, 20
    pings = spark.range(1200 * n).select(
        F.format_string("%05d", F.col("id") % 1200).alias("car"),
        F.floor(F.col("id") / 1200).cast("int").alias("k"),
    ).select(
        "car", F.expr("timestamp_ntz '2018-04-01 06:00:00' + make_dt_interval(if(k = 0, -365, 0), 0, 0, 30 * k)").alias("ts"),
        F.lit("d").alias("date"), F.lit(121.0).alias("lon"), F.lit(31.0).alias("lat"),
        (F.hash("car", "k") % 2 == 0).cast("int").alias("status"), F.lit(0.0).alias("speed"), F.lit(0.0).alias("direction"))
    chunked, split = segments.with_chunks(pings, ["car"], split_rows)
    assert split
    sizes = chunked.where("_hot").groupBy("car", "_chunk").count()
    assert sizes.select("car").distinct().count() == 1200
    assert sizes.agg(F.max("count")).first()[0] <= 2 * split_rows
    got = segments.segments(segments.status_changes(pings, split_rows=split_rows))
    want = segments.segments(segments.status_changes(pings, split_rows=None))
    assert want.count() > 1200
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_pings_that_tell_nothing_new_are_not_put_in_order(spark):
    # Made up: a ping every ten seconds for two hours, occupied only from 00:30:00 to 00:45:00.
    rows = [("1", DAY + dt.timedelta(seconds=s), "d", 121.5, 31.2, int(not 1800 <= s < 2700), 1.0, 1.0) for s in range(0, 7200, 10)]
    pings = spark.createDataFrame(rows, SCHEMA)
    kept = sorted((r.ts - DAY).total_seconds() for r in segments.turning_points(pings).collect())
    assert kept == sorted({*range(0, 7200, segments.SLOT_S), 1800, 2700})
    assert [r.duration_s for r in segments.trips(segments.status_changes(pings)).collect()] == [900]
