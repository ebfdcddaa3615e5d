"""Hand-traced results on the golden feed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.geo import DEFAULT_BOX
from fleetlens.operators import cleaning, grids, profiles, segments, waiting
from golden import golden_lines


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


@pytest.fixture(scope="module")
def pings(spark):
    return cleaning.kept_lines(cleaning.classify_lines(golden_lines(spark))).cache()


@pytest.fixture(scope="module", params=[None, 2], ids=["whole", "split"])
def changes(request, pings):
    return segments.status_changes(pings, split_rows=request.param).cache()


def test_bad_time_is_dropped(pings):
    assert pings.count() == 17


def test_idle_gaps(changes):
    got = sorted(tuple(r) for r in segments.idle_gaps(changes).collect())
    assert got == [
        ("10001", ts("2018-04-01 08:10:40"), 121.3302, 31.1902, 100),
        ("10002", ts("2018-04-01 09:00:20"), 121.8001, 31.1501, 10),
        ("20122", ts("2018-04-01 08:10:10"), 121.5102, 31.2502, 305),
    ]


def test_trips(changes):
    got = sorted(tuple(r) for r in segments.trips(changes).collect())
    assert got == [
        ("10002", ts("2018-04-01 09:00:50"), 121.8001, 31.1501, 10, 121.8001, 31.1501),
        ("20122", ts("2018-04-01 08:00:10"), 121.4702, 31.2302, 600, 121.5102, 31.2502),
        ("20122", ts("2018-04-01 08:15:15"), 121.5202, 31.2502, 300, 121.5402, 31.2602),
    ]


def test_avg_and_minute_wait(changes):
    gaps = waiting.default_selection(segments.idle_gaps(changes))
    assert tuple(waiting.avg_wait(gaps).first()) == (3, 138)
    rows = waiting.wait_by_minute(gaps).collect()
    assert [r.minute for r in rows] == [ts("2018-04-01 08:10:00"), ts("2018-04-01 09:00:00")]
    assert rows[0].avg_wait_s == pytest.approx(202.5)
    assert rows[0].damped_wait_s == pytest.approx(405 / 2.0001)
    assert rows[1].avg_wait_s == pytest.approx(10.0)
    assert rows[1].damped_wait_s == pytest.approx(10 / 1.0001)


def test_profiles(pings):
    speed = {r.hour: r.avg_speed for r in profiles.speed_by_hour(pings, DEFAULT_BOX).collect()}
    assert speed == {8: pytest.approx(20.0), 9: pytest.approx(7.0)}
    occ = {r.hour: (r.avg_status, r.occupancy_rate) for r in profiles.occupancy_by_hour(pings).collect()}
    assert occ[8] == (pytest.approx(0.5), pytest.approx(0.5))
    assert occ[9] == (pytest.approx(1.0), pytest.approx(2 / 7))


def test_grid_weights(pings):
    d = grids.density_grid(pings).where((F.col("cell_lon") == 121.47) & (F.col("cell_lat") == 31.23)).first()
    s = grids.speed_grid(pings).where((F.col("cell_lon") == 121.47) & (F.col("cell_lat") == 31.23)).first()
    o = grids.occupancy_grid(pings).where((F.col("cell_lon") == 121.47) & (F.col("cell_lat") == 31.23)).first()
    assert (d.weight, s.weight, o.weight) == (pytest.approx(0.0002), pytest.approx(0.002), pytest.approx(0.005))
    d = grids.density_grid(pings).where((F.col("cell_lon") == 121.8) & (F.col("cell_lat") == 31.15)).first()
    s = grids.speed_grid(pings).where((F.col("cell_lon") == 121.8) & (F.col("cell_lat") == 31.15)).first()
    o = grids.occupancy_grid(pings).where((F.col("cell_lon") == 121.8) & (F.col("cell_lat") == 31.15)).first()
    assert (d.weight, s.weight, o.weight) == (
        pytest.approx(0.0007), pytest.approx(7 / 3000), pytest.approx(0.01))


def test_transition_kinds(changes):
    kinds = {(r.car, r.ts): r.kind for r in segments.status_transitions(changes).collect()}
    assert kinds[("20122", ts("2018-04-01 08:00:10"))] == "pickup"
    assert kinds[("20122", ts("2018-04-01 08:10:10"))] == "dropoff"
    assert kinds[("10002", ts("2018-04-01 09:00:10"))] == "other"
    assert kinds[("20122", ts("2018-04-01 08:00:00"))] == "other"
