"""Routes, travel times and stays against plain loops over made-up fleets, busy ids split or not."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from fleetlens.operators import stays, ways
from fleetlens.operators.series import in_runs
from test_segments_model import DAY, SCHEMA
from test_series import apart, by_car, has_fix


def walkers(seed: int, reach: float, rest: float, area: float = 0.03) -> list[tuple]:
    """Cars made up for the test that rest or step about a small area; some pings repeat or lack a fix."""
    rng, rows = random.Random(seed), []
    for car in range(12):
        x, y, t, status = 121.47, 31.23, 0, 1
        for _ in range(rng.choice([1, 40, 150])):
            t += rng.choice([0, 60, 300])
            if rng.random() > rest:
                x, y = (round(min(max(v + rng.choice([-reach, 0, reach]), m - area), m + area), 6) for v, m in ((x, 121.47), (y, 31.23)))
            status = 1 - status if rng.random() < 0.15 else status
            place = rng.choices([(x, y), (0.0, 0.0), (float("nan"), y), (x + 0.5, y)], [90, 4, 3, 3])[0]
            rows += [(str(car), DAY + dt.timedelta(seconds=t), "d", *place, status, 1.0, 1.0)] * rng.choice([1, 1, 1, 2])
    return rows


def visits(rows: list[tuple]) -> list[list[tuple]]:
    """Per complete trip, the cells it entered and when."""
    out = []
    for pings in by_car(rows).values():
        for i, p in enumerate(pings):
            if p[5] == 0 and i and pings[i - 1][5] == 1:
                end = next((j for j in range(i, len(pings)) if pings[j][5] != 0), None)
                if end is not None:
                    trip: list[tuple] = []
                    for q in filter(has_fix, pings[i : end + 1]):
                        cell = (round(q[4] * 100), round(q[3] * 100))
                        if not trip or trip[-1][0] != cell:
                            trip.append((cell, q[1]))
                    out.append(trip)
    return out


@pytest.mark.parametrize("split_rows", [None, 20])
def test_hot_routes(spark, split_rows):
    rows = walkers(1, 0.01, 0.3, 0.01)
    paths = [[c for c, _ in t] for t in visits(rows)]
    counts: Counter = Counter()
    for path in paths:
        counts.update({tuple(path[i:j]) for i in range(len(path)) for j in range(i + 3, len(path) + 1) if len(set(path[i:j])) == j - i})
    hot = {r: n for r, n in counts.items() if n >= 2}
    inside = {r[i:j] for r in hot for i in range(len(r)) for j in range(i + 3, len(r) + 1) if j - i < len(r)}
    want = {(" ".join(f"{y / 100:.2f},{x / 100:.2f}" for y, x in r), len(r), n) for r, n in hot.items() if r not in inside}
    moves = ways.trip_moves(spark.createDataFrame(rows, SCHEMA), split_rows=split_rows)
    assert moves.where("ends").count() == len(paths)
    got = [tuple(r) for r in ways.hot_routes(moves).collect()]
    assert max(n for _, n, _ in want) > 3 and len(got) == len(want) and set(got) == want
    assert ways.hot_routes(moves, least_trips=10**6).count() == 0 == ways.hot_routes(moves.limit(0)).count()


@pytest.mark.parametrize("tile", [2, 32])
def test_travel_times(spark, tile):
    rows = walkers(2, 0.01, 0.5)
    taken = defaultdict(list)
    for trip in visits(rows):
        for (a, since), (b, until) in zip(trip, trip[1:]):
            if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= 1:
                taken[a, b].append((until - since).total_seconds())
    want = {ways.CENTRE_CELL: 0.0}
    for _ in range(100):
        for (a, b), s in taken.items():
            if a in want:
                want[b] = min(want.get(b, 1e9), want[a] + sum(s) / len(s))
    moves = ways.trip_moves(spark.createDataFrame(rows, SCHEMA))
    got = {(round(r.cell_lat * 100), round(r.cell_lon * 100)): r.travel_s for r in ways.travel_time_map(moves, tile=tile).collect()}
    assert len(want) > 20 and got == pytest.approx(want)
    assert [tuple(r) for r in ways.travel_time_map(moves.limit(0), tile=tile).collect()] == [(31.23, 121.47, 0.0)]


@pytest.mark.parametrize("split_rows", [None, 5])
def test_long_stays(spark, split_rows):
    rows = walkers(3, 0.002, 0.7)
    want = []
    for car, pings in by_car(rows).items():
        way, i = [p for p in pings if has_fix(p)], 0
        while i < len(way):
            end = next((j for j in range(i, len(way)) if round(apart(way[i], way[j]), 6) > 0.005), len(way))
            stay = (way[end - 1][1] - way[i][1]).total_seconds() >= 1800
            if stay:
                want.append((car, way[i][1], way[end - 1][1], end - i, *(round(sum(p[k] for p in way[i:end]) / (end - i), 7) for k in (3, 4))))
            i = end if stay else i + 1
    got = stays.long_stays(spark.createDataFrame(rows, SCHEMA), split_rows=split_rows).collect()
    assert len(want) > 10 and sorted((*r[:4], round(r.stay_lon, 7), round(r.stay_lat, 7)) for r in got) == sorted(want)
    assert stays.long_stays(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_pings_that_enter_a_cell_or_change_the_status_are_followed(spark, monkeypatch):
    # Made up: one car that moves a tenth of a cell per ping, on a trip from its 50th to its 150th ping.
    rows = [("1", DAY + dt.timedelta(seconds=10 * i), "d", 121.4701 + i / 1000, 31.23, int(not 50 <= i < 150), 1.0, 1.0) for i in range(200)]
    followed = []
    monkeypatch.setattr(ways, "in_runs", lambda pings, *more: followed.append(pings.count()) or in_runs(pings, *more))
    moves = ways.trip_moves(spark.createDataFrame(rows, SCHEMA))
    assert moves.where("target is not null").count() == 10
    assert followed[0] <= 20
