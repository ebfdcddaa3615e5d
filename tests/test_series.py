"""Detours, jumps and last positions against plain loops over made-up fleets, busy ids split or not."""

from __future__ import annotations

import random

import pytest

from fleetlens.operators import fares, questions, segments, series
from test_segments_model import DAY, ORDER, SCHEMA, make_fleet


def fleet(seed: int) -> list[tuple]:
    """Pings made up for the test, some of them without a fix."""
    rng = random.Random(seed)
    return [r[:3] + ((0.0, 0.0) if rng.random() < 0.15 else (float("nan"), r[4]) if rng.random() < 0.05 else r[3:5]) + r[5:] for r in make_fleet(seed)]


def by_car(rows: list[tuple]) -> dict[str, list[tuple]]:
    cars: dict[str, list[tuple]] = {}
    for r in sorted(rows, key=lambda r: (*ORDER(r)[:1], r[2], (r[3] != r[3], r[3] if r[3] == r[3] else 0), *r[4:])):
        cars.setdefault(r[0], []).append(r)
    return cars


def apart(a: tuple, b: tuple) -> float:
    return abs(a[3] - b[3]) + abs(a[4] - b[4])


def has_fix(r: tuple) -> bool:
    return r[3] == r[3] and r[4] == r[4] and (r[3], r[4]) != (0, 0)


def expected_detours(rows: list[tuple]) -> list[tuple]:
    out = []
    for car, pings in by_car(rows).items():
        binary, previous = None, None
        for i, p in enumerate(pings):
            if p[5] == 0 and previous != 0 and binary == 1:
                end = next((j for j in range(i, len(pings)) if pings[j][5] != 0), None)
                if end is not None:
                    way = [q for q in pings[i : end + 1] if has_fix(q)]
                    driven = sum(apart(a, b) for a, b in zip(way, way[1:]))
                    direct = apart(way[0], way[-1]) if way else 0
                    out.append((car, p[1], (pings[end][1] - p[1]).total_seconds(), len(way), round(driven, 9), round(direct, 9)))
            previous = p[5]
            binary = p[5] if p[5] in (0, 1) else binary
    return sorted(out)


@pytest.mark.parametrize("split_rows", [None, 4, 25])
def test_detours(spark, split_rows):
    rows = fleet(4)
    got = series.trip_detours(spark.createDataFrame(rows, SCHEMA), split_rows=split_rows).collect()
    assert sorted((r.car, r.pickup_ts, r.duration_s, r.n_fixes, round(r.driven_deg, 9), round(r.direct_deg, 9)) for r in got) == expected_detours(rows)
    assert all((r.detour is None) == (r.direct_deg == 0) and (r.detour or 1) > 1 - 1e-9 for r in got)
    assert len(got) == segments.trips(segments.status_changes(spark.createDataFrame(rows, SCHEMA))).count()


@pytest.mark.parametrize("split_rows", [None, 4])
def test_jumps_and_nearest_cars(spark, split_rows):
    rows = fleet(5)
    pings = spark.createDataFrame(rows, SCHEMA)
    want = {}
    for car, all_pings in by_car(rows).items():
        way = [p for p in all_pings if has_fix(p)]
        far = [round(apart(a, b) * 1e6) > 1000 * max(1, (b[1] - a[1]).total_seconds()) for a, b in zip(way, way[1:])]
        if way:
            want[car] = (len(way), sum(far))
    assert {r.car: (r.n_pings, r.n_jumps) for r in series.shared_vehicle_ids(pings, split_rows=split_rows).collect()} == want

    rng = random.Random(6)
    asked = [(i, rng.choice(rows)[1], 121.0 + rng.random() / 10, rng.choice([None, 31.05, 31.02])) for i in range(60)]
    nearest = []
    for i, made, lon, lat in asked:
        found = []
        for car, all_pings in by_car(rows).items():
            last = next((p for p in reversed(all_pings) if p[1] <= made), None)
            if lat and last and last[5] == 1 and (made - last[1]).total_seconds() <= 3600 and has_fix(last):
                found.append((round(abs(last[3] - lon) + abs(last[4] - lat), 6), car, last[1]))
        nearest += [(i, k + 1, car, ts, d) for k, (d, car, ts) in enumerate(sorted(f for f in found if f[0] <= 0.05)[:3])]
    requests = spark.createDataFrame(asked, "request_id bigint, requested_at timestamp_ntz, pickup_lon double, pickup_lat double")
    got = questions.nearest_vacant_cars(pings, requests, max_age_s=3600, split_rows=split_rows).collect()
    assert nearest and sorted(map(tuple, got)) == nearest


@pytest.mark.parametrize("split_rows", [None, 4])
def test_zones_are_worth_their_fares_and_what_follows(spark, split_rows):
    # Places made up for the test: three zones, one of them outside the model's area.
    rows = [r[:3] + (121.0 + round(r[3] * 100) % 2 / 10, 31.0 if r[4] < 31.07 else 40.0) + r[5:] for r in make_fleet(8)]
    found = []
    for car, pings in by_car(rows).items():
        turns = [p for i, p in enumerate(pings) if not i or pings[i - 1][5] != p[5]]
        for i, (gap, trip, end) in enumerate(zip(turns, turns[1:], turns[2:])):
            binary = [p[5] for p in turns[:i] if p[5] in (0, 1)]
            if gap[5] == 1 and trip[5] == 0 and binary and binary[-1] == 0:
                found.append((gap[3:5], end[3:5], (trip[1] - gap[1]).total_seconds(), (end[1] - trip[1]).total_seconds()))
    got = fares.fares(spark.createDataFrame(rows, SCHEMA), split_rows=split_rows)
    assert sorted(((r.start_lon, r.start_lat), (r.end_lon, r.end_lat), r.wait_s, r.duration_s) for r in got.collect()) == sorted(found)

    waiting: dict[tuple, float] = {}
    for _ in range(400):  # the equations read as a rule, applied until nothing changes
        per_zone: dict[tuple, list] = {}
        for start, end, wait, _ in found:
            if start[1] < 40:
                per_zone.setdefault(start, []).append(wait + 0.9 * waiting.get(end, 0))
        waiting = {z: sum(v) / len(v) for z, v in per_zone.items()}
    areas = fares.best_operating_areas(got).collect()
    assert sorted(r.waiting_s for r in areas) == pytest.approx(sorted(waiting.values()))
    assert all(r.occupied_share == pytest.approx(r.occupied_s / (r.occupied_s + r.waiting_s)) for r in areas)
    assert fares.best_operating_areas(got.limit(0)).count() == 0


def test_equal_questions_get_equal_answers(spark):
    box, period = (121.0, 31.0, 121.02, 31.02), (DAY, DAY.replace(hour=12))
    asked = [(1, *box, *period), (2, *box, *period), (3, None, *box[1:], *period), (4, 121.02, 31.0, 121.0, 31.02, *period)]
    questions_table = spark.createDataFrame(asked, "question bigint, west double, south double, east double, north double, after timestamp_ntz, until timestamp_ntz")
    rows = make_fleet(7)
    pings = spark.createDataFrame(rows, SCHEMA)
    gaps = segments.idle_gaps(segments.status_changes(pings))
    got = {r.question: tuple(r)[1:] for r in questions.place_time_answers(pings, gaps, questions_table).collect()}
    inside = [r for r in rows if 121.0 <= r[3] <= 121.02 and 31.0 <= r[4] <= 31.02 and period[0] < r[1] <= period[1]]
    assert got[1] == got[2] and got[1][0] == len(inside) and got[1][2] == sum(r[5] == 0 for r in inside) / len(inside)
    assert got[3] == got[4] == (0, None, None, 0, None)
