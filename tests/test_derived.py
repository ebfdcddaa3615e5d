"""Queries without reference SQL, checked against plain Python / NumPy
computations over rows Spark returns for their inputs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.plans import catalog


def test_one_hot_and_vectors(spark, sf001):
    feats = {(r.car, r.pickup_ts): r for r in catalog.trip_features(spark, sf001).collect()}
    for r in catalog.one_hot_features(spark, sf001).collect():
        f = feats[(r.car, r.pickup_ts)]
        assert len(r.hour_vec) == 24 and len(r.zone_vec) == 204
        assert r.hour_vec[f.hour] == 1.0 and sum(r.hour_vec) == 1.0
        assert r.zone_vec[f.zone] == 1.0 and sum(r.zone_vec) == 1.0
    for r in catalog.feature_vectors(spark, sf001).collect():
        f = feats[(r.car, r.pickup_ts)]
        want = [0.0] * 230
        want[f.hour] = 1.0
        want[24 + f.zone] = 1.0
        want[228], want[229] = f.manh_lon, f.manh_lat
        assert r.features == pytest.approx(want)
        assert r.label == pytest.approx(f.duration_min)


@pytest.fixture(scope="module")
def scored(spark, sf001):
    return catalog.predict_from_features(spark, sf001).collect()


def _rmse(rows):
    return math.sqrt(sum((r.label - r.predicted_min) ** 2 for r in rows) / len(rows)) if rows else None


def test_training_and_holdout_metrics(spark, sf001, scored):
    train = [r for r in scored if r.split == "train"]
    y = np.array([r.label for r in train])
    sse = sum((r.label - r.predicted_min) ** 2 for r in train)
    r2 = 1 - sse / ((y - y.mean()) ** 2).sum()
    m = catalog.training_metrics(spark, sf001).first()
    assert m.n == len(train)
    assert m.rmse == pytest.approx(_rmse(train), rel=1e-9)
    assert m.r2 == pytest.approx(r2, rel=1e-6)
    assert m.r2adj == pytest.approx(1 - (1 - r2) * (len(train) - 1) / (len(train) - 231), rel=1e-6)
    held = {r.split: r for r in catalog.holdout_metrics(spark, sf001).collect()}
    assert set(held) == {"validation", "test"}
    for split in ("validation", "test"):
        rows = [r for r in scored if r.split == split]
        assert held[split].n == len(rows)
        if rows:
            assert held[split].rmse == pytest.approx(_rmse(rows), rel=1e-9)


def test_residuals_by_hour(spark, sf001, scored):
    by_hour = {}
    for r in scored:
        if r.split == "test":
            by_hour.setdefault(r.pickup_ts.hour, []).append(r.label - r.predicted_min)
    got = {r.hour: r for r in catalog.residuals_by_hour(spark, sf001).collect()}
    assert set(got) == set(by_hour)
    for h, res in by_hour.items():
        assert got[h].n == len(res)
        assert got[h].bias == pytest.approx(sum(res) / len(res), abs=1e-9)
        assert got[h].rmse == pytest.approx(math.sqrt(sum(x * x for x in res) / len(res)), rel=1e-9)


def test_tuning_picks_smallest_validation_error(spark, sf001):
    rows = catalog.tune_trip_duration_model(spark, sf001).collect()
    assert [r.reg for r in rows] == [0.001, 0.01, 0.1, 1.0]
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    best = min(rows, key=lambda r: (r.val_rmse, -r.reg))
    assert chosen[0].reg == best.reg and chosen[0].test_rmse is not None
    assert all(r.test_rmse is None for r in rows if not r.chosen)


def test_profile_peaks(spark, sf001):
    series = {
        "speed": {r.hour: r.avg_speed for r in catalog.speed_by_hour(spark, sf001).collect()},
        "occupancy": {r.hour: r.occupancy_rate for r in catalog.occupancy_by_hour(spark, sf001).collect()},
    }
    want = set()
    for name, values in series.items():
        for h, v in values.items():
            a, b = values.get((h - 1) % 24), values.get((h + 1) % 24)
            if a is None or b is None:
                continue
            if v > a and v > b:
                want.add((name, h, "peak"))
            elif v < a and v < b:
                want.add((name, h, "trough"))
    got = {(r.series, r.hour, r.kind) for r in catalog.profile_peaks(spark, sf001).collect()}
    assert got == want


def test_occupancy_wait_correlation(spark, sf001):
    occ = {r.hour: r.occupancy_rate for r in catalog.occupancy_by_hour(spark, sf001).collect()}
    waits = {}
    for r in catalog.idle_gaps(spark, sf001).select(F.hour("dropoff_ts").alias("h"), "wait_s").collect():
        waits.setdefault(r.h, []).append(r.wait_s)
    hours = sorted(set(occ) & set(waits))
    x = np.array([occ[h] for h in hours])
    y = np.array([np.mean(waits[h]) for h in hours])
    got = catalog.occupancy_wait_correlation(spark, sf001).first()
    assert got.n_hours == len(hours)
    assert got.corr == pytest.approx(float(np.corrcoef(x, y)[0, 1]), rel=1e-9)


def test_sql_view(spark, sf001):
    got = {r.car: r for r in catalog.sql_view(spark, sf001).collect()}
    summary = {r.car: r for r in catalog.vehicle_day_summary(spark, sf001).collect()}
    assert set(got) == set(summary)
    for car, r in got.items():
        s = summary[car]
        assert (r.n_pings, r.n_trips, r.n_gaps) == (s.n_pings, s.n_trips, s.n_gaps)
        if s.n_trips:
            assert r.avg_trip_s == pytest.approx(s.occupied_s / s.n_trips)
    assert spark.table("trips").count() == catalog.trips(spark, sf001).count()
