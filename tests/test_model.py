"""Trip-duration model: planted coefficients, the closed form of the ridge
objective, save / load, and scoring rules."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.models import duration as model
from fleetlens.plans import catalog, common, jobs


@pytest.fixture(scope="module")
def planted(spark, sf001):
    """Training trips of sf0.01 with a label planted on distance (made up)."""
    tr = model.training_trips(common.trips(spark, sf001))
    secs = (F.lit(5.0) + F.lit(100.0) * F.abs(F.col("dropoff_lon") - F.col("pickup_lon"))
            + F.lit(120.0) * F.abs(F.col("dropoff_lat") - F.col("pickup_lat"))) * 60.0
    return tr.withColumn("duration_s", secs).cache()


def test_recovers_planted_coefficients(spark, planted):
    # With a negligible penalty the fit is least squares, which returns an
    # exactly linear plant; the penalised fit is checked against its closed form.
    m = model.fit(spark, planted, reg=1e-9)
    coef = {r.feature: r.coefficient for r in model.coefficients(spark, m).collect()}
    assert len(coef) == 231
    assert coef["manh_lon"] == pytest.approx(100.0, rel=1e-4)
    assert coef["manh_lat"] == pytest.approx(120.0, rel=1e-4)
    scored = m.transform(model.labelled(planted))
    rmse = scored.select(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2))).first()[0]
    assert rmse < 1e-4


def _closed_form(x: np.ndarray, y: np.ndarray, reg: float) -> tuple[np.ndarray, float]:
    """Minimise MSE/2 + (reg/sd_y)/2 * sum((sd_j b_j)^2) with an unpenalised intercept."""
    n = len(y)
    sd = x.std(axis=0)
    keep = sd > 0
    xc = x[:, keep] - x[:, keep].mean(axis=0)
    yc = y - y.mean()
    lam = reg / y.std()
    a = xc.T @ xc / n + lam * np.diag(sd[keep] ** 2)
    b = np.zeros(x.shape[1])
    b[keep] = np.linalg.solve(a, xc.T @ yc / n)
    return b, y.mean() - x.mean(axis=0) @ b


def test_matches_ridge_closed_form(spark, sf001):
    rows = model.labelled(model.with_split(catalog.training_trips(spark, sf001))).where(F.col("split") == "train")
    m = model.fit(spark, rows)
    feats = model.feature_model(spark).transform(rows).select(model.to_array("features").alias("f"), "label")
    data = feats.collect()
    x = np.array([r.f for r in data])
    y = np.array([r.label for r in data])
    b, b0 = _closed_form(x, y, model.REG_PARAM)
    lr = m.stages[-1]
    assert np.allclose(lr.coefficients.toArray(), b, atol=1e-6 * max(1.0, np.abs(b).max()))
    assert lr.intercept == pytest.approx(b0, abs=1e-6 * max(1.0, abs(b0)))


def test_saved_model_scores_the_same(spark, sf001, tmp_path):
    trips = common.trips(spark, sf001)
    metrics, folder = jobs.train_duration_model(spark, trips, out_dir=str(tmp_path / "m"))
    assert [r.split for r in metrics.collect()] == ["train", "validation", "test"]
    assert os.path.isdir(os.path.join(folder, "model")) and os.path.isdir(os.path.join(folder, "coefficients"))
    reqs = spark.read.parquet(os.path.join(sf001, "trip_requests.parquet"))
    saved = jobs.score_trip_requests(spark, reqs, folder, out_dir=str(tmp_path / "p"))
    fresh = model.predict(model.load(os.path.join(folder, "model")), reqs).select(
        "request_id", F.col("prediction").alias("p2"))
    both = saved.join(fresh, "request_id")
    assert both.count() == reqs.count()
    assert both.where(~F.col("predicted_min").eqNullSafe(F.col("p2"))).count() == 0


def test_prediction_rules(spark, sf001):
    m = catalog.fitted_model(spark, sf001)
    at = dt.datetime(2018, 4, 1, 17, 0)
    reqs = spark.createDataFrame([
        (1, 121.05, 31.002, 121.0586, 31.2751, at),
        (2, 121.0, 31.7, 121.1, 31.2, at),          # pick-up north of the box: zone id alone looks valid
        (3, None, 31.2, 121.1, 31.2, at),
        (4, 121.05, 31.002, 121.0586, 31.2751, None),
        (5, 121.05, 31.002, 121.0586, 31.2751, at),
    ], "request_id long, pickup_lon double, pickup_lat double, dropoff_lon double, dropoff_lat double, "
       "pickup_ts timestamp_ntz")
    got = {r.request_id: r.prediction for r in model.predict(m, reqs).collect()}
    assert got[1] is not None and got[1] == got[5]
    assert got[2] is None and got[3] is None and got[4] is None


def test_zone_ids(spark):
    df = spark.createDataFrame([(120.5, 30.4), (120.6, 30.4), (122.1, 31.5)], "pickup_lon double, pickup_lat double")
    df = df.withColumn("dropoff_lon", F.col("pickup_lon")).withColumn("dropoff_lat", F.col("pickup_lat"))
    df = df.withColumn("pickup_ts", F.lit("2018-04-01 08:00:00").cast("timestamp_ntz"))
    df = df.withColumn("duration_s", F.lit(60)).withColumn("car", F.lit("1"))
    assert [r.zone for r in model.trip_features(df).collect()] == [0, 12, 203]


def test_split_is_stable(spark, sf001):
    a = {(r.car, r.pickup_ts): r.bucket for r in catalog.split_trips(spark, sf001).collect()}
    b = {(r.car, r.pickup_ts): r.bucket
         for r in catalog.split_trips(spark, sf001).repartition(3).collect()}
    assert a == b
    assert set(a.values()) <= set(range(10))


def test_metrics_of_equal_labels_have_no_r_squared(spark):
    scored = spark.createDataFrame([(5.0, 4.0), (5.0, 5.0)], "label double, prediction double")
    row = model.error_metrics(scored).first()
    assert row.r2 is None and row.n == 2


def test_latest_departures_arrive_in_time(spark, planted):
    """The answer against every minute of the two days before; trips made up for the test are longer in some hours."""
    slow = planted.withColumn("duration_s", F.col("duration_s") + F.hour("pickup_ts") % 5 * 3000)
    m = model.fit(spark, slow)
    place = (121.4, 31.2, 121.5, 31.3)
    asked = [(k, *place, dt.datetime(2018, 4, 1, h, 17, 30)) for k, h in enumerate([0, 3, 5, 12, 21])]
    asked += [(90, *place, None), (91, 10.0, *place[1:], asked[0][5]), (92, *place[:2], float("nan"), 31.3, asked[0][5])]
    names = "request_id int, pickup_lon double, pickup_lat double, dropoff_lon double, dropoff_lat double"
    got = {r.request_id: r for r in model.latest_departures(m, spark.createDataFrame(asked, names + ", arrive_by timestamp_ntz")).collect()}
    hours = spark.createDataFrame([(h, *place, dt.datetime(2018, 4, 1, h)) for h in range(24)], names + ", pickup_ts timestamp_ntz")
    minutes = {r.request_id: max(0.0, r.prediction) for r in model.predict(m, hours).collect()}
    for k, *_, deadline in asked[:5]:
        tried = [deadline.replace(second=0) - dt.timedelta(minutes=n) for n in range(2880)]
        want = next(d for d in tried if d + dt.timedelta(minutes=minutes[d.hour]) <= deadline)
        assert (got[k].depart_by, got[k].predicted_min) == (want, pytest.approx(minutes[want.hour]))
    assert all(got[k].depart_by is None and got[k].predicted_min is None for k in (90, 91, 92))
