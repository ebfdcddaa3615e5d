"""Approximate queries stay within their stated error of exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.functions.geo import cell
from fleetlens.operators import approx
from fleetlens.plans import catalog, common


def test_vehicles_per_cell(spark, sf001):
    est = catalog.approx_vehicles_per_cell(spark, sf001)
    exact = common.clean_pings(spark, sf001).groupBy(
        F.hour("ts").alias("hour"), cell("lat", 2).alias("cell_lat"), cell("lon", 2).alias("cell_lon")
    ).agg(F.countDistinct("car").alias("n"), F.count(F.lit(1)).alias("m"))
    both = est.join(exact, ["hour", "cell_lat", "cell_lon"], "full")
    assert both.where(F.col("n").isNull() | F.col("est_cars").isNull()).count() == 0
    assert both.where(F.col("m") != F.col("n_pings")).count() == 0
    err = F.abs(F.col("est_cars") - F.col("n")) / F.col("n")
    assert both.where(err > 0.15).count() == 0
    assert both.where(err > 0.05).count() <= 0.05 * both.count()


def _within_rank(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below <= (q + 0.01) * n and at_most >= (q - 0.01) * n and v in values


def test_wait_quantiles(spark, sf001):
    gaps = catalog.idle_gaps(spark, sf001).select(F.hour("dropoff_ts").alias("hour"), "wait_s").collect()
    by_hour = {}
    for r in gaps:
        by_hour.setdefault(r.hour, []).append(r.wait_s)
    for r in catalog.approx_wait_quantiles(spark, sf001).collect():
        values = by_hour[r.hour]
        assert r.n_gaps == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _within_rank(values, v, q)


def test_speed_quantiles(spark, sf001):
    pings = common.clean_pings(spark, sf001).where(~F.isnan("speed")).select(F.hour("ts").alias("hour"), "speed")
    by_hour = {}
    for r in pings.collect():
        by_hour.setdefault(r.hour, []).append(r.speed)
    for r in catalog.approx_speed_quantiles(spark, sf001).collect():
        values = by_hour[r.hour]
        assert r.n_pings == len(values)
        assert _within_rank(values, r.p50, 0.5) and _within_rank(values, r.p95, 0.95)


def test_small_cells_are_near_exact(spark):
    """Made-up pings: 3,000 cells of 2 to 10 vehicles each."""
    pings = spark.range(3000).selectExpr("id", "explode(sequence(1, cast(2 + id % 9 as int))) k").selectExpr(
        "timestamp_ntz '2018-04-01 08:00:00' ts", "30 + id * 0.01 lat", "121.0D lon", "concat(id, '-', k) car")
    cells = approx.approx_vehicles_per_cell(pings).where("abs(est_cars - n_pings) > 0.15 * n_pings")
    assert cells.count() == 0
