"""Approximate distinct counts and quantiles with mergeable sketches.

HyperLogLog sketches (``hll_sketch_agg``, near exact for small sets) and the Greenwald-Khanna summary
(``percentile_approx``) are built per task and merged after the shuffle, so
neither needs the raw values of a group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import cell, not_nan

# Base-2 logarithm of the registers of a distinct-count sketch: a standard error under 2%.
DISTINCT_LOG_K = 12
# Quantile sketch accuracy: rank error at most 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10_000


def approx_vehicles_per_cell(pings: DataFrame, decimals: int = 2) -> DataFrame:
    """Per hour of day and cell: exact pings and estimated distinct vehicles."""
    vehicle = F.concat(F.lit("-"), "car")  # the sketch leaves out empty strings, and an id may be blank
    return pings.groupBy(
        F.hour("ts").alias("hour"),
        cell("lat", decimals).alias("cell_lat"),
        cell("lon", decimals).alias("cell_lon"),
    ).agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.hll_sketch_estimate(F.hll_sketch_agg(vehicle, DISTINCT_LOG_K)).cast("double").alias("est_cars"),
    )


def approx_wait_quantiles(gaps: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile wait per drop-off hour."""
    q = F.percentile_approx("wait_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return gaps.groupBy(F.hour("dropoff_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_gaps"), q.alias("_q")
    ).select(
        "hour", "n_gaps",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    )


def approx_speed_quantiles(pings: DataFrame) -> DataFrame:
    """Median and 95th percentile speed per hour of day (NaN speeds left out)."""
    q = F.percentile_approx("speed", [0.5, 0.95], QUANTILE_ACCURACY)
    return pings.where(not_nan("speed")).groupBy(F.hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_pings"), q.alias("_q")
    ).select("hour", "n_pings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
