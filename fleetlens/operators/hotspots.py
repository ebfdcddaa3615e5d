"""Where and when: hot spots, activity, distances and per-vehicle summaries.

All are hash aggregates over pings, trips or gaps followed, at most, by a
window over the already aggregated cells (bounded by the map's cells per
hour, not by the data) or a join of per-vehicle aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import TRAINING_BOX, cell

HOT_DECIMALS = 2
TOP_K = 10
# The city centre used for the daily flow question.
CENTRE = (121.4737, 31.2304)


def _ranked(cells: DataFrame, count_col: str, k: int) -> DataFrame:
    w = Window.partitionBy("hour").orderBy(F.desc(count_col), "cell_lat", "cell_lon")
    return cells.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def pickup_hotspots(trips: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per hour of day, the ``k`` 0.01-degree cells with the most pick-ups."""
    cells = trips.groupBy(
        F.hour("pickup_ts").alias("hour"),
        cell("pickup_lat", HOT_DECIMALS).alias("cell_lat"),
        cell("pickup_lon", HOT_DECIMALS).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n_pickups"))
    return _ranked(cells, "n_pickups", k).select("hour", "rank", "cell_lat", "cell_lon", "n_pickups")


def dropoff_hotspots(gaps: DataFrame, k: int = TOP_K) -> DataFrame:
    """Per hour of day, the ``k`` cells with the most drop-offs, with their mean wait."""
    cells = gaps.groupBy(
        F.hour("dropoff_ts").alias("hour"),
        cell("dropoff_lat", HOT_DECIMALS).alias("cell_lat"),
        cell("dropoff_lon", HOT_DECIMALS).alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("n_dropoffs"), F.avg("wait_s").alias("avg_wait_s"))
    return _ranked(cells, "n_dropoffs", k).select("hour", "rank", "cell_lat", "cell_lon", "n_dropoffs",
                                                  "avg_wait_s")


def all_day_hotspots(trips: DataFrame) -> DataFrame:
    """0.01-degree cells with at least one pick-up in each of the 24 hours."""
    hourly = trips.groupBy(
        cell("pickup_lat", HOT_DECIMALS).alias("cell_lat"),
        cell("pickup_lon", HOT_DECIMALS).alias("cell_lon"),
        F.hour("pickup_ts").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        hourly.groupBy("cell_lat", "cell_lon")
        .agg(F.count(F.lit(1)).alias("_hours"), F.sum("n").alias("n_pickups"), F.min("n").alias("min_hourly"))
        .where(F.col("_hours") == 24)
        .select("cell_lat", "cell_lon", "n_pickups", "min_hourly")
    )


def vehicle_activity_range(pings: DataFrame) -> DataFrame:
    """Per vehicle: bounding box and extent of its fixes, (0, 0) no-fix pings excluded."""
    fixes = pings.where(~((F.col("lon") == 0) & (F.col("lat") == 0)))
    return (
        fixes.groupBy("car").agg(
            F.count(F.lit(1)).alias("n_pings"),
            F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
            F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        )
        .withColumn("lon_span", F.col("max_lon") - F.col("min_lon"))
        .withColumn("lat_span", F.col("max_lat") - F.col("min_lat"))
    )


def manhattan_deg(trips: DataFrame) -> F.Column:
    return F.abs(F.col("dropoff_lon") - F.col("pickup_lon")) + F.abs(F.col("dropoff_lat") - F.col("pickup_lat"))


def long_distance_trips(trips: DataFrame, min_deg: float = 0.2) -> DataFrame:
    """Trips whose per-axis distance is at least ``min_deg`` degrees."""
    return trips.withColumn("manh_deg", manhattan_deg(trips)).where(F.col("manh_deg") >= F.lit(min_deg))


def centre_distance_by_hour(pings: DataFrame, centre: tuple[float, float] = CENTRE) -> DataFrame:
    """Mean per-axis distance of pings to the centre, per hour of day and status."""
    lon0, lat0 = centre
    inside = pings.where(TRAINING_BOX.contains("lon", "lat"))
    dist = F.abs(F.col("lon") - F.lit(lon0)) + F.abs(F.col("lat") - F.lit(lat0))
    return inside.groupBy(F.hour("ts").alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("n_pings"), F.avg(dist).alias("avg_dist"))


def slow_cells(speed_grid: DataFrame, slow_below: float = 5.0, min_hours: int = 12) -> DataFrame:
    """Cells whose hourly mean speed is under ``slow_below`` in at least ``min_hours`` hours."""
    return (
        speed_grid.groupBy("cell_lat", "cell_lon").agg(
            F.count_if(F.col("avg_speed") < F.lit(slow_below)).alias("n_slow_hours"),
            F.count(F.lit(1)).alias("n_hours"),
            F.avg("avg_speed").alias("mean_speed"),
        ).where(F.col("n_slow_hours") >= min_hours)
    )


def active_vehicles_by_hour(pings: DataFrame) -> DataFrame:
    """Distinct vehicles reporting, and reporting occupied, per hour of day.

    Vehicles are first reduced to one row per (hour, car), so the distinct
    counts are plain counts over a pre-aggregated table.
    """
    per_car = pings.groupBy(F.hour("ts").alias("hour"), "car").agg(
        F.count(F.lit(1)).alias("n"), F.max((F.col("status") == 0).cast("int")).alias("occ"))
    return per_car.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_cars"),
        F.sum("occ").cast("bigint").alias("n_occupied_cars"),
        F.sum("n").cast("bigint").alias("n_pings"),
    )


def pickups_by_hour(trips: DataFrame) -> DataFrame:
    """Trips, total and mean duration per pick-up hour."""
    return trips.groupBy(F.hour("pickup_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_trips"), F.sum("duration_s").cast("bigint").alias("total_duration_s")
    ).withColumn("avg_duration_s", F.col("total_duration_s") / F.col("n_trips"))


def vehicle_day_summary(pings: DataFrame, runs: DataFrame) -> DataFrame:
    """Per vehicle: span of reports, trips and occupied seconds, gaps and waiting seconds.

    ``runs`` is the segments table (trips and gaps in one), so one
    segmentation feeds both counts; the per-vehicle ping summary and the run
    summary each have one row per vehicle before they are joined.
    """
    p = pings.groupBy("car").agg(
        F.count(F.lit(1)).alias("n_pings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    trip, gap = F.col("kind") == "trip", F.col("kind") == "gap"
    r = runs.groupBy("car").agg(
        F.count_if(trip).alias("n_trips"), F.sum(F.when(trip, F.col("seconds"))).alias("occupied_s"),
        F.count_if(gap).alias("n_gaps"), F.sum(F.when(gap, F.col("seconds"))).alias("wait_s"),
    )
    out = p.join(r, "car", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "car", "n_pings", "first_ts", "last_ts",
        F.coalesce("n_trips", zero).alias("n_trips"), F.coalesce("occupied_s", zero).alias("occupied_s"),
        F.coalesce("n_gaps", zero).alias("n_gaps"), F.coalesce("wait_s", zero).alias("wait_s"),
    )


def trip_speed_by_hour(trips: DataFrame) -> DataFrame:
    """Fleet trip speed per pick-up hour: per-axis degrees travelled over
    hours spent, summed over trips of positive duration (a ratio of sums,
    so short flickers do not dominate)."""
    moving = trips.where(F.col("duration_s") > 0)
    return moving.groupBy(F.hour("pickup_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.sum(manhattan_deg(moving)).alias("total_deg"),
        (F.sum("duration_s") / F.lit(3600.0)).alias("total_hours"),
    ).withColumn("deg_per_hour", F.col("total_deg") / F.col("total_hours"))
