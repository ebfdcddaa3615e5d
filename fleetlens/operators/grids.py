"""Heat-map grids (0.001-degree cells) and map rasters (Mercator pixels).

Grids and rasters are hash aggregates on (time bucket, cell): map-side
partial aggregation collapses each task's pings to its cells before the
shuffle, so the shuffle carries cells, not pings, and a busy vehicle or cell
cannot skew it. Frames nest an hour's cells into one sorted list; a frame is
bounded by the number of cells of the map, not by the number of pings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import DEFAULT_BOX, VIEWPORT, BBox, Viewport, cell, not_nan
from fleetlens.functions.timeparse import truncate

OCCUPIED = 0
CELL_DECIMALS = 3
# Display scaling of the three grids' weights.
DENSITY_SCALE = 10000.0
STATUS_SCALE = 100.0


def _cells():
    return [cell("lat", CELL_DECIMALS).alias("cell_lat"), cell("lon", CELL_DECIMALS).alias("cell_lon")]


def density_grid(pings: DataFrame) -> DataFrame:
    """Pings per dated hour and cell, over all pings; weight = n / 10000."""
    hour_ts = truncate(F.col("ts"), "hour").alias("hour_ts")
    return (
        pings.groupBy(hour_ts, *_cells()).agg(F.count(F.lit(1)).alias("n_pings"))
        .withColumn("weight", F.col("n_pings") / F.lit(DENSITY_SCALE))
    )


def _grid_input(pings: DataFrame, box: BBox) -> DataFrame:
    return pings.where(not_nan("speed", "lon", "lat") & box.contains("lon", "lat"))


def speed_grid(pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    """Mean speed per hour of day and cell; weight = mean / 30 / 100."""
    return (
        _grid_input(pings, box).groupBy(F.hour("ts").alias("hour"), *_cells())
        .agg(F.count(F.lit(1)).alias("n_pings"), F.avg("speed").alias("avg_speed"))
        .withColumn("weight", F.col("avg_speed") / F.lit(30.0) / F.lit(100.0))
    )


def occupancy_grid(pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    """Mean status flag and occupied share per hour of day and cell; weight = mean status / 100."""
    return (
        _grid_input(pings, box).groupBy(F.hour("ts").alias("hour"), *_cells())
        .agg(
            F.count(F.lit(1)).alias("n_pings"),
            F.avg(F.col("status").cast("double")).alias("avg_status"),
            F.avg((F.col("status") == OCCUPIED).cast("double")).alias("occupancy_rate"),
        )
        .withColumn("weight", F.col("avg_status") / F.lit(STATUS_SCALE))
    )


def grid_cells(density: DataFrame, speed: DataFrame, occupancy: DataFrame) -> DataFrame:
    """The three grids as one long table ``(kind, hour, lat, lon, weight)``."""
    d = density.select(F.lit("density").alias("kind"), F.hour("hour_ts").alias("hour"),
                       F.col("cell_lat").alias("lat"), F.col("cell_lon").alias("lon"), "weight")
    s = speed.select(F.lit("speed").alias("kind"), "hour", F.col("cell_lat").alias("lat"),
                     F.col("cell_lon").alias("lon"), "weight")
    o = occupancy.select(F.lit("occupancy").alias("kind"), "hour", F.col("cell_lat").alias("lat"),
                         F.col("cell_lon").alias("lon"), "weight")
    return d.unionByName(s).unionByName(o)


def heatmap_frames(cells: DataFrame) -> DataFrame:
    """One row per kind and hour: the hour's cells as a list sorted by lat, lon.

    Each cell is ``(lat, lon, weight)``, latitude first, as map libraries take it.
    """
    return cells.groupBy("kind", "hour").agg(
        F.sort_array(F.collect_list(F.struct("lat", "lon", "weight"))).alias("cells")
    )


def frames_from_pings(pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    """All three kinds of heat-map frames from one scan of the pings.

    One aggregate per dated hour and cell carries the density count and the
    speed / status sums of the rows the speed and occupancy grids take; its
    rows fan out to the density cells and to hour-of-day cells (summed again,
    a small shuffle), then to the three weights, then into frames. The result
    equals :func:`heatmap_frames` over the three grids.
    """
    ok = not_nan("speed", "lon", "lat") & box.contains("lon", "lat")
    hour_ts = truncate(F.col("ts"), "hour")
    per_hour = pings.groupBy(hour_ts.alias("hour_ts"), *_cells()).agg(
        F.count(F.lit(1)).alias("n_all"),
        F.count_if(ok).alias("n_ok"),
        F.sum(F.when(ok, F.col("speed"))).alias("s_speed"),
        F.sum(F.when(ok, F.col("status").cast("double"))).alias("s_status"),
        F.sum(F.when(ok, (F.col("status") == OCCUPIED).cast("double"))).alias("s_occ"),
    )
    hour = F.hour("hour_ts")
    fan = F.explode(F.array(
        F.struct(F.lit("density").alias("kind"), F.col("hour_ts"), F.col("n_all").alias("n"),
                 F.lit(None).cast("double").alias("s_speed"), F.lit(None).cast("double").alias("s_status")),
        F.struct(F.lit("grid").alias("kind"), F.lit(None).cast("timestamp_ntz").alias("hour_ts"),
                 F.col("n_ok").alias("n"), F.col("s_speed"), F.col("s_status")),
    ))
    fanned = per_hour.select(hour.alias("hour"), "cell_lat", "cell_lon", fan.alias("f")).select(
        "hour", "cell_lat", "cell_lon", "f.*").where(F.col("n") > 0)
    cells = fanned.groupBy("kind", "hour", "hour_ts", "cell_lat", "cell_lon").agg(
        F.sum("n").alias("n"), F.sum("s_speed").alias("s_speed"), F.sum("s_status").alias("s_status"))
    weights = F.explode(F.array(
        F.struct(F.lit("density").alias("kind"), (F.col("n") / F.lit(DENSITY_SCALE)).alias("weight")),
        F.struct(F.lit("speed").alias("kind"),
                 (F.col("s_speed") / F.col("n") / F.lit(30.0) / F.lit(100.0)).alias("weight")),
        F.struct(F.lit("occupancy").alias("kind"),
                 (F.col("s_status") / F.col("n") / F.lit(STATUS_SCALE)).alias("weight")),
    ))
    out = cells.select("kind", "hour", F.col("cell_lat").alias("lat"), F.col("cell_lon").alias("lon"),
                       weights.alias("w"))
    out = out.where((F.col("kind") == "density") == (F.col("w.kind") == "density")).select(
        F.col("w.kind").alias("kind"), "hour", "lat", "lon", F.col("w.weight").alias("weight"))
    return heatmap_frames(out)


def _pixels(pings: DataFrame, view: Viewport) -> DataFrame:
    return pings.where(view.contains("lon", "lat")).withColumn("px", view.px("lon")).withColumn(
        "py", view.py("lat"))


def fleet_raster(pings: DataFrame, view: Viewport = VIEWPORT) -> DataFrame:
    """Per hour of day and pixel of the viewport: pings and distinct vehicles."""
    return _pixels(pings, view).groupBy(F.hour("ts").alias("hour"), "px", "py").agg(
        F.count(F.lit(1)).alias("n_pings"), F.countDistinct("car").alias("n_cars"))


def track_raster(pings: DataFrame, view: Viewport = VIEWPORT) -> DataFrame:
    """Per vehicle and pixel of the viewport: pings and first / last time seen."""
    return _pixels(pings, view).groupBy("car", "px", "py").agg(
        F.count(F.lit(1)).alias("n_pings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
