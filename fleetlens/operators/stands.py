"""Taxi stand sites: neighbouring pick-up places grouped around their peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import ZONES, TRAINING_BOX, cell, not_nan
from fleetlens.operators.segments import VACANT
from fleetlens.session import written

CELLS_PER_DEGREE = 100


def taxi_stand_sites(trips: DataFrame) -> DataFrame:
    """One row per site: its busiest cell, its size and the mean pick-up place.

    Every 0.01-degree cell with pick-ups leads to the busiest among itself and
    its eight neighbours (of equal ones the most southern, then western); cells
    whose leads end at the same peak form a site. Each pass doubles the steps a
    lead covers, so their number grows with the logarithm of the longest climb.
    Only cells take part in the passes, never trips. Pick-ups without a fix
    (NaN or exactly (0, 0)) are left out.
    """
    used = trips.where(not_nan("pickup_lon", "pickup_lat") & ~((F.col("pickup_lon") == 0) & (F.col("pickup_lat") == 0)))
    number = lambda c: F.round(cell(c, 2) * CELLS_PER_DEGREE).cast("int")
    exact = lambda c: F.sum(F.col(c).try_cast("decimal(20,10)")).cast("double")  # the same in whatever order rows are added
    cells = written(used.groupBy(number("pickup_lat").alias("y"), number("pickup_lon").alias("x")).agg(
        F.count(F.lit(1)).alias("n"), exact("pickup_lat").alias("lats"), exact("pickup_lon").alias("lons")), "pickup-cells")

    steps = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    offers = cells.withColumn("step", F.explode(steps)).select(
        (F.col("y") + F.col("step.dy")).alias("y"), (F.col("x") + F.col("step.dx")).alias("x"),
        F.struct("n", (-F.col("y")).alias("south"), (-F.col("x")).alias("west")).alias("offer"))
    best = offers.groupBy("y", "x").agg(F.max("offer").alias("best")).join(cells.select("y", "x"), ["y", "x"], "left_semi")
    leads = written(best.select("y", "x", (-F.col("best.south")).alias("py"), (-F.col("best.west")).alias("px")), "leads")
    while True:
        onward = leads.select(F.col("y").alias("py"), F.col("x").alias("px"), F.col("py").alias("qy"), F.col("px").alias("qx"))
        further = written(leads.join(onward, ["py", "px"]).select(
            "y", "x", F.col("qy").alias("py"), F.col("qx").alias("px"),
            ((F.col("py") != F.col("qy")) | (F.col("px") != F.col("qx"))).alias("moved")), "leads")
        leads = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return cells.join(leads, ["y", "x"]).groupBy("py", "px").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("n").alias("n_pickups"), exact("lats").alias("lats"), exact("lons").alias("lons")).select(
        (F.col("py") / CELLS_PER_DEGREE).alias("cell_lat"), (F.col("px") / CELLS_PER_DEGREE).alias("cell_lon"), "n_cells", "n_pickups",
        (F.col("lats") / F.col("n_pickups")).alias("site_lat"), (F.col("lons") / F.col("n_pickups")).alias("site_lon"))


def supply_demand_by_zone(pings: DataFrame, trips: DataFrame) -> DataFrame:
    """Pick-ups against vacant cars per zone and hour of day, inside the model's area.

    A car counts once in every zone and hour where it was vacant. Without a
    vacant car the ratio is null.
    """
    place = lambda rows, ts, lon, lat: rows.where(TRAINING_BOX.contains(lon, lat)).select(
        ZONES.zone(lon, lat).alias("zone"), F.hour(ts).alias("hour"), "car")
    cars = place(pings.where(F.col("status") == VACANT), "ts", "lon", "lat").distinct().withColumns({"vacant": F.lit(1), "pickup": F.lit(0)})
    picked = place(trips, "pickup_ts", "pickup_lon", "pickup_lat").withColumns({"vacant": F.lit(0), "pickup": F.lit(1)})
    counts = cars.unionByName(picked).groupBy("zone", "hour").agg(F.sum("vacant").alias("n_vacant_cars"), F.sum("pickup").alias("n_pickups"))
    return counts.withColumn("pickups_per_car", F.when(F.col("n_vacant_cars") > 0, F.col("n_pickups") / F.col("n_vacant_cars")))
