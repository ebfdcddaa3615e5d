"""Ways that trips took over the map: hot routes and travel times, on 0.01-degree cells."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import cell
from fleetlens.functions.timeparse import epoch_seconds
from fleetlens.operators.cleaning import PING_ORDER
from fleetlens.operators.segments import DEFAULT_SPLIT_ROWS, OCCUPIED, turning_points
from fleetlens.operators.series import before_in_run, has_fix, in_runs, on_trip, status_changes
from fleetlens.session import written

CELLS_PER_DEGREE = 100
CENTRE_CELL = (3123, 12147)
TILE = 32  # cells along the side of a tile


def _cell(place: str = "") -> Column:
    number = lambda c: F.round(cell(F.col(place + c), 2) * CELLS_PER_DEGREE).cast("int")
    return F.struct(number("lat").alias("y"), number("lon").alias("x"))


def trip_moves(pings: DataFrame, hot: DataFrame | None = None, split_rows: int | None = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """One row per step of a complete trip from one cell into another, and one per trip's end.

    ``car`` and ``opening`` name the trip, ``at`` orders its rows. ``origin`` and
    ``target`` are the cells; ``seconds`` run from entering the one to entering
    the other. Rows with ``ends`` close a trip; unless they are a step too,
    their ``target`` is null. Pings without a position are passed over.
    """
    # Within a trip only the way from cell to cell counts, elsewhere only the status. What
    # repeats both is left out before the series are put in order.
    one_number = _cell()["y"].cast("bigint") * 2**32 + _cell()["x"]
    place = F.when((F.col("status") == OCCUPIED) & has_fix(), one_number)
    pings = turning_points(pings.select("car", *PING_ORDER), "car", PING_ORDER, place)
    same_cell = before_in_run() & (_cell("before.") == _cell())
    enters = has_fix() & (status_changes() | ~F.coalesce(same_cell, F.lit(False)))
    # Only these pings matter from here on; the others are not sorted again.
    runs = in_runs(pings, hot, split_rows).where(status_changes() | enters).nearest(entered=F.when(enters, F.col("ts")))
    runs = runs.nearest(ahead=True, later=F.when(status_changes(), F.lit(True)))
    step = F.coalesce(has_fix() & before_in_run() & ~same_cell, F.lit(False))
    complete = runs.pings.where(on_trip() & (status_changes() | F.col("later")) & (status_changes() | step))
    return complete.select(
        "car", "opening", F.struct(*PING_ORDER).alias("at"), status_changes().alias("ends"),
        F.when(step, _cell("before.")).alias("origin"), F.when(step, _cell()).alias("target"),
        F.when(step, epoch_seconds(F.col("ts")) - epoch_seconds(F.col("entered"))).alias("seconds"))


def hot_routes(moves: DataFrame, least_trips: int = 2, one_in: int = 1000) -> DataFrame:
    """The longest routes of three cells or more that many trips drove.

    A route passes no cell twice and counts once per trip. It is hot with
    ``least_trips`` trips and one in ``one_in`` of all; hot routes within a longer
    one are left out. Routes grow by one cell per pass, out of two hot ones that
    overlap, so only places on hot routes stay in play. Since every hot route
    needs its share of the trips, a pass finds at most ``one_in`` times as many
    routes as a trip has cells on average.
    """
    moves = written(moves, "moves")
    needed = max(least_trips, -(-moves.where("ends").count() // one_in))
    trip = Window.partitionBy("car", "opening").orderBy("at")
    steps = moves.where("target is not null").withColumn("row", F.monotonically_increasing_id()).select(
        F.first("row").over(trip).alias("trip"), F.row_number().over(trip).alias("place"),
        F.col("origin").alias("front"), F.col("target").alias("back"), F.col("origin").alias("first"), F.col("target").alias("last"))
    label = lambda c: F.format_string("%.2f,%.2f", F.col(f"{c}.y") / CELLS_PER_DEGREE, F.col(f"{c}.x") / CELLS_PER_DEGREE)
    longest, shorter, n_cells = None, None, 2
    while True:
        steps = written(steps, "steps")
        counted = steps.groupBy("front", "back").agg(F.count_distinct("trip").alias("n_trips"), F.first("last").alias("last")).where(F.col("n_trips") >= needed)
        if shorter is None:
            named = counted.withColumn("route", F.concat_ws(" ", label("front"), label("back")))
        else:
            named = counted.join(shorter.select(F.col("id").alias("front"), "route"), "front").withColumn("route", F.concat_ws(" ", "route", label("last")))
        routes = written(named.select("front", "back", "route", "n_trips", F.monotonically_increasing_id().alias("id")), "routes")
        if n_cells > 3:
            inside = routes.select(F.explode(F.array("front", "back")).alias("id"))
            found = shorter.join(inside, "id", "left_anti").select("route", F.lit(n_cells - 1).cast("bigint").alias("n_cells"), "n_trips")
            longest = found if longest is None else longest.union(found)
        if n_cells > 3 and routes.isEmpty():
            return longest
        on_hot = steps.join(routes.select("front", "back", "id"), ["front", "back"])
        onward = on_hot.select("trip", (F.col("place") - 1).alias("place"), F.col("id").alias("back"), "last")
        steps = on_hot.select("trip", "place", F.col("id").alias("front"), "first").join(onward, ["trip", "place"]).where("first <> last")
        shorter, n_cells = routes, n_cells + 1


def _settle(links: pd.DataFrame) -> pd.DataFrame:
    """Least times to the cells of one tile, from those known at its links' origins."""
    ends = pd.concat([links[["y", "x"]], links[["from_y", "from_x"]].set_axis(["y", "x"], axis=1)])
    number = ends.groupby(["y", "x"], sort=False).ngroup().to_numpy()
    to, origin = number[: len(links)], number[len(links) :]
    best = np.full(number.max() + 1, np.inf)
    np.minimum.at(best, origin, links["from_s"].fillna(np.inf).to_numpy())
    np.minimum.at(best, to, links["known_s"].fillna(np.inf).to_numpy())
    while True:
        before = best.copy()
        np.minimum.at(best, to, best[origin] + links["seconds"].to_numpy())
        if (best == before).all():
            break
    cells = links[["y", "x"]].assign(travel_s=best[to], moved=best[to] < links["known_s"].fillna(np.inf).to_numpy())
    return cells[np.isfinite(cells["travel_s"])].drop_duplicates(["y", "x"])


def travel_time_map(moves: DataFrame, centre: tuple[int, int] = CENTRE_CELL, tile: int = TILE) -> DataFrame:
    """Least seconds from the centre to every cell that trips lead to.

    A link between neighbouring cells takes the mean time of all steps over it.
    The map is cut into tiles of ``tile`` by ``tile`` cells. A pass settles each
    tile by itself and hands the times at its border on, so passes grow with
    the number of tiles on the way, and a task holds one tile's links. The
    centre (latitude and longitude in hundredths) always has a row.
    """
    near = (F.abs(F.col("target.y") - F.col("origin.y")) <= 1) & (F.abs(F.col("target.x") - F.col("origin.x")) <= 1)
    links = written(moves.where(near).groupBy("origin", "target").agg(F.avg("seconds").alias("seconds")).select(
        F.col("origin.y").alias("from_y"), F.col("origin.x").alias("from_x"), F.col("target.y").alias("y"), F.col("target.x").alias("x"), "seconds"), "links")
    start = moves.sparkSession.createDataFrame([(*centre, 0.0)], "y int, x int, travel_s double")
    times = start
    while True:
        known = links.join(times.select("y", "x", F.col("travel_s").alias("known_s")), ["y", "x"], "left").join(
            times.select(F.col("y").alias("from_y"), F.col("x").alias("from_x"), F.col("travel_s").alias("from_s")), ["from_y", "from_x"], "left")
        tiles = known.groupBy(F.floor(F.col("y") / tile), F.floor(F.col("x") / tile))
        settled = written(tiles.applyInPandas(_settle, "y int, x int, travel_s double, moved boolean"), "times")
        times = settled.select("y", "x", "travel_s").union(start).groupBy("y", "x").agg(F.min("travel_s").alias("travel_s"))
        if settled.where("moved").isEmpty():
            return times.select((F.col("y") / CELLS_PER_DEGREE).alias("cell_lat"), (F.col("x") / CELLS_PER_DEGREE).alias("cell_lon"), "travel_s")
