"""What a fare is worth where it ends: advice on where drivers should work."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.geo import TRAINING_BOX, ZONES
from fleetlens.functions.timeparse import epoch_seconds
from fleetlens.operators.cleaning import PING_ORDER
from fleetlens.operators.segments import DEFAULT_SPLIT_ROWS, OCCUPIED, VACANT
from fleetlens.operators.series import Series


def fares(pings: DataFrame, hot: DataFrame | None = None, split_rows: int | None = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """One row per idle gap that a trip follows at once: both places and both durations.

    ``start_lon``, ``start_lat`` (where the car became vacant), ``end_lon``,
    ``end_lat`` (where the trip ended), ``wait_s`` and ``duration_s``.
    """
    status = F.col("status")
    seen = Series.of(pings.select("car", *PING_ORDER), hot, split_rows).nearest(
        prev_status=status, prev_binary=F.when(status.isin(OCCUPIED, VACANT), status))
    turns = seen.where(~F.col("prev_status").eqNullSafe(status))
    ahead = turns.nearest(ahead=True, trip=F.struct("ts", "status", "lon", "lat")).nearest(ahead=True, end=F.col("trip")).pings
    followed = ahead.where((status == VACANT) & (F.col("prev_binary") == OCCUPIED) & (F.col("trip.status") == OCCUPIED) & F.col("end").isNotNull())
    seconds = lambda a, b: epoch_seconds(F.col(b)) - epoch_seconds(F.col(a))
    return followed.select(F.col("lon").alias("start_lon"), F.col("lat").alias("start_lat"), F.col("end.lon").alias("end_lon"), F.col("end.lat").alias("end_lat"),
                           seconds("ts", "trip.ts").alias("wait_s"), seconds("trip.ts", "end.ts").alias("duration_s"))


def best_operating_areas(fares: DataFrame, carry: float = 0.9) -> DataFrame:
    """Per zone of the model's area, the waiting and occupied time to expect from working there.

    Both count a zone's mean fare plus ``carry`` times what is expected of the
    zone where the fare ends, so a zone whose fares lead to bad places is worth
    less. Fares that end outside the area, or where no fare starts, add nothing
    more. All zones are solved at once: Spark sums the fares between zones, and
    these sums, at most one per pair of the fixed zones, are a linear system of
    that size for the driver.
    """
    zone = lambda end: F.when(TRAINING_BOX.contains(f"{end}_lon", f"{end}_lat"), ZONES.zone(f"{end}_lon", f"{end}_lat"))
    between = fares.select(zone("start").alias("zone"), zone("end").alias("to"), "wait_s", "duration_s").where("zone is not null").groupBy("zone", "to").agg(
        F.count(F.lit(1)).alias("n"), F.sum("wait_s").alias("waiting"), F.sum("duration_s").alias("occupied")).collect()
    n, times, moves = np.zeros(ZONES.size), np.zeros((ZONES.size, 2)), np.zeros((ZONES.size, ZONES.size))
    for r in between:
        n[r["zone"]] += r["n"]
        times[r["zone"]] += r["waiting"], r["occupied"]
        if r["to"] is not None:
            moves[r["zone"], r["to"]] += r["n"]
    started = np.flatnonzero(n)
    shares = moves[np.ix_(started, started)] / n[started, None]
    expected = np.linalg.solve(np.eye(len(started)) - carry * shares, times[started] / n[started, None])
    rows = [(int(z), int(n[z]), float(w), float(o), float(o / (w + o)) if w + o else None) for z, (w, o) in zip(started, expected)]
    return fares.sparkSession.createDataFrame(rows, "zone int, n_fares bigint, waiting_s double, occupied_s double, occupied_share double")
