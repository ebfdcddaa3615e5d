"""Questions about a place and a time, many at once: equi-joins on space-time cells.

Pings lie in one cell of a grid over longitude, latitude and time. A question
looks only into the few cells that its box and period touch and tests each row
exactly, so no question meets the whole feed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import not_nan
from fleetlens.functions.timeparse import epoch_seconds
from fleetlens.operators.cleaning import PING_ORDER
from fleetlens.operators.segments import DEFAULT_SPLIT_ROWS, OCCUPIED, VACANT
from fleetlens.operators.series import Series

ASKED = ["west", "south", "east", "north", "after", "until"]


def _index(value: Column, size: float) -> Column:
    return F.floor(value / F.lit(size)).cast("long")


def _touched(low: Column, high: Column, size: float) -> Column:
    """One row per grid step from ``low`` to ``high``; none where one of them is null."""
    return F.explode(F.when(low <= high, F.sequence(_index(low, size), _index(high, size))))


def nearest_vacant_cars(pings: DataFrame, requests: DataFrame, k: int = 3, max_deg: float = 0.05, max_age_s: int = 120,
                        hot: DataFrame | None = None, split_rows: int | None = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """For every request the ``k`` nearest cars that were vacant when it was made.

    A car counts with its last ping up to that moment, if that is at most
    ``max_age_s`` old, vacant and within ``max_deg`` (along both axes together).
    A ping is a car's last one from its own time until the next ping, which is
    looked up once per ping; requests then meet only the vacant pings around
    them. Requests without a place, or without a car, give no row.
    """
    series = Series.of(pings.select("car", *PING_ORDER), hot, split_rows).nearest(ahead=True, next_ts=F.col("ts")).pings
    # Rounding lets a distance exceed the limit by half a millionth of a degree.
    side = max_deg * 1.01
    vacant = series.where((F.col("status") == VACANT) & not_nan("lon", "lat") & (F.col("next_ts").isNull() | (F.col("next_ts") > F.col("ts")))).select(
        "car", "ts", "next_ts", "lon", "lat", _index(F.col("lon"), side).alias("x"), _index(F.col("lat"), side).alias("y"),
        _index(epoch_seconds(F.col("ts")), max_age_s).alias("t"))
    lon, lat, made = F.col("pickup_lon"), F.col("pickup_lat"), epoch_seconds(F.col("requested_at"))
    asked = (
        requests.where(not_nan("pickup_lon", "pickup_lat")).select("request_id", "requested_at", "pickup_lon", "pickup_lat")
        .withColumn("x", _touched(lon - side, lon + side, side)).withColumn("y", _touched(lat - side, lat + side, side))
        .withColumn("t", _touched(made - max_age_s, made, max_age_s)))
    apart = F.abs(F.col("lon") - lon) + F.abs(F.col("lat") - lat)
    age = F.col("requested_at") - F.col("ts")
    # The time comes first in the key, as it tells more cells apart. Rounding is slow, so only pairs that pass the other tests are rounded.
    near = vacant.join(asked, ["t", "x", "y"]).where(
        (F.col("ts") <= F.col("requested_at")) & (age <= F.make_dt_interval(secs=F.lit(max_age_s)))
        & (F.col("next_ts").isNull() | (F.col("next_ts") > F.col("requested_at"))) & (apart <= side)
    ).withColumn("distance", F.round(apart, 6)).where(F.col("distance") <= max_deg)
    order = Window.partitionBy("request_id").orderBy("distance", "car")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("request_id", "rank", "car", "ts", "distance")


TILE = 8  # cells along the side of a tile, which one call answers
TOTALS = ["n", "known", "total", "among"]


def _totals(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Per question and cell of one tile, the totals of the cell's rows in the question's box and period."""
    rows = rows.sort_values("ts")
    value = rows["value"].to_numpy(float)
    known = ~np.isnan(value)
    columns = np.column_stack([np.ones(len(rows)), known, np.where(known, value, 0.0), rows["flag"].to_numpy(float)])
    ts, lon, lat = (rows[c].to_numpy() for c in ("ts", "lon", "lat"))
    west, south, east, north, after, until = (asked[c].to_numpy() for c in ASKED)
    totals, held = np.zeros((len(asked), len(TOTALS))), rows.groupby(["x", "y"]).indices
    for cell, questions in asked.groupby(["x", "y"]).indices.items():
        if cell not in held:
            continue
        here = held[cell]
        x, y, counted = lon[here], lat[here], columns[here]
        first, behind = (np.searchsorted(ts[here], bound[questions], "right") for bound in (after, until))
        for q, a, b in zip(questions, first, behind):
            inside = (x[a:b] >= west[q]) & (x[a:b] <= east[q]) & (y[a:b] >= south[q]) & (y[a:b] <= north[q])
            totals[q] = counted[a:b][inside].sum(axis=0)
    found = totals[:, 0] > 0
    return asked.loc[found, ASKED].assign(**dict(zip(TOTALS, totals[found].T)))


def _answers(rows: DataFrame, asked: DataFrame, deg: float, seconds: int) -> DataFrame:
    """Totals of ``value`` and ``flag`` over the rows in each question's box and period.

    ``n`` rows, ``known`` of them with a value, which add up to ``total``, and
    ``among`` with the flag. Rows meet the questions cell by cell and only
    totals leave a cell, so rows are not repeated for the questions that share them.
    """
    keyed = rows.where(not_nan("lon", "lat")).withColumns(
        {"x": _index(F.col("lon"), deg), "y": _index(F.col("lat"), deg), "t": _index(epoch_seconds(F.col("ts")), seconds)})
    cells = (
        asked.withColumn("x", _touched(F.col("west"), F.col("east"), deg)).withColumn("y", _touched(F.col("south"), F.col("north"), deg))
        .withColumn("t", _touched(epoch_seconds(F.col("after")), epoch_seconds(F.col("until")), seconds)))
    cell = ["x", "y", "t"]
    met = keyed.join(cells.select(*cell).distinct(), cell, "left_semi")
    schema = ", ".join([f"{c} double" for c in ASKED[:4]] + [f"{c} timestamp_ntz" for c in ASKED[4:]] + [f"{c} double" for c in TOTALS])
    tile = [F.floor(F.col("x") / TILE), F.floor(F.col("y") / TILE), F.col("t")]
    return met.groupBy(*tile).cogroup(cells.groupBy(*tile)).applyInPandas(_totals, schema).groupBy(*ASKED).agg(*[F.sum(c).alias(c) for c in TOTALS])


def place_time_answers(pings: DataFrame, gaps: DataFrame, questions: DataFrame, cell_deg: float = 0.01, cell_s: int = 1800) -> DataFrame:
    """Speed, occupancy and driver wait in each question's own box and period.

    ``questions`` has ``question``, the box ``west``, ``south``, ``east``,
    ``north`` (edges inclusive) and the period after ``after`` up to and
    including ``until``. Equal boxes and periods are answered once. Questions
    with a null edge or time match nothing; without a match a count is 0 and its
    means are null. ``cell_deg`` and ``cell_s`` should be about half of a usual
    box and period.
    """
    distinct = questions.select(*ASKED).dropna().distinct()
    speed = F.when(~F.isnan("speed"), F.col("speed")).alias("value")
    driving = _answers(pings.select("ts", "lon", "lat", speed, (F.col("status") == OCCUPIED).alias("flag")), distinct, cell_deg, cell_s).select(
        *ASKED, F.col("n").cast("bigint").alias("n_pings"), F.try_divide("total", "known").alias("avg_speed"), (F.col("among") / F.col("n")).alias("occupancy_rate"))
    ended = gaps.select(F.col("dropoff_ts").alias("ts"), F.col("dropoff_lon").alias("lon"), F.col("dropoff_lat").alias("lat"),
                        F.col("wait_s").cast("double").alias("value"), F.lit(False).alias("flag"))
    waiting = _answers(ended, distinct, cell_deg, cell_s).select(
        *ASKED, F.col("n").cast("bigint").alias("n_gaps"), F.floor(F.try_divide("total", "known")).alias("avg_wait_s"))
    answered = questions.join(driving, ASKED, "left").join(waiting, ASKED, "left")
    none = F.lit(0).cast("bigint")
    return answered.select("question", F.coalesce("n_pings", none).alias("n_pings"), "avg_speed", "occupancy_rate",
                           F.coalesce("n_gaps", none).alias("n_gaps"), "avg_wait_s")


def around_dropoffs(requests: DataFrame, reach_deg: float = 0.01, hours: int = 1) -> DataFrame:
    """One question per trip request: the surroundings of its destination in the time after its departure."""
    edge = lambda c, by: F.round(F.col(c) + by, 6)
    return requests.select(
        F.col("request_id").alias("question"), edge("dropoff_lon", -reach_deg).alias("west"), edge("dropoff_lat", -reach_deg).alias("south"),
        edge("dropoff_lon", reach_deg).alias("east"), edge("dropoff_lat", reach_deg).alias("north"),
        F.col("pickup_ts").alias("after"), (F.col("pickup_ts") + F.make_dt_interval(hours=F.lit(hours))).alias("until"))
