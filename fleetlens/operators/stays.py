"""Where and when cars rest."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.cleaning import PING_ORDER
from fleetlens.operators.segments import DEFAULT_SPLIT_ROWS
from fleetlens.operators.series import KEYS, Series, apart, has_fix, nearest_in_chunks

PLACE_DEGREES, LEAST_SECONDS = 0.005, 1800


STAYS = pa.schema([("car", pa.string()), ("from_ts", pa.timestamp("us")), ("to_ts", pa.timestamp("us")), ("n_pings", pa.int64()),
                   ("stay_lon", pa.float64()), ("stay_lat", pa.float64())])


def _stays(within: float, least_s: int) -> Callable[[pa.Table], pa.Table]:
    def find(pings: pa.Table) -> pa.Table:
        car = pings["car"][0].as_py()
        # The texts stay in Arrow, where they take a fraction of the memory of Python's.
        order = pings.select(["ts", "date", "lon", "lat"]).sort_by([(c, "ascending") for c in ("ts", "date", "lon", "lat")])
        ts, lon, lat = (order[c].to_numpy() for c in ("ts", "lon", "lat"))
        far = lambda i, others: np.round(np.abs(lon[others] - lon[i]) + np.abs(lat[others] - lat[i]), 6) > within
        # The first ping long enough after each; a stay from a ping on holds that one and all between.
        late = np.searchsorted(ts, ts + np.timedelta64(least_s, "s"))
        start = np.flatnonzero(late < len(ts))
        start = start[~far(start, late[start]) & ~far(start, (start + late[start]) // 2)]
        found, free = [], 0
        for i in start:
            if i < free or far(i, slice(i, late[i])).any():
                continue
            end, step = late[i] + 1, 256
            while end < len(ts):
                away = far(i, slice(end, end + step))
                if away.any():
                    end += int(away.argmax())
                    break
                end, step = end + len(away), 2 * step
            found.append((car, ts[i], ts[end - 1], end - i, lon[i:end].mean(), lat[i:end].mean()))
            free = end
        return pa.table(list(zip(*found)) or [[]] * len(STAYS), schema=STAYS)

    return find


def long_stays(pings: DataFrame, hot: DataFrame | None = None, split_rows: int | None = DEFAULT_SPLIT_ROWS,
               within: float = PLACE_DEGREES, least_s: int = LEAST_SECONDS) -> DataFrame:
    """One row per stay: a car's pings in a row ``within`` reach of the first, over ``least_s`` seconds or more.

    A car's pings are searched in order; after a stay the search goes on behind
    it, so no ping is in two. Distances are taken along the axes, in degrees
    rounded to six decimals. Pings without a position are passed over.

    The search of a busy id is cut where successive pings lie more than twice
    ``within`` apart: no stay reaches across such a jump, so the search always
    halts there. Ids that many devices share jump all the time. What stays in
    one piece is the track of a single device, which time bounds.
    """
    fixes = Series.of(pings.where(has_fix()).select("car", *PING_ORDER), hot, split_rows)
    columns = ["car", "part", "ts", "date", "lon", "lat"]
    cut = fixes.ordinary.withColumn("part", F.lit(None).cast("bigint")).select(*columns)
    if fixes.busy is not None:
        seen = nearest_in_chunks(fixes.busy, before=F.struct("ts", "lon", "lat")).withColumn("here", F.struct("lon", "lat"))
        jump = apart("here", "before") > 2 * within + 1e-4
        # Pings of one moment and place have no order of their own; all behind a jump belong to the new piece.
        together = Window.partitionBy(*KEYS, "ts", "date", "lon", "lat")
        pieces = seen.withColumn("piece", F.max(F.when(jump, F.col("_chunk"))).over(together))
        parts = nearest_in_chunks(pieces, earlier=F.col("piece")).withColumn("part", F.coalesce("piece", "earlier"))
        cut = cut.unionByName(parts.select(*columns))
    return cut.select("car", "part", "ts", "date", "lon", "lat").groupBy("car", "part").applyInArrow(
        _stays(within, least_s), "car string, from_ts timestamp_ntz, to_ts timestamp_ntz, n_pings bigint, stay_lon double, stay_lat double")
