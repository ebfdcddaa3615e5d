"""Cutting each vehicle's ping series into trips and idle gaps.

Rules (status 0 = occupied, 1 = vacant, any other code its own state):

* A run of state ``v`` opens at a ping with status ``v`` whose previous ping
  has another status and whose latest earlier ping with status 0 or 1 has
  status ``1 - v``. It takes that ping's time and place.
* It closes at the next ping whose status is not ``v``; the run's length is
  the time from the opening to the closing ping.
* A vehicle's leading run and any run never closed are dropped. There is no
  minimum length, so a one-ping flicker is a trip.

Spark formulation: one window pass over ``partitionBy(car).orderBy(ping
order)`` gives each ping its previous status and its latest earlier binary
status; the change rows are filtered and a second window over the same
partitioning gives each change row the next change row. Both windows share
one exchange and one sort, and no Python runs.

Most pings repeat the status of the ping before them and tell nothing new.
In feeds with busy ids, each series is first thinned out in short slots of time
(``turning_points``); only the few pings that are left are put in order along
the whole series.

Skew: one id (an unconfigured-device id) can hold a large share of all
rows. If vehicles have ``split_rows`` pings or more, the turning points are
stored, and those of these vehicles are split into time chunks, so no window
partition grows with the data and all other vehicles take the plain way. Each
chunk learns the state at its start from a small per-chunk summary (one
aggregate over the stored rows, a window over chunks, a join back), which keeps
the result exactly the same as without splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.timeparse import epoch_seconds
from fleetlens.operators.cleaning import PING_ORDER
from fleetlens.session import written

# Vehicles with more pings than this are cut into time chunks.
DEFAULT_SPLIT_ROWS = 500_000
# A vehicle's series is thinned out in slots of so many seconds.
SLOT_S = 600

OCCUPIED, VACANT = 0, 1


def hot_keys(df: DataFrame, keys: list[str], split_rows: int) -> DataFrame:
    """The keys holding at least ``split_rows`` rows, however many there are."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= split_rows).drop("_n")


def _chunk_widths(df: DataFrame, keys: list[str], hot: DataFrame, split_rows: int) -> DataFrame:
    """Seconds per time chunk (``_width``) of every hot key.

    The narrowest tenth of a key's pings sets its width, so that a chunk stays
    near ``split_rows`` pings at the busiest time, whether the pings cover a day
    or years, and stray dates do not stretch it.
    """
    tenths = F.percentile_approx(epoch_seconds(F.col("ts")), [k / 10 for k in range(11)], 1000)
    spans = df.join(hot, keys, "left_semi").groupBy(*keys).agg(tenths.alias("_t"), F.count(F.lit(1)).alias("_n"))
    steps = F.zip_with(F.slice("_t", 2, 10), F.slice("_t", 1, 10), lambda after, before: after - before)
    width = F.floor(F.array_min(steps) * 10 * F.lit(split_rows) / F.col("_n"))
    return spans.select(*keys, F.greatest(F.lit(1), width).alias("_width"))


def with_chunks(df: DataFrame, keys: list[str], split_rows: int | None,
                hot: DataFrame | None = None) -> tuple[DataFrame, bool]:
    """Add ``_chunk``: 0 for ordinary keys, a time slice for hot keys.

    The chunk is a non-decreasing function of ``ts``, so ordering by
    ``(chunk, ping order)`` equals ordering by ping order. ``hot`` may be
    given (counted upstream on a cheaper source, such as the raw id column).
    Returns the frame and whether any key was split. Hot keys stay a table:
    Spark broadcasts it only while it is small.
    """
    if hot is None and split_rows:
        hot = hot_keys(df, keys, split_rows)
    if hot is None or hot.isEmpty():
        return df.withColumn("_chunk", F.lit(0).cast("long")).withColumn("_hot", F.lit(False)), False
    widths = _chunk_widths(df, keys, hot, split_rows or DEFAULT_SPLIT_ROWS)
    out = df.join(written(widths, "chunk-widths"), keys, "left")
    out = (
        out.withColumn("_hot", F.col("_width").isNotNull())
        .withColumn("_chunk", F.coalesce(F.floor(epoch_seconds(F.col("ts")) / F.col("_width")), F.lit(0)).cast("long"))
        .drop("_width")
    )
    return out, True


def set_apart(df: DataFrame, key: str, split_rows: int | None, hot: DataFrame | None = None,
              store_all: bool = False) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary keys, and those of hot keys with their chunks (None if no key is hot).

    The rows of hot keys are stored once: however often they are looked at,
    ``df`` is not computed again for them. There is at most one hot key per
    ``split_rows`` rows, so they are named in the filters, which Spark applies
    where ``df`` is read, before it parses anything. ``store_all`` stores the
    ordinary rows with them, for a ``df`` much smaller than what it is made from.
    """
    if hot is None and split_rows:
        hot = hot_keys(df, [key], split_rows)
    if hot is None:
        return df, None
    hot = written(hot, "busy-ids")
    ids = [row[0] for row in hot.dropna().collect()]
    if not ids:
        return df, None
    is_hot = F.col(key).isin(ids)
    if store_all:
        df = written(df, "rows")
    busy = df.where(is_hot) if store_all else written(df.where(is_hot), "busy-rows")
    return df.where(F.col(key).isNull() | ~is_hot), with_chunks(busy, [key], split_rows, hot)[0]


def _binary(status: Column) -> Column:
    return F.when(status.isin(OCCUPIED, VACANT), status)


def turning_points(pings: DataFrame, key: str = "car", order: list[str] | None = None, *also: Column) -> DataFrame:
    """The first ping of each vehicle and slot, and the pings whose status differs from the one before.

    A ping that is left out has the status of the last one kept before it, so
    the series of those kept has the same status changes as the whole one. The
    same holds for the values ``also``.
    """
    slot = F.floor(epoch_seconds(F.col("ts")) / SLOT_S)
    # One number per vehicle and slot comes first: numbers sort faster than texts.
    series = Window.partitionBy(F.hash(key, slot), key, slot).orderBy(*(order or PING_ORDER))
    turns = F.row_number().over(series) == 1
    for value in (F.col("status"), *also):
        turns = turns | ~F.lag(value).over(series).eqNullSafe(value)
    return pings.withColumn("_turns", turns).where("_turns").drop("_turns")


def status_changes(pings: DataFrame, split_rows: int | None = DEFAULT_SPLIT_ROWS,
                   key: str = "car", order: list[str] | None = None,
                   hot: DataFrame | None = None) -> DataFrame:
    """Every ping where a vehicle's status changes, with its neighbours.

    Columns: ``car``, ``ts``, ``lon``, ``lat``, ``status``, ``prev_status``
    (null for the vehicle's first ping), ``prev_binary`` (status of the
    latest earlier ping with status 0 or 1), ``next_ts``, ``next_lon``,
    ``next_lat`` (the next change row, null if none) and ``first_ping``.
    ``hot`` holds the vehicles to split; by default they are counted on
    ``pings``.
    """
    order = order or PING_ORDER
    keys = [key]
    base = pings.select(*keys, *[c for c in order if c not in keys])
    if hot is None and split_rows:
        hot = hot_keys(base, keys, split_rows)
    ordinary, busy = set_apart(turning_points(base, key, order), key, split_rows, hot, store_all=True)
    if busy is None:
        return _changes(base, keys, order, split=False)  # one shuffle does for all
    return _changes(ordinary, keys, order, split=False).unionByName(_changes(busy, keys, order, split=True))


def _changes(chunked: DataFrame, keys: list[str], order: list[str], split: bool) -> DataFrame:
    part = keys + ["_chunk"] if split else keys
    w = Window.partitionBy(*part).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    status = F.col("status")

    p = chunked.select(
        *part, *[c for c in order if c not in keys],
        F.lag(status).over(w).alias("_lag"),
        F.last(_binary(status), ignorenulls=True).over(before).alias("_pbin"),
        (F.row_number().over(w) == 1).alias("_head"),
    )

    if split:
        ord_struct = F.struct(*order)
        place = F.struct("ts", "lon", "lat")
        summary = (
            chunked.groupBy(*part).agg(
                F.max_by(status, ord_struct).alias("_last_status"),
                F.max_by(status, F.when(_binary(status).isNotNull(), ord_struct)).alias("_last_bin"),
                F.min_by(place, F.when(status != OCCUPIED, ord_struct)).alias("_first_not0"),
                F.min_by(place, F.when(status != VACANT, ord_struct)).alias("_first_not1"),
            )
        )
        asc = Window.partitionBy(*keys).orderBy("_chunk")
        desc = Window.partitionBy(*keys).orderBy(F.desc("_chunk"))
        carry = summary.select(
            *part,
            F.lag("_last_status").over(asc).alias("_carry_status"),
            F.last("_last_bin", ignorenulls=True).over(asc.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carry_bin"),
            (F.row_number().over(asc) > 1).alias("_has_prev"),
            F.last("_first_not0", ignorenulls=True).over(desc.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carry_not0"),
            F.last("_first_not1", ignorenulls=True).over(desc.rowsBetween(Window.unboundedPreceding, -1))
            .alias("_carry_not1"),
        )
        p = p.join(carry, part, "left")
    else:
        p = (
            p.withColumn("_carry_status", F.lit(None).cast("int"))
            .withColumn("_carry_bin", F.lit(None).cast("int"))
            .withColumn("_has_prev", F.lit(False))
        )

    first_ping = F.col("_head") & ~F.coalesce(F.col("_has_prev"), F.lit(False))
    prev_status = F.when(F.col("_head"), F.col("_carry_status")).otherwise(F.col("_lag"))
    p = (
        p.withColumn("first_ping", first_ping)
        .withColumn("prev_status", prev_status)
        .withColumn("prev_binary", F.coalesce(F.col("_pbin"), F.col("_carry_bin")))
    )
    changes = p.where(F.col("first_ping") | ~prev_status.eqNullSafe(status))
    nxt = F.lead(F.struct("ts", "lon", "lat")).over(w)
    changes = changes.withColumn("_next", nxt)
    if split:
        carried = (
            F.when(status == OCCUPIED, F.col("_carry_not0"))
            .when(status == VACANT, F.col("_carry_not1"))
        )
        changes = changes.withColumn("_next", F.coalesce(F.col("_next"), carried))
    return changes.select(
        *keys, "ts", "lon", "lat", "status", "prev_status", "prev_binary",
        F.col("_next.ts").alias("next_ts"), F.col("_next.lon").alias("next_lon"),
        F.col("_next.lat").alias("next_lat"), "first_ping",
    )


def status_transitions(changes: DataFrame) -> DataFrame:
    """Change rows marked ``pickup`` (1 -> 0), ``dropoff`` (0 -> 1) or ``other``."""
    kind = (
        F.when((F.col("status") == OCCUPIED) & (F.col("prev_binary") == VACANT), "pickup")
        .when((F.col("status") == VACANT) & (F.col("prev_binary") == OCCUPIED), "dropoff")
        .otherwise("other")
    )
    return changes.select("car", "ts", "lon", "lat", "status", "prev_status", "prev_binary", kind.alias("kind"))


def _runs(changes: DataFrame, state: int) -> DataFrame:
    return changes.where(
        (F.col("status") == state) & (F.col("prev_binary") == 1 - state) & F.col("next_ts").isNotNull()
    )


def _seconds(a: str, b: str) -> Column:
    return epoch_seconds(F.col(b)) - epoch_seconds(F.col(a))


def idle_gaps(changes: DataFrame) -> DataFrame:
    """One row per complete vacant run: drop-off time and place, wait until the next fare."""
    return _runs(changes, VACANT).select(
        "car",
        F.col("ts").alias("dropoff_ts"),
        F.col("lon").alias("dropoff_lon"),
        F.col("lat").alias("dropoff_lat"),
        _seconds("ts", "next_ts").alias("wait_s"),
    )


def trips(changes: DataFrame) -> DataFrame:
    """One row per complete occupied run: pick-up, duration and drop-off place."""
    return _runs(changes, OCCUPIED).select(
        "car",
        F.col("ts").alias("pickup_ts"),
        F.col("lon").alias("pickup_lon"),
        F.col("lat").alias("pickup_lat"),
        _seconds("ts", "next_ts").alias("duration_s"),
        F.col("next_lon").alias("dropoff_lon"),
        F.col("next_lat").alias("dropoff_lat"),
    )


def segments(changes: DataFrame) -> DataFrame:
    """Trips and idle gaps as one table of segments with start and end."""
    runs = changes.where(
        F.col("status").isin(OCCUPIED, VACANT)
        & (F.col("prev_binary") == 1 - F.col("status"))
        & F.col("next_ts").isNotNull()
    )
    return runs.select(
        F.when(F.col("status") == OCCUPIED, "trip").otherwise("gap").alias("kind"),
        "car",
        F.col("ts").alias("start_ts"),
        F.col("lon").alias("start_lon"),
        F.col("lat").alias("start_lat"),
        F.col("next_ts").alias("end_ts"),
        F.col("next_lon").alias("end_lon"),
        F.col("next_lat").alias("end_lat"),
        _seconds("ts", "next_ts").alias("seconds"),
    )
