"""Looking along each vehicle's pings: the nearest earlier or later value.

A vehicle's pings are taken in ping order. A window over one vehicle would put
a busy id, which may hold a large share of all rows, into one task; so the pings of
busy ids are stored apart and cut into time chunks, and what a chunk needs from
its neighbours comes from a table with one row per chunk.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.geo import not_nan
from fleetlens.functions.timeparse import epoch_seconds
from fleetlens.operators.cleaning import PING_ORDER
from fleetlens.operators.segments import DEFAULT_SPLIT_ROWS, OCCUPIED, VACANT, set_apart
from fleetlens.session import written

KEYS = ["car", "_chunk"]


@dataclass
class Series:
    """The pings of ordinary vehicles, and those of busy ones with their time chunk (None if there are none)."""

    ordinary: DataFrame
    busy: DataFrame | None

    @classmethod
    def of(cls, pings: DataFrame, hot: DataFrame | None = None, split_rows: int | None = DEFAULT_SPLIT_ROWS) -> Series:
        """Cut the vehicles ``hot`` (by default those with ``split_rows`` pings or more) into chunks."""
        return cls(*set_apart(pings, "car", split_rows, hot))

    @property
    def pings(self) -> DataFrame:
        return self.ordinary if self.busy is None else self.ordinary.unionByName(self.busy.drop("_chunk", "_hot"))

    def where(self, condition: Column) -> Series:
        return Series(self.ordinary.where(condition), None if self.busy is None else self.busy.where(condition))

    def nearest(self, ahead: bool = False, **values: Column) -> Series:
        """Add per name the nearest earlier (``ahead``: later) value of its column that is not null."""
        found = _in_window(self.ordinary, ["car"], ahead, values)
        return Series(found, None if self.busy is None else nearest_in_chunks(self.busy, ahead, **values))


def _in_window(pings: DataFrame, keys: list[str], ahead: bool, values: dict[str, Column]) -> DataFrame:
    order = [F.desc(c) for c in PING_ORDER] if ahead else PING_ORDER
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return pings.withColumns({name: F.last(v, ignorenulls=True).over(before) for name, v in values.items()})


def nearest_in_chunks(busy: DataFrame, ahead: bool = False, **values: Column) -> DataFrame:
    """As :meth:`Series.nearest` for vehicles in chunks. The result is stored, so a later look does not repeat this one."""
    place, pick = F.struct(*PING_ORDER), F.min_by if ahead else F.max_by
    ends = busy.groupBy(*KEYS).agg(
        *[pick(v, F.when(v.isNotNull(), place)).alias(name) for name, v in values.items()])
    chunks = Window.partitionBy("car").orderBy(F.desc("_chunk") if ahead else "_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*KEYS, *[F.last(name, ignorenulls=True).over(chunks).alias(f"_carried_{name}") for name in values])
    joined = _in_window(busy, KEYS, ahead, values).join(carried, KEYS, "left").withColumns({name: F.coalesce(name, f"_carried_{name}") for name in values})
    return written(joined.drop(*[f"_carried_{name}" for name in values]), "busy-rows")


def has_fix() -> Column:
    """True for pings with a position: not NaN and not exactly (0, 0), which devices send without a fix."""
    return not_nan("lon", "lat") & ~((F.col("lon") == 0) & (F.col("lat") == 0))


def apart(a: str, b: str) -> Column:
    """Distance along the axes between two places, in degrees."""
    return F.abs(F.col(f"{a}.lon") - F.col(f"{b}.lon")) + F.abs(F.col(f"{a}.lat") - F.col(f"{b}.lat"))


def status_changes() -> Column:
    return ~F.col("prev_status").eqNullSafe(F.col("status"))


def on_trip() -> Column:
    return (F.col("opening.status") == OCCUPIED) & (F.col("opening.prev_binary") == VACANT)


def before_in_run() -> Column:
    """True where an earlier ping of the run, its opening included, has a position: that of ``before``."""
    return F.coalesce(F.col("before.fix"), F.lit(False))


def in_runs(pings: DataFrame, hot: DataFrame | None = None, split_rows: int | None = DEFAULT_SPLIT_ROWS) -> Series:
    """Pings with the ping that opened their run (``opening``) and the run's latest earlier position (``before``).

    A ping belongs to the run that was open just before it, so the ping that
    closes a run is the last of that run, also where it opens the next.
    ``before.fix`` is false where the run has no earlier position.
    """
    status = F.col("status")
    seen = Series.of(pings.select("car", *PING_ORDER), hot, split_rows).nearest(
        prev_status=status, prev_binary=F.when(status.isin(OCCUPIED, VACANT), status))
    opening = F.struct(*PING_ORDER, "prev_binary", has_fix().alias("fix"))
    before = F.struct(has_fix().alias("fix"), *[F.when(has_fix(), F.col(c)).alias(c) for c in ("lon", "lat")])
    return seen.nearest(opening=F.when(status_changes(), opening), before=F.when(status_changes() | has_fix(), before))


def trip_detours(pings: DataFrame, hot: DataFrame | None = None, split_rows: int | None = DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Per trip the way driven against the direct distance.

    A trip's fixes are its pings with a position, from the opening to the
    closing ping. Every ping belongs to the run that was open just before it, so
    a closing ping ends one trip and may open the next run; the distance from
    the fix before it counts where that fix is part of the trip. ``detour`` is
    null where the trip ends where it began.

    A trip's first and last fix are each told by one row: the first without a
    fix before it, and the closing ping, which knows the fix before it.
    """
    runs = in_runs(pings, hot, split_rows).pings
    on_way = runs.where(on_trip())
    here = F.struct("lon", "lat")
    step = F.when(has_fix() & before_in_run(), apart("here", "before"))
    first = lambda c: F.max(F.when(has_fix() & ~before_in_run(), F.col(c))).alias(f"first_{c}")
    last = lambda c: F.max(F.when(status_changes(), F.when(has_fix(), F.col(c)).otherwise(F.col(f"before.{c}")))).alias(f"last_{c}")
    trips = on_way.withColumn("here", here).groupBy("car", "opening").agg(
        F.max(status_changes()).alias("closed"), F.max("ts").alias("end_ts"),
        F.count(F.when(has_fix(), 1)).alias("n"), F.coalesce(F.sum(step), F.lit(0.0)).alias("driven_deg"),
        first("lon"), first("lat"), last("lon"), last("lat")).where("closed")
    opened = F.when(F.col("opening.fix"), F.struct("opening.lon", "opening.lat")).otherwise(F.struct(F.col("first_lon").alias("lon"), F.col("first_lat").alias("lat")))
    ends = trips.withColumns({"first": opened, "last": F.struct(F.col("last_lon").alias("lon"), F.col("last_lat").alias("lat"))})
    direct = F.coalesce(apart("first", "last"), F.lit(0.0))
    return ends.select(
        "car", F.col("opening.ts").alias("pickup_ts"), (epoch_seconds(F.col("end_ts")) - epoch_seconds(F.col("opening.ts"))).alias("duration_s"),
        (F.col("n") + F.col("opening.fix").cast("int")).alias("n_fixes"), "driven_deg", direct.alias("direct_deg"),
        F.when(direct > 0, F.col("driven_deg") / direct).alias("detour"))


def shared_vehicle_ids(pings: DataFrame, hot: DataFrame | None = None, split_rows: int | None = DEFAULT_SPLIT_ROWS,
                       degrees_per_second: float = 0.001) -> DataFrame:
    """Per vehicle id, how many pings are too far from the one before for one car.

    Distances are whole millionths of a degree and pings at least a second
    apart, so a repeated ping is never a jump. Ids used by several devices have
    a high ``jump_share``.
    """
    fixes = Series.of(pings.where(has_fix()), hot, split_rows).nearest(before=F.struct("ts", "lon", "lat")).pings
    seconds = F.greatest(F.lit(1), epoch_seconds(F.col("ts")) - epoch_seconds(F.col("before.ts")))
    millionths = F.round(apart("here", "before") * 1e6)
    jump = F.coalesce(millionths > seconds * (degrees_per_second * 1e6), F.lit(False))
    counts = fixes.withColumn("here", F.struct("lon", "lat")).groupBy("car").agg(
        F.count(F.lit(1)).alias("n_pings"), F.count(F.when(jump, 1)).alias("n_jumps"))
    return counts.withColumn("jump_share", F.when(F.col("n_pings") > 1, F.col("n_jumps") / (F.col("n_pings") - 1)))
