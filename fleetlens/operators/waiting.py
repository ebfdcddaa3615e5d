"""Driver waiting time after a drop-off (idle gaps), overall and over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import SERVICE_DATE
from fleetlens.functions.geo import DEFAULT_BOX, TRAINING_BOX, ZONES, BBox
from fleetlens.functions.timeparse import day_bounds, ntz, truncate


def filter_dropoffs(gaps: DataFrame, start: str | None = None, end: str | None = None,
                    box: BBox = BBox(None, None)) -> DataFrame:
    """Gaps whose drop-off is in ``(start, end]`` and in the box (edges inclusive).

    Gaps are selected, never clipped: ``wait_s`` stays the full wait. Run this
    after segmentation, never before, or runs would be cut short.
    """
    cond = box.contains("dropoff_lon", "dropoff_lat")
    if start is not None:
        cond = cond & (F.col("dropoff_ts") > ntz(start))
    if end is not None:
        cond = cond & (F.col("dropoff_ts") <= ntz(end))
    return gaps.where(cond)


def default_selection(gaps: DataFrame, service_date: str = SERVICE_DATE) -> DataFrame:
    """The default question: the whole service day and the box (0, 0)-(180, 90)."""
    start, end = day_bounds(service_date)
    return filter_dropoffs(gaps, start, end, DEFAULT_BOX)


def avg_wait(selected: DataFrame) -> DataFrame:
    """Exactly one row: number of gaps and their mean wait floored to seconds."""
    return selected.agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.floor(F.avg("wait_s")).cast("bigint").alias("avg_wait_s"),
    )


def wait_by_minute(selected: DataFrame) -> DataFrame:
    """Per drop-off minute: count, exact mean wait and the damped mean
    ``sum / (n + 0.0001)`` kept for plots that expect it."""
    minute = truncate(F.col("dropoff_ts"), "minute")
    return (
        selected.groupBy(minute.alias("minute"))
        .agg(F.count(F.lit(1)).alias("n_gaps"), F.sum("wait_s").alias("_sum"))
        .select(
            "minute", "n_gaps",
            (F.col("_sum") / F.col("n_gaps")).alias("avg_wait_s"),
            (F.col("_sum") / (F.col("n_gaps") + F.lit(0.0001))).alias("damped_wait_s"),
        )
        .orderBy("minute")
    )


def wait_by_zone(gaps: DataFrame) -> DataFrame:
    """Idle-gap statistics per drop-off zone of the model's zone grid."""
    inside = gaps.where(TRAINING_BOX.contains("dropoff_lon", "dropoff_lat"))
    return (
        inside.groupBy(ZONES.zone("dropoff_lon", "dropoff_lat").alias("zone"))
        .agg(
            F.count(F.lit(1)).alias("n_gaps"),
            F.avg("wait_s").alias("avg_wait_s"),
            F.max("wait_s").alias("max_wait_s"),
        )
    )


# Upper bounds (seconds, exclusive) of the wait-length classes; the last
# class is open-ended.
WAIT_CLASS_BOUNDS = [60, 300, 900, 1800, 3600]


def wait_class(wait_s):
    """Index of the wait-length class: 0 (< 1 min) ... 5 (one hour or more)."""
    expr = F.lit(len(WAIT_CLASS_BOUNDS))
    for i, bound in reversed(list(enumerate(WAIT_CLASS_BOUNDS))):
        expr = F.when(wait_s < F.lit(bound), F.lit(i)).otherwise(expr)
    return expr.cast("int")


def idle_gap_lengths(gaps: DataFrame) -> DataFrame:
    """Distribution of waits per drop-off zone: gaps per wait-length class,
    with the share of the zone's gaps in that class."""
    inside = gaps.where(TRAINING_BOX.contains("dropoff_lon", "dropoff_lat"))
    counts = inside.groupBy(
        ZONES.zone("dropoff_lon", "dropoff_lat").alias("zone"), wait_class(F.col("wait_s")).alias("wait_class")
    ).agg(F.count(F.lit(1)).alias("n_gaps"))
    # The zone total is a window over the few aggregated rows, so the gaps
    # are cut only once.
    zone_total = F.sum("n_gaps").over(Window.partitionBy("zone"))
    return counts.select("zone", "wait_class", "n_gaps", (F.col("n_gaps") / zone_total).alias("share"))
