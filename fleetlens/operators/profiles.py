"""Time profiles of speed and occupancy, per hour or minute of day.

Means are weighted per ping (parked vehicles and repeats included). Each
profile is one partial + final hash aggregate on a small key; the fixed axes
(24 hours, 1,440 minutes) are joined only to the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.geo import DEFAULT_BOX, BBox, not_nan

OCCUPIED = 0
HOURS, MINUTES = 24, 1440


def hour_bucket() -> Column:
    return F.hour("ts")


def minute_bucket() -> Column:
    return (F.hour("ts") * 60 + F.minute("ts")).cast("int")


def minute_label(bucket: Column) -> Column:
    """``HH:mm`` text of a minute-of-day bucket."""
    return F.format_string("%02d:%02d", (bucket / 60).cast("int"), bucket % 60)


def speed_input(pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    return pings.where(not_nan("speed", "lon", "lat") & box.contains("lon", "lat"))


def status_input(pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    return pings.where(not_nan("lon", "lat") & box.contains("lon", "lat"))


def _speed_aggs() -> list[Column]:
    return [F.count(F.lit(1)).alias("n_pings"), F.avg("speed").alias("avg_speed")]


def _status_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_pings"),
        F.avg(F.col("status").cast("double")).alias("avg_status"),
        F.avg((F.col("status") == OCCUPIED).cast("double")).alias("occupancy_rate"),
    ]


def speed_by_hour(pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    return speed_input(pings, box).groupBy(hour_bucket().alias("hour")).agg(*_speed_aggs())


def speed_by_minute(pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    agg = speed_input(pings, box).groupBy(minute_bucket().alias("bucket")).agg(*_speed_aggs())
    return agg.select("bucket", minute_label(F.col("bucket")).alias("label"), "n_pings", "avg_speed")


def occupancy_by_hour(pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    """Mean status flag (the figure long reported as "occupancy") and the
    true occupied share, per hour of day."""
    return status_input(pings, box).groupBy(hour_bucket().alias("hour")).agg(*_status_aggs())


def occupancy_by_minute(pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    agg = status_input(pings, box).groupBy(minute_bucket().alias("bucket")).agg(*_status_aggs())
    return agg.select("bucket", minute_label(F.col("bucket")).alias("label"), "n_pings",
                      "avg_status", "occupancy_rate")


def axis(spark: SparkSession, n: int, name: str = "bucket") -> DataFrame:
    """The fixed axis 0..n-1 of a profile."""
    return spark.range(n).select(F.col("id").cast("int").alias(name))


def minute_sums(pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    """One pass over the pings: per minute of day, counts and sums for both
    the speed profile (rows with a number speed) and the status profile.

    Hour profiles are sums of minute rows, so all four profiles share a
    single scan and a single tiny shuffle (at most 1,440 groups).
    """
    speed_ok = ~F.isnan("speed")
    return status_input(pings, box).groupBy(minute_bucket().alias("bucket")).agg(
        F.count_if(speed_ok).alias("n_speed"),
        F.sum(F.when(speed_ok, F.col("speed"))).alias("sum_speed"),
        F.count(F.lit(1)).alias("n_status"),
        F.sum(F.col("status").cast("double")).alias("sum_status"),
        F.sum((F.col("status") == OCCUPIED).cast("double")).alias("sum_occupied"),
    )


SUMS = ["n_speed", "sum_speed", "n_status", "sum_status", "sum_occupied"]


def profile_table(spark: SparkSession, pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    """Both resolutions of the speed and status profiles on their full axes.

    One row per ``(resolution, bucket)``: 24 hour rows and 1,440 minute rows,
    empty buckets with zero counts. Built in one linear pipeline: the
    per-minute sums are fanned out to their hour and minute keys and summed
    again (a second tiny shuffle), then joined to the fixed axis.
    """
    sums = minute_sums(pings, box)
    keys = F.explode(F.array(
        F.struct(F.lit("hour").alias("resolution"), (F.col("bucket") / 60).cast("int").alias("bucket")),
        F.struct(F.lit("minute").alias("resolution"), F.col("bucket").alias("bucket")),
    ))
    fanned = sums.select(keys.alias("k"), *SUMS).select("k.resolution", "k.bucket", *SUMS)
    totals = fanned.groupBy("resolution", "bucket").agg(*[F.sum(c).alias(c) for c in SUMS])
    full_axis = axis(spark, HOURS).withColumn("resolution", F.lit("hour")).unionByName(
        axis(spark, MINUTES).withColumn("resolution", F.lit("minute")))
    t = full_axis.join(F.broadcast(totals), ["resolution", "bucket"], "left")
    n_speed = F.coalesce(F.col("n_speed"), F.lit(0)).cast("bigint")
    n_status = F.coalesce(F.col("n_status"), F.lit(0)).cast("bigint")
    return t.select(
        "resolution", "bucket",
        n_speed.alias("n_speed"),
        F.when(n_speed > 0, F.col("sum_speed") / n_speed).alias("avg_speed"),
        n_status.alias("n_status"),
        F.when(n_status > 0, F.col("sum_status") / n_status).alias("avg_status"),
        F.when(n_status > 0, F.col("sum_occupied") / n_status).alias("occupancy_rate"),
    )


def profile_series(spark: SparkSession, pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    """Speed and status profiles on their full axes: 2 x 24 + 2 x 1,440 rows."""
    t = profile_table(spark, pings, box)
    rows = F.explode(F.array(
        F.struct(F.concat(F.lit("speed_by_"), F.col("resolution")).alias("series"),
                 F.col("avg_speed").alias("value")),
        F.struct(F.concat(F.lit("status_by_"), F.col("resolution")).alias("series"),
                 F.col("avg_status").alias("value")),
    ))
    return t.select("bucket", rows.alias("r")).select("r.series", "bucket", "r.value")


def speed_profile_report(spark: SparkSession, pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    """Mean speed per hour and per minute on the full axes (1,464 rows)."""
    t = profile_table(spark, pings, box)
    return t.select(F.concat(F.lit("speed_by_"), F.col("resolution")).alias("series"), "bucket",
                    F.col("n_speed").alias("n_pings"), F.col("avg_speed").alias("value"))


def occupancy_profile_report(spark: SparkSession, pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    """Mean status and occupied share per hour and minute on the full axes."""
    t = profile_table(spark, pings, box)
    return t.select("resolution", "bucket", F.col("n_status").alias("n_pings"), "avg_status", "occupancy_rate")


def profile_peaks(pings: DataFrame, box: BBox = DEFAULT_BOX) -> DataFrame:
    """Hours whose mean speed or occupied share is strictly above (peak) or below (trough) both neighbours.

    Hours are circular; one without pings makes its neighbours neither. Both
    profiles come from one aggregate, whose hours are then handed to their neighbours.
    """
    hourly = status_input(pings, box).groupBy(hour_bucket().alias("hour")).agg(
        F.avg(F.when(~F.isnan("speed"), F.col("speed"))).alias("speed"),
        F.avg((F.col("status") == OCCUPIED).cast("double")).alias("occupancy"))
    values = hourly.select("hour", F.explode(F.create_map(F.lit("speed"), "speed", F.lit("occupancy"), "occupancy")).alias("series", "value"))
    seen_from = F.explode(F.create_map(F.lit("own"), "hour", F.lit("prev"), (F.col("hour") + 1) % HOURS, F.lit("next"), (F.col("hour") + HOURS - 1) % HOURS))
    own, prev, after = (F.max(F.when(F.col("side") == side, F.col("value"))) for side in ("own", "prev", "next"))
    around = values.select("series", "value", seen_from.alias("side", "hour")).groupBy("series", "hour").agg(
        own.alias("value"), F.when((own > prev) & (own > after), "peak").when((own < prev) & (own < after), "trough").alias("kind"))
    return around.where("kind is not null").select("series", "hour", "kind", "value")


def occupancy_wait_correlation(pings: DataFrame, gaps: DataFrame) -> DataFrame:
    """Pearson correlation over hours of day between occupied share and mean wait."""
    occ = occupancy_by_hour(pings).select("hour", "occupancy_rate")
    wait = gaps.groupBy(F.hour("dropoff_ts").alias("hour")).agg(F.avg("wait_s").alias("mean_wait"))
    both = occ.join(F.broadcast(wait), "hour")
    return both.agg(
        F.count(F.lit(1)).alias("n_hours"),
        F.corr("occupancy_rate", "mean_wait").alias("corr"),
    ).select(
        "n_hours",
        F.when((F.col("n_hours") >= 2) & ~F.isnan(F.col("corr")), F.col("corr")).alias("corr"),
    )
