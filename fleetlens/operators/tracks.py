"""Positions of one vehicle, of many requested vehicles, or of the whole fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import SERVICE_DATE
from fleetlens.functions.timeparse import epoch_seconds, ntz
from fleetlens.operators.cleaning import PING_ORDER
from fleetlens.operators.ordering import number_globally
from fleetlens.session import written

# Seconds per bucket when numbering tracks and joining requests to them.
TRACK_SECONDS = 600


def _bucket(col: str, seconds: int) -> F.Column:
    return F.floor(epoch_seconds(F.col(col)) / F.lit(seconds)).cast("long")


def vehicle_track(pings: DataFrame, car: str, start: str, end: str) -> DataFrame:
    """All pings of one vehicle (exact id text) in ``[start, end]``, numbered in ping order.

    The id is compared as text: ``'10001'`` does not find ``'010001'``. Both
    predicates reach the Parquet scan; numbering runs per one-second chunk, so
    even the busiest id is numbered in parallel.
    """
    sel = pings.where((F.col("car") == F.lit(str(car))) & F.col("ts").between(ntz(start), ntz(end)))
    sel = sel.withColumn("_chunk", epoch_seconds(F.col("ts")))
    out = number_globally(sel, PING_ORDER, "_chunk")
    return out.select("rn", "car", "ts", "status", "lon", "lat", "speed", "direction", "date")


def fleet_positions(pings: DataFrame, hour: int, span: str = "rest_of_day",
                    service_date: str = SERVICE_DATE) -> DataFrame:
    """Positions of every vehicle from ``hour`` to the next midnight (inclusive),
    or within that hour only with ``span='hour'``."""
    if not isinstance(hour, int) or not 0 <= hour <= 23:
        raise ValueError(f"hour must be an integer 0..23, got {hour!r}")
    start = F.make_timestamp_ntz(F.lit(int(service_date[:4])), F.lit(int(service_date[5:7])),
                                 F.lit(int(service_date[8:10])), F.lit(hour), F.lit(0), F.lit(0))
    if span == "rest_of_day":
        end = F.date_add(F.lit(service_date).cast("date"), 1).cast("timestamp_ntz")
        cond = F.col("ts").between(start, end)
    elif span == "hour":
        cond = (F.col("ts") >= start) & (F.col("ts") < start + F.expr("INTERVAL 1 HOUR"))
    else:
        raise ValueError(f"span must be 'rest_of_day' or 'hour', got {span!r}")
    return pings.where(cond).select("car", "ts", "lon", "lat")


def vehicle_track_lookup(pings: DataFrame, requests: DataFrame) -> DataFrame:
    """Answer track requests: each request's pings in its closed period, numbered.

    The pings of requested vehicles are numbered once, within ten minutes of one
    vehicle each, and stored. Requests are expanded into the buckets their period
    covers and carry along how many pings lie between their start and each
    bucket, so a match has its number at once: matches are neither sorted nor
    moved, however many requests ask for the same busy id.
    """
    asked = requests.where(F.col("to_ts").isNotNull() & (F.col("from_ts") <= F.col("to_ts"))).select("request_id", "car", "from_ts", "to_ts")
    key = ["car", "_bucket"]
    wanted = pings.select("car", *PING_ORDER).join(asked.select("car").distinct(), "car", "left_semi").withColumn("_bucket", _bucket("ts", TRACK_SECONDS))
    place = F.row_number().over(Window.partitionBy(*key).orderBy(*PING_ORDER))
    track = written(wanted.select(*key, "ts", "status", "lon", "lat", "speed", place.alias("_place")), "requested-tracks")

    earlier = Window.partitionBy("car").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(track.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).select(
        *key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier")), "track-counts")
    covered = asked.withColumn("_first", _bucket("from_ts", TRACK_SECONDS)).withColumn(
        "_bucket", F.explode(F.sequence("_first", _bucket("to_ts", TRACK_SECONDS)))).join(counts, key)
    # Pings before the start: those of earlier buckets, and in the first bucket those before its moment.
    opening = covered.where(F.col("_bucket") == F.col("_first")).select("request_id", *key, "from_ts")
    skipped = track.select(*key, "ts").join(opening, key).where(F.col("ts") < F.col("from_ts")).groupBy("request_id").agg(F.count(F.lit(1)).alias("_skipped"))
    start = covered.groupBy("request_id").agg(F.min("_earlier").alias("_start")).join(skipped, "request_id", "left")
    shifts = covered.join(start, "request_id").select(
        "request_id", *key, "from_ts", "to_ts", (F.col("_earlier") - F.col("_start") - F.coalesce("_skipped", F.lit(0))).alias("_shift"))
    return track.join(shifts, key).where(F.col("ts").between(F.col("from_ts"), F.col("to_ts"))).select(
        "request_id", (F.col("_place") + F.col("_shift")).cast("bigint").alias("rn"), "car", "ts", "status", "lon", "lat", "speed")


def pings_by_time(pings: DataFrame) -> DataFrame:
    """All pings in one global order (time, id, then the measures), numbered from 1.

    Numbering is chunked by second: one task per second of data, never one
    task for the table.
    """
    order = ["ts", "car", "date", "lon", "lat", "status", "speed", "direction"]
    keyed = pings.withColumn("_chunk", epoch_seconds(F.col("ts")))
    out = number_globally(keyed, order, "_chunk")
    return out.select("rn", "car", "ts", "status", "lon", "lat", "speed", "direction")
