"""From split feed rows to clean pings.

Clean pings are the feed rows whose GPS time parses and whose status and four
measures are present, moved onto the service day. Every later job starts
from them. All steps are narrow projections and filters, so they fuse into
the Parquet scan's whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import SERVICE_DATE
from fleetlens.functions.geo import BBox, not_nan
from fleetlens.functions.timeparse import epoch_seconds, parse_gps_time, pin_to_date
from fleetlens.sources import lines as L

PING_COLUMNS = ["car", "ts", "status", "lon", "lat", "speed", "direction", "date", "src_file"]
MEASURES = ["status", "lon", "lat", "speed", "direction"]
# Order of one vehicle's pings: time, then the receive stamp and the measures,
# so that only exact repeats tie.
PING_ORDER = ["ts", "date", "lon", "lat", "status", "speed", "direction"]


def clean_timestamps(feed: DataFrame) -> DataFrame:
    """Rows whose GPS ``time`` parses, with the parsed ``ts`` on its own date.

    The time is parsed by a generator, which Spark does not merge with filters:
    each time is parsed once, and filters on other columns come before it.
    """
    parsed = F.inline(F.array(F.struct(parse_gps_time(F.col("time")).alias("ts"))))
    return (
        feed.select(*[c for c in PING_COLUMNS if c != "ts"], parsed)
        .where(F.col("ts").isNotNull())
        .select(*PING_COLUMNS)
    )


def complete() -> Column:
    cond = F.lit(True)
    for c in MEASURES:
        cond = cond & F.col(c).isNotNull()
    return cond


def true_time_pings(feed: DataFrame) -> DataFrame:
    """Complete pings with their own dates (no pinning)."""
    return clean_timestamps(feed).where(complete())


def pin_service_date(feed: DataFrame, service_date: str | None = SERVICE_DATE) -> DataFrame:
    """Clean pings: parsed, complete, and moved onto ``service_date``.

    The time of day is kept and the date replaced, so a ping stamped the
    evening before lands at the end of the service day. Rows are moved, never
    dropped. ``service_date=None`` keeps the real dates.
    """
    pings = true_time_pings(feed)
    if service_date is None:
        return pings
    return pings.withColumn("ts", pin_to_date(F.col("ts"), service_date))


def true_date_pings(feed: DataFrame) -> DataFrame:
    """Complete pings of a feed of any days, each on its true date.

    Devices send a right time of day with a date that may be wrong, the gateway
    stamps each line when it is received. So a ping gets its own time of day on
    the date that brings it nearest to the receive stamp (at exactly 12 hours,
    the earlier). Rows without a valid time or receive stamp are dropped.
    """
    rows = clean_timestamps(feed).where(complete()).withColumn("received", parse_gps_time(F.col("date"))).where("received IS NOT NULL")
    day, ahead = F.lit(86400), epoch_seconds(F.col("ts")) % 86400 - epoch_seconds(F.col("received")) % 86400
    shift = F.when(ahead >= day / 2, ahead - day).when(ahead < -day / 2, ahead + day).otherwise(ahead)
    return rows.withColumn("ts", F.col("received") + F.make_dt_interval(secs=shift)).drop("received")


def filter_bbox(pings: DataFrame, box: BBox, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Keep rows inside the box, all edges inclusive; no filter if a corner is None."""
    return pings.where(box.contains(lon, lat))


def metric_observations(pings: DataFrame, metric: str = "speed", with_position: bool = True) -> DataFrame:
    """Project a metric with its hour bucket (and position), dropping rows
    where any of the projected values is null or NaN."""
    cols = [metric] + (["lon", "lat"] if with_position else [])
    return pings.where(not_nan(*cols)).select(F.hour("ts").alias("hour"), *cols)


# --- raw lines -------------------------------------------------------------

INGEST_COLUMNS = ["line_id", "src_file", "car", "ts", "status", "lon", "lat", "speed", "direction", "date"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Split and convert every non-empty line and decide its fate.

    Adds the GPS time ``ts`` and ``reason``: null for a kept line, ``'cast'`` if a numeric field is
    missing or does not convert, else ``'time'`` if the GPS time fails. Kept
    and rejected lines come from one pass, so together they are exactly the
    non-empty lines.
    """
    converted = L.convert_fields(L.split_lines(lines), ts=parse_gps_time(F.col("time")))
    reason = F.when(~L.numeric_ok(), F.lit("cast")).when(F.col("ts").isNull(), F.lit("time"))
    return converted.withColumn("reason", reason)


def kept_lines(classified: DataFrame, service_date: str | None = SERVICE_DATE) -> DataFrame:
    """Typed clean pings of the lines that pass, date pinned, with ``line_id``."""
    kept = classified.where(F.col("reason").isNull())
    if service_date is not None:
        kept = kept.withColumn("ts", pin_to_date(F.col("ts"), service_date))
    return kept.select(*INGEST_COLUMNS)


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: every non-empty line the ingest rejects, with its reason."""
    return (
        classify_lines(lines).where(F.col("reason").isNotNull())
        .select("line_id", "src_file", "reason", "line")
    )
