"""Shared derivations: from the stored feed to clean pings, changes, trips and gaps.

Each function takes the session and the folder holding the feed tables and
returns a DataFrame, so a query that needs several of them still forms one
plan that Catalyst optimises as a whole. Cutting trips and gaps first runs a
small job that looks for vehicles busy enough to be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import cleaning, segments
from fleetlens.sources import lines as L
from fleetlens.sources import tables


def clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pings of the stored feed, pinned to the service day."""
    return cleaning.pin_service_date(tables.gps_log(spark, data_dir))


def raw_clean_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pings made straight from the raw feed lines (the ingest's rows)."""
    return cleaning.kept_lines(cleaning.classify_lines(tables.gps_lines(spark, data_dir)))


def hot_vehicles(spark: SparkSession, data_dir: str, split_rows: int = segments.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """Vehicles busy enough to be split, counted on the stored feed's id column
    alone (no parsing), which over-counts clean pings only slightly."""
    return segments.hot_keys(tables.gps_log(spark, data_dir).select("car"), ["car"], split_rows)


def hot_vehicles_in_lines(spark: SparkSession, data_dir: str,
                          split_rows: int = segments.DEFAULT_SPLIT_ROWS) -> DataFrame:
    """As :func:`hot_vehicles`, with the id cut from the raw line's first field."""
    ids = tables.gps_lines(spark, data_dir).select(
        F.substring_index(L.clean_line(F.col("line")), "|", 1).alias("car"))
    return segments.hot_keys(ids, ["car"], split_rows)


def changes_of(pings: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    return segments.status_changes(pings, hot=hot)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changes_of(clean_pings(spark, data_dir), hot_vehicles(spark, data_dir))


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.trips(changes(spark, data_dir))


def idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.idle_gaps(changes(spark, data_dir))
