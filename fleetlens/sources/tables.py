"""Readers for the feed's stored tables.

Every reader takes the folder holding the tables and returns a lazy
DataFrame; Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

GPS_LOG = "gps_log"
GPS_LINES = "gps_lines"
TRIP_REQUESTS = "trip_requests"
TRACK_REQUESTS = "track_requests"
AREAS = "areas"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def gps_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day's ping feed split into its 15 fields plus the minute file name."""
    return read_table(spark, data_dir, GPS_LOG)


def gps_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feed lines (``line_id``, ``src_file``, ``line``) before splitting."""
    return read_table(spark, data_dir, GPS_LINES)


def trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIP_REQUESTS)


def track_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRACK_REQUESTS)


def areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, AREAS)
