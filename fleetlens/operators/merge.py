"""Storing re-sent and repeated pings once: an upsert keyed by ping identity.

A ping's identity is its vehicle, time, status, position, speed and heading.
Each minute file is reduced to one delta row per identity (copies and
earliest receive time). Deltas are stored batch by batch, and only a file's
latest ones count, so merging a file again replaces its delta instead of
adding to it. Compaction reduces all deltas to the final table: one row per
identity with the earliest receive time, the file of that copy and the number
of copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.timeparse import parse_gps_time

IDENTITY = ["car", "ts", "status", "lon", "lat", "speed", "direction"]
MERGED_COLUMNS = IDENTITY + ["first_received", "first_file", "n_copies"]


def file_deltas(pings: DataFrame) -> DataFrame:
    """One row per minute file and identity: copies and earliest receive time."""
    return pings.groupBy(*IDENTITY, "src_file").agg(
        F.min(parse_gps_time(F.col("date"))).alias("first_received"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def latest(deltas: DataFrame) -> DataFrame:
    """The deltas that each file has in the last ``batch`` that held it.

    Batches are numbered from 0. Only a later batch replaces a file's deltas, so
    the first one, which often is the whole day, is not searched for files. There
    is one row per minute file to look up, 1,440 a day however large the
    fleet, so these go to all tasks and the deltas stay where they are.
    """
    again = deltas.where(F.col("batch") > 0).groupBy("src_file").agg(F.max("batch").alias("last"))
    replaced = (deltas["src_file"] == again["src_file"]) & (deltas["batch"] < again["last"])
    return deltas.where(F.col("src_file").isNotNull()).join(F.broadcast(again), replaced, "left_anti")


def compact(deltas: DataFrame) -> DataFrame:
    """Reduce file deltas to one row per identity (earliest copy wins, the
    smaller file name on a tie)."""
    return deltas.groupBy(*IDENTITY).agg(
        F.min("first_received").alias("first_received"),
        F.min(F.struct("first_received", "src_file"))["src_file"].alias("first_file"),
        F.sum("n_copies").cast("bigint").alias("n_copies"),
    ).select(*MERGED_COLUMNS)
