"""Validation of the typed feed, one report row per minute file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens import SERVICE_DATE
from fleetlens.functions.timeparse import epoch_seconds, parse_gps_time

FEED_COLUMNS = [
    "car", "control", "business", "status", "light", "road", "brake", "unused", "date", "time",
    "lon", "lat", "speed", "direction", "satellite", "src_file",
]
# A ping counts as late when received more than this many seconds after its fix.
LATE_SECONDS = 60


def row_digest(columns: list[str]) -> list[Column]:
    """A row as two 64-bit numbers, which are equal for rows that DISTINCT takes for equal.

    Hashing passes over nulls, so where they stand is hashed too.
    """
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return [F.xxhash64(F.lit(start), *values).alias(f"_digest{start}") for start in (0, 1)]


def ping_quality_report(feed: DataFrame, service_date: str = SERVICE_DATE) -> DataFrame:
    """Per ``src_file``: rows and counts of bad time, wrong date, null measures,
    odd status codes, no-fix positions, late arrivals and exact repeats.

    Rows are compared over all their columns by a digest of 128 bits, so only
    digests and flags are moved, not whole rows. That two different ones of a
    billion rows in a file have the same digest has a chance below 1 in 10^20.
    Few rows repeat, so they are dealt out before they are grouped: a task then
    holds the digests of one shuffle partition, not those of a whole split of
    the input.
    """
    # Both times are parsed by a generator, once for all flags: Spark does not merge it with what follows.
    times = F.inline(F.array(F.struct(parse_gps_time(F.col("time")).alias("_ts"), parse_gps_time(F.col("date")).alias("_received"))))
    ts, received = F.col("_ts"), F.col("_received")
    nulls = (
        F.col("status").isNull() | F.col("lon").isNull() | F.col("lat").isNull()
        | F.col("speed").isNull() | F.col("direction").isNull()
    )
    flags = {
        "bad_time": ts.isNull(),
        "wrong_date": ts.isNotNull() & (F.to_date(ts) != F.lit(service_date).cast("date")),
        "null_fields": nulls,
        "odd_status": F.col("status").isNotNull() & ~F.col("status").isin(0, 1),
        "no_fix": (F.col("lon") == 0) & (F.col("lat") == 0),
        "late": ts.isNotNull() & (epoch_seconds(received) - epoch_seconds(ts) > LATE_SECONDS),
    }
    digest = ["_digest0", "_digest1"]
    rows = feed.select(*FEED_COLUMNS, times).select("src_file", *row_digest(FEED_COLUMNS), *[cond.alias(name) for name, cond in flags.items()])
    return (
        rows.repartition(*digest).groupBy("src_file")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(*digest).alias("_distinct"), *[F.count_if(name).alias(name) for name in flags])
        .select("src_file", "n_rows", *flags, (F.col("n_rows") - F.col("_distinct")).alias("repeats"))
    )
