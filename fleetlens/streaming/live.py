"""Structured Streaming over the live feed.

The feed lands as files in a landing folder, each holding raw lines in order
of arrival (``line_id``, ``src_file``, ``line``). Every job here reads
the folder as a file stream, so each file is taken once (the source's log of
seen files survives restarts) and a restart from the checkpoint resumes
after the last committed batch.

* ``start_ingest``: validate, type and pin each batch; clean pings and the
  quarantine are written per batch id, so a replayed batch overwrites its own
  output and nothing is lost or doubled.
* ``start_speed_by_minute``: each event minute is released once, when the
  receive stamps are 30 minutes past its end, by timers on the stream's state.
* ``start_density_grid``: event-time windows with a watermark, appended once
  each window can no longer change.
* ``start_segments``: trips and idle gaps, correct however late a ping comes.
  The pings are kept by hour of the day. A batch looks again only at the hours
  it has pings for, and hands on those pings where a vehicle's status changes;
  from these few the runs are cut by the batch rules, and what a late ping
  changed is withdrawn and replaced.
* ``close_speed_by_minute``, ``close_density_grid`` and ``close_segments`` end
  the day of a stopped stream: they add only what is still missing, from what
  the stream holds, without reading the landed files again.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetlens import SERVICE_DATE
from fleetlens.functions.geo import cell, not_nan
from fleetlens.functions.timeparse import epoch_seconds, parse_gps_time, truncate
from fleetlens.operators import cleaning, segments, waiting
from fleetlens.sources import lines as L

LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Rows count towards live aggregates only when received between 5 minutes
# before and 30 minutes after their own GPS time.
MIN_LATENESS_S = -300
MAX_LATENESS_S = 1800
# Watermark delay for event-time windows: the lateness bound, the allowed
# clock lead and one minute file, so no counted row is ever dropped.
WINDOW_DELAY = "36 minutes"
# Status changes are told apart by vehicle and so many seconds.
SLOT_S = 600
# State partitions of the minute stream: it holds a few hundred minutes at most,
# however large the feed is, and every batch visits every partition.
MINUTE_PARTITIONS = 8


def read_feed(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw lines, oldest file first."""
    reader = (spark.readStream.schema(LINES_SCHEMA).option("latestFirst", "false")
              .option("recursiveFileLookup", "true"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def read_landed(spark: SparkSession, landing: str) -> DataFrame:
    """Everything landed so far, as a batch table of raw lines."""
    return spark.read.schema(LINES_SCHEMA).option("recursiveFileLookup", "true").parquet(landing)


def _start(writer, trigger_once: bool) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


# --- ingest ------------------------------------------------------------------

def start_ingest(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True,
                 service_date: str = SERVICE_DATE) -> StreamingQuery:
    """Stream minute files into ``out_dir/clean`` and ``out_dir/quarantine``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = cleaning.classify_lines(batch).persist()
        try:
            kept = cleaning.kept_lines(classified, service_date)
            kept.write.mode("overwrite").parquet(os.path.join(out_dir, "clean", f"batch={batch_id}"))
            rejected = classified.where(F.col("reason").isNotNull()).select("line_id", "src_file", "reason", "line")
            rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"batch={batch_id}"))
        finally:
            classified.unpersist()

    feed = read_feed(spark, landing, files_per_batch)
    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def read_ingested(spark: SparkSession, out_dir: str, part: str = "clean") -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, part)).drop("batch")


# --- event-time windows ------------------------------------------------------

def timed_rows(feed: DataFrame) -> DataFrame:
    """Typed rows with their own-date event time, kept when received between
    5 minutes before and 30 minutes after it."""
    # Both times are parsed once per line, beside the numbers.
    converted = L.convert_fields(L.split_lines(feed), event_ts=parse_gps_time(F.col("time")), received_ts=parse_gps_time(F.col("date")))
    lateness = epoch_seconds(F.col("received_ts")) - epoch_seconds(F.col("event_ts"))
    return converted.where(L.numeric_ok() & lateness.between(MIN_LATENESS_S, MAX_LATENESS_S)).withColumn("event_time", _instant(F.col("event_ts")))


def _instant(ts: Column) -> Column:
    """A ``timestamp`` whose epoch equals the wall clock of ``ts`` read as UTC;
    watermarks need the zoned type."""
    return F.timestamp_seconds(epoch_seconds(ts))


def _wall_clock(instant: Column) -> Column:
    """Back from :func:`_instant` to ``timestamp_ntz`` with no zone involved."""
    secs = F.unix_seconds(instant)
    day = F.date_from_unix_date((F.floor(secs / 86400)).cast("int"))
    rest = secs - F.floor(secs / 86400) * 86400
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                (rest / 3600).cast("int"), ((rest % 3600) / 60).cast("int"),
                                (rest % 60).cast("decimal(16,6)"))


def hourly_density(rows: DataFrame) -> DataFrame:
    placed = rows.where(not_nan("lon", "lat")).select("event_time", cell("lat", 3).alias("cell_lat"), cell("lon", 3).alias("cell_lon"))
    agg = placed.groupBy(F.window("event_time", "1 hour").alias("w"), "cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("n_pings"))
    return _density(agg)


def _density(counts: DataFrame) -> DataFrame:
    return counts.select(_wall_clock(F.col("w.start")).alias("window_start"), "cell_lat", "cell_lon", "n_pings",
                         (F.col("n_pings") / F.lit(10000.0)).alias("weight"))


MINUTE_TOTALS = "minute_s bigint, n_pings bigint, total double"


def add_up_minutes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Totals per event minute of each batch of rows, with the newest receive stamp among them."""
    for rows in batches:
        yield rows.groupby("minute_s", as_index=False).agg(
            n_pings=("speed", "size"), total=("speed", "sum"), received_s=("received_s", "max"))


def release_minute(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add up one event minute's totals; emit it when the clock of receive stamps has passed its end."""
    n, total = state.get if state.exists else (0, 0.0)
    if state.hasTimedOut:
        state.remove()
        yield pd.DataFrame({"minute_s": [key[0]], "n_pings": [n], "total": [total]})
        return
    for batch in batches:
        n, total = n + int(batch["n_pings"].sum()), total + float(batch["total"].sum())
    state.update((n, total))
    # The watermark follows the receive stamps at the lateness bound's distance.
    state.setTimeoutTimestamp(max((int(key[0]) + 60) * 1000, state.getCurrentWatermarkMs() + 1))


def _minute_means(totals: DataFrame) -> DataFrame:
    start = _wall_clock(F.timestamp_seconds("minute_s"))
    return totals.select(start.alias("window_start"), "n_pings", (F.col("total") / F.col("n_pings")).alias("avg_speed"))


def start_speed_by_minute(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Mean speed per event minute, each minute appended once, 30 minutes of receive stamps past its end.

    Rows are added up where they are read; only totals per minute are moved and
    meet the stream's state.
    """
    rows = timed_rows(read_feed(spark, landing, files_per_batch)).where(not_nan("speed"))
    minute = F.floor(epoch_seconds(F.col("event_ts")) / 60) * 60
    keyed = rows.select(minute.cast("bigint").alias("minute_s"), "speed", epoch_seconds(F.col("received_ts")).alias("received_s"))
    added = keyed.mapInPandas(add_up_minutes, f"{MINUTE_TOTALS}, received_s bigint").withColumn("received", F.timestamp_seconds("received_s"))
    totals = added.withWatermark("received", f"{MAX_LATENESS_S} seconds").groupBy("minute_s").applyInPandasWithState(
        release_minute, MINUTE_TOTALS, "n bigint, total double", "append", GroupStateTimeout.EventTimeTimeout)
    writer = (_minute_means(totals).writeStream.outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    # A stream keeps the settings it was started with.
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, MINUTE_PARTITIONS)
    try:
        return _start(writer, available_now)
    finally:
        spark.conf.set(setting, before)


def start_density_grid(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Pings per event hour and 0.001-degree cell, appended once final."""
    rows = timed_rows(read_feed(spark, landing, files_per_batch)).withWatermark("event_time", WINDOW_DELAY)
    writer = (hourly_density(rows).writeStream.outputMode("append").format("parquet")
              .option("path", out_dir).option("checkpointLocation", checkpoint))
    return _start(writer, available_now)


def _held(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Keys and values that a stopped stream still holds in its state."""
    return spark.read.format("statestore").load(checkpoint)


def close_speed_by_minute(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """The minutes a stopped stream has emitted, and those its state still holds."""
    totals = _held(spark, checkpoint).select("key.minute_s", F.col("value.groupState.n").alias("n_pings"), "value.groupState.total")
    return spark.read.parquet(out_dir).unionByName(_minute_means(totals))


def close_density_grid(spark: SparkSession, out_dir: str, checkpoint: str) -> DataFrame:
    """The cells a stopped stream has emitted, and those its state still holds."""
    held = _held(spark, checkpoint).select("key.*", F.col("value.count").alias("n_pings")).toDF("w", "cell_lat", "cell_lon", "n_pings")
    return spark.read.parquet(out_dir).unionByName(_density(held))


# --- trips and idle gaps -----------------------------------------------------

PING = "car string, ts timestamp_ntz, date string, lon double, lat double, status int, speed double, direction double"
KEPT = f"{PING}, received_s bigint, batch bigint, hour bigint"
CHANGES = f"{PING}, slot bigint, batch bigint"
RUN = ["kind", "car", "start_ts", "start_lon", "start_lat", "end_ts", "end_lon", "end_lat", "seconds"]
RUN_LOG = ("kind string, car string, start_ts timestamp_ntz, start_lon double, start_lat double, end_ts timestamp_ntz, "
           "end_lon double, end_lat double, seconds bigint, n bigint, batch bigint")
WAIT_LOG = "minute timestamp_ntz, n bigint, s bigint, batch bigint"


def _slot(seconds: int) -> Column:
    return F.floor(epoch_seconds(F.col("ts")) / seconds)


def segment_input(feed: DataFrame, service_date: str = SERVICE_DATE) -> DataFrame:
    """Clean pings of the feed (date pinned) with their hour and the receive stamp in seconds."""
    pings = cleaning.kept_lines(cleaning.classify_lines(feed), service_date)
    received = F.coalesce(epoch_seconds(parse_gps_time(F.col("date"))), F.lit(0))
    return pings.select("car", *cleaning.PING_ORDER, received.alias("received_s"), _slot(3600).alias("hour"))


def status_changes_by_slot(pings: DataFrame, batch_id: int) -> DataFrame:
    """The pings where the status changes, of each vehicle and slot that a batch has pings for.

    The first ping of a slot is always among them, so the changes across slots
    can be told from the slots' series.
    """
    slot = Window.partitionBy("car", "slot")
    before = F.lag("status").over(slot.orderBy(*cleaning.PING_ORDER))
    seen = pings.withColumn("slot", _slot(SLOT_S)).withColumns({"before": before, "newest": F.max("batch").over(slot)})
    changed = F.col("before").isNull() | (F.col("before") != F.col("status"))
    return seen.where((F.col("newest") == batch_id) & changed).select("car", *cleaning.PING_ORDER, "slot")


def start_segments(spark: SparkSession, landing: str, out_dir: str, checkpoint: str,
                   files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Cut trips and idle gaps as the feed of one service day arrives.

    A run enters ``out_dir/runs`` once receive stamps are 30 minutes past its
    closing ping. The table is a log: rows with a negative ``n`` withdraw runs
    that a late ping changed. Each batch writes under its own number, so a
    replay overwrites its own rows. What is known of each vehicle stays in
    ``out_dir/pings`` and ``out_dir/changes`` from batch to batch.
    """
    for part, schema in (("changes", CHANGES), ("runs", RUN_LOG), ("waits", WAIT_LOG)):
        spark.createDataFrame([], schema).drop("batch").write.mode("overwrite").parquet(os.path.join(out_dir, part, "batch=-1"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("hour").parquet(os.path.join(out_dir, "pings", f"batch={batch_id}"))
        kept = _log(spark, out_dir, "pings", KEPT).where(F.col("batch") <= batch_id)
        hours = kept.where(F.col("batch") == batch_id).groupBy("hour").agg(F.max("received_s").alias("clock")).collect()
        touched = kept.where(F.col("hour").isin([r["hour"] for r in hours]))
        status_changes_by_slot(touched, batch_id).write.mode("overwrite").parquet(os.path.join(out_dir, "changes", f"batch={batch_id}"))
        if hours:
            _enter_runs(spark, out_dir, batch_id, max(r["clock"] for r in hours))

    pings = segment_input(read_feed(spark, landing, files_per_batch))
    writer = pings.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def _log(spark: SparkSession, out_dir: str, part: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(os.path.join(out_dir, part))


def _enter_runs(spark: SparkSession, out_dir: str, batch_id: int, clock: int | None) -> None:
    """Bring the log of runs up to date with all status changes up to a batch.

    Only runs closed 30 minutes before ``clock`` count, or all without a clock.
    """
    newest = Window.partitionBy("car", "slot")
    changes = _log(spark, out_dir, "changes", CHANGES).where(F.col("batch") <= batch_id)
    series = changes.withColumn("newest", F.max("batch").over(newest)).where("batch = newest")
    # Busy vehicles are counted on the stored ids alone, before the newest series are picked.
    busy = segments.hot_keys(changes.select("car"), ["car"], segments.DEFAULT_SPLIT_ROWS)
    runs = segments.segments(segments.status_changes(series, hot=busy))
    if clock is not None:
        runs = runs.where(epoch_seconds(F.col("end_ts")) + MAX_LATENESS_S < clock)
    known = _log(spark, out_dir, "runs", RUN_LOG).where(F.col("batch") < batch_id)
    entries = runs.withColumn("n", F.lit(1).cast("bigint")).unionByName(known.select(*RUN, (-F.col("n")).alias("n")))
    path = os.path.join(out_dir, "runs", f"batch={batch_id}")
    entries.groupBy(*RUN).agg(F.sum("n").alias("n")).where("n <> 0").write.mode("overwrite").parquet(path)
    gaps = spark.read.schema(RUN_LOG).parquet(path).where("kind = 'gap'").withColumnsRenamed(
        {"start_ts": "dropoff_ts", "start_lon": "dropoff_lon", "start_lat": "dropoff_lat"})
    waits = waiting.default_selection(gaps).groupBy(truncate(F.col("dropoff_ts"), "minute").alias("minute")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("seconds")).alias("s"))
    waits.write.mode("overwrite").parquet(os.path.join(out_dir, "waits", f"batch={batch_id}"))


def close_segments(spark: SparkSession, out_dir: str) -> None:
    """End the day of a stopped stream: enter the runs that are still missing.

    Closing twice adds nothing. If the stream goes on later, its next batch
    takes the place of the close.
    """
    last = _log(spark, out_dir, "changes", CHANGES).agg(F.max("batch")).first()[0]
    if last is not None:
        _enter_runs(spark, out_dir, last + 1, None)


def read_segments(spark: SparkSession, out_dir: str) -> DataFrame:
    """The runs as they stand: entered and not withdrawn, repeated ones repeated."""
    standing = _log(spark, out_dir, "runs", RUN_LOG).groupBy(*RUN).agg(F.sum("n").alias("n")).where("n > 0")
    return standing.withColumn("n", F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int")))).select(*RUN)


def wait_curve(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current wait per drop-off minute, in the default period and box."""
    total = _log(spark, out_dir, "waits", WAIT_LOG).groupBy("minute").agg(F.sum("n").alias("n_gaps"), F.sum("s").alias("_s")).where("n_gaps > 0")
    return total.select(
        "minute", "n_gaps", (F.col("_s") / F.col("n_gaps")).alias("avg_wait_s"),
        (F.col("_s") / (F.col("n_gaps") + F.lit(0.0001))).alias("damped_wait_s")).orderBy("minute")
