"""Whole jobs: read the feed, compute, write tables, and hand back what was written.

Each job writes under a fresh folder of the shared checkpoint root
(``spark.checkpoint.dir``), or under ``out_dir`` when given, and returns the
rows read back from storage, so what a caller sees is what was stored.
Writes are partitioned the way readers filter (service date, kind, hour),
so later reads prune folders instead of scanning them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from fleetlens import SERVICE_DATE
from fleetlens.functions.timeparse import pin_to_date
from fleetlens.models import duration as model
from fleetlens.operators import cleaning, grids, merge, profiles, segments, waiting
from fleetlens.session import fresh_folder
from fleetlens.sources import lines as L

def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir if out_dir else fresh_folder(spark, name)


def _partitioned(df: DataFrame, path: str, *columns: str) -> DataFrame:
    """Write ``df`` partitioned by ``columns`` and read it back; an empty table keeps its columns."""
    df.write.mode("overwrite").partitionBy(*columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --- ingest ------------------------------------------------------------------

def stage_lines(lines: DataFrame, service_date: str = SERVICE_DATE) -> DataFrame:
    """Every non-empty line with its outcome: typed and pinned when kept,
    the cleaned text and reason when quarantined. One pass over the lines."""
    classified = cleaning.classify_lines(lines)
    kept = F.col("reason").isNull()
    return classified.select(
        "line_id", "src_file",
        F.when(kept, F.col("car")).alias("car"),
        F.when(kept, pin_to_date(F.col("ts"), service_date)).alias("ts"),
        *[F.when(kept, F.col(c)).alias(c) for c in ("status", "lon", "lat", "speed", "direction")],
        F.when(kept, F.col("date")).alias("date"),
        F.when(~kept, F.col("line")).alias("line"),
        F.coalesce(F.col("reason"), F.lit("ok")).alias("outcome"),
        F.lit(service_date).alias("service_date"),
    )


def ingest_ping_logs(spark: SparkSession, lines: DataFrame, out_dir: str | None = None,
                     service_date: str = SERVICE_DATE) -> tuple[DataFrame, DataFrame]:
    """Validate, type and pin raw feed lines; write clean pings and quarantine.

    The staged table is written once, partitioned by ``outcome`` and
    ``service_date``: ``outcome=ok`` is the clean pings table and the other
    outcomes are the quarantine. Returns (clean pings, quarantine) read back.
    """
    path = _out(spark, out_dir, "ingest")
    staged = _partitioned(stage_lines(lines, service_date), path, "outcome", "service_date")
    clean = staged.where(F.col("outcome") == "ok").select(*cleaning.INGEST_COLUMNS)
    quarantine = staged.where(F.col("outcome") != "ok").select(
        "line_id", "src_file", F.col("outcome").alias("reason"), "line")
    return clean, quarantine


def load_minute_files(spark: SparkSession, folder: str, service_date: str = SERVICE_DATE, out_dir: str | None = None) -> DataFrame:
    """Ingest a folder of text minute files and account for every file of the day.

    Writes clean pings and quarantine like :func:`ingest_ping_logs`. Returns one
    row per file in the folder and per missing one of the date's 1,440 minute
    files: whether it is there, its non-empty lines, how many were kept and
    rejected, and the first and last time kept.
    """
    path = _out(spark, out_dir, "minute-files")
    staged = _partitioned(stage_lines(L.read_minute_files(spark, folder), service_date), path, "outcome", "service_date")
    kept = F.col("outcome") == "ok"
    counts = staged.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count(F.when(kept, 1)).alias("n_kept"), F.count(F.when(~kept, 1)).alias("n_rejected"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    there = L.minute_file_names(spark, folder).withColumn("present", F.lit(True))
    files = L.expected_minute_files(spark, service_date).join(there, "src_file", "full").join(counts, "src_file", "left")
    return files.select(
        "src_file", F.coalesce("present", F.lit(False)).alias("present"),
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_lines", "n_kept", "n_rejected")], "first_ts", "last_ts")


# --- segmentation ------------------------------------------------------------

def segment_fleet_day(spark: SparkSession, pings: DataFrame, out_dir: str | None = None,
                      hot: DataFrame | None = None) -> DataFrame:
    """Cut every vehicle's day into trips and gaps and write both tables.

    One segmentation pass writes ``kind=trip`` (the trips table) and
    ``kind=gap`` (the idle-gaps table). Returns the segments read back.
    """
    path = _out(spark, out_dir, "segments")
    back = _partitioned(segments.segments(segments.status_changes(pings, hot=hot)), path, "kind")
    return back.select("kind", "car", "start_ts", "start_lon", "start_lat", "end_ts", "end_lon", "end_lat",
                       "seconds")


def read_trips(segments_table: DataFrame) -> DataFrame:
    return segments_table.where(F.col("kind") == "trip").select(
        "car", F.col("start_ts").alias("pickup_ts"), F.col("start_lon").alias("pickup_lon"),
        F.col("start_lat").alias("pickup_lat"), F.col("seconds").alias("duration_s"),
        F.col("end_lon").alias("dropoff_lon"), F.col("end_lat").alias("dropoff_lat"))


def read_gaps(segments_table: DataFrame) -> DataFrame:
    return segments_table.where(F.col("kind") == "gap").select(
        "car", F.col("start_ts").alias("dropoff_ts"), F.col("start_lon").alias("dropoff_lon"),
        F.col("start_lat").alias("dropoff_lat"), F.col("seconds").alias("wait_s"))


def multi_day_fleet_report(spark: SparkSession, pings: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Cut a feed of any days into trips and gaps and report the fleet per day.

    Every vehicle is one series across midnights, so a trip may end on the day
    after its pick-up. Writes ``pings``, partitioned by day, and ``segments``,
    partitioned by kind and the day they begin, so a later job reads only its days.
    """
    path = _out(spark, out_dir, "fleet-days")
    stored = _partitioned(pings.withColumn("day", F.col("ts").cast("date")), os.path.join(path, "pings"), "day")
    runs = segments.segments(segments.status_changes(stored)).withColumn("day", F.col("start_ts").cast("date"))
    trip, gap = F.when(F.col("kind") == "trip", F.col("seconds")), F.when(F.col("kind") == "gap", F.col("seconds"))
    cut = _partitioned(runs, os.path.join(path, "segments"), "kind", "day").groupBy("day").agg(
        F.count(trip).alias("n_trips"), F.avg(trip).alias("avg_trip_s"), F.count(gap).alias("n_gaps"), F.avg(gap).alias("avg_wait_s"))
    fleet = stored.groupBy("day").agg(F.count(F.lit(1)).alias("n_pings"), F.count_distinct("car").alias("n_cars"))
    none = F.lit(0).cast("bigint")
    return fleet.join(cut, "day", "left").select(
        "day", "n_pings", "n_cars", F.coalesce("n_trips", none).alias("n_trips"), "avg_trip_s",
        F.coalesce("n_gaps", none).alias("n_gaps"), "avg_wait_s")


# --- reports -----------------------------------------------------------------

def wait_time_report(pings: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Mean wait after drop-offs for the whole service day and the default box."""
    gaps = segments.idle_gaps(segments.status_changes(pings, hot=hot))
    return waiting.avg_wait(waiting.default_selection(gaps))


def wait_curve_report(pings: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Wait after drop-off per minute of the service day, for plotting."""
    gaps = segments.idle_gaps(segments.status_changes(pings, hot=hot))
    return waiting.wait_by_minute(waiting.default_selection(gaps))


def fleet_hourly_maps(spark: SparkSession, pings: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the 24 hourly fleet map frames (one folder per hour) and read them back."""
    path = _out(spark, out_dir, "fleet-maps")
    grids.fleet_raster(pings).write.mode("overwrite").partitionBy("hour").parquet(path)
    back = spark.read.schema("px int, py int, n_pings bigint, n_cars bigint, hour int").parquet(path)
    return back.select("hour", "px", "py", "n_pings", "n_cars")


def write_frames(spark: SparkSession, frames: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write heat-map frames partitioned by kind and hour; return them read back."""
    path = _out(spark, out_dir, "heatmap-frames")
    frames.write.mode("overwrite").partitionBy("kind", "hour").parquet(path)
    back = spark.read.schema(
        "cells array<struct<lat:double,lon:double,weight:double>>, kind string, hour int").parquet(path)
    return back.select("kind", "hour", "cells")


def heatmap_export(spark: SparkSession, pings: DataFrame, out_dir: str | None = None) -> DataFrame:
    return write_frames(spark, grids.frames_from_pings(pings), out_dir)


def speed_profile_report(spark: SparkSession, pings: DataFrame) -> DataFrame:
    return profiles.speed_profile_report(spark, pings)


def occupancy_profile_report(spark: SparkSession, pings: DataFrame) -> DataFrame:
    return profiles.occupancy_profile_report(spark, pings)


# --- model -------------------------------------------------------------------

def train_duration_model(spark: SparkSession, trips: DataFrame, out_dir: str | None = None,
                         reg: float = model.REG_PARAM) -> tuple[DataFrame, str]:
    """Fit the duration model on the train split, save it and its coefficients,
    and write n, RMSE (and adjusted R squared for train) per split.

    The assembled features of all splits are persisted once: the solver reads
    the train rows and the saved model scores every split from the same
    cache. Returns the metrics read back and the folder holding ``model/``,
    ``coefficients/`` and ``metrics/``.
    """
    path = _out(spark, out_dir, "duration-model")
    rows = model.with_split(model.training_trips(trips))
    feats = model.features_of(spark, rows).select("split", "features", "label").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = model.fit_features(spark, feats.where(F.col("split") == "train"), reg)
        model.save(fitted, os.path.join(path, "model"))
        model.coefficients(spark, fitted).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(path, "coefficients"))
        saved = model.load(os.path.join(path, "model"))
        stats = model.error_metrics(model.regression_stage(saved).transform(feats), ["split"])
        names = spark.createDataFrame([("train", 0), ("validation", 1), ("test", 2)], "split string, _o int")
        out = names.join(F.broadcast(stats), "split", "left")
        metrics = out.select(
            "split", "_o",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
            "rmse",
            F.when(F.col("split") == "train", model.adjusted_r2(F.col("r2"), F.col("n"))).alias("r2adj"),
        )
        metrics.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, "metrics"))
    finally:
        feats.unpersist()
    back = spark.read.parquet(os.path.join(path, "metrics")).orderBy("_o").drop("_o")
    return back, path


def score_trip_requests(spark: SparkSession, requests: DataFrame, model_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    """Load a saved duration model and write a prediction for every request."""
    path = _out(spark, out_dir, "predictions")
    saved = model.load(os.path.join(model_dir, "model"))
    scored = model.predict(saved, requests).select("request_id", F.col("prediction").alias("predicted_min"))
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# --- merged pings --------------------------------------------------------------

def merge_resent_pings(spark: SparkSession, batches: list[DataFrame], out_dir: str | None = None) -> DataFrame:
    """Upsert the clean pings of batches of minute files, in order, into a table keyed by ping identity.

    Each batch holds all pings of its files and is read once. Its deltas are
    stored beside the earlier ones, of which a file that comes again replaces
    its own. The deltas are then compacted into ``table/``, one row per
    identity, which is returned as read back.
    """
    root = _out(spark, out_dir, "merged-pings")
    deltas, table = os.path.join(root, "deltas"), os.path.join(root, "table")
    for n, pings in enumerate(batches):
        merge.file_deltas(pings).write.mode("overwrite").parquet(os.path.join(deltas, f"batch={n}"))
    merge.compact(merge.latest(spark.read.parquet(deltas))).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table).select(*merge.MERGED_COLUMNS)


def daily_pipeline(spark: SparkSession, lines: DataFrame, out_dir: str,
                   service_date: str = SERVICE_DATE) -> dict[str, str]:
    """The day's batch chain over raw feed lines of any service date, each stage reading the table
    the previous one wrote (so raw lines are parsed once and every stage
    restarts from stored data):

    1. ingest: clean pings and quarantine (``ingest/``);
    2. segmentation of the clean pings: trips and gaps (``segments/``);
    3. reports from those tables: wait curve, profiles, heat-map frames and
       fleet map frames.

    Returns the folder of each output.
    """
    paths = {name: os.path.join(out_dir, name) for name in (
        "ingest", "segments", "wait_curve", "speed_profile", "occupancy_profile", "heatmap_frames", "fleet_maps")}
    clean, _ = ingest_ping_logs(spark, lines, paths["ingest"], service_date)
    seg = segment_fleet_day(spark, clean, paths["segments"])
    waiting.wait_by_minute(waiting.default_selection(read_gaps(seg), service_date)).write.mode(
        "overwrite").parquet(paths["wait_curve"])
    profiles.speed_profile_report(spark, clean).write.mode("overwrite").parquet(paths["speed_profile"])
    profiles.occupancy_profile_report(spark, clean).write.mode("overwrite").parquet(paths["occupancy_profile"])
    heatmap_export(spark, clean, paths["heatmap_frames"])
    fleet_hourly_maps(spark, clean, paths["fleet_maps"])
    return paths
