"""Ready-made questions over a folder of feed tables.

Every function here takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a lazy DataFrame. Parameters default to the
standard questions of a service day (day 2018-04-01, the box
(0, 0)-(180, 90), vehicle 10001, hour 18); the operator modules take them as
arguments for any other question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import SERVICE_DATE
from fleetlens.functions.geo import DEFAULT_BOX, TRAINING_BOX, ZONES, BBox
from fleetlens.functions.timeparse import day_bounds
from fleetlens.models import duration as model
from fleetlens.operators import (
    approx, areas as area_ops, cleaning, fares, grids, hotspots, profiles, quality, questions, segments, series, stands,
    stays, tracks, waiting, ways,
)
from fleetlens.plans import common, jobs
from fleetlens.session import fresh_folder, written
from fleetlens.sources import lines as L
from fleetlens.sources import tables

# The example region of the regional questions: a box around the centre.
CENTRAL_BOX = BBox((121.43, 31.20), (121.52, 31.26))
MORNING = ("2018-04-01 07:00:00", "2018-04-01 10:00:00")


# --- ingest and cleaning -----------------------------------------------------

def read_ping_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines split into their 15 positional text fields."""
    return L.split_lines(tables.gps_lines(spark, data_dir)).drop("line")


def typed_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split lines named and typed; lines whose numbers do not convert are dropped."""
    return L.type_fields(L.split_lines(tables.gps_lines(spark, data_dir)))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: every non-empty raw line the ingest rejects, with its reason."""
    return cleaning.rejected_lines(tables.gps_lines(spark, data_dir))


def clean_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows whose GPS time parses, with the parsed time on its own date."""
    return cleaning.clean_timestamps(tables.gps_log(spark, data_dir))


def pin_service_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pings: parsed, complete and moved onto the service day."""
    return common.clean_pings(spark, data_dir)


def filter_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean pings inside the central example box, edges inclusive."""
    pings = common.clean_pings(spark, data_dir)
    return cleaning.filter_bbox(pings, CENTRAL_BOX).select(
        "car", "ts", "status", "lon", "lat", "speed", "direction")


def metric_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed with its hour and position, rows with null or NaN values dropped."""
    return cleaning.metric_observations(common.clean_pings(spark, data_dir))


def ping_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per minute file: counts of bad, wrong-dated, incomplete, odd, no-fix, late and repeated rows."""
    return quality.ping_quality_report(tables.gps_log(spark, data_dir))


# --- segmentation ------------------------------------------------------------

def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, the pings where the status changes, marked pickup, dropoff or other."""
    return segments.status_transitions(common.changes(spark, data_dir))


def idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per complete vacant run: drop-off time and place and the wait for the next fare."""
    return common.idle_gaps(spark, data_dir)


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per complete occupied run: pick-up, duration and drop-off place."""
    return common.trips(spark, data_dir)


def trips_true_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips cut on the pings' own dates (no pinning onto the service day)."""
    pings = cleaning.true_time_pings(tables.gps_log(spark, data_dir))
    return segments.trips(common.changes_of(pings, common.hot_vehicles(spark, data_dir)))


# --- waiting -----------------------------------------------------------------

def filter_dropoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle gaps with a morning drop-off in the central example box."""
    return waiting.filter_dropoffs(common.idle_gaps(spark, data_dir), MORNING[0], MORNING[1], CENTRAL_BOX)


def avg_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wait after drop-offs over the service day, floored to seconds."""
    return waiting.avg_wait(waiting.default_selection(common.idle_gaps(spark, data_dir)))


def wait_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wait per drop-off minute, with the damped mean for plotting."""
    return waiting.wait_by_minute(waiting.default_selection(common.idle_gaps(spark, data_dir)))


def wait_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Idle-gap count, mean and longest wait per drop-off zone."""
    return waiting.wait_by_zone(common.idle_gaps(spark, data_dir))


def area_wait_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean wait after drop-offs in every named area, over the service day."""
    areas = tables.areas(spark, data_dir)
    start, end = day_bounds(SERVICE_DATE)
    gaps = waiting.filter_dropoffs(common.idle_gaps(spark, data_dir), start, end)
    boxed = area_ops.rows_in_areas(gaps, areas, "dropoff_lon", "dropoff_lat")
    stats = boxed.groupBy("area_id").agg(F.count(F.lit(1)).alias("n"), F.sum("wait_s").alias("s"))
    out = areas.select("area_id", "name").join(F.broadcast(stats), "area_id", "left")
    return out.select(
        "area_id", "name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_gaps"),
        F.when(F.col("n") > 0, F.floor(F.col("s") / F.col("n"))).cast("bigint").alias("avg_wait_s"),
    )


# --- profiles ----------------------------------------------------------------

def speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed per hour of day, weighted per ping."""
    return profiles.speed_by_hour(common.clean_pings(spark, data_dir), DEFAULT_BOX)


def speed_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed per minute of day."""
    return profiles.speed_by_minute(common.clean_pings(spark, data_dir), DEFAULT_BOX)


def occupancy_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean status flag and occupied share per hour of day."""
    return profiles.occupancy_by_hour(common.clean_pings(spark, data_dir), DEFAULT_BOX)


def occupancy_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean status flag and occupied share per minute of day."""
    return profiles.occupancy_by_minute(common.clean_pings(spark, data_dir), DEFAULT_BOX)


def profile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and status profiles on the full 24-hour and 1,440-minute axes."""
    return profiles.profile_series(spark, common.clean_pings(spark, data_dir))


def profile_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peaks and troughs of the hourly speed and occupancy profiles."""
    return profiles.profile_peaks(common.clean_pings(spark, data_dir))


def occupancy_wait_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation over hours between occupied share and mean wait."""
    pings = common.clean_pings(spark, data_dir)
    return profiles.occupancy_wait_correlation(
        pings, segments.idle_gaps(common.changes_of(pings, common.hot_vehicles(spark, data_dir))))


def area_speed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly speed profile of every named area at once."""
    areas = tables.areas(spark, data_dir)
    pings = profiles.speed_input(common.clean_pings(spark, data_dir), BBox(None, None))
    obs = pings.select(F.hour("ts").alias("hour"), "speed", "lon", "lat")
    boxed = area_ops.rows_in_areas(obs, areas, "lon", "lat")
    return boxed.groupBy("area_id", "hour").agg(F.count(F.lit(1)).alias("n_pings"), F.avg("speed").alias("avg_speed"))


# --- grids and maps ----------------------------------------------------------

def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings per dated hour and 0.001-degree cell, with display weight."""
    return grids.density_grid(common.clean_pings(spark, data_dir))


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean speed per hour of day and 0.001-degree cell, with display weight."""
    return grids.speed_grid(common.clean_pings(spark, data_dir))


def occupancy_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean status and occupied share per hour of day and cell, with display weight."""
    return grids.occupancy_grid(common.clean_pings(spark, data_dir))


def heatmap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density, speed and occupancy cells nested into one sorted frame per hour."""
    return grids.frames_from_pings(common.clean_pings(spark, data_dir))


def fleet_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pings and vehicles per hour and pixel of the Mercator fleet map."""
    return grids.fleet_raster(common.clean_pings(spark, data_dir))


def track_raster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pixels of the fleet map each vehicle visited, with counts and times."""
    return grids.track_raster(common.clean_pings(spark, data_dir))


def slow_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells whose hourly mean speed is under 5 in at least 12 hours."""
    return hotspots.slow_cells(grids.speed_grid(common.clean_pings(spark, data_dir)))


# --- tracks ------------------------------------------------------------------

def vehicle_track(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pings of vehicle 10001 over the service day, numbered in ping order."""
    start, end = day_bounds(SERVICE_DATE)
    return tracks.vehicle_track(common.clean_pings(spark, data_dir), "10001", start, end)


def fleet_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of every vehicle from 18:00 to the next midnight."""
    return tracks.fleet_positions(common.clean_pings(spark, data_dir), 18)


def vehicle_track_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track request's pings in its closed period, numbered."""
    return tracks.vehicle_track_lookup(common.clean_pings(spark, data_dir), tables.track_requests(spark, data_dir))


def pings_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """All clean pings in one global time order, numbered."""
    return tracks.pings_by_time(common.clean_pings(spark, data_dir))


def nearest_vacant_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch: the three nearest cars that were vacant when each trip request was made."""
    return questions.nearest_vacant_cars(common.clean_pings(spark, data_dir), tables.trip_requests(spark, data_dir),
                                         hot=common.hot_vehicles(spark, data_dir))


def place_time_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed, occupancy and driver wait around each requested destination in the hour after departure."""
    asked = questions.around_dropoffs(tables.trip_requests(spark, data_dir))
    answers = questions.place_time_answers(common.clean_pings(spark, data_dir), common.idle_gaps(spark, data_dir), asked)
    return answers.withColumnRenamed("question", "request_id")


def trip_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The way each trip was driven against the direct distance."""
    return series.trip_detours(common.clean_pings(spark, data_dir), common.hot_vehicles(spark, data_dir))


def shared_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle ids with successive pings too far apart for one car."""
    return series.shared_vehicle_ids(common.clean_pings(spark, data_dir), common.hot_vehicles(spark, data_dir))


def long_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and when cars rest for half an hour or more."""
    return stays.long_stays(common.clean_pings(spark, data_dir), common.hot_vehicles(spark, data_dir))


def _trip_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return ways.trip_moves(common.clean_pings(spark, data_dir), common.hot_vehicles(spark, data_dir))


def hot_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest routes that many trips drove the same way."""
    return ways.hot_routes(_trip_moves(spark, data_dir))


def travel_time_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from the city centre to every place, along the fastest ways driven."""
    return ways.travel_time_map(_trip_moves(spark, data_dir))


def best_operating_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice for drivers: the occupied share to expect from each zone, several fares ahead."""
    return fares.best_operating_areas(fares.fares(common.clean_pings(spark, data_dir), common.hot_vehicles(spark, data_dir)))


# --- hot spots and activity --------------------------------------------------

def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the ten 0.01-degree cells with the most pick-ups."""
    return hotspots.pickup_hotspots(common.trips(spark, data_dir))


def dropoff_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, the ten 0.01-degree cells with the most drop-offs, with mean wait."""
    return hotspots.dropoff_hotspots(common.idle_gaps(spark, data_dir))


def all_day_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with at least one pick-up in every hour of the day."""
    return hotspots.all_day_hotspots(common.trips(spark, data_dir))


def taxi_stand_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proposed taxi stands: pick-up places grouped around their peaks."""
    return stands.taxi_stand_sites(common.trips(spark, data_dir))


def supply_demand_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick-ups against vacant cars per zone and hour of day."""
    return stands.supply_demand_by_zone(common.clean_pings(spark, data_dir), common.trips(spark, data_dir))


def vehicle_activity_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, the bounding box of its fixes."""
    return hotspots.vehicle_activity_range(common.clean_pings(spark, data_dir))


def long_distance_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips covering at least 0.2 degrees per-axis distance."""
    return hotspots.long_distance_trips(common.trips(spark, data_dir))


def centre_distance_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean distance of pings to the centre per hour and status."""
    return hotspots.centre_distance_by_hour(common.clean_pings(spark, data_dir))


def active_vehicles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct vehicles reporting, and reporting occupied, per hour."""
    return hotspots.active_vehicles_by_hour(common.clean_pings(spark, data_dir))


def trip_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fleet trip speed (degrees per hour) per pick-up hour."""
    return hotspots.trip_speed_by_hour(common.trips(spark, data_dir))


def idle_gap_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps per wait-length class and drop-off zone, with shares."""
    return waiting.idle_gap_lengths(common.idle_gaps(spark, data_dir))


def pickups_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and their mean duration per pick-up hour."""
    return hotspots.pickups_by_hour(common.trips(spark, data_dir))


def vehicle_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: reporting span, trips and occupied time, gaps and waiting time."""
    pings = common.clean_pings(spark, data_dir)
    ch = common.changes_of(pings, common.hot_vehicles(spark, data_dir))
    return hotspots.vehicle_day_summary(pings, segments.segments(ch))


# --- approximate -------------------------------------------------------------

def approx_vehicles_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per hour and 0.01-degree cell."""
    return approx.approx_vehicles_per_cell(common.clean_pings(spark, data_dir))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile wait per drop-off hour."""
    return approx.approx_wait_quantiles(common.idle_gaps(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile speed per hour."""
    return approx.approx_speed_quantiles(common.clean_pings(spark, data_dir))


# --- trip-duration model -----------------------------------------------------

def training_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose pick-up lies in the model's training box."""
    return model.training_trips(common.trips(spark, data_dir))


def trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone, hour, per-axis distances and minutes per training trip."""
    return model.trip_features(training_trips(spark, data_dir))


def one_hot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour and zone of each training trip one-hot encoded over the full domains."""
    encoded = model.feature_model(spark).transform(training_trips(spark, data_dir))
    return encoded.select("car", "pickup_ts", model.to_array("hour_vec").alias("hour_vec"),
                          model.to_array("zone_vec").alias("zone_vec"))


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.feature_model(spark).transform(model.labelled(training_trips(spark, data_dir)))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training trip's 230-wide feature vector and label."""
    return _vectors(spark, data_dir).select("car", "pickup_ts", model.to_array("features").alias("features"),
                                            "label")


def split_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 70/10/20 train, validation and test split of training trips."""
    return model.with_split(training_trips(spark, data_dir)).select("car", "pickup_ts", "bucket", "split")


def _split_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.with_split(training_trips(spark, data_dir))


def fitted_model(spark: SparkSession, data_dir: str, reg: float = model.REG_PARAM):
    train = _split_training(spark, data_dir).where(F.col("split") == "train")
    return model.fit(spark, train, reg)


def _fitted_with_trips(spark: SparkSession, data_dir: str):
    """The fitted model and the labelled trips of all splits, which are cut once and stored for both."""
    trips = written(_split_training(spark, data_dir), "split-trips")
    return model.fit(spark, trips.where(F.col("split") == "train")), model.labelled(trips)


def fit_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted duration model with its encoding; return its ridge coefficients."""
    path = fresh_folder(spark, "trip-duration-model")
    model.save(fitted_model(spark, data_dir), path)
    return model.coefficients(spark, model.load(path))


def training_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training RMSE, R squared and adjusted R squared."""
    m, trips = _fitted_with_trips(spark, data_dir)
    stats = model.error_metrics(m.transform(trips.where(F.col("split") == "train")))
    return stats.select("n", "rmse", "r2", model.adjusted_r2(F.col("r2"), F.col("n")).alias("r2adj"))


def holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE on the validation and test trips."""
    m, trips = _fitted_with_trips(spark, data_dir)
    stats = model.error_metrics(m.transform(trips.where(F.col("split").isin("validation", "test"))), ["split"])
    names = spark.createDataFrame([("validation",), ("test",)], "split string")
    return names.join(stats, "split", "left").select(
        "split", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"), "rmse")


def latest_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """When to leave so as to arrive by each request's departure time, by the trained model."""
    asked = tables.trip_requests(spark, data_dir).withColumnRenamed("pickup_ts", "arrive_by")
    return model.latest_departures(fitted_model(spark, data_dir), asked).select("request_id", "depart_by", "predicted_min")


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted minutes for every trip request."""
    m = fitted_model(spark, data_dir)
    scored = model.predict(m, tables.trip_requests(spark, data_dir))
    return scored.select("request_id", "zone", "hour", F.col("prediction").alias("predicted_min"))


def predict_from_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted minutes for every training trip from its assembled features."""
    m, trips = _fitted_with_trips(spark, data_dir)
    return m.transform(trips).select("car", "pickup_ts", "split", "label",
                                     F.col("prediction").alias("predicted_min"))


def raw_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative features: vehicle number, fractional hour, both places, seconds."""
    return model.raw_trip_features(common.trips(spark, data_dir))


def tune_trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the ridge strength on the validation split; report its test error.

    The assembled features are persisted once and serve all four fits and
    their evaluations; two error rows per fit reach the driver.
    """
    rows = model.with_split(training_trips(spark, data_dir))
    feats = model.features_of(spark, rows).select("split", "features", "label").persist()
    try:
        train = feats.where(F.col("split") == "train")
        held = feats.where(F.col("split").isin("validation", "test"))
        results = []
        for reg in (0.001, 0.01, 0.1, 1.0):
            m = model.fit_features(spark, train, reg)
            errs = model.error_metrics(model.regression_stage(m).transform(held), ["split"])
            by_split = {r["split"]: r["rmse"] for r in errs.collect()}
            results.append((reg, by_split.get("validation"), by_split.get("test")))
    finally:
        feats.unpersist()
    valid = [r for r in results if r[1] is not None]
    best = min(valid, key=lambda r: (r[1], -r[0]))[0] if valid else None
    out = [(reg, val, reg == best, test if reg == best else None) for reg, val, test in results]
    return spark.createDataFrame(out, "reg double, val_rmse double, chosen boolean, test_rmse double")


def residuals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split error and bias of the duration model per pick-up hour."""
    m, trips = _fitted_with_trips(spark, data_dir)
    res = F.col("label") - F.col("prediction")
    return m.transform(trips.where(F.col("split") == "test")).groupBy(F.hour("pickup_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(res * res)).alias("rmse"), F.avg(res).alias("bias"))


def od_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin-destination counts of training trips on the zone grid."""
    tr = training_trips(spark, data_dir)
    drop_zone = F.when(TRAINING_BOX.contains("dropoff_lon", "dropoff_lat"),
                       ZONES.zone("dropoff_lon", "dropoff_lat"))
    return tr.groupBy(
        ZONES.zone("pickup_lon", "pickup_lat").alias("pickup_zone"), drop_zone.alias("dropoff_zone")
    ).agg(F.count(F.lit(1)).alias("n_trips"), F.avg(F.col("duration_s") / 60.0).alias("avg_duration_min"))


def duration_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean trip minutes and distance per pick-up zone and hour."""
    feats = trip_features(spark, data_dir)
    return feats.groupBy("zone", "hour").agg(
        F.count(F.lit(1)).alias("n_trips"), F.avg("duration_min").alias("avg_duration_min"),
        F.avg(F.col("manh_lon") + F.col("manh_lat")).alias("avg_manh"))


# --- whole jobs --------------------------------------------------------------

def ingest_ping_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw lines; returns the clean pings table as written."""
    clean, _ = jobs.ingest_ping_logs(spark, tables.gps_lines(spark, data_dir))
    return clean


def segment_fleet_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut every vehicle's day into trips and gaps; writes both tables."""
    return jobs.segment_fleet_day(spark, common.clean_pings(spark, data_dir),
                                  hot=common.hot_vehicles(spark, data_dir))


def wait_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines: mean wait after drop-offs over the service day."""
    return jobs.wait_time_report(common.raw_clean_pings(spark, data_dir),
                                 hot=common.hot_vehicles_in_lines(spark, data_dir))


def wait_curve_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines: wait after drop-off per minute of the day."""
    return jobs.wait_curve_report(common.raw_clean_pings(spark, data_dir),
                                  hot=common.hot_vehicles_in_lines(spark, data_dir))


def fleet_hourly_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines: the 24 hourly fleet map frames, written per hour."""
    return jobs.fleet_hourly_maps(spark, common.raw_clean_pings(spark, data_dir))


def speed_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines: speed per hour and minute on the full axes."""
    return jobs.speed_profile_report(spark, common.raw_clean_pings(spark, data_dir))


def occupancy_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines: status and occupied share per hour and minute, full axes."""
    return jobs.occupancy_profile_report(spark, common.raw_clean_pings(spark, data_dir))


def heatmap_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw lines: heat-map frames of all kinds, written by kind and hour."""
    return jobs.heatmap_export(spark, common.raw_clean_pings(spark, data_dir))


def write_heatmap_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map frames written by kind and hour and read back."""
    return jobs.write_frames(spark, grids.frames_from_pings(common.clean_pings(spark, data_dir)))


def train_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the duration model; metrics per split."""
    metrics, _ = jobs.train_duration_model(spark, common.trips(spark, data_dir))
    return metrics


def score_trip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then score every request with the reloaded model."""
    _, model_dir = jobs.train_duration_model(spark, common.trips(spark, data_dir))
    return jobs.score_trip_requests(spark, tables.trip_requests(spark, data_dir), model_dir)


def merge_resent_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the day's minute files into the identity-keyed ping table."""
    return jobs.merge_resent_pings(spark, [common.clean_pings(spark, data_dir)])


# --- ad-hoc SQL ----------------------------------------------------------------

VIEW_NAMES = ("pings", "idle_gaps", "trips")


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Register the clean pings, idle gaps and trips as temporary views for
    ad-hoc SQL; returns the view names. The views are lazy plans, so each SQL
    query is optimised together with the derivation behind it."""
    ch = common.changes(spark, data_dir)
    common.clean_pings(spark, data_dir).createOrReplaceTempView(prefix + "pings")
    segments.idle_gaps(ch).createOrReplaceTempView(prefix + "idle_gaps")
    segments.trips(ch).createOrReplaceTempView(prefix + "trips")
    return [prefix + v for v in VIEW_NAMES]


def sql_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the views and answer one ad-hoc question in SQL: per vehicle,
    pings, trips and gaps with their mean lengths."""
    register_views(spark, data_dir)
    return spark.sql("""
        WITH p AS (SELECT car, COUNT(*) AS n_pings FROM pings GROUP BY car),
             t AS (SELECT car, COUNT(*) AS n_trips, AVG(duration_s) AS avg_trip_s FROM trips GROUP BY car),
             g AS (SELECT car, COUNT(*) AS n_gaps, AVG(wait_s) AS avg_wait_s FROM idle_gaps GROUP BY car)
        SELECT p.car, p.n_pings, COALESCE(t.n_trips, 0) AS n_trips, t.avg_trip_s,
               COALESCE(g.n_gaps, 0) AS n_gaps, g.avg_wait_s
        FROM p LEFT JOIN t ON p.car = t.car LEFT JOIN g ON p.car = g.car
    """)
