"""Trip-duration model: ridge regression of trip minutes on pick-up zone,
pick-up hour and per-axis distance.

Features are built by one saved pipeline, so training and scoring encode
the same way:

1. ``SQLTransformer``: zone (0.1-degree grid), hour, per-axis distances.
2. ``OneHotEncoder`` fitted once on the full fixed domain (24 hours, 204
   zones, every level kept), so vector width never depends on the rows.
3. ``VectorAssembler``: hour (24) + zone (204) + manh_lon + manh_lat = 230.
4. ``LinearRegression`` with ``regParam`` and no elastic net. Spark
   standardises features and label, minimising
   ``MSE / 2 + (reg / sd_y) / 2 * sum((sd_j * b_j)^2)``; at 230 features it
   solves the normal equations in one distributed pass.

The train / validation / test split is a hash of the trip's vehicle and
pick-up time, so it is the same on every run and partitioning.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from fleetlens.functions.geo import TRAINING_BOX, ZONES, not_nan
from fleetlens.functions.numbers import decimal_number
from fleetlens.functions.timeparse import epoch_seconds

REG_PARAM = 0.01
MAX_ITER = 100
N_HOURS = 24
N_ZONES = ZONES.size
FEATURE_NAMES = (
    [f"hour_{i}" for i in range(N_HOURS)] + [f"zone_{i}" for i in range(N_ZONES)] + ["manh_lon", "manh_lat"]
)
SPLITS = [("train", 0, 6), ("validation", 7, 7), ("test", 8, 9)]
INPUTS = ["pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat", "pickup_ts"]

# Trip geometry to model inputs; the same statement serves trips and requests.
FEATURE_SQL = (
    "SELECT *, "
    "CAST((round(pickup_lon * 10) - {lon0}) * {nlat} + (round(pickup_lat * 10) - {lat0}) AS INT) AS zone, "
    "hour(pickup_ts) AS hour, "
    "abs(dropoff_lon - pickup_lon) AS manh_lon, "
    "abs(dropoff_lat - pickup_lat) AS manh_lat "
    "FROM __THIS__"
).format(lon0=ZONES.lon0_tenths, lat0=ZONES.lat0_tenths, nlat=ZONES.n_lat)


# --- data preparation ------------------------------------------------------

def training_trips(trips: DataFrame) -> DataFrame:
    """Trips whose pick-up lies in the training box (edges inclusive)."""
    return trips.where(TRAINING_BOX.contains("pickup_lon", "pickup_lat"))


def trip_features(training: DataFrame) -> DataFrame:
    """Zone, hour, per-axis distances and duration in minutes per training trip."""
    return (
        SQLTransformer(statement=FEATURE_SQL).transform(training)
        .select("car", "pickup_ts", "zone", "hour", "manh_lon", "manh_lat",
                (F.col("duration_s") / 60.0).alias("duration_min"))
    )


def split_bucket(car: Column, ts: Column) -> Column:
    """0..9 from the MD5 of ``car|yyyy-MM-dd HH:mm:ss`` (first 8 hex digits)."""
    key = F.concat(car, F.lit("|"), F.date_format(ts, "yyyy-MM-dd HH:mm:ss"))
    return (F.conv(F.substring(F.md5(key), 1, 8), 16, 10).cast("bigint") % 10).cast("int")


def split_name(bucket: Column) -> Column:
    expr = None
    for name, lo, hi in SPLITS:
        cond = bucket.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def with_split(df: DataFrame) -> DataFrame:
    b = split_bucket(F.col("car"), F.col("pickup_ts"))
    return df.withColumn("bucket", b).withColumn("split", split_name(F.col("bucket")))


# --- pipeline ----------------------------------------------------------------

def _encoder(spark: SparkSession):
    """One-hot encoder fitted on the fixed domain (hour 0..23, zone 0..203)."""
    domain = spark.range(N_ZONES).select(
        F.least(F.col("id"), F.lit(N_HOURS - 1)).cast("double").alias("hour"),
        F.col("id").cast("double").alias("zone"),
    )
    return OneHotEncoder(inputCols=["hour", "zone"], outputCols=["hour_vec", "zone_vec"],
                         dropLast=False, handleInvalid="error").fit(domain)


def feature_stages(spark: SparkSession) -> list:
    return [
        SQLTransformer(statement=FEATURE_SQL),
        _encoder(spark),
        VectorAssembler(inputCols=["hour_vec", "zone_vec", "manh_lon", "manh_lat"], outputCol="features"),
    ]


def feature_model(spark: SparkSession) -> PipelineModel:
    """The fitted (data-independent) feature part of the pipeline."""
    return PipelineModel(stages=feature_stages(spark))


def labelled(trips: DataFrame) -> DataFrame:
    return trips.withColumn("label", F.col("duration_s") / 60.0)


def regression(reg: float = REG_PARAM) -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction",
                            regParam=reg, elasticNetParam=0.0, maxIter=MAX_ITER,
                            fitIntercept=True, standardization=True)


def features_of(spark: SparkSession, trips: DataFrame) -> DataFrame:
    """Assembled features and label of trips, with everything else they carry."""
    return feature_model(spark).transform(labelled(trips))


def fit_features(spark: SparkSession, features: DataFrame, reg: float = REG_PARAM) -> PipelineModel:
    """Fit the ridge on already assembled ``features`` / ``label`` rows and
    return the whole pipeline (feature stages plus the fitted regression)."""
    lr_model = regression(reg).fit(features.select("features", "label"))
    return PipelineModel(stages=list(feature_model(spark).stages) + [lr_model])


def fit(spark: SparkSession, train_trips: DataFrame, reg: float = REG_PARAM) -> PipelineModel:
    """Fit the whole pipeline on training trips (with ``duration_s``).

    Features are computed once and persisted while the solver reads them.
    """
    encoded = features_of(spark, train_trips).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return fit_features(spark, encoded, reg)
    finally:
        encoded.unpersist()


def regression_stage(model: PipelineModel):
    """The fitted regression of a pipeline, to score assembled features."""
    return model.stages[-1]


def coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per feature (231 with the intercept): the fitted coefficients."""
    lr = model.stages[-1]
    rows = list(zip(FEATURE_NAMES, [float(c) for c in lr.coefficients])) + [("intercept", float(lr.intercept))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Score rows holding the five trip inputs; ``prediction`` is null where an
    input is null or NaN or the pick-up is outside the training box."""
    valid = F.col(INPUTS[-1]).isNotNull() & not_nan(*INPUTS[:-1]) & TRAINING_BOX.contains("pickup_lon", "pickup_lat")
    flagged = rows.withColumn("_valid", valid)
    good = model.transform(flagged.where(F.col("_valid"))).drop("hour_vec", "zone_vec", "features")
    bad = SQLTransformer(statement=FEATURE_SQL).transform(flagged.where(~F.col("_valid"))).withColumn(
        "prediction", F.lit(None).cast("double"))
    return good.unionByName(bad).drop("_valid")


def latest_departures(model: PipelineModel, requests: DataFrame, deadline: str = "arrive_by") -> DataFrame:
    """``requests`` with ``depart_by``, the latest whole minute that arrives in time, and its ``predicted_min``.

    Predictions depend on the hour of departure only, so each of the 24 hours
    offers its latest minute that is early enough, if need be on the day before,
    and the latest offer wins. Predictions below 0 count as 0. Both values are
    null if the deadline or a place is null or NaN, or the pick-up lies outside
    the training box.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in requests.columns]).alias("row")
    hours = requests.select(row, F.col(f"`{deadline}`").alias("deadline"), *INPUTS[:-1], F.explode(F.sequence(F.lit(0), F.lit(N_HOURS - 1))).alias("at"))
    asked = hours.withColumn("pickup_ts", F.when(F.col("deadline").isNotNull(), F.make_timestamp_ntz(
        F.year("deadline"), F.month("deadline"), F.dayofmonth("deadline"), F.col("at"), F.lit(0), F.lit(0))))
    scored = predict(model, asked).withColumn("minutes", F.when(F.col("prediction").isNotNull(), F.greatest(F.col("prediction"), F.lit(0.0))))
    latest = F.floor(epoch_seconds(F.col("deadline")) / 60 - F.col("minutes"))  # minutes since 1970
    # Back to the last minute of the hour asked for, unless it is that hour already.
    back = F.pmod(F.floor(latest / 60) - F.col("at"), F.lit(N_HOURS))
    offer = F.when(back == 0, latest).otherwise((F.floor(latest / 60) - back) * 60 + 59)
    best = scored.withColumn("offer", offer).groupBy("row").agg(F.max(F.when(F.col("offer").isNotNull(), F.struct("offer", "minutes"))).alias("best"))
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return best.select("row.*", (origin + F.make_dt_interval(mins=F.col("best.offer").cast("int"))).alias("depart_by"), F.col("best.minutes").alias("predicted_min"))


# --- metrics -----------------------------------------------------------------

def error_metrics(scored: DataFrame, group: list[str] | None = None) -> DataFrame:
    """n, RMSE, R squared around the mean label (per group if given); null R squared if all labels are equal."""
    err = F.col("label") - F.col("prediction")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        F.avg("label").alias("_mean"),
        F.sum(F.col("label") * F.col("label")).alias("_sumsq"),
    ]
    out = scored.groupBy(*(group or [])).agg(*aggs)
    sst = F.col("_sumsq") - F.col("n") * F.col("_mean") * F.col("_mean")
    return out.withColumn("r2", F.lit(1.0) - F.try_divide(F.col("_sse"), sst)).drop("_sse", "_mean", "_sumsq")


def adjusted_r2(r2: Column, n: Column, n_features: int = len(FEATURE_NAMES)) -> Column:
    return F.lit(1.0) - F.try_divide((F.lit(1.0) - r2) * (n - 1), n - n_features - 1)


def raw_trip_features(trips: DataFrame) -> DataFrame:
    """Alternative features: vehicle number, fractional hour, both places; label in seconds."""
    return trips.select(
        "car", "pickup_ts",
        decimal_number(F.col("car")).alias("car_num"),
        (F.hour("pickup_ts") + F.minute("pickup_ts") / 60.0).alias("frac_hour"),
        "pickup_lon", "pickup_lat", "dropoff_lon", "dropoff_lat",
        F.col("duration_s").cast("double").alias("label_s"),
    )


def save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def load(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def to_array(col: str) -> Column:
    return vector_to_array(F.col(col))
