"""Steps that keep work in line with the input: what is read, moved and grouped, and how often."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fleetlens.operators import series, tracks

T0 = dt.datetime(2018, 4, 1, 7, 0, 0)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def pings(spark, n: int = 240):
    """Made-up pings, one every 30 seconds, of one busy and four other vehicles."""
    k = F.col("id")
    return spark.range(n).select(
        F.when(k % 5 < 4, "busy").otherwise(F.format_string("%d", k % 4)).alias("car"),
        (F.lit(T0) + F.make_dt_interval(secs=k * 30)).cast("timestamp_ntz").alias("ts"), F.lit("d").alias("date"),
        F.lit(121.5).alias("lon"), F.lit(31.2).alias("lat"), (k % 7 < 3).cast("int").alias("status"),
        F.lit(1.0).alias("speed"), F.lit(0.0).alias("direction"))


def test_busy_vehicles_do_not_read_the_feed_again_at_every_look(spark):
    runs = series.in_runs(pings(spark), split_rows=100)
    assert runs.busy is not None
    assert plan(runs.pings).count("Range (") == 1


def test_matches_of_track_requests_are_numbered_where_they_are_found(spark):
    at = lambda s: T0 + dt.timedelta(seconds=s)
    asked = [(1, "busy", at(0), at(7200)), (2, "busy", at(1000), at(3000)), (3, "busy", at(7000), at(9000)), (4, "busy", at(-9000), at(60)), (5, "busy", at(9), at(8)), (6, "0", at(700), at(5000))]
    feed = pings(spark)
    got = tracks.vehicle_track_lookup(feed, spark.createDataFrame(asked, "request_id bigint, car string, from_ts timestamp_ntz, to_ts timestamp_ntz"))
    above_join = plan(got).split("Join")[0]
    assert "Exchange" not in above_join and "Window" not in above_join
    rows = sorted((r.car, r.ts) for r in feed.collect())
    want = [(q, n, ts) for q, car, a, b in asked for n, ts in enumerate((ts for c, ts in rows if c == car and a <= ts <= b), 1)]
    assert sorted((r.request_id, r.rn, r.ts) for r in got.collect()) == want


def test_rows_are_dealt_out_before_they_are_compared(spark):
    from fleetlens.operators import quality

    feed = pings(spark).select("*", F.lit("x").alias("src_file"), F.lit("2018-04-01 07:00:00").alias("time"), *[
        F.col("car").alias(c) for c in ("control", "business", "light", "road", "brake", "unused", "satellite")])
    steps = plan(quality.ping_quality_report(feed))
    assert steps.rindex("Exchange") > steps.rindex("Aggregate")


def test_rows_are_compared_by_digests_and_each_time_is_parsed_once(spark):
    from fleetlens.operators import quality

    # Feed rows made up for the test, with odd values; the other columns are alike.
    nan = float("nan")
    at, late = "2018-04-01 07:00:00", "2018-04-01 07:01:01"
    changed = [
        {}, {}, {"control": None}, {"business": None}, {"control": None}, {"control": "", "business": None}, {"lon": 0.0, "lat": 0.0}, {"lon": -0.0, "lat": 0.0},
        {"speed": nan}, {"speed": nan}, {"speed": None}, {"status": 7}, {"status": None}, {"time": None}, {"time": "?"}, {"date": late}, {"date": "?"},
        {"time": "2018-03-31 07:00:00"}, {"car": None}, {"car": None}, {"src_file": None}, {"src_file": None}, {"src_file": "b"}]
    types = {"status": "int", "lon": "double", "lat": "double", "speed": "double", "direction": "double"}
    usual = dict.fromkeys(quality.FEED_COLUMNS, "0") | {"status": 1, "lon": 121.5, "lat": 31.2, "speed": 1.0, "direction": 0.0, "date": at, "time": at, "src_file": "a"}
    rows = [tuple((usual | c)[name] for name in quality.FEED_COLUMNS) for c in changed]
    feed = spark.createDataFrame(rows, ", ".join(f"{c} {types.get(c, 'string')}" for c in quality.FEED_COLUMNS))
    report = quality.ping_quality_report(feed)
    assert plan(report).count("RLIKE") == 2 and "hashpartitioning(_digest" in plan(report)
    assert {r.src_file: tuple(r)[1:] for r in report.collect()} == {
        "a": (20, 2, 1, 2, 1, 2, 2, 5), None: (2, 0, 0, 0, 0, 0, 0, 1), "b": (1, 0, 0, 0, 0, 0, 0, 0)}
    assert quality.ping_quality_report(feed.limit(0)).count() == 0


def test_stored_deltas_stay_in_place_when_the_latest_are_picked(spark):
    from fleetlens.operators import merge

    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")  # as for deltas too large to be sent to all tasks
    try:
        deltas = spark.range(8).select(F.format_string("%d", F.col("id") % 4).alias("src_file"), F.floor(F.col("id") / 4).alias("batch"))
        latest = merge.latest(deltas)
        assert "BroadcastHashJoin" in plan(latest)
        assert sorted(map(tuple, latest.collect())) == [(str(k), 1) for k in range(4)]
    finally:
        spark.conf.set(limit, before)


def test_first_batch_is_not_searched_for_files_sent_again(spark, tmp_path):
    from fleetlens.operators import merge

    rows = [("a", 0), ("a", 2), ("b", 0), ("b", 1), ("b", 1), ("c", 0), ("c", 0), ("d", 1), (None, 0), (None, 2)]
    path = str(tmp_path / "deltas")
    spark.createDataFrame(rows, "src_file string, batch int").write.partitionBy("batch").parquet(path)
    latest = merge.latest(spark.read.parquet(path))
    scans = [line for line in plan(latest).splitlines() if "PartitionFilters" in line]
    assert len(scans) == 2 and sum("> 0)" in line.split("PartitionFilters")[1] for line in scans) == 1
    assert sorted(map(tuple, latest.collect())) == [("a", 2), ("b", 1), ("b", 1), ("c", 0), ("c", 0), ("d", 1)]


def test_only_distances_of_near_cars_are_rounded(spark):
    from fleetlens.operators import questions

    asked = [(1, T0, 121.5, 31.2), (2, T0, 121.5, 31.25), (3, T0, 121.5, 31.2500006), (4, T0, None, 31.2), (5, T0, float("nan"), 31.2), (6, None, 121.5, 31.2)]
    requests = spark.createDataFrame(asked, "request_id bigint, requested_at timestamp_ntz, pickup_lon double, pickup_lat double")
    feed = pings(spark).withColumn("status", F.lit(1))
    vacant = spark.createDataFrame(feed.collect(), feed.schema)
    got = questions.nearest_vacant_cars(vacant, requests, split_rows=None)
    join = next(line for line in plan(got).splitlines() if "Join" in line)
    assert join.index("<= 0.0505") < join.index("round(")
    assert sorted((r.request_id, r.rank, r.car, r.distance) for r in got.collect()) == [(1, 1, "busy", 0.0), (2, 1, "busy", 0.05)]


def test_each_time_is_parsed_once_and_busy_ids_are_filtered_before(spark):
    from fleetlens.operators import cleaning, segments

    feed = pings(spark).select("*", F.lit("x").alias("src_file"), F.lit("2018-04-01 07:00:00").alias("time")).drop("ts")
    stored = segments.written(feed, "feed")
    steps = cleaning.pin_service_date(stored)
    assert plan(steps).count("RLIKE") == 1
    ordinary, busy = segments.set_apart(steps, "car", 100)
    assert busy.count() == 192 and ordinary.count() == 48
    assert "Join" not in plan(ordinary) and plan(ordinary).rindex("= busy") > plan(ordinary).index("RLIKE")


def test_detours_are_added_up_without_sorting_again(spark):
    assert "SortAggregate" not in plan(series.trip_detours(pings(spark), split_rows=None))


def test_trips_are_cut_once_for_a_model_and_its_errors(spark, sf0001, monkeypatch):
    from fleetlens.plans import catalog, common

    calls, trips = [], common.trips
    monkeypatch.setattr(common, "trips", lambda *a: calls.append(a) or trips(*a))
    for query in (catalog.training_metrics, catalog.holdout_metrics, catalog.residuals_by_hour, catalog.predict_from_features):
        calls.clear()
        query(spark, sf0001)
        assert len(calls) == 1


def test_stays_are_searched_without_python_texts(spark):
    from fleetlens.operators import stays

    assert "FlatMapGroupsInArrow" in plan(stays.long_stays(pings(spark), split_rows=None))
