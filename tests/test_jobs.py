"""Whole jobs: what is written reads back whole and obeys each job's laws."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from compare import normalise
from fleetlens.operators import grids
from fleetlens.plans import catalog, common, jobs
from fleetlens.sources import lines as L
from fleetlens.sources import tables


def rows(df):
    """Rows as a multiset, NaN made comparable."""
    return normalise(tuple(r) for r in df.collect())


def test_ingest_keeps_or_quarantines_every_line(spark, odd, tmp_path):
    lines = tables.gps_lines(spark, odd)
    clean, quarantine = jobs.ingest_ping_logs(spark, lines, out_dir=str(tmp_path / "ingest"))
    non_empty = L.split_lines(lines).select("line_id")
    kept_ids = clean.select("line_id")
    assert kept_ids.intersect(quarantine.select("line_id")).count() == 0
    assert rows(kept_ids.unionByName(quarantine.select("line_id"))) == rows(non_empty)
    assert rows(quarantine) == rows(catalog.rejected_lines(spark, odd))
    assert rows(clean) == rows(common.raw_clean_pings(spark, odd))


def test_heatmap_frames_round_trip(spark, sf0001, tmp_path):
    frames = grids.frames_from_pings(common.clean_pings(spark, sf0001))
    back = jobs.write_frames(spark, frames, out_dir=str(tmp_path / "frames"))
    assert rows(back) == rows(frames)
    again = jobs.write_frames(spark, frames, out_dir=str(tmp_path / "frames2"))
    assert rows(again) == rows(back)
    total = frames.select(F.sum(F.size("cells"))).first()[0]
    n_cells = (grids.density_grid(common.clean_pings(spark, sf0001)).count()
               + grids.speed_grid(common.clean_pings(spark, sf0001)).count()
               + grids.occupancy_grid(common.clean_pings(spark, sf0001)).count())
    assert total == n_cells


def test_segments_do_not_overlap(spark, sf001, tmp_path):
    seg = jobs.segment_fleet_day(spark, common.clean_pings(spark, sf001), out_dir=str(tmp_path / "seg"))
    data = {}
    for r in seg.collect():
        data.setdefault(r.car, []).append((r.start_ts, r.end_ts, r.kind))
    for spans in data.values():
        spans.sort()
        for (s0, e0, k0), (s1, e1, k1) in zip(spans, spans[1:]):
            assert e0 <= s1
    trips = jobs.read_trips(seg)
    assert rows(trips) == rows(catalog.trips(spark, sf001))
    assert rows(jobs.read_gaps(seg)) == rows(catalog.idle_gaps(spark, sf001))


def test_merge_is_idempotent(spark, sf0001, tmp_path):
    pings = common.clean_pings(spark, sf0001)
    early, late = pings.where("src_file < '1804/01/12'"), pings.where("src_file >= '1804/01/12'")
    once = jobs.merge_resent_pings(spark, [pings], str(tmp_path / "a"))
    twice = jobs.merge_resent_pings(spark, [early, late, early], str(tmp_path / "b"))
    assert rows(once) == rows(twice)
    assert once.agg(F.sum("n_copies")).first()[0] == pings.count()


def test_merged_pings_keep_the_earliest_copy_and_its_file(spark, tmp_path):
    # Receive stamps made up for the test; one does not parse.
    ping = lambda car, date, file: (car, dt.datetime(2018, 4, 1, 7), 1, 121.5, 31.2, 1.0, 0.0, date, file)
    at = "2018-04-01 07:00:0{}".format
    rows_in = [ping("1", at(3), "a"), ping("1", at(2), "c"), ping("1", at(2), "b"), ping("1", at(2), "b"), ping("2", "?", "b"), ping("2", at(1), "a"), ping(None, at(5), "a"), ping("3", at(1), None)]
    pings = spark.createDataFrame(rows_in, "car string, ts timestamp_ntz, status int, lon double, lat double, speed double, direction double, date string, src_file string")
    merged = jobs.merge_resent_pings(spark, [pings], str(tmp_path / "m"))
    got = {r.car: (r.first_received.second, r.first_file, r.n_copies) for r in merged.collect()}
    assert got == {"1": (2, "b", 4), "2": (1, "b", 2), None: (5, "a", 1)}


def test_profile_reports_cover_full_axes(spark, sf0001):
    speed = catalog.speed_profile_report(spark, sf0001)
    assert speed.count() == 1464
    occ = catalog.occupancy_profile_report(spark, sf0001)
    assert occ.count() == 1464
    assert catalog.profile_series(spark, sf0001).count() == 2928


def test_single_scan_frames_equal_grid_frames(spark, odd):
    pings = common.clean_pings(spark, odd)
    one_pass = grids.frames_from_pings(pings)
    from_grids = grids.heatmap_frames(grids.grid_cells(
        grids.density_grid(pings), grids.speed_grid(pings), grids.occupancy_grid(pings)))
    assert normalise((tuple(r) for r in one_pass.collect()), 12) == normalise(
        (tuple(r) for r in from_grids.collect()), 12)


def test_daily_pipeline_matches_direct_queries(spark, sf0001, tmp_path):
    paths = jobs.daily_pipeline(spark, tables.gps_lines(spark, sf0001), str(tmp_path / "day"))
    curve = spark.read.parquet(paths["wait_curve"])
    assert rows(curve) == rows(catalog.wait_curve_report(spark, sf0001))
    speed = spark.read.parquet(paths["speed_profile"])
    assert rows(speed) == rows(catalog.speed_profile_report(spark, sf0001))
    maps = spark.read.parquet(paths["fleet_maps"]).select("hour", "px", "py", "n_pings", "n_cars")
    assert rows(maps) == rows(catalog.fleet_hourly_maps(spark, sf0001))
