"""Physical plans: no Python in the hot path, one shuffle per segmentation,
filters and columns pushed into the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from fleetlens.plans import catalog


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", [
    "trips", "idle_gaps", "status_transitions", "wait_by_minute", "speed_grid", "fleet_raster",
    "vehicle_track_lookup", "pings_by_time", "ingest_ping_logs", "ping_quality_report",
])
def test_no_python_evaluation(spark, sf0001, name):
    text = plan(getattr(catalog, name)(spark, sf0001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_segmentation_shuffles_once(spark, sf0001):
    text = plan(catalog.status_transitions(spark, sf0001))
    assert text.count("Exchange (") == 1 and "hashpartitioning(car" in text


def test_track_filter_reaches_scan(spark, sf0001):
    text = plan(catalog.vehicle_track(spark, sf0001))
    assert "EqualTo(car,10001)" in text.split("PushedFilters: ")[1].split("\n")[0]


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan(catalog.speed_by_hour(spark, sf0001))
    schema = text[text.index("ReadSchema: "):].split("\n")[0]
    assert "control" not in schema and "satellite" not in schema and "src_file" not in schema


@pytest.mark.parametrize("name", ["profile_series", "speed_profile_report", "heatmap_frames",
                                  "area_speed_profiles", "speed_by_hour", "profile_peaks"])
def test_reads_the_feed_once(spark, sf0001, name):
    text = plan(getattr(catalog, name)(spark, sf0001))
    blocks = re.findall(r"\(\d+\) Scan parquet[^\n]*\n(?:[^\n]+\n)*?Location: [^\n]*", text)
    assert sum(("gps_log.parquet" in b) or ("gps_lines.parquet" in b) for b in blocks) == 1


def test_fields_are_converted_once(spark, sf0001):
    text = plan(catalog.typed_pings(spark, sf0001))
    assert len(re.findall(r"try_cast\(\w+#\d+ as (?:int|double)\)", text)) == 5
