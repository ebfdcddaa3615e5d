"""Raw minute files round-trip through the text reader."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq

from compare import normalise
from fleetlens.__main__ import main
from fleetlens.operators import cleaning
from fleetlens.plans import jobs
from fleetlens.sources import lines as L
from fleetlens.sources import tables


def test_minute_files_round_trip(spark, sf0001, tmp_path):
    stored = pq.read_table(os.path.join(sf0001, "gps_lines.parquet")).to_pylist()
    files: dict[str, list] = {}
    for row in sorted(stored, key=lambda r: r["line_id"]):
        files.setdefault(row["src_file"], []).append(row["line"])
    root = tmp_path / "day"
    for name, lines in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8", newline="")
    read = L.read_minute_files(spark, str(root))
    assert read.select("line_id").distinct().count() == read.count() == len(stored)
    # The text reader drops the byte-order mark that opens each file.
    want = normalise((r["src_file"], r["line"].removeprefix("\ufeff")) for r in stored)
    assert normalise(tuple(r) for r in read.select("src_file", "line").collect()) == want
    # Split and validated the same way as the stored lines.
    from_files = cleaning.kept_lines(cleaning.classify_lines(read)).drop("line_id")
    from_table = cleaning.kept_lines(cleaning.classify_lines(tables.gps_lines(spark, sf0001))).drop("line_id")
    assert normalise(tuple(r) for r in from_files.collect()) == normalise(tuple(r) for r in from_table.collect())


def test_two_days_of_minute_files(spark, tmp_path):
    """Lines made up for the test, on dates of their own; one file is empty, one has a rejected line."""
    line = lambda status, ts: f"7|0|0|{status}|0|0|0|0|{ts}|{ts}|121.5|31.2|30|90|9"
    files = {
        "2011/30/23/2011302350.txt": [line(1, "2020-11-30 23:50:00"), line(0, "2020-11-30 23:50:30")],
        "2011/30/23/2011302359.txt": [],
        "2012/01/00/2012010005.txt": [line(1, "2020-12-01 00:05:00"), line(0, "2020-12-01 00:05:20"), "broken"],
    }
    for name, lines in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("".join(text + "\n" for text in lines))
    day = jobs.load_minute_files(spark, str(tmp_path / "2012"), "2020-12-01", str(tmp_path / "out"))
    found = {r.src_file: tuple(r)[1:] for r in day.collect()}
    first, last = dt.datetime(2020, 12, 1, 0, 5), dt.datetime(2020, 12, 1, 0, 5, 20)
    assert len(found) == 1440 and found["2012/01/00/2012010005.txt"] == (True, 3, 2, 1, first, last)
    assert found["2012/01/00/2012010006.txt"] == (False, 0, 0, 0, None, None)
    both = {r.src_file: tuple(r)[1:4] for r in jobs.load_minute_files(spark, str(tmp_path / "2011"), "2020-11-30").collect() if r.present}
    assert both == {"2011/30/23/2011302350.txt": (True, 2, 2), "2011/30/23/2011302359.txt": (True, 0, 0)}

    # The trip of 23:50:30 ends at 00:05:00 on the next day.
    feed = L.type_fields(L.split_lines(L.read_minute_files(spark, str(tmp_path / "201[12]"))))
    report = jobs.multi_day_fleet_report(spark, cleaning.true_date_pings(feed)).orderBy("day").collect()
    assert [tuple(r)[1:] for r in report] == [(2, 1, 1, 870.0, 0, None), (2, 1, 0, None, 1, 20.0)]

    assert main(["day", str(tmp_path / "2012"), str(tmp_path / "reports"), "--date", "2020-12-01"]) == 0
    staged = spark.read.parquet(str(tmp_path / "reports" / "ingest"))
    assert sorted((r.outcome, r.ts) for r in staged.collect() if r.outcome == "ok") == [("ok", first), ("ok", last)]
    assert [(r.line, str(r.service_date)) for r in staged.where("outcome = 'cast'").collect()] == [("broken", "2020-12-01")]
