"""Live trips enter on time, late pings correct them, and closing the day adds only what is missing."""

from __future__ import annotations

from fleetlens.operators import cleaning, segments
from fleetlens.streaming import live


def line(car: str, status: int, received: str, fixed: str | None = None) -> str:
    """One made-up feed line; ``fixed`` is the GPS time where it differs."""
    return "|".join([car, "0", "0", str(status), "0", "0", "0", "0", received, fixed or received,
                     "121.5", "31.2", "30.0", "90.0", "9"])


def minute(hour: int, minute: int) -> str:
    return f"2018-04-01 {hour:02d}:{minute:02d}:00"


def land(spark, landing: str, waves: list[list[str]], first: int = 0) -> None:
    """Write each wave of lines as one file of the landing folder."""
    for k, wave in enumerate(waves, first):
        rows = [(100 * k + i, f"1804/01/{k:02d}/x.txt", text) for i, text in enumerate(wave)]
        spark.createDataFrame(rows, live.LINES_SCHEMA).coalesce(1).write.parquet(f"{landing}/{k:02d}")


def whole_day(spark, landing: str):
    pings = cleaning.kept_lines(cleaning.classify_lines(live.read_landed(spark, landing)))
    return segments.segments(segments.status_changes(pings)).select(*live.RUN)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_late_pings_correct_the_table(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    # Vehicle 1 falls silent at 08:50; a fix of the evening before is pinned to 23:54 of the day.
    quiet = [line("1", m // 10 % 2, minute(8, m)) for m in range(0, 60, 10)]
    quiet.append(line("1", 1, minute(8, 5), "2018-03-31 23:54:00"))
    # Vehicle 2 reports until 14:00, every ten minutes in another state.
    busy = [[line("2", m // 10 % 2, minute(h, m)) for m in range(0, 60, 10)] for h in range(8, 14)]
    land(spark, landing, [quiet + busy[0], *busy[1:4]])
    live.start_segments(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    before = rows(live.read_segments(spark, out))
    # Receive stamps have reached 11:50.
    assert before == rows(whole_day(spark, landing).where("end_ts < timestamp_ntz'2018-04-01 11:20:00'"))
    assert {r[1] for r in before} == {"1", "2"}

    # Two hours and more late: a vacant ping inside a trip already entered, and one that opens the vehicle's day.
    late = [line("2", 1, minute(12, 1), minute(9, 25)), line("2", 1, minute(12, 2), minute(0, 0))]
    land(spark, landing, [busy[4] + late, busy[5], [line("2", 0, minute(14, 0))]], first=4)
    live.start_segments(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    due = rows(whole_day(spark, landing).where("end_ts < timestamp_ntz'2018-04-01 13:30:00'"))
    assert rows(live.read_segments(spark, out)) == due
    assert set(before) - set(due)  # a run was withdrawn

    live.close_segments(spark, out)
    live.close_segments(spark, out)  # a repeated close changes nothing
    assert rows(live.read_segments(spark, out)) == rows(whole_day(spark, landing)) != due
    assert live.wait_curve(spark, out).groupBy().sum("n_gaps").first()[0] == whole_day(spark, landing).where("kind = 'gap'").count()


def test_minutes_are_released_by_receive_stamps(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    waves = [[line("1", 0, minute(8, m)) for m in (0, 1)], [line("1", 0, minute(8, 29), minute(8, 0)), line("1", 0, minute(8, 31))], [line("1", 0, minute(8, 32))]]
    land(spark, landing, waves)
    live.start_speed_by_minute(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    emitted = [(r.window_start.minute, r.n_pings, r.avg_speed) for r in spark.read.parquet(out).collect()]
    assert emitted == [(0, 2, 30.0)]  # stamps of 08:32 are 30 minutes past the end of 08:00 only
    land(spark, landing, [[line("1", 0, minute(8, 33))]], first=3)
    live.start_speed_by_minute(spark, landing, out, checkpoint, files_per_batch=1).awaitTermination()
    closed = sorted((r.window_start.minute, r.n_pings) for r in live.close_speed_by_minute(spark, out, checkpoint).collect())
    assert closed == [(0, 2), (1, 1), (31, 1), (32, 1), (33, 1)]


def test_minutes_reach_the_state_added_up(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))
    land(spark, landing, [[line(str(car), 0, minute(8, m)) for car in range(50) for m in (0, 1)]])
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "11")
    try:
        live.start_speed_by_minute(spark, landing, out, checkpoint).awaitTermination()
        assert spark.conf.get(setting) == "11"
    finally:
        spark.conf.set(setting, before)
    held = spark.read.format("state-metadata").load(checkpoint).first()
    assert held["numPartitions"] == live.MINUTE_PARTITIONS
    closed = sorted((r.window_start.minute, r.n_pings, r.avg_speed) for r in live.close_speed_by_minute(spark, out, checkpoint).collect())
    assert closed == [(0, 50, 30.0), (1, 50, 30.0)]


def test_times_of_a_line_are_parsed_once(spark):
    lines = spark.createDataFrame([(1, "1804/01/08/x.txt", line("1", 0, minute(8, 0)))], live.LINES_SCHEMA)
    steps = live.timed_rows(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert steps.count("[0-9]+:[0-9]+:[0-9]+") == 2  # the receive stamp and the GPS time
