"""Reference SQL (DuckDB dialect) stating what the catalog queries return.

Each constant is a complete query over the feed tables registered as views
under their own names (``gps_log``, ``gps_lines``, ``track_requests``,
``trip_requests``, ``areas``). The tests run them in DuckDB and compare the
rows with the Spark results. Shared steps (clean pings, status changes)
are written once as common table expressions and prefixed to each query.
"""

from __future__ import annotations

# Clean pings: GPS time parsed by the strict rule, measures complete, date
# pinned to 2018-04-01. ``own_ts`` keeps the parsed date.
PARSED_FEED_CTE = r"""
parsed_feed AS (
  SELECT *,
    coalesce(regexp_full_match(time, '[0-9]+-[0-9]+-[0-9]+ [0-9]+:[0-9]+:[0-9]+'), false) AS _fm,
    TRY_CAST(regexp_extract(time, '^([0-9]+)-', 1) AS BIGINT) AS _y,
    TRY_CAST(regexp_extract(time, '^[0-9]+-([0-9]+)-', 1) AS BIGINT) AS _mo,
    TRY_CAST(regexp_extract(time, '^[0-9]+-[0-9]+-([0-9]+) ', 1) AS BIGINT) AS _d,
    TRY_CAST(regexp_extract(time, ' ([0-9]+):', 1) AS BIGINT) AS _h,
    TRY_CAST(regexp_extract(time, ' [0-9]+:([0-9]+):', 1) AS BIGINT) AS _mi,
    TRY_CAST(regexp_extract(time, ':([0-9]+)$', 1) AS BIGINT) AS _s
  FROM {source}
),
valid_feed AS (
  SELECT *,
    CASE WHEN _fm AND _y BETWEEN 1 AND 9999 AND _mo BETWEEN 1 AND 12 AND _h BETWEEN 0 AND 23
              AND _mi BETWEEN 0 AND 59 AND _s BETWEEN 0 AND 59
         THEN _d BETWEEN 1 AND day(last_day(make_date(_y, _mo, 1))) ELSE false END AS _ok
  FROM parsed_feed
),
timed_feed AS (
  SELECT *, make_timestamp(_y, _mo, _d, _h, _mi, _s) AS own_ts,
         make_timestamp(2018, 4, 1, _h, _mi, _s) AS pinned_ts
  FROM valid_feed WHERE _ok
)"""

CLEAN_PINGS_CTE = PARSED_FEED_CTE.format(source="gps_log") + r""",
pings AS (
  SELECT car, pinned_ts AS ts, status, lon, lat, speed, direction, date, src_file
  FROM timed_feed
  WHERE status IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
    AND speed IS NOT NULL AND direction IS NOT NULL
)"""


def changes_cte(pings: str = "pings") -> str:
    """Status changes of each vehicle in ping order, with the next change."""
    return rf""",
ordered AS (
  SELECT *,
    lag(status) OVER w AS prev_status,
    last_value(CASE WHEN status IN (0, 1) THEN status END IGNORE NULLS)
      OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_binary,
    row_number() OVER w AS _rn
  FROM {pings}
  WINDOW w AS (PARTITION BY car ORDER BY ts, date, lon, lat, status, speed, direction)
),
changes AS (
  SELECT car, ts, date, lon, lat, status, speed, direction, prev_status, prev_binary,
    lead(ts) OVER w AS next_ts, lead(lon) OVER w AS next_lon, lead(lat) OVER w AS next_lat
  FROM ordered
  WHERE _rn = 1 OR prev_status IS DISTINCT FROM status
  WINDOW w AS (PARTITION BY car ORDER BY ts, date, lon, lat, status, speed, direction)
),
trips AS (
  SELECT car, ts AS pickup_ts, lon AS pickup_lon, lat AS pickup_lat,
         CAST(date_diff('second', ts, next_ts) AS BIGINT) AS duration_s,
         next_lon AS dropoff_lon, next_lat AS dropoff_lat
  FROM changes WHERE status = 0 AND prev_binary = 1 AND next_ts IS NOT NULL
),
gaps AS (
  SELECT car, ts AS dropoff_ts, lon AS dropoff_lon, lat AS dropoff_lat,
         CAST(date_diff('second', ts, next_ts) AS BIGINT) AS wait_s
  FROM changes WHERE status = 1 AND prev_binary = 0 AND next_ts IS NOT NULL
),
default_gaps AS (
  SELECT * FROM gaps
  WHERE dropoff_ts > TIMESTAMP '2018-04-01 00:00:00' AND dropoff_ts <= TIMESTAMP '2018-04-01 23:59:59'
    AND dropoff_lon BETWEEN 0 AND 180 AND dropoff_lat BETWEEN 0 AND 90
)"""


BASE = "WITH " + CLEAN_PINGS_CTE + changes_cte()

# Raw lines split, named and typed; kept lines become ``raw_pings``.
LINES_CTE = r"""
cleaned_lines AS (
  SELECT line_id, src_file,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS line
  FROM gps_lines
),
split_lines AS (
  SELECT line_id, src_file, line, string_split(line, '|') AS _f
  FROM cleaned_lines WHERE length(line) > 0
),
fields AS (
  SELECT line_id, src_file, line,
    _f[1] AS f0, _f[2] AS f1, _f[3] AS f2, _f[4] AS f3, _f[5] AS f4, _f[6] AS f5, _f[7] AS f6,
    _f[8] AS f7, _f[9] AS f8, _f[10] AS f9, _f[11] AS f10, _f[12] AS f11, _f[13] AS f12,
    _f[14] AS f13, _f[15] AS f14
  FROM split_lines
),
trimmed AS (
  SELECT *,
    regexp_replace(f3, '^\s+|\s+$', '', 'g') AS t_status,
    regexp_replace(f10, '^\s+|\s+$', '', 'g') AS t_lon,
    regexp_replace(f11, '^\s+|\s+$', '', 'g') AS t_lat,
    regexp_replace(f12, '^\s+|\s+$', '', 'g') AS t_speed,
    regexp_replace(f13, '^\s+|\s+$', '', 'g') AS t_direction
  FROM fields
),
typed_all AS (
  SELECT line_id, src_file, line, f0 AS car, f1 AS control, f2 AS business,
    CASE WHEN regexp_full_match(t_status, '[+-]?[0-9]+') THEN TRY_CAST(t_status AS INTEGER) END AS status,
    f4 AS light, f5 AS road, f6 AS brake, f8 AS date, f9 AS time,
    {dbl_lon} AS lon, {dbl_lat} AS lat, {dbl_speed} AS speed, {dbl_direction} AS direction,
    f14 AS satellite
  FROM trimmed
),
typed AS (
  SELECT * FROM typed_all
  WHERE status IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL AND speed IS NOT NULL
    AND direction IS NOT NULL
)"""


def _strict_double(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({col}, "
        r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity') "
        f"THEN TRY_CAST({col} AS DOUBLE) END"
    )


for _c in ("lon", "lat", "speed", "direction"):
    LINES_CTE = LINES_CTE.replace("{dbl_" + _c + "}", _strict_double("t_" + _c))

RAW_PINGS_CTE = LINES_CTE + "," + PARSED_FEED_CTE.format(source="typed") + r""",
pings AS (
  SELECT line_id, src_file, car, pinned_ts AS ts, status, lon, lat, speed, direction, date
  FROM timed_feed
)"""

RAW_BASE = "WITH " + RAW_PINGS_CTE + changes_cte()

READ_PING_LOGS = "WITH " + LINES_CTE + """
SELECT line_id, src_file, f0, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, f11, f12, f13, f14 FROM fields"""

TYPED_PINGS = "WITH " + LINES_CTE + """
SELECT line_id, src_file, car, control, business, status, light, road, brake, date, time,
       lon, lat, speed, direction, satellite
FROM typed"""

REJECTED_LINES = "WITH " + LINES_CTE + "," + PARSED_FEED_CTE.format(source="typed") + """
SELECT line_id, src_file,
       CASE WHEN status IS NULL OR lon IS NULL OR lat IS NULL OR speed IS NULL OR direction IS NULL
            THEN 'cast' ELSE 'time' END AS reason,
       line
FROM typed_all
WHERE line_id NOT IN (SELECT line_id FROM timed_feed)"""

INGEST_PING_LOGS = "WITH " + RAW_PINGS_CTE + """
SELECT line_id, src_file, car, ts, status, lon, lat, speed, direction, date FROM pings"""

CLEAN_TIMESTAMPS = "WITH " + PARSED_FEED_CTE.format(source="gps_log") + """
SELECT car, own_ts AS ts, status, lon, lat, speed, direction, date, src_file FROM timed_feed"""

PIN_SERVICE_DATE = "WITH " + CLEAN_PINGS_CTE + """
SELECT * FROM pings"""

FILTER_BBOX = "WITH " + CLEAN_PINGS_CTE + """
SELECT car, ts, status, lon, lat, speed, direction FROM pings
WHERE lon BETWEEN 121.43 AND 121.52 AND lat BETWEEN 31.20 AND 31.26"""

METRIC_OBSERVATIONS = "WITH " + CLEAN_PINGS_CTE + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, speed, lon, lat FROM pings
WHERE NOT isnan(speed) AND NOT isnan(lon) AND NOT isnan(lat)"""

STATUS_TRANSITIONS = BASE + """
SELECT car, ts, lon, lat, status, prev_status, prev_binary,
  CASE WHEN status = 0 AND prev_binary = 1 THEN 'pickup'
       WHEN status = 1 AND prev_binary = 0 THEN 'dropoff' ELSE 'other' END AS kind
FROM changes"""

IDLE_GAPS = BASE + "\nSELECT * FROM gaps"
TRIPS = BASE + "\nSELECT * FROM trips"

TRIPS_TRUE_TIME = ("WITH " + PARSED_FEED_CTE.format(source="gps_log") + r""",
pings AS (
  SELECT car, own_ts AS ts, status, lon, lat, speed, direction, date
  FROM timed_feed
  WHERE status IS NOT NULL AND lon IS NOT NULL AND lat IS NOT NULL
    AND speed IS NOT NULL AND direction IS NOT NULL
)""" + changes_cte() + "\nSELECT * FROM trips")

FILTER_DROPOFFS = BASE + """
SELECT * FROM gaps
WHERE dropoff_ts > TIMESTAMP '2018-04-01 07:00:00' AND dropoff_ts <= TIMESTAMP '2018-04-01 10:00:00'
  AND dropoff_lon BETWEEN 121.43 AND 121.52 AND dropoff_lat BETWEEN 31.20 AND 31.26"""

_AVG_WAIT_SELECT = """
SELECT COUNT(*) AS n_gaps, CAST(floor(avg(wait_s)) AS BIGINT) AS avg_wait_s FROM default_gaps"""
_WAIT_BY_MINUTE_SELECT = """
SELECT date_trunc('minute', dropoff_ts) AS minute, COUNT(*) AS n_gaps,
       SUM(wait_s) / COUNT(*) AS avg_wait_s, SUM(wait_s) / (COUNT(*) + 0.0001) AS damped_wait_s
FROM default_gaps GROUP BY 1 ORDER BY 1"""

AVG_WAIT = BASE + _AVG_WAIT_SELECT
WAIT_BY_MINUTE = BASE + _WAIT_BY_MINUTE_SELECT
WAIT_TIME_REPORT = RAW_BASE + _AVG_WAIT_SELECT
WAIT_CURVE_REPORT = RAW_BASE + _WAIT_BY_MINUTE_SELECT

ZONE_SQL = "CAST((round({lon} * 10) - 1205) * 12 + (round({lat} * 10) - 304) AS INTEGER)"
IN_TRAINING_BOX = "{lon} BETWEEN 120.5 AND 122.1 AND {lat} BETWEEN 30.4 AND 31.5"

WAIT_BY_ZONE = BASE + f"""
SELECT {ZONE_SQL.format(lon='dropoff_lon', lat='dropoff_lat')} AS zone, COUNT(*) AS n_gaps,
       avg(wait_s) AS avg_wait_s, max(wait_s) AS max_wait_s
FROM gaps WHERE {IN_TRAINING_BOX.format(lon='dropoff_lon', lat='dropoff_lat')}
GROUP BY 1"""

_SPEED_INPUT = """(SELECT * FROM pings WHERE NOT isnan(speed) AND NOT isnan(lon) AND NOT isnan(lat)
  AND lon BETWEEN 0 AND 180 AND lat BETWEEN 0 AND 90)"""
_STATUS_INPUT = """(SELECT * FROM pings WHERE NOT isnan(lon) AND NOT isnan(lat)
  AND lon BETWEEN 0 AND 180 AND lat BETWEEN 0 AND 90)"""

SPEED_BY_HOUR = "WITH " + CLEAN_PINGS_CTE + f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS n_pings, avg(speed) AS avg_speed
FROM {_SPEED_INPUT} GROUP BY 1"""

SPEED_BY_MINUTE = "WITH " + CLEAN_PINGS_CTE + f"""
SELECT CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS bucket, strftime(ts, '%H:%M') AS label,
       COUNT(*) AS n_pings, avg(speed) AS avg_speed
FROM {_SPEED_INPUT} GROUP BY 1, 2"""

OCCUPANCY_BY_HOUR = "WITH " + CLEAN_PINGS_CTE + f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS n_pings, avg(status) AS avg_status,
       avg(CASE WHEN status = 0 THEN 1.0 ELSE 0.0 END) AS occupancy_rate
FROM {_STATUS_INPUT} GROUP BY 1"""

OCCUPANCY_BY_MINUTE = "WITH " + CLEAN_PINGS_CTE + f"""
SELECT CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS bucket, strftime(ts, '%H:%M') AS label,
       COUNT(*) AS n_pings, avg(status) AS avg_status,
       avg(CASE WHEN status = 0 THEN 1.0 ELSE 0.0 END) AS occupancy_rate
FROM {_STATUS_INPUT} GROUP BY 1, 2"""


def _profile_axis(pings_cte: str, with_counts: bool) -> str:
    counts = "COALESCE(n, 0) AS n_pings," if with_counts else ""
    return pings_cte + f""",
sp AS (SELECT * FROM {_SPEED_INPUT}),
st AS (SELECT * FROM {_STATUS_INPUT}),
h AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(24)),
m AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(1440)),
sh AS (SELECT CAST(hour(ts) AS INTEGER) AS bucket, COUNT(*) AS n, avg(speed) AS v FROM sp GROUP BY 1),
sm AS (SELECT CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS bucket, COUNT(*) AS n, avg(speed) AS v
       FROM sp GROUP BY 1),
oh AS (SELECT CAST(hour(ts) AS INTEGER) AS bucket, COUNT(*) AS n, avg(status) AS v,
              avg(CASE WHEN status = 0 THEN 1.0 ELSE 0.0 END) AS r FROM st GROUP BY 1),
om AS (SELECT CAST(hour(ts) * 60 + minute(ts) AS INTEGER) AS bucket, COUNT(*) AS n, avg(status) AS v,
              avg(CASE WHEN status = 0 THEN 1.0 ELSE 0.0 END) AS r FROM st GROUP BY 1)
"""


PROFILE_SERIES = _profile_axis("WITH " + CLEAN_PINGS_CTE, False) + """
SELECT 'speed_by_hour' AS series, bucket, v AS value FROM h LEFT JOIN sh USING (bucket)
UNION ALL SELECT 'speed_by_minute', bucket, v FROM m LEFT JOIN sm USING (bucket)
UNION ALL SELECT 'status_by_hour', bucket, v FROM h LEFT JOIN oh USING (bucket)
UNION ALL SELECT 'status_by_minute', bucket, v FROM m LEFT JOIN om USING (bucket)"""

SPEED_PROFILE_REPORT = _profile_axis("WITH " + RAW_PINGS_CTE, True) + """
SELECT 'speed_by_hour' AS series, bucket, COALESCE(n, 0) AS n_pings, v AS value FROM h LEFT JOIN sh USING (bucket)
UNION ALL SELECT 'speed_by_minute', bucket, COALESCE(n, 0), v FROM m LEFT JOIN sm USING (bucket)"""

OCCUPANCY_PROFILE_REPORT = _profile_axis("WITH " + RAW_PINGS_CTE, True) + """
SELECT 'hour' AS resolution, bucket, COALESCE(n, 0) AS n_pings, v AS avg_status, r AS occupancy_rate
FROM h LEFT JOIN oh USING (bucket)
UNION ALL SELECT 'minute', bucket, COALESCE(n, 0), v, r FROM m LEFT JOIN om USING (bucket)"""

DENSITY_GRID = "WITH " + CLEAN_PINGS_CTE + """
SELECT date_trunc('hour', ts) AS hour_ts, round(lat, 3) AS cell_lat, round(lon, 3) AS cell_lon,
       COUNT(*) AS n_pings, COUNT(*) / 10000.0 AS weight
FROM pings GROUP BY 1, 2, 3"""

SPEED_GRID = "WITH " + CLEAN_PINGS_CTE + f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, round(lat, 3) AS cell_lat, round(lon, 3) AS cell_lon,
       COUNT(*) AS n_pings, avg(speed) AS avg_speed, avg(speed) / 30 / 100 AS weight
FROM {_SPEED_INPUT} GROUP BY 1, 2, 3"""

OCCUPANCY_GRID = "WITH " + CLEAN_PINGS_CTE + f"""
SELECT CAST(hour(ts) AS INTEGER) AS hour, round(lat, 3) AS cell_lat, round(lon, 3) AS cell_lon,
       COUNT(*) AS n_pings, avg(status) AS avg_status,
       avg(CASE WHEN status = 0 THEN 1.0 ELSE 0.0 END) AS occupancy_rate, avg(status) / 100 AS weight
FROM {_SPEED_INPUT} GROUP BY 1, 2, 3"""

SLOW_CELLS = "WITH " + CLEAN_PINGS_CTE + f""",
g AS (SELECT CAST(hour(ts) AS INTEGER) AS hour, round(lat, 3) AS cell_lat, round(lon, 3) AS cell_lon,
             avg(speed) AS avg_speed FROM {_SPEED_INPUT} GROUP BY 1, 2, 3)
SELECT cell_lat, cell_lon, COUNT(*) FILTER (WHERE avg_speed < 5) AS n_slow_hours, COUNT(*) AS n_hours,
       avg(avg_speed) AS mean_speed
FROM g GROUP BY 1, 2 HAVING COUNT(*) FILTER (WHERE avg_speed < 5) >= 12"""

_PIXELS = r"""
px_in AS (
  SELECT *,
    LEAST(CAST(floor((lon - 121.05) / 0.8628 * 1024) AS INTEGER), 1023) AS px,
    LEAST(CAST(floor((ln(tan(pi() / 4 + radians(lat) / 2)) - ln(tan(pi() / 4 + radians(31.002) / 2)))
          / (ln(tan(pi() / 4 + radians(31.4466) / 2)) - ln(tan(pi() / 4 + radians(31.002) / 2))) * 768)
          AS INTEGER), 767) AS py
  FROM pings WHERE lon BETWEEN 121.05 AND 121.9128 AND lat BETWEEN 31.002 AND 31.4466
)"""

FLEET_RASTER = "WITH " + CLEAN_PINGS_CTE + "," + _PIXELS + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, px, py, COUNT(*) AS n_pings, COUNT(DISTINCT car) AS n_cars
FROM px_in GROUP BY 1, 2, 3"""

FLEET_HOURLY_MAPS = "WITH " + RAW_PINGS_CTE + "," + _PIXELS + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, px, py, COUNT(*) AS n_pings, COUNT(DISTINCT car) AS n_cars
FROM px_in GROUP BY 1, 2, 3"""

TRACK_RASTER = "WITH " + CLEAN_PINGS_CTE + "," + _PIXELS + """
SELECT car, px, py, COUNT(*) AS n_pings, min(ts) AS first_ts, max(ts) AS last_ts
FROM px_in GROUP BY 1, 2, 3"""

VEHICLE_TRACK = "WITH " + CLEAN_PINGS_CTE + """
SELECT row_number() OVER (ORDER BY ts, date, lon, lat, status, speed, direction) AS rn,
       car, ts, status, lon, lat, speed, direction, date
FROM pings
WHERE car = '10001' AND ts BETWEEN TIMESTAMP '2018-04-01 00:00:00' AND TIMESTAMP '2018-04-01 23:59:59'"""

FLEET_POSITIONS = "WITH " + CLEAN_PINGS_CTE + """
SELECT car, ts, lon, lat FROM pings
WHERE ts BETWEEN TIMESTAMP '2018-04-01 18:00:00' AND TIMESTAMP '2018-04-02 00:00:00'"""

VEHICLE_TRACK_LOOKUP = "WITH " + CLEAN_PINGS_CTE + """
SELECT r.request_id,
       row_number() OVER (PARTITION BY r.request_id
                          ORDER BY p.ts, p.date, p.lon, p.lat, p.status, p.speed, p.direction) AS rn,
       p.car, p.ts, p.status, p.lon, p.lat, p.speed
FROM track_requests r JOIN pings p
  ON p.car = r.car AND p.ts BETWEEN r.from_ts AND r.to_ts
WHERE r.to_ts IS NOT NULL AND r.from_ts <= r.to_ts"""

PINGS_BY_TIME = "WITH " + CLEAN_PINGS_CTE + """
SELECT row_number() OVER (ORDER BY ts, car, date, lon, lat, status, speed, direction) AS rn,
       car, ts, status, lon, lat, speed, direction
FROM pings"""

PICKUP_HOTSPOTS = BASE + """,
c AS (SELECT CAST(hour(pickup_ts) AS INTEGER) AS hour, round(pickup_lat, 2) AS cell_lat,
             round(pickup_lon, 2) AS cell_lon, COUNT(*) AS n_pickups FROM trips GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY n_pickups DESC, cell_lat, cell_lon)
                     AS INTEGER) AS rank FROM c)
SELECT hour, rank, cell_lat, cell_lon, n_pickups FROM r WHERE rank <= 10"""

DROPOFF_HOTSPOTS = BASE + """,
c AS (SELECT CAST(hour(dropoff_ts) AS INTEGER) AS hour, round(dropoff_lat, 2) AS cell_lat,
             round(dropoff_lon, 2) AS cell_lon, COUNT(*) AS n_dropoffs, avg(wait_s) AS avg_wait_s
      FROM gaps GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY hour ORDER BY n_dropoffs DESC, cell_lat, cell_lon)
                     AS INTEGER) AS rank FROM c)
SELECT hour, rank, cell_lat, cell_lon, n_dropoffs, avg_wait_s FROM r WHERE rank <= 10"""

ALL_DAY_HOTSPOTS = BASE + """,
c AS (SELECT round(pickup_lat, 2) AS cell_lat, round(pickup_lon, 2) AS cell_lon,
             hour(pickup_ts) AS hour, COUNT(*) AS n FROM trips GROUP BY 1, 2, 3)
SELECT cell_lat, cell_lon, SUM(n) AS n_pickups, MIN(n) AS min_hourly
FROM c GROUP BY 1, 2 HAVING COUNT(*) = 24"""

VEHICLE_ACTIVITY_RANGE = "WITH " + CLEAN_PINGS_CTE + """
SELECT car, COUNT(*) AS n_pings, min(lon) AS min_lon, max(lon) AS max_lon, min(lat) AS min_lat,
       max(lat) AS max_lat, max(lon) - min(lon) AS lon_span, max(lat) - min(lat) AS lat_span
FROM pings WHERE NOT (lon = 0 AND lat = 0) GROUP BY car"""

LONG_DISTANCE_TRIPS = BASE + """
SELECT *, abs(dropoff_lon - pickup_lon) + abs(dropoff_lat - pickup_lat) AS manh_deg
FROM trips WHERE abs(dropoff_lon - pickup_lon) + abs(dropoff_lat - pickup_lat) >= 0.2"""

CENTRE_DISTANCE_BY_HOUR = "WITH " + CLEAN_PINGS_CTE + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, status, COUNT(*) AS n_pings,
       avg(abs(lon - 121.4737) + abs(lat - 31.2304)) AS avg_dist
FROM pings WHERE lon BETWEEN 120.5 AND 122.1 AND lat BETWEEN 30.4 AND 31.5 GROUP BY 1, 2"""

ACTIVE_VEHICLES_BY_HOUR = "WITH " + CLEAN_PINGS_CTE + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, COUNT(DISTINCT car) AS n_cars,
       COUNT(DISTINCT CASE WHEN status = 0 THEN car END) AS n_occupied_cars, COUNT(*) AS n_pings
FROM pings GROUP BY 1"""

PICKUPS_BY_HOUR = BASE + """
SELECT CAST(hour(pickup_ts) AS INTEGER) AS hour, COUNT(*) AS n_trips,
       CAST(SUM(duration_s) AS BIGINT) AS total_duration_s, SUM(duration_s) / COUNT(*) AS avg_duration_s
FROM trips GROUP BY 1"""

VEHICLE_DAY_SUMMARY = BASE + """,
p AS (SELECT car, COUNT(*) AS n_pings, min(ts) AS first_ts, max(ts) AS last_ts FROM pings GROUP BY car),
t AS (SELECT car, COUNT(*) AS n_trips, SUM(duration_s) AS occupied_s FROM trips GROUP BY car),
g AS (SELECT car, COUNT(*) AS n_gaps, SUM(wait_s) AS wait_s FROM gaps GROUP BY car)
SELECT p.car, n_pings, first_ts, last_ts, COALESCE(n_trips, 0) AS n_trips,
       CAST(COALESCE(occupied_s, 0) AS BIGINT) AS occupied_s, COALESCE(n_gaps, 0) AS n_gaps,
       CAST(COALESCE(wait_s, 0) AS BIGINT) AS wait_s
FROM p LEFT JOIN t USING (car) LEFT JOIN g USING (car)"""

SEGMENT_FLEET_DAY = BASE + """
SELECT 'trip' AS kind, car, pickup_ts AS start_ts, pickup_lon AS start_lon, pickup_lat AS start_lat,
       pickup_ts + to_seconds(duration_s) AS end_ts, dropoff_lon AS end_lon, dropoff_lat AS end_lat,
       duration_s AS seconds
FROM trips
UNION ALL
SELECT 'gap', c.car, c.ts, c.lon, c.lat, c.next_ts, c.next_lon, c.next_lat,
       CAST(date_diff('second', c.ts, c.next_ts) AS BIGINT)
FROM changes c WHERE c.status = 1 AND c.prev_binary = 0 AND c.next_ts IS NOT NULL"""

TRAINING_TRIPS = BASE + f"""
SELECT * FROM trips WHERE {IN_TRAINING_BOX.format(lon='pickup_lon', lat='pickup_lat')}"""

_FEATURES = f""",
feats AS (
  SELECT car, pickup_ts, {ZONE_SQL.format(lon='pickup_lon', lat='pickup_lat')} AS zone,
         CAST(hour(pickup_ts) AS INTEGER) AS hour,
         abs(dropoff_lon - pickup_lon) AS manh_lon, abs(dropoff_lat - pickup_lat) AS manh_lat,
         duration_s / 60.0 AS duration_min, dropoff_lon, dropoff_lat
  FROM trips WHERE {IN_TRAINING_BOX.format(lon='pickup_lon', lat='pickup_lat')}
)"""

TRIP_FEATURES = BASE + _FEATURES + """
SELECT car, pickup_ts, zone, hour, manh_lon, manh_lat, duration_min FROM feats"""

SPLIT_TRIPS = BASE + _FEATURES + """,
b AS (SELECT car, pickup_ts,
        CAST(CAST(('0x' || substring(md5(car || '|' || strftime(pickup_ts, '%Y-%m-%d %H:%M:%S')), 1, 8))
             AS BIGINT) % 10 AS INTEGER) AS bucket
      FROM feats)
SELECT car, pickup_ts, bucket,
       CASE WHEN bucket <= 6 THEN 'train' WHEN bucket = 7 THEN 'validation' ELSE 'test' END AS split
FROM b"""

OD_ZONE_FLOWS = BASE + _FEATURES + f"""
SELECT zone AS pickup_zone,
       CASE WHEN {IN_TRAINING_BOX.format(lon='dropoff_lon', lat='dropoff_lat')}
            THEN {ZONE_SQL.format(lon='dropoff_lon', lat='dropoff_lat')} END AS dropoff_zone,
       COUNT(*) AS n_trips, avg(duration_min) AS avg_duration_min
FROM feats GROUP BY 1, 2"""

DURATION_BY_ZONE_HOUR = BASE + _FEATURES + """
SELECT zone, hour, COUNT(*) AS n_trips, avg(duration_min) AS avg_duration_min,
       avg(manh_lon + manh_lat) AS avg_manh
FROM feats GROUP BY 1, 2"""

RAW_TRIP_FEATURES = BASE + r"""
SELECT car, pickup_ts,
  CASE WHEN regexp_full_match(regexp_replace(car, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
       THEN TRY_CAST(regexp_replace(car, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS car_num,
  hour(pickup_ts) + minute(pickup_ts) / 60.0 AS frac_hour,
  pickup_lon, pickup_lat, dropoff_lon, dropoff_lat, CAST(duration_s AS DOUBLE) AS label_s
FROM trips"""

_AREAS = """,
area_hits AS (
  SELECT a.area_id, x.* FROM areas a JOIN {rows} x
    ON x.{lon} BETWEEN a.lon_min AND a.lon_max AND x.{lat} BETWEEN a.lat_min AND a.lat_max
  WHERE a.lon_min IS NOT NULL AND a.lat_min IS NOT NULL AND a.lon_max IS NOT NULL AND a.lat_max IS NOT NULL
  UNION ALL
  SELECT a.area_id, x.* FROM areas a CROSS JOIN {rows} x
  WHERE a.lon_min IS NULL OR a.lat_min IS NULL OR a.lon_max IS NULL OR a.lat_max IS NULL
)"""

AREA_SPEED_PROFILES = BASE + """,
sp AS (SELECT * FROM pings WHERE NOT isnan(speed) AND NOT isnan(lon) AND NOT isnan(lat))""" + _AREAS.format(
    rows="sp", lon="lon", lat="lat") + """
SELECT area_id, CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS n_pings, avg(speed) AS avg_speed
FROM area_hits GROUP BY 1, 2"""

AREA_WAIT_SUMMARY = BASE + """,
dg AS (SELECT * FROM gaps WHERE dropoff_ts > TIMESTAMP '2018-04-01 00:00:00'
       AND dropoff_ts <= TIMESTAMP '2018-04-01 23:59:59')""" + _AREAS.format(
    rows="dg", lon="dropoff_lon", lat="dropoff_lat") + """,
s AS (SELECT area_id, COUNT(*) AS n, SUM(wait_s) AS tot FROM area_hits GROUP BY 1)
SELECT a.area_id, a.name, COALESCE(s.n, 0) AS n_gaps, CAST(floor(s.tot / s.n) AS BIGINT) AS avg_wait_s
FROM areas a LEFT JOIN s USING (area_id)"""

PING_QUALITY_REPORT = "WITH " + PARSED_FEED_CTE.format(source="gps_log") + """,
flags AS (
  SELECT *, CASE WHEN _ok THEN make_timestamp(_y, _mo, _d, _h, _mi, _s) END AS t,
         TRY_CAST(strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS recv
  FROM valid_feed
),
d AS (SELECT src_file, COUNT(*) AS n_distinct FROM (SELECT DISTINCT car, control, business, status, light, road,
      brake, unused, date, time, lon, lat, speed, direction, satellite, src_file FROM gps_log) GROUP BY 1)
SELECT f.src_file, COUNT(*) AS n_rows,
  COUNT(*) FILTER (WHERE t IS NULL) AS bad_time,
  COUNT(*) FILTER (WHERE t IS NOT NULL AND CAST(t AS DATE) <> DATE '2018-04-01') AS wrong_date,
  COUNT(*) FILTER (WHERE status IS NULL OR lon IS NULL OR lat IS NULL OR speed IS NULL OR direction IS NULL)
    AS null_fields,
  COUNT(*) FILTER (WHERE status IS NOT NULL AND status NOT IN (0, 1)) AS odd_status,
  COUNT(*) FILTER (WHERE lon = 0 AND lat = 0) AS no_fix,
  COUNT(*) FILTER (WHERE t IS NOT NULL AND date_diff('second', t, recv) > 60) AS late,
  COUNT(*) - MAX(d.n_distinct) AS repeats
FROM flags f JOIN d USING (src_file) GROUP BY 1"""

MERGE_RESENT_PINGS = "WITH " + CLEAN_PINGS_CTE + """,
r AS (SELECT *, strptime(date, '%Y-%m-%d %H:%M:%S') AS recv FROM pings)
SELECT car, ts, status, lon, lat, speed, direction, min(recv) AS first_received,
       arg_min(src_file, (recv, src_file)) AS first_file, COUNT(*) AS n_copies
FROM r GROUP BY car, ts, status, lon, lat, speed, direction"""


TRIP_SPEED_BY_HOUR = BASE + """
SELECT CAST(hour(pickup_ts) AS INTEGER) AS hour, COUNT(*) AS n_trips,
       SUM(abs(dropoff_lon - pickup_lon) + abs(dropoff_lat - pickup_lat)) AS total_deg,
       SUM(duration_s) / 3600.0 AS total_hours,
       SUM(abs(dropoff_lon - pickup_lon) + abs(dropoff_lat - pickup_lat)) / (SUM(duration_s) / 3600.0)
         AS deg_per_hour
FROM trips WHERE duration_s > 0 GROUP BY 1"""

IDLE_GAP_LENGTHS = BASE + f""",
c AS (
  SELECT {ZONE_SQL.format(lon='dropoff_lon', lat='dropoff_lat')} AS zone,
         CAST(CASE WHEN wait_s < 60 THEN 0 WHEN wait_s < 300 THEN 1 WHEN wait_s < 900 THEN 2
                   WHEN wait_s < 1800 THEN 3 WHEN wait_s < 3600 THEN 4 ELSE 5 END AS INTEGER) AS wait_class
  FROM gaps WHERE {IN_TRAINING_BOX.format(lon='dropoff_lon', lat='dropoff_lat')}
)
SELECT zone, wait_class, COUNT(*) AS n_gaps,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY zone) AS share
FROM c GROUP BY 1, 2"""


NEAREST_VACANT_CARS = "WITH " + CLEAN_PINGS_CTE + """,
latest AS (
  SELECT r.request_id, r.requested_at, r.pickup_lon, r.pickup_lat, p.car, p.ts, p.status, p.lon, p.lat,
    row_number() OVER (PARTITION BY r.request_id, p.car ORDER BY p.ts DESC, p.date DESC, p.lon DESC, p.lat DESC,
                       p.status DESC, p.speed DESC, p.direction DESC) AS back
  FROM trip_requests r JOIN pings p ON p.ts <= r.requested_at AND p.ts >= r.requested_at - INTERVAL 120 SECOND
),
near AS (
  SELECT *, round(abs(lon - pickup_lon) + abs(lat - pickup_lat), 6) AS distance FROM latest WHERE back = 1 AND status = 1
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, car) AS rank, car, ts, distance
FROM near WHERE distance <= 0.05 QUALIFY rank <= 3"""

PLACE_TIME_QUESTIONS = BASE + """,
asked AS (
  SELECT request_id, round(dropoff_lon - 0.01, 6) AS w, round(dropoff_lon + 0.01, 6) AS e,
         round(dropoff_lat - 0.01, 6) AS s, round(dropoff_lat + 0.01, 6) AS n, pickup_ts AS t FROM trip_requests
),
driving AS (
  SELECT request_id, count(*) AS n_pings, avg(speed) FILTER (NOT isnan(speed)) AS avg_speed, avg(CAST(status = 0 AS INTEGER)) AS occupancy_rate
  FROM asked JOIN pings ON lon BETWEEN w AND e AND lat BETWEEN s AND n AND ts > t AND ts <= t + INTERVAL 1 HOUR GROUP BY request_id
),
waiting AS (
  SELECT request_id, count(*) AS n_gaps, CAST(floor(avg(wait_s)) AS BIGINT) AS avg_wait_s
  FROM asked JOIN gaps ON dropoff_lon BETWEEN w AND e AND dropoff_lat BETWEEN s AND n AND dropoff_ts > t AND dropoff_ts <= t + INTERVAL 1 HOUR
  GROUP BY request_id
)
SELECT request_id, coalesce(n_pings, 0) AS n_pings, avg_speed, occupancy_rate, coalesce(n_gaps, 0) AS n_gaps, avg_wait_s
FROM asked LEFT JOIN driving USING (request_id) LEFT JOIN waiting USING (request_id)"""

FIXES_CTE = """,
fixes AS (SELECT * FROM pings WHERE NOT isnan(lon) AND NOT isnan(lat) AND NOT (lon = 0 AND lat = 0))"""

SHARED_VEHICLE_IDS = "WITH " + CLEAN_PINGS_CTE + FIXES_CTE + """,
steps AS (
  SELECT car, ts, lag(ts) OVER w AS before, round((abs(lon - lag(lon) OVER w) + abs(lat - lag(lat) OVER w)) * 1e6) AS moved
  FROM fixes WINDOW w AS (PARTITION BY car ORDER BY ts, date, lon, lat, status, speed, direction)
),
counts AS (
  SELECT car, count(*) AS n_pings, count(*) FILTER (moved > 1000 * greatest(1, date_diff('second', before, ts))) AS n_jumps
  FROM steps GROUP BY car
)
SELECT *, CASE WHEN n_pings > 1 THEN n_jumps / (n_pings - 1) END AS jump_share FROM counts"""

SUPPLY_DEMAND_BY_ZONE = BASE + """,
places AS (
  SELECT ts, lon, lat, car, 'car' AS kind FROM pings WHERE status = 1
  UNION ALL SELECT pickup_ts, pickup_lon, pickup_lat, car, 'trip' FROM trips
),
zoned AS (
  SELECT CAST((CAST(round(lon * 10) AS INTEGER) - 1205) * 12 + CAST(round(lat * 10) AS INTEGER) - 304 AS INTEGER) AS zone,
         CAST(hour(ts) AS INTEGER) AS hour, car, kind
  FROM places WHERE lon BETWEEN 120.5 AND 122.1 AND lat BETWEEN 30.4 AND 31.5
)
SELECT zone, hour, count(DISTINCT car) FILTER (kind = 'car') AS n_vacant_cars, count(*) FILTER (kind = 'trip') AS n_pickups,
       count(*) FILTER (kind = 'trip') / nullif(count(DISTINCT car) FILTER (kind = 'car'), 0) AS pickups_per_car
FROM zoned GROUP BY zone, hour"""

TAXI_STAND_SITES = BASE.replace("WITH ", "WITH RECURSIVE ", 1) + """,
places AS (
  SELECT CAST(round(round(pickup_lat, 2) * 100) AS INTEGER) AS y, CAST(round(round(pickup_lon, 2) * 100) AS INTEGER) AS x, pickup_lat, pickup_lon
  FROM trips WHERE NOT isnan(pickup_lat) AND NOT isnan(pickup_lon) AND NOT (pickup_lat = 0 AND pickup_lon = 0)
),
cells AS (SELECT y, x, count(*) AS n FROM places GROUP BY y, x),
leads AS (
  SELECT a.y, a.x, b.y AS py, b.x AS px FROM cells a JOIN cells b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) <= 1
  QUALIFY row_number() OVER (PARTITION BY a.y, a.x ORDER BY b.n DESC, b.y, b.x) = 1
),
climb AS (
  SELECT y, x, py, px FROM leads
  UNION SELECT c.y, c.x, l.py, l.px FROM climb c JOIN leads l ON l.y = c.py AND l.x = c.px
),
peaks AS (SELECT c.y, c.x, c.py, c.px FROM climb c JOIN leads l ON l.y = c.py AND l.x = c.px AND l.py = c.py AND l.px = c.px GROUP BY ALL)
SELECT py / 100 AS cell_lat, px / 100 AS cell_lon, count(DISTINCT (y, x)) AS n_cells, count(*) AS n_pickups,
       CAST(sum(CAST(pickup_lat AS DECIMAL(20, 10))) AS DOUBLE) / count(*) AS site_lat,
       CAST(sum(CAST(pickup_lon AS DECIMAL(20, 10))) AS DOUBLE) / count(*) AS site_lon
FROM places JOIN peaks USING (y, x) GROUP BY py, px"""

ORACLES = {
    "nearest_vacant_cars": NEAREST_VACANT_CARS,
    "place_time_questions": PLACE_TIME_QUESTIONS,
    "shared_vehicle_ids": SHARED_VEHICLE_IDS,
    "supply_demand_by_zone": SUPPLY_DEMAND_BY_ZONE,
    "taxi_stand_sites": TAXI_STAND_SITES,
    "trip_speed_by_hour": TRIP_SPEED_BY_HOUR,
    "idle_gap_lengths": IDLE_GAP_LENGTHS,
    "read_ping_logs": READ_PING_LOGS,
    "typed_pings": TYPED_PINGS,
    "rejected_lines": REJECTED_LINES,
    "ingest_ping_logs": INGEST_PING_LOGS,
    "clean_timestamps": CLEAN_TIMESTAMPS,
    "pin_service_date": PIN_SERVICE_DATE,
    "filter_bbox": FILTER_BBOX,
    "metric_observations": METRIC_OBSERVATIONS,
    "status_transitions": STATUS_TRANSITIONS,
    "idle_gaps": IDLE_GAPS,
    "trips": TRIPS,
    "trips_true_time": TRIPS_TRUE_TIME,
    "filter_dropoffs": FILTER_DROPOFFS,
    "avg_wait": AVG_WAIT,
    "wait_by_minute": WAIT_BY_MINUTE,
    "wait_time_report": WAIT_TIME_REPORT,
    "wait_curve_report": WAIT_CURVE_REPORT,
    "wait_by_zone": WAIT_BY_ZONE,
    "speed_by_hour": SPEED_BY_HOUR,
    "speed_by_minute": SPEED_BY_MINUTE,
    "occupancy_by_hour": OCCUPANCY_BY_HOUR,
    "occupancy_by_minute": OCCUPANCY_BY_MINUTE,
    "profile_series": PROFILE_SERIES,
    "speed_profile_report": SPEED_PROFILE_REPORT,
    "occupancy_profile_report": OCCUPANCY_PROFILE_REPORT,
    "density_grid": DENSITY_GRID,
    "speed_grid": SPEED_GRID,
    "occupancy_grid": OCCUPANCY_GRID,
    "slow_cells": SLOW_CELLS,
    "fleet_raster": FLEET_RASTER,
    "fleet_hourly_maps": FLEET_HOURLY_MAPS,
    "track_raster": TRACK_RASTER,
    "vehicle_track": VEHICLE_TRACK,
    "fleet_positions": FLEET_POSITIONS,
    "vehicle_track_lookup": VEHICLE_TRACK_LOOKUP,
    "pings_by_time": PINGS_BY_TIME,
    "pickup_hotspots": PICKUP_HOTSPOTS,
    "dropoff_hotspots": DROPOFF_HOTSPOTS,
    "all_day_hotspots": ALL_DAY_HOTSPOTS,
    "vehicle_activity_range": VEHICLE_ACTIVITY_RANGE,
    "long_distance_trips": LONG_DISTANCE_TRIPS,
    "centre_distance_by_hour": CENTRE_DISTANCE_BY_HOUR,
    "active_vehicles_by_hour": ACTIVE_VEHICLES_BY_HOUR,
    "pickups_by_hour": PICKUPS_BY_HOUR,
    "vehicle_day_summary": VEHICLE_DAY_SUMMARY,
    "segment_fleet_day": SEGMENT_FLEET_DAY,
    "training_trips": TRAINING_TRIPS,
    "trip_features": TRIP_FEATURES,
    "split_trips": SPLIT_TRIPS,
    "od_zone_flows": OD_ZONE_FLOWS,
    "duration_by_zone_hour": DURATION_BY_ZONE_HOUR,
    "raw_trip_features": RAW_TRIP_FEATURES,
    "area_speed_profiles": AREA_SPEED_PROFILES,
    "area_wait_summary": AREA_WAIT_SUMMARY,
    "ping_quality_report": PING_QUALITY_REPORT,
    "merge_resent_pings": MERGE_RESENT_PINGS,
}
