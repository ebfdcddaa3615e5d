"""fleetlens: PySpark analytics for taxi-fleet GPS feeds.

Raw position logs become clean ping, trip and idle-gap tables, and every
analysis (waiting time, positions, speed / occupancy / density profiles and
grids, hot spots, trip-duration regression, live streaming views) is a
DataFrame-to-DataFrame function that Catalyst plans and Spark runs at scale.

Sub-packages:

* ``sources``    – readers for the feed tables and raw minute-file lines.
* ``functions``  – column expressions (time parsing, strict number parsing,
                   boxes, grid cells, zones, Mercator pixels).
* ``operators``  – cleaning, segmentation into trips and gaps, profiles,
                   grids, tracks, hot spots, quality reports.
* ``models``     – the trip-duration ridge regression.
* ``plans``      – whole jobs that read tables, write results and return them.
* ``streaming``  – Structured Streaming versions of ingest and live views.
"""

SERVICE_DATE = "2018-04-01"
