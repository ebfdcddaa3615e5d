"""Command line: list the ready-made questions or run one over a table folder.

    python -m fleetlens list
    python -m fleetlens run QUERY DATA_DIR [--out PATH] [--show N]
    python -m fleetlens day LINES OUT_DIR [--date YYYY-MM-DD]

``LINES`` is a folder of text minute files, or a Parquet table of raw lines.

Under ``spark-submit`` the submitted session is used; otherwise a local one
is started. ``--out`` writes the result as Parquet, ``--show`` prints rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fleetlens import SERVICE_DATE
from fleetlens.plans import catalog
from fleetlens.session import configure, local_session
from fleetlens.sources.lines import read_minute_files


def questions() -> dict:
    """Catalog functions taking exactly ``(spark, data_dir)``."""
    found = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if fn.__module__ != catalog.__name__ or name.startswith("_"):
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the questions")
    run = sub.add_parser("run", help="run one question")
    run.add_argument("query")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    day = sub.add_parser("day", help="run the daily batch chain over raw feed lines")
    day.add_argument("lines", help="folder of text minute files, or a .parquet table of raw lines")
    day.add_argument("out_dir")
    day.add_argument("--date", default=SERVICE_DATE, help="service date of the pings (default: %(default)s)")
    args = parser.parse_args(argv)

    known = questions()
    if args.command == "list":
        for name in sorted(known):
            doc = (inspect.getdoc(known[name]) or "").split("\n")[0]
            print(f"{name:28s} {doc}")
        return 0
    active = SparkSession.getActiveSession()
    if args.command == "day":
        from fleetlens.plans import jobs

        spark = configure(active) if active else local_session()
        stored = args.lines.rstrip("/").endswith(".parquet")
        lines = spark.read.parquet(args.lines) if stored else read_minute_files(spark, args.lines)
        for name, path in jobs.daily_pipeline(spark, lines, args.out_dir, args.date).items():
            print(f"{name:20s} {path}")
        return 0
    if args.query not in known:
        parser.error(f"unknown query {args.query!r}; see 'python -m fleetlens list'")
    spark = configure(active) if active else local_session()
    result = known[args.query](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
