"""Raw feed lines: splitting into positional fields and typing them.

A feed line is 15 fields joined by ``|`` in the order of ``RAW_FIELDS``. The
minute files start with a byte-order mark and some lines end in a carriage
return; both are removed before splitting. Splitting and typing are column
expressions, so a line never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import strict_double, strict_int

N_FIELDS = 15
FIELD_COLS = [f"f{i}" for i in range(N_FIELDS)]

# Names of the 15 positional fields; position 7 carries nothing and is dropped.
RAW_FIELDS = [
    "car", "control", "business", "status", "light", "road", "brake", "unused",
    "date", "time", "lon", "lat", "speed", "direction", "satellite",
]
INT_FIELDS = ["status"]
DOUBLE_FIELDS = ["lon", "lat", "speed", "direction"]

TYPED_COLUMNS = [
    "line_id", "src_file", "car", "control", "business", "status", "light", "road", "brake",
    "date", "time", "lon", "lat", "speed", "direction", "satellite",
]


def clean_line(line: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    first, behind = F.when(line.startswith("\ufeff"), 2).otherwise(1), F.when(line.endswith("\r"), 1).otherwise(0)
    return F.substring(line, first, F.length(line) - behind - first + 1)


def split_lines(lines: DataFrame) -> DataFrame:
    """One row per non-empty cleaned line with its 15 positional text fields.

    Split on every ``|`` with no quoting; fields past the 15th are ignored and
    missing ones are null. ``line_id``, ``src_file`` and the cleaned ``line``
    are carried along.
    """
    cleaned = lines.select("line_id", "src_file", clean_line(F.col("line")).alias("line"))
    parts = F.split(F.col("line"), r"\|", -1)
    return (
        cleaned.where(F.length("line") > 0)
        .select("line_id", "src_file", "line", *[F.get(parts, i).alias(f"f{i}") for i in range(N_FIELDS)])
    )


def field_names(split: DataFrame) -> DataFrame:
    """Name the positional fields, still as text (position 7 dropped)."""
    named = [F.col(f"f{i}").alias(name) for i, name in enumerate(RAW_FIELDS) if name != "unused"]
    return split.select("line_id", "src_file", "line", *named)


def convert_fields(split: DataFrame, **more: Column) -> DataFrame:
    """Named fields with the numeric ones converted, null where they do not convert.

    ``more`` adds columns computed from the text fields. All are made by a
    generator, which Spark does not merge with later filters and projections:
    each field is converted once, however often its value is used.
    """
    named = field_names(split)
    numbers = {n: strict_int(F.col(n)) for n in INT_FIELDS} | {n: strict_double(F.col(n)) for n in DOUBLE_FIELDS} | more
    texts = [c for c in named.columns if c not in numbers]
    return named.select(*texts, F.inline(F.array(F.struct(*[v.alias(n) for n, v in numbers.items()]))))


def numeric_ok() -> Column:
    """True for converted lines whose status, lon, lat, speed and direction are all numbers."""
    ok = F.lit(True)
    for name in INT_FIELDS + DOUBLE_FIELDS:
        ok = ok & F.col(name).isNotNull()
    return ok


def type_fields(split: DataFrame) -> DataFrame:
    """Typed pings: lines whose five numeric fields all convert, others dropped."""
    return convert_fields(split).where(numeric_ok()).select(*TYPED_COLUMNS)


def read_minute_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw pipe-delimited minute files laid out as ``yyMM/dd/HH/yyMMddHHmm.txt``.

    ``path`` is the day's root folder (or a glob below it). Every file is read
    in parallel as text; ``src_file`` is the file's path relative to the day
    folders (its last four components) and ``line_id`` is unique across the
    read. Lines are returned as stored, byte-order mark and carriage return
    included, for :func:`split_lines` to clean.
    """
    text = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.txt").text(path))
    return text.select(
        F.monotonically_increasing_id().alias("line_id"),
        _minute_file(F.col("_metadata.file_path")).alias("src_file"),
        F.col("value").alias("line"),
    )


def _minute_file(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]+/[^/]+/[^/]+/[^/]+)$", 1)


def minute_file_names(spark: SparkSession, path: str) -> DataFrame:
    """``src_file`` of every minute file below ``path``, empty ones included.

    The names come from the listing that any read of the folder makes; tasks
    would not see empty files.
    """
    listed = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt").text(path).inputFiles()
    return spark.createDataFrame([(f,) for f in listed], "path string").select(_minute_file(F.col("path")).alias("src_file"))


def expected_minute_files(spark: SparkSession, service_date: str) -> DataFrame:
    """``src_file`` of the 1,440 minute files of a date."""
    minute = F.lit(service_date).cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("id").cast("int"))
    return spark.range(1440).select(F.date_format(minute, "yyMM/dd/HH/yyMMddHHmm'.txt'").alias("src_file"))
