"""Row numbering that never funnels a large group through one task.

``row_number()`` over a window puts a whole group (or, with no partition,
the whole table) in one task. Here the rows are cut into chunks by a column
that never decreases along the order (a time bucket); each chunk is numbered
locally and shifted by the number of rows in the group's earlier chunks. The
chunk-count table has one row per group and chunk, far smaller than the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: list[str], order: list[str | Column], chunk: str,
                name: str = "rn") -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``group`` following ``order``.

    ``chunk`` must be non-decreasing along ``order`` within a group (for
    instance the second or minute of ``ts`` when ``ts`` leads the order).
    Exact ties in ``order`` are numbered consecutively in any order.
    """
    counts = df.groupBy(*group, chunk).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, chunk, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = Window.partitionBy(*group, chunk).orderBy(*order)
    return (
        df.join(offsets, [*group, chunk])
        .withColumn(name, (F.row_number().over(local) + F.col("_offset")).cast("bigint"))
        .drop("_offset")
    )


def number_globally(df: DataFrame, order: list[str | Column], chunk: str, name: str = "rn") -> DataFrame:
    """Global numbering 1..n along ``order``; ``chunk`` as in :func:`number_rows`.

    The chunk-count table is windowed without a partition, so ``chunk`` must
    have a bounded number of values (seconds of the covered days, say).
    """
    keyed = df.withColumn("_all", F.lit(0))
    return number_rows(keyed, ["_all"], order, chunk, name).drop("_all")
