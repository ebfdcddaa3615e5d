"""Assigning rows to named map boxes (areas) without a nested-loop join.

Areas may overlap, so a row can belong to several. Each area with four
corners is laid over a coarse grid of ``cell_deg`` cells; rows take their
cell and meet the areas through an equi-join on the cell, followed by the
exact inclusive box test. An inverted box covers no cell and holds nothing.
Areas with a null corner mean "no filter": they sit on a wildcard cell that
every row also probes, so one join answers all areas. Areas that touch more than
``MOST_CELLS`` cells sit there too, so the cell list has at most that many rows
per area, however large the areas are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Coarse grid for the area index, in degrees.
CELL_DEG = 0.1
MOST_CELLS = 64


def _corners_known() -> Column:
    return (
        F.col("lon_min").isNotNull() & F.col("lat_min").isNotNull()
        & F.col("lon_max").isNotNull() & F.col("lat_max").isNotNull()
    )


def _cell_index(v: Column) -> Column:
    return F.floor(v / F.lit(CELL_DEG)).cast("long")


def boxed_areas(areas: DataFrame) -> DataFrame:
    """Areas with all four corners and a non-inverted box."""
    return areas.where(
        _corners_known() & (F.col("lon_min") <= F.col("lon_max")) & (F.col("lat_min") <= F.col("lat_max"))
    )


def open_areas(areas: DataFrame) -> DataFrame:
    """Areas with any null corner: they apply no filter."""
    return areas.where(~_corners_known())


# Cell key of open and of very large areas: every row also probes this key.
ANY_CELL = -(2 ** 62)


def area_cells(areas: DataFrame) -> DataFrame:
    """One row per area and coarse cell it touches; open and very large areas
    sit on the wildcard cell that every row probes."""
    b = boxed_areas(areas).select(
        "area_id", "lon_min", "lat_min", "lon_max", "lat_max",
        _cell_index(F.col("lon_min")).alias("_x0"), _cell_index(F.col("lon_max")).alias("_x1"),
        _cell_index(F.col("lat_min")).alias("_y0"), _cell_index(F.col("lat_max")).alias("_y1"),
    )
    # As doubles: the cells of a box with absurd corners exceed a long.
    wide = (F.col("_x1").cast("double") - F.col("_x0") + 1) * (F.col("_y1").cast("double") - F.col("_y0") + 1) > MOST_CELLS
    cells = lambda low, high: F.explode(F.when(wide, F.array(F.lit(ANY_CELL))).otherwise(F.sequence(low, high)))
    boxed = (
        b.withColumn("_cx", cells("_x0", "_x1")).withColumn("_cy", cells("_y0", "_y1"))
        .select("area_id", "_cx", "_cy", F.lit(False).alias("_open"), "lon_min", "lat_min", "lon_max", "lat_max")
    )
    wildcard = open_areas(areas).select(
        "area_id", F.lit(ANY_CELL).alias("_cx"), F.lit(ANY_CELL).alias("_cy"), F.lit(True).alias("_open"),
        "lon_min", "lat_min", "lon_max", "lat_max")
    return boxed.unionByName(wildcard)


def rows_in_areas(rows: DataFrame, areas: DataFrame, lon: str, lat: str) -> DataFrame:
    """Each row once per area containing it, with ``area_id`` added.

    Every row probes two keys, its own coarse cell and the wildcard cell, in
    one equi-join against the cell list; the exact inclusive box test follows.
    Spark broadcasts the list while the area table is small; then the rows are
    not shuffled for this join. They are read once in any case.
    """
    cells = area_cells(areas)
    probes = F.explode(F.array(
        F.struct(_cell_index(F.col(lon)).alias("_cx"), _cell_index(F.col(lat)).alias("_cy")),
        F.struct(F.lit(ANY_CELL).alias("_cx"), F.lit(ANY_CELL).alias("_cy")),
    ))
    keyed = rows.withColumn("_probe", probes).withColumn("_cx", F.col("_probe._cx")).withColumn(
        "_cy", F.col("_probe._cy")).drop("_probe")
    joined = keyed.join(cells, ["_cx", "_cy"])
    inside = (
        (F.col(lon) >= F.col("lon_min")) & (F.col(lon) <= F.col("lon_max"))
        & (F.col(lat) >= F.col("lat_min")) & (F.col(lat) <= F.col("lat_max"))
    )
    return joined.where(F.col("_open") | inside).drop(
        "_cx", "_cy", "_open", "lon_min", "lat_min", "lon_max", "lat_max")
