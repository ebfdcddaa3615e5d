"""Spatial column expressions: boxes, grid cells, zones and map pixels."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BBox:
    """A lon/lat rectangle with inclusive edges; a ``None`` corner means no filter."""

    lower_left: tuple[float, float] | None
    upper_right: tuple[float, float] | None

    def contains(self, lon: Column | str, lat: Column | str) -> Column:
        lon, lat = _col(lon), _col(lat)
        if self.lower_left is None or self.upper_right is None:
            return F.lit(True)
        (w, s), (e, n) = self.lower_left, self.upper_right
        return lon.between(F.lit(w), F.lit(e)) & lat.between(F.lit(s), F.lit(n))


# The default box of regional questions: (0, 0) to (180, 90), every fix east and north of (0, 0).
DEFAULT_BOX = BBox((0.0, 0.0), (180.0, 90.0))
# The model's training box: lon 120.5..122.1, lat 30.4..31.5.
TRAINING_BOX = BBox((120.5, 30.4), (122.1, 31.5))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cell(value: Column | str, decimals: int) -> Column:
    """Grid cell label: the value rounded half away from zero.

    Spark's ``round`` on a double works on the value's shortest decimal form,
    so 121.4705 gives 121.471 and cells are centred on their label.
    """
    return F.round(_col(value), decimals)


def not_nan(*cols: str) -> Column:
    """True when every named column is non-null and not NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return cond


@dataclass(frozen=True)
class ZoneGrid:
    """The model's zone grid: 0.1-degree cells numbered column-major from the
    south-west corner, 17 columns of longitude by 12 rows of latitude."""

    lon0_tenths: int = 1205
    lat0_tenths: int = 304
    n_lat: int = 12
    n_lon: int = 17

    @property
    def size(self) -> int:
        return self.n_lon * self.n_lat

    def zone(self, lon: Column | str, lat: Column | str) -> Column:
        """Zone id from rounding lon*10 and lat*10 half away from zero."""
        lon, lat = _col(lon), _col(lat)
        ix = F.round(lon * 10).cast("int") - self.lon0_tenths
        iy = F.round(lat * 10).cast("int") - self.lat0_tenths
        return (ix * self.n_lat + iy).cast("int")


ZONES = ZoneGrid()


@dataclass(frozen=True)
class Viewport:
    """A Mercator-projected map window and its pixel raster."""

    lon_min: float = 121.05
    lon_max: float = 121.9128
    lon_span: float = 0.8628
    lat_min: float = 31.002
    lat_max: float = 31.4466
    width: int = 1024
    height: int = 768

    def contains(self, lon: Column | str, lat: Column | str) -> Column:
        return BBox((self.lon_min, self.lat_min), (self.lon_max, self.lat_max)).contains(lon, lat)

    @staticmethod
    def _merc(lat_deg: float) -> float:
        return math.log(math.tan(math.pi / 4 + math.radians(lat_deg) / 2))

    def px(self, lon: Column | str) -> Column:
        raw = F.floor((_col(lon) - F.lit(self.lon_min)) / F.lit(self.lon_span) * self.width)
        return F.least(raw, F.lit(self.width - 1)).cast("int")

    def py(self, lat: Column | str) -> Column:
        y = F.log(F.tan(F.lit(math.pi / 4) + F.radians(_col(lat)) / 2))
        y0, y1 = self._merc(self.lat_min), self._merc(self.lat_max)
        raw = F.floor((y - F.lit(y0)) / F.lit(y1 - y0) * self.height)
        return F.least(raw, F.lit(self.height - 1)).cast("int")


VIEWPORT = Viewport()
