"""Validity of reported positions.

A position is unusable when either coordinate is NULL or NaN, or outside
the ranges of latitude and longitude. The AIS "not available" sentinels
(latitude 91, longitude 181) fall in the last group. Both coordinates
become NULL together, so a half-valid position never reaches a window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_position(lat: str = "latitude", lon: str = "longitude") -> Column:
    la, lo = F.col(lat), F.col(lon)
    ok = (
        la.isNotNull()
        & lo.isNotNull()
        & ~F.isnan(la)
        & ~F.isnan(lo)
        & la.between(-90.0, 90.0)
        & lo.between(-180.0, 180.0)
    )
    return F.coalesce(ok, F.lit(False))


def clean_latitude(lat: str = "latitude", lon: str = "longitude") -> Column:
    return F.when(is_valid_position(lat, lon), F.col(lat))


def clean_longitude(lat: str = "latitude", lon: str = "longitude") -> Column:
    return F.when(is_valid_position(lat, lon), F.col(lon))


def with_valid_positions(df, lat: str = "latitude", lon: str = "longitude"):
    """Replace invalid positions by NULL in both coordinates."""
    return df.withColumns({lat: clean_latitude(lat, lon), lon: clean_longitude(lat, lon)})
