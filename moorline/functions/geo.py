"""Great-circle distance and unit-sphere coordinates as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Equatorial radius of the WGS-84 ellipsoid in metres; distances use it
# rather than the mean radius so that they agree with stored results.
EARTH_RADIUS_M = 6378137.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_m(lat1, lon1, lat2, lon2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two positions given in degrees.

    ``h`` is capped at 1 with ``when`` rather than ``least`` so that a NULL
    input stays NULL instead of turning into half the globe.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(h))


def unit_vector(lat, lon) -> tuple[Column, Column, Column]:
    """(x, y, z) on the unit sphere for a position in degrees."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))


def degrees_from_unit_vector(x, y, z) -> tuple[Column, Column]:
    """(latitude, longitude) in degrees of a possibly unnormalised 3-vector."""
    x, y, z = _col(x), _col(y), _col(z)
    lon = F.degrees(F.atan2(y, x))
    lat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    return lat, lon
