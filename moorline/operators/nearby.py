"""Cells of space, so that near positions can be found by an equality join.

Positions are points on a sphere, in metres from its centre, and cells are cubes. Unlike
cells of degrees they have one size everywhere, and neither the 180th meridian nor a pole
is a border. A cell is one number, made of its three places.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from moorline.functions.geo import EARTH_RADIUS_M, unit_vector

_BITS = 21
_MIDDLE = 1 << (_BITS - 1)
AXIS_STEPS = (1 << 2 * _BITS, 1 << _BITS, 1)


def sphere_point(lat, lon) -> list[Column]:
    """The position's three coordinates in metres."""
    return [c * F.lit(EARTH_RADIUS_M) for c in unit_vector(lat, lon)]


def _number(places) -> Column:
    x, y, z = [(p.cast("long") + F.lit(_MIDDLE)) * F.lit(step) for p, step in zip(places, AXIS_STEPS)]
    return x + y + z


def cell_of(point: list[Column], side_m: float) -> Column:
    """The cell in which a point lies; cells are at least 7 metres wide."""
    return _number([F.floor(c / F.lit(side_m)) for c in point])


def cells_around(point: list[Column], side_m: float, reach_m: float) -> Column:
    """All cells in which a point at most ``reach_m`` away can lie, if that is half a side at most."""
    ends = [(F.floor((c - F.lit(reach_m)) / F.lit(side_m)), F.floor((c + F.lit(reach_m)) / F.lit(side_m)))
            for c in point]
    return F.array_distinct(F.array(*[_number(corner) for corner in product(*ends)]))


def steps_to_neighbours(most: int) -> list[int]:
    """What to add to a cell's number to get those up to ``most`` places away on each axis, itself left out."""
    around = range(-most, most + 1)
    steps = (sum(n * s for n, s in zip(place, AXIS_STEPS)) for place in product(around, repeat=3))
    return sorted(s for s in steps if s)


def centre_of(cell: Column, side_m: float) -> list[Column]:
    """The middle of a cell, as coordinates in metres."""
    places = [F.shiftright(cell, n * _BITS).bitwiseAND(F.lit((1 << _BITS) - 1)) for n in (2, 1, 0)]
    return [(p - F.lit(_MIDDLE) + F.lit(0.5)) * F.lit(side_m) for p in places]
