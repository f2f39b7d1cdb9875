"""Fixes stored by day with near positions together, so that a small region is read quickly.

The order within a day follows a space-filling curve: the bits of latitude and longitude take turns in
one number, so that a square of sea is a few stretches of numbers. Files keep the least and greatest number
of every row group, and a query for a rectangle skips all groups outside its stretches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.functions.positions import is_valid_position
from moorline.functions.timecols import local_day

#: Bits of each coordinate; cells are then about 300 to 600 metres wide.
BITS = 16
#: Stretches of the curve that a rectangle is covered with, at most about this many.
STRETCHES = 32


def _step(value: float, low: float, width: float) -> int:
    return min((1 << BITS) - 1, max(0, int((value - low) / width * (1 << BITS))))


def curve_place(lat: str = "latitude", lon: str = "longitude") -> Column:
    """The place of a position on the curve; NULL without a valid position."""
    def step(degrees: str, low: float, width: float) -> Column:
        at = F.floor((F.col(degrees) - low) / width * (1 << BITS))
        return F.least(at, F.lit((1 << BITS) - 1))

    y, x = step(lat, -90.0, 180.0), step(lon, -180.0, 360.0)
    mixed = reduce(lambda a, b: a + b, [
        F.shiftleft(F.shiftright(v, bit).bitwiseAND(F.lit(1).cast("long")), 2 * bit + up)
        for bit in range(BITS) for v, up in ((y, 1), (x, 0))])
    return F.when(is_valid_position(lat, lon), mixed)


def stretches(south: float, north: float, west: float, east: float, most: int = STRETCHES) -> list[tuple[int, int]]:
    """Stretches of the curve that cover a rectangle of degrees, borders included.

    Squares that the border crosses are cut into four, the largest first, while there are few enough.
    """
    low = _step(south, -90.0, 180.0), _step(west, -180.0, 360.0)
    high = _step(north, -90.0, 180.0), _step(east, -180.0, 360.0)
    whole, cut = [], [(0, 0, 0)]  # places on both axes, and how often the world was halved
    while cut and len(whole) + len(cut) < most:
        y, x, depth = cut.pop(0)
        size = 1 << BITS - depth
        if low[0] <= y and y + size - 1 <= high[0] and low[1] <= x and x + size - 1 <= high[1]:
            whole.append((y, x, depth))
        else:
            half = size // 2
            cut += [(a, b, depth + 1) for a in (y, y + half) for b in (x, x + half)
                    if a <= high[0] and b <= high[1] and a + half > low[0] and b + half > low[1]]
    found = []
    for y, x, depth in whole + cut:
        start = sum((y >> b & 1) << 2 * b + 1 | (x >> b & 1) << 2 * b for b in range(BITS))
        found.append((start, start + (1 << 2 * (BITS - depth)) - 1))
    joined: list[tuple[int, int]] = []
    for start, end in sorted(found):
        if joined and start <= joined[-1][1] + 1:
            joined[-1] = joined[-1][0], end
        else:
            joined.append((start, end))
    return joined


def store_by_region(fixes: DataFrame, path: str, group_bytes: int = 8 << 20) -> None:
    """Write all fixes by local day, in the order of the curve, with row groups of about ``group_bytes``.

    ``path`` must not exist yet. Rows without a valid position come first within their day.
    """
    placed = fixes.withColumns({"pday": local_day("epoch_s"), "curve_place": curve_place()})
    (placed.repartitionByRange("pday", "curve_place").sortWithinPartitions("pday", "curve_place")
     .write.option("parquet.block.size", group_bytes).partitionBy("pday").parquet(path))


def fixes_in(spark: SparkSession, path: str, south: float, north: float, west: float, east: float) -> DataFrame:
    """Stored fixes in a rectangle, borders included. It may reach across the 180th meridian: then ``west`` is
    greater than ``east``."""
    parts = [(west, east)] if west <= east else [(west, 180.0), (-180.0, east)]
    places = [s for part in parts for s in stretches(south, north, *part)]
    near = reduce(lambda a, b: a | b, [F.col("curve_place").between(*s) for s in places])
    across = reduce(lambda a, b: a | b, [F.col("longitude").between(*part) for part in parts])
    return (spark.read.parquet(path).where(near & F.col("latitude").between(south, north) & across)
            .drop("curve_place"))
