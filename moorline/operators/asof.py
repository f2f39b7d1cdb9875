"""Looking back along a vessel's track: the last known value, and running totals.

One vessel id can hold a large share of all rows, so no window here covers a whole
track. Rows are grouped by vessel and stretch of time, and a small table with one row
per vessel and stretch carries over what earlier stretches leave behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorline.sources.workspace import stored_once

STRETCH_S = 6 * 3600


def _stretch(time: str, stretch_s: int):
    return F.floor(F.col(time) / F.lit(stretch_s)).alias("_stretch")


def last_before(rows: DataFrame, time: str, marks: DataFrame, values: list[str],
                order: list[str] | None = None, stretch_s: int = STRETCH_S) -> DataFrame:
    """``rows`` with ``values`` from the vessel's last marks before ``time``.

    ``marks`` have ``mmsi``, ``at`` (epoch seconds) and the value columns; marks of one second
    follow each other by ``order``. Each value is the last that is not NULL, on its own. A mark at
    ``time`` itself does not count. Every row comes back once, with NULL where no mark precedes it.
    """
    order = order or []
    payload = F.struct(*[c for c in rows.columns if c != "mmsi"])
    wanted = rows.select("mmsi", F.col(time).alias("at"), F.lit(0).alias("_kind"), payload.alias("_row"))
    given = marks.select("mmsi", "at", F.lit(1).alias("_kind"), *order, *[c for c in values if c not in order])
    # Stored because it is read twice. Without it, Spark 4.1 may also take a union of two parts of one
    # track for grouped already, and rows come back twice.
    both = stored_once(wanted.unionByName(given, allowMissingColumns=True).select("*", _stretch("at", stretch_s)),
                       "rows_and_marks")

    place = F.struct("at", *order)
    left = both.groupBy("mmsi", "_stretch").agg(*[
        F.max_by(v, F.when(F.col(v).isNotNull(), place)).alias(v) for v in values])
    earlier = Window.partitionBy("mmsi").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    left = left.select("mmsi", "_stretch", *[
        F.last(v, ignorenulls=True).over(earlier).alias(f"_before_{v}") for v in values])

    # Rows stand before the marks of their second.
    sofar = (Window.partitionBy("mmsi", "_stretch")
             .orderBy("at", "_kind", *[F.col(c).asc_nulls_first() for c in order])
             .rowsBetween(Window.unboundedPreceding, 0))
    found = both.select("mmsi", "_stretch", "_row", *[
        F.last(v, ignorenulls=True).over(sofar).alias(v) for v in values]).where("_row IS NOT NULL")
    return found.join(left, ["mmsi", "_stretch"]).select(
        "mmsi", "_row.*", *[F.coalesce(v, f"_before_{v}").alias(v) for v in values])


def running_totals(track: DataFrame, time: str, order: str, totals: dict[str, str],
                   stretch_s: int = STRETCH_S) -> DataFrame:
    """Add running totals over each vessel's track: ``totals`` maps new names to the columns summed.

    ``order`` numbers the track's rows and never falls as ``time`` rises. NULLs count as 0.
    """
    track = track.select("*", _stretch(time, stretch_s))
    sums = track.groupBy("mmsi", "_stretch").agg(*[F.sum(c).alias(new) for new, c in totals.items()])
    earlier = Window.partitionBy("mmsi").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("mmsi", "_stretch", *[F.sum(new).over(earlier).alias(f"_before_{new}") for new in totals])
    sofar = (Window.partitionBy("mmsi", "_stretch").orderBy(order)
             .rowsBetween(Window.unboundedPreceding, 0))
    zero = F.lit(0)
    return (track.withColumns({new: F.sum(c).over(sofar) for new, c in totals.items()})
            .join(sums, ["mmsi", "_stretch"])
            .withColumns({new: F.coalesce(new, zero) + F.coalesce(f"_before_{new}", zero) for new in totals})
            .drop("_stretch", *[f"_before_{new}" for new in totals]))
