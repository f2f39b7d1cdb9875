"""Splitting each vessel's track into voyages.

A voyage is a stretch of one vessel's track without a silence longer than
``gap_s`` (one day by default). All windows here are partitioned by
``mmsi``: the plan shuffles the fixes once by vessel, and every later
window keyed by ``mmsi`` plus something else (a voyage, a run) reuses that
partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorline.functions.positions import with_valid_positions
from moorline.functions.schema import AIS_COLUMNS, track_order
from moorline.functions.timecols import local_day

DAY_S = 86400


def default_order(df: DataFrame):
    """Track order over whichever report fields the frame carries."""
    return track_order([c for c in AIS_COLUMNS if c in df.columns])


def vessel_window(order=None, df: DataFrame | None = None, keys=("mmsi",)):
    if order is None:
        order = default_order(df)
    return Window.partitionBy(*keys).orderBy(*order)


def select_track(fixes: DataFrame) -> DataFrame:
    """The columns the stay detectors use: vessel, type code, event time,
    position (NULL in both coordinates when invalid) and local day."""
    return with_valid_positions(fixes).select(
        "mmsi", "ship_type", "epoch_s", "latitude", "longitude",
        local_day("epoch_s").alias("pday"),
    )


def with_gaps(df: DataFrame, gap_s: int = DAY_S, order=None) -> DataFrame:
    """Add ``gap_s`` (seconds since the vessel's previous fix, NULL for its
    first) and ``new_voyage`` (first fix, or a silence strictly above ``gap_s``)."""
    w = vessel_window(order, df)
    gap = F.col("epoch_s") - F.lag("epoch_s").over(w)
    return (
        df.withColumn("gap_s", gap)
        .withColumn("new_voyage", F.col("gap_s").isNull() | (F.col("gap_s") > F.lit(gap_s)))
    )


def segment_voyages(df: DataFrame, gap_s: int = DAY_S, order=None) -> DataFrame:
    """Number each vessel's voyages and label them.

    Adds ``fix_seq`` (1-based position in the vessel's track, which later
    windows sort by instead of the full report order), ``voyage_no`` (0 for
    the first voyage), ``voyage_start`` (event time of the voyage's first
    fix, which with ``mmsi`` is the voyage's natural key) and
    ``voyage_id`` (a 64-bit label of that key).
    """
    w = vessel_window(order, df)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flagged = with_gaps(df, gap_s, order)
    return (
        flagged.withColumns({
            "fix_seq": F.row_number().over(w).cast("long"),
            "voyage_no": F.sum(F.col("new_voyage").cast("long")).over(upto) - F.lit(1),
            "voyage_start": F.max(F.when(F.col("new_voyage"), F.col("epoch_s"))).over(upto),
        })
        .withColumn("voyage_id", F.xxhash64("mmsi", "voyage_start"))
    )


def summarize_voyages(segmented: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """One row per voyage: number, end, size, duration and fixes with a position.

    Grouping by ``(mmsi, voyage_start)`` reuses the vessel partitioning of
    the segmentation windows, so there is no second shuffle.
    """
    return (
        segmented.groupBy("mmsi", "voyage_start")
        .agg(
            F.min("voyage_no").alias("voyage_no"),
            F.max("epoch_s").alias("voyage_end"),
            F.count(F.lit(1)).alias("n_fixes"),
            F.count(F.when(F.col(lat).isNotNull() & F.col(lon).isNotNull(), 1)).alias("n_with_position"),
        )
        .withColumn("duration_s", F.col("voyage_end") - F.col("voyage_start"))
    )
