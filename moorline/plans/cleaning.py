"""Cleaning vessel tracks: voyages, mean and median smoothing, repair.

``clean_fixes`` is one plan: a single shuffle by vessel feeds the
segmentation windows, the five mean and five median passes (keyed by
vessel and voyage, so they reuse the vessel partitioning), the bias and
the repair. ``clean_day`` is the daily job over one day of look-back.

Vessels with more than ``block_rows`` fixes take a second path that cuts
their tracks into time blocks (:mod:`moorline.operators.hot_tracks`), so
that one vessel id shared by many ships never lands in a single task. Both
paths give identical rows; the result's ``blk`` column is NULL for fixes
of ordinary vessels. Whether any vessel is that long is decided at run
time from a small table of hot vessels; without one, the plan is the
single-shuffle plan above.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorline.functions.positions import with_valid_positions
from moorline.functions.timecols import local_day
from moorline.operators.hot_tracks import BLOCK_ROWS, renumber, segment_blocks, split_hot, with_halo
from moorline.operators.smoothing import (
    HALF_WIDTH,
    PASSES,
    VOYAGE_KEYS,
    repair_outliers,
    smooth,
    with_bias,
)
from moorline.operators.voyages import DAY_S, default_order, segment_voyages
from moorline.sources.tables import as_date, keep_day, replace_day, scan_lookback
from moorline.sources.workspace import ensure_checkpoint_dir, stored_once

CLEAN_COLUMNS = [
    "mmsi", "epoch_s", "sys_timestamp", "srcid", "latitude", "longitude", "voyage_no",
    "voyage_start", "latitude_clean", "longitude_clean", "pday",
]
#: What the clean table stores: also the type code and track order that stay detectors need.
STORED_COLUMNS = [*CLEAN_COLUMNS[:-1], "ship_type", "fix_seq", "pday"]


def prepare_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes with a vessel id, and ``pday``.

    Positions are validated after segmentation, so that the track order
    compares the report fields as they were received.
    """
    out = fixes.where(F.col("mmsi").isNotNull())
    if "pday" not in out.columns:
        out = out.withColumn("pday", local_day("epoch_s"))
    return out


def _fixed(df: DataFrame) -> DataFrame:
    """Write the block-split part to the checkpoint folder and read it back.

    The block path reuses its input several times (per-block tables, halo,
    union); without a cut, those reuses multiply through the plan. Only the
    rows of very long tracks pass here. They are stored by column, because
    most later steps read only a few of the report fields.
    """
    return stored_once(df, "split_tracks")


def _by_vessel(df: DataFrame) -> DataFrame:
    """``df`` shuffled by vessel into as many partitions as the session sets.

    Smoothing takes far longer than its few bytes suggest. Partitions merged by size
    would leave a handful of long tasks, and most cores waiting for the last of them.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "mmsi")


def segmented_parts(fixes: DataFrame, gap_s: int = DAY_S, block_rows: int = BLOCK_ROWS):
    """``(cold, hot)`` segmented fixes with positions validated; ``hot`` has ``blk``."""
    cold, hot = split_hot(prepare_fixes(fixes), block_rows)
    cold_seg = with_valid_positions(segment_voyages(_by_vessel(cold), gap_s))
    if hot is None:
        return cold_seg, None
    return cold_seg, with_valid_positions(segment_blocks(hot, default_order(hot), gap_s))


def segmented_fixes(fixes: DataFrame, gap_s: int = DAY_S, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Segmented fixes of every vessel, hot or not, with ``blk``."""
    cold, hot = segmented_parts(fixes, gap_s, block_rows)
    if hot is None:
        return _mark(cold, False)
    return _mark(cold, False).unionByName(_mark(hot, True))


def _mark(df: DataFrame, split: bool) -> DataFrame:
    """Tag a part with the literal ``_block_split``.

    A later filter on the literal is folded by the optimizer, so a consumer
    that takes one part apart again reads only that part's plan.
    """
    if not split:
        df = df.withColumn("blk", F.lit(None).cast("int"))
    return df.withColumn("_block_split", F.lit(split))


def voyage_windows(parts, apply, reach: int) -> DataFrame:
    """Apply per-voyage windows to both parts and union them.

    ``apply(df, keys)`` adds window columns partitioned by ``keys``. Block-
    split voyages get a halo of ``reach`` rows on each side first, enough
    for every frame of their own rows, and the halo is dropped afterwards.
    """
    cold, hot = parts
    cold_out = apply(cold, VOYAGE_KEYS)
    if hot is None:
        return _mark(cold_out, False)
    hot_keys = ("mmsi", "blk", "voyage_start")
    hot_out = apply(with_halo(hot, "fix_seq", reach, reach), hot_keys)
    hot_out = _fixed(hot_out.where(~F.col("_halo")).drop("_halo"))
    return _mark(cold_out, False).unionByName(_mark(hot_out, True))


def stored_tracks(clean: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows of a stored clean table, ready for the stay detectors.

    ``fix_seq`` restarts with every load, so fixes are numbered anew by event time and
    then ``fix_seq``, an order that holds across days. Very long tracks are split again.
    """
    cold, hot = split_hot(clean.withColumn("fix_seq", F.struct("epoch_s", "fix_seq")), block_rows)
    order = Window.partitionBy("mmsi").orderBy("fix_seq")
    cold = cold.withColumn("fix_seq", F.row_number().over(order).cast("long"))
    if hot is None:
        return _mark(cold, False)
    hot = renumber(hot, "fix_seq", "_order").withColumn("fix_seq", F.col("_order")).drop("_order")
    return _mark(cold, False).unionByName(_mark(_fixed(hot), True))


def numbered_tracks(fixes: DataFrame, order, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Fixes of ``(mmsi, ship_type)`` tracks with ``fix_seq`` in the given order.

    ``order`` begins with the event time. Vessels with more than
    ``block_rows`` fixes are split, and each of their blocks is numbered alone.
    """
    def numbered(df, *block):
        w = Window.partitionBy("mmsi", "ship_type", *block).orderBy(*order)
        return df.withColumn("fix_seq", F.row_number().over(w).cast("long"))

    cold, hot = split_hot(fixes, block_rows)
    if hot is None:
        return _mark(numbered(cold), False)
    return _mark(numbered(cold), False).unionByName(_mark(_fixed(numbered(hot, "blk")), True))


def smoothed_fixes(fixes: DataFrame, gap_s: int = DAY_S, half_width: int = HALF_WIDTH,
                   passes: int = PASSES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Segmented fixes with ``lat_mean``/``lon_mean``, ``lat_median``/``lon_median``
    and ``bias_m``; all report fields are kept."""
    parts = segmented_parts(fixes, gap_s, block_rows)
    return with_bias(voyage_windows(
        parts, lambda df, keys: smooth(df, half_width, passes, keys), half_width * passes))


def clean_fixes(fixes: DataFrame, max_bias_m: float, gap_s: int = DAY_S,
                half_width: int = HALF_WIDTH, passes: int = PASSES,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every fix with ``latitude_clean``/``longitude_clean`` and ``repaired``.

    One row per fix with a vessel id; nothing is dropped. The result keeps
    ``fix_seq`` and ``ship_type`` so stay detectors can follow the track
    without sorting the report fields again.
    """
    return repair_outliers(smoothed_fixes(fixes, gap_s, half_width, passes, block_rows), max_bias_m)


def voyage_carry(previous_day: DataFrame) -> DataFrame:
    """Per vessel, the voyage start of its last stored fix of the previous day."""
    return previous_day.groupBy("mmsi").agg(
        F.max_by("voyage_start", F.struct("epoch_s", "voyage_no")).alias("_carried_start")
    )


def clean_day(fixes: DataFrame, day, max_bias_m: float, previous: DataFrame | None = None,
              gap_s: int = DAY_S) -> DataFrame:
    """Clean fixes of load day ``D`` computed over days ``D-1`` and ``D`` only.

    Windows see the day before as context and nothing earlier. A voyage that
    was already under way at the start of the scan takes its ``voyage_start``
    from ``previous`` (the stored clean rows of ``D-1``) when given, else it
    starts at its first fix in the scan. The carried starts are
    checkpointed first, because the caller usually overwrites the table
    they were read from.
    """
    d = as_date(day)
    scanned = scan_lookback(fixes, d, 1)
    cleaned = clean_fixes(scanned, max_bias_m, gap_s)
    if previous is not None:
        ensure_checkpoint_dir(fixes.sparkSession)
        carry = voyage_carry(previous).checkpoint(eager=True)
        # rows of day D in the scan's first voyage, where that began the day before
        under_way = (F.col("voyage_no") == 0) & (local_day("voyage_start") < F.lit(d))
        carried = F.least("_carried_start", "voyage_start")
        cleaned = (
            keep_day(cleaned, d).join(carry, "mmsi", "left")
            .withColumn("voyage_start", F.when(under_way, carried).otherwise(F.col("voyage_start")))
            .drop("_carried_start")
        )
    return keep_day(cleaned, d)


def run_clean_day(fixes: DataFrame, clean_table: str, day, max_bias_m: float,
                  location: str | None = None) -> DataFrame:
    """Daily cleaning job: compute day ``D`` and replace that partition.

    Reads the stored ``D-1`` partition (if any) for voyage starts, then
    overwrites partition ``D`` only. Returns the stored rows of ``D``.
    """
    spark = fixes.sparkSession
    d = as_date(day)
    previous = None
    if spark.catalog.tableExists(clean_table):
        prev = spark.table(clean_table).where(F.col("pday") == F.lit(d - dt.timedelta(days=1)))
        previous = prev
    rows = clean_day(fixes, d, max_bias_m, previous).select(*STORED_COLUMNS)
    replace_day(rows, clean_table, d, location)
    return spark.table(clean_table).where(F.col("pday") == F.lit(d))
