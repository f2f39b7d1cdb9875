"""Stay detection over clean tracks: full history and daily jobs.

The history plans chain onto :func:`moorline.plans.cleaning.clean_fixes`
without another shuffle: both detectors group by vessel (plus run or ship
type), which the cleaning windows' partitioning by ``mmsi`` already
satisfies.

Daily jobs read clean days ``D-2`` to ``D``, keep stays that start on
``D-1`` or ``D`` and replace exactly those two ``(pday, threshold)``
partitions. Stays that cross midnight are thus completed the day after,
and a rerun never stores a stay twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorline.functions.geo import haversine_m
from moorline.operators.hot_tracks import block_prefix_sum, renumber, with_halo
from moorline.operators.radius_stays import radius_stays_of_fixes
from moorline.operators.speed_stays import (
    label_slow,
    number_runs,
    number_runs_by_threshold,
    reduce_slow_runs,
    run_changes,
    with_leg_speed,
)
from moorline.plans.cleaning import stored_tracks
from moorline.sources.tables import as_date, replace_partition, scan_days
from moorline.sources.workspace import stored_once

SPEED_STAY_COLUMNS = [
    "mmsi", "ship_class", "latitude_clean", "longitude_clean", "stay_start_time",
    "stay_end_time", "stay_time", "pday", "threshold", "stay_id",
]
RADIUS_STAY_COLUMNS = SPEED_STAY_COLUMNS[:-1]


CLEAN = ("latitude_clean", "longitude_clean")


def _split(fixes: DataFrame, lat: str, lon: str):
    """Fixes with a position, as ``(ordinary, block-split or None)``."""
    if "_block_split" not in fixes.columns:
        if "blk" not in fixes.columns:
            fixes = fixes.withColumn("blk", F.lit(None).cast("int"))
        fixes = fixes.withColumn("_block_split", F.col("blk").isNotNull())
    positioned = fixes.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    hot = positioned.where(F.col("_block_split"))
    # usually folds to an empty relation and answers at once; then the plan
    # drops the block path altogether
    return positioned.where(~F.col("_block_split")), (None if hot.isEmpty() else hot)


def _numbered(hot: DataFrame) -> DataFrame:
    """Block-split fixes numbered in track order, stored because their halo reads them several times."""
    split = renumber(hot.drop("_block_split"), "fix_seq", "_vseq")
    return stored_once(split, "numbered_fixes").withColumn("_block_split", F.lit(True))


def track_legs(fixes: DataFrame, lat: str = CLEAN[0], lon: str = CLEAN[1]) -> DataFrame:
    """Every fix with a position, with the leg from the vessel's previous one:
    ``prev_latitude``, ``prev_longitude``, ``prev_epoch_s``, ``speed_mps``.

    ``fixes`` carry ``fix_seq`` (track order) from segmentation or cleaning.
    Block-split vessels get one halo row before each block, so a block's
    first fix still sees its true predecessor.
    """
    cold, hot = _split(fixes, lat, lon)
    cold_legs = with_leg_speed(cold, lat, lon, [F.col("fix_seq")])
    if hot is None:
        return cold_legs
    numbered = _numbered(hot)
    hot_legs = with_leg_speed(with_halo(numbered, "_vseq", 1, 0), lat, lon, [F.col("_vseq")],
                              ("mmsi", "blk")).where(~F.col("_halo")).drop("_halo", "_vseq")
    return cold_legs.unionByName(hot_legs)


def last_of_each_second(clean: DataFrame) -> DataFrame:
    """Fixes with a clean position, of one vessel's in the same second only the last."""
    cold, hot = _split(clean, *CLEAN)

    def last(df, keys, order):
        after = F.lead("epoch_s").over(Window.partitionBy(*keys).orderBy(order))
        return df.withColumn("_after", after).where(
            F.col("_after").isNull() | (F.col("_after") != F.col("epoch_s"))).drop("_after")

    # Marked after the window, so that taking the parts apart again reads only one of them.
    kept = last(cold, ("mmsi",), "fix_seq").withColumn("_block_split", F.lit(False))
    if hot is None:
        return kept
    blocks = with_halo(_numbered(hot), "_vseq", 0, 1)
    hot_kept = last(blocks, ("mmsi", "blk"), "_vseq").where(~F.col("_halo")).drop("_halo", "_vseq", "_block_split")
    return kept.unionByName(stored_once(hot_kept, "last_fixes").withColumn("_block_split", F.lit(True)))


def steps_within_voyages(clean: DataFrame, keep=()) -> DataFrame:
    """Every fix with a clean position and the next one of its voyage:
    ``next_epoch_s``, ``next_latitude``, ``next_longitude``, NULL at the voyage's last fix.
    ``keep`` names further columns of the fix to return."""
    cold, hot = _split(clean, *CLEAN)

    def with_next(df, keys, order):
        w = Window.partitionBy(*keys).orderBy(order)
        return df.select(
            "mmsi", "voyage_start", "epoch_s", *CLEAN,
            F.lead("epoch_s").over(w).alias("next_epoch_s"),
            F.lead(CLEAN[0]).over(w).alias("next_latitude"),
            F.lead(CLEAN[1]).over(w).alias("next_longitude"), *keep,
            *(["_halo"] if "_halo" in df.columns else []))

    steps = with_next(cold, ("mmsi", "voyage_start"), "fix_seq")
    if hot is None:
        return steps
    blocks = with_halo(_numbered(hot), "_vseq", 0, 1)
    hot_steps = with_next(blocks, ("mmsi", "blk", "voyage_start"), "_vseq")
    return steps.unionByName(hot_steps.where(~F.col("_halo")).drop("_halo"))


def track_runs(fixes: DataFrame, max_speed_mps, lat: str = CLEAN[0],
               lon: str = CLEAN[1]) -> DataFrame:
    """Fixes with a position labelled slow or not (per threshold when
    ``max_speed_mps`` is a list) and numbered in runs (``run_no``, ``run_id``).

    Block-split vessels run per block: two halo rows before each block give
    the first rows their previous leg and label, and run numbers add the
    flips of earlier blocks.
    """
    cold, hot = _split(fixes, lat, lon)
    order = [F.col("fix_seq")]
    cold_legs = with_leg_speed(cold, lat, lon, order)
    if isinstance(max_speed_mps, (list, tuple)):
        cold_runs = number_runs_by_threshold(cold_legs, max_speed_mps, order)
    else:
        cold_runs = number_runs(label_slow(cold_legs, max_speed_mps), order)
    if hot is None:
        return cold_runs
    numbered = _numbered(hot)
    order = [F.col("_vseq")]
    legs = with_leg_speed(with_halo(numbered, "_vseq", 2, 0), lat, lon, order, ("mmsi", "blk"))
    keys = ("mmsi", "blk", "threshold")
    flips = run_changes(label_slow(legs, max_speed_mps), order, keys).where(~F.col("_halo"))
    hot_runs = (
        block_prefix_sum(flips, "_run_change", "_vseq", "run_no", by=("threshold",))
        .withColumn("run_id", F.xxhash64("mmsi", "threshold", "run_no"))
        .drop("_run_change", "_halo", "_vseq")
    )
    return cold_runs.unionByName(hot_runs)


def clean_speed_stays(clean: DataFrame, max_speed_mps, min_duration_s: int,
                      lat: str = CLEAN[0], lon: str = CLEAN[1],
                      with_size: bool = False) -> DataFrame:
    """Speed stays of fixes with ``fix_seq`` (fixes without a position are skipped).

    ``max_speed_mps`` may be a list of thresholds; all are found in one pass.
    ``with_size`` adds ``n_fixes``, the fixes of each stay.
    """
    runs = track_runs(clean, max_speed_mps, lat, lon)
    return reduce_slow_runs(runs, min_duration_s, lat, lon, with_size=with_size).select(
        *SPEED_STAY_COLUMNS, *(["n_fixes"] if with_size else []))


def daily_distance(clean: DataFrame) -> DataFrame:
    """Per vessel and local day: fixes with a clean position, distance sailed
    in metres (legs counted on the day of the fix that ends them) and the
    fastest leg. Legs with no elapsed time and a move have no speed but
    still add their distance."""
    legs = track_legs(clean).withColumn(
        "_dist", haversine_m("prev_latitude", "prev_longitude", "latitude_clean", "longitude_clean"))
    return legs.groupBy("mmsi", "pday").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.coalesce(F.sum("_dist"), F.lit(0.0)).alias("distance_m"),
        F.max("speed_mps").alias("max_speed_mps"),
    )


def clean_speed_stays_sweep(clean: DataFrame, speeds, min_duration_s: int) -> DataFrame:
    """Speed stays at several thresholds in one pass; each keeps its own ``threshold``."""
    return clean_speed_stays(clean, list(speeds), min_duration_s)


def clean_radius_stays(clean: DataFrame, radii, min_duration_s: int, skip_size: int = 1,
                       rule: str = "compat") -> DataFrame:
    """Radius stays of clean fixes for one or more radii, one pass over each track."""
    return radius_stays_of_fixes(clean, radii, min_duration_s, skip_size, rule).select(
        *RADIUS_STAY_COLUMNS
    )


def _clean_window(clean: DataFrame, first, last) -> DataFrame:
    """Clean fixes of a few days, from a stored table or straight from cleaning."""
    scanned = scan_days(clean, first, last)
    return scanned if "_block_split" in clean.columns else stored_tracks(scanned)


def _stay_days(day):
    d = as_date(day)
    return d - dt.timedelta(days=2), d - dt.timedelta(days=1), d


def speed_stays_day(clean: DataFrame, day, max_speed_mps: float, min_duration_s: int) -> DataFrame:
    """Speed stays starting on ``D-1`` or ``D``, found over clean days ``D-2..D``."""
    first, prev, d = _stay_days(day)
    scanned = _clean_window(clean, first, d)
    stays = clean_speed_stays(scanned, max_speed_mps, min_duration_s)
    return stays.where(F.col("pday").between(F.lit(prev), F.lit(d)))


def radius_stays_day(clean: DataFrame, day, radius_m: float, min_duration_s: int,
                     skip_size: int = 1, rule: str = "compat") -> DataFrame:
    """Radius stays starting on ``D-1`` or ``D``, found over clean days ``D-2..D``."""
    first, prev, d = _stay_days(day)
    scanned = _clean_window(clean, first, d)
    stays = clean_radius_stays(scanned, radius_m, min_duration_s, skip_size, rule)
    return stays.where(F.col("pday").between(F.lit(prev), F.lit(d)))


def store_daily_stays(stays: DataFrame, table: str, day, threshold: float,
                      location: str | None = None) -> None:
    """Replace partitions ``(D-1, threshold)`` and ``(D, threshold)``.

    The stays are checkpointed once first, so the two partition writes do
    not recompute them and a lost executor cannot make the two disagree.
    Results stored for other thresholds remain.
    """
    _, prev, d = _stay_days(day)
    from moorline.sources.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(stays.sparkSession)
    fixed = stays.checkpoint(eager=True)
    for part_day in (prev, d):
        replace_partition(fixed, table, {"pday": part_day, "threshold": float(threshold)}, location)
