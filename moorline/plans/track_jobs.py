"""Jobs over the typed fix table: cleaning, voyages, stays and track reports.

Every job takes a session and the folder that holds the tables (each
stored as ``<name>.parquet``) and returns a lazy DataFrame. Jobs that
write (daily jobs, sweeps) write to fresh tables under the session's
checkpoint folder and return what they stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.functions.positions import with_valid_positions
from moorline.functions.ship import with_ship_class
from moorline.functions.timecols import local_day
from moorline.operators import smoothing, speed_stays as speed, voyages
from moorline.operators.radius_stays import pack_tracks, radius_stays_of_fixes
from moorline.operators.shared_ids import split_shared_ids
from moorline.operators.simplify import simplify_tracks
from moorline.plans.cleaning import (
    CLEAN_COLUMNS,
    STORED_COLUMNS,
    clean_fixes,
    numbered_tracks,
    run_clean_day,
    segmented_fixes,
    segmented_parts,
    voyage_windows,
)
from moorline.plans.stays import (
    RADIUS_STAY_COLUMNS,
    SPEED_STAY_COLUMNS,
    clean_radius_stays,
    clean_speed_stays,
    clean_speed_stays_sweep,
    daily_distance,
    track_legs,
    track_runs,
    radius_stays_day,
    speed_stays_day,
    store_daily_stays,
)
from moorline.sources.tables import append_fixes, keep_day, read_table, scan_lookback
from moorline.sources.workspace import scratch_location, scratch_table_name

# Parameters of the standard runs.
MAX_BIAS_M = 20000.0
REPAIR_DEMO_MAX_BIAS_M = 5000.0
MAX_SPEED_MPS = 5.0
SPEED_THRESHOLDS = (0.0, 5.0, 10.0)
MIN_DURATION_S = 1800
RADIUS_M = 50.0
RADII_M = (10.0, 20.0, 50.0)
SKIP_SIZE = 1
LOAD_DAY = dt.date(2024, 3, 10)
IMPLAUSIBLE_SPEED_MPS = 30.0

ID_COLUMNS = ["mmsi", "epoch_s", "sys_timestamp", "srcid"]


def fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ais_fixes")


def clean_history(spark: SparkSession, tables_dir: str, max_bias_m: float = MAX_BIAS_M) -> DataFrame:
    return clean_fixes(fixes(spark, tables_dir), max_bias_m)


# --- per-fix columns -------------------------------------------------------

def fixes_with_local_day(spark, tables_dir):
    """Each fix's local (UTC+8) day, independent of the session time zone."""
    return fixes(spark, tables_dir).select(
        "mmsi", "epoch_s", "sys_timestamp", "srcid", local_day("epoch_s").alias("pday")
    )


def track_columns(spark, tables_dir):
    """Vessel, type, time, valid position (else NULL, both together) and day."""
    return voyages.select_track(fixes(spark, tables_dir))


def fixes_of_load_day(spark, tables_dir, day=LOAD_DAY):
    """Rows of day D only, after look-back context."""
    scanned = scan_lookback(fixes(spark, tables_dir), day, 1)
    return keep_day(scanned, day).select(*ID_COLUMNS, "latitude", "longitude", "pday")


def fixes_in_lookback(spark, tables_dir, day=LOAD_DAY):
    """Fixes of day D and the day before, all report fields plus ``pday``."""
    return scan_lookback(fixes(spark, tables_dir), day, 1)


def _classes_of_types(spark, tables_dir, fold):
    counts = fixes(spark, tables_dir).groupBy("ship_type").agg(F.count(F.lit(1)).alias("n_fixes"))
    return with_ship_class(counts, fold).select("ship_type", "ship_class", "n_fixes")


def ship_classes_folded(spark, tables_dir):
    """Ship class of every type code present, three-digit codes folded."""
    return _classes_of_types(spark, tables_dir, True)


def ship_classes_unfolded(spark, tables_dir):
    """Ship class of every type code present, without folding."""
    return _classes_of_types(spark, tables_dir, False)


# --- voyages and smoothing ---------------------------------------------------

def fixes_with_gaps(spark, tables_dir):
    return segmented_fixes(fixes(spark, tables_dir)).select(*ID_COLUMNS, "gap_s", "new_voyage")


def voyages_of_fixes(spark, tables_dir):
    return segmented_fixes(fixes(spark, tables_dir)).select(
        *ID_COLUMNS, "voyage_no", "voyage_start", "voyage_id")


def voyage_table(spark, tables_dir):
    """One row per voyage with its end, size and duration."""
    return voyages.summarize_voyages(segmented_fixes(fixes(spark, tables_dir))).select(
        "mmsi", "voyage_start", "voyage_no", "voyage_end", "n_fixes", "duration_s", "n_with_position"
    )


def _smoothed(spark, tables_dir, operator, passes):
    parts = segmented_parts(fixes(spark, tables_dir))
    return voyage_windows(parts, lambda df, keys: operator(df, keys=keys),
                          smoothing.HALF_WIDTH * passes)


def one_mean_pass(spark, tables_dir):
    out = _smoothed(spark, tables_dir, smoothing.rolling_mean, 1)
    return out.select(*ID_COLUMNS, "latitude", "longitude", "lat_mean", "lon_mean")


def five_mean_passes(spark, tables_dir):
    out = _smoothed(spark, tables_dir, smoothing.smooth_mean, smoothing.PASSES)
    return out.select(*ID_COLUMNS, "latitude", "longitude", "lat_mean", "lon_mean")


def one_median_pass(spark, tables_dir):
    out = _smoothed(spark, tables_dir, smoothing.rolling_median, 1)
    return out.select(*ID_COLUMNS, "latitude", "longitude", "lat_median", "lon_median")


def five_median_passes(spark, tables_dir):
    out = _smoothed(spark, tables_dir, smoothing.smooth_median, smoothing.PASSES)
    return out.select(*ID_COLUMNS, "latitude", "longitude", "lat_median", "lon_median")


def fixes_with_bias(spark, tables_dir):
    out = smoothing.with_bias(_smoothed(spark, tables_dir, smoothing.smooth_mean, smoothing.PASSES))
    return out.select(*ID_COLUMNS, "latitude", "longitude", "lat_mean", "lon_mean", "bias_m")


def repaired_fixes(spark, tables_dir, max_bias_m=REPAIR_DEMO_MAX_BIAS_M):
    out = clean_history(spark, tables_dir, max_bias_m)
    return out.select(*ID_COLUMNS, "latitude", "longitude", "latitude_clean", "longitude_clean",
                      "repaired")


def clean_fixes_history(spark, tables_dir):
    """Full-history cleaning: voyages, five mean and median passes, repair."""
    return clean_history(spark, tables_dir).select(*CLEAN_COLUMNS)


def clean_fixes_for_day(spark, tables_dir, day=LOAD_DAY):
    """Daily cleaning of day D into a fresh clean table; returns the stored day."""
    name = scratch_table_name("clean_fixes")
    location = scratch_location(spark, name)
    return run_clean_day(fixes(spark, tables_dir), name, day, MAX_BIAS_M, location).select(
        *CLEAN_COLUMNS)


def stored_history(spark, tables_dir):
    """The full-history clean table, written once by day."""
    name = scratch_table_name("clean_fixes")
    clean = clean_history(spark, tables_dir).select(*STORED_COLUMNS)
    append_fixes(clean, name, scratch_location(spark, name))
    return spark.table(name)


def repairs_by_day(spark, tables_dir):
    """Per local day: fixes cleaned, repaired, with an invalid raw position, without a clean one."""
    clean = clean_history(spark, tables_dir)
    return clean.groupBy("pday").agg(
        F.count(F.lit(1)).alias("n_fixes"),
        F.count(F.when(F.col("repaired"), 1)).alias("n_repaired"),
        F.count(F.when(F.col("latitude").isNull(), 1)).alias("n_invalid_raw"),
        F.count(F.when(F.col("latitude_clean").isNull() | F.col("longitude_clean").isNull(), 1))
        .alias("n_no_position"),
    )


# --- speed -----------------------------------------------------------------

def _tracks(spark, tables_dir):
    """Fixes with a vessel id, numbered in track order, positions validated."""
    return segmented_fixes(fixes(spark, tables_dir))


def legs_with_speed(spark, tables_dir):
    out = track_legs(_tracks(spark, tables_dir), "latitude", "longitude")
    return out.select(*ID_COLUMNS, "latitude", "longitude", "prev_latitude", "prev_longitude",
                      "prev_epoch_s", "speed_mps")


def slow_labels(spark, tables_dir, max_speed_mps=MAX_SPEED_MPS):
    legs = track_legs(_tracks(spark, tables_dir), "latitude", "longitude")
    return speed.label_slow(legs, max_speed_mps).select(
        *ID_COLUMNS, "speed_mps", "is_slow", "threshold")


def slow_runs(spark, tables_dir, max_speed_mps=MAX_SPEED_MPS):
    out = track_runs(_tracks(spark, tables_dir), max_speed_mps, "latitude", "longitude")
    return out.select(*ID_COLUMNS, "is_slow", "run_no", "run_id")


def raw_speed_stays(spark, tables_dir):
    """Speed stays of positions as reported (no cleaning)."""
    return clean_speed_stays(_tracks(spark, tables_dir), MAX_SPEED_MPS, MIN_DURATION_S,
                             "latitude", "longitude").select(*SPEED_STAY_COLUMNS[:-1])


def speed_stays_history(spark, tables_dir):
    return clean_speed_stays(clean_history(spark, tables_dir), MAX_SPEED_MPS, MIN_DURATION_S)


def speed_stays_by_threshold(spark, tables_dir):
    """Speed stays at 0, 5 and 10 m/s, stored by threshold and read back."""
    stays = clean_speed_stays_sweep(clean_history(spark, tables_dir), SPEED_THRESHOLDS,
                                    MIN_DURATION_S)
    return _store_by_threshold(spark, stays, "speed_stays")


def speed_stays_for_day(spark, tables_dir, day=LOAD_DAY):
    """Daily speed-stay job for day D into a fresh stay table; returns the stored rows."""
    stays = speed_stays_day(stored_history(spark, tables_dir), day, MAX_SPEED_MPS, MIN_DURATION_S)
    name = scratch_table_name("speed_stays")
    store_daily_stays(stays, name, day, MAX_SPEED_MPS, scratch_location(spark, name))
    return spark.table(name).select(*SPEED_STAY_COLUMNS)


def distance_by_day(spark, tables_dir):
    """Distance each vessel sailed per local day over cleaned positions."""
    return daily_distance(clean_history(spark, tables_dir)).select(
        "mmsi", "pday", "n_fixes", "distance_m", "max_speed_mps")


def implausible_legs(spark, tables_dir, limit_mps=IMPLAUSIBLE_SPEED_MPS):
    """Vessel ids whose consecutive valid reports imply impossible speeds."""
    legs = track_legs(_tracks(spark, tables_dir), "latitude", "longitude")
    bad = F.col("speed_mps").isNull() | (F.col("speed_mps") > F.lit(limit_mps))
    return (
        legs.groupBy("mmsi")
        .agg(
            F.count(F.lit(1)).alias("n_fixes"),
            F.count(F.when(bad, 1)).alias("n_implausible"),
            F.max("speed_mps").alias("max_speed_mps"),
        )
        .where(F.col("n_implausible") > 0)
        .withColumn("share", F.col("n_implausible") / F.col("n_fixes"))
        .select("mmsi", "n_fixes", "n_implausible", "share", "max_speed_mps")
    )


def ships_of_shared_ids(spark, tables_dir):
    """Every valid fix with the track of the ship that sent it, so that stays can
    be found per ship where several use one vessel id."""
    valid = with_valid_positions(fixes(spark, tables_dir)).where(F.col("latitude").isNotNull())
    return split_shared_ids(valid.select("mmsi", "ship_type", "epoch_s", "latitude", "longitude"))


# --- radius ----------------------------------------------------------------

def packed_fix_tracks(spark, tables_dir):
    """One time-ordered list of valid fixes per (mmsi, ship_type)."""
    valid = with_valid_positions(fixes(spark, tables_dir).where(F.col("mmsi").isNotNull()))
    return pack_tracks(valid.where(F.col("latitude").isNotNull()))


def radius_stays_history(spark, tables_dir):
    return clean_radius_stays(clean_history(spark, tables_dir), RADIUS_M, MIN_DURATION_S, SKIP_SIZE)


def radius_stays_by_threshold(spark, tables_dir):
    """Radius stays at 10, 20 and 50 m from one scan per track, stored by radius."""
    stays = clean_radius_stays(clean_history(spark, tables_dir), list(RADII_M), MIN_DURATION_S,
                               SKIP_SIZE)
    return _store_by_threshold(spark, stays, "radius_stays")


def radius_stays_for_day(spark, tables_dir, day=LOAD_DAY):
    """Daily radius-stay job for day D into a fresh stay table; returns the stored rows."""
    stays = radius_stays_day(stored_history(spark, tables_dir), day, RADIUS_M, MIN_DURATION_S,
                             SKIP_SIZE)
    name = scratch_table_name("radius_stays")
    store_daily_stays(stays, name, day, RADIUS_M, scratch_location(spark, name))
    return spark.table(name).select(*RADIUS_STAY_COLUMNS)


def share_of_a_task(fixes: DataFrame) -> int:
    """How many fixes each task would hold if all were spread evenly.

    A vessel with more is worth splitting, and there can be no more such
    vessels or blocks than a small multiple of the number of tasks.
    """
    return max(1, fixes.count() // fixes.sparkSession.sparkContext.defaultParallelism)


def harbour_radius_stays(spark, tables_dir):
    """Radius stays of a harbour's craft, one of which holds a large share of all fixes.

    Tracks longer than a task's share are cut at long jumps and shared out.
    """
    valid = with_valid_positions(read_table(spark, tables_dir, "harbour_fixes")).where(
        F.col("latitude").isNotNull())
    tracks = numbered_tracks(valid, ("epoch_s", "latitude", "longitude"), share_of_a_task(valid))
    stays = radius_stays_of_fixes(tracks, RADIUS_M, MIN_DURATION_S, SKIP_SIZE, lat="latitude",
                                  lon="longitude")
    return stays.select("mmsi", "ship_type", *RADIUS_STAY_COLUMNS[1:])


def midnight_crossings(spark, tables_dir):
    """Per local start day: radius stays, those ending on a later day, the longest."""
    stays = radius_stays_history(spark, tables_dir)
    return stays.groupBy("pday").agg(
        F.count(F.lit(1)).alias("n_stays"),
        F.count(F.when(local_day("stay_end_time") > F.col("pday"), 1)).alias("n_crossing"),
        F.max("stay_time").alias("max_stay_time"),
    )


def _store_by_threshold(spark, stays, name):
    table = scratch_table_name(name)
    (stays.write.format("parquet").partitionBy("threshold")
     .option("path", scratch_location(spark, table)).saveAsTable(table))
    return spark.table(table).select(*stays.columns)


def simplified_tracks(spark, tables_dir, limit_m=50.0):
    """The fixes of every clean track from which all others can be restored within ``limit_m`` metres."""
    clean = clean_history(spark, tables_dir).where("latitude_clean IS NOT NULL AND longitude_clean IS NOT NULL")
    track = clean.select("mmsi", "voyage_start", "fix_seq", "epoch_s", F.col("latitude_clean").alias("lat"),
                         F.col("longitude_clean").alias("lon"))
    return simplify_tracks(track, limit_m).select(
        "mmsi", "voyage_start", "epoch_s", F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), "n_left_out")
