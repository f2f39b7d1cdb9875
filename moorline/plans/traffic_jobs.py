"""Traffic between and at stopping places, and ship positions by the hour.

A place is a cell of a tenth of a degree in each direction. Jobs have the
form ``job(spark, tables_dir)`` and return a lazy DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moorline.functions.positions import is_valid_position
from moorline.operators.voyages import DAY_S, summarize_voyages
from moorline.plans import track_jobs
from moorline.plans.cleaning import clean_fixes
from moorline.plans.stays import clean_speed_stays, steps_within_voyages
from moorline.sources.tables import read_table

HOUR_S = 3600
CELLS_PER_DEGREE = 10
VOYAGE_GAPS_S = (DAY_S // 2, DAY_S, 2 * DAY_S)


def _cell(degrees: str):
    return F.floor(F.col(degrees) * F.lit(CELLS_PER_DEGREE)).cast("int")


PLACES = ["from_lat_cell", "from_lon_cell", "to_lat_cell", "to_lon_cell"]


def trips(stays: DataFrame) -> DataFrame:
    """One row per trip: two consecutive stays of one vessel in different places.

    ``departed`` is the earlier stay's end and ``arrived`` the later one's start, which may come first where
    stays overlap. ``trip_no`` numbers a vessel's trips, with gaps. Stays of one vessel and type code never
    overlap and each lasts longer than the minimum, so even an id shared by many ships has few of them.
    """
    w = Window.partitionBy("mmsi").orderBy(
        "stay_start_time", "stay_end_time", "latitude_clean", "longitude_clean")
    steps = stays.select(
        "mmsi",
        F.lag(_cell("latitude_clean")).over(w).alias("from_lat_cell"),
        F.lag(_cell("longitude_clean")).over(w).alias("from_lon_cell"),
        _cell("latitude_clean").alias("to_lat_cell"),
        _cell("longitude_clean").alias("to_lon_cell"),
        F.lag("stay_end_time").over(w).alias("departed"),
        F.col("stay_start_time").alias("arrived"),
        F.row_number().over(w).alias("trip_no"),
    )
    return steps.where((F.col("from_lat_cell") != F.col("to_lat_cell")) | (
        F.col("from_lon_cell") != F.col("to_lon_cell")))


def trips_between_stops(stays: DataFrame) -> DataFrame:
    """Per pair of places, direction counting: trips, vessels and the median travel time."""
    return trips(stays).groupBy(*PLACES).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.countDistinct("mmsi").alias("n_vessels"),
        F.median(F.col("arrived") - F.col("departed")).alias("median_travel_s"),
    )


def trips_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between the places of all radius stays."""
    return trips_between_stops(track_jobs.radius_stays_history(spark, tables_dir))


def positions_at_hours(clean: DataFrame) -> DataFrame:
    """One position per vessel and full hour within each voyage.

    Between two fixes the position moves in a straight line in degrees, the
    shorter way round the globe; ``gap_s`` is the time between them (0 where
    a fix has exactly the hour). Each fix yields the hours from its own time
    to just before the next fix, so the last of several fixes in one second
    counts.
    """
    steps = steps_within_voyages(clean)
    t, end = F.col("epoch_s"), F.col("next_epoch_s")
    first = F.ceil(t / F.lit(HOUR_S)) * F.lit(HOUR_S)
    last = F.coalesce(end - F.lit(1), t)
    hours = steps.where(first <= last).withColumn(
        "_hour", F.explode(F.sequence(first, last, F.lit(HOUR_S).cast("long"))))
    on_time = F.col("_hour") == t
    done = F.when(on_time, F.lit(0.0)).otherwise((F.col("_hour") - t) / (end - t))

    east = F.col("next_longitude") - F.col("longitude_clean")
    east = F.when(east > 180, east - 360).when(east < -180, east + 360).otherwise(east)
    north = F.col("next_latitude") - F.col("latitude_clean")
    lat = F.col("latitude_clean") + F.coalesce(north * done, F.lit(0.0))
    lon = F.col("longitude_clean") + F.coalesce(east * done, F.lit(0.0))
    lon = F.when(lon > 180, lon - 360).when(lon < -180, lon + 360).otherwise(lon)
    return hours.select(
        "mmsi", "voyage_start", F.col("_hour").alias("epoch_s"),
        lat.alias("latitude"), lon.alias("longitude"),
        F.when(on_time, F.lit(0)).otherwise(end - t).cast("long").alias("gap_s"),
    )


def hourly_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every ship was at each full hour, from its clean track."""
    return positions_at_hours(track_jobs.clean_history(spark, tables_dir))


def berth_occupancy(stays: DataFrame) -> DataFrame:
    """Per radius, place and hour: vessels lying there, and those that arrived in it.

    Copies and overlapping stays of one vessel count once. Stays without a
    valid position are left out.
    """
    first = F.floor(F.col("stay_start_time") / HOUR_S) * F.lit(HOUR_S)
    last = F.floor(F.col("stay_end_time") / HOUR_S) * F.lit(HOUR_S)
    place = ["threshold", "lat_cell", "lon_cell", "hour_start"]
    hours = (
        stays.where(is_valid_position("latitude_clean", "longitude_clean") & (first <= last))
        .select("threshold", _cell("latitude_clean").alias("lat_cell"),
                _cell("longitude_clean").alias("lon_cell"), "mmsi", "stay_start_time",
                F.explode(F.sequence(first, last, F.lit(HOUR_S).cast("long"))).alias("hour_start"))
    )
    vessels = hours.groupBy(*place, "mmsi").agg(
        F.max(F.col("stay_start_time") >= F.col("hour_start")).alias("arrived"))
    return vessels.groupBy(*place).agg(
        F.count(F.lit(1)).alias("n_vessels"), F.count_if("arrived").alias("n_arrived"))


def hourly_berth_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupancy of every stopping place by the hour, from the stored stays."""
    return berth_occupancy(read_table(spark, tables_dir, "stay_points"))


def _voyages_and_stays(fixes: DataFrame, gap_s: int) -> DataFrame:
    clean = clean_fixes(fixes, track_jobs.MAX_BIAS_M, gap_s)
    none = F.lit(None)
    voyages = summarize_voyages(clean).select(
        F.lit("voyage").alias("kind"), "mmsi", none.cast("int").alias("ship_class"),
        F.col("voyage_start").alias("start_time"), F.col("voyage_end").alias("end_time"),
        "duration_s", "n_fixes", none.cast("double").alias("latitude_clean"),
        none.cast("double").alias("longitude_clean"))
    stays = clean_speed_stays(
        clean, track_jobs.MAX_SPEED_MPS, track_jobs.MIN_DURATION_S, with_size=True
    ).select(
        F.lit("stay").alias("kind"), "mmsi", "ship_class",
        F.col("stay_start_time").alias("start_time"), F.col("stay_end_time").alias("end_time"),
        F.col("stay_time").alias("duration_s"), "n_fixes", "latitude_clean", "longitude_clean")
    return voyages.unionByName(stays).select(F.lit(gap_s).cast("long").alias("gap_s"), "*")


def voyage_gap_sensitivity(spark: SparkSession, tables_dir: str,
                           gaps_s=VOYAGE_GAPS_S) -> DataFrame:
    """Voyages and speed stays for several silence limits, to choose the limit.

    The fixes are shuffled by vessel once; every limit's plan reuses that exchange.
    """
    fixes = track_jobs.fixes(spark, tables_dir)
    return reduce(DataFrame.unionByName, [_voyages_and_stays(fixes, gap) for gap in gaps_s])
