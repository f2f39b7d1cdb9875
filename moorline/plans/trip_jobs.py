"""What happened on each trip between stopping places, and the routes that ships usually take.

Jobs have the form ``job(spark, tables_dir)`` and return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.functions.geo import haversine_m
from moorline.functions.schema import AIS_COLUMNS
from moorline.operators.asof import last_before, running_totals
from moorline.plans import track_jobs
from moorline.plans.lookback_jobs import with_declarations
from moorline.plans.stays import CLEAN, clean_radius_stays, track_legs
from moorline.plans.traffic_jobs import CELLS_PER_DEGREE, PLACES, trips
from moorline.sources.workspace import ensure_checkpoint_dir

TRIP = ["mmsi", "trip_no"]
STRETCH_S = 6 * 3600
ROUTE_STEPS = 10


def trips_and_legs(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The trips between radius stays, and all legs of the clean tracks.

    Clean positions are stored first, because both read them.
    """
    ensure_checkpoint_dir(clean.sparkSession)
    tracks = clean.select("mmsi", "ship_type", "epoch_s", "fix_seq", "pday", *CLEAN, "blk", "_block_split").checkpoint()
    stays = clean_radius_stays(tracks, track_jobs.RADIUS_M, track_jobs.MIN_DURATION_S, track_jobs.SKIP_SIZE)
    legs = track_legs(tracks).select(
        "mmsi", "fix_seq", "epoch_s", *CLEAN, "prev_epoch_s", "prev_latitude", "prev_longitude",
        haversine_m("prev_latitude", "prev_longitude", *CLEAN).alias("leg_m"))
    return trips(stays).checkpoint(), legs


def fixes_of_trips(made: DataFrame, legs: DataFrame, stretch_s: int = STRETCH_S) -> DataFrame:
    """The fixes from departure to arrival of every trip, each with the leg that leads to it.

    The first fix's leg lies before the trip, so its length and start are NULL. Fixes and trips meet by
    vessel and stretch of time, so a vessel with many fixes is shared out.
    """
    def stretch(time: str) -> Column:
        return F.floor(F.col(time) / F.lit(stretch_s))

    spans = made.where("departed <= arrived").select(
        *TRIP, "departed", "arrived", F.explode(F.sequence(stretch("departed"), stretch("arrived"))).alias("stretch"))
    found = legs.withColumn("stretch", stretch("epoch_s")).join(spans, ["mmsi", "stretch"]).where(
        F.col("epoch_s").between(F.col("departed"), F.col("arrived")))
    before = ["prev_epoch_s", "prev_latitude", "prev_longitude", "leg_m"]
    inside = F.col("prev_epoch_s") >= F.col("departed")
    return found.withColumns({c: F.when(inside, F.col(c)) for c in before}).drop("stretch", "departed", "arrived")


def draughts(reports: DataFrame) -> DataFrame:
    """Per vessel and second, the last draught reported, with its time. 0 and NaN mean that none was given."""
    given = reports.where("mmsi IS NOT NULL AND draught > 0 AND NOT isnan(draught)")
    place = F.struct(*[c for c in AIS_COLUMNS if c != "epoch_s"])
    return given.groupBy("mmsi", F.col("epoch_s").alias("at")).agg(F.max_by("draught", place).alias("draught")).select(
        "mmsi", "at", F.struct("draught", F.col("at").alias("time")).alias("last_draught"))


def ledger(made: DataFrame, legs: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per trip with its length, longest silence, last draught and declared destination.

    A trip whose arrival precedes its departure has no fixes, a length of 0 and no draught.
    """
    paths = fixes_of_trips(made, legs).groupBy(*TRIP).agg(
        F.count(F.lit(1)).alias("n_fixes"), F.sum("leg_m").alias("distance_m"),
        F.max(F.col("epoch_s") - F.col("prev_epoch_s")).alias("longest_silence_s"))
    # The destination counts from before the later stay, the draught up to its first second.
    known = with_declarations(made.withColumnRenamed("arrived", "stay_start_time"), reports).withColumn(
        "until", F.col("stay_start_time") + 1)
    known = last_before(known, "until", draughts(reports), ["last_draught"])
    return known.join(paths, TRIP, "left").select(
        "mmsi", *PLACES, "departed", F.col("stay_start_time").alias("arrived"),
        F.coalesce("n_fixes", F.lit(0)).cast("long").alias("n_fixes"),
        F.coalesce("distance_m", F.lit(0.0)).alias("distance_m"), "longest_silence_s",
        F.when(F.col("last_draught.time") >= F.col("departed"), F.col("last_draught.draught")).alias("draught"), "destid")


def trip_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All trips between stopping places, each with what is known about it."""
    made, legs = trips_and_legs(track_jobs.clean_history(spark, tables_dir))
    return ledger(made, legs, track_jobs.fixes(spark, tables_dir))


def _wrapped(degrees: Column) -> Column:
    """An angle between -180 (included) and 180 degrees."""
    return F.pmod(degrees + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def positions_along(made: DataFrame, legs: DataFrame, steps: int = ROUTE_STEPS) -> DataFrame:
    """Each trip's positions after equal shares of its length, from ``step`` 0 to ``steps``.

    Trips without any length have none. The ship moves along straight lines in degrees between fixes.
    """
    path = fixes_of_trips(made, running_totals(legs, "epoch_s", "fix_seq", {"sailed_m": "leg_m"}))
    ends = path.groupBy(*TRIP).agg(F.min("sailed_m").alias("start_m"), F.max("sailed_m").alias("end_m"),
                                   F.sum("leg_m").alias("length_m")).where("length_m > 0 AND end_m > start_m")
    leg = F.coalesce("leg_m", F.lit(0.0))
    share = (F.col("end_m") - F.col("start_m")) / F.lit(steps)
    path = path.join(ends, TRIP).withColumns({"share_m": share, "done": (F.col("sailed_m") - F.col("start_m")) / share})
    # Rounding may offer a step to two legs that meet there; the earlier fix is taken below.
    path = path.withColumns({"first": F.greatest(F.ceil(F.col("done") - leg / share - 1e-6), F.lit(0)),
                             "last": F.floor("done")}).where("first <= last")
    path = path.withColumn("step", F.explode(F.sequence("first", "last")))
    back = F.when(leg > 0, F.least((F.col("done") - F.col("step")) * F.col("share_m") / leg, F.lit(1.0))).otherwise(0.0)
    lat, lon = F.col(CLEAN[0]), F.col(CLEAN[1])
    place = F.struct(
        (lat - back * F.coalesce(lat - F.col("prev_latitude"), F.lit(0.0))).alias("latitude"),
        _wrapped(lon - back * F.coalesce(_wrapped(lon - F.col("prev_longitude")), F.lit(0.0))).alias("longitude"))
    found = path.groupBy(*TRIP, F.col("step").cast("int").alias("step")).agg(F.min_by(place, "fix_seq").alias("place"))
    return found.select(*TRIP, "step", "place.*")


def routes(made: DataFrame, legs: DataFrame, steps: int = ROUTE_STEPS) -> DataFrame:
    """Per pair of places and step, the median position of all trips and their median distance from it."""
    home = F.col("from_lon_cell") / F.lit(float(CELLS_PER_DEGREE))
    along = positions_along(made, legs, steps).join(made.select(*TRIP, *PLACES), TRIP)
    along = along.withColumn("east", _wrapped(F.col("longitude") - home))
    key = [*PLACES, "step"]
    middle = along.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_trips"), F.median("latitude").alias("mid_latitude"), F.median("east").alias("mid_east"))
    middle = middle.withColumn("mid_longitude", _wrapped(home + F.col("mid_east")))
    spread = along.join(middle, key).groupBy(*key).agg(
        F.median(haversine_m("latitude", "longitude", "mid_latitude", "mid_longitude")).alias("spread_m"))
    return middle.join(spread, key).select(
        *key, "n_trips", F.col("mid_latitude").alias("latitude"), F.col("mid_longitude").alias("longitude"), "spread_m")


def typical_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual route between every two stopping places, and how widely ships stray from it."""
    return routes(*trips_and_legs(track_jobs.clean_history(spark, tables_dir)))
