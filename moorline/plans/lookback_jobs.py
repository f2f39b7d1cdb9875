"""What was known or done before a moment: declared destinations, activity of the last day.

Jobs have the form ``job(spark, tables_dir)`` and return a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moorline.functions.geo import haversine_m
from moorline.functions.schema import AIS_COLUMNS
from moorline.operators.asof import last_before, running_totals
from moorline.plans import track_jobs
from moorline.plans.stays import CLEAN, track_legs
from moorline.sources.workspace import stored_once

DAY_S = 86400
ETA = r"^(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]$"


def typed_text(column: str) -> Column:
    """Text typed by a crew, without white space and the padding '@' at both ends."""
    return F.btrim(column, F.lit(" \t\n\x0b\f\r@"))


def declarations(reports: DataFrame) -> DataFrame:
    """Per vessel and second, the last destination and arrival time declared, each with its time.

    Destinations without any character and arrival times that are no date are NULL. Reports
    of one second follow each other in track order.
    """
    destid, eta = typed_text("destid"), typed_text("eta")
    # An aggregate over whole reports would sort them before the shuffle and again after it; a window sorts them once.
    latest = Window.partitionBy("mmsi", "epoch_s").orderBy(
        *[F.col(c).desc_nulls_last() for c in AIS_COLUMNS if c not in ("mmsi", "epoch_s")])
    whole = latest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = reports.where(F.col("mmsi").isNotNull()).select(
        "mmsi", F.col("epoch_s").alias("at"), F.row_number().over(latest).alias("nth"),
        F.first(F.when(destid != "", destid), ignorenulls=True).over(whole).alias("destid"),
        F.first(F.when(eta.rlike(ETA), eta), ignorenulls=True).over(whole).alias("eta"),
    ).where("nth = 1 AND (destid IS NOT NULL OR eta IS NOT NULL)")
    return last.select("mmsi", "at", *[
        F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("text"), F.col("at").alias("time"))).alias(f"last_{c}")
        for c in ("destid", "eta")])


def with_declarations(stays: DataFrame, reports: DataFrame) -> DataFrame:
    """Stays with the destination and arrival time last declared before each began.

    Reports from the start of the stay on do not count. Both may come from different reports.
    """
    found = last_before(stays, "stay_start_time", declarations(reports), ["last_destid", "last_eta"])
    return found.select(
        *stays.columns, F.col("last_destid.text").alias("destid"), F.col("last_destid.time").alias("destid_time"),
        F.col("last_eta.text").alias("eta"), F.col("last_eta.time").alias("eta_time"))


def declared_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each stay, where the ship had last said it was going, and when it would arrive."""
    stays = track_jobs.radius_stays_history(spark, tables_dir).select(
        "mmsi", "ship_class", "stay_start_time", "stay_end_time", "latitude_clean", "longitude_clean")
    return with_declarations(stays, track_jobs.fixes(spark, tables_dir))


def recent_activity(clean: DataFrame, reach_s: int = DAY_S) -> DataFrame:
    """At every fix with a clean position, the fixes of the last ``reach_s`` seconds and the path through them.

    Both ends of that time count, and so do all fixes of the same second. The path
    is the difference of two running totals: at the last fix of this second and at the
    first fix of the time looked back on.
    """
    legs = stored_once(track_legs(clean).select(
        "mmsi", "epoch_s", *CLEAN, "prev_epoch_s", "fix_seq", F.lit(1).alias("one"),
        haversine_m("prev_latitude", "prev_longitude", *CLEAN).alias("leg_m")), "legs")
    track = stored_once(running_totals(legs, "epoch_s", "fix_seq", {"nth": "one", "sailed_m": "leg_m"}), "totals")
    second = Window.partitionBy("mmsi", "epoch_s")
    rows = track.select("mmsi", "epoch_s", *CLEAN, (F.col("epoch_s") - reach_s).alias("since"),
                        F.max("nth").over(second).alias("last_nth"), F.max("sailed_m").over(second).alias("last_m"))
    # A fix is the first of all times that begin after the fix before it.
    firsts = track.where(F.col("prev_epoch_s").isNotNull()).select(
        "mmsi", F.col("prev_epoch_s").alias("at"), "nth", F.struct("nth", "sailed_m").alias("first"))
    found = last_before(rows, "since", firsts, ["first"], order=["nth"])
    return found.select(
        "mmsi", "epoch_s", *CLEAN,
        (F.col("last_nth") - F.coalesce("first.nth", F.lit(1)) + 1).cast("long").alias("n_fixes_24h"),
        F.greatest(F.col("last_m") - F.coalesce("first.sailed_m", F.lit(0.0)), F.lit(0.0)).alias("distance_24h_m"))


def activity_last_24h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each ship sailed and how often it reported in the day before every fix."""
    return recent_activity(track_jobs.clean_history(spark, tables_dir))
