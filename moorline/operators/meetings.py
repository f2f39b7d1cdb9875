"""Ships that came close to each other, at a berth or under way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moorline.functions.geo import EARTH_RADIUS_M, haversine_m
from moorline.operators.nearby import cell_of, cells_around, sphere_point

DAY_S = 86400
#: Legs are cut at every full multiple of so many seconds, and pieces of the same time are compared.
PIECE_S = 300


def side_by_side(stays: DataFrame, most_apart_m: float = 200.0, least_common_s: int = 3600) -> DataFrame:
    """Pairs of stays of two vessels with one ``threshold`` that were near each other for long enough.

    Stays are dealt to cells of space and the days they cover. One of a pair is in its own cell only and the other in
    all it can reach, and only the day on which the later stay begins counts, so each pair is made once. ``stays``
    have no copies.
    """
    side = 8 * most_apart_m
    point = sphere_point("latitude_clean", "longitude_clean")

    def named(end: str, cells: Column) -> DataFrame:
        day = F.floor(F.col("stay_start_time") / DAY_S), F.floor(F.col("stay_end_time") / DAY_S)
        return (stays.where(F.col("stay_end_time") - F.col("stay_start_time") >= least_common_s)
                .select("threshold", F.col("mmsi").alias(f"mmsi_{end}"), F.col("latitude_clean").alias(f"lat_{end}"),
                        F.col("longitude_clean").alias(f"lon_{end}"), F.col("stay_start_time").alias(f"start_{end}"),
                        F.col("stay_end_time").alias(f"end_{end}"), F.explode(cells).alias("cell"),
                        F.sequence(*day).alias("days"))
                .withColumn("day", F.explode("days")).drop("days"))

    a = named("a", cells_around(point, side, most_apart_m * 1.001))
    b = named("b", F.array(cell_of(point, side)))
    found = a.join(b, ["threshold", "cell", "day"]).select(
        "threshold", "mmsi_a", "mmsi_b", "start_a", "start_b", "day",
        F.greatest("start_a", "start_b").alias("common_start"), F.least("end_a", "end_b").alias("common_end"),
        haversine_m("lat_a", "lon_a", "lat_b", "lon_b").alias("distance_m"))
    common = F.col("common_end") - F.col("common_start")
    return (found.where((F.col("mmsi_a") < F.col("mmsi_b")) & (common >= least_common_s)
                        & (F.floor(F.col("common_start") / DAY_S) == F.col("day"))
                        & (F.col("distance_m") <= most_apart_m))
            .select("threshold", "mmsi_a", "mmsi_b", "start_a", "start_b", "common_start", "common_end",
                    common.alias("common_s"), "distance_m"))


def shorter_way(degrees: Column) -> Column:
    """A difference of longitudes, the shorter way round."""
    return F.when(degrees > 180, degrees - 360).when(degrees < -180, degrees + 360).otherwise(degrees)


def _at(leg: str, time: Column) -> tuple[Column, Column]:
    """Where the ship is on its leg, in degrees; longitudes may pass 180."""
    done = (time - F.col(f"{leg}.epoch_s")) / (F.col(f"{leg}.next_epoch_s") - F.col(f"{leg}.epoch_s"))
    return (F.col(f"{leg}.latitude") + done * F.col(f"{leg}.north"),
            F.col(f"{leg}.longitude") + done * F.col(f"{leg}.east"))


def meetings(legs: DataFrame, max_speed_mps: float, most_apart_m: float = 500.0, piece_s: int = PIECE_S) -> DataFrame:
    """Every unbroken time during which two vessels were at most ``most_apart_m`` apart, with the closest point.

    ``legs`` have ``mmsi``, ``epoch_s``, ``latitude``, ``longitude`` and the same names with ``next_`` for their end. A
    ship moves evenly along the straight line in degrees. Legs are cut into pieces by the clock, so a
    long leg is shared out over the cells it crosses, and a piece is compared with the others of its time and
    cell. Within one, ships move in straight lines on a plane, where the time within reach and the closest
    point follow from a quadratic equation. Times that touch are then put together.
    """
    north = F.col("next_latitude") - F.col("latitude")
    east = shorter_way(F.col("next_longitude") - F.col("longitude"))
    leg = F.struct("epoch_s", "next_epoch_s", "latitude", "longitude", north.alias("north"), east.alias("east"))
    pieces = legs.where("next_epoch_s > epoch_s").select("mmsi", leg.alias("leg"), F.explode(F.sequence(
        F.floor(F.col("epoch_s") / piece_s), F.floor((F.col("next_epoch_s") - 1) / piece_s))).alias("piece"))
    pieces = pieces.withColumns({
        "from": F.greatest(F.col("leg.epoch_s"), F.col("piece") * piece_s).cast("double"),
        "to": F.least(F.col("leg.next_epoch_s"), (F.col("piece") + 1) * piece_s).cast("double")})
    # Pieces whose middles are farther apart than this cannot meet.
    reach = max_speed_mps * piece_s * 1.01 + most_apart_m
    side = 2.1 * reach
    middle = sphere_point(*_at("leg", (F.col("from") + F.col("to")) / 2))

    def named(end: str, cells: Column) -> DataFrame:
        return pieces.select("piece", F.explode(cells).alias("cell"), *[
            F.col(c).alias(f"{c}_{end}") for c in ("mmsi", "leg", "from", "to")])

    both = (named("a", cells_around(middle, side, reach)).join(named("b", F.array(cell_of(middle, side))), ["piece", "cell"])
            .where(F.col("mmsi_a") < F.col("mmsi_b"))
            .withColumns({"start": F.greatest("from_a", "from_b"), "end": F.least("to_a", "to_b")})
            .where("start < end"))

    def apart(time: str) -> tuple[Column, Column, Column]:
        (lat_a, lon_a), (lat_b, lon_b) = _at("leg_a", F.col(time)), _at("leg_b", F.col(time))
        return lat_b - lat_a, shorter_way(F.pmod(lon_b - lon_a, F.lit(360.0))), (lat_a + lat_b) / 2

    metre = F.lit(EARTH_RADIUS_M * 3.141592653589793 / 180)
    (y0, x0, m0), (y1, x1, m1) = apart("start"), apart("end")
    width = F.cos(F.radians((m0 + m1) / 2))
    both = both.select("mmsi_a", "mmsi_b", "leg_a", "start", "end", (x0 * width * metre).alias("x"), (y0 * metre).alias("y"),
                       ((x1 - x0) * width * metre).alias("dx"), ((y1 - y0) * metre).alias("dy"))
    # The squared distance is a * t^2 + 2 * b * t + c, with t from 0 to 1.
    a, b = F.col("dx") ** 2 + F.col("dy") ** 2, F.col("x") * F.col("dx") + F.col("y") * F.col("dy")
    c = F.col("x") ** 2 + F.col("y") ** 2
    both = both.withColumns({"a": a, "b": b, "c": c}).withColumn(
        "root", F.col("b") ** 2 - F.col("a") * (F.col("c") - most_apart_m ** 2))
    still = F.col("a") < 1e-6
    zero, one = F.lit(0.0), F.lit(1.0)
    both = both.where(F.when(still, F.col("c") <= most_apart_m ** 2).otherwise(F.col("root") >= 0)).withColumns({
        "first": F.when(still, zero).otherwise(F.greatest(zero, (-F.col("b") - F.sqrt("root")) / F.col("a"))),
        "last": F.when(still, one).otherwise(F.least(one, (-F.col("b") + F.sqrt("root")) / F.col("a"))),
        "t": F.when(still, zero).otherwise(F.least(one, F.greatest(zero, -F.col("b") / F.col("a"))))})
    span = F.col("end") - F.col("start")
    near = both.where("first <= last").select(
        "mmsi_a", "mmsi_b", "leg_a", (F.col("start") + F.col("first") * span).alias("since"),
        (F.col("start") + F.col("last") * span).alias("until"), (F.col("start") + F.col("t") * span).alias("closest"),
        F.sqrt(F.greatest(zero, F.col("a") * F.col("t") ** 2 + 2 * F.col("b") * F.col("t") + F.col("c"))).alias("distance_m"))
    latitude, longitude = _at("leg_a", F.col("closest"))
    near = near.withColumn("best", F.struct("distance_m", "closest", latitude.alias("latitude"), longitude.alias("longitude")))

    w = Window.partitionBy("mmsi_a", "mmsi_b").orderBy("since", "until")
    before = F.max("until").over(w.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.col("since") > before + 0.01)
    numbered = near.withColumn("begins", begins.cast("int")).withColumn(
        "meeting", F.sum("begins").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    found = numbered.groupBy("mmsi_a", "mmsi_b", "meeting").agg(
        F.min("since").alias("since"), F.max("until").alias("until"), F.min("best").alias("best"))
    return found.select(
        "mmsi_a", "mmsi_b", F.round("since").cast("long").alias("start_time"),
        F.round("until").cast("long").alias("end_time"), F.round("best.closest").cast("long").alias("closest_time"),
        "best.distance_m", "best.latitude",
        (F.pmod(F.col("best.longitude") + 180, F.lit(360.0)) - 180).alias("longitude"))
