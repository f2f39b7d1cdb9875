"""Stopping places of any shape, where stays lie densely.

A stay with enough others nearby is a core stay; core stays near each other share a place, and so do
chains of them. Cells are so small that all stays of one are near each other. A cell with enough stays
thus needs no comparison within it, however crowded it is, and places grow from cell to
cell: two cells are first compared by the stay of each that lies closest to the other. Only
where that leaves them apart, and no other way connects them, are their stays compared one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.functions.geo import degrees_from_unit_vector, haversine_m
from moorline.operators.components import connected
from moorline.operators.nearby import cell_of, centre_of, sphere_point, steps_to_neighbours
from moorline.sources.workspace import ensure_checkpoint_dir

POSITION = ("latitude_clean", "longitude_clean")


def _apart_m(a: str, b: str) -> Column:
    return haversine_m(f"{a}.lat", f"{a}.lon", f"{b}.lat", f"{b}.lon")


def _far2(a: str, centre: list[Column]) -> Column:
    return sum(((F.col(f"{a}.{c}") - m) * (F.col(f"{a}.{c}") - m) for c, m in zip("xyz", centre)), F.lit(0.0))


def dense_places(stays: DataFrame, by: list[str], reach_m: float = 300.0, least: int = 5) -> DataFrame:
    """``stays`` with ``is_core`` and their place: ``place_id``, ``place_core_stays``, ``place_latitude``,
    ``place_longitude``.

    Stays that differ in any column of ``by`` (NULL being a value) never share a place. A core stay has at
    least ``least`` stays within ``reach_m``, itself included. Another stay belongs to the place of its
    nearest core stay within ``reach_m`` (tie: smaller latitude, then longitude); without one, its place_ columns
    are NULL. Every row counts, so copies must be removed before.
    """
    ensure_checkpoint_dir(stays.sparkSession)
    side = reach_m * 0.999 / 3 ** 0.5
    x, y, z = sphere_point(*POSITION)
    points = stays.select(
        F.struct(*stays.columns).alias("stay"), F.struct(*by).alias("layer"), cell_of([x, y, z], side).alias("cell"),
        F.struct(F.col(POSITION[0]).alias("lat"), F.col(POSITION[1]).alias("lon"), x.alias("x"), y.alias("y"),
                 z.alias("z")).alias("at"),
    ).withColumn("n", F.monotonically_increasing_id()).checkpoint()

    cells = points.groupBy("layer", "cell").agg(F.count("*").alias("held"))
    steps = F.array(*[F.lit(s) for s in steps_to_neighbours(2)])
    others = cells.select("layer", F.col("cell").alias("near_cell"))
    pairs = (cells.select("layer", "cell", "held", F.explode(steps).alias("step"))
             .withColumn("near_cell", F.col("cell") + F.col("step")).drop("step")
             .join(others, ["layer", "near_cell"])).checkpoint()

    # Stays of thinly filled cells count those in the cells around; the others are core stays at once.
    there = points.select("layer", F.col("cell").alias("near_cell"), F.col("at").alias("other"))
    around = (points.join(pairs.where(F.col("held") < least), ["layer", "cell"])
              .select("layer", "near_cell", "n", "at").join(there, ["layer", "near_cell"])
              .where(_apart_m("at", "other") <= reach_m).groupBy("n").agg(F.count("*").alias("around")))
    points = (points.join(cells, ["layer", "cell"]).join(around, "n", "left")
              .withColumn("is_core", F.col("held") + F.coalesce("around", F.lit(0)) >= least)
              .drop("held", "around").checkpoint())

    core = points.where("is_core")
    node = F.xxhash64("layer", "cell")
    towards = (core.join(pairs, ["layer", "cell"]).groupBy("layer", "cell", "near_cell")
               .agg(F.min_by("at", _far2("at", centre_of(F.col("near_cell"), side))).alias("at")))
    back = towards.select("layer", F.col("near_cell").alias("cell"), F.col("cell").alias("near_cell"),
                          F.col("at").alias("other"))
    met = (towards.where(F.col("cell") < F.col("near_cell")).join(back, ["layer", "cell", "near_cell"])
           .select("layer", "cell", "near_cell", node.alias("src"), F.xxhash64("layer", "near_cell").alias("dst"),
                   (_apart_m("at", "other") <= reach_m).alias("linked")).checkpoint())
    sure = met.where("linked").select("src", "dst")
    open_ = met.where("NOT linked")
    if not open_.isEmpty():
        roots = connected(sure)
        for end in ("src", "dst"):
            open_ = (open_.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end, "left")
                     .withColumn(f"{end}_root", F.coalesce(f"{end}_root", end)))
        there = core.select("layer", F.col("cell").alias("near_cell"), F.col("at").alias("other"))
        late = (open_.where("src_root != dst_root").select("layer", "cell", "near_cell", "src", "dst")
                .join(core.select("layer", "cell", "at"), ["layer", "cell"]).join(there, ["layer", "near_cell"])
                .where(_apart_m("at", "other") <= reach_m).select("src", "dst").distinct())
        sure = sure.unionByName(late)
    roots = connected(sure)
    placed = (core.withColumn("node", node).join(roots, "node", "left")
              .withColumn("place_id", F.coalesce("root", "node")).drop("node", "root"))

    # The others take the place of the nearest core stay, in their own cell or around it.
    rest = points.where("NOT is_core")
    reachable = pairs.select("layer", "cell", "near_cell").unionByName(cells.select("layer", "cell", F.col("cell").alias("near_cell")))
    there = placed.select("layer", F.col("cell").alias("near_cell"), F.col("at").alias("other"), "place_id")
    apart = _apart_m("at", "other")
    nearest = (rest.join(reachable, ["layer", "cell"]).join(there, ["layer", "near_cell"]).where(apart <= reach_m)
               .groupBy("n").agg(F.min_by("place_id", F.struct(apart, "other.lat", "other.lon")).alias("place_id")))
    rest = rest.join(nearest, "n", "left")

    latitude, longitude = degrees_from_unit_vector(F.sum("at.x"), F.sum("at.y"), F.sum("at.z"))
    places = placed.groupBy("place_id").agg(
        F.count("*").alias("place_core_stays"), latitude.alias("place_latitude"), longitude.alias("place_longitude"))
    return (placed.unionByName(rest).join(places, "place_id", "left")
            .select("stay.*", "is_core", "place_id", "place_core_stays", "place_latitude", "place_longitude"))
