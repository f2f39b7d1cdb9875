"""One track per ship where several ships report under one vessel id.

Positions of an id and type code are gathered into cells of space and time.
Cells are linked with their neighbours in the same and the next stretch of
time, and with their own next use within a day; connected cells form a track.

Wide cells, which a ship cannot skip between two reports, show which ids
are shared: those with tracks that overlap in time. Only these are split, by
narrow cells that keep ships in neighbouring ports apart. A ship that sails
far between two reports then goes on as a new track, which costs no stay.
Ships of one type code that lie within a narrow cell of each other stay
together: their positions alone do not tell them apart.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorline.operators.components import connected
from moorline.operators.voyages import DAY_S
from moorline.sources.workspace import ensure_checkpoint_dir

#: Seconds and cells per degree of wide and narrow cells.
WIDE = (4 * 3600, 1)
NARROW = (3600, 10)
#: Fixes from which a track counts as a ship and not as a few stray positions.
MIN_FIXES = 3

CELL = ["mmsi", "_code", "_lat", "_lon"]
NODE = [*CELL, "_time"]


def _placed(fixes: DataFrame, seconds: int, per_degree: int) -> DataFrame:
    return fixes.withColumns({
        "_code": F.coalesce("ship_type", F.lit(-1)),
        "_time": F.floor(F.col("epoch_s") / seconds),
        "_lat": F.floor(F.col("latitude") * per_degree),
        "_lon": F.pmod(F.floor(F.col("longitude") * per_degree), F.lit(360 * per_degree)),
    })


def _links(nodes: DataFrame, seconds: int, per_degree: int) -> DataFrame:
    """Pairs of cells that one ship can have used one after the other."""
    steps = F.array(*[F.struct(F.lit(t).alias("t"), F.lit(y).alias("y"), F.lit(x).alias("x"))
                      for t, y, x in product((0, 1), (-1, 0, 1), (-1, 0, 1)) if (t, y, x) != (0, 0, 0)])
    offered = nodes.withColumn("s", F.explode(steps)).select(
        F.col("node").alias("src"), "mmsi", "_code", (F.col("_lat") + F.col("s.y")).alias("_lat"),
        F.pmod(F.col("_lon") + F.col("s.x"), F.lit(360 * per_degree)).alias("_lon"),
        (F.col("_time") + F.col("s.t")).alias("_time"))
    beside = offered.join(nodes, NODE).select("src", F.col("node").alias("dst"))
    w = Window.partitionBy(*CELL).orderBy("_time")
    again = nodes.select(F.col("node").alias("src"), F.lead("node").over(w).alias("dst"),
                         (F.lead("_time").over(w) - F.col("_time")).alias("pause"))
    return beside.unionByName(again.where(F.col("pause") <= DAY_S // seconds).drop("pause"))


def _tracks(fixes: DataFrame, seconds: int, per_degree: int) -> DataFrame:
    """Every cell in use, with the ``track`` it belongs to and its fixes' times and number."""
    nodes = _placed(fixes, seconds, per_degree).where("mmsi IS NOT NULL").groupBy(*NODE).agg(
        F.min("epoch_s").alias("first"), F.max("epoch_s").alias("last"), F.count("*").alias("n"))
    nodes = nodes.withColumn("node", F.concat_ws("/", *NODE)).checkpoint()
    roots = connected(_links(nodes.select(*NODE, "node"), seconds, per_degree))
    return nodes.join(roots, "node", "left").withColumn("track", F.coalesce("root", "node"))


def shared_ids(fixes: DataFrame) -> DataFrame:
    """The ids (``mmsi``) under which ships report from places too far apart for one ship."""
    tracks = _tracks(fixes, *WIDE).groupBy("mmsi", "track").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    before = Window.partitionBy("mmsi").orderBy("first", "track").rowsBetween(Window.unboundedPreceding, -1)
    return (tracks.where(F.col("n") >= MIN_FIXES).withColumn("busy_until", F.max("last").over(before))
            .where(F.col("first") < F.col("busy_until")).select("mmsi").distinct())


def split_shared_ids(fixes: DataFrame) -> DataFrame:
    """Add ``track`` to fixes with valid positions: a name for each ship's own track.

    All fixes of an id that is not shared form one track, named like the id.
    NULL type codes count as a code of their own; fixes without an id have no
    track.
    """
    ensure_checkpoint_dir(fixes.sparkSession)
    shared = shared_ids(fixes).checkpoint()
    own = _tracks(fixes.join(shared, "mmsi", "left_semi"), *NARROW).select(*NODE, "track")
    return _placed(fixes, *NARROW).join(own, NODE, "left").withColumn(
        "track", F.coalesce("track", F.col("mmsi").cast("string"))).select(*fixes.columns, "track")
