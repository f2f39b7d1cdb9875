"""Traffic figures from sketches: small summaries that can be merged, with a bound on their error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.functions.positions import is_valid_position
from moorline.functions.ship import ship_class
from moorline.functions.timecols import local_day

#: 2 to this power counters a sketch: the standard error is 0.8 %, so five times that stays below 5 %.
SKETCH_BITS = 14


def _cell(degrees: str, per_degree: int):
    return F.floor(F.col(degrees) * F.lit(per_degree)).cast("int")


def daily_traffic(fixes: DataFrame, cells_per_degree: int = 10) -> DataFrame:
    """One summary per local day, ship class and place: ``n_fixes`` and a sketch of the vessels seen.

    Fixes without a vessel id or a valid position are left out. A place is a cell of degrees.
    """
    return (
        fixes.where(F.col("mmsi").isNotNull() & is_valid_position())
        .groupBy(local_day("epoch_s").alias("pday"), ship_class().alias("ship_class"),
                 _cell("latitude", cells_per_degree).alias("lat_cell"),
                 _cell("longitude", cells_per_degree).alias("lon_cell"))
        .agg(F.count("*").alias("n_fixes"), F.hll_sketch_agg("mmsi", SKETCH_BITS).alias("vessels")))


def traffic_totals(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For every day present, totals of the last ``days`` days from stored daily summaries alone.

    ``level`` names what a row stands for: all traffic, a class, a place or a class at a place. Columns that
    the level does not name are NULL; an unknown class is a class of its own. A vessel counts once in a row, however
    many summaries it is in.
    """
    present = summaries.select("pday").distinct()
    covered = (summaries.withColumn("pday", F.explode(F.sequence("pday", F.date_add("pday", days - 1))))
               .join(F.broadcast(present), "pday", "left_semi"))
    place = ["lat_cell", "lon_cell"]
    keys = ["pday", "ship_class", *place]
    totals = covered.groupingSets(
        [["pday"], ["pday", "ship_class"], ["pday", *place], keys], *keys,
    ).agg(F.sum("n_fixes").alias("n_fixes"), F.hll_sketch_estimate(F.hll_union_agg("vessels")).alias("estimate"),
          F.grouping("ship_class").alias("no_class"), F.grouping("lat_cell").alias("no_place"))
    level = (F.when(F.expr("no_class = 1 AND no_place = 1"), "all").when(F.expr("no_place = 1"), "class")
             .when(F.expr("no_class = 1"), "place").otherwise("class_place"))
    return totals.select("pday", level.alias("level"), "ship_class", *place, "n_fixes",
                         F.col("estimate").cast("double").alias("approx_vessels"))


def busiest_places(fixes: DataFrame, share: float = 0.001, cells_per_degree: int = 1000) -> DataFrame:
    """Every place that receives at least ``share`` of all fixes with a valid position.

    Each task keeps the most frequent places seen so far, in a table of fixed size, and the tables are
    merged. A count is at most a twentieth of ``share`` too high and never too low, so no such place is
    missed. Fixes without a vessel id count too.
    """
    # The error is 3.5 divided by the size of the table, which is a power of two.
    tracked = 1 << int(3.5 * 20 / share - 1).bit_length()
    placed = fixes.where(is_valid_position()).select(F.struct(
        _cell("latitude", cells_per_degree).alias("lat_cell"), _cell("longitude", cells_per_degree).alias("lon_cell"),
    ).alias("place"))
    # Cells are told apart as one number: more than 2^20 of them in a row do not fit round the globe.
    number = (F.col("place.lat_cell").cast("long") * F.lit(1 << 20)) + F.col("place.lon_cell")
    most = int(1.1 / share) + 1
    found = placed.select(number.alias("place")).agg(
        F.count("*").alias("n"), F.expr(f"approx_top_k(place, {most}, {tracked})").alias("top"))
    rows = found.select("n", F.explode("top").alias("top")).select("n", "top.*")
    half = F.lit(1 << 19)
    lat = F.floor((F.col("item") + half) / F.lit(1 << 20))
    return (rows.where(F.col("count") >= share * F.col("n"))
            .select(lat.cast("int").alias("lat_cell"), (F.col("item") - lat * F.lit(1 << 20)).cast("int").alias("lon_cell"),
                    F.col("count").cast("double").alias("approx_fixes"), (F.col("count") / F.col("n")).alias("share")))
