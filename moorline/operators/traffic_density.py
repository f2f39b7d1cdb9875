"""How long ships were in each small cell of sea, their legs shared out over the cells they cross."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.operators.meetings import shorter_way

CELLS_PER_DEGREE = 100


def _borders(start: Column, end: Column) -> Column:
    """The cell borders strictly between two places, each as the share of the way at which it is crossed."""
    low, high = F.least(start, end), F.greatest(start, end)
    first, last = F.floor(low) + 1, F.ceil(high) - 1
    return F.when(first <= last, F.transform(
        F.sequence(first, last), lambda b: (b - start) / (end - start))).otherwise(F.array().cast("array<double>"))


def time_in_cells(legs: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """Per ``ship_class`` and cell, the seconds that ships spent there (``ship_seconds``).

    ``legs`` have ``epoch_s``, ``latitude``, ``longitude`` and the same names with ``next_`` for their end. A ship moves
    evenly along the straight line in degrees, longitude taking the shorter way round. Each leg is cut where it
    crosses a border, and a piece belongs to the cell of its middle.
    """
    scale = F.lit(float(cells_per_degree))
    east = shorter_way(F.col("next_longitude") - F.col("longitude"))
    lines = legs.select(
        "ship_class", (F.col("next_epoch_s") - F.col("epoch_s")).alias("seconds"),
        (F.col("latitude") * scale).alias("y0"), (F.col("next_latitude") * scale).alias("y1"),
        (F.col("longitude") * scale).alias("x0"), ((F.col("longitude") + east) * scale).alias("x1"))
    cuts = F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), _borders(F.col("y0"), F.col("y1")),
                                 _borders(F.col("x0"), F.col("x1"))))
    parts = lines.withColumn("cuts", cuts).withColumn("part", F.explode(F.arrays_zip(
        F.slice("cuts", 1, F.size("cuts") - 1).alias("a"), F.slice("cuts", 2, F.size("cuts") - 1).alias("b"))))
    middle = (F.col("part.a") + F.col("part.b")) / 2
    lat = F.floor(F.col("y0") + middle * (F.col("y1") - F.col("y0")))
    lon = F.floor(F.col("x0") + middle * (F.col("x1") - F.col("x0")))
    half = 180 * cells_per_degree
    return (parts.where("part.b > part.a")
            .groupBy("ship_class", lat.cast("int").alias("lat_cell"),
                     (F.pmod(lon + half, F.lit(2 * half)) - half).cast("int").alias("lon_cell"))
            .agg(F.sum((F.col("part.b") - F.col("part.a")) * F.col("seconds")).alias("ship_seconds")))
