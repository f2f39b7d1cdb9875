"""Radius stays of packed tracks (one row per vessel, type and load day).

Each packed row is scanned on its own, so these jobs are a ``mapInPandas``
over the table's partitions with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from moorline.operators import radius_stays as rs
from moorline.sources.tables import read_table

RADIUS_M = 50.0
MIN_DURATION_S = 1800
SKIP_SIZE = 1
PACKED_STAY_COLUMNS = [
    "mmsi", "ship_type", "load_day", "ship_class", "latitude_clean", "longitude_clean",
    "stay_start_time", "stay_end_time", "stay_time", "pday", "threshold",
]


def _tracks(spark, tables_dir):
    return read_table(spark, tables_dir, "packed_tracks")


def nested_stays(spark: SparkSession, tables_dir: str, rule: str = "compat"):
    return rs.radius_stays_nested(_tracks(spark, tables_dir), RADIUS_M, MIN_DURATION_S,
                                  SKIP_SIZE, rule)


def flat_stays(spark, tables_dir):
    return rs.explode_stays(nested_stays(spark, tables_dir))


def annotated_stays(spark, tables_dir):
    return rs.annotate_stays(flat_stays(spark, tables_dir), RADIUS_M).select(*PACKED_STAY_COLUMNS)


def packed_radius_stays(spark, tables_dir):
    """Radius stays of every packed track with the rule stored results used."""
    return rs.radius_stays(_tracks(spark, tables_dir), RADIUS_M, MIN_DURATION_S, SKIP_SIZE,
                           "compat").select(*PACKED_STAY_COLUMNS)


def packed_radius_stays_strict(spark, tables_dir):
    """Radius stays of every packed track with the corrected rule."""
    return rs.radius_stays(_tracks(spark, tables_dir), RADIUS_M, MIN_DURATION_S, SKIP_SIZE,
                           "strict").select(*PACKED_STAY_COLUMNS)
