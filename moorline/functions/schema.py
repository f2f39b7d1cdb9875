"""Schemas of the fix and stay tables, and the order of a vessel's track."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The 18 fields of a position report, in feed order, with their types.
AIS_SCHEMA = StructType([
    StructField("sys_timestamp", LongType()),
    StructField("mmsi", LongType()),
    StructField("epoch_s", LongType()),
    StructField("nav_status", IntegerType()),
    StructField("rot", DoubleType()),
    StructField("sog", DoubleType()),
    StructField("pos_acc", IntegerType()),
    StructField("longitude", DoubleType()),
    StructField("latitude", DoubleType()),
    StructField("cog", DoubleType()),
    StructField("true_head", DoubleType()),
    StructField("eta", StringType()),
    StructField("destid", StringType()),
    StructField("srcid", StringType()),
    StructField("distance", DoubleType()),
    StructField("speed", DoubleType()),
    StructField("draught", DoubleType()),
    StructField("ship_type", IntegerType()),
])
AIS_COLUMNS = [f.name for f in AIS_SCHEMA.fields]

# Columns of a stored stay (radius stays; speed stays add stay_id).
STAY_COLUMNS = [
    "mmsi", "ship_class", "latitude_clean", "longitude_clean",
    "stay_start_time", "stay_end_time", "stay_time", "pday", "threshold",
]


def track_order(columns=None) -> list[Column]:
    """Sort keys of a vessel's track: event time, then every other report
    field in feed order, NULLs first.

    Two reports in the same second are thus ordered the same way on every
    run and on every engine; only fully identical rows tie, and those are
    interchangeable.
    """
    cols = AIS_COLUMNS if columns is None else columns
    rest = [c for c in cols if c != "epoch_s"]
    return [F.col(c).asc_nulls_first() for c in ["epoch_s", *rest]]
