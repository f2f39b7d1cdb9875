"""Column expressions shared by every operator.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation and costs no
Python on the executors.
"""

from moorline.functions.geo import (
    EARTH_RADIUS_M,
    degrees_from_unit_vector,
    haversine_m,
    unit_vector,
)
from moorline.functions.positions import clean_latitude, clean_longitude, is_valid_position
from moorline.functions.ship import ship_class
from moorline.functions.timecols import LOCAL_UTC_OFFSET_S, local_day
from moorline.functions.schema import (
    AIS_COLUMNS,
    AIS_SCHEMA,
    STAY_COLUMNS,
    track_order,
)

__all__ = [
    "AIS_COLUMNS",
    "AIS_SCHEMA",
    "EARTH_RADIUS_M",
    "LOCAL_UTC_OFFSET_S",
    "STAY_COLUMNS",
    "clean_latitude",
    "clean_longitude",
    "degrees_from_unit_vector",
    "haversine_m",
    "is_valid_position",
    "local_day",
    "ship_class",
    "track_order",
    "unit_vector",
]
