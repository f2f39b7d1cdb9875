"""Fetching the fixes of small regions from a table that is stored for it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.functions.schema import AIS_COLUMNS
from moorline.plans import track_jobs
from moorline.sources.region_store import fixes_in, store_by_region
from moorline.sources.workspace import scratch_location

#: South, north, west and east border of each region, in degrees.
REGIONS = {"coast": (23.0, 24.0, 120.0, 121.0), "dateline": (-18.0, -16.0, 179.5, -179.5)}

FIXES_IN_REGION = f"""
WITH f AS (SELECT CAST(to_timestamp(epoch_s + 28800) AT TIME ZONE 'UTC' AS DATE) AS pday, * FROM ais_fixes)
SELECT 'coast' AS region, pday, {", ".join(AIS_COLUMNS)} FROM f
WHERE latitude BETWEEN 23 AND 24 AND longitude BETWEEN 120 AND 121
UNION ALL
SELECT 'dateline', pday, {", ".join(AIS_COLUMNS)} FROM f
WHERE latitude BETWEEN -18 AND -16 AND (longitude BETWEEN 179.5 AND 180 OR longitude BETWEEN -180 AND -179.5)"""


def fixes_in_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All reports from two regions, one of which lies across the 180th meridian."""
    path = scratch_location(spark, "fixes_by_region")
    store_by_region(track_jobs.fixes(spark, tables_dir), path)
    return reduce(DataFrame.unionByName, [
        fixes_in(spark, path, *borders).select(F.lit(name).alias("region"), "pday", *AIS_COLUMNS)
        for name, borders in REGIONS.items()])
