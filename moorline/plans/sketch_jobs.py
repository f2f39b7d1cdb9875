"""Traffic figures from sketches over the typed fix table.

Jobs have the form ``job(spark, tables_dir)`` and return a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moorline.operators import sketches
from moorline.plans import track_jobs
from moorline.sources.workspace import scratch_location


def weekly_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vessels and fixes of the last seven days by class and place, with subtotals.

    The daily summaries are stored by day, and the totals read nothing else.
    """
    path = scratch_location(spark, "daily_traffic")
    sketches.daily_traffic(track_jobs.fixes(spark, tables_dir)).write.partitionBy("pday").parquet(path)
    return sketches.traffic_totals(spark.read.parquet(path))


def busiest_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spots of a thousandth of a degree that receive at least a thousandth of all fixes."""
    return sketches.busiest_places(track_jobs.fixes(spark, tables_dir))
