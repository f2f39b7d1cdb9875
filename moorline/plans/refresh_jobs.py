"""From a delivered text file to new hotspots, with every table on the way stored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.functions.geo import degrees_from_unit_vector
from moorline.functions.timecols import with_local_day
from moorline.operators.hotspots import cluster_classes
from moorline.plans import track_jobs
from moorline.plans.cleaning import STORED_COLUMNS, clean_fixes, stored_tracks
from moorline.plans.ingest_jobs import merge_reports
from moorline.plans.stays import clean_radius_stays
from moorline.sources.reports import parse_reports, read_report_files, validate_report_lines
from moorline.sources.tables import append_fixes
from moorline.sources.workspace import scratch_location, scratch_table_name


def _stored(df: DataFrame, name: str, partition_by=()) -> DataFrame:
    """``df`` written to a new table, gathered by partition, and read back."""
    spark, table = df.sparkSession, scratch_table_name(name)
    rows = df.hint("rebalance", *map(F.col, partition_by)) if partition_by else df
    (rows.write.format("parquet").partitionBy(*partition_by)
     .option("path", scratch_location(spark, table)).saveAsTable(table))
    return spark.table(table)


def refresh_hotspots(fixes: DataFrame, delivery: str, k: int = 3) -> DataFrame:
    """Take in the report files under ``delivery`` and cluster the stays anew.

    New tables hold the rejected lines, the merged fixes, the clean fixes by
    day, the radius stays by day and radius, and the hotspots. Returns one row
    for each ship class and cluster.
    """
    spark = fixes.sparkSession
    lines = read_report_files(spark, delivery)
    _stored(validate_report_lines(lines), "quarantine")

    merged = scratch_table_name("fixes_merged")
    append_fixes(with_local_day(fixes), merged, scratch_location(spark, merged))
    delivered = parse_reports(read_report_files(spark, delivery, numbered=False),
                              keep_positions=True)
    merge_reports(spark, merged, delivered)

    clean = scratch_table_name("clean_fixes")
    append_fixes(clean_fixes(spark.table(merged).drop("pday"), track_jobs.MAX_BIAS_M).select(*STORED_COLUMNS),
                 clean, scratch_location(spark, clean))
    stays = _stored(
        clean_radius_stays(stored_tracks(spark.table(clean)), track_jobs.RADIUS_M,
                           track_jobs.MIN_DURATION_S, track_jobs.SKIP_SIZE),
        "radius_stays", ("pday", "threshold"))

    lat, lon = degrees_from_unit_vector("cx", "cy", "cz")
    return _stored(cluster_classes(stays, [k]).select(
        "ship_class", F.col("cx").alias("center_x"), F.col("cy").alias("center_y"),
        F.col("cz").alias("center_z"), lat.alias("center_latitude"), lon.alias("center_longitude"),
        "center_point_num", "center_sse"), "hotspots")
