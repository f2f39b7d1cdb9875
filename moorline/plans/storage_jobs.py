"""Round trips through the day-partitioned tables: append and replace."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from moorline.functions.schema import AIS_COLUMNS, STAY_COLUMNS
from moorline.functions.timecols import local_day
from moorline.sources.tables import append_fixes, read_table, replace_day, replace_partition
from moorline.sources.workspace import scratch_location, scratch_table_name

REPLACED_DAY = dt.date(2024, 3, 10)
EMPTIED_DAY = dt.date(2024, 3, 11)
SATELLITE_PREFIX = "SAT"


def _fixes_with_day(spark, tables_dir):
    return read_table(spark, tables_dir, "ais_fixes").withColumn("pday", local_day("epoch_s"))


def appended_twice(spark, tables_dir):
    """Append the fixes to a new day-partitioned table twice and read it back."""
    df = _fixes_with_day(spark, tables_dir)
    table = scratch_table_name("fixes_appended")
    location = scratch_location(spark, table)
    append_fixes(df, table, location)
    append_fixes(df, table, location)
    return spark.table(table).select(*AIS_COLUMNS, "pday")


def days_replaced(spark, tables_dir):
    """Write all fixes, keep only satellite reports on one day, empty the next; twice."""
    df = _fixes_with_day(spark, tables_dir)
    table = scratch_table_name("fixes_replaced")
    location = scratch_location(spark, table)
    append_fixes(df, table, location)
    satellite = df.where(
        (F.col("pday") == F.lit(REPLACED_DAY)) & F.col("srcid").startswith(SATELLITE_PREFIX)
    )
    for _ in range(2):
        replace_day(satellite, table, REPLACED_DAY, location)
        replace_day(df.where(F.lit(False)), table, EMPTIED_DAY, location)
    return spark.table(table).select(*AIS_COLUMNS, "pday")


def stay_partitions_replaced(spark, tables_dir):
    """Write the stays by (pday, threshold), deduplicate one partition, empty another; twice."""
    stays = read_table(spark, tables_dir, "stay_points")
    table = scratch_table_name("stays_replaced")
    location = scratch_location(spark, table)
    (stays.write.format("parquet").partitionBy("pday", "threshold")
     .option("path", location).saveAsTable(table))
    for _ in range(2):
        current = spark.table(table).where(
            (F.col("pday") == F.lit(REPLACED_DAY)) & (F.col("threshold") == F.lit(50.0))
        )
        # the partition is read from the table being overwritten: fix it first
        distinct_rows = current.select(*STAY_COLUMNS).distinct().checkpoint(eager=True)
        replace_partition(distinct_rows, table, {"pday": REPLACED_DAY, "threshold": 50.0}, location)
        replace_partition(stays.where(F.lit(False)), table, {"pday": EMPTIED_DAY, "threshold": 10.0}, location)
    return spark.table(table).select(*STAY_COLUMNS)
