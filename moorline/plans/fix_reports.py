"""Quality and load reports over the typed fix table.

All are single aggregations: Spark aggregates partially inside each task
before the shuffle, so a vessel or station holding a large share of the
rows costs one pre-aggregated row per task, not a hot reducer. The late-day
report also reruns the daily cleaning for the days it lists.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession, Window
from pyspark.sql import functions as F

from moorline.functions.schema import AIS_COLUMNS
from moorline.functions.ship import ship_class
from moorline.functions.timecols import local_day
from moorline.plans.cleaning import run_clean_day
from moorline.sources.tables import read_table
from moorline.sources.workspace import ensure_checkpoint_dir, scratch_location, scratch_table_name

LATE_AFTER_S = 3600
RECLEAN_CUTOFF_EPOCH = 1710432000  # 2024-03-15 00:00 UTC+8
RECLEAN_CUTOFF_DAY = dt.date(2024, 3, 15)
APPROX_RSD = 0.01
RERUN_MAX_BIAS_M = 20000.0


def _fixes(spark, tables_dir):
    return read_table(spark, tables_dir, "ais_fixes")


def repeated_seconds(spark: SparkSession, tables_dir: str):
    """Per vessel: fixes sharing a second with another fix, and exact copies.

    Three aggregation levels (identical rows, vessel-seconds, vessels), each
    pre-aggregated in the task, so the hot vessel id never reaches a single
    reducer as raw rows. The fields besides vessel and second travel as one
    64-bit checksum, which is only compared within a vessel's second.
    """
    df = _fixes(spark, tables_dir).where(F.col("mmsi").isNotNull())
    others = [F.col(c) for c in AIS_COLUMNS if c not in ("mmsi", "epoch_s")]
    # the hash skips NULLs, so each field's own flag tells which one is missing
    fields = F.xxhash64(*[part for c in others for part in (c.isNull(), c)])
    copies = df.groupBy("mmsi", "epoch_s", fields.alias("fields")).agg(F.count(F.lit(1)).alias("n"))
    per_second = copies.groupBy("mmsi", "epoch_s").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("extra")
    )
    per_vessel = per_second.groupBy("mmsi").agg(
        F.sum("n").alias("n_fixes"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("n_in_shared_second"),
        F.sum("extra").alias("n_exact_extra"),
        F.max("n").alias("max_per_second"),
    )
    return per_vessel.where(F.col("n_in_shared_second") > 0).select(
        "mmsi", F.col("n_fixes").cast("long"), F.col("n_in_shared_second").cast("long"),
        F.col("n_exact_extra").cast("long"), F.col("max_per_second").cast("long"),
    )


def position_status():
    """The first problem of a reported position, or ``valid``."""
    la, lo = F.col("latitude"), F.col("longitude")
    return (
        F.when(la.isNull() | lo.isNull(), F.lit("null"))
        .when(F.isnan(la) | F.isnan(lo), F.lit("nan"))
        .when((la == 91.0) | (lo == 181.0), F.lit("unavailable"))
        .when(~la.between(-90.0, 90.0) | ~lo.between(-180.0, 180.0), F.lit("out_of_range"))
        .otherwise(F.lit("valid"))
    )


def position_validity(spark, tables_dir):
    """Per local day and position status: fixes and distinct vessels."""
    df = _fixes(spark, tables_dir).select(
        local_day("epoch_s").alias("pday"), position_status().alias("status"), "mmsi"
    )
    return df.groupBy("pday", "status").agg(
        F.count(F.lit(1)).alias("n_fixes"), F.countDistinct("mmsi").alias("n_vessels")
    )


def late_reports(spark, tables_dir):
    """Per receiving station: reports arriving over an hour late, or early."""
    df = _fixes(spark, tables_dir).withColumn("lag_s", F.col("sys_timestamp") - F.col("epoch_s"))
    return df.groupBy("srcid").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(F.when(F.col("lag_s") > LATE_AFTER_S, 1)).alias("n_late"),
        F.count(F.when(F.col("lag_s") < 0, 1)).alias("n_early"),
        F.max("lag_s").alias("max_lag_s"),
        F.median("lag_s").alias("median_lag_s"),
    )


def daily_loads(spark, tables_dir):
    """Per local day: reports, distinct vessels and distinct vessel-type tracks."""
    df = _fixes(spark, tables_dir).withColumn("pday", local_day("epoch_s"))
    tracks = df.groupBy("pday", "mmsi", "ship_type").agg(F.count(F.lit(1)).alias("n"))
    vessels = tracks.groupBy("pday", "mmsi").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("tracks"))
    return vessels.groupBy("pday").agg(
        F.sum("n").alias("n_fixes"),
        F.count("mmsi").alias("n_vessels"),
        F.coalesce(F.sum(F.when(F.col("mmsi").isNotNull(), F.col("tracks"))), F.lit(0)).alias("n_tracks"),
    )


def type_code_changes(spark, tables_dir):
    """Vessels that reported more than one type code (NULL counts as a code)."""
    df = _fixes(spark, tables_dir).where(F.col("mmsi").isNotNull())
    per_code = df.groupBy("mmsi", "ship_type").agg(
        F.min("epoch_s").alias("first_seen"), F.max("epoch_s").alias("last_seen"),
        F.count(F.lit(1)).alias("n_fixes"),
    )
    n_codes = F.count(F.lit(1)).over(Window.partitionBy("mmsi"))
    return (
        per_code.withColumn("_n_codes", n_codes).where(F.col("_n_codes") >= 2)
        .select("mmsi", "ship_type", ship_class("ship_type").alias("ship_class"),
                "first_seen", "last_seen", "n_fixes")
    )


def late_days(fixes, cutoff_epoch=RECLEAN_CUTOFF_EPOCH, cutoff_day=RECLEAN_CUTOFF_DAY):
    """Cleaned days that received reports after the cut-off, and how far to rerun."""
    last_clean_day = cutoff_day - dt.timedelta(days=1)
    df = (
        fixes
        .where(F.col("mmsi").isNotNull() & (F.col("sys_timestamp") >= F.lit(cutoff_epoch)))
        .withColumn("pday", local_day("epoch_s"))
        .where(F.col("pday") < F.lit(cutoff_day))
    )
    return (
        df.groupBy("pday")
        .agg(F.count(F.lit(1)).alias("n_late_rows"), F.countDistinct("mmsi").alias("n_vessels"))
        .withColumn("rerun_to", F.least(F.date_add("pday", 1), F.lit(last_clean_day)))
    )


def rerun_late_days(fixes, listing, clean_table: str, max_bias_m: float,
                    location: str | None = None) -> list:
    """Clean again every listed day through its ``rerun_to``, oldest first,
    so each rerun day reads the voyage starts its predecessor just stored.

    ``listing`` has one row per calendar day, so collecting it is small.
    Returns the days rerun.
    """
    days = set()
    for row in listing.select("pday", "rerun_to").collect():
        d = row.pday
        while d <= max(row.rerun_to, row.pday):
            days.add(d)
            d += dt.timedelta(days=1)
    for d in sorted(days):
        run_clean_day(fixes, clean_table, d, max_bias_m, location)
    return sorted(days)


def days_to_reclean(spark, tables_dir):
    """List the days that received late reports and clean them again, into a
    fresh clean table; returns the listing."""
    fixes = _fixes(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    listing = late_days(fixes).checkpoint(eager=True)
    table = scratch_table_name("clean_rerun")
    rerun_late_days(fixes, listing, table, RERUN_MAX_BIAS_M, scratch_location(spark, table))
    return listing


def approx_vessels_by_day(spark, tables_dir, rsd=APPROX_RSD):
    """HyperLogLog++ distinct vessels per day (1% relative standard deviation)."""
    df = _fixes(spark, tables_dir).where(F.col("mmsi").isNotNull()).withColumn(
        "pday", local_day("epoch_s")
    )
    return df.groupBy("pday").agg(
        F.approx_count_distinct("mmsi", rsd).cast("double").alias("approx_vessels"),
        F.count(F.lit(1)).alias("n_fixes"),
    )
