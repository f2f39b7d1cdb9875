"""Jobs over stored stays: deduplication, counts, quantiles and hotspots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.functions.schema import STAY_COLUMNS
from moorline.operators import hotspots as hs
from moorline.plans import track_jobs
from moorline.sources.tables import read_table, replace_partition, scan_stay_window
from moorline.sources.workspace import scratch_location, scratch_table_name

HOTSPOT_DAY = dt.date(2024, 3, 10)
WINDOW_DAYS = 2
THRESHOLD_M = 50.0
K = 3
SWEEP_KS = (2, 3, 4)
COST_KS = (1, 2, 3, 4, 5, 6)
HISTORY_START = dt.date(2024, 3, 1)
HISTORY_DAYS = 31
QUANTILE_ACCURACY = 10000
EXAMPLE_CLASS = 3


def stored_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stay_points")


def deduplicate_stays(stays: DataFrame) -> DataFrame:
    """One row per distinct stored stay with the number of stored copies."""
    return stays.groupBy(*STAY_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def deduplicated_stays(spark, tables_dir):
    """Deduplicate the stay table into a fresh table and read it back."""
    out = deduplicate_stays(stored_stays(spark, tables_dir))
    table = scratch_table_name("stay_points_dedup")
    (out.write.format("parquet").partitionBy("pday", "threshold")
     .option("path", scratch_location(spark, table)).saveAsTable(table))
    return spark.table(table).select(*STAY_COLUMNS, "n_copies")


def stay_counts(spark, tables_dir):
    """Per class, radius and start day: stored rows, distinct stays, vessels, stay time."""
    distinct = deduplicate_stays(stored_stays(spark, tables_dir))
    return distinct.groupBy("ship_class", "threshold", "pday").agg(
        F.sum("n_copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_stays"),
        F.countDistinct("mmsi").alias("n_vessels"),
        F.sum("stay_time").cast("long").alias("total_stay_time"),
    )


def stay_time_quantiles(spark, tables_dir, accuracy=QUANTILE_ACCURACY):
    """Approximate p50, p90 and p99 stay time per class and radius (rank error 1/accuracy)."""
    q = F.percentile_approx("stay_time", [0.5, 0.9, 0.99], accuracy)
    return (
        stored_stays(spark, tables_dir).groupBy("ship_class", "threshold")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
        .select("ship_class", "threshold", "n_rows",
                F.col("_q")[0].cast("double").alias("p50"),
                F.col("_q")[1].cast("double").alias("p90"),
                F.col("_q")[2].cast("double").alias("p99"))
    )


def stays_in_window(spark, tables_dir):
    """Class 3 stays of radius 50 m stored for days D..D+2."""
    return scan_stay_window(stored_stays(spark, tables_dir), HOTSPOT_DAY, WINDOW_DAYS,
                            THRESHOLD_M, EXAMPLE_CLASS)


def stay_unit_vectors(spark, tables_dir):
    out = hs.with_unit_vectors(stored_stays(spark, tables_dir))
    return out.select("mmsi", "ship_class", "stay_start_time", "threshold", "pday", "x", "y", "z")


def clustered_window_stays(spark, tables_dir):
    """k-means (k=3) labels and centres for class 3's stays in the day window."""
    pts = hs.with_unit_vectors(stays_in_window(spark, tables_dir))
    out = hs.assign_clusters(pts, K)
    return out.select("mmsi", "stay_start_time", "x", "y", "z", F.col("cluster").cast("int"),
                      "cx", "cy", "cz")


def single_centres(spark, tables_dir):
    """k=1 hotspot of each class over the day window: the mean unit vector."""
    window = scan_stay_window(stored_stays(spark, tables_dir), HOTSPOT_DAY, WINDOW_DAYS, THRESHOLD_M)
    pts = hs.with_unit_vectors(window)
    assigned = hs.assign_clusters(pts, 1, by=["ship_class"])
    summary = hs.summarize_clusters(hs.with_cluster_error(assigned), by=["ship_class"])
    return hs.locate_centers(summary, HOTSPOT_DAY, WINDOW_DAYS, 1)


def hotspots_history(spark, tables_dir):
    """Hotspots of every class for k in 2, 3, 4 over all stored 50 m stays."""
    stays = stored_stays(spark, tables_dir).where(F.col("threshold") == F.lit(THRESHOLD_M))
    return hs.sweep_clusters(stays, SWEEP_KS, HISTORY_START, HISTORY_DAYS)


def cost_by_k(spark, tables_dir, ks=COST_KS):
    """Total squared error per class and k, to choose the number of hotspots."""
    stays = stored_stays(spark, tables_dir).where(F.col("threshold") == F.lit(THRESHOLD_M))
    spots = hs.sweep_clusters(stays, ks, HISTORY_START, HISTORY_DAYS)
    return spots.groupBy("ship_class", F.col("num_cluster").alias("k")).agg(
        F.sum("center_point_num").cast("long").alias("n_stays"),
        F.count(F.lit(1)).cast("int").alias("n_clusters"),
        F.sum("center_sse").alias("total_sse"),
    )


def speed_stay_hotspots(spark, tables_dir):
    """Hotspots (k=3) of the full-history speed stays of every class."""
    stays = track_jobs.speed_stays_history(spark, tables_dir)
    return hs.sweep_clusters(stays, [K], HISTORY_START, HISTORY_DAYS)


def run_hotspot_day(stays: DataFrame, table: str, day, window_size: int, k: int,
                    threshold=THRESHOLD_M, location: str | None = None) -> DataFrame:
    """Daily hotspot job: cluster each class's stays of ``D..D+window`` and
    replace partition ``(D, window_size)`` of the hotspot table."""
    window = scan_stay_window(stays, day, window_size, threshold)
    spots = hs.sweep_clusters(window, [k], day, window_size)
    replace_partition(spots, table, {"pday": day, "window_size": int(window_size)}, location)
    return (
        stays.sparkSession.table(table)
        .where((F.col("pday") == F.lit(day)) & (F.col("window_size") == F.lit(int(window_size))))
        .select(*hs.HOTSPOT_COLUMNS)
    )


def hotspots_for_day(spark, tables_dir):
    table = scratch_table_name("hotspots")
    return run_hotspot_day(stored_stays(spark, tables_dir), table, HOTSPOT_DAY, WINDOW_DAYS, K,
                           THRESHOLD_M, scratch_location(spark, table))


def hotspots_pooled(spark, tables_dir):
    """As the daily hotspot job, but pooling every stored radius."""
    table = scratch_table_name("hotspots_pooled")
    return run_hotspot_day(stored_stays(spark, tables_dir), table, HOTSPOT_DAY, WINDOW_DAYS, K,
                           None, scratch_location(spark, table))
