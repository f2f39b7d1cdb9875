"""Physical plans have the shape the design relies on."""

from pyspark.sql import functions as F

from moorline.functions.schema import AIS_COLUMNS, AIS_SCHEMA
from moorline.operators.radius_stays import _segment_rows
from moorline.plans import stay_table_jobs, track_jobs
from moorline.plans.cleaning import clean_fixes
from moorline.plans.lookback_jobs import declarations
from moorline.plans.stays import clean_speed_stays_sweep, last_of_each_second


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_speed_stays_shuffle_once(spark, sf001):
    plan = plan_of(track_jobs.speed_stays_history(spark, sf001))
    # one shuffle by vessel for all windows, one for the stays' aggregation
    assert plan.count("Exchange hashpartitioning(mmsi") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_radius_stays_reuse_the_vessel_shuffle(spark, sf001):
    plan = plan_of(track_jobs.radius_stays_history(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "FlatMapGroupsInPandas" in plan


def test_daily_scan_pushes_the_time_filter(spark, sf001):
    plan = plan_of(track_jobs.fixes_of_load_day(spark, sf001))
    assert "PushedFilters: [IsNotNull(epoch_s), GreaterThanOrEqual(epoch_s," in plan


def test_stay_window_pushes_filters_and_prunes_columns(spark, sf001):
    df = stay_table_jobs.stays_in_window(spark, sf001).select("mmsi", F.col("stay_time"))
    plan = plan_of(df)
    # the plan string shortens the list; the filters on all three columns reach the scan
    assert "PushedFilters: [IsNotNull(pday), IsNotNull(threshold), IsNotNull(ship_class), " \
        "GreaterThanOrEqual(pday,2024-03-10" in plan
    assert "ReadSchema: struct<mmsi:bigint,ship_class:int,stay_time:bigint,pday:date,threshold:double>" in plan


def test_parts_of_split_tracks_are_read_again_not_computed_again(spark):
    row = dict.fromkeys(AIS_COLUMNS) | {"sys_timestamp": 6, "latitude": 1.0, "longitude": 2.0}
    rows = [tuple((row | {"mmsi": m, "epoch_s": t}).values()) for m, n in ((1, 9), (2, 2)) for t in range(0, n * 60, 60)]
    kept = last_of_each_second(clean_fixes(spark.createDataFrame(rows, AIS_SCHEMA), 20000.0, block_rows=4))
    split = kept.where("_block_split")
    assert split.count() == 9
    assert "Window" not in split._jdf.queryExecution().optimizedPlan().toString()


def test_a_mean_and_a_median_pass_share_their_window(spark, sf001):
    plan = plan_of(track_jobs.clean_fixes_history(spark, sf001))
    # two windows for the voyages, five for the passes
    assert plan.count("Window [") == 7


def test_speed_thresholds_are_told_apart_after_all_windows(spark, sf001):
    stays = clean_speed_stays_sweep(track_jobs.clean_history(spark, sf001), (0.0, 5.0, 10.0), 1800)
    plan = plan_of(stays)
    assert "Window [" not in plan[:plan.index("Generate inline")]


def test_declarations_of_one_second_are_found_without_sorting_reports_twice(spark, sf001):
    plan = plan_of(declarations(track_jobs.fixes(spark, sf001)))
    assert "SortAggregate" not in plan and plan.count("Sort [") == 1


def test_cleaning_keeps_its_tasks_however_few_bytes_they_read(spark, sf001):
    clean = track_jobs.clean_fixes_history(spark, sf001)
    assert clean.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_split_tracks_are_numbered_once_before_they_are_cut_at_jumps(spark):
    hot = spark.range(12).selectExpr(
        "1L AS mmsi", "70 AS ship_type", "id AS _ord", "id * 60 AS epoch_s", "CAST(id DIV 5 AS DOUBLE) AS _lat",
        "0D AS _lon", "CAST(id DIV 4 AS INT) AS blk")
    segments = _segment_rows(hot, 100.0)
    # one window within blocks and one over the table of blocks
    assert segments._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 2
    assert sorted(r._seg for r in segments.where("NOT _look").collect()) == [0] * 5 + [1] * 5 + [2] * 2
