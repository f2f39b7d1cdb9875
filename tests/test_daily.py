"""Daily jobs: consecutive loads, reruns and carried voyage starts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from moorline.functions.timecols import local_day
from moorline.plans.cleaning import run_clean_day, stored_tracks
from moorline.plans.stays import (
    SPEED_STAY_COLUMNS,
    radius_stays_day,
    speed_stays_day,
    store_daily_stays,
)
from moorline.plans.track_jobs import clean_history, stored_history
from moorline.sources.tables import read_table
from moorline.sources.workspace import scratch_location, scratch_table_name


def test_consecutive_days_and_rerun(spark, sf001):
    fixes = read_table(spark, sf001, "ais_fixes")
    table = scratch_table_name("clean_check")
    location = scratch_location(spark, table)
    days = [dt.date(2024, 3, 9), dt.date(2024, 3, 10), dt.date(2024, 3, 10)]
    for d in days:
        run_clean_day(fixes, table, d, 20000.0, location)
    stored = spark.table(table)
    per_day = {r.pday: r[1] for r in stored.groupBy("pday").count().collect()}
    expected = {r[0]: r[1] for r in fixes.where(F.col("mmsi").isNotNull())
                .groupBy(local_day("epoch_s")).count().collect()}
    assert per_day == {d: expected[d] for d in days}
    # a voyage under way at midnight keeps the start stored for the day before
    prev = stored.where(F.col("pday") == dt.date(2024, 3, 9)).groupBy("mmsi").agg(
        F.max_by("voyage_start", "epoch_s").alias("carried"))
    first = stored.where((F.col("pday") == dt.date(2024, 3, 10)) & (F.col("voyage_no") == 0))
    joined = first.join(prev, "mmsi")
    assert joined.where(F.col("voyage_start") != F.col("carried")).count() == 0
    assert joined.where(F.col("carried") < F.unix_timestamp(F.lit("2024-03-08 16:00:00"))).count() > 0


def test_daily_stays_rerun_stores_each_stay_once(spark, sf001):
    clean = clean_history(spark, sf001)
    table = scratch_table_name("speed_check")
    location = scratch_location(spark, table)
    for d in ("2024-03-10", "2024-03-11", "2024-03-11"):
        store_daily_stays(speed_stays_day(clean, d, 5.0, 1800), table, d, 5.0, location)
    stored = spark.table(table).select(*SPEED_STAY_COLUMNS)
    assert stored.count() == stored.dropDuplicates(["mmsi", "ship_class", "stay_start_time"]).count()
    days = {r[0] for r in stored.select("pday").distinct().collect()}
    assert days <= {dt.date(2024, 3, 9), dt.date(2024, 3, 10), dt.date(2024, 3, 11)}


def test_daily_chain_runs_from_stored_tables(spark, sf001):
    """Clean, then find both kinds of stays, for three days in a row, each twice."""
    fixes = read_table(spark, sf001, "ais_fixes")
    names = {n: scratch_table_name(n) for n in ("clean", "speed", "radius")}
    places = {n: scratch_location(spark, t) for n, t in names.items()}
    for d in (dt.date(2024, 3, 9), dt.date(2024, 3, 10), dt.date(2024, 3, 11)):
        for _ in range(2):
            run_clean_day(fixes, names["clean"], d, 20000.0, places["clean"])
            clean = spark.table(names["clean"])
            store_daily_stays(speed_stays_day(clean, d, 5.0, 1800), names["speed"], d, 5.0, places["speed"])
            store_daily_stays(radius_stays_day(clean, d, 20.0, 1800), names["radius"], d, 20.0,
                              places["radius"])
    for n in ("speed", "radius"):
        stored = spark.table(names[n])
        assert stored.count() > 0
        assert stored.count() == stored.dropDuplicates(["mmsi", "ship_class", "stay_start_time"]).count()


def test_daily_stays_read_three_days_of_the_clean_table(spark, sf001):
    stored = stored_history(spark, sf001)
    plan = speed_stays_day(stored, "2024-03-10", 5.0, 1800)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(pday" in plan
    got = speed_stays_day(stored, "2024-03-10", 5.0, 1800).drop("stay_id")
    straight = speed_stays_day(clean_history(spark, sf001), "2024-03-10", 5.0, 1800).drop("stay_id")
    assert_same_rows(got.toPandas(), straight.toPandas())


@pytest.mark.parametrize("block_rows", [4, 1000])
def test_stored_tracks_keep_their_order_with_times_in_milliseconds(spark, block_rows):
    times = [100, 100, 5_000_000, 1_700_000_000_000, 1_700_000_000_000, 1_700_000_000_001]
    # Each load numbers its own fixes, so numbers repeat across days.
    rows = [(1, t, n, i) for i, (t, n) in enumerate(zip(times, [1, 2, 1, 1, 2, 3]))]
    clean = spark.createDataFrame(rows[::-1], "mmsi long, epoch_s long, fix_seq long, expected int")
    found = stored_tracks(clean, block_rows).orderBy("fix_seq").collect()
    assert [r.expected for r in found] == list(range(6))
