"""Declared destinations and recent activity: against reference SQL, and for made-up tracks."""

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_rows
from moorline.operators import asof
from moorline.plans import cleaning, lookback_jobs, lookback_sql, track_jobs


def test_declared_destinations_match_reference_sql(spark, sf001):
    actual = lookback_jobs.declared_destinations(spark, sf001).toPandas()
    expected = duckdb_rows(sf001, lookback_sql.DECLARED_DESTINATIONS)
    assert list(actual.columns) == list(expected.columns)
    assert actual["destid"].notna().sum() > 10 and actual["eta"].notna().sum() > 10
    assert_same_rows(actual, expected)


def test_activity_matches_reference_sql(spark, sf001):
    actual = lookback_jobs.activity_last_24h(spark, sf001).toPandas()
    expected = duckdb_rows(sf001, lookback_sql.ACTIVITY_LAST_24H)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, abs_tol=0.01)


def test_activity_of_split_tracks_is_the_same(spark, sf001):
    fixes = track_jobs.fixes(spark, sf001).where("mmsi % 7 = 0 OR mmsi = 123456789")
    whole = lookback_jobs.recent_activity(cleaning.clean_fixes(fixes, 20000.0)).toPandas()
    split = lookback_jobs.recent_activity(cleaning.clean_fixes(fixes, 20000.0, block_rows=150)).toPandas()
    assert_same_rows(split, whole, abs_tol=0.01)


@pytest.mark.parametrize("stretch_s", [10, 1000])
def test_last_marks_are_carried_over_stretches_of_time(spark, stretch_s):
    marks = spark.createDataFrame(
        [(1, 5, 2, "b", None), (1, 5, 1, "a", "x"), (1, 40, 1, None, "y"), (1, 95, 1, "c", None), (2, 7, 1, "z", None)],
        "mmsi long, at long, n int, p string, q string")
    rows = spark.createDataFrame([(1, t) for t in (5, 6, 40, 41, 95, 96, 300, 300)] + [(3, 50)], "mmsi long, t long")
    found = asof.last_before(rows, "t", marks, ["p", "q"], order=["n"], stretch_s=stretch_s).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, 5, None, None), (1, 6, "b", "x"), (1, 40, "b", "x"), (1, 41, "b", "y"), (1, 95, "b", "y"),
        (1, 96, "c", "y"), (1, 300, "c", "y"), (1, 300, "c", "y"), (3, 50, None, None)], key=str)


def test_running_totals_go_on_over_stretches_of_time(spark):
    track = spark.range(50).select((F.col("id") % 2).alias("mmsi"), F.col("id").alias("t"), F.col("id").alias("v"))
    found = asof.running_totals(track, "t", "t", {"total": "v"}, stretch_s=7).collect()
    assert len(found) == 50
    assert all(r["total"] == sum(range(r["t"] % 2, r["t"] + 1, 2)) for r in found)
