"""Block-split tracks give exactly the rows of unsplit ones.

``block_rows`` is set far below the vessels' sizes so that every vessel of
the sf0.01 tables is cut into many blocks, and the results are compared
with the reference SQL, which never splits anything.
"""

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_rows
from moorline.operators.hot_tracks import split_hot
from moorline.plans import reference_sql as sql
from moorline.plans.cleaning import CLEAN_COLUMNS, clean_fixes, prepare_fixes
from moorline.plans.stays import SPEED_STAY_COLUMNS, clean_speed_stays
from moorline.sources.tables import read_table


@pytest.fixture(scope="module")
def split_clean(spark, sf001):
    fixes = read_table(spark, sf001, "ais_fixes")
    clean = clean_fixes(fixes, 20000.0, block_rows=150).cache()
    yield clean
    clean.unpersist()


def test_every_vessel_is_split(spark, sf001):
    fixes = prepare_fixes(read_table(spark, sf001, "ais_fixes"))
    cold, hot = split_hot(fixes, 150)
    assert cold.count() == 0
    per_vessel = hot.groupBy("mmsi").agg(F.countDistinct("blk").alias("n"), F.count("*").alias("c"))
    assert per_vessel.where("n < 2").count() == 0
    biggest = hot.groupBy("mmsi", "blk").count().agg(F.max("count")).first()[0]
    assert biggest < 3 * 150


def test_split_cleaning_matches_reference(spark, sf001, split_clean):
    actual = split_clean.select(*CLEAN_COLUMNS).toPandas()
    assert_same_rows(actual, duckdb_rows(sf001, sql.CLEAN_FIXES_HISTORY))


def test_split_track_numbering_is_dense(split_clean):
    seq = split_clean.groupBy("mmsi").agg(
        F.count("*").alias("n"), F.max("fix_seq").alias("mx"), F.countDistinct("fix_seq").alias("d"))
    assert seq.where("n != mx OR n != d").count() == 0


def test_split_speed_stays_match_reference(spark, sf001, split_clean):
    actual = clean_speed_stays(split_clean, 5.0, 1800).toPandas()
    expected = duckdb_rows(sf001, sql.CLEAN_SPEED_STAYS)
    assert [c for c in SPEED_STAY_COLUMNS if c != "stay_id"] == list(expected.columns)
    assert_same_rows(actual, expected)
    assert actual["stay_id"].is_unique


def test_split_radius_stays_match_reference(spark, sf001, split_clean):
    from moorline.plans.stays import clean_radius_stays

    actual = clean_radius_stays(split_clean, 50.0, 1800).toPandas()
    assert_same_rows(actual, duckdb_rows(sf001, sql.CLEAN_RADIUS_STAYS))


def test_split_radius_sweep_matches_reference(spark, sf001, split_clean):
    from moorline.plans.stays import clean_radius_stays

    actual = clean_radius_stays(split_clean, [10.0, 20.0, 50.0], 1800).toPandas()
    assert_same_rows(actual, duckdb_rows(sf001, sql.CLEAN_RADIUS_STAYS_BY_THRESHOLD))


def test_split_daily_distance_matches_reference(spark, sf001, split_clean):
    from moorline.plans.stays import daily_distance

    actual = daily_distance(split_clean).toPandas()
    assert_same_rows(actual, duckdb_rows(sf001, sql.DISTANCE_BY_DAY), rel=1e-9, abs_tol=1e-4)


@pytest.fixture(scope="module")
def split_tracks(spark, sf001):
    from moorline.plans.cleaning import segmented_fixes

    tracks = segmented_fixes(read_table(spark, sf001, "ais_fixes"), block_rows=150).cache()
    yield tracks
    tracks.unpersist()


def test_split_raw_legs_match_reference(spark, sf001, split_tracks):
    from moorline.plans.stays import track_legs

    actual = track_legs(split_tracks, "latitude", "longitude").select(
        "mmsi", "epoch_s", "sys_timestamp", "srcid", "latitude", "longitude", "prev_latitude",
        "prev_longitude", "prev_epoch_s", "speed_mps").toPandas()
    assert_same_rows(actual, duckdb_rows(sf001, sql.LEGS_WITH_SPEED))


def test_split_raw_runs_equal_unsplit_runs(spark, sf001, split_tracks):
    from moorline.plans.cleaning import segmented_fixes
    from moorline.plans.stays import track_runs

    cols = ["mmsi", "fix_seq", "is_slow", "run_no", "run_id"]
    split = track_runs(split_tracks, 5.0, "latitude", "longitude").select(*cols)
    whole = track_runs(segmented_fixes(read_table(spark, sf001, "ais_fixes")), 5.0,
                       "latitude", "longitude").select(*cols)
    assert split.count() == whole.count()
    assert split.exceptAll(whole).count() == 0


def test_split_raw_speed_stays_match_reference(spark, sf001, split_tracks):
    actual = clean_speed_stays(split_tracks, 5.0, 1800, "latitude", "longitude").toPandas()
    expected = duckdb_rows(sf001, sql.RAW_SPEED_STAYS)
    assert_same_rows(actual, expected)


def test_a_track_just_above_the_limit_is_shared_by_many_tasks(spark):
    fixes = spark.range(160).selectExpr("1L AS mmsi", "id * 60 AS epoch_s")
    _, hot = split_hot(fixes, 150)
    sizes = [r["count"] for r in hot.groupBy("blk").count().collect()]
    assert sum(sizes) == 160 and len(sizes) > 7
