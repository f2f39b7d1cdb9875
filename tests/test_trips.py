"""The ledger of trips and usual routes: against reference SQL, and for made-up trips."""

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_rows
from moorline.functions.geo import haversine_m
from moorline.plans import traffic_jobs, trip_jobs, trip_sql


@pytest.mark.parametrize("job, sql", [
    (trip_jobs.trip_ledger, trip_sql.TRIP_LEDGER), (trip_jobs.typical_routes, trip_sql.TYPICAL_ROUTES)])
def test_trips_match_reference_sql(spark, sf001, job, sql):
    actual, expected = job(spark, sf001).toPandas(), duckdb_rows(sf001, sql)
    assert list(actual.columns) == list(expected.columns)
    assert_same_rows(actual, expected, abs_tol=0.001)


def made_up(spark, fixes, trips):
    """Legs of one vessel's ``(epoch_s, latitude, longitude)`` and its ``(departed, arrived)`` trips."""
    rows = [(1, i, *fix, *(fixes[i - 1] if i else (None,) * 3)) for i, fix in enumerate(fixes)]
    legs = spark.createDataFrame(rows, "mmsi long, fix_seq long, epoch_s long, latitude_clean double, longitude_clean double, "
                                 "prev_epoch_s long, prev_latitude double, prev_longitude double")
    legs = legs.withColumn("leg_m", haversine_m("prev_latitude", "prev_longitude", "latitude_clean", "longitude_clean"))
    made = spark.createDataFrame([(1, n, *trip) for n, trip in enumerate(trips)],
                                 "mmsi long, trip_no int, departed long, arrived long")
    return made.select("*", *[F.lit(1799 if "lon" in c else 0).alias(c) for c in traffic_jobs.PLACES]), legs


def test_fixes_of_a_shared_second_belong_to_both_trips(spark):
    made, legs = made_up(spark, [(0, 0.0, 0.0), (50, 0.0, 1.0), (50, 0.0, 2.0), (99, 0.0, 3.0)], [(0, 50), (50, 99), (99, 50)])
    found = trip_jobs.fixes_of_trips(made, legs, stretch_s=30).collect()
    assert sorted((r.trip_no, r.fix_seq, r.prev_epoch_s) for r in found if r.leg_m) == [
        (0, 1, 0), (0, 2, 50), (1, 2, 50), (1, 3, 50)]
    assert len(found) == 6


def test_positions_go_over_the_180th_meridian(spark):
    made, legs = made_up(spark, [(0, 0.0, 170.0), (9, 0.0, 179.0), (11, 0.0, 179.0), (20, 0.0, -179.0), (30, 0.0, -170.0)], [(9, 30)])
    found = trip_jobs.routes(made, legs).orderBy("step").collect()
    assert [r.step for r in found] == list(range(11)) and {r.n_trips for r in found} == {1}
    assert [round(r.longitude % 360, 6) for r in found] == [round(179 + 1.1 * k, 6) for k in range(11)]
    assert all(r.spread_m < 0.01 for r in found)
