"""Each deterministic job against its reference SQL, run by DuckDB on the
same tables at sf0.01."""

import pytest

from frames import assert_same_rows, duckdb_rows
from moorline.plans import (
    packed_jobs,
    reference_sql as sql,
    stay_table_jobs,
    track_jobs,
)


def test_single_centres_match_reference_sql(spark, sf001):
    actual = stay_table_jobs.single_centres(spark, sf001).toPandas()
    expected = duckdb_rows(sf001, sql.SINGLE_CENTRES)
    cols = [c for c in expected.columns]
    assert_same_rows(actual, expected, cols)
    assert actual["center_id"].is_unique


LABELLED_CASES = {
    "packed_radius_stays": (packed_jobs.packed_radius_stays, sql.PACKED_RADIUS_STAYS),
    "packed_radius_stays_strict": (packed_jobs.packed_radius_stays_strict,
                                   sql.PACKED_RADIUS_STAYS_STRICT),
    "flat_packed_stays": (packed_jobs.flat_stays, sql.FLAT_PACKED_STAYS),
    "clean_radius_stays": (track_jobs.radius_stays_history, sql.CLEAN_RADIUS_STAYS),
    "clean_radius_stays_day": (track_jobs.radius_stays_for_day, sql.CLEAN_RADIUS_STAYS_FOR_DAY),
    "clean_radius_sweep": (track_jobs.radius_stays_by_threshold,
                           sql.CLEAN_RADIUS_STAYS_BY_THRESHOLD),
    "midnight": (track_jobs.midnight_crossings, sql.MIDNIGHT_CROSSINGS),
    "clean_speed_stays": (track_jobs.speed_stays_history, sql.CLEAN_SPEED_STAYS),
    "clean_speed_stays_day": (track_jobs.speed_stays_for_day, sql.CLEAN_SPEED_STAYS_FOR_DAY),
    "clean_speed_sweep": (track_jobs.speed_stays_by_threshold, sql.CLEAN_SPEED_STAYS_BY_THRESHOLD),
}


@pytest.mark.parametrize("name", sorted(LABELLED_CASES))
def test_stay_job_matches_reference_sql(spark, sf001, name):
    """Stays against the rule written as SQL; free labels (stay_id) are not compared."""
    job, query = LABELLED_CASES[name]
    actual = job(spark, sf001).toPandas()
    expected = duckdb_rows(sf001, query)
    assert [c for c in actual.columns if c != "stay_id"] == list(expected.columns)
    assert_same_rows(actual, expected)
    if "stay_id" in actual.columns:
        assert actual.groupby("threshold")["stay_id"].apply(lambda s: s.is_unique).all()
