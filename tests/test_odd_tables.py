"""Laws that must hold on the small tables with NULLs, repeated rows and keys."""

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from moorline.functions.timecols import local_day
from moorline.plans import fix_reports, packed_jobs, stay_table_jobs, track_jobs
from moorline.sources.tables import read_table


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_cleaning_keeps_every_row_with_an_id(spark, odd):
    fixes = read_table(spark, odd, "ais_fixes")
    expected = fixes.where(F.col("mmsi").isNotNull()).count()
    clean = track_jobs.clean_fixes_history(spark, odd)
    assert clean.count() == expected
    bad = clean.where(F.col("latitude_clean").isNull() != F.col("longitude_clean").isNull())
    assert bad.count() == 0


def test_voyages_do_not_overlap(spark, odd):
    v = track_jobs.voyage_table(spark, odd).orderBy("mmsi", "voyage_start").collect()
    for a, b in zip(v, v[1:]):
        if a.mmsi == b.mmsi:
            assert b.voyage_start - a.voyage_end > 86400
            assert b.voyage_no == a.voyage_no + 1


def test_dedupe_counts_every_stored_row(spark, odd):
    out = stay_table_jobs.deduplicated_stays(spark, odd)
    total = read_table(spark, odd, "stay_points").count()
    assert out.agg(F.sum("n_copies")).first()[0] == total
    assert out.count() == out.dropDuplicates([c for c in out.columns if c != "n_copies"]).count()


def test_packed_tracks_hold_every_valid_fix(spark, odd):
    packed = track_jobs.packed_fix_tracks(spark, odd)
    valid = track_jobs.track_columns(spark, odd).where(
        F.col("mmsi").isNotNull() & F.col("latitude").isNotNull())
    assert packed.agg(F.sum("n_fixes")).first()[0] == valid.count()


def test_nested_stays_have_one_row_per_track(spark, odd):
    nested = packed_jobs.nested_stays(spark, odd)
    assert nested.count() == read_table(spark, odd, "packed_tracks").count()
    flat = packed_jobs.packed_radius_stays(spark, odd)
    assert nested.agg(F.sum(F.size("stays"))).first()[0] == flat.count()


def test_radius_stays_of_a_track_do_not_overlap(spark, odd):
    """A track's stays share no fix: the next starts at or after the previous
    one's end (the same second when two fixes share it)."""
    one_type = read_table(spark, odd, "ais_fixes").groupBy("mmsi").agg(
        F.countDistinct(F.coalesce("ship_type", F.lit(-1))).alias("n")).where("n = 1").select("mmsi")
    stays = track_jobs.radius_stays_history(spark, odd).join(one_type, "mmsi").orderBy(
        "mmsi", "stay_start_time").collect()
    for a, b in zip(stays, stays[1:]):
        if a.mmsi == b.mmsi:
            assert b.stay_start_time >= a.stay_end_time


def test_approximate_answers_are_within_bounds(spark, odd):
    approx = {r.pday: r.approx_vessels for r in fix_reports.approx_vessels_by_day(spark, odd).collect()}
    fixes = read_table(spark, odd, "ais_fixes").where(F.col("mmsi").isNotNull())
    exact = {r[0]: r[1] for r in fixes.groupBy(local_day("epoch_s")).agg(
        F.countDistinct("mmsi")).collect()}
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_results_do_not_depend_on_input_partitioning(spark, odd):
    from moorline.plans.cleaning import CLEAN_COLUMNS, clean_fixes
    from moorline.plans.stays import clean_radius_stays, clean_speed_stays

    fixes = read_table(spark, odd, "ais_fixes")
    shuffled = fixes.repartition(7, F.rand(seed=3))
    one = fixes.coalesce(1)
    a, b = clean_fixes(shuffled, 20000.0), clean_fixes(one, 20000.0)
    cols = CLEAN_COLUMNS + ["fix_seq"]
    assert a.select(*cols).exceptAll(b.select(*cols)).count() == 0
    assert b.select(*cols).exceptAll(a.select(*cols)).count() == 0
    for stays in (lambda c: clean_speed_stays(c, 5.0, 1800).drop("stay_id"),
                  lambda c: clean_radius_stays(c, 50.0, 1800)):
        sa, sb = stays(a), stays(b)
        assert sa.exceptAll(sb).count() == 0 and sb.exceptAll(sa).count() == 0
