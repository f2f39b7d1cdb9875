"""Hand-derived cases for the operators' boundary rules, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Row

from moorline.functions.geo import haversine_m
from moorline.functions.ship import ship_class
from moorline.functions.timecols import local_day
from moorline.operators import hotspots as hs
from moorline.operators import radius_stays as rs
from moorline.operators import smoothing, voyages
from moorline.plans.cleaning import clean_fixes

FIX_SCHEMA = (
    "sys_timestamp bigint, mmsi bigint, epoch_s bigint, nav_status int, rot double, sog double, "
    "pos_acc int, longitude double, latitude double, cog double, true_head double, eta string, "
    "destid string, srcid string, distance double, speed double, draught double, ship_type int"
)


def fixes(spark, rows):
    """Fixes of the given (mmsi, epoch_s, latitude, longitude[, ship_type]) tuples."""
    full = []
    for r in rows:
        mmsi, t, lat, lon = r[:4]
        code = r[4] if len(r) > 4 else 70
        full.append((t, mmsi, t, 0, 0.0, 0.0, 1, lon, lat, 0.0, 0.0, None, None, "RX01",
                     0.0, 0.0, 0.0, code))
    return spark.createDataFrame(full, FIX_SCHEMA)


def test_local_day_is_independent_of_session_zone(spark):
    df = spark.createDataFrame([(1480607999,), (1480608000,), (0,)], "epoch_s bigint")
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        days = [r[0] for r in df.select(local_day("epoch_s")).collect()]
        assert days == [dt.date(2016, 12, 1), dt.date(2016, 12, 2), dt.date(1970, 1, 1)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_ship_class_folding(spark):
    df = spark.createDataFrame([(c,) for c in (7, 70, 99, 100, 704, 1004, None, -5)], "t int")
    folded = [r[0] for r in df.select(ship_class("t")).collect()]
    unfolded = [r[0] for r in df.select(ship_class("t", fold=False)).collect()]
    assert folded == [0, 7, 9, 1, 7, 10, None, -1]
    assert unfolded == [0, 7, 9, 10, 70, 100, None, -1]


def test_haversine_cases(spark):
    df = spark.createDataFrame(
        [(0.0, 0.0, 0.0, 1.0), (0.0, 179.5, 0.0, -179.5), (0.0, 0.0, 0.0, 180.0), (0.0, 0.0, 0.0, None)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(111319.49, abs=0.01)
    assert got[1] == pytest.approx(111319.49, abs=0.01)
    assert got[2] == pytest.approx(20037508.34, abs=0.01)
    assert got[3] is None


def test_voyage_split_is_strictly_above_one_day(spark):
    df = fixes(spark, [(1, 0, 0.0, 0.0), (1, 86400, 0.0, 0.0), (1, 172801, 0.0, 0.0)])
    out = voyages.segment_voyages(df).orderBy("epoch_s").select("voyage_no", "voyage_start").collect()
    assert [tuple(r) for r in out] == [(0, 0), (0, 0), (1, 172801)]


def _segmented_values(spark, values):
    rows = [(1, i * 60, v, 0.0) for i, v in enumerate(values)]
    return voyages.segment_voyages(fixes(spark, rows))


def test_rolling_mean_and_median_of_six_values(spark):
    seg = _segmented_values(spark, [1.0, 9.0, 2.0, 8.0, 3.0, 7.0])
    mean = smoothing.rolling_mean(seg).orderBy("fix_seq").select("lat_mean").collect()
    med = smoothing.rolling_median(seg).orderBy("fix_seq").select("lat_median").collect()
    assert [r[0] for r in mean] == pytest.approx([4.6, 5, 5, 5, 5, 5.8])
    assert [r[0] for r in med] == pytest.approx([3, 5, 5, 5, 5, 7])


def test_constant_voyage_is_unchanged_and_single_spike_disappears(spark):
    seg = _segmented_values(spark, [5.0] * 12)
    out = smoothing.smooth_median(smoothing.smooth_mean(seg)).select("lat_mean", "lat_median")
    assert all(r[0] == pytest.approx(5.0) and r[1] == 5.0 for r in out.collect())
    spiky = _segmented_values(spark, [5.0] * 4 + [6.0] + [5.0] * 4)
    med = smoothing.rolling_median(spiky).select("lat_median").collect()
    assert all(r[0] == 5.0 for r in med)


def test_repair_takes_median_above_limit_or_without_bias(spark):
    df = spark.createDataFrame(
        [(10.0, 1.0, 2.0, 3.0, 4.0), (10.0 + 1e-9, 1.0, 2.0, 3.0, 4.0), (None, 1.0, 2.0, 3.0, 4.0)],
        "bias_m double, latitude double, longitude double, lat_median double, lon_median double",
    )
    out = smoothing.repair_outliers(df, 10.0).select(
        "latitude_clean", "longitude_clean", "repaired").collect()
    assert [tuple(r) for r in out] == [(1.0, 2.0, False), (3.0, 4.0, True), (3.0, 4.0, True)]


def test_cleaning_keeps_every_row_with_an_id(spark):
    rows = [(1, i * 60, 10.0 + (0.5 if i == 7 else 0.0), 20.0) for i in range(15)]
    rows += [(2, 0, 91.0, 181.0), (None, 5, 1.0, 1.0)]
    out = clean_fixes(fixes(spark, rows), 20000.0)
    assert out.count() == 16
    spike = out.where(F.col("mmsi") == 1).orderBy("fix_seq").collect()[7]
    assert spike.repaired and spike.latitude_clean == pytest.approx(10.0)
    sentinel = out.where(F.col("mmsi") == 2).first()
    assert sentinel.latitude is None and sentinel.latitude_clean is None


# Radius-stay cases on the equator: 0.0001 degrees of longitude is about 11.13 m.
RADIUS_CASES = [
    ("late exit fix", [0, 0.0001, 0.0002, 0.01], [0, 100, 200, 1000], 1,
     [(0.00005, 0, 200)], []),
    ("exact size rejected", [0, 0.0001, 0.0002, 0.01], [0, 100, 200, 1000], 3,
     [(0.0001, 100, 200)], []),
    ("never leaves", [0, 0.0001, 0.0002, 0.0003], [0, 200, 400, 600], 1,
     [(0.00005, 0, 400)], [(0.00015, 0, 600)]),
    ("exactly the minimum", [0, 0, 0], [0, 150, 300], 1, [], []),
    ("one member", [0, 1], [0, 1000], 2, [(0.0, 0, 0)], []),
    ("single fix", [0], [0], 1, [], []),
]


@pytest.mark.parametrize("case", RADIUS_CASES, ids=[c[0] for c in RADIUS_CASES])
def test_radius_scan_rules(case):
    _, lons, times, skip, compat, strict = case
    lats = [0.0] * len(lons)
    for rule, expected in (("compat", compat), ("strict", strict)):
        got = rs.scan_track(times, lats, lons, 50.0, 300, skip, rule)
        assert [(pytest.approx(lo, abs=1e-12), s, e) for (_, lo, s, e) in got] == expected, rule


def test_radius_stays_nested_keeps_tracks_without_stays(spark):
    # made-up packed tracks: one unordered with a NULL entry, one too short
    tracks = spark.createDataFrame([
        Row(mmsi=1, ship_type=70, pday=dt.date(2024, 3, 10), epoch_s=[400, 0, 200, 600, 300],
            lat=[0.0, 0.0, 0.0, 0.0, None], lon=[0.0002, 0.0, 0.0001, 0.0003, 5.0]),
        Row(mmsi=2, ship_type=None, pday=dt.date(2024, 3, 10), epoch_s=[0], lat=[0.0], lon=[0.0]),
    ], "mmsi bigint, ship_type int, pday date, epoch_s array<bigint>, lat array<double>, "
       "lon array<double>")
    nested = rs.radius_stays_nested(tracks, 50.0, 300).orderBy("mmsi").collect()
    assert len(nested) == 2 and nested[1].stays == []
    assert [(s.stay_start_time, s.stay_end_time) for s in nested[0].stays] == [(0, 400)]
    flat = rs.radius_stays(tracks, 50.0, 300).collect()
    assert len(flat) == 1 and flat[0].ship_class == 7 and flat[0].threshold == 50.0


def test_centre_across_the_antimeridian(spark):
    df = spark.createDataFrame([(0, 0.0, 179.0), (0, 0.0, -179.0)],
                               "ship_class int, latitude_clean double, longitude_clean double")
    pts = hs.with_unit_vectors(df)
    assigned = hs.assign_clusters(pts, 1, by=["ship_class"])
    summary = hs.summarize_clusters(hs.with_cluster_error(assigned), by=["ship_class"])
    row = hs.locate_centers(summary, "2024-03-10", 2, 1).first()
    assert row.center_latitude == pytest.approx(0.0, abs=1e-12)
    assert abs(row.center_longitude) == pytest.approx(180.0)
    assert row.center_point_num == 2
    assert row.center_sse == pytest.approx(2 * math.sin(math.radians(1)) ** 2)


def test_sweep_laws(spark):
    rows = [(c, 10.0 + dx, 120.0 + dy) for c in (1, 2) for dx in (0.0, 0.01, 5.0, 5.01)
            for dy in (0.0, 0.02)] + [(3, 0.0, 0.0)]
    stays = spark.createDataFrame(rows, "ship_class int, latitude_clean double, longitude_clean double")
    spots = hs.sweep_clusters(stays, [2, 3], "2024-03-01", 31).collect()
    for c, n in ((1, 8), (2, 8), (3, 1)):
        for k in (2, 3):
            mine = [r for r in spots if r.ship_class == c and r.num_cluster == k]
            assert 1 <= len(mine) <= k
            assert sum(r.center_point_num for r in mine) == n
    assert len({r.center_id for r in spots}) == len(spots)


def test_assign_clusters_with_fewer_points_than_k(spark):
    df = spark.createDataFrame([(1.0, 120.0), (1.0, 120.0), (2.0, 121.0)],
                               "latitude_clean double, longitude_clean double")
    out = hs.assign_clusters(hs.with_unit_vectors(df), 3).collect()
    assert len(out) == 3 and len({r.cluster for r in out}) == 2
    same = [r for r in out if r.latitude_clean == 1.0]
    assert same[0].cluster == same[1].cluster
