"""Ships near each other and dense stopping places, against comparing everything with everything.

The tracks and stays built here are made up for these tests.
"""

import math
import random

import numpy as np
import pytest
from moorline.operators.dense_places import dense_places
from moorline.operators.meetings import meetings, side_by_side
from moorline.operators.traffic_density import time_in_cells

R = 6378137.0
STAY_SCHEMA = ("threshold double, ship_class int, mmsi long, latitude_clean double, longitude_clean double, "
               "stay_start_time long, stay_end_time long")


def apart_m(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(np.subtract(lon2, lon1)) / 2) ** 2
    return 2 * R * np.arcsin(np.sqrt(np.minimum(h, 1)))


def test_side_by_side_across_the_meridian_and_over_days(spark):
    day = 86400
    stays = [(50.0, 1, 1, 10.0, 179.9995, 0, 9 * day), (50.0, 1, 2, 10.0, -179.9995, 3 * day - 100, 5 * day),
             (50.0, 1, 3, 10.001, 180.0, 5 * day - 3600, 6 * day), (50.0, 1, 4, 10.0, 180.0, 9 * day - 3599, 99 * day),
             (20.0, 1, 5, 10.0, 180.0, 0, 9 * day), (50.0, 1, 1, 10.0, 180.0, 0, 9 * day)]
    found = side_by_side(spark.createDataFrame(stays, STAY_SCHEMA)).collect()
    assert sorted((r["mmsi_a"], r["mmsi_b"], r["common_start"], r["common_s"]) for r in found) == [
        (1, 2, 3 * day - 100, 2 * day + 100), (1, 2, 3 * day - 100, 2 * day + 100),
        (1, 3, 5 * day - 3600, day + 3600), (1, 3, 5 * day - 3600, day + 3600), (2, 3, 5 * day - 3600, 3600)]


def plain_places(rows, reach=300.0, least=5):
    """For each row: whether it is a core stay, and the set of core rows of its place."""
    lat, lon = np.array([r[3] for r in rows]), np.array([r[4] for r in rows])
    near = [apart_m(lat[i], lon[i], lat, lon) for i in range(len(rows))]
    core = [int((d <= reach).sum()) >= least for d in near]
    place = [None] * len(rows)
    for i in range(len(rows)):
        if core[i] and place[i] is None:
            members, open_ = {i}, [i]
            while open_:
                for j in np.flatnonzero(near[open_.pop()] <= reach):
                    if core[j] and j not in members:
                        members.add(int(j))
                        open_.append(int(j))
            for j in members:
                place[j] = frozenset(members)
    for i in range(len(rows)):
        if not core[i]:
            options = [(near[i][j], lat[j], lon[j], j) for j in np.flatnonzero(near[i] <= reach) if core[j]]
            place[i] = place[min(options)[3]] if options else None
    return core, place


def check_places(rows, found):
    assert len(found) == len(rows)
    at = {tuple(r)[:7]: r for r in found}
    core, place = plain_places(rows)
    names = {}
    for i, row in enumerate(rows):
        r = at[tuple(row)]
        assert r["is_core"] == core[i]
        if place[i] is None:
            assert r["place_id"] is None and r["place_core_stays"] is None and r["place_latitude"] is None
            continue
        assert names.setdefault(place[i], r["place_id"]) == r["place_id"]
        assert r["place_core_stays"] == len(place[i])
    assert len(set(names.values())) == len(names)
    return names


@pytest.mark.parametrize("centre", [(30.0, 122.0), (-17.0, 180.0)])
def test_dense_places_equal_comparing_all_stays(spark, centre):
    rng = random.Random(8)
    rows = []
    for blob in range(12):
        lat, lon = centre[0] + rng.uniform(-0.02, 0.02), centre[1] + rng.uniform(-0.02, 0.02)
        for _ in range(rng.randint(1, 40)):
            x = lon + rng.gauss(0, 0.0015)
            rows.append((50.0, 3, len(rows), lat + rng.gauss(0, 0.0015), x if x < 180 else x - 360, 0, 9))
    found = dense_places(spark.createDataFrame(rows, STAY_SCHEMA), ["threshold", "ship_class"]).collect()
    names = check_places(rows, found)
    assert len(names) > 1
    for r in found:
        if r["place_id"] is not None:
            assert apart_m(r["place_latitude"], r["place_longitude"], *centre) < 10_000


def test_two_crowded_cells_that_touch_at_one_corner_are_one_place(spark):
    # Two lines of stays whose nearest ends, not those nearest to the other cell's middle, are within reach.
    lat = [30 + i * 1e-4 for i in range(12)]
    rows = [(50.0, None, i, la, 122.0, 0, 9) for i, la in enumerate(lat)]
    rows += [(50.0, None, 100 + i, la, 122.0 + 299 / R * 180 / math.pi / math.cos(math.radians(30)), 0, 9)
             for i, la in enumerate(lat)]
    check_places(rows, dense_places(spark.createDataFrame(rows, STAY_SCHEMA), ["threshold", "ship_class"]).collect())


LEG = ("mmsi long, epoch_s long, latitude double, longitude double, next_epoch_s long, next_latitude double, "
       "next_longitude double")


def plain_meetings(tracks, most=500.0):
    """Each second, which ships are near: runs of seconds with the smallest distance."""
    found = []
    names = sorted(tracks)
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            (ta, la, lo), (tb, la2, lo2) = tracks[a], tracks[b]
            t = np.arange(max(ta[0], tb[0]), min(ta[-1], tb[-1]) + 1)
            if not len(t):
                continue
            d = apart_m(np.interp(t, ta, la), np.interp(t, ta, lo), np.interp(t, tb, la2), np.interp(t, tb, lo2))
            near = np.flatnonzero(d <= most)
            for run in np.split(near, np.flatnonzero(np.diff(near) > 1) + 1):
                if len(run):
                    found.append((a, b, t[run[0]], t[run[-1]], d[run].min()))
    return found


@pytest.mark.parametrize("piece_s", [60, 300, 100_000])
def test_meetings_equal_looking_every_second(spark, piece_s):
    rng = random.Random(3)
    tracks, legs = {}, []
    for ship in range(14):
        t, la, lo = [rng.randrange(600)], [20 + rng.uniform(0, 0.03)], [179.98 + rng.uniform(0, 0.03)]
        for _ in range(12):
            t.append(t[-1] + rng.randrange(60, 900))
            la.append(la[-1] + rng.uniform(-0.02, 0.02))
            lo.append(lo[-1] + rng.uniform(-0.02, 0.02))
        tracks[ship] = (t, la, lo)
        west = [x - 360 if x >= 180 else x for x in lo]
        legs += [(ship, t[i], la[i], west[i], t[i + 1], la[i + 1], west[i + 1]) for i in range(12)]
    frame = spark.createDataFrame(legs, LEG)
    # These made-up ships are faster than real ones.
    found = sorted(tuple(r) for r in meetings(frame, 60.0 if piece_s < 1000 else 5.0, piece_s=piece_s).collect())
    expected = [m for m in plain_meetings(tracks) if m[4] < 495]
    assert len(expected) > 20
    for a, b, start, end, distance in expected:
        (best,) = [f for f in found if f[:2] == (a, b) and f[2] <= start + 3 and f[3] >= end - 3]
        assert abs(best[2] - start) <= 3 and abs(best[3] - end) <= 3
        assert abs(best[5] - distance) <= max(15.0, 0.01 * distance)
        assert -180 <= best[7] < 180
    assert len([f for f in found if f[5] < 495]) <= len(plain_meetings(tracks))


def test_time_in_cells_equals_taking_small_steps(spark):
    rng = random.Random(6)
    legs, expected = [], {}
    for i in range(40):
        la, lo, seconds = rng.uniform(-0.03, 0.03), 179.97 + rng.uniform(0, 0.06), rng.randint(1, 3000)
        north, east = (0.0, 0.0) if i % 5 == 0 else (rng.uniform(-0.05, 0.05), rng.uniform(-0.05, 0.05))
        west = [x - 360 if x >= 180 else x for x in (lo, lo + east)]
        legs.append((i % 2 or None, 100, la, west[0], 100 + seconds, la + north, west[1]))
        for k in range(4000):
            done = (k + 0.5) / 4000
            x = math.floor(100 * (lo + done * east))
            cell = (i % 2 or None, math.floor(100 * (la + done * north)), x - 36000 if x >= 18000 else x)
            expected[cell] = expected.get(cell, 0) + seconds / 4000
    found = {(r["ship_class"], r["lat_cell"], r["lon_cell"]): r["ship_seconds"] for r in time_in_cells(
        spark.createDataFrame(legs, LEG.replace("mmsi long", "ship_class int"))).collect()}
    assert abs(sum(found.values()) - sum(leg[4] - leg[1] for leg in legs)) < 1e-6
    for cell in {*found, *expected}:
        assert abs(found.get(cell, 0) - expected.get(cell, 0)) < 5, cell
