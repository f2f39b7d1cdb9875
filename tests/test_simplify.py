"""Thinned-out tracks keep what they promise, whatever the size of their pieces."""

import math

import pytest
from pyspark.sql import functions as F

from moorline.operators.simplify import simplify_tracks
from moorline.plans import track_jobs


def metres_off(fix, before, after):
    """Distance of a fix from its place on the line between two others, one fix at a time."""
    span = after[0] - before[0]
    done = (fix[0] - before[0]) / span if span else 0.0
    lat = before[1] + done * (after[1] - before[1])
    lon = before[2] + done * ((after[2] - before[2] + 180) % 360 - 180)
    a, b = math.radians(fix[1]), math.radians(lat)
    h = math.sin((a - b) / 2) ** 2 + math.cos(a) * math.cos(b) * math.sin(math.radians(fix[2] - lon) / 2) ** 2
    return 2 * 6378137 * math.asin(math.sqrt(h))


def check(track, kept, limit_m):
    """All left out are near their line, counted rightly, and no kept fix is needless."""
    voyages, chosen = {}, {}
    for r in track.collect():
        voyages.setdefault((r.mmsi, r.voyage_start), []).append((r.epoch_s, r.lat, r.lon, r.fix_seq))
    for r in kept.collect():
        chosen.setdefault((r.mmsi, r.voyage_start), []).append((r.fix_seq, r.n_left_out))
    assert set(voyages) == set(chosen)
    for key, fixes in voyages.items():
        fixes.sort(key=lambda f: f[3])
        at = {f[3]: i for i, f in enumerate(fixes)}
        marks = [at[seq] for seq, _ in sorted(chosen[key])]
        assert (marks[0], marks[-1]) == (0, len(fixes) - 1)
        assert [n for _, n in sorted(chosen[key])] == [0, *[b - a - 1 for a, b in zip(marks, marks[1:])]]

        def worst(i, j):
            return max((metres_off(f, fixes[i], fixes[j]) for f in fixes[i + 1:j]), default=0.0)
        assert all(worst(i, j) < limit_m + 0.01 for i, j in zip(marks, marks[1:]))
        assert all(worst(i, j) > limit_m - 0.01 for i, j in zip(marks, marks[2:]))


@pytest.mark.parametrize("piece_fixes", [40, 10_000])
def test_tracks_can_be_restored_and_hold_nothing_needless(spark, sf001, piece_fixes):
    track = track_jobs.clean_history(spark, sf001).where("latitude_clean IS NOT NULL").select(
        "mmsi", "voyage_start", "fix_seq", "epoch_s", F.col("latitude_clean").alias("lat"),
        F.col("longitude_clean").alias("lon")).cache()
    check(track, simplify_tracks(track, 50.0, piece_fixes), 50.0)


def test_a_ship_at_rest_keeps_two_fixes_however_many_pieces(spark):
    track = spark.range(1, 400).selectExpr(
        "7L AS mmsi", "0L AS voyage_start", "id AS fix_seq", "id * 60 AS epoch_s", "10.0D AS lat",
        "CASE WHEN id % 2 = 0 THEN 180.0D ELSE -179.9999D END AS lon")
    kept = simplify_tracks(track, 50.0, piece_fixes=20).orderBy("fix_seq").collect()
    assert [(r.fix_seq, r.n_left_out) for r in kept] == [(1, 0), (399, 397)]
