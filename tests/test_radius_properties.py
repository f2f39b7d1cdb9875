"""Properties of the radius-stay scan on random tracks (no Spark needed).

* the block-wise exit search equals a plain search over all later fixes;
* cutting a track where two consecutive fixes are more than twice the
  radius apart, and scanning each piece with the next piece's first fix as
  lookahead, gives exactly the stays of the whole track.
"""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from moorline.functions.geo import EARTH_RADIUS_M
from moorline.operators.radius_stays import TrackScan, scan_track

RADIUS = 50.0
MIN_S = 300


def _dist(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        (math.radians(b[1]) - math.radians(a[1])) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(h, 1.0)))


def naive(t, pts, rule, skip=1):
    """The rule written out directly, one comparison at a time."""
    n, out, i = len(t), [], 0
    while (i < n - 1) if rule == "compat" else (i < n):
        j = next((k for k in range(i + 1, n) if _dist(pts[i], pts[k]) > RADIUS),
                 n - 1 if rule == "compat" else n)
        if rule == "compat":
            ok = t[j] - t[i] > MIN_S and j - i != skip
            members = pts[i:j - 1] or [pts[i]]
        else:
            ok = t[j - 1] - t[i] > MIN_S and j - i > skip
            members = pts[i:j]
        if ok:
            out.append((sum(p[0] for p in members) / len(members),
                        sum(p[1] for p in members) / len(members), t[i], t[j - 1]))
            i = j
        else:
            i += 1
    return out


# a random walk in metres-sized steps, with occasional long jumps
steps = st.lists(
    st.tuples(st.integers(0, 400), st.sampled_from([0.0, 0.0001, 0.0003, -0.0002, 0.002]),
              st.sampled_from([0.0, 0.0001, -0.0001, 0.0004, 0.003])),
    min_size=1, max_size=60,
)


def _track(walk):
    t, pts, lat, lon, now = [], [], 10.0, 20.0, 0
    for dt, dlat, dlon in walk:
        now, lat, lon = now + dt, lat + dlat, lon + dlon
        t.append(now)
        pts.append((lat, lon))
    return t, pts


def _close(a, b):
    return len(a) == len(b) and all(
        x[2:] == y[2:] and math.isclose(x[0], y[0], abs_tol=1e-12)
        and math.isclose(x[1], y[1], abs_tol=1e-12) for x, y in zip(a, b))


@settings(max_examples=150, deadline=None)
@given(steps, st.sampled_from(["compat", "strict"]))
def test_scan_equals_naive_rule(walk, rule):
    t, pts = _track(walk)
    got = scan_track(t, [p[0] for p in pts], [p[1] for p in pts], RADIUS, MIN_S, 1, rule)
    assert _close(got, naive(t, pts, rule))


@settings(max_examples=150, deadline=None)
@given(steps, st.sampled_from(["compat", "strict"]))
def test_cutting_at_long_jumps_changes_nothing(walk, rule):
    t, pts = _track(walk)
    lat = np.array([p[0] for p in pts])
    lon = np.array([p[1] for p in pts])
    whole = scan_track(t, lat, lon, RADIUS, MIN_S, 1, rule)
    cuts = [k for k in range(1, len(t)) if _dist(pts[k - 1], pts[k]) > 2 * RADIUS]
    starts, pieces = [0, *cuts], []
    for a, b in zip(starts, [*cuts, len(t)]):
        last = b == len(t)
        stop = b if last else b + 1
        pieces += scan_track(t[a:stop], lat[a:stop], lon[a:stop], RADIUS, MIN_S, 1, rule,
                             None if last else b - a)
    assert _close(pieces, whole)


@settings(max_examples=150, deadline=None)
@given(steps, st.sampled_from(["compat", "strict"]), st.integers(1, 9))
def test_track_in_pieces_gives_the_same_stays(walk, rule, size):
    t, pts = _track(walk)
    lat, lon = [p[0] for p in pts], [p[1] for p in pts]
    scan = TrackScan(RADIUS, MIN_S, 1, rule)
    for a in range(0, len(t), size):
        scan.add(t[a:a + size], lat[a:a + size], lon[a:a + size])
    scan.finish()
    assert _close(scan.stays, naive(t, pts, rule))


def test_long_stay_keeps_few_fixes_in_memory():
    scan = TrackScan(RADIUS, MIN_S)
    for hour in range(100):
        t = np.arange(hour * 3600, (hour + 1) * 3600)
        scan.add(t, np.full(3600, 10.0), np.full(3600, 20.0))
        assert len(scan._kept[0]) == 0
    scan.finish()
    assert [s[2:] for s in scan.stays] == [(0, 359998)]
