"""Stays found by radius: periods spent near an anchor fix.

The scan is sequential within a track: anchor ``i`` starts at the first
fix, its exit ``j`` is the first later fix farther than ``radius_m``, and the
next anchor depends on whether ``i..j`` was accepted. No fixed window
expresses that, so the scan runs in pandas on the executors over sorted
NumPy arrays. Long tracks are first cut at jumps longer than twice the
radius, where the anchor chain provably passes, so each scan covers one
stretch spent near one place and Spark spreads the stretches over tasks.

Two rules are offered. ``compat`` is the rule stored results were made
with: the exit defaults to the track's last fix, the duration is measured
to the exit fix, one exact size (``skip_size``) is rejected and the centroid
leaves out the last member. ``strict`` measures to the last member, averages
all members and lets the last fix belong to a stay.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from moorline.functions.geo import EARTH_RADIUS_M, haversine_m
from moorline.functions.ship import ship_class
from moorline.functions.timecols import local_day
from moorline.operators.hot_tracks import block_prefix_sum, renumber, with_halo
from moorline.sources.workspace import stored_once

RULES = ("compat", "strict")

STAY_STRUCT = StructType([
    StructField("latitude_clean", DoubleType()),
    StructField("longitude_clean", DoubleType()),
    StructField("stay_start_time", LongType()),
    StructField("stay_end_time", LongType()),
])


def _distances(lat0, lon0, cos0, lat, lon, radius_m=EARTH_RADIUS_M):
    """Haversine distances in metres from one point to arrays of points (radians)."""
    h = np.sin((lat - lat0) / 2.0) ** 2 + cos0 * np.cos(lat) * np.sin((lon - lon0) / 2.0) ** 2
    return 2.0 * radius_m * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def _first_far(phi0, lam0, phi, lam, start, radius_m):
    """Index of the first fix from ``start`` on farther than ``radius_m`` from a point, or -1.

    Distances are computed in growing blocks so that a long stay costs
    O(stay) and a quick exit costs O(1) blocks.
    """
    n = len(phi)
    cos0 = np.cos(phi0)
    size = 16
    while start < n:
        stop = min(n, start + size)
        d = _distances(phi0, lam0, cos0, phi[start:stop], lam[start:stop])
        hit = np.flatnonzero(d > radius_m)
        if hit.size:
            return start + int(hit[0])
        start, size = stop, size * 2
    return -1


class _OpenStay:
    """A stay that is certain but has not ended: sums and the last two fixes."""

    def __init__(self, lat, lon, start):
        self.lat, self.lon, self.start = float(lat), float(lon), int(start)
        self.phi, self.lam = np.radians(lat), np.radians(lon)
        self.n, self.sum_lat, self.sum_lon, self.tail = 0, 0.0, 0.0, []

    def add(self, t, lat, lon):
        self.n += len(t)
        self.sum_lat += float(lat.sum())
        self.sum_lon += float(lon.sum())
        last = zip(t[-2:].tolist(), lat[-2:].tolist(), lon[-2:].tolist())
        self.tail = [*self.tail, *last][-2:]

    def without_last(self, dropped, end):
        """The stay with its last ``dropped`` fixes left out of the mean."""
        n = self.n - dropped
        if n < 1:
            return self.lat, self.lon, self.start, end
        left_out = self.tail[len(self.tail) - dropped:]
        return ((self.sum_lat - sum(f[1] for f in left_out)) / n,
                (self.sum_lon - sum(f[2] for f in left_out)) / n, self.start, end)


class TrackScan:
    """Radius stays of one time-ordered track that arrives piece by piece.

    Only fixes from the current anchor on are kept. Once they last longer
    than the minimum, a stay is certain whatever follows, and sums replace
    its fixes. Memory is thus bounded by the fixes of one piece and of
    ``min_duration_s``, however long a ship lies still. ``stays`` collects
    (latitude, longitude, start, end).
    """

    def __init__(self, radius_m: float, min_duration_s: float, skip_size: int = 1,
                 rule: str = "compat"):
        if rule not in RULES:
            raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
        self.radius_m, self.min_duration_s = radius_m, min_duration_s
        self.skip_size, self.compat = skip_size, rule == "compat"
        self.stays = []
        self._kept = (np.empty(0, np.int64), np.empty(0), np.empty(0))
        self._open = None

    def add(self, t, lat, lon) -> None:
        """Take the next fixes, which have no missing position."""
        piece = (np.asarray(t, dtype=np.int64), np.asarray(lat, dtype=np.float64),
                 np.asarray(lon, dtype=np.float64))
        if self._open is not None:
            piece = self._extend_open(*piece)
        elif len(self._kept[0]):
            piece = tuple(np.concatenate(pair) for pair in zip(self._kept, piece))
        self._kept = self._walk(*piece, ended=False)

    def finish(self) -> None:
        """The track ends here."""
        if self._open is None:
            self._walk(*self._kept, ended=True)
        elif self.compat:
            # the last fix counts as the exit
            self.stays.append(self._open.without_last(2, self._open.tail[0][0]))
        else:
            self.stays.append(self._open.without_last(0, self._open.tail[-1][0]))
        self._open = None

    def _extend_open(self, t, lat, lon):
        """Add fixes to the open stay; returns those from its exit on."""
        stay = self._open
        exit_at = _first_far(stay.phi, stay.lam, np.radians(lat), np.radians(lon), 0, self.radius_m)
        members = len(t) if exit_at < 0 else exit_at
        stay.add(t[:members], lat[:members], lon[:members])
        if exit_at >= 0:
            self.stays.append(stay.without_last(int(self.compat), stay.tail[-1][0]))
            self._open = None
        return t[members:], lat[members:], lon[members:]

    def _possible_anchors(self, phi, lam):
        """For each fix, the first fix from it on that may start a stay.

        With ``skip_size`` 1, no stay starts where the next fix is already
        outside the radius, which is most of the way for a ship at sea.
        """
        n = len(phi)
        if self.skip_size != 1 or n < 2:
            return range(n)
        step = _distances(phi[:-1], lam[:-1], np.cos(phi[:-1]), phi[1:], lam[1:])
        near = np.append(np.flatnonzero(step <= self.radius_m * (1 + 1e-6)), n - 1)
        return near[np.searchsorted(near, np.arange(n))].tolist()

    def _walk(self, t, lat, lon, ended):
        """Follow the anchors as far as their exits are known; returns the fixes still needed."""
        phi, lam = np.radians(lat), np.radians(lon)
        n, i = len(t), 0
        anchors = self._possible_anchors(phi, lam)
        stop = n - 1 if ended and self.compat else n
        while i < stop:
            i = anchors[i]
            if i >= stop:
                break
            j = _first_far(phi[i], lam[i], phi, lam, i + 1, self.radius_m)
            if j < 0 and not ended:
                if t[-1] - t[i] > self.min_duration_s and n - 1 - i > self.skip_size:
                    self._open = _OpenStay(lat[i], lon[i], t[i])
                    self._open.add(t[i:], lat[i:], lon[i:])
                    i = n
                break
            if j < 0:
                j = stop
            if self.compat:
                found = t[j] - t[i] > self.min_duration_s and j - i != self.skip_size
                members = slice(i, max(i + 1, j - 1))
            else:
                found = t[j - 1] - t[i] > self.min_duration_s and j - i > self.skip_size
                members = slice(i, j)
            if found:
                self.stays.append((float(lat[members].mean()), float(lon[members].mean()),
                                   int(t[i]), int(t[j - 1])))
            i = j if found else i + 1
        return t[i:], lat[i:], lon[i:]


def scan_track(t, lat, lon, radius_m: float, min_duration_s: float,
               skip_size: int = 1, rule: str = "compat", anchors_end: int | None = None):
    """Radius stays of one time-ordered track held in memory.

    ``t``, ``lat``, ``lon`` are equal-length arrays already sorted and free of
    missing positions. Returns a list of (latitude, longitude, start, end).

    With ``anchors_end`` the arrays are one segment of a longer track plus
    the first fix of the next segment (at index ``anchors_end``), where
    every anchor has left its radius.
    """
    scan = TrackScan(radius_m, min_duration_s, skip_size, rule)
    scan.add(t, lat, lon)
    if anchors_end is None:
        scan.finish()
    return scan.stays


def _clean_arrays(t, lat, lon):
    """Drop entries with a missing coordinate and sort by (time, lat, lon)."""
    t = pd.to_numeric(pd.Series(list(t) if t is not None else []), errors="coerce")
    la = pd.to_numeric(pd.Series(list(lat) if lat is not None else []), errors="coerce")
    lo = pd.to_numeric(pd.Series(list(lon) if lon is not None else []), errors="coerce")
    frame = pd.DataFrame({"t": t, "lat": la, "lon": lo}).dropna()
    frame = frame.sort_values(["t", "lat", "lon"], kind="mergesort")
    return frame["t"].to_numpy(np.int64), frame["lat"].to_numpy(), frame["lon"].to_numpy()


NESTED_SCHEMA = StructType([
    StructField("mmsi", LongType()),
    StructField("ship_type", IntegerType()),
    StructField("pday", DateType()),
    StructField("stays", ArrayType(STAY_STRUCT)),
])


def radius_stays_nested(tracks: DataFrame, radius_m: float, min_duration_s: float,
                        skip_size: int = 1, rule: str = "compat") -> DataFrame:
    """One row per packed track with the list of its stays (possibly empty).

    ``tracks`` has ``mmsi``, ``ship_type``, ``pday`` and the parallel lists
    ``epoch_s``, ``lat``, ``lon``. Each row is independent, so this is a
    ``mapInPandas`` with no shuffle at all.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")

    def scan_batches(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                t, la, lo = _clean_arrays(row.epoch_s, row.lat, row.lon)
                found = scan_track(t, la, lo, radius_m, min_duration_s, skip_size, rule)
                out.append([
                    {"latitude_clean": a, "longitude_clean": b,
                     "stay_start_time": s, "stay_end_time": e}
                    for a, b, s, e in found
                ])
            yield pd.DataFrame({
                "mmsi": pdf["mmsi"],
                "ship_type": pdf["ship_type"],
                "pday": pdf["pday"],
                "stays": out,
            })

    return tracks.select("mmsi", "ship_type", "pday", "epoch_s", "lat", "lon").mapInPandas(
        scan_batches, NESTED_SCHEMA
    )


def explode_stays(nested: DataFrame) -> DataFrame:
    """One row per element of every stay list; rows with an empty list vanish."""
    return nested.select(
        "mmsi", "ship_type", F.col("pday").alias("load_day"), F.inline("stays")
    )


def annotate_stays(stays: DataFrame, threshold: float, fold: bool = True) -> DataFrame:
    """Add ``ship_class``, ``stay_time``, ``pday`` (local day of the start) and ``threshold``."""
    return stays.withColumns({
        "ship_class": ship_class("ship_type", fold),
        "stay_time": F.col("stay_end_time") - F.col("stay_start_time"),
        "pday": local_day("stay_start_time"),
        "threshold": F.lit(float(threshold)),
    })


def radius_stays(tracks: DataFrame, radius_m: float, min_duration_s: float,
                 skip_size: int = 1, rule: str = "compat") -> DataFrame:
    """Flat radius stays of packed tracks, one row per stay."""
    nested = radius_stays_nested(tracks, radius_m, min_duration_s, skip_size, rule)
    return annotate_stays(explode_stays(nested), radius_m)


_TRACK_STAY_SCHEMA = StructType([
    StructField("mmsi", LongType()),
    StructField("ship_type", IntegerType()),
    StructField("latitude_clean", DoubleType()),
    StructField("longitude_clean", DoubleType()),
    StructField("stay_start_time", LongType()),
    StructField("stay_end_time", LongType()),
    StructField("threshold", DoubleType()),
])


def _segment_rows(hot: DataFrame, jump_m: float) -> DataFrame:
    """Fixes of block-split tracks tagged with ``_seg``, plus each segment's
    lookahead row (``_look``).

    A fix farther than ``jump_m`` (twice the largest radius) from the
    previous fix of its track starts a new segment. Every anchor before it
    then has its exit at or before it: an anchor within the radius of the
    previous fix is more than the radius away from this one, and any other
    anchor has already left its radius at the previous fix. So the anchor
    chain passes through this fix whatever came before, and segments can be
    scanned independently, each with the next segment's first fix as
    lookahead. Rows are stored after each numbering, because the next step
    reads them several times.
    """
    by = ("ship_type",)
    numbered = stored_once(renumber(hot, "_ord", "_tseq", by=by), "numbered_fixes")
    w = Window.partitionBy("mmsi", "ship_type", "blk").orderBy("_tseq")
    d = haversine_m(F.lag("_lat").over(w), F.lag("_lon").over(w), F.col("_lat"), F.col("_lon"))
    flagged = (
        with_halo(numbered, "_tseq", 1, 0, by=by)
        .withColumn("_sync", F.coalesce(d > F.lit(jump_m), F.lit(False)).cast("long"))
        .where(~F.col("_halo")).drop("_halo")
    )
    rows = block_prefix_sum(stored_once(flagged, "jumps"), "_sync", "_tseq", "_seg", by=by)
    copies = F.when(
        F.col("_sync") == 1,
        F.array(F.struct(F.col("_seg").alias("s"), F.lit(False).alias("look")),
                F.struct((F.col("_seg") - 1).alias("s"), F.lit(True).alias("look"))),
    ).otherwise(F.array(F.struct(F.col("_seg").alias("s"), F.lit(False).alias("look"))))
    return rows.withColumn("_c", F.explode(copies)).select(
        "mmsi", "ship_type", F.col("_tseq").alias("_ord"), "epoch_s", "_lat", "_lon",
        F.col("_c.s").alias("_seg"), F.col("_c.look").alias("_look"))


def _stay_rows(mmsi, ship_type, scans):
    return [(mmsi, ship_type, *stay, scan.radius_m) for scan in scans for stay in scan.stays]


def _stay_frame(rows) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=_TRACK_STAY_SCHEMA.names)
    out["ship_type"] = pd.array([None if pd.isna(v) else int(v) for v in out["ship_type"]],
                                dtype="Int32")
    return out


def _scan_segments(batches, new_scans, skip_size):
    """Radius stays of segments sorted by track, segment and order.

    A segment may continue in the next batch; its scans carry on there.
    ``new_scans`` makes one :class:`TrackScan` per radius.
    """
    keys = ["mmsi", "ship_type", "_seg"]
    key, scans, followed = None, [], True
    for pdf in batches:
        if pdf.empty:
            continue
        rows = []
        marks = pdf[keys].astype("float64").fillna(-1e18).to_numpy()
        starts = np.r_[0, np.flatnonzero(np.any(marks[1:] != marks[:-1], axis=1)) + 1]
        stops = np.r_[starts[1:], len(pdf)]
        t, lat, lon = (pdf[c].to_numpy() for c in ("epoch_s", "_lat", "_lon"))
        look, mmsi, types = (pdf[c].to_numpy() for c in ("_look", "mmsi", "ship_type"))
        for a, b in zip(starts.tolist(), stops.tolist()):
            if key is None or tuple(marks[a]) != key[0]:
                if not followed:
                    for scan in scans:
                        scan.finish()
                if scans:
                    rows += _stay_rows(*key[1], scans)
                key, scans, followed = (tuple(marks[a]), (mmsi[a], types[a])), [], True
                if b - a == 2 and look[b - 1] and skip_size == 1:
                    continue  # one fix, left at once
                scans = new_scans()
            for scan in scans:
                scan.add(t[a:b], lat[a:b], lon[a:b])
            followed = bool(look[b - 1])
        yield _stay_frame(rows)
    if not followed:
        for scan in scans:
            scan.finish()
    if scans:
        yield _stay_frame(_stay_rows(*key[1], scans))


def radius_stays_of_fixes(fixes: DataFrame, radii, min_duration_s: float, skip_size: int = 1,
                          rule: str = "compat", lat: str = "latitude_clean",
                          lon: str = "longitude_clean", order_col: str = "fix_seq") -> DataFrame:
    """Radius stays of unpacked fixes, for one or several radii in one pass.

    Tracks are ``(mmsi, ship_type)`` in ``order_col`` order; fixes without a
    position are skipped. An ordinary track is scanned whole by
    ``groupBy(...).applyInPandas``; after the vessel windows of cleaning
    the fixes are already clustered by vessel, so that adds no shuffle.
    Tracks of block-split vessels (``_block_split``) are cut into segments
    (see :func:`_segment_rows`) that are spread over tasks by a shuffle on
    ``(mmsi, ship_type, segment)``, sorted within each task and scanned
    batch by batch, so no task holds a whole long track or a whole long stay.
    ``threshold`` records the radius.
    """
    radii = [float(r) for r in (radii if isinstance(radii, (list, tuple)) else [radii])]
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    split = "_block_split" in fixes.columns
    pts = fixes.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(
        "mmsi", "ship_type", F.col(order_col).alias("_ord"), "epoch_s",
        F.col(lat).alias("_lat"), F.col(lon).alias("_lon"),
        *(["_block_split", "blk"] if split else []),
    )
    cold = pts.where(~F.col("_block_split")) if split else pts

    def new_scans():
        return [TrackScan(r, min_duration_s, skip_size, rule) for r in radii]

    def scan_track_group(pdf):
        pdf = pdf.sort_values("_ord", kind="mergesort")
        scans = new_scans()
        for scan in scans:
            scan.add(pdf["epoch_s"], pdf["_lat"], pdf["_lon"])
            scan.finish()
        return _stay_frame(_stay_rows(pdf["mmsi"].iloc[0], pdf["ship_type"].iloc[0], scans))

    found = cold.select("mmsi", "ship_type", "_ord", "epoch_s", "_lat", "_lon") \
        .groupBy("mmsi", "ship_type").applyInPandas(scan_track_group, _TRACK_STAY_SCHEMA)
    hot = pts.where(F.col("_block_split")) if split else None
    if hot is not None and not hot.isEmpty():
        segs = _segment_rows(hot, 2.0 * max(radii))
        keys = ["mmsi", "ship_type", "_seg"]
        ordered = segs.repartition(*keys).sortWithinPartitions(*keys, "_ord")

        def scan_batches(batches):
            return _scan_segments(batches, new_scans, skip_size)

        found = found.unionByName(ordered.mapInPandas(scan_batches, _TRACK_STAY_SCHEMA))
    return found.select(
        "mmsi",
        "ship_type",
        ship_class("ship_type").alias("ship_class"),
        "latitude_clean", "longitude_clean", "stay_start_time", "stay_end_time",
        (F.col("stay_end_time") - F.col("stay_start_time")).alias("stay_time"),
        local_day("stay_start_time").alias("pday"),
        "threshold",
    )


def pack_tracks(fixes: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """One time-ordered list of ``(epoch_s, lat, lon)`` per ``(mmsi, ship_type)``.

    The list is the result itself, so its size grows with the track; the
    aggregation is partial per task before the shuffle, and sorting happens
    once per group on the reduced side.
    """
    entry = F.struct(F.col("epoch_s").alias("epoch_s"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    return (
        fixes.groupBy("mmsi", "ship_type")
        .agg(F.array_sort(F.collect_list(entry)).alias("track"))
        .withColumn("n_fixes", F.size("track").cast("long"))
    )
