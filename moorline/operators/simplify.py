"""Thinning out tracks: keep the fixes from which all others can be restored within a limit.

A fix left out is restored at its own time on the straight line between the kept fixes before and after
it. A track is cut into pieces of equal size that are thinned out side by side, each keeping its first
and last fix. Those at the cuts are then tried again, many at once: a fix goes if everything between its
neighbours can be restored without it. What goes makes its neighbours worth another try, so rounds
follow until none is left to try. No task ever holds more than one piece.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.functions.geo import EARTH_RADIUS_M, haversine_m
from moorline.operators.asof import last_before
from moorline.sources.workspace import ensure_checkpoint_dir

PIECE_FIXES = 10_000
POINT = ["voyage_start", "fix_seq", "epoch_s", "lat", "lon"]
KEPT_SCHEMA = ("mmsi long, voyage_start long, fix_seq long, epoch_s long, lat double, lon double, "
               "n_left_out long, to_try boolean")


def _deviations(t, lat, lon, i: int, j: int):
    """Metres between the fixes after ``i`` and before ``j`` and their places on the line from ``i`` to ``j``."""
    span = t[j] - t[i]
    done = (t[i + 1:j] - t[i]) / span if span else 0.0
    east = (lon[j] - lon[i] + 180.0) % 360.0 - 180.0
    phi, there = np.radians(lat[i + 1:j]), np.radians(lat[i] + done * (lat[j] - lat[i]))
    away = np.radians(lon[i + 1:j] - lon[i] - done * east)
    h = np.sin((phi - there) / 2) ** 2 + np.cos(phi) * np.cos(there) * np.sin(away / 2) ** 2
    return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def kept_positions(t, lat, lon, limit_m: float) -> list[int]:
    """Indexes of the fixes to keep of one stretch of track, its first and last included.

    The stretch is divided at the fix farthest from the line until all lie near enough. Then every
    fix is dropped that proves needless, and its neighbours are looked at again.
    """
    keep, spans = {0, len(t) - 1}, [(0, len(t) - 1)]
    while spans:
        i, j = spans.pop()
        if j - i < 2:
            continue
        off = _deviations(t, lat, lon, i, j)
        far = int(off.argmax())
        if off[far] > limit_m:
            keep.add(i + 1 + far)
            spans += [(i, i + 1 + far), (i + 1 + far, j)]
    order = sorted(keep)
    before, after = dict(zip(order[1:], order)), dict(zip(order, order[1:]))
    to_try = order[-2:0:-1]
    while to_try:
        k = to_try.pop()
        if k not in keep or k not in before or k not in after:
            continue
        i, j = before[k], after[k]
        if _deviations(t, lat, lon, i, j).max() <= limit_m:
            keep.discard(k)
            after[i], before[j] = j, i
            to_try += [j, i]
    return sorted(keep)


def _thinned(limit_m: float):
    def thin(piece: pd.DataFrame) -> pd.DataFrame:
        piece = piece.sort_values("fix_seq").reset_index(drop=True)
        t, lat, lon = (piece[c].to_numpy(dtype=float) for c in ("epoch_s", "lat", "lon"))
        starts = np.flatnonzero(np.diff(piece["voyage_start"].to_numpy(), prepend=-1 << 62))
        kept, left_out = [], []
        for lo, hi in zip(starts, [*starts[1:], len(piece)]):
            found = lo + np.array(kept_positions(t[lo:hi], lat[lo:hi], lon[lo:hi], limit_m))
            kept.append(found)
            left_out.append(np.diff(found, prepend=found[0] - 1) - 1)
        at = np.concatenate(kept)
        out = piece.iloc[at][["mmsi", *POINT]]
        # The track may go on beyond the piece, so its own ends are not settled.
        return out.assign(n_left_out=np.concatenate(left_out), to_try=(at == 0) | (at == len(piece) - 1))
    return thin


def _restored_within(limit_m: float) -> Column:
    """Whether a fix lies near its place on the line from ``before`` to ``after``."""
    span = F.col("after.epoch_s") - F.col("before.epoch_s")
    done = F.when(span > 0, (F.col("epoch_s") - F.col("before.epoch_s")) / span).otherwise(0.0)
    east = F.pmod(F.col("after.lon") - F.col("before.lon") + 180.0, F.lit(360.0)) - 180.0
    lat = F.col("before.lat") + done * (F.col("after.lat") - F.col("before.lat"))
    return haversine_m("lat", "lon", lat, F.col("before.lon") + done * east) <= F.lit(limit_m)


def _needless(kept: DataFrame, track: DataFrame, limit_m: float, piece_fixes: int, turn: int) -> DataFrame:
    """Of the fixes to try, those whose neighbours stay this turn, with ``before``, ``after`` and the answer."""
    rank = F.struct(F.xxhash64("fix_seq", F.lit(turn)).alias("h"), "fix_seq")
    node = F.struct(*POINT, "to_try", rank.alias("rank"))
    found = kept.where("to_try").select("mmsi", *POINT, "n_left_out", rank.alias("rank"), (-F.col("fix_seq")).alias("back"))
    for name, place, order in (("before", "fix_seq", F.col("fix_seq")), ("after", "back", -F.col("fix_seq"))):
        marks = kept.select("mmsi", order.alias("at"), node.alias(name))
        found = last_before(found, place, marks, [name], stretch_s=piece_fixes)
    # Ends of a voyage have no neighbour on one side and stay. Of two neighbours, one is tried at a time.
    inner = (F.col("before.voyage_start") == F.col("voyage_start")) & (F.col("after.voyage_start") == F.col("voyage_start"))
    first = [~F.col(f"{side}.to_try") | (F.col("rank") > F.col(f"{side}.rank")) for side in ("before", "after")]
    found = found.withColumn("inner", F.coalesce(inner, F.lit(False))).where(~F.col("inner") | (first[0] & first[1]))

    def piece(seq: str) -> Column:
        return F.floor(F.col(seq) / F.lit(piece_fixes))

    spans = found.where("inner").select("mmsi", F.col("fix_seq").alias("tried"), "before", "after", F.explode(
        F.sequence(piece("before.fix_seq"), piece("after.fix_seq"))).alias("piece"))
    between = track.join(spans, ["mmsi", "piece"]).where("fix_seq > before.fix_seq AND fix_seq < after.fix_seq")
    answers = between.groupBy("mmsi", F.col("tried").alias("fix_seq")).agg(
        F.min(_restored_within(limit_m)).alias("needless"))
    return found.join(answers, ["mmsi", "fix_seq"], "left").select(
        "mmsi", "fix_seq", "n_left_out", "before", "after", F.coalesce("needless", F.lit(False)).alias("needless"))


def simplify_tracks(track: DataFrame, limit_m: float, piece_fixes: int = PIECE_FIXES) -> DataFrame:
    """The fixes to keep so that all others can be restored within ``limit_m`` metres.

    ``track`` has ``mmsi``, ``voyage_start``, ``epoch_s``, ``lat``, ``lon`` (none NULL) and ``fix_seq``, which
    numbers a vessel's fixes in order. Every voyage keeps its first and last fix, and no other kept fix could
    be left out alone. ``n_left_out`` counts the fixes left out since the voyage's previous kept one.
    """
    ensure_checkpoint_dir(track.sparkSession)
    piece = F.floor(F.col("fix_seq") / F.lit(piece_fixes)).alias("piece")
    track = track.select("mmsi", *POINT, piece).repartition("mmsi", "piece").checkpoint()
    kept = track.groupBy("mmsi", "piece").applyInPandas(_thinned(limit_m), KEPT_SCHEMA).checkpoint()
    turn = 0
    while not kept.where("to_try").isEmpty():
        tried = _needless(kept, track, limit_m, piece_fixes, turn).checkpoint()
        gone = tried.where("needless")
        # What happens to a fix: it was tried, it goes, or a neighbour goes and leaves it more to answer for.
        events = tried.select("mmsi", "fix_seq", "needless", F.lit(False).alias("again"), F.lit(0).cast("long").alias("more"))
        for side, more in (("before", F.lit(0)), ("after", F.col("n_left_out") + 1)):
            events = events.unionByName(gone.select(
                "mmsi", F.col(f"{side}.fix_seq").alias("fix_seq"), F.lit(False).alias("needless"),
                F.lit(True).alias("again"), more.cast("long").alias("more")))
        events = events.groupBy("mmsi", "fix_seq").agg(
            F.max("needless").alias("needless"), F.max("again").alias("again"), F.sum("more").alias("more"))
        kept = kept.join(events, ["mmsi", "fix_seq"], "left").where("needless IS NULL OR NOT needless").select(
            "mmsi", *POINT, (F.col("n_left_out") + F.coalesce("more", F.lit(0))).alias("n_left_out"),
            F.coalesce("again", "to_try").alias("to_try")).checkpoint()
        turn += 1
    return kept.drop("to_try")
