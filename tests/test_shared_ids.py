"""Ships that share a vessel id get tracks of their own."""

from moorline.operators.shared_ids import split_shared_ids

COLUMNS = "mmsi bigint, ship_type int, epoch_s bigint, latitude double, longitude double"


def tracks_of(spark, rows):
    """The fixes of each track, as (id, time) pairs."""
    found = {}
    for r in split_shared_ids(spark.createDataFrame(rows, COLUMNS)).collect():
        found.setdefault(r.track, []).append((r.mmsi, r.epoch_s))
    return {track: sorted(fixes) for track, fixes in found.items()}


def test_ships_apart_are_split_and_others_left_whole(spark):
    hours = range(0, 72 * 3600, 3600)
    # two ships under id 1: one sails east over the 180th meridian, one stays in port
    sailing = [(1, 70, t, -17.5, (178.0 + t / 3600 * 0.08 + 180) % 360 - 180) for t in hours]
    moored = [(1, 70, t + 60, 30.5, 122.5) for t in hours]
    # id 2 is one ship, silent for two days and next heard of far away
    alone = [(2, 30, t, 5.5, 100.5) for t in hours] + [(2, 30, 5 * 86400 + t, 20.5, 115.5) for t in hours]
    # id 3 is one ship with a single stray position and a repeated row
    stray = [(3, 30, t, 5.5, 100.5) for t in hours] + [(3, 30, 7200, 60.0, 5.0), (3, 30, 0, 5.5, 100.5)]
    rows = sailing + moored + alone + stray + [(None, 70, 0, 1.0, 1.0)]
    found = tracks_of(spark, rows)
    assert found.pop("2") == sorted(r[0:3:2] for r in alone)
    assert found.pop("3") == sorted(r[0:3:2] for r in stray)
    assert found.pop(None) == [(None, 0)]
    assert sorted(found.values()) == sorted([[r[0:3:2] for r in sailing], [r[0:3:2] for r in moored]])


def test_type_codes_tell_ships_in_one_port_apart(spark):
    rows = [(1, code, t, 30.5, 122.5) for code in (None, 52) for t in range(0, 36000, 600)]
    assert sorted(len(fixes) for fixes in tracks_of(spark, rows).values()) == [60, 60]


def test_no_fixes_give_no_tracks(spark):
    assert tracks_of(spark, []) == {}
