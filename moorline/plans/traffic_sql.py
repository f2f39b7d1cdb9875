"""Reference SQL (DuckDB dialect) for the jobs over traffic and shared-out tracks."""

from __future__ import annotations

from moorline.plans.reference_sql import (
    _CLEAN_20K,
    _VALID,
    _class,
    _pday,
    _radius_stays,
    CLEAN_RADIUS_STAYS,
    CLEAN_SPEED_STAYS,
    VOYAGE_TABLE,
)

TRIPS_BETWEEN_STOPS = f"""
WITH cells AS (
  SELECT *, CAST(floor(10 * latitude_clean) AS INTEGER) AS la,
         CAST(floor(10 * longitude_clean) AS INTEGER) AS lo
  FROM ({CLEAN_RADIUS_STAYS})
), steps AS (
  SELECT mmsi, lag(la) OVER w AS from_lat_cell, lag(lo) OVER w AS from_lon_cell,
         la AS to_lat_cell, lo AS to_lon_cell, stay_start_time - lag(stay_end_time) OVER w AS travel
  FROM cells
  WINDOW w AS (PARTITION BY mmsi
               ORDER BY stay_start_time, stay_end_time, latitude_clean, longitude_clean)
)
SELECT from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell, count(*) AS n_trips,
       count(DISTINCT mmsi) AS n_vessels, median(travel) AS median_travel_s
FROM steps WHERE from_lat_cell <> to_lat_cell OR from_lon_cell <> to_lon_cell
GROUP BY ALL"""

HOURLY_POSITIONS = f"""{_CLEAN_20K},
pos AS (
  SELECT mmsi, voyage_start, epoch_s AS t, fix_seq, latitude_clean AS la, longitude_clean AS lo
  FROM cleaned WHERE latitude_clean IS NOT NULL AND longitude_clean IS NOT NULL
), last_in_second AS (
  SELECT mmsi, voyage_start, t, max_by(la, fix_seq) AS la, max_by(lo, fix_seq) AS lo,
         min_by(la, fix_seq) AS first_la, min_by(lo, fix_seq) AS first_lo
  FROM pos GROUP BY ALL
), hours AS (
  SELECT mmsi, voyage_start,
         unnest(range(CAST(ceil(min(t) / 3600) AS BIGINT) * 3600, max(t) + 1, 3600)) AS h
  FROM pos GROUP BY mmsi, voyage_start
), found AS (
  SELECT hours.*, b.t AS t0, b.la AS la0, b.lo AS lo0, a.t AS t1, a.first_la AS la1, a.first_lo AS lo1
  FROM hours
  ASOF JOIN last_in_second b
    ON b.mmsi = hours.mmsi AND b.voyage_start = hours.voyage_start AND hours.h >= b.t
  ASOF JOIN last_in_second a
    ON a.mmsi = hours.mmsi AND a.voyage_start = hours.voyage_start AND hours.h <= a.t
), lines AS (
  SELECT *, CASE WHEN t0 = h THEN 0 ELSE (h - t0) / (t1 - t0) END AS done,
         CASE WHEN lo1 - lo0 > 180 THEN lo1 - lo0 - 360
              WHEN lo1 - lo0 < -180 THEN lo1 - lo0 + 360 ELSE lo1 - lo0 END AS east
  FROM found
), places AS (SELECT *, lo0 + done * east AS lo FROM lines)
SELECT mmsi, voyage_start, h AS epoch_s, la0 + done * (la1 - la0) AS latitude,
       CASE WHEN lo > 180 THEN lo - 360 WHEN lo < -180 THEN lo + 360 ELSE lo END AS longitude,
       CASE WHEN t0 = h THEN 0 ELSE t1 - t0 END AS gap_s
FROM places"""

HOURLY_BERTH_OCCUPANCY = """
WITH hours AS (
  SELECT threshold, CAST(floor(10 * latitude_clean) AS INTEGER) AS lat_cell,
         CAST(floor(10 * longitude_clean) AS INTEGER) AS lon_cell, mmsi, stay_start_time,
         unnest(range(stay_start_time - stay_start_time % 3600, stay_end_time + 1, 3600))
           AS hour_start
  FROM stay_points
  WHERE latitude_clean BETWEEN -90 AND 90 AND longitude_clean BETWEEN -180 AND 180
)
SELECT threshold, lat_cell, lon_cell, hour_start, count(DISTINCT mmsi) AS n_vessels,
       count(DISTINCT mmsi) FILTER (WHERE stay_start_time >= hour_start) AS n_arrived
FROM hours GROUP BY ALL"""


def _gap_rows(gap_s: int) -> str:
    voyages = VOYAGE_TABLE.replace("> 86400", f"> {gap_s}")
    stays = CLEAN_SPEED_STAYS.replace("> 86400", f"> {gap_s}").replace(
        "AS threshold\nFROM cruns", "AS threshold, count(*) AS n_fixes\nFROM cruns")
    return f"""
SELECT CAST({gap_s} AS BIGINT) AS gap_s, 'voyage' AS kind, mmsi, CAST(NULL AS INTEGER) AS ship_class,
       voyage_start AS start_time, voyage_end AS end_time, duration_s, n_fixes,
       CAST(NULL AS DOUBLE) AS latitude_clean, CAST(NULL AS DOUBLE) AS longitude_clean
FROM ({voyages})
UNION ALL
SELECT {gap_s}, 'stay', mmsi, ship_class, stay_start_time, stay_end_time, stay_time, n_fixes,
       latitude_clean, longitude_clean
FROM ({stays})"""


VOYAGE_GAP_SENSITIVITY = "\nUNION ALL\n".join(_gap_rows(g) for g in (43200, 86400, 172800))

HARBOUR_RADIUS_STAYS = f"""
WITH RECURSIVE valid AS (
  SELECT *, dense_rank() OVER (ORDER BY mmsi, ship_type NULLS FIRST) AS tk
  FROM harbour_fixes WHERE {_VALID}
), keys AS (SELECT DISTINCT tk, mmsi, ship_type FROM valid),
{_radius_stays('''
  SELECT tk, row_number() OVER (PARTITION BY tk ORDER BY epoch_s, latitude, longitude) - 1 AS i,
         count(*) OVER (PARTITION BY tk) AS cnt, epoch_s AS t, latitude AS la, longitude AS lo
  FROM valid''', 50.0).strip()}
SELECT k.mmsi, k.ship_type, {_class("k.ship_type")} AS ship_class, s.latitude_clean,
       s.longitude_clean, s.stay_start_time, s.stay_end_time,
       s.stay_end_time - s.stay_start_time AS stay_time, {_pday("s.stay_start_time")} AS pday,
       50.0 AS threshold
FROM stays s JOIN keys k USING (tk)"""
