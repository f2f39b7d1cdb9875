"""Reference SQL (DuckDB dialect) for the ledger of trips and the usual routes.

Every trip is joined with all of its vessel's fixes and reports.
"""

from __future__ import annotations

from moorline.functions.schema import AIS_COLUMNS
from moorline.plans.lookback_sql import DECLARED_DESTINATIONS
from moorline.plans.reference_sql import _CLEAN_20K, CLEAN_RADIUS_STAYS, _haversine

_REST = ", ".join(f"{c} ASC NULLS FIRST" for c in AIS_COLUMNS if c != "epoch_s")

_PATHS = f"""{_CLEAN_20K},
stays AS MATERIALIZED (
  SELECT *, CAST(floor(10 * latitude_clean) AS INTEGER) AS la, CAST(floor(10 * longitude_clean) AS INTEGER) AS lo
  FROM ({CLEAN_RADIUS_STAYS})
), steps AS (
  SELECT mmsi, lag(la) OVER w AS from_lat_cell, lag(lo) OVER w AS from_lon_cell, la AS to_lat_cell,
         lo AS to_lon_cell, lag(stay_end_time) OVER w AS departed, stay_start_time AS arrived,
         ship_class, stay_end_time, latitude_clean, longitude_clean
  FROM stays WINDOW w AS (PARTITION BY mmsi
                          ORDER BY stay_start_time, stay_end_time, latitude_clean, longitude_clean)
), trips AS MATERIALIZED (
  SELECT row_number() OVER () AS n, * FROM steps WHERE from_lat_cell <> to_lat_cell OR from_lon_cell <> to_lon_cell
), path AS (
  SELECT t.n, c.epoch_s, c.fix_seq, c.latitude_clean AS la, c.longitude_clean AS lo,
         lag(c.epoch_s) OVER w AS t0, lag(c.latitude_clean) OVER w AS la0, lag(c.longitude_clean) OVER w AS lo0
  FROM trips t JOIN cleaned c ON c.mmsi = t.mmsi AND c.epoch_s BETWEEN t.departed AND t.arrived
  WHERE c.latitude_clean IS NOT NULL AND c.longitude_clean IS NOT NULL
  WINDOW w AS (PARTITION BY t.n ORDER BY c.fix_seq)
), legs AS MATERIALIZED (SELECT *, {_haversine("la0", "lo0", "la", "lo")} AS leg FROM path)"""

TRIP_LEDGER = f"""{_PATHS},
sailed AS (
  SELECT n, count(*) AS n_fixes, sum(leg) AS distance_m, max(epoch_s - t0) AS longest_silence_s FROM legs GROUP BY n
), reports AS (SELECT *, row_number() OVER (ORDER BY epoch_s, {_REST}) AS i FROM ais_fixes),
depth AS (
  SELECT t.n, arg_max(r.draught, r.i) AS draught FROM trips t JOIN reports r
    ON r.mmsi = t.mmsi AND r.epoch_s BETWEEN t.departed AND t.arrived AND r.draught > 0 AND NOT isnan(r.draught)
  GROUP BY t.n
), declared AS (SELECT DISTINCT mmsi, stay_start_time, destid FROM ({DECLARED_DESTINATIONS}))
SELECT t.mmsi, from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell, departed, arrived,
       coalesce(n_fixes, 0) AS n_fixes, coalesce(distance_m, 0) AS distance_m, longest_silence_s, draught, destid
FROM trips t LEFT JOIN sailed USING (n) LEFT JOIN depth USING (n)
LEFT JOIN declared d ON d.mmsi = t.mmsi AND d.stay_start_time = t.arrived"""

_EAST = "(({0}) + 540 - 360 * floor((({0}) + 540) / 360) - 180)"

TYPICAL_ROUTES = f"""{_PATHS},
sums AS (
  SELECT *, coalesce(sum(leg) OVER w, 0) AS upto, sum(leg) OVER (PARTITION BY n) AS total
  FROM legs WINDOW w AS (PARTITION BY n ORDER BY fix_seq)
), marks AS (
  SELECT s.n, k.step, arg_min({{'leg': leg, 'back': upto - k.step * total / 10, 'la': la, 'lo': lo, 'la0': la0, 'lo0': lo0}},
                             fix_seq) AS p
  FROM sums s, range(11) k(step) WHERE total > 0 AND upto >= k.step * total / 10 - 1e-6 GROUP BY ALL
), along AS (
  SELECT t.from_lat_cell, t.from_lon_cell, t.to_lat_cell, t.to_lon_cell, m.step,
         CASE WHEN p.leg > 0 THEN greatest(p.back, 0) / p.leg ELSE 0 END AS b,
         p.la - b * coalesce(p.la - p.la0, 0) AS la,
         p.lo - b * coalesce({_EAST.format("p.lo - p.lo0")}, 0) AS lo
  FROM marks m JOIN trips t USING (n)
), middle AS (
  SELECT from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell, step, count(*) AS n_trips, median(la) AS latitude,
         {_EAST.format("from_lon_cell / 10 + median(" + _EAST.format("lo - from_lon_cell / 10") + ")")} AS longitude
  FROM along GROUP BY from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell, step
)
SELECT from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell, CAST(step AS INTEGER) AS step, n_trips, latitude,
       longitude, median({_haversine("la", "lo", "latitude", "longitude")}) AS spread_m
FROM along JOIN middle USING (from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell, step)
GROUP BY from_lat_cell, from_lon_cell, to_lat_cell, to_lon_cell, step, n_trips, latitude, longitude"""
