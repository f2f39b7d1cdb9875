"""Reference SQL (DuckDB dialect) for what was known or done before a moment."""

from __future__ import annotations

from moorline.functions.schema import AIS_COLUMNS
from moorline.plans.reference_sql import _CLEAN_20K, CLEAN_RADIUS_STAYS

_ORDER = ", ".join(f"r.{c} ASC NULLS FIRST" for c in ["epoch_s", *[c for c in AIS_COLUMNS if c != "epoch_s"]])
_TYPED = r"regexp_replace({0}, '^[\s@]+|[\s@]+$', '', 'g')"
_ETA = "'(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01]) ([01][0-9]|2[0-3]):[0-5][0-9]'"


def _last(text: str, counts: str) -> str:
    """The last text before each stay, by joining every stay with all earlier reports."""
    return f"""SELECT s.n, arg_max(r.t, r.i) AS txt, arg_max(r.epoch_s, r.i) AS at
    FROM stays s JOIN (SELECT mmsi, epoch_s, {_TYPED.format(text)} AS t, i FROM reports r) r
      ON r.mmsi = s.mmsi AND r.epoch_s < s.stay_start_time AND {counts} GROUP BY s.n"""


DECLARED_DESTINATIONS = f"""
WITH stays AS (SELECT row_number() OVER () AS n, * FROM ({CLEAN_RADIUS_STAYS})),
reports AS (SELECT r.*, row_number() OVER (ORDER BY {_ORDER}) AS i FROM ais_fixes r),
d AS ({_last("destid", "r.t <> ''")}),
e AS ({_last("eta", f"regexp_full_match(r.t, {_ETA})")})
SELECT mmsi, ship_class, stay_start_time, stay_end_time, latitude_clean, longitude_clean,
       d.txt AS destid, d.at AS destid_time, e.txt AS eta, e.at AS eta_time
FROM stays LEFT JOIN d USING (n) LEFT JOIN e USING (n)"""

ACTIVITY_LAST_24H = f"""{_CLEAN_20K},
pos AS (
  SELECT mmsi, epoch_s, latitude_clean, longitude_clean, fix_seq,
         lag(latitude_clean) OVER w AS la, lag(longitude_clean) OVER w AS lo, row_number() OVER w AS n
  FROM cleaned WHERE latitude_clean IS NOT NULL AND longitude_clean IS NOT NULL
  WINDOW w AS (PARTITION BY mmsi ORDER BY fix_seq)
), legs AS (
  SELECT *, 2 * 6378137.0 * asin(least(1, sqrt(
    pow(sin(radians(latitude_clean - la) / 2), 2) + cos(radians(la)) * cos(radians(latitude_clean))
    * pow(sin(radians(longitude_clean - lo) / 2), 2)))) AS leg
  FROM pos
), days AS (
  SELECT a.mmsi, a.epoch_s, a.n, count(*) AS n_fixes_24h, min(b.n) AS first
  FROM legs a JOIN legs b ON a.mmsi = b.mmsi AND b.epoch_s BETWEEN a.epoch_s - 86400 AND a.epoch_s
  GROUP BY ALL
)
SELECT a.mmsi, a.epoch_s, a.latitude_clean, a.longitude_clean, d.n_fixes_24h,
       coalesce((SELECT sum(b.leg) FROM legs b WHERE b.mmsi = a.mmsi AND b.n > d.first
                 AND b.n < d.first + d.n_fixes_24h), 0) AS distance_24h_m
FROM legs a JOIN days d USING (mmsi, epoch_s, n)"""
