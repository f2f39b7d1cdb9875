"""Reference SQL (DuckDB dialect) for ships near each other: every stay compared with every other."""

SHIPS_SIDE_BY_SIDE = """
WITH s AS (
  SELECT DISTINCT threshold, mmsi, latitude_clean AS la, longitude_clean AS lo,
         stay_start_time AS t0, stay_end_time AS t1
  FROM stay_points WHERE latitude_clean BETWEEN -90 AND 90 AND longitude_clean BETWEEN -180 AND 180
), pairs AS (
  SELECT a.threshold, a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, a.t0 AS start_a, b.t0 AS start_b,
         greatest(a.t0, b.t0) AS common_start, least(a.t1, b.t1) AS common_end,
         2 * 6378137.0 * asin(least(1, sqrt(pow(sin(radians(b.la - a.la) / 2), 2)
           + cos(radians(a.la)) * cos(radians(b.la)) * pow(sin(radians(b.lo - a.lo) / 2), 2)))) AS distance_m
  FROM s a JOIN s b ON a.threshold = b.threshold AND a.mmsi < b.mmsi
)
SELECT threshold, mmsi_a, mmsi_b, start_a, start_b, common_start, common_end,
       common_end - common_start AS common_s, distance_m
FROM pairs WHERE common_end - common_start >= 3600 AND distance_m <= 200"""
