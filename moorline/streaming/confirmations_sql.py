"""Reference SQL (DuckDB dialect) for confirmed reports: each reception joined with all others of its message."""

from moorline.functions.schema import AIS_COLUMNS
from moorline.streaming.confirmations import MESSAGE

_SAME = " AND ".join(f"o.{c} IS NOT DISTINCT FROM r.{c}" for c in MESSAGE)

CONFIRMED_REPORTS = f"""
WITH r AS (SELECT row_number() OVER () AS n, * FROM (SELECT DISTINCT {", ".join(AIS_COLUMNS)} FROM ais_fixes)),
c AS (SELECT r.n, count(DISTINCT o.srcid) AS n_confirming FROM r JOIN r o
      ON {_SAME} AND o.srcid <> r.srcid AND abs(o.sys_timestamp - r.sys_timestamp) <= 60 GROUP BY r.n)
SELECT mmsi, epoch_s, srcid, sys_timestamp, latitude, longitude, n_confirming IS NOT NULL AS confirmed,
       coalesce(n_confirming, 0) AS n_confirming
FROM r LEFT JOIN c USING (n)"""
