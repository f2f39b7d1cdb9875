"""Reference SQL (DuckDB dialect) for the table of latest positions."""

from moorline.functions.schema import AIS_COLUMNS
from moorline.streaming.latest_positions import LATEST_COLUMNS

_NEWEST_FIRST = ", ".join(f"{c} DESC NULLS LAST" for c in ["epoch_s", *[c for c in AIS_COLUMNS if c != "epoch_s"]])

LATEST_POSITIONS = f"""
SELECT {", ".join(LATEST_COLUMNS)} FROM ais_fixes
WHERE mmsi IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  AND epoch_s - sys_timestamp <= 300
QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY {_NEWEST_FIRST}) = 1"""
