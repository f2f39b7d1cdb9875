"""Reference SQL (DuckDB dialect) stating what the deterministic jobs return.

Each constant is a complete query over the tables registered as views
under their own names (``ais_fixes``, ``report_lines``, ``packed_tracks``,
``stay_points``). The test suite runs them in DuckDB over the same Parquet
files and compares the rows with the Spark jobs. They are written for
clarity, not speed: the radius-stay reference follows anchors with a
recursive query.
"""

from __future__ import annotations

from moorline.functions.schema import AIS_COLUMNS

# --- shared fragments --------------------------------------------------------

_VALID = (
    "(latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) "
    "AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90 "
    "AND longitude BETWEEN -180 AND 180)"
)
_TRACK_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in ["epoch_s"] + [
    c for c in AIS_COLUMNS if c != "epoch_s"])
_AIS = ", ".join(AIS_COLUMNS)
_TRIMMED_AIS = ", ".join(
    f"nullif(trim({c}, ' '), '')" if c in ("eta", "destid", "srcid") else c for c in AIS_COLUMNS)


def _pday(t: str = "epoch_s") -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({t} + 28800) / 86400) AS INTEGER))"


def _class(code: str = "ship_type", fold: bool = True) -> str:
    tens = f"CAST(floor({code} / 10) AS INTEGER)"
    if not fold:
        return tens
    return f"(CASE WHEN {tens} > 9 THEN CAST(floor({tens} / 10) AS INTEGER) ELSE {tens} END)"


def _haversine(lat1, lon1, lat2, lon2) -> str:
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * "
        f"cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"(2 * 6378137.0 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


# Fixes with a vessel id, positions validated, numbered in track order, voyages.
_SEGMENTED = f"""
base AS (
  SELECT {_AIS},
         CASE WHEN {_VALID} THEN latitude END AS lat,
         CASE WHEN {_VALID} THEN longitude END AS lon,
         {_pday()} AS pday
  FROM ais_fixes WHERE mmsi IS NOT NULL
), gaps AS (
  SELECT *, epoch_s - lag(epoch_s) OVER w AS gap_s, row_number() OVER w AS fix_seq
  FROM base WINDOW w AS (PARTITION BY mmsi ORDER BY {_TRACK_ORDER})
), seg AS (
  SELECT *,
    sum(CASE WHEN gap_s IS NULL OR gap_s > 86400 THEN 1 ELSE 0 END) OVER wr - 1 AS voyage_no,
    max(CASE WHEN gap_s IS NULL OR gap_s > 86400 THEN epoch_s END) OVER wr AS voyage_start
  FROM gaps
  WINDOW wr AS (PARTITION BY mmsi ORDER BY fix_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

_FRAME = "(PARTITION BY mmsi, voyage_start ORDER BY fix_seq ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING)"


def _passes(agg: str, prefix: str, passes: int, source: str) -> tuple[str, str]:
    """CTEs applying ``agg`` over the centred frame ``passes`` times."""
    ctes, prev, cur_lat, cur_lon = [], source, "lat", "lon"
    for p in range(1, passes + 1):
        name = f"{prefix}{p}"
        ctes.append(
            f"{name} AS (SELECT *, {agg}({cur_lat}) OVER fw AS {prefix}_lat_{p}, "
            f"{agg}({cur_lon}) OVER fw AS {prefix}_lon_{p} FROM {prev} WINDOW fw AS {_FRAME})"
        )
        prev, cur_lat, cur_lon = name, f"{prefix}_lat_{p}", f"{prefix}_lon_{p}"
    return ",\n".join(ctes), prev


def _smoothed(mean_passes: int = 5, median_passes: int = 5) -> tuple[str, str]:
    mean_ctes, last = _passes("avg", "mn", mean_passes, "seg")
    parts = [_SEGMENTED.strip(), mean_ctes]
    if median_passes:
        med_ctes, last = _passes("median", "md", median_passes, last)
        parts.append(med_ctes)
    return "WITH " + ",\n".join(parts), last


def _clean(max_bias_m: float) -> str:
    head, last = _smoothed()
    bias = _haversine("lat", "lon", "mn_lat_5", "mn_lon_5")
    return f"""{head},
clean AS (
  SELECT *, {bias} AS bias_m,
         coalesce({bias} <= {max_bias_m}, false) AS keep_raw
  FROM {last}
)"""


ID_COLS = "mmsi, epoch_s, sys_timestamp, srcid"

# --- per-fix columns ---------------------------------------------------------

LOCAL_DAYS = f"SELECT {ID_COLS}, {_pday()} AS pday FROM ais_fixes"

TRACK_COLUMNS = f"""
SELECT mmsi, ship_type, epoch_s,
       CASE WHEN {_VALID} THEN latitude END AS latitude,
       CASE WHEN {_VALID} THEN longitude END AS longitude,
       {_pday()} AS pday
FROM ais_fixes"""

LOAD_DAY_FIXES = f"""
SELECT {ID_COLS}, latitude, longitude, {_pday()} AS pday
FROM ais_fixes WHERE {_pday()} = DATE '2024-03-10'"""

LOOKBACK_FIXES = f"""
SELECT {_AIS}, {_pday()} AS pday
FROM ais_fixes WHERE {_pday()} BETWEEN DATE '2024-03-09' AND DATE '2024-03-10'"""

SHIP_CLASSES_FOLDED = f"""
SELECT ship_type, {_class()} AS ship_class, count(*) AS n_fixes FROM ais_fixes GROUP BY ship_type"""

SHIP_CLASSES_UNFOLDED = f"""
SELECT ship_type, {_class(fold=False)} AS ship_class, count(*) AS n_fixes
FROM ais_fixes GROUP BY ship_type"""

# --- voyages and smoothing ---------------------------------------------------

GAPS = f"""WITH {_SEGMENTED.strip()}
SELECT {ID_COLS}, gap_s, (gap_s IS NULL OR gap_s > 86400) AS new_voyage FROM seg"""

VOYAGE_TABLE = f"""WITH {_SEGMENTED.strip()}
SELECT mmsi, voyage_start, min(voyage_no) AS voyage_no, max(epoch_s) AS voyage_end,
       count(*) AS n_fixes, max(epoch_s) - voyage_start AS duration_s,
       count(lat) AS n_with_position
FROM seg GROUP BY mmsi, voyage_start"""


def _smooth_query(agg: str, passes: int, out: str) -> str:
    ctes, last = _passes(agg, "p", passes, "seg")
    return (
        f"WITH {_SEGMENTED.strip()},\n{ctes}\n"
        f"SELECT {ID_COLS}, lat AS latitude, lon AS longitude, p_lat_{passes} AS {out}_lat_x, "
        f"p_lon_{passes} AS {out}_lon_x FROM {last}"
    ).replace(f"{out}_lat_x", f"lat_{out}").replace(f"{out}_lon_x", f"lon_{out}")


ONE_MEAN_PASS = _smooth_query("avg", 1, "mean")
FIVE_MEAN_PASSES = _smooth_query("avg", 5, "mean")
ONE_MEDIAN_PASS = _smooth_query("median", 1, "median")
FIVE_MEDIAN_PASSES = _smooth_query("median", 5, "median")

_BIAS_HEAD, _BIAS_LAST = _smoothed(5, 0)
FIXES_WITH_BIAS = f"""{_BIAS_HEAD}
SELECT {ID_COLS}, lat AS latitude, lon AS longitude, mn_lat_5 AS lat_mean, mn_lon_5 AS lon_mean,
       {_haversine("lat", "lon", "mn_lat_5", "mn_lon_5")} AS bias_m
FROM {_BIAS_LAST}"""

REPAIRED_FIXES = f"""{_clean(5000.0)}
SELECT {ID_COLS}, lat AS latitude, lon AS longitude,
       CASE WHEN keep_raw THEN lat ELSE md_lat_5 END AS latitude_clean,
       CASE WHEN keep_raw THEN lon ELSE md_lon_5 END AS longitude_clean,
       NOT keep_raw AS repaired
FROM clean"""

_CLEAN_20K = f"""{_clean(20000.0)},
cleaned AS (
  SELECT *, CASE WHEN keep_raw THEN lat ELSE md_lat_5 END AS latitude_clean,
            CASE WHEN keep_raw THEN lon ELSE md_lon_5 END AS longitude_clean
  FROM clean
)"""

CLEAN_FIXES_HISTORY = f"""{_CLEAN_20K}
SELECT mmsi, epoch_s, sys_timestamp, srcid, lat AS latitude, lon AS longitude, voyage_no,
       voyage_start, latitude_clean, longitude_clean, pday
FROM cleaned"""

REPAIRS_BY_DAY = f"""{_CLEAN_20K}
SELECT pday, count(*) AS n_fixes, count(*) FILTER (WHERE NOT keep_raw) AS n_repaired,
       count(*) FILTER (WHERE lat IS NULL) AS n_invalid_raw,
       count(*) FILTER (WHERE latitude_clean IS NULL OR longitude_clean IS NULL) AS n_no_position
FROM cleaned GROUP BY pday"""

# --- speed ---------------------------------------------------------------------

_LEGS = f"""
pos AS (
  SELECT * FROM ais_fixes WHERE mmsi IS NOT NULL AND {_VALID}
), legs AS (
  SELECT *, lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude,
         lag(epoch_s) OVER w AS prev_epoch_s, row_number() OVER w AS seq
  FROM pos WINDOW w AS (PARTITION BY mmsi ORDER BY {_TRACK_ORDER})
), speeds AS (
  SELECT *, CASE
      WHEN prev_epoch_s IS NULL THEN 0.0
      WHEN epoch_s = prev_epoch_s THEN CASE WHEN
        {_haversine("prev_latitude", "prev_longitude", "latitude", "longitude")} = 0 THEN 0.0 END
      ELSE {_haversine("prev_latitude", "prev_longitude", "latitude", "longitude")}
           / (epoch_s - prev_epoch_s) END AS speed_mps
  FROM legs
)"""

LEGS_WITH_SPEED = f"""WITH {_LEGS.strip()}
SELECT {ID_COLS}, latitude, longitude, prev_latitude, prev_longitude, prev_epoch_s, speed_mps
FROM speeds"""

SLOW_LABELS = f"""WITH {_LEGS.strip()}
SELECT {ID_COLS}, speed_mps, coalesce(speed_mps < 5.0, false) AS is_slow, 5.0 AS threshold
FROM speeds"""

RAW_SPEED_STAYS = f"""WITH {_LEGS.strip()},
lab AS (SELECT *, coalesce(speed_mps < 5.0, false) AS is_slow FROM speeds),
chg AS (SELECT *, CASE WHEN lag(is_slow) OVER w IS NULL OR lag(is_slow) OVER w <> is_slow
                       THEN 1 ELSE 0 END AS ch
        FROM lab WINDOW w AS (PARTITION BY mmsi ORDER BY seq)),
runs AS (SELECT *, sum(ch) OVER (PARTITION BY mmsi ORDER BY seq
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
         FROM chg)
SELECT mmsi, {_class()} AS ship_class, avg(latitude) AS latitude_clean,
       avg(longitude) AS longitude_clean, min(epoch_s) AS stay_start_time,
       max(epoch_s) AS stay_end_time, max(epoch_s) - min(epoch_s) AS stay_time,
       {_pday("min(epoch_s)")} AS pday, 5.0 AS threshold
FROM runs WHERE is_slow
GROUP BY mmsi, run_no, {_class()}
HAVING max(epoch_s) - min(epoch_s) > 1800"""

IMPLAUSIBLE_LEGS = f"""WITH {_LEGS.strip()}
SELECT mmsi, count(*) AS n_fixes,
       count(*) FILTER (WHERE speed_mps IS NULL OR speed_mps > 30) AS n_implausible,
       count(*) FILTER (WHERE speed_mps IS NULL OR speed_mps > 30) / count(*) AS share,
       max(speed_mps) AS max_speed_mps
FROM speeds GROUP BY mmsi
HAVING count(*) FILTER (WHERE speed_mps IS NULL OR speed_mps > 30) > 0"""

# --- fix-table reports ---------------------------------------------------------

REPEATED_SECONDS = f"""
WITH f AS (SELECT * FROM ais_fixes WHERE mmsi IS NOT NULL),
sec AS (SELECT mmsi, epoch_s, count(*) AS n FROM f GROUP BY mmsi, epoch_s),
cp AS (SELECT mmsi, count(*) - 1 AS extra FROM f GROUP BY {_AIS})
SELECT s.mmsi, sum(s.n) AS n_fixes, sum(CASE WHEN s.n > 1 THEN s.n ELSE 0 END) AS n_in_shared_second,
       (SELECT sum(extra) FROM cp WHERE cp.mmsi = s.mmsi) AS n_exact_extra,
       max(s.n) AS max_per_second
FROM sec s GROUP BY s.mmsi HAVING sum(CASE WHEN s.n > 1 THEN s.n ELSE 0 END) > 0"""

POSITION_VALIDITY = f"""
SELECT {_pday()} AS pday,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'null'
       WHEN isnan(latitude) OR isnan(longitude) THEN 'nan'
       WHEN latitude = 91 OR longitude = 181 THEN 'unavailable'
       WHEN latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180 THEN 'out_of_range'
       ELSE 'valid' END AS status,
  count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels
FROM ais_fixes GROUP BY ALL"""

LATE_REPORTS = """
SELECT srcid, count(*) AS n_reports,
       count(*) FILTER (WHERE sys_timestamp - epoch_s > 3600) AS n_late,
       count(*) FILTER (WHERE sys_timestamp - epoch_s < 0) AS n_early,
       max(sys_timestamp - epoch_s) AS max_lag_s,
       quantile_cont(sys_timestamp - epoch_s, 0.5) AS median_lag_s
FROM ais_fixes GROUP BY srcid"""

DAILY_LOADS = f"""
SELECT {_pday()} AS pday, count(*) AS n_fixes, count(DISTINCT mmsi) AS n_vessels,
       count(DISTINCT CASE WHEN mmsi IS NOT NULL THEN struct_pack(m := mmsi, t := ship_type) END)
         AS n_tracks
FROM ais_fixes GROUP BY ALL"""

TYPE_CODE_CHANGES = f"""
WITH c AS (
  SELECT mmsi, ship_type, min(epoch_s) AS first_seen, max(epoch_s) AS last_seen,
         count(*) AS n_fixes
  FROM ais_fixes WHERE mmsi IS NOT NULL GROUP BY mmsi, ship_type
)
SELECT mmsi, ship_type, {_class()} AS ship_class, first_seen, last_seen, n_fixes
FROM c WHERE mmsi IN (SELECT mmsi FROM c GROUP BY mmsi HAVING count(*) >= 2)"""

DAYS_TO_RECLEAN = f"""
SELECT {_pday()} AS pday, count(*) AS n_late_rows, count(DISTINCT mmsi) AS n_vessels,
       least({_pday()} + 1, DATE '2024-03-14') AS rerun_to
FROM ais_fixes
WHERE mmsi IS NOT NULL AND sys_timestamp >= 1710432000 AND {_pday()} < DATE '2024-03-15'
GROUP BY ALL"""

# --- stay table ----------------------------------------------------------------

_STAY = ("mmsi, ship_class, latitude_clean, longitude_clean, stay_start_time, stay_end_time, "
         "stay_time, pday, threshold")

DEDUPLICATED_STAYS = f"SELECT {_STAY}, count(*) AS n_copies FROM stay_points GROUP BY ALL"

STAY_COUNTS = f"""
WITH d AS (SELECT {_STAY}, count(*) AS n FROM stay_points GROUP BY ALL)
SELECT ship_class, threshold, pday, sum(n) AS n_rows, count(*) AS n_stays,
       count(DISTINCT mmsi) AS n_vessels, sum(stay_time) AS total_stay_time
FROM d GROUP BY ship_class, threshold, pday"""

STAYS_IN_WINDOW = f"""
SELECT {_STAY} FROM stay_points
WHERE pday BETWEEN DATE '2024-03-10' AND DATE '2024-03-12' AND threshold = 50.0 AND ship_class = 3"""

_UNIT = """cos(radians(latitude_clean)) * cos(radians(longitude_clean)) AS x,
           cos(radians(latitude_clean)) * sin(radians(longitude_clean)) AS y,
           sin(radians(latitude_clean)) AS z"""

STAY_UNIT_VECTORS = f"""
SELECT mmsi, ship_class, stay_start_time, threshold, pday, {_UNIT} FROM stay_points"""

SINGLE_CENTRES = f"""
WITH p AS (
  SELECT ship_class, {_UNIT} FROM stay_points
  WHERE threshold = 50.0 AND pday BETWEEN DATE '2024-03-10' AND DATE '2024-03-12'
), c AS (SELECT ship_class, avg(x) AS cx, avg(y) AS cy, avg(z) AS cz FROM p GROUP BY ship_class)
SELECT c.ship_class, 1 AS num_cluster,
       degrees(atan2(cz, sqrt(cx * cx + cy * cy))) AS center_latitude,
       degrees(atan2(cy, cx)) AS center_longitude,
       count(*) AS center_point_num,
       sum(pow(x - cx, 2) + pow(y - cy, 2) + pow(z - cz, 2)) AS center_sse,
       DATE '2024-03-10' AS pday, 2 AS window_size
FROM p JOIN c USING (ship_class)
GROUP BY c.ship_class, cx, cy, cz"""

# --- storage round trips -----------------------------------------------------------

APPENDED_TWICE = f"""
SELECT {_AIS}, {_pday()} AS pday FROM ais_fixes
UNION ALL
SELECT {_AIS}, {_pday()} AS pday FROM ais_fixes"""

DAYS_REPLACED = f"""
SELECT {_AIS}, {_pday()} AS pday FROM ais_fixes
WHERE {_pday()} NOT IN (DATE '2024-03-10', DATE '2024-03-11')
   OR ({_pday()} = DATE '2024-03-10' AND starts_with(srcid, 'SAT'))"""

STAY_PARTITIONS_REPLACED = f"""
SELECT {_STAY} FROM stay_points
WHERE NOT (pday = DATE '2024-03-10' AND threshold = 50.0)
  AND NOT (pday = DATE '2024-03-11' AND threshold = 10.0)
UNION ALL
SELECT DISTINCT {_STAY} FROM stay_points WHERE pday = DATE '2024-03-10' AND threshold = 50.0"""

# --- report lines ------------------------------------------------------------------

_LINES = r"""
body AS (
  SELECT path, line_no,
         CASE WHEN ends_with(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS b
  FROM report_lines
), split AS (
  SELECT path, line_no, b, string_split(b, chr(9)) AS f FROM body
), checked AS (
  SELECT *, len(f) AS n_fields,
    CASE WHEN b = '' THEN 'blank'
         WHEN lower(trim(f[2])) = 'mmsi' THEN 'header'
         WHEN len(f) < 18 THEN 'short'
         WHEN NOT regexp_full_match(trim(f[3]), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 'bad_time'
    END AS reason
  FROM split
)"""


def _int_field(i: int, t: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim(f[{i}]), '[+-]?[0-9]+') "
            f"THEN TRY_CAST(trim(f[{i}]) AS {t}) END")


def _parsed_fields(keep_positions: bool) -> str:
    types = {"sys_timestamp": "BIGINT", "mmsi": "BIGINT", "nav_status": "INTEGER",
             "pos_acc": "INTEGER", "ship_type": "INTEGER"}
    texts = {"eta", "destid", "srcid"}
    cols = []
    for i, name in enumerate(AIS_COLUMNS, start=1):
        if name == "epoch_s":
            expr = f"CAST(floor(TRY_CAST(trim(f[{i}]) AS DOUBLE)) AS BIGINT)"
        elif name in types:
            expr = _int_field(i, types[name])
        elif name in texts:
            expr = f"nullif(trim(f[{i}]), '')"
        else:
            expr = f"TRY_CAST(trim(f[{i}]) AS DOUBLE)"
            if name in ("latitude", "longitude") and not keep_positions:
                lim = 90 if name == "latitude" else 180
                expr = f"CASE WHEN NOT isnan({expr}) AND {expr} BETWEEN -{lim} AND {lim} THEN {expr} END"
        cols.append(f"{expr} AS {name}")
    return ",\n       ".join(cols)


PARSED_REPORTS = f"""WITH {_LINES.strip()}
SELECT {_parsed_fields(False)}
FROM checked WHERE reason IS NULL"""

QUARANTINED_LINES = f"""WITH {_LINES.strip()}
SELECT path, line_no, reason, CAST(n_fields AS INTEGER) AS n_fields
FROM checked WHERE reason IS NOT NULL"""

INGESTED_REPORTS = f"""WITH {_LINES.strip()}, p AS (
SELECT {_parsed_fields(False)}
FROM checked WHERE reason IS NULL)
SELECT *, {_pday()} AS pday FROM p"""

MERGED_REPORTS = f"""WITH {_LINES.strip()}, p AS (
SELECT DISTINCT {_parsed_fields(True)}
FROM checked WHERE reason IS NULL)
SELECT {_AIS} FROM ais_fixes
UNION ALL
(SELECT {_AIS} FROM p EXCEPT SELECT {_TRIMMED_AIS} FROM ais_fixes)"""

REPORT_FILE_LINES = """
SELECT path, CASE WHEN ends_with(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS line
FROM report_lines"""

# --- radius stays ------------------------------------------------------------------


def _radius_stays(points: str, radius_m: float, rule: str = "compat",
                  min_duration_s: int = 1800, skip_size: int = 1) -> str:
    """CTEs ``pts`` .. ``stays`` following anchors through each track.

    ``points`` is a CTE body yielding ``tk`` (track key), ``i`` (0-based
    position in track order), ``cnt`` (track length), ``t``, ``la``, ``lo``.
    Every fix's exit is found by a self-join; a recursive CTE then walks
    the anchors from the first fix.
    """
    d = _haversine("a.la", "a.lo", "b.la", "b.lo")
    if rule == "compat":
        default_exit, stop = "a.cnt - 1", "cnt - 1"
        accept = f"tj.t - ti.t > {min_duration_s} AND ex.j - ex.i <> {skip_size}"
        members = "m.i BETWEEN s.i AND s.j - 2 OR (s.j - 2 < s.i AND m.i = s.i)"
    else:
        default_exit, stop = "a.cnt", "cnt"
        accept = f"tj1.t - ti.t > {min_duration_s} AND ex.j - ex.i > {skip_size}"
        members = "m.i BETWEEN s.i AND s.j - 1"
    return f"""
pts AS ({points}),
ex AS (
  SELECT a.tk, a.i, a.cnt,
         coalesce(min(b.i) FILTER (WHERE {d} > {radius_m}), {default_exit}) AS j
  FROM pts a LEFT JOIN pts b ON a.tk = b.tk AND b.i > a.i
  GROUP BY a.tk, a.i, a.cnt
), dec AS (
  SELECT ex.tk, ex.i, ex.j, ex.cnt, ({accept}) AS acc
  FROM ex JOIN pts ti ON ti.tk = ex.tk AND ti.i = ex.i
  LEFT JOIN pts tj ON tj.tk = ex.tk AND tj.i = ex.j
  LEFT JOIN pts tj1 ON tj1.tk = ex.tk AND tj1.i = ex.j - 1
), chain AS (
  SELECT DISTINCT tk, 0 AS i FROM pts WHERE 0 < {stop}
  UNION ALL
  SELECT c.tk, CASE WHEN d.acc THEN d.j ELSE c.i + 1 END
  FROM chain c JOIN dec d ON d.tk = c.tk AND d.i = c.i
  WHERE (CASE WHEN d.acc THEN d.j ELSE c.i + 1 END) < d.{stop}
), stays AS (
  SELECT s.tk, avg(m.la) AS latitude_clean, avg(m.lo) AS longitude_clean,
         min(ti.t) AS stay_start_time, min(tj1.t) AS stay_end_time
  FROM (SELECT d.* FROM chain c JOIN dec d ON d.tk = c.tk AND d.i = c.i WHERE d.acc) s
  JOIN pts m ON m.tk = s.tk AND ({members})
  JOIN pts ti ON ti.tk = s.tk AND ti.i = s.i
  JOIN pts tj1 ON tj1.tk = s.tk AND tj1.i = s.j - 1
  GROUP BY s.tk, s.i
)"""


def _packed_points() -> str:
    return """
  SELECT tk, row_number() OVER (PARTITION BY tk ORDER BY t, la, lo) - 1 AS i,
         count(*) OVER (PARTITION BY tk) AS cnt, t, la, lo
  FROM (SELECT dense_rank() OVER (ORDER BY mmsi, ship_type NULLS FIRST, pday) AS tk,
               unnest(epoch_s) AS t, unnest(lat) AS la, unnest(lon) AS lo
        FROM packed_tracks)
  WHERE la IS NOT NULL AND lo IS NOT NULL"""


def _packed_stays(rule: str) -> str:
    return f"""WITH RECURSIVE keys AS (
  SELECT DISTINCT dense_rank() OVER (ORDER BY mmsi, ship_type NULLS FIRST, pday) AS tk,
         mmsi, ship_type, pday FROM packed_tracks
), {_radius_stays(_packed_points(), 50.0, rule).strip()}
SELECT k.mmsi, k.ship_type, k.pday AS load_day, {_class("k.ship_type")} AS ship_class,
       s.latitude_clean, s.longitude_clean, s.stay_start_time, s.stay_end_time,
       s.stay_end_time - s.stay_start_time AS stay_time, {_pday("s.stay_start_time")} AS pday,
       50.0 AS threshold
FROM stays s JOIN keys k USING (tk)"""


PACKED_RADIUS_STAYS = _packed_stays("compat")
PACKED_RADIUS_STAYS_STRICT = _packed_stays("strict")

FLAT_PACKED_STAYS = f"""SELECT mmsi, ship_type, load_day, latitude_clean, longitude_clean,
       stay_start_time, stay_end_time FROM ({PACKED_RADIUS_STAYS})"""


def _clean_points(day_range: tuple[str, str] | None = None) -> str:
    where = "latitude_clean IS NOT NULL AND longitude_clean IS NOT NULL"
    if day_range:
        where += f" AND pday BETWEEN DATE '{day_range[0]}' AND DATE '{day_range[1]}'"
    return f"""
  SELECT tk, row_number() OVER (PARTITION BY tk ORDER BY fix_seq) - 1 AS i,
         count(*) OVER (PARTITION BY tk) AS cnt, epoch_s AS t, latitude_clean AS la,
         longitude_clean AS lo
  FROM (SELECT *, dense_rank() OVER (ORDER BY mmsi, ship_type NULLS FIRST) AS tk FROM cleaned)
  WHERE {where}"""


def _clean_radius_stays(radius_m: float, day_range=None, keep_days=None) -> str:
    head = _CLEAN_20K.replace("WITH ", "WITH RECURSIVE ", 1)
    where = ""
    if keep_days:
        where = f"WHERE {_pday('s.stay_start_time')} BETWEEN DATE '{keep_days[0]}' AND DATE '{keep_days[1]}'"
    return f"""{head},
keys AS (SELECT DISTINCT dense_rank() OVER (ORDER BY mmsi, ship_type NULLS FIRST) AS tk,
                mmsi, ship_type FROM cleaned),
{_radius_stays(_clean_points(day_range), radius_m).strip()}
SELECT k.mmsi, {_class("k.ship_type")} AS ship_class, s.latitude_clean, s.longitude_clean,
       s.stay_start_time, s.stay_end_time, s.stay_end_time - s.stay_start_time AS stay_time,
       {_pday("s.stay_start_time")} AS pday, {radius_m} AS threshold
FROM stays s JOIN keys k USING (tk) {where}"""


CLEAN_RADIUS_STAYS = _clean_radius_stays(50.0)
CLEAN_RADIUS_STAYS_BY_THRESHOLD = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_clean_radius_stays(r)})" for r in (10.0, 20.0, 50.0)
)
CLEAN_RADIUS_STAYS_FOR_DAY = _clean_radius_stays(
    50.0, ("2024-03-08", "2024-03-10"), ("2024-03-09", "2024-03-10"))

MIDNIGHT_CROSSINGS = f"""SELECT pday, count(*) AS n_stays,
       count(*) FILTER (WHERE {_pday("stay_end_time")} > pday) AS n_crossing,
       max(stay_time) AS max_stay_time
FROM ({CLEAN_RADIUS_STAYS}) GROUP BY pday"""


def _clean_speed_stays(max_speed: float, day_range=None, keep_days=None) -> str:
    where = "latitude_clean IS NOT NULL AND longitude_clean IS NOT NULL"
    if day_range:
        where += f" AND pday BETWEEN DATE '{day_range[0]}' AND DATE '{day_range[1]}'"
    keep = ""
    if keep_days:
        keep = (f"AND {_pday('min(epoch_s)')} BETWEEN DATE '{keep_days[0]}' "
                f"AND DATE '{keep_days[1]}'")
    d = _haversine("prev_la", "prev_lo", "latitude_clean", "longitude_clean")
    return f"""{_CLEAN_20K},
cpos AS (SELECT * FROM cleaned WHERE {where}),
clegs AS (
  SELECT *, lag(latitude_clean) OVER w AS prev_la, lag(longitude_clean) OVER w AS prev_lo,
         lag(epoch_s) OVER w AS prev_t
  FROM cpos WINDOW w AS (PARTITION BY mmsi ORDER BY fix_seq)
), cspeed AS (
  SELECT *, coalesce(CASE WHEN prev_t IS NULL THEN 0.0
                          WHEN epoch_s = prev_t THEN CASE WHEN {d} = 0 THEN 0.0 END
                          ELSE {d} / (epoch_s - prev_t) END < {max_speed}, false) AS is_slow
  FROM clegs
), cchg AS (
  SELECT *, CASE WHEN lag(is_slow) OVER w IS NULL OR lag(is_slow) OVER w <> is_slow
                 THEN 1 ELSE 0 END AS ch
  FROM cspeed WINDOW w AS (PARTITION BY mmsi ORDER BY fix_seq)
), cruns AS (
  SELECT *, sum(ch) OVER (PARTITION BY mmsi ORDER BY fix_seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM cchg
)
SELECT mmsi, {_class()} AS ship_class, avg(latitude_clean) AS latitude_clean,
       avg(longitude_clean) AS longitude_clean, min(epoch_s) AS stay_start_time,
       max(epoch_s) AS stay_end_time, max(epoch_s) - min(epoch_s) AS stay_time,
       {_pday("min(epoch_s)")} AS pday, {max_speed} AS threshold
FROM cruns WHERE is_slow
GROUP BY mmsi, run_no, {_class()}
HAVING max(epoch_s) - min(epoch_s) > 1800 {keep}"""


CLEAN_SPEED_STAYS = _clean_speed_stays(5.0)
CLEAN_SPEED_STAYS_BY_THRESHOLD = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_clean_speed_stays(s)})" for s in (0.0, 5.0, 10.0)
)
CLEAN_SPEED_STAYS_FOR_DAY = _clean_speed_stays(
    5.0, ("2024-03-08", "2024-03-10"), ("2024-03-09", "2024-03-10"))

# --- daily cleaning and streams ---------------------------------------------------

CLEAN_FIXES_DAY = CLEAN_FIXES_HISTORY.replace(
    "FROM ais_fixes WHERE mmsi IS NOT NULL",
    f"FROM ais_fixes WHERE mmsi IS NOT NULL AND {_pday()} BETWEEN DATE '2024-03-09' "
    "AND DATE '2024-03-10'",
).rstrip() + "\nWHERE pday = DATE '2024-03-10'"

_TIMELY = "(sys_timestamp - epoch_s BETWEEN -300 AND 21600)"

STREAM_VOYAGE_SESSIONS = f"""
WITH u AS (SELECT mmsi, epoch_s FROM ais_fixes WHERE mmsi IS NOT NULL AND {_TIMELY}),
g AS (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY mmsi ORDER BY epoch_s) AS gap FROM u),
s AS (SELECT *, sum(CASE WHEN gap IS NULL OR gap > 86400 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY mmsi ORDER BY epoch_s
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM g)
SELECT mmsi, min(epoch_s) AS session_start, max(epoch_s) AS session_end, count(*) AS n_fixes
FROM s GROUP BY mmsi, sn"""

STREAM_SPEED_STAYS = RAW_SPEED_STAYS.replace(
    f"SELECT * FROM ais_fixes WHERE mmsi IS NOT NULL AND {_VALID}",
    f"SELECT * FROM ais_fixes WHERE mmsi IS NOT NULL AND {_VALID} AND {_TIMELY}",
)

DISTANCE_BY_DAY = f"""{_CLEAN_20K},
cpos AS (SELECT * FROM cleaned WHERE latitude_clean IS NOT NULL AND longitude_clean IS NOT NULL),
clegs AS (
  SELECT *, lag(latitude_clean) OVER w AS prev_la, lag(longitude_clean) OVER w AS prev_lo,
         lag(epoch_s) OVER w AS prev_t
  FROM cpos WINDOW w AS (PARTITION BY mmsi ORDER BY fix_seq)
), cd AS (
  SELECT *, {_haversine("prev_la", "prev_lo", "latitude_clean", "longitude_clean")} AS d FROM clegs
)
SELECT mmsi, pday, count(*) AS n_fixes, coalesce(sum(d), 0.0) AS distance_m,
       max(CASE WHEN prev_t IS NULL THEN 0.0
                WHEN epoch_s = prev_t THEN CASE WHEN d = 0 THEN 0.0 END
                ELSE d / (epoch_s - prev_t) END) AS max_speed_mps
FROM cd GROUP BY mmsi, pday"""
