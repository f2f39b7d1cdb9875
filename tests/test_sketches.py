"""Figures from sketches against exact ones, which DuckDB counts over the same fixes."""

from frames import duckdb_rows
from moorline.plans import sketch_jobs

VALID = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"

WEEKLY = f"""
WITH f AS (
  SELECT CAST(to_timestamp(epoch_s + 28800) AT TIME ZONE 'UTC' AS DATE) AS d, mmsi,
         CASE WHEN ship_type < 100 THEN floor(ship_type / 10) ELSE floor(floor(ship_type / 10) / 10) END AS c,
         floor(10 * latitude) AS la, floor(10 * longitude) AS lo
  FROM ais_fixes WHERE mmsi IS NOT NULL AND {VALID}
), w AS (SELECT days.d AS pday, f.* FROM (SELECT DISTINCT d FROM f) days JOIN f ON f.d BETWEEN days.d - 6 AND days.d)
SELECT pday, c, la, lo, count(*) AS n, count(DISTINCT mmsi) AS v, grouping(c) AS gc, grouping(la) AS gp
FROM w GROUP BY GROUPING SETS ((pday), (pday, c), (pday, la, lo), (pday, c, la, lo))"""


def key(*values):
    return tuple(None if v is None or v != v else int(v) for v in values)


def test_weekly_totals_are_near_exact_ones(spark, sf001):
    names = {(1, 1): "all", (0, 1): "class", (1, 0): "place", (0, 0): "class_place"}
    exact = {(str(r.pday)[:10], names[r.gc, r.gp], *key(r.c, r.la, r.lo)): (r.n, r.v)
             for r in duckdb_rows(sf001, WEEKLY).itertuples()}
    found = sketch_jobs.weekly_traffic_totals(spark, sf001).collect()
    assert len(found) == len(exact)
    for r in found:
        n, v = exact[str(r["pday"]), r["level"], *key(r["ship_class"], r["lat_cell"], r["lon_cell"])]
        assert r["n_fixes"] == n
        assert abs(r["approx_vessels"] - v) <= 0.05 * v


def test_busiest_places_are_found_within_the_stated_error(spark, sf001):
    exact = {key(r.la, r.lo): r.n for r in duckdb_rows(sf001, f"""
        SELECT floor(1000 * latitude) AS la, floor(1000 * longitude) AS lo, count(*) AS n
        FROM ais_fixes WHERE {VALID} GROUP BY ALL""").itertuples()}
    total = sum(exact.values())
    found = {(r["lat_cell"], r["lon_cell"]): r for r in sketch_jobs.busiest_places(spark, sf001).collect()}
    assert {p for p, n in exact.items() if n >= 0.001 * total} <= set(found)
    for place, r in found.items():
        assert exact[place] >= 0.0009 * total
        assert abs(r["approx_fixes"] - exact[place]) <= 0.0001 * total
        assert abs(r["share"] - r["approx_fixes"] / total) < 1e-12
    assert found
