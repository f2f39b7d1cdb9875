"""Chains of daily loads, and the refresh of hotspots from one delivered file."""

import datetime as dt
from moorline.plans.refresh_jobs import refresh_hotspots
from moorline.sources.tables import read_table, scan_lookback


def test_refresh_clusters_the_stays_of_every_class(spark, sf0001, tmp_path):
    delivered = [r.line for r in read_table(spark, sf0001, "report_lines").select("line").collect()]
    (tmp_path / "delivery.tsv").write_text("".join(line + "\n" for line in delivered), newline="")
    rows = refresh_hotspots(read_table(spark, sf0001, "ais_fixes"), str(tmp_path)).collect()
    assert rows
    for r in rows:
        assert r.center_point_num > 0 and r.center_sse >= 0
        assert r.center_x ** 2 + r.center_y ** 2 + r.center_z ** 2 <= 1 + 1e-9
    classes = [r.ship_class for r in rows]
    assert None not in classes and max(map(classes.count, classes)) <= 3
