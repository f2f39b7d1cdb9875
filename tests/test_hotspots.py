"""Hotspot jobs by the laws that any right clustering keeps."""

import random

import pytest

from moorline.operators import hotspots
from moorline.operators.hotspots import assign_clusters, with_unit_vectors
from moorline.plans import stay_table_jobs as jobs


def test_every_point_of_a_small_port_is_at_its_nearest_centre(spark):
    rng = random.Random(4)
    rows = [(31.2 + rng.uniform(0, 0.018), 121.5 + rng.uniform(0, 0.018)) for _ in range(600)]
    points = with_unit_vectors(spark.createDataFrame(rows, "latitude_clean double, longitude_clean double"))
    found = assign_clusters(points, 3).toPandas()
    centres = found[["cluster", "cx", "cy", "cz"]].drop_duplicates().to_numpy()
    assert len(centres) == 3
    for r in found.itertuples():
        away = {c: (r.x - x) ** 2 + (r.y - y) ** 2 + (r.z - z) ** 2 for c, x, y, z in centres}
        assert away[r.cluster] <= min(away.values()) + 1e-15


@pytest.mark.parametrize("job", [jobs.hotspots_for_day, jobs.hotspots_pooled, jobs.speed_stay_hotspots],
                         ids=lambda j: j.__name__)
def test_hotspots_hold_every_stay_once(spark, sf001, job):
    rows = job(spark, sf001).collect()
    assert rows
    assert len({r.center_id for r in rows}) == len(rows)
    for r in rows:
        assert r.center_point_num > 0 and r.center_sse >= 0
        assert -90 <= r.center_latitude <= 90 and -180 <= r.center_longitude <= 180
    sizes = {}
    for r in rows:
        sizes[r.ship_class, r.num_cluster] = sizes.get((r.ship_class, r.num_cluster), 0) + 1
    assert all(n <= k for (_, k), n in sizes.items())


def test_cost_falls_as_clusters_are_added(spark, sf001):
    rows = jobs.cost_by_k(spark, sf001).collect()
    by_class = {}
    for r in rows:
        by_class.setdefault(r.ship_class, {})[r.k] = r
    for fits in by_class.values():
        assert sorted(fits) == list(jobs.COST_KS)
        assert len({r.n_stays for r in fits.values()}) == 1
        assert all(r.n_clusters <= r.k for r in fits.values())
        assert fits[6].total_sse <= fits[1].total_sse


def test_few_stays_are_fitted_in_few_partitions(spark, monkeypatch):
    fit, partitions = hotspots.KMeans.fit, []

    def counted(self, points):
        partitions.append(points.rdd.getNumPartitions())
        return fit(self, points)

    monkeypatch.setattr(hotspots.KMeans, "fit", counted)
    stays = spark.range(300).repartition(64).selectExpr(
        "3 AS ship_class", "30 + id % 7 AS latitude_clean", "120 + id % 11 AS longitude_clean")
    found = hotspots.cluster_classes(stays, [3]).collect()
    assert sum(r.center_point_num for r in found) == 300
    assert len(partitions) == 1 and partitions[0] <= spark.sparkContext.defaultParallelism
