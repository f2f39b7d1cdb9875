"""Fixes stored along a curve: nothing is lost, and a small region reads little."""

import glob
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_rows
from moorline.plans import region_jobs, track_jobs
from moorline.sources import region_store


def test_regions_match_reference_sql(spark, sf001):
    actual = region_jobs.fixes_in_region(spark, sf001).toPandas()
    expected = duckdb_rows(sf001, region_jobs.FIXES_IN_REGION)
    assert list(actual.columns) == list(expected.columns)
    assert "coast" in set(expected["region"])
    assert_same_rows(actual, expected)


def test_a_region_across_the_meridian(spark, sf001, tmp_path):
    # The coast's fixes, moved east until the meridian runs through them.
    moved = track_jobs.fixes(spark, sf001).withColumn("longitude", F.expr(
        "CASE WHEN longitude + 59.5 >= 180 THEN longitude - 300.5 ELSE longitude + 59.5 END"))
    region_store.store_by_region(moved, str(tmp_path / "stored"))
    found = region_store.fixes_in(spark, str(tmp_path / "stored"), 20.0, 30.0, 170.0, -170.0)
    direct = moved.where("latitude BETWEEN 20 AND 30 AND (longitude BETWEEN 170 AND 180 OR longitude BETWEEN -180 AND -170)")
    assert found.where("longitude > 0").count() and found.where("longitude < 0").count()
    assert found.count() == direct.count()


def test_a_small_region_reads_few_row_groups_and_all_rows_are_stored(spark, sf001, tmp_path):
    fixes = track_jobs.fixes(spark, sf001)
    path = str(tmp_path / "stored")
    region_store.store_by_region(fixes.withColumn("epoch_s", fixes.epoch_s % 86400), path, group_bytes=20_000)
    assert spark.read.parquet(path).count() == fixes.count()
    box = 23.0, 24.0, 120.0, 121.0
    wanted = region_store.stretches(*box)
    groups = read = holding = 0
    for file in glob.glob(f"{path}/*/*.parquet"):
        stored = pq.ParquetFile(file)
        meta = stored.metadata
        names = meta.schema.to_arrow_schema().names
        for i in range(meta.num_row_groups):
            groups += 1
            place, lat, lon = [meta.row_group(i).column(names.index(c)).statistics
                               for c in ("curve_place", "latitude", "longitude")]
            # What a reader can tell from the least and greatest values that the query's filters name.
            read += (place.has_min_max and any(place.min <= end and start <= place.max for start, end in wanted)
                     and lat.min <= box[1] and box[0] <= lat.max and lon.min <= box[3] and box[2] <= lon.max)
            rows = stored.read_row_group(i, columns=["latitude", "longitude"]).to_pandas()
            holding += (rows["latitude"].between(*box[:2]) & rows["longitude"].between(*box[2:])).any()
    # Hardly any group is read for nothing.
    assert groups > 100 and 0 < holding <= read <= 1.1 * holding < groups / 4


def test_stretches_cover_every_position_of_a_rectangle(spark):
    rng = random.Random(1)
    for _ in range(5):
        south, west = rng.uniform(-90, 80), rng.uniform(-180, 150)
        box = south, south + rng.uniform(0, 10), west, west + rng.uniform(0, 30)
        rows = [(rng.uniform(*box[:2]), rng.uniform(*box[2:])) for _ in range(50)] + [(box[0], box[2]), (box[1], box[3])]
        places = [r[0] for r in spark.createDataFrame(rows, "latitude double, longitude double").select(
            region_store.curve_place()).collect()]
        found = region_store.stretches(*box)
        assert len(found) <= region_store.STRETCHES + 3
        assert all(any(a <= p <= b for a, b in found) for p in places)
        assert sum(b - a + 1 for a, b in found) < 2 ** 32 / 4
