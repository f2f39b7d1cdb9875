"""Differences between stored loads, on a few made-up reports."""

import tempfile

import pytest

from moorline.functions.schema import AIS_COLUMNS, AIS_SCHEMA
from moorline.sources.load_digests import differing_parts, load_differences, store_load

NOON = 1709870400


def report(mmsi, epoch_s, **fields):
    row = dict.fromkeys(AIS_COLUMNS) | {"mmsi": mmsi, "epoch_s": epoch_s, "sys_timestamp": epoch_s} | fields
    return tuple(row[c] for c in AIS_COLUMNS)


@pytest.fixture
def store(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def stored(name, rows):
        store_load(spark.createDataFrame(rows, AIS_SCHEMA).repartition(3), f"{base}/{name}")
        return f"{base}/{name}"
    return stored


def changes(spark, before, after):
    return {(r.change, r.n_copies, r.mmsi, r.destid) for r in load_differences(spark, before, after).collect()}


def test_differences_count_copies_and_turn_round(spark, store):
    same = [report(m, NOON + m * 7000, rot=float("nan")) for m in range(1, 60)]
    before = store("a", same + [report(1, NOON, destid="X")] * 3 + [report(2, NOON, destid="Y")])
    after = store("b", same[::-1] + [report(1, NOON, destid="X"), report(2, NOON, destid="Y "), report(None, NOON)])
    found = changes(spark, before, after)
    assert found == {("removed", 2, 1, "X"), ("removed", 1, 2, "Y"), ("added", 1, 2, "Y "), ("added", 1, None, None)}
    assert changes(spark, after, before) == {
        ("added" if change == "removed" else "removed", *rest) for change, *rest in found}


def test_equal_loads_have_equal_digests(spark, store):
    rows = [report(m % 5, NOON + m, rot=0.0, eta="x") for m in range(200)]
    minus_zero = [report(m % 5, NOON + m, rot=-0.0, eta="x") for m in reversed(range(200))]
    assert differing_parts(spark, store("a", rows), store("b", minus_zero)).count() == 0


def test_values_in_other_columns_are_noticed(spark, store):
    """Both rows hold the same values in the same order, with NULLs in other places."""
    before, after = store("a", [report(1, NOON, eta="x")]), store("b", [report(1, NOON, destid="x")])
    assert changes(spark, before, after) == {("removed", 1, 1, None), ("added", 1, 1, "x")}


def test_only_parts_that_differ_are_read(spark, store):
    rows = [report(m, NOON + day * 86400) for m in range(50) for day in range(4)]
    before, after = store("a", rows), store("b", [*rows, report(7, NOON + 86400)])
    assert differing_parts(spark, before, after).count() == 1
    assert changes(spark, before, after) == {("added", 1, 7, None)}
    plan = load_differences(spark, before, after)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(day_no" in plan and "vessel_group" in plan.split("PushedFilters")[1]


def test_a_load_is_stored_without_moving_its_rows(spark, store):
    """Three tasks with reports of one day write a file each."""
    before = store("a", [report(m, NOON) for m in range(30)])
    assert len(spark.read.parquet(f"{before}/rows").inputFiles()) == 3
