"""Parsing, reading files, partition replacement and exactly-once ingest."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from moorline.sources import tables
from moorline.streaming.report_ingest import ingest_available, read_ingested

# Made-up report lines for the test: one of each kind the parser must tell apart.
GOOD = "1709222544\t413000011\t1709222542.0\t0\t-9.0\t12.7\t0\t119.487425\t25.446025\t282.2\t193.0" \
       "\t01-06 00:32\t LINHAI NEW  \tRX028\t6291.0\t6.63\t0.0\t52"
LINES = [
    ("a.tsv", 1, GOOD),
    ("a.tsv", 2, GOOD + "\textra"),
    ("a.tsv", 3, "\t".join(GOOD.split("\t")[:17])),
    ("a.tsv", 4, ""),
    ("a.tsv", 5, "sys_timestamp\t MMSI \tmessage_timestamp"),
    ("a.tsv", 6, GOOD.replace("1709222542.0", "N/A")),
    ("a.tsv", 7, GOOD.replace("1709222542.0", "NaN")),
    ("a.tsv", 8, GOOD.replace("413000011", " 413000011 ") + "\r"),
    ("a.tsv", 9, GOOD.replace("25.446025", "91").replace("119.487425", "abc")),
    ("a.tsv", 10, "\r"),
]


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame(LINES, "path string, line_no bigint, line string")


def test_replace_partition_empties_and_keeps_others(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 3, 10)), (2, dt.date(2024, 3, 10)), (3, dt.date(2024, 3, 11))],
        "v int, pday date")
    loc = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    tables.append_fixes(df, "replace_check", loc)
    for _ in range(2):
        tables.replace_day(df.where(F.lit(False)), "replace_check", "2024-03-10", loc)
        tables.replace_day(df.where(F.col("v") == 3), "replace_check", "2024-03-11", loc)
    got = sorted(tuple(r) for r in spark.table("replace_check").select("v", "pday").collect())
    assert got == [(3, dt.date(2024, 3, 11))]


def test_scan_lookback_pushes_an_epoch_filter(spark):
    # 1709827200 is 2024-03-08 00:00 at UTC+8
    df = spark.createDataFrame([(1709827200 - 1,), (1709827200,)], "epoch_s bigint")
    got = tables.scan_lookback(df, "2024-03-08", 0).collect()
    assert [r.pday for r in got] == [dt.date(2024, 3, 8)]


def _write(root, name, text):
    os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
    with open(os.path.join(root, name), "w", newline="") as fh:
        fh.write(text)


def test_ingest_loads_each_file_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = f"{base}/incoming"
    _write(root, "2024-03-01/rx1/a.tsv", GOOD + "\n" + GOOD + "\n\n")
    ingest_available(spark, root, f"{base}/fixes", f"{base}/quarantine", f"{base}/ckpt")
    _write(root, "2024-03-02/rx2/b.tsv", GOOD.replace("52", "30") + "\nshort\tline\n")
    for _ in range(2):
        ingest_available(spark, root, f"{base}/fixes", f"{base}/quarantine", f"{base}/ckpt")
    fixes = read_ingested(spark, f"{base}/fixes")
    assert fixes.count() == 3
    assert sorted(r.ship_type for r in fixes.collect()) == [30, 52, 52]
    quarantine = spark.read.parquet(f"{base}/quarantine").collect()
    assert sorted(r.reason for r in quarantine) == ["blank", "short"]


def test_ingest_numbers_the_lines_of_files_read_in_splits(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root = f"{base}/incoming"
    lines = ["short\tline" if n % 7 == 0 else GOOD for n in range(1, 201)]
    for name in ("a.tsv", "b.tsv"):
        _write(root, f"2024-03-01/{name}", "\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        ingest_available(spark, root, f"{base}/fixes", f"{base}/quarantine", f"{base}/ckpt")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rejected = spark.read.parquet(f"{base}/quarantine").collect()
    assert sorted((r.path, r.line_no) for r in rejected) == [
        (f"2024-03-01/{name}", n) for name in ("a.tsv", "b.tsv") for n in range(7, 201, 7)]
    assert read_ingested(spark, f"{base}/fixes").count() == 2 * (200 - 200 // 7)
