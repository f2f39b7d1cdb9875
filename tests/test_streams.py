"""Streaming voyages and speed stays on a small stream built here, against the
batch rules over the same timely reports."""

import tempfile
import uuid

from pyspark.sql import functions as F

from moorline.functions.schema import AIS_COLUMNS, AIS_SCHEMA
from moorline.streaming.confirmations import start_confirmed_reports
from moorline.streaming.latest_positions import start_latest_positions
from moorline.streaming.report_ingest import ingest_available, read_ingested
from moorline.streaming.sessions import SESSION_COLUMNS, read_batches, start_voyage_sessions

END_OF_INPUT = 4102444800  # a report without vessel id stamped 2100-01-01 closes everything


def report(mmsi, t, lat, lon, arrival_lag=5, code=70):
    row = dict.fromkeys(AIS_COLUMNS)
    row.update(mmsi=mmsi, epoch_s=t, sys_timestamp=t + arrival_lag, latitude=lat, longitude=lon,
               ship_type=code, srcid="RX01")
    return tuple(row[c] for c in AIS_COLUMNS)


def made_up_reports():
    rows = []
    # vessel 1: at rest for an hour, moves, rests again; a day-long silence in between
    for i in range(8):
        rows.append(report(1, 1000 + 600 * i, 10.0, 20.0 + 1e-6 * i))
    for i in range(4):
        rows.append(report(1, 6000 + 60 * i, 10.0, 20.01 + 0.01 * i))
    for i in range(6):
        rows.append(report(1, 200000 + 600 * i, 10.1, 20.1))
    # vessel 2: slow throughout; one report arrives 3 h late (still timely)
    for i in range(10):
        rows.append(report(2, 5000 + 400 * i, -5.0, 100.0, 10800 if i == 4 else 2))
    # set aside: too late, clock far ahead, no vessel id
    rows.append(report(2, 5200, -5.0, 100.0, 30000))
    rows.append(report(1, 9000, 10.0, 20.0, -1000))
    rows.append(report(None, 5100, 0.0, 0.0))
    return rows


def replay(spark, rows, start):
    """Write the reports in three waves by arrival time, run the stream after
    each wave, then once more after the end-of-input report."""
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = spark.createDataFrame(rows, AIS_SCHEMA)
    edges = [0, 6000, 50000, 10 ** 12]
    for k, (lo, hi) in enumerate(zip(edges, edges[1:])):
        wave = df.where((F.col("sys_timestamp") >= lo) & (F.col("sys_timestamp") < hi))
        wave.write.parquet(f"{base}/in/w{k}")
        run(spark, base, start)
    end = spark.createDataFrame([report(None, END_OF_INPUT, None, None, 0)], AIS_SCHEMA)
    end.write.parquet(f"{base}/in/end")
    run(spark, base, start)
    return base


def run(spark, base, start):
    stream = spark.readStream.schema(AIS_SCHEMA).option("recursiveFileLookup", "true") \
        .parquet(f"{base}/in")
    for q in start(stream, base):
        q.awaitTermination()
        assert q.exception() is None


def timely(spark, rows):
    df = spark.createDataFrame(rows, AIS_SCHEMA)
    lag = F.col("sys_timestamp") - F.col("epoch_s")
    return df.where(F.col("mmsi").isNotNull() & lag.between(-300, 21600))


def test_stream_sessions_match_batch_voyages(spark):
    rows = made_up_reports()
    base = replay(spark, rows, lambda s, b: start_voyage_sessions(
        s, f"{b}/sessions", f"{b}/aside", f"{b}/ckpt"))
    got = sorted(tuple(r) for r in read_batches(spark, f"{base}/sessions", SESSION_COLUMNS).collect())
    assert got == [(1, 1000, 6180, 12), (1, 200000, 203000, 6), (2, 5000, 8600, 10)]
    aside = spark.read.parquet(f"{base}/aside")
    assert sorted(r.reason for r in aside.collect()) == [
        "clock_ahead", "late", "no_vessel_id", "no_vessel_id"]


def test_receptions_are_confirmed_once_across_restarts(spark):
    def heard(station, lag, lat=10.0):
        row = dict(zip(AIS_COLUMNS, report(1, 1000, lat, float("nan"), lag)))
        return tuple((row | {"srcid": station})[c] for c in AIS_COLUMNS)

    # The second wave begins 60 s after the first ended, with the last station that can still confirm.
    rows = [heard("A", 4940), heard("A", 4940), heard("B", 4990), heard("A", 4995), heard("C", 5050), heard("C", 5111),
            heard("D", 4990, 11.0), report(None, 1000, None, None, 4995)]
    base = replay(spark, rows, lambda s, b: [start_confirmed_reports(s, f"{b}/out", f"{b}/ckpt")])
    found = sorted((r["srcid"], r["sys_timestamp"], r["n_confirming"], r["confirmed"])
                   for r in spark.read.parquet(f"{base}/out").collect())
    assert found == [("A", 5940, 1, True), ("A", 5995, 2, True), ("B", 5990, 2, True), ("C", 6050, 2, True),
                     ("C", 6111, 0, False), ("D", 5990, 0, False), ("RX01", 5995, 0, False)]


def test_latest_positions_are_never_set_back(spark):
    """Late, invalid and wrongly dated reports leave the newest one; restarts change nothing."""
    table = f"latest_{uuid.uuid4().hex[:8]}"
    rows = [report(1, 1000, 1.0, 1.0), report(1, 5000, 2.0, 2.0), report(1, 3000, 3.0, 3.0, 90000),
            report(1, 70000, 91.0, 2.0), report(1, 80000, 4.0, 4.0, -301), report(2, 900, 5.0, 5.0),
            report(2, 60300, 6.0, 6.0, -300), report(None, 100, 0.0, 0.0)]
    replay(spark, rows, lambda s, b: [start_latest_positions(s, table, f"{b}/ckpt", f"{b}/latest")])
    found = spark.table(table).select("mmsi", "epoch_s", "latitude").collect()
    assert sorted(map(tuple, found)) == [(1, 5000, 2.0), (2, 60300, 6.0)]


def test_many_small_files_are_taken_in_one_batch(spark, tmp_path):
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    for n in range(6):
        (incoming / f"{n}.tsv").write_text("\t".join(["1", str(n), "1710000000", *[""] * 15]) + "\n")
    fixes, checkpoints = str(tmp_path / "fixes"), tmp_path / "checkpoints"
    ingest_available(spark, str(incoming), fixes, str(tmp_path / "quarantine"), str(checkpoints),
                     max_bytes_per_trigger=1 << 20)
    assert sorted(r.mmsi for r in read_ingested(spark, fixes).collect()) == list(range(6))
    assert [p.name for p in (checkpoints / "fixes" / "commits").glob("[0-9]*")] == ["0"]
