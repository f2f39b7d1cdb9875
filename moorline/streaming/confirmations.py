"""Which received reports a second station confirms, while they stream in.

Receptions of one message that follow each other within ``reach_s`` form a session over the time of receipt. All
that can confirm a reception are in its session, so the session's end is the moment when its answer is
known. State holds only sessions that are still open, however long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.functions.schema import AIS_COLUMNS
from moorline.streaming.sessions import batch_folder_writer

REACH_S = 60
#: How far receipts may come out of order.
DISORDER_S = 60
MESSAGE = [c for c in AIS_COLUMNS if c not in ("srcid", "sys_timestamp")]


def confirmed_reports(reports: DataFrame, reach_s: int = REACH_S, disorder_s: int = DISORDER_S) -> DataFrame:
    """Every reception once, with the number of other stations that received the same message about then.

    ``reports`` stream in by ``sys_timestamp``, at most ``disorder_s`` out of order. Two receptions carry the same message
    if all fields but station and time of receipt are equal, NULL and NaN included. Rows equal in all fields are one
    reception.
    """
    received = reports.withColumn("received", F.timestamp_seconds("sys_timestamp")).withWatermark(
        "received", f"{disorder_s} seconds")
    # Spark joins events closer than a session's gap, so one second more keeps those exactly that far apart.
    sessions = received.groupBy(*MESSAGE, F.session_window("received", f"{reach_s + 1} seconds")).agg(
        F.collect_set(F.struct("srcid", "sys_timestamp")).alias("receptions"))

    def confirming(one):
        near = F.filter("receptions", lambda o: (o["srcid"] != one["srcid"]) & (
            F.abs(o["sys_timestamp"] - one["sys_timestamp"]) <= reach_s))
        return F.struct(one["srcid"].alias("srcid"), one["sys_timestamp"].alias("sys_timestamp"),
                        F.size(F.array_distinct(near["srcid"])).cast("long").alias("n_confirming"))

    each = sessions.select("mmsi", "epoch_s", "latitude", "longitude",
                           F.explode(F.transform("receptions", confirming)).alias("one"))
    return each.select("mmsi", "epoch_s", "one.srcid", "one.sys_timestamp", "latitude", "longitude",
                       (F.col("one.n_confirming") > 0).alias("confirmed"), "one.n_confirming")


def start_confirmed_reports(reports: DataFrame, path: str, checkpoint_root: str, available_now: bool = True,
                            processing_time: str = "1 minute"):
    """Start the query that stores every reception under ``path`` as soon as its answer is known."""
    writer = (confirmed_reports(reports).writeStream.outputMode("append")
              .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/confirmations")
              .foreachBatch(batch_folder_writer(path, lambda batch: batch)))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()
