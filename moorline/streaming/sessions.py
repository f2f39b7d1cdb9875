"""Streaming voyages: event-time sessions per vessel.

Reports arrive in receive order and are split first. A report is *timely*
when it arrived at most ``LATE_AFTER_S`` after its event time and not more
than ``AHEAD_LIMIT_S`` before it; anything else, and any report without a
vessel id, goes to a side output. The watermark trails the largest timely
event time by ``WATERMARK_DELAY_S``, so no timely report can be behind it
and none is dropped as late; a session is emitted once the watermark
passes its end, that is a day of silence later.

Reports without a vessel id still move the watermark forward when they are
timely: a receiver's clock says how far the stream has got whatever the
report is about. They therefore stay in the streaming plan (a filter there
would be pushed below the watermark) and their results are dropped by the
sink, which writes each micro-batch to its own folder and overwrites that
folder if the batch is replayed, so output is exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.operators.voyages import DAY_S

LATE_AFTER_S = 6 * 3600
AHEAD_LIMIT_S = 300
# Spark also drops reports at the watermark itself, hence the extra second.
WATERMARK_DELAY_S = LATE_AFTER_S + AHEAD_LIMIT_S + 1
# Merges each task's sessions first, so that of a busy vessel only a few rows are shuffled.
MERGE_BEFORE_SHUFFLE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def arrival_lag():
    return F.col("sys_timestamp") - F.col("epoch_s")


def timely_condition():
    lag = arrival_lag()
    return F.coalesce((lag <= LATE_AFTER_S) & (lag >= -AHEAD_LIMIT_S), F.lit(False))


def set_aside(reports: DataFrame) -> DataFrame:
    """Reports not used by the streaming detectors, with the reason."""
    reason = (
        F.when(~timely_condition() & (arrival_lag() > LATE_AFTER_S), F.lit("late"))
        .when(~timely_condition(), F.lit("clock_ahead"))
        .when(F.col("mmsi").isNull(), F.lit("no_vessel_id"))
    )
    return reports.withColumn("reason", reason).where(F.col("reason").isNotNull())


def timely_with_watermark(reports: DataFrame) -> DataFrame:
    """Timely reports with ``event_time`` and the watermark applied (ids may be NULL)."""
    return (
        reports.where(timely_condition())
        .withColumn("event_time", F.timestamp_seconds("epoch_s"))
        .withWatermark("event_time", f"{WATERMARK_DELAY_S} seconds")
    )


def voyage_sessions(reports: DataFrame, gap_s: int = DAY_S) -> DataFrame:
    """Per vessel, sessions of event times no more than ``gap_s`` apart.

    Spark's session window merges events closer than its gap, so the gap
    is ``gap_s + 1`` seconds to keep a silence of exactly ``gap_s`` inside
    one session, as the batch voyages do.
    """
    timely = timely_with_watermark(reports)
    return (
        timely.groupBy("mmsi", F.session_window("event_time", f"{gap_s + 1} seconds"))
        .agg(
            F.min("epoch_s").alias("session_start"),
            F.max("epoch_s").alias("session_end"),
            F.count(F.lit(1)).alias("n_fixes"),
        )
        .select("mmsi", "session_start", "session_end", "n_fixes")
    )


def batch_folder_writer(path: str, rows_of: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function writing ``rows_of(batch)`` to ``<path>/batch=<n>``.

    A replayed batch overwrites its own folder, so each result is stored
    exactly once. ``rows_of`` gets a plain batch DataFrame, so nothing of it is
    pushed into the streaming plan.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows_of(batch).write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")

    return write


def read_batches(spark, path: str, columns) -> DataFrame:
    """Everything a :func:`batch_folder_writer` sink has stored."""
    return spark.read.parquet(path).select(*columns)


SESSION_COLUMNS = ["mmsi", "session_start", "session_end", "n_fixes"]


def start_set_aside(reports: DataFrame, path: str, checkpoint_root: str, trigger):
    """Start the query that stores the reports which no detector uses, with the reason."""
    writer = (set_aside(reports).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{checkpoint_root}/set_aside"))
    return trigger(writer).start(path)


def start_voyage_sessions(reports: DataFrame, sessions_path: str, aside_path: str,
                          checkpoint_root: str, available_now: bool = True,
                          processing_time: str = "1 minute"):
    """Start the session query and the side-output query; returns both."""
    root = checkpoint_root.rstrip("/")

    def trigger(w):
        return w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)

    writer = trigger(
        voyage_sessions(reports).writeStream.outputMode("append")
        .option("checkpointLocation", f"{root}/sessions")
        .foreachBatch(batch_folder_writer(sessions_path, lambda b: b.where("mmsi IS NOT NULL")))
    )
    # A query keeps the settings it was started with.
    conf = reports.sparkSession.conf
    before = conf.get(MERGE_BEFORE_SHUFFLE)
    conf.set(MERGE_BEFORE_SHUFFLE, "true")
    try:
        sessions = writer.start()
    finally:
        conf.set(MERGE_BEFORE_SHUFFLE, before)
    return sessions, start_set_aside(reports, aside_path, root, trigger)
