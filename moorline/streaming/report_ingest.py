"""Loading delivered report files exactly once, in batch or continuously.

Both the batch load and the continuous one are the same Structured
Streaming query; only the trigger differs. The file source records in its
checkpoint which files it has taken, and the Parquet file sink commits
each micro-batch atomically in its own log, so a restart from the
checkpoint neither loses nor repeats a file, whether files arrive one by
one or all at once. Loadable lines go to the fix table partitioned by
``pday``; the rest go to the quarantine with path, line number and reason,
one folder for each micro-batch. Large files are read in splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moorline.functions.timecols import local_day
from moorline.sources.reports import number_lines, parse_reports, placed_lines, validate_report_lines
from moorline.streaming.sessions import batch_folder_writer


def report_line_stream(spark: SparkSession, incoming_root: str,
                       max_files_per_trigger: int | None = None,
                       max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Lines of files as they appear anywhere under ``incoming_root``, with their places.

    A micro-batch may be limited by its files or by their size, not by both. A limit on size
    suits many small files, each batch of which would cost more than reading them.
    """
    reader = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return placed_lines(reader.load(incoming_root), incoming_root)


def start_report_ingest(spark: SparkSession, incoming_root: str, fixes_path: str,
                        quarantine_path: str, checkpoint_root: str, available_now: bool = True,
                        processing_time: str = "30 seconds",
                        max_files_per_trigger: int | None = None,
                        max_bytes_per_trigger: int | None = None):
    """Start the two sink queries (fixes, quarantine); returns them.

    With ``available_now`` each query takes every file present, in as many
    micro-batches as needed, and stops; otherwise it keeps polling.
    """
    lines = report_line_stream(spark, incoming_root, max_files_per_trigger, max_bytes_per_trigger)
    fixes = parse_reports(lines, on_error="skip").withColumn("pday", local_day("epoch_s"))
    root = checkpoint_root.rstrip("/")

    def start(writer, name):
        writer = writer.outputMode("append").option("checkpointLocation", f"{root}/{name}")
        writer = writer.trigger(availableNow=True) if available_now else \
            writer.trigger(processingTime=processing_time)
        return writer.start()

    # lines are numbered batch by batch: a file is always taken in one batch
    rejected = batch_folder_writer(quarantine_path, lambda b: validate_report_lines(number_lines(b)))
    return (
        start(fixes.writeStream.format("parquet").option("path", fixes_path).partitionBy("pday"),
              "fixes"),
        start(lines.writeStream.foreachBatch(rejected), "quarantine"),
    )


def ingest_available(spark: SparkSession, incoming_root: str, fixes_path: str,
                     quarantine_path: str, checkpoint_root: str,
                     max_files_per_trigger: int | None = None,
                     max_bytes_per_trigger: int | None = None) -> None:
    """Load every file not loaded before, then return."""
    queries = start_report_ingest(spark, incoming_root, fixes_path, quarantine_path,
                                  checkpoint_root, True,
                                  max_files_per_trigger=max_files_per_trigger,
                                  max_bytes_per_trigger=max_bytes_per_trigger)
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_ingested(spark: SparkSession, fixes_path: str) -> DataFrame:
    """The committed contents of a fix table written by the ingest stream."""
    return spark.read.parquet(fixes_path)
