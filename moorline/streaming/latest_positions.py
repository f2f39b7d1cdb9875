"""A live table of where every vessel was last seen, kept up to date while reports stream in.

The stream's state holds one report per vessel, the newest so far, so late reports change nothing and no report is
too late to count. Every batch replaces the stored table by that state. A batch repeated after a stop
writes the same rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moorline.functions.positions import is_valid_position
from moorline.functions.schema import AIS_COLUMNS
from moorline.sources.tables import create_table_if_missing

#: How far a message may be dated after its receipt before its clock is taken to be wrong.
CLOCK_AHEAD_S = 300
LATEST_COLUMNS = ["mmsi", "epoch_s", "sys_timestamp", "latitude", "longitude", "sog", "cog", "nav_status", "destid",
                  "ship_type"]


def latest_positions(reports: DataFrame, clock_ahead_s: int = CLOCK_AHEAD_S) -> DataFrame:
    """Each vessel's newest report with a valid position, all values from that one report.

    Reports of one second follow each other in track order. Works on tables and on streams.
    """
    used = reports.where(
        F.col("mmsi").isNotNull() & F.col("epoch_s").isNotNull() & is_valid_position()
        & F.coalesce(F.col("epoch_s") - F.col("sys_timestamp") <= clock_ahead_s, F.lit(False)))
    in_order = F.struct("epoch_s", *[c for c in AIS_COLUMNS if c not in ("epoch_s", "mmsi")])
    newest = used.groupBy("mmsi").agg(F.max(in_order).alias("newest"))
    return newest.select("mmsi", *[f"newest.{c}" for c in LATEST_COLUMNS if c != "mmsi"])


def start_latest_positions(reports: DataFrame, table: str, checkpoint_root: str, location: str | None = None,
                           available_now: bool = True, processing_time: str = "1 minute"):
    """Start the query that keeps ``table`` at one row per vessel."""
    def replace(batch: DataFrame, _batch_id: int) -> None:
        create_table_if_missing(batch, table, [], location)
        batch.hint("rebalance").write.insertInto(table, overwrite=True)

    writer = (latest_positions(reports).writeStream.outputMode("complete")
              .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/latest_positions").foreachBatch(replace))
    trigger = {"availableNow": True} if available_now else {"processingTime": processing_time}
    return writer.trigger(**trigger).start()
