"""Scans and writers of the day-partitioned tables.

Fix tables are partitioned by ``pday``, the local day of the event time;
stay tables by ``(pday, threshold)``; hotspot tables by
``(pday, window_size)``. Daily jobs read a few day partitions and replace
exactly the partitions they own, so a rerun is safe and leaves every other
partition alone. Replacement uses ``INSERT OVERWRITE`` with a static
partition spec: unlike dynamic overwrite, it also empties a partition when
the new result has no rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moorline.functions.timecols import LOCAL_UTC_OFFSET_S, local_day


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def _epoch_bounds(first: dt.date, last: dt.date, utc_offset_s: int):
    """Epoch seconds [lo, hi) covering local days ``first`` to ``last``."""
    epoch0 = dt.date(1970, 1, 1)
    lo = (first - epoch0).days * 86400 - utc_offset_s
    hi = ((last - epoch0).days + 1) * 86400 - utc_offset_s
    return lo, hi


def scan_days(df: DataFrame, first, last, utc_offset_s: int = LOCAL_UTC_OFFSET_S) -> DataFrame:
    """Rows whose local day lies in ``[first, last]``.

    On a table partitioned by ``pday`` this is partition pruning. On a
    frame without ``pday`` the day is derived from ``epoch_s`` and the same
    bounds are also applied to ``epoch_s`` itself, a filter the Parquet
    reader can use to skip row groups.
    """
    first, last = as_date(first), as_date(last)
    if "pday" in df.columns:
        return df.where(F.col("pday").between(F.lit(first), F.lit(last)))
    lo, hi = _epoch_bounds(first, last, utc_offset_s)
    return (
        df.where((F.col("epoch_s") >= F.lit(lo)) & (F.col("epoch_s") < F.lit(hi)))
        .withColumn("pday", local_day("epoch_s", utc_offset_s))
    )


def scan_lookback(df: DataFrame, day, days: int = 1) -> DataFrame:
    """Fixes of load day ``D`` and the ``days`` days before it."""
    d = as_date(day)
    return scan_days(df, d - dt.timedelta(days=days), d)


def keep_day(df: DataFrame, day) -> DataFrame:
    """Only the rows of day ``D``, once look-back context has been used."""
    return df.where(F.col("pday") == F.lit(as_date(day)))


def scan_stay_window(stays: DataFrame, day, window_size: int, threshold=None,
                     ship_class=None) -> DataFrame:
    """Stored stays from day ``D`` forward to ``D + window_size`` inclusive.

    ``threshold`` selects one radius; ``None`` pools every stored radius, so
    that one stop found at several radii counts several times.
    ``ship_class=None`` keeps every class.
    """
    d = as_date(day)
    out = stays.where(F.col("pday").between(F.lit(d), F.lit(d + dt.timedelta(days=window_size))))
    if threshold is not None:
        out = out.where(F.col("threshold") == F.lit(float(threshold)))
    if ship_class is not None:
        out = out.where(F.col("ship_class") == F.lit(int(ship_class)))
    return out


def _literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return repr(value)
    escaped = str(value).replace("'", "\\'")
    return f"'{escaped}'"


def create_table_if_missing(df: DataFrame, table: str, partition_cols, location: str | None = None):
    """Create an empty Parquet table with ``df``'s schema, partitioned as given."""
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        return
    writer = df.where(F.lit(False)).write.format("parquet").partitionBy(*partition_cols)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def append_fixes(df: DataFrame, table: str, location: str | None = None) -> None:
    """Append fixes to a table partitioned by ``pday``, creating it on first use.

    Columns are matched by name; existing partitions are never rewritten.
    """
    # Gather each day's rows first, so that not every task writes a file into every day.
    gathered = df.hint("rebalance", F.col("pday"))
    writer = gathered.write.format("parquet").mode("append").partitionBy("pday")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def replace_partition(df: DataFrame, table: str, spec: dict, location: str | None = None) -> None:
    """Replace exactly one partition, given by ``spec`` (column -> value).

    Rows of ``df`` outside the partition are not written. An empty ``df``
    empties the partition. Other partitions are untouched. The table is
    created on first use.
    """
    spark = df.sparkSession
    spec = {k: (as_date(v) if k == "pday" else v) for k, v in spec.items()}
    create_table_if_missing(df, table, list(spec), location)
    target_cols = [c for c in spark.table(table).columns if c not in spec]
    rows = df
    for k, v in spec.items():
        rows = rows.where(F.col(k) == F.lit(v))
    view = f"_replace_{abs(hash((table, tuple(spec.items())))):x}"
    rows.select(*target_cols).createOrReplaceTempView(view)
    part = ", ".join(f"{k} = {_literal(v)}" for k, v in spec.items())
    cols = ", ".join(f"`{c}`" for c in target_cols)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({part}) SELECT {cols} FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def replace_day(df: DataFrame, table: str, day, location: str | None = None) -> None:
    """Replace one ``pday`` partition, so that rerunning a daily job is safe."""
    replace_partition(df, table, {"pday": as_date(day)}, location)
