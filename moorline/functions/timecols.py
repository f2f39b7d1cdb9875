"""Local calendar days of epoch times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reports are partitioned by the day in China Standard Time (UTC+8, no
# daylight saving), where the receiving network operates.
LOCAL_UTC_OFFSET_S = 8 * 3600


def local_day(epoch_col="epoch_s", utc_offset_s: int = LOCAL_UTC_OFFSET_S) -> Column:
    """Calendar date of an epoch-seconds column at a fixed UTC offset.

    Pure arithmetic on the number, so the result does not depend on the
    session time zone and the expression stays in generated code.
    """
    e = F.col(epoch_col) if isinstance(epoch_col, str) else epoch_col
    days = F.floor((e + F.lit(utc_offset_s)) / F.lit(86400)).cast("int")
    return F.date_from_unix_date(days)


def with_local_day(df, epoch_col: str = "epoch_s", out: str = "pday",
                   utc_offset_s: int = LOCAL_UTC_OFFSET_S):
    """Add ``pday``, the local day of each row's event time."""
    return df.withColumn(out, local_day(epoch_col, utc_offset_s))


def day_literal(day) -> Column:
    """A DATE literal from a ``datetime.date`` or an ISO string."""
    return F.lit(str(day)).cast("date")
