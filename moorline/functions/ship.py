"""Ship class from the AIS ship-type code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ship_class(type_col="ship_type", fold: bool = True) -> Column:
    """``floor(code / 10)``; with ``fold``, a result above 9 is divided by 10 once more.

    Folding maps three-digit codes such as 704 to 7 and 1004 to 10; without
    it they give 70 and 100. Floor rounds toward minus infinity, and a NULL
    code gives a NULL class.
    """
    code = F.col(type_col) if isinstance(type_col, str) else type_col
    tens = F.floor(code / F.lit(10))
    if fold:
        tens = F.when(tens > 9, F.floor(tens / F.lit(10))).otherwise(tens)
    return tens.cast("int")


def with_ship_class(df, fold: bool = True, type_col: str = "ship_type", out: str = "ship_class"):
    """Add ``ship_class`` derived from the type code (see :func:`ship_class`)."""
    return df.withColumn(out, ship_class(type_col, fold))
