"""Stored loads of the fix table that can be compared without reading them whole.

A load is stored by local day and group of vessels, with one digest of each such part beside it. Digests do
not depend on the order of rows and count repeats. Two loads are compared by their digests first; rows are
read only from parts whose digests differ.

All 18 report fields are compared: NULL equals NULL, NaN equals NaN, -0.0 equals 0.0, and text exactly.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from moorline.functions.schema import AIS_COLUMNS, AIS_SCHEMA
from moorline.functions.timecols import local_day

VESSEL_GROUPS = 64
PART = ["day_no", "vessel_group"]
LOW_HALF = 0xFFFFFFFF


def _row_hash(seed: int) -> Column:
    """64 bits of a row. Hashing skips NULLs, so where they stand is hashed as well."""
    fields = [F.col(f.name) + F.lit(0.0) if f.dataType == DoubleType() else F.col(f.name) for f in AIS_SCHEMA.fields]
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in AIS_COLUMNS])
    return F.xxhash64(F.lit(seed), nulls, *fields)


def part_digests(rows: DataFrame) -> DataFrame:
    """One row per part: its number of rows, and sums over two hashes of each row.

    The halves of a hash are summed apart, so that sums of two thousand million rows stay within 64 bits.
    """
    hashed = rows.select(*PART, _row_hash(1).alias("h1"), _row_hash(2).alias("h2"))
    halves = {f"{h}_{name}": half for h in ("h1", "h2") for name, half in (
        ("high", F.shiftright(h, 32)), ("low", F.col(h).bitwiseAND(F.lit(LOW_HALF))))}
    return hashed.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(half).alias(name) for name, half in halves.items()])


def store_load(fixes: DataFrame, path: str) -> None:
    """Store ``fixes`` under the new folder ``path``, and the digests of what was stored."""
    spark = fixes.sparkSession
    parts = fixes.select(
        *AIS_COLUMNS, F.coalesce(F.unix_date(local_day()), F.lit(-1)).alias("day_no"),
        F.pmod(F.xxhash64("mmsi"), F.lit(VESSEL_GROUPS)).cast("int").alias("vessel_group"))
    # A day's files are sorted by group, so that a reader can skip the groups it does not want. Every task
    # writes its own rows where they are: shuffling a whole load by day would move more than is stored.
    (parts.sortWithinPartitions(*PART)
     .write.partitionBy("day_no").parquet(f"{path.rstrip('/')}/rows"))
    part_digests(_rows(spark, path)).coalesce(1).write.parquet(f"{path.rstrip('/')}/digests")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    schema = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in AIS_SCHEMA.fields)}, vessel_group int, day_no int"
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/rows")


def differing_parts(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Parts that the two stored loads do not hold alike, from their digests alone."""
    digests = [spark.read.parquet(f"{path.rstrip('/')}/digests") for path in (before, after)]
    both = digests[0].unionByName(digests[1])
    return both.groupBy(*both.columns).count().where("count = 1").select(*PART).distinct()


def load_differences(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Reports that two stored loads hold in different numbers, one row each.

    ``change`` is 'added' if ``after`` holds more of them and 'removed' if ``before`` does; ``n_copies`` says
    by how many. Two equal loads give no rows, whatever the order of their rows.
    """
    # At most VESSEL_GROUPS numbers a day. As literals they let the reader skip folders and row groups.
    parts = differing_parts(spark, before, after).groupBy("day_no").agg(F.collect_set("vessel_group").alias("groups"))
    inside = reduce(lambda a, b: a | b, [
        (F.col("day_no") == p.day_no) & F.col("vessel_group").isin(p.groups) for p in parts.collect()], F.lit(False))

    def counted(path: str, sign: int) -> DataFrame:
        return _rows(spark, path).where(inside).select(*AIS_COLUMNS, F.lit(sign).alias("sign"))

    balance = counted(before, -1).unionByName(counted(after, 1)).groupBy(*AIS_COLUMNS).agg(
        F.sum("sign").alias("balance")).where("balance != 0")
    return balance.select(
        F.when(F.col("balance") > 0, "added").otherwise("removed").alias("change"),
        F.abs("balance").alias("n_copies"), *AIS_COLUMNS)
