"""Small helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Runs of ASCII white space; everything between them is a word.
SPACES = r"[\x20\x09-\x0D]+"

#: Rows up to which a counted table is sent to every executor.
BROADCAST_ROWS = 200_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The text's words in order; none for a NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def hint_small(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table for broadcasting if it has at most ``max_rows`` rows.

    The table is counted, so it should be cheap to compute again or already
    stored. A larger one is returned as it is, to be joined by shuffling.
    """
    return F.broadcast(table) if table.limit(max_rows + 1).count() <= max_rows else table


def spread_join(rows: DataFrame, table: DataFrame, key: str, most_hot: int = 5_000) -> DataFrame:
    """``rows`` left-joined with ``table`` on ``key``, frequent keys shared out over tasks.

    ``table`` is stored, has each key once, and its column ``n`` counts the rows of the key. A key
    with more than 1 / ``most_hot`` of all rows is dealt over parts of about that size by a hash of the
    row, so at most ``most_hot`` keys are sent to every executor. ``n`` is left out.
    """
    total = table.agg(F.sum("n")).first()[0] or 0
    size = max(1, total // most_hot)
    parts = F.ceil(F.col("n") / size).cast("int")
    hot = table.where(F.col("n") > size).select(key, parts.alias("_parts"))
    dealt = rows.join(F.broadcast(hot), key, "left").withColumn(
        "_part", F.pmod(F.xxhash64(*rows.columns), F.coalesce("_parts", F.lit(1))).cast("int")).drop("_parts")
    copies = F.when(F.col("n") > size, parts).otherwise(1)
    table = table.withColumn("_part", F.explode(F.sequence(F.lit(0), copies - 1))).drop("n")
    return dealt.join(table, [key, "_part"], "left").drop("_part")


def with_row_numbers(rows: DataFrame) -> DataFrame:
    """Each row whole as ``row``, with a ``number`` of its own, stored so that the numbers stay."""
    return rows.select(F.monotonically_increasing_id().alias("number"),
                       F.struct(*rows.columns).alias("row")).checkpoint()


def without_rows(rows: DataFrame, numbers: DataFrame, most_bytes: int = 1 << 29) -> DataFrame:
    """Rows of :func:`with_row_numbers` whose ``number`` is not among those given.

    The numbers travel as bitmaps, one bit for each row of the table, so that the rows themselves stay
    where they are. Bitmaps of up to ``most_bytes`` (some four billion rows) are sent to every executor;
    beyond that they are joined by shuffling.
    """
    bits = (numbers.groupBy(F.bitmap_bucket_number("number").alias("stretch"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")).checkpoint())
    if bits.count() * 4096 <= most_bytes:
        bits = F.broadcast(bits)
    place = F.bitmap_bit_position("number")
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = byte.bitwiseAND(F.pow(F.lit(2), place % 8).cast("int")) > 0
    return (rows.withColumn("stretch", F.bitmap_bucket_number("number")).join(bits, "stretch", "left")
            .where(~F.coalesce(found, F.lit(False))).select(*rows.columns))


def free_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``rows`` has it."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bucket_of(key: Column, buckets: int) -> Column:
    """A stable pseudo-random bucket from 0 to ``buckets`` - 1."""
    return F.pmod(F.xxhash64(key), F.lit(buckets))


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``.

    Rows with a NULL label are left out. A label with fewer rows is taken
    whole. The choice depends on the rows alone, so reruns agree; hashing
    makes the size vary by a few times its square root.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().collect()
    steps = 1_000_000
    share = F.lit(None).cast("int")
    for r in counts:
        limit = min(steps, int(steps * per_label / r["count"]) + 1)
        share = F.when(F.col(label) == F.lit(r[label]), limit).otherwise(share)
    return rows.where(bucket_of(F.col(key), steps) < share)
