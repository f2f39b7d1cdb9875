"""Splitting very long tracks so that no single task holds one.

A placeholder vessel id shared by many ships can hold a large share of all
reports. Windows partitioned by vessel would put its whole track in one
task, and AQE cannot split a window partition. Vessels with more than
``block_rows`` fixes are therefore cut into time blocks, about
``BLOCKS_PER_LIMIT`` for every ``block_rows`` fixes (from exact per-minute
counts of the vessel's fixes, so the number of blocks grows with the track),
and every per-vessel window runs per ``(mmsi, blk)`` instead:

* running counts and maxima (track position, voyage number, voyage start)
  add the totals of earlier blocks, taken from a small per-block table;
* a value needed from the previous row (the gap before a fix, the previous
  position) comes from the previous block's last row, again per block;
* centred frames get a *halo*: copies of the rows just before and after the
  block, so frames near the block's edges see the same neighbours as an
  unsplit track; the copies are dropped after the windows.

The per-block tables have one row per block, at most
``BLOCKS_PER_LIMIT * total rows / block_rows`` rows, so they are broadcast. The minute-to-block
table of hot vessels is joined without a hint: adaptive execution
broadcasts it when it is small and shuffles only the hot rows otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorline.sources.workspace import ensure_checkpoint_dir, stored_once

#: About a minute of one task's work. Cutting shorter tracks costs more than it saves.
BLOCK_ROWS = 500_000
#: Once a track is cut, shorter blocks let more tasks share it.
BLOCKS_PER_LIMIT = 8
BUCKET_S = 60


def hot_vessel_counts(fixes: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(mmsi, _n)`` of vessels with more than ``block_rows`` fixes.

    At most ``total rows / block_rows`` rows, by construction.
    """
    return (
        fixes.where(F.col("mmsi").isNotNull()).groupBy("mmsi")
        .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > F.lit(block_rows))
    )


def _bucket():
    """The minute of the event time (missing times sort first)."""
    return F.coalesce(F.floor(F.col("epoch_s") / F.lit(BUCKET_S)), F.lit(-(1 << 62)))


def hot_vessel_blocks(fixes: DataFrame, counts: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(mmsi, _bucket, blk)``: the block of every minute of each hot vessel.

    Exact per-minute counts, accumulated in time order, start a new block
    every ``block_rows`` fixes, so a block holds about ``block_rows`` fixes
    (plus at most one minute of them) however long the track. One row per
    hot vessel and minute.
    """
    per_minute = (
        fixes.join(F.broadcast(counts.select("mmsi")), "mmsi")
        .groupBy("mmsi", _bucket().alias("_bucket"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    w = Window.partitionBy("mmsi").orderBy("_bucket")
    before = F.coalesce(F.sum("_c").over(_before(w)), F.lit(0))
    return per_minute.select(
        "mmsi", "_bucket", F.floor(before / F.lit(block_rows)).cast("int").alias("blk"))


def split_hot(fixes: DataFrame, block_rows: int = BLOCK_ROWS):
    """``(cold, hot)``: fixes of ordinary vessels, and those of hot vessels with ``blk``.

    The small table of hot vessels is computed first (written to the
    checkpoint folder); when it is empty, ``hot`` is None and ``cold`` is
    the input itself, so the usual plan carries no extra join.
    """
    ensure_checkpoint_dir(fixes.sparkSession)
    counts = hot_vessel_counts(fixes, block_rows).checkpoint(eager=True)
    if counts.isEmpty():
        return fixes, None
    # Read from files, the table has a known size, and a small one is broadcast without shuffling the fixes.
    blocks = stored_once(hot_vessel_blocks(fixes, counts, max(1, block_rows // BLOCKS_PER_LIMIT)), "blocks")
    flags = counts.select("mmsi", F.lit(True).alias("_hot"))
    tagged = fixes.join(F.broadcast(flags), "mmsi", "left")
    cold = tagged.where(F.col("_hot").isNull()).drop("_hot")
    hot = (
        tagged.where(F.col("_hot").isNotNull()).drop("_hot")
        .withColumn("_bucket", _bucket())
        .join(blocks, ["mmsi", "_bucket"])
        .drop("_bucket")
    )
    return cold, hot


def _join_small(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    """Inner join with a small per-block table, NULL-safe on every key (a
    track's ship type may be NULL and still names one track)."""
    renamed = right.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(F.broadcast(renamed), cond).drop(*[f"_k_{k}" for k in keys])


def _block_window(order):
    return Window.partitionBy("mmsi", "blk").orderBy(*order)


def _before(w):
    return w.rowsBetween(Window.unboundedPreceding, -1)


def segment_blocks(hot: DataFrame, order, gap_s: int) -> DataFrame:
    """Voyages of block-split tracks; same columns as ``segment_voyages``.

    One window pass per block gives local positions, gaps and running
    voyage flags; a per-block table carries what earlier blocks contribute.
    The pass is stored, because both that table and the result read it.
    """
    w = _block_window(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_gap = F.col("epoch_s") - F.lag("epoch_s").over(w)
    local = (
        hot.withColumn("_r", F.row_number().over(w))
        .withColumn("_gap", local_gap)
        .withColumn("_flag", F.coalesce(F.col("_gap") > F.lit(gap_s), F.lit(False)))
        .withColumns({
            "_flags_upto": F.sum(F.col("_flag").cast("long")).over(upto),
            "_start_upto": F.max(F.when(F.col("_flag"), F.col("epoch_s"))).over(upto),
        })
    )
    local = stored_once(local, "segmented_blocks")
    blocks = local.groupBy("mmsi", "blk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("epoch_s").alias("_first_t"),
        F.max("epoch_s").alias("_last_t"),
        F.sum(F.col("_flag").cast("long")).alias("_flags"),
        F.max(F.when(F.col("_flag"), F.col("epoch_s"))).alias("_last_flag_t"),
    )
    bw = Window.partitionBy("mmsi").orderBy("blk")
    prev_last = F.lag("_last_t").over(bw)
    blocks = (
        blocks.withColumn("_prev_last_t", prev_last)
        .withColumn("_first_flag", F.col("_prev_last_t").isNull()
                    | (F.col("_first_t") - F.col("_prev_last_t") > F.lit(gap_s)))
        .withColumn("_own_flags", F.col("_flags") + F.col("_first_flag").cast("long"))
        .withColumn("_own_start", F.greatest(
            "_last_flag_t", F.when(F.col("_first_flag"), F.col("_first_t"))))
        .withColumns({
            "_seq_before": F.coalesce(F.sum("_n").over(_before(bw)), F.lit(0)),
            "_flags_before": F.coalesce(F.sum("_own_flags").over(_before(bw)), F.lit(0)),
            "_start_before": F.max("_own_start").over(_before(bw)),
        })
        .select("mmsi", "blk", "_prev_last_t", "_first_flag", "_first_t", "_seq_before",
                "_flags_before", "_start_before")
    ).checkpoint()
    first = F.col("_r") == 1
    out = local.join(F.broadcast(blocks), ["mmsi", "blk"])
    return out.withColumns({
        "gap_s": F.when(first, F.col("epoch_s") - F.col("_prev_last_t")).otherwise(F.col("_gap")),
        "new_voyage": F.when(first, F.col("_first_flag")).otherwise(F.col("_flag")),
        "fix_seq": (F.col("_seq_before") + F.col("_r")).cast("long"),
        "voyage_no": F.col("_flags_before") + F.col("_first_flag").cast("long")
        + F.col("_flags_upto") - F.lit(1),
        "voyage_start": F.coalesce(
            "_start_upto", F.when(F.col("_first_flag"), F.col("_first_t")), "_start_before"),
    }).withColumn("voyage_id", F.xxhash64("mmsi", "voyage_start")).drop(
        "_r", "_gap", "_flag", "_flags_upto", "_start_upto", "_prev_last_t", "_first_flag",
        "_first_t", "_seq_before", "_flags_before", "_start_before",
    )


def with_halo(rows: DataFrame, seq_col: str, before: int, after: int, by=()) -> DataFrame:
    """``rows`` plus copies of the rows within ``before``/``after`` positions of
    each block, assigned to that block and marked ``_halo``.

    ``seq_col`` numbers each track's rows 1, 2, ... in order across blocks; a
    track is a vessel, or a vessel and the columns ``by``. Only rows near a
    block's ends can be copied, and a row within ``k`` positions of a block
    is at most ``k`` blocks away, so candidates come from a bounded explode
    of those edge rows.
    """
    track = ["mmsi", *by]
    reach = max(before, after)
    blocks = rows.groupBy(*track, "blk").agg(
        F.min(seq_col).alias("_lo"), F.max(seq_col).alias("_hi"))
    blocks = blocks.withColumn(
        "_bord", F.row_number().over(Window.partitionBy(*track).orderBy("blk")))
    edges = (
        _join_small(rows, blocks, [*track, "blk"])
        .where((F.col(seq_col) < F.col("_lo") + reach) | (F.col(seq_col) > F.col("_hi") - reach))
        .withColumn("_to", F.explode(F.sequence(F.col("_bord") - reach, F.col("_bord") + reach)))
        .where(F.col("_to") != F.col("_bord"))
        .drop("blk", "_lo", "_hi", "_bord")
    )
    targets = blocks.select(*track, F.col("blk").alias("_blk"), F.col("_bord").alias("_to"),
                            "_lo", "_hi")
    halo = (
        _join_small(edges, targets, [*track, "_to"])
        .where(
            ((F.col(seq_col) < F.col("_lo")) & (F.col(seq_col) >= F.col("_lo") - before))
            | ((F.col(seq_col) > F.col("_hi")) & (F.col(seq_col) <= F.col("_hi") + after))
        )
        .withColumn("blk", F.col("_blk"))
        .drop("_to", "_blk", "_lo", "_hi")
        .withColumn("_halo", F.lit(True))
    )
    return rows.withColumn("_halo", F.lit(False)).unionByName(halo)


def renumber(rows: DataFrame, seq_col: str, out: str, by=()) -> DataFrame:
    """``out``: dense 1, 2, ... per track (vessel plus ``by``) over ``rows`` in
    ``seq_col`` order, across blocks."""
    track = ["mmsi", *by]
    w = Window.partitionBy(*track, "blk").orderBy(seq_col)
    local = rows.withColumn("_r", F.row_number().over(w))
    blocks = local.groupBy(*track, "blk").agg(F.count(F.lit(1)).alias("_n"))
    bw = Window.partitionBy(*track).orderBy("blk")
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(_before(bw)), F.lit(0))) \
        .drop("_n")
    return _join_small(local, blocks, [*track, "blk"]).withColumn(
        out, (F.col("_before") + F.col("_r")).cast("long")).drop("_r", "_before")


def block_prefix_sum(rows: DataFrame, value: str, order_col: str, out: str, by=()) -> DataFrame:
    """``out``: running sum of ``value`` per vessel (and ``by``) in ``order_col``
    order, across blocks."""
    by = list(by)
    w = Window.partitionBy("mmsi", *by, "blk").orderBy(order_col)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.withColumn("_upto", F.sum(value).over(upto))
    blocks = local.groupBy("mmsi", *by, "blk").agg(F.sum(value).alias("_s"))
    bw = Window.partitionBy("mmsi", *by).orderBy("blk")
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_s").over(_before(bw)), F.lit(0))) \
        .drop("_s")
    return _join_small(local, blocks, ["mmsi", *by, "blk"]).withColumn(
        out, F.col("_before") + F.col("_upto")).drop("_upto", "_before")
