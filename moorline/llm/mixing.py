"""Mixing sources to target weights by hash thresholds.

A source's share of the mix is a number of words. Documents are ordered by a
hash of their id and taken up to a threshold, so that a smaller mix is always
part of a larger one. The threshold is found without sorting: words are summed
by source and hash bucket, and only the bucket in which the target is passed
is divided further. Sources smaller than their target are repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Buckets of one histogram, and how many times the boundary bucket is divided.
BUCKETS = 1 << 12
LEVELS = 4


def source_order(name: str | None) -> tuple[bool, str]:
    """Sources by code point, NULL last."""
    return name is None, name or ""


def cycle_weights(weights: Sequence[float]) -> Callable[[list], dict]:
    """Weigh sources in order by ``weights``, starting again when they run out."""
    return lambda sources: {s: weights[i % len(weights)]
                            for i, s in enumerate(sorted(sources, key=source_order))}


def targets(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Share ``total`` by weight; no source gets over ``most`` times its size.

    What a limited source leaves is shared again among the others by weight,
    until none is above its limit.
    """
    found: dict = {}
    open_ = {s for s, w in weights.items() if w > 0}
    while open_:
        left = total - sum(found.values())
        weight = sum(weights[s] for s in sorted(open_, key=source_order))
        above = {s for s in open_ if left * weights[s] / weight > most * sizes[s]}
        if not above:
            return {s: 0.0 for s in weights} | found | {
                s: left * weights[s] / weight for s in open_}
        found |= {s: float(most * sizes[s]) for s in above}
        open_ -= above
    return {s: 0.0 for s in weights} | found


def _choose(source: Column, values: dict, default) -> Column:
    """``values[source]``, comparing NULL like any other value."""
    kind = "double" if isinstance(default, float) else "long"
    names = {s: v for s, v in values.items() if s is not None}
    null = F.lit(values.get(None, default)).cast(kind)
    if not names:
        return null
    table = F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())).cast(f"array<{kind}>"))
    return F.when(source.isNull(), null).otherwise(F.coalesce(table[source], F.lit(default).cast(kind)))


def thresholds(sized: DataFrame, wanted: dict) -> dict:
    """For each source, the hash below which documents add up to about ``wanted`` words.

    ``sized`` has ``source``, ``size`` and ``place``, a hash from 0 to ``BUCKETS`` **
    ``LEVELS`` - 1. A level reads one bucket of every source and returns at
    most ``BUCKETS`` sums for each. The last bucket is taken if that comes nearer.
    """
    start = dict.fromkeys(wanted, 0)
    left = dict(wanted)
    for level in range(LEVELS):
        width = BUCKETS ** (LEVELS - 1 - level)
        within = F.col("place") - _choose(F.col("source"), start, 0)
        sums = (sized.where(F.col("source").isNull() | F.col("source").isin(
                    [s for s in wanted if s is not None]))
                .where(within.between(0, width * BUCKETS - 1))
                .groupBy("source", F.floor(within / width).cast("int").alias("b"))
                .agg(F.sum("size").alias("n")).collect())
        by_source: dict = {s: [] for s in wanted}
        for r in sums:
            by_source[r["source"]].append((r["b"], r["n"]))
        for s, found in by_source.items():
            at = BUCKETS
            for b, n in sorted(found):
                if n > left[s]:
                    at = b + (level == LEVELS - 1 and n - left[s] < left[s])
                    break
                left[s] -= n
            start[s] += at * width
    return start


def mix(docs: DataFrame, size: Column, weigh: Callable[[list], dict], share: float = 1.0,
        most: float = 3.0, id_col: str = "doc_id", source_col: str = "source") -> DataFrame:
    """Add to every document how often the mix takes it.

    ``weigh`` gives the weight of each source in a list of names; the mix has
    ``share`` times the words of all documents. Adds ``size``, ``source_size``,
    ``target`` (words the mix should take from the source) and ``copies``: the
    whole number of times the source fits its target, and once more below the
    threshold. One row for each source and histogram bucket comes to the
    driver. NULL is a source of its own. Rows that repeat an id are taken
    together. Documents without words are never taken.
    """
    room = BUCKETS ** LEVELS
    place = F.shiftrightunsigned(F.xxhash64(id_col), 64 - room.bit_length() + 1)
    columns = [F.col(source_col).alias("source"), size.cast("long").alias("size"), place.alias("place")]
    sized = docs.select(*columns).checkpoint()
    sizes = {r["source"]: r["n"] for r in
             sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    aims = targets(sizes, weigh(list(sizes)), share * sum(sizes.values()), most)
    repeats = {s: int(aims[s] // n) if n else 0 for s, n in sizes.items()}
    rest = {s: aims[s] - repeats[s] * n for s, n in sizes.items()}
    below = thresholds(sized, rest) if sizes else {}
    source = F.col(source_col)
    return docs.withColumns({
        "size": size.cast("long"), "source_size": _choose(source, sizes, 0),
        "target": _choose(source, aims, 0.0),
    }).withColumn("copies", F.when(F.col("size") > 0, _choose(source, repeats, 0) + (
        place < _choose(source, below, 0)).cast("long")).otherwise(F.lit(0).cast("long")))


def take(mixed: DataFrame) -> DataFrame:
    """One row for each copy that the mix takes."""
    return mixed.where("copies > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
