"""Near-duplicate texts by SimHash fingerprints and anchor points.

Two fingerprints are linked when few bits differ. To find such pairs without
comparing all, a fingerprint is cut into blocks: of two linked fingerprints,
at least one block differs in no more than its share of the bits. The anchors
of a block are the words of a covering code: every value lies within
``COVERING_RADIUS`` bits of an anchor. A fingerprint is at home at its nearest
anchor and is also sent to every anchor within that radius plus the share, so
both fingerprints of a linked pair meet at the home anchor of either.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.llm.common import hint_small, spread_join
from moorline.operators.components import connected

SEED = 42
BITS = 64
#: Shingles whose bits are counted at once, which bounds memory for long texts.
CHUNK = 1 << 15

# The code of a block: its lowest 15 bits form a Hamming code, in which every
# value lies within one bit of a code word; further bits are kept as they are.
CODE_BITS = 15
COVERING_RADIUS = 1


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text's word shingles, 0 for a text without words.

    A bit is 1 if it is set in more than half of the shingles' hashes,
    counting repeated shingles each time.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total = len(words) - size + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, total, CHUNK):
        part = words[at:min(at + CHUNK, total) + size - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED)
                  for s in zip(*[part[i:] for i in range(size)])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > total, bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle: int = 4, text_col: str = "text") -> DataFrame:
    """Add ``fingerprint``, a signed 64-bit integer."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn("fingerprint", of(F.col(text_col)))


def error_patterns(width: int, most: int) -> list[list[int]]:
    """For each of the code's 16 syndromes, the bit patterns of at most ``most``
    set bits that lead from a value with that syndrome to an anchor."""
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for n in range(most + 1):
        for bits in combinations(range(width), n):
            syndrome, mask = 0, 0
            for b in bits:
                mask |= 1 << b
                syndrome ^= b + 1 if b < CODE_BITS else 0
            found[syndrome].append(mask)
    return found


def _syndrome(value: Column) -> Column:
    """The XOR of the 1-based places of the set bits among the lowest 15."""
    found = F.lit(0)
    for k in range(4):
        places = sum(1 << b for b in range(CODE_BITS) if (b + 1) >> k & 1)
        found = found + F.bit_count(value.bitwiseAND(F.lit(places))) % 2 * (1 << k)
    return found


def anchored(prints: DataFrame, max_bits: int, blocks: int) -> DataFrame:
    """Every fingerprint at each anchor it is sent to: ``block``, ``anchor``, ``away``.

    ``away`` is 0 at the fingerprint's home anchor and 1 elsewhere.
    """
    width = BITS // blocks

    def places(block: int) -> Column:
        low = block * width
        size = BITS - low if block == blocks - 1 else width
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << size) - 1))
        errors = F.lit(error_patterns(size, COVERING_RADIUS + max_bits // blocks))
        return F.transform(F.get(errors, _syndrome(value)), lambda e, i: F.struct(
            F.lit(block).alias("block"), value.bitwiseXOR(e.cast("long")).alias("anchor"),
            F.least(i, F.lit(1)).alias("away")))

    return prints.select("*", F.explode(F.concat(*map(places, range(blocks)))).alias("p")).select("*", "p.*").drop("p")


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parent[nodes]
    while True:
        above = parent[found]
        if (above == found).all():
            return found
        found = above


def forest(group: np.ndarray, prints: np.ndarray, home: np.ndarray, max_bits: int) -> np.ndarray:
    """Pairs of rows that connect all linked rows of each group, without cycles.

    Rows are sorted by group, those at home first. Comparing each with the
    row k places further on, for k = 1, 2, ..., covers every pair that has one
    at home; only pairs that join two parts are kept, so their number stays
    below that of the rows however similar the group is.
    """
    parent = np.arange(len(prints))
    kept: list[tuple[int, int]] = []
    left = np.flatnonzero(home)
    step = 1
    while len(left):
        left = left[left + step < len(prints)]
        left = left[group[left] == group[left + step]]
        right = left + step
        near = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
        a, b = left[near], right[near]
        apart = _roots(parent, a) != _roots(parent, b) if len(a) else np.zeros(0, bool)
        for x, y in zip(a[apart].tolist(), b[apart].tolist()):
            rx, ry = x, y
            while parent[rx] != rx:
                rx = parent[rx]
            while parent[ry] != ry:
                ry = parent[ry]
            if rx != ry:
                parent[max(rx, ry)] = min(rx, ry)
                kept.append((x, y))
        step += 1
    return np.array(kept, dtype=np.int64).reshape(-1, 2)


def links(prints: DataFrame, max_bits: int = 4, blocks: int = 3,
          most_at_anchor: int = 20_000) -> DataFrame:
    """Links between distinct fingerprints, enough to connect all linked ones.

    ``prints`` has distinct ``fingerprint`` values and a ``node`` for each. Returns
    ``src`` and ``dst`` nodes. Anchors with more than ``most_at_anchor``
    fingerprints are cut into parts, and every two parts are compared in a
    group of their own. More blocks mean fewer copies of each fingerprint and
    larger groups.
    """
    at = anchored(prints, max_bits, blocks)
    crowded = (at.groupBy("block", "anchor").agg(F.count("*").alias("n"))
               .where(F.col("n") > most_at_anchor)
               .withColumn("parts", F.ceil(2 * F.col("n") / most_at_anchor).cast("int")).drop("n"))
    crowded = hint_small(crowded.checkpoint())
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(
        F.least(i, part).alias("p"), F.greatest(i, part).alias("q")))
    alone = F.array(F.struct(F.lit(0).alias("p"), F.lit(0).alias("q")))
    at = (at.join(crowded, ["block", "anchor"], "left")
          .withColumn("pair", F.explode(F.when(F.col("parts").isNull(), alone).otherwise(pairs)))
          .select(F.xxhash64("block", "anchor", "pair").alias("g"), "away", "fingerprint", "node"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            group = rows["g"].to_numpy()
            # The last group may go on in the next batch.
            whole = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if whole:
                yield linked(rows.iloc[:whole])
            rest = rows.iloc[whole:]
        if rest is not None and len(rest):
            yield linked(rest)

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = forest(rows["g"].to_numpy(), rows["fingerprint"].to_numpy().view("u8"),
                       rows["away"].to_numpy() == 0, max_bits)
        node = rows["node"].to_numpy()
        return pd.DataFrame({"src": node[pairs[:, 0]], "dst": node[pairs[:, 1]]})

    return (at.repartition("g").sortWithinPartitions("g", "away")
            .mapInPandas(compare, "src long, dst long").where("src != dst").distinct())


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4, blocks: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``fingerprint`` and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id that can be reached over links.
    NULL, empty and blank texts have fingerprint 0 and are linked like others.
    Rows with a NULL id take part with the smallest id of their group, or NULL
    if it has none. Ids may be of any type that has an order. An empty table
    gives an empty result.
    """
    prints = with_fingerprint(docs.select(id_col, text_col), shingle, text_col).select(
        id_col, "fingerprint").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min(id_col).alias("least"), F.count("*").alias("n"))
    # Fingerprints are the nodes, so that rows without an id link others too.
    roots = connected(links(classes.select("fingerprint", F.col("fingerprint").alias("node")),
                            max_bits, blocks))
    roots = roots.unionByName(roots.select(F.col("root").alias("node"), "root")).distinct()
    linked = roots.join(classes.drop("n"), F.col("node") == F.col("fingerprint"))
    smallest = hint_small(linked.groupBy("root").agg(F.min("least").alias("smallest")).checkpoint())
    linked = roots.join(smallest, "root").select(F.col("node").alias("fingerprint"), "smallest")
    # The smallest of a group is NULL only if all its ids are, and then so is ``least``.
    classes = classes.join(linked, "fingerprint", "left").select(
        "fingerprint", "n", F.coalesce("smallest", "least").alias("component_id"))
    # A text stored very often has one fingerprint, whose rows are shared out.
    return spread_join(prints, classes.checkpoint(), "fingerprint").select(
        id_col, "fingerprint", "component_id")
