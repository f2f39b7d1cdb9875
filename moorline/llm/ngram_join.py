"""Documents whose word shingles overlap, by a set-similarity join.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a
threshold. All shingles have one order, rare ones first, and two similar sets
must then share one of their first few (the prefix). The join runs in four steps:

1. shingles are counted, and each set gives its prefix to the join. A shingle that no
   other set has is dropped before anything is compared;
2. sets that share a prefix shingle and pass the length and positional filters form
   clusters. Sets are chained in order of size, so a shingle in a million sets makes
   a million links, not all pairs;
3. a cluster's sets are brought together, and within it each pair that passes the
   prefix, length, positional and suffix filters is verified once. Pairs already
   connected through others are skipped, as only groups are wanted;
4. verified links are followed to the smallest document id.

Counting all shingles exactly would shuffle them all. Only a third of them, chosen by
their hash, are therefore ordered by their count; they come first. The others follow by
hash, and last come those so frequent that they are known from a bounded list.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moorline.llm.common import hint_small, spread_join
from moorline.llm.shingles import WordHashes, pack, shingle_set, unpack
from moorline.operators.components import connected
from moorline.sources.workspace import ensure_checkpoint_dir

#: One in so many shingles is counted exactly.
COUNTED = 3
#: Share of all shingles from which one counts as frequent; at most twice 1 / FREQUENT are listed.
FREQUENT = 1e-5
#: Counts up to which shingles are told apart; more frequent ones rank equal.
MOST_COUNTED = 1000
#: Sets with one frequent shingle that are chained together in one task.
CHAINED = 100_000
#: Shingles of a cluster that one task holds; larger clusters are cut into parts.
TASK_SHINGLES = 8_000_000
#: Parts of a set whose sizes the suffix filter compares.
SUFFIX_PARTS = 32

SET = "n_shingles long, node long, shingles binary"


def prefix_length(size, percent: int):
    """How many of its first shingles a set must share one of with every similar set."""
    return size - (size * percent + 99) // 100 + 1


def with_shingle_set(docs: DataFrame, shingle: int, text_col: str) -> DataFrame:
    """Add the number of distinct shingles, a hash of their set (``node``; NULL if it is
    empty) and the packed set."""
    @F.pandas_udf(SET)
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for texts in batches:
            rows = []
            for text in texts:
                size, found = shingle_set(text, shingle, known)
                packed = pack(found)
                node = xxhash.xxh64_intdigest(packed, seed=size % 2**32)
                rows.append((size, node - 2**63 if size else None, packed))
            yield pd.DataFrame(rows, columns=["n_shingles", "node", "shingles"]).astype({"node": "Int64"})

    return docs.withColumn("s", sets(F.col(text_col)))


def frequent_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that make up at least about ``FREQUENT`` of all, sorted, and their counts.

    A shingle with such a share of all has it in at least one batch, so each batch
    reports those alone. The list is bounded whatever the size of the table.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            if len(batch):
                found = np.concatenate([unpack(s) for s in batch["shingles"]])
                total += len(found)
                shingle, n = np.unique(found, return_counts=True)
                often = n >= max(32, FREQUENT * len(found))
                yield pd.DataFrame({"shingle": shingle[often].astype("i8"), "n": n[often]})
        yield pd.DataFrame({"shingle": [-1], "n": [total]})

    counts = (sets.select("shingles").mapInPandas(count, "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")).checkpoint())
    total = counts.where("shingle = -1").agg(F.sum("n")).first()[0] or 0
    kept = (counts.where((F.col("shingle") >= 0) & (F.col("n") >= FREQUENT / 2 * total))
            .orderBy("shingle").toPandas())
    return kept["shingle"].to_numpy("u8"), kept["n"].to_numpy("i8")


def prefix_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """What each set may have in its prefix: ``shingle``, ``part``, ``node``, ``size``, ``counted``, ``pos``.

    Counted shingles come first in the order, but their places (``pos``) are only known
    after counting, so all of them are returned with place -1. If they are fewer than the
    prefix, those that follow are returned with their place. ``part`` splits the
    sets of a frequent shingle.
    """
    frequent = sets.sparkSession.sparkContext.broadcast(frequent_shingles(sets))

    def candidates(node: int, size: int, packed: bytes) -> tuple:
        often, counts = frequent.value
        own = unpack(packed)
        n = np.zeros(len(own), dtype=np.int64)
        if len(often):
            at = np.minimum(np.searchsorted(often, own), len(often) - 1)
            n = np.where(often[at] == own, counts[at], 0)
        first = (n == 0) & (own % COUNTED == 0)
        counted = own[first]
        more = max(0, prefix_length(size, percent) - len(counted))
        rest, n = own[~first], n[~first]
        order = np.lexsort((rest, n))[:more]
        # Sets are dealt to the parts of a very frequent shingle by their hash.
        parts = n[order] // CHAINED
        part = np.where(parts > 0, 1 + node % (parts + 1), 0)
        places = len(counted) + np.arange(len(order))
        return (counted, rest[order], np.zeros(len(counted), "i8"), part,
                np.full(len(counted), -1), places, len(counted), len(counted) + len(order))

    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            distinct = batch.drop_duplicates("node")
            for at in range(0, len(distinct), 500):
                rows = distinct.iloc[at:at + 500]
                found = [candidates(*r) for r in zip(rows["node"], rows["n_shingles"], rows["shingles"])]
                each = [f[7] for f in found]

                def both(i: int) -> np.ndarray:
                    return np.concatenate([a for f in found for a in f[i:i + 2]])

                yield pd.DataFrame({
                    "shingle": both(0).astype("i8"), "part": both(2),
                    "node": np.repeat(rows["node"].to_numpy(), each),
                    "size": np.repeat(rows["n_shingles"].to_numpy(), each),
                    "counted": np.repeat([f[6] for f in found], each), "pos": both(4)})

    return sets.select("node", "n_shingles", "shingles").mapInPandas(
        of, "shingle long, part long, node long, size long, counted long, pos long")


def shared_only(rows: DataFrame) -> DataFrame:
    """Rows whose shingle another set has too, each set once, with the number of sets (``n``).

    Counting stops at ``MOST_COUNTED``, so that a task never holds more rows of one shingle.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        running = None  # a shingle that goes on after MOST_COUNTED sets
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            rows = rows.drop_duplicates(["shingle", "part", "node"])
            key = keys(rows)
            if not len(key):
                continue
            last = key == key[-1]
            long = last.sum() > MOST_COUNTED or key[-1] == running
            ready = rows if long else rows[~last]
            rest = None if long else rows[last]
            yield counted(ready, running, key[-1] if long else None)
            running = key[-1] if long else None
        if rest is not None:
            yield counted(rest, running, None)

    def keys(rows: pd.DataFrame) -> np.ndarray:
        return rows["shingle"].to_numpy() * 2**15 + rows["part"].to_numpy()

    def counted(rows: pd.DataFrame, *long) -> pd.DataFrame:
        key = keys(rows)
        _, group, n = np.unique(key, return_inverse=True, return_counts=True)
        n = np.where(np.isin(key, [k for k in long if k is not None]), MOST_COUNTED, n[group])
        n = np.minimum(n, MOST_COUNTED)
        return rows.assign(n=n)[n > 1]

    schema = "shingle long, part long, node long, size long, counted long, pos long, n long"
    return (rows.repartition("shingle", "part").sortWithinPartitions("shingle", "part", "node")
            .mapInPandas(count, schema))


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """The prefix shingles that several sets have, with the place of each in its set."""
    shared = shared_only(prefix_candidates(sets, percent))
    length = F.col("size") - F.ceil(F.col("size") * percent / 100) + 1
    counted = shared.where("pos < 0")
    # Shingles of one set alone come first and were dropped; their number is known.
    w = Window.partitionBy("node")
    alone = F.col("counted") - F.count("*").over(w)
    place = alone + F.row_number().over(w.orderBy("n", "shingle")) - 1
    counted = counted.withColumn("pos", place)
    return (counted.unionByName(shared.where("pos >= 0")).where(F.col("pos") < length)
            .select("shingle", "part", "node", "size", "pos"))


def _chains(rows: DataFrame, *keys: str) -> DataFrame:
    """Adds ``head``, the first set of each chain of sets that may be similar.

    ``rows`` have ``node``, ``size`` and ``upto``, the largest size of a similar set. In order of
    size, a chain ends where no earlier set reaches the next one's size.
    """
    w = Window.partitionBy(*keys).orderBy("size", "node")
    reach = F.max("upto").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = reach.isNull() | (reach < F.col("size"))
    return rows.withColumn("start", F.when(starts, F.col("node"))).withColumn(
        "head", F.last("start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def clusters(found: DataFrame, percent: int) -> DataFrame:
    """Links ``src``, ``dst`` that connect all sets which may be similar by their prefixes.

    The overlap of two sets is at most what follows the shared shingle in either, which bounds
    the size of the partner (length and positional filter).
    """
    upto = F.floor((F.col("size") - F.col("pos")) * (100 + percent) / percent - F.col("size"))
    rows = found.withColumn("upto", F.greatest(upto, "size"))
    parts = _chains(rows, "shingle", "part")
    links = parts.select(F.col("node").alias("src"), F.col("head").alias("dst"))
    # The parts of a very frequent shingle are few; their chains are chained once more.
    split = (parts.where("part > 0").groupBy("shingle", "part", F.col("head").alias("node"))
             .agg(F.min("size").alias("size"), F.max("upto").alias("upto")))
    split = _chains(split, "shingle").select(F.col("node").alias("src"), F.col("head").alias("dst"))
    return links.unionByName(split).where("src != dst").distinct()


def similar_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all similar ones, without cycles.

    Sets are taken in order of size. Each looks up its prefix among those before it; what passes the
    length, positional and suffix filters is verified, but no pair whose sets are connected already.
    The suffix filter cuts both sets into parts by their shingles; the overlap is at most the sum of
    the smaller sizes.
    """
    size = np.array([len(s) for s in sets], dtype=np.int64)
    rank = np.argsort(size, kind="stable")
    size = size[rank]
    start = np.concatenate([[0], np.cumsum(size)])
    _, token, n = np.unique(np.concatenate([sets[i] for i in rank]), return_inverse=True,
                            return_counts=True)
    member = np.repeat(np.arange(len(sets)), size)
    token = token[np.lexsort((token, n[token], member))]  # rare first within each set
    place = np.arange(len(token)) - start[member]
    in_prefix = (place < prefix_length(size, percent)[member]) & (n[token] > 1)
    parts = np.zeros((len(sets), SUFFIX_PARTS), dtype=np.int32)
    np.add.at(parts, (member, token % SUFFIX_PARTS), 1)

    by_token = np.flatnonzero(in_prefix)
    by_token = by_token[np.argsort(token[by_token], kind="stable")]
    posted = member[by_token]
    left = np.searchsorted(token[by_token], token)  # first posting of each entry's shingle
    at = np.zeros(len(token), dtype=np.int64)
    at[by_token] = np.arange(len(by_token))  # the entry's own posting; smaller sets stand before it

    parent = np.arange(len(sets))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    has = np.zeros(len(n), dtype=bool)
    kept: list[tuple[int, int]] = []
    for x in range(1, len(sets)):
        entries = np.arange(start[x], start[x + 1])
        entries = entries[in_prefix[entries]]
        entries = entries[at[entries] > left[entries]]
        if not len(entries):
            continue
        postings = np.concatenate([np.arange(left[e], at[e]) for e in entries])
        other = posted[postings]
        # Sizes of both and of the overlap that 100 * overlap >= percent * union needs.
        need = -(-percent * (size[x] + size) // (100 + percent))
        rest = np.minimum(size[x] - np.repeat(place[entries], at[entries] - left[entries]),
                          size[other] - place[by_token[postings]])
        other, first = np.unique(other, return_index=True)  # the first shared shingle is the rarest
        other = other[(100 * size[other] >= percent * size[x]) & (rest[first] >= need[other])]
        other = other[np.minimum(parts[other], parts[x]).sum(axis=1) >= need[other]]
        has[token[start[x]:start[x + 1]]] = True
        some = 16
        while len(other):
            # A few of each group at a time: one link to a group spares the rest of it.
            groups = np.array([root(i) for i in other.tolist()])
            other, groups = other[groups != root(x)], groups[groups != root(x)]
            if not len(other):
                break
            order = np.argsort(groups, kind="stable")
            _, begin = np.unique(groups[order], return_index=True)
            nth = np.arange(len(order)) - np.repeat(begin, np.diff([*begin, len(order)]))
            now, other = other[order[nth < some]], other[order[nth >= some]]
            for y in now.tolist():
                if root(y) != root(x) and has[token[start[y]:start[y + 1]]].sum() >= need[y]:
                    parent[root(y)] = root(x)
                    kept.append((int(rank[x]), int(rank[y])))
            some *= 4
        has[token[start[x]:start[x + 1]]] = False
    return kept


def verified_links(sets: DataFrame, cluster_of: DataFrame, percent: int) -> DataFrame:
    """Links ``src``, ``dst`` between similar sets, enough to connect all similar ones.

    ``cluster_of`` names the ``root`` of every ``node`` that may have a partner. Clusters with more than
    ``TASK_SHINGLES`` are cut into parts, and every two parts are compared in a task of their own.
    """
    def once(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # copies of a text need not all travel
            yield batch.drop_duplicates("node")

    members = sets.join(hint_small(cluster_of), "node").select("root", "node", "n_shingles", "shingles")
    members = members.mapInPandas(once, members.schema)
    large = (members.groupBy("root").agg(F.sum("n_shingles").alias("n")).where(F.col("n") > TASK_SHINGLES)
             .select("root", F.ceil(2 * F.col("n") / TASK_SHINGLES).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(
        F.least(i, part).alias("p"), F.greatest(i, part).alias("q")))
    alone = F.array(F.struct(F.lit(0).alias("p"), F.lit(0).alias("q")))
    dealt = (members.join(hint_small(large.checkpoint()), "root", "left")
             .withColumn("pair", F.explode(F.when(F.col("parts").isNull(), alone).otherwise(pairs)))
             .select(F.xxhash64("root", "pair").alias("g"), "node", "shingles"))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []
        for batch in batches:
            batch = batch.drop_duplicates(["g", "node"])
            if not len(batch):
                continue
            group = batch["g"].to_numpy()
            # The last group may go on in the next batch.
            if rest and rest[0]["g"].iloc[0] != group[-1]:
                yield linked(pd.concat([*rest, batch[group != group[-1]]]))
                rest = []
            elif not rest and group[0] != group[-1]:
                yield linked(batch[group != group[-1]])
            rest.append(batch[group == group[-1]])
        if rest:
            yield linked(pd.concat(rest))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, group in rows.drop_duplicates(["g", "node"]).groupby("g", sort=False):
            node = group["node"].to_numpy()
            if len(node) > 1:
                pairs = similar_pairs([unpack(s) for s in group["shingles"]], percent)
                found += [(node[x], node[y]) for x, y in pairs]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    return (dealt.repartition("g").sortWithinPartitions("g").mapInPandas(verify, "src long, dst long")
            .distinct())


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets' overlap is at least ``percent`` of their union;
    ``component_id`` is the smallest id that can be reached over links, the document's own included. A
    text with fewer words than a shingle has one shingle of all its words. NULL, empty and blank texts
    have none and are linked with nothing. Rows with a NULL id take part; they get the smallest id of
    their group, or NULL if it has none. Repeated rows are returned as often as they come. Other
    columns of ``docs`` are left out, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sets = with_shingle_set(rows, shingle, "text").select("id", "s.*").checkpoint()
    filled = sets.where(F.col("node").isNotNull())
    maybe = connected(clusters(prefixes(filled, percent), percent))
    maybe = maybe.unionByName(maybe.select(F.col("root").alias("node"), "root")).distinct().checkpoint()
    links = connected(verified_links(filled.select("node", "n_shingles", "shingles"), maybe, percent))
    groups = links.unionByName(links.select(F.col("root").alias("node"), "root")).distinct()

    classes = filled.groupBy("node").agg(F.min("id").alias("least"), F.count("*").alias("n"))
    linked = classes.join(groups, "node").select("node", "root", "least").checkpoint()
    smallest = linked.groupBy("root").agg(F.min("least").alias("smallest"), F.count("*").alias("n"))
    linked = spread_join(linked.select("node", "root"), smallest.checkpoint(), "root")
    classes = classes.join(linked.select("node", "smallest"), "node", "left").select(
        "node", "n", F.coalesce("smallest", "least").alias("component_id")).checkpoint()
    found = spread_join(sets.select("id", "node", "n_shingles"), classes, "node")
    return found.select(F.col("id").alias(id_col), "n_shingles", F.when(
        F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
