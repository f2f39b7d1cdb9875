"""Drawing the documents that resemble a target collection, by importance weights.

Runs of one to three words are hashed into buckets by their CRC-32. Comparing how often
each bucket occurs in the target and in the corpus gives every bucket a gain, a document's
weight is the sum of its gains, and adding random noise to the weights draws documents with a
chance that grows with their weight.

No run of words is ever put together or hashed. Each stretch of text has a dictionary of its
distinct words, held in an Aho-Corasick automaton with a delimiter on either side. For each word the
scan emits its CRC and length, and from these follow the CRCs of all runs: appending a text of n bytes
changes a CRC by a linear map that depends on n alone.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.llm.common import hint_small
from moorline.sources.workspace import ensure_checkpoint_dir

BUCKETS = 10_000
#: Longest run of words that is a feature.
RUN = 3
#: Bytes of text that share a dictionary, which bounds the memory that very long texts take.
STRETCH = 4 << 20
#: Words below this length use tables that are kept together.
SHORT = 64

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_LENGTH_BITS = 31


@lru_cache(maxsize=4096)
def append_map(size: int) -> np.ndarray:
    """How appending ``size`` bytes changes a CRC-32: a table for each of its four bytes.

    The map is linear over bits, so those of single bits give all the others. Maps of long
    texts are put together from those of their halves.
    """
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    if size == 0:
        moved = bits
    elif size == 1:
        # A CRC is the state after the bytes so far; one more zero byte moves it on.
        zero = zlib.crc32(b"\0", 0)
        moved = np.array([zlib.crc32(b"\0", int(b)) ^ zero for b in bits], dtype=np.uint32)
    else:
        moved = shift(append_map(size - size // 2), shift(append_map(size // 2), bits))
    table = np.zeros((4, 256), dtype=np.uint32)
    for byte in range(4):
        for bit in range(8):
            at = np.arange(256) >> bit & 1 == 1
            table[byte, at] ^= moved[8 * byte + bit]
    return table


@lru_cache(maxsize=1)
def short_maps() -> np.ndarray:
    return np.stack([append_map(size) for size in range(SHORT)])


def shift(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return (table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255]
            ^ table[3][crc >> 24])


def shift_each(tables: np.ndarray, which: np.ndarray, crc: np.ndarray) -> np.ndarray:
    moved = tables[which, 0, crc & 255] ^ tables[which, 1, crc >> 8 & 255]
    moved ^= tables[which, 2, crc >> 16 & 255] ^ tables[which, 3, crc >> 24]
    return moved


def join_crcs(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The CRCs of texts put together from two, the second ones being ``size`` bytes long."""
    moved = shift_each(short_maps(), np.minimum(size, SHORT - 1), first)
    long = np.flatnonzero(size >= SHORT)
    if len(long):
        sizes, which = np.unique(size[long], return_inverse=True)
        moved[long] = shift_each(np.stack([append_map(int(s)) for s in sizes]), which, first[long])
    return moved ^ second


def payloads(stretch: list[bytes]) -> list[np.ndarray]:
    """For every text, its words' payloads in order: the CRC, shifted, and the length.

    Texts hold only words and blanks, and begin and end with a blank.
    """
    automaton = ahocorasick.Automaton()
    for word in set().union(*(text.split() for text in stretch)):
        # Bytes are read as single characters, as the automaton takes text.
        automaton.add_word(f" {word.decode('latin-1')} ", zlib.crc32(word) << _LENGTH_BITS | len(word))
    if not len(automaton):
        return [np.zeros(0, dtype=np.uint64) for _ in stretch]
    automaton.make_automaton()
    return [np.fromiter(map(itemgetter(1), automaton.iter(text.decode("latin-1"))), dtype=np.uint64)
            for text in stretch]


def _pieces(texts: list[str | None]) -> Iterator[tuple[int, bytes]]:
    """Texts by number, in lower case with blanks for delimiters; long ones cut between words."""
    for i, text in enumerate(texts):
        plain = b" " + (text or "").encode("utf-8", "replace").translate(_PLAIN) + b" "
        at = 0
        while at < len(plain) - 1:
            end = plain.find(b" ", min(at + STRETCH, len(plain) - 1))
            yield i, plain[at:end + 1]
            at = end


def word_buckets(texts: list[str | None], buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The buckets of all features, a stretch of texts at a time.

    Yields the number of the text that each word is in, then the same for each feature, and the
    features' buckets.
    """
    blank = np.uint32(zlib.crc32(b" "))
    # The last words of a stretch, as their text may go on in the next.
    tail, tail_owner = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def features(stretch: list[tuple[int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        nonlocal tail, tail_owner
        found = payloads([text for _, text in stretch])
        words = np.concatenate([tail, *found])
        owner = np.concatenate([tail_owner, np.repeat([i for i, _ in stretch], [len(f) for f in found])])
        old = len(tail)
        crc = (words >> np.uint64(_LENGTH_BITS)).astype(np.uint32)
        size = (words & np.uint64(2**_LENGTH_BITS - 1)).astype(np.int64)
        led = join_crcs(np.full(len(crc), blank), crc, size)  # the word after a blank
        runs, out, owners = crc, [crc[old:]], [owner[old:]]
        for n in range(1, RUN):
            runs = join_crcs(runs[:-1], led[n:], size[n:] + 1)
            new = owner[n:] == owner[:-n]
            new[:max(0, old - n)] = False
            out.append(runs[new])
            owners.append(owner[n:][new])
        tail, tail_owner = words[-(RUN - 1):], owner[-(RUN - 1):]
        return owners[0], np.concatenate(owners), np.concatenate(out) % np.uint32(buckets)

    stretch: list[tuple[int, bytes]] = []
    held = 0
    for piece in _pieces(texts):
        stretch.append(piece)
        held += len(piece[1])
        if held >= STRETCH:
            yield features(stretch)
            stretch, held = [], 0
    if stretch:
        yield features(stretch)


def count_buckets(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for *_, found in word_buckets(batch["text"].tolist(), buckets):
                total += np.bincount(found, minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    rows = (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    total = np.zeros(buckets, dtype=np.int64)
    total[rows["bucket"]] = rows["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Each bucket's gain: 1000 times the logarithm of how much likelier the target has it, floored.

    Every bucket counts once more than it occurs, so that none is impossible.
    """
    buckets, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (s_all + buckets) / ((s + 1.0) * (t_all + buckets))))
        for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def with_weight(docs: DataFrame, gains: np.ndarray, text_col: str = "text") -> DataFrame:
    """Add ``importance``: the numbers of words and features, and the weight."""
    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = np.zeros((len(texts), 3), dtype=np.int64)
            for word_owners, owners, found in word_buckets(texts.tolist(), len(gains)):
                out[:, 0] += np.bincount(word_owners, minlength=len(texts))
                out[:, 1] += np.bincount(owners, minlength=len(texts))
                # Sums of whole numbers far below 2**53 are exact in doubles.
                out[:, 2] += np.bincount(owners, gains[found], len(texts)).astype(np.int64)
            yield pd.DataFrame(out, columns=["n_words", "n_features", "weight"])

    return docs.withColumn("importance", weigh(F.col(text_col)))


def noise(key: Column, seed: int) -> Column:
    """Gumbel noise of 1000 units, floored, from a hash of seed and key."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256),
                           1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def with_place(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``place``, each row's number from 1 in the given order.

    Rows are dealt to tasks by range and numbered there; how many stand before each range is a table
    with one row a task. Stored once, so that a repeated task finds the same ranges.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.monotonically_increasing_id().alias("_at")).checkpoint()
    # The number holds the task in its upper bits and counts up from 0 in the lower ones.
    task = F.shiftright("_at", 33)
    sizes = dealt.groupBy(task.alias("_task")).agg(F.count("*").alias("n")).collect()
    before, sofar = [], 0
    for r in sorted(sizes, key=lambda r: r["_task"]):
        before.append((r["_task"], sofar))
        sofar += r["n"]
    starts = rows.sparkSession.createDataFrame(before, "_task long, _before long")
    return (dealt.withColumn("_task", task).join(hint_small(starts), "_task")
            .withColumn("place", F.col("_before") + F.col("_at").bitwiseAND(F.lit(2**33 - 1)) + 1)
            .drop("_at", "_task", "_before"))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's id, ``n_features``, ``weight``, ``score`` and ``rank``.

    ``percent`` of the documents with at least ``least_words`` words are drawn; their ``rank`` counts from
    1 by falling score, ties by id. That of all others is NULL. NULL and empty texts have no
    features and weight 0. Rows that repeat an id have the same noise, and those without one come first
    among equals. With an empty target, documents with common words weigh least. Other columns of
    ``docs`` are left out.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    gains = bucket_gains(count_buckets(docs, text_col, buckets), count_buckets(target, text_col, buckets))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = with_weight(rows, gains).select(
        "id", "importance.*", (F.col("importance.weight") + noise(F.col("id"), seed)).alias("score"))
    # Dealing rows by range reads them twice, so they are stored first.
    scored = scored.checkpoint()
    able = F.col("n_words") >= least_words
    placed = with_place(scored.withColumn("unable", ~able), F.col("unable"), F.col("score").desc(),
                        F.col("id").asc_nulls_first()).checkpoint()
    drawn = placed.where(able).count() * percent // 100
    return placed.select(F.col("id").alias(id_col), "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
