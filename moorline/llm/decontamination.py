"""Finding benchmark passages in training text with suffix arrays.

Training texts are cut into shards. A shard's suffix array lists the places
where words of the benchmark stand in a row, sorted by the words that follow.
Every suffix of a benchmark item is looked up by binary search; all places in
the range found hold the same words. Places that cannot start a passage,
because a word that no item has follows too soon, are left out of the array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_BYTES = b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256))
# Maps A-Z to a-z and every byte that is not part of a word to a space.
TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b in WORD_BYTES else 32 for b in range(256))

#: Words of a shard, and of benchmark items looked up at once.
SHARD_WORDS = 2_000_000
BLOCK_WORDS = 2_000_000

RESULT = ("n_words long, n_hit long, items array<string>, longest long, "
          "hits array<struct<start:int,end:int>>")


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and all other characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(TO_WORDS).split()


class Benchmark:
    """The windows of a block of items, numbered words, ready to be looked up.

    ``words`` has all items' word numbers, each item ended by a 0; windows and
    suffixes are places in it, so memory stays in proportion to the block.
    """

    def __init__(self, items: list[tuple[str, str]], window: int):
        tokens = [(name, words_of(text)) for name, text in items]
        tokens = [(name, t) for name, t in tokens if t]
        self.window = window
        self.vocabulary = {w: i + 1 for i, w in enumerate(sorted({w for _, t in tokens for w in t}))}
        lengths = np.array([len(t) for _, t in tokens], dtype=np.int64)
        self.shortest = int(min([window, *lengths]))
        self.longest = int(max(lengths, default=0))
        self.names = [name for name, _ in tokens]
        self.words = np.zeros(int(lengths.sum()) + len(tokens), dtype=np.uint32)
        ends = np.cumsum(lengths + 1) - 1
        for (_, t), end in zip(tokens, ends.tolist()):
            self.words[end - len(t):end] = [self.vocabulary[w] for w in t]
        end = np.repeat(ends, lengths + 1)
        item = np.repeat(np.arange(len(tokens)), lengths + 1)
        size = np.minimum(window, lengths)[item]
        starts = np.flatnonzero(np.arange(len(self.words)) + size <= end)
        size = size[starts]
        low, first, which = np.unique(self._keys(starts, size, 0), return_index=True, return_inverse=True)
        self.low, self.sizes = low, size[first]
        self.high = self._keys(starts[first], self.sizes, 0xFFFFFFFF)
        # The items of window w are holders[bounds[w]:bounds[w + 1]].
        pairs = np.unique(which.astype(np.int64) * max(1, len(tokens)) + item[starts])
        self.holders = pairs % max(1, len(tokens))
        self.bounds = np.searchsorted(pairs // max(1, len(tokens)), np.arange(len(low) + 1))
        rank = suffix_ranks(self.words, end, self.longest)[starts]
        self.suffixes = starts[np.unique(rank, return_index=True)[1]]
        self.ends = end[self.suffixes]

    def _keys(self, starts: np.ndarray, sizes: np.ndarray, fill: int) -> np.ndarray:
        """Windows as byte strings that sort like their word numbers, padded with ``fill``."""
        table = np.full((len(starts), self.window), fill, dtype=">u4")
        for k in range(self.window):
            inside = sizes > k
            table[inside, k] = self.words[starts[inside] + k]
        return table.view(f"S{4 * self.window}").reshape(-1)

    def items_of(self, windows: np.ndarray) -> list[str]:
        found = [self.holders[self.bounds[w]:self.bounds[w + 1]] for w in windows]
        return sorted({self.names[i] for i in np.unique(np.concatenate(found))})


def suffix_ranks(words: np.ndarray, end: np.ndarray, longest: int) -> np.ndarray:
    """The order of the suffixes that start at each place and stop at its ``end``.

    Equal suffixes have equal ranks. Each step orders by twice as many words,
    from the ranks of both halves.
    """
    rank, size, count = words.astype(np.int64), 1, 0
    place = np.arange(len(words))
    while size < longest:
        after = np.where(place + size < end, rank[np.minimum(place + size, len(words) - 1)], 0)
        known, rank = np.unique(rank * (int(rank.max()) + 1) + after, return_inverse=True)
        if len(known) == count:
            break
        size, count = 2 * size, len(known)
    return rank


def shared_start(a: np.ndarray, b: np.ndarray) -> int:
    """Words that two stretches have in common from their start."""
    size, at, step = min(len(a), len(b)), 0, 16
    while at < size:
        differ = a[at:min(at + step, size)] != b[at:min(at + step, size)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 4 * step
    return size


def suffix_array(tokens: np.ndarray, window: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places with ``shortest`` known words in a row, sorted by the next ``window`` words.

    ``tokens`` has 0 for words that no item has. Returns the places and their keys.
    """
    gaps = np.flatnonzero(np.append(tokens, 0) == 0)
    places = np.flatnonzero(tokens)
    stop = gaps[np.searchsorted(gaps, places)]
    long_enough = stop - places >= shortest
    places, stop = places[long_enough], stop[long_enough]
    padded = np.append(tokens, np.zeros(window, dtype=tokens.dtype))
    table = padded[places[:, None] + np.arange(window)]
    table[places[:, None] + np.arange(window) >= stop[:, None]] = 0
    found = np.ascontiguousarray(table.astype(">u4")).view(f"S{4 * window}").reshape(-1)
    order = np.argsort(found, kind="stable")
    return places[order], found[order]


def longest_match(following: np.ndarray, bench: Benchmark) -> int:
    """Words that ``following`` shares with the start of its nearest benchmark suffix."""
    low, high, best = 0, len(bench.suffixes), 0
    while low < high:
        mid = (low + high) // 2
        suffix = bench.words[bench.suffixes[mid]:bench.ends[mid]]
        n = shared_start(suffix, following)
        best = max(best, n)  # the nearest suffixes are among those compared
        less = n < len(following) and (n == len(suffix) or suffix[n] < following[n])
        low, high = (mid + 1, high) if less else (low, mid)
    return best


def search_shard(texts: list[str | None], bench: Benchmark) -> Iterator[tuple]:
    """For each text: words, hit words, items found, longest match, and the hit stretches."""
    get = bench.vocabulary.get
    parts, sizes = [], []
    for t in texts:
        found = words_of(t)
        parts.append(np.fromiter((get(w, 0) for w in found), dtype=np.uint32, count=len(found)))
        parts.append(np.zeros(1, dtype=np.uint32))
        sizes.append(len(found))
    tokens = np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint32)
    starts = np.cumsum([0] + [n + 1 for n in sizes])
    places, sorted_keys = suffix_array(tokens, bench.window, bench.shortest)
    low = np.searchsorted(sorted_keys, bench.low, "left")
    high = np.searchsorted(sorted_keys, bench.high, "right")
    counts = high - low
    window = np.repeat(np.arange(len(counts)), counts)
    within = np.arange(len(window)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = places[np.repeat(low, counts) + within]
    edges = np.zeros(len(tokens) + 1, dtype=np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + bench.sizes[window], -1)
    hit = np.cumsum(edges[:-1]) > 0
    owner = np.searchsorted(starts, at, "right") - 1
    order = np.lexsort((at, owner))
    owner, at, window = owner[order], at[order], window[order]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for i, n in enumerate(sizes):
        mine = slice(bounds[i], bounds[i + 1])
        if bounds[i] == bounds[i + 1]:
            yield n, 0, [], 0, []
            continue
        own = hit[starts[i]:starts[i] + n]
        turns = np.flatnonzero(np.diff(np.concatenate([[False], own, [False]]).astype(np.int8)))
        items = bench.items_of(np.unique(window[mine]))
        # A match of a window or more lies within one stretch of hit words.
        longest, stop = 0, starts[i] + n
        spots = np.unique(at[mine])
        stretch_end = starts[i] + turns[1::2][np.searchsorted(turns[1::2], spots - starts[i], "right")]
        reach = np.minimum(stop, np.maximum(stretch_end, spots + bench.window - 1))
        reach = np.minimum(reach, spots + bench.longest)
        for p, end in zip(spots.tolist(), reach.tolist()):
            if end - p > longest:
                longest = max(longest, longest_match(tokens[p:end], bench))
        yield (n, int(own.sum()), items, longest,
               [(int(a), int(b)) for a, b in turns.reshape(-1, 2)])


def merge(before: dict, now: tuple) -> tuple:
    """One text's findings in two blocks of items, as one."""
    stretches = sorted([(h["start"], h["end"]) for h in before["hits"]] + now[4])
    joined: list[list[int]] = []
    for a, b in stretches:
        if joined and a <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], b)
        else:
            joined.append([a, b])
    return (now[0], sum(b - a for a, b in joined), sorted({*before["items"], *now[2]}),
            max(before["longest"], now[3]), [(a, b) for a, b in joined])


def _shards(texts: pd.Series) -> Iterator[pd.Series]:
    """A batch in parts of about ``SHARD_WORDS`` words; a long text is a part of its own."""
    length = texts.str.len().fillna(0).cumsum() // (6 * SHARD_WORDS)
    for _, part in texts.groupby(length.to_numpy()):
        yield part


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10,
                   text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """Add ``overlap``: what each document shares with benchmark items.

    A window is ``window`` consecutive words of an item, or a whole shorter
    item. ``overlap`` has n_words, n_hit (words inside an occurring window),
    items (with such windows, sorted as strings), longest (words of the
    longest verbatim match) and hits (stretches of hit words). NULL texts have
    no words; items without words or without a name are ignored. Items are
    read in blocks of ``BLOCK_WORDS`` words, each looked up in all documents,
    so that no task holds more than one block.
    """
    found = None
    for block in _blocks(benchmark.select(F.col(item_col).cast("string"), item_text_col).dropna()):
        found = _search(docs if found is None else found.checkpoint(), Benchmark(block, window),
                        text_col, found is not None)
    return found


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, str]]]:
    block: list[tuple[str, str]] = []
    held = 0
    for name, text in items.toLocalIterator():
        block.append((name, text))
        held += len(text) // 6 + 1
        if held >= BLOCK_WORDS:
            yield block
            block, held = [], 0
    yield block


def _search(docs: DataFrame, bench: Benchmark, text_col: str, again: bool) -> DataFrame:
    names = ["n_words", "n_hit", "items", "longest", "hits"]

    @F.pandas_udf(RESULT)
    def look_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = [r for part in _shards(texts) for r in search_shard(part.tolist(), bench)]
            yield pd.DataFrame(rows, columns=names)

    @F.pandas_udf(RESULT)
    def look_up_again(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            rows = [r for part in _shards(texts) for r in search_shard(part.tolist(), bench)]
            yield pd.DataFrame([merge(b, r) for b, r in zip(before.to_dict("records"), rows)],
                               columns=names)

    if again:
        return docs.withColumn("overlap", look_up_again(text_col, "overlap"))
    return docs.withColumn("overlap", look_up(text_col))
