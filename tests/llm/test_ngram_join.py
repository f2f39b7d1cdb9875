"""The similarity join of shingle sets against comparing all pairs.

The texts are made up for these tests.
"""

import random
import re

import numpy as np
import pytest

from moorline.llm import ngram_join
from moorline.llm.shingles import WordHashes, pack, shingle_set, unpack


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def plain_components(rows, size, percent):
    """The smallest id that each row reaches, by comparing every pair."""
    sets = [plain_set(text, size) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    ids = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            ids[find(i)] = min(doc_id, ids.get(find(i), doc_id))
    return sorted((str(d), len(sets[i]), str(ids.get(find(i)))) for i, (d, _) in enumerate(rows))


def corpus(seed, n=60):
    """Families of texts with a few words changed, sharing passages with other families."""
    rng = random.Random(seed)
    passages = [[f"p{k}w{i}" for i in range(rng.randint(4, 40))] for k in range(4)]
    texts = []
    while len(texts) < n:
        base = [f"w{rng.randrange(10**6)}" for _ in range(rng.randint(1, 60))]
        for p in rng.sample(passages, rng.randint(0, 3)):
            base += p
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    return [(i * 7 % 997, t) for i, t in enumerate(texts)]


def found(docs, **options):
    rows = ngram_join.similar_documents(docs, **options).collect()
    return sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in rows)


def test_shingles_are_packed_without_loss():
    known = WordHashes()
    for text in (None, "", " \n", "One", "a b c", "A b\x0bc d e", "x y " * 50):
        n, hashes = shingle_set(text, 4, known)
        assert n == len(hashes) == len(plain_set(text, 4))
        assert (unpack(pack(hashes)) == hashes).all()


@pytest.mark.parametrize("percent", [50, 85])
def test_pairs_of_a_cluster_connect_what_all_pairs_connect(percent):
    for seed in range(8):
        rows = corpus(seed)
        known = WordHashes()
        pairs = ngram_join.similar_pairs([shingle_set(t, 4, known)[1] for _, t in rows], percent)
        assert len(pairs) < len(rows)
        groups = {i: {i} for i in range(len(rows))}
        for a, b in pairs:
            merged = groups[a] | groups[b]
            assert len(merged) == len(groups[a]) + len(groups[b])
            groups |= {i: merged for i in merged}
        expected = plain_components([(i, t) for i, (_, t) in enumerate(rows)], 4, percent)
        assert expected == sorted((str(i), len(plain_set(t, 4)), str(min(groups[i])))
                                  for i, (_, t) in enumerate(rows))


def test_join_finds_what_comparing_all_pairs_finds(spark):
    rows = corpus(3, 150)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(docs, shingle=4, percent=85) == plain_components(rows, 4, 85)


def test_frequent_shingles_and_large_clusters_are_cut_into_parts(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "CHAINED", 10)
    monkeypatch.setattr(ngram_join, "TASK_SHINGLES", 2_000)
    monkeypatch.setattr(ngram_join, "MOST_COUNTED", 5)
    base = [f"w{i}" for i in range(60)]
    rng = random.Random(1)
    rows = []
    for i in range(120):
        copy = list(base)
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(60)] = f"x{i}"
        rows.append((i, " ".join(copy)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    often, counts = ngram_join.frequent_shingles(
        ngram_join.with_shingle_set(docs, 4, "text").select("s.*"))
    assert len(often) and (np.diff(often.astype("i8")) > 0).all() and counts.max() > 50
    assert found(docs, shingle=4, percent=85) == plain_components(rows, 4, 85)


def test_odd_rows(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away from it again today"
    rows = [(4, None), (2, ""), (3, " \n"), (9, text), (7, text.upper()), (9, text), (None, text + " x"),
            (None, "alone here"), (5, "Two words"), (6, "two words"), (8, "two  words more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 AS node", "2 AS n_shingles", "3 AS id", "4 AS n")
    assert found(docs, shingle=4, percent=85) == [
        ("2", 0, "2"), ("3", 0, "3"), ("4", 0, "4"), ("5", 1, "5"), ("6", 1, "5"), ("7", 13, "7"),
        ("8", 1, "8"), ("9", 13, "7"), ("9", 13, "7"), ("None", 1, "None"), ("None", 14, "7")]
    assert found(docs.limit(0)) == []
