"""SimHash groups against comparing all pairs."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from moorline.llm import simhash


def plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_counts_bits(monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 3)
    for text in (None, "", " \n", "one", "Ünder Über a B c", "a b c d " * 7 + "e", "É é\x0b\x1cx y z"):
        assert simhash.fingerprint(text, 4) % 2 ** 64 == plain_fingerprint(text, 4)


def smallest_reachable(prints, most):
    nodes = sorted(prints)
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[i + 1:]:
            if bin((prints[a] ^ prints[b]) % 2 ** 64).count("1") <= most:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def groups_of(spark, prints, **options):
    signed = [(n, int(np.uint64(p).astype(np.int64))) for n, p in prints.items()]
    rows = spark.createDataFrame(signed, "node long, fingerprint long")
    found = {r["node"]: r["root"] for r in
             simhash.connected(simhash.links(rows, **options)).collect()}
    return {n: found.get(n, n) for n in prints}


def test_links_lose_no_pair(spark):
    rng = random.Random(3)
    prints, n = {}, 0
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            flips = rng.sample(range(64), rng.randint(0, 6))
            value = base
            for b in flips:
                value ^= 1 << b
            if value not in prints.values():
                prints[n] = value
                n += 1
    expected = smallest_reachable(prints, 4)
    assert groups_of(spark, prints) == expected
    assert groups_of(spark, prints, blocks=4) == expected


def test_crowded_anchors_are_compared_in_parts(spark):
    rng = random.Random(5)
    base = rng.getrandbits(64)
    values = {base ^ 1 << a ^ 1 << b for a in range(0, 64, 3) for b in range(a, 64, 5)}
    prints = dict(enumerate(sorted(values)))
    found = groups_of(spark, prints, most_at_anchor=20)
    assert found == smallest_reachable(prints, 4)


def test_a_long_chain_is_one_group(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)] + [(500, 501)], "src long, dst long")
    found = {r["node"]: r["root"] for r in simhash.connected(edges).collect()}
    assert {found.get(i, i) for i in range(201)} == {0}
    assert found[501] == 500


def test_documents_without_words_are_one_group(spark):
    text = "the quick brown fox jumps over the lazy dog and runs away from it again today"
    docs = spark.createDataFrame(
        [(4, None, 1), (2, "", 2), (3, "  ", 3), (7, text, 4), (9, text.upper(), 5), (9, text, 6)],
        "doc_id long, text string, fingerprint int")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == 6
    assert {(r["doc_id"], r["component_id"]) for r in found} == {(4, 2), (2, 2), (3, 2), (7, 7), (9, 7)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_an_id_link_others(spark, monkeypatch):
    # Texts stand for their fingerprints: 0 and 255 differ in 8 bits, 15 lies between them.
    monkeypatch.setattr(simhash, "with_fingerprint", lambda docs, *_: docs.withColumn(
        "fingerprint", F.col("text").cast("long")))
    docs = spark.createDataFrame(
        [(5, "0"), (None, "15"), (3, "255"), (None, str(2**40 - 1))], "doc_id long, text string")
    found = {r["fingerprint"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert found == {0: 3, 15: 3, 255: 3, 2**40 - 1: None}
