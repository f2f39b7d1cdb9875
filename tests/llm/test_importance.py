"""Importance weights and draws against plain Python. Texts are made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from moorline.llm import importance


def plain_buckets(text, buckets):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    runs = [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]


TEXTS = [None, "", " .,\n", "One", "Zwei Wörter", "a-b_c d'e 12", "É É é ß 中文字 x\x00y", "x" * 5000 + " y Z",
         "the quick, brown fox; jumps over THE lazy dog " * 9]


def test_crcs_of_runs_follow_from_those_of_words():
    rng = random.Random(2)
    for _ in range(50):
        a, b = rng.randbytes(rng.randint(0, 9)), rng.randbytes(rng.randint(0, 3000))
        joined = importance.join_crcs(*(np.array([zlib.crc32(t)], dtype=np.uint32) for t in (a, b)),
                                      np.array([len(b)]))
        assert joined.tolist() == [zlib.crc32(a + b)]


def test_buckets_of_whole_and_cut_texts(monkeypatch):
    for stretch in (importance.STRETCH, 40, 1):
        monkeypatch.setattr(importance, "STRETCH", stretch)
        found = {i: [0, Counter()] for i in range(len(TEXTS))}
        for word_owners, owners, buckets in importance.word_buckets(TEXTS, 997):
            for i in word_owners.tolist():
                found[i][0] += 1
            for i, bucket in zip(owners.tolist(), buckets.tolist(), strict=True):
                found[i][1][bucket] += 1
        for i, text in enumerate(TEXTS):
            words, buckets = plain_buckets(text, 997)
            assert found[i] == [words, Counter(buckets)], (stretch, text)


def plain_draw(docs, target, percent, least, seed, buckets):
    s = Counter(b for _, t in docs for b in plain_buckets(t, buckets)[1])
    t_ = Counter(b for t in target for b in plain_buckets(t, buckets)[1])
    s_all, t_all = sum(s.values()), sum(t_.values())
    rows = []
    for doc_id, text in docs:
        words, found = plain_buckets(text, buckets)
        weight = sum(math.floor(1000 * math.log((t_[b] + 1) * (s_all + buckets)
                                                / ((s[b] + 1) * (t_all + buckets)))) for b in found)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, len(found), weight, score, words))
    able = sorted((r for r in rows if r[4] >= least), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[:len(able) * percent // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


def test_draw_equals_plain_python(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60)))) for i in range(300)]
    docs += [(1000 + i, t) for i, t in enumerate(TEXTS)]
    target = [" ".join(rng.choices(vocabulary[:50], k=40)) for _ in range(10)] + [None, ""]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(7).selectExpr(
        "*", "1 AS importance", "2 AS weight", "3 AS place", "4 AS id")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = importance.resample(frame, wanted, percent=20)
    found = sorted(tuple(r) for r in drawn.select("doc_id", "n_features", "weight", "score", "rank").collect())
    assert found == plain_draw(docs, target, 20, 20, 42, 10_000)
    assert sum(r[4] is not None for r in found) > 30
    assert importance.resample(frame.limit(0), wanted).count() == 0
    assert importance.resample(frame, wanted.limit(0)).where("rank IS NOT NULL").count() > 0


def test_places_count_on_over_all_tasks(spark):
    rows = spark.range(1000).select((F.col("id") * 7919 % 1000).alias("v"), (F.col("id") % 3).alias("n"))
    placed = importance.with_place(rows.repartition(6), F.col("v").desc()).collect()
    assert sorted((r["place"], r["v"]) for r in placed) == [(i + 1, 999 - i) for i in range(1000)]


def test_rows_without_an_id_or_with_a_repeated_one(spark):
    text = "word " * 30
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, None)], "doc_id long, text string")
    drawn = importance.resample(docs, docs, percent=100).collect()
    assert sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2, 3]
    assert [(r["n_features"], r["weight"], r["rank"]) for r in drawn if r["doc_id"] == 2] == [(0, 0, None)]
