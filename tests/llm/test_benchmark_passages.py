"""Benchmark passages found through suffix arrays, against comparing all windows."""

import pickle
import random
import re

import numpy as np

from moorline.llm import decontamination as dc


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_search(text, items, window):
    words, hit, names = plain_words(text), set(), set()
    for name, item in items:
        own = plain_words(item)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    names.add(name)
    return len(words), len(hit), sorted(names)


def made_up_rows(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "Ça", "d1", "e_f", "ｇ", "h-i"]
    items = [(str(i), " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 2, 5, 9]))))
             for i in range(12)] + [("again", "a b a b a b"), ("twin", "a b a b a b")]
    texts = [" ".join(rng.choices(vocabulary + ["zz", "yy"] * 4, k=rng.randint(0, 60)))
             for _ in range(40)]
    return items, texts + [None, "", "...", "a b " * 50]


def test_every_window_is_found(spark, monkeypatch):
    items, texts = made_up_rows(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items + [("none", None), (None, "zz")], "item_id string, text string")
    for block in (10 ** 6, 8):
        monkeypatch.setattr(dc, "BLOCK_WORDS", block)
        rows = dc.find_benchmark(docs, bench, window=4).collect()
        for r in rows:
            o = r["overlap"]
            assert (o["n_words"], o["n_hit"], o["items"]) == plain_search(r["text"], items, 4)
            assert sum(h["end"] - h["start"] for h in o["hits"]) == o["n_hit"]


def test_longest_match_is_verbatim():
    bench = dc.Benchmark([("x", "one two three four five six seven")], 3)
    (found,) = dc.search_shard(["zero two three four five nine one two three"], bench)
    assert found[3] == 4
    assert found[4] == [(1, 5), (6, 9)]


def test_no_items_hit_nothing(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    assert dc.find_benchmark(docs, bench).first()["overlap"]["n_hit"] == 0


def test_long_items_take_memory_in_proportion_to_their_length():
    rng = np.random.default_rng(4)
    words = [f"w{n}" for n in rng.integers(0, 5000, 100_000)]
    bench = dc.Benchmark([("long", " ".join(words)), ("same", "a " * 50_000)], 10)
    assert len(pickle.dumps(bench)) < 200 * 150_000
    text = " ".join(["x", *words[500:90_000], "y", *words[:40]])
    (found,) = dc.search_shard([text], bench)
    assert found == (89_542, 89_540, ["long"], 89_500, [(1, 89_501), (89_502, 89_542)])
