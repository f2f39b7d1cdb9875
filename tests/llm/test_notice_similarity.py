"""Similarity of notices with templates against comparing every notice with every template."""

import random
import re

from moorline.llm import licenses


def word_pairs(text):
    words = re.findall("[a-z0-9]+", text.lower())
    return set(zip(words, words[1:]))


def plain_search(text, templates, least):
    found = {}
    for notice in [*text.split("\n"), *re.split(r"\n[\x20\x09-\x0D]*\n", text), text]:
        own = word_pairs(notice)
        scores = []
        for name, template in templates.items():
            theirs = word_pairs(template)
            scores.append((-2 * len(own & theirs) / (len(own) + len(theirs)), name))
        minus, name = min(scores)
        if -minus >= least:
            found[name] = max(found.get(name, 0), -minus)
    return sorted(found.items())


def test_best_templates_equal_those_of_all_comparisons(spark):
    rng = random.Random(11)
    vocabulary = "this work may be used by all who keep these terms and name its author".split()
    templates = {name: " ".join(rng.choices(vocabulary, k=size)) for name, size in zip("abcd", (4, 9, 15, 15))}
    texts = ["", "one", "\n\n"]
    for _ in range(150):
        lines = []
        for _ in range(rng.randint(1, 4)):
            words = rng.choice(list(templates.values())).split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            lines.append(rng.choice([" ", ", ", "  "]).join(words).title())
        texts.append(rng.choice(["\n", "\n \n"]).join(lines))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hits = 0
    for r in licenses.find_licenses(docs, least=0.7, templates=templates).collect():
        found = [(x["license"], round(x["dice"], 9)) for x in r["licenses"]]
        assert found == [(n, round(d, 9)) for n, d in plain_search(r["text"], templates, 0.7)], r["text"]
        hits += len(found)
    assert hits > 50
