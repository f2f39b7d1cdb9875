"""Span finding, quality measures and licence notices against plain Python.

All personal data and credentials below are made up for these tests.
"""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from frames import data_dir
from moorline.llm import credentials, licenses, pii, quality_rules
from moorline.llm.common import read_table
from moorline.llm.spans import spell_spans

TEXTS = [
    None, "", "   \n\t", "no match here",
    "call 1.2.3.4.5.6.7.8 a@b.c_d@e.f aé+1 (234) 567-8901 x 4111 1111 1111 1111",
    "41111111111111111111 1.2.3.444 999.1.1.1 001.2.3.4 a@b a@b@c.de", "é 😀 a@b.cc " * 3,
    "secret:token=abcdefghij password: token : abcdefghijk TOKEN='short' api-key=12345678",
    "AKIAAKIA12345678 AKIASHORT " + "0f" * 16 + " " + "0f" * 15 + "g",
    "Password = \"made-up/value=1\" passwd==abcdefgh",
]


def digits(s):
    return [int(c) for c in s if c.isdigit()]


def luhn(s):
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
               for i, d in enumerate(reversed(digits(s)))) % 10 == 0


PERSONAL = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
     lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m[0])) <= 19 and luhn(m[0])),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m[0])) <= 15),
]
SECRET = [
    ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 8),
    ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16),
    ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32),
]


def expected(text, kinds):
    found = sorted((m.start(), i, m.end(), kind) for i, (kind, pattern, fits) in enumerate(kinds)
                   for m in re.finditer(pattern, text or "") if fits(m))
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in found)


@pytest.fixture(scope="module")
def docs(spark):
    own = spark.createDataFrame([(-i - 1, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    return read_table(spark, data_dir("sf0.01"), "documents").select("doc_id", "text").union(own)


def test_fixed_personal_data_matches_plain_search(docs):
    found = pii.find_personal_data(docs, pii.estimate([])).select(
        "text", spell_spans(F.col("pii_fixed")).alias("spans")).collect()
    assert [r["spans"] for r in found] == [expected(r["text"], PERSONAL) for r in found]


def test_fixed_secrets_match_plain_search(docs):
    found = credentials.find_secrets(docs).select(
        "text", spell_spans(F.col("secrets_fixed")).alias("spans")).collect()
    assert [r["spans"] for r in found] == [expected(r["text"], SECRET) for r in found]


def test_context_decides_on_proposed_spans(spark):
    docs = spark.createDataFrame([
        (1, "please call 415-555-2671 today"), (2, "invoice 115-155-2671 was paid"),
        (3, "write to bob [at] example [dot] com")], "doc_id long, text string")
    rows = pii.find_personal_data(docs, pii.train(docs)).select("doc_id", "pii").collect()
    kinds = {r["doc_id"]: [s["kind"] for s in r["pii"]] for r in rows}
    assert kinds == {1: ["local_phone"], 2: [], 3: ["spelled_email"]}


def test_labeler_that_disagrees_loses_reliability():
    base = dict.fromkeys(pii.FEATURES, 0)
    agree = [base | {"format": v, "word_list": v, "context": v, "n": 50} for v in (1, -1)]
    against = [base | {"format": v, "word_list": v, "context": -v, "n": 40} for v in (1, -1)]
    found = pii.estimate(agree + against).reliability
    assert found["context"] < found["format"]


def test_weak_parts_need_a_complement_nearby(spark):
    far = " filler" * 100
    docs = spark.createDataFrame([
        (1, "user=alice key=abcdefgh1"), (2, "user=alice" + far + " key=abcdefgh1"),
        (3, "key=abcdefgh1"), (4, "user=alice https://db.example/x"),
        (5, "https://db.example/x pass=abcdefgh1"),
    ], "doc_id long, text string")
    rows = credentials.find_secrets(docs).select("doc_id", "secrets").collect()
    kinds = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in rows}
    assert kinds == {1: ["user", "key"], 2: [], 3: [], 4: [], 5: ["endpoint", "key"]}


def test_names_of_weak_parts_may_have_a_prefix(spark):
    docs = spark.createDataFrame([
        (1, "db_user=admin\ndb_pass=s3cretpw9"), (2, "DB_USER=admin\nDB_PWD: s3cretpw9"),
        (3, "client_login=admin private_key=abcdefgh1"), (4, "superuser=admin monkey=abcdefgh1"),
    ], "doc_id long, text string")
    rows = credentials.find_secrets(docs).select("doc_id", "secrets").collect()
    kinds = {r["doc_id"]: [s["kind"] for s in r["secrets"]] for r in rows}
    assert kinds == {1: ["user", "key"], 2: ["user", "key"], 3: ["user", "key"], 4: []}


def test_masking_merges_overlapping_spans(spark):
    text = "é token=\"" + "0f" * 20 + "\" end"
    found = credentials.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    masked = found.select(credentials.mask_spans(F.col("text"), F.col("secrets"), "[X]")).first()[0]
    assert masked == 'é [X]" end'


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    seen, again = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, again, len(covered)


def test_quality_measures_match_plain_counts(docs, spark):
    more = spark.createDataFrame([(-50, "a " * 9), (-51, "a b c d e f g h " * 2 + "i"),
                                  (-52, "x\n\nx\nx \n x")], "doc_id long, text string")
    rows = quality_rules.apply_rules(docs.union(more)).collect()
    for r in rows:
        found = tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                     "n_repeat_words"))
        assert found == plain_measures(r["text"]), r["doc_id"]
        n, repeated = found[0], found[4]
        assert r["base_failed"] == (n < 20 or 100 * repeated > 30 * n)
        assert not (r["kept"] and r["base_failed"])


def test_notices_are_found_despite_changes(spark):
    docs = spark.createDataFrame([
        (1, "Some text.\nlicensed under the APACHE license version 2.0\nmore"),
        (2, "Licensed to drive under the influence of music"), (3, None),
        (4, "This work is licensed under the GNU General Public License, version 3."),
        (5, "word " * 5000 + "\nReleased under the MIT License."),
    ], "doc_id long, text string")
    rows = licenses.find_licenses(docs).collect()
    names = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in rows}
    assert names == {1: ["Apache-2.0"], 2: [], 3: [], 4: ["GPL-3.0"], 5: ["MIT"]}


def test_notices_are_found_inside_lines_and_as_whole_licences(spark):
    mit, bsd3, bsd2 = (licenses.PASSAGES[n][1] for n in ("MIT", "BSD-3-Clause", "BSD-2-Clause"))
    lesser, general = licenses.PASSAGES["LGPL-3.0"][3], licenses.PASSAGES["GPL-2.0"][3]
    cases = [
        ("Copyright 2020 Foo Corp. Released under the MIT License. See LICENSE.", ["MIT"]),
        ("code\n// SPDX-License-Identifier: GPL-2.0-or-later\ncode", ["GPL-2.0"]),
        ("/* SPDX-License-Identifier: MIT */ int x;", ["MIT"]), ("MIT License\n\nCopyright", ["MIT"]),
        ("intro\n" + mit.replace(", ", ",\n * ") + "\nmore text", ["MIT"]),
        ("x " * 900 + bsd3, ["BSD-3-Clause"]), (bsd2 + " y" * 900, ["BSD-2-Clause"]),
        (lesser, ["LGPL-3.0"]), ("a b c " + general.replace(" the ", "\n# the "), ["GPL-2.0"]),
        ("Unlike others, the MIT License is short, and a driving license is not.", []),
        ("Text and pictures are licensed under CC BY-SA 4.0 unless noted.", ["CC-BY-SA-4.0"]),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "doc_id long, text string")
    found = {r["doc_id"]: [x["license"] for x in r["licenses"]]
             for r in licenses.find_licenses(docs).collect()}
    assert found == {i: names for i, (_, names) in enumerate(cases)}
