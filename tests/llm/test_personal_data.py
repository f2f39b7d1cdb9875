"""Personal data beyond fixed formats. All names, numbers and addresses are made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

from moorline.llm import pii

PERSONAL = [
    ("name", "we met {} in the hall", ["Anna Schmidt", "José García", "Jürgen Groß", "Mary O’Neill"]),
    ("name", "then {} spoke", ["Dr. Müller", "Prof. Élodie Durand", "Mrs. Ivanova"]),
    ("ssn", "her ssn is {} as stated", ["123-45-6789", "212-09-4421"]),
    ("local_phone", "call {} today", ["415-555-2671", "(212) 555-0188"]),
    ("iban", "pay to iban {} soon", ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"]),
    ("spelled_email", "write to {} please", ["bob [at] example [dot] com", "eve(at)example.org"]),
]
OTHER = [
    ("order {} was sent", ["123-45-6789", "415-555-2671"]),
    ("invoice no. {} is paid", ["212-09-4421", "212-555-0188"]),
    ("turn left at {}", ["Laura Street", "Paul Bridge"]),
    ("codes such as {} fill the list", ["000-00-0000", "115-155-2671", "AB12 3456 7890 1234 5678"]),
    ("the {} were late", ["Annas Schwestern", "Monday Trains", "dr. results"]),
]


def spans_of(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pii.find_personal_data(docs, pii.train(docs), **options).select("doc_id", "pii").collect()
    return {r["doc_id"]: [(s["kind"], s["match"]) for s in r["pii"]] for r in rows}


@pytest.mark.parametrize("others", [1, 20])
def test_precision_and_recall_on_labelled_sentences(spark, others):
    cases = [(line.format(v), [(kind, v)]) for kind, line, values in PERSONAL for v in values]
    cases += [(line.format(v), []) for line, values in OTHER for v in values] * others
    random.Random(5).shuffle(cases)
    found = spans_of(spark, [text for text, _ in cases])
    wrong = {cases[i][0]: spans for i, spans in found.items() if spans != cases[i][1]}
    assert not wrong


def test_repeated_numbers_and_neighbours_are_told_apart(spark):
    text = "1.2.3.4 and 123-45-6789, " + "x" * 200 + " 212-09-4421" * 3 + " y" * 100 + " 212-09-4422 212-09-4422"
    spans = F.array_distinct(pii.proposed_spans(F.col("text"), pii.fixed_spans(F.col("text"))))
    rows = (spark.createDataFrame([(text,)], "text string")
            .select(F.explode(pii.judged_spans(F.concat(pii.fixed_spans(F.col("text")), spans))).alias("s"))
            .select("s.span.match", "s.features.nearby", "s.features.repeated").collect())
    assert [tuple(r) for r in rows] == [
        ("1.2.3.4", 1, 0), ("123-45-6789", 1, 0), *[("212-09-4421", 0, -1)] * 3, *[("212-09-4422", 0, 0)] * 2]


def test_odd_rows_and_columns_of_any_name(spark):
    docs = spark.createDataFrame([(None, None, 7), (1, "", 8), (1, "", 8)], "doc_id long, text string, judged int")
    found = pii.find_personal_data(docs, pii.train(docs))
    assert found.columns == ["doc_id", "text", "judged", "pii_fixed", "pii"]
    assert sorted((r["judged"], r["pii"]) for r in found.collect()) == [(7, []), (8, []), (8, [])]
    assert pii.find_personal_data(docs.limit(0), pii.train(docs.limit(0))).count() == 0
