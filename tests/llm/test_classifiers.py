"""Held-out accuracy of the trained classifiers, and how they treat odd texts.

The insults below are examples for the tests.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import data_dir
from moorline.llm import jobs, passage_quality, toxicity
from moorline.llm.common import read_table

TERMS = ["idiot$", "disgusting$", "vequ"]


def test_misspelled_terms_are_matched():
    match = toxicity.Automaton(TERMS).match
    assert match("idiot") == (0, 0)
    assert match("idot") == match("idiott") == match("idlot") == (1, 0)
    assert match("disgustng") == (1, 1)
    assert match("dissgustng") == (2, 1)
    assert match("vequation") == (0, 2)
    assert match("vexuation") is None
    assert match("idt") is None
    assert match("idiotic") is None


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_agrees_with_edit_distance():
    rng = np.random.default_rng(1)
    terms = ["abcab", "aabbccabc", "cabcabcab", "bca"]
    match = toxicity.Automaton([t + "$" for t in terms]).match
    for _ in range(3000):
        word = "".join(rng.choice(list("abc"), rng.integers(1, 12)))
        near = [distance(word, t) for t in terms if distance(word, t) <= toxicity.allowed_errors(t + "$")]
        found = match(word)
        assert (found and found[0]) == (min(near) if near else None), word


def test_quoted_terms_count_less():
    model = toxicity.ToxicityModel(["idiot$"], [5.0], [2.0])
    used = model.evidence("you are an idiot and nothing else")[0]
    assert model.evidence('they wrote "idiot" on a wall')[0] < used
    assert model.evidence("the word idiot comes from greek")[0] < used
    assert model.evidence("you idlot")[0] == 2.0
    assert model.evidence(None) == model.evidence("") == (0.0, 0.0, [])


@pytest.fixture(scope="module")
def labels(spark):
    return read_table(spark, data_dir("sf0.1"), "labels")


def rates(scored, labels, label):
    rows = scored.where("held_out").join(labels, "doc_id").select(label, "predicted").toPandas()
    return rows[rows[label] == 1].predicted.mean(), rows[rows[label] == 0].predicted.mean()


def test_toxicity_on_held_out_texts(spark, labels):
    caught, wrong = rates(jobs.toxicity_scores(spark, data_dir("sf0.1")), labels, "toxic")
    assert caught > 0.8
    assert wrong < 0.01


def test_quality_on_held_out_texts(spark, labels):
    kept, wrong = rates(jobs.quality_scores(spark, data_dir("sf0.1")), labels, "quality")
    assert kept > 0.97
    assert wrong < 0.1


def test_language_on_held_out_texts(spark):
    docs = read_table(spark, data_dir("sf0.1"), "documents").select("doc_id", "lang")
    found = jobs.languages(spark, data_dir("sf0.1")).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.98


def test_attention_finds_the_spoiled_passage():
    good = "The ship left port early and met calm seas on its way north. " * 20
    junk = "### $$$ %%% @@@ &&& " * 30
    texts = [good[i:] for i in range(60)] + [good[i:] + junk for i in range(60)]
    model = passage_quality.fit(texts, [1] * 60 + [0] * 60, rounds=30)
    assert model.score([good])[0] > 0.9
    assert model.score([junk + good])[0] < 0.1


def test_gradients_match_finite_differences():
    texts = ["One passage. " * 100, "### " * 70, "Mixed ### text 12 " * 40]
    model = passage_quality.fit(texts, [1, 0, 1], rounds=1)
    passages = [passage_quality.describe(t) for t in texts]
    rows, starts = np.concatenate(passages), np.cumsum([0] + [len(p) for p in passages[:-1]])
    y = np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(rows, starts)["p"]
        return -(y * np.log(p) + (1 - y) * np.log(1 - p)).mean()

    slopes = passage_quality._slopes(model, rows, starts, y)
    for name, value in model.weights.items():
        place = (0,) * value.ndim
        value[place] += 1e-4
        up = loss()
        value[place] -= 2e-4
        down = loss()
        value[place] += 1e-4
        assert slopes[name][place] == pytest.approx((up - down) / 2e-4, abs=1e-5)


def test_learned_terms_do_not_depend_on_the_order_of_texts():
    # made-up words; their endings are equally frequent
    toxic = [{f"grumbo{end}", f"w{i}"} for i in range(40) for end in ("la", "ri", "tu")]
    clean = [{f"w{i}", f"v{i}"} for i in range(400)]
    terms = toxicity.learn_terms(toxic, clean)
    assert terms
    assert list(terms.items()) == list(toxicity.learn_terms(toxic[::-1], clean[::-1]).items())


# The abusive lines below are made up for these tests.
def evidence(text):
    return toxicity.ToxicityModel(["idiot$", "stupid$"], [4.0, 4.0], [3.0, 3.0]).evidence(text)


def test_only_terms_inside_a_pair_of_marks_are_quoted():
    for text in ("you’re an idiot and you’ll regret it", "“a” idiot “b”", "«a» idiot «b»",
                 '"a" idiot "b"', "“a\nidiot”", "“well” ‘so’ the dogs’ idiot’s"):
        assert evidence(text)[0] == 4.0, text
    for text in ("“you idiot”", "„du idiot“", "« quel idiot »", "»du idiot«", '"a" "an idiot"',
                 "‘you’re an idiot’", "“" + "so " * 60 + "idiot" + " so" * 60 + "”"):
        assert evidence(text)[0] == 4.0 * toxicity.QUOTED, text


def test_digits_and_symbols_in_a_word_count_as_misspelled_letters():
    for text in ("an id1ot", "so st*pid", "so stup!d", "$ id$ot"):
        assert evidence(text)[0] == 3.0, text
    assert evidence("“an id1ot”")[0] == 3.0 * toxicity.QUOTED
    assert evidence("a1b2c3 id42 st*p")[0] == 0.0
