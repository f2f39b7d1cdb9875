"""Words with digits or symbols between letters are found in time that grows with the text."""

import time

from moorline.llm.toxicity import disguised


def test_disguised_words_are_found():
    assert disguised("an id1ot, st*pid n0-0ne x4 4x a1b2c3d e") == [(3, "id*ot"), (10, "st*pid")]


def test_a_million_letters_in_a_row_take_no_longer_than_other_text():
    start = time.perf_counter()
    assert disguised("acgt" * 250_000 + " id1ot") == [(1_000_001, "id*ot")]
    assert time.perf_counter() - start < 5
