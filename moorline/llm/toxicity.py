"""Toxic texts by abusive terms, misspelled ones included, and their context.

Terms are learned from labelled texts: words, or stems with any ending, that
toxic texts use far more often than others. They form a trie. A Levenshtein
automaton walks the trie while it reads a word and so finds all terms within
the allowed number of typing errors at once; its states are kept, so that
later words only look them up. A term inside quotation marks or next to words
that report speech counts less than one used as abuse.
"""

from __future__ import annotations

import math
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
# Digits and symbols that stand for letters inside a word. Hyphens, apostrophes and points
# are left out, as they join words that are spelled as usual.
MASK = "0-9*@$!#%&+€_"
# Starts at a word's first letter only and never gives letters back, so that time grows with
# the text's length even where a word has a million letters.
DISGUISED = re.compile(rf"(?<![^\W\d_])[^\W\d_]++(?:[{MASK}]++[^\W\d_]++)++")
MASKED = re.compile(f"[{MASK}]")
END = "$"
#: Shortest stem that may take any ending.
STEM = 4
#: Longest beginning of a word that is considered as a term.
LONGEST = 16
#: Words on either side of a term that make up its context, and what a quoted term counts.
CONTEXT = 6
QUOTED = 0.2

# Words that report or discuss a term instead of using it, in four languages.
REPORTING = frozenset((
    "word", "words", "term", "said", "says", "called", "quote", "quoted", "means", "slur",
    "mot", "terme", "dit", "appelé", "wort", "begriff", "sagte", "nannte", "bedeutet",
    "palabra", "término", "dijo", "llamó", "significa",
))
# Quotation marks; single ones between letters are apostrophes.
QUOTES = re.compile(r"[\"“”„«»\n]|(?<![^\W\d_])[‘’‚]|[‘’‚](?![^\W\d_])")
#: What each mark can close; one that closes nothing opens a quotation if it is in ``OPENING``.
CLOSES = {'"': '"', "”": "“„", "“": "„", "»": "«", "«": "»", "’": "‘‚", "‘": "‚"}
OPENING = frozenset("\"“„«»‘‚")

RESULT = "score double, terms array<string>"


#: The most typing errors that any term tolerates.
MOST_ERRORS = 2


def allowed_errors(term: str) -> int:
    """Typing errors that a term tolerates: none if short, at most two."""
    size = len(term.removesuffix(END))
    return 0 if size < 5 else 1 if size < 9 or not term.endswith(END) else MOST_ERRORS


def quotations(text: str) -> list[tuple[int, int]]:
    """Stretches between an opening mark and the one that closes it on the same line."""
    found: list[tuple[int, int]] = []
    open_: list[tuple[str, int]] = []
    for m in QUOTES.finditer(text):
        mark = m[0]
        if mark == "\n":
            open_.clear()
            continue
        at = next((i for i in range(len(open_) - 1, -1, -1)
                   if open_[i][0] in CLOSES.get(mark, "")), None)
        if at is not None:
            found.append((open_[at][1], m.start()))
            del open_[at:]
        elif mark in OPENING:
            # A second opening mark of one kind leaves the first without an end.
            open_ = [o for o in open_ if o[0] != mark] + [(mark, m.end())]
    return found


def disguised(text: str) -> list[tuple[int, str]]:
    """Words with digits or symbols between letters, by place, each of these spelled ``*``.

    The automaton counts each as a wrong letter, so words with more than it ever allows are
    left out.
    """
    found = ((m.start(), MASKED.sub("*", m[0])) for m in DISGUISED.finditer(text))
    return [(at, w) for at, w in found if w.count("*") <= MOST_ERRORS]


class Automaton:
    """All Levenshtein automata of a lexicon, run together over its trie.

    A state is a set of trie places, each with the errors made to get there.
    """

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.next: list[dict[str, int]] = [{}]
        self.term: list[int | None] = [None]
        self.room = [0]
        for i, t in enumerate(terms):
            at, errors = 0, allowed_errors(t)
            self.room[0] = max(self.room[0], errors)
            for c in t.removesuffix(END):
                if c not in self.next[at]:
                    self.next[at][c] = len(self.next)
                    self.next.append({})
                    self.term.append(None)
                    self.room.append(0)
                at = self.next[at][c]
                self.room[at] = max(self.room[at], errors)
            self.term[at] = i
        self.sets: list[dict[int, int]] = []
        self.number: dict[tuple, int] = {}
        self.moves: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, places: dict[int, int]) -> int:
        # Skipping a letter of the term is an error without reading one.
        open_ = list(places.items())
        while open_:
            at, errors = open_.pop()
            for to in self.next[at].values():
                if errors < self.room[to] and errors + 1 < places.get(to, 9):
                    places[to] = errors + 1
                    open_.append((to, errors + 1))
        name = tuple(sorted(places.items()))
        if name not in self.number:
            self.number[name] = len(self.sets)
            self.sets.append(places)
            self.moves.append({})
        return self.number[name]

    def _move(self, state: int, letter: str) -> int:
        found: dict[int, int] = {}

        def reach(at: int, errors: int) -> None:
            if errors <= self.room[at] and errors < found.get(at, 9):
                found[at] = errors

        for at, errors in self.sets[state].items():
            reach(at, errors + 1)
            for c, to in self.next[at].items():
                reach(to, errors + (c != letter))
        return self._state(found)

    def _best(self, state: int, stems: bool) -> tuple[int, int] | None:
        found = [(errors, self.term[at]) for at, errors in self.sets[state].items()
                 if self.term[at] is not None
                 and errors <= allowed_errors(self.terms[self.term[at]])
                 and (not stems or not self.terms[self.term[at]].endswith(END))]
        return min(found, default=None)

    def match(self, word: str) -> tuple[int, int] | None:
        """Errors and number of the term that the word is nearest to, if any is near."""
        state, best = self.start, None
        for letter in word:
            moves = self.moves[state]
            after = moves.get(letter)
            if after is None:
                after = moves[letter] = self._move(state, letter)
            state = after
            if not self.sets[state]:
                return best
            stem = self._best_stem(state)
            if stem is not None and (best is None or stem < best):
                best = stem
        whole = self._best(state, stems=False)
        return whole if best is None or (whole is not None and whole < best) else best

    def _best_stem(self, state: int) -> tuple[int, int] | None:
        moves = self.moves[state]
        if END not in moves:
            moves[END] = self._best(state, stems=True)
        return moves[END]


def learn_terms(toxic: list[set[str]], clean: list[set[str]]) -> dict[str, float]:
    """Terms with their log likelihood ratios, from the distinct words of each text.

    A term ends in ``END`` if only the whole word counts. It must be far more
    frequent in toxic texts than chance explains, given how many beginnings
    of words are tried.
    """
    def beginnings(words: set[str]) -> set[str]:
        found = {w[:n] for w in words for n in range(2, min(len(w), LONGEST) + 1)}
        return found | {w + END for w in words if len(w) <= LONGEST}

    inside = Counter(b for words in toxic for b in beginnings(words))
    # in order, so that ties are broken alike in every run
    inside = Counter({b: n for b, n in sorted(inside.items()) if n >= 3})
    outside = Counter(b for words in clean for b in beginnings(words) if b in inside)
    p, n = len(toxic), len(clean)
    bar = math.log(len(inside) + 1) + 2

    def ratio(b: str) -> float:
        return math.log((inside[b] + 0.5) / (p + 1)) - math.log((outside[b] + 0.5) / (n + 1))

    def sure(b: str) -> bool:
        a, c = inside[b], outside[b]
        share = (a + c) / (p + n)
        gain = a * math.log(a / p / share) + (c * math.log(c / n / share) if c else 0)
        return gain > bar and ratio(b) > 2

    longer: dict[str, list[str]] = {}
    for b in inside:
        longer.setdefault(b[:-1], []).append(b)
    found: dict[str, float] = {}
    open_ = [b for b in inside if len(b) == 2]
    while open_:
        b = open_.pop()
        whole = b.endswith(END)
        if not (whole or len(b) >= STEM) or not sure(b):
            open_ += longer.get(b, [])
            continue
        while not b.endswith(END):  # the longest that loses next to nothing
            after = max(longer.get(b, []), key=inside.__getitem__, default=b)
            if after == b or inside[after] < 0.9 * inside[b]:
                break
            b = after
        found[b] = ratio(b)
    return found


@dataclass
class ToxicityModel:
    """Terms, what an exact and a misspelled use of each counts, and the final weights."""

    terms: list[str] = field(default_factory=list)
    exact: list[float] = field(default_factory=list)
    near: list[float] = field(default_factory=list)
    weights: tuple[float, ...] = (-3.0, 0.0, 0.0)

    def __post_init__(self) -> None:
        self.automaton = Automaton(self.terms)
        self.known: dict[str, tuple[int, int] | None] = {}

    def hits(self, words: list[str]) -> dict[str, tuple[int, int]]:
        """The distinct words that match a term, with their errors and the term."""
        known, found = self.known, {}
        if len(known) > 300_000:
            known.clear()
        for w in words:
            if w in known:
                hit = known[w]
            else:
                hit = known[w] = self.automaton.match(w)
            if hit is not None:
                found[w] = hit
        return found

    def evidence(self, text: str | None) -> tuple[float, float, list[str]]:
        """The sum of what the terms count, the largest single count, and the terms."""
        lower = (text or "").lower()
        words = WORD.findall(lower)
        masked = disguised(lower)
        hits = self.hits(words + [w for _, w in masked])
        if not hits:
            return 0.0, 0.0, []
        best = dict.fromkeys(hits, 0.0)
        starts = [m.start() for m in WORD.finditer(lower)]
        uses = [(i, starts[i], w) for i, w in enumerate(words) if w in hits]
        uses += [(bisect_left(starts, at), at, w) for at, w in masked if w in hits]
        quoted = quotations(lower)
        unquoted = {w for _, at, w in uses if not any(a <= at < b for a, b in quoted)}
        for i, _, w in uses:
            errors, term = hits[w]
            worth = (self.near if errors else self.exact)[term]
            if worth > best[w]:
                around = words[max(0, i - CONTEXT):i + CONTEXT + 1]
                reported = not REPORTING.isdisjoint(around)
                best[w] = max(best[w], worth * (QUOTED if reported else 1.0))
        for w in hits.keys() - unquoted:
            best[w] *= QUOTED
        names = sorted({self.terms[hits[w][1]].removesuffix(END) for w in hits if best[w] > 0})
        return sum(best.values()), max(best.values()), names

    def score(self, total: float, largest: float) -> float:
        bias, by_total, by_largest = self.weights
        z = bias + by_total * min(total, 20.0) + by_largest * largest
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, bias first, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(x.shape[1])
    ridge[0, 0] = 1e-3
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def without_copies(texts: list[str | None]) -> list[int]:
    """Places of texts that are no near copies of an earlier one.

    Copies would make chance words of one text look frequent. Two texts count
    as copies if any of a few min-hashes of their word pairs agrees.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for i, t in enumerate(texts):
        words = WORD.findall((t or "").lower())
        pairs = [zlib.crc32(f"{a} {b}".encode()) for a, b in zip(words, words[1:])] or [0]
        hashes = np.array(pairs, dtype=np.uint64)
        marks = {(k, int((hashes * np.uint64(m) % np.uint64(4294967291)).min()))
                 for k, m in enumerate((1, 2654435761, 2246822519))}
        if seen.isdisjoint(marks):
            kept.append(i)
        seen |= marks
    return kept


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Learn terms and weights from labelled texts held in memory."""
    kept = without_copies(texts)
    texts, toxic = [texts[i] for i in kept], [toxic[i] for i in kept]
    words = [set(WORD.findall((t or "").lower())) for t in texts]
    bad = [w for w, y in zip(words, toxic) if y]
    good = [w for w, y in zip(words, toxic) if not y]
    if not bad or not good:
        return ToxicityModel()
    learned = learn_terms(bad, good)
    model = ToxicityModel(list(learned), list(learned.values()), [0.0] * len(learned))
    # A misspelled term counts for what labelled texts show, starting from a weak belief in it.
    near = np.tile([[1.0 / len(bad), 0.1 / len(bad)]], (len(learned), 1))
    for t, w, y in zip(texts, words, toxic):
        spelled = [*w, *(m for _, m in disguised((t or "").lower()))]
        for term in {t for errors, t in model.hits(spelled).values() if errors}:
            near[term, 0 if y else 1] += 1 / (len(bad) if y else len(good))
    model.near = [max(0.0, min(e, math.log(a / b))) for e, (a, b) in zip(model.exact, near)]
    x = np.array([model.evidence(t)[:2] for t in texts])
    x[:, 0] = np.minimum(x[:, 0], 20.0)
    model.weights = tuple(logistic(x, np.array(toxic, dtype=float)).tolist())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``: a score from 0 to 1 and the abusive terms found.

    NULL, empty and blank texts get the score of a text without such terms.
    Only the text matters, so repeated rows get equal scores.
    """
    parts = (model.terms, model.exact, model.near, model.weights)

    @F.pandas_udf(RESULT)
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = ToxicityModel(*parts)
        for texts in batches:
            found = [own.evidence(t) for t in texts]
            yield pd.DataFrame({"score": [own.score(a, b) for a, b, _ in found],
                                "terms": [names for _, _, names in found]})

    return docs.withColumn("toxicity", score(F.col(text_col)))
