"""Language identification with string kernels.

Two texts are as similar as the share of character sequences (1 to 3 letters)
that both contain, however often. A sample of texts serves as landmarks: by
Nystroem's method, similarities to them stand for the whole kernel. Kernel
ridge regression then separates each language from the rest. Because the
kernel counts shared sequences, the trained weights of all landmarks fold into
one weight for each sequence and language, and a batch of texts is scored by
one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sequences are hashed to this many columns.
COLUMNS = 1 << 15
LENGTHS = 3
#: Rows of one product, and characters of the passages into which texts are cut.
ROWS = 128
PASSAGE = 2000
LANDMARKS = 512
UNKNOWN = "und"


def presence(texts: list[str]) -> np.ndarray:
    """A row for each text with 1 for every character sequence it contains, scaled to length 1.

    Letters are lower-cased; everything else separates words.
    """
    found = np.zeros((len(texts), COLUMNS), dtype=np.float32)
    for i, t in enumerate(texts):
        codes = np.frombuffer(t.lower().encode("utf-32-le", "replace"), dtype="<u4")
        letters = ((codes >= 97) & (codes <= 122)) | (codes >= 170)
        codes = np.where(letters, codes, 32).astype(np.uint64)
        codes = np.concatenate([[32], codes, [32]]).astype(np.uint64)
        mixed = np.zeros(len(codes), dtype=np.uint64)
        for n in range(LENGTHS):
            mixed = (mixed[:len(codes) - n] * np.uint64(0x9E3779B1) + codes[n:] + np.uint64(n + 1)
                     if n else codes + np.uint64(1))
            mixed = mixed * np.uint64(0xFF51AFD7ED558CCD)
            found[i, (mixed >> np.uint64(49)).astype(np.int64)] = 1
            mixed = mixed[:-1]
    return found / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    """A weight for each character sequence and language."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The best language of each text and its score.

        The margins of a text's passages are averaged, so that in a text of
        several languages the one with the most passages wins.
        """
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not self.languages:
            return names, scores
        owners, passages = [], []
        totals = np.zeros((len(texts), len(self.languages)))
        for i, t in enumerate(texts):
            if t and any(c.isalpha() for c in t):
                count = -(-len(t) // PASSAGE)
                size = -(-len(t) // count)
                for at in range(0, len(t), size):
                    owners.append(i)
                    passages.append(t[at:at + size])
        for at in range(0, len(passages), ROWS):
            margins = presence(passages[at:at + ROWS]) @ self.weights + self.bias
            np.add.at(totals, owners[at:at + ROWS], margins)
        counts = np.bincount(owners, minlength=len(texts)) if owners else np.zeros(len(texts))
        for i in np.flatnonzero(counts):
            margins = totals[i] / counts[i]
            odds = np.exp(4 * (margins - margins.max()))
            names[i], scores[i] = self.languages[margins.argmax()], float((odds / odds.sum()).max())
        return names, scores


def pieces(text: str, size: int = 200) -> list[str]:
    """The text, and a short piece of its middle, so that short texts are learned too."""
    middle = len(text) // 2
    return [text] if len(text) <= size else [text, text[middle:middle + size // 2]]


def fit(texts: list[str], languages: list[str], ridge: float = 0.1) -> LanguageModel:
    """Train on labelled texts held in memory."""
    rows = [(p, lang) for t, lang in zip(texts, languages) if t for p in pieces(t)]
    names = sorted(set(lang for _, lang in rows))
    if not names:
        return LanguageModel([], np.zeros((COLUMNS, 0), np.float32), np.zeros(0, np.float32))
    # Landmarks are spread evenly over the languages.
    by_language = {n: [p for p, lang in rows if lang == n] for n in names}
    share = max(1, LANDMARKS // len(names))
    marks = presence([p for n in names for p in by_language[n][:share]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    kept = values > 1e-6 * values.max()
    project = vectors[:, kept] / np.sqrt(values[kept])
    wanted = np.array([[lang == n for n in names] for _, lang in rows], dtype=np.float64)
    size = kept.sum() + 1
    left, right = np.zeros((size, size)), np.zeros((size, len(names)))
    counts = wanted.sum(axis=0)
    for at in range(0, len(rows), ROWS):
        part = presence([p for p, _ in rows[at:at + ROWS]])
        x = np.column_stack([part @ marks.T @ project, np.ones(len(part))])
        y = wanted[at:at + ROWS]
        weight = (y / counts).sum(axis=1, keepdims=True) * len(rows) / len(names)
        left += x.T @ (x * weight)
        right += x.T @ (y * weight)
    solved = np.linalg.solve(left + ridge * np.eye(size), right)
    return LanguageModel(names, (marks.T @ (project @ solved[:-1])).astype(np.float32),
                         solved[-1].astype(np.float32))


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``language``: the best language's name and a score from 0 to 1.

    Texts that are NULL or have no letter are ``und`` with score 0, as are all
    texts if the model was trained on none. Equal scores go to the language
    whose name sorts first.
    """
    @F.pandas_udf("name string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = model.predict(texts.tolist())
            yield pd.DataFrame({"name": names, "score": scores})

    return docs.withColumn("language", predict(F.col(text_col)))
