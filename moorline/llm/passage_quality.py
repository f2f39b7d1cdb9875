"""Text quality by attention over passages.

Only whole texts are labelled, but what spoils one may fill a part of it. A
text is cut into passages and each is described by numbers: shares of letters,
capitals, symbols and spaces, word lengths, and how often words repeat. A small
network encodes every passage, and a gated attention, learned from the
labels of texts alone, decides how much each counts. The weighted sum of the
encoded passages is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of a passage.
PASSAGE = 60
FEATURES = 14
HIDDEN = 16

_KIND = np.zeros(256, dtype=np.int64)
for _bytes, _kind in ((b"abcdefghijklmnopqrstuvwxyz", 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2),
                      (b"0123456789", 3), (b".,;:?!'\"()-", 4), (b"#*$%&|<>@=+/\\^~_{}[]`", 5)):
    _KIND[list(_bytes)] = _kind
_KIND[128:] = 6


def describe(text: str | None) -> np.ndarray:
    """A row of numbers for each passage; one row of zeros for a text without words."""
    words = (text or "").encode("utf-8", "replace").split()
    rows = []
    for at in range(0, len(words), PASSAGE):
        part = words[at:at + PASSAGE]
        joined = b"".join(part)
        kinds = np.bincount(_KIND[np.frombuffer(joined, dtype=np.uint8)], minlength=7) / len(joined)
        n = len(part)
        distinct = len(set(part))
        twins = sum(a == b for a, b in zip(part, part[1:]))
        bare = sum(not w.isalnum() and len(w) == 1 and w < b"\x80" for w in part)
        rows.append([*kinds[1:], len(joined) / n / 10, distinct / n, twins / n, bare / n,
                     max(map(len, part)) / 50, min(n, PASSAGE) / PASSAGE,
                     sum(w[-1:] in b".!?" for w in part) / n, 1.0])
    return np.array(rows or [[0.0] * FEATURES], dtype=np.float32)


@dataclass
class QualityModel:
    """The network's weights and the scaling of its inputs."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of texts whose passages are ``rows``, each text beginning at one of ``starts``."""
        w = self.weights
        x = np.clip((rows - self.mean) / self.scale, -6, 6)
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        tanh, gate = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-h @ w["gate"]))
        energy = np.clip(tanh * gate @ w["attend"], -15, 15)
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        share = np.exp(energy)
        share = share / np.add.reduceat(share, starts)[owner]
        pooled = np.add.reduceat(h * share[:, None], starts, axis=0)
        z = pooled @ w["score"] + w["score_bias"]
        return {"x": x, "h": h, "tanh": tanh, "gate": gate, "share": share, "owner": owner,
                "pooled": pooled, "p": 1 / (1 + np.exp(-np.clip(z, -30, 30)))}

    def score(self, texts: list[str | None]) -> np.ndarray:
        passages = [describe(t) for t in texts]
        if not passages:
            return np.zeros(0)
        starts = np.cumsum([0] + [len(p) for p in passages[:-1]])
        return self.forward(np.concatenate(passages), starts)["p"].astype(float)


def _slopes(model: QualityModel, rows: np.ndarray, starts: np.ndarray, y: np.ndarray) -> dict:
    """Gradients of the mean cross-entropy over a batch of texts."""
    w, f = model.weights, model.forward(rows, starts)
    miss = (f["p"] - y) / len(y)
    owner, share, h = f["owner"], f["share"], f["h"]
    to_pooled = miss[:, None] * w["score"]
    to_share = (h * to_pooled[owner]).sum(axis=1)
    to_energy = share * (to_share - np.add.reduceat(share * to_share, starts)[owner])
    gated = f["tanh"] * f["gate"]
    to_tanh = to_energy[:, None] * w["attend"] * f["gate"] * (1 - f["tanh"] ** 2)
    to_gate = to_energy[:, None] * w["attend"] * gated * (1 - f["gate"])
    to_h = share[:, None] * to_pooled[owner] + to_tanh @ w["tanh"].T + to_gate @ w["gate"].T
    to_h = to_h * (1 - h ** 2)
    return {"score": f["pooled"].T @ miss, "score_bias": miss.sum(keepdims=True),
            "attend": gated.T @ to_energy, "tanh": h.T @ to_tanh, "gate": h.T @ to_gate,
            "encode": f["x"].T @ to_h, "encode_bias": to_h.sum(axis=0)}


def fit(texts: list[str | None], good: list[int], rounds: int = 40, batch: int = 64,
        rate: float = 0.01, seed: int = 7) -> QualityModel:
    """Train on labelled texts held in memory, by Adam over shuffled batches."""
    passages = [describe(t) for t in texts] or [describe(None)]
    rows = np.concatenate(passages)
    random = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, HIDDEN), "encode_bias": (HIDDEN,), "tanh": (HIDDEN, HIDDEN),
              "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,), "score_bias": (1,)}
    weights = {k: random.normal(0, 0.3, s) * (not k.endswith("bias")) for k, s in shapes.items()}
    model = QualityModel(rows.mean(axis=0), rows.std(axis=0) + 0.01, weights)
    first = {k: np.zeros(s) for k, s in shapes.items()}
    second = {k: np.zeros(s) for k, s in shapes.items()}
    y, step = np.array(good, dtype=float), 0
    for turn in range(rounds if len(texts) else 0):
        order = random.permutation(len(texts))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            starts = np.cumsum([0] + [len(passages[i]) for i in chosen[:-1]])
            found = _slopes(model, np.concatenate([passages[i] for i in chosen]), starts, y[chosen])
            step += 1
            for k, g in found.items():
                g = g + 1e-4 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                weights[k] -= rate * (1 - turn / rounds) * (first[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``quality_score`` from 0 to 1, higher for better texts.

    NULL, empty and blank texts are one empty passage and get its score. Only
    the text matters, so repeated rows get equal scores.
    """
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            found = texts.tolist()
            yield pd.Series(np.concatenate([np.zeros(0)] + [
                model.score(found[at:at + 500]) for at in range(0, len(found), 500)]))

    return docs.withColumn("quality_score", score(F.col(text_col)))
