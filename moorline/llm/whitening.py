"""Whitening embeddings: principal components with unit variance.

The covariance matrix is never decomposed as a whole. Every task keeps the spectrum (eigenvalues and
eigenvectors) of its own rows, and the spectra are then combined, a few at a time:

* a spectrum takes in one centred row by solving the secular equation, whose roots lie between the old
  eigenvalues. Directions that the row does not touch, and equal eigenvalues, are set aside first (deflation);
* a long block of rows is first turned into a triangle with the same covariance, so that a task solves as many
  equations as there are dimensions, not rows;
* a spectrum takes in another one as rows: its eigenvectors, and the distance of the means.

At the end the covariance is measured along the directions found, over all rows, and decomposed
there (Rayleigh-Ritz). This removes the rounding errors of the many updates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moorline.sources.workspace import ensure_checkpoint_dir, scratch_location

#: Steps per unit to which entries are rounded down.
SCALE = 256
#: Spectra that one task combines.
FAN_IN = 16
#: Rows that are turned into a triangle at once.
BLOCK = 4096
#: Halvings of the interval of each root.
HALVINGS = 50

SPECTRUM = "n long, sums array<long>, values array<double>, vectors array<double>"


@dataclass
class Spectrum:
    """Eigenvalues (ascending) and eigenvectors (columns) of the scatter of ``n`` rows around their mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, dtype=np.int64), np.zeros(size), np.eye(size))

    def add_row(self, row: np.ndarray) -> None:
        """Add the scatter ``row * row'`` of a centred row."""
        self.values, self.vectors = rank_one_update(self.values, self.vectors, row)

    def merge(self, n: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Take in ``n`` rows with the given sums, whose scatter around their own mean is that of ``rows``."""
        if self.n:
            apart = sums / n - self.sums / self.n
            self.add_row(apart * np.sqrt(n * self.n / (n + self.n)))
        for row in rows:
            self.add_row(row)
        self.n += n
        self.sums = self.sums + sums


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of a symmetric matrix after adding ``row * row'``."""
    z = vectors.T @ row
    most = max(values[-1], z @ z)
    if not most:
        return values, vectors
    vectors = vectors.copy()
    # Of equal eigenvalues, turn the eigenvectors until the row touches only one.
    for same in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values) > 1e-14 * most) + 1):
        length = np.linalg.norm(z[same])
        if len(same) > 1 and length:
            mirror = z[same].copy()
            mirror[-1] += np.copysign(length, mirror[-1])
            mirror /= np.linalg.norm(mirror)
            vectors[:, same] -= 2 * np.outer(vectors[:, same] @ mirror, mirror)
            z[same[-1]] = -np.copysign(length, z[same[-1]])
            z[same[:-1]] = 0
    touched = z * z > 1e-30 * most
    if touched.any():
        old = values[touched]
        shifts = secular_roots(old, z[touched] ** 2)  # every root minus every old eigenvalue
        # The row for which these roots are exact keeps the eigenvectors orthogonal.
        gaps = old[:, None] - old[None, :]
        np.fill_diagonal(gaps, 1.0)
        exact = np.sqrt(np.abs(np.prod(shifts / gaps, axis=0))) * np.sign(z[touched])
        turn = exact[:, None] / -shifts.T
        turn /= np.linalg.norm(turn, axis=0)
        values = values.copy()
        values[touched] = old + np.diag(shifts)
        vectors[:, touched] = vectors[:, touched] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def secular_roots(old: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The roots of ``1 + sum(weights / (old - x)) = 0``, as differences: ``[i, j]`` is root i minus ``old[j]``.

    Each root lies between two neighbours of ``old``, the last above all. It is searched from the nearer one, so
    that small differences are exact.
    """
    gap = np.append(np.diff(old), weights.sum())
    middle = 1 + (weights / (old - old[:, None] - gap[:, None] / 2)).sum(axis=1)
    from_above = middle < 0
    from_above[-1] = False
    start = np.where(from_above, np.append(old[1:], old[-1]), old)
    apart = old - start[:, None]
    low = np.where(from_above, -gap / 2, 0.0)
    high = np.where(from_above, 0.0, np.where(middle < 0, gap, gap / 2))
    for _ in range(HALVINGS):
        at = (low + high) / 2
        below = 1 + (weights / (apart - at[:, None])).sum(axis=1) < 0
        low, high = np.where(below, at, low), np.where(below, high, at)
    return (low + high)[:, None] / 2 - apart


def _triangle(block: np.ndarray) -> np.ndarray:
    return np.linalg.qr(block, mode="r") if len(block) > block.shape[1] else block


def fold(rows: DataFrame, combine: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
         schema: str) -> DataFrame:
    """Combine small rows, a few in each task, until one is left."""
    left = rows.checkpoint()
    n = left.count()
    while n > 1:
        left = left.repartition(-(-n // FAN_IN)).mapInPandas(combine, schema).checkpoint()
        n = left.count()
    return left


def spectrum_of(rows: DataFrame, size: int) -> Spectrum:
    """The spectrum of all ``x`` vectors of ``size`` entries."""
    def row_of(s: Spectrum) -> pd.DataFrame:
        return pd.DataFrame({"n": [s.n], "sums": [s.sums], "values": [s.values], "vectors": [s.vectors.ravel()]})

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, triangle, mean = Spectrum.empty(size), np.zeros((0, size)), 0.0
        n, sums = 0, np.zeros(size, dtype=np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                x = np.stack(batch["x"].iloc[at:at + BLOCK].to_numpy())
                new = x.mean(axis=0)
                apart = (new - mean) * np.sqrt(len(x) * n / (len(x) + n))
                triangle = _triangle(np.concatenate([triangle, x - new, apart[None]]))
                n, sums = n + len(x), sums + x.sum(axis=0)
                mean = sums / n
        if n:
            found.merge(n, sums, triangle)
            yield row_of(found)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = None
        for batch in batches:
            for r in batch.itertuples():
                vectors = r.vectors.reshape(size, size)
                if found is None:
                    found = Spectrum(r.n, r.sums, r.values, vectors)
                else:
                    found.merge(r.n, r.sums, (vectors * np.sqrt(np.maximum(r.values, 0))).T)
        if found is not None:
            yield row_of(found)

    r = fold(rows.mapInPandas(of_task, SPECTRUM), combine, SPECTRUM).first()
    return Spectrum(r["n"], np.array(r["sums"], dtype=np.int64), np.array(r["values"]),
                    np.array(r["vectors"]).reshape(size, size))


def covariance_along(rows: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of all ``x`` vectors, measured along the columns of ``basis``."""
    width = basis.shape[1]

    def of_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                along = (np.stack(batch["x"].to_numpy()) - mean) @ basis
                total += along.T @ along
        yield pd.DataFrame({"total": [total.ravel()]})

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [t for batch in batches for t in batch["total"]]
        if found:
            yield pd.DataFrame({"total": [np.sum(found, axis=0)]})

    schema = "total array<double>"
    total = fold(rows.mapInPandas(of_task, schema), combine, schema).first()["total"]
    return np.array(total).reshape(width, width) / n


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))), F.lit(False))), F.lit(False))


WHITENED = "n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def whiten(vectors: DataFrame, components: int = 4, vector_col: str = "embedding") -> DataFrame:
    """The rows with a usable vector, with ``whitening`` added.

    Entries are multiplied by ``SCALE`` and rounded down. The components are fitted to all distinct vectors, so
    that copies have no weight. ``whitening`` holds the number of distinct vectors (``n``), the squared distance
    from their mean times ``n`` squared (``deviation``, exact; NULL beyond 64 bits), the vector along the first
    ``components`` of unit variance (``whitened``), the share of the variance that each has (``explained``) and
    the largest error of the covariance of all whitened vectors (``identity_error``).

    Left out are NULL and empty vectors, those with NULL or infinite entries or NaN, and those whose length is not
    the table's commonest (the longest of several). Components without variance are left out, so that a
    single vector or copies of one have none. An empty table gives an empty result. A column named
    ``whitening`` is replaced.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.where(usable(F.col(vector_col)) & (F.size(vector_col) > 0))
    lengths = rows.groupBy(F.size(vector_col).alias("size")).agg(F.count("*").alias("n"))
    commonest = lengths.orderBy(F.col("n").desc(), F.col("size").desc()).first()
    if commonest is None:
        return rows.withColumn("whitening", F.lit(None).cast(f"struct<{_struct(WHITENED)}>"))
    size = commonest["size"]
    rows = rows.where(F.size(vector_col) == size)
    steps = F.transform(F.col(vector_col), lambda c: F.floor(c.cast("double") * SCALE).cast("long"))

    path = scratch_location(spark, "distinct-vectors")
    rows.select(steps.alias("x")).distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    found = spectrum_of(fit, size)
    n, sums = found.n, found.sums
    mean = sums / n
    basis, _ = np.linalg.qr(found.vectors)
    values, turn = np.linalg.eigh(covariance_along(fit, n, mean, basis))
    first = [i for i in np.argsort(-values)[:components] if values[i] > 1e-12 * values.max()]
    basis = (basis @ turn)[:, first] / np.sqrt(values[first])
    explained = values[first] / values.sum()
    error = (np.abs(covariance_along(fit, n, mean, basis) - np.eye(len(first))).max() if first else 0.0)

    @F.pandas_udf(WHITENED)
    def along(x: pd.Series) -> pd.DataFrame:
        x = np.stack(x.to_numpy()) if len(x) else np.zeros((0, size), dtype=np.int64)
        most = np.abs(x).max(initial=0) * float(n) + float(np.abs(sums).max())
        exact = x if size * most * most < 2**62 else x.astype(object)
        deviation = [int(d) if d < 2**63 else None for d in ((exact * n - sums) ** 2).sum(axis=1)]
        return pd.DataFrame({
            "n": n, "deviation": pd.array(deviation, dtype="Int64"), "whitened": list((x - mean) @ basis),
            "explained": [explained] * len(x), "identity_error": error})

    return rows.withColumn("whitening", along(steps))


def _struct(schema: str) -> str:
    return ", ".join(f"{name}: {kind}" for name, kind in (f.split(" ") for f in schema.split(", ")))
