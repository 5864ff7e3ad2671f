"""Whitening of embeddings along their strongest principal components.

Entries are scaled and rounded down to integers first, so that counts, sums and distances are
exact whatever the order of rows. Each distinct vector counts once in the fit. Spark adds up
the covariance matrix; its eigenvectors come from contour integration (FEAST): inertia counts
locate each eigenvalue, a quadrature of complex shifted solves around it projects random
vectors onto its eigenspace, and a Rayleigh-Ritz step extracts the components. Inertia counts
then tell whether any was missed.

Vectors that are null or hold null or non-finite entries are dropped, and so are empty ones.
Vectors of another length form a table of their own. Components without variance can't be
scaled to one and are left out, so equal vectors alone, or a single one, give no rows. Repeated
rows give repeated results, an empty table an empty one. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.storage import settled

SCALE = 256
NODES = 16  # of the quadrature around an eigenvalue, half of them below the real axis
CLOSE = 1e-9  # eigenvalues that differ by less, relative to the largest, are taken together
RESULT = ("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


class Inertia:
    """Counts the eigenvalues of a symmetric matrix on either side of a number.

    The matrix becomes tridiagonal by reflections once; the signs of the pivots of a shifted
    tridiagonal matrix then give the count."""

    def __init__(self, matrix: np.ndarray):
        a = matrix.astype(np.float64)
        for i in range(len(a) - 2):
            v = a[i + 1:, i].copy()
            v[0] += np.copysign(np.linalg.norm(v), v[0])
            size = np.linalg.norm(v)
            if size:
                v /= size
                a[i + 1:, i:] -= 2 * np.outer(v, v @ a[i + 1:, i:])
                a[i:, i + 1:] -= 2 * np.outer(a[i:, i + 1:] @ v, v)
        self.diagonal, self.beside = np.diag(a).tolist(), [0.0, *(np.diag(a, 1) ** 2).tolist()]
        self.least = np.finfo(float).eps * max(1e-300, np.abs(a).max())

    def above(self, at: float) -> int:
        count, pivot = 0, 1.0
        for own, beside in zip(self.diagonal, self.beside):
            pivot = own - at - beside / pivot
            pivot = pivot or self.least
            count += pivot > 0
        return count

    def eigenvalue(self, nth: int, low: float, high: float) -> float:
        """The ``nth`` largest eigenvalue, which lies between ``low`` and ``high``."""
        while low < (middle := (low + high) / 2) < high:
            low, high = (middle, high) if self.above(middle) >= nth else (low, middle)
        return high


def projected(matrix: np.ndarray, centre: float, radius: float, count: int, tries: int = 20) -> np.ndarray:
    """The eigenvectors of the ``count`` eigenvalues within ``radius`` of ``centre``."""
    size, scale = len(matrix), np.abs(matrix).max() * len(matrix)
    basis = np.random.default_rng(size).standard_normal((size, min(size, count + 2)))
    turns = np.exp(1j * np.pi * (np.arange(NODES // 2) * 2 + 1) / NODES)
    for _ in range(tries):
        # a node and its mirror image below the axis add up to twice the real part
        parts = [turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis) for turn in turns]
        basis = np.linalg.qr(2 * radius / NODES * np.real(sum(parts)))[0]
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mix
        inside = np.abs(values - centre) < radius
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        if inside.sum() == count and errors[inside].max() <= 1e-14 * scale:
            break
    if inside.sum() != count:
        raise ArithmeticError(f"found {inside.sum()} of {count} eigenvalues near {centre}")
    return basis[:, inside]


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns) of a covariance matrix, the largest first.

    Fewer than ``most`` if the others have no variance."""
    size, inertia = len(matrix), Inertia(matrix)
    top = float(np.trace(matrix)) * (1 + 1e-12)
    if not top > 0:
        return np.empty(0), np.empty((size, 0))
    floor = -1e-9 * top
    values = [inertia.eigenvalue(1, floor, top)]
    while len(values) < size and (len(values) <= most or values[-2] - values[-1] < CLOSE * top):
        values.append(inertia.eigenvalue(len(values) + 1, floor, top))
    found, start = [], 0
    while start < min(most, len(values)):
        end = start + 1
        while end < len(values) and values[end - 1] - values[end] < CLOSE * top:
            end += 1
        if values[end - 1] <= 1e-12 * top:
            break
        gaps = [values[start - 1] - values[start] if start else top, values[end - 1] - values[end] if end < len(values) else top]
        spread = (values[start] - values[end - 1]) / 2
        found.append(projected(matrix, values[start] - spread, spread + min(gaps) / 2, end - start))
        start = end
    vectors = np.linalg.qr(np.hstack(found))[0] if found else np.empty((size, 0))
    values, mix = np.linalg.eigh(vectors.T @ matrix @ vectors)
    return values[::-1][:most], (vectors @ mix)[:, ::-1][:, :most]


def added_up(rows: DataFrame, measure, kind: str) -> np.ndarray:
    """``measure`` of blocks of vectors, an array of one shape, summed over all ``rows`` (x)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                part = measure(np.stack(batch["x"].to_list()))
                total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    sums = rows.select("x").mapInPandas(run, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("place")["value"].to_numpy()


def squared_lengths(rows: np.ndarray) -> list[Decimal]:
    """Exact squared lengths of integer rows, however large."""
    if float(np.abs(rows).max(initial=0)) ** 2 * rows.shape[1] >= 2.0 ** 62:
        rows = rows.astype(object)
    return [Decimal(int(v)) for v in (rows * rows).sum(axis=1)]


@dataclass(frozen=True)
class Whitener:
    """What is needed to whiten integer vectors of one length."""
    n: int
    sums: np.ndarray
    scales: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.vectors / self.scales


def fit_whitener(fit: DataFrame, most: int = 4) -> Whitener:
    """The strongest components of the distinct vectors ``fit`` (x). The driver gets one
    covariance matrix, whose size depends on the vectors' length alone."""
    n = fit.count()
    sums = added_up(fit, lambda x: x.sum(axis=0), "long").astype(np.int64)
    centre = sums / n

    def products(x: np.ndarray) -> np.ndarray:
        return (x - centre).T @ (x - centre)

    matrix = added_up(fit, products, "double").reshape(len(sums), -1) / n
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_components(matrix, most)
    return Whitener(n, sums, np.sqrt(values), vectors, values / max(np.trace(matrix), 1e-300))


def whitened_rows(rows: DataFrame, model: Whitener) -> DataFrame:
    """``rows`` (x, ...) with ``deviation``, the squared distance of n*x from the sum of all
    vectors, and ``whitened``, an array."""

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def whiten(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors.to_list()) if len(vectors) else np.empty((0, len(model.sums)), dtype=np.int64)
        wide = float(np.abs(x).max(initial=0)) * model.n >= 2.0 ** 62
        apart = (x.astype(object) if wide else x) * model.n - model.sums
        return pd.DataFrame({"deviation": squared_lengths(apart), "whitened": list(model(x))})

    return rows.withColumn("w", whiten("x")).select(*rows.columns, "w.*")


def identity_error(fit: DataFrame, model: Whitener) -> float:
    """How far the covariance of the whitened fit list is from the identity, at most."""
    size = len(model.scales)
    centre = added_up(fit, lambda x: model(x).sum(axis=0), "double") / model.n
    matrix = added_up(fit, lambda x: (model(x) - centre).T @ (model(x) - centre), "double") / model.n
    return float(np.abs(matrix.reshape(size, size) - np.eye(size)).max())


def whitened_vectors(table: DataFrame, components: int = 4, vec_id: str = "vec_id",
                     embedding: str = "embedding") -> DataFrame:
    """RESULT for every vector and component; components are numbered from 1."""
    whole = F.col(embedding)
    sound = (F.size(whole) > 0) & F.forall(whole, lambda c: F.coalesce(
        ~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    rows = settled(table.where(sound).select(F.col(vec_id).alias("vec_id"), F.transform(
        whole, lambda c: F.floor(c.cast("double") * SCALE).cast("long")).alias("x")), "scaled-vectors")
    distinct = settled(rows.select("x").distinct(), "distinct-vectors")
    parts = []
    for (size,) in distinct.select(F.size("x")).distinct().collect():
        fit = distinct.where(F.size("x") == size)
        model = fit_whitener(fit, components)
        if not len(model.scales):
            continue
        shares = F.array(*[F.lit(float(e)) for e in model.explained])
        parts.append(whitened_rows(rows.where(F.size("x") == size), model)
                     .select("vec_id", "deviation", F.posexplode("whitened").alias("nth", "whitened"))
                     .select("vec_id", (F.col("nth") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                             "deviation", "whitened", F.get(shares, F.col("nth")).alias("explained"),
                             F.lit(identity_error(fit, model)).alias("identity_error")))
    if not parts:
        return rows.select("vec_id").where("false").selectExpr(
            "vec_id", "0 AS component", "0L AS n", "CAST(0 AS decimal(38,0)) AS deviation", "0D AS whitened",
            "0D AS explained", "0D AS identity_error")
    return reduce(DataFrame.union, parts)
