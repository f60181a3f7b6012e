"""Whitening of vectors: uncorrelated components of variance one, the strongest first.

The scatter of all vectors about their mean is kept as its eigenvalues and eigenvectors, never as a matrix that is
decomposed at the end:

1. A task turns every batch of vectors into as many rows as there are dimensions, with the same scatter, and adds
   them to its spectrum one by one. Each is a rank-one update: the new eigenvalues solve the secular equation between
   the old ones, and directions that the row does not touch are left out (deflation).
2. Spectra are combined in the same way, a few at a time: the axes of one are added to the other as rows, and then the
   difference of the two means.
3. One more pass over the vectors measures their covariances along the axes found. Solving that small problem
   (Rayleigh-Ritz) brings the components to double precision whatever the updates had lost.

Vectors of whole numbers are summed and centred exactly, so a large offset common to all costs no precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

#: Most components returned, and how many partial results are combined at once.
COMPONENTS, AT_ONCE = 32, 16
#: Components with less than this share of the largest variance are constant but for rounding.
CONSTANT = 1e-10


def _secular_roots(poles: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues of ``diag(poles) + weight weightᵀ``, and each pole's distance to each of them.

    ``poles`` ascend and differ, no weight is zero. Every root lies between its pole and the next; it is sought from the
    nearer of the two, so that its distance to both is exact. Steps fit a pole on each side and are halved if they fail.
    """
    square = (weight**2)[:, None]
    k = len(poles)
    width = np.append(np.diff(poles), square.sum())
    right = 1 + (square / (poles[:, None] - (poles + width / 2))).sum(axis=0) < 0
    moved = right & (np.arange(k) < k - 1)
    shifted = poles[:, None] - np.where(moved, np.append(poles[1:], 0), poles)
    before, after = np.where(moved, -width, 0.0), np.where(moved, 0.0, width)  # the two poles, seen from the origin
    low, high = np.where(right, before + width / 2, before), np.where(right, after, after - width / 2)
    below = np.tri(k, dtype=bool).T
    x = (low + high) / 2
    for _ in range(80):
        gap = shifted - x
        terms = square / gap
        value = 1 + terms.sum(axis=0)
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        slopes = terms / gap
        under, over = np.where(below, slopes, 0).sum(axis=0), np.where(below, 0, slopes).sum(axis=0)
        a, b = before - x, after - x
        c = value - a * under - b * over
        p, q = (a + b) * value - a * b * (under + over), a * b * value
        with np.errstate(all="ignore"):
            root = np.sqrt(np.maximum(p * p - 4 * q * c, 0))
            step = np.where(p <= 0, (p - root) / (2 * c), 2 * q / (p + root))
        new = x + step
        new = np.where((new > low) & (new < high), new, (low + high) / 2)
        exact = np.abs(value) <= 4 * np.finfo(float).eps * (1 + np.abs(terms).sum(axis=0))
        x = np.where(exact, x, new)
        if exact.all():
            break
    return poles + np.where(moved, width, 0.0) + x, shifted - x


def raised(values: np.ndarray, axes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors (columns) of ``axes diag(values) axesᵀ + row rowᵀ``."""
    weight = row @ axes
    tiny = 8 * np.finfo(float).eps * max(values[-1], weight @ weight)
    touched = np.abs(weight) * np.linalg.norm(weight) > tiny
    at = np.flatnonzero(touched)
    for k in np.flatnonzero(np.diff(values[at]) <= tiny):  # of equal eigenvalues one direction takes the whole row
        i, j = at[k], at[k + 1]
        both = np.hypot(weight[i], weight[j])
        turn = np.array([[weight[j], weight[i]], [-weight[i], weight[j]]]) / both
        axes[:, [i, j]] = axes[:, [i, j]] @ turn
        weight[j], touched[i] = both, False
    if not touched.any():
        return values, axes
    poles = values[touched]
    roots, gap = _secular_roots(poles, weight[touched])
    # the weights for which these roots are exact give orthogonal vectors
    apart = poles - poles[:, None]
    others = np.where(np.tri(len(poles), k=-1, dtype=bool), apart, np.column_stack([apart[:, 1:], np.ones(len(poles))]))
    exact = np.sqrt(np.prod(np.abs(gap / others), axis=1)) * np.sign(weight[touched])
    vectors = exact[:, None] / gap
    values, axes = values.copy(), axes.copy()
    values[touched], axes[:, touched] = roots, axes[:, touched] @ (vectors / np.linalg.norm(vectors, axis=0))
    order = np.argsort(values, kind="stable")
    return values[order], axes[:, order]


@dataclass
class Spectrum:
    """``n`` vectors with their ``sums`` per dimension and the eigenvalues and axes of their scatter about the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    def plus(self, n: int, sums: np.ndarray, rows: np.ndarray) -> Spectrum:
        """With ``n`` more vectors, whose scatter about their own mean is ``rowsᵀ rows``."""
        if self.n:
            shift = (sums / n - self.sums / self.n) * (self.n * n / (self.n + n)) ** 0.5
            rows = np.vstack([rows, shift])
        values, axes = self.values, self.axes
        for row in rows:
            values, axes = raised(values, axes.copy(), row)
        return Spectrum(self.n + n, self.sums + sums, values, axes)

    def rows(self) -> np.ndarray:
        return np.sqrt(np.maximum(self.values, 0))[:, None] * self.axes.T


def empty_spectrum(size: int, kind: type = np.int64) -> Spectrum:
    return Spectrum(0, np.zeros(size, kind), np.zeros(size), np.eye(size))


def centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean ``sums / n``; whole numbers are subtracted before they are divided."""
    return (n * x - sums) / n


def spectrum_with(spectrum: Spectrum, x: np.ndarray) -> Spectrum:
    """``spectrum`` with the vectors ``x`` added."""
    sums = x.sum(axis=0)
    return spectrum.plus(len(x), sums, np.linalg.qr(centred(x, len(x), sums), mode="r"))


@dataclass
class Whitening:
    """A fitted whitening of vectors of one length: ``components`` are unit columns, ``variances`` theirs, ``total`` the
    variance over all dimensions. ``error`` is the largest entry by which the whitened vectors' covariances differ from
    the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    error: float = 0.0

    def scaled(self) -> np.ndarray:
        return self.components / np.sqrt(self.variances)


def _matrices(column: pa.ListArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, row numbers and matrix of the vectors of each length in ``column`` that are neither null nor empty."""
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    for k in np.unique(size[size > 0]):
        at = np.flatnonzero(size == k)
        part = column if len(at) == len(column) else column.take(pa.array(at))
        yield int(k), at, part.flatten().to_numpy(zero_copy_only=False).reshape(len(at), k)


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    """One column ``vector`` of the vectors that can be fitted, as whole numbers or doubles."""
    whole = vectors.schema[vector].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    column = F.col(vector).cast("array<long>" if whole else "array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    return vectors.where(sound).select(column.alias("vector"))


def _gathered(parts: DataFrame, combined: Callable[[list[dict]], dict]) -> dict[int, dict]:
    """One result per ``size``: tasks combine a few partial results at a time until one is left of each."""
    names = parts.columns

    def step(key: tuple, rows: pa.Table) -> pa.Table:
        found = combined(rows.select(names[2:]).to_pylist()) | {"size": key[0].as_py(), "part": key[1].as_py()}
        return pa.Table.from_pylist([found], rows.select(names).schema)

    parts = stored(parts)
    while parts.where("part > 0").limit(1).count():
        group = F.floor(F.col("part") / AT_ONCE).cast("long").alias("part")
        parts = stored(parts.select("size", group, *names[2:]).groupBy("size", "part").applyInArrow(step, parts.schema))
    return {row["size"]: row.asDict() for row in parts.collect()}


def _spectra(vectors: DataFrame) -> dict[int, Spectrum]:
    """The spectrum of all ``vectors`` of each length."""
    kind = vectors.schema["vector"].dataType.simpleString()
    number = np.int64 if kind == "array<bigint>" else np.float64

    def fields(s: Spectrum) -> dict:
        return {"n": s.n, "sums": s.sums.tolist(), "values": s.values.tolist(), "axes": s.axes.ravel().tolist()}

    def read(row: dict) -> Spectrum:
        values = np.array(row["values"], float)
        return Spectrum(row["n"], np.array(row["sums"], number), values, np.array(row["axes"], float).reshape(len(values), -1))

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Spectrum] = {}
        for batch in batches:
            for size, _, x in _matrices(batch.column("vector")):
                found[size] = spectrum_with(found.get(size) or empty_spectrum(size, number), x)
        part = TaskContext.get().partitionId()
        for size, spectrum in found.items():
            yield pa.RecordBatch.from_pylist([{"size": size, "part": part} | fields(spectrum)])

    def combined(rows: list[dict]) -> dict:
        first, *others = map(read, rows)
        for other in others:
            first = first.plus(other.n, other.sums, other.rows())
        return fields(first)

    parts = vectors.mapInArrow(partial, f"size long, part long, n long, sums {kind}, values array<double>, axes array<double>")
    return {size: read(row) for size, row in _gathered(parts, combined).items()}


def _products(vectors: DataFrame, along: dict[int, tuple[int, np.ndarray, np.ndarray]]) -> dict[int, np.ndarray]:
    """For each length the covariances of the centred vectors along the columns of a matrix; ``along`` holds the number
    and sums of the vectors and that matrix."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, _, x in _matrices(batch.column("vector")):
                n, sums, columns = along[size]
                turned = centred(x, n, sums) @ columns
                found[size] = found.get(size, 0) + turned.T @ turned
        part = TaskContext.get().partitionId()
        for size, total in found.items():
            yield pa.RecordBatch.from_pylist([{"size": size, "part": part, "total": total.ravel().tolist()}])

    def combined(rows: list[dict]) -> dict:
        return {"total": np.sum([row["total"] for row in rows], axis=0).tolist()}

    parts = vectors.mapInArrow(partial, "size long, part long, total array<double>")
    found = _gathered(parts, combined)
    return {k: np.array(row["total"]).reshape(along[k][2].shape[1], -1) / along[k][0] for k, row in found.items()}


def fit_whitening(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> dict[int, Whitening]:
    """The whitening of the column ``vector``, one for each length that its vectors have.

    All vectors count, repeated ones as often as they occur, except those that are null or empty or hold a null or
    non-finite entry. Directions in which the vectors do not vary have no component, so equal vectors have none at all,
    and a table without vectors gives an empty result. The driver receives a square matrix per length.
    """
    usable = _usable(vectors, vector)
    spectra = _spectra(usable)
    measured = _products(usable, {k: (s.n, s.sums, s.axes) for k, s in spectra.items()})
    fitted = {}
    for k, s in spectra.items():
        variances, turn = np.linalg.eigh(measured[k])
        order = np.flatnonzero(variances > CONSTANT * variances[-1])[::-1][:components]
        fitted[k] = Whitening(s.n, s.sums, (s.axes @ turn)[:, order], variances[order], float(np.trace(measured[k])))
    varied = {k: w for k, w in fitted.items() if len(w.variances)}
    if varied:
        whitened = _products(usable.where(F.size("vector").isin(list(varied))), {k: (w.n, w.sums, w.scaled()) for k, w in varied.items()})
        for k, found in whitened.items():
            fitted[k] = replace(fitted[k], error=float(np.abs(found - np.eye(len(found))).max()))
    return fitted


def whiten(vectors: DataFrame, fitted: dict[int, Whitening], vector: str = "embedding", into: str = "whitened") -> DataFrame:
    """``vectors`` with their whitened components in the new column ``into``, an array of doubles.

    It is null for vectors that cannot be fitted or have a length that ``fitted`` lacks, and empty for those of a length
    whose vectors are all equal.
    """

    @F.arrow_udf("array<double>")
    def turned(column: pa.Array) -> pa.Array:
        found: list[np.ndarray | None] = [None] * len(column)
        for size, at, x in _matrices(column):
            if size in fitted:
                w = fitted[size]
                for i, row in zip(at, centred(x, w.n, w.sums) @ w.scaled()):
                    found[i] = row
        return pa.array(found, pa.list_(pa.float64()))

    whole = vectors.schema[vector].dataType.elementType.typeName() in ("byte", "short", "integer", "long")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.withColumn(into, F.when(sound, turned(F.when(sound, F.col(vector)).cast("array<long>" if whole else "array<double>"))))
