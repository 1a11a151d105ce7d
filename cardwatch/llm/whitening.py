"""Whitened embeddings: principal components of unit variance.

Every task keeps the eigenvalues and eigenvectors of the scatter of its vectors and changes them by one
centred vector at a time, which takes the roots of a secular equation, not a new decomposition. Spectra are
combined in the same way, a scaled eigenvector at a time. One more pass over all vectors then corrects the
result to double precision: the covariance in the basis found (Rayleigh-Ritz).

Vectors come to a task in blocks. A block's triangular factor has as many rows as there are dimensions and the
same scatter, so that the spectrum changes so many times a block and not once a vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.session import materialize

#: Spectra that one task combines.
FAN = 32
#: Components with a smaller share of the greatest variance are rounding errors.
_LEAST_SHARE = 1e-12
_STEPS = 60


class Spectrum(NamedTuple):
    """``count`` vectors with this ``mean``; their scatter has these ``values`` and ``vectors`` (columns)."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


class Whitening(NamedTuple):
    """``sums`` are those of the ``count`` vectors by dimension, exact where these hold whole numbers.

    ``basis`` has a unit eigenvector for each component in its columns, ``variances`` the eigenvalues, which
    fall, and ``total`` is the sum over all dimensions.
    """

    count: int
    sums: list
    basis: np.ndarray
    variances: np.ndarray
    total: float


def _secular_gaps(d: np.ndarray, z2: np.ndarray) -> np.ndarray:
    """``d[j] - root[i]`` for the roots of ``1 + sum(z2 / (d - x))``; ``d`` ascends and the roots lie between.

    Each root is sought as its distance from the nearer end of its interval, which keeps small gaps exact.
    """
    width = np.append(np.diff(d), z2.sum())
    from_left = d[None, :] - d[:, None]
    upper = 1 + (z2 / (from_left - width[:, None] / 2)).sum(1) < 0
    upper[-1] = False
    origin = np.arange(len(d)) + upper
    apart = d[None, :] - d[origin][:, None]
    low, high = np.where(upper, -width / 2, 0), np.where(upper, 0, width / 2)
    high[-1] = width[-1]
    for _ in range(_STEPS):
        middle = (low + high) / 2
        beyond = 1 + (z2 / (apart - middle[:, None])).sum(1) > 0
        low, high = np.where(beyond, low, middle), np.where(beyond, middle, high)
    root = np.where(upper, low, high)  # never an end of the interval itself
    return apart - root[:, None]


def rank_one_update(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors after ``change`` times its transpose was added to the matrix.

    Eigenvectors that the change doesn't touch stay as they are. Of several that share an eigenvalue, all
    but one can be turned away from the change, and stay too.
    """
    z = change @ vectors
    scale = max(np.abs(values).max(initial=0), z @ z)
    if scale == 0:
        return values, vectors
    small = 8 * np.finfo(float).eps
    moving: list[int] = []
    vectors = vectors.copy()
    for i in np.flatnonzero(np.abs(z) > small * np.sqrt(scale)):
        if moving and (values[i] - values[j := moving[-1]]) <= small * scale:
            length = np.hypot(z[i], z[j])
            c, s = z[i] / length, z[j] / length
            vectors[:, [j, i]] = vectors[:, [j, i]] @ np.array([[c, s], [-s, c]])
            z[i], z[j] = length, 0.0
            moving.pop()
        moving.append(i)
    if not moving:
        return values, vectors
    d, zm = values[moving], z[moving]
    gaps = _secular_gaps(d, zm * zm)
    # The z for which these roots are exact: its eigenvectors are orthogonal to the last digit.
    others = d[None, :] - d[:, None] + np.eye(len(d))
    exact = np.exp((np.log(np.abs(gaps)).sum(0) - np.log(np.abs(others)).sum(0)) / 2) * np.sign(zm)
    turned = (exact / gaps).T
    turned /= np.linalg.norm(turned, axis=0)
    values = values.copy()
    values[moving] = d - np.diagonal(gaps)
    vectors[:, moving] = vectors[:, moving] @ turned
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def combined(one: Spectrum | None, count: int, mean: np.ndarray, factor: np.ndarray) -> Spectrum:
    """``one`` with ``count`` more vectors of this mean, whose scatter is that of the rows of ``factor``."""
    size = len(mean)
    one = one or Spectrum(0, mean, np.zeros(size), np.eye(size))
    total = one.count + count
    shift = (mean - one.mean) * np.sqrt(one.count / total * count)
    values, vectors = one.values, one.vectors
    for change in [*factor, shift]:
        values, vectors = rank_one_update(values, vectors, change)
    return Spectrum(total, one.mean + (mean - one.mean) * (count / total), values, vectors)


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _usable(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is there and has finite entries only."""
    entry = F.col(column)
    bad = F.exists(entry, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf")))
    return vectors.where(entry.isNotNull() & (F.size(entry) > 0) & ~F.coalesce(bad, F.lit(True)))


def _centred(x: np.ndarray, count: int, sums: list) -> np.ndarray:
    """``x`` less the mean. Whole numbers lose nothing however far they lie from 0."""
    if x.dtype.kind == "i":
        whole = np.array([s // count for s in sums])
        return (x - whole) - np.array([s % count / count for s in sums])
    return x - np.array(sums) / count


def _scatter(vectors: DataFrame, column: str, count: int, sums: list, basis: np.ndarray) -> np.ndarray:
    """Covariance of all vectors' coordinates in the columns of ``basis``."""
    size, width = basis.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            own = _centred(_rows(batch.column(0), size), count, sums) @ basis
            total += own.T @ own
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["scatter"])

    parts = vectors.select(column).mapInArrow(add, "scatter array<double>")
    entries = parts.select(F.posexplode("scatter").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    found = np.zeros(width * width)
    for at, value in entries.collect():  # an entry for each pair of dimensions
        found[at] = value
    return found.reshape(width, width) / count


def fit_whitening(vectors: DataFrame, components: int = 32, column: str = "embedding", fan: int = FAN) -> Whitening | None:
    """Fits on all rows of ``vectors`` whose ``column`` has finite entries only; ``None`` if there is none.

    The number of dimensions is the one that most rows have; others don't count. There are at most
    ``components``, and none for directions in which the vectors don't vary.
    """
    spark = vectors.sparkSession
    usable = _usable(vectors, column).select(column)
    sizes = usable.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    size, count = sizes
    usable = usable.where(F.size(column) == size)
    kind = "long" if usable.schema[column].dataType.elementType.typeName() in ("byte", "short", "integer", "long") else "double"
    usable = usable.select(F.col(column).cast(f"array<{kind}>").alias(column))

    def rows_of(one: Spectrum, sums: np.ndarray) -> pa.RecordBatch:
        columns = [[TaskContext.get().partitionId()], [one.count], [one.mean], [one.values], [one.vectors.ravel()], [sums]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["part", "count", "mean", "values", "vectors", "sums"])

    def decompose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, sums = None, 0
        for batch in batches:
            if batch.num_rows:
                x = _rows(batch.column(0), size)
                own = x.sum(0)
                factor = np.linalg.qr(_centred(x, len(x), own.tolist()), mode="r")
                one = combined(one, len(x), own / len(x), factor)
                sums = sums + own
        if one:
            yield rows_of(one, sums)

    def combine(key: tuple, table: pa.Table) -> pa.Table:
        one = None
        for r in table.sort_by("part").to_pylist():
            values, basis = np.array(r["values"]), np.array(r["vectors"]).reshape(size, size)
            one = combined(one, r["count"], np.array(r["mean"]), (basis * np.sqrt(np.maximum(values, 0))).T)
        columns = [[key[0].as_py()], [one.count], [one.mean], [one.values], [one.vectors.ravel()]]
        return pa.table(dict(zip(["part", "count", "mean", "values", "vectors"], map(pa.array, columns))))

    schema = "part long, count long, mean array<double>, values array<double>, vectors array<double>"
    spectra = materialize(spark, usable.mapInArrow(decompose, f"{schema}, sums array<{kind}>"), "spectra")
    by_dimension = spectra.select(F.posexplode("sums").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    sums = [value for _, value in sorted(by_dimension.collect())]
    parts, spectra = spectra.agg(F.max("part")).first()[0] + 1, spectra.drop("sums")
    while parts > 1:
        parts = -(-parts // fan)
        spectra = materialize(spark, spectra.groupBy(F.floor(F.col("part") / fan).alias("group")).applyInArrow(combine, schema), "spectra")
    basis = np.array(spectra.first()["vectors"]).reshape(size, size)

    values, turned = np.linalg.eigh(_scatter(usable, column, count, sums, basis))
    values, basis = values[::-1], (basis @ turned)[:, ::-1]
    kept = min(components, int((values > _LEAST_SHARE * values[0]).sum()) if values[0] > 0 else 0)
    return Whitening(count, sums, basis[:, :kept], values[:kept], float(values.sum()))


def whitened(vectors: DataFrame, model: Whitening | None, column: str = "embedding", into: str = "whitened") -> DataFrame:
    """Rows of ``vectors`` that the model can place, with their coordinates (an array) in the column ``into``.

    Rows whose vector is null, holds nulls or entries that aren't finite, or has other dimensions are left
    out. A column named ``into`` is replaced. Without a model no rows are left.
    """
    others = [c for c in vectors.columns if c != into]
    if model is None:
        return vectors.limit(0).select(*others, F.lit(None).cast("array<double>").alias(into))
    size = len(model.sums)
    whole = isinstance(model.sums[0], int)
    scaled = model.basis / np.sqrt(model.variances)
    usable = _usable(vectors, column).where(F.size(column) == size)
    given = usable.select(*others, F.col(column).cast("array<long>" if whole else "array<double>").alias(into))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _centred(_rows(batch.column(batch.num_columns - 1), size), model.count, model.sums) @ scaled
            offsets = np.arange(len(own) + 1, dtype=np.int32) * own.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(own.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], batch.schema.names)

    schema = vectors.select(*others, F.lit(None).cast("array<double>").alias(into)).schema
    return given.mapInArrow(project, schema)


def identity_error(vectors: DataFrame, model: Whitening, column: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest difference of an entry."""
    usable = _usable(vectors, column).where(F.size(column) == len(model.sums))
    kind = "long" if isinstance(model.sums[0], int) else "double"
    found = _scatter(usable.select(F.col(column).cast(f"array<{kind}>").alias(column)), column, model.count, model.sums, model.basis / np.sqrt(model.variances))
    return float(np.abs(found - np.eye(len(found))).max(initial=0))
