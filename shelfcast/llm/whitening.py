"""Whitening of embeddings by an incremental eigendecomposition.

Whitened vectors have uncorrelated entries of variance one along the
directions in which the embeddings vary most.

Every task keeps the mean of its vectors and the spectrum (eigenvalues and
eigenvectors) of their scatter. A new vector changes the scatter by one centred
rank-one term, and the new spectrum follows from the old one: its eigenvalues
are the roots of a secular equation, one between each two old ones. Eigenpairs
that the term leaves as they are take no part (deflation). The tasks' spectra
are combined in the same way, one eigenpair after the other, so no task ever
holds more than one vector and two spectra, and nothing but spectra travels. A
last pass over the vectors (Rayleigh-Ritz) turns the combined basis into the
eigenvectors of the whole covariance, to double precision.

A rank-one change costs the cube of the vectors' length, so this suits
embeddings of up to a few hundred entries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.sources.tables import materialize

HALVINGS = 24  # of the interval that holds an eigenvalue; the last pass over the vectors removes what error is left
GROUPS = 64  # tasks that combine the partial results of all tasks before the last one does
OUTPUT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def update_spectrum(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues (ascending) and eigenvectors (columns) after adding ``change * change'`` to a matrix with the given ones."""
    z = vectors.T @ change
    size = np.sqrt(z @ z)
    if size == 0:
        return values, vectors
    small = 1e-12 * (values[-1] + size * size)
    values, vectors = values.copy(), vectors.copy()
    # Deflation: of equal eigenvalues, all but the last are turned away from the change.
    kept = np.flatnonzero(np.abs(z) * size > small)
    if len(kept) and (values[kept[1:]] - values[kept[:-1]] <= small).any():
        moved, kept = kept, []
        for j, after in zip(moved, [*moved[1:], None]):
            if after is None or values[after] - values[j] > small:
                kept.append(j)
                continue
            r = np.hypot(z[j], z[after])
            c, s = z[after] / r, z[j] / r
            vectors[:, [j, after]] = vectors[:, [j, after]] @ np.array([[c, s], [-s, c]])
            z[j], z[after] = 0.0, r
    if not len(kept):
        return values, vectors
    d, w = values[kept], z[kept]
    # The secular equation 1 + sum(w^2 / (d - x)) = 0 has one root above each d, below the next.
    gap = np.diff(np.append(d, d[-1] + w @ w))
    w2 = w * w
    middle = 1 + (w2 / (d - (d + gap / 2)[:, None])).sum(1)
    nearer = np.arange(len(d)) + (middle < 0)  # count from the nearer end, to lose no digits
    nearer[-1] = len(d) - 1
    offset = d - d[nearer][:, None]
    low = np.where(nearer > np.arange(len(d)), -gap / 2, 0.0)
    high = np.where(nearer > np.arange(len(d)), 0.0, gap / 2)
    high[-1] = gap[-1]
    for _ in range(HALVINGS):
        x = (low + high) / 2
        above = (1 / (offset - x[:, None])) @ w2 > -1
        low, high = np.where(above, low, x), np.where(above, x, high)
    x = (low + high) / 2
    apart = offset - x[:, None]  # row: new eigenvalue, column: old one
    # The change for which these roots are exact; its eigenvectors are orthogonal however close the roots are.
    others = d - d[:, None]
    np.fill_diagonal(others, 1.0)
    ratio = -apart / others.T
    exact = np.sqrt(np.abs(np.prod(ratio, axis=0))) * np.where(w < 0, -1.0, 1.0)
    turn = exact / apart
    turn /= np.sqrt((turn * turn).sum(1))[:, None]
    vectors[:, kept] = vectors[:, kept] @ turn.T
    values[kept] = d[nearer] + x
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


@dataclass
class Spectrum:
    """Number and exact sums of some integer vectors, and the eigendecomposition of their centred scatter."""

    size: int
    n: int = 0
    sums: np.ndarray = field(default=None)
    values: np.ndarray = field(default=None)
    vectors: np.ndarray = field(default=None)

    def __post_init__(self):
        if self.sums is None:
            self.sums, self.values, self.vectors = np.zeros(self.size, np.int64), np.zeros(self.size), np.eye(self.size)

    def _shift(self, n: int, sums: np.ndarray) -> None:
        """Takes in ``n`` vectors by their mean alone."""
        if self.n:
            change = (sums / n - self.sums / self.n) * np.sqrt(self.n * n / (self.n + n))
            self.values, self.vectors = update_spectrum(self.values, self.vectors, change)
        self.n += n
        self.sums = self.sums + sums

    def add(self, vector: np.ndarray) -> None:
        self._shift(1, vector)

    def combine(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = update_spectrum(self.values, self.vectors, vector * np.sqrt(value))
        self._shift(other.n, other.sums)


def _matrix(column: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _reduce(parts: DataFrame, merge: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> dict:
    """Merges the partial results in ``parts`` in two steps and returns the last one; empty for no parts."""
    merged = parts.repartition(GROUPS).mapInArrow(merge, parts.schema).repartition(1).mapInArrow(merge, parts.schema)
    rows = merged.toArrow().to_pylist()
    return rows[0] if rows else {}


def _sum_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        if batch.num_rows:
            part = _matrix(batch.column(0)).sum(0)
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.float64()))], ["total"])


def _second_moments(fit: DataFrame, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The mean of ``p * p'`` over all vectors of ``fit``, p being the centred vector in the given basis."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((basis.shape[1],) * 2), 0
        for batch in batches:
            if batch.num_rows:
                p = (_matrix(batch.column(0)) - mean) @ basis
                total, n = total + p.T @ p, n + len(p)
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([[float(n), *total.ravel().tolist()]], pa.list_(pa.float64()))], ["total"])

    n, *total = _reduce(fit.mapInArrow(project, "total array<double>"), _sum_rows)["total"]
    return np.array(total).reshape(basis.shape[1], -1) / n


def fit_spectrum(fit: DataFrame, size: int) -> Spectrum:
    """The spectrum of all vectors in ``fit``, a table with one column of ``size`` whole numbers a row."""
    fields = ["n", "sums", "spectrum", "basis"]

    def pack(s: Spectrum) -> Iterator[pa.RecordBatch]:
        if s.n:
            lists = [pa.array([s.sums.tolist()], pa.list_(pa.int64()))]
            lists += [pa.array([x.ravel().tolist()], pa.list_(pa.float64())) for x in (s.values, s.vectors)]
            yield pa.RecordBatch.from_arrays([pa.array([s.n], pa.int64()), *lists], fields)

    def unpack(n: int, sums: list, values: list, vectors: list) -> Spectrum:
        return Spectrum(size, n, np.array(sums, np.int64), np.array(values), np.array(vectors).reshape(size, size))

    def absorb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum(size)
        for batch in batches:
            for vector in _matrix(batch.column(0)) if batch.num_rows else ():
                own.add(vector)
        yield from pack(own)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            for row in batch.to_pylist():
                other = unpack(*map(row.get, fields))
                if own is None:
                    own = other
                else:
                    own.combine(other)
        yield from pack(own) if own else ()

    parts = fit.mapInArrow(absorb, "n long, sums array<long>, spectrum array<double>, basis array<double>")
    row = _reduce(parts, merge)
    return unpack(*map(row.get, fields)) if row else Spectrum(size)


def grid_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, x) with each entry as the whole number of 1/``scale`` steps below it.

    Rows without a vector, with an empty one, or with null or non-finite entries are left out.
    """
    entries = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    return usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(entries, lambda c: F.floor(c * scale)).alias("x"))


def whiten(embeddings: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Each vector's whitened coordinates along the ``components`` strongest directions.

    ``embeddings`` has ``vec_id`` and ``embedding`` (an array of numbers).
    Entries are first put on a grid of 1/``scale`` (see :func:`grid_vectors`,
    which also says which rows are left out), so sums and copies are exact. The
    covariance is over the distinct vectors, each counted once. Returns a row
    per row and component, numbered from 1 by falling variance:

    - ``n``: distinct vectors, and ``deviation``: the sum of (n * x - sum of x)^2 over
      the entries; null where it doesn't fit a long
    - ``whitened``: the coordinate, and ``explained``: the component's share of the variance
    - ``identity_error``: the largest difference between the whitened vectors' covariance and
      the identity, the same in all rows

    Directions without variance can't be whitened and are left out, so a table
    with one distinct vector gives no rows, and neither does an empty one.
    Vectors of another length than most (the longer of equals) are left out.
    """
    spark = embeddings.sparkSession
    vectors = grid_vectors(embeddings, scale)
    lengths = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], OUTPUT)
    vectors = vectors.where(F.size("x") == lengths["size"])
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    fit = materialize(spark, vectors.select("x").distinct().repartition(tasks), "whitening_fit")

    spectrum = fit_spectrum(fit, lengths["size"])
    n, sums = spectrum.n, spectrum.sums
    mean = sums / n
    basis = np.linalg.qr(spectrum.vectors)[0]
    variances, turn = np.linalg.eigh(_second_moments(fit, mean, basis))
    total = float(variances.sum())
    strongest = [k for k in np.argsort(-variances, kind="stable")[:components] if variances[k] > 1e-13 * total]
    if not strongest:
        return spark.createDataFrame([], OUTPUT)
    projection = basis @ turn[:, strongest] / np.sqrt(variances[strongest])
    explained = variances[strongest] / total
    error = float(np.abs(_second_moments(fit, mean, projection) - np.eye(len(strongest))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(strongest)
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(1))
                rows = len(x)
                whole = {
                    "vec_id": np.repeat(batch.column(0).to_numpy(zero_copy_only=False), count),
                    "component": np.tile(np.arange(1, count + 1, dtype=np.int32), rows),
                    "n": np.full(rows * count, n),
                }
                real = {
                    "whitened": ((x - mean) @ projection).ravel(),
                    "explained": np.tile(explained, rows),
                    "identity_error": np.full(rows * count, error),
                }
                deviation = pa.array(_deviations(x, n, sums), pa.int64()).take(pa.array(np.repeat(np.arange(rows), count)))
                columns = {**whole, "deviation": deviation, **real}
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in OUTPUT_NAMES})

    return vectors.mapInArrow(project, OUTPUT)


OUTPUT_NAMES = [column.split()[0] for column in OUTPUT.split(", ")]


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None]:
    """The sum of (n * x - sums)^2 of each row, exactly; None beyond 64 bits."""
    largest = n * int(np.abs(x).max()) + int(np.abs(sums).max())
    if largest * largest * x.shape[1] < 1 << 63:
        return ((n * x - sums) ** 2).sum(1).tolist()
    exact = ((n * x.astype(object) - sums.astype(object)) ** 2).sum(1)
    return [v if v < 1 << 63 else None for v in exact]
