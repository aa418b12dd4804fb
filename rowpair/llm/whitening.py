"""Whitening of embeddings: their leading principal components at unit variance.

1. Every task keeps the eigendecomposition of its own vectors' covariance and
   updates it as vectors arrive (spectra.py).
2. Few spectra at a time are merged by the same updates until one is left. What is
   merged has the size of a covariance matrix, whatever the number of vectors.
3. Rounding of many updates adds up, so all vectors are then projected on the
   eigenvectors found. The covariance of the projections is almost diagonal, and its
   own eigenvectors (Rayleigh-Ritz) correct the basis to double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowpair.llm.spectra import EPS, Spectrum
from rowpair.llm.storage import checkpointed

SCALE, OFFSET = 1024, 100_000  # an entry c counts as the integer floor(SCALE * c) + OFFSET
_LARGEST = 2.0**31  # entries beyond this, after scaling, count as this
_MERGED = 16  # spectra merged in one task
_SPECTRUM = "part long, n long, sums array<long>, eigenvalues array<double>, eigenvectors array<double>"
_RESULT = "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


def integers(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of integers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.clip(np.floor(SCALE * flat), -_LARGEST, _LARGEST).astype(np.int64).reshape(len(vectors), -1) + OFFSET


def _usable(vectors: DataFrame, vector: str) -> tuple[DataFrame, int]:
    """The rows whose vector has the commonest length and finite entries only, and that length."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = vectors.where((F.size(vector) > 0) & F.forall(vector, finite))
    common = rows.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    return rows.where(F.size(vector) == width), width


def _to_row(part: int, s: Spectrum) -> pa.RecordBatch:
    values = [part, s.n, s.sums, s.values, s.vectors.ravel()]
    return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], names=["part", "n", "sums", "eigenvalues", "eigenvectors"])


def _merged(rows: pa.Table) -> pa.Table:
    """Several spectra as one, in the order of their parts."""
    total, part = None, 0
    for row in rows.sort_by("part").to_pylist():
        vectors = np.array(row["eigenvectors"]).reshape(len(row["sums"]), -1)
        own = Spectrum(row["n"], np.array(row["sums"], np.int64), np.array(row["eigenvalues"]), vectors)
        if total is None:
            total, part = own, row["part"]
        else:
            total.merge(own)
    return pa.Table.from_batches([_to_row(part // _MERGED, total)])


def fit_spectrum(rows: DataFrame, vector: str, width: int) -> Spectrum:
    """The spectrum of all vectors, each of `width` entries."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(width)
        for batch in batches:
            own.add_rows(integers(batch.column(0)))
        if own.n:
            yield _to_row(TaskContext.get().partitionId(), own)

    spectra = checkpointed(rows.select(vector).mapInArrow(fit, _SPECTRUM))
    while spectra.count() > 1:
        spectra = checkpointed(spectra.groupBy(F.floor(F.col("part") / _MERGED)).applyInArrow(_merged, _SPECTRUM))
    row = spectra.first()
    return Spectrum(row.n, np.array(row.sums, np.int64), np.array(row.eigenvalues), np.array(row.eigenvectors).reshape(width, width))


@dataclass
class Whitening:
    """What turns integer vectors into components: subtract the mean, then multiply."""

    n: int
    sums: np.ndarray
    projection: np.ndarray  # one column for each component
    explained: np.ndarray  # each component's share of all variance

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less their mean, whose whole part is subtracted exactly."""
        return (rows - self.sums // self.n) - (self.sums % self.n) / self.n

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.projection


def _covariance(rows: DataFrame, vector: str, n: int, width: int, project: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The covariance of all projected vectors, whose mean is zero; each task sends one matrix."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            projected = project(integers(batch.column(0)))
            total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width, dtype=np.int32)), pa.array(total.ravel())], names=["cell", "value"])

    cells = rows.select(vector).mapInArrow(add, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    found = cells.toPandas().sort_values("cell")
    return found["value"].to_numpy().reshape(width, width) / n


def fit_whitening(rows: DataFrame, vector: str, width: int, components: int) -> Whitening:
    """Fit on all vectors. Components without variance cannot be whitened and are left out."""
    spectrum = fit_spectrum(rows, vector, width)
    basis, _ = np.linalg.qr(spectrum.vectors)
    rough = Whitening(spectrum.n, spectrum.sums, basis, np.ones(width))
    values, mixed = np.linalg.eigh(_covariance(rows, vector, spectrum.n, width, rough.whitened))
    order = np.argsort(-values)[:components]
    order = order[values[order] > width * EPS * values.sum()]
    return Whitening(spectrum.n, spectrum.sums, basis @ mixed[:, order] / np.sqrt(values[order]), values[order] / values.sum())


def _square_sums(rows: np.ndarray) -> list[Decimal | None]:
    """The exact sum of squares of each row of integers, null beyond 38 digits."""
    if len(rows) and (rows.astype(float) ** 2).sum(1).max() < 2.0**62:
        return [Decimal(s) for s in (rows * rows).sum(1).tolist()]
    sums = (sum(v * v for v in row) for row in rows.tolist())
    return [Decimal(s) if s < 10**38 else None for s in sums]


def whiten(vectors: DataFrame, vector: str = "embedding", components: int = 8, keep: tuple[str, ...] = ("vec_id",)) -> DataFrame:
    """One row for each vector and each of its leading components, numbered from 1 by falling variance.

    An entry c counts as the integer x = floor(1024 * c) + 100000, so that sums are exact. Vectors
    that are null, empty, hold null or non-finite entries or have another length than
    most take no part. All others are fitted on, and the covariance divides by their number.

    Returns the columns named in `keep` and
    component int, n long (the number of vectors), deviation decimal (the sum over entries of
    (n * x - their sum)^2, exact), whitened double (the component at unit variance), explained double (the
    component's share of all variance) and identity_error double (how far
    the whitened vectors' covariance is from the identity at most, as measured on
    all of them). Components without variance are left out, so equal
    vectors give no rows. Repeated rows count and return as often as they occur.
    """
    schema = StructType([*(vectors.schema[k] for k in keep), *StructType.fromDDL(_RESULT)])
    rows, width = _usable(vectors.select(*keep, F.col(vector).alias("__vector")), "__vector")
    fitted = fit_whitening(rows, "__vector", width, components) if width else None
    count = len(fitted.explained) if fitted else 0
    if not count:
        return vectors.sparkSession.createDataFrame([], schema)
    error = float(np.abs(_covariance(rows, "__vector", fitted.n, count, fitted.whitened) - np.eye(count)).max())

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            whole = integers(batch.column(batch.num_columns - 1))
            each = pa.array(np.repeat(np.arange(len(whole)), count))
            deviation = pa.array(_square_sums(fitted.n * whole - fitted.sums), pa.decimal128(38, 0))
            new = [
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(whole))), pa.array(np.full(len(each), fitted.n)), deviation.take(each),
                pa.array(fitted.whitened(whole).ravel()), pa.array(np.tile(fitted.explained, len(whole))), pa.array(np.full(len(each), error)),
            ]
            yield pa.RecordBatch.from_arrays([*(c.take(each) for c in batch.columns[:-1]), *new], names=schema.names)

    return rows.mapInArrow(transform, schema)
