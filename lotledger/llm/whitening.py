"""Whitening vectors: leading principal components, each scaled to unit variance.

The components are found by Chebyshev-filtered subspace iteration. Every step
multiplies the covariance with a thin matrix in one pass over the table, as a sum
of Xt(XQ) over centred rows, so that neither the covariance nor the rows are
ever gathered. A polynomial of several such steps damps the part of the
spectrum below the subspace. QR and a Rayleigh-Ritz step follow, until the
residuals certify the components.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.llm.storage import stored
from lotledger.llm.vectors import matrix

log = logging.getLogger(__name__)

#: Directions carried besides those wanted, and multiplications in one filter.
SPARE, DEGREE = 24, 10
#: Residual, as a share of the largest eigenvalue, that ends the search at once, and the most that is accepted.
GOOD, LEAST_GOOD = 1e-14, 1e-10
#: Filters after which the search gives up.
ROUNDS = 100
#: Eigenvalues below this share of the largest count as 0.
NO_VARIANCE = 1e-12


def _total(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], shape: tuple[int, ...], kind: type = np.float64) -> np.ndarray:
    """The sum of ``part`` over all rows: one matrix per task, added up by Spark place by place."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, kind)
        for batch in batches:
            total += part(matrix(batch.column(0), width))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    name = "bigint" if kind is np.int64 else "double"
    sums = rows.select("weights").mapInArrow(run, f"place bigint, value {name}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(int(np.prod(shape)), kind)
    out[sums.column("place").to_numpy()] = sums.column("value").to_numpy()
    return out.reshape(shape)


def leading_components(times: Callable[[np.ndarray], np.ndarray], width: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues and unit eigenvectors (as columns) of a symmetric matrix without negative eigenvalues.

    ``times`` multiplies the matrix with a thin one.
    """
    size = min(width, k + SPARE)
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(width, size)))[0]
    before = np.inf
    for _ in range(ROUNDS):
        image = times(basis)
        values, turn = np.linalg.eigh(basis.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        top = max(values[0], np.finfo(float).tiny)
        residual = np.linalg.norm(image[:, :k] - basis[:, :k] * values[:k], axis=0).max() / top
        log.info("largest residual %.1e", residual)
        if residual <= GOOD or (residual <= LEAST_GOOD and residual > before / 2):
            return values[:k], basis[:, :k]
        before = residual
        basis = np.linalg.qr(_filtered(times, basis, image, max(values[-1], 1e-3 * top), top))[0]
    raise ArithmeticError(f"No components certified: residual {residual:.1e} after {ROUNDS} filters.")


def _filtered(times: Callable[[np.ndarray], np.ndarray], basis: np.ndarray, image: np.ndarray, bound: float, top: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix applied to ``basis``: small on eigenvalues from 0 to ``bound``, 1 at ``top``."""
    half = bound / 2
    first = scale = half / max(top - half, half)
    last, now = basis, (image - half * basis) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        last, now = now, (times(now) - half * now) * (2 * following / half) - scale * following * last
        scale = following
    return now


def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Projects centred vectors on their ``k`` leading principal components, scaled to unit variance.

    ``vectors`` has ``id`` and ``weights`` (array of long). Returns a row per vector
    and component: ``id``, ``component`` (from 1, by falling variance), ``n`` (vectors),
    ``deviation`` (squared distance from the mean times n squared, exact; null beyond
    a long), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity,
    by its worst entry).

    Rows with a null vector are left out. Repeated rows, ids and null ids count as
    often as they occur, other columns are ignored, and a shorter vector is 0 beyond
    its end. Components without variance are left out, so that a table whose
    vectors are all equal gives no row, like an empty one.
    """
    rows = stored(vectors.filter("weights is not null").select("id", "weights"), "vectors")
    n, width = rows.agg(F.count("*"), F.max(F.size("weights"))).first()
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if not n or not width:
        return rows.sparkSession.createDataFrame([], schema)
    sums = _total(rows, width, lambda x: x.sum(axis=0), (width,), np.int64)
    mean = sums / n

    def spread(x: np.ndarray) -> np.ndarray:
        return np.array([((x - mean) ** 2).sum()])

    def times(q: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ q)

        return _total(rows, width, part, q.shape) / n

    trace = _total(rows, width, spread, (1,))[0] / n
    values, directions = leading_components(times, width, min(k, width))
    real = values > NO_VARIANCE * max(trace, 1e-300)
    values, scaled = values[real], directions[:, real] / np.sqrt(values[real])
    count = len(values)
    if not count:
        return rows.sparkSession.createDataFrame([], schema)

    def moments(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ scaled
        return np.vstack((w.T @ w, w.sum(axis=0)))

    *second, first = _total(rows, width, moments, (count + 1, count)) / n
    error = float(np.abs(np.array(second) - np.outer(first, first) - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column(1), width)
            far = n * x - sums
            held = (far.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            m = len(x)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.repeat(np.arange(m), count))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), m)),
                pa.array(np.full(m * count, n)), pa.array(np.repeat((far**2).sum(axis=1), count), mask=np.repeat(~held, count)),
                pa.array(((x - mean) @ scaled).ravel()), pa.array(np.tile(values / trace, m)), pa.array(np.full(m * count, error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
