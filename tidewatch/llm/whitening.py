"""Whiten vectors along their main directions.

The directions are the leading eigenvectors of the covariance, found by
Chebyshev-filtered subspace iteration.  The covariance matrix is never formed:
each step multiplies the centred table with a thin block of vectors and back,
one pass in which every task adds up its own rows.  A Chebyshev polynomial of
the covariance, built from such steps, damps all directions in the unwanted
part of the spectrum.  QR and a Rayleigh-Ritz step then give the current
eigenvectors, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.llm.store import discard, materialize
from tidewatch.llm.vectors import lists, matrix, scaled_vectors

ROWS = 8192
# Growth of the leading direction in one filter; more would drown the others in rounding errors.
MAX_GROWTH, MAX_DEGREE = 1e6, 12


@dataclass(frozen=True)
class Whitening:
    """The fitted directions: ``vectors`` has one column each, by falling ``values``.

    ``count`` and ``sums`` describe the distinct vectors they were fitted on.
    ``residual`` is the largest error of an eigenvector, relative to the largest eigenvalue.
    """

    count: int
    sums: list[int]
    trace: float
    values: np.ndarray
    vectors: np.ndarray
    identity_error: float
    residual: float
    passes: int


def covariance_times(distinct: DataFrame, mean: np.ndarray, count: int, block: np.ndarray) -> np.ndarray:
    """The covariance times ``block``, in one pass over the rows, centred before they are multiplied."""
    size, width = block.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width))
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                x = matrix(batch.column("x").slice(start, ROWS)) - mean
                total += x.T @ (x @ block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), lists(total)], ["row", "sums"])

    sums = distinct.select("x").mapInArrow(run, "row long, sums array<double>").groupBy("row").agg(
        F.array(*[F.sum(F.col("sums")[at]) for at in range(width)]).alias("sums"))
    out = np.zeros((size, width))
    for row, values in sums.collect():
        out[row] = values
    return out / count


def fit_whitening(distinct: DataFrame, components: int = 4, block: int = 32, tolerance: float = 1e-13,
                  max_passes: int = 400) -> Whitening:
    """Fit on the column ``x`` of a written table of distinct vectors.

    ``block`` directions are followed together; more of them take fewer passes.
    Stops when every residual is below ``tolerance`` of the largest eigenvalue,
    or when rounding keeps residuals from falling any further.
    Directions without any variance are left out.
    """
    size = len((distinct.select("x").first() or [[]])[0])
    totals = distinct.agg(
        F.count(F.lit(1)), F.sum(F.aggregate("x", F.lit(0).cast("decimal(38,0)"), lambda s, x: (
            s + x.cast("decimal(18,0)") * x.cast("decimal(18,0)")).cast("decimal(38,0)"))),
        *[F.sum(F.col("x")[at]) for at in range(size)]).first()
    count, squares, sums = totals[0], int(totals[1] or 0), list(totals[2:])
    trace = (count * squares - sum(s * s for s in sums)) / count ** 2 if count else 0.0
    if not trace:
        return Whitening(count, sums, 0.0, np.empty(0), np.empty((size, 0)), 0.0, 0.0, 0)
    mean, passes = np.array(sums) / count, 0

    def times(vectors: np.ndarray) -> np.ndarray:
        nonlocal passes
        passes += 1
        return covariance_times(distinct, mean, count, vectors)

    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(block, size))))[0]
    best = np.inf
    while True:
        image = times(basis)
        values, turn = np.linalg.eigh((basis.T @ image + image.T @ basis) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        wanted = int((values[:components] > 1e-12 * values[0]).sum())
        residual = float(np.linalg.norm(image - basis * values, axis=0)[:wanted].max() / values[0])
        if residual <= tolerance or passes >= max_passes or (residual < 1e-11 and residual > best / 2):
            break
        best = min(best, residual)
        basis = np.linalg.qr(chebyshev_filter(times, basis, image, values))[0]
    top, values = basis[:, :wanted], values[:wanted]
    spread = top.T @ image[:, :wanted] / np.sqrt(np.outer(values, values))
    return Whitening(count, sums, trace, values, top, float(np.abs(spread - np.eye(wanted)).max()), residual, passes)


def chebyshev_filter(times, basis: np.ndarray, image: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Damp everything below the smallest value that the block has found; ``image`` is ``times(basis)``.

    On that interval, mapped to [-1, 1], Chebyshev polynomials stay within 1;
    above it they grow faster than any other polynomial of their degree.
    """
    half = max(values[-1], 1e-9 * values[0]) / 2
    above = max(values[0] / half - 1, 1.0)
    growth = np.log(above + np.sqrt(above * above - 1)) if above > 1 else 0.0
    degree = int(np.clip(np.log(MAX_GROWTH) / growth if growth else MAX_DEGREE, 1, MAX_DEGREE))
    before, now = basis, image / half - basis
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) / half - now) - before
    return now


def deviations(x: np.ndarray, count: int, sums: list[int]) -> list[int | None]:
    """Exact sums of ``(count * x - sums) ** 2`` over each row; null beyond 64 bits."""
    if count * int(np.abs(x).max(initial=0)) + max(map(abs, sums), default=0) < (1 << 31) / max(1, len(sums)) ** 0.5:
        return ((count * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = ((count * x.astype(object) - np.array(sums, object)) ** 2).sum(axis=1)
    return [int(value) if value < 1 << 63 else None for value in exact]


def whiten_vectors(rows: DataFrame, vector: str = "embedding", keep: tuple[str, ...] = ("vec_id",),
                   components: int = 4, block: int = 32) -> tuple[DataFrame, Whitening]:
    """Every vector's coordinates along the main directions, each scaled to variance 1, and the fit.

    Components count as whole numbers: times 256, rounded down.  The fit counts
    each distinct vector once, however often it is repeated; the result has a
    row for every row.  Its columns are ``keep``, ``deviation`` (see
    ``deviations``) and ``whitened`` (an array, by falling variance).  Rows whose
    vector is null, empty, not finite or of another length than most are left
    out.  Without any variance ``whitened`` is empty.  Columns in ``keep`` that
    are named like a new one are replaced.
    """
    table = scaled_vectors(rows, vector, list(keep))
    distinct = materialize(table.select("x").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct, components, block)
    discard(distinct)
    mean, directions = np.array(fit.sums) / max(fit.count, 1), fit.vectors / np.sqrt(fit.values)
    count, sums = fit.count, fit.sums

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                x = matrix(batch.column("x"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(deviations(x, count, sums), pa.int64()),
                     lists((x - mean) @ directions)], ["row", *new])

    new = ["deviation", "whitened"]
    schema = T.StructType([table.schema["row"], T.StructField("deviation", T.LongType()),
                           T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return table.mapInArrow(run, schema).select(
        *[F.col("row")[name].alias(name) for name in keep if name not in new], *new), fit
