"""Whitening of vectors by their principal components, without ever forming the covariance matrix.

Chebyshev-filtered subspace iteration: a block of directions is multiplied by a
polynomial of the covariance V that stays small on the unwanted part of the
spectrum and grows fast above it. The polynomial is built by its three-term
recurrence, each step being one distributed pass that sums X'(XQ) over all
centred rows. The block is then made orthonormal (QR), the eigenvectors within it
are solved for (Rayleigh-Ritz), and the whole is repeated until every wanted
pair satisfies Vu = eu to near machine precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.storage import keep

DEGREE = 10
OVERSAMPLING = 3
CYCLES = 60
RESIDUAL = 2e-13


@dataclass(frozen=True)
class Whitening:
    """Sums of the fitted vectors and their leading eigenpairs (``directions`` has one column each)."""

    n: int
    sums: np.ndarray
    trace: float
    values: np.ndarray
    directions: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact in whole numbers; division by n is the only rounding of x minus the mean."""
        if len(x) and float(np.abs(x).max()) * self.n * 2 >= 2.0**63:
            raise OverflowError("n times a component exceeds 64 bits")
        return self.n * x - self.sums

    def project(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n) @ self.directions / np.sqrt(self.values)


def _pack(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pydict({"v": [_matrix(batch.column("v"), width).astype("<i8").tobytes()]})


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _total(blocks: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part`` over all packed blocks; entries are added up by Spark, and only one array's worth comes back."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for block in batch.column("v"):
                total = total + part(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, width))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "value": total.ravel()})
    rows = blocks.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows)])


def _eigenpairs(times: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenpairs of the matrix that ``times`` multiplies by."""
    size = min(width, OVERSAMPLING * wanted)
    block = np.linalg.qr(np.random.default_rng(17).normal(size=(width, size)))[0]
    for _ in range(CYCLES):
        image = times(block)
        values, turn = np.linalg.eigh(block.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        off = np.linalg.norm(image[:, :wanted] - block[:, :wanted] * values[:wanted], axis=0).max()
        if off <= RESIDUAL * max(values[0], 1e-300) or values[0] <= 0:
            return values[:wanted], block[:, :wanted]
        # the unwanted spectrum lies between 0 and the block's smallest value
        half = max(values[-1], 1e-9 * values[0]) / 2
        first = half / (half - values[0])
        scale, before = first, block
        block = (image - half * block) * (scale / half)
        for _ in range(DEGREE - 1):
            new = 1 / (2 / first - scale)
            block, before = (times(block) - half * block) * (2 * new / half) - before * (scale * new), block
            scale = new
        block = np.linalg.qr(block)[0]
    raise ArithmeticError(f"no {wanted} components certified in {CYCLES} cycles")


def learn_whitening(vectors: DataFrame, components: int = 16) -> Whitening | None:
    """Principal components of the distinct vectors in ``v``, an array of whole numbers.

    Equal vectors count once. Missing and empty ones are left out, and so are
    those of another length than the commonest (the longest one, if tied).
    Directions without variance are no components, so there may be fewer than
    asked for. Without vectors the result is None.
    """
    known = vectors.where("size(v) > 0").select("v")
    widths = known.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if widths is None:
        return None
    width = widths.width
    distinct = known.where(F.size("v") == width).distinct()
    blocks = keep(distinct.mapInArrow(lambda it: _pack(it, width), "v binary"), "vector-blocks")
    sums = _total(blocks, width, lambda x: np.append(x.sum(0), len(x)), "long")
    fit = Whitening(int(sums[-1]), sums[:-1].astype(np.int64), 0.0, np.ones(0), np.zeros((width, 0)), 0.0)

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = fit.centred(x) / fit.n
            return x.T @ (x @ block)
        return _total(blocks, width, part).reshape(block.shape) / fit.n

    trace = float(_total(blocks, width, lambda x: np.array([((fit.centred(x) / fit.n)**2).sum()]))[0] / fit.n)
    values, directions = _eigenpairs(times, width, min(components, width)) if trace > 0 else (np.ones(0), np.zeros((width, 0)))
    real = values > 1e-12 * trace
    fit = Whitening(fit.n, fit.sums, trace, values[real], directions[:, real], 0.0)
    k = int(real.sum())
    if not k:
        return fit
    spread = _total(blocks, width, lambda x: np.vstack([(p := fit.project(x)).T @ p, p.sum(0)])).reshape(k + 1, k) / fit.n
    error = float(np.abs(spread[:k] - np.outer(spread[k], spread[k]) - np.eye(k)).max())
    return Whitening(fit.n, fit.sums, trace, fit.values, fit.directions, error)


def whitened(vector: Column | str, fit: Whitening) -> Column:
    """Struct of ``deviation`` and ``whitened`` for an array of whole numbers.

    ``whitened`` has a number for each component: the vector minus the mean,
    projected and divided by the component's standard deviation. ``deviation`` is the exact sum of the
    squares of n * x - sums; one beyond 64 bits is an error. Vectors that
    can't be compared with the fitted ones (missing, or of another length) give NULL.
    """
    width = len(fit.sums)

    def run(column: pa.Array) -> pa.Array:
        fits = np.asarray(pa.compute.fill_null(pa.compute.equal(pa.compute.list_value_length(column), width), False))
        x = _matrix(column.filter(pa.array(fits)), width)
        off = fit.centred(x)
        if len(x) and (off.astype(float)**2).sum(1).max() >= 2.0**63:
            raise OverflowError("a deviation exceeds 64 bits")
        at = np.where(fits, np.cumsum(fits) - 1, 0)
        found = pa.StructArray.from_arrays([pa.array((off**2).sum(1)), pa.array(list(fit.project(x)), pa.list_(pa.float64()))],
                                           ["deviation", "whitened"])
        return found.take(pa.array(at, mask=~fits))
    return F.arrow_udf(run, "deviation long, whitened array<double>")(vector)
