"""Whitening embeddings with principal components found by contour integration (FEAST).

Whitened vectors have uncorrelated coordinates of variance one, so that no common
direction dominates their similarities.  The components are eigenvectors of the
vectors' covariance.  To find those with eigenvalues in an interval, random vectors
are projected onto them: solves of the covariance, shifted to complex points around
the interval, add up to the projector (quadrature of a contour integral).  A
Rayleigh-Ritz step then extracts the eigenvectors, and both steps repeat until these
are exact.  The inertia of the covariance shifted to the interval's ends tells how
many eigenvalues lie between them, so that none is missed.

Spark computes everything about vectors; only square matrices as wide as a vector
are handled on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.storage import checkpointed

#: Points of the quadrature on the half circle above the real axis.
QUADRATURE_POINTS = 8

#: Rounds of projection and extraction; two to four are usual.
_MOST_ROUNDS = 50

#: Eigenvalues under this share of the largest are rounding errors of zero.
_ZERO = 1e-13

#: Grid coordinates are held within these bounds, so that their sums stay exact.
_FARTHEST = 1 << 40


@dataclass(frozen=True)
class Whitening:
    """``mean`` and ``deviations`` squared are those of ``rows`` vectors; components are columns, strongest first."""

    rows: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.rows for s in self.sums])


def eigenvalues_below(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix are smaller than ``bound``.

    Eliminating rows and columns leaves the signs of eigenvalues as they are
    (Sylvester's law of inertia).  Where an entry beside the diagonal outweighs the
    diagonal, both of its rows go at once; such a pair has one negative eigenvalue.
    """
    rest, below = matrix - bound * np.eye(len(matrix)), 0
    while len(rest):
        row, column = divmod(int(np.abs(rest).argmax()), len(rest))
        largest, diagonal = abs(rest[row, column]), np.abs(rest.diagonal())
        if not largest:
            break
        pivots = [int(diagonal.argmax())] if diagonal.max() >= 0.64 * largest else [row, column]
        others = np.delete(np.arange(len(rest)), pivots)
        block, beside = rest[np.ix_(pivots, pivots)], rest[np.ix_(others, pivots)]
        below += 1 if len(pivots) == 2 else int(block[0, 0] < 0)
        rest = rest[np.ix_(others, others)] - beside @ np.linalg.solve(block, beside.T)
        rest = (rest + rest.T) / 2
    return below


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix from ``low`` to ``high``, falling, and their eigenvectors as columns.

    Eigenvalues close outside the interval are damped little, so the projected vectors have room for them too.
    """
    size, norm = len(matrix), np.abs(matrix).sum(axis=1).max()
    between = lambda low, high: eigenvalues_below(matrix, high) - eigenvalues_below(matrix, low)
    wanted = between(low, high)
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(QUADRATURE_POINTS)
    turns = np.exp(1j * np.pi / 2 * (nodes + 1))
    basis = np.random.default_rng(seed).normal(size=(size, min(size, between(low - radius / 2, high + radius / 2) + 4)))
    settled = False
    for _ in range(_MOST_ROUNDS):
        basis = sum(
            (weight / 2 * radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)).real
            for turn, weight in zip(turns, weights)
        )
        basis, _ = np.linalg.qr(basis)
        values, mixture = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ mixture
        inside = np.flatnonzero((values >= low) & (values <= high))[::-1]
        errors = np.linalg.norm(matrix @ basis[:, inside] - basis[:, inside] * values[inside], axis=0)
        if len(inside) == wanted and errors.max() <= 1e-14 * size * norm:
            if settled:  # one round more takes the last digits
                return values[inside], basis[:, inside]
            settled = True
    raise ArithmeticError(f"found {len(inside)} of {wanted} eigenvalues between {low} and {high}")


def strongest_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` of the largest eigenvalues that aren't zero, falling, and their eigenvectors as columns.

    Halving finds an interval that holds enough eigenvalues and, unless many are equal, few others.
    """
    size, top = len(covariance), np.abs(covariance).sum(axis=1).max() * (1 + 1e-9)
    above = lambda bound: size - eigenvalues_below(covariance, bound)
    low, high = top * _ZERO, top
    if top > 0 and above(low) > most:
        while high - low > 1e-6 * top:
            middle = (low + high) / 2
            count = above(middle)
            low, high = (middle, high) if count >= most else (low, middle)
            if most <= count <= most + max(2, most // 4):
                break
    found = [np.zeros((size, 0))]
    while 0 < low < top:  # intervals that double, as one strong direction may outweigh all others
        found.append(eigenpairs_between(covariance, low, 2 * low)[1])
        low *= 2
    basis, _ = np.linalg.qr(np.hstack(found))
    values, mixture = np.linalg.eigh(basis.T @ covariance @ basis)
    return values[::-1][:most], (basis @ mixture)[:, ::-1][:, :most]


def on_grid(vectors: pa.Array, steps: int, origin: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and all of their coordinates as whole steps from ``origin``, one after another.

    Null and empty vectors and those with null or non-finite entries aren't usable.
    """
    vectors = vectors.cast(pa.list_(pa.float64()))
    flat = vectors.flatten().to_numpy(zero_copy_only=False)  # nulls become NaN
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    usable = (lengths > 0) & (np.bincount(row[~np.isfinite(flat)], minlength=len(lengths)) == 0)
    return usable, np.clip(np.floor(steps * flat[usable[row]]), -_FARTHEST, _FARTHEST).astype(np.int64) + origin


def gridded(table: DataFrame, vector: str = "embedding", steps: int = 64, origin: int = 1_000_000) -> DataFrame:
    """The table with ``grid``: each vector's coordinates as whole numbers ``floor(steps * c) + origin``.

    ``grid`` holds 64-bit little-endian integers, and null where a vector is null or empty
    or has null or non-finite entries.  Equal vectors have equal grids.
    """

    @F.arrow_udf("binary")
    def snapped(vectors: pa.Array) -> pa.Array:
        usable, flat = on_grid(vectors, steps, origin)
        lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False) * usable
        offsets = np.concatenate([[0], np.cumsum(8 * lengths)]).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(usable), [pa.array(usable).buffers()[1], pa.py_buffer(offsets), pa.py_buffer(flat.astype("<i8"))])

    return table.withColumn("grid", snapped(vector))


def _rows(grids: pa.Array, width: int) -> np.ndarray:
    """Grids of ``width`` coordinates as a matrix."""
    return np.frombuffer(b"".join(grids.to_pylist()), "<i8").reshape(-1, width)


def _covariance(grids: DataFrame, centre: np.ndarray, scale: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the grids about ``centre``, after projection on the columns of ``scale`` where given."""
    width = len(centre)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = 0.0, 0
        for batch in batches:
            centred = _rows(batch["grid"], width) - centre
            centred = centred if scale is None else centred @ scale
            total, rows = total + centred.T @ centred, rows + len(centred)
        if rows:
            yield pa.RecordBatch.from_pydict({"i": pa.array(range(len(total)), pa.int32()), "products": total.tolist(), "rows": pa.array([rows] * len(total), pa.int64())})

    parts = grids.mapInArrow(multiply, "i int, products array<double>, rows long")
    summed = parts.select("i", "rows", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product"), F.sum("rows"))
    size = width if scale is None else scale.shape[1]
    out = np.zeros((size, size))
    for i, j, product, rows in summed.collect():  # as many rows as a covariance has entries
        out[i, j] = product / rows
    return (out + out.T) / 2


def distinct_grids(table: DataFrame) -> DataFrame:
    """Each grid of a ``gridded`` table once, stored.  Copies are combined before they move."""
    return checkpointed(table.where("grid is not null").select("grid").distinct())


def fit(grids: DataFrame, most: int = 16) -> Whitening | None:
    """The whitening of distinct grids by up to ``most`` components; None without grids.

    Where grids differ in length, those of the commonest length count (the longest, if several are).
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            lengths = pc.binary_length(batch["grid"])
            for width in pc.unique(lengths).to_pylist():
                rows = _rows(batch["grid"].filter(pc.equal(lengths, width)), width // 8)
                held = totals.setdefault(width // 8, [0, [0] * (width // 8)])
                held[0] += len(rows)
                held[1] = [a + b for a, b in zip(held[1], rows.sum(axis=0).tolist())]
        for width, (rows, sums) in totals.items():
            yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "rows": pa.array([rows], pa.int64()), "sums": [sums]})

    parts = grids.mapInArrow(add, "width int, rows long, sums array<long>")
    counts = parts.groupBy("width").agg(F.sum("rows").alias("rows")).orderBy(F.desc("rows"), F.desc("width")).first()
    if counts is None:
        return None
    of_width = parts.where(F.col("width") == counts["width"]).select(F.posexplode("sums").alias("i", "sum"))
    sums = [int(r["sum"]) for r in of_width.groupBy("i").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).orderBy("i").collect()]
    mean = np.array([s / counts["rows"] for s in sums])
    covariance = _covariance(_of_width(grids, counts["width"]), mean)
    variances, components = strongest_components(covariance, most)
    return Whitening(counts["rows"], sums, components, variances, float(np.trace(covariance)))


def _of_width(grids: DataFrame, width: int) -> DataFrame:
    return grids.where(F.octet_length("grid") == 8 * width)


def identity_error(whitening: Whitening, grids: DataFrame) -> float:
    """The largest entry by which the covariance of whitened grids differs from the identity."""
    if not len(whitening.variances):
        return 0.0
    scale = whitening.components / np.sqrt(whitening.variances)
    whitened = _covariance(_of_width(grids, len(whitening.sums)), whitening.mean, scale)
    return float(np.abs(whitened - np.eye(len(whitened))).max())


def whiten(whitening: Whitening, grid: Column) -> Column:
    """``whitened``, the coordinates of each grid along the components, and ``deviation``.

    ``deviation`` is the exact sum of ``(rows * x - sum)^2`` over the coordinates x, and null
    where that exceeds 64 bits.  Both are null for grids of another length than the fitted.
    """
    width, mean = len(whitening.sums), whitening.mean
    scale = whitening.components / np.sqrt(whitening.variances)

    def deviations(rows: np.ndarray) -> list[int | None]:
        far = np.abs(whitening.rows * (rows - mean)).max(initial=0)
        exact = np.int64 if width * (far + 1) ** 2 < 2**62 and whitening.rows * np.abs(rows).max(initial=0) < 2**62 else object
        squares = ((rows.astype(exact) * whitening.rows - np.array(whitening.sums, exact)) ** 2).sum(axis=1)
        return [d if d < 2**63 else None for d in squares.tolist()]

    @F.arrow_udf("whitened array<double>, deviation long")
    def projected(grids: pa.Array) -> pa.Array:
        fits = pc.fill_null(pc.equal(pc.binary_length(grids), 8 * width), False)
        rows = _rows(grids.filter(fits), width)
        at = pc.if_else(fits, pa.array(np.cumsum(fits.to_numpy(zero_copy_only=False)) - 1), None)
        whitened = pa.array(((rows - mean) @ scale).tolist(), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays([whitened.take(at), pa.array(deviations(rows), pa.int64()).take(at)], ["whitened", "deviation"])

    return projected(grid)
