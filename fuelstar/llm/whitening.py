"""Whitening of embeddings: coordinates without correlation, each of variance one.

The directions are the leading eigenvectors of the vectors' covariance. They are
found by the Jacobi-Davidson method, which never forms the covariance: it only
asks for its product with a few columns, and each product is one pass over the
table in which every task multiplies its own centred vectors.

A small subspace holds the best directions so far. Within it the eigenproblem is
solved exactly (Rayleigh-Ritz); what is still wrong with each direction is then
corrected by a few steps of MINRES on the space without those directions, and the
corrections widen the subspace. Directions that are exact to double precision are
locked: they leave the subspace, and all that follows stays at right angles to them.

Vectors are coded as whole numbers in steps of 1/64, so counts and sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelstar.llm.shared import keep
from fuelstar.sources.tables import read_table

STEPS_PER_UNIT, ZERO = 64, 1_000_000
# Components from here on can't be coded; they count as non-finite.
TOO_LARGE = 2.0**32
COMPONENTS = 32
# Directions that the subspace holds beside the wanted ones, which speeds up the last of these.
SPARE = 4
INNER_STEPS = 6
MOST_ROUNDS = 200
# Share of an operator's size below which a result is taken for rounding errors.
NOISE = 1e-11
# Eigenvalues closer than this share of the largest count as equal when directions are corrected.
SAME = 1e-6
# Eigenvalues below this share of the largest are rounding errors of zero.
SMALLEST_SHARE = 1e-12
# Vectors that a task works on at once.
BLOCK_ROWS = 2048
# Above this number of tasks, their sums are added up in groups before they reach the driver.
MOST_SUMS = 512

Product = Callable[[np.ndarray], np.ndarray]


def code_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """(vec_id, x) for the usable rows of ``vectors`` (vec_id, embedding), and the number of dimensions.

    ``x`` holds ``floor(64 * c) + 1000000`` of every component ``c`` as 64-bit
    integers. Rows whose vector is null or holds a null or non-finite component
    are left out; shorter vectors are filled up with zeros.
    """
    bad = F.exists("embedding", lambda c: c.isNull() | ~(F.abs(c) < TOO_LARGE))
    usable = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & ~bad)
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(first, BLOCK_ROWS)
                rows = batch.column("embedding")
                sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
                c = np.zeros((len(rows), width))
                c[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy(zero_copy_only=False)
                x = np.floor(STEPS_PER_UNIT * c).astype(np.int64) + ZERO
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array([row.tobytes() for row in x], pa.binary())], ["vec_id", "x"]
                )

    return keep(usable.mapInArrow(code, "vec_id long, x binary"), "coded"), width


def _blocks(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for first in range(0, batch.num_rows, BLOCK_ROWS):
        part = batch.column("x").slice(first, BLOCK_ROWS)
        yield np.frombuffer(b"".join(part.to_pylist()), np.int64).reshape(len(part), width)


def _summed(coded: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray | None:
    """Add up ``measure`` of all blocks of vectors; None if there are none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for x in _blocks(batch, width):
                total = measure(x) if total is None else total + measure(x)
        if total is not None:
            group = TaskContext.get().partitionId() % MOST_SUMS
            yield pa.RecordBatch.from_pydict({"group": pa.array([group], pa.int32()), "total": [total.tobytes()]})

    kind = measure(np.zeros((1, width), np.int64))

    def add(sums: pa.Table) -> np.ndarray:
        return sum(np.frombuffer(total.as_py(), kind.dtype) for total in sums.column("total"))

    sums = coded.mapInArrow(run, "group int, total binary")
    if coded.rdd.getNumPartitions() > MOST_SUMS:
        sums = sums.groupBy("group").applyInArrow(
            lambda key, table: pa.table({"group": pa.array([key[0].as_py()], pa.int32()), "total": [add(table).tobytes()]}),
            "group int, total binary",
        )
    sums = sums.toArrow()
    return add(sums).reshape(kind.shape) if len(sums) else None


def _minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Solve ``product(t) = right`` roughly, for all columns at once; the operator must be symmetric for each."""
    size = np.linalg.norm(right, axis=0)
    tiny = np.finfo(float).tiny
    v, before = right / np.maximum(size, tiny), np.zeros_like(right)
    found, w, w_before = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cosine = cosine_before = np.ones_like(size)
    sine = sine_before = beta = scale = np.zeros_like(size)
    left = size
    for _ in range(steps):
        image = product(v)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - beta * before
        after = np.linalg.norm(image, axis=0)
        scale = np.maximum(scale, np.abs(alpha) + after)
        # The rotations turn the tridiagonal matrix of the alphas and betas into a triangular one.
        first = cosine * alpha - cosine_before * sine * beta
        second = sine * alpha + cosine_before * cosine * beta
        third = sine_before * beta
        diagonal = np.hypot(first, after)
        # A direction that the operator turns into rounding errors can't be solved for.
        left = np.where(diagonal > NOISE * scale, left, 0)
        diagonal = np.maximum(diagonal, tiny)
        cosine_before, sine_before = cosine, sine
        cosine, sine = first / diagonal, after / diagonal
        w, w_before = (v - third * w_before - second * w) / diagonal, w
        found = found + np.where(left != 0, cosine * left * w, 0)
        # A column that is solved has no next direction and changes no more.
        further = after > NOISE * scale
        left = np.where(further, -sine * left, 0)
        v, before, beta = np.where(further, image / np.maximum(after, tiny), 0), v, after
    return found


def _without(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    return columns - basis @ (basis.T @ columns)


def _new_directions(columns: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``basis``."""
    columns = columns / np.maximum(np.linalg.norm(columns, axis=0), np.finfo(float).tiny)
    left, sizes, _ = np.linalg.svd(_without(columns, basis), full_matrices=False)
    room = len(basis) - basis.shape[1]
    fresh = left[:, sizes > 1e-10][:, :room]
    return np.linalg.qr(_without(fresh, basis))[0]


def leading_eigenpairs(product: Product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix known by its products.

    Every residual ends within a few units of double precision of the largest eigenvalue.
    """
    wanted = min(wanted, width)
    block = min(width, wanted + SPARE)
    locked, values = np.empty((width, 0)), np.empty(0)
    basis, image = np.empty((width, 0)), np.empty((width, 0))
    fresh = np.linalg.qr(np.random.default_rng(0).standard_normal((width, block)))[0]
    scale = 0.0
    for _ in range(MOST_ROUNDS):
        basis, image = np.hstack([basis, fresh]), np.hstack([image, product(fresh)])
        inner = basis.T @ image
        ritz, turn = np.linalg.eigh((inner + inner.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        scale = max(scale, *np.abs(ritz))
        residual = _without(image - basis * ritz, locked)
        exact = np.linalg.norm(residual, axis=0) <= 8 * np.sqrt(width) * np.finfo(float).eps * scale
        # Only the first ones in order are locked, so that no larger eigenvalue is passed over.
        n = int(np.logical_and.accumulate(exact)[: wanted - len(values)].sum())
        locked, values = np.hstack([locked, basis[:, :n]]), np.append(values, ritz[:n])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, image, ritz, residual = basis[:, n:], image[:, n:], ritz[n:], residual[:, n:]
        count = wanted - len(values)
        if basis.shape[1] > 3 * block:
            basis, image, ritz = basis[:, : count + SPARE], image[:, : count + SPARE], ritz[: count + SPARE]
        # Directions of nearly equal eigenvalues mix freely, so they are corrected together.
        count = int((ritz > ritz[count - 1] - SAME * scale).sum())
        known = np.hstack([locked, basis[:, :count]])

        def projected(t: np.ndarray, ritz: np.ndarray = ritz[:count], known: np.ndarray = known) -> np.ndarray:
            t = _without(t, known)
            return _without(product(t) - t * ritz, known)

        corrections = _minres(projected, -_without(residual[:, :count], known), INNER_STEPS)
        fresh = _new_directions(corrections, np.hstack([locked, basis]))
        if not fresh.shape[1]:
            # The subspace can't grow: start again from the directions found, with new ones beside them.
            basis, image = basis[:, :0], image[:, :0]
            fresh = np.linalg.qr(_without(known[:, len(values) :], locked))[0]
    raise RuntimeError(f"the eigenvectors are not exact after {MOST_ROUNDS} rounds")


@dataclass
class Whitening:
    """How to whiten coded vectors: ``sums`` of ``n`` of them, the components and their eigenvalues."""

    n: int
    near: np.ndarray  # whole numbers next to the means, which keep differences small and exact
    rest: np.ndarray  # n times the distance from there to the means
    components: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (x - self.near) - self.rest / self.n

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.values))

    def deviations(self, x: np.ndarray) -> pa.Array:
        """Sum of the squares of ``n * x`` less the sums, exactly; null where a long can't hold it."""
        about = np.square(self.n * self.centred(x)).sum(axis=1)
        with np.errstate(over="ignore"):
            exact = np.square(self.n * (x - self.near) - self.rest).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=about > 2.0**63 * (1 - 1e-9))


def fit_whitening(coded: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening of ``coded`` from all its rows; None if they don't differ at all.

    There are fewer than ``components`` if the vectors vary in fewer directions.
    """
    totals = _summed(coded, width, lambda x: np.append(x.sum(axis=0), len(x)))
    if totals is None or not width:
        return None
    n = int(totals[-1])
    near = np.array([round(int(total) / n) for total in totals[:-1]], np.int64)
    rest = totals[:-1] - n * near
    model = Whitening(n, near, rest, np.empty((width, 0)), np.empty(0), np.empty(0), 0.0)
    trace = float(_summed(coded, width, lambda x: np.array([np.square(model.centred(x)).sum()]))[0]) / n
    if not trace:
        return None

    def product(columns: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = model.centred(x)
            return x.T @ (x @ columns)

        return _summed(coded, width, part) / n

    values, vectors = leading_eigenpairs(product, width, components)
    real = values > SMALLEST_SHARE * values[0]
    model = Whitening(n, near, rest, vectors[:, real], values[real], values[real] / trace, 0.0)

    def squares(x: np.ndarray) -> np.ndarray:
        white = model.whiten(x)
        return white.T @ white

    spread = _summed(coded, width, squares) / n
    model.identity_error = float(np.abs(spread - np.eye(len(spread))).max())
    return model


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten the rows of ``vectors`` (vec_id, embedding) along their leading ``components``.

    Returns one row per usable vector and component: vec_id, component (from 1,
    by falling variance), n (usable vectors), deviation (squared distance from the
    mean in coded steps, times n squared), whitened, explained (the component's
    share of all variance) and identity_error (how far the whitened coordinates
    are from uncorrelated ones of variance one). See ``code_vectors`` for rows that
    are left out. Repeated rows count and return each time. Directions without
    variance have no rows; if no two vectors differ, the result is empty.
    """
    coded, width = code_vectors(vectors)
    model = fit_whitening(coded, width, components)
    columns = (
        "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.values) if model else 0
        for batch in batches if k else ():
            first = 0
            for x in _blocks(batch, width):
                each = np.repeat(np.arange(len(x)), k)
                count = len(each)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": batch.column("vec_id").slice(first, len(x)).take(pa.array(each)),
                    "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    "n": pa.array(np.full(count, model.n)),
                    "deviation": model.deviations(x).take(pa.array(each)),
                    "whitened": pa.array(model.whiten(x).ravel()),
                    "explained": pa.array(np.tile(model.explained, len(x))),
                    "identity_error": pa.array(np.full(count, model.identity_error)),
                })
                first += len(x)

    return coded.mapInArrow(run, columns)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the ``embeddings`` table along its 32 leading components."""
    return whiten_vectors(read_table(spark, data_dir, "embeddings"))
