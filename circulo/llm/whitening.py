"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X are never multiplied out to a covariance. Each step makes two
products, Xv and then the transpose of X with it, in one pass over the rows: a task returns one
sum per dimension. Both families of Lanczos vectors are kept orthogonal to
all earlier ones. The left ones have an entry per row, so they are held as the
combinations w of the dimensions with u = Xw; their inner products follow from the
products already made. The singular vectors of the small bidiagonal matrix give
the components, its singular values their deviations.

The steps end after as many as there are dimensions, when the result is exact, or earlier once
the wanted components have settled and the variance not yet seen is too small to
hold another one (so repeated deviations are not missed).

Entries c are taken as whole numbers x = floor(1024 c) + 100000, which makes sums exact.

Defined cases: vectors that are null, hold null or non-finite entries, or entries whose x
is beyond 2**53, take no part; shorter vectors count as padded with zeros; repeated rows
count and return each; components without deviation are left out, so equal vectors
return no rows; a ``deviation`` too large for a long is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 1024, 100_000
LARGEST = 2.0**53
ROWS_AT_ONCE = 4096
SETTLED = 1e-14

RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Fit:
    """What is known of all vectors: their number, the sum per dimension, and the components."""

    n: int
    sums: np.ndarray
    components: np.ndarray  # one unit vector per row
    variances: np.ndarray
    total: float


def _entries(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Usable rows with their entries as whole numbers, padded to ``width`` (0: that of the longest)."""
    for at in range(0, batch.num_rows, ROWS_AT_ONCE):
        part = batch.slice(at, ROWS_AT_ONCE)
        part = part.filter(pc.is_valid(part["embedding"]))
        sizes = pc.list_value_length(part["embedding"]).to_numpy(zero_copy_only=False).astype(np.int64)
        values = part["embedding"].flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        with np.errstate(over="ignore", invalid="ignore"):
            x = np.floor(SCALE * values) + OFFSET
            fits = np.abs(x) < LARGEST  # false for NaN, which also stands for null
        usable = np.bincount(owner[~fits], minlength=len(sizes)) == 0
        place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        rows = np.full((len(sizes), max(width, int(sizes.max(initial=0)))), OFFSET, np.int64)
        rows[owner[fits], place[fits]] = x[fits]
        yield part.filter(pa.array(usable)), rows[usable]


def _sum_over(vectors: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, float]:
    """Add up, over all tasks, an array that ``measure`` makes of a block of rows; returned by position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(0)
        for batch in batches:
            for _, rows in _entries(batch, width):
                part = measure(rows)
                if len(part) > len(sums):
                    # A longer vector than any before: what came earlier counts as padded.
                    sums = np.concatenate([sums, np.zeros(len(part) - len(sums), part.dtype)]).astype(part.dtype)
                sums[: len(part)] += part
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums).cast(pa.int64() if kind == "long" else pa.float64())], names=["i", "value"])

    parts = vectors.select("embedding").mapInArrow(run, f"i long, value {kind}")
    return dict(parts.groupBy("i").agg(F.sum("value").alias("value")).collect())


def _counts(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """Number of usable vectors and the exact sum of every dimension."""

    def measure(rows: np.ndarray) -> np.ndarray:
        # Sums above OFFSET per row, so that padding adds nothing to the dimensions a task has not seen.
        return np.concatenate([[len(rows)], (rows - OFFSET).sum(0)]).astype(np.int64)

    found = _sum_over(vectors, 0, measure, "long")
    n = found.get(0, 0)
    return n, np.array([found[i] + n * OFFSET for i in range(1, len(found))], dtype=object)


def _orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):
        for other in basis:
            vector = vector - (other @ vector) * other
    return vector


def _fresh(width: int, basis: list[np.ndarray], seed: int) -> np.ndarray:
    """A unit vector orthogonal to ``basis``."""
    vector = _orthogonal(np.random.default_rng(seed).standard_normal(width), basis)
    return vector / np.linalg.norm(vector)


def _settled(alphas: list[float], betas: list[float], k: int, total: float) -> bool:
    """Whether the first ``k`` singular vectors are exact and no other can be among them."""
    if len(alphas) <= k:
        return False
    left, values, _ = np.linalg.svd(np.diag(alphas) + np.diag(betas[:-1], 1))
    unseen = total - (values**2).sum()
    open_ends = np.abs(betas[-1] * left[-1, :k])
    return bool(open_ends.max() <= SETTLED * values[0] and values[k] ** 2 + max(unseen, 0) < values[k - 1] ** 2 * (1 - 1e-6))


def fit(vectors: DataFrame, k: int = 8) -> Fit | None:
    """The ``k`` components of largest deviation; None without usable vectors."""
    n, sums = _counts(vectors)
    width = len(sums)
    if not n or not width:
        return None
    mean = np.array([float(s / n) if s % n else float(s // n) for s in sums])

    def products(v: np.ndarray) -> tuple[np.ndarray, float]:
        """The transpose of X times Xv, and the sum of squares of X."""

        def measure(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return np.append((centred @ v) @ centred, (centred * centred).sum())

        found = _sum_over(vectors, width, measure, "double")
        return np.array([found[i] for i in range(width)]), found[width]

    rights: list[np.ndarray] = []
    lefts: list[tuple[np.ndarray, np.ndarray]] = []  # w with u = Xw, and the transpose of X times u
    alphas: list[float] = []
    betas: list[float] = []
    onward = None
    while len(rights) < width:
        if onward is None:
            # Start in the space of the rows; one pass shows whether any of it is left.
            image, total = products(_fresh(width, rights, len(rights)))
            onward = _orthogonal(image, rights)
            if np.linalg.norm(onward) <= SETTLED * total:
                break
            onward /= np.linalg.norm(onward)
        v = onward
        rights.append(v)
        p, total = products(v)
        w = v
        for _ in range(2):
            for other, image in lefts:
                along = other @ p
                w, p = w - along * other, p - along * image
        alpha = np.sqrt(max(float(w @ p), SETTLED**2 * total))
        w, p = w / alpha, p / alpha
        lefts.append((w, p))
        alphas.append(float(alpha))
        onward = _orthogonal(p - alpha * v, rights)
        beta = float(np.linalg.norm(onward))
        closed = beta**2 <= SETTLED * total
        betas.append(0.0 if closed else beta)
        if _settled(alphas, betas, k, total):
            break
        onward = None if closed else onward / beta
    if not alphas:
        return Fit(n, sums, np.zeros((0, width)), np.zeros(0), 0.0)
    steps = len(alphas)
    _, values, turned = np.linalg.svd(np.diag(alphas) + np.diag(betas[: steps - 1], 1))
    kept = [i for i in range(min(k, steps)) if values[i] ** 2 > SETTLED * total * steps]
    return Fit(n, sums, (turned @ np.array(rights))[kept], values[kept] ** 2 / n, total / n)


def _whitened(rows: np.ndarray, found: Fit, mean: np.ndarray) -> np.ndarray:
    return (rows - mean) @ (found.components / np.sqrt(found.variances)[:, None]).T


def _identity_error(vectors: DataFrame, found: Fit, mean: np.ndarray) -> float:
    """The largest entry by which the covariance of the whitened rows differs from the identity."""
    k = len(found.variances)

    def measure(rows: np.ndarray) -> np.ndarray:
        white = _whitened(rows, found, mean)
        return np.concatenate([white.sum(0), (white.T @ white).ravel()])

    sums = _sum_over(vectors, len(mean), measure, "double")
    flat = np.array([sums[i] for i in range(k + k * k)]) / found.n
    return float(np.abs(flat[k:].reshape(k, k) - np.outer(flat[:k], flat[:k]) - np.eye(k)).max())


def _deviations(rows: np.ndarray, found: Fit) -> list[int | None]:
    """The exact sum of (n x - sum)**2 over the dimensions; null if it is beyond a long."""
    # As n (x - floor(mean)) - (sum - n floor(mean)), all factors are small.
    floors = [s // found.n for s in found.sums]
    steps = rows - np.array(floors, np.int64)
    rests = [int(s - found.n * f) for s, f in zip(found.sums, floors, strict=True)]
    most = found.n * (int(np.abs(steps).max(initial=0)) + 1)
    if most * most * len(rests) < 2**63:
        return (((found.n * steps - np.array(rests, np.int64)) ** 2).sum(1)).tolist()
    exact = ((found.n * steps.astype(object) - np.array(rests, dtype=object)) ** 2).sum(1)
    return [int(e) if e < 2**63 else None for e in exact]


def whiten(vectors: DataFrame, k: int = 8) -> DataFrame:
    """Every vector's coordinates along the ``k`` main components, each with deviation 1.

    ``vectors`` has ``vec_id`` and ``embedding``. Returns a row per vector and component, from 1 by
    falling deviation: ``n`` vectors fitted, ``deviation`` (of the vector from the mean, times n,
    squared), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``.
    """
    found = fit(vectors, k)
    if found is None or not len(found.variances):
        return vectors.sparkSession.createDataFrame([], RESULT)
    mean = np.array([float(s / found.n) for s in found.sums])
    error = _identity_error(vectors, found, mean)
    parts = len(found.variances)
    explained = found.variances / found.total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in _entries(batch, len(mean)):
                size = len(rows) * parts
                columns = [
                    part["vec_id"].take(pa.array(np.repeat(np.arange(len(rows)), parts))).cast(pa.int64()),
                    pa.array(np.tile(np.arange(1, parts + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(size, found.n)),
                    pa.array([d for d in _deviations(rows, found) for _ in range(parts)], pa.int64()),
                    pa.array(_whitened(rows, found, mean).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(size, error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=RESULT.replace(",", "").split()[::2])

    return vectors.select("vec_id", "embedding").mapInArrow(run, RESULT)
