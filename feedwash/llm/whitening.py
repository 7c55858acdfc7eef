"""Whitening of embeddings on their leading components, found by a Jacobi-Davidson method.

The covariance matrix is never formed. All the method asks for are its products with a few
vectors at a time; each product is one pass over the centred rows, summed by Spark. On the
driver stays a search space of as many numbers as a few vectors hold:

* Rayleigh-Ritz: the best approximations within the search space, with their residuals;
* an approximation whose residual has reached double precision is locked;
* each other one gets a correction, orthogonal to itself and to the locked ones, from an
  equation that a few steps of MINRES solve. All equations advance together, so that a
  step costs one pass. The corrections extend the search space.

Entries are held as whole numbers of 1/``steps`` and centred as ``n * x - sum(x)``, which is
exact; only then are they turned into doubles and multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwash.session import ensure_checkpoint_dir

BLOCK_ROWS = 4096
LARGEST = 2.0**40  # entries are clipped to this many steps, which keeps whole numbers exact
PRECISION = 64 * np.finfo(float).eps

Product = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CentredRows:
    """Vectors of equal length as blocks of whole numbers, with their number and their sum."""

    blocks: DataFrame  # ids array, steps binary
    n: int
    total: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame, id_col: str, vector_col: str, steps: int) -> CentredRows:
        """The usable vectors: without NULL, infinite or missing entries, and of the most frequent length."""
        lengths = vectors.groupBy(F.size(vector_col).alias("length")).count().where("length > 0")
        found = lengths.orderBy(F.desc("count"), F.desc("length")).first()
        dims = found["length"] if found else 0
        id_type = dict(vectors.dtypes)[id_col]

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), dims), False))
                entries = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(batch), dims)
                usable = np.isfinite(entries).all(axis=1)
                ids = batch["id"].filter(pa.array(usable))
                whole = np.clip(np.floor(steps * entries[usable]), -LARGEST, LARGEST).astype(np.int64)
                for i in range(0, len(whole), BLOCK_ROWS):
                    part = ids.slice(i, BLOCK_ROWS)
                    held = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part)
                    yield pa.RecordBatch.from_arrays([held, pa.array([whole[i : i + BLOCK_ROWS].tobytes()], pa.binary())], ["ids", "steps"])

        columns = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
        blocks = columns.mapInArrow(pack, f"ids array<{id_type}>, steps binary").checkpoint()
        rows = cls(blocks, 1, np.zeros(dims, np.int64))
        total = rows.summed(lambda x: x.sum(axis=0, keepdims=True), exact=True)
        n = blocks.agg(F.sum(F.size("ids"))).first()[0] or 0
        return cls(blocks, n, total.reshape(-1) if n else rows.total)

    def deviations(self) -> Callable[[bytes], np.ndarray]:
        """A function for tasks that gives ``n * x - sum(x)`` of a block's rows."""
        n, total = self.n, self.total
        return lambda block: np.frombuffer(block, np.int64).reshape(-1, len(total)) * n - total

    def summed(self, of: Callable[[np.ndarray], np.ndarray], exact: bool = False) -> np.ndarray:
        """The sum over all blocks of a small matrix that ``of`` makes from a block's centred rows.

        ``exact`` hands over whole deviations and sums whole numbers. Tasks add up their
        blocks; Spark adds up the entries of the tasks' matrices.
        """
        n, deviations = self.n, self.deviations()

        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            made = 0
            for batch in batches:
                for block in batch["steps"]:
                    rows = deviations(block.as_py())
                    made = made + of(rows if exact else rows / n)
            if np.ndim(made):
                i, j = np.indices(made.shape)
                yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(made.ravel())], ["i", "j", "value"])

        parts = self.blocks.select("steps").mapInArrow(partial, f"i long, j long, value {'long' if exact else 'double'}")
        entries = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()  # as many as the matrix has
        if entries.empty:
            return np.zeros((0, 0))
        out = np.zeros((entries["i"].max() + 1, entries["j"].max() + 1), np.int64 if exact else float)
        out[entries["i"], entries["j"]] = entries["value"]
        return out

    def covariance_product(self, vectors: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``vectors`` (in columns), in one pass over the rows."""
        return self.summed(lambda rows: rows.T @ (rows @ vectors)) / self.n


def minres(product: Product, rhs: np.ndarray, max_steps: int, target: float) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``rhs``, in step.

    Ends when every residual has shrunk to ``target`` of its start, or after ``max_steps``.
    """
    solution = np.zeros_like(rhs)
    start = np.linalg.norm(rhs, axis=0)
    tiny = np.finfo(float).tiny
    last, now, beta = np.zeros_like(rhs), rhs / np.maximum(start, tiny), np.zeros(len(start))
    way_2, way_1 = np.zeros_like(rhs), np.zeros_like(rhs)
    cos_1, sin_1, cos_2, sin_2 = np.ones_like(start), np.zeros_like(start), np.ones_like(start), np.zeros_like(start)
    left = start.copy()
    for _ in range(max_steps):
        image = product(now)
        alpha = (now * image).sum(axis=0)
        image = image - alpha * now - beta * last
        next_beta = np.linalg.norm(image, axis=0)
        # two earlier rotations, then the one that takes out the new entry below the diagonal
        far, near = sin_2 * beta, cos_2 * beta
        middle, diagonal = cos_1 * near + sin_1 * alpha, cos_1 * alpha - sin_1 * near
        size = np.maximum(np.hypot(diagonal, next_beta), tiny)
        cos, sin = diagonal / size, next_beta / size
        way = (now - far * way_2 - middle * way_1) / size
        solution = solution + np.where(np.abs(left) > tiny, cos * left, 0) * way
        left = -sin * left
        if (np.abs(left) <= target * start).all():
            break
        last, now, beta = now, image / np.maximum(next_beta, tiny), next_beta
        way_2, way_1, cos_2, sin_2, cos_1, sin_1 = way_1, way, cos_1, sin_1, cos, sin
    return solution


def _new_directions(vectors: np.ndarray, space: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``vectors`` add to ``space``."""
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        vectors = vectors - space @ (space.T @ vectors)
    left, sizes, _ = np.linalg.svd(vectors, full_matrices=False)
    left = left[:, sizes > 1e-10]
    return np.linalg.qr(left - space @ (space.T @ left))[0]


def leading_eigenpairs(product: Product, dims: int, count: int, inner_steps: int = 4, max_space: int = 96) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors (in columns) of a symmetric matrix.

    ``product`` multiplies the matrix with vectors. Ends when all residuals are down to
    the rounding error of the products, or the search space is the whole space.
    """
    space = np.linalg.qr(np.random.default_rng(7).standard_normal((dims, min(dims, count + 4))))[0]
    images = product(space)
    while True:
        inside = space.T @ images
        values, mix = np.linalg.eigh((inside + inside.T) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        vectors, vector_images = space @ mix, images @ mix
        values_now, best = values[:count], vectors[:, :count]
        residuals = vector_images[:, :count] - best * values_now
        open_pairs = np.linalg.norm(residuals, axis=0) > PRECISION * abs(values[0])
        if not open_pairs.any() or space.shape[1] == dims:
            return values_now, best
        if space.shape[1] + count > max(max_space, 3 * count):
            space, images = vectors[:, : 2 * count], vector_images[:, : 2 * count]
        locked, own, shift = best[:, ~open_pairs], best[:, open_pairs], values_now[open_pairs]

        def outside(x: np.ndarray, locked: np.ndarray = locked, own: np.ndarray = own) -> np.ndarray:
            x = x - locked @ (locked.T @ x)
            return x - own * (own * x).sum(axis=0)

        def corrected(x: np.ndarray, shift: np.ndarray = shift, outside: Product = outside) -> np.ndarray:
            x = outside(x)
            return outside(product(x) - x * shift)

        steps = minres(corrected, outside(-residuals[:, open_pairs]), inner_steps, 0.1)
        added = _new_directions(steps, space)
        if not added.shape[1]:
            return values_now, best
        space, images = np.hstack([space, added]), np.hstack([images, product(added)])


def whiten(vectors: DataFrame, components: int = 8, steps: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The position of every vector on the leading components of all, scaled to unit variance.

    A row for each usable vector and component (numbered from 1 by falling variance): the id,
    ``component``, ``n`` (vectors used), ``deviation`` (the sum over entries of
    ``(n * x - sum(x))**2``, where x counts whole ``steps`` to the unit), ``whitened``,
    ``explained`` (the component's share of the total variance) and ``identity_error`` (the largest
    absolute entry of the covariance of ``whitened`` minus the identity matrix).

    Defined results: vectors that are NULL, hold NULL or non-finite entries or differ from the
    most frequent length (the longer of equally frequent ones) are left out; rows that repeat
    a vector or an id count each time; components without variance are left out, so equal
    vectors and an empty table give no rows; a ``deviation`` beyond 64 bits is NULL.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    id_type = dict(vectors.dtypes)[id_col]
    schema = f"`{id_col}` {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = CentredRows.of(vectors, id_col, vector_col, steps)
    dims = len(rows.total)
    variance = rows.summed(lambda x: (x * x).sum(axis=0, keepdims=True)).sum() / rows.n if rows.n else 0
    if not variance:
        return vectors.sparkSession.createDataFrame([], schema)
    values, directions = leading_eigenpairs(rows.covariance_product, dims, min(components, dims))
    varied = values > PRECISION * dims * values[0]
    values, directions = values[varied], directions[:, varied]
    scaled = directions / np.sqrt(values)
    identity_error = float(np.abs(rows.summed(lambda x: (x @ scaled).T @ (x @ scaled)) / rows.n - np.eye(len(values))).max())
    n, count, deviations = rows.n, len(values), rows.deviations()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, block in zip(batch["ids"], batch["steps"], strict=True):
                away = deviations(block.as_py())
                size = len(away)
                too_large = (away.astype(float) ** 2).sum(axis=1) > 2.0**63 - 2.0**40
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values.take(pa.array(np.repeat(np.arange(size), count))),
                        pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), size)),
                        pa.array(np.full(size * count, n)),
                        pa.array(np.repeat((away * away).sum(axis=1), count), mask=np.repeat(too_large, count)),
                        pa.array((away / n @ scaled).ravel()),
                        pa.array(np.tile(values / variance, size)),
                        pa.array(np.full(size * count, identity_error)),
                    ],
                    [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.blocks.mapInArrow(project, schema)
