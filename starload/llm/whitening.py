"""Whitening of embeddings: principal components by a matrix-free Jacobi-Davidson solver.

The covariance matrix is never built. Its products with a few vectors at a time are
sums over the centred data, made by Spark tasks; the solver on the driver only holds
vectors as long as an embedding:

1. Rayleigh-Ritz: the best eigenpairs within the search space so far;
2. pairs whose residual has reached double precision, largest first, are locked;
3. for each of the others, a projected correction equation is solved by a few steps of
   MINRES. All equations advance together, so one pass over the data serves them all;
4. the corrections extend the search space, which is cut back when it grows too wide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import run_folder, write_and_read

COMPONENTS = 16
# Embeddings become whole numbers: steps of 1/64 above this offset.
STEPS, OFFSET = 64, 1_000_000
BLOCK_ROWS = 4096
INNER_STEPS = 4
# A residual of this share of the largest eigenvalue is the rounding of the products.
PRECISION = 1e-13
LONGEST_LONG = 2.0**63

Product = Callable[[np.ndarray], np.ndarray]


# ---------------------------------------------------------------- eigensolver


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """A few MINRES steps for ``product(x) = right``, for every column at once."""
    solution, before = np.zeros_like(right), np.zeros_like(right)
    recent, older = np.zeros_like(right), np.zeros_like(right)
    norm = np.linalg.norm(right, axis=0)
    left = norm.copy()
    current = right / np.where(norm > 0, norm, 1)
    cos, sin, last_cos, last_sin = np.ones_like(norm), np.zeros_like(norm), np.ones_like(norm), np.zeros_like(norm)
    for _ in range(steps):
        image = product(current)
        along = (current * image).sum(axis=0)
        image = image - along * current - norm * before
        following = np.linalg.norm(image, axis=0)
        straight = cos * along - last_cos * sin * norm
        length = np.hypot(straight, following)
        safe = np.where(length > 0, length, 1)
        direction = (current - (sin * along + last_cos * cos * norm) * recent - last_sin * norm * older) / safe
        last_cos, last_sin, cos, sin = cos, sin, straight / safe, following / safe
        solution += np.where(length > 0, cos * left, 0) * direction
        left = -sin * left
        older, recent = recent, direction
        before, current, norm = current, image / np.where(following > 0, following, 1), following
    return solution


def _outside(vectors: np.ndarray, *bases: np.ndarray) -> np.ndarray:
    """Orthonormal directions of ``vectors`` outside the given orthonormal bases; none for those inside."""
    kept = np.hstack(bases)
    found = []
    for vector in vectors.T:
        length = np.linalg.norm(vector)
        for _ in range(3):
            if length > 0:
                vector = vector / length
            vector = vector - kept @ (kept.T @ vector)
            length = np.linalg.norm(vector)
            if length < 1e-8:
                break
        else:
            vector = vector / length
            found.append(vector)
            kept = np.column_stack([kept, vector])
    return np.array(found).T if found else np.zeros((len(kept), 0))


def largest_eigenpairs(product: Product, size: int, wanted: int, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their eigenvectors, by block Jacobi-Davidson.

    ``product`` multiplies a symmetric matrix of ``size`` rows with a block of columns.
    """
    wanted = min(wanted, size)
    locked, images, values = np.zeros((size, 0)), np.zeros((size, 0)), []
    start = np.random.default_rng(11).standard_normal((size, min(size, wanted + 2)))
    space = _outside(start, locked)
    mapped = product(space)
    for _ in range(rounds):
        small = space.T @ mapped
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, mapped = space @ turn, mapped @ turn
        missing = wanted - len(values)
        scale = max([*np.abs(values[:1]), abs(ritz[0])])
        residuals = mapped[:, :missing] - space[:, :missing] * ritz[:missing]
        # Parts along locked vectors are rounding of those, not of this pair.
        residuals -= locked @ (locked.T @ residuals)
        full = len(values) + space.shape[1] == size
        done = full | (np.linalg.norm(residuals, axis=0) <= PRECISION * scale)
        # Only a run of finished pairs from the top is locked, so that none is passed over.
        ready = missing if done.all() else int(np.argmin(done))
        if ready:
            locked, images = np.hstack([locked, space[:, :ready]]), np.hstack([images, mapped[:, :ready]])
            values += ritz[:ready].tolist()
            space, mapped = space[:, ready:], mapped[:, ready:]
        if len(values) == wanted:
            order = np.argsort(values)[::-1]
            return np.array(values)[order], locked[:, order]
        missing -= ready
        targets, near, residuals = ritz[ready : ready + missing], space[:, :missing], residuals[:, ready:]
        fixed = np.hstack([locked, near])

        def projected(block: np.ndarray) -> np.ndarray:
            block = block - fixed @ (fixed.T @ block)
            block = product(block) - targets * block
            return block - fixed @ (fixed.T @ block)

        corrections = minres(projected, -(residuals - fixed @ (fixed.T @ residuals)), INNER_STEPS)
        widest = max(4 * wanted, 64)
        if space.shape[1] + missing > widest:
            space, mapped = space[:, : 2 * wanted], mapped[:, : 2 * wanted]
        added = _outside(corrections, locked, space)
        if not added.shape[1]:
            added = _outside(np.random.default_rng(len(values)).standard_normal((size, missing)), locked, space)
        space, mapped = np.hstack([space, added]), np.hstack([mapped, product(added)])
    raise ArithmeticError(f"{len(values)} of {wanted} eigenpairs reached double precision in {rounds} rounds")


# ------------------------------------------------------------ distributed data


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with a column ``x`` of whole numbers per entry; rows without a usable vector are dropped.

    A vector is usable if it is not null and all its entries are finite numbers. Of
    several lengths the most frequent one counts (of equally frequent ones the longest).
    """
    entries = F.col(vector).cast("array<double>")
    finite = ~F.exists(entries, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = rows.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    sizes = usable.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return usable.where(F.size(vector) == (sizes["size"] if sizes else 0)).withColumn(
        "x", F.transform(entries, lambda c: F.floor(c * STEPS).cast("long") + OFFSET)
    )


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _packed(fit: DataFrame, base: np.ndarray, path: str) -> DataFrame:
    """The fit list as blocks of distances to ``base``, many rows to a block."""
    size = len(base)

    def blocks(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for start in range(0, part.num_rows, BLOCK_ROWS):
                rows = _matrix(part["x"].slice(start, BLOCK_ROWS), size) - base
                yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()], pa.binary())], ["rows"])

    fit.mapInArrow(blocks, "rows binary").write.option("compression", "zstd").parquet(path)
    return fit.sparkSession.read.parquet(path)


def _summed(blocks: DataFrame, work: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum of ``work(rows)`` over all blocks; added up within tasks, then by Spark."""

    def partial(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            for block in part["rows"]:
                share = work(np.frombuffer(block.as_buffer(), np.int64).reshape(-1, size))
                total = share if total is None else total + share
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size)), pa.array(total.ravel())], ["entry", "value"]
            )

    sums = blocks.mapInArrow(partial, "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in sorted(sums.collect())])


def whiten(rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every row with a usable vector, one row per component.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``.
    The components are fitted on the distinct vectors, ``n`` of them. ``deviation`` is
    the exact sum of the squared distances to the mean times ``n`` squared (null where a
    long cannot hold it), ``explained`` the component's share of the variance, and
    ``identity_error`` the largest entry by which the whitened fit list's covariance is
    off the identity. Directions without variance are left out, so equal vectors, a
    single one, and an empty table give no rows. Repeated rows each get their own rows.
    """
    spark = rows.sparkSession
    schema = f"vec_id {rows.schema[id_col].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    folder = run_folder(spark, "whitening")
    whole = whole_vectors(rows.select(F.col(id_col).alias("vec_id"), F.col(vector).alias("embedding")))
    whole = write_and_read(whole.select("vec_id", "x"), f"{folder}/rows")
    fit = write_and_read(whole.select("x").distinct(), f"{folder}/fit")
    sums = fit.select(F.posexplode("x").alias("place", "x")).groupBy("place").agg(F.sum("x"), F.count("*")).collect()
    if not sums or sums[0][2] < 2:
        return spark.createDataFrame([], schema)
    n, size = sums[0][2], len(sums)
    total = np.array([row[1] for row in sorted(sums)], np.int64)
    base, rest = total // n, (total % n) / n
    blocks = _packed(fit, base, f"{folder}/blocks")

    def product(vectors: np.ndarray) -> np.ndarray:
        if not vectors.shape[1]:
            return vectors

        def share(block: np.ndarray) -> np.ndarray:
            centred = block - rest
            return centred.T @ (centred @ vectors)

        return _summed(blocks, share, size).reshape(vectors.shape) / n

    variance = float(_summed(blocks, lambda block: np.array([((block - rest) ** 2).sum()]), size)[0]) / n
    if variance == 0:
        return spark.createDataFrame([], schema)
    values, vectors = largest_eigenpairs(product, size, components)
    kept = values > variance * 1e-12
    values, vectors = values[kept], vectors[:, kept]
    scaled = vectors / np.sqrt(values)
    width = len(values)

    def squares(block: np.ndarray) -> np.ndarray:
        whitened = (block - rest) @ scaled
        return whitened.T @ whitened

    off = float(np.abs(_summed(blocks, squares, size).reshape(width, width) / n - np.eye(width)).max())
    explained = values / variance

    def projected(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            block = _matrix(part["x"], size) - base
            exact = n * block - total % n
            fits = (exact.astype(float) ** 2).sum(axis=1) < LONGEST_LONG * (1 - 1e-9)
            deviation = pa.array((exact**2).sum(axis=1), mask=~fits)
            order = pa.array(np.repeat(np.arange(len(block)), width))
            yield pa.RecordBatch.from_arrays(
                [
                    part["vec_id"].take(order),
                    pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(block))),
                    pa.array(np.full(len(order), n)),
                    deviation.take(order),
                    pa.array(((block - rest) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(block))),
                    pa.array(np.full(len(order), off)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return whole.mapInArrow(projected, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of the embeddings table on its 16 strongest components."""
    return whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
