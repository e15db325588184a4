"""Whitened embeddings: principal directions by a block Jacobi-Davidson method.

The covariance is never formed.  Spark multiplies it by a few directions at a
time, from centred vectors, task by task.  The best directions in a growing
subspace are kept as soon as their residuals reach double precision; for the
others, MINRES solves the projected correction equations, all of them at once, and
the corrections enter the subspace.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstream.llm.common import read_table, stored

COMPONENTS = 32
#: Entries are rounded down to multiples of 1 / SCALE.
SCALE = 64
#: Steps of MINRES for a correction, and directions that the subspace holds for each one wanted.
INNER_STEPS, SUBSPACE = 4, 4
#: A residual this small beside the largest eigenvalue is rounding error.
PRECISION = 64 * np.finfo(float).eps
#: Partial products that come to the driver at once, each of the size of the directions.
MOST_TASKS = 512

PACKED = "dims int, width int, ids binary, levels binary"
WHITENED = "vec_id long, component int, deviation long, whitened double"


def pack_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Vectors as integer levels, floor(``scale`` * entry), many to a row.

    Levels take as few bytes as a row's values allow.  Vectors that are null or
    hold null or non-finite entries are left out.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.column(0), batch.column(1)
            values = lists.flatten().cast(pa.float64())
            entries = values.to_numpy(zero_copy_only=False)  # nulls become NaN
            sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy()
            ends = np.cumsum(sizes)
            bad = np.concatenate([[0], np.cumsum(~np.isfinite(entries))])
            whole = (bad[ends] == bad[ends - sizes]) & (sizes > 0)
            for dims in np.unique(sizes[whole]):
                rows = np.flatnonzero(whole & (sizes == dims))
                own = entries[(ends[rows] - dims)[:, None] + np.arange(dims)]
                levels = np.clip(np.floor(own * scale), -2.0 ** 62, 2.0 ** 62).astype(np.int64)
                width = next(w for w in (1, 2, 4, 8) if w == 8 or np.abs(levels).max() < 1 << (8 * w - 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([dims], pa.int32()), pa.array([width], pa.int32()),
                     pa.array([ids.take(pa.array(rows)).to_numpy(zero_copy_only=False).astype(np.int64).tobytes()]),
                     pa.array([levels.astype(f"<i{width}").tobytes()])], names=["dims", "width", "ids", "levels"])

    return vectors.mapInArrow(pack, PACKED)


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and integer levels of packed vectors."""
    for batch in batches:
        for row in batch.to_pylist():
            levels = np.frombuffer(row["levels"], f"<i{row['width']}").reshape(-1, row["dims"])
            yield np.frombuffer(row["ids"], np.int64), levels.astype(np.int64)


def sums(packed: DataFrame) -> tuple[int, int, np.ndarray]:
    """Commonest number of dimensions, how many vectors have it, and their sum."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list] = {}
        for ids, levels in unpack(batches):
            own = found.setdefault(levels.shape[1], [0, np.zeros(levels.shape[1], np.int64)])
            own[0], own[1] = own[0] + len(ids), own[1] + levels.sum(axis=0)
        for dims, (n, total) in found.items():
            yield pa.RecordBatch.from_arrays([pa.array([dims]), pa.array([n]), pa.array([total.tobytes()])], names=["dims", "n", "total"])

    found: dict[int, list] = {}
    for row in packed.coalesce(MOST_TASKS).mapInArrow(add, "dims long, n long, total binary").toLocalIterator():
        own = found.setdefault(row["dims"], [0, np.zeros(row["dims"], np.int64)])
        own[0], own[1] = own[0] + row["n"], own[1] + np.frombuffer(row["total"], np.int64)
    dims = max(found, key=lambda d: (found[d][0], d), default=0)
    return dims, *found.get(dims, (0, np.zeros(0, np.int64)))


def centred_product(packed: DataFrame, n: int, total: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Multiplies the covariance of the vectors by a block of directions, one Spark job each."""
    mean = total / n

    def product(directions: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = np.zeros_like(directions)
            for _, levels in unpack(batches):
                centred = levels - mean
                part += centred.T @ (centred @ directions)
            yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()])], names=["part"])

        parts = packed.coalesce(MOST_TASKS).mapInArrow(add, "part binary").toLocalIterator()
        return sum(np.frombuffer(r["part"]).reshape(directions.shape) for r in parts) / n

    return product


def minres(multiply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one per column, by a few steps of MINRES."""
    tiny = np.finfo(float).tiny
    norm = lambda x: np.linalg.norm(x, axis=0)
    rest = beta = norm(right)
    now, before = right / np.maximum(beta, tiny), np.zeros_like(right)
    x, w, w_before = (np.zeros_like(right) for _ in range(3))
    cosine, sine, bar, reach, beta = -np.ones_like(rest), *np.zeros((4, len(rest)))
    for _ in range(steps):
        image = multiply(now) - beta * before
        alpha = (now * image).sum(axis=0)
        image -= alpha * now
        beta = norm(image)
        delta, corner = cosine * bar + sine * alpha, sine * bar - cosine * alpha
        old_reach, reach, bar = reach, sine * beta, -cosine * beta
        gamma = np.maximum(np.hypot(corner, beta), tiny)
        cosine, sine = corner / gamma, beta / gamma
        w, w_before = (now - old_reach * w_before - delta * w) / gamma, w
        x += cosine * rest * w
        rest = sine * rest
        now, before = image / np.maximum(beta, tiny), now
    return x


def _new_directions(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what a block adds to an orthonormal one."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        block = block / np.maximum(np.linalg.norm(block, axis=0), np.finfo(float).tiny)
    left, sizes, _ = np.linalg.svd(block, full_matrices=False)
    left = left[:, sizes > 1e-8]
    return np.linalg.qr(left - basis @ (basis.T @ left))[0]


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix known by its products."""
    wanted = min(wanted, dims)
    locked, values = np.zeros((dims, 0)), np.zeros(0)
    random = np.random.default_rng(seed)
    basis = np.linalg.qr(random.normal(size=(dims, min(dims, wanted + 4))))[0]
    image = product(basis)
    while True:
        # Rayleigh-Ritz in the subspace.
        small = basis.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        open_ = wanted - len(values)
        misses = image[:, :open_] - basis[:, :open_] * ritz[:open_]
        misses -= locked @ (locked.T @ misses)
        scale = max(np.abs(ritz).max(initial=0), np.abs(values).max(initial=0))
        exact = np.linalg.norm(misses, axis=0) <= PRECISION * scale
        if len(values) + basis.shape[1] == dims:
            exact[:] = True  # nothing lies outside the subspace
        # Pairs are locked from the largest on, so that none is passed over.
        done = len(exact) if exact.all() else int(exact.argmin())
        locked, values = np.hstack([locked, basis[:, :done]]), np.concatenate([values, ritz[:done]])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, image, ritz, misses = basis[:, done:], image[:, done:], ritz[done:], misses[:, done:]
        open_ -= done

        known = np.hstack([locked, basis[:, :open_]])
        project = lambda x: x - known @ (known.T @ x)
        correction = minres(lambda x: project(product(project(x)) - ritz[:open_] * x), -project(misses), INNER_STEPS)
        if basis.shape[1] + open_ > SUBSPACE * wanted:
            keep = open_ + 4
            basis, image = basis[:, :keep], image[:, :keep]
        added = _new_directions(correction, np.hstack([locked, basis]))
        added = added[:, :dims - locked.shape[1] - basis.shape[1]]
        if not added.shape[1]:  # all corrections lie in the subspace: look elsewhere
            fresh = random.normal(size=(dims, min(open_, dims - locked.shape[1] - basis.shape[1])))
            added = _new_directions(fresh, np.hstack([locked, basis]))
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Every vector on the principal components of all, scaled to unit variance.

    ``vectors`` has an id and a list of numbers as its first two columns.  Gives,
    per vector and component: vec_id, component (from 1, by falling variance), n
    (vectors), deviation (squared distance of n times the vector from the sum of
    all, in levels; null beyond 64 bits), whitened, explained (the component's
    share of all variance) and identity_error (largest entry by which the
    covariance of the result differs from the identity).

    Vectors that are null, empty, or hold null or non-finite entries are left
    out, and so are those of another length than most.  Repeated rows count each.
    Components without variance do not exist, so equal vectors give no rows.
    """
    spark = vectors.sparkSession
    packed = stored(pack_vectors(vectors, scale), "packed-vectors")
    dims, n, total = sums(packed)
    packed = packed.where(F.col("dims") == dims)
    product = centred_product(packed, n, total)
    values, directions = largest_eigenpairs(product, dims, components) if n else (np.zeros(0), np.zeros((0, 0)))
    real = values > dims * np.finfo(float).eps * values.max(initial=0)
    values, directions = values[real], directions[:, real]
    if not len(values):
        return spark.createDataFrame([], WHITENED.replace("deviation", "n long, deviation") + ", explained double, identity_error double")
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ product(scaled) - np.eye(len(values))).max())
    variance = total_variance(packed, n, total)
    mean = total / n

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, levels in unpack(batches):
            distance = n * n * ((levels - mean) ** 2).sum(axis=1)
            fits = distance < 2.0 ** 62
            apart = n * np.where(fits[:, None], levels, 0) - total
            deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
            row = np.repeat(np.arange(len(ids)), len(values))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(ids))),
                 deviation.take(pa.array(row)), pa.array(((levels - mean) @ scaled).ravel())],
                names=["vec_id", "component", "deviation", "whitened"])

    shares = F.array(*[F.lit(float(v / variance)) for v in values])
    return packed.mapInArrow(project, WHITENED).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).alias("explained"), F.lit(error).alias("identity_error"))


def total_variance(packed: DataFrame, n: int, total: np.ndarray) -> float:
    """The trace of the covariance."""
    mean = total / n

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = sum(float(((levels - mean) ** 2).sum()) for _, levels in unpack(batches))
        yield pa.RecordBatch.from_arrays([pa.array([float(part)])], names=["part"])

    return packed.mapInArrow(add, "part double").agg(F.sum("part")).first()[0] / n


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first 32 principal components."""
    return whiten(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
