"""Truncated SVD of the sparse product x user rating matrix, on Spark.

The matrix ``X`` is the long cell table ``product_idx, user_idx, rating``
(unrated cells are zeros, nothing is centred).  Item factors are ``X V =
U S`` for the right singular vectors ``V`` of the ``rank`` largest singular
values.

Four ways, one result:

* **Gram** (the smaller side has at most ``GRAM_LIMIT`` entries): every
  partition of the cells, grouped by the larger side's index, adds its block
  of ``X X^T`` (or ``X^T X``) with NumPy inside ``mapInArrow``; partial
  matrices are added up and the small symmetric
  eigenproblem is solved on the driver.  Exact to rounding.
* **Block Lanczos** iteration (the smaller side has at most ``LOCAL_SIDE``
  entries): each pass over the packed cells multiplies one thin block by
  ``X X^T`` in a single job; the driver keeps the basis, of at most
  ``LOCAL_BASIS_BYTES``.
* **Block Krylov** iteration with Rayleigh-Ritz (Musco and Musco, 2015) for
  larger matrices: the exact path at scale, converging in a few dozen
  distributed passes even when the spectrum is flat.
* **Subspace iteration** with Rayleigh-Ritz (Halko, Martinsson and Tropp,
  2011): a block of ``rank + oversample`` vectors over users is multiplied by
  ``X`` and ``X^T`` through shuffle joins on the cell table, re-orthonormalised
  from its small Gram matrix, and checkpointed every step.  Run to
  convergence it is the exact decomposition for any size; with a fixed number
  of steps from a seeded Gaussian block it is the randomised solver.

Component signs are fixed so that each component's entry of largest absolute
value over products is positive, ties going to the smallest product id.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.classifier import _blocks, pack_design, sum_partials
from revlens.session import checkpoint_dir

# Tasks run this module's NumPy kernels even where the package is not installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANK = 10
GRAM_LIMIT = 2048
LOCAL_SIDE = 1 << 15
LOCAL_BASIS_BYTES = 256 << 20
# Largest residual of a singular pair, as a share of the largest eigenvalue of X X^T.
LANCZOS_TOL = 1e-11
OVERSAMPLE = 10
RANDOMIZED_STEPS = 7
MAX_STEPS = 1000
RITZ_TOL = 1e-14
# Most vectors that the Krylov basis holds at a time.
MAX_BASIS = 120


class NotConverged(RuntimeError):
    """A solver reached its last step before its result settled."""


@dataclass
class Factorization:
    singular_values: np.ndarray
    factors: DataFrame          # product_idx, factors array<double>
    steps: int


def _add_blocks(gram, side, group, vals, dim):
    """``gram += B B^T`` where column ``g`` of ``B`` holds the cells of group ``g``."""
    if len(side) == 0:
        return
    width = max(1, (1 << 23) // dim)  # keep each dense block near 64 MB
    n_groups = int(group.max()) + 1
    for lo in range(0, n_groups, width):
        mask = (group >= lo) & (group < lo + width)
        block = np.zeros((dim, min(width, n_groups - lo)))
        np.add.at(block, (side[mask], group[mask] - lo), vals[mask])
        gram += block @ block.T


def _partial_gram(batches, dim, side_col, other_col):
    """Sum over groups of ``other_col`` of the outer products of their ``side_col`` columns.

    Input rows are sorted by ``other_col``, so a group is contiguous; the last
    group of a batch is carried into the next so that no group is split.
    """
    gram = np.zeros((dim, dim))
    carry = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    for batch in batches:
        if batch.num_rows == 0:
            continue
        side = np.concatenate([carry[0], batch.column(side_col).to_numpy(zero_copy_only=False).astype(np.int64)])
        other = np.concatenate([carry[1], batch.column(other_col).to_numpy(zero_copy_only=False).astype(np.int64)])
        vals = np.concatenate([carry[2], batch.column("rating").to_numpy(zero_copy_only=False).astype(np.float64)])
        group = np.concatenate([[0], np.cumsum(other[1:] != other[:-1])])
        last = int(np.searchsorted(group, group[-1], side="left"))
        _add_blocks(gram, side[:last], group[:last], vals[:last], dim)
        carry = (side[last:], other[last:], vals[last:])
    if len(carry[0]):
        _add_blocks(gram, carry[0], np.zeros(len(carry[0]), np.int64), carry[2], dim)
    return gram


def _gram(cells: DataFrame, dim: int, side_col: str, other_col: str) -> np.ndarray:
    """``X X^T`` over the ``side_col`` index (dimension ``dim``), summed on the executors."""
    grouped = cells.select(side_col, other_col, "rating").repartition(other_col).sortWithinPartitions(other_col)

    def partials(batches):
        g = _partial_gram(batches, dim, side_col, other_col)
        yield pa.RecordBatch.from_arrays([pa.array([g.tobytes()], type=pa.binary())], ["g"])

    return sum_partials(grouped.mapInArrow(partials, "g binary"), dim * dim).reshape(dim, dim)


def _top_eigen(gram: np.ndarray, rank: int):
    values, vectors = np.linalg.eigh(gram)
    order = np.argsort(values)[::-1][:rank]
    return np.clip(values[order], 0.0, None), vectors[:, order]


def _vectors_frame(spark, index_col: str, matrix: np.ndarray) -> DataFrame:
    n, k = matrix.shape
    offsets = pa.array(np.arange(0, n * k + 1, k, dtype=np.int32))
    table = pa.table({index_col: pa.array(np.arange(n, dtype=np.int64)),
                      "v": pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(matrix).ravel()))})
    return spark.createDataFrame(table)


def _factors_from_user_vectors(cells: DataFrame, v: DataFrame, rank: int) -> DataFrame:
    """``X V`` for user vectors ``v`` (``user_idx, v array``): join on user, sum per product."""
    sums = (cells.join(v, "user_idx")
                 .groupBy("product_idx")
                 .agg(*[F.sum(F.col("rating") * F.col("v")[j]).alias(f"f{j}") for j in range(rank)]))
    return sums.select("product_idx", F.array(*[F.col(f"f{j}") for j in range(rank)]).alias("factors"))


def gram_factorization(cells: DataFrame, n_products: int, n_users: int, rank: int = RANK) -> Factorization:
    spark = cells.sparkSession
    k = min(rank, n_products, n_users)
    if n_products <= n_users:
        gram = _gram(cells, n_products, "product_idx", "user_idx")
        values, vectors = _top_eigen(gram, k)
        vectors[np.diag(gram) == 0] = 0.0  # products with zero ratings only have no factors, not rounding noise
        sigma = np.sqrt(values)
        factors = _vectors_frame(spark, "product_idx", vectors * sigma).withColumnRenamed("v", "factors")
    else:
        values, vectors = _top_eigen(_gram(cells, n_users, "user_idx", "product_idx"), k)
        sigma = np.sqrt(values)
        # n_users x k numbers, bounded by GRAM_LIMIT x rank.
        v = F.broadcast(_vectors_frame(spark, "user_idx", vectors))
        factors = _factors_from_user_vectors(cells, v, k)
    return Factorization(sigma, factors, 1)


def lanczos_factorization(cells: DataFrame, n_products: int, n_users: int, rank: int = RANK, block: int = OVERSAMPLE + RANK,
                          max_basis: int | None = None, max_steps: int = MAX_STEPS) -> Factorization:
    """Exact truncated SVD by block Lanczos iteration over the smaller side, with thick restarts (Wu and Simon, 2000)."""
    spark = cells.sparkSession
    side, other = ("product_idx", "user_idx") if n_products <= n_users else ("user_idx", "product_idx")
    n = min(n_products, n_users)
    k, b = min(rank, n), min(block, n)
    limit = min(n, max_basis or max(LOCAL_BASIS_BYTES // (8 * n), 3 * (k + b)))
    # A group is bounded by the smaller side.
    rows = cells.groupBy(other).agg(F.collect_list(F.struct(F.col(side).cast("int").alias("i"), "rating")).alias("c"))
    blocks = pack_design(rows.select(F.lit(0).alias("y"), F.col("c.i").alias("idx"), F.col("c.rating").alias("val"))).persist()

    def multiplied(q: np.ndarray) -> np.ndarray:
        shared, width = spark.sparkContext.broadcast(q), q.shape[1]

        def partials(batches):
            total = np.zeros((n, width))
            for _, idx, val, group in _blocks(batches):
                for j in range(width):
                    sums = np.bincount(group, weights=val * shared.value[idx, j])
                    total[:, j] += np.bincount(idx, weights=val * sums[group], minlength=n)
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], type=pa.binary())], ["g"])

        found = sum_partials(blocks.mapInArrow(partials, "g binary"), n * width).reshape(n, width)
        shared.unpersist()
        return found

    newest = np.linalg.qr(np.random.default_rng(0).normal(size=(n, b)))[0]
    basis, small = np.zeros((n, 0)), np.zeros((0, 0))
    for step in range(1, max_steps + 1):
        z = multiplied(newest)
        basis = np.hstack([basis, newest])
        m, width = basis.shape[1], newest.shape[1]
        edge = basis.T @ z
        grown = np.zeros((m, m))
        grown[:m - width, :m - width] = small
        grown[:, m - width:], grown[m - width:, :] = edge, edge.T
        small = grown
        rest = z - basis @ edge
        rest -= basis @ (basis.T @ rest)
        full = m + width > limit
        if m <= 20 * b or step % 5 == 0 or full:
            values, vectors = np.linalg.eigh(small)
            values, vectors = values[::-1], vectors[:, ::-1]
            residuals = np.linalg.norm(rest @ vectors[m - width:, :k], axis=0)
            if m == n or residuals.max() <= LANCZOS_TOL * max(values[0], 1e-300):
                break
            if full and m + width <= n or full and m > k + b:
                kept = min(k + b, m)
                basis, small = basis @ vectors[:, :kept], np.diag(values[:kept])
        newest = np.linalg.qr(rest)[0][:, :n - basis.shape[1]]
        newest = np.linalg.qr(newest - basis @ (basis.T @ newest))[0]
    else:
        raise NotConverged(f"singular vectors still change after {max_steps} steps")
    values, v = np.clip(values[:k], 0.0, None), basis @ vectors[:, :k]
    # One more product leaves exact zeros where a row has no ratings.
    v = np.divide(multiplied(v), values, out=np.zeros((n, k)), where=values > 0)
    blocks.unpersist()
    sigma = np.sqrt(values)
    if side == "product_idx":
        factors = _vectors_frame(spark, side, v * sigma).withColumnRenamed("v", "factors")
    else:
        factors = _factors_from_user_vectors(cells, F.broadcast(_vectors_frame(spark, side, v)), k)
    return Factorization(sigma, factors, step)


def _gaussian(seed: int, index_col: str, j: int):
    """Standard normal from a hash of (seed, index, column): independent of partitioning."""
    def uniform(salt):
        h = F.xxhash64(F.lit(seed), F.col(index_col), F.lit(j), F.lit(salt))
        return (F.shiftright(h, 11).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") + 0.5) / float(1 << 53)
    return F.sqrt(-2.0 * F.log(uniform(1))) * F.cos(2.0 * np.pi * uniform(2))


def _block_gram(df: DataFrame, cols: list[str]) -> np.ndarray:
    """``B^T B`` of a tall block stored as columns: each partition adds its rows' product."""
    b = len(cols)

    def partials(batches):
        g = np.zeros((b, b))
        for batch in batches:
            if batch.num_rows:
                m = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in cols]).astype(np.float64)
                g += m.T @ m
        yield pa.RecordBatch.from_arrays([pa.array([g.tobytes()], type=pa.binary())], ["g"])

    return sum_partials(df.select(*cols).mapInArrow(partials, "g binary"), b * b).reshape(b, b)


def _combine(df: DataFrame, key: str, cols: list[str], matrix: np.ndarray, out: str) -> DataFrame:
    """Columns ``out0..`` = ``df[cols] @ matrix`` for a small dense matrix, row block by row block."""
    k = matrix.shape[1]
    names = [f"{out}{j}" for j in range(k)]
    schema = pa.schema([(key, pa.int64())] + [(n, pa.float64()) for n in names])

    def apply(batches):
        for batch in batches:
            m = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in cols]).astype(np.float64)
            r = m @ matrix if batch.num_rows else np.zeros((0, k))
            arrays = [batch.column(key).cast(pa.int64())] + [pa.array(r[:, j]) for j in range(k)]
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    ddl = ", ".join([f"{key} bigint"] + [f"{n} double" for n in names])
    return df.select(key, *cols).mapInArrow(apply, ddl)


def _orthonormalize(df: DataFrame, key: str, cols: list[str], out: str) -> tuple[DataFrame, int]:
    """Orthonormal basis of the span of ``cols`` (eigen-decomposition of the Gram matrix)."""
    g = _block_gram(df, cols)
    values, vectors = np.linalg.eigh(g)
    keep = values > max(values.max(), 0.0) * 1e-12
    transform = vectors[:, keep] / np.sqrt(values[keep])
    return _combine(df, key, cols, transform[:, ::-1], out), int(keep.sum())


def _largest(values: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest values in falling order, filled up with zeros where the matrix has a lower rank."""
    top = np.sort(values)[::-1][:k]
    return np.append(top, np.zeros(k - len(top)))


def _leading(gram: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values and vectors (as columns) of the ``k`` leading components; missing ones are zero."""
    values, vectors = np.linalg.eigh(gram)
    order = np.argsort(values)[::-1][:k]
    vectors = np.hstack([vectors[:, order], np.zeros((len(gram), k - len(order)))])
    return np.sqrt(np.clip(_largest(values, k), 0.0, None)), vectors


def _multiply(cells: DataFrame, block: DataFrame, from_key: str, to_key: str, cols: list[str], out: str) -> DataFrame:
    return (cells.join(block, from_key)
                 .groupBy(to_key)
                 .agg(*[F.sum(F.col("rating") * F.col(c)).alias(f"{out}{j}") for j, c in enumerate(cols)]))


def subspace_factorization(cells: DataFrame, users: DataFrame, n_products: int, n_users: int,
                           rank: int = RANK, oversample: int = OVERSAMPLE, seed: int = 0,
                           steps: int | None = None, tol: float = RITZ_TOL,
                           max_steps: int = MAX_STEPS) -> Factorization:
    """Subspace iteration; ``steps`` fixed (randomised) or ``None`` (until Ritz values settle)."""
    checkpoint_dir(cells.sparkSession)
    k = min(rank, n_products, n_users)
    b = min(k + oversample, n_products, n_users)
    q = users.select("user_idx", *[_gaussian(seed, "user_idx", j).alias(f"q{j}") for j in range(b)])
    q, width = _orthonormalize(q, "user_idx", [f"q{j}" for j in range(b)], "q")
    q = q.checkpoint(eager=True)
    previous = None
    step = 0
    limit = steps if steps is not None else max_steps
    if b >= n_users:
        # Q spans the whole user space: X Q already holds every singular triplet.
        limit, steps = 0, 0
    elif b >= n_products:
        # One step turns Q into a basis of X's row space, after which X Q is exact.
        limit, steps = 1, 1
    while True:
        qcols = [f"q{j}" for j in range(width)]
        y = _multiply(cells, q, "user_idx", "product_idx", qcols, "y").checkpoint(eager=True)
        ycols = [f"y{j}" for j in range(width)]
        ritz = _largest(np.linalg.eigvalsh(_block_gram(y, ycols)), k)
        settled = previous is not None and np.all(np.abs(ritz - previous) <= tol * max(ritz[0], 1e-300))
        if step >= limit or (steps is None and settled):
            if steps is None and not settled:
                raise NotConverged(f"singular values still change after {step} steps")
            break
        previous = ritz
        z = _multiply(cells, y, "product_idx", "user_idx", ycols, "z")
        q, width = _orthonormalize(z, "user_idx", [f"z{j}" for j in range(width)], "q")
        q = q.checkpoint(eager=True)
        step += 1
    # Rayleigh-Ritz: with Q orthonormal, the SVD of Y = X Q gives X's top singular triplets.
    sigma, vectors = _leading(_block_gram(y, ycols), k)
    factors = _combine(y, "product_idx", ycols, vectors, "f")
    factors = factors.select("product_idx", F.array(*[F.col(f"f{j}") for j in range(k)]).alias("factors"))
    return Factorization(sigma, factors, step)


def _cross(df: DataFrame, left: list[str], right: list[str]) -> np.ndarray:
    """``L^T R`` for two column blocks of the same rows, summed over partitions."""
    a, b = len(left), len(right)

    def partials(batches):
        g = np.zeros((a, b))
        for batch in batches:
            if batch.num_rows:
                lm = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in left])
                rm = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in right])
                g += lm.astype(np.float64).T @ rm.astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array([g.tobytes()], type=pa.binary())], ["g"])

    return sum_partials(df.select(*left, *right).mapInArrow(partials, "g binary"), a * b).reshape(a, b)


def _minus_projection(df: DataFrame, key: str, basis: list[str], cols: list[str], coef: np.ndarray,
                      out: str) -> DataFrame:
    """Columns ``out0..`` = ``df[cols] - df[basis] @ coef``, keeping ``key`` and the basis columns."""
    names = [f"{out}{j}" for j in range(len(cols))]
    schema = pa.schema([(key, pa.int64())] + [(c, pa.float64()) for c in basis + names])

    def apply(batches):
        for batch in batches:
            k = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in basis]).astype(np.float64)
            z = np.column_stack([batch.column(c).to_numpy(zero_copy_only=False) for c in cols]).astype(np.float64)
            r = z - k @ coef if batch.num_rows else z
            arrays = ([batch.column(key).cast(pa.int64())] + [batch.column(c).cast(pa.float64()) for c in basis]
                      + [pa.array(r[:, j]) for j in range(len(cols))])
            yield pa.RecordBatch.from_arrays(arrays, schema=schema)

    ddl = ", ".join([f"{key} bigint"] + [f"{c} double" for c in basis + names])
    return df.select(key, *basis, *cols).mapInArrow(apply, ddl)


def krylov_factorization(cells: DataFrame, users: DataFrame, n_products: int, n_users: int,
                         rank: int = RANK, block: int = OVERSAMPLE + RANK, seed: int = 0,
                         tol: float = RITZ_TOL, max_blocks: int = MAX_STEPS, max_basis: int = MAX_BASIS) -> Factorization:
    """Exact truncated SVD by block Krylov iteration with Rayleigh-Ritz (Musco and Musco, 2015).

    The basis ``K`` over users grows by one block per step (``X^T X`` applied
    to the newest block, orthogonalised twice against ``K`` and itself); ``Y =
    X K`` grows alongside on the product side.  The top singular triplets of
    ``X`` restricted to ``span(K)`` come from the small matrix ``Y^T Y``, and
    converge far faster than plain subspace iteration on flat spectra.  Both
    tall blocks stay distributed; only ``m x m`` matrices reach the driver.

    The basis never holds more than ``max_basis`` vectors.  Where the next block
    would not fit, the basis is first turned into the leading approximations of
    singular vectors and cut to those (a thick restart, Wu and Simon, 2000).
    The next block then continues the same Krylov space.
    """
    checkpoint_dir(cells.sparkSession)
    k = min(rank, n_products, n_users)
    b = max(1, min(block, n_products, n_users))
    start = users.select("user_idx", *[_gaussian(seed, "user_idx", j).alias(f"g{j}") for j in range(b)])
    q, width = _orthonormalize(start, "user_idx", [f"g{j}" for j in range(b)], "k")
    basis = q.checkpoint(eager=True)
    kcols = [f"k{j}" for j in range(width)]
    newest = kcols
    y = _multiply(cells, basis, "user_idx", "product_idx", kcols, "y").checkpoint(eager=True)
    ycols = [f"y{j}" for j in range(width)]
    previous, restarted = None, False
    steps = 0
    while True:
        values = _largest(np.linalg.eigvalsh(_block_gram(y, ycols)), k)
        settled = previous is not None and np.all(np.abs(values - previous) <= tol * max(values[0], 1e-300))
        # Blocks after the first lie in X's row space: once they cover the product side (or the
        # basis covers every user) the Krylov space holds all singular triplets.
        complete = not restarted and (len(kcols) >= n_users or len(kcols) - b >= n_products)
        if settled or complete:
            break
        if steps >= max_blocks:
            raise NotConverged(f"singular values still change after {steps} blocks")
        previous = values
        last_y = y.select("product_idx", *[F.col(c) for c in ycols[-len(newest):]])
        z = _multiply(cells, last_y, "product_idx", "user_idx", ycols[-len(newest):], "z")
        zcols = [f"z{j}" for j in range(len(newest))]
        joined = basis.join(z, "user_idx", "left").na.fill(0.0, subset=zcols)
        for _ in range(2):
            coef = _cross(joined, kcols, zcols)
            joined = _minus_projection(joined, "user_idx", kcols, zcols, coef, "w")
            zcols = [f"w{j}" for j in range(len(newest))]
            joined = joined.select("user_idx", *kcols, *[F.col(c).alias(f"z{j}") for j, c in enumerate(zcols)])
            zcols = [f"z{j}" for j in range(len(newest))]
            joined = joined.checkpoint(eager=True)
        grown, added = _orthonormalize(joined, "user_idx", zcols, "n")
        if added == 0:
            break
        if len(kcols) + added > max_basis:
            kept = min(k + b, max_basis - added)
            turn = _leading(_block_gram(y, ycols), kept)[1]
            basis, y = _combine(basis, "user_idx", kcols, turn, "k"), _combine(y, "product_idx", ycols, turn, "y")
            kcols, ycols = [f"k{j}" for j in range(kept)], [f"y{j}" for j in range(kept)]
            restarted = True
        offset = len(kcols)
        new_cols = [f"k{offset + j}" for j in range(added)]
        fresh = grown.select("user_idx", *[F.col(f"n{j}").alias(c) for j, c in enumerate(new_cols)])
        basis = basis.join(fresh, "user_idx").checkpoint(eager=True)
        kcols, newest = kcols + new_cols, new_cols
        y_new = _multiply(cells, fresh, "user_idx", "product_idx", new_cols, "t")
        y_new = y_new.select("product_idx", *[F.col(f"t{j}").alias(f"y{offset + j}") for j in range(added)])
        y = y.join(y_new, "product_idx", "left").na.fill(0.0).checkpoint(eager=True)
        ycols = ycols + [f"y{offset + j}" for j in range(added)]
        steps += 1
    sigma, vectors = _leading(_block_gram(y, ycols), k)
    factors = _combine(y, "product_idx", ycols, vectors, "f")
    factors = factors.select("product_idx", F.array(*[F.col(f"f{j}") for j in range(k)]).alias("factors"))
    return Factorization(sigma, factors, steps)


def fix_signs(factors: DataFrame, ids: DataFrame, rank: int) -> DataFrame:
    """Flip components so their largest-magnitude entry is positive (ties: smallest id).

    ``factors`` has ``product_idx, factors``; ``ids`` maps ``product_idx`` to
    ``product_id``.  Returns ``product_id, factors``.
    """
    named = factors.join(ids, "product_idx")
    if rank == 0:
        return named.select("product_id", "factors")
    picks = named.agg(*[F.min(F.struct((-F.abs(F.col("factors")[j])).alias("m"), F.col("product_id").alias("id"),
                                      F.signum(F.col("factors")[j]).alias("s"))).alias(f"c{j}")
                        for j in range(rank)]).first()
    signs = [(-1.0 if picks[f"c{j}"]["s"] < 0 else 1.0) for j in range(rank)]
    flipped = F.array(*[F.col("factors")[j] * F.lit(signs[j]) for j in range(rank)])
    return named.select("product_id", flipped.alias("factors"))


def factorize(cells: DataFrame, users: DataFrame, n_products: int, n_users: int, rank: int = RANK,
              gram_limit: int = GRAM_LIMIT) -> Factorization:
    """The exact truncated SVD: the Gram way when small enough, else iteration to convergence.

    A matrix without rows or columns has no singular values and no factors.
    """
    if min(n_products, n_users) == 0:
        empty = cells.sparkSession.createDataFrame([], "product_idx bigint, factors array<double>")
        return Factorization(np.zeros(0), empty, 0)
    if min(n_products, n_users) <= gram_limit:
        return gram_factorization(cells, n_products, n_users, rank)
    if min(n_products, n_users) <= LOCAL_SIDE:
        return lanczos_factorization(cells, n_products, n_users, rank)
    return krylov_factorization(cells, users, n_products, n_users, rank=rank)
