"""L2-regularised multinomial logistic regression, fitted on Spark.

Objective (C is the inverse regularisation strength, n the number of rows)::

    mean_i  -ln softmax(W x_i + b)[y_i]   +   sum_c |w_c|^2 / (2 C n)

Intercepts are unpenalised and there are no class weights.  With two labels
the model has one weight vector, for the later label against the earlier.

Models are fitted by limited-memory BFGS (Liu and Nocedal, 1989) with a
backtracking Armijo line search.  For up to ``NEWTON_SIZE`` parameters its steps
start from the matrix of second derivatives, which one or two passes over the
rows sum up; the other passes only sum gradients.  Only model-sized vectors (classes x
vocabulary) live on the driver.  Each loss/gradient evaluation is one Spark
job: every partition of the cached feature rows computes its partial sums
with NumPy inside ``mapInArrow`` and ``sum_partials`` adds them up.
Before broadcasting the coefficients their size is checked; past
``max_broadcast_bytes`` the evaluation runs as two shuffle joins keyed by
term instead.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import checkpoint_dir, shuffle_partitions

# Tasks run this module's NumPy kernels even where the package is not installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITER = 3000
MAX_BROADCAST_BYTES = 512 * 1024 * 1024
# Up to this many parameters the matrix of second derivatives is summed and solved (32 MB at most).
NEWTON_SIZE = 2048
# Summing that matrix takes far longer than a gradient, so it serves at least so many steps.
CURVATURE_STEPS = 8
SHORTEST_STEP = 1e-9
# Models up to this many parameters keep a longer L-BFGS history (fewer passes).
LONG_MEMORY_SIZE = 1 << 22


@dataclass
class FitResult:
    labels: list[str]
    coef: np.ndarray          # (n_vectors, n_features)
    intercept: np.ndarray     # (n_vectors,)
    n_rows: int
    c: float
    loss: float
    penalty: float
    iterations: int
    grad_norm: float

    @property
    def objective(self) -> float:
        return self.loss + self.penalty


def label_index(labels: list[str]):
    """The place of column ``label`` in ``labels``, from 0."""
    return (F.array_position(F.array(*[F.lit(l) for l in labels]), F.col("label")) - 1).cast("int")


def design_rows(features: DataFrame, labelled: DataFrame, vocab: DataFrame, labels: list[str]) -> DataFrame:
    """One row per document: ``doc_id, y, idx array<int>, val array<double>``.

    ``features`` is long ``doc_id, term, weight``; documents without terms get
    empty arrays (they still count in the loss).  A row holds one document's
    terms, so it is bounded by the document length.
    """
    terms = (features.join(vocab.select("term", "term_index"), "term")
                     .groupBy("doc_id")
                     .agg(F.sort_array(F.collect_list(F.struct("term_index", "weight"))).alias("_x")))
    return (labelled.select("doc_id", label_index(labels).alias("y"))
                    .join(terms, "doc_id", "left")
                    .select("doc_id", "y",
                            F.coalesce(F.col("_x.term_index"), F.array().cast("array<int>")).alias("idx"),
                            F.coalesce(F.col("_x.weight"), F.array().cast("array<double>")).alias("val")))


# Numbers of a summed vector that one task adds up.
SUM_CHUNK = 1 << 20
# Partial vectors of at most this many bytes in all go straight to the driver.
COLLECT_BYTES = 16 << 20
# Larger ones come from so many tasks for each core.
TASKS_PER_CORE = 2


def sum_partials(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of one packed float64 vector (column ``g``) per partition.

    Small partials are added on the driver, which saves a shuffle.  Larger ones
    are cut into chunks that are added on the executors, so the driver receives
    one vector whatever the number of partitions.  A task adds up the partials
    of several partitions before they are shuffled, so what is shuffled depends
    on the number of cores and not on that of the rows.
    """
    total = np.zeros(size)
    rows = parts.rdd
    if rows.getNumPartitions() * size * 8 <= COLLECT_BYTES:
        for vector in parts.toArrow().column("g"):
            total += np.frombuffer(vector.as_buffer(), dtype=np.float64)
        return total
    chunk = SUM_CHUNK

    def cut(row):
        vector = np.frombuffer(row[0], dtype=np.float64)
        return [(k, vector[k:k + chunk]) for k in range(0, len(vector), chunk)]

    merged = rows.coalesce(TASKS_PER_CORE * rows.context.defaultParallelism)
    for k, part in merged.flatMap(cut).reduceByKey(np.add, numPartitions=-(-max(size, 1) // chunk)).collect():
        total[k:k + len(part)] = part
    return total


def _logits(idx_rows, idx, val, n, coef, intercept):
    z = np.empty((n, coef.shape[0]))
    for k in range(coef.shape[0]):
        z[:, k] = np.bincount(idx_rows, weights=val * coef[k, idx], minlength=n) + intercept[k]
    return z


def _full_logits(z, binary):
    return np.hstack([np.zeros((z.shape[0], 1)), z]) if binary else z


# Documents are packed into blocks of at most this many stored weights: under 1 MB, which passes to Python fastest.
BLOCK_WEIGHTS = 1 << 16

BLOCK_SCHEMA = pa.schema([("y", pa.binary()), ("offsets", pa.binary()), ("idx", pa.binary()), ("val", pa.binary())])


def _pack(batches):
    """Design rows -> compact CSR blocks (little-endian bytes), decoded cheaply on every pass."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        y = batch.column("y").to_numpy(zero_copy_only=False).astype(np.int32)
        offsets = batch.column("idx").offsets.to_numpy().astype(np.int64)
        offsets = offsets - offsets[0]
        idx = batch.column("idx").flatten().to_numpy(zero_copy_only=False).astype(np.int32)
        val = batch.column("val").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        start = 0
        while start < len(y):
            stop = int(np.searchsorted(offsets, offsets[start] + BLOCK_WEIGHTS, side="right")) - 1
            stop = min(max(stop, start + 1), len(y))
            lo, hi = offsets[start], offsets[stop]
            cols = [y[start:stop].tobytes(), (offsets[start:stop + 1] - lo).tobytes(),
                    idx[lo:hi].tobytes(), val[lo:hi].tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([c], type=pa.binary()) for c in cols], schema=BLOCK_SCHEMA)
            start = stop


def pack_design(rows: DataFrame) -> DataFrame:
    return rows.select("y", "idx", "val").mapInArrow(_pack, "y binary, offsets binary, idx binary, val binary")


def _blocks(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            y = np.frombuffer(batch.column("y")[i].as_py(), dtype=np.int32).astype(np.int64)
            offsets = np.frombuffer(batch.column("offsets")[i].as_py(), dtype=np.int64)
            idx = np.frombuffer(batch.column("idx")[i].as_py(), dtype=np.int32).astype(np.int64)
            val = np.frombuffer(batch.column("val")[i].as_py(), dtype=np.float64)
            rows = np.repeat(np.arange(len(y)), np.diff(offsets))
            yield y, idx, val, rows


def _partial_sums(batches, coef, intercept, binary):
    """Loss sum and gradient sums (unscaled) of one partition's packed blocks."""
    n_vec, n_feat = coef.shape
    grad_w = np.zeros((n_vec, n_feat))
    grad_b = np.zeros(n_vec)
    loss = 0.0
    for y, idx, val, rows in _blocks(batches):
        n = len(y)
        z = _full_logits(_logits(rows, idx, val, n, coef, intercept), binary)
        zmax = z.max(axis=1, keepdims=True)
        log_norm = zmax[:, 0] + np.log(np.exp(z - zmax).sum(axis=1))
        loss += float(np.sum(log_norm - z[np.arange(n), y]))
        resid = np.exp(z - log_norm[:, None])
        resid[np.arange(n), y] -= 1.0
        if binary:
            resid = resid[:, 1:]
        for k in range(n_vec):
            grad_w[k] += np.bincount(idx, weights=val * resid[rows, k], minlength=n_feat)
        grad_b += resid.sum(axis=0)
    return loss, grad_w, grad_b


def _class_pairs(n_vec: int, binary: bool) -> list[tuple[int, int]]:
    """Pairs of class vectors whose second derivatives are summed.

    With softmax classes all derivatives of a row add up to zero, so those of the last class follow from the others.
    """
    free = n_vec if binary else n_vec - 1
    return [(a, b) for a in range(free) for b in range(a, free)]


def _partial_curvature(batches, coef, intercept, binary):
    """Second-derivative sums of one partition, one block for each of ``_class_pairs``; the intercept is a last, constant feature."""
    n_vec, n_feat = coef.shape
    weights = np.hstack([coef, intercept[:, None]])
    pairs = _class_pairs(n_vec, binary)
    curve = np.zeros((len(pairs), n_feat + 1, n_feat + 1))
    # Without weights yet, all rows have the same probabilities, and the blocks differ only by a factor.
    start = not weights.any()
    for y, idx, val, rows in _blocks(batches):
        size = max(1, (1 << 22) // (n_feat + 1))
        for lo in range(0, len(y), size):
            here = slice(*np.searchsorted(rows, [lo, lo + size]))
            x = np.zeros((min(size, len(y) - lo), n_feat + 1))
            x[rows[here] - lo, idx[here]] = val[here]
            x[:, -1] = 1.0
            z = _full_logits(x @ weights.T, binary)
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            if binary:
                p = p[:, 1:]
            # Steps are corrected by the gradients that follow, so their matrix may be rounded.
            x = x.astype(np.float32)
            if start:
                curve += np.array([p[0, a] * ((a == b) - p[0, b]) for a, b in pairs])[:, None, None] * (x.T @ x)
                continue
            for k, (a, b) in enumerate(pairs):
                curve[k] += x.T @ (x * (p[:, a] * ((a == b) - p[:, b])).astype(np.float32)[:, None])
    return curve.ravel()


def _inverse_curvature(evaluator: _Evaluator, x: np.ndarray) -> np.ndarray:
    """Inverse of the objective's second derivatives at ``x``, summed over all rows in one pass."""
    n_vec, n_feat, binary = evaluator.n_vec, evaluator.n_feat, evaluator.binary
    size, wide = n_vec * (n_feat + 1), n_feat + 1
    pairs = _class_pairs(n_vec, binary)
    shared = evaluator.sc.broadcast((x[:n_vec * n_feat].reshape(n_vec, n_feat), x[n_vec * n_feat:]))

    def partials(batches):
        found = _partial_curvature(batches, *shared.value, binary)
        yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], type=pa.binary())], ["g"])

    total = sum_partials(evaluator.blocks.mapInArrow(partials, "g binary"), len(pairs) * wide * wide) / evaluator.n
    shared.unpersist()
    hessian = np.zeros((n_vec, wide, n_vec, wide))
    for (a, b), block in zip(pairs, total.reshape(-1, wide, wide)):
        hessian[a, :, b, :] = hessian[b, :, a, :] = block
    if not binary:
        hessian[:-1, :, -1, :] = -hessian[:-1, :, :-1, :].sum(axis=2)
        hessian[-1] = -hessian[:-1].sum(axis=0)
        hessian[:, -1, :, -1] += 1.0  # equal shifts of all intercepts change nothing: keep them out of the step
    penalised = np.tile(np.append(np.ones(n_feat), 0.0), n_vec) / (evaluator.c * evaluator.n)
    places = np.arange(size).reshape(n_vec, wide)
    order = np.append(places[:, :-1], places[:, -1])  # all weights come before the intercepts
    return np.linalg.inv(hessian.reshape(size, size) + np.diag(penalised))[np.ix_(order, order)]


def _term_vectors(coef: np.ndarray) -> pa.Table:
    """``term_index, w``: one row per term with its weight in every class vector (model-sized, via Arrow)."""
    n_vec, n_feat = coef.shape
    offsets = pa.array(np.arange(0, n_vec * n_feat + 1, n_vec, dtype=np.int32))
    weights = pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(coef.T, dtype=np.float64).ravel()))
    return pa.table({"term_index": pa.array(np.arange(n_feat, dtype=np.int32)), "w": weights})


class _Evaluator:
    """Loss and gradient of the objective over cached design rows, which may be packed already where the coefficients are broadcast."""

    def __init__(self, rows: DataFrame, n_rows: int, n_vec: int, n_feat: int, c: float, binary: bool,
                 max_broadcast_bytes: int):
        self.rows = rows
        self.n = n_rows
        self.n_vec = n_vec
        self.n_feat = n_feat
        self.c = c
        self.binary = binary
        self.sc = rows.sparkSession.sparkContext
        self.use_broadcast = (n_vec * (n_feat + 1) * 8) <= max_broadcast_bytes
        self._cells = None
        packed = "offsets" in rows.columns
        self.blocks = (rows if packed else pack_design(rows).persist()) if self.use_broadcast else None

    def _sums_broadcast(self, coef, intercept):
        shared = self.sc.broadcast((coef, intercept))
        binary = self.binary
        size = self.n_vec * (self.n_feat + 1) + 1

        def partials(batches):
            w, b = shared.value
            loss, gw, gb = _partial_sums(batches, w, b, binary)
            packed = np.concatenate([[loss], gw.ravel(), gb]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([packed.tobytes()], type=pa.binary())], ["g"])

        total = sum_partials(self.blocks.mapInArrow(partials, "g binary"), size)
        shared.unpersist()
        return total[0], total[1:1 + self.n_vec * self.n_feat].reshape(self.n_vec, self.n_feat), total[-self.n_vec:]

    def _sums_join(self, coef, intercept):
        """The same sums with coefficients joined by term: two shuffles, no broadcast."""
        spark = self.rows.sparkSession
        if self._cells is None:
            self._cells = (self.rows.select("doc_id", F.explode(F.arrays_zip("idx", "val")).alias("e"))
                               .select("doc_id", F.col("e.idx").alias("term_index"), F.col("e.val").alias("val"))
                               .persist())
        cells = self._cells
        coef_rows = spark.createDataFrame(_term_vectors(coef))
        logits = (cells.join(coef_rows, "term_index").groupBy("doc_id")
                       .agg(*[F.sum(F.col("val") * F.col("w")[k]).alias(f"z{k}") for k in range(self.n_vec)]))
        docs = self.rows.select("doc_id", "y").join(logits, "doc_id", "left").na.fill(0.0)
        zs = [F.col(f"z{k}") + F.lit(float(intercept[k])) for k in range(self.n_vec)]
        if self.binary:
            zs = [F.lit(0.0)] + zs
        top = F.greatest(*zs)
        lse = top + F.log(sum((F.exp(z - top) for z in zs), F.lit(0.0)))
        z_true = F.element_at(F.array(*zs), F.col("y") + 1)
        first = 1 if self.binary else 0
        resid = [F.exp(zs[k] - lse) - (F.col("y") == k).cast("double") for k in range(first, len(zs))]
        scored = docs.select("doc_id", (lse - z_true).alias("l"),
                             *[r.alias(f"r{k}") for k, r in enumerate(resid)]).persist()
        sums = scored.agg(F.sum("l"), *[F.sum(f"r{k}") for k in range(self.n_vec)]).first()
        grads = (cells.join(scored, "doc_id").groupBy("term_index")
                      .agg(*[F.sum(F.col("val") * F.col(f"r{k}")).alias(f"g{k}") for k in range(self.n_vec)])
                      .toPandas())
        scored.unpersist()
        gw = np.zeros((self.n_vec, self.n_feat))
        for k in range(self.n_vec):
            gw[k, grads["term_index"].to_numpy()] = grads[f"g{k}"].to_numpy()
        return float(sums[0]), gw, np.array([float(v) for v in sums[1:]])

    def __call__(self, x):
        coef = x[: self.n_vec * self.n_feat].reshape(self.n_vec, self.n_feat)
        intercept = x[self.n_vec * self.n_feat:]
        if self.use_broadcast:
            loss, gw, gb = self._sums_broadcast(coef, intercept)
        else:
            loss, gw, gb = self._sums_join(coef, intercept)
        scale = 1.0 / (self.c * self.n)
        f = loss / self.n + 0.5 * scale * float(np.sum(coef * coef))
        g = np.concatenate([(gw / self.n + scale * coef).ravel(), gb / self.n])
        return f, g, loss / self.n


def lbfgs(fun, x0, max_iter=MAX_ITER, memory=10, gtol=1e-10, ftol=1e-14, inverse_curvature=None):
    """Minimise ``fun`` (returning value, gradient, extra) from ``x0``.

    Returns ``(x, f, g, extra, iterations)``.  Stops when the largest gradient
    component falls below ``gtol`` or the relative decrease below ``ftol``.
    Steps start from the matrix that ``inverse_curvature`` gives for a point, if
    there is such a function.  It is asked again only if the gradient does not
    halve in each of ``CURVATURE_STEPS`` steps on average.  Such steps tell how
    far away the minimum is, so they go on until they are shorter than
    ``SHORTEST_STEP`` or rounding keeps the gradient from shrinking.
    """
    x = x0.copy()
    f, g, extra = fun(x)
    s_hist, y_hist, rho_hist = [], [], []
    it = 0
    inverse, due, halved = None, 0.0, 0.0
    rounding = 1e-15 if inverse_curvature else 0.0  # full steps end where the value no longer tells points apart
    for it in range(1, max_iter + 1):
        largest = np.max(np.abs(g))
        if largest <= gtol and (not inverse_curvature or largest >= halved):
            break
        halved = largest / 2
        if inverse_curvature and (it - 1) % CURVATURE_STEPS == 0:
            if inverse is None or largest > due:
                inverse = inverse_curvature(x)
                s_hist, y_hist, rho_hist = [], [], []
            due = largest / 2 ** CURVATURE_STEPS
        q = g.copy()
        alphas = []
        for s, y, rho in zip(reversed(s_hist), reversed(y_hist), reversed(rho_hist)):
            a = rho * np.dot(s, q)
            alphas.append(a)
            q -= a * y
        if inverse is not None:
            q = inverse @ q
        elif s_hist:
            q *= np.dot(s_hist[-1], y_hist[-1]) / np.dot(y_hist[-1], y_hist[-1])
        else:
            q /= max(np.linalg.norm(g), 1e-12)
        for (s, y, rho), a in zip(zip(s_hist, y_hist, rho_hist), reversed(alphas)):
            b = rho * np.dot(y, q)
            q += (a - b) * s
        if inverse is not None and np.max(np.abs(q)) <= SHORTEST_STEP:
            break
        direction = -q
        slope = float(np.dot(g, direction))
        if slope >= 0:
            direction, slope = -g, -float(np.dot(g, g))
            s_hist, y_hist, rho_hist = [], [], []
        step = 1.0
        while True:
            x_new = x + step * direction
            f_new, g_new, extra_new = fun(x_new)
            if f_new <= f + 1e-4 * step * slope + rounding * abs(f) or step < 1e-20:
                break
            step *= 0.5
        s_vec, y_vec = x_new - x, g_new - g
        sy = float(np.dot(s_vec, y_vec))
        if sy > 1e-16:
            s_hist.append(s_vec)
            y_hist.append(y_vec)
            rho_hist.append(1.0 / sy)
            if len(s_hist) > memory:
                s_hist.pop(0), y_hist.pop(0), rho_hist.pop(0)
        decrease = f - f_new
        x, f, g, extra = x_new, f_new, g_new, extra_new
        if decrease <= ftol * max(abs(f), 1.0) and np.max(np.abs(g)) <= 1e-6 and (not inverse_curvature or np.max(np.abs(g)) >= halved):
            break
    else:
        raise RuntimeError(f"the fit still improves after {max_iter} steps")
    return x, f, g, extra, it


def fit(rows: DataFrame, labels: list[str], n_features: int, c: float = 1.0, max_iter: int = MAX_ITER,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES, gtol: float = 1e-10,
        newton_size: int = NEWTON_SIZE) -> FitResult:
    """Fit on design rows (see ``design_rows``), of which one packed copy is cached.

    Where the coefficients are too large to broadcast, the rows themselves are checkpointed and cached.
    """
    checkpoint_dir(rows.sparkSession)
    binary = len(labels) == 2
    n_vec = 1 if binary else len(labels)
    newton = n_vec * (n_features + 1) <= min(newton_size, max_broadcast_bytes // 8)
    if n_vec * (n_features + 1) * 8 <= max_broadcast_bytes:
        if newton and rows.rdd.getNumPartitions() < rows.sparkSession.sparkContext.defaultParallelism:
            rows = rows.repartition(shuffle_partitions(rows.sparkSession))  # a pass is mostly arithmetic: use every core
        cached = pack_design(rows).persist()
        n_rows = int(cached.agg(F.sum(F.length("y"))).first()[0] or 0) // 4  # a label takes four bytes
    else:
        cached = rows.checkpoint(eager=True).persist()
        n_rows = cached.count()
    evaluator = _Evaluator(cached, n_rows, n_vec, n_features, c, binary, max_broadcast_bytes)
    x0 = np.zeros(n_vec * (n_features + 1))
    # The driver keeps 2 * memory vectors of the model's size.
    memory = 30 if x0.size <= LONG_MEMORY_SIZE else 10
    steps = {"ftol": 1e-15, "inverse_curvature": lambda x: _inverse_curvature(evaluator, x)} if newton else {}
    x, f, g, loss, iterations = lbfgs(evaluator, x0, max_iter=max_iter, gtol=gtol, memory=memory, **steps)
    cached.unpersist()
    coef = x[: n_vec * n_features].reshape(n_vec, n_features)
    intercept = x[n_vec * n_features:]
    if not binary:
        intercept = intercept - intercept.mean()
    return FitResult(labels=list(labels), coef=coef, intercept=intercept, n_rows=n_rows, c=c, loss=loss,
                     penalty=f - loss, iterations=iterations, grad_norm=float(np.max(np.abs(g))))
