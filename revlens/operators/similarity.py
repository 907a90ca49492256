"""Pearson similarity of item factors and each product's top-k neighbours.

Each factor vector is centred by its own mean and scaled to unit length, so
the Pearson correlation of two products is the dot product of their
normalised vectors; a constant vector has no correlation (null).

Top-k never materialises the n^2 pairs.  When the normalised factor matrix
is within ``max_broadcast_bytes`` (checked from the product count before
anything is shipped) it is broadcast once and every task scores its own
products against it in NumPy blocks, emitting only k rows per product.
Beyond that bound products are grouped into clusters of like factors, and a
product is only compared with clusters that can hold one of its best k
(``ClusterSearch``).

Order: correlation descending (equal after rounding to 12 decimals counts as
a tie), ties by other id ascending, nulls last; a product is excluded by id.
"""

from __future__ import annotations

import sys
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import shuffle_partitions

# Tasks run this module's NumPy kernels even where the package is not installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

K = 9
TIE_DECIMALS = 12
MAX_BROADCAST_BYTES = 256 * 1024 * 1024
BLOCK_ROWS = 4096
MAX_CENTRES = 2048
# Pairs that a task holds at a time (about 100 MB).
PAIR_SLICE = 1 << 20
# Blocks are numbered within their cluster below this.
_BLOCKS = 1 << 32
# Correlations that tie after rounding differ by less than this in distance; it also covers rounding errors.
_SLACK = 1e-5
# Query rows scored together: the score block stays near 2^24 doubles (128 MB).
_SCORE_BLOCK = 1 << 24


def normalized_factors(factors: DataFrame) -> DataFrame:
    """``product_id, unit``: centred, unit-length factors; null for a constant vector."""
    mean = F.aggregate("factors", F.lit(0.0), lambda acc, x: acc + x) / F.size("factors")
    centred = F.transform("factors", lambda x: x - F.col("_mean"))
    norm = F.sqrt(F.aggregate("_c", F.lit(0.0), lambda acc, x: acc + x * x))
    return (factors.withColumn("_mean", mean).withColumn("_c", centred)
                   .withColumn("_norm", norm)
                   .select("product_id", F.when((F.array_min("factors") < F.array_max("factors")) & (F.col("_norm") > 0), F.transform("_c", lambda x: x / F.col("_norm")))
                           .alias("unit")))


def all_pairs(factors: DataFrame, block_rows: int = BLOCK_ROWS, max_broadcast_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``product_id, other_id, corr`` for every ordered pair of distinct products.

    The output itself is quadratic.  Where the factors can be sent to every
    task, it passes on a slice of the pairs at a time.  Beyond that they are
    produced block pair by block pair: products are numbered into blocks, each
    product is sent to every block it is compared with, and one task per block
    pair computes the dense product.
    """
    unit = normalized_factors(factors)
    width = factors.select(F.max(F.size("factors"))).first()[0] or 0
    if unit.count() * (width + 4) * 8 <= max_broadcast_bytes:
        return _pairs_broadcast(unit)
    unit = _blocked(unit, block_rows)
    n_blocks = unit.agg(F.max("block")).first()[0]
    n_blocks = 0 if n_blocks is None else int(n_blocks) + 1
    queries = unit.withColumn("peer", F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks - 1, 0)))))
    candidates = unit.select(F.col("block").alias("peer"), F.col("product_id").alias("c_id"),
                             F.col("unit").alias("c_unit"),
                             F.explode(F.sequence(F.lit(0), F.lit(max(n_blocks - 1, 0)))).alias("block"))

    def pairs(q: pd.DataFrame, c: pd.DataFrame) -> pd.DataFrame:
        c = c.rename(columns={"c_id": "product_id", "c_unit": "unit"})
        if q.empty or c.empty:
            return pd.DataFrame({"product_id": [], "other_id": [], "corr": []})
        qm, qnull = _matrix(q["unit"])
        cm, cnull = _matrix(c["unit"])
        s = qm @ cm.T
        s[qnull, :] = np.nan
        s[:, cnull] = np.nan
        qi = np.repeat(q["product_id"].to_numpy(), len(c))
        ci = np.tile(c["product_id"].to_numpy(), len(q))
        flat = s.ravel()
        keep = qi != ci
        corr = np.clip(flat[keep], -1.0, 1.0)
        return pd.DataFrame({"product_id": qi[keep], "other_id": ci[keep],
                             "corr": pd.array(np.where(np.isnan(corr), None, corr), dtype="Float64")})

    return (queries.groupBy("block", "peer")
                   .cogroup(candidates.groupBy("block", "peer"))
                   .applyInPandas(pairs, _pair_schema(unit)))


def _pairs_broadcast(unit: DataFrame) -> DataFrame:
    spark = unit.sparkSession
    # Size checked by the caller.
    table = unit.toArrow()
    ids = table["product_id"].combine_chunks()
    shared = spark.sparkContext.broadcast((ids, ids.dictionary_encode().indices.to_numpy(), *_arrow_matrix(table["unit"].combine_chunks())))
    names = ["product_id", "other_id", "corr"]

    def pairs(batches):
        ids, codes, mat, null = shared.value
        step = max(1, PAIR_SLICE // max(len(ids), 1))
        for batch in batches:
            places = batch.column("id").to_numpy()
            for lo in range(0, len(places), step):
                own = places[lo:lo + step]
                corr = np.clip(mat[own] @ mat.T, -1.0, 1.0)
                unknown = null[own][:, None] | null
                row, other = np.nonzero(codes[own][:, None] != codes)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(own[row])), ids.take(pa.array(other)),
                                                  pa.array(corr[row, other], mask=unknown[row, other])], names)

    return spark.range(0, len(ids), 1, shuffle_partitions(spark)).mapInArrow(pairs, _pair_schema(unit))


def _pair_schema(unit: DataFrame) -> str:
    kind = unit.schema["product_id"].dataType.simpleString()
    return f"product_id {kind}, other_id {kind}, corr double"


def _blocked(unit: DataFrame, block_rows: int) -> DataFrame:
    # Blocks of roughly block_rows products by hash: no global numbering needed.
    n = unit.count()
    n_blocks = max(1, -(-n // block_rows))
    return unit.withColumn("block", F.pmod(F.xxhash64("product_id"), F.lit(n_blocks)).cast("int"))


def _matrix(units: pd.Series):
    rows = [np.zeros(0) if u is None else np.asarray(u, dtype=np.float64) for u in units]
    width = max((len(r) for r in rows), default=0)
    m = np.zeros((len(rows), width))
    null = np.zeros(len(rows), dtype=bool)
    for i, r in enumerate(rows):
        if len(r) == 0:
            null[i] = True
        else:
            m[i] = r
    return m, null


def _arrow_matrix(units: pa.ListArray):
    """Dense matrix of a list column (rows of equal width); null lists become null rows."""
    null = units.is_null().to_numpy(zero_copy_only=False)
    lengths = units.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    width = int(lengths.max()) if len(lengths) else 0
    m = np.zeros((len(units), width))
    values = units.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.repeat(np.arange(len(units)), lengths)
    cols = np.concatenate([np.arange(n) for n in lengths]) if len(lengths) else np.zeros(0, np.int64)
    m[rows, cols.astype(np.int64)] = values
    return m, null


def _rank_row(scores: np.ndarray, cand_order: np.ndarray, k: int) -> np.ndarray:
    """Indices of the best k candidates of one query row (scores NaN = null, -inf = excluded)."""
    valid = ~np.isneginf(scores)
    nonnull = valid & ~np.isnan(scores)
    rounded = np.round(scores, TIE_DECIMALS)
    chosen = np.flatnonzero(nonnull)
    if len(chosen) > k:
        cut = np.partition(rounded[chosen], len(chosen) - k)[len(chosen) - k]
        chosen = chosen[rounded[chosen] >= cut]
    chosen = chosen[np.lexsort((cand_order[chosen], -rounded[chosen]))][:k]
    if len(chosen) < k:
        nulls = np.flatnonzero(valid & np.isnan(scores))
        chosen = np.concatenate([chosen, nulls[np.argsort(cand_order[nulls], kind="stable")][: k - len(chosen)]])
    return chosen


def _local_top_k(q_ids, q_mat, q_null, c_ids, c_mat, c_null, c_order, k):
    """Best ``k`` candidates of every query row; ``c_ids`` is sorted."""
    out_p, out_o, out_c, out_r = [], [], [], []
    if q_null.all():  # no row tells the width
        q_mat = np.zeros((len(q_ids), c_mat.shape[1]))
    own = np.minimum(np.searchsorted(c_ids, q_ids), max(len(c_ids) - 1, 0))  # each product's own column, if it has one
    chunk = max(1, _SCORE_BLOCK // max(len(c_ids), 1))
    for lo in range(0, len(q_ids), chunk):
        hi = min(lo + chunk, len(q_ids))
        s = q_mat[lo:hi] @ c_mat.T
        s[q_null[lo:hi], :] = np.nan
        s[:, c_null] = np.nan
        at = own[lo:hi]
        same = np.flatnonzero(c_ids[at] == q_ids[lo:hi])
        s[same, at[same]] = -np.inf
        for i in range(hi - lo):
            picks = _rank_row(s[i], c_order, k)
            out_p.extend([q_ids[lo + i]] * len(picks))
            out_o.extend(c_ids[picks].tolist())
            vals = s[i, picks]
            out_c.extend([None if np.isnan(v) else float(min(1.0, max(-1.0, v))) for v in vals])
            out_r.extend(range(1, len(picks) + 1))
    return out_p, out_o, out_c, out_r


def top_neighbours(factors: DataFrame, k: int = K, max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``product_id, rank, other_id, corr``: each product's k most correlated others."""
    unit = normalized_factors(factors)
    n_products = unit.count()
    width = factors.select(F.max(F.size("factors"))).first()[0] or 0
    if n_products * (width + 4) * 8 <= max_broadcast_bytes:
        return _top_k_broadcast(unit, k)
    return ClusterSearch(unit, k, block_rows).top()


def _top_k_broadcast(unit: DataFrame, k: int) -> DataFrame:
    spark = unit.sparkSession
    # Size checked by the caller: products x factor width fits the broadcast bound.
    table = unit.orderBy("product_id").toArrow()
    c_ids = table.column("product_id").to_numpy(zero_copy_only=False).astype(object)
    c_mat, c_null = _arrow_matrix(table.column("unit").combine_chunks())
    id_type = table.schema.field("product_id").type
    kind = unit.schema["product_id"].dataType.simpleString()
    shared = spark.sparkContext.broadcast((c_ids, c_mat, c_null))

    def score(batches):
        ids, mat, null = shared.value
        order = np.arange(len(ids))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            q = batch.to_pandas()
            q_mat, q_null = _matrix(q["unit"])
            p, o, c, r = _local_top_k(q["product_id"].to_numpy(dtype=object), q_mat, q_null, ids, mat, null, order, k)
            yield pa.RecordBatch.from_pydict({"product_id": p, "rank": r, "other_id": o, "corr": c},
                                             schema=pa.schema([("product_id", id_type), ("rank", pa.int32()),
                                                               ("other_id", id_type), ("corr", pa.float64())]))

    return unit.mapInArrow(score, f"product_id {kind}, rank int, other_id {kind}, corr double")


class ClusterSearch:
    """Exact top-k that leaves out whole clusters of products.

    On unit vectors the most correlated products are the nearest ones.  Every
    product belongs to the nearest of some drawn centres; a cluster is cut
    into blocks of about ``block_rows``.  A product's best ``k`` in its own
    block bound how far away its neighbours can be, and a cluster is left out
    where its centre is farther than that bound and the cluster's radius
    together.  Equal vectors tie for every product, so only the ``k + 1`` of
    them with the smallest ids are ever candidates.
    """

    def __init__(self, unit: DataFrame, k: int, block_rows: int = BLOCK_ROWS):
        self.unit, self.k, self.block_rows = unit, k, block_rows
        self.known = unit.where("unit is not null")
        self.kind = unit.schema["product_id"].dataType.simpleString()

    @cached_property
    def centres(self) -> np.ndarray:
        """At most ``MAX_CENTRES`` vectors, about as many as the square root of the number of products."""
        n = min(MAX_CENTRES, int(self.known.count() ** 0.5) + 1)
        drawn = self.known.orderBy(F.xxhash64("product_id")).limit(n).toArrow()
        return np.unique(_arrow_matrix(drawn["unit"].combine_chunks())[0], axis=0)

    @cached_property
    def placed(self) -> DataFrame:
        """``product_id, unit, away, block``: every product with its distance to its centre and its block."""
        centres = self.centres

        def nearest(batches):
            for batch in batches:
                away = _distances(_arrow_matrix(batch.column("unit"))[0], centres)
                own = away.argmin(axis=1) if len(away) else np.zeros(0, np.int64)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int64()), pa.array(away[np.arange(len(own)), own])],
                                                 ["product_id", "unit", "cluster", "away"])

        found = self.known.mapInArrow(nearest, f"product_id {self.kind}, unit array<double>, cluster long, away double")
        blocks = F.ceil(F.count("*") / self.block_rows)
        sizes = found.groupBy("cluster").agg(blocks.alias("blocks"))  # a row for each centre at most
        return (found.join(F.broadcast(sizes), "cluster")
                .withColumn("block", F.col("cluster") * _BLOCKS + F.pmod(F.xxhash64("product_id"), "blocks"))
                .select("product_id", "unit", "away", "block").persist())

    @cached_property
    def candidates(self) -> DataFrame:
        alike = Window.partitionBy("unit").orderBy("product_id")
        return (self.placed.withColumn("turn", F.row_number().over(alike)).where(F.col("turn") <= self.k + 1)
                .select(F.col("block").alias("block"), F.col("product_id").alias("c_id"), F.col("unit").alias("c_unit")).persist())

    def _best(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        k, kind = self.k, self.unit.select("product_id").limit(0).toArrow().schema.field(0).type

        def local(q: pa.Table, c: pa.Table) -> pa.Table:
            p, o, corr = [], [], []
            if q.num_rows and c.num_rows:
                c = c.sort_by("c_id")
                q_ids, c_ids = (ids.to_numpy().astype(object) for ids in (q["product_id"], c["c_id"]))
                p, o, corr, _ = _local_top_k(q_ids, *_arrow_matrix(q["unit"].combine_chunks()), c_ids, *_arrow_matrix(c["c_unit"].combine_chunks()),
                                             np.arange(len(c_ids)), k)
            return pa.table({"product_id": pa.array(p, kind), "other_id": pa.array(o, kind), "corr": pa.array(corr, pa.float64())})

        return queries.groupBy("block", "peer").cogroup(candidates.groupBy("block", "peer")).applyInArrow(local, _pair_schema(self.unit))

    @cached_property
    def near(self) -> DataFrame:
        """The best ``k`` of each product within its own block."""
        return self._best(self.placed.withColumn("peer", F.col("block")), self.candidates.withColumn("peer", F.col("block"))).persist()

    @cached_property
    def visits(self) -> DataFrame:
        """``product_id, unit, peer, block``: the other blocks that can hold one of a product's best ``k``; ``peer`` is its own."""
        centres = self.centres
        bounds = self.placed.groupBy("block").agg(F.max("away").alias("radius")).toArrow()  # a row for each block
        blocks, radius = bounds["block"].to_numpy(), bounds["radius"].to_numpy()
        reach = self.near.groupBy("product_id").agg(F.when(F.count("*") >= self.k, F.sqrt(F.greatest(2 - 2 * F.min("corr"), F.lit(0.0)))).alias("reach"))

        def open_blocks(batches):
            for batch in batches:
                away = _distances(_arrow_matrix(batch.column("unit"))[0], centres)
                limit = batch.column("reach").fill_null(np.inf).to_numpy(zero_copy_only=False) + _SLACK
                lists = [blocks[(row[blocks // _BLOCKS] - radius <= most) & (blocks != own)]
                         for row, most, own in zip(away, limit, batch.column("peer").to_numpy())]
                yield pa.RecordBatch.from_arrays([batch.column("product_id"), batch.column("unit"), batch.column("peer"),
                                                  pa.array(lists, pa.list_(pa.int64()))], ["product_id", "unit", "peer", "blocks"])

        asked = self.placed.join(reach, "product_id", "left").select("product_id", "unit", F.col("block").alias("peer"), "reach")
        found = asked.mapInArrow(open_blocks, f"product_id {self.kind}, unit array<double>, peer long, blocks array<long>")
        return found.select("product_id", "unit", "peer", F.explode("blocks").alias("block"))

    def skipped_share(self) -> float:
        """Share of all (product, candidate) pairs that are never compared."""
        sizes = self.candidates.groupBy("block").agg(F.count("*").alias("n"))
        asked = self.visits.select("block").union(self.placed.select("block"))
        compared = asked.join(sizes, "block").agg(F.sum("n")).first()[0] or 0
        return 1 - compared / max(self.placed.count() * self.candidates.count(), 1)

    def _without_correlation(self) -> DataFrame:
        """Pairs with a null correlation that can still be listed, because there is nothing better."""
        first = lambda rows: [r[0] for r in rows.select("product_id").orderBy("product_id").limit(self.k + 1).collect()]
        pairs = lambda rows, ids: rows.select("product_id", F.explode(F.array(*map(F.lit, ids)).cast(f"array<{self.kind}>")).alias("other_id"))
        constant = self.unit.where("unit is null")
        found = pairs(constant, first(self.unit))
        if self.known.count() <= self.k:
            found = found.union(pairs(self.known, first(constant)))
        return found.where("product_id != other_id").withColumn("corr", F.lit(None).cast("double"))

    def top(self) -> DataFrame:
        visits = self.visits.persist()
        met = self.candidates.join(visits.select("block", F.col("peer").alias("peer")).distinct(), "block")
        every = self.near.union(self._best(visits, met)).union(self._without_correlation())
        best = Window.partitionBy("product_id").orderBy(F.desc_nulls_last(F.round("corr", TIE_DECIMALS)), F.asc("other_id"))
        return (every.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= self.k)
                .select("product_id", F.col("rank").cast("int"), "other_id", "corr"))


def _distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Distance of each unit vector to each centre."""
    if not len(vectors):
        return np.zeros((0, len(centres)))
    return np.sqrt(np.maximum(2 - 2 * vectors @ centres.T, 0))


def neighbour_lists(top: DataFrame) -> DataFrame:
    """``product_id, recommendations``: the ranked other ids as one ordered list."""
    return top.groupBy("product_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", "other_id"))), lambda s: s["other_id"])
        .alias("recommendations"))


def recommend_for_users(own: DataFrame, top: DataFrame, k: int = K) -> DataFrame:
    """``user_id, rank, product_id, corr``: the products most similar to any that a user has, without those.

    ``own`` holds ``user_id, product_id`` rows, ``top`` the neighbours of each
    product.  A product listed for several of a user's own counts with its
    best correlation.  Candidates are grouped by user and product, and every
    task passes on its best ``k`` per user only, so a user with very many
    products is spread over the tasks.
    """
    own = own.select("user_id", "product_id").distinct()
    listed = own.join(top.select("product_id", F.col("other_id").alias("other"), "corr"), "product_id").select(
        "user_id", F.col("other").alias("product_id"), "corr")
    candidates = listed.groupBy("user_id", "product_id").agg(F.max("corr").alias("corr")).join(own, ["user_id", "product_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.desc_nulls_last(F.round("corr", TIE_DECIMALS)), F.asc("product_id"))
    return (candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "product_id", "corr"))
