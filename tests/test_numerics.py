"""Numerical operators against NumPy brute force on small matrices built here."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from revlens.operators import classifier, factorize, ordering, similarity


def cells_frame(spark, x):
    p, u = np.nonzero(x)
    pdf = pd.DataFrame({"product_idx": p.astype(np.int64), "user_idx": u.astype(np.int64), "rating": x[p, u]})
    return spark.createDataFrame(pdf)


def sparse_matrix(rng, n_products, n_users, density=0.3):
    x = rng.integers(1, 6, size=(n_products, n_users)).astype(float)
    x[rng.random((n_products, n_users)) > density] = 0.0
    return x


def users_frame(spark, n_users):
    return spark.range(n_users).select(F.col("id").alias("user_idx"))


@pytest.mark.parametrize("shape", [(12, 40), (40, 12)])
def test_gram_factorization_matches_numpy(spark, shape):
    rng = np.random.default_rng(3)
    x = sparse_matrix(rng, *shape)
    result = factorize.gram_factorization(cells_frame(spark, x), shape[0], shape[1], rank=5)
    s = np.linalg.svd(x, compute_uv=False)
    assert np.allclose(result.singular_values, s[:5], rtol=1e-10)
    factors = result.factors.toPandas().sort_values("product_idx")
    got = np.vstack(factors["factors"].to_numpy())
    _, _, vt = np.linalg.svd(x, full_matrices=False)
    want = x @ vt[:5].T
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-8)


def test_subspace_iteration_converges_and_randomised_is_bounded(spark):
    rng = np.random.default_rng(5)
    x = sparse_matrix(rng, 30, 60, 0.4)
    cells = cells_frame(spark, x)
    s = np.linalg.svd(x, compute_uv=False)
    # A block as wide as the product side spans the whole space: exact after one step.
    exact = factorize.subspace_factorization(cells, users_frame(spark, 60), 30, 60, rank=4, oversample=26)
    assert np.allclose(exact.singular_values, s[:4], rtol=1e-9)
    quick = factorize.subspace_factorization(cells, users_frame(spark, 60), 30, 60, rank=4, oversample=6,
                                             seed=11, steps=3)
    f = np.vstack(quick.factors.toPandas().sort_values("product_idx")["factors"].to_numpy())
    got = np.linalg.svd(f, compute_uv=False)
    assert np.all(got <= s[:4] * (1 + 1e-9)) and np.all(got >= 0.95 * s[:4])
    again = factorize.subspace_factorization(cells.repartition(5), users_frame(spark, 60).repartition(3), 30, 60,
                                             rank=4, oversample=6, seed=11, steps=3)
    g = np.vstack(again.factors.toPandas().sort_values("product_idx")["factors"].to_numpy())
    assert np.allclose(np.abs(f), np.abs(g), atol=1e-9)


@pytest.mark.parametrize("shape", [(70, 90), (90, 70)])
def test_block_lanczos_with_restarts_is_exact(spark, shape):
    x = np.random.default_rng(8).normal(size=shape)
    x[3] = 0.0
    found = factorize.lanczos_factorization(cells_frame(spark, x), *shape, rank=3, block=5, max_basis=30)
    u, s, _ = np.linalg.svd(x)
    assert np.allclose(found.singular_values, s[:3], rtol=1e-10)
    factors = {r["product_idx"]: r["factors"] for r in found.factors.collect()}
    got = np.array([factors.get(i, [0.0] * 3) for i in range(shape[0])])
    assert np.allclose(np.abs(got), np.abs(u[:, :3] * s[:3]), atol=1e-7) and not got[3].any()


def test_block_krylov_is_exact(spark):
    rng = np.random.default_rng(8)
    x = sparse_matrix(rng, 24, 50, 0.3)
    result = factorize.krylov_factorization(cells_frame(spark, x), users_frame(spark, 50), 24, 50, rank=3, block=5)
    s = np.linalg.svd(x, compute_uv=False)
    assert np.allclose(result.singular_values, s[:3], rtol=1e-10)
    got = np.vstack(result.factors.toPandas().sort_values("product_idx")["factors"].to_numpy())
    _, _, vt = np.linalg.svd(x, full_matrices=False)
    assert np.allclose(np.abs(got), np.abs(x @ vt[:3].T), atol=1e-6)


def test_sign_rule_and_planted_groups(spark):
    rng = np.random.default_rng(7)
    x = np.zeros((36, 120))
    for g in range(3):
        x[g * 12:(g + 1) * 12, g * 40:(g + 1) * 40] = rng.integers(4, 6, size=(12, 40))
    result = factorize.gram_factorization(cells_frame(spark, x), 36, 120, rank=10)
    ids = spark.createDataFrame([(i, f"P{i:02d}") for i in range(36)], "product_idx long, product_id string")
    fixed = factorize.fix_signs(result.factors, ids, 10)
    f = np.vstack(fixed.toPandas().sort_values("product_id")["factors"].to_numpy())
    for j in range(10):
        top = np.max(np.abs(f[:, j]))
        first = np.flatnonzero(np.isclose(np.abs(f[:, j]), top, rtol=0, atol=0))[0]
        assert f[first, j] > 0
    top = similarity.top_neighbours(fixed, k=9).toPandas()
    group = {f"P{i:02d}": i // 12 for i in range(36)}
    assert all(group[a] == group[b] for a, b in zip(top["product_id"], top["other_id"]))


def brute_top_k(ids, vectors, k):
    out = {}
    for i, pid in enumerate(ids):
        cands = []
        for j, other in enumerate(ids):
            if other == pid:
                continue
            a, b = vectors[i], vectors[j]
            if np.std(a) == 0 or np.std(b) == 0:
                c = None
            else:
                c = float(np.corrcoef(a, b)[0, 1])
            cands.append((c is None, -(round(c, 12) if c is not None else 0.0), other, c))
        cands.sort()
        out[pid] = [(o, c) for _, _, o, c in cands[:k]]
    return out


def test_top_neighbours_with_twins_constants_and_ties(spark):
    rng = np.random.default_rng(9)
    vecs = rng.normal(size=(25, 10))
    vecs[3] = vecs[7]           # identical twins
    vecs[11] = 2.0              # constant vector: no correlation
    vecs[12] = vecs[5] * 3 + 1  # perfectly correlated with 5
    ids = [f"P{i:02d}" for i in range(25)]
    factors = spark.createDataFrame([(p, v.tolist()) for p, v in zip(ids, vecs)], "product_id string, factors array<double>")
    want = brute_top_k(ids, vecs, 4)
    for top in (similarity.top_neighbours(factors, k=4),
                similarity.top_neighbours(factors, k=4, max_broadcast_bytes=0, block_rows=6)):
        got = {}
        for r in top.orderBy("product_id", "rank").collect():
            got.setdefault(r["product_id"], []).append((r["other_id"], r["corr"]))
        assert set(got) == set(want)
        for pid in ids:
            assert [o for o, _ in got[pid]] == [o for o, _ in want[pid]], pid
            for (_, c1), (_, c2) in zip(got[pid], want[pid]):
                assert (c1 is None and c2 is None) or abs(c1 - c2) < 1e-9
    assert want["P03"][0][0] == "P07" and want["P07"][0][0] == "P03"
    pairs = similarity.all_pairs(factors, block_rows=7).toPandas()
    assert len(pairs) == 25 * 24
    c = np.corrcoef(vecs)
    for a, b, v in pairs.itertuples(index=False):
        i, j = int(a[1:]), int(b[1:])
        if v is None or pd.isna(v):
            assert i == 11 or j == 11
        else:
            assert abs(c[i, j] - v) < 1e-9


def test_all_pairs_stream_where_every_task_can_hold_the_factors(spark):
    rng = np.random.default_rng(8)
    vecs = np.vstack([rng.normal(size=(30, 10)), np.ones((1, 10))])
    factors = spark.createDataFrame([(f"p{i}", v.tolist()) for i, v in enumerate(vecs)], "product_id string, factors array<double>")
    streamed, grouped = similarity.all_pairs(factors), similarity.all_pairs(factors, block_rows=7, max_broadcast_bytes=0)
    found, wanted = ({(r.product_id, r.other_id): r.corr for r in pairs.collect()} for pairs in (streamed, grouped))
    assert len(found) == 31 * 30 and found.keys() == wanted.keys()
    assert all((found[k] is None) == (wanted[k] is None) and abs((found[k] or 0) - (wanted[k] or 0)) < 1e-12 for k in found)
    # A group of pairs would have to fit into memory as a whole.
    assert "CoGroup" not in streamed._jdf.queryExecution().toString()


def test_cluster_search_skips_pairs_and_equals_brute_force(spark):
    rng = np.random.default_rng(12)
    groups = rng.normal(size=(20, 10))
    vecs = np.vstack([groups[i % 20] + 0.05 * rng.normal(size=10) for i in range(600)] + [groups[0]] * 200)
    factors = spark.createDataFrame(list(enumerate(vecs.tolist())), "product_id long, factors array<double>")
    search = similarity.ClusterSearch(similarity.normalized_factors(factors), 5, 50)
    got = {(r.product_id, r["rank"]): r.other_id for r in search.top().collect()}
    corr = np.round(np.corrcoef(vecs), 12)
    np.fill_diagonal(corr, -2)
    want = {(i, n + 1): j for i in range(800) for n, j in enumerate(np.lexsort((np.arange(800), -corr[i]))[:5])}
    assert got == want
    assert search.skipped_share() > 0.5


def test_cluster_search_without_enough_correlations(spark):
    schema = "product_id string, factors array<double>"
    rows = [("a", [1.0, 1.0]), ("b", [1.0, 2.0]), ("c", [3.0, 3.0]), ("d", [2.0, 1.0])]
    for part in (rows, rows[:1], rows[::2], []):
        factors = spark.createDataFrame(part, schema)
        small, large = (sorted(map(tuple, similarity.top_neighbours(factors, 3, most).collect())) for most in (1 << 20, 0))
        assert [r[:3] for r in small] == [r[:3] for r in large]


def test_global_positions_and_running_sums_ignore_partitioning(spark):
    rng = np.random.default_rng(1)
    keys = rng.permutation(2000) * 3
    df = spark.createDataFrame([(int(k), int(k) % 5) for k in keys], "k long, g long")
    for parts in (1, 4, 13):
        got = ordering.global_positions(df.repartition(parts), ["k"], num_partitions=parts).toPandas()
        assert (got.sort_values("k")["position"].to_numpy() == np.arange(2000)).all()
        sums = ordering.running_sum(df.withColumn("v", F.lit(1)), ["g"], ["k"], "v", "before", parts).toPandas()
        sums = sums.sort_values(["g", "k"])
        expected = sums.groupby("g").cumcount().to_numpy()
        assert (sums["before"].to_numpy() == expected).all()


def dense_objective(x, y, k, coef, intercept, c, binary):
    n = len(y)
    z = x @ coef.T + intercept
    if binary:
        z = np.hstack([np.zeros((n, 1)), z])
    z = z - z.max(axis=1, keepdims=True)
    p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
    loss = -np.mean(np.log(p[np.arange(n), y]))
    r = p.copy()
    r[np.arange(n), y] -= 1
    if binary:
        r = r[:, 1:]
    grad = r.T @ x / n + coef / (c * n)
    return loss + np.sum(coef ** 2) / (2 * c * n), np.abs(grad).max(), np.abs(r.mean(axis=0)).max()


@pytest.mark.parametrize("n_classes", [2, 3])
def test_classifier_reaches_the_optimum(spark, n_classes):
    rng = np.random.default_rng(n_classes)
    n, v = 120, 15
    x = rng.random((n, v)) * (rng.random((n, v)) < 0.3)
    x[5] = 0.0  # a document without terms
    y = rng.integers(0, n_classes, size=n)
    rows = []
    for i in range(n):
        nz = np.flatnonzero(x[i])
        rows.append((i, int(y[i]), nz.astype(int).tolist(), x[i, nz].tolist()))
    design = spark.createDataFrame(rows, "doc_id bigint, y int, idx array<int>, val array<double>")
    labels = [f"c{i}" for i in range(n_classes)]
    fit = classifier.fit(design, labels, v, c=1.0)
    f, g_w, g_b = dense_objective(x, y, n_classes, fit.coef, fit.intercept, 1.0, n_classes == 2)
    assert abs(f - fit.objective) < 1e-10
    assert g_w < 1e-7 and g_b < 1e-7
    # The shuffle-join evaluation (used past the broadcast bound) gives the same loss and gradient.
    point = rng.normal(size=fit.coef.size + fit.intercept.size)
    n_vec = fit.coef.shape[0]
    broadcast = classifier._Evaluator(design, n, n_vec, v, 1.0, n_classes == 2, 1 << 30)
    joined = classifier._Evaluator(design, n, n_vec, v, 1.0, n_classes == 2, 0)
    f1, g1, _ = broadcast(point)
    f2, g2, _ = joined(point)
    assert abs(f1 - f2) < 1e-10 and np.allclose(g1, g2, atol=1e-10)


def test_partial_sums_are_merged_before_they_are_shuffled(spark, monkeypatch):
    monkeypatch.setattr(classifier, "COLLECT_BYTES", 0)
    sc = spark.sparkContext
    parts = spark.range(0, 100, 1, 100).select(F.lit(bytearray(np.ones(3).tobytes())).alias("g"))
    sc.setJobGroup("partial-sums", "sums of many partitions")
    assert classifier.sum_partials(parts, 3).tolist() == [100.0] * 3
    status = sc.statusTracker()
    stages = [status.getStageInfo(stage) for job in status.getJobIdsForGroup("partial-sums") for stage in status.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages) <= classifier.TASKS_PER_CORE * sc.defaultParallelism


def test_second_derivatives_are_summed_once_or_twice(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(k, k % 3, [0, 1, 2], [float(v) for v in rng.normal(size=3) + (np.arange(3) == k % 3)]) for k in range(300)]
    calls, inverse = [], classifier._inverse_curvature
    monkeypatch.setattr(classifier, "_inverse_curvature", lambda *args: calls.append(1) or inverse(*args))
    found = classifier.fit(spark.createDataFrame(rows, "doc_id long, y int, idx array<int>, val array<double>"), ["a", "b", "c"], 3)
    assert found.grad_norm < 1e-9 and 1 <= len(calls) <= 2


def test_packed_rows_come_in_small_blocks():
    rows = pa.RecordBatch.from_arrays([pa.array([0] * 3000), pa.array([list(range(40))] * 3000), pa.array([[1.0] * 40] * 3000)], ["y", "idx", "val"])
    blocks = list(classifier._pack([rows]))
    assert sum(len(block["y"][0].as_py()) for block in blocks) == 4 * 3000
    assert max(block.nbytes for block in blocks) < 1 << 20


def test_second_derivatives_without_weights_follow_the_general_sums():
    rng = np.random.default_rng(5)
    rows = pa.RecordBatch.from_arrays([pa.array([0] * 50), pa.array([[0, 1, 2]] * 50), pa.array(rng.random((50, 3)).tolist())], ["y", "idx", "val"])
    for n_vec, binary in ((3, False), (1, True)):
        at_start, near = (classifier._partial_curvature(classifier._pack([rows]), np.full((n_vec, 3), w), np.zeros(n_vec), binary) for w in (0.0, 1e-9))
        assert np.allclose(at_start, near, rtol=1e-5)
