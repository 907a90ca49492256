"""Models trained on a caller's own tables, and on part of the rows, against NumPy; all rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from revlens.operators import factorize, ratings, similarity
from revlens.plans import category_model, recommender


def purchases(seed=3, text_users=False):
    rng = random.Random(seed)
    rows = []
    for user in range(70):
        for _ in range(rng.randint(1, 60)):
            score = rng.choice([1.0, 2.0, 5.0, 9.0, None, math.nan, math.inf])
            rows.append((f"u{user}" if text_users else user, int(25 * rng.random() ** 1.5), score))
    return rows + [(None, 1, 3.0)] * 40 + [(rows[0][0], None, 3.0)] * 4


def expected_matrix(rows):
    """Products, users and the dense matrix of mean scores after both support filters."""
    rows = [r for r in rows if r[0] is not None]
    per_user = Counter(r[0] for r in rows)
    rows = [r for r in rows if per_user[r[0]] >= 5 and r[1] is not None]
    per_product = Counter(r[1] for r in rows)
    rows = [r for r in rows if per_product[r[1]] >= 30]
    scores = defaultdict(list)
    for user, product, score in rows:
        scores[product, user] += [score] if score is not None and math.isfinite(score) else []
    products, users = sorted({p for p, _ in scores}), sorted({u for _, u in scores})
    x = np.array([[np.mean(scores.get((p, u)) or [0.0]) for u in users] for p in products])
    return products, users, x, scores.keys()


def correlations(x):
    _, _, vt = np.linalg.svd(x, full_matrices=False)
    f = x @ vt[:10].T
    f *= np.sign(f[np.abs(f).argmax(axis=0), range(10)])
    return np.corrcoef(f)


@pytest.mark.parametrize("text_users", [False, True])
def test_recommender_of_a_table_with_other_columns(spark, text_users):
    rows = purchases(text_users=text_users)
    table = spark.createDataFrame(rows, f"who {'string' if text_users else 'bigint'}, part bigint, amount double")
    got = recommender.train_on_ratings(table, "who", "part", "amount")
    assert got.dtypes == [("product_id", "bigint"), ("recommendations", "array<bigint>")]
    products, _, x, _ = expected_matrix(rows)
    corr = correlations(x)
    found = {r["product_id"]: r["recommendations"] for r in got.collect()}
    assert sorted(found) == products and len(products) > 10
    for k, p in enumerate(products):
        best = np.sort(np.delete(corr[k], k))[::-1][:9]
        assert p not in found[p] and np.allclose([corr[k, products.index(q)] for q in found[p]], best, atol=1e-6)


def test_no_product_has_enough_support(spark):
    few = spark.createDataFrame(purchases()[:20], "who bigint, part bigint, amount double")
    assert recommender.train_on_ratings(few, "who", "part", "amount").count() == 0
    data = recommender.RecommenderData(spark, ratings=ratings.supported_ratings(few, "who", "part", "amount"))
    assert len(data.factorization.singular_values) == 0 and data.top.count() == 0 and similarity.all_pairs(data.factors).count() == 0


def test_recommendations_of_a_user_leave_out_what_they_have(spark):
    top = spark.createDataFrame([("a", "b", 0.9), ("a", "c", 0.5), ("b", "c", 0.7), ("b", "d", None), ("b", "a", 0.9), ("c", "e", 0.7 + 1e-14)],
                                "product_id string, other_id string, corr double")
    own = spark.createDataFrame([("u", "a"), ("u", "a"), ("u", "b"), ("v", "c"), ("w", "e"), ("x", "a"), ("x", "b"), ("x", "c")], "user_id string, product_id string")
    got = similarity.recommend_for_users(own, top, 2).collect()
    assert sorted(map(tuple, got)) == [("u", 1, "c", 0.7), ("u", 2, "d", None), ("v", 1, "e", 0.7 + 1e-14),
                                       ("x", 1, "e", 0.7 + 1e-14), ("x", 2, "d", None)]


def test_hidden_pairs_train_as_unrated(spark):
    rows = purchases(5)
    table = ratings.supported_ratings(spark.createDataFrame(rows, "who bigint, part bigint, amount double"), "who", "part", "amount")
    data = recommender.RecommenderData(spark, ratings=table, hidden=ratings.hidden_pairs(7))
    products, users, x, pairs = expected_matrix(rows)
    hidden = {(p, u) for p, u in pairs if int(hashlib.md5(f"7:{u}:{p}".encode()).hexdigest()[:8], 16) % 5 == 0}
    assert {(r["product_id"], r["user_id"]) for r in data.cells.where("hidden").collect()} == hidden
    for p, u in hidden:
        x[products.index(p), users.index(u)] = 0.0
    assert np.allclose(data.factorization.singular_values, np.linalg.svd(x, compute_uv=False)[:10])


def test_classifier_of_a_table_with_other_columns(spark, small_root):
    rows = [(f"crisp apple pie {k % 3}", "food") for k in range(30)] + [(f"rubber duck toy {k % 4}", "toys") for k in range(20)] + [(None, "food"), ("pie", None)]
    stop = spark.createDataFrame([("crisp",)], "word string")
    model = category_model.train_text_classifier(spark.createDataFrame(rows, "words string, kind string"), "words", "kind", stop)
    asked = spark.createDataFrame([(1, "apple pie"), (2, "a duck"), (3, "crisp")], "id int, text string")
    got = category_model.classify_texts(asked, model, stop, ("id",)).collect()
    assert model.labels == ["food", "toys"] and model.n_docs == 50
    assert {r["id"]: r["prediction"] for r in got} == {1: "food", 2: "toys", 3: "food"}
    with pytest.raises(ValueError, match="no labelled texts"):
        category_model.train_text_classifier(spark.createDataFrame([], "words string, kind string"), "words", "kind", stop)


def test_a_restarted_basis_reaches_the_same_singular_values(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(80, 90)) * (rng.random((80, 90)) < 0.4)  # a flat spectrum
    p, u = np.nonzero(x)
    cells = spark.createDataFrame(list(zip(p.tolist(), u.tolist(), x[p, u].tolist())), "product_idx bigint, user_idx bigint, rating double").persist()
    users = spark.range(90).select(F.col("id").alias("user_idx"))
    found = factorize.krylov_factorization(cells, users, 80, 90, rank=3, block=6, max_basis=30)
    assert found.steps > 5  # more blocks than the basis holds
    assert np.allclose(found.singular_values, np.linalg.svd(x, compute_uv=False)[:3], rtol=1e-10)
