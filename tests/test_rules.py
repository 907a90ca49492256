"""Hand-made cases of values and failures that the rules name; all inputs are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from revlens.functions.text import drop_words
from revlens.operators import clean, factorize, ratings, similarity
from revlens.operators.classifier import lbfgs
from revlens.plans import jobs
from revlens.plans import ratings as plans
from revlens.sources import  registry


def test_only_finite_decimal_numbers_are_scores(spark):
    scores = {"5.0": 5.0, " 4 ": 4.0, "-.5": -0.5, "1e1": 10.0, "NaN": None, "Infinity": None, "5.0d": None, "5f": None, "1e99": None,
              "n/a": None, "": None, None: None}
    rows = spark.createDataFrame([("u", "p", s) for s in scores], "user_id string, product_id string, score string")
    assert [r.score for r in ratings.project_ratings(rows).collect()] == list(scores.values())


def test_constant_factors_have_no_correlation(spark):
    factors = spark.createDataFrame([("a", [0.1] * 10), ("b", [0.0] * 10), ("c", [float(k) for k in range(10)])], "product_id string, factors array<double>")
    assert {r.product_id: r.unit is None for r in similarity.normalized_factors(factors).collect()} == {"a": True, "b": True, "c": False}


def _cells(spark, matrix):
    cells = [(i, j, float(matrix[i, j])) for i, j in zip(*(x.tolist() for x in np.nonzero(matrix)))]
    users = spark.createDataFrame([(j,) for j in range(matrix.shape[1])], "user_idx long")
    return spark.createDataFrame(cells, "product_idx long, user_idx long, rating double"), users


def test_low_rank_matrix_has_zero_components(spark):
    rng = np.random.default_rng(2)
    matrix = rng.random((42, 3)) @ rng.random((3, 45))
    cells, users = _cells(spark, matrix)
    found = factorize.subspace_factorization(cells, users, 42, 45, steps=3)
    want = np.linalg.svd(matrix, compute_uv=False)[:10]
    assert np.allclose(found.singular_values, want, atol=1e-6)
    assert {len(r.factors) for r in found.factors.collect()} == {10}


def test_solvers_that_stop_early_say_so(spark):
    cells, users = _cells(spark, np.random.default_rng(3).random((60, 70)))
    with pytest.raises(factorize.NotConverged):
        factorize.krylov_factorization(cells, users, 60, 70, rank=3, block=3, max_blocks=1)
    with pytest.raises(RuntimeError):
        lbfgs(lambda x: (float(np.sum(x ** 4 - x)), 4 * x ** 3 - 1, None), np.full(3, 9.0), max_iter=2)


def test_distinct_before_the_join_equals_distinct_after(spark):
    fields = ["product_id", "user_id", "score", "title", "text", "helpfulness"]
    reviews = spark.createDataFrame([("p", "u", "1", None, "t", "0/0")] * 2 + [("p", "u", "2", None, "t", "0/0"), ("p", "v", "1", "x", None, "0/0"), ("q", "u", "1", "x", "", "0/0")],
                                    ", ".join(f"{c} string" for c in fields))
    categories = spark.createDataFrame([("p", "Baby", "A", "B")] * 2 + [("p", "Baby", "A ", "B"), ("p", "Books", "A", "B"), ("q", "Pet Supplies", "A", "B")],
                                       "product_id string, cat1 string, cat2 string, cat3 string")
    joined = clean.dedupe_reviews(clean.filter_text_present(clean.attach_categories(reviews, categories)))
    want = clean.filter_categories(clean.normalize_levels(joined))
    got = clean.clean_reviews(reviews, categories)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect())) and got.count() > 0


def test_an_empty_job_run_matches_no_version(spark, small_root):
    with pytest.raises(registry.VersionNotFound):
        jobs.promote_model_version(spark, small_root, job_run_id="")


def test_wide_ratings_hold_the_mean_of_every_chosen_product(spark, small_root):
    means = {(r.user_id, r.product_id): r.rating for r in plans.mean_ratings(spark, small_root).collect()}
    support = sorted(plans.product_support(spark, small_root).collect(), key=lambda r: (-r.n_rows, r.product_id))
    top = [r.product_id for r in support[:10]]
    for products, columns in ((None, top + [None] * (10 - len(top))), ([top[0], "nothing", top[0]], [top[0], "nothing", top[0]])):
        got = {r.user_id: tuple(r)[1:] for r in plans.pivot_ratings(spark, small_root, products).collect()}
        assert got == {u: tuple(means.get((u, p)) or 0.0 for p in columns) for u, _ in means}


def test_stop_words_are_dropped_in_order(spark):
    row = spark.range(1).select(drop_words(F.split(F.lit("to be or not to be it's"), " "), ["to", "it's"]).alias("some"),
                                drop_words(F.array(F.lit("a")), []).alias("none")).first()
    assert (row.some, row.none) == (["be", "or", "not", "be"], ["a"])
