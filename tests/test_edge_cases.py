"""Hand-made inputs for the behaviours that are easy to get wrong.

All records, ids, texts and requests below are made up for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.functions.labels import normalize_label
from revlens.operators import categories as cats
from revlens.operators import clean, parse, ratings, serving
from revlens.operators import textfeatures as tf
from revlens.plans import category_model


def record(pid="B000000001", title="Rope toy", user="U7", helpful="1/2", score="5.0", text="My dog loves it",
           sep="\n"):
    lines = [f"id: {pid}", f"title: {title}", "skip: x", f"user: {user}", "skip: x", f"helpful: {helpful}",
             f"score: {score}", "skip: x", "skip: x", f"text: {text}"]
    return sep.join(lines)


def records_df(spark, bodies, dump="pets"):
    return spark.createDataFrame([(i, dump, b) for i, b in enumerate(bodies)], "record_id bigint, dump string, body string")


def test_value_is_cut_at_its_own_separator(spark):
    df = records_df(spark, [record(text="Verdict: great"), record(title="Brand: Name: X")])
    cut = {r["record_id"]: r for r in parse.parse_reviews(df).collect()}
    whole = {r["record_id"]: r for r in parse.parse_reviews(df, truncate=False).collect()}
    assert cut[0]["text"] == "Verdict" and whole[0]["text"] == "Verdict: great"
    assert cut[1]["title"] == "Brand" and whole[1]["title"] == "Brand: Name: X"


def test_short_records_and_missing_separators_are_quarantined(spark):
    nine = "\n".join(record().split("\n")[:9])
    no_sep = record().replace("text: My dog loves it", "review/text:My dog")
    crlf = record(sep="\r\n")
    df = records_df(spark, [nine, no_sep, crlf, record(text="")])
    bad = {r["record_id"]: (r["reason"], r["line_count"]) for r in parse.malformed_records(df).collect()}
    assert bad == {0: ("short", 9), 1: ("no_separator", 10)}
    good = {r["record_id"]: r for r in parse.parse_reviews(df).collect()}
    assert good[2]["text"] == "My dog loves it" and good[2]["product_id"] == "B000000001"
    assert good[3]["text"] == ""


def test_category_pairs_follow_file_order_and_marker(spark):
    raw = ["B000000001", "  Pet Supplies, Dogs, Toys, Ropes", "  Baby Products, Toys", "0123456789",
           "  Beauty", "B000000002", "  Grocery & Gourmet Food", "  Caf\xe9, B00 Deals", "  Next"]
    lines = spark.createDataFrame([(i * 7 + 3, r.encode("latin-1")) for i, r in enumerate(raw)],
                                  "line_no bigint, raw binary")
    rows = cats.load_categories(cats.decode_lines(lines)).collect()
    got = sorted((r["product_id"], r["cat1"], r["cat2"], r["cat3"]) for r in rows)
    assert got == sorted([
        ("B000000001", "  Pet Supplies", "Dogs", "Toys"),
        ("B000000002", "  Grocery & Gourmet Food", "Unknown", "Unknown"),
        ("  Caf\xe9, B00 Deals", "  Next", "Unknown", "Unknown"),
    ])


def test_pairing_does_not_depend_on_partitioning(spark):
    raw = [f"B00{i:07d}" if i % 3 == 0 else f"  Path {i}" for i in range(500)]
    lines = spark.createDataFrame([(i, r.encode("latin-1")) for i, r in enumerate(raw)], "line_no bigint, raw binary")
    expected = {(i - 1, i) for i in range(1, 500) if (i - 1) % 3 == 0}
    for parts in (1, 7, 40):
        pairs = cats.pair_id_lines(cats.decode_lines(lines.repartition(parts)))
        assert {(r["prev_line_no"], r["line_no"]) for r in pairs.collect()} == expected


def test_labels_halve_blanks_once(spark):
    df = spark.createDataFrame([("Grocery & Gourmet Food",), ("  Pet Supplies",), ("Caf\xe9",), ("Unknown",),
                                ("a    b",), ("Health & Personal Care",)], "raw string")
    got = [r[0] for r in df.select(normalize_label(F.col("raw"))).collect()]
    assert got == ["grocery  gourmet food", "pet supplies", "caf", "unknown", "a  b", "health  personal care"]


def test_reviews_in_two_dumps_are_kept_once_and_unlisted_products_vanish(spark):
    reviews = spark.createDataFrame(
        [(d, "B1", "t", "U1", "0/0", "5.0", "ok") for d in ("a", "b")] + [("a", "B9", "t", "U1", "0/0", "4.0", "x")],
        "dump string, product_id string, title string, user_id string, helpfulness string, score string, text string")
    categories = spark.createDataFrame([("B1", "  Beauty", "Unknown", "Unknown"),
                                        ("B1", "  Health & Personal Care", "Unknown", "Unknown")],
                                       "product_id string, cat1 string, cat2 string, cat3 string")
    rows = clean.clean_reviews(reviews.drop("dump"), categories).collect()
    assert [(r["product_id"], r["cat1"]) for r in rows] == [("B1", "beauty")]


def test_support_filters_run_once_users_first(spark):
    rows = [("U4", f"P{i}", "5.0") for i in range(3)]
    rows += [("U5", "P0", "5.0")] * 5
    rows += [(f"V{i}", "PX", "4.0") for i in range(29)] + [("U4", "PX", "3.0")]
    rows += [(f"V{i}", f"Q{j}", "1.0") for i in range(29) for j in range(4)]
    df = spark.createDataFrame(rows, "user_id string, product_id string, score string")
    active = ratings.active_ratings(df)
    users = {r[0] for r in active.select("user_id").distinct().collect()}
    products = {r[0] for r in active.select("product_id").distinct().collect()}
    assert "U4" not in users and "PX" not in products


def test_unparseable_scores_count_toward_support_but_not_the_mean(spark):
    df = spark.createDataFrame([("U1", "P1", s) for s in ("5.0", "2.0", "n/a")] + [("U2", "P2", "")],
                               "user_id string, product_id string, score string")
    means = {(r["product_id"]): (r["rating"], r["n_rows"])
             for r in ratings.mean_ratings(ratings.project_ratings(df)).collect()}
    assert means["P1"] == (3.5, 3)
    assert means["P2"][0] is None and means["P2"][1] == 1


def test_tokens_keep_accents_underscores_and_repeats(spark):
    docs = spark.createDataFrame([(0, "The café is a 5_star café"), (1, "a b c !!"), (2, "the and of")],
                                 "doc_id bigint, text string")
    stop = spark.createDataFrame([("the",), ("is",), ("and",), ("of",), ("don't",)], "word string")
    tokens = tf.tokenize_texts(docs)
    terms = {r["doc_id"]: r["terms"] for r in tf.remove_stop_words(tokens, stop).collect()}
    assert terms == {0: ["café", "5_star", "café"], 1: [], 2: []}


def test_stop_word_only_text_counts_and_gets_intercept_label(spark):
    from revlens.operators.scoring import CategoryModel, class_scores
    terms = spark.createDataFrame([("dog", 0, 1.5, [2.0, -2.0])], "term string, term_index int, idf double, coef array<double>")
    model = CategoryModel(labels=["a", "b"] + ["c"], intercept=[0.0, 0.5, -0.5], terms=terms.select(
        "term", "term_index", "idf", F.concat("coef", F.array(F.lit(0.0))).alias("coef")), n_docs=3)
    keys = spark.createDataFrame([(0,), (1,)], "doc_id bigint")
    features = spark.createDataFrame([(0, "dog", 1.0)], "doc_id bigint, term string, weight double")
    got = {r["doc_id"]: r["prediction"] for r in class_scores(keys, features, model).collect()}
    assert got == {0: "a", 1: "b"}


def test_request_statuses(spark):
    # Request bodies made up for the test.
    bodies = [
        (1, '{"inputs": {"customer_id": "A1", "basket": ["B1", "B2"]}}'),
        (2, '{"inputs": {"customer_id": 12345, "basket": []}}'),
        (3, '{"inputs": {"basket": ["B1"]}}'),
        (4, '{"inputs": {"customer_id": null, "basket": [" b1", 7]}}'),
        (5, '{"inputs": {"customer_id": "A1", "basket": "B1,B2"}}'),
        (6, '{"customer_id": "A1", "basket": ["B1"]}'),
        (7, '{"inputs": {"customer_id": "A1", "basket": ["B1"'),
        (8, None),
        (1, '{"inputs": {"customer_id": "A1", "basket": ["B1", "B2"]}}'),
    ]
    df = spark.createDataFrame(bodies, "request_id bigint, body string")
    got = {r["request_id"]: (r["status"], r["customer_id"], r["basket"])
           for r in serving.parse_recommend_requests(df).collect()}
    assert got == {1: ("ok", "A1", ["B1", "B2"]), 2: ("empty_basket", "12345", []),
                   3: ("missing_customer", None, ["B1"]), 4: ("ok", None, [" b1", None]),
                   5: ("bad_request", None, None), 6: ("bad_request", None, None),
                   7: ("bad_request", None, None), 8: ("bad_request", None, None)}
    model = spark.createDataFrame([("B1", ["B2", "B3"])], "product_id string, recommendations array<string>")
    answers = {r["request_id"]: (r["status"], r["predictions"], r["response"])
               for r in serving.answer_recommend_requests(serving.parse_recommend_requests(df), model).collect()}
    assert answers[1] == ("ok", ["B2", "B3"], '{"predictions":["B2","B3"]}')
    assert answers[4][0] == "unknown_product" and answers[4][1] is None
    assert answers[2] == ("empty_basket", None, None)


def test_classify_request_texts(spark):
    # Request bodies made up for the test.
    bodies = [(1, '{"inputs": ["a", "", null, 3, "caf\\u00e9"]}'), (2, '{"inputs": []}'), (3, '{"inputs": "a"}'),
              (4, '{"text": ["a"]}'), (5, '{"inputs": ["a"'), (6, None)]
    df = spark.createDataFrame(bodies, "request_id bigint, body string")
    got = {r["request_id"]: (r["status"], r["texts"]) for r in serving.parse_classify_requests(df).collect()}
    assert got[1] == ("ok", ["a", "", None, None, "café"])
    assert got[2] == ("ok", [])
    assert all(got[i] == ("bad_request", None) for i in (3, 4, 5, 6))


def test_idf_includes_documents_without_terms(spark):
    counts = spark.createDataFrame([(0, "x", 2), (1, "x", 1), (1, "y", 1)], "doc_id bigint, term string, tf int")
    vocab = tf.vocabulary(counts)
    idf = {r["term"]: r["idf"] for r in tf.inverse_document_frequency(vocab, 3).collect()}
    assert math.isclose(idf["x"], math.log(4 / 3) + 1) and math.isclose(idf["y"], math.log(4 / 2) + 1)
    weights = tf.tfidf_vectors(counts, tf.inverse_document_frequency(vocab, 3))
    norms = weights.groupBy("doc_id").agg(F.sum(F.col("weight") ** 2).alias("n")).collect()
    assert all(math.isclose(r["n"], 1.0) for r in norms)


def test_vectors_of_whole_documents_equal_the_long_table(spark):
    terms = spark.createDataFrame([(1, ["b", "a", "b", "new"]), (2, []), (3, ["c", "a"])], "doc_id int, terms array<string>")
    idf = spark.createDataFrame([("a", 1.5), ("b", 2.0), ("c", 1.0)], "term string, idf double")
    found = {r["doc_id"]: dict(zip(r["idx"], r["val"])) for r in tf.document_vectors(terms, idf.toArrow()).collect()}
    known = {1: {}, 2: {}, 3: {}}
    for r in tf.tfidf_vectors(tf.term_counts(terms), idf).collect():
        known[r["doc_id"]]["abc".index(r["term"])] = r["weight"]
    assert found.keys() == known.keys() and all(found[d] == pytest.approx(known[d]) for d in known)


def test_features_of_the_classifier_take_no_shuffle(spark):
    from revlens.plans.category_model import CategoryCorpus
    rows = [(k, f"w{k % 7} w{k % 5}", "ab"[k % 2]) for k in range(40)]
    texts = spark.createDataFrame(rows, "doc_id bigint, text string, label string")
    vectors = CategoryCorpus(spark, labelled=texts, stop_words=spark.createDataFrame([("the",)], "word string")).vectors
    assert "Exchange" not in vectors._jdf.queryExecution().executedPlan().toString()


def test_training_does_not_sort_the_texts(spark, monkeypatch):
    # Reviews made up for this test.
    rows = [(f"p{k % 7}", f"u{k}", "t", "0/0", "5.0", f"{'tasty tea' if k % 2 else 'soft toy'} number{k % 3}", "baby" if k % 4 == 0 else "pet", "x", "y")
            for k in range(40)]
    clean = spark.createDataFrame(rows, category_model.DOC_ORDER)
    stop_words = spark.createDataFrame([("the",)], "word string")
    numbered = category_model.CategoryCorpus(spark, clean=clean, stop_words=stop_words, numbered=True).fit
    monkeypatch.setattr(category_model, "global_positions", None)
    corpus = category_model.CategoryCorpus(spark, clean=clean, stop_words=stop_words)
    assert np.allclose(corpus.fit.coef, numbered.coef, atol=1e-7)
    assert corpus.scored.select("doc_id").distinct().count() == 40
