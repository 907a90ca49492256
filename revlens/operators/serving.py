"""Answer classification and basket requests with fitted models, as DataFrame joins.

Request logs are delivered at least once, so every answerer first keeps one
row per ``request_id`` (copies are identical).  Answers are joins against
the model tables: the category model's term table and the recommender's
neighbour table.  A hot product shared by many baskets is a skewed join key;
adaptive execution broadcasts the model table when it is measured small and
otherwise splits the skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import requests as rq
from revlens.operators import textfeatures as tf
from revlens.operators.scoring import CategoryModel, class_scores, vector_scores


def distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.dropDuplicates(["request_id"])


def parse_classify_requests(requests: DataFrame) -> DataFrame:
    """``request_id, status, texts``: ``inputs`` must be a JSON array of texts."""
    v = rq.parse_body(F.col("body"))
    items = rq.variant_array(v, "$.inputs")
    parsed = distinct_requests(requests).select("request_id", items.alias("_items"))
    return parsed.select(
        "request_id",
        F.when(F.col("_items").isNull(), F.lit(rq.BAD_REQUEST)).otherwise(F.lit(rq.OK)).alias("status"),
        rq.strings_or_nulls(F.col("_items")).alias("texts"))


def parse_recommend_requests(requests: DataFrame) -> DataFrame:
    """``request_id, status, customer_id, basket`` of basket requests."""
    v = rq.parse_body(F.col("body"))
    parsed = distinct_requests(requests).select(
        "request_id",
        rq.variant_object(v, "$.inputs").alias("_inputs"),
        rq.variant_array(v, "$.inputs.basket").alias("_basket"))
    bad = F.col("_inputs").isNull() | F.col("_basket").isNull()
    status = (F.when(bad, F.lit(rq.BAD_REQUEST))
               .when(~F.map_contains_key("_inputs", "customer_id"), F.lit(rq.MISSING_CUSTOMER))
               .when(F.size("_basket") == 0, F.lit(rq.EMPTY_BASKET))
               .otherwise(F.lit(rq.OK)))
    customer = F.when(~bad, rq.id_text(F.element_at("_inputs", F.lit("customer_id"))))
    basket = F.when(~bad, rq.strings_or_nulls(F.col("_basket")))
    return parsed.select("request_id", status.alias("status"), customer.alias("customer_id"),
                         basket.alias("basket"))


def answer_classify_requests(parsed: DataFrame, model: CategoryModel, stop_words: DataFrame) -> DataFrame:
    """``request_id, status, predictions, response``: one label per text, in input order."""
    keys = ("request_id", "pos")
    items = (parsed.where(F.col("status") == rq.OK)
                   .select("request_id", F.posexplode("texts").alias("pos", "text")))
    scores = classify_texts(items, model, stop_words, keys)
    labelled = items.select(*keys).join(scores.select(*keys, "prediction"), list(keys), "left")
    packed = labelled.groupBy("request_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "prediction"))), lambda s: s["prediction"])
        .alias("_predictions"))
    answered = parsed.join(packed, "request_id", "left")
    predictions = (F.when(F.col("status") == rq.OK,
                          F.coalesce(F.col("_predictions"), F.array().cast("array<string>"))))
    return answered.select("request_id", "status", predictions.alias("predictions"),
                           rq.predictions_json(predictions).alias("response"))


def answer_recommend_requests(parsed: DataFrame, model: DataFrame) -> DataFrame:
    """``request_id, status, predictions, response``: the model's list for the first basket item."""
    first = F.when(F.col("status") == rq.OK, F.element_at("basket", 1))
    asked = parsed.select("request_id", "status", first.alias("product_id"))
    joined = asked.join(model.select("product_id", "recommendations"), "product_id", "left")
    status = (F.when((F.col("status") == rq.OK) & F.col("recommendations").isNull(), F.lit(rq.UNKNOWN_PRODUCT))
               .otherwise(F.col("status")))
    predictions = F.when(F.col("status") == rq.OK, F.col("recommendations"))
    return joined.select("request_id", status.alias("status"), predictions.alias("predictions"),
                         rq.predictions_json(predictions).alias("response"))


def classify_terms(terms: DataFrame, model: CategoryModel, keys: tuple[str, ...]) -> DataFrame:
    """``keys, probabilities, prediction`` for every row of ``terms`` (``keys, terms``)."""
    known = model.shared_terms
    if known is None:
        features = tf.tfidf_vectors(tf.term_counts(terms, keys=keys), model.terms.select("term", "idf"), keys=keys)
        return class_scores(terms.select(*keys), features, model, keys)
    coef = known["coef"].combine_chunks().flatten().to_numpy().reshape(-1, model.n_vectors).T
    return vector_scores(tf.document_vectors(terms, known, keys), coef, model.intercept, model.labels, keys)


def classify_texts(texts: DataFrame, model: CategoryModel, stop_words: DataFrame,
                   keys: tuple[str, ...], text_col: str = "text") -> DataFrame:
    """``keys, probabilities, prediction`` for every row of ``texts`` with a non-null text."""
    present = texts.select(*keys, F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    return classify_terms(tf.remove_stop_words(tf.tokenize_texts(present, keys), stop_words, keys=keys), model, keys)
