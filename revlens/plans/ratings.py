"""Queries over the recommender's training ratings and the category file.

Each function takes a Spark session and the folder of input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.labels import normalize_label
from revlens.operators import ratings as rt
from revlens.plans.reviews import load_categories, load_reviews


def user_support(spark: SparkSession, root: str) -> DataFrame:
    """Users with at least five clean review rows, and their row counts."""
    return rt.user_support(load_reviews(spark, root))


def product_support(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least thirty rows among the active users' rows."""
    return rt.product_support(rt.keep_active_users(load_reviews(spark, root)))


def project_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every clean review as ``user_id, product_id, score float``."""
    return rt.project_ratings(load_reviews(spark, root))


def active_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The rating rows the recommender trains on."""
    return rt.active_ratings(load_reviews(spark, root))


def mean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Mean score per (product, user) pair of the active ratings."""
    return rt.mean_ratings(active_ratings(spark, root))


def dense_index(spark: SparkSession, root: str) -> DataFrame:
    """Matrix positions of the recommender's products and users."""
    return rt.dense_index(active_ratings(spark, root))


def rating_matrix_cells(spark: SparkSession, root: str) -> DataFrame:
    """The sparse product x user rating matrix in long form."""
    ratings = active_ratings(spark, root).persist()
    return rt.matrix_cells(rt.mean_ratings(ratings), rt.dense_index(ratings))


def item_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One sparse vector over users per product (the transposed rating matrix)."""
    ratings = active_ratings(spark, root).persist()
    index = rt.dense_index(ratings).persist()
    cells = rt.matrix_cells(rt.mean_ratings(ratings), index)
    return rt.item_vectors(cells, index)


def rating_matrix_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, users, products, stored cells and density of the training matrix."""
    return rt.matrix_summary(mean_ratings(spark, root))


def category_support_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per top-level category: supported products, their ratings and mean score."""
    rows = rt.supported_rows(load_reviews(spark, root))
    return rows.groupBy("cat1").agg(
        F.countDistinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("ratings"),
        F.avg(rt.parse_score("score").cast("double")).alias("mean_score"))


def category_tree(spark: SparkSession, root: str) -> DataFrame:
    """Products per normalised three-level path, and how many of them were reviewed."""
    levels = ("cat1", "cat2", "cat3")
    listed = (load_categories(spark, root)
              .select("product_id", *[normalize_label(F.col(c)).alias(c) for c in levels])
              .distinct())
    reviewed = (load_reviews(spark, root).select("product_id", *levels).distinct()
                .withColumn("_reviewed", F.lit(1)))
    return (listed.join(reviewed, ["product_id", *levels], "left")
                  .groupBy(*levels)
                  .agg(F.count(F.lit(1)).alias("products"),
                       F.coalesce(F.sum("_reviewed"), F.lit(0)).cast("bigint").alias("reviewed")))


def product_review_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per product of the clean table: reviews, distinct reviewers, mean parsed score, helpfulness votes.

    Helpfulness is ``a/b`` (a of b readers found the review helpful); values
    that do not parse count as no votes.
    """
    clean = load_reviews(spark, root)
    votes = F.split(F.col("helpfulness"), "/", -1)
    helpful = F.when(F.size(votes) == 2, F.get(votes, 0).try_cast("bigint"))
    total = F.when(F.size(votes) == 2, F.get(votes, 1).try_cast("bigint"))
    return clean.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.countDistinct("user_id").alias("reviewers"),
        F.avg(rt.parse_score("score").cast("double")).alias("mean_score"),
        F.coalesce(F.sum(helpful), F.lit(0)).cast("bigint").alias("helpful_votes"),
        F.coalesce(F.sum(total), F.lit(0)).cast("bigint").alias("total_votes"))


def score_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (top-level category, score string) of the clean table, with the share within the category."""
    counts = load_reviews(spark, root).groupBy("cat1", "score").agg(F.count(F.lit(1)).alias("n"))
    # At most a handful of categories, each with its few score values.
    per_category = Window.partitionBy("cat1")
    return counts.select("cat1", "score", "n", (F.col("n") / F.sum("n").over(per_category)).alias("share"))


# Rating columns of the wide export when no products are named.
EXPORTED_PRODUCTS = 10


def pivot_ratings(spark: SparkSession, root: str, products: list[str] | None = None) -> DataFrame:
    """A row per active user with the mean rating of each chosen product (``p1``, ``p2``, ...), 0 where there is none.

    By default these are the ten products with the most rows; missing ones leave columns of 0.
    """
    if products is None:
        top = product_support(spark, root).orderBy(F.desc("n_rows"), "product_id").limit(EXPORTED_PRODUCTS)
        products = [row["product_id"] for row in top.collect()]
        products += [None] * (EXPORTED_PRODUCTS - len(products))
    rating = lambda product: F.max(F.when(F.col("product_id") == F.lit(product), F.col("rating")))
    return mean_ratings(spark, root).groupBy("user_id").agg(
        *[F.coalesce(rating(product), F.lit(0.0)).alias(f"p{k}") for k, product in enumerate(products, 1)])
