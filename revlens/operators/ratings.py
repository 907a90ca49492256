"""Rating preparation for the item-to-item recommender.

Support filters run once, users first: users with at least ``min_user_rows``
clean rows, then, among those users' rows, products with at least
``min_product_rows`` rows.  This is deliberately not an iterated core: a kept
user may end with fewer rows than the threshold.

The rating matrix stays sparse and distributed as a long table of cells
``(product_idx, user_idx, rating)``; no pivot, no dense matrix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revlens.functions.folds import in_fold
from revlens.operators.ordering import global_positions

MIN_USER_ROWS = 5
MIN_PRODUCT_ROWS = 30


def user_support(df: DataFrame, min_count: int = MIN_USER_ROWS) -> DataFrame:
    """``user_id, n_rows`` for users with at least ``min_count`` rows (rows, not products)."""
    counts = df.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") >= min_count)


def keep_active_users(df: DataFrame, min_count: int = MIN_USER_ROWS) -> DataFrame:
    return df.join(user_support(df, min_count).select("user_id"), "user_id", "left_semi")


def product_support(df: DataFrame, min_count: int = MIN_PRODUCT_ROWS) -> DataFrame:
    """``product_id, n_rows`` for products with at least ``min_count`` rows in ``df``."""
    counts = df.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") >= min_count)


def keep_popular_products(df: DataFrame, min_count: int = MIN_PRODUCT_ROWS) -> DataFrame:
    return df.join(product_support(df, min_count).select("product_id"), "product_id", "left_semi")


# Spark's own cast also takes words such as NaN and type suffixes such as 5.0d.
DECIMAL_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def parse_score(score):
    """Decimal score string as a 32-bit float; null when it is no finite number (never an error)."""
    text = F.col(score) if isinstance(score, str) else score
    value = F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("float"))
    return F.when(F.abs(value) < float("inf"), value)


def project_ratings(df: DataFrame) -> DataFrame:
    """``user_id, product_id, score float``; unparseable scores become null."""
    return df.select("user_id", "product_id", parse_score("score").alias("score"))


def supported_rows(clean: DataFrame, min_user_rows: int = MIN_USER_ROWS,
                   min_product_rows: int = MIN_PRODUCT_ROWS) -> DataFrame:
    """Clean rows of active users, then of popular products among them."""
    return keep_popular_products(keep_active_users(clean, min_user_rows), min_product_rows)


def active_ratings(clean: DataFrame, min_user_rows: int = MIN_USER_ROWS,
                   min_product_rows: int = MIN_PRODUCT_ROWS) -> DataFrame:
    """The rating rows the recommender trains on; repeated pairs stay."""
    return project_ratings(supported_rows(clean, min_user_rows, min_product_rows))


def supported_ratings(rows: DataFrame, user: str, product: str, score: str, min_user_rows: int = MIN_USER_ROWS,
                      min_product_rows: int = MIN_PRODUCT_ROWS) -> DataFrame:
    """``user_id, product_id, score`` of any ratings table, after both support filters.

    Ids keep their types.  Rows without a user are dropped first, those without
    a product once they have counted for their user.  Scores that are null or
    not finite count as rows, but have no value.
    """
    value = F.col(score).cast("double")
    known = rows.select(F.col(user).alias("user_id"), F.col(product).alias("product_id"),
                        F.when(F.abs(value) < float("inf"), value).alias("score")).where(F.col("user_id").isNotNull())
    return keep_popular_products(keep_active_users(known, min_user_rows).where(F.col("product_id").isNotNull()), min_product_rows)


def mean_ratings(ratings: DataFrame) -> DataFrame:
    """``product_id, user_id, rating, n_rows``: mean of non-null scores per pair."""
    return ratings.groupBy("product_id", "user_id").agg(
        F.avg(F.col("score").cast("double")).alias("rating"),
        F.count(F.lit(1)).alias("n_rows"))


def dense_index(ratings: DataFrame) -> DataFrame:
    """``kind, id, idx``: products and users numbered 0..n-1 in code point order of id."""
    products = ratings.select(F.lit("product").alias("kind"), F.col("product_id").alias("id")).distinct()
    users = ratings.select(F.lit("user").alias("kind"), F.col("user_id").alias("id")).distinct()
    ids = products.unionByName(users)
    numbered = global_positions(ids, ["kind", "id"], name="position")
    first = numbered.groupBy("kind").agg(F.min("position").alias("_first"))
    # One row per kind: a two-row broadcast.
    return (numbered.join(F.broadcast(first), "kind")
                    .select("kind", "id", (F.col("position") - F.col("_first")).alias("idx")))


def plain_id(index: DataFrame, name: str):
    """The id column of an index under the name ``product_id`` or ``user_id``, in its own type."""
    mixed = isinstance(index.schema["id"].dataType, StructType)
    return (F.col("id")[name] if mixed else F.col("id")).alias(name)


def typed_index(ratings: DataFrame) -> DataFrame:
    """``dense_index`` for ids of any types: where products and users differ in type, ids are structs with a field for each."""
    if ratings.schema["product_id"].dataType == ratings.schema["user_id"].dataType:
        return dense_index(ratings)
    null = lambda c: F.lit(None).cast(ratings.schema[c].dataType).alias(c)
    both = ratings.select(F.struct("product_id", null("user_id")).alias("product_id"), F.struct(null("product_id"), "user_id").alias("user_id"))
    return dense_index(both)


def matrix_cells(means: DataFrame, index: DataFrame) -> DataFrame:
    """Sparse product x user matrix in long form; an all-null pair is a stored 0.0."""
    products = index.where(F.col("kind") == "product").select(
        plain_id(index, "product_id"), F.col("idx").alias("product_idx"))
    users = index.where(F.col("kind") == "user").select(
        plain_id(index, "user_id"), F.col("idx").alias("user_idx"))
    return (means.join(products, "product_id").join(users, "user_id")
                 .select("product_idx", "user_idx", "product_id", "user_id",
                         F.coalesce(F.col("rating"), F.lit(0.0)).alias("rating")))


def item_vectors(cells: DataFrame, index: DataFrame) -> DataFrame:
    """One sparse vector over users per product: ``size, indices, values``.

    Each product's vector holds one entry per user who rated it, so a group is
    bounded by the number of users, like a row of the matrix.
    """
    n_users = index.where(F.col("kind") == "user").count()
    products = index.where(F.col("kind") == "product").select(F.col("id").alias("product_id"))
    entries = (cells.where(F.col("rating") != 0.0)
                    .groupBy("product_id")
                    .agg(F.sort_array(F.collect_list(F.struct(F.col("user_idx").cast("int").alias("i"),
                                                              F.col("rating").alias("v")))).alias("_e")))
    return (products.join(entries, "product_id", "left")
                    .select("product_id", F.lit(n_users).cast("int").alias("size"),
                            F.coalesce(F.col("_e.i"), F.array().cast("array<int>")).alias("indices"),
                            F.coalesce(F.col("_e.v"), F.array().cast("array<double>")).alias("values")))


def matrix_summary(means: DataFrame) -> DataFrame:
    """One row: ``n_rows, n_users, n_products, n_cells, density`` from the mean ratings.

    Every active rating row falls in exactly one cell, so one aggregation over
    the cells gives all five numbers.
    """
    sizes = means.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
                      F.countDistinct("user_id").alias("n_users"),
                      F.countDistinct("product_id").alias("n_products"),
                      F.count(F.lit(1)).alias("n_cells"))
    area = F.col("n_users") * F.col("n_products")
    return sizes.select("n_rows", "n_users", "n_products", "n_cells",
                        F.when(area > 0, F.col("n_cells") / area).alias("density"))


def fill_unrated(df: DataFrame, value: float = 0.0, columns: list[str] | None = None) -> DataFrame:
    """Missing or null ratings become ``value`` (the long cell table already stores all-null pairs as 0)."""
    return df.na.fill(value, subset=columns)


def pivot_ratings(ratings: DataFrame, products: list[str]) -> DataFrame:
    """Wide export: a row per user, a column per listed product, mean score, 0 where unrated.

    The product list is required: it fixes the columns up front (no extra job
    to discover them) and bounds the width, which Spark caps at
    ``spark.sql.pivotMaxValues``.  Training never uses this table.
    """
    wide = ratings.groupBy("user_id").pivot("product_id", list(products)).avg("score")
    return fill_unrated(wide, 0.0, list(products))


def hidden_pairs(seed: int, share: int = 5):
    """Whether a (user, product) pair belongs to the hidden one in ``share``, by a hash of both ids and the seed."""
    return in_fold(F.concat_ws(":", F.col("user_id").cast("string"), F.col("product_id").cast("string")), seed, share) == 0
