"""Queries that load the review and category sources into the clean table.

Each function takes a Spark session and the folder holding the input tables
(see ``revlens.sources.tables``) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import categories as cats
from revlens.operators import clean, parse
from revlens.operators.ordering import preview
from revlens.sources import tables


def parsed_reviews(spark: SparkSession, root: str, truncate: bool = True) -> DataFrame:
    """Six fields of every well-formed record, with ``record_id`` and ``dump``."""
    return parse.parse_reviews(tables.review_records(spark, root), truncate=truncate)


def parse_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Values cut at their own first ``": "`` (the default reading of the dumps)."""
    return parsed_reviews(spark, root, truncate=True)


def parse_reviews_full_values(spark: SparkSession, root: str) -> DataFrame:
    """Values kept whole, so titles and texts holding ``": "`` stay intact."""
    return parsed_reviews(spark, root, truncate=False)


def quarantine_malformed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records the parser rejects, with the reason and the line count."""
    return parse.malformed_records(tables.review_records(spark, root))


def decoded_category_lines(spark: SparkSession, root: str) -> DataFrame:
    return cats.decode_lines(tables.category_lines(spark, root))


def pair_category_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each line paired with the line before it, where that line looks like an id."""
    return cats.pair_id_lines(decoded_category_lines(spark, root))


def load_categories(spark: SparkSession, root: str) -> DataFrame:
    """Raw ``product_id, cat1, cat2, cat3`` rows of the category file."""
    return cats.load_categories(decoded_category_lines(spark, root))


def category_levels(spark: SparkSession, root: str) -> DataFrame:
    """Every path line split into exactly three levels, with its level count."""
    return cats.path_levels(decoded_category_lines(spark, root))


def normalize_category_labels(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw level values and their normalised labels."""
    return cats.label_map(load_categories(spark, root))


def attach_categories(spark: SparkSession, root: str) -> DataFrame:
    return clean.attach_categories(parse_reviews(spark, root), load_categories(spark, root)).select(
        "record_id", "dump", *parse.REVIEW_FIELDS, *clean.LEVELS)


def filter_text_present(spark: SparkSession, root: str) -> DataFrame:
    return clean.filter_text_present(attach_categories(spark, root))


def dedupe_reviews(spark: SparkSession, root: str) -> DataFrame:
    return clean.dedupe_reviews(filter_text_present(spark, root))


def filter_allowed_categories(spark: SparkSession, root: str,
                              allowed: tuple[str, ...] | None = None) -> DataFrame:
    kept = allowed or clean.ALLOWED_TOP_LEVELS
    return clean.filter_categories(clean.normalize_levels(dedupe_reviews(spark, root)), kept)


def load_reviews(spark: SparkSession, root: str) -> DataFrame:
    """The clean, labelled review table both models train on."""
    reviews = parse_reviews(spark, root)
    return clean.clean_reviews(reviews.drop("record_id", "dump"), load_categories(spark, root))


def reviews_for_product(spark: SparkSession, root: str, product_id: str = "B00HQ7ZK2M") -> DataFrame:
    """All clean reviews of one product (exact id match)."""
    return load_reviews(spark, root).where(F.col("product_id") == F.lit(product_id))


# Sort order of the review preview: a total order over the nine columns.
PREVIEW_ORDER = ["product_id", "user_id", "score", "title", "text", "helpfulness", "cat1", "cat2", "cat3"]


def preview_reviews(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean reviews under an explicit total order, numbered from 1."""
    return preview(load_reviews(spark, root).select(*clean.CLEAN_COLUMNS), PREVIEW_ORDER, n)
