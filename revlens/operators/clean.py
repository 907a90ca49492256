"""Build the clean, labelled review table from parsed reviews and categories.

Order matters and is part of the table's definition: inner join on product id (a
product listed k times repeats its reviews k times), drop null texts,
deduplicate over the nine raw columns, and only then normalise labels and
keep the allowed top levels.  Rows that become equal through normalising are
not merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import ALLOWED_TOP_LEVELS, normalize_label
from revlens.operators.parse import REVIEW_FIELDS

LEVELS = ("cat1", "cat2", "cat3")
CLEAN_COLUMNS = [*REVIEW_FIELDS, *LEVELS]


def attach_categories(reviews: DataFrame, categories: DataFrame, key: str = "product_id") -> DataFrame:
    """Inner equi-join on ``key`` keeping the join's multiplicity.

    Adaptive execution broadcasts the category side when its measured size is
    small and otherwise sort-merges, splitting a hot product's partition.
    """
    return reviews.join(categories, key, "inner")


def filter_text_present(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop rows whose text is null; empty or blank texts stay."""
    return df.where(F.col(text_col).isNotNull())


def dedupe_reviews(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each distinct combination of ``columns`` (default: the nine review columns) once."""
    cols = columns or CLEAN_COLUMNS
    return df.select(*cols).dropDuplicates()


def normalize_levels(df: DataFrame, levels: tuple[str, ...] = LEVELS) -> DataFrame:
    return df.select(*[normalize_label(F.col(c)).alias(c) if c in levels else F.col(c) for c in df.columns])


def filter_categories(df: DataFrame, allowed: tuple[str, ...] = ALLOWED_TOP_LEVELS,
                      top_col: str = "cat1") -> DataFrame:
    return df.where(F.col(top_col).isin(list(allowed)))


def clean_reviews(reviews: DataFrame, categories: DataFrame,
                  allowed: tuple[str, ...] = ALLOWED_TOP_LEVELS) -> DataFrame:
    """The nine-column clean review table from parsed reviews and raw category rows.

    Distinct reviews joined to distinct category rows are the distinct joined
    rows.  Deduplicating first leaves nothing to group after the join, so a hot
    product's partition can be split.
    """
    unique = dedupe_reviews(filter_text_present(reviews), REVIEW_FIELDS)
    labelled = filter_categories(normalize_levels(dedupe_reviews(categories, ["product_id", *LEVELS])), allowed)
    return attach_categories(unique, labelled).select(*CLEAN_COLUMNS)


def union_sources(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of per-department tables by column name; a review in two dumps stays twice until deduplicated."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
