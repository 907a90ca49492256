"""Column helpers for the classifier's vectoriser."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a maximal run of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def tokenize(text: Column) -> Column:
    """Lower-cased word tokens in order, repeats kept; empty array for no tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def drop_words(tokens: Column, words: list[str]) -> Column:
    """``tokens`` without any token equal to one of ``words``; order and repeats kept."""
    return F.filter(tokens, lambda t: ~t.isin(words))
