"""Parse the category file: product id lines followed by category paths.

The file is Latin-1 text whose line order carries meaning: a path belongs to
the id on the line just before it.  Only the first path after an id is read,
an id is any line containing ``B00``, and nothing is trimmed or deduplicated;
these rules define which category row a product gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.labels import category_levels, level_count, normalize_label
from revlens.operators.ordering import pair_with_previous

# A line containing this marker is taken for a product id line.
ID_MARKER = "B00"

LATIN_1 = "ISO-8859-1"


def decode_lines(lines: DataFrame, raw_col: str = "raw", encoding: str = LATIN_1) -> DataFrame:
    """``line_no, line``: raw line bytes decoded as ``encoding`` (one byte, one char for Latin-1)."""
    return lines.select("line_no", F.decode(F.col(raw_col), encoding).alias("line"))


def pair_id_lines(lines: DataFrame, marker: str = ID_MARKER) -> DataFrame:
    """Pairs (previous line, line) whose previous line contains ``marker``.

    ``lines`` has ``line_no, line``.  Pairing is by file order over the whole
    table, independent of partitioning; the first line is never paired.
    """
    paired = pair_with_previous(lines, "line_no", ["line"])
    return (paired.where(F.col("prev_line").contains(marker))
                  .select("prev_line_no", "prev_line", "line_no", "line"))


def load_categories(lines: DataFrame, marker: str = ID_MARKER) -> DataFrame:
    """``product_id, cat1, cat2, cat3`` per id line, from the path line after it."""
    pairs = pair_id_lines(lines, marker)
    cat1, cat2, cat3 = category_levels(F.col("line"))
    return pairs.select(F.col("prev_line").alias("product_id"),
                        cat1.alias("cat1"), cat2.alias("cat2"), cat3.alias("cat3"))


def path_levels(lines: DataFrame) -> DataFrame:
    """Every path line (starting with a blank) split into three levels plus its level count."""
    paths = lines.where(F.col("line").startswith(" "))
    cat1, cat2, cat3 = category_levels(F.col("line"))
    return paths.select("line_no", cat1.alias("cat1"), cat2.alias("cat2"), cat3.alias("cat3"),
                        level_count(F.col("line")).cast("int").alias("n_levels"))


def label_map(categories: DataFrame, level_cols: tuple[str, ...] = ("cat1", "cat2", "cat3")) -> DataFrame:
    """``raw, label`` for every distinct raw level value."""
    raws = None
    for c in level_cols:
        part = categories.select(F.col(c).alias("raw"))
        raws = part if raws is None else raws.unionByName(part)
    return raws.distinct().select("raw", normalize_label(F.col("raw")).alias("label"))
