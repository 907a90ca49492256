"""Column helpers for category paths and their labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Levels of a category path are separated by comma + blank.
LEVEL_SEPARATOR = ", "

# Padding for paths with fewer than three levels.
MISSING_LEVEL = "Unknown"

# Top-level labels the review table keeps, after normalising.  "Grocery &
# Gourmet Food" normalises with two blanks after "grocery" (see normalize_label).
ALLOWED_TOP_LEVELS = ("pet supplies", "baby products", "beauty", "grocery  gourmet food")


def category_levels(path: Column, depth: int = 3, pad: str = MISSING_LEVEL) -> list[Column]:
    """The first ``depth`` pieces of ``path`` split on ``", "``, padded with ``pad``.

    Pieces are kept unchanged (leading blanks stay); extra pieces are dropped.
    """
    parts = F.split(path, LEVEL_SEPARATOR, -1)
    return [F.coalesce(F.get(parts, i), F.lit(pad)) for i in range(depth)]


def level_count(path: Column) -> Column:
    return F.size(F.split(path, LEVEL_SEPARATOR, -1))


def normalize_label(col: Column) -> Column:
    """Normalised category label.

    Every character outside ASCII letters becomes a blank; then one left-to-right
    pass turns each non-overlapping pair of blanks into one (a run of n blanks
    keeps ceil(n/2)); then the ends are trimmed and letters lowered.  The single
    pass is deliberate: it is what makes ``Grocery & Gourmet Food`` keep two
    blanks after ``grocery``.
    """
    blanked = F.regexp_replace(col, "[^a-zA-Z]", " ")
    halved = F.replace(blanked, F.lit("  "), F.lit(" "))
    return F.lower(F.trim(halved))
