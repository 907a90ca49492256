"""Parse review records into the six fields the models use.

A record is ten ``key: value`` lines; only positions matter, key names are
never checked.  Records that do not fit (fewer than ten lines, or a used line
without ``": "``) are rejected with a reason instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.fields import evaluated_once, field_value, split_lines

# Line positions (0-based) of the used fields, and the names they get.
FIELD_POSITIONS = {
    "product_id": 0,
    "title": 1,
    "user_id": 3,
    "helpfulness": 5,
    "score": 6,
    "text": 9,
}
MIN_LINES = 10

REVIEW_FIELDS = list(FIELD_POSITIONS)


def _checked(records: DataFrame, body_col: str, truncate: bool, keep: tuple[str, ...]) -> DataFrame:
    """``keep`` columns, the six field values, the line count and the reject reason."""
    split = records.select(*keep, body_col, split_lines(F.col(body_col)).alias("_lines"))
    lines = evaluated_once(split)
    fields = {name: field_value(F.get(F.col("_lines"), pos), truncate) for name, pos in FIELD_POSITIONS.items()}
    parsed = evaluated_once(lines.select(*keep, body_col, F.size("_lines").alias("_n"),
                                         *[v.alias(n) for n, v in fields.items()]))
    fits = F.lit(True)
    for name in FIELD_POSITIONS:
        fits = fits & F.col(name).isNotNull()
    reason = F.when(F.col("_n") < MIN_LINES, F.lit("short")).when(~fits, F.lit("no_separator"))
    return parsed.withColumn("_reason", reason)


def parse_reviews(records: DataFrame, truncate: bool = True, body_col: str = "body",
                  keep: tuple[str, ...] = ("record_id", "dump")) -> DataFrame:
    """One row per well-formed record: ``keep`` columns plus the six string fields."""
    checked = _checked(records, body_col, truncate, keep)
    return checked.where(F.col("_reason").isNull()).select(*keep, *REVIEW_FIELDS)


def malformed_records(records: DataFrame, body_col: str = "body",
                      keep: tuple[str, ...] = ("record_id", "dump")) -> DataFrame:
    """Rejected records with ``reason`` (``short`` or ``no_separator``) and line count."""
    checked = _checked(records, body_col, True, keep)
    return checked.where(F.col("_reason").isNotNull()).select(
        *keep, F.col("_reason").alias("reason"), F.col("_n").cast("int").alias("line_count"), F.col(body_col))
