"""Readers for the input tables of a review-analytics folder.

A folder holds one Parquet dataset per table (``<root>/<name>.parquet``):

* ``review_records``  - one row per record of the department dumps
* ``category_lines``  - the category file, one row per line with its bytes
* ``classify_requests`` / ``recommend_requests`` - endpoint request logs
* ``model_versions``  - a snapshot of the model registry
* ``stop_words``      - the English stop list of the vectoriser
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "review_records",
    "category_lines",
    "classify_requests",
    "recommend_requests",
    "model_versions",
    "stop_words",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def review_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "review_records")


def category_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "category_lines")


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")
