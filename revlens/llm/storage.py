"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.session import checkpoint_dir

# A table of at most this many narrow rows (tens of MB) is sent whole to every executor.
BROADCAST_ROWS = 200_000


def work_folder(spark: SparkSession, name: str) -> str:
    """A path of its own, below the shared folder, for one run's files."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store(table: DataFrame, name: str) -> DataFrame:
    """Write a table and read it back: later steps neither repeat its work nor lose it with an executor."""
    path = work_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def small_side(table: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """A stored table as the build side of a join: broadcast up to ``most`` rows, else left to Spark."""
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table
