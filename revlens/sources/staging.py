"""Stage raw sources to Parquet once.

A staged copy is finished only when its commit marker exists (see
``versions``).  A later run reuses the finished copy untouched and never
stages again; a copy left unfinished by a stopped run is ignored and staged
anew beside it, so nothing is deleted and no partial copy is ever read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from revlens.sources import versions


def stage_once(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` under ``path`` unless a finished copy exists; return the staged copy."""
    spark = df.sparkSession
    staged = versions.finished_versions(spark, path)
    target = staged[0] if staged else versions.write_version(df, path)
    return spark.read.parquet(target)
