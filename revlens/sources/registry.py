"""Model registry: versions of named models, their lineage tags and stages.

Lookups work on a registry table with the columns of ``model_versions``.
A registry kept in a store folder is append-only: registering a version and
changing a stage each append one event row, and the current table is the
registration of every version with the stage of its latest event.  Nothing
is rewritten, so concurrent or retried jobs cannot lose each other's writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PRODUCTION = "Production"

COLUMNS = ["tracking_run_id", "model_name", "version", "created_at", "stage", "git_sha", "job_id", "job_run_id"]
EVENT_SCHEMA = ("event string, event_at timestamp, tracking_run_id string, model_name string, version int, "
                "created_at timestamp, stage string, git_sha string, job_id string, job_run_id string")


class VersionNotFound(LookupError):
    pass


def find_versions(versions: DataFrame) -> DataFrame:
    """``model_name, job_run_id, version, tracking_run_id, git_sha``: the lowest version per job run."""
    tagged = versions.where(F.col("job_run_id").isNotNull())
    first = F.min(F.struct("version", "tracking_run_id", "git_sha")).alias("_v")
    return (tagged.groupBy("model_name", "job_run_id").agg(first)
                  .select("model_name", "job_run_id", "_v.version", "_v.tracking_run_id", "_v.git_sha"))


def latest_job_run(versions: DataFrame, model_name: str) -> str | None:
    """The job run of the most recently created version of ``model_name`` that has one."""
    row = (versions.where((F.col("model_name") == F.lit(model_name)) & F.col("job_run_id").isNotNull())
                   .orderBy(F.desc("created_at"), F.desc("version")).select("job_run_id").first())
    return row[0] if row else None


def lookup_version(versions: DataFrame, model_name: str, job_run_id: str):
    """The version row a job run registered for ``model_name``; raises when there is none."""
    rows = (find_versions(versions)
            .where((F.col("model_name") == F.lit(model_name)) & (F.col("job_run_id") == F.lit(job_run_id)))
            .collect())
    if not rows:
        raise VersionNotFound(f"no {model_name} version carries job run {job_run_id}")
    return rows[0]


def promoted(versions: DataFrame, model_name: str, version: int) -> DataFrame:
    """Every version row, with ``version`` of ``model_name`` in Production; others unchanged."""
    target = (F.col("model_name") == F.lit(model_name)) & (F.col("version") == F.lit(version))
    return versions.select(*[F.when(target, F.lit(PRODUCTION)).otherwise(F.col("stage")).alias("stage")
                             if c == "stage" else F.col(c) for c in COLUMNS])


# The append-only registry of a store folder.

def _events_path(store: str) -> str:
    return f"{store.rstrip('/')}/registry"


def _append(spark: SparkSession, store: str, rows: DataFrame) -> None:
    rows.select(*[c.split()[0] for c in EVENT_SCHEMA.split(", ")]).write.mode("append").parquet(_events_path(store))


def seed(spark: SparkSession, store: str, snapshot: DataFrame) -> None:
    """Start a store's registry from a snapshot table of versions."""
    rows = snapshot.select(F.lit("register").alias("event"), F.col("created_at").alias("event_at"), *COLUMNS)
    _append(spark, store, rows)


def set_stage(spark: SparkSession, store: str, model_name: str, version: int, stage: str) -> None:
    row = spark.createDataFrame([("stage", model_name, version, stage)],
                                "event string, model_name string, version int, stage string")
    row = row.select("*", F.current_timestamp().alias("event_at"),
                     *[F.lit(None).cast(t).alias(c) for c, t in
                       (("tracking_run_id", "string"), ("created_at", "timestamp"), ("git_sha", "string"),
                        ("job_id", "string"), ("job_run_id", "string"))])
    _append(spark, store, row)
