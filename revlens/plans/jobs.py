"""Scheduled jobs: train and register a model, or deploy a registered one.

A *store* folder holds everything the jobs write:

* ``clean_reviews/``  - the clean review table (a new version per run)
* ``quarantine/run_id=<run>/`` - records the parser rejected in that run
* ``models/<name>/run_id=<run>/`` - saved models with lineage tags
* ``models/<name>-report/run_id=<run>/`` - labels and training metrics
* ``registry/``       - append-only registry events

Train jobs take the tracking run id and the three lineage tags as job
arguments; a retried run saves a new version of its own model only.  Deploy
jobs find the version a job run registered (failing when there is none),
promote it to Production and answer the request log with the saved model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import serving as sv
from revlens.operators.categories import load_categories
from revlens.operators.clean import clean_reviews
from revlens.operators.parse import malformed_records, parse_reviews
from revlens.operators.ratings import matrix_summary, mean_ratings
from revlens.operators.scoring import CategoryModel
from revlens.plans.category_model import REPORT_COLUMNS, CategoryCorpus, coefficient_rows, training_report
from revlens.plans.recommender import RecommenderData, recommend_for_users
from revlens.plans.reviews import load_reviews
from revlens.sources import model_store, registry, tables, versions
from revlens.sources.dumps import scan_lines, scan_records

RECOMMENDER = "item-recommender"
CATEGORY_MODEL = "category-model"


def _tags(git_sha, job_id, job_run_id) -> dict[str, str | None]:
    return {"git_sha": git_sha, "job_id": job_id, "job_run_id": job_run_id}


def models_root(store: str) -> str:
    return f"{store.rstrip('/')}/models"


def write_quarantine(spark: SparkSession, root: str, store: str, run_id: str) -> str:
    rejects = malformed_records(tables.review_records(spark, root))
    return versions.write_version(rejects, f"{store.rstrip('/')}/quarantine/run_id={run_id}")


def write_clean_reviews(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Write the clean review table as a new version and return it as read back."""
    path = versions.write_version(load_reviews(spark, root), f"{store.rstrip('/')}/clean_reviews")
    return spark.read.parquet(path)


def category_model_rows(model: CategoryModel) -> DataFrame:
    """``label, term, coef, idf``: coefficient rows with each term's idf (null on intercepts)."""
    return (coefficient_rows(model)
            .join(model.terms.select("term", "idf"), "term", "left")
            .select("label", "term", "coef", "idf"))


def save_category_model(corpus: CategoryCorpus, store: str, run_id: str, tags: dict[str, str | None]) -> None:
    """Save the report, then the coefficients under the same version: only they make the save count."""
    model = corpus.model
    report = training_report(corpus).withColumn("labels", F.array(*[F.lit(l) for l in model.labels]))
    version = versions.new_version_id()
    model_store.save_model(report, models_root(store), CATEGORY_MODEL + "-report", run_id, tags, version)
    model_store.save_model(category_model_rows(model), models_root(store), CATEGORY_MODEL, run_id, tags, version)


def category_report(spark: SparkSession, store: str, run_id: str) -> DataFrame:
    """Labels and training metrics of the category model that ``load_category_model`` reads."""
    version = model_store.latest_version(spark, models_root(store), CATEGORY_MODEL, run_id)
    return model_store.load_model(spark, models_root(store), CATEGORY_MODEL + "-report", run_id, version)


def load_category_model(spark: SparkSession, store: str, run_id: str) -> CategoryModel:
    """A saved category model, ready for scoring."""
    rows = model_store.load_model(spark, models_root(store), CATEGORY_MODEL, run_id)
    report = category_report(spark, store, run_id).first()
    labels = list(report["labels"])
    vector_labels = labels[1:] if len(labels) == 2 else labels
    position = F.array_position(F.array(*[F.lit(l) for l in vector_labels]), F.col("label"))
    weights = rows.where(F.col("term").isNotNull())
    terms = (weights.groupBy("term")
                    .agg(F.first("idf").alias("idf"),
                         F.sort_array(F.collect_list(F.struct(position.alias("k"), F.col("coef")))).alias("_c"))
                    .select("term", F.lit(None).cast("int").alias("term_index"), "idf",
                            F.col("_c.coef").alias("coef")))
    # One intercept row per class vector: a handful of rows.
    intercepts = {r["label"]: r["coef"] for r in rows.where(F.col("term").isNull()).collect()}
    return CategoryModel(labels=labels, intercept=[float(intercepts[l]) for l in vector_labels],
                         terms=terms.persist(), n_docs=int(report["n_docs"]))


def recommender_train_job(spark: SparkSession, root: str, store: str, run_id: str,
                          git_sha: str | None, job_id: str | None, job_run_id: str | None) -> DataFrame:
    """Raw tables in; the recommender saved under ``run_id``, registered, and read back."""
    tags = _tags(git_sha, job_id, job_run_id)
    write_quarantine(spark, root, store, run_id)
    clean = write_clean_reviews(spark, root, store)
    model = RecommenderData(spark, root, clean=clean).model
    model_store.save_model(model, models_root(store), RECOMMENDER, run_id, tags)
    registry.register(spark, store, RECOMMENDER, run_id, tags)
    return model_store.load_model(spark, models_root(store), RECOMMENDER, run_id)


def category_model_train_job(spark: SparkSession, root: str, store: str, run_id: str,
                             git_sha: str | None, job_id: str | None, job_run_id: str | None) -> DataFrame:
    """Raw tables in; the classifier saved under ``run_id`` and registered; one metrics row out."""
    tags = _tags(git_sha, job_id, job_run_id)
    write_quarantine(spark, root, store, run_id)
    clean = write_clean_reviews(spark, root, store)
    corpus = CategoryCorpus(spark, root, clean=clean)
    save_category_model(corpus, store, run_id, tags)
    registry.register(spark, store, CATEGORY_MODEL, run_id, tags)
    return category_report(spark, store, run_id).select(*REPORT_COLUMNS, "run_id", *model_store.TAGS)


def clean_dump_files(spark: SparkSession, review_paths: list[str] | str, category_path: str, store: str, run_id: str) -> DataFrame:
    """Read plain or gzip review dumps and the category file into the clean review table; returns it as stored.

    Records that the parser rejects go to the run's quarantine with their dump and place in it.
    """
    records = scan_records(spark, review_paths).persist()
    place = ("dump", "ordinal")
    versions.write_version(malformed_records(records, body_col="record", keep=place), f"{store.rstrip('/')}/quarantine/run_id={run_id}")
    lines = scan_lines(spark, category_path).withColumnRenamed("position", "line_no")
    reviews = parse_reviews(records, body_col="record", keep=place).drop(*place)
    path = versions.write_version(clean_reviews(reviews, load_categories(lines)), f"{store.rstrip('/')}/clean_reviews")
    records.unpersist()
    return spark.read.parquet(path)


def train_from_dump_files(spark: SparkSession, review_paths: list[str] | str, category_path: str, stop_words: DataFrame, store: str,
                          run_id: str, git_sha: str | None = None, job_id: str | None = None, job_run_id: str | None = None) -> DataFrame:
    """The whole training run from raw files: one clean table, both models saved and registered, and a report on them.

    Returns ``model_name, metric, value``: sizes and training metrics of the
    classifier, and the size and singular values of the rating matrix.
    """
    tags = _tags(git_sha, job_id, job_run_id)
    clean = clean_dump_files(spark, review_paths, category_path, store, run_id)
    corpus = CategoryCorpus(spark, clean=clean, stop_words=stop_words)
    save_category_model(corpus, store, run_id, tags)
    registry.register(spark, store, CATEGORY_MODEL, run_id, tags)
    recommender = RecommenderData(spark, clean=clean)
    model_store.save_model(recommender.model, models_root(store), RECOMMENDER, run_id, tags)
    registry.register(spark, store, RECOMMENDER, run_id, tags)
    trained = category_report(spark, store, run_id).first()
    sizes = matrix_summary(mean_ratings(recommender.ratings)).first()
    report = [(CATEGORY_MODEL, metric, trained[metric]) for metric in REPORT_COLUMNS]
    report += [(RECOMMENDER, metric, sizes[metric]) for metric in ("n_rows", "n_users", "n_products", "n_cells")]
    report += [(RECOMMENDER, f"sigma_{k}", sigma) for k, sigma in enumerate(recommender.factorization.singular_values, 1)]
    return spark.createDataFrame([(model, metric, None if value is None else float(value)) for model, metric, value in report],
                                 "model_name string, metric string, value double")


def user_recommendations_job(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The nightly recommendations of every active reviewer, written as a new version of their table and read back."""
    path = versions.write_version(recommend_for_users(spark, root), f"{store.rstrip('/')}/user_recommendations")
    return spark.read.parquet(path)


def _deployed(spark: SparkSession, store: str, model_name: str, job_run_id: str, load):
    """The model that ``load`` reads for the job run's version, which is promoted only once it is loaded."""
    version = registry.lookup_version(registry.current(spark, store), model_name, job_run_id)
    model = load(version["tracking_run_id"])
    registry.set_stage(spark, store, model_name, version["version"], registry.PRODUCTION)
    return model


def recommender_deploy_job(spark: SparkSession, root: str, store: str, job_run_id: str) -> DataFrame:
    """Promote the recommender a job run registered and answer the basket log with it."""
    model = _deployed(spark, store, RECOMMENDER, job_run_id,
                      lambda run: model_store.load_model(spark, models_root(store), RECOMMENDER, run))
    requests = tables.read_table(spark, root, "recommend_requests")
    return sv.answer_recommend_requests(sv.parse_recommend_requests(requests), model)


def category_model_deploy_job(spark: SparkSession, root: str, store: str, job_run_id: str) -> DataFrame:
    """Promote the classifier a job run registered and answer the text request log with it."""
    model = _deployed(spark, store, CATEGORY_MODEL, job_run_id, lambda run: load_category_model(spark, store, run))
    requests = tables.read_table(spark, root, "classify_requests")
    return sv.answer_classify_requests(sv.parse_classify_requests(requests), model, tables.stop_words(spark, root))


# Registry queries over a registry snapshot table (``model_versions``).

def find_model_version(spark: SparkSession, root: str) -> DataFrame:
    """The version each job run registered, per model."""
    return registry.find_versions(tables.read_table(spark, root, "model_versions"))


def promote_model_version(spark: SparkSession, root: str, model_name: str = RECOMMENDER,
                          job_run_id: str | None = None) -> DataFrame:
    """The registry with the version ``job_run_id`` registered moved to Production.

    Without ``job_run_id`` the job run of the model's newest tagged version is used.
    """
    snapshot = tables.read_table(spark, root, "model_versions")
    run = registry.latest_job_run(snapshot, model_name) if job_run_id is None else job_run_id
    version = registry.lookup_version(snapshot, model_name, run)
    return registry.promoted(snapshot, model_name, version["version"])
