"""The category classifier: training texts, tf-idf features, fit, scores, metrics.

``CategoryCorpus`` builds the intermediate tables once per run and keeps the
expensive ones checkpointed; the query functions below expose each step.
"""

from __future__ import annotations

from functools import cached_property, reduce

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.folds import in_fold
from revlens.functions.labels import normalize_label
from revlens.operators import classifier, metrics, scoring
from revlens.operators import textfeatures as tf
from revlens.operators.ordering import global_positions
from revlens.operators.serving import classify_terms, classify_texts
from revlens.plans.reviews import attach_categories, load_categories, load_reviews, parse_reviews
from revlens.session import checkpoint_dir
from revlens.sources import tables

# Stable numbering of the training texts: a total order over the nine columns.
DOC_ORDER = ["product_id", "user_id", "title", "helpfulness", "score", "text", "cat1", "cat2", "cat3"]

# Inverse regularisation strength of the classifier.
C = 1.0


def labelled_texts_of(clean: DataFrame) -> DataFrame:
    """``doc_id, text, label`` with doc_id the row's position in DOC_ORDER."""
    numbered = global_positions(clean.select(*DOC_ORDER), DOC_ORDER, name="doc_id")
    return numbered.select("doc_id", "text", F.col("cat1").alias("label"))


class CategoryCorpus:
    """Training data and features of a text classifier.

    The texts are the clean reviews of a folder of input tables or of a given
    clean table, unless ``labelled`` (``doc_id, text, label``) names others, or
    ``terms`` (``doc_id, label, terms``) texts that are cut into terms already.
    Training does not depend on the order of the texts.  Their terms, features
    and scores carry the positions of ``labelled_texts`` only if ``numbered``;
    otherwise any distinct ids, which saves sorting all texts.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, clean: DataFrame | None = None, labelled: DataFrame | None = None,
                 stop_words: DataFrame | None = None, terms: DataFrame | None = None, numbered: bool = False):
        self.spark = spark
        self.root = root
        self._clean = clean
        self._labelled = labelled
        self._stop_words = stop_words
        self._terms = terms
        self._numbered = numbered

    @cached_property
    def clean(self) -> DataFrame:
        return self._clean if self._clean is not None else load_reviews(self.spark, self.root)

    @cached_property
    def labelled(self) -> DataFrame:
        return labelled_texts_of(self.clean) if self._labelled is None else self._labelled

    @cached_property
    def n_docs(self) -> int:
        return self.labelled_terms.count()

    @cached_property
    def labels(self) -> list[str]:
        # One row per distinct label: a handful of classes.
        return sorted(r[0] for r in self.labelled_terms.select("label").distinct().collect())

    @cached_property
    def stop_words(self) -> DataFrame:
        return tables.stop_words(self.spark, self.root) if self._stop_words is None else self._stop_words

    @cached_property
    def tokens(self) -> DataFrame:
        return tf.tokenize_texts(self.labelled)

    @cached_property
    def labelled_terms(self) -> DataFrame:
        """``doc_id, label, terms``: all that training and its report need of the texts."""
        if self._terms is not None:
            return self._terms
        keys = ("doc_id", "label")
        if self._numbered or self._labelled is not None:
            return tf.remove_stop_words(tf.tokenize_texts(self.labelled, keys), self.stop_words, keys=keys).persist()
        checkpoint_dir(self.spark)
        # The ids have to stay the same whenever the rows are read.
        texts = self.clean.select(F.monotonically_increasing_id().alias("doc_id"), "text", F.col("cat1").alias("label")).checkpoint(eager=True)
        return tf.remove_stop_words(tf.tokenize_texts(texts, keys), self.stop_words, keys=keys).persist()

    @cached_property
    def terms(self) -> DataFrame:
        return self.labelled_terms.select("doc_id", "terms")

    @cached_property
    def counts(self) -> DataFrame:
        return tf.term_counts(self.terms)

    @cached_property
    def vocabulary(self) -> DataFrame:
        # Each document names a term once, so the rows can be added up before they are shuffled.
        return tf.vocabulary(self.terms.select("doc_id", F.explode(F.array_distinct("terms")).alias("term")))

    @cached_property
    def vocabulary_size(self) -> int:
        return self.vocabulary.count()

    @cached_property
    def idf(self) -> DataFrame:
        return tf.inverse_document_frequency(self.vocabulary, self.n_docs)

    @cached_property
    def tfidf(self) -> DataFrame:
        return tf.tfidf_vectors(self.counts, self.idf)

    @cached_property
    def vectors(self) -> DataFrame | None:
        """``doc_id, label, idx, val``: every text's weights in vocabulary order; None for vocabularies that no task should hold."""
        if self.vocabulary_size > tf.SHARED_TERMS:
            return None
        known = self.idf.select("term", "idf").toArrow().sort_by("term")
        return tf.document_vectors(self.labelled_terms, known, ("doc_id", "label"))

    @cached_property
    def fit(self) -> classifier.FitResult:
        if not self.labels:
            raise ValueError("there are no labelled texts to train on")
        if self.vectors is None:
            rows = classifier.design_rows(self.tfidf, self.labelled_terms, self.vocabulary, self.labels)
        else:
            rows = self.vectors.select("doc_id", classifier.label_index(self.labels).alias("y"), "idx", "val")
        return classifier.fit(rows, self.labels, self.vocabulary_size, c=C)

    @cached_property
    def model(self) -> scoring.CategoryModel:
        """The fitted model as a term table (term, term_index, idf, coef)."""
        result = self.fit
        coef_df = coefficient_table(self.spark, result.coef)
        terms = (self.vocabulary.join(self.idf.select("term", "idf"), "term")
                     .join(coef_df, "term_index").select("term", "term_index", "idf", "coef")).persist()
        return scoring.CategoryModel(labels=result.labels, intercept=[float(b) for b in result.intercept],
                                     terms=terms, n_docs=self.n_docs)

    @cached_property
    def scored(self) -> DataFrame:
        model = self.model
        if self.vectors is None:
            scores = scoring.class_scores(self.labelled_terms.select("doc_id", "label"), self.tfidf, model)
        else:
            scores = scoring.vector_scores(self.vectors, self.fit.coef, model.intercept, model.labels, ("doc_id", "label"))
        label_pos = F.array_position(F.array(*[F.lit(l) for l in model.labels]), F.col("label")).cast("int")
        return scores.select("doc_id", "label", "prediction",
                             F.element_at("probabilities", label_pos).alias("p_true"),
                             "probabilities").persist()


def train_text_classifier(table: DataFrame, text_col: str, label_col: str, stop_words: DataFrame) -> scoring.CategoryModel:
    """A classifier of any table's texts, given its text and label columns.

    Every row counts once.  Rows without a text or a label are left out.
    """
    checkpoint_dir(table.sparkSession)
    rows = table.select(F.col(text_col).alias("text"), F.col(label_col).alias("label")).dropna()
    # Row numbers have to stay the same whenever the rows are read.
    numbered = rows.withColumn("doc_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    return CategoryCorpus(table.sparkSession, labelled=numbered, stop_words=stop_words).model


def coefficient_table(spark: SparkSession, coef: np.ndarray) -> DataFrame:
    """``term_index, coef array<double>`` from a (vectors x terms) matrix: model-sized, via Arrow."""
    import pyarrow as pa
    n_vec, n_terms = coef.shape
    values = pa.array(np.ascontiguousarray(coef.T, dtype=np.float64).ravel())
    offsets = pa.array(np.arange(0, n_vec * n_terms + 1, n_vec, dtype=np.int32))
    table = pa.table({"term_index": pa.array(np.arange(n_terms, dtype=np.int32)),
                      "coef": pa.ListArray.from_arrays(offsets, values)})
    return spark.createDataFrame(table)


def coefficient_rows(model: scoring.CategoryModel) -> DataFrame:
    """``label, term, coef``: one row per (class vector, term) plus one intercept row per label."""
    spark = model.terms.sparkSession
    vector_labels = model.labels[1:] if model.binary else model.labels
    weights = model.terms.select("term", F.posexplode("coef").alias("k", "coef")).select(
        F.element_at(F.array(*[F.lit(l) for l in vector_labels]), F.col("k") + 1).alias("label"), "term", "coef")
    intercepts = spark.createDataFrame([(l, None, float(b)) for l, b in zip(vector_labels, model.intercept)],
                                       "label string, term string, coef double")
    return weights.unionByName(intercepts)


# Queries over one input folder.

def labelled_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each clean review's text, labelled with its top-level category."""
    return CategoryCorpus(spark, root).labelled


def label_shares(labelled: DataFrame) -> DataFrame:
    """``label, n_docs, share`` of labelled texts."""
    counts = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n_docs"))
    # One row per label: the window over all of them is bounded by the class count.
    return counts.select("label", "n_docs", (F.col("n_docs") / F.sum("n_docs").over(Window.partitionBy())).alias("share"))


def class_sizes(spark: SparkSession, root: str) -> DataFrame:
    return label_shares(CategoryCorpus(spark, root).labelled)


def tokenize_texts(spark: SparkSession, root: str) -> DataFrame:
    return CategoryCorpus(spark, root).tokens


def remove_stop_words(spark: SparkSession, root: str) -> DataFrame:
    return CategoryCorpus(spark, root, numbered=True).terms


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return CategoryCorpus(spark, root).vocabulary


def term_counts(spark: SparkSession, root: str) -> DataFrame:
    return CategoryCorpus(spark, root, numbered=True).counts


def inverse_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    return CategoryCorpus(spark, root).idf


def tfidf_vectors(spark: SparkSession, root: str) -> DataFrame:
    return CategoryCorpus(spark, root, numbered=True).tfidf


def token_statistics(spark: SparkSession, root: str) -> DataFrame:
    corpus = CategoryCorpus(spark, root, numbered=True)
    return tf.token_statistics(corpus.n_docs, corpus.tokens, corpus.terms, corpus.vocabulary)


def fit_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients and intercepts of the fitted classifier."""
    return coefficient_rows(CategoryCorpus(spark, root).model)


def classifier_objective(spark: SparkSession, root: str) -> DataFrame:
    corpus = CategoryCorpus(spark, root)
    result = corpus.fit
    return spark.createDataFrame(
        [(int(corpus.n_docs), int(corpus.vocabulary_size), len(result.labels), float(result.objective),
          float(result.loss), float(result.penalty))],
        "n_docs bigint, n_features bigint, n_classes int, objective double, loss double, penalty double")


def score_training_rows(spark: SparkSession, root: str) -> DataFrame:
    return CategoryCorpus(spark, root, numbered=True).scored


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_metrics(CategoryCorpus(spark, root).scored)


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(CategoryCorpus(spark, root).scored)


def probability_metrics(spark: SparkSession, root: str) -> DataFrame:
    corpus = CategoryCorpus(spark, root)
    loss = metrics.log_loss(corpus.scored).first()[0]
    auc = metrics.ovo_roc_auc(corpus.scored, corpus.labels).first()[0]
    return spark.createDataFrame([(loss, auc)], "log_loss double, roc_auc double")


def training_report(corpus: CategoryCorpus) -> DataFrame:
    """One row: corpus sizes and the training metrics of the fitted model."""
    scored = corpus.scored
    row = {"n_docs": corpus.n_docs, "n_classes": len(corpus.labels), "vocabulary_size": corpus.vocabulary_size}
    for part in (metrics.classification_metrics(scored), metrics.log_loss(scored),
                 metrics.ovo_roc_auc(scored, corpus.labels)):
        row.update(part.first().asDict())
    return corpus.spark.createDataFrame(
        [tuple(row[c] for c in REPORT_COLUMNS)],
        "n_docs bigint, n_classes int, vocabulary_size bigint, accuracy double, precision double, "
        "recall double, f1 double, log_loss double, roc_auc double")


REPORT_COLUMNS = ["n_docs", "n_classes", "vocabulary_size", "accuracy", "precision", "recall", "f1",
                  "log_loss", "roc_auc"]


def train_category_model(spark: SparkSession, root: str) -> DataFrame:
    """Train the classifier on the clean reviews and report its training metrics."""
    return training_report(CategoryCorpus(spark, root))


HOLDOUT_SEED = 42


def classifier_holdout_accuracy(spark: SparkSession, root: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Accuracy and log loss of the classifier on a fifth of the texts, which its training never sees.

    Equal texts fall on the same side.  Both measures are null when either side is empty.
    """
    texts = CategoryCorpus(spark, root).labelled.withColumn("held_out", F.coalesce(in_fold(F.col("text"), seed) == 0, F.lit(False)))
    sizes = texts.agg(F.count_if(~F.col("held_out")).alias("n_train"), F.count_if("held_out").alias("n_holdout"))
    unknown = F.lit(None).cast("double")
    if 0 in sizes.first():
        return sizes.withColumn("accuracy", unknown).withColumn("log_loss", unknown)
    n_train = sizes.first()["n_train"]
    stop_words = tables.stop_words(spark, root)
    training = CategoryCorpus(spark, labelled=texts.where("not held_out").drop("held_out"), stop_words=stop_words)
    tested = texts.where("held_out")
    scores = classify_texts(tested, training.model, stop_words, ("doc_id", "label"))
    place = F.array_position(F.array(*[F.lit(label) for label in training.labels]), F.col("label")).cast("int")
    own = F.when(place > 0, F.element_at("probabilities", F.greatest(place, F.lit(1)))).otherwise(0.0)
    clipped = F.least(F.greatest(own, F.lit(metrics.EPS)), F.lit(1.0 - metrics.EPS))
    return scores.agg(F.lit(n_train).cast("bigint").alias("n_train"), F.count("*").alias("n_holdout"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"), F.avg(-F.log(clipped)).alias("log_loss"))


def categorize_unlisted_products(spark: SparkSession, root: str) -> DataFrame:
    """A proposed top-level category for every reviewed product that the category file lacks, learnt from the titles of the others."""
    stop_words = tables.stop_words(spark, root)
    listed = attach_categories(spark, root).select("product_id", "title", normalize_label(F.col("cat1")).alias("label")).distinct()
    model = train_text_classifier(listed, "title", "label", stop_words)
    unlisted = (parse_reviews(spark, root).select("product_id", "title").distinct()
                .join(load_categories(spark, root).select("product_id"), "product_id", "left_anti"))
    scores = classify_texts(unlisted, model, stop_words, ("product_id", "title"), text_col="title")
    return scores.select("product_id", "title", "prediction", F.array_max("probabilities").alias("probability"))


def cross_scored(texts: DataFrame, stop_words: DataFrame, folds: int = 5) -> DataFrame:
    """Score every text by a classifier that was trained on the other folds only.

    ``texts`` has ``doc_id, text, label, fold`` with folds 0 to ``folds`` - 1.
    Returns its other columns with ``scores``, a map from label to probability;
    it is null where the other folds are empty.  Labels that they lack are
    missing from the map.  All classifiers share one table of the texts' terms.
    """
    sizes = dict(texts.groupBy("fold").count().collect())  # one row per fold
    keys = tuple(c for c in texts.columns if c != "text")
    if len(sizes) < 2:
        return texts.select(*keys, F.lit(None).cast("map<string,double>").alias("scores"))
    terms = tf.remove_stop_words(tf.tokenize_texts(texts.where("text is not null"), keys), stop_words, keys=keys).persist()
    parts = []
    for fold in sorted(sizes):
        inside, others = terms.where(F.col("fold") == fold), terms.where(F.col("fold") != fold)
        training = CategoryCorpus(texts.sparkSession, terms=others.select("doc_id", "label", "terms"))
        labels = F.array(*[F.lit(label) for label in training.labels])
        if len(training.labels) == 1:
            parts.append(inside.select(*keys, F.map_from_arrays(labels, F.array(F.lit(1.0))).alias("scores")))
            continue
        scores = classify_terms(inside, training.model, keys)
        parts.append(scores.select(*keys, F.map_from_arrays(labels, F.col("probabilities")).alias("scores")))
    return reduce(DataFrame.unionByName, parts)


def label_audit(scored: DataFrame) -> DataFrame:
    """Per product and listed category, the category that its texts speak for.

    ``scored`` has ``product_id, cat1, scores`` with one row per review.  Means
    are over all reviews of the product in that category.
    """
    keys = ["product_id", "cat1"]
    sizes = scored.groupBy(*keys).agg(F.count("*").alias("n_reviews"))
    sums = scored.select(*keys, F.explode("scores").alias("label", "p")).groupBy(*keys, "label").agg(F.sum("p").alias("p"))
    best = sums.groupBy(*keys).agg(F.max("p").alias("top"), F.sum(F.when(F.col("label") == F.col("cat1"), F.col("p"))).alias("listed"))
    named = sums.join(best, keys).where("p = top").groupBy(*keys).agg(
        F.min("label").alias("suggested"), F.first("top").alias("top"), F.coalesce(F.first("listed"), F.lit(0.0)).alias("listed"))
    return sizes.join(named, keys, "left").select(
        *keys, "n_reviews", (F.col("listed") / F.col("n_reviews")).alias("p_listed"), "suggested",
        (F.col("top") / F.col("n_reviews")).alias("p_suggested"), (F.col("suggested") != F.col("cat1")).alias("suspect"))


def audit_category_labels(spark: SparkSession, root: str, seed: int = HOLDOUT_SEED) -> DataFrame:
    """Products that the category file probably files wrongly: classifiers that never saw their reviews assign them elsewhere."""
    clean = CategoryCorpus(spark, root).clean
    numbered = global_positions(clean.select(*DOC_ORDER), DOC_ORDER, name="doc_id")
    texts = numbered.select("doc_id", "text", F.col("cat1").alias("label"), "product_id", in_fold(F.col("product_id"), seed).alias("fold"))
    scored = cross_scored(texts, tables.stop_words(spark, root))
    return label_audit(scored.withColumnRenamed("label", "cat1"))
