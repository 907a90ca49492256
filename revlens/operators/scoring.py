"""Apply a fitted category model to tf-idf features, on Spark.

A model is a term table ``term, idf, coef array<double>`` (one weight per
class vector) plus the labels and intercepts.  Scoring joins features to the
term table by term, sums per document and applies the softmax as column
expressions, so it runs inside whole-stage code generation with no Python.
Models with few enough terms are sent to every task, which scores whole
documents (``vector_scores``) without a shuffle.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructType

from revlens.operators.textfeatures import SHARED_TERMS

# Tasks run this module's NumPy kernels even where the package is not installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class CategoryModel:
    labels: list[str]
    intercept: list[float]
    terms: DataFrame          # term, term_index, idf, coef array<double>
    n_docs: int

    @property
    def binary(self) -> bool:
        return len(self.labels) == 2

    @property
    def n_vectors(self) -> int:
        return 1 if self.binary else len(self.labels)

    @cached_property
    def shared_terms(self) -> pa.Table | None:
        """``term, idf, coef`` of a model that every task can hold; None for larger ones."""
        terms = self.terms.select("term", "idf", "coef")
        return terms.toArrow() if terms.count() * self.n_vectors <= SHARED_TERMS else None


def _logit_columns(model: CategoryModel) -> list[Column]:
    zs = [F.col(f"_z{k}") + F.lit(float(model.intercept[k])) for k in range(model.n_vectors)]
    return [F.lit(0.0)] + zs if model.binary else zs


def class_scores(keys_df: DataFrame, features: DataFrame, model: CategoryModel,
                 keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys, probabilities, prediction`` for every row of ``keys_df``.

    ``features`` is long ``keys, term, weight``.  Rows without features get
    the intercept-only probabilities.  Ties go to the earliest label.
    """
    sums = (features.join(model.terms.select("term", "coef"), "term")
                    .groupBy(*keys)
                    .agg(*[F.sum(F.col("weight") * F.col("coef")[k]).alias(f"_z{k}")
                           for k in range(model.n_vectors)]))
    zcols = [f"_z{k}" for k in range(model.n_vectors)]
    joined = keys_df.join(sums, list(keys), "left").na.fill(0.0, subset=zcols)
    zs = _logit_columns(model)
    top = F.greatest(*zs)
    exps = [F.exp(z - top) for z in zs]
    total = sum(exps[1:], exps[0])
    probs = F.array(*[e / total for e in exps])
    logits = F.array(*zs)
    best = F.array_position(logits, F.array_max(logits))
    labels = F.array(*[F.lit(l) for l in model.labels])
    return joined.select(*keys_df.columns, probs.alias("probabilities"),
                         F.element_at(labels, best.cast("int")).alias("prediction"))


def vector_scores(vectors: DataFrame, coef: np.ndarray, intercept: list[float], labels: list[str],
                  keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """What ``class_scores`` returns, for documents given as ``keys, idx, val`` with places in ``coef`` (vectors x terms)."""
    shared = vectors.sparkSession.sparkContext.broadcast((coef, np.asarray(intercept, dtype=np.float64), pa.array(labels, pa.string())))

    def score(batches):
        weights, shift, names = shared.value
        for batch in batches:
            idx, val, n = batch.column("idx").flatten().to_numpy(), batch.column("val").flatten().to_numpy(), batch.num_rows
            rows = np.repeat(np.arange(n), batch.column("idx").value_lengths().to_numpy())
            z = np.zeros((n, len(names)))
            for k in range(len(shift)):  # two labels share one vector, which is the later one's
                z[:, k - len(shift)] = np.bincount(rows, weights=val * weights[k, idx], minlength=n) + shift[k]
            p = np.exp(z - z.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, p.size + 1, len(names), dtype=np.int32)), pa.array(p.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), lists, names.take(pa.array(z.argmax(axis=1)))],
                                             [*keys, "probabilities", "prediction"])

    rows = vectors.select(*keys, "idx", "val")
    schema = StructType(rows.schema.fields[:-2]).add("probabilities", ArrayType(DoubleType())).add("prediction", StringType())
    return rows.mapInArrow(score, schema)
