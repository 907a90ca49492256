"""TF-IDF features of the category classifier.

Documents are ``doc_id, text`` rows.  Tokens are lower-cased Unicode word
runs; stop words are removed with repeats of the other tokens kept; the
vocabulary is every remaining term (no size or frequency cap), numbered in
code point order.  Weights are ``tf * idf`` with the smoothed idf
``ln((1 + n) / (1 + df)) + 1``, scaled to unit L2 norm per document.

Tables are long-format and keyed by ``doc_id`` or ``term``; the only
per-group work is bounded by one document's length.  Where the vocabulary is
small enough to be sent to every task, ``document_vectors`` weights each
document in its own row instead, without a shuffle.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from revlens.functions.text import drop_words, tokenize
from revlens.operators.ordering import global_positions

# Tasks run this module's NumPy kernels even where the package is not installed on the workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Vocabularies of up to this many terms are sent to every task (about 30 MB).
SHARED_TERMS = 1 << 20

# Stop lists up to this many words are inlined into the filter expression;
# longer lists are applied with a join.
INLINE_STOP_WORDS = 10_000


def tokenize_texts(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    return docs.select(*keys, tokenize(F.col("text")).alias("tokens"))


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame, word_col: str = "word",
                      keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys, terms``: tokens minus stop words, order and repeats kept."""
    words = stop_words.select(word_col).where(F.col(word_col).isNotNull()).distinct()
    head = words.limit(INLINE_STOP_WORDS + 1).collect()
    if len(head) <= INLINE_STOP_WORDS:
        return tokens.select(*keys, drop_words(F.col("tokens"), [r[0] for r in head]).alias("terms"))
    exploded = tokens.select(*keys, F.posexplode("tokens").alias("_pos", "token"))
    kept = exploded.join(words.withColumnRenamed(word_col, "token"), "token", "left_anti")
    packed = kept.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_pos", "token"))).alias("_t"))
    return (tokens.select(*keys).join(packed, list(keys), "left")
                  .select(*keys, F.coalesce(F.col("_t.token"), F.array().cast("array<string>")).alias("terms")))


def term_counts(terms: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys, term, tf``: occurrences of each term in each document."""
    return (terms.select(*keys, F.explode("terms").alias("term"))
                 .groupBy(*keys, "term").agg(F.count(F.lit(1)).cast("int").alias("tf")))


def vocabulary(counts: DataFrame) -> DataFrame:
    """``term, term_index, df``: every term, numbered in code point order."""
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    numbered = global_positions(df, ["term"], name="term_index")
    return numbered.select("term", F.col("term_index").cast("int").alias("term_index"), "df")


def idf_column(n_docs: int, df_col: str = "df"):
    return F.log((F.lit(1.0) + F.lit(n_docs)) / (F.lit(1.0) + F.col(df_col))) + F.lit(1.0)


def inverse_document_frequency(vocab: DataFrame, n_docs: int) -> DataFrame:
    """``term, df, idf`` for ``n_docs`` documents (documents without terms included)."""
    return vocab.select("term", "df", idf_column(n_docs).alias("idf"))


def tfidf_vectors(counts: DataFrame, idf: DataFrame, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys, term, weight``: unit-length tf-idf weights; only known terms count."""
    raw = counts.join(idf.select("term", "idf"), "term").withColumn("_raw", F.col("tf") * F.col("idf"))
    per_doc = Window.partitionBy(*keys)
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(per_doc))
    return raw.select(*keys, "term", (F.col("_raw") / norm).alias("weight"))


def _weights(terms: pa.ListArray, known: pa.Array, idf: np.ndarray):
    """``offsets, idx, val`` of the documents' unit tf-idf vectors over the ``known`` terms."""
    n, size = len(terms), max(len(known), 1)
    places = pc.index_in(terms.flatten(), value_set=known)
    rows = np.repeat(np.arange(n), terms.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    found = places.is_valid().to_numpy(zero_copy_only=False)
    cells, tf = np.unique(rows[found] * size + places.drop_null().to_numpy(zero_copy_only=False), return_counts=True)
    rows, idx = cells // size, cells % size
    raw = tf * idf[idx]
    norm = np.sqrt(np.bincount(rows, weights=raw * raw, minlength=n))
    return np.searchsorted(rows, np.arange(n + 1)).astype(np.int32), idx.astype(np.int32), raw / norm[rows]


def document_vectors(terms: DataFrame, known: pa.Table, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys, idx array<int>, val array<double>``: the weights of ``tfidf_vectors``, one row per row of ``terms``.

    ``known`` holds ``term, idf`` for at most ``SHARED_TERMS`` terms; ``idx`` are places in it.
    """
    shared = terms.sparkSession.sparkContext.broadcast((known["term"].combine_chunks(), known["idf"].to_numpy()))

    def weigh(batches):
        for batch in batches:
            offsets, idx, val = _weights(batch.column("terms"), *shared.value)
            lists = [pa.ListArray.from_arrays(pa.array(offsets), pa.array(part)) for part in (idx, val)]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in keys), *lists], [*keys, "idx", "val"])

    rows = terms.select(*keys, "terms")
    schema = StructType(rows.schema.fields[:-1]).add("idx", ArrayType(IntegerType())).add("val", ArrayType(DoubleType()))
    return rows.mapInArrow(weigh, schema)


def token_statistics(n_docs: int, tokens: DataFrame, terms: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row of corpus sizes: documents, tokens, distinct tokens, terms, vocabulary, empty documents."""
    token_sizes = tokens.agg(F.coalesce(F.sum(F.size("tokens")), F.lit(0)).cast("bigint").alias("n_tokens"))
    distinct_tokens = (tokens.select(F.explode("tokens").alias("t")).agg(F.countDistinct("t").alias("n_distinct_tokens")))
    term_sizes = terms.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0)).cast("bigint").alias("n_terms"),
                           F.count(F.when(F.size("terms") == 0, 1)).alias("empty_docs"))
    vocab_size = vocab.agg(F.count(F.lit(1)).alias("vocabulary_size"))
    row = {}
    for part in (token_sizes, distinct_tokens, term_sizes, vocab_size):
        row.update(part.first().asDict())
    spark = tokens.sparkSession
    return spark.createDataFrame(
        [(n_docs, row["n_tokens"], row["n_distinct_tokens"], row["n_terms"], row["vocabulary_size"], row["empty_docs"])],
        "n_docs bigint, n_tokens bigint, n_distinct_tokens bigint, n_terms bigint, vocabulary_size bigint, empty_docs bigint")
