"""The corpus operations applied to the tables of an input folder.

Every function takes the session and the folder and works on all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import (bpe, chosen_path, decontamination, merkle, quality_classifier, quality_rules, sharding, simhash, spelling,
                         suffix_dedup, token_counts, warc)
from revlens.llm.storage import work_folder
from revlens.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; the folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and which documents outgrow a context of 512."""
    vocabulary = tokenizer_file("byte_bpe_50k.json").decode()
    return token_counts.count_tokens(read_table(spark, root, "documents"), vocabulary, limit=512)


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = read_table(spark, root, "documents").select("doc_id", bpe.encode_and_decode(F.col("text"), ranks).alias("c")).select("doc_id", "c.*")
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def rate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality metrics of every document, with the verdicts of both rule tables."""
    return quality_rules.measure(read_table(spark, root, "documents")).withColumnRenamed("key", "doc_id").drop("row")


def place_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the name of their shard, one of 64."""
    return sharding.place(read_table(spark, root, "documents"), [f"shard-{k:02}" for k in range(64)])


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats runs of ten words of the benchmark, and of which items."""
    found = decontamination.find_phrases(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    items = F.array_distinct(F.transform("hits", lambda h: h.item_id.cast("string")))
    return found.select("doc_id", "n_words", decontamination.hit_words(F.col("hits")).alias("n_hit"), F.sort_array(items).alias("items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from WARC archives that were written from the page table."""
    files = warc.write_archives(read_table(spark, root, "pages"), work_folder(spark, "archives"))
    return warc.read_archives(files).select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                            "refers_to", "target_uri", "problem")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes of every document also stand earlier in the corpus, and a digest of the rest."""
    found = suffix_dedup.remove_repeats(read_table(spark, root, "documents"))
    return found.select("row.doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a classifier that never saw the held-out fifth of the labels."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    model = quality_classifier.fit(quality_classifier.with_labels(docs.where(~held_out), read_table(spark, root, "labels")), key="doc_id")
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_classifier.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def verify_documents(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle manifest of the documents, and whether it notices line breaks that get lost in half of them."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    text = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    docs = read_table(spark, root, "documents").select(*columns, merkle.leaf(*[F.col(c) for c in columns[:-1]], text).alias("found"))
    filed = merkle.manifest(docs, columns, key="doc_id", group="source", keep=("found",))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return filed.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings.cast("binary"), 256).alias("proof_sha256"),
                        merkle.folded(F.col("found"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))


def group_spellings(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated longer word of the documents with its neighbours and its usual spelling, one word in 31 misspelt on purpose."""
    return spelling.variants(spelling.word_counts(read_table(spark, root, "documents"), typo_rate=31))


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Component of every document under links between texts that share four fifths of their shingles."""
    found = chosen_path.near_duplicates(read_table(spark, root, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
