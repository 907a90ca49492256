"""Benchmark passages in training documents, found by a positional inverted index.

The index holds, for the terms that the search needs, every document position.
A search starts from the rarest terms.  Each passage of the benchmark is
represented by its two rarest words; a document is a candidate where both occur
at the distance they have in the passage (their position lists, moved by their
offsets, intersect).  Candidates are then compared word by word.

Matches are exact, or near ones: every word within ``slop`` words of its place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import BROADCAST_ROWS, small_side, store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII but digits and lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PHRASE_WORDS = 10


def words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), "")


def _row_key(key: str, text: str) -> Column:
    # Never null, and differs between rows that share an id but not a text.
    return F.xxhash64(F.col(key), F.col(text))


def phrase_terms(items: DataFrame, size: int = PHRASE_WORDS) -> DataFrame:
    """Words of every phrase: (item, phrase, place, term); ``items`` holds (item, words).

    A phrase is a run of ``size`` words, numbered by its first word's place; a
    shorter item is one phrase.
    """
    first = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    phrases = items.select("item", "words", F.explode(first).alias("phrase"))
    last = F.least(F.col("phrase") + size, F.size("words")) - 1
    return (phrases.select("item", "phrase", "words", F.explode(F.sequence("phrase", last)).alias("place"))
            .select("item", "phrase", "place", F.get("words", "place").alias("term")))


def rarest_pairs(terms: DataFrame, frequency: DataFrame) -> DataFrame:
    """The places of each phrase's two rarest terms: (item, a, b); ``b`` is ``a`` for phrases of one word.

    Phrases with a term that no document holds are left out.
    """
    phrase = Window.partitionBy("item", "phrase")
    ranked = (terms.join(frequency, "term", "left")
              .withColumn("rank", F.row_number().over(phrase.orderBy(F.coalesce("n", F.lit(0)), "place")))
              .groupBy("item", "phrase")
              .agg(F.count("n").alias("known"), F.count("*").alias("size"),
                   F.min(F.when(F.col("rank") == 1, F.col("place"))).alias("a"),
                   F.min(F.when(F.col("rank") == 2, F.col("place"))).alias("b")))
    return ranked.where("known = size").select("item", "a", F.coalesce("b", "a").alias("b")).distinct()


def build_index(docs: DataFrame, terms: DataFrame, key: str, text: str, most: int) -> DataFrame:
    """Positions (term, doc, at) of the given terms in all documents, stored."""
    places = docs.select(_row_key(key, text).alias("doc"), F.posexplode(words(F.col(text))).alias("at", "term"))
    return store(places.join(small_side(terms, most), "term"), "positions")


def aligned(index: DataFrame, items: DataFrame, pairs: DataFrame, slop: int, most: int) -> DataFrame:
    """(doc, item, shift) where both terms of a pair occur within ``slop`` of their places moved by ``shift``."""
    sides = pairs.select("item", "a", "b", F.explode(F.array(F.struct(F.lit(1).alias("side"), F.col("a").alias("place")),
                                                             F.struct(F.lit(2).alias("side"), F.col("b").alias("place")))).alias("s"))
    wanted = store(sides.join(items, "item").select(
        F.get("words", "s.place").alias("term"), "item", "a", "b", "s.side", "s.place"), "rare-terms")
    lists = index.join(small_side(wanted, most), "term").select(
        "doc", "item", "a", "b", "side", F.explode(F.sequence(F.expr(f"at - place - {slop}"), F.expr(f"at - place + {slop}"))).alias("shift"))
    met = lists.groupBy("doc", "item", "shift", "a", "b").agg(F.bit_or("side").alias("sides"))
    return met.where("sides = 3").select("doc", "item", "shift").distinct()


def find_phrases(docs: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS, slop: int = 0, *,
                 key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
                 most: int = BROADCAST_ROWS) -> DataFrame:
    """Per document row: (key, n_words, hits), each hit a phrase's (start, size, item_id).

    Documents without a benchmark phrase, words or text have no hits.  Tables
    of search terms or candidates beyond ``most`` rows are joined by shuffle
    instead of broadcast, with the same result.
    """
    items = store(benchmark.select(F.col(item_key).alias("item_id"), words(F.col(item_text)).alias("words")).where("size(words) > 0")
                  .select(F.xxhash64("item_id", "words").alias("item"), "item_id", "words").distinct(), "benchmark-words")
    terms = store(phrase_terms(items, size), "phrases")
    vocabulary = store(terms.select("term").distinct(), "search-terms")
    tokens = docs.select(F.explode(words(F.col(text))).alias("term"))
    frequency = store(tokens.join(small_side(vocabulary, most), "term").groupBy("term").agg(F.count("*").alias("n")), "frequencies")
    pairs = store(rarest_pairs(terms, frequency), "rarest-terms")
    rare = pairs.join(items, "item").select(F.explode(F.array(F.get("words", "a"), F.get("words", "b"))).alias("term")).distinct()
    index = build_index(docs, store(rare, "rare-vocabulary"), key, text, most)
    found = aligned(index, items, pairs, slop, most).join(small_side(items, most), "item")
    candidates = store(found.groupBy("doc").agg(F.collect_list(F.struct("item_id", "shift", F.col("words").alias("item_words"))).alias("candidates")),
                       "candidates")

    joined = (docs.select(F.col(key).alias("key"), F.col(text).alias("body"), _row_key(key, text).alias("doc"))
              .join(small_side(candidates, most // 10), "doc", "left")
              .select("key", words(F.col("body")).alias("words"), "candidates"))

    def hits(c: Column) -> Column:
        length = F.least(F.size(c.item_words), F.lit(size))
        near = lambda place: [F.get("words", c.shift + place + d) == F.get(c.item_words, place) for d in range(-slop, slop + 1)]
        same = lambda place: reduce(lambda x, y: x | y, [F.coalesce(test, F.lit(False)) for test in near(place)])
        begins = F.filter(F.sequence(F.lit(0), F.size(c.item_words) - length),
                          lambda first: F.forall(F.sequence(first, first + length - 1), same))
        return F.transform(begins, lambda first: F.struct((c.shift + first).alias("start"), length.alias("size"), c.item_id.alias("item_id")))

    return joined.select(F.col("key").alias(key), F.size("words").cast("long").alias("n_words"),
                         F.coalesce(F.flatten(F.transform("candidates", hits)), F.array()).alias("hits"))


def hit_words(hits: Column) -> Column:
    """Number of words that lie in at least one hit."""
    places = F.flatten(F.transform(hits, lambda h: F.sequence(h.start, h.start + h.size - 1)))
    return F.size(F.array_distinct(places)).cast("long")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = PHRASE_WORDS, *, key: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """The documents, unchanged, without those that hold a benchmark phrase.

    Rows that share a key are one document and go together; rows without a key stay.
    """
    hit = find_phrases(docs, benchmark, size, key=key, text=text).where("size(hits) > 0").select(key).distinct()
    return docs.join(hit, key, "left_anti").select(docs.columns)
