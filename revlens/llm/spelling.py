"""Spelling variants: words one edit apart, found by walking a trie of all words.

The trie is an edge table (node, letter, child); a node is named by the letters
that lead to it.  A search state says how far a word has been read, at which
node it is and whether it has been edited.  Each step joins all states with the
edges of their nodes: the next letter matches, is replaced, or another letter is
put in before it.  A word read to its end with one edit, at a node that ends a
word, has found a neighbour.  Removed letters are put in from the other side.

Two words one edit apart share at least the first or the last half of their
letters.  So every word stands in the trie forwards and backwards, and starts
behind its first half in both: near the root, where nodes have many children,
nothing has to branch.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.simhash import LOWER
from revlens.llm.storage import store
from revlens.llm.texts import slices

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT, DOMINANCE = 7, 2, 10
# Longer words would take a step for each letter; they are compared by hashes instead.
TRIE_LENGTH = 48
# Distinct words that a task counts before it passes them on.
HELD_WORDS = 200_000


def _counted(batches: Iterator[pa.RecordBatch], typo_rate: int) -> Iterator[pa.RecordBatch]:
    runs = regex.compile(LETTERS + "{%d,}" % MIN_LENGTH).findall
    counts: Counter[str] = Counter()
    table = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
    for batch in batches:
        done = 0
        for part in slices(batch.column("text")):
            for key, text in zip(batch.column("key").slice(done, len(part)).to_pylist(), part):
                found = Counter(runs(text.encode().translate(LOWER).decode()))
                if typo_rate:
                    start = zlib.crc32(f"{'' if key is None else key}:".encode())
                    for word, n in found.items():
                        h = zlib.crc32(word.encode(), start)
                        if h % typo_rate == 0:
                            at = h % len(word)
                            word = word[:at] + word[at + 1:]
                        counts[word] += n
                else:
                    counts.update(found)
                if len(counts) > HELD_WORDS:
                    yield table()
                    counts.clear()
            done += len(part)
    if counts:
        yield table()


def word_counts(docs: DataFrame, *, key: str = "doc_id", text: str = "text", typo_rate: int = 0) -> DataFrame:
    """(word, n): every run of at least 7 letters in the texts, A-Z lower-cased, that occurs twice or more.

    With a ``typo_rate``, one in that many (row, word) pairs loses a letter
    first, chosen by a hash of both: a known share of misspellings to measure
    the search with.  Null and empty texts have no words.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    found = rows.mapInArrow(lambda batches: _counted(batches, typo_rate), "word string, n long")
    return found.where(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT)


def _trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The words in both directions with the length of their first half, and the edges.

    An edge also tells which letters follow its child (``.`` where a word ends),
    so an edited state goes on only where the rest of its word does.
    """
    ways = words.select(F.explode(F.array(F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("text"))
    ways = ways.withColumn("half", F.floor(F.length("text") / 2 - 0.5).cast("int"))  # the text has a mark in front
    prefix = lambda n: F.substring(F.col("text"), F.lit(1), n)
    edges = ways.select("text", F.explode(F.sequence(F.lit(1), F.length("text") - 1)).alias("n")).select(
        prefix(F.col("n")).alias("node"), F.substring(F.col("text"), F.col("n") + 1, F.lit(1)).alias("letter"),
        F.substring(F.concat("text", F.lit(".")), F.col("n") + 2, F.lit(1)).alias("next"))
    return ways, edges.groupBy("node", "letter").agg(F.array_join(F.collect_set("next"), "").alias("follow"))


def _trie_neighbours(words: DataFrame) -> DataFrame:
    """(word, near) for words that turn into others by one replaced or added letter."""
    ways, edges = _trie(words)
    edges = store(edges, "trie-edges")
    states = ways.select("text", (F.col("half") + 1).alias("at"), F.lit(False).alias("edited"),
                         F.substring(F.col("text"), F.lit(1), F.col("half") + 1).alias("node"))
    letter_at = lambda k: F.substring(F.concat("text", F.lit(".")), F.col("at") + k, F.lit(1))
    due = letter_at(1)
    move = lambda by, edited: F.struct((F.col("at") + by).alias("at"), F.lit(edited).alias("edited"))
    read = F.struct((F.col("at") + 1).alias("at"), "edited")
    none = F.array().cast("array<struct<at: int, edited: boolean>>")
    followed = lambda k: F.contains("follow", letter_at(k))
    replaced = F.when((due != ".") & followed(2), F.array(move(1, True))).otherwise(none)
    added = F.when(followed(1), F.array(move(0, True))).otherwise(none)
    moves = (F.when(F.col("letter") == due, F.when(~F.col("edited") | followed(2), F.array(read)).otherwise(none))
             .when(F.col("edited"), none).otherwise(F.concat(replaced, added)))
    found = []
    while True:
        met = states.join(edges, "node").select("text", F.concat("node", "letter").alias("node"), "follow", F.explode(moves).alias("move"))
        states = store(met.select("text", "move.*", "node"), "trie-states")
        if states.isEmpty():
            break
        read_out = F.col("edited") & (F.col("at") == F.length("text"))
        found.append(states.where(read_out).select("text", "node"))  # the end of the word follows, so its node is a word
        states = states.where(~read_out)
    if not found:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.union(more)
    plain = lambda c: F.when(F.col(c).startswith(">"), F.substring(F.col(c), 2, 1 << 30)).otherwise(F.reverse(F.substring(F.col(c), 2, 1 << 30)))
    return pairs.select(plain("text").alias("word"), plain("node").alias("near"))


def _gap_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per word a hash of its letters without each one of them in turn, and of the whole word."""
    base = np.uint64(0x5851F42D4C957F2D)
    for batch in batches:
        for number, word in zip(batch.column("id").to_pylist(), batch.column("word").to_pylist()):
            letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
            powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(letters), base)]))
            before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers[:-1])])
            # Letters behind the gap move up by one place.
            shifted = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters[1:] * powers[:-2])])
            keys = np.append(before[:-1] + shifted[-1] - shifted, before[-1])
            gaps = np.append(np.arange(len(letters)), -1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), number)), pa.array(gaps), pa.array(keys.view(np.int64))], ["id", "gap", "key"])


def _long_neighbours(words: DataFrame) -> DataFrame:
    """(word, near) as above, for long words: those equal but for the letter at one place, or without one letter."""
    words = store(words.withColumn("id", F.monotonically_increasing_id()), "long-words")
    keys = store(words.mapInArrow(_gap_keys, "id long, gap long, key long"), "gap-keys")
    other = keys.select(F.col("id").alias("near_id"), F.col("gap").alias("near_gap"), "key")
    met = keys.join(other, "key").where(F.col("id") < F.col("near_id")).where(
        (F.col("gap") == F.col("near_gap")) | (F.col("gap") == -1) | (F.col("near_gap") == -1)).select("id", "near_id").distinct()
    named = met.join(words, "id").join(words.select(F.col("id").alias("near_id"), F.col("word").alias("near")), "near_id")
    return named.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near): both directions of every pair of the distinct words that differ by one letter put in, taken out or replaced."""
    short = _trie_neighbours(words.where(F.length("word") <= TRIE_LENGTH).select("word"))
    long_ = words.where(F.length("word") >= TRIE_LENGTH).select("word")
    pairs = short if long_.isEmpty() else short.union(_long_neighbours(long_))
    return pairs.union(pairs.select(F.col("near").alias("word"), F.col("word").alias("near"))).distinct()


def variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every row of (word, n).

    ``form`` is the most frequent neighbour (of equal ones the first in code
    point order), if it occurs at least ``dominance`` times as often as the
    word.  ``root`` is where the forms of forms lead.  Words must be distinct.
    """
    words = store(words, "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (neighbours(words).join(counts, "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")))
    kept = F.col("best.rank") * -1 >= dominance * F.col("n")
    rows = store(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(kept, F.col("best.form")).alias("form"),
        F.when(kept, -F.col("best.rank")).alias("form_n")), "forms")
    # Each step doubles the length of the way that is known; counts grow tenfold with every form, so ways are short.
    links = rows.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        links = store(links, "form-roots")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            break
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return rows.join(links, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
