"""Near-duplicate documents by SimHash fingerprints and tables of pivot distances.

A text's fingerprint has a bit set where most of its shingles' hashes have it.
Close fingerprints are found by their distances to fixed reference
fingerprints, the pivots.  By the triangle inequality, two fingerprints at most
``d`` bits apart differ by at most ``d`` in each such distance.

Every pivot has bits in one block only.  Measured from the distance to zero,
its coordinate then depends on that block's bits alone.  ``d`` differing bits
touch at most ``d`` blocks, so close fingerprints have equal coordinates in all
the others: those are the join keys.  Pairs that meet are discarded when any
coordinate differs by more than ``d``, and verified bit by bit otherwise.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.storage import store
from revlens.llm.texts import slices

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SHINGLE_WORDS, HASH_SEED = 3, 42
MOST_BITS = 2
SLICE_BYTES = 1 << 20
BLOCKS, PIVOTS_PER_BLOCK = 6, 8
ONE_PER_BYTE = np.uint64(0x0101010101010101)


def shingle_hashes(text: str, size: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> list[int]:
    """XXH64 of each run of ``size`` words (of all words, if there are fewer), repeats included."""
    words = text.encode().translate(LOWER).split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = (np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1).tolist()
    starts = [0, *[end + 1 for end in ends[:-1]]]
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b], seed) for a, b in zip(starts, ends[size - 1:] or ends[-1:])]


def majority_bits(hashes: list[list[int]]) -> np.ndarray:
    """For each list of 64-bit hashes, the bits set in over half of them; 0 for an empty list."""
    sizes = np.array([len(h) for h in hashes], np.int64)
    out = np.zeros(len(hashes), np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    flat = np.concatenate([np.array(hashes[k], np.uint64) for k in full])
    # Eight counters share a 64-bit sum; 255 hashes cannot overflow them.
    parts = -(-sizes[full] // 255)
    first = np.cumsum(parts) - parts
    starts = np.repeat(np.cumsum(sizes[full]) - sizes[full], parts) + 255 * (np.arange(parts.sum()) - np.repeat(first, parts))
    for bit in range(8):
        sums = np.add.reduceat((flat >> np.uint64(bit)) & ONE_PER_BYTE, starts)
        counts = np.add.reduceat(sums.astype("<u8").view(np.uint8).reshape(-1, 8).astype(np.int64), first, axis=0)
        for byte in range(8):
            out[full] |= (2 * counts[:, byte] > sizes[full]).astype(np.uint64) << np.uint64(8 * byte + bit)
    return out


def fingerprint(text: Column, size: int = SHINGLE_WORDS, seed: int = HASH_SEED) -> Column:
    """SimHash of a whole text as a signed long; texts without words and nulls have 0."""
    def run(texts: pa.Array) -> pa.Array:
        found = [majority_bits([shingle_hashes(t, size, seed) for t in part]) for part in slices(texts, SLICE_BYTES)]
        return pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))

    return F.arrow_udf(run, "bigint")(text)


def pivots(blocks: int = BLOCKS, per_block: int = PIVOTS_PER_BLOCK) -> list[list[int]]:
    """For each block of neighbouring bits, signed reference fingerprints with about half of its bits set."""
    rng = np.random.default_rng(7)
    signed = lambda bits: int(np.array(sum(1 << int(b) for b in bits), np.uint64).view(np.int64))
    return [[signed(b for b in block if rng.random() < 0.5) for _ in range(per_block)]
            for block in np.array_split(np.arange(64), blocks)]


def linked_pairs(fingerprints: DataFrame, most: int = MOST_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct longs in ``fp`` that differ in 1 to ``most`` bits."""
    if not 0 < most < blocks:
        raise ValueError("the bit distance must be at least 1 and below the number of blocks")
    distance = lambda pivot: F.bit_count(F.col("fp").bitwiseXOR(F.lit(pivot))).cast("tinyint")
    table = fingerprints.select("fp", *[F.array(*map(distance, block)).alias(f"block{k}") for k, block in enumerate(pivots(blocks))])
    # Less the distance to zero, the coordinates of a block depend on its own bits alone.
    own = [F.transform(f"block{k}", lambda d: d - F.bit_count("fp")) for k in range(blocks)]
    keys = [F.xxhash64(F.lit(n), *[own[k] for k in same]) for n, same in enumerate(combinations(range(blocks), blocks - most))]
    keyed = table.select("fp", F.concat(*[f"block{k}" for k in range(blocks)]).alias("row"), F.explode(F.array(*keys)).alias("key"))
    left = keyed.select("key", F.col("fp").alias("a"), F.col("row").alias("row_a"))
    right = keyed.select("key", F.col("fp").alias("b"), F.col("row").alias("row_b"))
    near = F.forall(F.zip_with("row_a", "row_b", lambda x, y: F.abs(x - y)), lambda gap: gap <= most)
    met = left.join(right, "key").where(F.col("a") < F.col("b"))
    return met.where(near).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, most: int = MOST_BITS, *, size: int = SHINGLE_WORDS, seed: int = HASH_SEED,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fp, component_id) of every row.

    Rows whose fingerprints are at most ``most`` bits apart are linked, and
    ``component_id`` is the smallest key reachable over such links.  Null keys
    count only where a component has no other: its id is then null.
    """
    marked = store(docs.select(F.col(key).alias("key"), fingerprint(F.col(text), size, seed).alias("fp")), "fingerprints")
    distinct = store(marked.groupBy("fp").agg(F.min("key").alias("first")), "distinct-fingerprints")
    roots = connected_components(linked_pairs(distinct.select("fp"), most))
    rooted = distinct.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    found = rooted.join(named, "root").select("fp", "component_id")
    return marked.join(found, "fp").select(F.col("key").alias(key), "fp", "component_id")


def keep_one(docs: DataFrame, most: int = MOST_BITS, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each component only the smallest key stays, unchanged.

    Rows that share a key are one document and stay or go together; rows
    without a key stay.
    """
    copies = near_duplicates(docs, most, key=key, text=text).where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(copies, key, "left_anti").select(docs.columns)
