"""Near-duplicates by the similarity of their shingle sets, found along chosen paths of minwise tokens.

Texts are sets of word shingles.  A minwise token of a set is its smallest
shingle under one of many hash functions; two sets agree on it as often as they
are similar.  Every set enters several independent trees, each under another of
its tokens, so that sets with equal tokens share a node.

* In a small node all sets are compared.
* In a large one every set first meets a picked member, which links up most
  copies.  If one task can compare what is left over with the whole node, it
  does.  If not, the sets meet a second member and branch: each goes on to two
  child nodes, under two more of its tokens that the node chooses.
* Tokens do not part a crowd of sets that are nearly similar enough.  There sets
  branch by what sets them apart from the picked member: a pair that is similar
  enough, but not linked over that member, has most of this in common, so it
  meets under one of the rarest of these shingles.

Only links between components matter to the result.  Nodes whose sets already
hang together are therefore finished, however large: a big group of copies is
linked up by its picked members and never compared pair by pair.

A pair that agrees on a share ``s`` of its tokens meets in a small node of one
tree with a probability of at least 0.75 for s = 0.8, so with ``TREES`` trees it
is missed once in a million times at most, and rarer the closer it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.simhash import LOWER
from revlens.llm.storage import small_side, store
from revlens.llm.texts import slices

SHINGLE_WORDS, MIN_PERCENT = 4, 80
TREES, BRANCHES = 10, 2
# A node is small if comparing all of its sets with those outside of its largest component takes at most so many pairs.
PAIRS = 2048
# One task compares a whole node of at most so many shingles (16 MB), if so many comparisons of single shingles will do.
NODE_SHINGLES, NODE_WORK = 1 << 21, 1 << 32
# Below this depth nodes count as small: their sets agree on nearly all tokens.
DEEPEST = 40
TOKENS = 64
# Sets this similar differ in more than so many of the 64 sketch bits once in some million times.
SKETCH_BITS = 21
# They also agree on fewer than so many of the 64 tokens once in a million times.
AGREED_TOKENS = 34
# A node whose sets differ from the picked one in fewer sketch bits on average is a crowd; unrelated sets differ in 32.
CROWD_BITS = 20
_rng = np.random.default_rng(11)
FACTORS = _rng.integers(0, 1 << 31, (TOKENS, 1), np.uint32) * np.uint32(2) + np.uint32(1)
OFFSETS = _rng.integers(0, 1 << 32, (TOKENS, 1), np.uint32)
WORD_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles of a text, each mixed from the hashes of its words."""
    words = np.fromiter(map(xxhash.xxh64_intdigest, text.encode().translate(LOWER).split()), np.uint64)
    run = min(size, len(words))
    hashes = np.full(len(words) - run + 1 if run else 0, run, np.uint64)
    for k in range(run):
        hashes = hashes * WORD_FACTOR + words[k:k + len(hashes)]
    return np.unique(hashes ^ (hashes >> np.uint64(32)))


def minwise_tokens(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function, in 32 bits."""
    least = np.full(TOKENS, np.iinfo(np.uint32).max, np.uint32)
    short = shingles.astype(np.uint32)
    for k in range(0, len(short), 1024):
        mixed = FACTORS * short[k:k + 1024] + OFFSETS
        mixed ^= mixed >> np.uint32(15)
        np.minimum(least, mixed.min(axis=1), out=least)
    return least


def _described(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in slices(batch.column("text"), 1 << 20):
            sets = [shingle_set(text, size) for text in part]
            tokens = np.array([minwise_tokens(s) for s in sets])
            bits = np.bitwise_or.reduce(((tokens >> 7) & 1).astype(np.uint64) << np.arange(TOKENS, dtype=np.uint64), axis=1)
            ends = pa.array(np.arange(0, TOKENS * len(sets) + 1, TOKENS, dtype=np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column("key").slice(done, len(part)), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                pa.ListArray.from_arrays(ends, pa.array(tokens.view(np.int32).ravel())),
                pa.array(bits.view(np.int64)), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["key", "n", "digest", "tokens", "bits", "shingles"])
            done += len(part)


def _enough_shared(a: pa.Array, b: pa.Array, percent: int) -> pa.Array:
    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        shared = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
        return 100 * shared >= percent * (len(x) + len(y) - shared)
    return pa.array([similar(*(np.frombuffer(s.as_buffer(), np.uint64) for s in pair)) for pair in zip(a, b)], pa.bool_())


def _needed(ids: DataFrame, sets: DataFrame) -> DataFrame:
    """The rows of ``sets`` with one of the ``ids``, stored: whole sets travel only where they are asked for."""
    wanted = small_side(store(ids.distinct(), "wanted-sets"))
    return store(sets.join(wanted, "id", "left_semi"), "needed-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose whole sets are similar enough."""
    pairs = store(pairs, "candidate-pairs")
    sets = _needed(pairs.select(F.explode(F.array("a", "b")).alias("id")), sets)
    with_a = small_side(pairs).join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
    both = with_a.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
    return both.where(F.arrow_udf(lambda a, b: _enough_shared(a, b, percent), "boolean")("set_a", "set_b")).select("a", "b")


def _links_within(node: pa.Table, percent: int) -> pa.Table:
    """Links (a, b) that join the components of one node wherever two of its sets are similar enough.

    Each set is compared with all others over the lists of sets that hold its
    shingles.  Sets of the largest component, or joined to it by now, are not
    looked at from their own side: only links to others could matter, and
    those find them.
    """
    sizes = pc.binary_length(node["shingles"]).to_numpy() // 8
    ids, component, main = (node[name].to_numpy() for name in ("id", "component", "main"))
    component, main = component.copy(), main[0]
    _, codes, counts = np.unique(np.frombuffer(b"".join(node["shingles"].to_pylist()), np.uint64), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(ids)), sizes)[np.argsort(codes, kind="stable")]
    first, end = np.cumsum(counts) - counts, np.cumsum(sizes)
    links = []
    for k in np.flatnonzero(component != main):
        if component[k] == main:
            continue
        own = codes[end[k] - sizes[k]:end[k]]
        lengths = counts[own]
        places = np.arange(lengths.sum()) + np.repeat(first[own] - np.cumsum(lengths) + lengths, lengths)
        shared = np.bincount(holders[places], minlength=len(ids))
        similar = np.flatnonzero((100 * shared >= percent * (sizes + sizes[k] - shared)) & (component != component[k]))
        joined, at = np.unique(component[similar], return_index=True)
        links += [(ids[k], ids[other]) for other in similar[at]]
        joined = np.append(joined, component[k])
        component[np.isin(component, joined)] = main if main in joined else component[k]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"a": pairs.min(axis=1), "b": pairs.max(axis=1)})


def _compared_whole(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) within the nodes of ``members`` (node, id, component, main), each compared as a whole in one task."""
    whole = members.join(_needed(members.select("id"), sets), "id")
    return whole.groupBy("node").applyInArrow(lambda node: _links_within(node, percent), "a long, b long")


def _child(node: Column, turn: Column) -> Column:
    """The node below ``node`` in which a set stands by its ``turn``-th token there."""
    place = F.pmod(F.xxhash64(node, turn), F.lit(TOKENS)).cast("int")
    return F.xxhash64(node, place, F.get("tokens", place))


def _apart(members: pa.Array, picked: pa.Array, percent: int) -> pa.Array:
    """Shingles in which a set and the picked one differ, and how many of the rarest have to be followed.

    Of two sets that are similar enough, but not both to the picked one, the
    differences share more than ``needed``.
    """
    out = []
    for member, other in zip(members, picked):
        x, p = (np.frombuffer(s.as_buffer(), np.uint64) for s in (member, other))
        added, missing = np.setdiff1d(x, p, True), np.setdiff1d(p, x, True)
        needed = (100 * len(missing) + percent * len(added)) // (100 + percent)
        tokens = np.concatenate([added, ~missing])
        out.append({"tokens": tokens.view(np.int64), "follow": len(tokens) - needed})
    return pa.array(out, pa.struct([("tokens", pa.list_(pa.int64())), ("follow", pa.int64())]))


def _parted(crowd: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, node) for the child nodes of a crowd (node, id, n, picked)."""
    sets = _needed(crowd.select(F.explode(F.array("id", "picked")).alias("id")), sets)
    own = crowd.join(sets, "id")
    both = own.join(sets.select(F.col("id").alias("picked"), F.col("shingles").alias("other")), "picked")
    differences = F.arrow_udf(lambda a, b: _apart(a, b, percent), "struct<tokens: array<long>, follow: long>").asNondeterministic()
    apart = store(both.select("node", "id", "n", differences("shingles", "other").alias("d")).select("node", "id", "n", "d.*"), "set-differences")
    tokens = apart.select("node", "id", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("node", "token").count().where("count > 1")
    ranked = tokens.join(shared, ["node", "token"]).groupBy("node", "id").agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("shared"))
    # Shingles of one set alone are the rarest, and lead nowhere.
    left = F.greatest(F.col("follow") - F.size("tokens") + F.size("shared"), F.lit(0)).cast("int")
    return apart.join(ranked, ["node", "id"]).select("id", "n", F.explode(F.slice("shared", F.lit(1), left)).alias("by"), "node").select(
        "id", "n", F.xxhash64("node", "by.token").alias("node"))


def _branched(large: DataFrame, picked: DataFrame, narrow: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(id, n, node) for the child nodes of large nodes."""
    met = large.join(picked.select("node", F.col("id").alias("picked"), F.col("bits").alias("picked_bits")), "node")
    apart = met.groupBy("node").agg(F.avg(F.bit_count(F.col("bits").bitwiseXOR(F.col("picked_bits")))).alias("apart"))
    met = met.join(apart, "node")
    turns = F.array(*[_child(F.col("node"), F.lit(k)) for k in range(BRANCHES)])
    by_tokens = met.where(F.col("apart") >= CROWD_BITS).select("id", "node").join(narrow.select("id", "n", "tokens"), "id").select(
        "id", "n", F.explode(F.array_distinct(turns)).alias("node"))
    crowds = store(met.where(F.col("apart") < CROWD_BITS).select("node", "id", "n", "picked"), "crowds")
    return by_tokens if crowds.isEmpty() else by_tokens.union(_parted(crowds, sets, percent))


def similar_pairs(narrow: DataFrame, sets: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Pairs (a, b) of distinct sets that link all that are similar to at least ``percent``, directly or over others.

    ``narrow`` is a stored table (id, n, tokens, bits) of the sets, ``sets`` one of (id, shingles) that may hold others too.
    """
    roots = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda k: F.xxhash64(k, F.get("tokens", k)))
    members = narrow.select("id", "n", F.explode(roots).alias("node"))
    links = sets.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    components = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    for depth in range(DEEPEST + 1):
        second_look = depth % 2 == 1
        shared = members.groupBy("node").count().where("count > 1").select("node")
        placed = store(members.join(shared, "node").join(components, "id", "left")
                       .select("id", "n", "node", F.coalesce("component", "id").alias("component")), "path-members")
        parts = placed.groupBy("node", "component").agg(F.count("*").alias("size"), F.sum("n").alias("shingles"))
        nodes = parts.groupBy("node").agg(F.sum("size").alias("all"), F.sum("shingles").alias("shingles"), F.max(F.struct("size", "component")).alias("main"),
                                         F.count("*").alias("parts"))
        left_over = F.col("all") - F.col("main.size")
        small = ((F.col("shingles") <= NODE_SHINGLES) & (left_over * F.col("shingles") <= NODE_WORK) if second_look
                 else (left_over * F.col("all") <= PAIRS) | F.lit(depth == DEEPEST))
        nodes = nodes.where("parts > 1").select("node", F.col("main.component").alias("main"), small.alias("small"))
        open_ = store(placed.join(nodes, "node").join(narrow.drop("n"), "id"), "path-nodes")
        if open_.isEmpty():
            break
        large = open_.where("not small")
        picked = store(large.groupBy("node").agg(F.min_by(F.struct("id", "n", "bits", "tokens", "component"), F.xxhash64("node", "id", F.lit(depth))).alias("row"))
                       .select("node", "row.*"), "picked-sets")
        left = open_.select("node", *[F.col(c).alias(f"{c}_a") for c in ("id", "n", "bits", "tokens", "component")], "main", "small")
        met = left.where("not small").join(picked, "node")
        if not second_look:
            right = open_.where("small").select("node", "id", "n", "bits", "tokens", "component")
            met = met.unionByName(left.where("small and component_a != main").join(right, "node").where("component = main or id_a < id"))
        agreed = F.aggregate(F.zip_with("tokens", "tokens_a", lambda x, y: (x == y).cast("int")), F.lit(0), lambda total, same: total + same)
        close = ((F.col("component") != F.col("component_a")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("bits_a"))) <= SKETCH_BITS)
                 & (100 * F.least("n", "n_a") >= percent * F.greatest("n", "n_a")) & (agreed >= AGREED_TOKENS))
        pairs = met.where(close).select(F.least("id", "id_a").alias("a"), F.greatest("id", "id_a").alias("b")).distinct()
        found = _confirmed(pairs, sets, percent)
        if second_look:
            found = found.union(_compared_whole(open_.where("small").select("node", "id", "component", "main"), sets, percent))
        found = store(found.distinct(), "set-links")
        links = links.union(found)
        if picked.isEmpty():
            break
        if not found.isEmpty():
            components = connected_components(links).select(F.col("node").alias("id"), F.col("root").alias("component"))
        # The picked sets may have linked a node up already, so it is looked at once more before it branches.
        members = large.select("id", "n", "node") if not second_look else store(_branched(large, picked, narrow, sets, percent), "path-branches")
    return links


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT, *, size: int = SHINGLE_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) of every row.

    Rows are linked if their sets of distinct ``size``-word shingles share at
    least ``percent`` of all shingles in both.  A text with fewer words is one
    shingle.  Rows without words are linked with none: their component is
    their own key.  ``component_id`` is the smallest key reachable over links;
    a null key counts only where there is no other.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    described = store(rows.mapInArrow(lambda batches: _described(batches, size),
                                      f"key {kind}, n long, digest binary, tokens array<int>, bits long, shingles binary")
                      .withColumn("id", F.monotonically_increasing_id()), "shingle-sets")
    # Equal sets are one: the row with the smallest id stands for them.
    distinct = store(described.where("n > 0").groupBy("digest").agg(F.min("id").alias("id"), F.min("key").alias("first")), "distinct-sets")
    narrow = store(described.select("id", "n", "tokens", "bits").join(distinct.select("id"), "id", "left_semi"), "minwise-tokens")
    links = similar_pairs(narrow, described.select("id", "shingles"), percent)
    roots = connected_components(links).select(F.col("node").alias("id"), "root")
    rooted = distinct.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("digest", "component_id")
    found = described.select("key", "n", F.when(F.col("n") > 0, F.col("digest")).alias("digest")).join(named, "digest", "left")
    return found.select(F.col("key").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))
