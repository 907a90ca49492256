"""A manifest of a table as a Merkle tree, with a proof for every row.

Every row is a leaf: a digest of its columns.  The leaves of a group, in key
order, are joined three by three until one digest, the group's subroot, is
left; the subroots of all groups are joined likewise into one root.  A row's
proof holds the digests that are joined with its own on the way up.  Whoever
keeps the root can tell by it whether a row is still the one that was filed.

Leaves are numbered within their group, and the digits of that number (base 3)
say where they belong.  Blocks of 3^6 leaves are rolled up in one place each:
every step groups one digit away and nests the joined nodes in their parent.
Unfolding a block's struct then gives the proofs of its leaves, with no join per
row.  The blocks' own digests are leaves of the same kind, a 729th in number,
and pass through the same steps until each group has a single one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import small_side, store
from revlens.session import shuffle_partitions

WIDTH, DIGITS = 3, 6
BLOCK = WIDTH ** DIGITS
# Paths above the blocks, of up to 2 KB each, are sent whole to every executor up to this many.
BROADCAST_PATHS = 10_000
_TAG_BITS = 33  # monotonically_increasing_id() keeps the row number in its low 33 bits


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts in a row."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def leaf(*columns: Column) -> Column:
    """Digest of a row's columns: each as its length in bytes and its text, ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(start: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(path, start, lambda below, step: digest(step["before"], below, step["after"]))


def _ranked(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``rank``, a row's place within its ``group``, and ``size``, the group's number of rows.

    Rows are sorted over all tasks, so a large group spreads.
    """
    placed = store(rows.repartitionByRange(shuffle_partitions(rows.sparkSession), "group", *order).sortWithinPartitions("group", *order)
                   .withColumn("tag", F.monotonically_increasing_id()).withColumn("task", F.shiftright("tag", _TAG_BITS)), "leaves")
    group = Window.partitionBy("group")
    starts = placed.groupBy("group", "task").agg(F.min("tag").alias("first"), F.count("*").alias("rows")).select(
        "group", "task", "first", F.sum("rows").over(group).alias("size"),
        F.coalesce(F.sum("rows").over(group.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return (placed.join(small_side(store(starts, "leaf-starts")), ["group", "task"])
            .withColumn("rank", F.col("tag") - F.col("first") + F.col("before")).drop("tag", "task", "first", "before"))


def _rolled_up(nodes: DataFrame) -> DataFrame:
    """(group, block, size, digest, kids) from (group, rank, size, digest, item): one nested row for each block."""
    digits = [f"digit{k}" for k in range(DIGITS)]
    rows = nodes.select("group", F.floor(F.col("rank") / BLOCK).alias("block"), "size",
                        *[(F.floor(F.col("rank") / WIDTH ** k) % WIDTH).alias(d) for k, d in enumerate(digits)],
                        F.struct("digest", "item").alias("node")).repartition("group", "block")
    for k, digit in enumerate(digits):
        kids = F.transform(F.sort_array(F.collect_list(F.struct(digit, "node"))), lambda kid: kid["node"])
        rows = rows.groupBy("group", "block", *digits[k + 1:]).agg(F.max("size").alias("size"), kids.alias("kids"))
        # A group that is down to one node has its root.
        joined = F.when(F.col("size") > WIDTH ** k, digest(F.array_join(F.col("kids.digest"), "")))
        rows = rows.select("group", "block", "size", *digits[k + 1:],
                           F.struct(F.coalesce(joined, F.col("kids")[0]["digest"]).alias("digest"), "kids").alias("node"))
    return rows.select("group", "block", "size", "node.*")


def _unfolded(blocks: DataFrame) -> DataFrame:
    """(item, path, above) for each leaf of the blocks: the steps to its block's digest."""
    def below(parents: Column, level: int) -> Column:
        def kids_of(parent: Column) -> Column:
            def step(kid: Column, k: Column) -> Column:
                digests = parent["kids"]["digest"]
                side = lambda part: F.array_join(part, "")
                pair = F.struct(side(F.slice(digests, F.lit(1), k)).alias("before"), side(F.slice(digests, k + 2, F.lit(WIDTH))).alias("after"))
                steps = F.when(F.col("size") > WIDTH ** level, F.array(pair)).otherwise(F.array().cast(PATH))
                return F.struct(*[kid[c].alias(c) for c in (("kids",) if level else ("digest", "item"))],
                                F.concat(steps, parent["path"]).alias("path"))
            return F.transform(parent["kids"], step)
        return F.flatten(F.transform(parents, kids_of))

    top = F.array(F.struct("kids", F.array().cast(PATH).alias("path")))
    leaves = reduce(below, range(DIGITS - 1, -1, -1), top)
    return blocks.select(*[c for c in blocks.columns if c not in ("kids", "digest", "size")], F.explode(leaves).alias("leaf")).select(
        "*", F.col("leaf.item").alias("item"), F.col("leaf.path").alias("path")).drop("leaf")


PATH = "array<struct<before: string, after: string>>"


def _climb(nodes: DataFrame) -> DataFrame:
    """(group, item, path, top) for each of (group, rank, size, digest, item): the steps to its group's last digest."""
    blocks = store(_rolled_up(nodes), "blocks")
    above = blocks.select("group", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest", F.col("block").alias("item"))
    if above.where("size > 1").isEmpty():
        return _unfolded(blocks.withColumn("top", F.col("digest"))).select("group", "item", "path", "top")
    upper = store(_climb(above), "block-paths").select("group", F.col("item").alias("block"), F.col("path").alias("rest"), "top")
    found = _unfolded(blocks.join(small_side(upper, BROADCAST_PATHS), ["group", "block"]))
    return found.select("group", "item", F.concat("path", "rest").alias("path"), "top")


def manifest(rows: DataFrame, columns: list[str], *, key: str, group: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, keep..., leaf, subroot, root, path) for every row; ``path`` is its proof.

    Leaves are digests of ``columns`` and stand in ``key`` order within their
    ``group``, nulls first.  Groups stand in order of their names, null first.
    Rows with equal keys stand in order of their digests, so equal rows may
    change places without changing a digest.  An empty table gives no rows.
    """
    # A null group is a group too.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    item = F.struct(F.col(key).alias("key"), *[F.col(c).alias(f"keep{k}") for k, c in enumerate(keep)])
    leaves = store(rows.select(name.alias("group"), leaf(*map(F.col, columns)).alias("digest"), item.alias("item")), "leaf-digests")
    ranked = _ranked(leaves.withColumn("key", F.col("item.key")), ["key", "digest"]).withColumn("item", F.struct("digest", "item"))
    within = store(_climb(ranked), "group-paths")
    subroots = within.groupBy("group").agg(F.first("top").alias("digest"))
    tops = _ranked(subroots.select(F.lit(0).alias("group"), F.col("group").alias("item"), "digest"), ["item"])
    across = store(_climb(tops).select(F.col("item").alias("group"), F.col("path").alias("rest"), F.col("top").alias("root")), "root-paths")
    found = within.join(small_side(across, BROADCAST_PATHS), "group")
    return found.select(F.col("item.item.key").alias(key), *[F.col(f"item.item.keep{k}").alias(c) for k, c in enumerate(keep)],
                        F.col("item.digest").alias("leaf"), F.col("top").alias("subroot"), "root", F.concat("path", "rest").alias("path"))
