"""Placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table.  The shards take turns; each claims the first slot in its order that is
still free.  All shards thus own almost equally many slots, and when a shard
comes or goes, few of the other slots change hands.  The finished table is
broadcast, so placing a row is one hash and one lookup.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A prime; the shares of the shards differ by one slot in size / shards.
TABLE_SIZE = 65_537


def preferences(shard: str, size: int) -> np.ndarray:
    """All slots in the shard's order of preference: steps of a fixed stride from a first slot."""
    digest = hashlib.sha256(shard.encode()).digest()
    first, stride = (int.from_bytes(part, "big") for part in (digest[:8], digest[8:16]))
    return (first % size + np.arange(size, dtype=np.int64) * (stride % (size - 1) + 1)) % size


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> np.ndarray:
    """For each slot, the position in ``shards`` of the one that owns it."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct names, one at least")
    if size < len(shards) or any(size % d == 0 for d in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table's size must be a prime, no less than the number of shards")
    owner = np.full(size, -1, np.int32)
    orders = [iter(preferences(shard, size).tolist()) for shard in shards]
    for turn in range(size):
        shard = turn % len(shards)
        owner[next(slot for slot in orders[shard] if owner[slot] < 0)] = shard
    return owner


def place(rows: DataFrame, shards: list[str], *, key: str = "doc_id", into: str = "shard",
          size: int = TABLE_SIZE) -> DataFrame:
    """All rows and columns, with the name of each row's shard in the column ``into``.

    Rows of equal keys share a shard.  A row without a key is placed by its
    whole content.  A column already named ``into`` is replaced.
    """
    owner = lookup_table(shards, size)
    table = rows.sparkSession.createDataFrame(pa.table({
        "slot": pa.array(np.arange(size)), "owner": pa.array([shards[k] for k in owner])}))
    content = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    hashed = F.when(F.col(key).isNull(), content).otherwise(F.xxhash64(F.col(key)))
    placed = rows.select(F.struct("*").alias("row"), F.pmod(hashed, F.lit(size)).alias("slot")).join(F.broadcast(table), "slot")
    return placed.select(*[F.col("row").getField(c).alias(c) for c in rows.columns if c.lower() != into.lower()],
                         F.col("owner").alias(into))
