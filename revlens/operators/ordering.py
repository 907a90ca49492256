"""Order-dependent numbering without a single-partition sort.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task.  Here rows are range-partitioned and sorted within partitions instead;
each row's global position is its offset inside the partition plus the row
count of all earlier partitions.  Only the per-partition counts (one row per
partition) are combined in one place.

The range-partitioned rows are checkpointed before they are numbered, so the
numbering is computed once and survives lost executors without re-sampling
range bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import checkpoint_dir, shuffle_partitions

_ROW_BITS = 33  # monotonically_increasing_id() keeps the row number in its low 33 bits
_BLOCK_BITS = 16  # rows are paired within blocks of 2**16 order values


def global_positions(df: DataFrame, order_by: list[str | Column], name: str = "position",
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order_by`` order.

    Rows that tie on every key get distinct, arbitrary positions among them.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or shuffle_partitions(spark)
    # Range bounds are sampled in a pass of their own; keep the input for the checkpoint pass.
    owned = not df.is_cached
    source = df.persist() if owned else df
    ranged = (source.repartitionByRange(n, *order_by)
                    .sortWithinPartitions(*order_by)
                    .withColumn("_row_tag", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    if owned:
        source.unpersist()
    tagged = ranged.withColumn("_part", F.shiftright("_row_tag", _ROW_BITS))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    local = F.col("_row_tag") - F.shiftleft(F.col("_part"), _ROW_BITS)
    # One offset row per partition: the broadcast is bounded by the partition count.
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, (F.col("_offset") + local).cast("bigint"))
                  .drop("_row_tag", "_part", "_offset"))


def _last_before(ends: DataFrame, levels: int) -> DataFrame:
    """``_block, _before``: for each block (``_block, _last``) the last row of the nearest block before it."""
    if levels == 0:
        # Order values of 64 bits leave at most 65,536 blocks here.
        return ends.select("_block", F.lag("_last").over(Window.orderBy("_block")).alias("_before"))
    return _lagged(ends, F.col("_block"), "_last", "_before", levels - 1)


def _lagged(rows: DataFrame, order: Column, value: str, name: str, levels: int) -> DataFrame:
    """Add ``name``: ``value`` of the row before, looked up within blocks of order values and, for first rows, among block ends."""
    blocks = rows.withColumn("_outer", F.shiftright(order, _BLOCK_BITS))
    ends = blocks.groupBy("_outer").agg(F.max_by(value, order).alias("_last")).withColumnRenamed("_outer", "_block")
    before = _last_before(ends, levels).select(F.col("_block").alias("_outer"), F.col("_before").alias("_edge"))
    inside = blocks.withColumn("_inside", F.lag(value).over(Window.partitionBy("_outer").orderBy(order)))
    return inside.join(before, "_outer").withColumn(name, F.coalesce("_inside", "_edge")).drop("_outer", "_inside", "_edge")


def pair_with_previous(df: DataFrame, order_col: str, value_cols: list[str],
                       prefix: str = "prev_") -> DataFrame:
    """Pair every row with the row just before it in ``order_col`` order.

    ``order_col`` holds distinct whole numbers, with any gaps.  The first row
    gets nulls.  Rows meet in blocks of 65,536 consecutive numbers, so nothing
    is sorted as a whole; only the last row of each block is looked up from
    outside, by the same method.
    """
    names = [order_col, *value_cols]
    rows = df.select(F.col(order_col).cast("bigint").alias("_at"), F.struct(*names).alias("_row"))
    paired = _lagged(rows, F.col("_at"), "_row", "_previous", levels=2)
    return paired.select("_row.*", *[F.col("_previous")[c].alias(prefix + c) for c in names])


def running_sum(df: DataFrame, group_cols: list[str], order_cols: list[str], value_col: str,
                name: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value_col`` over earlier rows of the same group.

    "Earlier" is ``order_cols`` order; rows should be distinct on
    ``group_cols + order_cols`` (aggregate first).  Rows are range-partitioned
    on the group and order keys, so a large group spreads over many tasks;
    each task sums locally and adds the totals of the partitions before it.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = num_partitions or shuffle_partitions(spark)
    keys = [*group_cols, *order_cols]
    owned = not df.is_cached
    source = df.persist() if owned else df
    ranged = (source.repartitionByRange(n, *keys)
                    .withColumn("_part", F.spark_partition_id())
                    .checkpoint(eager=True))
    if owned:
        source.unpersist()
    totals = ranged.groupBy("_part", *group_cols).agg(F.sum(value_col).alias("_total"))
    before_part = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *group_cols,
                            F.coalesce(F.sum("_total").over(before_part), F.lit(0)).alias("_offset"))
    before_row = Window.partitionBy("_part", *group_cols).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(value_col).over(before_row), F.lit(0)))
    return (local.join(offsets, ["_part", *group_cols])
                 .withColumn(name, F.col("_offset") + F.col("_local"))
                 .drop("_part", "_offset", "_local"))


def preview(df: DataFrame, order_by: list[str | Column], n: int = 5, name: str = "position") -> DataFrame:
    """The first ``n`` rows under an explicit order, numbered from 1 (a top-n sort, not a full one)."""
    top = df.orderBy(*order_by).limit(n)
    # At most n rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order_by)).cast("int").alias(name), *df.columns)
