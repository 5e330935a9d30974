"""Exact global ranks without funnelling rows through one task.

An unpartitioned window (``row_number().over(Window.orderBy(..))``) moves
every row to a single task. Here rows are range-partitioned on the ordering,
sorted inside each partition and numbered there; a small table of partition
sizes (one row per partition) turns local positions into global ranks.
Range partitioning samples the data, so a value shared by a third of the rows
is still split across partitions as long as the full ordering is unique.

The numbered rows are checkpointed to the session's shared checkpoint folder
before the partition sizes are taken, so both uses see the same numbering
even when a lost executor forces a recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerflow.sources.storage import ensure_checkpoint_dir

# The size table has one row per partition. It is broadcast up to this many; beyond, the join is left to the planner.
BROADCAST_PARTITIONS = 200_000


def with_global_rank(
    df: DataFrame,
    order: Sequence[Column | str],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in the total order ``order``.

    ``order`` must be unique per row (add a key as the last tie-break) so that
    ranks do not depend on partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = list(order)
    parts = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    numbered = (
        parts.sortWithinPartitions(*order)
        .withColumn("_rank_part", F.spark_partition_id())
        .withColumn("_rank_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_rank_part").agg(
        F.count(F.lit(1)).alias("_rank_n"), F.min("_rank_id").alias("_rank_first")
    )
    before = Window.orderBy("_rank_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_rank_part",
        "_rank_first",
        F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_before"),
    )
    if numbered.rdd.getNumPartitions() <= BROADCAST_PARTITIONS:
        offsets = F.broadcast(offsets)
    return numbered.join(offsets, "_rank_part").select(
        *[c for c in df.columns],
        (F.col("_rank_before") + F.col("_rank_id") - F.col("_rank_first") + 1).alias(rank_col),
    )


def tile_of(rank: Column | str, total: Column | str, tiles: int) -> Column:
    """NTILE semantics: rank i of N rows cut into ``tiles`` groups, the first N mod tiles one larger."""
    i = F.col(rank) if isinstance(rank, str) else rank
    n = F.col(total) if isinstance(total, str) else total
    q = F.floor(n / F.lit(tiles)).cast("long")
    r = (n - q * tiles).cast("long")
    big = r * (q + 1)
    head = F.floor((i - 1) / (q + 1)).cast("long") + 1
    tail = r + F.floor(F.try_divide(i - 1 - big, q)).cast("long") + 1
    return F.when(i <= big, head).otherwise(tail).cast("int")
