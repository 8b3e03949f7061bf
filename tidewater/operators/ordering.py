"""Row positions in a sort order, computed without funnelling rows into one task.

``row_number()`` over a window without a partition moves every row into one
task, and a window partitioned by a key moves a hot key's rows into one task.
Here rows are range-partitioned on the full sort key instead, so a large group
spans many partitions. Each row's position is its place inside its partition
plus the number of rows of the same group in earlier partitions, taken from a
small table of per-partition counts (at most one row per partition and group
boundary). The sorted rows are checkpointed once to the shared folder, so the
numbering and the counts read the same rows even if tasks are retried.

Given the input's split count, the number of range partitions grows with it,
at a fraction of its size, so sorted partitions stay about 1 GB however large
the table is (a fixed ``spark.sql.shuffle.partitions`` would not).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import bounded_broadcast, materialize, reducers, scan_partitions

MAX_BROADCAST_OFFSETS = 5_000_000


def number_rows(df: DataFrame, order_by: Sequence[Column], partition_by: Sequence[str] = (),
                name: str = "position", max_groups: int | None = None, partitions: int | None = None) -> DataFrame:
    """Adds ``name``: 1, 2, ... within each ``partition_by`` group in ``order_by`` order.

    Rows equal on every sort key take their positions in any order. Null
    group keys form one group. The offset table has at most one row per
    partition plus one per group; it is broadcast without a count when that
    bound is known to be small (no groups, or ``max_groups`` given by a
    caller that has counted them), and behind a bounded count otherwise.
    ``partitions`` is the input's split count when the caller knows it.
    """
    keys = [F.col(k).asc_nulls_last() for k in partition_by] + list(order_by)
    parts = reducers(df.sparkSession, partitions)
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    ordered = materialize(ranged.withColumn("_row_id", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_row_id"), 33)
    group_keys = [F.col(k).alias(f"_g{i}") for i, k in enumerate(partition_by)]
    counts = ordered.groupBy(part.alias("_part"), *group_keys).agg(
        F.min("_row_id").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*[f"_g{i}" for i in range(len(partition_by))]).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    cond = F.col("_part") == F.col("_opart")
    for i, k in enumerate(partition_by):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_g{i}"))
    offsets = offsets.withColumnRenamed("_part", "_opart")
    known = 0 if not partition_by else max_groups
    if known is not None and known + scan_partitions(ordered) <= MAX_BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    else:
        offsets = bounded_broadcast(offsets, MAX_BROADCAST_OFFSETS)
    numbered = ordered.withColumn("_part", part).join(offsets, on=cond, how="inner")
    position = F.col("_offset") + F.col("_row_id") - F.col("_first") + 1
    drop = ["_row_id", "_part", "_opart", "_first", "_offset", *[f"_g{i}" for i in range(len(partition_by))]]
    return numbered.withColumn(name, position).drop(*drop)
