"""Dense 1-based ordinals over a total order, without one task per group.

A window ``row_number()`` over a whole table, or over a handful of groups,
sends each group to a single task.  Here the rows are range-partitioned by
the order, numbered inside each partition, and shifted by the row counts of
the partitions before them; only one count per partition is aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_ordinal(df: DataFrame, order: list[Column], name: str = "n") -> DataFrame:
    """Add ``name``: the 1-based place of each row in ``order`` (a total order)."""
    # The numbering and the per-partition counts must see the same partitions:
    # range boundaries come from sampling, so the sorted rows are checkpointed
    # once and both read the checkpoint.
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    part = sorted_df.withColumn("_pid", F.spark_partition_id())
    local = part.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    )
    counts = part.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: bounded by the partition count, never by the data.
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    out = local.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_offset"
    )
