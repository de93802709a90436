"""Distributed ranking without a single-partition window.

A window function with no ``partitionBy`` moves every row into one task.
``global_row_number`` instead range-partitions the rows by the sort keys,
numbers them inside each partition with ``monotonically_increasing_id``
(which counts up in partition order), and adds the row counts of all
earlier partitions.  Only one small row per partition is brought together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from confluo.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_row_number(df: DataFrame, order_cols: list[Column], name: str = "row_number") -> DataFrame:
    """Add a 1-based position of each row in the total order ``order_cols``.

    ``order_cols`` must make the order total (end with a unique key).
    """
    checkpoint_root(df.sparkSession)
    # Materialized once so that the partition sizes and the numbering come
    # from the same sorted partitions (requires a checkpoint directory).
    ordered = (df.orderBy(*order_cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id())
               .checkpoint())
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS) + 1
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    every = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(every), F.lit(0)).alias("_offset"))
    # One row per partition: bounded by the partition count, not the data.
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, local + F.col("_offset"))
            .drop("_pid", "_mono", "_offset"))


def equal_groups(position: Column, total: Column, groups: int) -> Column:
    """Group number 1..``groups`` of a 1-based position among ``total`` rows.

    Consecutive groups whose sizes differ by at most one, larger groups first
    (the split ``ntile`` makes), computed without a window.
    """
    q = F.floor(total / groups)
    r = total - q * groups
    big = r * (q + 1)
    return F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((position - big - 1) / q) + 1).cast("int")
