"""Global row positions without gathering a table into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import stable


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos") -> DataFrame:
    """Sorts globally and adds ``name``, the 1-based position in that order.

    The range-partitioned sort is checkpointed so that positions and the
    per-partition counts come from one materialised order. Partition offsets
    form a table of one row per partition, small enough to broadcast.
    """
    sorted_df = (df.orderBy(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_row", F.monotonically_increasing_id()))
    sorted_df = stable(sorted_df)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                            F.min("_row").alias("_first"))
    offsets = counts.select(
        "_part", "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    return (sorted_df.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_before"), F.lit(0))
                        + (F.col("_row") - F.col("_first")) + F.lit(1))
            .drop("_part", "_row", "_first", "_before"))


def with_running_total(df: DataFrame, order: Sequence[Column], amount: str, name: str = "total") -> DataFrame:
    """Sorts globally and adds ``name``, the sum of ``amount`` up to and including each row.

    Sums run within each range partition of the sort and start from the total of
    the partitions before it. Rows equal in ``order`` must not exceed a task, so
    callers aggregate them first.
    """
    ordered = stable(df.orderBy(*order).withColumn("_part", F.spark_partition_id())
                     .withColumn("_row", F.monotonically_increasing_id()))
    before = F.sum("_sum").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = ordered.groupBy("_part").agg(F.sum(amount).alias("_sum")).select("_part", before.alias("_before"))
    within = F.sum(amount).over(Window.partitionBy("_part").orderBy("_row"))
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + within).drop("_part", "_row", "_before"))
