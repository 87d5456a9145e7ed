"""Equi-joins, joins of pre-bucketed tables, and nesting child rows under parents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equi_join(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]],
              how: str = "inner") -> DataFrame:
    """Join on several equalities (left column, right column); NULL matches nothing.

    Spark picks the strategy: a broadcast when one side is proven small at run
    time, else a sort-merge join whose skewed partitions adaptive execution splits.
    """
    cond = None
    for lc, rc in pairs:
        c = left[lc] == right[rc]
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


def save_bucketed(df: DataFrame, table: str, keys: Sequence[str], buckets: int,
                  path: str) -> DataFrame:
    """Stores a table bucketed and sorted by ``keys`` as Parquet at ``path``.

    Two tables saved with the same keys and bucket count join without a shuffle.
    One task joins one bucket, and each bucket is one file. Choose the count so
    that a bucket of the larger table has about 256 MB: 4,000 for 1 TB.
    Returns the stored table.
    """
    (df.repartition(buckets, *keys).write.mode("overwrite").format("parquet").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)


def bucketed_join(left: DataFrame, right: DataFrame, keys: Sequence[str], buckets: int,
                  left_path: str, right_path: str, tag: str, how: str = "inner") -> DataFrame:
    """Stores both sides bucketed by ``keys`` in ``buckets`` buckets, then joins the stored tables.

    The stored tables are named ``<tag>_left`` and ``<tag>_right`` in the
    session catalog; later joins of them (on the same keys) reuse the layout
    and need no exchange.
    """
    stored_left = save_bucketed(left, f"{tag}_left", keys, buckets, left_path)
    stored_right = save_bucketed(right, f"{tag}_right", keys, buckets, right_path)
    return stored_left.join(stored_right, list(keys), how)


def nest_children(parent: DataFrame, child: DataFrame, keys: Sequence[str],
                  fields: Sequence[str], name: str = "children") -> DataFrame:
    """One row per parent row with its child rows as a sorted array of structs.

    Children are sorted by ``fields`` in order, NULL first; a parent without
    children gets an empty array, children without a parent are dropped. The
    list per key holds one key's children (its history), never a whole table.
    """
    nested = child.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name))
    element = child.select(F.struct(*fields).alias("e")).schema["e"].dataType
    empty = F.array().cast(f"array<{element.simpleString()}>")
    joined = parent.join(nested, list(keys), "left")
    return joined.withColumn(name, F.coalesce(F.col(name), empty))
