"""Row counts per partition, bucket or key value, to size loads and expose skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_part(column, lower: int, upper: int, n: int) -> Column:
    """The parallel-read range of a key: ``n`` equal-width ranges over [lower, upper).

    Matches a JDBC range read: the first range also takes NULL and lower keys,
    the last takes everything at or above its start. Bounds never drop rows.
    """
    c = F.col(column) if isinstance(column, str) else column
    stride = upper // n - lower // n
    inner = F.floor((c - F.lit(lower)) / F.lit(stride)).cast("int")
    return (F.when(c.isNull() | (c < F.lit(lower + stride)), F.lit(0))
            .when(c >= F.lit(lower + (n - 1) * stride), F.lit(n - 1))
            .otherwise(inner)).cast("int")


def hash_bucket(column, n: int) -> Column:
    """The non-negative remainder of a key modulo ``n``; NULL keys go to bucket 0."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.pmod(c, F.lit(n)), F.lit(0)).cast("int")


def bucket_profile(df: DataFrame, bucket: Column, name: str = "bucket") -> DataFrame:
    """Rows and share of all rows per non-empty bucket.

    The grouped count is partial; the share is taken over the small table of
    bucket counts (one row per bucket).
    """
    counts = df.groupBy(bucket.alias(name)).agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(name, "rows", (F.col("rows") / total).alias("share"))


def hot_values(df: DataFrame, column: str, min_share: float = 0.01) -> DataFrame:
    """Values (NULL one of them) holding at least ``min_share`` of the rows.

    The row count is a single scalar action; the per-value counts are a partial
    aggregate filtered before anything leaves the cluster.
    """
    total = df.count()
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    if total == 0:
        return counts.select("value", "rows", F.lit(None).cast("double").alias("share"))
    return (counts.filter(F.col("rows") >= F.lit(min_share * total))
            .select("value", "rows", (F.col("rows") / F.lit(float(total))).alias("share"))
            .filter(F.col("share") >= F.lit(min_share)))


def hot_key_report(tables: Sequence[tuple[str, DataFrame, str]], min_share: float = 0.01) -> DataFrame:
    """``hot_values`` for several (table name, table, column) at once, values as bigint."""
    parts = [hot_values(df, column, min_share).select(
        F.lit(name).alias("table_name"), F.lit(column.lower()).alias("column_name"),
        F.col("value").cast("long").alias("value"), "rows", "share")
        for name, df, column in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def versions_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How many keys have 1, 2, 3, ... rows: (versions, keys, rows), NULL a key value.

    Sizes a dedup before running it: rows in keys with more than one version
    are what the dedup removes or ranks. Two partial aggregates; the second
    runs over one row per key.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("versions"))
    return (per_key.groupBy("versions")
            .agg(F.count(F.lit(1)).alias("keys"), F.sum("versions").cast("long").alias("rows")))
