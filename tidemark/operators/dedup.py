"""Latest and earliest versions per key, in the three variants of the dedup job.

The variants differ on purpose and keep their own names:

* ``dedup_latest_join``   keys and their latest time, one row per matching row;
                          keys with a NULL part are dropped.
* ``dedup_latest_window`` rows whose time equals their key's latest time.
* ``dedup_earliest_rank`` rows of dense rank 1 by ascending time, NULL first.

None of them guarantees one row per key: ties and repeated rows are kept.

Group values are computed with an aggregation (partial, map-side) and joined
back on the key, NULL equal to NULL. A hot key then costs one partial row per
input partition, and a skewed join partition is split by adaptive execution;
when the per-key table is small at run time, the join becomes a broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.ordering import with_position
from tidemark.operators.profile import bucket_profile

#: Hash buckets in which keys are counted, for each task of a shuffle: an ordinary bucket has a quarter of a task's rows.
BUCKETS_PER_TASK = 4


def _join_back(df: DataFrame, per_key: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row of ``df`` with the columns of ``per_key`` for its key (NULL-safe)."""
    right = per_key.select([F.col(k).alias(f"_k_{k}") for k in keys]
                           + [c for c in per_key.columns if c not in keys])
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(right[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return df.join(right, cond, "inner").drop(*[f"_k_{k}" for k in keys])


def group_max(df: DataFrame, keys: Sequence[str], column: str, name: str | None = None) -> DataFrame:
    """One row per key (NULL a key value of its own) with the greatest non-NULL value."""
    return df.groupBy(*keys).agg(F.max(column).alias(name or f"max_{column}"))


def with_group_max(df: DataFrame, keys: Sequence[str], ts: str, name: str = "max_date") -> DataFrame:
    """Every row with its key's greatest non-NULL ``ts`` (NULL if the key has none)."""
    return _join_back(df, group_max(df, keys, ts, name), keys).select(*df.columns, name)


def with_dense_rank(df: DataFrame, keys: Sequence[str], ts: str, name: str = "rank") -> DataFrame:
    """Every row with its dense rank of ``ts`` ascending within the key, NULL first.

    A window ranks each key within one task, which takes one shuffle of the rows.
    Keys are first counted in hash buckets. Those in a bucket with more rows than
    an average task gets are ranked by position instead, over many tasks.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS_PER_TASK * tasks))
    large = bucket_profile(df, bucket).filter(F.col("share") > 1 / tasks).select("bucket")
    in_large = bucket.isin([row["bucket"] for row in large.collect()])
    by_time = Window.partitionBy(*keys).orderBy(F.col(ts).asc_nulls_first())
    return (df.filter(~in_large).withColumn(name, F.dense_rank().over(by_time))
            .unionByName(_with_rank_by_position(df.filter(in_large), keys, ts, name)))


def _with_rank_by_position(df: DataFrame, keys: Sequence[str], ts: str, name: str) -> DataFrame:
    """``with_dense_rank`` for keys with more rows than one task should hold.

    Ranks come from the distinct (key, time) pairs placed in one global order:
    a pair's rank is its position minus the position of its key's first pair.
    That order is range partitioned, so a key with a huge number of rows is
    spread over many tasks instead of one.
    """
    pairs = df.select(*keys, ts).distinct()
    order = [F.col(k).asc_nulls_first() for k in keys] + [F.col(ts).asc_nulls_first()]
    placed = with_position(pairs, order, "_pos")
    firsts = placed.groupBy(*keys).agg(F.min("_pos").alias("_first"))
    ranked = _join_back(placed, firsts, keys).select(
        *keys, ts, (F.col("_pos") - F.col("_first") + F.lit(1)).cast("int").alias(name))
    return _join_back(df, ranked, [*keys, ts]).select(*df.columns, name)


def dedup_latest_join(df: DataFrame, keys: Sequence[str], ts: str,
                      name: str | None = None) -> DataFrame:
    """Variant one: keys and their latest time, once per row holding that time.

    Keys with a NULL part, and keys whose times are all NULL, give nothing.
    """
    name = name or f"max{ts}"
    complete = df
    for k in keys:
        complete = complete.filter(F.col(k).isNotNull())
    latest = group_max(complete, keys, ts, name)
    rows = complete.select(*keys, ts)
    cond = None
    for k in keys:
        c = rows[k] == latest[k]
        cond = c if cond is None else cond & c
    joined = rows.join(latest, cond & (rows[ts] == latest[name]), "inner")
    return joined.select(*[rows[k] for k in keys], latest[name])


def dedup_latest_window(df: DataFrame, keys: Sequence[str], ts: str,
                        name: str = "max_date") -> DataFrame:
    """Variant two: rows whose time equals their key's latest time, plus that time."""
    return with_group_max(df, keys, ts, name).filter(F.col(ts) == F.col(name))


def dedup_earliest_rank(df: DataFrame, keys: Sequence[str], ts: str,
                        name: str = "rank") -> DataFrame:
    """Variant three: rows of dense rank 1 by ascending time, NULL before every time.

    Those are the key's rows with a NULL time if it has any, else the rows with
    its earliest time; ``name`` (always 1) is added. Computed as a per-key
    aggregate (has a NULL time, earliest time) joined back, which gives the
    same rows as filtering a dense-rank window on rank 1.
    """
    per_key = df.groupBy(*keys).agg(
        F.max(F.col(ts).isNull()).alias("_has_null"), F.min(ts).alias("_min"))
    joined = _join_back(df, per_key, keys)
    keep = F.when(F.col("_has_null"), F.col(ts).isNull()).otherwise(F.col(ts) == F.col("_min"))
    return joined.filter(keep).select(*df.columns, F.lit(1).alias(name))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row once; rows equal in every column (NULLs equal) collapse."""
    return df.distinct()
