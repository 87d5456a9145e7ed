"""Typed column summaries: count, mean, sample deviation, extremes, quartiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ordering import with_running_total

QUARTILES = (0.25, 0.5, 0.75)
STAT_COLUMNS = ("count", "mean", "stddev", "min", "max")


def _long_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """All values as (column, x), with one NULL more per column, so that empty tables have every column too."""
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    nothing = df.sparkSession.range(1).select(*[F.lit(None).cast("double").alias(c) for c in columns])
    return values.union(nothing).unpivot([], list(columns), "column", "x")


def describe_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column, also of an empty table: count, mean, stddev_samp, min, max over non-NULL values.

    One pass; the unpivot is narrow and the grouped aggregate partial.
    """
    return (_long_numbers(df, columns).groupBy("column")
            .agg(F.count("x").alias("count"), F.avg("x").alias("mean"),
                 F.stddev_samp("x").alias("stddev"), F.min("x").alias("min"),
                 F.max("x").alias("max")))


def summarize_columns(df: DataFrame, columns: Sequence[str], exact: bool = False,
                      accuracy: int = 10_000) -> DataFrame:
    """``describe_columns`` plus quartiles q25, q50, q75.

    Approximate quartiles come from a mergeable sketch (rank error about
    count/accuracy), exact ones from ``exact_quantiles``.
    """
    if exact:
        quartiles = exact_quantiles(df, columns, QUARTILES)
    else:
        quartiles = (_long_numbers(df, columns).groupBy("column")
                     .agg(F.percentile_approx("x", list(QUARTILES), accuracy).alias("_q"))
                     .select("column", *[F.col("_q")[i].alias(f"q{int(p * 100)}") for i, p in enumerate(QUARTILES)]))
    return describe_columns(df, columns).join(quartiles, "column", "left").select(
        "column", *STAT_COLUMNS, *[f"q{int(p * 100)}" for p in QUARTILES])


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs=QUARTILES) -> DataFrame:
    """Exact continuous quantiles: v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]).

    with h = p * (count - 1) over the sorted non-NULL values. Equal values are
    counted first, and running totals over the distinct values tell which ranks
    each of them takes. So neither a long column nor a very frequent value
    lands in one task.
    """
    counted = (_long_numbers(df, columns).filter(F.col("x").isNotNull())
               .groupBy("column", "x").agg(F.count(F.lit(1)).alias("_n")))
    placed = with_running_total(counted, [F.col("column"), F.col("x")], "_n", "_end")
    spans = placed.groupBy("column").agg(F.min(F.col("_end") - F.col("_n")).alias("_start"), F.sum("_n").alias("_rows"))
    ranked = placed.join(F.broadcast(spans), "column").withColumn("_to", F.col("_end") - F.col("_start"))

    def quantile(p: float):
        h = F.lit(p) * (F.col("_rows") - 1)

        def value(rank):
            return F.max(F.when((F.col("_to") - F.col("_n") <= rank) & (rank < F.col("_to")), F.col("x")))

        low, high = value(F.floor(h)), value(F.ceil(h))
        return F.when(low == high, low).otherwise(low + F.max(h - F.floor(h)) * (high - low)).alias(f"q{int(p * 100)}")

    return ranked.groupBy("column").agg(*[quantile(p) for p in probs])
