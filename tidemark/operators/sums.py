"""Sums of double columns: as the engine adds them, through float, exactly, in decimal.

``sum_exact`` gives the correctly rounded sum whatever the partitioning or row
order. Every finite non-zero value x is split as q * 2**e with q a long and e
a multiple-of-8 exponent band (|q| < 2**60); the q of one band are summed
exactly as decimal(38,0) in an ordinary partial/final aggregation. That leaves
at most about 265 band totals per group, which a grouped pandas function
merges with Python integers and rounds once (ties to even).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL_SUM = "decimal(38,10)"
DECIMAL_LIMIT = Decimal(10) ** 28  # decimal(38,10) holds |v| < 10**28
METHODS = ("double", "float", "exact", "decimal")


def sum_double(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Plain double sums per key: partial then final hash aggregate.

    The result depends on the partitioning, within (m-1)*2**-53*sum|x| of the
    exact sum.
    """
    return df.groupBy(*keys).agg(*[F.sum(F.col(c).cast("double")).alias(c) for c in columns])


def as_float(c) -> Column:
    """A double rounded to the nearest 32-bit float (out of range: +-Infinity)."""
    return F.col(c).cast("float") if isinstance(c, str) else c.cast("float")


def sum_float(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Sums of values first stored as 32-bit floats, accumulated in double."""
    return df.groupBy(*keys).agg(*[F.sum(as_float(c).cast("double")).alias(c) for c in columns])


def as_decimal(c) -> Column:
    """A double's shortest decimal text rounded half-up to 10 places; NULL if it does not fit."""
    x = F.col(c) if isinstance(c, str) else c
    return x.try_cast(DECIMAL_SUM)


def sum_decimal(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Exact sums of the values read as decimal(38,10).

    NULL when a value does not fit decimal(38,10) or the sum overflows it.
    """
    aggs = []
    for c in columns:
        lost = F.sum(F.when(F.col(c).isNotNull() & as_decimal(c).isNull(), 1).otherwise(0))
        aggs.append(F.when(lost == 0, F.try_sum(as_decimal(c))).cast(DECIMAL_SUM).alias(c))
    return df.groupBy(*keys).agg(*aggs)


def band_columns(x: Column) -> tuple[Column, Column]:
    """(e, q) with x == q * 2**e exactly, for finite non-zero x; NULL otherwise."""
    ax = F.abs(x)
    finite = x.isNotNull() & ~F.isnan(x) & (ax != F.lit(float("inf"))) & (x != F.lit(0.0))
    k0 = F.floor(F.log2(ax)).cast("int")
    # log2 may be off by one next to powers of two; correct it exactly.
    k = (F.when(ax < F.pow(F.lit(2.0), k0), k0 - 1)
         .when(ax >= F.pow(F.lit(2.0), k0 + 1), k0 + 1)
         .otherwise(k0))
    e = F.greatest(F.floor(k / F.lit(8)).cast("int") * 8 - 52, F.lit(-1074))
    q = (x / F.pow(F.lit(2.0), e)).cast("long")
    return F.when(finite, e), F.when(finite, q)


def long_values(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """(keys..., column, x): one row per input row and column, NULLs kept."""
    values = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return values.unpivot(list(keys), list(columns), "column", "x")


def _band_totals(long: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group and exponent band: the exact integer total and the other sums."""
    x = F.col("x")
    e, q = band_columns(x)
    dec = as_decimal(x)
    return (long.withColumn("_e", e).withColumn("_q", q).withColumn("_dec", dec)
            .groupBy(*group, "_e")
            .agg(F.sum(F.col("_q").cast("decimal(38,0)")).alias("q_total"),
                 F.count(x).alias("n"),
                 F.sum(F.when(F.isnan(x), 1).otherwise(0)).alias("nan"),
                 F.sum(F.when(x == F.lit(float("inf")), 1).otherwise(0)).alias("pos_inf"),
                 F.sum(F.when(x == F.lit(float("-inf")), 1).otherwise(0)).alias("neg_inf"),
                 F.sum(x).alias("double_total"),
                 F.sum(as_float(x).cast("double")).alias("float_total"),
                 F.try_sum("_dec").alias("decimal_total"),
                 F.sum(F.when(x.isNotNull() & F.col("_dec").isNull(), 1).otherwise(0))
                 .alias("decimal_lost"),
                 F.count("_dec").alias("decimal_n")))


def round_exact(parts: list[tuple[int, int]]) -> float:
    """The correctly rounded double of sum(q * 2**e) for integer pairs (q, e)."""
    parts = [(q, e) for q, e in parts if q]
    if not parts:
        return 0.0
    low = min(e for _, e in parts)
    total = sum(q << (e - low) for q, e in parts)
    if total == 0:
        return 0.0
    try:
        if low >= 0:
            return float(total << low)
        return total / (1 << -low)
    except OverflowError:
        return math.inf if total > 0 else -math.inf


def _special(n, nan, pos_inf, neg_inf):
    if n == 0:
        return None
    if nan or (pos_inf and neg_inf):
        return math.nan
    if pos_inf:
        return math.inf
    if neg_inf:
        return -math.inf
    return False


def _merge_exact(bands: pd.DataFrame) -> float | None:
    special = _special(int(bands["n"].sum()), int(bands["nan"].sum()),
                       int(bands["pos_inf"].sum()), int(bands["neg_inf"].sum()))
    if special is not False:
        return special
    parts = [(int(q), int(e)) for q, e in zip(bands["q_total"], bands["_e"])
             if e is not None and not pd.isna(e) and q is not None and not pd.isna(q)]
    return round_exact(parts)


def _plain_sum(values, counts) -> float | None:
    """Adds band partial sums in double; bands without values are skipped.

    A band's partial sum is NULL only when it has no values, so a NaN there is
    a real NaN and is kept.
    """
    kept = [float(v) for v, n in zip(values, counts) if n]
    total = 0.0
    for v in kept:
        total += v
    return total if kept else None


def _merge_decimal(bands: pd.DataFrame) -> float | None:
    if int(bands["decimal_n"].sum()) == 0 or int(bands["decimal_lost"].sum()) > 0:
        return None
    total = Decimal(0)
    for v, n in zip(bands["decimal_total"], bands["decimal_n"]):
        if n and (v is None or (not isinstance(v, Decimal) and pd.isna(v))):
            return None  # a band total overflowed decimal(38,10)
        if n:
            total += v
    if abs(total) >= DECIMAL_LIMIT:
        return None
    return float(total)


def _carried(name: str, value: float | None) -> dict:
    """A double and its NaN flag: Arrow would turn a NaN from pandas into NULL."""
    is_nan = value is not None and math.isnan(value)
    return {name: None if is_nan else value, f"{name}_nan": is_nan}


def _merge_group(group: Sequence[str], with_methods: bool):
    def merge(bands: pd.DataFrame) -> pd.DataFrame:
        first = {g: bands[g].iloc[0] for g in group}
        exact = _merge_exact(bands)
        if not with_methods:
            return pd.DataFrame([{**first, **_carried("total", exact)}])
        has_values = int(bands["n"].sum()) > 0
        totals = {
            "double": _plain_sum(bands["double_total"], bands["n"]) if has_values else None,
            "float": _plain_sum(bands["float_total"], bands["n"]) if has_values else None,
            "exact": exact,
            "decimal": _merge_decimal(bands) if has_values else None,
        }
        rows = []
        for method in METHODS:
            total = totals[method]
            error = None if total is None or exact is None else total - exact
            rows.append({**first, "method": method, **_carried("total", total),
                         **_carried("error", error)})
        return pd.DataFrame(rows)
    return merge


def _restore_nan(df: DataFrame, names: Sequence[str]) -> DataFrame:
    for name in names:
        df = df.withColumn(name, F.when(F.col(f"{name}_nan"), F.lit(float("nan")))
                           .otherwise(F.col(name))).drop(f"{name}_nan")
    return df


def group_schema(df: DataFrame, group: Sequence[str]) -> str:
    return ", ".join(f"`{g}` {df.schema[g].dataType.simpleString()}" for g in group)


def sum_exact(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Correctly rounded sums of non-NULL values per key, independent of row order.

    0.0 when all values are zero, NULL when there is none, +-Infinity when the
    exact sum leaves the double range, NaN for NaN input or both infinities.
    One row per key with one double column per input column.
    """
    group = [*keys, "column"]
    long = long_values(df, columns, keys)
    bands = _band_totals(long, group)
    schema = f"{group_schema(long, group)}, total double, total_nan boolean"
    merged = _restore_nan(
        bands.groupBy(*group).applyInPandas(_merge_group(group, False), schema), ["total"])
    return (merged.groupBy(*keys).pivot("column", list(columns)).agg(F.first("total"))
            .select(*keys, *[F.col(c).alias(c) for c in columns]))


def sum_error_report(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Per key, column and method (double, float, exact, decimal): total and error.

    error = total - exact total. The input is read once: all four sums are
    partial sums per exponent band, merged per group in one small step.
    """
    group = [*keys, "column"]
    long = long_values(df, columns, keys)
    bands = _band_totals(long, group)
    schema = (f"{group_schema(long, group)}, method string, total double, total_nan boolean, "
              "error double, error_nan boolean")
    merged = bands.groupBy(*group).applyInPandas(_merge_group(group, True), schema)
    return _restore_nan(merged, ["total", "error"])
