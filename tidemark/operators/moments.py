"""Mean and variance of double columns: exactly, and as double arithmetic gives them.

Values are split into integers per exponent band, as for exact sums. The integers
and their squares add up exactly in decimals; squares are taken of 30-bit halves so
that they fit. One small step per group merges at most about 265 bands.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.sums import band_columns, group_schema, long_values

STATISTICS = ("mean_exact", "variance_exact", "mean_double", "variance_double", "mean_error", "variance_error")


def rounded(value: Fraction) -> float:
    """The nearest double, ties to even; Infinity beyond the range."""
    try:
        return float(value)
    except OverflowError:
        return math.inf if value > 0 else -math.inf


def exact_moments(bands: list[dict], count: int) -> tuple[float, float | None]:
    """Mean and sample variance from the integer totals of all bands."""
    total = squares = Fraction(0)
    for band in bands:
        if band["_e"] is not None:
            unit = Fraction(2) ** band["_e"]
            total += int(band["q"]) * unit
            squares += ((int(band["high"]) << 60) + (int(band["mixed"]) << 31) + int(band["low"])) * unit**2
    variance = rounded((squares - total**2 / count) / (count - 1)) if count > 1 else None
    return rounded(total / count), variance


def double_moments(bands: list[dict], count: int) -> tuple[float, float | None]:
    """Mean and sample variance from each band's own, merged in double arithmetic."""
    mean = sum(b["n"] / count * b["mean"] for b in bands if b["n"])
    apart = sum(b["n"] * (b["variance"] + (b["mean"] - mean) * (b["mean"] - mean)) for b in bands if b["n"])
    return mean, apart / (count - 1) if count > 1 else None


def moment_error_report(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Per key and column: count, exact and double mean and sample variance, and their differences.

    NULLs are skipped. Exact values are rounded once and don't depend on row order
    or partitioning; with NaN or infinite input they are NaN. Means are NULL
    without values, variances with fewer than two.
    """
    group = [*keys, "column"]
    long = long_values(df, columns, keys)
    x = F.col("x")
    e, q = band_columns(x)
    high, low = F.shiftright("_q", 30), F.col("_q").bitwiseAND(F.lit((1 << 30) - 1))

    def total(value):
        return F.sum(value.cast("decimal(38,0)"))

    bands = (long.withColumn("_e", e).withColumn("_q", q).groupBy(*group, "_e")
             .agg(F.count(x).alias("n"), F.avg(x).alias("mean"), F.var_pop(x).alias("variance"),
                  F.count_if(F.isnan(x) | (F.abs(x) == float("inf"))).alias("special"), total(F.col("_q")).alias("q"),
                  total(high * high).alias("high"), total(high * low).alias("mixed"), total(low * low).alias("low")))
    schema = f"{group_schema(long, group)}, count long, " + ", ".join(f"{name} double" for name in STATISTICS)
    types = pa.schema([("count", pa.int64()), *((name, pa.float64()) for name in STATISTICS)])

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        count = sum(row["n"] for row in rows)
        exact = double = (None, None)
        if count:
            exact, double = exact_moments(rows, count), double_moments(rows, count)
        if any(row["special"] for row in rows):
            exact = tuple(None if value is None else math.nan for value in exact)
        errors = (None if a is None else a - b for a, b in zip(double, exact))
        out = pa.Table.from_pylist([dict(zip(types.names, (count, *exact, *double, *errors)))], schema=types)
        for k, name in enumerate(group):
            out = out.add_column(k, table.schema.field(name), table[name][:1])
        return out

    return bands.groupBy(*group).applyInArrow(merge, schema)
