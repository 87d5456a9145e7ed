"""Seeded pseudo-random draws that depend only on (seed, purpose, row number).

Each draw hashes its inputs with xxhash64, so a row gets the same value on any
cluster size, partitioning or rerun, and different seeds give different rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_of


def _seed(seed) -> Column:
    return F.lit(seed).cast("long") if isinstance(seed, int) else col_of(seed).cast("long")


def draw_long(seed, purpose: str, row, span: int) -> Column:
    """A draw from [0, span) for a row; uniform up to a bias of span / 2**64."""
    return F.pmod(F.xxhash64(_seed(seed), F.lit(purpose), col_of(row)), F.lit(span).cast("long"))


def draw_int_between(seed, purpose: str, row, lo: int, hi: int) -> Column:
    """An integer drawn from [lo, hi], both ends included."""
    return (F.lit(lo) + draw_long(seed, purpose, row, hi - lo + 1)).cast("int")
