"""Reading the named input tables of a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.files import read_table


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """``<tables>/<name>.parquet``."""
    return read_table(spark, tables, name)
