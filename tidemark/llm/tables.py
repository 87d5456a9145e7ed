"""Reading input tables and materialising intermediate ones for the text operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.session import fresh_path


def written(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once to the shared work folder and reads it back.

    Later steps then start from files that outlive any executor instead of
    recomputing texts, hashes or joins.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
