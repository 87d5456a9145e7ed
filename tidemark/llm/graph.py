"""Connected components of links between rows, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every id that occurs in ``links`` (long columns a and b).

    Alternates two steps until nothing changes: every id first hands its larger,
    then its smaller neighbours to the smallest id it knows. Chains halve with
    each turn, and a hub costs one partial minimum per task. No links give an
    empty table. Returns ``id`` and ``component``.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, seen = written(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = (both.where("b > a").join(lowest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (larger.join(lowest, "a")
                   .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
                   .select("e.*").where("a <> b").distinct())
        edges = written(smaller, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))
