"""Cleans a document collection for training and turns it into token ids.

Toxic documents go first. Of identical and of nearly identical documents one stays
in each group. Documents that contain benchmark passages go, and the rest is
encoded. Each stage reads what the one before it has written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, exact_dedup, near_dedup, sentencepiece_tokens, toxicity
from tidemark.llm.tables import written
from tidemark.sources.files import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose noisy-or over sentences stays below 0.5."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out())
    return toxicity.without_toxic(docs, toxicity.fit(docs, labels))


def drop_identical(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts, and one row of each document."""
    kept = (exact_dedup.exact_duplicates(docs).where("kept")
            .select(F.col("doc_id").alias("kept_id"), F.unhex("text_sha256").alias("kept_digest")))
    rows = docs.select("doc_id", exact_dedup.text_digest(F.col("text")).alias("digest"), F.struct("*").alias("row"))
    same = rows["doc_id"].eqNullSafe(kept["kept_id"]) & (rows["digest"] == kept["kept_digest"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("row.*")


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    dropped = near_dedup.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    found = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return sentencepiece_tokens.encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_identical),
    ("near duplicates", drop_similar),
    ("benchmark passages", drop_benchmark),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
