"""Secrets in every version of every file, with a ledger of what has been scanned.

Contents are addressed by their SHA-256. The ledger holds the findings of each pair
of content and rule version. A scan reads only contents with a pair that the ledger
lacks, each once however many paths have it, and joins the findings back to all paths.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import written
from tidemark.sources.files import read_table


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A new ``version`` makes every content due for this rule again."""

    kind: str
    version: int
    pattern: str
    accepts: Callable[[re.Match], bool] = lambda match: True


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         lambda match: len(match[2]) >= 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
)

LEDGER_SCHEMA = "blob binary, rule string, spans array<struct<start: int, end: int>>"


def rule_name(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def due_contents(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """One path of each content that lacks a pair in the ledger, with the rules it lacks: path, due."""
    names = [rule_name(rule) for rule in rules]
    done = ledger.where(F.col("rule").isin(names)).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    wanted = F.array(*map(F.lit, names))
    return (versions.groupBy("blob").agg(F.min("path").alias("path")).join(done, "blob", "left")
            .select("blob", "path", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))).alias("due"))
            .where(F.size("due") > 0))


def scan(contents: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """New ledger rows for contents (blob, text, due): one per content and due rule, with or without findings."""
    patterns = {rule_name(rule): (re.compile(rule.pattern, re.ASCII), rule.accepts) for rule in rules}

    @F.pandas_udf("array<struct<rule: string, spans: array<struct<start: int, end: int>>>>")
    def found(texts: pd.Series, due: pd.Series) -> pd.Series:
        return pd.Series([[{"rule": name, "spans": [{"start": m.start(), "end": m.end()} for m in patterns[name][0].finditer(text)
                                                    if patterns[name][1](m)]} for name in names]
                          for text, names in zip(texts, due)])

    return contents.select("blob", F.explode(found("text", "due")).alias("found")).select("blob", "found.*")


def scan_versions(versions: DataFrame, ledger: DataFrame | None = None,
                  rules: tuple[Rule, ...] = RULES) -> tuple[DataFrame, DataFrame]:
    """Scans file versions (path, text) and returns (findings per path, ledger rows to append).

    Findings are path, kind, start and end (code points, end exclusive), joined to
    every path whose content has them. NULL counts as an empty text, which has
    none. A path may occur with several contents; a NULL path is kept as it is.
    Other columns are ignored. ``ledger`` holds all rows appended before.
    """
    spark = versions.sparkSession
    ledger = ledger if ledger is not None else spark.createDataFrame([], LEDGER_SCHEMA)
    texts = versions.select("path", F.coalesce("text", F.lit("")).alias("text"))
    blob = F.unhex(F.sha2("text", 256))
    known = written(texts.select("path", blob.alias("blob")), "versions")
    due = due_contents(known, ledger, rules)
    one = texts.withColumn("blob", blob)
    contents = one.join(due, one["path"].eqNullSafe(due["path"]) & (one["blob"] == due["blob"])).select(one["blob"], "text", "due")
    new = written(scan(contents, rules), "ledger").dropDuplicates(["blob", "rule"])
    names = [rule_name(rule) for rule in rules]
    secrets = (ledger.unionByName(new).where(F.col("rule").isin(names) & (F.size("spans") > 0))
               .groupBy("blob").agg(F.collect_list(F.struct("rule", "spans")).alias("found")))
    findings = (known.join(secrets, "blob").select("path", F.explode("found").alias("f"))
                .select("path", F.substring_index("f.rule", "@", 1).alias("kind"), F.explode("f.spans").alias("span"))
                .select("path", "kind", "span.start", "span.end"))
    return findings, new


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in all documents: counts per kind, all spans as kind:start:end, and their digest."""
    docs = read_table(spark, sf_dir, "documents")
    findings, _ = scan_versions(docs.select(F.col("doc_id").alias("path"), "text"))
    order = F.array_position(F.array(*(F.lit(rule.kind) for rule in RULES)), F.col("kind"))
    count = [F.count_if(F.col("kind") == rule.kind).alias(f"n_{rule.kind}") for rule in RULES]
    spans = F.array_sort(F.collect_set(F.struct("start", order.alias("order"), "end", "kind")))
    found = (findings.distinct().groupBy(F.col("path").alias("doc_id"))
             .agg(*count, F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").alias("spans")))
    text = F.coalesce("spans", F.lit(""))
    return (docs.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", *(F.coalesce(f"n_{rule.kind}", F.lit(0)).alias(f"n_{rule.kind}") for rule in RULES),
                    F.sha2(text, 256).alias("base_sha256"), text.alias("spans")))
