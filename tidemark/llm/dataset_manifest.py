"""A Merkle manifest of a data set: one root digest for all rows, and a proof for each of them.

Rows are the leaves of one tree per group, and the groups' subroots those of a tree above.
Trees are built by time-forward processing. Every node has a label greater than those of the
nodes below it. A sweep visits nodes in ascending order of labels, and each hands its digest
to its parent through a priority queue ordered by label. A second sweep in descending order
hands every leaf the digests beside its way to the root.

A task sweeps blocks of 4,096 neighbouring nodes, so a large group is worked on by many tasks.
Labels follow the order of the rows, hence the queue never holds more than one run of digests
per level. Messages between blocks make up its external part: they wait in a written table,
and the sorted exchange of the next pass delivers them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256
from heapq import heappop, heappush
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.tables import written
from tidemark.operators.ordering import with_position
from tidemark.sources.files import read_table

#: Children of a node, levels that one pass builds, and characters of a digest.
FAN, LEVELS, DIGEST = 16, 3, 64
BLOCK = FAN**LEVELS

STEPS = "tree string, block long, n long, label long, run string, digest string"


def label_of(level: int, index: int) -> int:
    """A node's place in the order of all nodes: by the last leaf below it, lower levels first."""
    return ((index + 1) * FAN**level - 1) * FAN + level


def place_of(label: int) -> tuple[int, int]:
    """The level and index of a label."""
    last, level = divmod(label, FAN)
    return level, (last + 1) // FAN**level - 1


def height_of(n: int) -> int:
    """The levels that a pass puts above ``n`` nodes."""
    height = 0
    while n > 1 and height < LEVELS:
        n, height = -(-n // FAN), height + 1
    return height


def ascended(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The forward sweep over sorted nodes: one row per node above them, with its run of child digests.

    A tree of one node is at its top already and is returned without a run.
    """
    queue, current, height = [], None, 0

    def send(label: int, digest: str) -> None:
        level, index = place_of(label)
        heappush(queue, (label_of(level + 1, index // FAN), label, digest))

    def visit(limit: float) -> Iterator[tuple]:
        """All nodes whose label lies below ``limit``: their children have all been visited."""
        while queue and queue[0][0] < limit:
            label, run = queue[0][0], []
            while queue and queue[0][0] == label:
                run.append(heappop(queue)[2])
            run = "".join(run)
            digest = sha256(run.encode()).hexdigest()
            yield *current, label, run, digest
            if label % FAN < height:
                send(label, digest)

    def table(steps: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(steps, columns=["tree", "block", "n", "label", "run", "digest"])

    for batch in batches:
        steps = []
        for tree, position, n, digest in zip(batch["tree"], batch["position"], batch["n"], batch["digest"]):
            if (tree, position // BLOCK, n) != current:
                steps += visit(float("inf"))
                current, height = (tree, position // BLOCK, n), height_of(n)
            label = label_of(0, position)
            steps += visit(label)
            if height:
                send(label, digest)
            else:
                steps.append((*current, label, None, digest))
        yield table(steps)
    yield table(list(visit(float("inf"))))


class Trees(NamedTuple):
    """Trees over sorted nodes: the nodes and the forward sweep of every pass, and each tree's highest node."""

    passes: list[tuple[DataFrame, DataFrame]]
    tops: DataFrame


def grown(nodes: DataFrame) -> Trees:
    """Builds trees over ``nodes`` (tree, position, n, digest), in each pass one node over 4,096."""
    passes = []
    while True:
        blocks = (nodes.select("tree", "position", "n", "digest").repartition("tree", F.expr(f"position div {BLOCK}"))
                  .sortWithinPartitions("tree", "position"))
        steps = written(blocks.mapInPandas(ascended, STEPS), "manifest")
        passes.append((nodes, steps))
        nodes = (steps.groupBy("tree", "block").agg(F.max_by("digest", "label").alias("digest"), F.max("n").alias("n"))
                 .select("tree", F.col("block").alias("position"), F.ceil(F.col("n") / BLOCK).alias("n"), "digest"))
        if nodes.where("n > 1").isEmpty():
            return Trees(passes, nodes)


class Way(NamedTuple):
    """What lies between a node and the root: its place in each run of digests, the runs, and all digests beside it."""

    places: tuple[int, ...]
    runs: tuple[str, ...]
    beside: str

    def below(self, run: str, k: int) -> Way:
        """The way of the k-th child, whose siblings and itself are ``run``."""
        return Way((k, *self.places), (run, *self.runs), run[:k * DIGEST] + run[(k + 1) * DIGEST:] + self.beside)

    def folded(self, digest: str) -> str:
        """The root that follows from a digest at the way's end."""
        for k, run in zip(self.places, self.runs):
            digest = sha256((run[:k * DIGEST] + digest + run[(k + 1) * DIGEST:]).encode()).hexdigest()
        return digest


WAY = "struct<places: array<int>, runs: array<string>, beside: string>"
WAY_TYPE = pa.struct({"places": pa.list_(pa.int32()), "runs": pa.list_(pa.string()), "beside": pa.string()})


def descended(messages: DataFrame, names: Sequence[str], value: str, finish: Callable[[Way, str], dict],
              schema: str, arrow_type: pa.DataType) -> DataFrame:
    """The reversed sweep over one pass: every node hands its way to its children.

    Returns the columns ``names`` of the lowest nodes, with ``found``: what ``finish`` makes of
    a node's way and its column ``value``.
    """
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = []
        for batch in batches:
            rows, found = [], []
            columns = (batch[name].to_pylist() for name in ("label", "run", "way", value))
            for k, (label, run, start, content) in enumerate(zip(*columns)):
                if start is not None:
                    queue = [(-label, Way(**start))]
                    continue
                way = heappop(queue)[1]
                if run is None:
                    rows.append(k)
                    found.append(finish(way, content))
                    continue
                level, index = place_of(label)
                for child in range(len(run) // DIGEST):
                    heappush(queue, (-label_of(level - 1, index * FAN + child), way.below(run, child)))
            kept = batch.select(names).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, arrow_type)], [*names, "found"])

    return messages.mapInArrow(sweep, StructType([*(messages.schema[name] for name in names), *StructType.fromDDL("found " + schema)]))


def handed_down(trees: Trees, ways: DataFrame) -> DataFrame:
    """Takes ``ways`` (tree, position, way) of the highest nodes down to the lowest pass and returns its messages.

    They are sorted for the sweep: in each block first the way of its highest node, then the
    nodes above the lowest ones and these themselves, by descending label.
    """
    for nodes, steps in reversed(trees.passes):
        highest = steps.groupBy("tree", "block").agg(F.max("label").alias("label"))
        start = (ways.select("tree", F.col("position").alias("block"), "way").join(highest, ["tree", "block"])
                 .withColumn("turn", F.lit(0)))
        inner = steps.where("run is not null").select("tree", "block", "label", "run", F.lit(1).alias("turn"))
        lowest = nodes.withColumns({"block": F.expr(f"position div {BLOCK}"), "label": F.col("position") * FAN, "turn": F.lit(2)})
        messages = (lowest.unionByName(inner, allowMissingColumns=True).unionByName(start, allowMissingColumns=True)
                    .repartition("tree", "block").sortWithinPartitions("tree", "block", F.desc("label"), "turn"))
        if steps is not trees.passes[0][1]:
            ways = passed_on(messages, ["tree", "position"])
    return messages


def passed_on(messages: DataFrame, names: Sequence[str]) -> DataFrame:
    """The ways of a pass's lowest nodes, for the pass below it."""
    return descended(messages, names, "digest", lambda way, _: way._asdict(), WAY, WAY_TYPE).withColumnRenamed("found", "way")


def placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds each row's position in its tree and the tree's number of rows, ``n``."""
    ordered = with_position(rows, [F.col(name).asc_nulls_first() for name in ("tree", *order)], "place")
    trees = written(ordered.groupBy("tree").agg(F.min("place").alias("first"), F.count("*").alias("n")), "tree-sizes")
    return ordered.join(trees, "tree").withColumn("position", F.col("place") - F.col("first")).drop("place", "first")


class Manifest(NamedTuple):
    """The trees of the groups' rows, the tree over the groups, and its root (None without rows)."""

    rows: Trees
    groups: Trees
    root: str | None


def manifest(leaves: DataFrame) -> Manifest:
    """Builds the trees over ``leaves``: group, key and digest (in hex), and any columns to be kept with them.

    In a group leaves ascend by key, then by digest. Groups ascend bytewise, NULL first. While a
    level has several nodes, each 16 neighbours, the last ones fewer, become the digest of their digests.
    """
    tree = F.coalesce(F.concat(F.lit("="), "group"), F.lit(""))
    rows = grown(placed(leaves.withColumn("tree", tree), ["key", "digest"]))
    subroots = placed(rows.tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    groups = grown(written(subroots, "subroots"))
    top = groups.tops.first()
    return Manifest(rows, groups, top and top["digest"])


def proven(made: Manifest, claimed: str = "digest") -> DataFrame:
    """All leaves with subroot, root, proof_sha256 and folded_root.

    The proof is the list of digests beside a leaf's way to the root. ``folded_root`` follows from
    it and the digest in column ``claimed``, so it equals ``root`` only if the row is unchanged.
    """
    start = F.struct(F.array().cast("array<int>").alias("places"), F.array().cast("array<string>").alias("runs"), F.lit("").alias("beside"))
    nodes = made.rows.passes[0][0]
    top = nodes.sparkSession.range(1).select(F.lit("").alias("tree"), F.lit(0).cast("long").alias("position"), start.alias("way"))
    ways = (passed_on(handed_down(made.groups, top), ["name"])
            .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "way"))
    found = descended(handed_down(made.rows, ways), nodes.columns, claimed,
                      lambda way, digest: {"proof_sha256": sha256(way.beside.encode()).hexdigest(), "folded_root": way.folded(digest)},
                      "struct<proof_sha256: string, folded_root: string>", pa.struct({"proof_sha256": pa.string(), "folded_root": pa.string()}))
    subroots = made.groups.passes[0][0].select(F.col("name").alias("tree"), F.col("digest").alias("subroot"))
    return (found.join(subroots, "tree").withColumn("root", F.lit(made.root))
            .select("*", "found.*").drop("tree", "position", "n", "found"))


def row_digest(*columns: Column) -> Column:
    """SHA-256 over all columns: each its length in bytes, a colon and its text, or ``-`` if it is NULL."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts)), 256)


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of all documents, grouped by source, checked against a copy with changes.

    In the copy the texts of a fifth of the documents are in lower case (A to Z only).
    """
    docs = read_table(spark, sf_dir, "documents")
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    leaf = row_digest(*fields, F.col("text"))
    leaves = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("key"), leaf.alias("digest"),
                         F.when(changed, row_digest(*fields, lowered)).otherwise(leaf).alias("copy"))
    return (proven(manifest(leaves), "copy")
            .select(F.col("key").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
