"""Near-duplicate documents: MinHash bands, sequential Bayesian verification, exact confirmation.

1. Each text becomes the set of its word shingles. Texts with equal sets form a
   class with one representative, so that exact copies cost one row.
2. A MinHash signature per class is cut into bands. Classes that agree in a band
   share a bucket and are candidates.
3. In each bucket all members are compared with one pivot, the member with the
   most company in all its buckets. Similar texts gather around it, so a group
   of any size gives about one pair per member and bucket.
4. Buckets whose members are still in several components afterwards are
   completed: the members outside the bucket's main component meet all others
   in blocks, and only confirmed links leave the task.
5. The signature test reads the signature in batches and drops a pair once the
   posterior probability that it reaches the wanted similarity is below ``miss``.
   Survivors are confirmed on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.graph import connected_components
from tidemark.llm.shingles import SPACES, MinHash, WordHasher, mixed, shingle_set
from tidemark.llm.tables import written
from tidemark.sources.files import read_table

#: Shingles of a bucket's members that one task compares with as many others at a time (16 MB).
BLOCK = 2_000_000


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate, and how surely it is found.

    ``percent`` of the union of two shingle sets must be common. ``miss`` bounds
    the chance that a pair of just that similarity shares no band, and that one
    batch of signature values drops it.
    """

    words: int = 5
    percent: int = 80
    rows: int = 5
    miss: float = 1e-6
    batch: int = 24

    @property
    def bands(self) -> int:
        return math.ceil(math.log(self.miss) / math.log(1 - (self.percent / 100) ** self.rows))

    def least_matches(self) -> list[tuple[int, int]]:
        """(values read, fewest matches that keep a pair) after each batch.

        With every similarity equally likely beforehand, m matches in n values
        leave the similarity at or above t with the probability that at most m
        of n + 1 draws of chance t succeed.
        """
        t, length, bounds = self.percent / 100, self.bands * self.rows, []
        for n in [*range(self.batch, length, self.batch), length]:
            total, m = 0.0, -1
            while total <= self.miss:
                m += 1
                total += math.comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
            bounds.append((n, m))
        return bounds


def plausible(left: np.ndarray, right: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Positions of the rows whose signatures may reach the similarity, reading batch after batch."""
    rows, matches, start = np.arange(len(left)), np.zeros(len(left), np.int64), 0
    for end, least in bounds:
        matches = matches + (left[rows, start:end] == right[rows, start:end]).sum(axis=1)
        rows, matches, start = rows[matches >= least], matches[matches >= least], end
    return rows


def signature_rows(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.uint32).reshape(len(column), -1)


def hashed(text: str | None, hasher: WordHasher, size: int) -> np.ndarray:
    """Shingles of a text with A-Z lower-cased and words between ASCII spaces; NULL has none."""
    return shingle_set(hasher((text or "").encode().lower()), size)


def text_features(docs: DataFrame, like: Similarity) -> DataFrame:
    """doc_id, n_shingles, a 128-bit id of the shingle set, its signature and its band keys."""
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, minhash = WordHasher(SPACES), MinHash(like.bands * like.rows)
        factors = np.random.default_rng(3).integers(0, 2**63, like.rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = hashed(text, hasher, like.words)
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                signature = minhash.signature(shingles)
                bands = mixed((signature.reshape(-1, like.rows) * factors).sum(axis=1, dtype=np.uint64)
                              + np.arange(like.bands, dtype=np.uint64))
                rows.append((len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()),
                             signature.tobytes(), bands.view(np.int64)))
            n, sets, signatures, bands = zip(*rows) if rows else ((), (), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": n, "set_id": sets,
                                "signature": signatures, "bands": bands})

    return docs.select("doc_id", "text").mapInPandas(
        features, "doc_id long, n_shingles long, set_id binary, signature binary, bands array<long>")


def crowded_buckets(classes: DataFrame) -> DataFrame:
    """Members of all buckets with at least two: bucket, band, id, and the bucket's members and shingles."""
    cells = classes.select("id", "n_shingles", F.posexplode("bands").alias("band", "bucket"))
    sizes = (cells.groupBy("bucket").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("shingles"))
             .where("members > 1"))
    return cells.drop("n_shingles").join(sizes, "bucket")


def pivot_pairs(buckets: DataFrame) -> DataFrame:
    """Each bucket's members paired with its pivot, every pair once."""
    company = buckets.groupBy("id").agg(F.sum("members").alias("company"))
    pivots = (buckets.join(company, "id").groupBy("bucket")
              .agg(F.max(F.struct("company", "id"))["id"].alias("pivot")))
    return (buckets.join(pivots, "bucket").where("id <> pivot")
            .select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct())


def tested_pairs(pairs: DataFrame, classes: DataFrame, like: Similarity) -> DataFrame:
    """The pairs whose signatures leave the wanted similarity plausible."""
    bounds = like.least_matches()

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                keep = plausible(signature_rows(batch["left"]), signature_rows(batch["right"]), bounds)
                yield batch.iloc[keep][["a", "b"]]

    signed = classes.select("id", "signature")
    return (pairs.join(signed.toDF("a", "left"), "a").join(signed.toDF("b", "right"), "b")
            .mapInPandas(test, "a long, b long"))


def shingle_sets(docs: DataFrame, ids: DataFrame, like: Similarity) -> DataFrame:
    """The full shingle sets of the documents named in ``ids``: id, shingles."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WordHasher(SPACES)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "shingles": [hashed(x, hasher, like.words).tobytes() for x in batch["text"]]})

    named = docs.select(F.col("doc_id").alias("id"), "text").join(ids, "id", "left_semi")
    return named.mapInPandas(sets, "id long, shingles binary").dropDuplicates(["id"])


def similar(left: bytes, right: bytes, percent: int) -> bool:
    left, right = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
    if 100 * min(len(left), len(right)) < percent * max(len(left), len(right)):
        return False
    common = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * common >= percent * (len(left) + len(right) - common)


def confirmed_links(pairs: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """The pairs whose full shingle sets reach the wanted similarity."""
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = [similar(*pair, like.percent) for pair in zip(batch["left"], batch["right"])]
            yield batch.loc[keep, ["a", "b"]]

    return (pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
            .mapInPandas(confirm, "a long, b long"))


def remaining_links(buckets: DataFrame, classes: DataFrame, sets: DataFrame, components: DataFrame,
                    like: Similarity) -> DataFrame:
    """Links within a bucket but between components, beyond those with the pivot.

    Members outside the bucket's main component meet the others in blocks of
    bounded size. A pair that shares several buckets is tested in the first one.
    """
    placed = (buckets.where("members > 2").join(components, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    parts = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"))
    split = (parts.groupBy("bucket").agg(F.count("*").alias("parts"), F.max(F.struct("n", "component"))["component"].alias("main"))
             .where("parts > 1"))
    blocks = F.ceil(F.col("shingles") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks.cast("long")).cast("int")
    every = F.sequence(F.lit(0), blocks - 1)
    other = F.transform(every, lambda k: F.struct(F.lit(False).alias("outside"), k.alias("row"), own.alias("column")))
    outside = F.transform(every, lambda k: F.struct(F.lit(True).alias("outside"), own.alias("row"), k.alias("column")))
    cells = (placed.join(split, "bucket")
             .select("bucket", "band", "id", "component",
                     F.explode(F.when(F.col("component") == F.col("main"), other).otherwise(F.concat(outside, other))).alias("side"))
             .select("bucket", "band", "id", "component", "side.*")
             .join(classes.select("id", "signature"), "id").join(sets, "id"))
    bounds = like.least_matches()

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        ones, others = cell[cell["outside"]], cell[~cell["outside"]]
        found = []
        if len(ones) and len(others):
            band = int(cell["band"].iloc[0])
            before = band * like.rows
            table, ids = signature_rows(others["signature"]), others["id"].to_numpy()
            parts, shingles = others["component"].to_numpy(), others["shingles"].to_numpy()
            for one, part, signature, own_set in zip(ones["id"], ones["component"], signature_rows(ones["signature"]), ones["shingles"]):
                rows = np.flatnonzero(parts != part)
                rows = rows[plausible(table[rows], np.broadcast_to(signature, (len(rows), len(signature))), bounds)]
                earlier = (table[rows, :before] == signature[:before]).reshape(len(rows), band, like.rows).all(axis=2).any(axis=1)
                found += [(min(one, ids[k]), max(one, ids[k])) for k in rows[~earlier] if similar(own_set, shingles[k], like.percent)]
        return pd.DataFrame(sorted(set(found)), columns=["a", "b"], dtype="int64")

    return cells.groupBy("bucket", "row", "column").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """Groups of near-duplicate documents: doc_id, n_shingles, component_id and kept per row.

    ``component_id`` is the smallest doc_id that can be reached over links, and
    ``kept`` marks that document. A text without words, or NULL, has no shingles
    and is linked with nothing. A row without doc_id is linked with nothing,
    has no component and is kept. Rows that share a doc_id count as one document.
    Other columns are ignored, and an empty table gives an empty result.
    """
    features = written(text_features(docs, like), "features")
    members = features.where("set_id is not null and doc_id is not null")
    classes = written(members.groupBy("set_id").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("bands").alias("bands")), "classes")
    buckets = written(crowded_buckets(classes), "buckets")
    sets = written(shingle_sets(docs, buckets.select("id").distinct(), like), "shingle-sets")
    links = written(confirmed_links(tested_pairs(pivot_pairs(buckets), classes, like), sets, like), "links")
    rest = remaining_links(buckets, classes, sets, connected_components(links), like)
    links = links.unionByName(written(rest, "links"))
    components = connected_components(links.unionByName(repeated_ids(members, classes)))
    named = classes.join(components, "id", "left").select("set_id", F.coalesce("component", "id").alias("component"))
    return (features.join(named, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def repeated_ids(members: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between the classes of different texts that share a doc_id."""
    repeated = (members.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"))
    found = members.join(repeated, "doc_id").join(classes.select("set_id", "id"), "set_id")
    return (found.groupBy("doc_id").agg(F.min("id").alias("a"), F.collect_set("id").alias("ids"))
            .select("a", F.explode("ids").alias("b")).where("a <> b"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near duplicates among all documents: three-word shingles, 85 % in common."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), Similarity(words=3, percent=85))
