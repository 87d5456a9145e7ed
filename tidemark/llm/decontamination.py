"""Benchmark passages in training documents, found with spaced seeds.

A seed is a fixed mask over a run of words: it hashes some positions and ignores
the others, so a passage still matches where words were replaced. Seeds of the
test items and of the documents are joined on their hash. Around each hit the
two word sequences are compared position by position.

Test items fill a bitmap of fixed size first. It holds back document positions that
match no seed, so only a small share of them enters the join, at any corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shingles import MULTIPLIERS, PUNCTUATION, WordHasher, mixed
from tidemark.llm.tables import written
from tidemark.sources.files import read_table

#: Read positions (#) of each seed. In 13 words at least one seed avoids any two replaced ones.
MASKS = ("####-#----#", "##-####", "###-#--#--#")
#: Words in a row that count as an overlap, and the percentage of them that must be equal.
OVERLAP_WORDS, OVERLAP_PERCENT = 13, 80
#: Shorter items are too common as ordinary phrases.
SHORTEST = 5
BITMAP_BITS = 26

REACH = OVERLAP_WORDS - 1
WINDOW = 2 * REACH + max(map(len, MASKS))


class Seed(NamedTuple):
    """The positions that a seed reads, and the length of the items it is for (0: items of 13 words or more)."""

    places: tuple[int, ...]
    item_words: int = 0


LONG_SEEDS = [Seed(tuple(k for k, c in enumerate(mask) if c == "#")) for mask in MASKS]


def whole_item_seeds(words: int) -> list[Seed]:
    """Seeds over a whole short item, of which one avoids all replaced words, as many as an overlap may have.

    The item is cut into one part more than twice that number, and each seed ignores that number of parts.
    """
    replaced = words - -(-words * OVERLAP_PERCENT // 100)
    parts = [part.tolist() for part in np.array_split(np.arange(words), 2 * replaced + 1)]
    return [Seed(tuple(sorted(sum(read, []))), words) for read in combinations(parts, replaced + 1)]


def seeds_for(items: DataFrame) -> list[Seed]:
    """The seeds that a set of test items needs: those for short items only if there are any of their length."""
    @F.pandas_udf("int")
    def length(texts: pd.Series) -> pd.Series:
        hasher = WordHasher(PUNCTUATION)
        return pd.Series([min(len(hasher((text or "").lower().encode())), OVERLAP_WORDS) for text in texts], dtype="int32")

    lengths = items.select(length("text").alias("n")).where(F.col("n").between(SHORTEST, OVERLAP_WORDS - 1)).distinct().collect()
    return LONG_SEEDS + [seed for row in sorted(lengths) for seed in whole_item_seeds(row["n"])]


def seeds(texts: DataFrame, kinds: list[Seed], outside: int, bitmap: np.ndarray | None = None) -> DataFrame:
    """Every seed of every text: id, n_words, position, seed (its hash) and the words around it.

    Words are compared without case and punctuation. ``around`` holds 32-bit word
    hashes, with ``outside`` before and after the text. With a bitmap, as for documents, only
    seeds that it contains are returned. Without one the texts are test items, which have the
    seeds for their length only.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, bitmap_free = WordHasher(PUNCTUATION), shared.value is None
        for batch in batches:
            parts = []
            for one, text in zip(batch["id"], batch["text"]):
                words = hasher((text or "").lower().encode())
                padded = None
                for k, (places, item_words) in enumerate(kinds):
                    count = len(words) - max(places[-1], item_words - 1)
                    if count <= 0 or bitmap_free and item_words != (len(words) if len(words) < OVERLAP_WORDS else 0):
                        continue
                    total = np.full(count, k + 1, np.uint64)
                    for n, place in enumerate(places):
                        total += words[place:place + count] * MULTIPLIERS[n]
                    total = mixed(total)
                    at = np.arange(count) if bitmap_free else np.flatnonzero(in_bitmap(total, shared.value))
                    if len(at):
                        if padded is None:
                            padded = np.pad((words >> np.uint64(32)).astype(np.uint32), (REACH, WINDOW), constant_values=outside)
                        around = np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[at]
                        parts.append(pd.DataFrame({"id": one, "n_words": len(words), "position": at, "seed": total[at].view(np.int64),
                                                   "around": [x.tobytes() for x in around]}))
            if parts:
                yield pd.concat(parts)

    return (texts.where("id is not null")
            .mapInPandas(found, "id long, n_words long, position long, seed long, around binary"))


def in_bitmap(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    bits = hashes >> np.uint64(64 - BITMAP_BITS)
    return (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) == 1


def seed_bitmap(items: DataFrame) -> np.ndarray:
    """All seeds of the test items in a bitmap of fixed size (8 MB)."""
    bits = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    rows = (items.groupBy(F.shiftright(bits, 6).alias("place"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - BITMAP_BITS}) & 63 as int))")).alias("bits")).toPandas())
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    bitmap[rows["place"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return bitmap


def overlaps(hits: DataFrame) -> DataFrame:
    """The hits around which enough of a run of words is equal: doc_id, item_id, position, share."""
    def verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            left, right = (np.frombuffer(b"".join(batch[x]), np.uint32).reshape(-1, WINDOW) for x in ("around", "item_around"))
            runs = np.cumsum(np.pad(left == right, ((0, 0), (1, 0))), axis=1)
            best = (runs[:, OVERLAP_WORDS:] - runs[:, :-OVERLAP_WORDS]).max(axis=1)
            share = best / np.minimum(batch["item_words"], OVERLAP_WORDS)
            out = batch[["doc_id", "item_id", "position"]].assign(share=share)
            yield out[100 * share >= OVERLAP_PERCENT]

    return hits.mapInPandas(verified, "doc_id long, item_id long, position long, share double")


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain passages of test items, one row per document and item.

    A passage is 13 words in a row, or a whole shorter item, of which at least 80 %
    are equal at the same places. Returns doc_id, item_id, first_word and last_word
    (where matching seeds begin) and share (of equal words in the best run).
    NULL and empty texts contain nothing, and items with fewer than five words are not searched for.
    Rows without an id are ignored, repeated rows give one result, and other
    columns are ignored.
    """
    kinds = seeds_for(benchmark)
    items = written(seeds(benchmark.select(F.col("item_id").alias("id"), "text").distinct(), kinds, outside=1), "item-seeds")
    found = seeds(docs.select(F.col("doc_id").alias("id"), "text"), kinds, outside=0, bitmap=seed_bitmap(items))
    hits = (found.select(F.col("id").alias("doc_id"), "position", "seed", "around")
            .join(items.select(F.col("id").alias("item_id"), F.col("n_words").alias("item_words"), "seed",
                               F.col("around").alias("item_around")), "seed"))
    return (overlaps(hits).groupBy("doc_id", "item_id")
            .agg(F.min("position").alias("first_word"), F.max("position").alias("last_word"), F.max("share").alias("share")))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents that contain passages of the benchmark."""
    return contaminated(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
