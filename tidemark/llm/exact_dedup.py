"""Exact duplicates with a cuckoo-filter index of live content digests.

Digests are dealt into shards by their first bytes. Each shard keeps a cuckoo
filter, two bytes a slot, in front of its stored keys, the full SHA-256 digests in
256 buckets. A digest that the filter doesn't know is new without a look at the keys.
A hit is verified against the keys of one bucket, so a false hit never merges two texts.
Deleting a digest frees its slot. A filter that overflows is built anew at twice
the size from the stored keys. An index that grows is dealt into more shards.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import written
from tidemark.sources.files import read_table

#: Changes that one shard takes on average; sets the number of shards, never what is kept.
SHARD_CHANGES = 250_000
#: Copies of one digest reach its shard as at most so many pre-aggregated rows.
SLICES = 16

INDEX_SCHEMA = "shard int, shards int, slots binary, keys binary"


class CuckooFilter:
    """Four 16-bit fingerprints a bucket; a fingerprint can lie in either of two buckets."""

    SLOTS, KICKS = 4, 200

    def __init__(self, slots: bytes = b""):
        self.slots = array("H", slots or bytes(2 * self.SLOTS * 64))

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mask = len(self.slots) // self.SLOTS - 1
        mark = int.from_bytes(digest[8:10]) or 1
        first = int.from_bytes(digest[10:16]) & mask
        return mark, first, (first ^ mark * 0x5BD1E995) & mask

    def __contains__(self, digest: bytes) -> bool:
        mark, first, second = self._places(digest)
        return (mark in self.slots[first * self.SLOTS:(first + 1) * self.SLOTS]
                or mark in self.slots[second * self.SLOTS:(second + 1) * self.SLOTS])

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for k in range(bucket * self.SLOTS, (bucket + 1) * self.SLOTS):
            if self.slots[k] == old:
                self.slots[k] = new
                return True
        return False

    def insert(self, digest: bytes) -> bool:
        """False if no place is left; one fingerprint is then lost and the filter must be rebuilt."""
        mark, first, second = self._places(digest)
        if self._swap(first, 0, mark) or self._swap(second, 0, mark):
            return True
        mask = len(self.slots) // self.SLOTS - 1
        for kick in range(self.KICKS):
            place = second * self.SLOTS + (kick + mark) % self.SLOTS
            mark, self.slots[place] = self.slots[place], mark
            second = (second ^ mark * 0x5BD1E995) & mask
            if self._swap(second, 0, mark):
                return True
        return False

    def delete(self, digest: bytes) -> None:
        """Frees the slot of a digest that is stored."""
        mark, first, second = self._places(digest)
        if not self._swap(first, mark, 0):
            self._swap(second, mark, 0)


class StoredKeys:
    """Digests in buckets by one of their bytes; only buckets that are asked for are opened."""

    def __init__(self, keys: bytes = b""):
        self.stored = keys
        self.opened: dict[int, set[bytes]] = {}
        self.added: defaultdict[int, list[bytes]] = defaultdict(list)

    def _stored(self, bucket: int) -> bytes:
        """A bucket's part of the stored keys, which are sorted by bucket."""
        rows = range(len(self.stored) // 32)
        start, end = (bisect_left(rows, x, key=lambda k: self.stored[32 * k + 16]) for x in (bucket, bucket + 1))
        return self.stored[32 * start:32 * end]

    def open(self, bucket: int) -> set[bytes]:
        if bucket not in self.opened:
            data = self._stored(bucket)
            self.opened[bucket] = {data[k:k + 32] for k in range(0, len(data), 32)}
        self.opened[bucket].update(self.added.pop(bucket, ()))
        return self.opened[bucket]

    def add(self, digest: bytes) -> None:
        self.added[digest[16]].append(digest)

    def __iter__(self) -> Iterator[bytes]:
        data = self.tobytes()
        return (data[k:k + 32] for k in range(0, len(data), 32))

    def tobytes(self) -> bytes:
        return b"".join(b"".join([*(sorted(self.opened[b]) if b in self.opened else [self._stored(b)]), *sorted(self.added.get(b, ()))])
                        for b in range(256))


class Shard:
    """One shard of the index: the filter and the stored keys behind it."""

    def __init__(self, slots: bytes = b"", keys: bytes = b""):
        self.filter, self.keys = CuckooFilter(slots), StoredKeys(keys)

    def insert(self, digest: bytes) -> bool:
        """Makes a digest live; True if it was live before."""
        if digest in self.filter and digest in self.keys.open(digest[16]):
            return True
        self.keys.add(digest)
        if not self.filter.insert(digest):
            self.rebuild(2 * len(self.filter.slots))
        return False

    def rebuild(self, slots: int) -> None:
        """A new filter of at least so many slots, from the stored keys."""
        while True:
            self.filter = CuckooFilter(bytes(2 * slots))
            if all(map(self.filter.insert, self.keys)):
                return
            slots *= 2

    def delete(self, digest: bytes) -> bool:
        """Removes a live digest; True if it was live."""
        if digest not in self.filter or digest not in self.keys.open(digest[16]):
            return False
        self.keys.open(digest[16]).remove(digest)
        self.filter.delete(digest)
        return True

    def part(self, shard: int, shards: int) -> Shard:
        """What belongs to one of several shards that take this one's place."""
        own = Shard()
        for digest in self.keys:
            if int.from_bytes(digest[:4]) % shards == shard:
                own.keys.add(digest)
        own.rebuild(len(self.filter.slots))
        return own


def update_index(index: DataFrame | None, changes: DataFrame, shards: int) -> DataFrame:
    """Applies ``changes`` to an index and says which digests were live before.

    ``changes`` has ``digest`` (32 bytes) and ``live``: false deletes, true inserts;
    within a call deletions come first. ``shards`` may grow between calls, to multiples of
    the number before. The result has one row per change (``digest``, ``live`` and ``seen``,
    whether the digest was live just before) and one per shard (``shard``, ``shards``, ``slots``,
    ``keys``), which is the new index; write it once and read both from there.
    """
    shard = F.pmod(F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long"), F.lit(shards)).cast("int")
    index = index if index is not None else changes.sparkSession.createDataFrame([], INDEX_SCHEMA)
    heirs = index.withColumn("shard", F.explode(F.sequence("shard", F.lit(shards - 1), "shards")))

    def apply(key: tuple, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        state = Shard(*old[["slots", "keys"]].iloc[0]) if len(old) else Shard()
        if len(old) and old["shards"].iloc[0] != shards:
            state = state.part(key[0], shards)
        new = new.sort_values("live", kind="stable")
        seen = [state.insert(x) if live else state.delete(x) for x, live in zip(new["digest"], new["live"])]
        head = pd.DataFrame({"shard": [key[0]], "shards": [shards], "slots": [state.filter.slots.tobytes()], "keys": [state.keys.tobytes()]})
        return pd.concat([head, new[["digest", "live"]].assign(seen=seen)]).astype(object).where(lambda x: x.notna(), None)

    return (heirs.groupBy("shard").cogroup(changes.select(shard.alias("shard"), "digest", "live").groupBy("shard"))
            .applyInPandas(apply, INDEX_SCHEMA + ", digest binary, live boolean, seen boolean"))


def text_digest(text: Column) -> Column:
    """SHA-256 of the unchanged text in UTF-8; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of identical texts: doc_id, keep_id, group_size, kept and text_sha256 per row.

    The row with the largest doc_id stays. NULL and empty texts are equal. A row
    without doc_id stays only if its group has no other. Rows that repeat a
    doc_id with the same text are all marked alike. Other columns are ignored,
    and an empty table gives an empty result.

    A digest whose insertion finds it live, or that repeats within a slice, has
    copies; only such digests are grouped, all others stand alone.
    """
    rows = written(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    slices = (rows.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"))
              .agg(F.count("*").alias("n"), F.max("doc_id").alias("keep_id")))
    slices = written(slices, "slices")
    shards = max(1, math.ceil(slices.count() / SHARD_CHANGES))
    changes = written(update_index(None, slices.select("digest", F.lit(True).alias("live")), shards), "digest-index")
    repeated = (changes.where("seen").select("digest")
                .union(slices.where("n > 1").select("digest")).distinct())
    groups = (slices.join(repeated, "digest", "left_semi").groupBy("digest")
              .agg(F.sum("n").alias("n"), F.max("keep_id").alias("keep_id")))
    return (rows.join(groups, "digest", "left")
            .select("doc_id", F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("n", F.lit(1)).alias("group_size"), F.lower(F.hex("digest")).alias("text_sha256"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def identical_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))


#: The same result by one grouping, for comparison.
IDENTICAL_DOCUMENTS_SQL = """
select doc_id, max(doc_id) over same as keep_id, count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept, sha256(coalesce(text, '')) as text_sha256
from documents window same as (partition by coalesce(text, ''))
"""
