import re
from hashlib import sha256

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, prose, replaced
from tidemark.llm.fingerprints import document_fingerprints, fingerprint, likeness


def hashed(*values):
    """Spark's xxhash64 of strings and 64-bit numbers."""
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(value.encode() if isinstance(value, str) else value.to_bytes(8, "little"), seed)
    return seed


def signed(x):
    return x - 2**64 if x >= 2**63 else x


def anchors(text):
    """A plain walk over all runs of four words."""
    words = [hashed(w) for w in re.findall("[!-෿]{1,12}|[^\t-\r ]", text)]
    pairs = [hashed(a, b) for a, b in zip(words, words[1:])]
    found = {}
    for k in range(len(pairs) - 2):
        if signed(pairs[k + 1]) >= min(signed(pairs[k]), signed(pairs[k + 2])):
            found.setdefault(hashed(pairs[k], pairs[k + 2]) & 2**31 - 1, k)
    return [h << 32 | k for h, k in sorted(found.items())]


def pairs_likeness(spark, rows):
    table = spark.createDataFrame(rows, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return [row[0] for row in table.select(likeness(F.col("a"), F.col("b"))).collect()]


def test_fingerprints_equal_a_plain_walk(spark):
    rows = [(k, prose(k, 4 + 9 * k)) for k in range(40)] + [(50, "for " * 3000), (51, "漢字かな交じり文の例です"), (52, "x" * 50_000)]
    found = dict(documents(spark, rows).select("doc_id", fingerprint(F.col("text"))).collect())
    assert found == {doc_id: anchors(text) for doc_id, text in rows}


def test_likeness(spark):
    long, other, short = prose(1, 900), prose(2, 900), prose(3, 40)
    same, changed, moved, apart, few, none, one = pairs_likeness(spark, [
        (long, long), (long, replaced(long, list(range(700, 900)))), (long, prose(4, 100) + " " + long), (long, other),
        (short, replaced(short, [39])), ("", " \n"), ("", "word")])
    assert same == 1 and none == 1 and apart == 0 and one == 0
    assert changed == pytest.approx(7 / 9, abs=0.15)
    assert moved == pytest.approx(18 / 19, abs=0.1)
    assert few > 0.8


def test_a_short_passage_of_long_texts_counts(spark):
    passage = prose(7, 30)
    left, right = (f"{prose(k, 1500)} {passage} {prose(k + 1, 1500)}" for k in (20, 30))
    hashes = [{x >> 32 for x in anchors(text)} for text in (left, right)]
    shared = len(hashes[0] & hashes[1])
    assert shared > 10
    assert pairs_likeness(spark, [(left, right)]) == [pytest.approx(2 * shared / sum(map(len, hashes)))]


def test_shuffled_passages_count_less_than_ordered_ones(spark):
    parts = [prose(k, 100) for k in range(8)]
    ordered, reversed_ = pairs_likeness(spark, [(" ".join(parts), " ".join(parts)), (" ".join(parts), " ".join(parts[::-1]))])
    assert ordered == 1 and reversed_ < 0.5


def test_query_edits_with_the_next_document(spark, scratch):
    rows = [(k, prose(k, 5 + k % 50)) for k in range(0, 300, 3)] + [(301, "short"), *ODD]
    documents(spark, rows).write.parquet(scratch + "/documents.parquet")
    found = document_fingerprints(spark, scratch)
    assert found.columns == ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    distinct = sorted(set((doc_id, text or "") for doc_id, text in rows), key=lambda x: (x[0] is not None, x[0]))
    following = {row: distinct[(k + 1) % len(distinct)][1] for k, row in enumerate(distinct)}
    expected = []
    for doc_id, text in rows:
        text = text or ""
        cut = len(text) // 4
        expected.append((doc_id, len(text), sha256((text[:len(text) - cut] + following[doc_id, text][:cut]).encode()).hexdigest()))
    found = found.collect()
    assert sorted((tuple(row[:3]) for row in found), key=str) == sorted(expected, key=str)
    prints = {row.doc_id: row.fingerprint for row in found}
    assert prints[0] == " ".join(f"{x:X}" for x in anchors(rows[0][1]))
    assert prints[900] == prints[901] == prints[902] == ""


def test_empty_table(spark, scratch):
    documents(spark, []).write.parquet(scratch + "/documents.parquet")
    assert document_fingerprints(spark, scratch).collect() == []
