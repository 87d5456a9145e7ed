import hashlib

from tests.llm.rows import ODD, documents, prose
from tidemark.llm.exact_dedup import CuckooFilter, Shard, exact_duplicates, update_index


def digest(k):
    return hashlib.sha256(str(k).encode()).digest()


def test_groups_equal_texts(spark):
    rows = [(k, prose(k % 7, 20)) for k in range(40)] + [(50, ""), (51, "Case"), (52, "case"), *ODD]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    expected = []
    for text, ids in groups.items():
        keep = max((x for x in ids if x is not None), default=None)
        expected += [(x, keep, len(ids), x == keep, hashlib.sha256(text.encode()).hexdigest()) for x in ids]
    found = [tuple(row) for row in exact_duplicates(documents(spark, rows)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_table(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []


def test_filter_grows_from_stored_keys_and_forgets_deleted_ones():
    shard = Shard()
    assert not any(shard.insert(digest(k)) for k in range(5000))
    assert all(shard.insert(digest(k)) for k in range(5000))
    assert len(shard.filter.slots) > len(CuckooFilter().slots)
    assert all(shard.delete(digest(k)) for k in range(0, 5000, 2))
    assert not shard.delete(digest(0))
    assert all(digest(k) in shard.filter for k in range(1, 5000, 2))
    assert sum(digest(k) in shard.filter for k in range(0, 5000, 2)) < 50
    assert [shard.insert(digest(k)) for k in range(4)] == [False, True, False, True]


def test_index_is_carried_on(spark):
    changes = lambda rows: spark.createDataFrame([(digest(k), live) for k, live in rows], "digest binary, live boolean")
    first = update_index(None, changes([(k, True) for k in range(20)]), shards=3)
    index = first.where("shard is not null").select("shard", "shards", "slots", "keys")
    second = update_index(index, changes([(1, False), (1, True), (2, True), (30, True), (31, False)]), shards=3)
    seen = {(bytes(row.digest), row.live): row.seen for row in second.where("digest is not null").collect()}
    assert seen == {(digest(1), False): True, (digest(1), True): False, (digest(2), True): True,
                    (digest(30), True): False, (digest(31), False): False}


def test_keys_are_opened_only_after_a_hit():
    shard = Shard()
    for k in range(3000):
        shard.insert(digest(k))
    shard = Shard(shard.filter.slots.tobytes(), shard.keys.tobytes())
    new = [shard.insert(digest(k)) for k in range(3000, 3020)]
    assert not any(new) and len(shard.keys.opened) <= 1  # a false hit is rare
    assert shard.insert(digest(7)) and shard.delete(digest(8)) and not shard.insert(digest(8))
    assert len(shard.keys.opened) <= 3
    assert sorted(shard.keys) == sorted(digest(k) for k in range(3020))


def test_an_index_is_dealt_into_more_shards(spark):
    changes = lambda ids: spark.createDataFrame([(digest(k), True) for k in ids], "digest binary, live boolean")
    index = update_index(None, changes(range(500)), shards=2)
    for shards in (6, 12):
        result = update_index(index.where("shard is not null").select("shard", "shards", "slots", "keys"), changes([shards, 1000 + shards]), shards)
        seen = {bytes(row.digest): row.seen for row in result.where("digest is not null").collect()}
        assert seen == {digest(shards): True, digest(1000 + shards): False}
        index = result
    assert index.where("shard is not null").count() == 12
    assert sum(len(row["keys"]) // 32 for row in index.where("shard is not null").collect()) == 502
