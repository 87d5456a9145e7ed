"""Database read conditions (built as text; no database is needed)."""

from tidemark.operators.profile import hash_bucket, range_part
from tidemark.sources.jdbc import hash_predicates


def test_hash_predicates_cover_every_bucket_once():
    preds = hash_predicates("ref_id", 8)
    assert len(preds) == 8
    assert preds[0] == "(MOD(MOD(ref_id, 8) + 8, 8) = 0 OR ref_id IS NULL)"
    assert preds[7] == "MOD(MOD(ref_id, 8) + 8, 8) = 7"


def test_hash_predicates_carry_a_batch_condition():
    preds = hash_predicates("ref_id", 2, extra="MOD(MOD(id, 4) + 4, 4) = 0")
    assert all(p.endswith("AND (MOD(MOD(id, 4) + 4, 4) = 0)") for p in preds)


def test_spark_side_buckets_match_the_database_conditions(spark):
    df = spark.createDataFrame([(-1,), (None,), (8,), (15,), (4711,)], "ref_id long")
    got = [r.b for r in df.select(hash_bucket("ref_id", 8).alias("b")).collect()]
    assert got == [7, 0, 0, 7, 7]
    keys = spark.createDataFrame([(None,), (-5,), (99999,), (100000,), (899999,), (900000,), (5_000_000,)],
                                 "k int")
    parts = [r.p for r in keys.select(range_part("k", 0, 1_000_000, 10).alias("p")).collect()]
    assert parts == [0, 0, 0, 1, 8, 9, 9]
