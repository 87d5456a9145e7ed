"""The three dedup variants on hand-made edge cases: ties, NULL times, NULL keys."""

from collections import Counter
from datetime import datetime

import pytest

from tidemark.operators import dedup


def t(h):
    return None if h is None else datetime(2020, 6, 28, h)


# Made-up rows for the test: row, idxnr, countnr, hour of rndsortts
ROWS = [(1, 1, 1, 1), (2, 1, 1, 2), (3, 1, 1, 3), (4, 2, 2, 1), (5, 2, 2, 1), (6, 2, 2, 2),
        (7, 2, 2, 2), (8, 3, 3, None), (9, 3, 3, 1), (10, 4, 4, None), (11, None, 5, 1),
        (12, None, 5, 2), (13, 6, 6, 1)]
KEYS = ["idxnr", "countnr"]


@pytest.fixture()
def rows(spark):
    data = [(r, i, c, t(h)) for r, i, c, h in ROWS]
    return spark.createDataFrame(data, "row int, idxnr int, countnr int, rndsortts timestamp_ntz") \
        .repartition(3)


def kept(df):
    return sorted(r["row"] for r in df.collect())


def test_latest_join_keeps_complete_keys_at_their_latest_time(rows):
    out = dedup.dedup_latest_join(rows, KEYS, "rndsortts")
    assert out.columns == ["idxnr", "countnr", "maxrndsortts"]
    got = sorted((r[0], r[1], r[2].hour) for r in out.collect())
    assert got == [(1, 1, 3), (2, 2, 2), (2, 2, 2), (3, 3, 1), (6, 6, 1)]


def test_latest_window_keeps_null_keys_as_a_group(rows):
    out = dedup.dedup_latest_window(rows, KEYS, "rndsortts")
    assert kept(out) == [3, 6, 7, 9, 12, 13]
    assert out.columns[-1] == "max_date"


def test_earliest_rank_puts_null_times_first(rows):
    out = dedup.dedup_earliest_rank(rows, KEYS, "rndsortts")
    assert kept(out) == [1, 4, 5, 8, 10, 11, 13]
    assert {r["rank"] for r in out.collect()} == {1}


def test_dense_rank_has_no_gaps(rows):
    ranked = dedup.with_dense_rank(rows, KEYS, "rndsortts")
    out = {r["row"]: r["rank"] for r in ranked.collect()}
    assert out == {1: 1, 2: 2, 3: 3, 4: 1, 5: 1, 6: 2, 7: 2, 8: 1, 9: 2, 10: 1, 11: 1, 12: 2,
                   13: 1}


def test_group_max_is_null_when_all_times_are_null(rows):
    out = {(r[0], r[1]): r[2] for r in dedup.group_max(rows, KEYS, "rndsortts").collect()}
    assert out[(4, 4)] is None and out[(None, 5)] == t(2)


def test_hot_key_with_many_times_ranks_like_a_window(spark):
    # one key holds most rows and many distinct times, spread over partitions
    data = [(1, 1, datetime(2020, 1, 1, i % 24, i % 60)) for i in range(3000)] + \
           [(2, 2, datetime(2020, 1, 1))]
    df = spark.createDataFrame(data, "idxnr int, countnr int, rndsortts timestamp_ntz").repartition(7)
    ranks = dedup.with_dense_rank(df, KEYS, "rndsortts")
    hot = sorted({(r["rndsortts"], r["rank"]) for r in ranks.collect() if r["idxnr"] == 1})
    assert [rank for _, rank in hot] == list(range(1, len(hot) + 1))
    assert ranks.count() == df.count()


def test_dense_rank_of_large_and_small_keys_together(spark):
    # one key with a third of the rows, small keys, NULL in keys and times, and every row twice
    keys = [(1, None)] * 300 + [(None, i % 9) for i in range(200)] + [(i % 70, i % 7) for i in range(400)]
    data = [(a, b, None if i % 11 == 0 else datetime(2020, 1, 1, i * 7 % 24)) for i, (a, b) in enumerate(keys)] * 2
    ranked = dedup.with_dense_rank(spark.createDataFrame(data, "idxnr int, countnr int, rndsortts timestamp_ntz"), KEYS, "rndsortts")
    times = {}
    for a, b, time in data:
        times.setdefault((a, b), set()).add(time or datetime.min)
    expected = Counter((a, b, time, sorted(times[a, b]).index(time or datetime.min) + 1) for a, b, time in data)
    assert Counter(map(tuple, ranked.collect())) == expected


def test_distinct_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, "a")], "id int, p string")
    assert dedup.distinct_rows(df).count() == 2
