"""Synthetic tables: same rows on any partitioning, right ranges and formats."""

from datetime import datetime, timedelta

import pytest

from tidemark.sources import generate

REQUESTS = "request_id bigint, kind string, n bigint, seed bigint, value double, prefix string, start_time timestamp_ntz"


@pytest.fixture()
def requests(spark):
    rows = [(1, "uniform", 3000, 42, None, None, None), (2, "uniform", 3000, 7, None, None, None),
            (3, "uniform", 0, 42, None, None, None), (4, "constant", 5, None, None, None, None),
            (5, "constant", 2, None, 0.25, None, None), (6, "labelled", 3, None, None, None, None),
            (7, "labelled", 2, None, None, "x ", None),
            (8, "keyed", 2500, 42, None, None, datetime(2020, 6, 28, 15, 52, 22)),
            (9, "keyed", 10, None, None, None, None)]
    return spark.createDataFrame(rows, REQUESTS)


def test_rows_do_not_depend_on_chunking_or_partitions(spark, requests):
    uniform = requests.filter("kind = 'uniform'")
    a = sorted(generate.expand_rows(uniform.repartition(3), chunk=7).select("request_id", "row_no").collect())
    assert len(a) == 6000
    u1 = {tuple(r) for r in generate.uniform_pairs(uniform).collect()}
    u2 = {tuple(r) for r in generate.uniform_pairs(uniform.coalesce(1)).collect()}
    assert u1 == u2


def test_uniform_values_are_on_the_grid(spark, requests):
    rows = generate.uniform_pairs(requests.filter("kind = 'uniform'")).collect()
    for r in rows:
        for v in (r.num1, r.num2):
            k = round(v * 1_000_000)
            assert 0 <= k <= 1_000_000 and v == k / 1_000_000
    by_seed = {}
    for r in rows:
        by_seed.setdefault(r.request_id, []).append((r.row_no, r.num1))
    assert sorted(by_seed[1]) != sorted(by_seed[2])
    assert 0.45 < sum(r.num1 for r in rows) / len(rows) < 0.55


def test_constant_and_labelled_rows(spark, requests):
    const = sorted(tuple(r) for r in generate.constant_pairs(requests.filter("kind = 'constant'")).collect())
    assert const == [(4, i, 0.1, 0.1) for i in range(5)] + [(5, i, 0.25, 0.25) for i in range(2)]
    labels = sorted(tuple(r) for r in generate.labelled_rows(requests.filter("kind = 'labelled'")).collect())
    assert labels == [(6, 0, "Zahl 0"), (6, 1, "Zahl 1"), (6, 2, "Zahl 2"), (7, 0, "x 0"), (7, 1, "x 1")]


def test_keyed_rows(spark, requests):
    rows = sorted(generate.keyed_rows(requests.filter("kind = 'keyed'")).collect(),
                  key=lambda r: (r.request_id, r.row_no))
    assert len(rows) == 2510
    start = datetime(2020, 6, 28, 15, 52, 22)
    previous = None
    for r in [r for r in rows if r.request_id == 8]:
        assert 0 <= r.idxnr <= 1_000_000 and 0 <= r.countnr <= 1_000_000
        assert r.sortts >= start and (previous is None or r.sortts > previous)
        previous = r.sortts
        text = r.sortts.strftime("%Y-%m-%d %H:%M:%S")
        if r.sortts.microsecond:
            text += f".{r.sortts.microsecond:06d}"
        assert r.timedesc == text
        assert r.line == f'{r.idxnr},{r.countnr},"{text}"'
        assert timedelta(0) <= r.rndsortts - r.sortts < timedelta(hours=10)


def test_direct_generators(spark):
    assert [tuple(r) for r in generate.generate_labelled_rows(spark, 3).collect()] == [
        (0, "Zahl 0"), (1, "Zahl 1"), (2, "Zahl 2")]
    assert generate.generate_constant_pairs(spark, 4).collect()[3].num2 == 0.1
    assert generate.generate_uniform_pairs(spark, 100, seed=1).count() == 100
    keyed = generate.generate_keyed_rows(spark, 50, seed=3)
    assert keyed.count() == 50 and keyed.columns[0] == "row_no"
