"""Jobs without reference SQL, checked against plain-Python versions of them."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import duckdb
import numpy as np
import pytest

from tests import brute
from tidemark.plans import history_jobs as h
from tidemark.plans import number_jobs as nj

SCALES = ["sf0.001", "odd"]


def table_rows(data_dir, scale, table, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{data_dir}/{scale}/{table}.parquet'").fetchall()


@pytest.mark.parametrize("scale", SCALES)
def test_nest_versions(spark, data_dir, scale):
    sources = table_rows(data_dir, scale, "source_rows", "id, status")
    versions = table_rows(data_dir, scale, "row_versions", "id, updated_at, batch_no, loaded_at, payload")
    by_id = defaultdict(list)
    for v in versions:
        by_id[v[0]].append(v[1:])

    def order(v):
        return tuple((x is not None, x if x is not None else 0) for x in v)

    expected = {i: (s, sorted(by_id.get(i, []), key=order)) for i, s in sources}
    got = {r.id: (r.status, [tuple(x) for x in r.versions])
           for r in h.nest_versions(spark, f"{data_dir}/{scale}").collect()}
    assert got == expected


@pytest.mark.parametrize("scale", SCALES)
def test_apply_schema_rounds_like_float32(spark, data_dir, scale):
    pairs = table_rows(data_dir, scale, "number_pairs", "pair_id, num1, num2")
    got = {r.pair_id: (r.num1, r.num2) for r in nj.apply_schema_job(spark, f"{data_dir}/{scale}").collect()}
    with np.errstate(over="ignore"):
        for pid, a, b in pairs:
            for mine, x in zip(got[pid], (a, b)):
                if x is None:
                    assert mine is None
                else:
                    want = float(np.float32(x))
                    assert mine == want and math.copysign(1, mine) == math.copysign(1, want)


@pytest.mark.parametrize("scale", SCALES)
def test_approximate_quartiles_are_within_rank_tolerance(spark, data_dir, scale):
    got = {r.column: r for r in h.summarize_columns_job(spark, f"{data_dir}/{scale}").collect()}
    for column in ("qty", "price"):
        values = sorted(v for (v,) in table_rows(data_dir, scale, "source_rows", column) if v is not None)
        c = len(values)
        for p, q in ((0.25, got[column].q25), (0.5, got[column].q50), (0.75, got[column].q75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - p * c) for r in ranks) <= c / 10000 + 1


@pytest.mark.parametrize("scale", SCALES)
def test_generated_pairs_follow_requests(spark, data_dir, scale):
    tables = f"{data_dir}/{scale}"
    requests = {r[0]: r for r in table_rows(data_dir, scale, "gen_requests", "request_id, kind, n")}
    uniform = nj.generate_uniform_pairs(spark, tables)
    counts = {r.request_id: (r["count"], r.lo, r.hi) for r in
              uniform.groupBy("request_id").agg({"*": "count", "row_no": "min"})
              .withColumnRenamed("min(row_no)", "lo").withColumnRenamed("count(1)", "count")
              .join(uniform.groupBy("request_id").agg({"row_no": "max"})
                    .withColumnRenamed("max(row_no)", "hi"), "request_id").collect()}
    for rid, (_, kind, n) in requests.items():
        if kind == "uniform" and n > 0:
            assert counts[rid] == (n, 0, n - 1)
    bad = uniform.filter("num1 < 0 OR num1 > 1 OR num2 < 0 OR num2 > 1 "
                         "OR num1 != round(num1 * 1000000) / 1000000D "
                         "OR num2 != round(num2 * 1000000) / 1000000D").count()
    assert bad == 0


def test_keyed_test_lines_match_their_fields(spark, data_dir):
    rows = nj.generate_keyed_table(spark, f"{data_dir}/sf0.001").filter("request_id != 101").collect()
    assert rows and all(r.sortts == brute.parse_time(r.timedesc) for r in rows)


def test_exact_quartiles_with_ties_and_a_very_frequent_value(spark):
    from tidemark.operators.stats import summarize_columns
    # made-up values with ties and NULLs for the test
    values = [(float(v),) for v in [5, 1, 1, 9, 8, 2, 7, -0.5, 4, 6] + [3] * 5000 + list(range(10, 3000))] + [(None,)]
    df = spark.createDataFrame(values, "x double").repartition(3)
    row = summarize_columns(df, ["x"], exact=True).collect()[0]
    ordered = sorted(v for (v,) in values if v is not None)

    def cont(p):
        h = p * (len(ordered) - 1)
        lo = math.floor(h)
        return ordered[lo] + (h - lo) * (ordered[math.ceil(h)] - ordered[lo])

    assert (row.q25, row.q50, row.q75) == (cont(0.25), cont(0.5), cont(0.75))


def outcome(value):
    text = value[:-1] if value.endswith("\r") else value
    fields = brute.split_csv(text)
    checks = [("empty", text == ""), ("fields", len(fields) != 3), ("idxnr", brute.strict_int(fields[0]) is None),
              ("countnr", len(fields) > 1 and brute.strict_int(fields[1]) is None),
              ("timedesc", len(fields) > 2 and len(fields[2] or "") > 200), ("loaded", True)]
    return next(name for name, found in checks if found)


def series_values(data_dir, scale):
    values = defaultdict(list)
    for series, *pair in table_rows(data_dir, scale, "number_pairs", "series, num1, num2"):
        for column, value in zip(("num1", "num2"), pair):
            values[series, column] += [] if value is None else [value]
    return values


def close(a, b, error):
    return a == b or a is not None and b is not None and abs(a - b) <= error


@pytest.mark.parametrize("scale", SCALES)
def test_sums_of_number_pairs(spark, data_dir, scale):
    tables, values = f"{data_dir}/{scale}", series_values(data_dir, scale)
    found = {(name, r.series, column): r[f"sum{column[-1]}"]
             for name in ("sum_double", "sum_float", "sum_exact", "sum_decimal")
             for r in getattr(nj, name)(spark, tables).collect() for column in ("num1", "num2")}
    report = {(r.series, r.column, r.method): (r.total, r.error) for r in nj.float_sum_report(spark, tables).collect()}
    assert len(report) == 4 * len(values)
    for (series, column), xs in values.items():
        exact = brute.exact_float(sum(map(Fraction, xs))) if xs else None
        assert found["sum_exact", series, column] == report[series, column, "exact"][0] == exact
        if series != "wide" and xs:
            singles = [float(np.float32(x)) for x in xs]
            bound = len(xs) * 2.0**-53 * sum(map(abs, xs)) * 1.01
            for method, want, error in (("double", exact, bound), ("float", math.fsum(singles), bound), ("decimal", exact, 1e-10 * len(xs))):
                total = found[f"sum_{method}", series, column]
                assert close(float(total), want, error)
                assert close(report[series, column, method][0], want, error)
                assert close(report[series, column, method][1], want - exact, error)


@pytest.mark.parametrize("scale", SCALES)
def test_float_statistics_report(spark, data_dir, scale):
    values = series_values(data_dir, scale)
    rows = nj.float_statistics_report(spark, f"{data_dir}/{scale}").collect()
    assert {(r.series, r.column) for r in rows} == values.keys()
    for r in rows:
        xs = list(map(Fraction, values[r.series, r.column]))
        n, total = len(xs), sum(xs)
        assert r["count"] == n
        assert r.mean_exact == (brute.exact_float(total / n) if n else None)
        assert r.variance_exact == (brute.exact_float((sum(x * x for x in xs) - total * total / n) / (n - 1)) if n > 1 else None)
        if n > 1 and max(map(abs, xs)) <= 1:
            assert close(r.mean_double, r.mean_exact, 1e-12) and close(r.variance_double, r.variance_exact, 1e-12)


def test_statistics_of_odd_values(spark, scratch):
    rows = [("nan", math.nan, 1.0), ("nan", 1.0, math.inf), ("one", 2.0, None), ("same", 0.1, -1e308), ("same", 0.1, -1e308), ("same", 0.1, 1e-320)]
    spark.createDataFrame(rows, "series string, num1 double, num2 double").write.parquet(f"{scratch}/number_pairs.parquet")
    found = {(r.series, r.column): r for r in nj.float_statistics_report(spark, scratch).collect()}
    assert math.isnan(found["nan", "num1"].mean_exact) and math.isnan(found["nan", "num2"].variance_exact)
    assert found["one", "num1"][2:5] == (1, 2.0, None) and found["one", "num2"][2:] == (0, *[None] * 6)
    assert found["same", "num1"][3:5] == (0.1, 0.0) and found["same", "num2"].variance_exact == math.inf


def test_generated_rows_of_requests(spark, scratch):
    requests = [(1, "keyed", 300, 5, None, datetime(2024, 3, 10, 1, 59, 59)), (2, "keyed", 0, 5, None, datetime(2024, 1, 1)),
                (3, "constant", 50_000, None, 0.1, None), (4, "uniform", 100, 9, None, None), (5, "uniform", 0, 9, None, None)]
    (spark.createDataFrame(requests, "request_id long, kind string, n long, seed long, value double, start_time timestamp_ntz")
     .selectExpr("*", "cast(null as string) as prefix").write.parquet(f"{scratch}/gen_requests.parquet"))
    rows = sorted(nj.keyed_test_csv(spark, scratch).collect(), key=lambda r: r.row_no)
    assert [(r.request_id, r.row_no) for r in rows] == [(1, k) for k in range(300)]
    times = [brute.parse_time(r.timedesc) for r in rows]
    assert times == sorted(times) and times[0] >= requests[0][5]
    for r in rows:
        assert 0 <= r.idxnr <= 10**6 and 0 <= r.countnr <= 10**6 and r.line == f'{r.idxnr},{r.countnr},"{r.timedesc}"'
    study = {(r.request_id, r.column, r.method): r.total for r in nj.generated_sum_study(spark, scratch).collect()}
    assert {key[0] for key in study} == {3, 4} and len(study) == 16
    assert study[3, "num1", "exact"] == study[3, "num2", "decimal"] == 5000.0


@pytest.mark.parametrize("scale", SCALES)
def test_initial_load_over_nights(spark, data_dir, scale):
    versions = table_rows(data_dir, scale, "row_versions", "id, updated_at")
    start = datetime(2024, 1, 1)

    def source_at(moment):
        latest = {}
        for key, time in versions:
            if time <= moment:
                latest[key] = max(time, latest.get(key, time))
        return latest

    planned = Counter(t.replace(minute=0, second=0, microsecond=0) for t in source_at(start).values())
    range_of, before = {}, 0
    for slot in sorted(planned):
        range_of[slot] = 4 * before // sum(planned.values())
        before += planned[slot]
    expected = set()
    for run in range(16):
        mark = max((t for _, t, _ in expected), default=datetime.min)
        for key, time in source_at(start + timedelta(days=run)).items():
            slot = time.replace(minute=0, second=0, microsecond=0)
            if (time <= start and range_of[slot] == run) if run < 4 else time > mark:
                expected.add((key, time, run))
    got = [tuple(r) for r in h.initial_load_over_nights(spark, f"{data_dir}/{scale}").collect()]
    assert len(got) == len(expected) and set(got) == expected
