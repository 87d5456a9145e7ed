"""Sum methods: published constant sums, exactness, special values."""

import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import sums


def one(df, column="x"):
    return df.collect()[0][column]


@pytest.fixture(scope="module")
def constant(spark):
    return spark.range(500_000).selectExpr("0.1D AS x")


def test_double_sum_depends_on_partitioning(constant):
    assert one(sums.sum_double(constant.coalesce(1), ["x"])) == pytest.approx(49999.9999995529, abs=5e-11)
    halves = constant.coalesce(1).repartition(2)
    assert one(sums.sum_double(halves, ["x"])) == pytest.approx(49999.9999998334, abs=5e-11)


def test_float_sum_is_the_published_value(constant):
    assert one(sums.sum_float(constant.repartition(3), ["x"])) == pytest.approx(50000.0007450581, abs=1e-9)


def test_exact_and_decimal_give_fifty_thousand(constant):
    assert one(sums.sum_exact(constant.repartition(4), ["x"])) == 50000.0
    assert float(one(sums.sum_decimal(constant, ["x"]))) == 50000.0


def test_cancellation_is_exact(spark):
    df = spark.createDataFrame([(1e16,), (1.0,), (-1e16,)], "x double")
    assert one(sums.sum_exact(df.repartition(3), ["x"])) == 1.0


@pytest.mark.parametrize("parts", [1, 5])
def test_exact_equals_fsum_on_wide_values(spark, parts):
    rnd = random.Random(5)
    vals = [rnd.choice([-1, 1]) * 10 ** rnd.uniform(-300, 300) for _ in range(3000)]
    vals += [2.0 ** 53, 2.0 ** 53 + 2, 5e-324, -0.0, 1e308, -1e308, 0.1, -0.1, 2.0 ** -1022]
    df = spark.createDataFrame([(v,) for v in vals], "x double").repartition(parts)
    assert one(sums.sum_exact(df, ["x"])) == math.fsum(vals)


def test_exact_special_cases(spark):
    df = spark.createDataFrame(
        [("zero", 0.0), ("zero", -0.0), ("none", None), ("big", 1.7e308), ("big", 1.7e308),
         ("nan", float("nan")), ("nan", 1.0), ("tiny", 5e-324), ("tiny", 5e-324)],
        "g string, x double")
    out = {r.g: r.x for r in sums.sum_exact(df, ["x"], ["g"]).collect()}
    assert out["zero"] == 0.0 and out["none"] is None and out["big"] == math.inf
    assert math.isnan(out["nan"]) and out["tiny"] == 1e-323


def test_decimal_is_null_when_values_do_not_fit(spark):
    df = spark.createDataFrame([("a", 1e30), ("a", 1.0), ("b", 0.12345678905)], "g string, x double")
    out = {r.g: r.x for r in sums.sum_decimal(df, ["x"], ["g"]).collect()}
    assert out["a"] is None and str(out["b"]) == "0.1234567891"


def test_report_errors_are_against_exact(spark):
    df = spark.range(1000).selectExpr("'s' AS g", "0.1D AS a", "CAST(id AS DOUBLE) / 7 AS b")
    rows = sums.sum_error_report(df, ["a", "b"], ["g"]).collect()
    assert len(rows) == 8
    exact = {r.column: r.total for r in rows if r.method == "exact"}
    for r in rows:
        assert r.error == pytest.approx(r.total - exact[r.column], abs=1e-12)
        assert r.total == pytest.approx(exact[r.column], rel=1e-6)


FINITE = st.floats(allow_nan=False, allow_infinity=False)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(FINITE, min_size=1, max_size=60), parts=st.integers(min_value=1, max_value=6))
def test_exact_sum_is_fsum_on_any_partitioning(spark, values, parts):
    try:
        want = math.fsum(values)
    except OverflowError:
        return  # the exact sum leaves the double range; covered above
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(parts)
    assert one(sums.sum_exact(df, ["x"])) == want
