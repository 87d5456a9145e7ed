"""Jobs over ``number_pairs`` (sum accuracy) and ``gen_requests`` (synthetic data)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import sums
from tidemark.operators.moments import moment_error_report
from tidemark.operators.transforms import apply_schema
from tidemark.plans.tables import table
from tidemark.session import fresh_path
from tidemark.sources import generate

PAIR_COLUMNS = ("num1", "num2")


def pairs(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "number_pairs")


def requests(spark: SparkSession, tables: str, kind: str) -> DataFrame:
    return table(spark, tables, "gen_requests").filter(F.col("kind") == kind)


def _per_series(result: DataFrame) -> DataFrame:
    return result.select("series", F.col("num1").alias("sum1"), F.col("num2").alias("sum2"))


def sum_double(spark: SparkSession, tables: str) -> DataFrame:
    """Plain double sums of num1 and num2 per series."""
    return _per_series(sums.sum_double(pairs(spark, tables), PAIR_COLUMNS, ["series"]))


def sum_float(spark: SparkSession, tables: str) -> DataFrame:
    """Sums of num1 and num2 stored as 32-bit floats, per series."""
    return _per_series(sums.sum_float(pairs(spark, tables), PAIR_COLUMNS, ["series"]))


def sum_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Correctly rounded sums of num1 and num2 per series."""
    return _per_series(sums.sum_exact(pairs(spark, tables), PAIR_COLUMNS, ["series"]))


def sum_decimal(spark: SparkSession, tables: str) -> DataFrame:
    """Sums of num1 and num2 read as decimal(38,10), per series."""
    return _per_series(sums.sum_decimal(pairs(spark, tables), PAIR_COLUMNS, ["series"]))


def float_sum_report(spark: SparkSession, tables: str) -> DataFrame:
    """Each sum method's total and error against the exact sum, per series and column."""
    return sums.sum_error_report(pairs(spark, tables), PAIR_COLUMNS, ["series"])


def apply_schema_job(spark: SparkSession, tables: str) -> DataFrame:
    """pair_id with num1 and num2 narrowed to 32-bit floats."""
    return apply_schema(pairs(spark, tables), "pair_id bigint, num1 float, num2 float")


def generate_uniform_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Uniform grid pairs for every 'uniform' request."""
    return generate.uniform_pairs(requests(spark, tables, "uniform"))


def generate_constant_pairs(spark: SparkSession, tables: str) -> DataFrame:
    """Constant pairs for every 'constant' request."""
    return generate.constant_pairs(requests(spark, tables, "constant"))


def generate_labelled_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Numbered, labelled rows for every 'labelled' request."""
    return generate.labelled_rows(requests(spark, tables, "labelled"))


def generate_keyed_table(spark: SparkSession, tables: str) -> DataFrame:
    """The keyed test table with parsed and shifted times for every 'keyed' request."""
    return generate.keyed_rows(requests(spark, tables, "keyed")).select(
        "request_id", "row_no", "idxnr", "countnr", "timedesc", "sortts", "rndsortts")


def keyed_test_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Keyed test rows per 'keyed' request, written as CSV lines (one folder per request).

    Returns the generated rows with their lines; generation is deterministic,
    so they equal what was written.
    """
    rows = generate.keyed_rows(requests(spark, tables, "keyed")).select(
        "request_id", "row_no", "idxnr", "countnr", "timedesc", "line")
    (rows.select("request_id", F.col("line").alias("value")).write
     .partitionBy("request_id").text(fresh_path(spark, "keyed_csv")))
    return rows


def float_statistics_report(spark: SparkSession, tables: str) -> DataFrame:
    """Mean and variance of num1 and num2 per series: exact, in double arithmetic, and the error."""
    return moment_error_report(pairs(spark, tables), PAIR_COLUMNS, ["series"])


def generated_sum_study(spark: SparkSession, tables: str) -> DataFrame:
    """The summation study over all generated uniform and constant pair sets."""
    data = (generate.uniform_pairs(requests(spark, tables, "uniform"))
            .unionByName(generate.constant_pairs(requests(spark, tables, "constant"))))
    return sums.sum_error_report(data, PAIR_COLUMNS, ["request_id"])


# Reference SQL (DuckDB dialect) over the input tables registered as views by name.
CONSTANT_PAIRS_SQL = """
SELECT r.request_id, t.row_no, coalesce(r.value, 0.1) AS num1, coalesce(r.value, 0.1) AS num2
FROM gen_requests r, range(r.n) t(row_no) WHERE r.kind = 'constant'
"""
LABELLED_ROWS_SQL = """
SELECT r.request_id, t.idx AS "index", coalesce(r.prefix, 'Zahl ') || CAST(t.idx AS VARCHAR) AS name
FROM gen_requests r, range(r.n) t(idx) WHERE r.kind = 'labelled'
"""
