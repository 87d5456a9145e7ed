"""Parallel reads from a JDBC database.

``conn`` is a dict of connection options: ``url``, ``driver``, ``user``,
``password`` (any other JDBC option passes through). Every read sets a bounded
fetch size: 0 makes some drivers load the whole result into memory. One
connection is open per running task, so the partition count caps connections.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH = 1000


def _reader(spark: SparkSession, conn: dict, fetchsize: int):
    return (spark.read.format("jdbc").options(**conn)
            .option("fetchsize", fetchsize).option("preferTimestampNTZ", "true"))


def jdbc_scan(spark: SparkSession, conn: dict, table: str, fetchsize: int = DEFAULT_FETCH) -> DataFrame:
    """The whole table through one cursor: one partition, one connection."""
    return _reader(spark, conn, fetchsize).option("dbtable", table).load()


def jdbc_range_scan(spark: SparkSession, conn: dict, table: str, column: str,
                    lower: int = 0, upper: int = 1_000_000, n: int = 10,
                    fetchsize: int = DEFAULT_FETCH) -> DataFrame:
    """The same rows read as ``n`` equal-width ranges of an integer column, in parallel.

    The bounds only split the read: NULL and lower keys go to the first range,
    higher keys to the last (see ``tidemark.operators.profile.range_part``).
    """
    return (_reader(spark, conn, fetchsize).option("dbtable", table)
            .option("partitionColumn", column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", n).load())


def hash_predicates(column: str, n: int, hash_sql: str | None = None,
                    extra: str | None = None) -> list[str]:
    """One WHERE condition per bucket: bucket i holds the non-negative remainder i.

    ``hash_sql`` is the database expression to bucket (default the column
    itself, which must be an integer); NULL goes to bucket 0. ``extra`` is ANDed
    to every condition (for example a batch condition), so it runs in the
    database too.
    """
    expr = hash_sql or column
    bucket = f"MOD(MOD({expr}, {n}) + {n}, {n})"
    preds = []
    for i in range(n):
        cond = f"{bucket} = {i}"
        if i == 0:
            cond = f"({cond} OR {expr} IS NULL)"
        if extra:
            cond = f"{cond} AND ({extra})"
        preds.append(cond)
    return preds


def jdbc_hash_scan(spark: SparkSession, conn: dict, table: str, column: str, n: int,
                   hash_sql: str | None = None, extra: str | None = None,
                   fetchsize: int = DEFAULT_FETCH) -> DataFrame:
    """The same rows read as ``n`` hash buckets computed by the database; bucket i is partition i."""
    props = dict(conn)
    props["fetchsize"] = str(fetchsize)
    props["preferTimestampNTZ"] = "true"
    url = props.pop("url")
    return spark.read.jdbc(url, table, predicates=hash_predicates(column, n, hash_sql, extra),
                           properties=props)


def jdbc_filtered_scan(spark: SparkSession, conn: dict, table: str, predicate,
                       fetchsize: int = DEFAULT_FETCH) -> DataFrame:
    """Rows matching ``predicate``, evaluated inside the database.

    Give plain comparisons with literals typed like the column; Spark pushes
    those into the query (check ``PushedFilters`` in the plan).
    """
    return jdbc_scan(spark, conn, table, fetchsize).filter(predicate)


def jdbc_count(spark: SparkSession, conn: dict, table: str) -> DataFrame:
    """One row ``rows``: the table's row count computed by the database."""
    return (spark.read.format("jdbc").options(**conn)
            .option("query", f"SELECT COUNT(*) AS row_count FROM {table}").load()
            .selectExpr("CAST(row_count AS BIGINT) AS rows"))


def jdbc_range_export_rows(spark: SparkSession, conn: dict, table: str, columns: Sequence[str],
                           key: str, lo: int, hi: int) -> DataFrame:
    """``columns`` of the rows with lo <= key < hi; filter and projection run in the database."""
    from pyspark.sql import functions as F
    rows = jdbc_scan(spark, conn, table)
    return rows.filter((F.col(key) >= F.lit(lo)) & (F.col(key) < F.lit(hi))).select(*columns)
