"""Writes into a JDBC database, and copies between databases and files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.records import keyed_records
from tidemark.sinks.files import csv_sink, parquet_sink, snapshot_path
from tidemark.sources.files import text_scan
from tidemark.sources.jdbc import jdbc_range_export_rows, jdbc_range_scan


def jdbc_append(df: DataFrame, conn: dict, table: str, batchsize: int = 1000,
                column_types: str | None = None) -> None:
    """Appends rows in batched inserts, creating the table if missing.

    ``column_types`` (``createTableColumnTypes``) fixes the created columns'
    database types, for example ``timedesc VARCHAR(200)``.
    """
    writer = (df.write.format("jdbc").options(**conn).option("dbtable", table)
              .option("batchsize", batchsize).mode("append"))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def csv_to_jdbc(spark: SparkSession, path: str, conn: dict, table: str, quarantine: str,
                column_types: str = "timedesc VARCHAR(200)") -> None:
    """Appends keyed records of headerless CSV files to a typed table.

    Lines that are no valid record are written to the folder ``quarantine``
    with their reason and don't stop the load.
    """
    valid, bad = keyed_records(text_scan(spark, path))
    parquet_sink(bad, quarantine, mode="errorifexists")
    jdbc_append(valid.select("idxnr", "countnr", "timedesc"), conn, table, column_types=column_types)


def jdbc_to_parquet(spark: SparkSession, conn: dict, table: str, prefix: str, run_time: datetime,
                    column: str, lower: int = 0, upper: int = 1_000_000, n: int = 10) -> str:
    """Copies a table into ``<prefix><yyyyMMddHHmmss>`` as Snappy Parquet, with no shuffle.

    Read as ``n`` parallel key ranges (one connection each); earlier runs'
    folders stay. Returns the folder written.
    """
    path = snapshot_path(prefix, run_time)
    rows = jdbc_range_scan(spark, conn, table, column, lower, upper, n)
    parquet_sink(rows, path, mode="errorifexists")
    return path


def jdbc_range_to_csv(spark: SparkSession, conn: dict, table: str, columns: Sequence[str],
                      key: str, lo: int, hi: int, path: str) -> None:
    """Exports ``columns`` of lo <= key < hi as one headerless CSV file."""
    rows = jdbc_range_export_rows(spark, conn, table, columns, key, lo, hi)
    csv_sink(rows.coalesce(1), path)
