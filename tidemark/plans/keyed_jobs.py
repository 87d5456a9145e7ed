"""Jobs over the keyed test table ``keyed_rows`` (idxnr, countnr, timedesc, rndsortts).

Each job takes a session and the folder holding the tables, and returns a
DataFrame. Jobs that write return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import dedup
from tidemark.operators.profile import bucket_profile, range_part, versions_per_key
from tidemark.operators.transforms import (drop_columns, filter_below, filter_range,
                                           select_columns, sort_rows, with_parsed_timestamp)
from tidemark.plans.tables import table
from tidemark.session import fresh_path
from tidemark.sinks.files import compact_sink, csv_sink, write_with_count
from tidemark.sources.files import csv_typed_scan, parquet_scan

KEYS = ("idxnr", "countnr")
TS = "rndsortts"
KEYED_SCHEMA = "idxnr int, countnr int, timedesc string"


def keyed(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "keyed_rows")


def group_max(spark: SparkSession, tables: str) -> DataFrame:
    """Latest shifted time per key pair (NULL keys form their own groups)."""
    return dedup.group_max(keyed(spark, tables), KEYS, TS)


def with_group_max(spark: SparkSession, tables: str) -> DataFrame:
    """Every row with its key pair's latest time as ``max_date``."""
    return dedup.with_group_max(keyed(spark, tables), KEYS, TS)


def with_dense_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Every row with the dense rank of its time within the key pair, NULL first."""
    return dedup.with_dense_rank(keyed(spark, tables), KEYS, TS)


def dedup_latest_join(spark: SparkSession, tables: str) -> DataFrame:
    """Variant one: key pairs and their latest time, once per row holding it."""
    return dedup.dedup_latest_join(keyed(spark, tables), KEYS, TS)


def dedup_latest_window(spark: SparkSession, tables: str) -> DataFrame:
    """Variant two: rows holding their key pair's latest time."""
    return dedup.dedup_latest_window(keyed(spark, tables), KEYS, TS)


def dedup_earliest_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Variant three: rows of dense rank one by ascending time, NULL first."""
    return dedup.dedup_earliest_rank(keyed(spark, tables), KEYS, TS)


def dedup_parquet(spark: SparkSession, src: str, dst: str, keys=KEYS, ts: str = TS,
                  drop=("timedesc",), files: int = 10) -> DataFrame:
    """The whole dedup job: read Parquet, drop columns, keep the earliest versions, write compactly.

    Written as at most ``files`` Parquet files; returns the written rows. Only the
    result is gathered into them, the join before it uses every task.
    """
    rows = drop_columns(parquet_scan(spark, src), list(drop))
    compact_sink(dedup.dedup_earliest_rank(rows, list(keys), ts), dst, files=files, shuffle=True)
    return parquet_scan(spark, dst)


def earliest_versions(spark: SparkSession, tables: str, files: int = 10) -> DataFrame:
    """The dedup job on the keyed table, without its time text."""
    return dedup_parquet(spark, f"{tables.rstrip('/')}/keyed_rows.parquet",
                         fresh_path(spark, "earliest_versions"), files=files)


def filter_below_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows whose first column (idxnr) is below 10,000."""
    return filter_below(keyed(spark, tables), 0, 10_000)


def filter_range_job(spark: SparkSession, tables: str) -> DataFrame:
    """Rows with 5,000 <= countnr < 10,000."""
    return filter_range(keyed(spark, tables), "countnr", 5_000, 10_000)


def select_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    """rndsortts as ``created``, then countnr and idxnr."""
    return select_columns(keyed(spark, tables), ["rndsortts", "countnr", "idxnr"],
                          {"rndsortts": "created"})


def sort_rows_job(spark: SparkSession, tables: str) -> DataFrame:
    """The table in global order of idxnr, countnr, rndsortts (NULL first) with positions."""
    rows = keyed(spark, tables).select("idxnr", "countnr", "rndsortts")
    return sort_rows(rows, ["idxnr", "countnr", "rndsortts"], position="pos") \
        .select("pos", "idxnr", "countnr", "rndsortts")


def with_parsed_timestamp_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every row with ``sortts`` parsed from its time text (NULL when malformed)."""
    return with_parsed_timestamp(keyed(spark, tables), "timedesc", "sortts")


def parquet_scan_job(spark: SparkSession, tables: str) -> DataFrame:
    """The keyed table read from its Parquet storage."""
    return parquet_scan(spark, f"{tables.rstrip('/')}/keyed_rows.parquet")


def compact_sink_job(spark: SparkSession, tables: str, files: int = 10) -> DataFrame:
    """The keyed table written in at most ``files`` files, read back."""
    out = fresh_path(spark, "compact")
    compact_sink(keyed(spark, tables), out, files=files)
    return parquet_scan(spark, out)


def write_with_count_job(spark: SparkSession, tables: str) -> DataFrame:
    """The keyed table written as Parquet, with its row count taken during the write."""
    n = write_with_count(keyed(spark, tables), fresh_path(spark, "counted"))
    return spark.createDataFrame([(n,)], "rows bigint")


def keyed_csv_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Keys and time text written as headerless CSV and read back under a schema."""
    out = fresh_path(spark, "keyed_csv")
    csv_sink(keyed(spark, tables).select("idxnr", "countnr", "timedesc"), out)
    return csv_typed_scan(spark, out, KEYED_SCHEMA, multi_line=True)


def range_partition_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and share per range of a ten-way parallel read of idxnr over [0, 1,000,000)."""
    return bucket_profile(keyed(spark, tables), range_part("idxnr", 0, 1_000_000, 10), "part")



def versions_per_key_profile(spark: SparkSession, tables: str) -> DataFrame:
    """How many key pairs of the keyed table have 1, 2, 3, ... rows, and how many rows that is."""
    return versions_per_key(keyed(spark, tables), KEYS)


# Reference SQL (DuckDB dialect) over the input tables registered as views by name.
KEYED_PARTITION = "PARTITION BY idxnr, countnr"
LATEST_TIME_PER_KEY_SQL = """
SELECT idxnr, countnr, max(rndsortts) AS max_rndsortts FROM keyed_rows GROUP BY idxnr, countnr
"""
ROWS_WITH_KEY_LATEST_SQL = f"""
SELECT *, max(rndsortts) OVER ({KEYED_PARTITION}) AS max_date FROM keyed_rows
"""
ROWS_WITH_DENSE_RANK_SQL = f"""
SELECT *, CAST(dense_rank() OVER ({KEYED_PARTITION} ORDER BY rndsortts NULLS FIRST) AS INTEGER)
       AS rank
FROM keyed_rows
"""
KEYS_AT_LATEST_TIME_SQL = """
SELECT k.idxnr, k.countnr, m.maxrndsortts
FROM keyed_rows k
JOIN (SELECT idxnr, countnr, max(rndsortts) AS maxrndsortts FROM keyed_rows GROUP BY 1, 2) m
  ON k.idxnr = m.idxnr AND k.countnr = m.countnr AND k.rndsortts = m.maxrndsortts
"""
ROWS_AT_LATEST_TIME_SQL = f"""
SELECT * FROM ({ROWS_WITH_KEY_LATEST_SQL}) WHERE rndsortts = max_date
"""
ROWS_AT_EARLIEST_RANK_SQL = f"""
SELECT * FROM ({ROWS_WITH_DENSE_RANK_SQL}) WHERE rank = 1
"""
EARLIEST_VERSIONS_WITHOUT_TEXT_SQL = f"""
SELECT idxnr, countnr, rndsortts, rank FROM ({ROWS_AT_EARLIEST_RANK_SQL})
"""
KEYS_BELOW_LIMIT_SQL = "SELECT * FROM keyed_rows WHERE idxnr < 10000"
COUNTS_IN_RANGE_SQL = "SELECT * FROM keyed_rows WHERE countnr >= 5000 AND countnr < 10000"
RENAMED_COLUMNS_SQL = "SELECT rndsortts AS created, countnr, idxnr FROM keyed_rows"
ROWS_WITH_POSITION_SQL = """
SELECT row_number() OVER (ORDER BY idxnr NULLS FIRST, countnr NULLS FIRST, rndsortts NULLS FIRST)
       AS pos, idxnr, countnr, rndsortts
FROM keyed_rows
"""
ROWS_WITH_PARSED_TIME_SQL = r"""
SELECT *, CASE WHEN regexp_full_match(timedesc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
               THEN coalesce(try_strptime(timedesc, '%Y-%m-%d %H:%M:%S.%f'),
                             try_strptime(timedesc, '%Y-%m-%d %H:%M:%S')) END AS sortts
FROM keyed_rows
"""
ALL_KEYED_ROWS_SQL = "SELECT * FROM keyed_rows"
KEYED_ROW_COUNT_SQL = "SELECT count(*) AS rows FROM keyed_rows"
KEYS_AND_TEXT_SQL = "SELECT idxnr, countnr, timedesc FROM keyed_rows"
ROWS_PER_KEY_RANGE_SQL = """
SELECT part, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT CASE WHEN idxnr IS NULL OR idxnr < 100000 THEN 0
                  WHEN idxnr >= 900000 THEN 9 ELSE idxnr // 100000 END AS part FROM keyed_rows)
GROUP BY part
"""
VERSIONS_PER_KEY_SQL = """
SELECT versions, count(*) AS keys, CAST(sum(versions) AS BIGINT) AS rows
FROM (SELECT idxnr, countnr, count(*) AS versions FROM keyed_rows GROUP BY idxnr, countnr)
GROUP BY versions
"""
