"""Loads in batches of a largest row count, with a register of what has been loaded.

A nightly window can take so many rows and no more. The initial load is therefore cut by row
count, also within one heavy instant, and each batch can run on a night of its own. A small
table beside the data, the register, says for each batch which folder holds its rows, how many
there are and where they begin and end. It is what readers and later loads go by:

* A batch counts once it is registered, so an interrupted one leaves nothing behind for readers.
* A rerun writes a new folder and registers it in place of the old one, in one step.
* A delta starts at the greatest time in the register and never scans the history.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import ntz_lit
from tidemark.operators.ordering import with_position
from tidemark.plans.history_jobs import CUTOFF, LOAD_COLUMNS, NOW, source
from tidemark.plans.loads import DELTA, INITIAL, delta_rows, initial_rows
from tidemark.session import fresh_path, path_exists

KEY, TS = "id", "updated_at"
REGISTER_SCHEMA = (f"batch int, load string, first_{TS} timestamp_ntz, first_{KEY} bigint, last_{TS} timestamp_ntz, "
                   f"last_{KEY} bigint, rows bigint, folder string, version bigint")


def from_place(start: tuple[datetime, int]) -> Column:
    """Rows at or behind a place in the order of time and id; the plain time condition reaches the scan."""
    ts, key = ntz_lit(start[0]), start[1]
    return (F.col(TS) >= ts) & ((F.col(TS) > ts) | (F.col(KEY) >= key))


def before_place(end: tuple[datetime, int]) -> Column:
    """Rows before a place in that order."""
    ts, key = ntz_lit(end[0]), end[1]
    return (F.col(TS) <= ts) & ((F.col(TS) < ts) | (F.col(KEY) < key))


def planned_starts(rows: DataFrame, target: str, cutoff: datetime, most_rows: int) -> list[tuple[datetime, int]]:
    """Where each batch of the initial load starts in the order of time and id.

    Planned from the source before the first batch and stored with the history. Later runs
    reuse it, so batches of different nights neither overlap nor leave gaps.
    """
    spark, path = rows.sparkSession, f"{target}/_starts"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        placed = with_position(initial_rows(rows, TS, cutoff).select(TS, KEY), [F.col(TS), F.col(KEY)], "place")
        starts = placed.where(F.col("place") % most_rows == 1 % most_rows)
        starts.coalesce(1).write.mode("overwrite").parquet(path)
    found = spark.read.schema(f"{TS} timestamp_ntz, {KEY} bigint, place bigint").parquet(path).orderBy("place").collect()
    return [(row[TS], row[KEY]) for row in found]


def register(spark: SparkSession, target: str) -> DataFrame:
    """The loaded batches, of each its latest entry."""
    path = f"{target}/_register"
    if not path_exists(spark, path):
        return spark.createDataFrame([], REGISTER_SCHEMA)
    latest = Window.partitionBy("batch").orderBy(F.desc("version"))
    return (spark.read.schema(REGISTER_SCHEMA).parquet(path)
            .withColumn("_n", F.row_number().over(latest)).where("_n = 1").drop("_n"))


def load_registered(rows: DataFrame, target: str, load: str, batch: int) -> None:
    """Writes the rows of one batch to a new folder, then registers it in place of an earlier one.

    The entry is made from the written files. Without rows nothing is registered.
    """
    spark, folder = rows.sparkSession, f"{load}-{batch}-{uuid.uuid4().hex}"
    rows.write.parquet(f"{target}/{folder}")
    place = F.struct(TS, KEY)
    found = (spark.read.schema(rows.schema).parquet(f"{target}/{folder}")
             .agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("rows")).where("rows > 0"))
    earlier = register(spark, target).agg(F.coalesce(F.max("version"), F.lit(0)).alias("version")).first()["version"]
    entry = found.select(F.lit(batch).alias("batch"), F.lit(load).alias("load"), F.col(f"first.{TS}").alias(f"first_{TS}"),
                         F.col(f"first.{KEY}").alias(f"first_{KEY}"), F.col(f"last.{TS}").alias(f"last_{TS}"),
                         F.col(f"last.{KEY}").alias(f"last_{KEY}"), "rows", F.lit(folder).alias("folder"),
                         F.lit(earlier + 1).cast("bigint").alias("version"))
    entry.coalesce(1).write.mode("append").parquet(f"{target}/_register")


def missing_batches(rows: DataFrame, target: str, cutoff: datetime, most_rows: int) -> list[int]:
    """The batches of the initial load that are not registered yet, in order: what the coming nights have to load."""
    done = {row["batch"] for row in register(rows.sparkSession, target).where(F.col("load") == INITIAL).collect()}
    return [k for k in range(len(planned_starts(rows, target, cutoff, most_rows))) if k not in done]


def load_initial_batch(rows: DataFrame, target: str, cutoff: datetime, most_rows: int, batch: int,
                       columns: Sequence[str] | None = None) -> None:
    """Loads one batch of at most ``most_rows`` rows; a rerun replaces it."""
    starts = planned_starts(rows, target, cutoff, most_rows)
    chosen = initial_rows(rows, TS, cutoff)
    if batch > 0:
        chosen = chosen.where(from_place(starts[batch]))
    if batch + 1 < len(starts):
        chosen = chosen.where(before_place(starts[batch + 1]))
    load_registered(chosen.select(*(columns or rows.columns)), target, INITIAL, batch)


def load_registered_delta(rows: DataFrame, target: str, now: datetime, columns: Sequence[str] | None = None) -> None:
    """Loads what changed after the register's mark and up to ``now`` as the next batch."""
    known = register(rows.sparkSession, target).agg(F.max(f"last_{TS}").alias("mark"), F.max("batch").alias("batch")).first()
    batch = 0 if known["batch"] is None else known["batch"] + 1
    load_registered(delta_rows(rows, TS, known["mark"], now).select(*(columns or rows.columns)), target, DELTA, batch)


def registered_rows(spark: SparkSession, target: str) -> DataFrame | None:
    """The history: the rows of all registered batches, or None before the first."""
    folders = [f"{target}/{row['folder']}" for row in register(spark, target).select("folder").collect()]
    return spark.read.parquet(*folders) if folders else None


def window_sized_load(spark: SparkSession, tables: str, nights: int = 10) -> DataFrame:
    """Loads the source over about ``nights`` windows and then one delta; returns the register."""
    rows, target = source(spark, tables), fresh_path(spark, "registered")
    most_rows = max(1, -(-rows.count() // nights))
    for batch in missing_batches(rows, target, CUTOFF, most_rows):
        load_initial_batch(rows, target, CUTOFF, most_rows, batch, LOAD_COLUMNS)
    load_registered_delta(rows, target, NOW, LOAD_COLUMNS)
    return register(spark, target).drop("folder", "version")


# Reference SQL (DuckDB dialect) over the input tables registered as views by name.
BATCHES_OF_A_TENTH_AND_DELTA_SQL = """
WITH size AS (SELECT CAST(ceil(count(*) / 10.0) AS BIGINT) AS most FROM source_rows),
initial AS (
  SELECT CAST((row_number() OVER (ORDER BY updated_at, id) - 1) // (SELECT most FROM size) AS INTEGER) AS batch, 'initial' AS load, updated_at, id
  FROM source_rows WHERE updated_at <= TIMESTAMP '2024-01-15 00:00:00'),
delta AS (
  SELECT CAST((SELECT coalesce(max(batch) + 1, 0) FROM initial) AS INTEGER) AS batch, 'delta' AS load, updated_at, id FROM source_rows
  WHERE updated_at <= TIMESTAMP '2024-01-16 00:00:00'
    AND updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '0001-01-01 00:00:00') FROM initial))
SELECT batch, load, min(updated_at) AS first_updated_at, arg_min(id, (updated_at, id)) AS first_id,
       max(updated_at) AS last_updated_at, arg_max(id, (updated_at, id)) AS last_id, count(*) AS rows
FROM (SELECT * FROM initial UNION ALL SELECT * FROM delta) GROUP BY batch, load
"""
