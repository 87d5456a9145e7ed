"""Seeded synthetic tables, generated in parallel from a table of requests.

A request asks for ``n`` rows. Rows are made in chunks: one row per chunk is
exploded from the request, the chunks are spread over tasks, and each task
expands its chunks into rows. Every value is a hash of (seed, purpose, row
number), so the same request gives the same rows on any cluster size.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.draws import draw_int_between, draw_long
from tidemark.functions.text import csv_quote
from tidemark.functions.times import add_micros, format_time_text, ntz_lit
from tidemark.operators.transforms import jitter_micros

CHUNK_ROWS = 1 << 18
MAX_TASKS = 20_000
DEFAULT_SEED = 42
DEFAULT_VALUE = 0.1
DEFAULT_PREFIX = "Zahl "
DEFAULT_START = datetime(2020, 6, 28, 15, 52, 22)
KEY_MAX = 1_000_000
TICK_MICROS = 100


def expand_rows(requests: DataFrame, n: str = "n", row: str = "row_no",
                chunk: int = CHUNK_ROWS, max_tasks: int = MAX_TASKS) -> DataFrame:
    """Every request row repeated ``n`` times with ``row`` = 0 .. n-1 (none for n <= 0).

    The chunk rows are dealt round-robin over an explicit number of partitions
    (one per chunk, at most ``max_tasks``), which adaptive execution keeps as
    is; otherwise it would merge the tiny chunk rows into a single task.
    """
    wanted = requests.filter(F.col(n) > 0)
    chunks = wanted.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                       F.floor((F.col(n) - 1) / F.lit(chunk)).cast("long"))))
    tasks = max(1, min(max_tasks, chunks.count()))
    spread = chunks.repartition(tasks)
    first = F.col("_chunk") * F.lit(chunk)
    last = F.least(first + F.lit(chunk), F.col(n)) - 1
    return spread.withColumn(row, F.explode(F.sequence(first, last))).drop("_chunk")


def _seed_of(requests_seed: Column, default: int = DEFAULT_SEED) -> Column:
    return F.coalesce(requests_seed, F.lit(default).cast("long"))


def uniform_pairs(requests: DataFrame) -> DataFrame:
    """(request_id, row_no, num1, num2): k / 1,000,000 for k uniform in [0, 1,000,000]."""
    rows = expand_rows(requests.select("request_id", "n", _seed_of(F.col("seed")).alias("_seed")))
    return rows.select(
        "request_id", "row_no",
        (draw_int_between(F.col("_seed"), "num1", F.col("row_no"), 0, KEY_MAX).cast("double")
         / F.lit(float(KEY_MAX))).alias("num1"),
        (draw_int_between(F.col("_seed"), "num2", F.col("row_no"), 0, KEY_MAX).cast("double")
         / F.lit(float(KEY_MAX))).alias("num2"))


def constant_pairs(requests: DataFrame) -> DataFrame:
    """(request_id, row_no, num1, num2): ``n`` copies of ``value`` (0.1 by default)."""
    rows = expand_rows(requests.select(
        "request_id", "n", F.coalesce(F.col("value"), F.lit(DEFAULT_VALUE)).alias("_v")))
    return rows.select("request_id", "row_no", F.col("_v").alias("num1"), F.col("_v").alias("num2"))


def labelled_rows(requests: DataFrame) -> DataFrame:
    """(request_id, index, name): name is the prefix ('Zahl ' by default) and the index."""
    rows = expand_rows(requests.select(
        "request_id", "n", F.coalesce(F.col("prefix"), F.lit(DEFAULT_PREFIX)).alias("_prefix")),
        row="index")
    return rows.select("request_id", "index",
                       F.concat(F.col("_prefix"), F.col("index").cast("string")).alias("name"))


def keyed_rows(requests: DataFrame) -> DataFrame:
    """The keyed test table for each request.

    Columns request_id, row_no, idxnr, countnr (uniform in [0, 1,000,000]),
    timedesc (creation time as text, fraction only when not zero), line (the
    CSV line: numbers bare, time text quoted), sortts (timedesc parsed back)
    and rndsortts (sortts moved forward by a seeded amount below 10 hours).
    Creation times rise strictly with row_no from the request's start time.
    """
    start = F.coalesce(F.col("start_time"), ntz_lit(DEFAULT_START))
    rows = expand_rows(requests.select("request_id", "n", _seed_of(F.col("seed")).alias("_seed"),
                                       start.alias("_start")))
    seed, row = F.col("_seed"), F.col("row_no")
    created = add_micros(F.col("_start"), row * F.lit(TICK_MICROS)
                         + draw_long(seed, "tick", row, TICK_MICROS))
    # timedesc holds every digit of the creation time, so parsing it back
    # gives exactly that time: sortts is the creation time itself.
    out = rows.select(
        "request_id", "row_no", "_seed",
        draw_int_between(seed, "idxnr", row, 0, KEY_MAX).alias("idxnr"),
        draw_int_between(seed, "countnr", row, 0, KEY_MAX).alias("countnr"),
        created.alias("sortts"))
    out = out.withColumn("timedesc", format_time_text(F.col("sortts")))
    out = out.withColumn("line", F.concat_ws(",", F.col("idxnr").cast("string"),
                                             F.col("countnr").cast("string"),
                                             csv_quote(F.col("timedesc"))))
    out = out.withColumn("rndsortts", add_micros(F.col("sortts"), jitter_micros(seed, row)))
    return out.select("request_id", "row_no", "idxnr", "countnr", "timedesc", "line", "sortts",
                      "rndsortts")


REQUEST_SCHEMA = ("request_id bigint, kind string, n bigint, seed bigint, value double, "
                  "prefix string, start_time timestamp_ntz")


def one_request(spark: SparkSession, kind: str, n: int, seed: int | None = None,
                value: float | None = None, prefix: str | None = None,
                start_time: datetime | None = None) -> DataFrame:
    """A one-row request table, for generating a single data set directly."""
    return spark.createDataFrame([(0, kind, n, seed, value, prefix, start_time)], REQUEST_SCHEMA)


def generate_keyed_rows(spark: SparkSession, n: int = 10_000_000, seed: int = DEFAULT_SEED,
                        start_time: datetime = DEFAULT_START) -> DataFrame:
    """``n`` keyed test rows (see ``keyed_rows``) for one seed."""
    return keyed_rows(one_request(spark, "keyed", n, seed, start_time=start_time)).drop("request_id")


def generate_uniform_pairs(spark: SparkSession, n: int = 500_000, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` pairs of doubles on a grid of one millionth in [0, 1]."""
    return uniform_pairs(one_request(spark, "uniform", n, seed)).drop("request_id")


def generate_constant_pairs(spark: SparkSession, n: int = 500_000,
                            value: float = DEFAULT_VALUE) -> DataFrame:
    """``n`` copies of ``(value, value)``."""
    return constant_pairs(one_request(spark, "constant", n, value=value)).drop("request_id")


def generate_labelled_rows(spark: SparkSession, n: int, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """(index, name) for 0 .. n-1, generated over ``spark.range``."""
    return spark.range(n).select(F.col("id").alias("index"),
                                 F.concat(F.lit(prefix), F.col("id").cast("string")).alias("name"))
