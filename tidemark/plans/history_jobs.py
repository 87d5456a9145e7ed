"""Jobs over the changing source table ``source_rows`` and its loaded history ``row_versions``.

Loads use a fixed cutoff (2024-01-15 00:00) and now (2024-01-16 00:00) by
default; both are parameters.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import dedup
from tidemark.operators.joins import bucketed_join, equi_join, nest_children
from tidemark.operators.profile import bucket_profile, hash_bucket, hot_key_report
from tidemark.operators.stats import describe_columns, summarize_columns
from tidemark.operators.transforms import drop_columns, first_rows, with_jittered_timestamp
from tidemark.plans import loads
from tidemark.plans.tables import table
from tidemark.session import fresh_path
from tidemark.sinks.files import csv_quoted_sink, csv_sink, parquet_sink, quoted_csv_line, snapshot_sink
from tidemark.sources.files import csv_scan, parquet_scan

CUTOFF = datetime(2024, 1, 15)
NOW = datetime(2024, 1, 16)
TS = "updated_at"
LOAD_COLUMNS = ("id", "payload", "ref_id", "updated_at")
STAT_COLUMNS = ("qty", "price")


def source(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "source_rows")


def history(spark: SparkSession, tables: str) -> DataFrame:
    return table(spark, tables, "row_versions")


def high_water_mark(spark: SparkSession, tables: str) -> DataFrame:
    """The latest update time already loaded into the history."""
    return loads.high_water_mark(history(spark, tables), TS)


def hash_bucket_profile(spark: SparkSession, tables: str, n: int = 8) -> DataFrame:
    """Rows and share per hash bucket of ref_id (non-negative remainder, NULL in 0)."""
    return bucket_profile(source(spark, tables), hash_bucket("ref_id", n), "bucket")


def balanced_ranges(spark: SparkSession, tables: str, n: int = 4) -> DataFrame:
    """Time ranges of the initial load with similar row counts."""
    return loads.balanced_ranges(source(spark, tables), TS, CUTOFF, n)


def _batch_partition(spark: SparkSession, target: str, batch: int) -> DataFrame:
    history_rows = loads.read_history(spark, target)
    if history_rows is None:
        return spark.createDataFrame(
            [], "id bigint, payload string, ref_id bigint, updated_at timestamp_ntz, batch int")
    return (history_rows.filter((F.col("load") == loads.INITIAL) & (F.col("batch") == batch))
            .select(*LOAD_COLUMNS, F.col("batch").cast("int").alias("batch")))


def range_batch_load(spark: SparkSession, tables: str, batch: int = 1) -> DataFrame:
    """Loads balanced batch ``batch`` into its own partition (twice, as a rerun) and reads it."""
    target = fresh_path(spark, "history")
    for _ in range(2):
        loads.range_batch_load(source(spark, tables), target, TS, CUTOFF, batch,
                               columns=LOAD_COLUMNS)
    return _batch_partition(spark, target, batch)


def hash_batch_load(spark: SparkSession, tables: str, batches: int = 4, batch: int = 0) -> DataFrame:
    """Loads the batch whose id hashes to ``batch`` of ``batches``.

    On a file source the bucket split is the scan's own file split; against a
    database use ``tidemark.sources.jdbc.jdbc_hash_scan`` with the batch
    condition as ``extra`` so both run inside the database.
    """
    rows = source(spark, tables)
    chosen = loads.initial_rows(rows, TS, CUTOFF).filter(
        F.pmod(F.col("id"), F.lit(batches)) == F.lit(batch))
    target = fresh_path(spark, "history")
    loads.write_batch(chosen.select(*LOAD_COLUMNS), target, loads.INITIAL, batch)
    return _batch_partition(spark, target, batch)


def initial_load_history(spark: SparkSession, tables: str, n: int = 4) -> DataFrame:
    """The initial load in ``n`` balanced batches into a fresh history, read back."""
    rows = source(spark, tables)
    target = fresh_path(spark, "history")
    loads.initial_load(rows, target, TS, CUTOFF, n, one_pass=True)
    return loads.loaded(rows, target).select(*rows.columns)


def initial_then_delta(spark: SparkSession, tables: str, n: int = 4) -> DataFrame:
    """Initial load to the cutoff, a delta to now, a rerun of the delta: the history."""
    rows = source(spark, tables)
    target = fresh_path(spark, "history")
    loads.initial_load(rows, target, TS, CUTOFF, n, columns=LOAD_COLUMNS, one_pass=True)
    for _ in range(2):
        loads.delta_load(spark, rows, target, TS, NOW, columns=LOAD_COLUMNS)
    return loads.loaded(rows, target).select("id", TS, "load")


def delta_load_append(spark: SparkSession, tables: str) -> DataFrame:
    """Today's delta after the loaded history's mark, published as one new batch."""
    target = fresh_path(spark, "delta")
    appended = loads.delta_load(spark, source(spark, tables), target, TS, NOW,
                                columns=LOAD_COLUMNS, history=history(spark, tables))
    return appended.select(*LOAD_COLUMNS)


def history_distinct(spark: SparkSession, tables: str) -> DataFrame:
    """The history with rows that reruns wrote twice collapsed to one."""
    return dedup.distinct_rows(history(spark, tables))


def history_current_state(spark: SparkSession, tables: str) -> DataFrame:
    """Per id, the history versions with the latest update time."""
    return loads.current_state(history(spark, tables), "id", TS, "max_date")


def refreshed_current_state(spark: SparkSession, tables: str) -> DataFrame:
    """Per id, the latest versions over the history plus today's delta rows."""
    past = history(spark, tables)
    mark = loads.mark_of(past, TS)
    delta = loads.delta_rows(source(spark, tables), TS, mark, NOW)
    return loads.refreshed_state(past, delta, LOAD_COLUMNS, "id", TS)


def missed_late_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Source rows at or below the mark whose version never reached the history."""
    return loads.missed_late_rows(source(spark, tables), history(spark, tables), "id", TS)


def version_source_join(spark: SparkSession, tables: str) -> DataFrame:
    """History versions joined to source rows on id and ref_id."""
    v, s = history(spark, tables).alias("v"), source(spark, tables).alias("s")
    joined = equi_join(v, s, [("id", "id"), ("ref_id", "ref_id")])
    return joined.select(F.col("v.id").alias("id"), F.col("v.ref_id").alias("ref_id"),
                         F.col("v.updated_at").alias("version_time"),
                         F.col("s.updated_at").alias("source_time"),
                         F.col("v.batch_no").alias("batch_no"), F.col("s.status").alias("status"))


def bucketed_version_join(spark: SparkSession, tables: str, buckets: int | None = None) -> DataFrame:
    """History versions joined to source rows on id from tables stored bucketed by id.

    Both tables are stored once with the same bucket count; the join of the
    stored tables then has no exchange. By default there are as many buckets as
    the session has shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    versions = history(spark, tables).select(
        "id", F.col("updated_at").alias("version_updated_at"), F.col("ref_id").alias("version_ref_id"))
    sources = source(spark, tables).select(
        "id", F.col("updated_at").alias("source_updated_at"), F.col("ref_id").alias("source_ref_id"))
    joined = bucketed_join(versions, sources, ["id"], buckets,
                           fresh_path(spark, "versions_bucketed"),
                           fresh_path(spark, "sources_bucketed"), f"versions_{uuid.uuid4().hex[:12]}")
    return joined.select("id", "version_updated_at", "source_updated_at", "version_ref_id",
                         "source_ref_id")


def nest_versions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per source row with its history versions as a sorted list."""
    parents = source(spark, tables).select("id", "status")
    return nest_children(parents, history(spark, tables), ["id"],
                         ["updated_at", "batch_no", "loaded_at", "payload"], "versions")


def drop_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    """The source table without payload and price."""
    return drop_columns(source(spark, tables), ["payload", "price"])


def describe_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of qty and price."""
    return describe_columns(source(spark, tables), STAT_COLUMNS)


def summarize_columns_job(spark: SparkSession, tables: str) -> DataFrame:
    """``describe_columns`` of qty and price plus approximate quartiles."""
    return summarize_columns(source(spark, tables), STAT_COLUMNS, exact=False)


def summarize_columns_exact(spark: SparkSession, tables: str) -> DataFrame:
    """``describe_columns`` of qty and price plus exact continuous quartiles."""
    return summarize_columns(source(spark, tables), STAT_COLUMNS, exact=True)


def csv_sink_job(spark: SparkSession, tables: str) -> DataFrame:
    """id, payload and status written as headerless CSV (twice, replacing) and read back."""
    rows = source(spark, tables).select("id", "payload", "status")
    out = fresh_path(spark, "csv")
    for _ in range(2):
        csv_sink(rows, out)
    return csv_scan(spark, out, schema="id bigint, payload string, status string", multi_line=True)


def csv_quoted_sink_job(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of id, qty, payload with numbers bare and text quoted, written as text."""
    rows = source(spark, tables)
    columns = ["id", "qty", "payload"]
    csv_quoted_sink(rows, fresh_path(spark, "quoted"), columns)
    return rows.select("id", quoted_csv_line(rows, columns).alias("line"))


def snapshot_sink_job(spark: SparkSession, tables: str, run_time: datetime = NOW) -> DataFrame:
    """id and updated_at written under a folder named by the run time, read back."""
    prefix = fresh_path(spark, "snapshot") + "/run-"
    path = snapshot_sink(source(spark, tables).select("id", TS), prefix, run_time)
    return parquet_scan(spark, path)


def first_rows_job(spark: SparkSession, tables: str, n: int = 10) -> DataFrame:
    """The ``n`` source rows with the smallest id: id, status, updated_at."""
    return first_rows(source(spark, tables).select("id", "status", TS), n, ["id"])


def with_jittered_timestamp_job(spark: SparkSession, tables: str, seed: int = 42) -> DataFrame:
    """created_at shifted by a seeded amount below ten hours, fixed by id."""
    rows = source(spark, tables).select("id", "created_at")
    return with_jittered_timestamp(rows, "created_at", "id", "shifted", 10, seed)


def parquet_sink_job(spark: SparkSession, tables: str) -> DataFrame:
    """The history written as Snappy Parquet (twice, replacing) and read back."""
    out = fresh_path(spark, "parquet")
    for _ in range(2):
        parquet_sink(history(spark, tables), out)
    return parquet_scan(spark, out)


def hot_key_report_job(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Values of keyed_rows.idxnr and source_rows.ref_id holding at least 1% of rows."""
    return hot_key_report([("keyed_rows", table(spark, tables, "keyed_rows"), "idxnr"),
                           ("source_rows", source(spark, tables), "ref_id")], min_share)


def history_batch_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per load batch of the history: rows, distinct ids, rows that reruns wrote twice, time spans.

    An audit of loads: a batch with repeated rows was rerun without replacing
    its output, and its update-time span shows which source range it covered.
    Both aggregates are partial; the duplicate count groups on whole rows.
    """
    hist = history(spark, tables)
    per_batch = hist.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("id").alias("ids"),
        F.min(TS).alias("first_update"), F.max(TS).alias("last_update"),
        F.min("loaded_at").alias("first_loaded"), F.max("loaded_at").alias("last_loaded"))
    repeated = (hist.groupBy(*hist.columns).agg(F.count(F.lit(1)).alias("_n"))
                .filter(F.col("_n") > 1).groupBy("batch_no")
                .agg(F.sum(F.col("_n") - 1).alias("repeated_rows")))
    return (per_batch.join(repeated, "batch_no", "left")
            .withColumn("repeated_rows", F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("long")))


def history_load_audit(spark: SparkSession, tables: str, n: int = 4) -> DataFrame:
    """Audits a fresh history: initial load, delta and delta rerun against the source.

    One row per written batch with the source rows of its time span and the
    rows written, missing and extra; a correct load shows equal counts and no
    missing or extra rows, and no row for lost source rows.
    """
    rows = source(spark, tables)
    target = fresh_path(spark, "history")
    loads.initial_load(rows, target, TS, CUTOFF, n, columns=LOAD_COLUMNS, one_pass=True)
    for _ in range(2):
        loads.delta_load(spark, rows, target, TS, NOW, columns=LOAD_COLUMNS)
    return loads.audit_history(rows, loads.loaded(rows, target), "id", TS)


def pending_delta_profile(spark: SparkSession, tables: str, now: datetime = NOW) -> DataFrame:
    """Per day after the history's mark: rows a delta to now would load, new and known ids."""
    return loads.pending_delta_profile(source(spark, tables), history(spark, tables), now, "id", TS)


def daily_change_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The history as a feed of net changes per day, written with a folder for each day.

    A consumer reads just the days it lacks. Days with very many changes are spread over several files.
    """
    changes = loads.daily_changes(history(spark, tables), ["payload", "ref_id"])
    out = fresh_path(spark, "change_feed")
    changes.hint("rebalance", "day").write.partitionBy("day").parquet(out)
    return spark.read.schema(changes.schema).parquet(out).select(*changes.columns)


def delta_lookback_study(spark: SparkSession, tables: str) -> DataFrame:
    """How much nightly deltas would miss and read again for lookbacks from none to three days."""
    return loads.lookback_study(history(spark, tables), NOW, [0, 1, 6, 24, 48, 72])


def version_timeline(spark: SparkSession, tables: str) -> DataFrame:
    """From when to when each version in the history was valid."""
    return loads.version_timeline(history(spark, tables), ["payload", "ref_id"], "id", TS)


def history_resync(spark: SparkSession, tables: str, now: datetime = NOW) -> DataFrame:
    """Late, new and deleted rows that the history lacks, appended as one batch."""
    added = loads.resync(spark, source(spark, tables), history(spark, tables), table(spark, tables, "source_deletes"),
                         fresh_path(spark, "resync"), now)
    return added.select("id", "op", "changed_at", "payload", "ref_id")


def initial_load_over_nights(spark: SparkSession, tables: str, start: datetime = datetime(2024, 1, 1), batches: int = 4,
                             runs: int = 16) -> DataFrame:
    """An initial load over four nights, then daily deltas, while the source changes as row_versions tells."""
    target, versions = fresh_path(spark, "nights"), history(spark, tables)
    loads.load_over_runs(spark, lambda moment: loads.as_of(versions, moment), target, TS, start, batches, runs, delta_partitions=1)
    day = F.datediff(F.to_date(F.substring(F.col("batch").cast("string"), 1, 8), "yyyyMMdd"), F.lit(start.date()))
    return loads.loaded(versions.select("id", TS), target).select(
        "id", TS, F.when(F.col("load") == loads.INITIAL, F.col("batch")).otherwise(day).cast("int").alias("run"))


# Reference SQL (DuckDB dialect) over the input tables registered as views by name.
NET_CHANGES_PER_DAY_SQL = """
WITH days AS (
  SELECT id, CAST(updated_at AS DATE) AS day, payload, ref_id, updated_at FROM row_versions
  QUALIFY row_number() OVER (PARTITION BY id, CAST(updated_at AS DATE) ORDER BY updated_at DESC, loaded_at DESC, batch_no DESC,
                             payload DESC NULLS LAST, ref_id DESC NULLS LAST) = 1),
compared AS (
  SELECT *, row_number() OVER before = 1 AS first, lag(payload) OVER before AS old_payload, lag(ref_id) OVER before AS old_ref_id
  FROM days WINDOW before AS (PARTITION BY id ORDER BY day))
SELECT day, id, CASE WHEN first THEN 'insert' ELSE 'update' END AS op, payload, ref_id, updated_at, old_payload, old_ref_id
FROM compared WHERE first OR payload IS DISTINCT FROM old_payload OR ref_id IS DISTINCT FROM old_ref_id
"""
VERSION_TIMELINE_SQL = """
WITH versions AS (SELECT DISTINCT id, payload, ref_id, updated_at FROM row_versions),
times AS (SELECT id, updated_at, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
          FROM (SELECT DISTINCT id, updated_at FROM versions))
SELECT id, payload, ref_id, updated_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM versions JOIN times USING (id, updated_at)
"""
ROWS_MISSING_FROM_HISTORY_SQL = """
WITH marked AS (SELECT id, deleted_at FROM source_deletes WHERE deleted_at <= TIMESTAMP '2024-01-16')
SELECT id, 'delete' AS op, coalesce(deleted_at, TIMESTAMP '2024-01-16') AS changed_at,
       CAST(NULL AS VARCHAR) AS payload, CAST(NULL AS BIGINT) AS ref_id
FROM (SELECT DISTINCT id FROM row_versions) LEFT JOIN marked USING (id)
WHERE deleted_at IS NOT NULL OR id NOT IN (SELECT id FROM source_rows)
UNION ALL
SELECT id, 'upsert', updated_at, payload, ref_id FROM source_rows s
WHERE updated_at <= TIMESTAMP '2024-01-16' AND id NOT IN (SELECT id FROM marked)
  AND NOT EXISTS (SELECT 1 FROM row_versions v WHERE v.id = s.id AND v.updated_at = s.updated_at)
"""
CUTOFF_SQL = "TIMESTAMP '2024-01-15 00:00:00'"
NOW_SQL = "TIMESTAMP '2024-01-16 00:00:00'"
LOADED_MARK_SQL = "SELECT max(updated_at) AS mark FROM row_versions"
ROWS_PER_REF_BUCKET_SQL = """
SELECT bucket, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT CAST(coalesce(((ref_id % 8) + 8) % 8, 0) AS INTEGER) AS bucket FROM source_rows)
GROUP BY bucket
"""
BALANCED_TIME_RANGES_SQL = f"""
WITH slots AS (
  SELECT date_trunc('hour', updated_at) AS slot, count(*) AS rows
  FROM source_rows WHERE updated_at <= {CUTOFF_SQL} GROUP BY 1),
placed AS (
  SELECT slot, rows,
         coalesce(sum(rows) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS before,
         sum(rows) OVER () AS total
  FROM slots)
SELECT CAST((before * 4) // total AS INTEGER) AS batch, min(slot) AS lo,
       max(slot) + INTERVAL 1 HOUR AS hi, CAST(sum(rows) AS BIGINT) AS rows
FROM placed GROUP BY 1
"""
SECOND_TIME_BATCH_SQL = f"""
SELECT s.id, s.payload, s.ref_id, s.updated_at, b.batch
FROM source_rows s JOIN ({BALANCED_TIME_RANGES_SQL}) b
  ON b.batch = 1 AND s.updated_at >= b.lo AND s.updated_at < b.hi
WHERE s.updated_at <= {CUTOFF_SQL}
"""
FIRST_ID_HASH_BATCH_SQL = f"""
SELECT id, payload, ref_id, updated_at, 0 AS batch FROM source_rows
WHERE ((id % 4) + 4) % 4 = 0 AND updated_at <= {CUTOFF_SQL}
"""
INITIAL_LOAD_ROWS_SQL = f"SELECT * FROM source_rows WHERE updated_at <= {CUTOFF_SQL}"
HISTORY_AFTER_DELTA_SQL = f"""
SELECT id, updated_at,
       CASE WHEN updated_at <= {CUTOFF_SQL} THEN 'initial' ELSE 'delta' END AS load
FROM source_rows WHERE updated_at <= {NOW_SQL}
"""
DELTA_AFTER_MARK_SQL = f"""
SELECT id, payload, ref_id, updated_at FROM source_rows
WHERE updated_at > (SELECT max(updated_at) FROM row_versions) AND updated_at <= {NOW_SQL}
"""
DISTINCT_HISTORY_SQL = "SELECT DISTINCT * FROM row_versions"
LATEST_HISTORY_VERSIONS_SQL = """
SELECT * FROM (SELECT *, max(updated_at) OVER (PARTITION BY id) AS max_date FROM row_versions)
WHERE updated_at = max_date
"""
LATEST_VERSIONS_WITH_DELTA_SQL = f"""
WITH versions AS (
  SELECT id, payload, ref_id, updated_at, 'history' AS origin FROM row_versions
  UNION ALL
  SELECT id, payload, ref_id, updated_at, 'delta' AS origin FROM ({DELTA_AFTER_MARK_SQL}))
SELECT id, payload, ref_id, updated_at, origin
FROM (SELECT *, max(updated_at) OVER (PARTITION BY id) AS m FROM versions)
WHERE updated_at = m
"""
ROWS_NO_DELTA_WILL_LOAD_SQL = """
SELECT s.id, s.updated_at,
       (SELECT max(v.updated_at) FROM row_versions v WHERE v.id = s.id) AS loaded_at_latest
FROM source_rows s
WHERE s.updated_at <= (SELECT max(updated_at) FROM row_versions)
  AND NOT EXISTS (SELECT 1 FROM row_versions v WHERE v.id = s.id AND v.updated_at = s.updated_at)
"""
VERSIONS_JOINED_ON_ID_AND_REF_SQL = """
SELECT v.id, v.ref_id, v.updated_at AS version_time, s.updated_at AS source_time,
       v.batch_no, s.status
FROM row_versions v JOIN source_rows s ON v.id = s.id AND v.ref_id = s.ref_id
"""
VERSIONS_JOINED_ON_ID_SQL = """
SELECT v.id, v.updated_at AS version_updated_at, s.updated_at AS source_updated_at,
       v.ref_id AS version_ref_id, s.ref_id AS source_ref_id
FROM row_versions v JOIN source_rows s ON v.id = s.id
"""
SOURCE_WITHOUT_TEXT_AND_PRICE_SQL = """
SELECT id, status, qty, ref_id, created_at, updated_at FROM source_rows
"""
_DESCRIBE = """
SELECT '{c}' AS "column", count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max{extra}
FROM source_rows
"""
QTY_PRICE_STATS_SQL = (_DESCRIBE.format(c="qty", extra="") + " UNION ALL "
                       + _DESCRIBE.format(c="price", extra=""))
_EXACT_QUARTILES = (", quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,"
                    " quantile_cont({c}, 0.75) AS q75")
QTY_PRICE_EXACT_QUARTILES_SQL = (
    _DESCRIBE.format(c="qty", extra=_EXACT_QUARTILES.format(c="qty")) + " UNION ALL "
    + _DESCRIBE.format(c="price", extra=_EXACT_QUARTILES.format(c="price")))
ID_PAYLOAD_STATUS_SQL = "SELECT id, payload, status FROM source_rows"
QUOTED_CSV_LINES_SQL = """
SELECT id, concat_ws(',', coalesce(CAST(id AS VARCHAR), ''), coalesce(CAST(qty AS VARCHAR), ''),
                     coalesce('"' || replace(payload, '"', '""') || '"', '')) AS line
FROM source_rows
"""
ID_AND_UPDATE_TIME_SQL = "SELECT id, updated_at FROM source_rows"
TEN_SMALLEST_IDS_SQL = "SELECT id, status, updated_at FROM source_rows ORDER BY id LIMIT 10"
ALL_HISTORY_ROWS_SQL = "SELECT * FROM row_versions"
HOT_KEY_VALUES_SQL = """
SELECT 'keyed_rows' AS table_name, 'idxnr' AS column_name, CAST(idxnr AS BIGINT) AS value,
       count(*) AS rows, count(*) / (SELECT count(*) FROM keyed_rows) AS share
FROM keyed_rows GROUP BY idxnr HAVING count(*) / (SELECT count(*) FROM keyed_rows) >= 0.01
UNION ALL
SELECT 'source_rows', 'ref_id', ref_id, count(*), count(*) / (SELECT count(*) FROM source_rows)
FROM source_rows GROUP BY ref_id HAVING count(*) / (SELECT count(*) FROM source_rows) >= 0.01
"""
HISTORY_BATCH_PROFILE_SQL = """
SELECT b.batch_no, b.rows, b.ids, b.first_update, b.last_update, b.first_loaded, b.last_loaded,
       CAST(coalesce(d.repeated_rows, 0) AS BIGINT) AS repeated_rows
FROM (SELECT batch_no, count(*) AS rows, count(DISTINCT id) AS ids,
             min(updated_at) AS first_update, max(updated_at) AS last_update,
             min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
      FROM row_versions GROUP BY batch_no) b
LEFT JOIN (SELECT batch_no, sum(n - 1) AS repeated_rows
           FROM (SELECT id, payload, ref_id, updated_at, batch_no, loaded_at, count(*) AS n
                 FROM row_versions GROUP BY ALL)
           WHERE n > 1 GROUP BY batch_no) d ON b.batch_no = d.batch_no
"""
LOAD_AUDIT_OF_FRESH_HISTORY_SQL = f"""
WITH ranges AS ({BALANCED_TIME_RANGES_SQL}),
initial AS (
  SELECT 'initial' AS load, CAST(r.batch AS BIGINT) AS batch, s.updated_at
  FROM source_rows s JOIN ranges r ON s.updated_at >= r.lo AND s.updated_at < r.hi
  WHERE s.updated_at <= {CUTOFF_SQL}),
delta AS (
  SELECT 'delta' AS load, CAST(20240116000000 AS BIGINT) AS batch, updated_at FROM source_rows
  WHERE updated_at > (SELECT max(updated_at) FROM initial) AND updated_at <= {NOW_SQL})
SELECT load, batch, min(updated_at) AS first_update, max(updated_at) AS last_update,
       count(*) AS source_rows, count(*) AS written_rows,
       CAST(0 AS BIGINT) AS missing_rows, CAST(0 AS BIGINT) AS extra_rows
FROM (SELECT * FROM initial UNION ALL SELECT * FROM delta)
GROUP BY load, batch
"""
PENDING_DELTA_PER_DAY_SQL = f"""
WITH pending AS (
  SELECT id, CAST(updated_at AS DATE) AS day FROM source_rows
  WHERE updated_at <= {NOW_SQL}
    AND ((SELECT max(updated_at) FROM row_versions) IS NULL
         OR updated_at > (SELECT max(updated_at) FROM row_versions))),
per_id AS (
  SELECT day, id, count(*) AS n,
         id IN (SELECT id FROM row_versions WHERE id IS NOT NULL) AS known
  FROM pending GROUP BY day, id)
SELECT day, CAST(sum(n) AS BIGINT) AS rows, count(id) AS ids,
       count(CASE WHEN NOT known THEN id END) AS new_ids,
       count(CASE WHEN known THEN id END) AS known_ids
FROM per_id GROUP BY day
"""
REPLAYED_DELTAS_PER_LOOKBACK_SQL = f"""
WITH versions AS (SELECT id, updated_at, greatest(min(loaded_at), updated_at) AS seen FROM row_versions GROUP BY id, updated_at),
nights AS (SELECT unnest(generate_series(date_trunc('day', (SELECT min(seen) FROM versions)), {NOW_SQL}, INTERVAL 1 DAY)) AS night),
marks AS (SELECT night, max(updated_at) AS mark FROM nights LEFT JOIN versions ON seen <= night - INTERVAL 1 DAY GROUP BY night),
lookbacks AS (SELECT unnest([0, 1, 6, 24, 48, 72]) AS hours),
reads AS (SELECT hours, id, updated_at, count(*) FILTER (mark IS NULL OR updated_at > mark - to_hours(hours)) AS n
          FROM versions JOIN marks ON seen <= night CROSS JOIN lookbacks GROUP BY ALL)
SELECT CAST(hours AS INTEGER) AS lookback_hours, count(*) FILTER (n > 0) AS loaded, count(*) FILTER (n = 0) AS missed,
       CAST(coalesce(sum(n), 0) AS BIGINT) - count(*) FILTER (n > 0) AS read_again
FROM lookbacks LEFT JOIN reads USING (hours) GROUP BY hours
"""
