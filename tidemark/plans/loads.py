"""Initial and delta loads of a changing source table into an append-only history.

The history is a Parquet folder partitioned by ``load`` ('initial' or 'delta')
and ``batch``. Bounds are fixed: the initial load takes ``ts <= cutoff``, a
batch ``[lo, hi)``, a delta ``(mark, now]``; rows with a NULL time match no
load. Deletes are not captured, and a source row committed late with a time at
or below the mark is missed by every delta (``missed_late_rows`` finds them).

Only batch bounds and the mark come back to the driver; all rows stay in Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.times import hour_slot, ntz_lit
from tidemark.operators.dedup import with_group_max
from tidemark.session import file_system, path_exists

INITIAL = "initial"
# Hidden folder of the history with the time ranges of its initial batches.
RANGES = "_ranges"
DELTA = "delta"


def _ts_lit(value: datetime):
    return ntz_lit(value)


def initial_rows(source: DataFrame, ts: str, cutoff: datetime) -> DataFrame:
    """Every row updated up to and including the cutoff (a pushed filter)."""
    return source.filter(F.col(ts) <= _ts_lit(cutoff))


def slot_batches(source: DataFrame, ts: str, cutoff: datetime, n: int = 4) -> DataFrame:
    """(slot, rows, batch): the initial load's clock-hour slots and their batch.

    Rows are counted per clock hour (a partial aggregate); over that small
    histogram a slot's batch is floor(rows before it * n / all rows). The
    histogram has one row per non-empty hour, so its size is bounded by the
    time span, not by the row count.
    """
    slots = (initial_rows(source, ts, cutoff).groupBy(hour_slot(F.col(ts)).alias("slot"))
             .agg(F.count(F.lit(1)).alias("rows")))
    ordered = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = slots.select(
        "slot", "rows",
        F.coalesce(F.sum("rows").over(ordered), F.lit(0)).alias("before"),
        F.sum("rows").over(Window.partitionBy()).alias("total"))
    return placed.select("slot", "rows",
                         F.expr(f"cast((before * {int(n)}) div total as int)").alias("batch"))


def balanced_ranges(source: DataFrame, ts: str, cutoff: datetime, n: int = 4) -> DataFrame:
    """Time ranges (batch, lo, hi, rows) of the initial load with similar row counts.

    A slot is never split, so one heavy instant makes one heavy batch.
    """
    return (slot_batches(source, ts, cutoff, n).groupBy("batch")
            .agg(F.min("slot").alias("lo"),
                 F.timestamp_add("HOUR", F.lit(1), F.max("slot")).alias("hi"),
                 F.sum("rows").cast("long").alias("rows"))
            .select("batch", "lo", "hi", "rows"))


def in_range(ts: str, lo: datetime | None, hi: datetime | None) -> Column:
    """lo <= ts < hi; a bound that is None is open."""
    c = F.col(ts)
    above = c.isNotNull() if lo is None else c >= _ts_lit(lo)
    return above if hi is None else above & (c < _ts_lit(hi))


def batch_rows(source: DataFrame, ts: str, cutoff: datetime, lo: datetime | None, hi: datetime | None) -> DataFrame:
    """Rows of one batch: lo <= ts < hi and ts <= cutoff, as pushed filters."""
    return initial_rows(source.filter(in_range(ts, lo, hi)), ts, cutoff)


def fixed_ranges(source: DataFrame, target: str, ts: str, cutoff: datetime, n: int = 4) -> list:
    """The (batch, lo, hi) ranges of a history's initial load, the same on every run.

    They are balanced over the source when the first batch is loaded and stored
    with the history. Later runs reuse them (``n`` then has no effect), so
    batches loaded on different days fit together although the source changes.
    The first range has no lower and the last no upper bound, and there are no
    gaps between them. An empty source has none, and nothing is stored.
    """
    spark, path = source.sparkSession, f"{target.rstrip('/')}/{RANGES}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path).orderBy("batch").collect()
    found = balanced_ranges(source, ts, cutoff, n).orderBy("batch").collect()
    if not found:
        return []
    inner = [r["lo"] for r in found[1:]]
    ranges = spark.createDataFrame(list(zip([r["batch"] for r in found], [None, *inner], [*inner, None])),
                                   "batch int, lo timestamp_ntz, hi timestamp_ntz")
    ranges.coalesce(1).write.mode("overwrite").parquet(path)
    return ranges.collect()


def write_batch(rows: DataFrame, target: str, load: str, batch: int) -> None:
    """Replaces exactly one ``load``/``batch`` partition of the history, also by no rows."""
    rows.write.mode("overwrite").parquet(f"{target.rstrip('/')}/load={load}/batch={batch}")


def range_batch_load(source: DataFrame, target: str, ts: str, cutoff: datetime,
                     batch: int, n: int = 4, columns: Sequence[str] | None = None) -> bool:
    """Loads one balanced range into its own partition; False if the batch does not exist.

    A rerun rewrites the same partition from the same range. Rows updated since
    have left it if their new time lies elsewhere; all others are kept once.
    """
    bounds = [r for r in fixed_ranges(source, target, ts, cutoff, n) if r["batch"] == batch]
    if not bounds:
        return False
    rows = batch_rows(source, ts, cutoff, bounds[0]["lo"], bounds[0]["hi"])
    write_batch(rows.select(*(columns or source.columns)), target, INITIAL, batch)
    return True


def batch_of(ts: str, bounds) -> Column:
    """The batch number of a time, from the (batch, lo, hi) bounds of ``fixed_ranges``."""
    return F.coalesce(*(F.when(in_range(ts, b["lo"], b["hi"]), F.lit(b["batch"])) for b in bounds)).cast("int")


def initial_load(source: DataFrame, target: str, ts: str, cutoff: datetime, n: int = 4,
                 columns: Sequence[str] | None = None, one_pass: bool = False) -> list[int]:
    """Loads everything up to the cutoff in ``n`` balanced batches, one partition each.

    By default each batch is its own read and write: against a database (for
    example hash buckets of a partition column from ``jdbc_hash_scan``) every
    batch's time range is pushed into every bucket's query, and a failed batch
    is rerun alone. With ``one_pass`` (for file sources) the source is read
    once more after the histogram: each row gets its batch from the batch
    bounds, and one job writes all batch partitions. Returns the batches
    written; rerunning any batch adds no rows. A rerun reuses the stored ranges.
    """
    columns = list(columns or source.columns)
    bounds = fixed_ranges(source, target, ts, cutoff, n)
    if not one_pass:
        for b in bounds:
            rows = batch_rows(source, ts, cutoff, b["lo"], b["hi"])
            write_batch(rows.select(*columns), target, INITIAL, b["batch"])
        return [b["batch"] for b in bounds]
    if bounds:
        rows = initial_rows(source, ts, cutoff).withColumn("batch", batch_of(ts, bounds))
        (rows.select(*columns, "batch").write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("batch").parquet(f"{target.rstrip('/')}/load={INITIAL}"))
    return [b["batch"] for b in bounds]


def hash_batch_load(spark: SparkSession, conn: dict, table: str, target: str, ts: str,
                    cutoff: datetime, batch_sql: str, batch: int, bucket_column: str,
                    buckets: int = 8, hash_sql: str | None = None,
                    columns: Sequence[str] | None = None) -> None:
    """Loads one batch chosen by a second hash, straight from a database.

    ``batch_sql`` is the database condition of this batch (for example
    ``MOD(MOD(id, 4) + 4, 4) = 0``). It is ANDed into every bucket query, and
    the cutoff is pushed as well, so each task reads only its own bucket's
    rows of the batch. Even batches, at the price of a full scan per task.
    The batch replaces its own target partition.
    """
    from tidemark.sources.jdbc import jdbc_hash_scan
    rows = jdbc_hash_scan(spark, conn, table, bucket_column, buckets, hash_sql, extra=batch_sql)
    rows = initial_rows(rows, ts, cutoff)
    write_batch(rows.select(*(columns or rows.columns)), target, INITIAL, batch)


def high_water_mark(history: DataFrame, ts: str = "updated_at") -> DataFrame:
    """One row: ``mark``, the latest time already loaded (NULL when empty)."""
    return history.agg(F.max(ts).alias("mark"))


def mark_of(history: DataFrame | None, ts: str = "updated_at") -> datetime | None:
    if history is None:
        return None
    return high_water_mark(history, ts).collect()[0]["mark"]


def delta_rows(source: DataFrame, ts: str, mark: datetime | None, now: datetime) -> DataFrame:
    """Rows changed after the mark and not after now; no lower bound without a mark."""
    c = F.col(ts)
    cond = c <= _ts_lit(now)
    if mark is not None:
        cond = (c > _ts_lit(mark)) & cond
    return source.filter(cond)


def read_history(spark: SparkSession, target: str) -> DataFrame | None:
    """The history folder, or None when it holds no rows' files yet."""
    if not path_exists(spark, target):
        return None
    try:
        return spark.read.parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return None


def loaded(rows: DataFrame, target: str) -> DataFrame:
    """The history at ``target``, or an empty one with the columns of ``rows``."""
    found = read_history(rows.sparkSession, target)
    if found is not None:
        return found
    return (rows.filter(F.lit(False)).withColumn("load", F.lit(None).cast("string"))
            .withColumn("batch", F.lit(None).cast("int")))


def delta_load(spark: SparkSession, source: DataFrame, target: str, ts: str, now: datetime,
               columns: Sequence[str] | None = None,
               history: DataFrame | None = None, partitions: int | None = None) -> DataFrame:
    """Appends the rows changed after the history's mark and up to ``now`` as one batch.

    The mark is the latest time in ``target`` and, when given, in ``history``
    (an earlier history kept elsewhere, whose new batches go to ``target``).

    The batch is written to a hidden staging folder first and published by a
    single rename into ``load=delta/batch=<yyyyMMddHHmmss of now>``, so readers
    never see a partial delta. A second run finds the new mark and appends
    nothing. Returns just the rows appended. ``partitions`` is the number of
    files to write: a day's delta needs far fewer than the initial load.
    """
    marks = [m for m in (mark_of(read_history(spark, target), ts), mark_of(history, ts))
             if m is not None]
    mark = max(marks) if marks else None
    rows = delta_rows(source, ts, mark, now).select(*(columns or source.columns))
    if partitions:
        rows = rows.repartition(partitions)
    return published(spark, rows, target, now)


def published(spark: SparkSession, rows: DataFrame, target: str, now: datetime) -> DataFrame:
    """Appends rows to a history as one delta batch, all at once, and returns just these rows."""
    batch = now.strftime("%Y%m%d%H%M%S")
    staging = f"{target.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    if staged.limit(1).count() == 0:
        schema = staged.schema
        _remove_own(spark, staging)
        return (spark.createDataFrame([], schema).withColumn("load", F.lit(DELTA))
                .withColumn("batch", F.lit(int(batch))))
    final_dir = f"{target.rstrip('/')}/load={DELTA}/batch={batch}"
    fs, src, jvm = file_system(spark, staging)
    dst = jvm.org.apache.hadoop.fs.Path(final_dir)
    if fs.exists(dst):
        # Same run time again: publish beside the earlier files of that batch.
        dst = jvm.org.apache.hadoop.fs.Path(f"{final_dir}/run-{uuid.uuid4().hex}")
    else:
        fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not publish delta batch to {final_dir}")
    return (spark.read.schema(staged.schema).parquet(dst.toString())
            .withColumn("load", F.lit(DELTA)).withColumn("batch", F.lit(int(batch))))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Removes a staging folder this job created in the same run."""
    fs, p, _ = file_system(spark, path)
    fs.delete(p, True)


def audit_history(source: DataFrame, history: DataFrame, key: str = "id", ts: str = "updated_at",
                  batch_cols: Sequence[str] = ("load", "batch")) -> DataFrame:
    """Per written batch, the source rows of its time span against the rows written.

    A batch's span is [earliest, latest] time among its written rows. Versions
    are compared as counts per (key, time): ``missing_rows`` are source rows of
    the span that the batch lacks, ``extra_rows`` are written rows beyond the
    source's count (doubled by a rerun, or no longer in the source). Source
    rows at or below the history's mark that fall in no span come back in one
    row whose batch columns are NULL: rows lost between batches. Spans of one
    history should not overlap; a row in two spans is counted in both.

    Source rows reach their spans through an equi-join on the clock hour, not a
    range join. A span is listed once per hour that occurs in the source, so one
    far-off time adds only a row per year. Both sides then meet in one partial
    aggregation per version, so no join compares rows, and a hot key or hot hour
    costs one partial row per task.
    """
    batch_cols = list(batch_cols)
    mark = mark_of(history, ts)
    spans = history.filter(F.col(ts).isNotNull()).groupBy(*batch_cols).agg(
        F.min(ts).alias("_lo"), F.max(ts).alias("_hi"))
    src = source.select(key, ts)
    if mark is None:
        src = src.filter(F.lit(False))
    else:
        src = src.filter(F.col(ts) <= _ts_lit(mark))
    src = src.withColumn("_slot", hour_slot(F.col(ts)))
    span_years = spans.withColumn("_year", F.explode(F.sequence(F.year("_lo"), F.year("_hi"))))
    span_hours = (src.select("_slot").distinct().withColumn("_year", F.year("_slot")).join(span_years, "_year")
                  .filter(F.col("_slot").between(hour_slot(F.col("_lo")), hour_slot(F.col("_hi")))))
    hours = span_hours.select(*[F.col(c).alias(f"_s_{c}") for c in batch_cols],
                              "_lo", "_hi", "_slot")
    placed = src.join(hours, (src["_slot"] == hours["_slot"]) & (src[ts] >= hours["_lo"])
                      & (src[ts] <= hours["_hi"]), "left")
    expected = placed.select(*[F.col(f"_s_{c}").alias(c) for c in batch_cols], src[key], src[ts],
                             F.lit(0).alias("_w"), F.lit(1).alias("_s"))
    written = history.select(*batch_cols, key, ts, F.lit(1).alias("_w"), F.lit(0).alias("_s"))
    versions = (written.unionByName(expected).groupBy(*batch_cols, key, ts)
                .agg(F.sum("_w").alias("_w"), F.sum("_s").alias("_s")))
    per_batch = versions.groupBy(*batch_cols).agg(
        F.min(ts).alias("first_update"), F.max(ts).alias("last_update"),
        F.sum("_s").cast("long").alias("source_rows"),
        F.sum("_w").cast("long").alias("written_rows"),
        F.sum(F.greatest(F.col("_s") - F.col("_w"), F.lit(0))).cast("long").alias("missing_rows"),
        F.sum(F.greatest(F.col("_w") - F.col("_s"), F.lit(0))).cast("long").alias("extra_rows"))
    return per_batch.select(*batch_cols, "first_update", "last_update", "source_rows",
                            "written_rows", "missing_rows", "extra_rows")


def pending_delta_profile(source: DataFrame, history: DataFrame, now: datetime,
                          key: str = "id", ts: str = "updated_at") -> DataFrame:
    """Per day, what the next delta will load: rows, ids, new ids and ids already loaded.

    Pending rows are those a delta to ``now`` would take (after the history's
    mark, everything up to now when the history is empty). An id is known when
    the history holds any version of it. The pending ids, small next to the
    history, are the right side of a semi-join, so the history is only scanned
    against them (a broadcast once adaptive execution has measured them)
    rather than shuffled whole.
    """
    pending = delta_rows(source, ts, mark_of(history, ts), now).select(
        key, F.to_date(F.col(ts)).alias("day"))
    per_id = pending.groupBy("day", key).agg(F.count(F.lit(1)).alias("_rows"))
    pending_ids = per_id.filter(F.col(key).isNotNull()).select(key).distinct()
    known = history.select(key).join(pending_ids, key, "left_semi").distinct() \
        .withColumn("_known", F.lit(True))
    flagged = per_id.join(known, key, "left")
    return flagged.groupBy("day").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.count(key).alias("ids"),
        F.count(F.when(F.col("_known").isNull(), F.col(key))).alias("new_ids"),
        F.count(F.when(F.col("_known"), F.col(key))).alias("known_ids"))


def as_of(history: DataFrame, moment: datetime, key: str = "id", ts: str = "updated_at") -> DataFrame:
    """What the source held at a moment: each key with its latest time up to then."""
    return history.filter(F.col(ts) <= _ts_lit(moment)).groupBy(key).agg(F.max(ts).alias(ts))


def load_over_runs(spark: SparkSession, source_at: Callable[[datetime], DataFrame], target: str, ts: str,
                   start: datetime, batches: int, runs: int, delta_partitions: int) -> None:
    """An initial load of one batch a day while the source changes, then daily deltas.

    Run r happens ``r`` days after ``start``, which is also the cutoff. The first run
    plans all ranges and stores them with the history. Deltas begin once all
    batches are in, so their mark covers the whole initial load.
    """
    for run in range(runs):
        moment = start + timedelta(days=run)
        if run < batches:
            if run == 0:
                fixed_ranges(source_at(start), target, ts, start, batches)
            range_batch_load(source_at(moment), target, ts, start, run, batches)
        else:
            delta_load(spark, source_at(moment), target, ts, moment, partitions=delta_partitions)


def version_timeline(history: DataFrame, columns: Sequence[str], key: str = "id", ts: str = "updated_at") -> DataFrame:
    """From when to when each distinct version of a key was valid, to read the table as of any moment.

    A version ends at the key's next later time; versions of one time share their
    end. Walking back in time, the last change of time seen is that end, so one
    sort per key serves all, without a self-join. Equal rows share a rank in that
    order, and only the first of them stays: its rank is its row number. So rows
    are shuffled once.
    """
    back = Window.partitionBy(key).orderBy(F.desc(ts), *columns)
    later = F.lag(ts).over(back)
    return (history.select(key, *columns, ts)
            .withColumn("_first", F.rank().over(back) == F.row_number().over(back))
            .withColumn("_later", later).withColumn("_change", F.when(F.col("_later") != F.col(ts), F.col("_later")))
            .withColumn("valid_to", F.last("_change", ignorenulls=True).over(back)).where("_first")
            .select(key, *columns, F.col(ts).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current")))


def daily_changes(history: DataFrame, columns: Sequence[str], key: str = "id", ts: str = "updated_at",
                  ties: Sequence[str] = ("loaded_at", "batch_no")) -> DataFrame:
    """Per day the keys whose state at its end is new or differs from the day before, with values before and after.

    A state is the version with the latest time; among several the greatest in ``ties`` and then
    in ``columns``. Versions are first reduced to one per key and day, so a key takes part in the
    comparison with at most one row a day, however often it changed.
    """
    state = F.max(F.struct(ts, *ties, *columns)).alias("new")
    days = history.groupBy(key, F.to_date(ts).alias("day")).agg(state)
    compared = days.withColumn("old", F.lag("new").over(Window.partitionBy(key).orderBy("day")))
    same = F.lit(True)
    for name in columns:
        same = same & F.col(f"new.{name}").eqNullSafe(F.col(f"old.{name}"))
    return (compared.where(F.col("old").isNull() | ~same)
            .select("day", key, F.when(F.col("old").isNull(), "insert").otherwise("update").alias("op"),
                    *[F.col(f"new.{name}").alias(name) for name in (*columns, ts)],
                    *[F.col(f"old.{name}").alias(f"old_{name}") for name in columns]))


def lookback_study(history: DataFrame, now: datetime, hours: Sequence[int], key: str = "id", ts: str = "updated_at",
                   loaded_at: str = "loaded_at") -> DataFrame:
    """What nightly deltas would load, miss and read again if they reached back so many hours before their mark.

    A version becomes visible at its first ``loaded_at``, or at its own time if that is later. Every
    midnight up to ``now`` a delta reads what is visible and newer than the mark less the lookback.
    The mark, the greatest time read before, is the same for every lookback and never falls. So a
    version is read from its first midnight on until the mark has passed it by the lookback, and
    counting midnights replaces the replay: versions meet one row per day, not one per run.
    """
    visible = history.groupBy(key, ts).agg(F.greatest(F.min(loaded_at), F.col(ts)).alias("_seen")).where(F.col("_seen") <= _ts_lit(now))
    night = F.to_date(F.timestamp_add("MICROSECOND", F.lit(-1), "_seen")) + F.expr("interval 1 day")
    versions = visible.groupBy(F.to_date(night).alias("_night"), ts).agg(F.count(F.lit(1)).alias("_n"))

    last, order = F.to_date(_ts_lit(now)), Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    per_night = versions.groupBy(F.col("_night").alias("_day")).agg(F.max(ts).alias("_max"))
    nights = (per_night.agg(F.min("_day").alias("_first")).where("_first is not null")
              .select("_first", F.explode(F.sequence("_first", last)).alias("_day")).join(per_night, "_day", "left")
              .select("_day", F.datediff("_day", "_first").alias("_k"), F.max("_max").over(order).alias("_mark")))
    marks = nights.groupBy(F.to_date("_mark").alias("_day")).agg(F.collect_list("_mark").alias("_marks"), F.count(F.lit(1)).alias("_runs"))
    span = nights.agg(F.min(F.to_date("_mark")).alias("_from")).where("_from is not null")
    passed = (span.select(F.explode(F.sequence("_from", F.date_add(last, max(hours) // 24 + 1))).alias("_day")).join(marks, "_day", "left")
              .select("_day", "_marks", (F.coalesce(F.sum("_runs").over(order), F.lit(0)) + 1).alias("_before")))

    reach = F.timestamp_add("HOUR", F.col("lookback_hours"), F.col(ts))
    runs = F.coalesce("_before", F.lit(1)) + F.coalesce(F.size(F.filter("_marks", lambda mark: mark < F.col("_reach"))), F.lit(0))
    reads = (versions.join(nights.select(F.col("_day").alias("_night"), "_k"), "_night")
             .withColumn("lookback_hours", F.explode(F.array(*map(F.lit, hours)))).withColumn("_reach", reach)
             .withColumn("_day", F.to_date("_reach")).join(passed, "_day", "left")
             .select("lookback_hours", "_n", F.greatest(runs - F.col("_k"), F.lit(0)).alias("_reads")))
    none = history.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, hours))).alias("lookback_hours"), F.lit(0).alias("_n"), F.lit(0).alias("_reads"))
    loaded = F.sum(F.when(F.col("_reads") > 0, F.col("_n")).otherwise(0))
    return (reads.unionByName(none).groupBy("lookback_hours")
            .agg(loaded.alias("loaded"), (F.sum("_n") - loaded).alias("missed"), (F.sum(F.col("_n") * F.col("_reads")) - loaded).alias("read_again")))


RESYNC_SCHEMA = "id bigint, op string, changed_at timestamp_ntz, payload string, ref_id bigint, load string, batch bigint"


def resync_rows(source: DataFrame, history: DataFrame, deletes: DataFrame, appended: DataFrame, now: datetime) -> DataFrame:
    """What a loaded history lacks: versions of any age, and deletions.

    ``deletes`` marks deleted ids from ``deleted_at`` on; an id that left the source
    counts as deleted now. ``appended`` are the rows of earlier runs, whose
    versions and deletions are not repeated.
    """
    marked = (deletes.filter(F.col("deleted_at") <= _ts_lit(now)).groupBy("id").agg(F.min("deleted_at").alias("deleted_at")))
    versions = (history.select("id", "updated_at")
                .unionByName(appended.filter("op = 'upsert'").select("id", F.col("changed_at").alias("updated_at"))).distinct())
    gone = appended.groupBy("id").agg(F.max_by("op", "batch").alias("op")).filter("op = 'delete'")
    present = source.select("id", F.lit(True).alias("present"))
    removed = (versions.select("id").distinct().join(gone, "id", "left_anti").join(marked, "id", "left").join(present, "id", "left")
               .filter("deleted_at is not null or present is null")
               .select("id", F.lit("delete").alias("op"), F.coalesce("deleted_at", _ts_lit(now)).alias("changed_at"),
                       F.lit(None).cast("string").alias("payload"), F.lit(None).cast("bigint").alias("ref_id")))
    changed = (source.filter(F.col("updated_at") <= _ts_lit(now)).join(marked, "id", "left_anti")
               .join(versions, ["id", "updated_at"], "left_anti")
               .select("id", F.lit("upsert").alias("op"), F.col("updated_at").alias("changed_at"), "payload", "ref_id"))
    return removed.unionByName(changed)


def resync(spark: SparkSession, source: DataFrame, history: DataFrame, deletes: DataFrame, target: str, now: datetime) -> DataFrame:
    """Appends ``resync_rows`` to ``target`` as one batch and returns them; a second run finds nothing."""
    earlier = read_history(spark, target)
    appended = earlier if earlier is not None else spark.createDataFrame([], RESYNC_SCHEMA)
    return published(spark, resync_rows(source, history, deletes, appended, now), target, now)


def current_state(history: DataFrame, key: str = "id", ts: str = "updated_at",
                  name: str = "max_date") -> DataFrame:
    """Per key, the versions with the latest time (ties and repeated rows kept)."""
    return with_group_max(history, [key], ts, name).filter(F.col(ts) == F.col(name))


def refreshed_state(history: DataFrame, delta: DataFrame, columns: Sequence[str],
                    key: str = "id", ts: str = "updated_at") -> DataFrame:
    """Current state over the history plus a delta's rows, with their ``origin``."""
    versions = (history.select(*columns, F.lit("history").alias("origin"))
                .unionByName(delta.select(*columns, F.lit("delta").alias("origin"))))
    return current_state(versions, key, ts, "_latest").drop("_latest")


def missed_late_rows(source: DataFrame, history: DataFrame, key: str = "id",
                     ts: str = "updated_at") -> DataFrame:
    """Source rows at or below the mark whose (key, time) is not in the history.

    No delta will pick these up. ``loaded_at_latest`` is the key's latest time
    in the history (NULL when the key has none).
    """
    mark = mark_of(history, ts)
    if mark is None:
        return source.select(key, ts, F.lit(None).cast("timestamp_ntz").alias("loaded_at_latest")) \
            .filter(F.lit(False))
    candidates = source.filter(F.col(ts) <= _ts_lit(mark)).select(key, ts)
    loaded = history.select(key, ts).distinct()
    missing = candidates.join(loaded, [key, ts], "left_anti")
    latest = history.groupBy(key).agg(F.max(ts).alias("loaded_at_latest"))
    return missing.join(latest, key, "left")
