"""Line streams: read, preview, filter and archive text lines per micro-batch.

Sources are replayable (a folder of text files, or a socket for ad-hoc use);
sinks are the exactly-once file sink, whose metadata log makes a restart from
the checkpoint add nothing twice. No state, watermark or window is needed:
lines are mapped or filtered one by one, or reduced per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidemark.functions.text import strict_int
from tidemark.functions.times import minute_slot
from tidemark.operators.transforms import filter_lines
from tidemark.session import file_system, path_exists


def stream_lines(spark: SparkSession, path: str | None = None, host: str | None = None,
                 port: int | None = None, files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of lines in column ``value``.

    From a folder of text files (replayable: new files are picked up as they
    arrive, at most ``files_per_trigger`` per micro-batch) or from a TCP socket
    (not replayable; for trying things out only).
    """
    if path is not None:
        reader = spark.readStream.format("text")
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        return reader.load(path)
    if host is None or port is None:
        raise ValueError("give a folder, or a host and port")
    return spark.readStream.format("socket").option("host", host).option("port", port).load()


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def stream_archive(lines: DataFrame, path: str, checkpoint: str,
                   trigger: str | None = "1 second") -> StreamingQuery:
    """Saves each micro-batch's lines as text under ``batch_ms=<batch time in ms>``.

    ``trigger`` None drains what is available and stops. An empty interval
    writes no folder. Reading ``path`` back (through the sink's log) gives each
    line exactly once, across restarts from ``checkpoint``.
    """
    out = lines.select("value", F.unix_millis(F.current_timestamp()).alias("batch_ms"))
    writer = (out.writeStream.format("text").partitionBy("batch_ms")
              .option("path", path).option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def stream_filter_archive(lines: DataFrame, path: str, checkpoint: str, limit: int = 10_000,
                          trigger: str | None = "1 second") -> StreamingQuery:
    """Archives only lines whose first field is an integer below ``limit``.

    Other lines are dropped; the stream never fails on them.
    """
    return stream_archive(filter_lines(lines, limit, strict=False), path, checkpoint, trigger)


def stream_preview(lines: DataFrame, path: str, checkpoint: str, n: int = 10,
                   trigger: str | None = "1 second") -> StreamingQuery:
    """Keeps the first ``n`` lines of every micro-batch, with the batch id and position.

    Each batch overwrites its own ``batch_id=`` folder, so a replayed batch
    after a restart replaces rather than repeats its preview.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        first = batch.limit(n).withColumn("line_no", F.monotonically_increasing_id())
        (first.coalesce(1).select(F.lit(batch_id).alias("batch_id"), "line_no", "value")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))

    writer = lines.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def stream_console_preview(lines: DataFrame, n: int = 10,
                           trigger: str = "1 second") -> StreamingQuery:
    """Prints the first ``n`` lines of every micro-batch to the console."""
    return (lines.writeStream.format("console").option("numRows", n)
            .option("truncate", "false").trigger(processingTime=trigger).start())


def stream_copy(lines: DataFrame, path: str, checkpoint: str,
                trigger: str | None = None) -> StreamingQuery:
    """Copies a line stream into Parquet exactly once (for replay checks and staging)."""
    writer = (lines.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def stream_rows(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """An unbounded stream of rows from a folder of Parquet files, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def stream_reduced(rows: DataFrame, reduce: Callable[[DataFrame], DataFrame], path: str, checkpoint: str,
                   trigger: str | None = "1 second", rejected: Column | None = None) -> StreamingQuery:
    """Keeps each micro-batch's rows reduced to one per group, in a folder of its own.

    Reducing all folders once more gives the table so far (``read_reduced``),
    complete after every micro-batch and the same however the stream is cut. A
    repeated batch replaces its folder. Nothing waits in memory for late rows.
    ``merge_batches`` keeps the number of folders that readers open small.
    Rows for which ``rejected`` holds are set aside unchanged under ``<path>/rejected``.
    """
    def keep(batch: DataFrame, batch_id: int) -> None:
        good = batch
        if rejected is not None:
            good = batch.filter(~rejected)
            batch.filter(rejected).write.mode("overwrite").parquet(f"{path}/rejected/batch_id={batch_id}")
        reduce(good).write.mode("overwrite").parquet(f"{path}/table/batch_id={batch_id}")

    return _trigger(rows.writeStream.foreachBatch(keep).option("checkpointLocation", checkpoint), trigger).start()


def _finished(spark: SparkSession, folder: str) -> dict[int, str]:
    """The completely written folders ``<name>=<number>`` in a folder, by number."""
    store, path, _ = file_system(spark, folder)
    found = [status.getPath() for status in store.listStatus(path)] if store.exists(path) else []
    return {int(p.getName().partition("=")[2]): p.toString() for p in found
            if "=" in p.getName() and path_exists(spark, f"{p.toString()}/_SUCCESS")}


def valid_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """The folders that make up the table so far, by the last micro-batch in each: the newest merged one and all later ones."""
    merged = _finished(spark, f"{path}/merged")
    last = max(merged, default=-1)
    later = {k: p for k, p in _finished(spark, f"{path}/table").items() if k > last}
    return ({last: merged[last]} if merged else {}) | later


def merge_batches(spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame]) -> None:
    """Reduces the folders of finished micro-batches into one; may run at any time beside the stream.

    The newest micro-batch stays apart, as a restart may repeat it. Readers change over
    once the merged folder is complete. Folders that it replaces are no longer read and can
    be deleted when no reader from before is left.
    """
    folders = valid_folders(spark, path)
    finished = sorted(folders)[:-1]
    if len(finished) > 1:
        rows = spark.read.parquet(*(folders[k] for k in finished))
        reduce(rows).write.mode("overwrite").parquet(f"{path}/merged/last_batch={finished[-1]}")


def read_reduced(spark: SparkSession, path: str, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The table so far, from the folders of ``stream_reduced``."""
    return reduce(spark.read.parquet(*valid_folders(spark, path).values()))


def pair_fields(value: str = "value") -> tuple[Column, Column]:
    """The two 32-bit integers of a line that is nothing else than these and a comma; else a NULL."""
    fields = F.split(value, ",", -1)
    return F.when(F.size(fields) == 2, strict_int(fields[0])), strict_int(F.get(fields, 1))


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Per idxnr the record that arrived last, by arrived_at and then seq."""
    record = F.max(F.struct("arrived_at", "seq", "countnr")).alias("r")
    return rows.groupBy("idxnr").agg(record).select("idxnr", "r.countnr", "r.arrived_at", "r.seq")


def stream_latest_per_key(lines: DataFrame, path: str, checkpoint: str, trigger: str | None = "1 second") -> StreamingQuery:
    """Keeps the latest record of each key; late lines never replace newer ones."""
    key, count = pair_fields()

    def reduce(batch: DataFrame) -> DataFrame:
        return latest_per_key(batch.select(key.alias("idxnr"), count.alias("countnr"), "arrived_at", "seq"))

    return stream_reduced(lines, reduce, path, checkpoint, trigger, rejected=key.isNull() | count.isNull())


def read_latest_per_key(spark: SparkSession, path: str) -> DataFrame:
    """The keyed table so far."""
    return read_reduced(spark, path, latest_per_key)


def stream_minute_counts(lines: DataFrame, path: str, checkpoint: str, trigger: str | None = "1 second") -> StreamingQuery:
    """Counts lines, blank lines and characters per source and minute of arrival."""
    def reduce(batch: DataFrame) -> DataFrame:
        return batch.groupBy("source", minute_slot("arrived_at").alias("minute")).agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.trim("value") == "").alias("blank_lines"),
            F.sum(F.length("value")).alias("characters"))

    return stream_reduced(lines, reduce, path, checkpoint, trigger)


def added_counts(counts: DataFrame) -> DataFrame:
    """Counts of several micro-batches as one row per source and minute."""
    return counts.groupBy("source", "minute").agg(*(F.sum(name).alias(name) for name in ("lines", "blank_lines", "characters")))


def read_minute_counts(spark: SparkSession, path: str) -> DataFrame:
    """The counts so far."""
    return read_reduced(spark, path, added_counts)


def stop_when_caught_up(query: StreamingQuery) -> None:
    """Lets a timed query read everything that has arrived, then stops it."""
    query.processAllAvailable()
    query.stop()


def run_to_end(query: StreamingQuery) -> None:
    """Waits for a query started with an ``availableNow`` trigger; raises its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
