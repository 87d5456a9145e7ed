"""Line streams from files: per-batch preview, archive, filter, restart."""

import os
from datetime import datetime, timedelta

from tidemark.streaming import lines as st


def stage(folder, sizes):
    """Writes made-up lines for the test into files of the given sizes."""
    os.makedirs(folder)
    n = 0
    for i, size in enumerate(sizes):
        with open(f"{folder}/part-{i:03d}.txt", "w", encoding="utf-8") as f:
            for _ in range(size):
                f.write(f"{n},line {n} ü\n" if n % 3 else f"x{n}\n")
                n += 1
        os.utime(f"{folder}/part-{i:03d}.txt", (1_700_000_000 + i, 1_700_000_000 + i))
    return n


def test_preview_shows_first_lines_of_each_batch(spark, scratch):
    stage(f"{scratch}/in", [3, 10, 25])
    q = st.stream_preview(st.stream_lines(spark, f"{scratch}/in", files_per_trigger=1),
                          f"{scratch}/preview", f"{scratch}/chk", 10, None)
    q.awaitTermination()
    shown = spark.read.parquet(f"{scratch}/preview").groupBy("batch_id").count().collect()
    assert sorted(r["count"] for r in shown) == [3, 10, 10]


def test_archive_writes_each_batch_once_across_restarts(spark, scratch):
    total = stage(f"{scratch}/in", [3, 10, 25])
    for _ in range(2):
        q = st.stream_archive(st.stream_lines(spark, f"{scratch}/in", files_per_trigger=1),
                              f"{scratch}/out", f"{scratch}/chk", None)
        q.awaitTermination()
    archived = spark.read.text(f"{scratch}/out")
    assert archived.count() == total == 38
    assert archived.select("batch_ms").distinct().count() == 3
    folders = [d for d in os.listdir(f"{scratch}/out") if d.startswith("batch_ms=")]
    assert len(folders) == 3


def test_filter_archive_keeps_small_integer_heads(spark, scratch):
    stage(f"{scratch}/in", [30])
    q = st.stream_filter_archive(st.stream_lines(spark, f"{scratch}/in"), f"{scratch}/out",
                                 f"{scratch}/chk", 10, None)
    q.awaitTermination()
    kept = sorted(r.value for r in spark.read.text(f"{scratch}/out").select("value").collect())
    assert kept == sorted(f"{n},line {n} ü" for n in range(10) if n % 3)


# Made-up records for the test: sequence, sender, second of arrival, line
RECORDS = [(0, "a", 0, "1,10"), (1, "b", 59, "2,20"), (2, "a", 61, "1,11"), (3, "a", 5, "1,12"), (4, "a", 62, "x"), (5, "b", 63, " "),
           (6, "b", 64, "2,21"), (7, "a", 64, "3,-5"), (8, "a", 200, "1,+13"), (9, "b", 1, "2,22")]


def record_stream(spark, folder, records):
    """A stream with one micro-batch per record, and a function that adds records to it."""
    schema = "seq long, source string, arrived_at timestamp_ntz, value string"

    def add(rows):
        for seq, source, second, value in rows:
            arrived = datetime(2024, 1, 15, 10) + timedelta(seconds=second)
            spark.createDataFrame([(seq, source, arrived, value)], schema).coalesce(1).write.mode("append").parquet(folder)
    add(records)
    return st.stream_rows(spark, folder, spark.read.parquet(folder).schema, files_per_trigger=1), add


def latest(spark, path):
    return sorted((r.idxnr, r.countnr, r.seq) for r in st.read_latest_per_key(spark, path).collect())


def test_late_records_never_replace_newer_ones(spark, scratch):
    rows, _ = record_stream(spark, f"{scratch}/in", RECORDS)
    st.run_to_end(st.stream_latest_per_key(rows, f"{scratch}/out", f"{scratch}/chk", None))
    assert latest(spark, f"{scratch}/out") == [(1, 13, 8), (2, 21, 6), (3, -5, 7)]
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/out/rejected").collect()) == [" ", "x"]


def test_merging_while_a_stream_goes_on_neither_loses_nor_doubles_lines(spark, scratch):
    rows, add = record_stream(spark, f"{scratch}/in", RECORDS[:4])
    out, wanted = f"{scratch}/out", [("a", 0, 2, 0, 8), ("a", 1, 3, 0, 9), ("a", 3, 1, 0, 5), ("b", 0, 2, 0, 8), ("b", 1, 2, 1, 5)]
    running = st.stream_minute_counts(rows, out, f"{scratch}/chk", "0 seconds")
    running.processAllAvailable()
    st.merge_batches(spark, out, st.added_counts)
    assert len(st.valid_folders(spark, out)) == 2
    add(RECORDS[4:7])
    running.processAllAvailable()
    running.stop()
    st.merge_batches(spark, out, st.added_counts)
    add(RECORDS[7:])
    st.run_to_end(st.stream_minute_counts(rows, out, f"{scratch}/chk", None))
    for _ in range(2):
        found = st.read_minute_counts(spark, out).collect()
        assert sorted((r.source, r.minute.minute, r.lines, r.blank_lines, r.characters) for r in found) == wanted
        st.merge_batches(spark, out, st.added_counts)
    assert len(st.valid_folders(spark, out)) == 2


def test_a_merge_that_was_cut_off_is_ignored(spark, scratch):
    rows, _ = record_stream(spark, f"{scratch}/in", RECORDS)
    out = f"{scratch}/out"
    st.run_to_end(st.stream_latest_per_key(rows, out, f"{scratch}/chk", None))
    os.makedirs(f"{out}/merged/last_batch=7/_temporary")
    assert latest(spark, out) == [(1, 13, 8), (2, 21, 6), (3, -5, 7)]
    st.merge_batches(spark, out, st.latest_per_key)
    assert latest(spark, out) == [(1, 13, 8), (2, 21, 6), (3, -5, 7)] and len(st.valid_folders(spark, out)) == 2
