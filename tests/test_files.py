"""File sources and sinks: round trips of awkward text, quoting, folders."""

import os
from datetime import datetime

import pytest
from tidemark.sinks import files as sk
from tidemark.sources import files as src

# made-up awkward values for the round trip
AWKWARD = ["plain", "  padded\t", 'say "hi"', "a,b", "two\nlines", "Grüße 東京 😀", "",
           None, "x" * 5000, '"', ",", "\\", "tab\tin"]


def test_csv_round_trip_keeps_text(spark, scratch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(AWKWARD)], "id long, v string")
    sk.csv_sink(df, f"{scratch}/csv")
    sk.csv_sink(df, f"{scratch}/csv")  # replaces
    back = src.csv_scan(spark, f"{scratch}/csv", schema="id long, v string", multi_line=True)
    got = {r.id: r.v for r in back.collect()}
    assert len(got) == len(AWKWARD)
    for i, v in enumerate(AWKWARD):
        assert got[i] == v or (v == "" and got[i] is None)


def test_quoted_lines(spark, scratch):
    df = spark.createDataFrame([(1, 5, 'a"b'), (2, None, None), (3, -1, "x,y")],
                               "id long, qty int, payload string")
    sk.csv_quoted_sink(df, f"{scratch}/q", ["id", "qty", "payload"])
    assert sorted(r.value for r in spark.read.text(f"{scratch}/q").collect()) == [
        '1,5,"a""b"', "2,,", '3,-1,"x,y"']


def test_text_sink_refuses_to_overwrite(spark, scratch):
    df = spark.createDataFrame([("a",), ("",), ("ü" * 60000,)], "value string")
    sk.text_sink(df, f"{scratch}/t")
    with pytest.raises(Exception):
        sk.text_sink(df, f"{scratch}/t")
    assert sorted(len(r.value) for r in src.text_scan(spark, f"{scratch}/t").collect()) == [0, 1, 60000]


def test_text_scan_split_keeps_rows(spark, scratch):
    path = f"{scratch}/lines.txt"
    with open(path, "w", encoding="utf-8") as f:  # made-up lines, some ending in CR LF
        for i in range(20000):
            f.write(f"{i},Zeile ä\r\n" if i % 2 else f"{i}\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = src.text_scan(spark, path)
        assert df.rdd.getNumPartitions() >= 2
        assert sorted(int(r.value.split(",")[0]) for r in df.collect()) == list(range(20000))
        assert all("\r" not in r.value for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_compact_snapshot_and_counted_writes(spark, scratch):
    df = spark.range(1000).repartition(40)
    sk.compact_sink(df, f"{scratch}/c", files=10)
    parts = [f for f in os.listdir(f"{scratch}/c") if f.endswith(".parquet")]
    assert 1 <= len(parts) <= 10 and spark.read.parquet(f"{scratch}/c").count() == 1000
    sk.compact_sink(df, f"{scratch}/s", files=3, shuffle=True)
    assert len([f for f in os.listdir(f"{scratch}/s") if f.endswith(".parquet")]) <= 3
    first = sk.snapshot_sink(df, f"{scratch}/snap-", datetime(2024, 1, 16))
    second = sk.snapshot_sink(df, f"{scratch}/snap-", datetime(2024, 1, 16, 0, 0, 1))
    assert first.endswith("snap-20240116000000") and os.path.isdir(first) and os.path.isdir(second)
    with pytest.raises(Exception):
        sk.snapshot_sink(df, f"{scratch}/snap-", datetime(2024, 1, 16))
    assert sk.write_with_count(df, f"{scratch}/w") == 1000


def test_typed_scan_is_strict(spark, scratch):
    path = f"{scratch}/typed.csv"
    # made-up malformed CSV for the test
    with open(path, "w", encoding="utf-8") as f:
        f.write('1,2,"t"\n 7 ,8,x\n١٢٣,5,y\n9999999999,1,z\n"8",-3\n+4,5,a,b\n\n')
    rows = src.csv_typed_scan(spark, path, "idxnr int, countnr int, timedesc string").collect()
    assert [tuple(r) for r in rows] == [(1, 2, "t"), (None, 8, "x"), (None, 5, "y"),
                                        (None, 1, "z"), (8, -3, None), (4, 5, "a")]


def test_line_files_sink_keeps_line_order_across_part_files(spark, scratch):
    import glob

    from tidemark.sinks.files import line_files_sink
    # Made-up lines for the test: one file far larger than the other.
    rows = [("big.csv", i, f"{i},x") for i in range(5000)] + [("small.csv", i, f"s{i}")
                                                              for i in range(3)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, value string").repartition(5)
    # Without adaptive merging, the eight range partitions stay apart.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        line_files_sink(df, f"{scratch}/lines", "file_name", "line_no")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    big = sorted(glob.glob(f"{scratch}/lines/file_name=big.csv/part-*"))
    assert len(big) > 1
    lines = []
    for part in big:
        with open(part) as f:
            lines += f.read().splitlines()
    assert lines == [f"{i},x" for i in range(5000)]
    small = sorted(glob.glob(f"{scratch}/lines/file_name=small.csv/part-*"))
    text = [ln for part in small for ln in open(part).read().splitlines()]
    assert text == ["s0", "s1", "s2"]


def test_line_breaks_inside_values_survive_a_csv_round_trip(spark, scratch):
    rows = [(1, "a\rb"), (2, "a\r\nb"), (3, "a\nb"), (4, " \t"), (5, "end\r")]
    sk.csv_sink(spark.createDataFrame(rows, "id long, v string"), f"{scratch}/breaks")
    back = src.csv_scan(spark, f"{scratch}/breaks", schema="id long, v string", multi_line=True)
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_time_text_without_session_time_zone(spark):
    from tidemark.functions.times import format_time_text, parse_time_text
    # 02:30 on this day does not exist in New York, the session's time zone.
    texts = ["2024-03-10 02:30:00", "2024-03-10 02:30:00.500000", "2024-03-10 02:30:00.000001"]
    times = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time_text("t").alias("t"))
    assert [r[0] for r in times.select(format_time_text("t")).collect()] == texts
    broken = spark.createDataFrame([(texts[0] + end,) for end in ("\n", "\r\n", " ")], "t string")
    assert {r[0] for r in broken.select(parse_time_text("t")).collect()} == {None}


def test_lines_of_white_space_are_csv_rows(spark, scratch):
    path = f"{scratch}/blank.csv"
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('a,"b,c"\r\n  \n\n\t\n')
    assert [tuple(r) for r in src.csv_scan(spark, path).collect()] == [("a", "b,c"), ("  ", None), ("\t", None)]
