"""File writers: CSV, quoted CSV lines, text, Parquet, compact and snapshot folders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemark.functions.text import CSV_WRITE_OPTIONS, csv_quote


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",") -> None:
    """Headerless CSV that replaces earlier output.

    Fields holding the separator, quotes, line breaks or outer white space are
    quoted, inner quotes doubled; NULL is an empty unquoted field. Reading back
    with ``csv_scan(..., multi_line=True)`` gives the same rows (an empty
    string may come back as NULL).
    """
    df.write.mode(mode).options(**dict(CSV_WRITE_OPTIONS, sep=sep)).csv(path)


def quoted_csv_line(df: DataFrame, columns: Sequence[str], sep: str = ","):
    """A CSV line per row: numbers bare, every other field in double quotes.

    Inner quotes are doubled; a NULL field is empty and unquoted.
    """
    fields = []
    for c in columns:
        if isinstance(df.schema[c].dataType, NumericType):
            text = F.col(c).cast("string")
        else:
            text = csv_quote(F.col(c).cast("string"))
        fields.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(sep, *fields)


def csv_quoted_sink(df: DataFrame, path: str, columns: Sequence[str], mode: str = "overwrite") -> None:
    """Writes ``columns`` as CSV lines with numbers bare and other fields quoted."""
    df.select(quoted_csv_line(df, columns).alias("value")).write.mode(mode).text(path)


def text_sink(df: DataFrame, path: str, column: str = "value") -> None:
    """Lines written unchanged as text files; fails if ``path`` exists."""
    df.select(column).write.mode("errorifexists").text(path)


def line_files_sink(df: DataFrame, path: str, file_col: str, order_col: str,
                    value_col: str = "value") -> None:
    """Writes each file's lines in line order as text under ``<file_col>=<name>``.

    Rows are range partitioned on (file, line), so each task writes one
    contiguous run of lines: a small file stays one part file, and a huge file
    is cut into runs written by many tasks. Within a folder, part files sort
    by name in line order (their names carry the task's partition number).
    """
    (df.repartitionByRange(file_col, order_col).sortWithinPartitions(file_col, order_col)
     .select(file_col, value_col).write.mode("errorifexists")
     .partitionBy(file_col).text(path))


def parquet_sink(df: DataFrame, path: str, mode: str = "overwrite",
                 compression: str = "snappy", partition_by: Sequence[str] = ()) -> None:
    """A Parquet folder that replaces earlier output (Snappy by default)."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def compact_sink(df: DataFrame, path: str, files: int = 10, shuffle: bool = False,
                 fmt: str = "parquet", mode: str = "overwrite") -> None:
    """The same rows in at most ``files`` files.

    Without ``shuffle`` partitions are merged (``coalesce``), which also limits
    the parallelism of the last stage; with it, rows are reshuffled evenly.
    """
    out = df.repartition(files) if shuffle else df.coalesce(files)
    out.write.mode(mode).format(fmt).save(path)


def snapshot_path(prefix: str, run_time: datetime) -> str:
    """``<prefix><yyyyMMddHHmmss>`` of the run time."""
    return f"{prefix}{run_time.strftime('%Y%m%d%H%M%S')}"


def snapshot_sink(df: DataFrame, prefix: str, run_time: datetime, fmt: str = "parquet") -> str:
    """Writes one run to a new folder named by its run time; earlier runs stay.

    The caller supplies the clock. Fails rather than touch an existing folder.
    Returns the folder.
    """
    path = snapshot_path(prefix, run_time)
    df.write.mode("errorifexists").format(fmt).save(path)
    return path


def write_with_count(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Writes Parquet and returns the number of rows written, counted in the same pass."""
    seen = Observation("written")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(seen.get["rows"])
