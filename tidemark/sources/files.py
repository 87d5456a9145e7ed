"""File readers: headerless CSV, text lines, Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DataType, IntegerType, LongType, ShortType, StringType,
                               StructField, StructType)

from tidemark.functions.text import ASCII_INTEGER, CSV_READ_OPTIONS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def csv_scan(spark: SparkSession, path: str, sep: str = ",", header: bool = False,
             schema: StructType | str | None = None, multi_line: bool = False) -> DataFrame:
    """Headerless CSV as positional string columns ``_c0, _c1, ...``, nothing inferred.

    Fields split at separators outside double quotes; doubled quotes inside
    quotes read as one quote; white space is kept. An empty unquoted field is
    NULL, a quoted empty field an empty string. With a ``schema`` the columns
    take its names and types; a value that does not fit its type is NULL (the
    row is kept). ``multi_line`` is needed for values holding line breaks. Records
    then end with ``\\n`` only, so that ``\\r`` and ``\\r\\n`` in values stay as they are.
    Files without such values and without a header are parsed line by line: Spark's
    CSV file reader would drop lines of white space only.
    """
    options = dict(CSV_READ_OPTIONS, sep=sep, header=str(header).lower(),
                   multiLine=str(multi_line).lower())
    if multi_line:
        options["lineSep"] = "\n"
    reader = spark.read.options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    if multi_line or header:
        return reader.csv(path)
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    fields = (schema or reader.csv(path).schema).fields
    lines = text_scan(spark, path)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields if schema or f.name not in lines.columns)
    return (lines.filter(F.col("value") != "")
            .select(F.from_csv("value", ddl, dict(CSV_READ_OPTIONS, sep=sep)).alias("_record"), *lines.drop("value").columns)
            .select("_record.*", *lines.drop("value").columns))


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line in column ``value``, line ends (\\n, \\r or \\r\\n) removed.

    Large files are split across tasks by ``spark.sql.files.maxPartitionBytes``;
    the split never changes the rows.
    """
    return spark.read.text(path)


def parquet_scan(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet folder, schema from its files; filters and projections are pushed down."""
    return spark.read.parquet(path)


def strict_typed(text, data_type: DataType):
    """A string field converted to ``data_type``; NULL when it does not fit.

    Integral types accept only an optionally signed run of ASCII digits (no
    spaces, no other digit scripts); other types use a try-cast.
    """
    if isinstance(data_type, (IntegerType, LongType, ShortType, ByteType)):
        return F.when(text.rlike(ASCII_INTEGER), text.try_cast(data_type))
    if isinstance(data_type, StringType):
        return text
    return text.try_cast(data_type)


def csv_typed_scan(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",",
                   multi_line: bool = False) -> DataFrame:
    """Headerless CSV under a declared schema; a field that does not fit is NULL.

    Fields are read as text and converted strictly, so a padded, fractional or
    non-ASCII number becomes NULL instead of failing the job or being misread.
    Missing fields are NULL; extra fields are dropped.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    text_schema = StructType([StructField(f.name, StringType()) for f in schema.fields])
    raw = csv_scan(spark, path, sep=sep, schema=text_schema, multi_line=multi_line)
    return raw.select([strict_typed(F.col(f.name), f.dataType).alias(f.name)
                       for f in schema.fields])
