"""WARC archives without repeated payloads: revisit records instead of copies.

Only headers are shuffled by payload digest to find each payload's first response.
Archives are written with fresh headers: that response in full, later ones as revisits
that refer to it. Reading resolves revisits by joining them to their responses.

A WARC record ends with two line ends. Spark's text writer puts them after every row as
its line separator, so archives are written and committed like any table, on any store,
and gzip keeps each file in one task when it is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_path
from tidemark.sources.files import read_table

END = "\r\n\r\n"
#: Shorter payloads are always stored: a revisit record would be no smaller.
LEAST_BYTES = 100
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = "record_id string, record_type string, uri string, page_id long, refers_to long, digest string, payload binary"


def header(*fields: tuple[str, Column]) -> Column:
    """Header lines; fields without a value are left out, and line ends in values become spaces."""
    return F.concat_ws("\r\n", *(F.concat(F.lit(name + ": "), F.regexp_replace(value.cast("string"), "[\r\n]+", " ")) for name, value in fields))


def record_id(page_id: Column) -> Column:
    """A URN that depends on the page only, so that a repeated task names records alike."""
    digest = F.md5(F.concat(F.lit("page:"), F.coalesce(page_id.cast("string"), F.lit(""))))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def with_revisits(records: DataFrame) -> DataFrame:
    """Adds digest and refers_to, the page whose response has the same payload (NULL for responses).

    ``records`` has page_id, uri and payload. The smallest page_id of a payload keeps it.
    """
    hashed = records.withColumn("digest", F.sha2("payload", 256))
    first = (hashed.where(F.octet_length("payload") >= LEAST_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    return (hashed.join(first, "digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id") != F.col("first"), F.col("first"))).drop("first"))


def write_archives(records: DataFrame, path: str) -> None:
    """Writes response and revisit records as gzip-compressed WARC files."""
    revisit = F.col("refers_to").isNotNull()
    size = F.octet_length("payload")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), header(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", size)), F.lit(END))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(size)
    fields = header(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_id(F.col("page_id"))),
        ("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", F.col("uri")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, record_id(F.col("refers_to")))),
        ("WARC-Profile", F.when(revisit, PROFILE)),
        ("Page-ID", F.col("page_id")),
        ("Refers-To-Page-ID", F.col("refers_to")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", length))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload").cast("string"))
    (records.select(F.concat(F.lit("WARC/1.1\r\n"), fields, F.lit(END), http, body).alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(path))


def parse_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Puts records together from the pieces between double line ends, by their Content-Length.

    A block that ends with a line end has its double line end found too early. The
    piece after it then begins within that end, and the next header follows in it.
    """
    end = END.encode()
    fields, pieces, length, missing = None, [], 0, 0
    for batch in batches:
        rows = []
        for piece in batch["value"]:
            if fields is not None:
                pieces.append(piece)
                missing -= len(piece)
                if missing > 0:
                    missing -= len(end)
                    continue
                data = end.join(pieces)
                rows.append(record_row(fields, data[:length]))
                fields, piece = None, data[length + len(end):]
            lines = piece.decode("utf-8", "replace").split("\r\n")
            if lines[0].startswith("WARC/"):
                fields = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines[1:])}
                pieces, length = [], int(fields["content-length"])
                missing = length
        yield pd.DataFrame(rows, columns=["record_id", "record_type", "uri", "page_id", "refers_to", "digest", "payload"]).astype(
            {"page_id": "Int64", "refers_to": "Int64"})


def record_row(fields: dict[str, str], block: bytes) -> tuple:
    """A record's header fields and, unless it is a revisit, the payload after the HTTP header of its block."""
    page, first = fields.get("page-id"), fields.get("refers-to-page-id")
    payload = None if fields["warc-type"] == "revisit" else block.partition(END.encode())[2]
    return (fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"), page and int(page), first and int(first),
            fields["warc-payload-digest"].removeprefix("sha256:"), payload)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip-compressed WARC files in a folder; revisits have no payload."""
    lines = spark.read.option("lineSep", END).option("pathGlobFilter", "*.gz").text(path)
    return lines.select(F.col("value").cast("binary").alias("value")).mapInPandas(parse_records, RECORD_SCHEMA)


def resolved(records: DataFrame) -> DataFrame:
    """Size and digest of every record's full payload, for revisits those of the response they refer to.

    Responses meet themselves in the join, so that they are dealt out by page like the revisits.
    """
    own = records.select("page_id", "refers_to", "record_type", F.coalesce("refers_to", "page_id").alias("stored_at"), "digest",
                         F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("payload_digest"))
    responses = (own.where("record_type = 'response'").dropDuplicates(["page_id", "payload_digest"])
                 .select(F.col("page_id").alias("stored_at"), F.col("payload_digest").alias("digest"), F.col("bytes").alias("stored_bytes")))
    return (own.join(responses, ["stored_at", "digest"], "left")
            .select("page_id", F.coalesce("bytes", "stored_bytes").alias("payload_bytes"),
                    F.coalesce("payload_digest", F.when(F.col("stored_bytes").isNotNull(), F.col("digest"))).alias("payload_digest"),
                    "record_type", "refers_to"))


def archived(pages: DataFrame, path: str) -> DataFrame:
    """Writes pages (page_id, url, html) as archives without repeated payloads and reads them back.

    Returns page_id, payload_bytes, payload_digest (SHA-256), record_type and refers_to
    per page. NULL pages have an empty payload. Pages without page_id, and rows that repeat
    the first page of a payload, are stored in full. Other columns are ignored.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    write_archives(with_revisits(pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload"))), path)
    return resolved(read_archives(pages.sparkSession, path))


def page_archive_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages and lists their records as read back."""
    return archived(read_table(spark, sf_dir, "pages"), fresh_path(spark, "warc"))
