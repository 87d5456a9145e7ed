import gzip
import hashlib
import random
from pathlib import Path

from tidemark.llm.warc import archived

LONG = "<p>" + "payload " * 20 + "</p>"


def test_round_trip_with_revisits(spark, scratch):
    pages = [(5, "http://a/5", LONG), (3, "http://a/3", LONG), (9, "http://b/9", LONG), (1, "http://a/1", "short"), (2, "http://a/2", "short"),
             (4, None, None), (6, "http://a/\r\n6", ""), (7, "", LONG + "\r\n\r\n"), (8, "x", "WARC/1.1\r\n\r\n" + LONG + "\r\n\r\n\r\n\r\n" * 9),
             (10, "é", "漢" * 60), (11, "y", "\r\n\r\n"), (None, "no id", LONG), (12, "z", "w" * 300_000),
             (3, "http://a/3", "another version of this page " * 9)]
    table = spark.createDataFrame([(*row, "extra", 1) for row in pages], "page_id long, url string, html string, digest string, first int")
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        refers_to = 3 if html == LONG and page_id not in (3, None) else None
        expected.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if refers_to else "response", refers_to))
    found = [tuple(row) for row in archived(table, scratch + "/warc").collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    records = b"".join(gzip.open(file).read() for file in Path(scratch, "warc").glob("*.gz"))
    assert records.count(LONG.encode()) == 4  # the response, the page without an id, and pages 7 and 8
    assert records.count(b"WARC-Type: revisit\r\n") == 2


def test_line_ends_in_payloads(spark, scratch):
    """Payloads that begin, continue or end with parts of a record's end, also across read buffers."""
    draw = random.Random(5)
    htmls = ["x\r\n", "\r\n", "\r", "\n", "x\r\n\r", "x\r", "\n\r\n", "x\r\n\r\n\r\n", "row\r\n" * 60_000]
    htmls += ["".join(draw.choices(["\r", "\n", "\r\n", "a"], k=size)) for size in [5] * 60 + [200_000] * 3]
    table = spark.createDataFrame([(k, "u", html) for k, html in enumerate(htmls)], "page_id long, url string, html string").coalesce(2)
    found = {row.page_id: (row.payload_bytes, row.payload_digest) for row in archived(table, scratch + "/warc").collect()}
    assert found == {k: (len(html), hashlib.sha256(html.encode()).hexdigest()) for k, html in enumerate(htmls)}


def test_empty_table(spark, scratch):
    assert archived(spark.createDataFrame([], "page_id long, url string, html string"), scratch + "/warc").collect() == []
