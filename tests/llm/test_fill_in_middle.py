import hashlib
import re

from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, prose
from tidemark.llm.fill_in_middle import document_fill_in_middle, fill_in_middle, restored

LINES = "one\ntwo\n\nthree < four\r\nfive <\nsix"
ROWS = [(k, LINES[k % 9:]) for k in range(200)] + [(500, "\n\n\n"), (501, "has <S> inside\nand more"), (502, "no line end"),
                                                   (503, "line\n" * 100_000), *ODD]


def expected(doc_id, text):
    """The cuts by a plain walk over the lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    before, middle, after = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(before), len(middle), f"<S>{after}<P>{before}<M>{middle}"
    return doc_id, len(lines), "psm", len(before), len(middle), f"<P>{before}<S>{after}<M>{middle}"


def test_cuts_equal_a_plain_walk_and_texts_come_back(spark):
    made = fill_in_middle(documents(spark, ROWS)).withColumn("text", restored(F.col("output"), F.col("form"))).collect()
    assert sorted((tuple(row)[:-1] for row in made), key=str) == sorted((expected(*row) for row in ROWS), key=str)
    assert sorted(row.text for row in made) == sorted(text or "" for _, text in ROWS)
    assert {"psm", "spm", "plain"} == {row.form for row in made}


def test_texts_come_back_without_a_pattern_search(spark):
    """Searching whole texts for a pattern of all marks took most of the query's time."""
    rows = [("<P>a<S>c<M>b", "psm"), ("<S>c<P>a<M>b", "spm"), ("<P><S><M>", "psm"), ("<P>a <<S>M>c<S<M>P>b", "psm"), ("a<M>b", "plain")]
    found = spark.createDataFrame(rows, "output string, form string").select(restored(F.col("output"), F.col("form")).alias("text"))
    assert [row.text for row in found.collect()] == ["abc", "abc", "", "a <P>bM>c<S", "a<M>b"]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "split(" not in plan and "regexp" not in plan


def test_share_of_cut_documents_and_other_units(spark):
    rows = [(k, prose(k, 30)) for k in range(400)]
    made = fill_in_middle(documents(spark, rows), unit=r"\S+\s*", percent=50, suffix_first_percent=0).collect()
    assert {row.n for row in made} == {30}
    assert 150 < sum(row.form == "psm" for row in made) < 250
    assert not any(row.form == "spm" for row in made)


def test_query_returns_digests(spark, scratch):
    documents(spark, ROWS).write.parquet(scratch + "/documents.parquet")
    found = document_fill_in_middle(spark, scratch)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    wanted = [(*expected(*row)[:5], digest(expected(*row)[5]), digest(row[1] or "")) for row in ROWS]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)


def test_empty_table(spark):
    assert fill_in_middle(documents(spark, [])).collect() == []
