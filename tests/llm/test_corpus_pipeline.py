import os

from corpus_pipeline import STAGES
from tests.llm.rows import ODD, documents, prose


def test_stages_drop_what_they_should(spark, scratch):
    benchmark = prose(500, 40)
    rows = [(k, prose(k, 60)) for k in range(20)]
    rows += [(100, rows[0][1]), (101, rows[1][1] + " more"), (102, f"{prose(600, 40)} {benchmark}"), *ODD]
    for name, table, schema in (("labels", [(0, 0), (1, 0)], "doc_id long, toxic int"), ("benchmark", [(1, benchmark)], "item_id long, text string")):
        spark.createDataFrame(table, schema).write.parquet(f"{scratch}/{name}.parquet")
    docs, left = documents(spark, rows), {}
    for k, (name, stage) in enumerate(STAGES):
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(os.path.join(scratch, str(k)))
        docs = spark.read.parquet(os.path.join(scratch, str(k)))
        assert k == len(STAGES) - 1 or docs.columns == columns
        left[name] = [row.doc_id for row in docs.collect()]
    everything = {doc_id for doc_id, _ in rows}
    assert set(left["toxicity"]) == everything
    assert set(left["exact duplicates"]) == everything - {0, 900}  # NULL and empty texts are equal
    assert len(left["exact duplicates"]) == len(everything) - 2
    assert set(left["near duplicates"]) == everything - {0, 900, 101}
    assert set(left["benchmark passages"]) == set(left["token ids"]) == everything - {0, 900, 101, 102}


def test_empty_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(scratch + "/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(scratch + "/benchmark.parquet")
    for _, stage in STAGES:
        assert stage(spark, documents(spark, []), scratch).collect() == []
